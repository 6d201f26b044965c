"""Find 64-bit keys shared by multiple owners, at a scale of about one key per corpus word.

One Spark row per key would be several times larger than the text, so (owner, key) pairs, called
claims, are shuffled in packets: one row per batch and bucket. Each batch resolves its duplicate
keys map-side and sends only one claim per key to that key's bucket, so even a hot key shared by a
third of all owners causes no skew.

The bucket count grows with the corpus while the batch size is fixed. To keep packets full, each
batch writes to a bounded number of buckets, which forward its claims; see ``Routing``.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData

from loanloom.llm.common import ragged
from loanloom.llm.common.batches import Batches
from loanloom.llm.common.hashing import combine_hashes, mix64
from loanloom.shipping import ship_package

# At this fan-out, a batch of 500,000 claims still averages at least 30 claims per packet.
MAX_FAN_OUT = 1 << 14
_PACKET_SCHEMA = (
    "bucket long, settled boolean, owners binary, keys binary, targets binary"
)


class Claims(NamedTuple):
    """(owner, key) pairs stored as parallel arrays of signed 64-bit integers."""

    owners: np.ndarray
    keys: np.ndarray

    def take(self, indexer: np.ndarray) -> "Claims":
        """Select claims by index array or boolean mask."""
        return Claims(self.owners[indexer], self.keys[indexer])

    @classmethod
    def of(cls, parts: Iterable["Claims"]) -> "Claims":
        """Concatenate several ``Claims`` into one."""
        return cls(*map(np.concatenate, zip(*parts)))

    def distinct(self) -> "Claims":
        """Return the deduplicated claims, sorted by owner and key."""
        sorted_claims = self.take(np.argsort(self.keys))
        sorted_claims = sorted_claims.take(
            np.argsort(sorted_claims.owners, kind="stable")
        )
        return sorted_claims.take(ragged.run_start_mask(*sorted_claims))


_EMPTY_CLAIMS = Claims(np.empty(0, np.int64), np.empty(0, np.int64))


class Routing(NamedTuple):
    """A multi-stage shuffle plan that reaches ``radix ** hops`` buckets in ``hops`` shuffles.

    A bucket id has ``hops`` digits in base ``radix``. Each shuffle takes one more digit from the
    claim's target bucket and the rest from its source, keeping intermediate buckets balanced.
    """

    radix: int
    hops: int

    @classmethod
    def to(cls, num_buckets: int, fan_out: int = MAX_FAN_OUT) -> "Routing":
        """Plan the fewest shuffles to reach ``num_buckets`` at ``fan_out`` packets per batch."""
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        hops = next(hops for hops in count(1) if fan_out**hops >= num_buckets)
        return cls(min(math.ceil(num_buckets ** (1 / hops)), fan_out), hops)

    @property
    def buckets(self) -> int:
        """The number of buckets."""
        return self.radix**self.hops

    def packets(
        self,
        claims: Claims,
        hashes: np.ndarray,
        source_bucket: int,
        settled: bool,
        hop: int = 1,
    ) -> pa.RecordBatch:
        """Encode claims as packets for ``hop``. The unsigned ``hashes`` select target buckets."""
        targets = hashes % self.buckets
        modulus = self.radix**hop
        suffixes = (targets % modulus).astype(np.min_scalar_type(modulus))
        # A stable sort keeps each owner's claims contiguous, which improves shuffle compression.
        order = np.argsort(suffixes, kind="stable")
        offsets = ragged.run_offsets(suffixes[order])
        suffixes = suffixes[order[offsets[:-1]]].astype(np.int64)

        def encode(values: np.ndarray) -> pa.Array:
            return ragged.to_binary_array(values[order], offsets).cast(pa.binary())

        is_last_hop = hop == self.hops
        return pa.record_batch(
            {
                "bucket": suffixes + (source_bucket - source_bucket % modulus),
                "settled": np.full(len(suffixes), settled),
                "owners": encode(claims.owners),
                "keys": encode(claims.keys),
                "targets": (
                    pa.nulls(len(suffixes), pa.binary())
                    if is_last_hop
                    else encode(targets)
                ),
            }
        )

    def deliver(self, packets: DataFrame, batch_size: int) -> GroupedData:
        """Route first-hop packets to their final buckets, about ``batch_size`` claims at a time."""

        def make_forwarder(hop: int) -> Callable:
            def forward_packets(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in _rebatch_packets(batches, batch_size):
                    for settled in (False, True):
                        subset = _filter_packets(batch, settled)
                        targets, _ = ragged.from_binary_array(
                            subset["targets"], np.uint64
                        )
                        yield self.packets(
                            _decode_claims(subset),
                            targets,
                            _bucket(batch),
                            settled,
                            hop,
                        )

            return forward_packets

        for hop in range(2, self.hops + 1):
            packets = packets.groupBy("bucket").applyInArrow(
                make_forwarder(hop), _PACKET_SCHEMA
            )
        return packets.groupBy("bucket")


def find_shared_keys(
    df: DataFrame,
    extract_claims: Callable[[Batches], Iterable[tuple[Claims, np.ndarray]]],
    expected_keys: int,
    spare_first: bool = False,
    bucket_keys: int = 500_000,
    fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return one row per ``owner`` with the sorted ``keys`` it shares with other owners.

    ``extract_claims`` maps batches of ``df`` to claims, each with an unsigned hash that selects
    its bucket. Keys are compared only within a bucket, so using a second hash of the same content
    keeps the false positive rate independent of corpus size. Buckets are sized to hold about
    ``bucket_keys`` of the ``expected_keys``. If ``spare_first`` is set, a key is not reported for
    the owner with the smallest id.

    Claims are partitioned twice, first by key and then by owner. Each phase takes one shuffle
    for up to ``fan_out`` buckets, and two for up to ``fan_out ** 2``.
    """
    spark = df.sparkSession
    ship_package(spark)
    num_buckets = max(
        spark.sparkContext.defaultParallelism, math.ceil(expected_keys / bucket_keys)
    )
    routing = Routing.to(num_buckets, fan_out)

    def partition_claims(batches: Batches) -> Batches:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for parts in _buffer_parts(
            extract_claims(batches), lambda part: len(part[1]), bucket_keys
        ):
            source_bucket = int(rng.integers(routing.buckets))
            claims, hashes = zip(*parts)
            claims = Claims.of(claims)
            hashes = np.concatenate(hashes)
            is_first, is_shared = _resolve_claims(claims, spare_first)
            yield routing.packets(
                claims.take(is_first), hashes[is_first], source_bucket, settled=False
            )
            resolved = claims.take(is_shared)
            salted_hashes = combine_hashes(
                resolved.owners.view(np.uint64), resolved.keys.view(np.uint64)
            )
            yield routing.packets(resolved, salted_hashes, source_bucket, settled=True)

    def resolve_bucket(packets: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_claims = _EMPTY_CLAIMS
        for batch in _rebatch_packets(packets, bucket_keys):
            pending, resolved = (
                _decode_claims(_filter_packets(batch, settled))
                for settled in (False, True)
            )
            claims = Claims.of([first_claims, pending])
            is_first, is_shared = _resolve_claims(claims, spare_first)
            first_claims = claims.take(is_first)
            shared = Claims.of([resolved, claims.take(is_shared)]).distinct()
            owner_hashes = mix64(shared.owners.view(np.uint64))
            yield routing.packets(shared, owner_hashes, _bucket(batch), settled=True)

    def collect_keys_by_owner(
        packets: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shared = _EMPTY_CLAIMS
        for batch in _rebatch_packets(packets, bucket_keys):
            shared = Claims.of([shared, _decode_claims(batch)]).distinct()
        offsets = ragged.run_offsets(shared.owners)
        keys = ragged.to_list_array(shared.keys, offsets)
        yield pa.record_batch({"owner": shared.owners[offsets[:-1]], "keys": keys})

    # Sort to make batching deterministic, since a claim's route depends on its batch. Otherwise a
    # task retried after some buckets have read its original output could lose claims.
    sorted_df = df.sortWithinPartitions(*df.columns)
    by_key = routing.deliver(
        sorted_df.mapInArrow(partition_claims, _PACKET_SCHEMA), bucket_keys
    )
    by_owner = routing.deliver(
        by_key.applyInArrow(resolve_bucket, _PACKET_SCHEMA), bucket_keys
    )
    return by_owner.applyInArrow(collect_keys_by_owner, "owner long, keys array<long>")


def _resolve_claims(claims: Claims, spare_first: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one claim per key from its smallest owner, and the claims to report."""
    order = np.argsort(claims.keys)
    owners, keys = claims.take(order)
    offsets = ragged.run_offsets(keys)
    group_ids = ragged.offsets_to_row_ids(offsets)
    is_duplicate = owners > np.minimum.reduceat(owners, offsets[:-1])[group_ids]
    first_indices = np.flatnonzero(~is_duplicate)
    first_indices = first_indices[ragged.run_start_mask(group_ids[first_indices])]
    is_first, is_shared = np.zeros((2, len(order)), bool)
    is_first[order[first_indices]] = True
    is_shared[order[is_duplicate]] = True
    if not spare_first:
        is_shared[order[first_indices[group_ids[is_duplicate]]]] = True
    return is_first, is_shared


def _buffer_parts(
    parts: Iterable, count_keys: Callable[..., int], min_keys: int
) -> Iterator[list]:
    """Buffer parts into lists of at least ``min_keys`` keys. The last list may have fewer."""
    buffer, num_keys = [], 0
    for part in parts:
        buffer.append(part)
        num_keys += count_keys(part)
        if num_keys >= min_keys:
            yield buffer
            buffer, num_keys = [], 0
    if buffer:
        yield buffer


def _rebatch_packets(packets: Batches, batch_size: int) -> Iterator[pa.RecordBatch]:
    """Coalesce one bucket's packets into batches of about ``batch_size`` claims."""
    buffers = _buffer_parts(packets, lambda part: part["keys"].nbytes // 8, batch_size)
    return map(pa.concat_batches, buffers)


def _bucket(packets: pa.RecordBatch) -> int:
    return packets["bucket"][0].as_py()


def _filter_packets(packets: pa.RecordBatch, settled: bool) -> pa.RecordBatch:
    return packets.filter(packets["settled"].to_numpy(zero_copy_only=False) == settled)


def _decode_claims(packets: pa.RecordBatch) -> Claims:
    return Claims(
        *(
            ragged.from_binary_array(packets[name], np.int64)[0]
            for name in Claims._fields
        )
    )
