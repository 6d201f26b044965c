"""A memory-mapped lookup table with string keys, sorted by 64-bit digest."""

import fcntl
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq


class DigestArray:
    """A table of ``digest``, ``key`` and ``value`` rows, sorted by digest.

    The file is memory-mapped rather than copied into the process, so workers on the same machine
    share its pages, and only the pages accessed by a lookup are loaded.
    """

    def __init__(self, path: Path):
        self._blocks = (
            pa.ipc.open_file(pa.memory_map(str(path))).read_all().to_batches()
        )

    @classmethod
    def unpack(cls, parquet_paths: Sequence[Path]) -> "DigestArray":
        """Open sorted Parquet files as a memory-mapped array.

        The first caller converts them to an Arrow IPC file in the same directory.
        """
        path = parquet_paths[0].with_suffix(".arrow")
        with path.with_suffix(".lck").open("w") as lock_file:
            fcntl.flock(lock_file, fcntl.LOCK_EX)
            if not path.exists():
                temp_path = path.with_suffix(".unfinished")
                with pa.ipc.new_file(
                    temp_path, pq.read_schema(parquet_paths[0])
                ) as writer:
                    for parquet_path in parquet_paths:
                        for batch in pq.ParquetFile(parquet_path).iter_batches(1 << 20):
                            writer.write_batch(batch)
                temp_path.rename(path)
        return cls(path)

    def look_up(self, digests: np.ndarray, keys: pa.Array) -> np.ndarray:
        """Return each key's value, or None if missing. Both the digest and the key must match."""
        values = np.full(len(digests), None, object)
        for batch in self._blocks:
            batch_digests = batch["digest"].to_numpy()
            pending = np.flatnonzero(
                (digests >= batch_digests[0]) & (digests <= batch_digests[-1])
            )
            positions = np.searchsorted(batch_digests, digests[pending])
            # Keys with colliding digests are adjacent, so scan forward to resolve collisions.
            while len(pending):
                digest_matches = (positions < len(batch_digests)) & (
                    batch_digests.take(positions, mode="clip") == digests[pending]
                )
                pending = pending[digest_matches]
                positions = positions[digest_matches]
                key_matches = pc.equal(batch["key"].take(positions), keys.take(pending))
                key_matches = key_matches.to_numpy(zero_copy_only=False)
                values[pending[key_matches]] = (
                    batch["value"].take(positions[key_matches]).to_pylist()
                )
                pending = pending[~key_matches]
                positions = positions[~key_matches] + 1
        return values
