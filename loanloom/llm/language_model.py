"""Score documents with a hidden Markov language model trained on the corpus.

Text is split on ASCII whitespace, A-Z is lowercased, and one ``END`` token is appended. The most
frequent tokens each get their own symbol. All other tokens map to a single rare symbol and share
its probability in proportion to their add-one smoothed counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    when,
)

from loanloom.llm.common import ragged
from loanloom.llm.common.batches import (
    Batches,
    Columns,
    map_batches,
    slice_text_batches,
)
from loanloom.llm.common.words import split_words
from loanloom.llm.kernels.markov import HiddenMarkovModel
from loanloom.sources.scratch import materialize, scratch_scope

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END = ""
MAX_FREQUENT_WORD_BYTES = 48
# Training splits longer texts into segments so that each step can process many of them at once.
TRAINING_SEGMENT_LENGTH = 512
_SLICE_BYTES = 4 << 20
_TOKENS_PER_BATCH = 500_000
_SYMBOL_TYPE = np.dtype("<u2")


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters. Up to ``frequent_words`` words are broadcast; the rest are joined."""

    states: int = 8
    iterations: int = 8
    symbols: int = 1 << 15
    frequent_words: int = 1 << 18
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.states, self.frequent_words) < 1
            or not 2 <= self.symbols <= 1 << 16
        ):
            raise ValueError(
                "states and frequent_words must be positive, symbols 2 to 65,536"
            )


@dataclass(frozen=True)
class FrequentWords:
    """Lookup table of ``END`` and the most frequent training words, with corpus token totals.

    The first ``rare`` entries each have their own symbol; all other words map to symbol ``rare``.
    """

    words: pa.Array
    counts: np.ndarray
    rare: int
    total: int
    distinct: int

    @property
    def rare_weight(self) -> int:
        """The sum of the add-one smoothed counts of all rare words, plus one for unknown words."""
        rare_token_count = self.total - int(self.counts[: self.rare].sum())
        return rare_token_count + max(self.distinct - self.rare, 0) + 1

    @property
    def unigram(self) -> np.ndarray:
        """The smoothed unigram probability of each symbol."""
        weights = np.append(self.counts[: self.rare] + 1, self.rare_weight)
        return weights / weights.sum()

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Return token ranks, row offsets and each text's infrequent words, which rank last."""
        words = split_words(texts, lower=True)
        ranks = (
            pc.index_in(words.values, self.words).fill_null(len(self.words)).to_numpy()
        )
        infrequent_idx = np.flatnonzero(ranks == len(self.words))
        return (
            np.insert(ranks, words.offsets[1:], 0),
            words.offsets + np.arange(len(words.offsets)),
            ragged.to_list_array(
                words.values.take(infrequent_idx),
                np.searchsorted(infrequent_idx, words.offsets),
            ),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` is a DataFrame of every ``word`` and its count ``n``."""

    vocabulary: DataFrame
    frequent: FrequentWords
    markov: HiddenMarkovModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row of ``docs``, including duplicates, and return only these columns:

        - ``doc_id``, ``n_tokens`` and ``n_known``, the number of tokens seen in training;
        - ``base_score``, the log10 probability under the add-one unigram model;
        - ``score``, the log10 probability of the whole text from the scaled forward algorithm.

        A null or empty text is scored as just the end token. Texts are not shuffled; only their
        infrequent words are, for the join with the vocabulary counts.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.frequent, self.markov)
        )

        def compute_partial_scores(batches: Batches) -> Iterator[Columns]:
            frequent, hmm = broadcast_model.value
            counts = np.append(frequent.counts, 0)
            log_counts = np.log10(counts + 1)
            for batch in slice_text_batches(batches, _SLICE_BYTES):
                ranks, offsets, infrequent_words = frequent.look_up(batch["text"])
                token_log_counts = log_counts[ranks]
                rare_log_probs = (
                    token_log_counts - math.log10(frequent.rare_weight)
                ) * (ranks >= frequent.rare)
                log_likelihoods = hmm.log10_likelihoods(
                    np.minimum(ranks, frequent.rare), offsets
                )
                yield {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "n_known": ragged.row_sums((counts > 0)[ranks], offsets),
                    "weight": ragged.row_sums(token_log_counts, offsets),
                    "score": log_likelihoods + ragged.row_sums(rare_log_probs, offsets),
                    "others": infrequent_words,
                }

        schema = (
            "doc_id long, n_tokens long, n_known long, weight double, score double,"
            " others array<string>"
        )
        partial_scores = map_batches(
            docs.select("doc_id", "text"), compute_partial_scores, schema
        )
        partial_scores = materialize(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        infrequent_scores = (
            partial_scores.select("row", explode("others").alias("word"))
            .join(self.vocabulary, "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("more_known"),
                F.sum(log10(col("n") + 1)).alias("more"),
            )
        )
        joined = partial_scores.join(infrequent_scores, "row", "left").fillna(
            0, ["more_known", "more"]
        )
        log_norm = math.log10(self.frequent.total + self.frequent.distinct + 1)
        return joined.select(
            "doc_id",
            "n_tokens",
            (col("n_known") + col("more_known")).alias("n_known"),
            (col("weight") + col("more") - col("n_tokens") * log_norm).alias(
                "base_score"
            ),
            (col("score") + col("more")).alias("score"),
        )


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Build the vocabulary and fit the HMM to all tokens of ``docs`` using Baum-Welch.

    Each iteration computes expected counts per partition and then aggregates them in Spark. Null
    texts are treated as empty, and rows are not deduplicated. With empty input, the symbol
    distribution stays approximately uniform.
    """

    def count_words(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            words, codes = split_words(batch["text"], lower=True).coded()
            yield {"word": words, "n": np.bincount(codes)}
            yield {"word": [END], "n": [batch.num_rows]}

    texts = docs.select("text")
    counts = map_batches(texts, count_words, "word string, n long")
    vocabulary = materialize(counts.groupBy("word").agg(F.sum("n").alias("n")))
    frequent = _build_frequent_words(vocabulary, settings)
    hmm = HiddenMarkovModel.random(settings.states, frequent.unigram, settings.seed)
    with scratch_scope():
        sequences = materialize(_encode_symbol_sequences(texts, frequent))
        for _ in range(settings.iterations):
            hmm = hmm.from_counts(
                _compute_expected_counts(sequences, hmm), frequent.unigram
            )
    return LanguageModel(vocabulary, frequent, hmm)


def _build_frequent_words(
    vocabulary: DataFrame, settings: ModelSettings
) -> FrequentWords:
    end_token_count = F.sum(when(col("word") == END, col("n")))
    totals = vocabulary.agg(F.sum("n"), F.count("*"), end_token_count).first()
    n_tokens, n_distinct, n_texts = (count or 0 for count in totals)
    is_eligible = octet_length("word").between(1, MAX_FREQUENT_WORD_BYTES) & (
        col("n") > 1
    )
    top_words = _collect_top_words(
        vocabulary.filter(is_eligible), settings.frequent_words
    )
    words = pa.chunked_array(
        [[END], *top_words["word"].cast(pa.string()).chunks]
    ).combine_chunks()
    counts = np.append(n_texts, top_words["n"].to_numpy())
    rare_symbol = min(len(words), settings.symbols - 1)
    return FrequentWords(
        words.cast(pa.large_string()), counts, rare_symbol, n_tokens, n_distinct
    )


def _collect_top_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` of the most frequent words, in descending order of count.

    Filters on the lowest threshold of a log-scale count histogram that satisfies the limit.
    A plain top-k would send ``limit`` words from every partition to a single task.
    """
    count_bin = floor(16 * log2("n")).alias("band")
    histogram = sorted(vocabulary.groupBy(count_bin).count().collect(), reverse=True)
    running_totals = accumulate(count for _, count in histogram)
    cutoff = next(
        (
            bin_id
            for (bin_id, _), total in zip(histogram, running_totals)
            if total > limit
        ),
        -1,
    )
    top_words = vocabulary.filter(count_bin > cutoff).toArrow()
    return top_words.sort_by([("n", "descending"), ("word", "ascending")])


def _encode_symbol_sequences(texts: DataFrame, frequent: FrequentWords) -> DataFrame:
    broadcast_words = texts.sparkSession.sparkContext.broadcast(frequent)

    def encode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            ranks, offsets, _ = broadcast_words.value.look_up(batch["text"])
            symbols = np.minimum(ranks, broadcast_words.value.rare).astype(_SYMBOL_TYPE)
            yield {"symbols": ragged.to_binary_array(symbols, offsets)}

    return map_batches(texts, encode_batches, "symbols binary")


def _compute_expected_counts(
    sequences: DataFrame, hmm: HiddenMarkovModel
) -> np.ndarray:
    broadcast_hmm = sequences.sparkSession.sparkContext.broadcast(hmm)
    shape = hmm.counts_shape
    state_cols = [f"state_{state}" for state in range(shape[0])]

    def compute_partition_counts(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(shape)
        for batch in batches:
            symbols, offsets = ragged.from_binary_array(batch["symbols"], _SYMBOL_TYPE)
            offsets = _segment_offsets(offsets)
            for chunk in ragged.bounded_slices(np.diff(offsets), _TOKENS_PER_BATCH):
                bounds = offsets[chunk.start : chunk.stop + 1]
                counts += broadcast_hmm.value.expected_counts(
                    symbols[bounds[0] : bounds[-1]], bounds - bounds[0]
                )
        events = np.flatnonzero(counts.any(axis=0))
        yield {"event": events} | dict(zip(state_cols, counts[:, events]))

    schema = ", ".join(
        ["event int", *(f"{state_col} double" for state_col in state_cols)]
    )
    sums = (
        map_batches(sequences, compute_partition_counts, schema)
        .groupBy("event")
        .sum(*state_cols)
        .toArrow()
    )
    broadcast_hmm.destroy()
    counts = np.zeros(shape)
    counts[:, sums["event"].to_numpy()] = [
        column.to_numpy() for column in sums.columns[1:]
    ]
    return counts


def _segment_offsets(offsets: np.ndarray) -> np.ndarray:
    """Return offsets that also split each row after every ``TRAINING_SEGMENT_LENGTH`` values."""
    n_segments = -(-np.diff(offsets) // TRAINING_SEGMENT_LENGTH)
    relative_starts = (
        ragged.concat_ranges(np.zeros_like(n_segments), n_segments)
        * TRAINING_SEGMENT_LENGTH
    )
    return np.append(np.repeat(offsets[:-1], n_segments) + relative_starts, offsets[-1])
