"""Language identification using error-correcting output codes over character n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loanloom.llm.common import ragged
from loanloom.llm.common.batches import (
    Batches,
    Columns,
    map_batches,
    make_text_udf,
    slice_text_batches,
)
from loanloom.llm.common.frames import sample_per_class, with_struct_fields
from loanloom.llm.common.hashing import BASE
from loanloom.llm.common.words import ascii_except, code_points, split_words
from loanloom.llm.kernels.output_codes import Decoder, build_codebook

UNDETERMINED = "und"
MAX_LANGUAGES = 256
LONGEST_GRAM = 5
FEATURE_BITS = 17
FEATURES = 1 << FEATURE_BITS
_SEPARATORS = ascii_except(ascii_lowercase)
# Pseudocount of zero-weight words added when averaging, which shrinks the scores of short texts.
_NEUTRAL_WORDS = 5
# Weight of the all-language background distribution used to smooth n-gram frequencies.
_BORROWED = 0.02
_VALUES_PER_BATCH = 4 << 20


@dataclass(frozen=True)
class LanguageIdentifier:
    """A model with one codeword per language and one linear classifier over hashed n-grams per bit.

    ``MAX_LANGUAGES`` keeps the whole model under 40 MB.
    """

    languages: tuple[str, ...]
    weights: np.ndarray | None = None
    decoder: Decoder | None = None

    def identify(self, docs: DataFrame, min_margin: float = 0.5) -> DataFrame:
        """Add ``lang_pred`` (nearest language), ``score`` (its probability) and ``ambiguous``.

        A text is ``ambiguous`` if its margin over the runner-up is below ``min_margin`` times the
        predicted language's mean margin, as is common for mixed-language or very short texts.

        Uses only the ``text`` column and requires no shuffle. Texts that are null or contain no
        letters are ``UNDETERMINED`` and ambiguous with score 0, as are all texts if the model has
        no languages.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def identify_texts(texts: pa.Array) -> pa.Array:
            languages, probs, margins = broadcast_model.value.decode(texts)
            has_letters = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            return ragged.to_struct_array(
                lang_pred=pc.if_else(has_letters, languages, UNDETERMINED),
                score=pc.if_else(has_letters, probs, 0.0),
                ambiguous=pc.if_else(has_letters, margins < min_margin, True),
            )

        result_type = "struct<lang_pred: string, score: double, ambiguous: boolean>"
        return with_struct_fields(
            docs, make_text_udf(identify_texts, result_type)("text")
        )

    def decode(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return each text's language, probability, and margin relative to that language's mean."""
        if self.decoder is None:
            confidence = np.full(len(texts), float(len(self.languages)))
            return (
                pa.repeat((*self.languages, UNDETERMINED)[0], len(texts)),
                confidence,
                confidence,
            )
        lang_ids, probs, margins = self.decoder(
            _compute_bit_scores(texts, self.weights)
        )
        return pa.array(self.languages).take(lang_ids), probs, margins


def train_language_identifier(
    docs: DataFrame, calibration_rows: int = 1000
) -> LanguageIdentifier:
    """Train a model on the ``text`` and ``lang`` columns, ignoring rows where either is null.

    Each bit's weights are log-ratios of n-gram frequencies between its two groups of languages,
    counted over all rows. Its slope, bias and reliabilities are fitted on at most
    ``calibration_rows`` texts per language. Ties are broken by language name. Raises
    ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labeled_df = docs.select("lang", "text").dropna()
    lang_counts = dict(labeled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = tuple(sorted(lang_counts))
    if len(languages) < 2:
        return LanguageIdentifier(languages)

    codebook = build_codebook(len(languages))
    weights = _compute_bit_weights(_count_ngrams(labeled_df, languages), codebook)
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)

    def score_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            scores = _compute_bit_scores(batch["text"], broadcast_weights.value)
            yield {
                "lang": pc.index_in(batch["lang"], pa.array(languages)),
                "bits": list(scores),
            }

    sample = sample_per_class(labeled_df, "lang", lang_counts, calibration_rows)
    sample = map_batches(
        sample, score_batches, "lang int, bits array<double>"
    ).toArrow()
    scores = pc.list_flatten(sample["bits"]).to_numpy().reshape(-1, codebook.shape[1])
    decoder = Decoder.fit(codebook, scores, sample["lang"].to_numpy())
    return LanguageIdentifier(languages, weights, decoder)


def _extract_ngram_features(
    vocabulary: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ragged hashed features of the space-padded words for each n-gram length."""
    space, empty = (pa.scalar(text, pa.large_string()) for text in (" ", ""))
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(vocabulary), space, empty)
    char_codes, offsets = code_points(padded)
    hashes = np.ones(len(char_codes) + 1, np.uint64)
    for length in range(1, LONGEST_GRAM + 1):
        hashes = (hashes[:-1] + char_codes[length - 1 :]) * np.uint64(BASE)
        features = hashes[ragged.window_starts(offsets, length)] >> (64 - FEATURE_BITS)
        counts = np.maximum(np.diff(offsets) - length + 1, 0)
        yield features.view(np.int64), ragged.lengths_to_offsets(counts)


def _sum_table_rows(
    table: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``table`` selected by each ragged row of ``indices``."""
    sums = np.empty((len(offsets) - 1, table.shape[1]), table.dtype)
    for chunk in ragged.bounded_slices(
        np.diff(offsets), _VALUES_PER_BATCH // (table.shape[1] + 1)
    ):
        bounds = offsets[chunk.start : chunk.stop + 1]
        sums[chunk] = ragged.row_sums(
            table.take(indices[bounds[0] : bounds[-1]], axis=0), bounds - bounds[0]
        )
    return sums


def _compute_bit_scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Score each text per bit as the smoothed mean of its words' summed n-gram weights."""
    words = split_words(texts, _SEPARATORS, lower=True)
    vocabulary, word_ids = words.coded()
    word_scores = sum(
        _sum_table_rows(weights, *ngrams)
        for ngrams in _extract_ngram_features(vocabulary)
    )
    return (
        _sum_table_rows(word_scores, word_ids, words.offsets)
        / (words.counts + _NEUTRAL_WORDS)[:, None]
    )


def _count_ngrams(labeled_df: DataFrame, languages: tuple[str, ...]) -> np.ndarray:
    def count_partition(batches: Batches) -> Iterator[Columns]:
        counts = defaultdict(lambda: np.zeros(FEATURES, np.float32))
        for batch in slice_text_batches(batches):
            lang_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for lang_id in np.unique(lang_ids):
                texts = batch["text"].filter(lang_ids == lang_id)
                vocabulary, word_ids = split_words(
                    texts, _SEPARATORS, lower=True
                ).coded()
                word_counts = np.bincount(word_ids)
                for features, offsets in _extract_ngram_features(vocabulary):
                    weights = word_counts.repeat(np.diff(offsets))
                    counts[lang_id] += np.bincount(features, weights, FEATURES)
        for lang_id, feature_counts in counts.items():
            features = np.flatnonzero(feature_counts)
            yield {"cell": lang_id * FEATURES + features, "n": feature_counts[features]}

    totals = (
        map_batches(labeled_df, count_partition, "cell int, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(len(languages) * FEATURES, np.float32)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts.reshape(len(languages), FEATURES)


def _compute_bit_weights(counts: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Compute each n-gram's log-likelihood ratio between the two language groups of each bit.

    Each group is represented by the language in which the n-gram is most frequent, since a text
    comes from one of the group's languages rather than a mixture of them.
    """
    freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_freqs = np.log(
        freqs + _BORROWED * freqs.mean(axis=0) + 1 / (counts.sum() + FEATURES)
    )
    log_ratios = [
        log_freqs[bits > 0].max(axis=0) - log_freqs[bits < 0].max(axis=0)
        for bits in codebook.T
    ]
    return np.column_stack(log_ratios).astype(np.float32) / LONGEST_GRAM
