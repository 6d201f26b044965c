"""Score toxicity using fuzzy lexicon matching, with context to distinguish quotation from abuse."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count_if,
    desc,
    explode,
    left,
    length,
    lit,
    log,
    substr,
    when,
)

from loanloom.llm.common import ragged
from loanloom.llm.common.batches import (
    Batches,
    Columns,
    map_batches,
    make_text_udf,
    slice_text_batches,
)
from loanloom.llm.common.frames import sample_per_class, with_struct_fields
from loanloom.llm.common.logistic import fit_logistic, sigmoid
from loanloom.llm.common.shingles import shingle_sets
from loanloom.llm.common.words import TokenizedTexts, ascii_except, split_words
from loanloom.llm.kernels.abuse_context import WINDOW_BYTES, context_weight
from loanloom.llm.kernels.lexicon import NO_TERM, STEM_WILDCARD, FuzzyLexicon
from loanloom.sources.scratch import materialize, scratch_scope

# Maps leetspeak characters to the letters they replace.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
MAX_TERM_LENGTH = 32
MAX_INNOCENT_WORDS = 100_000
STEM_LENGTHS = range(3, 11)
# A stem needs this many distinct continuations, to rule out prefixes of a single word.
MIN_STEM_BRANCHES = 3
# Toxic-to-clean frequency ratio: the minimum for a term and the maximum for an allowlisted word.
MIN_TERM_RATIO, MAX_INNOCENT_RATIO = 20, 4
# Minimum log-likelihood ratio for a term to be considered statistically significant.
MIN_SIGNIFICANCE_SCORE = 9
EDIT_WEIGHT = 0.85
# Feature weights before fitting to labels: about one insult per 70 words is classified as toxic.
PRIOR_WEIGHTS = (-4.0, 1.0, 4.0)
_SEPARATORS = ascii_except(f"{ascii_lowercase}{digits}@$*!")


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words, strip surrounding non-alphanumeric characters, and decode leetspeak."""
    words = pc.replace_substring_regex(
        pc.utf8_lower(words), r"^[^\pL\pN]+|[^\pL\pN]+$", ""
    )
    for leet_char, letter in LEETSPEAK_MAP.items():
        words = pc.replace_substring(words, leet_char, letter)
    return words


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression weights that map match features to a probability.

    ``innocent`` is an allowlist of words that never match. ``crowding`` holds each term's number
    of false-positive words seen only once. This estimates how many unseen false positives to
    expect, so it is used to down-weight the term's fuzzy matches.
    """

    terms: tuple[str, ...]
    crowding: tuple[int, ...]
    innocent: frozenset[str] = frozenset()
    weights: tuple[float, ...] = PRIOR_WEIGHTS

    @classmethod
    def from_terms(cls, terms: Iterable[str]) -> "ToxicityModel":
        """Build a model from terms alone, without labels. A term ending in ``*`` is a stem."""
        raw_terms = list(terms)
        term_pairs = zip(
            normalize_words(pa.array(raw_terms, pa.string())).to_pylist(), raw_terms
        )
        normalized_terms = (
            word + STEM_WILDCARD * term.endswith(STEM_WILDCARD)
            for word, term in term_pairs
            if word
        )
        distinct_terms = tuple(dict.fromkeys(normalized_terms))
        return cls(distinct_terms, (0,) * len(distinct_terms))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5) and ``n_matches``.

        Uses only the text column and requires no shuffle. A null or empty text gets the same
        score as any text with no matches.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_texts(texts: pa.Array) -> pa.Array:
            features, n_matches = broadcast_model.value.features(texts)
            score = sigmoid(features @ broadcast_model.value.weights)
            return ragged.to_struct_array(
                score=score, predicted=score >= 0.5, n_matches=n_matches
            )

        result_type = "struct<score: double, predicted: int, n_matches: long>"
        return with_struct_fields(docs, make_text_udf(score_texts, result_type)("text"))

    @cached_property
    def lexicon(self) -> FuzzyLexicon:
        """The fuzzy matching automaton for the terms, expanded lazily during matching."""
        return FuzzyLexicon(self.terms)

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's features (intercept, log match weight, log density) and match count."""
        words = split_words(texts, _SEPARATORS, lower=True)
        vocabulary, codes = words.coded()
        strengths = self._strengths(normalize_words(vocabulary))
        positions = np.flatnonzero((strengths > 0)[codes])
        match_weights = strengths[codes[positions]] * np.fromiter(
            _context_weights(words, positions), float
        )
        offsets = np.searchsorted(positions, words.offsets)
        total_weight = ragged.row_sums(match_weights, offsets)
        density = 100 * total_weight / (words.counts + 25)
        features = np.column_stack(
            [np.ones(len(texts)), np.log1p(total_weight), np.log1p(density)]
        )
        return features, np.diff(offsets)

    def _strengths(self, words: pa.Array) -> np.ndarray:
        term_ids, edits = self.lexicon.match(words)
        match_idx = np.flatnonzero(term_ids != NO_TERM)
        match_idx = match_idx[
            [word not in self.innocent for word in words.take(match_idx).to_pylist()]
        ]
        fuzzy_penalty = 1 + np.array(self.crowding)[term_ids[match_idx]] * (
            edits[match_idx] > 0
        )
        strengths = np.zeros(len(words))
        strengths[match_idx] = EDIT_WEIGHT ** edits[match_idx] / fuzzy_penalty
        return strengths


def _context_weights(words: TokenizedTexts, positions: np.ndarray) -> Iterator[float]:
    row_ids = ragged.positions_to_row_ids(words.offsets, positions)
    starts = words.starts
    ends = words.ends
    context_starts = np.maximum(
        starts[positions] - WINDOW_BYTES, words.text_starts[row_ids]
    )
    context_ends = np.minimum(
        ends[positions] + WINDOW_BYTES, words.text_starts[row_ids + 1]
    )
    for bounds in np.column_stack(
        [context_starts, starts[positions], ends[positions], context_ends]
    ).tolist():
        parts = (words.source[start:end] for start, end in pairwise(bounds))
        yield context_weight(*(part.decode(errors="ignore") for part in parts))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Iterable[str] = (),
    rows_per_class: int = 10_000,
    max_terms: int = 1_000,
) -> ToxicityModel:
    """Train a model on at most ``rows_per_class`` documents from each class (toxic and clean).

    ``labels`` has columns ``doc_id`` and ``toxic``. Rows with a null or a label other than 0 or 1
    are ignored, an id with both labels is treated as toxic, and texts are approximately
    deduplicated. The lexicon consists of ``seed_terms`` plus the ``max_terms`` words and stems most
    strongly associated with toxic texts. If either class has no examples, the model falls back to
    the seed terms and prior weights.
    """
    model = ToxicityModel.from_terms(seed_terms)
    with scratch_scope():
        valid_labels = labels.filter(
            col("doc_id").isNotNull() & col("toxic").isin(0, 1)
        )
        doc_labels = materialize(
            valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        )
        class_counts = dict(doc_labels.groupBy("toxic").count().collect())
        if len(class_counts) < 2:
            return model
        sampled_labels = sample_per_class(
            doc_labels, "toxic", class_counts, rows_per_class
        )
        examples = materialize(
            _build_training_examples(docs, broadcast(sampled_labels))
        )
        doc_freqs = materialize(_count_document_frequencies(examples))
        toxic_total, clean_total = doc_freqs.agg(F.sum("toxic"), F.sum("clean")).first()
        if not (toxic_total and clean_total):
            return model
        model = model.from_terms(
            [
                *model.terms,
                *_learn_terms(doc_freqs, toxic_total / clean_total, max_terms),
            ]
        )
        return _fit_weights(
            _with_false_positive_words(model, doc_freqs, toxic_total / clean_total),
            examples,
        )


def _build_training_examples(docs: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Select one text per sampled id, then deduplicate each class by minimum shingle hash.

    Otherwise every word of a toxic text with many near duplicates would look like a toxic term.
    """

    def compute_min_hash(texts: pa.Array) -> pa.Array:
        return pa.array([shingles[:1].sum() for shingles in shingle_sets(texts, 5)])

    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    texts = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    min_hash = make_text_udf(compute_min_hash, "long")("text").alias("kin")
    return (
        texts.select("*", min_hash)
        .groupBy("kin", "toxic")
        .agg(F.max("text").alias("text"))
    )


def _count_document_frequencies(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` texts that contain each ``word``."""

    def count_texts(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            words = split_words(batch["text"], _SEPARATORS, lower=True)
            vocabulary, codes = words.coded()
            normalized = normalize_words(vocabulary).dictionary_encode()
            vocab_size = len(normalized.dictionary)
            row_word_keys = (
                ragged.offsets_to_row_ids(words.offsets) * vocab_size
                + normalized.indices.to_numpy()[codes]
            )
            row_ids, codes = np.divmod(ragged.distinct(row_word_keys), vocab_size)
            is_toxic = batch["toxic"].to_numpy()[row_ids] == 1
            yield {
                "word": normalized.dictionary,
                "toxic": np.bincount(codes[is_toxic], minlength=vocab_size),
                "clean": np.bincount(codes[~is_toxic], minlength=vocab_size),
            }

    counts = map_batches(examples, count_texts, "word string, toxic long, clean long")
    counts = counts.filter(length("word").between(1, MAX_TERM_LENGTH))
    return counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _toxic_frequency_ratio(base_odds: float) -> Column:
    """Return a row's smoothed toxic-to-clean ratio, relative to the odds across all words."""
    return col("toxic") / (col("clean") + 0.5) / base_odds


def _learn_terms(doc_freqs: DataFrame, base_odds: float, max_terms: int) -> list[str]:
    toxic, clean = col("toxic"), col("clean")
    next_char = when(toxic > 0, substr("word", col("length") + 1, lit(1)))
    stems = (
        doc_freqs.withColumn("length", explode(lit(list(STEM_LENGTHS))))
        .filter(col("length") <= length("word"))
        .groupBy(
            concat(left("word", "length"), lit(STEM_WILDCARD)).alias("stem"), next_char
        )
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .groupBy("stem")
        .agg(F.sum(toxic), F.sum(clean), count_if(toxic > 0).alias("branches"))
        .filter(col("branches") >= MIN_STEM_BRANCHES)
        .drop("branches")
    )

    def compute_class_llr(count: Column, prior: float) -> Column:
        return when(count > 0, count * log(count / (toxic + clean) / prior)).otherwise(
            0
        )

    significance = compute_class_llr(
        toxic, base_odds / (1 + base_odds)
    ) + compute_class_llr(clean, 1 / (1 + base_odds))
    is_term = (_toxic_frequency_ratio(base_odds) >= MIN_TERM_RATIO) & (
        significance >= MIN_SIGNIFICANCE_SCORE
    )
    candidates = doc_freqs.union(stems).filter(is_term)
    return [
        row.word
        for row in candidates.orderBy(significance.desc(), "word").take(max_terms)
    ]


def _with_false_positive_words(
    model: ToxicityModel, doc_freqs: DataFrame, base_odds: float
) -> ToxicityModel:
    """Find false positives in clean texts and add the resulting allowlist and fuzzy penalties."""
    terms = model.terms

    def match_words(batches: Batches) -> Iterator[Columns]:
        lexicon = FuzzyLexicon(terms)
        for batch in batches:
            term_ids, _ = lexicon.match(batch["word"])
            yield {"word": batch["word"], "n": batch["clean"], "term": term_ids}

    clean_words = doc_freqs.filter(
        (col("clean") > 0) & (_toxic_frequency_ratio(base_odds) < MAX_INNOCENT_RATIO)
    )
    false_positives = map_batches(
        clean_words, match_words, "word string, n long, term int"
    )
    false_positives = materialize(
        false_positives.filter((col("term") != NO_TERM) & ~col("word").isin(*terms))
    )
    singletons_by_term = dict(
        false_positives.filter("n = 1").groupBy("term").count().collect()
    )
    allowlist_rows = (
        false_positives.filter("n > 1")
        .orderBy(desc("n"), "word")
        .take(MAX_INNOCENT_WORDS)
    )
    singleton_counts = tuple(
        singletons_by_term.get(term_id, 0) for term_id in range(len(terms))
    )
    return replace(
        model,
        crowding=singleton_counts,
        innocent=frozenset(row.word for row in allowlist_rows),
    )


def _fit_weights(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)

    def extract_features(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            features, _ = broadcast_model.value.features(batch["text"])
            yield {"toxic": batch["toxic"], "features": list(features)}

    feature_table = map_batches(
        examples, extract_features, "toxic int, features array<double>"
    ).toArrow()
    features = (
        pc.list_flatten(feature_table["features"])
        .to_numpy()
        .reshape(-1, len(PRIOR_WEIGHTS))
    )
    weights = fit_logistic(
        features, feature_table["toxic"].to_numpy() == 1, np.array(PRIOR_WEIGHTS)
    )
    return replace(model, weights=tuple(weights.tolist()))
