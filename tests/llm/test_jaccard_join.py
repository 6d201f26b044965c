import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loanloom.llm import family_index, family_table, jaccard_join
from loanloom.llm.common import frames
from loanloom.llm.jaccard_join import (
    SimilaritySettings,
    drop_near_duplicates,
    link_documents,
)
from loanloom.llm.kernels.families import Family
from tests.comparing import assert_rows
from tests.llm.made_up_texts import (
    DOCUMENT_SCHEMA,
    apply_random_edits,
    lower,
    make_edge_case_rows,
    generate_words,
    words_of,
)

SETS = st.lists(st.sets(st.integers(-6, 6), min_size=1), min_size=1, max_size=5)


def jaccard_join_brute_force(
    rows: list[tuple], similarity: SimilaritySettings = SimilaritySettings()
) -> list[tuple]:
    def build_shingles(words: list[str]) -> set:
        starts = range(max(len(words) - similarity.shingle + 1, bool(words)))
        return {" ".join(words[start : start + similarity.shingle]) for start in starts}

    def meets_threshold(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)

    threshold = similarity.fraction
    shingle_sets = [build_shingles(words_of(lower(text))) for _, text in rows]
    neighbors = [
        {j for j, right in enumerate(shingle_sets) if meets_threshold(left, right)}
        for left in shingle_sets
    ]
    result = []
    for i, (doc_id, _) in enumerate(rows):
        visited = frontier = {i}
        while (
            frontier := set().union(*(neighbors[node] for node in frontier)) - visited
        ):
            visited = visited | frontier
        member_ids = {rows[node][0] for node in visited} - {None}
        result.append(
            (
                doc_id,
                len(shingle_sets[i]),
                min(member_ids, default=None),
                len(neighbors[i] - {i}),
            )
        )
    return result


def corpus(seed: int) -> list[tuple]:
    """Generate near-duplicate clusters, chains of cumulative edits, and texts built from shared lines."""
    rng = random.Random(seed)
    texts = []
    for length, num_copies in [(8, 10), (40, 30), (90, 120)]:
        original = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(4))
            for _ in range(num_copies)
        ]
        for _ in range(25):
            texts.append(apply_random_edits(rng, texts[-1] + ["on"], 1))
    lines = [generate_words(rng, length) for length in (1, 3, 5, 9, 14, 30)]
    texts += [sum(rng.choices(lines, k=rng.randint(1, 4)), []) for _ in range(100)]
    return list(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))


def family(token_sets: list[set]) -> Family:
    return Family.of([np.array(sorted(tokens)) for tokens in token_sets])


@given(SETS, SETS)
def test_overlaps_match_set_intersection_sizes(left_sets, right_sets):
    left_family = family(left_sets)
    assert left_family.overlaps(family(right_sets)).tolist() == [
        [len(a & b) for b in right_sets] for a in left_sets
    ]
    assert left_family.overlaps(left_family).tolist() == [
        [len(a & b) for b in left_sets] for a in left_sets
    ]


@given(SETS, SETS, st.sampled_from([Fraction(1, 2), Fraction(3, 4), Fraction(1)]))
def test_prefix_filter_has_no_false_negatives(left_sets, right_sets, threshold):
    shared_tokens = np.array(
        sorted(set().union(*left_sets) & set().union(*right_sets), key=abs), int
    )
    left_index, right_index = (
        {
            token: bounds
            for token, *bounds in zip(
                *family(token_sets).prefix_entries(shared_tokens, threshold)
            )
        }
        for token_sets in (left_sets, right_sets)
    )
    entry_pairs = [
        (left_index[token], right_index[token])
        for token in left_index.keys() & right_index.keys()
    ]
    is_candidate = any(a[0] <= b[1] and b[0] <= a[1] for a, b in entry_pairs)
    assert (
        is_candidate or not family(left_sets).links(family(right_sets), threshold).any()
    )


@pytest.mark.parametrize(
    "similarity", [SimilaritySettings(), SimilaritySettings(2, 0.55)]
)
def test_links_and_components_match_brute_force(table, similarity):
    rows = corpus(0)
    assert_rows(
        link_documents(table(DOCUMENT_SCHEMA, rows), similarity),
        jaccard_join_brute_force(rows, similarity),
    )


def test_small_tiles_and_blocks_with_shuffle_joins_preserve_all_links(
    table, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(family_table, "TILE_SHINGLES", 500)
    monkeypatch.setattr(family_index, "MAX_BLOCK_ENTRIES", 3)
    rows = corpus(1)
    assert_rows(
        link_documents(table(DOCUMENT_SCHEMA, rows)), jaccard_join_brute_force(rows)
    )


def test_large_near_duplicate_cluster_is_linked_without_candidate_pairs(
    table, monkeypatch
):
    pair_counts = []

    def candidate_pairs_spy(*args):
        pairs_df = family_index.candidate_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(jaccard_join, "candidate_pairs", candidate_pairs_spy)
    template = " ".join(f"w{n}" for n in range(60))
    docs_df = table(
        DOCUMENT_SCHEMA, [(n, f"{template} page{n % 4000}") for n in range(5000)]
    )
    assert_rows(link_documents(docs_df), [(n, 57, 0, 4999) for n in range(5000)])
    assert pair_counts == [0]


def test_similarity_threshold_is_inclusive(table):
    rows = list(
        enumerate(["a b c d e f g h", "A b c d e f g", "a b c d e f", "a b", "A\tB"], 1)
    )
    expected = [(1, 4, 1, 1), (2, 3, 1, 1), (3, 2, 3, 0), (4, 1, 4, 1), (5, 1, 4, 1)]
    assert_rows(link_documents(table(DOCUMENT_SCHEMA, rows)), expected)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert_rows(
        link_documents(odd_docs), jaccard_join_brute_force(make_edge_case_rows())
    )
    assert_rows(link_documents(no_docs), [])


def test_deduplication_keeps_one_row_per_group(odd_docs):
    rows = make_edge_case_rows()
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"), rows[:4] + rows[5:6] + rows[7:]
    )
