"""Synthetic test data: random text, near-duplicates and edge-case rows."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

DOCUMENT_SCHEMA = "doc_id long, text string"
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne su tra vé on"
) -> list:
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_words(rng, rng.randint(0, 1))
    return words


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls, blanks, duplicate rows and IDs, unusual characters and long texts."""
    rng = random.Random(0)
    passage, other_passage = (" ".join(generate_words(rng, 40)) for _ in range(2))
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, passage),
        (4, passage),
        (4, other_passage),
        (None, passage),
        (None, None),
        (-(2**63), "İ \x00 \U0001f600\u00a0x\u2028y <|endoftext|>"),
        (2**63 - 1, f"{other_passage.upper()} {passage}"),
        (5, " ".join(generate_words(rng, 450_000))),
        (6, "x" * 50_000 + " la" * 20_000),
    ]
