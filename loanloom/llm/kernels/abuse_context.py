"""Weight abusive words by context: quoted, reported or directed at someone."""

import re

WINDOW_BYTES = 80
QUOTED, REPORTED, ADDRESSED = 0.25, 0.3, 1.5

# Reported-speech and second-person cue words in English, German, French and Spanish.
_REPORTED_SPEECH_WORDS = (
    "said says say saying called calls calling wrote writes quoted quote word term slur insult",
    "sagte sagt nannte genannt schrieb wort",
    "dit disait appelé traité écrit mot",
    "dijo dice llamó llamado escribió palabra",
)
_SECOND_PERSON_WORDS = (
    "you your yourself",
    "bist dich dein seid",
    "tu toi vous",
    "eres tú usted",
)


def _build_word_pattern(word_lists: tuple[str, ...]) -> str:
    return rf"\b(?:{'|'.join(' '.join(word_lists).split())})\b"


# A cue only applies if it is within a few words and in the same sentence.
_NEARBY_PATTERN = r"(?:[^\w.!?\n]++\w++){0,4}[^\w.!?\n]*"
_REPORTED_BEFORE = re.compile(
    rf"{_build_word_pattern(_REPORTED_SPEECH_WORDS)}{_NEARBY_PATTERN}\Z"
)
_ADDRESSED_BEFORE = re.compile(
    rf"{_build_word_pattern(_SECOND_PERSON_WORDS)}{_NEARBY_PATTERN}\Z"
)
_ADDRESSED_AFTER = re.compile(
    rf"{_NEARBY_PATTERN}{_build_word_pattern(_SECOND_PERSON_WORDS)}"
)
_SURROUNDING_PUNCTUATION = re.compile(r"(\W*+)(?:.*\w)?(\W*)")
_QUOTE_OPEN = re.compile(r"""(?:(?<!\S)["'](?!\s)|[“„«‘])[^"“”»\n]*\Z""")
_QUOTE_CLOSED = re.compile(r"""[^"„«\n]*?(?:(?<!\s)["'’“](?!\w)|[”»])""")


def context_weight(before: str, word: str, after: str) -> float:
    """Return an abusive word's weight given its lowercase context, or 1 if no cue is found."""
    leading, trailing = _SURROUNDING_PUNCTUATION.fullmatch(word).groups()
    before, after = before + leading, trailing + after
    weight = 1.0
    if _QUOTE_CLOSED.match(after) and _QUOTE_OPEN.search(before):
        weight *= QUOTED
    if _REPORTED_BEFORE.search(before):
        weight *= REPORTED
    if weight == 1 and (
        _ADDRESSED_BEFORE.search(before) or _ADDRESSED_AFTER.match(after)
    ):
        return ADDRESSED
    return weight
