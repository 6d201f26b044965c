"""Statistical tests of whether strings are uniformly random over an encoding's alphabet."""

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanloom.llm.common import ragged


@dataclass(frozen=True)
class Encoding:
    """An alphabet split into character classes. The runs test compares the first with the rest.

    ``needs`` is a regex a string must also match, used to require a digit for base32 and base36.
    Plain words are therefore inferred as base62, where their lack of uppercase letters and digits
    marks them as non-random.
    """

    name: str
    classes: tuple[str, ...]
    needs: str = ""

    @property
    def alphabet(self) -> str:
        """All characters in the encoding. A character's index is its numeric value."""
        return "".join(self.classes)


# Ordered from smallest to largest alphabet; a string is assigned the first matching encoding.
ENCODINGS = (
    Encoding("decimal", ("01234", "56789")),
    Encoding("hex", (digits, "abcdef")),
    Encoding("upper_hex", (digits, "ABCDEF")),
    Encoding("base32", (ascii_uppercase, "234567"), needs="[0-9]"),
    Encoding("base36", (ascii_lowercase, digits), needs="[0-9]"),
    Encoding("upper_base36", (ascii_uppercase, digits), needs="[0-9]"),
    Encoding("base62", (ascii_lowercase, ascii_uppercase, digits)),
    Encoding("base64", (ascii_lowercase, ascii_uppercase, digits + "+/")),
    Encoding("base64url", (ascii_lowercase, ascii_uppercase, digits + "_-")),
)
NO_ENCODING = -1

_erfc = np.vectorize(math.erfc, otypes=[float])


def infer_encodings(strings: pa.Array) -> np.ndarray:
    """Return each string's encoding as an index into ``ENCODINGS``, or ``NO_ENCODING``."""
    encoding_ids = np.full(len(strings), NO_ENCODING)
    for encoding_id, encoding in reversed(list(enumerate(ENCODINGS))):
        in_alphabet = pc.match_substring_regex(strings, f"^[{encoding.alphabet}]+$")
        matches = pc.and_(
            in_alphabet, pc.match_substring_regex(strings, encoding.needs)
        )
        encoding_ids[matches.to_numpy(zero_copy_only=False)] = encoding_id
    return encoding_ids


def run_randomness_tests(
    strings: pa.Array, encoding: Encoding
) -> dict[str, np.ndarray]:
    """Return per-string p-values by test name. Small values indicate non-random structure.

    Strings must have at least two characters.
    """
    data, offsets = ragged.from_binary_array(strings, np.uint8)
    alphabet_size = len(encoding.alphabet)
    byte_to_value = np.zeros(256, np.int64)
    byte_to_value[list(encoding.alphabet.encode())] = np.arange(alphabet_size)
    values = byte_to_value[data]
    class_sizes = np.array([len(characters) for characters in encoding.classes])
    class_ids = np.repeat(np.arange(len(class_sizes)), class_sizes)[values]
    return {
        "uniform_characters": _chi_squared_test(
            values, offsets, np.full(alphabet_size, 1 / alphabet_size)
        ),
        "uniform_classes": _chi_squared_test(
            class_ids, offsets, class_sizes / alphabet_size
        ),
        "runs": _runs_test(class_ids == 0, offsets, class_sizes[0] / alphabet_size),
        "serial_correlation": _serial_correlation_test(values, offsets, alphabet_size),
    }


def combined_p_values(strings: pa.Array, encoding_ids: np.ndarray) -> np.ndarray:
    """Combine each string's p-values with Fisher's method. Strings with no encoding get 0."""
    combined = np.zeros(len(strings))
    for encoding_id in np.unique(encoding_ids[encoding_ids != NO_ENCODING]):
        mask = encoding_ids == encoding_id
        p_values = np.array(
            list(
                run_randomness_tests(
                    strings.filter(mask), ENCODINGS[encoding_id]
                ).values()
            )
        )
        neg_log_sum = -np.log(np.maximum(p_values, 1e-300)).sum(axis=0)
        series = sum(neg_log_sum**k / math.factorial(k) for k in range(len(p_values)))
        combined[mask] = np.minimum(np.exp(-neg_log_sum) * series, 1)
    return combined


def _chi_squared_test(
    categories: np.ndarray, offsets: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Return Pearson's chi-squared p-values, using the Wilson-Hilferty tail approximation."""
    lengths = np.diff(offsets)
    keys, counts = np.unique(
        ragged.offsets_to_row_ids(offsets) * len(probs) + categories, return_counts=True
    )
    rows, categories = np.divmod(keys, len(probs))
    statistic = np.bincount(rows, counts**2 / probs[categories]) / lengths - lengths
    dof = len(probs) - 1
    variance = 2 / (9 * dof)
    return (
        _erfc((np.cbrt(statistic / dof) - 1 + variance) / math.sqrt(2 * variance)) / 2
    )


def _adjacent_pair_sums(pair_values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum adjacent-pair values per string, excluding pairs that cross a string boundary."""
    pair_values = np.append(pair_values, 0.0)
    pair_values[offsets[1:] - 1] = 0
    return ragged.row_sums(pair_values, offsets)


def _runs_test(
    in_class: np.ndarray, offsets: np.ndarray, class_prob: float
) -> np.ndarray:
    """Return two-sided p-values for each string's number of runs, assuming independent draws."""
    num_pairs = np.diff(offsets) - 1
    p_switch = 2 * class_prob * (1 - class_prob)
    variance = num_pairs * p_switch * (1 - p_switch) + (num_pairs - 1) * (
        p_switch - 2 * p_switch**2
    )
    deviation = (
        _adjacent_pair_sums(in_class[1:] != in_class[:-1], offsets)
        - num_pairs * p_switch
    )
    return _erfc(np.abs(deviation) / np.sqrt(2 * variance))


def _serial_correlation_test(
    values: np.ndarray, offsets: np.ndarray, alphabet_size: int
) -> np.ndarray:
    """Return two-sided p-values for the lag-1 autocorrelation of each string's character values."""
    z_scores = (values - (alphabet_size - 1) / 2) / math.sqrt(
        (alphabet_size**2 - 1) / 12
    )
    product_sums = _adjacent_pair_sums(z_scores[1:] * z_scores[:-1], offsets)
    return _erfc(np.abs(product_sums) / np.sqrt(2 * (np.diff(offsets) - 1)))
