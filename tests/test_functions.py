import hashlib
from math import nan

from loanloom.functions.draws import hash_uniform
from loanloom.functions.payments import is_missed_payment
from loanloom.functions.values import named


def values(df, expression):
    return [row[0] for row in df.select(expression).collect()]


def test_payment_is_missed_only_when_known_late_or_underpaid(table):
    cases = {
        (-10, -10, 5.0, 5.0): False,
        (-10, -9, 5.0, 5.0): True,
        (-10, -11, 5.0, 4.0): True,
        (-10, None, 5.0, None): False,
        (-10, None, 5.0, 4.0): True,
        (-10, -10, nan, 4.0): False,
        (-10, -10, 5.0, nan): False,
    }
    payments_df = table("due_day int, paid_day int, due double, paid double", cases)
    assert values(payments_df, is_missed_payment(*payments_df.columns)) == list(
        cases.values()
    )


def test_hash_uniform_uses_md5_digest_prefix(table):
    ids = [0, -7, 2**62]
    digests = [hashlib.md5(f"split:3:{row_id}".encode()).hexdigest() for row_id in ids]
    expected = [int(digest[:8], 16) / 2**32 for digest in digests]
    assert values(table("id bigint", ids), hash_uniform("split", 3, "id")) == expected


def test_resolves_column_names_with_dots_and_backticks(table):
    assert values(table("x int", [1]).toDF("a.b`c"), named("a.b`c")) == [1]
