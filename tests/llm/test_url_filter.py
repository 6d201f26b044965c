import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from loanloom.llm.kernels.digest_array import DigestArray
from loanloom.llm.url_filter import apply_url_rules
from tests.comparing import assert_rows

RULE_SCHEMA = "host string, path string, verdict string"
PARAMETRIZE_LOOKUP_MODES = pytest.mark.parametrize(
    "max_index_bytes", [1 << 20, 0], ids=["mapped", "joined"]
)


def test_lookup_resolves_digest_collisions_by_key(tmp_path):
    part_paths = [tmp_path / "a.parquet", tmp_path / "b.parquet"]
    for part_path, digests, keys in zip(
        part_paths, ([-5, 3, 3], [3, 8]), ("abc", "de")
    ):
        arrow_table = pa.table(
            {"digest": digests, "key": [*keys], "value": [*keys.upper()]}
        )
        pq.write_table(arrow_table, part_path)
    actual = DigestArray.unpack(part_paths).look_up(
        np.array([3, 3, 3, 8, 9, -5]), pa.array([*"cdxeea"])
    )
    assert actual.tolist() == ["C", "D", None, "E", None, "A"]


@PARAMETRIZE_LOOKUP_MODES
def test_applies_longest_matching_rule(table, max_index_bytes):
    rng = random.Random(0)

    def generate_host_and_path(max_labels: int, max_path_chars: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "ba", "c", "é"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(rng.choices("xé/", k=rng.randint(0, max_path_chars)))

    rules = {
        generate_host_and_path(3, 3): rng.choice(["allow", "block"]) for _ in range(80)
    }
    expected = []
    for host, path in (generate_host_and_path(5, 5) for _ in range(500)):
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        longest_match = max(
            matching_rules, key=lambda r: (len("".join(r)), len(r[0])), default=None
        )
        url = f"http://{host}{path}?x=/#y"
        expected.append(
            (
                url,
                host,
                path,
                longest_match and "".join(longest_match),
                rules.get(longest_match, "allow"),
            )
        )
    pages_df = table("url string", [row[0] for row in expected])
    rules_df = table(RULE_SCHEMA, [(*rule, verdict) for rule, verdict in rules.items()])
    assert_rows(
        apply_url_rules(pages_df, rules_df, max_index_bytes=max_index_bytes), expected
    )


@PARAMETRIZE_LOOKUP_MODES
def test_handles_edge_case_urls_and_rules(table, max_index_bytes):
    rules = [("TEST", "/", "block"), ("test", "/", "allow"), ("b.test", None, "allow")]
    rules += [(None, "/", "block"), ("invalid", "/", None)]
    long_path = "/" + "x" * 200_000
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("a.test/x", "", "", None, "allow"),
        ("http://a.test", "a.test", "", None, "allow"),
        ("http://a.test", "a.test", "", None, "allow"),
        ("http://b.test#/", "b.test", "", "b.test", "allow"),
        ("http://a.test:80/", "a.test:80", "/", None, "allow"),
        ("http://contest/", "contest", "/", None, "allow"),
        ("http://a.invalid/", "a.invalid", "/", None, "allow"),
        ("x://É.TEST/A\nb://c?d", "É.test", "/A\nb://c", "test/", "block"),
        (f"://test{long_path}", "test", long_path, "test/", "block"),
    ]
    pages_df = table("url string", [row[0] for row in expected])
    pages_df = pages_df.withColumns(
        dict.fromkeys(["host", "path", "rule", "verdict", "key"], lit(0))
    )
    verdicts_df = apply_url_rules(
        pages_df, table(RULE_SCHEMA, rules), max_index_bytes=max_index_bytes
    )
    assert_rows(verdicts_df, [(*row, 0) for row in expected])
    empty_result_df = apply_url_rules(
        pages_df.limit(0), table(RULE_SCHEMA, rules), max_index_bytes=max_index_bytes
    )
    assert_rows(empty_result_df, [])


def test_applies_default_verdict_when_rules_are_empty(table):
    verdicts_df = apply_url_rules(
        table("url string", ["a://b/c"]), table(RULE_SCHEMA, []), unlisted="block"
    )
    assert_rows(verdicts_df, [("a://b/c", "b", "/c", None, "block")])
