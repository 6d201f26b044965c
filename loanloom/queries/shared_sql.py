"""DuckDB SQL fragments shared across queries."""

IS_LATE = "coalesce(days_entry_payment > days_instalment, false)"
IS_UNDERPAID = "coalesce(amt_instalment > amt_payment AND amt_instalment::TEXT NOT LIKE '%nan', false)"
COUNT_MISSED = f"count(*) FILTER ({IS_LATE} OR {IS_UNDERPAID})"

CONFUSION_COUNTS = """
    count(*) AS n_rows,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn"""
F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"

# Parse feature names from the drop log: split on single quotes and keep every second token,
# provided it has a closing quote.
DROPPED_NAMES_CTE = """
dropped_names AS (
    SELECT line_id, classifier, piece_no, trim(piece, ' ') AS feature
    FROM (SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS piece_no
          FROM (SELECT *, string_split(line_text, chr(39)) AS pieces FROM drop_log))
    WHERE piece_no % 2 = 0 AND piece_no < len(pieces) AND trim(piece, ' ') <> '')"""

PAYMENT_TYPES = {
    "sk_id_prev": "BIGINT",
    "sk_id_curr": "BIGINT",
    "num_instalment_version": "INTEGER",
    "num_instalment_number": "INTEGER",
    "days_instalment": "INTEGER",
    "days_entry_payment": "INTEGER",
    "amt_instalment": "DOUBLE",
    "amt_payment": "DOUBLE",
}
IS_EMPTY_OR_HEADER = f"line_text IN ('', '{','.join(PAYMENT_TYPES)}')"


def known(column: str) -> str:
    """Build an expression that converts NaN to null.

    Avoids isnan, which DuckDB may constant-fold to false based on Parquet statistics.
    """
    return f"CASE WHEN {column}::TEXT NOT LIKE '%nan' THEN {column} END"


def mode(expr: str) -> str:
    """Build a mode aggregate that breaks ties by choosing the smallest value."""
    return f"mode({expr} ORDER BY {expr})"


def draw(salt: str) -> str:
    """Build an expression that hashes the applicant ID to a uniform value in [0, 1) with seed 0."""
    return f"('0x' || md5('{salt}:0:' || sk_id_curr)[:8])::BIGINT / 4294967296.0"


def latest(relation: str, key: str, order_col: str) -> str:
    """Build a subquery for the rows with the maximum ``order_col`` per key, including ties."""
    return f"(FROM {relation} QUALIFY {order_col} = max({order_col}) OVER (PARTITION BY {key}))"


def codes(relation: str, column: str) -> str:
    """Build a (category, n_rows, code) subquery that indexes categories by descending frequency."""
    return f"""(
    SELECT {column} AS category, count(*) AS n_rows,
           (row_number() OVER (ORDER BY count(*) DESC, {column}) - 1)::INTEGER AS code
    FROM {relation} WHERE {column} IS NOT NULL GROUP BY {column})"""


def coded(relation: str, column: str) -> str:
    """Build a select expression encoding the outer query's column with codes from ``relation``."""
    return f"""coalesce(
    (SELECT code FROM {codes(relation, column)} WHERE category = {column}),
    (SELECT count(DISTINCT {column}) FROM {relation}))::INTEGER AS {column}_indexed"""


def oversampled(relation: str) -> str:
    """Build a subquery that oversamples the positive class and drops rows not labelled 0 or 1."""
    return f"""(
    SELECT *, unnest(range(CASE WHEN target = 1 THEN copies ELSE 1 END)) AS copy_no
    FROM (SELECT *, greatest(1, count_if(target = 0) OVER () // count_if(target = 1) OVER ())
                    ::BIGINT AS copies
          FROM {relation} WHERE target IN (0, 1)))"""


def is_valid_number(expr: str, sql_type: str) -> str:
    """Build a predicate checking that a string is a plain number castable to ``sql_type``."""
    pattern = r"-?[0-9]+(\.[0-9]+)?" if sql_type == "DOUBLE" else "-?[0-9]+"
    return f"({expr} SIMILAR TO '{pattern}' AND try_cast({expr} AS {sql_type}) IS NOT NULL)"


_FIELDS = [
    (f"fields[{i}]", *column) for i, column in enumerate(PAYMENT_TYPES.items(), start=1)
]
_ALL_FIELDS_VALID = " AND ".join(
    f"({expr} = '' OR {is_valid_number(expr, sql_type)})"
    for expr, _, sql_type in _FIELDS
)
_PARSED_COLUMNS = ", ".join(
    f"CASE WHEN line_status = 'accepted' THEN try_cast({expr} AS {sql_type}) END AS {name}"
    for expr, name, sql_type in _FIELDS
)
VALIDATED_LINES_CTE = f"""
judged_lines AS (
    SELECT line_id, file_name, line_status, {_PARSED_COLUMNS}
    FROM (SELECT *, CASE WHEN {IS_EMPTY_OR_HEADER} THEN 'skipped'
                         WHEN len(fields) <> 8 THEN 'field_count'
                         WHEN NOT ({_ALL_FIELDS_VALID}) THEN 'bad_number'
                         WHEN fields[1] = '' THEN 'missing_key'
                         ELSE 'accepted' END AS line_status
          FROM (SELECT *, string_split(line_text, ',') AS fields FROM payment_file_lines)))"""


def unpivot_rows(relation: str, row_id_expr: str = "1 AS row_id") -> str:
    """Build a subquery that unpivots to (row_id, column_name, column_type, position, text)."""
    return f"""(
    SELECT row_id, column_name, column_type, position,
           CASE WHEN column_type <> 'DOUBLE' OR text NOT LIKE '%nan' THEN text END AS text
    FROM (FROM (SELECT {row_id_expr}, COLUMNS(lambda name: name <> 'row_id')::VARCHAR FROM {relation})
          UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE row_id))))
    JOIN (SELECT *, row_number() OVER () AS position FROM (DESCRIBE FROM {relation}))
    USING (column_name))"""


def unpivot_tables(tables: tuple[str, ...]) -> str:
    """Build a subquery that unions ``unpivot_rows`` for each table and adds a table_name column."""
    selects = (
        f"SELECT '{name}' AS table_name, * FROM {unpivot_rows(name)}" for name in tables
    )
    return f"({' UNION ALL '.join(selects)})"
