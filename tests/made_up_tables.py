"""Generate small lender datasets for tests. All rows, including malformed ones, are synthetic."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loanloom.plans.payments import PAYMENT_SCHEMA
from loanloom.sources.tables import LENDER_TABLES

TABLES = (*LENDER_TABLES, "payment_file_lines", "drop_log", "prediction_log")

APPLICANT_IDS = [5_000_000_000 + n for n in range(200)]
CREDIT_IDS = [6_000_000_000 + n for n in range(300)]
LOAN_IDS = [7_000_000_000 + n for n in range(400)]

# The last two values sort in opposite order by code point and by UTF-16 code unit.
TEXTS = [
    "a",
    "a",
    "A",
    " a",
    "",
    "NULL",
    'x,"y"',
    "c\\",
    "l\nf",
    "c\r\nr",
    "～",
    "\U0001f600",
]
AMOUNTS = [0.0, -0.0, 0.1, 2.5, 2.5, -7.25, 1e9, 1e-9]
COUNTS = [0, 0, 1, 1, 2, -1, 99_999]
OFFSETS = [-3, -2, -1, -1, None]

PAYMENT_LINES = [
    ",".join(PAYMENT_SCHEMA.names),
    ",".join(PAYMENT_SCHEMA.names).upper(),
    "\ufeff" + ",".join(PAYMENT_SCHEMA.names),
    "",
    " ",
    ",,,,,,,",
    "{loan},,,,,,,",
    "{loan},1,1,1,-5,-4,10.5,10.5",
    "{loan},1,1,1,-5,-6,10.5,10.49",
    "{loan},1,1,1,-5,-5,10,10.0",
    "{loan},-0,007,2147483647,-2147483648,0,-1.5,00.5",
    "{loan},1,1,2147483648,-5,-5,1,1",
    "9223372036854775807,1,1,1,-5,-4,1,1",
    "9223372036854775808,1,1,1,-5,-5,1,1",
    "{loan},1,1,1,-5,-5,1e3,1",
    "{loan},1,1,1,-5,-5,NaN,1",
    "{loan},1,1,1,-5,-5,1.,.5",
    "{loan},1,1,1.0,-5,-5,1,1",
    "{loan},1,+1,1,-5,-5,1,1",
    "{loan},1,1,1,-5,-5,1,1 ",
    "{loan},1,٣,1,-5,-5,1,1",
    "{loan},1,1,1,-,-5,1,1",
    ",1,x,1,-5,-5,1,1",
    "{loan},1,1,1,-5,-5,1,1,",
    "{loan};1;1;1;-5;-5;1;1",
]
FILE_NAMES = ["a.csv", "A.csv", "007", "b c+d.csv", "50%20=e/f:g.csv", "_hidden"]

LOG_LINES = [
    "['a', 'b']",
    "['b','a', 'a']['amt_income']",
    "[]",
    "",
    "step 3",
    "[' a ', '', '  ', '\ta']",
    "['A', 'cut",
    "it's 'a' list",
    "['～', '\U0001f600', 'café', 'café']",
]


def _read_schemas(source_dir: Path) -> dict[str, pa.Schema]:
    return {name: pq.read_schema(source_dir / f"{name}.parquet") for name in TABLES}


def _generate_column(field: pa.Field, num_rows: int, rng: random.Random) -> list:
    """Generate low-cardinality values to force ties, with a missing rate around the pruning threshold."""
    if field.name in (
        "months_balance",
        "days_credit",
        "days_credit_update",
        "days_decision",
    ):
        return rng.choices(OFFSETS, k=num_rows)
    pool = {pa.string(): TEXTS, pa.float64(): AMOUNTS}.get(field.type, COUNTS)
    values = rng.choices(pool, k=num_rows)
    num_missing = rng.choice(
        [
            0,
            1,
            num_rows // 100 - 1,
            num_rows // 100 - 1,
            num_rows // 100,
            num_rows // 10,
        ]
    )
    for row_index in rng.sample(range(num_rows), num_missing):
        values[row_index] = rng.choice([None, math.nan]) if pool is AMOUNTS else None
    return values


def write_edge_case_tables(source_dir: Path, output_dir: Path, seed: int = 0) -> None:
    """Write tables with ties, duplicates, missing values, orphan rows, malformed lines and a hot key."""
    rng = random.Random(seed)

    def sample_keys(
        parent_ids: list[int], num_rows: int, *orphan_ids: int | None
    ) -> list:
        """Sample skewed foreign keys: about a third reference the first parent, none the last half of the parents."""
        pool = parent_ids[: len(parent_ids) // 2] + list(orphan_ids) * 5
        return rng.choices(pool + parent_ids[:1] * (len(pool) // 2), k=num_rows)

    def generate_statement_keys() -> dict:
        return {
            "sk_id_prev": sample_keys(LOAN_IDS, 400, 1),
            "sk_id_curr": sample_keys(APPLICANT_IDS, 400, None),
        }

    preset_columns = {
        "applications": {
            "sk_id_curr": APPLICANT_IDS,
            "target": rng.choices([0, 1, None, 2], [70, 20, 5, 5], k=200),
        },
        "bureau_credits": {
            "sk_id_bureau": CREDIT_IDS,
            "sk_id_curr": sample_keys(APPLICANT_IDS, 300, None, 1),
        },
        "bureau_balances": {"sk_id_bureau": sample_keys(CREDIT_IDS, 600, 1)},
        "prior_applications": {
            "sk_id_prev": LOAN_IDS,
            "sk_id_curr": sample_keys(APPLICANT_IDS, 400, None, 1),
        },
        "pos_balances": generate_statement_keys(),
        "card_balances": generate_statement_keys(),
        "installment_payments": generate_statement_keys(),
        "payment_file_lines": {
            "line_id": list(range(300)),
            "file_name": rng.choices(FILE_NAMES, [60, 20, 10, 5, 2, 1], k=300),
            "line_no": list(range(1, 301)),
            "line_text": [
                rng.choice(PAYMENT_LINES).format(loan=loan_id)
                for loan_id in sample_keys(LOAN_IDS, 300)
            ],
        },
        "drop_log": {
            "line_id": list(range(200)),
            "line_text": rng.choices(LOG_LINES, k=200),
        },
        "prediction_log": {
            "run_id": rng.choices(range(8), k=200),
            "model_name": rng.choices(["m", "M", "m ", ""], k=200),
            "sk_id_curr": sample_keys(APPLICANT_IDS, 200, 1),
            "label": rng.choices([0, 0, 1, 1, None, 2], k=200),
            "prediction": rng.choices([0, 0, 1, None, -1], k=200),
        },
    }
    # Ensure the hot-key credit and loan are among their applicant's latest records.
    first_row_overrides = {
        "days_credit": -1,
        "days_credit_update": -1,
        "days_decision": -1,
    }
    for name, schema in _read_schemas(source_dir).items():
        num_rows = len(preset_columns[name][schema.names[0]])
        columns = {
            f.name: preset_columns[name].get(f.name)
            or _generate_column(f, num_rows, rng)
            for f in schema
        }
        for column in first_row_overrides.keys() & columns.keys():
            columns[column][0] = first_row_overrides[column]
        arrow_table = pa.table(columns, schema)
        if name not in (
            "applications",
            "prior_applications",
            "payment_file_lines",
            "drop_log",
        ):
            arrow_table = pa.concat_tables(
                [arrow_table, arrow_table.slice(0, 20), arrow_table.slice(0, 5)]
            )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")


def write_separable_tables(source_dir: Path, output_dir: Path) -> None:
    """Copy the source tables, replacing every numeric application feature with the target label."""
    for name in TABLES:
        arrow_table = pq.read_table(source_dir / f"{name}.parquet")
        if name == "applications":
            target = arrow_table["target"].fill_null(0)
            for column_index, field in enumerate(arrow_table.schema):
                if column_index > 1 and field.type != pa.string():
                    arrow_table = arrow_table.set_column(
                        column_index, field, target.cast(field.type)
                    )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")


def write_empty_tables(source_dir: Path, output_dir: Path) -> None:
    """Write an empty table with the schema of each source table."""
    for name, schema in _read_schemas(source_dir).items():
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
