"""Queries for the feature table and its application, bureau and prior application features.

The feature set depends on the data, so most queries return long format: one row per key and feature.
"""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.columns import to_long
from loanloom.operators.preprocess import Preprocessor
from loanloom.operators.sampling import split
from loanloom.plans import features
from loanloom.plans.lender import (
    APPLICANT_ID,
    DOCUMENT_COUNT_COL,
    DOCUMENT_FLAG_COLUMNS,
    ID_COLUMNS,
    LABEL_COL,
    LOAN_TABLE_SUFFIXES,
    REDUNDANT_COLUMNS,
    SHARED_LOAN_COLUMNS,
    STRUCTURAL_COLUMNS,
)
from loanloom.plans.stages import feature_stage
from loanloom.queries import shared_sql as sql
from loanloom.sources.scratch import scratch_folder
from loanloom.sources.tables import export_csv, read_table, read_tables


def _build_cleaning_ctes(
    table: str, source_sql: str | None = None, learns: str = "true"
) -> str:
    """Build CTEs TABLE_rows (numbered rows) and TABLE_values (unpivoted, pruned and encoded).

    Null rates and category codes are computed from the rows matching the ``learns`` predicate.
    """
    return f"""
{table}_rows AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM {source_sql or table}),
{table}_cells AS (
    SELECT cell.*, {learns} AS learns
    FROM {sql.unpivot_rows(f"{table}_rows", "row_id")} AS cell JOIN {table}_rows USING (row_id)
    WHERE column_name NOT IN {(*ID_COLUMNS, LABEL_COL)}
    WINDOW whole AS (PARTITION BY column_name)
    QUALIFY column_name IN {(*STRUCTURAL_COLUMNS, DOCUMENT_COUNT_COL)}
         OR 100 * count_if(learns AND text IS NULL) OVER whole < count_if(learns) OVER whole),
{table}_codes AS (
    SELECT column_name, text,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, text) - 1 AS code
    FROM {table}_cells WHERE learns AND column_type = 'VARCHAR' AND text IS NOT NULL
    GROUP BY column_name, text),
{table}_values AS (
    SELECT row_id, learns, '{table}' AS source_table, column_type,
           column_name
           || if(column_name IN {SHARED_LOAN_COLUMNS}, '{LOAN_TABLE_SUFFIXES.get(table, "")}', '')
           || if(column_type = 'VARCHAR', '_indexed', '') AS feature,
           if(column_type = 'VARCHAR', coalesce(code, n_codes, 0), try_cast(text AS DOUBLE))
               AS value
    FROM {table}_cells
    LEFT JOIN {table}_codes USING (column_name, text)
    LEFT JOIN (SELECT column_name, count(*) AS n_codes FROM {table}_codes GROUP BY ALL)
        USING (column_name))"""


def _build_joined_values_sql(joined_cte: str, table: str) -> str:
    """Build SQL selecting a table's feature values per joined row, with nulls for unmatched rows."""
    return f"""
    SELECT sk_id_curr, source_table, column_type, feature, value
    FROM (SELECT sk_id_curr, {table} AS row_id, feature.*
          FROM {joined_cte},
               (SELECT DISTINCT source_table, column_type, feature FROM {table}_values) AS feature)
    LEFT JOIN {table}_values USING (row_id, source_table, column_type, feature)"""


_TRIMMED_APPLICATIONS = f"""(
    SELECT * EXCLUDE ({", ".join(REDUNDANT_COLUMNS + DOCUMENT_FLAG_COLUMNS)}),
           {" + ".join(DOCUMENT_FLAG_COLUMNS)} AS flag_documents
    FROM applications)"""

_APPLICATION_FEATURES = f"""{_build_cleaning_ctes("applications", _TRIMMED_APPLICATIONS)},
application_features AS (
    SELECT sk_id_curr, target, source_table, column_type, feature, value
    FROM applications_values JOIN applications_rows USING (row_id))"""

_LATEST_OPENED = sql.latest("bureau_credits_rows", "sk_id_curr", "days_credit")
_BUREAU_FEATURES = f"""{_build_cleaning_ctes("bureau_credits")}, {_build_cleaning_ctes("bureau_balances")},
joined_credits AS (
    SELECT sk_id_curr, credit.row_id AS bureau_credits, balance.row_id AS bureau_balances
    FROM {sql.latest(_LATEST_OPENED, "sk_id_curr", "days_credit_update")} AS credit
    LEFT JOIN {sql.latest("bureau_balances_rows", "sk_id_bureau", "months_balance")} AS balance
        USING (sk_id_bureau)),
bureau_features AS (
    SELECT sk_id_curr, source_table, column_type, feature, avg(value) AS value
    FROM ({_build_joined_values_sql("joined_credits", "bureau_credits")}
          UNION ALL {_build_joined_values_sql("joined_credits", "bureau_balances")})
    GROUP BY ALL)"""

_PRIOR_FEATURES = f"""
{_build_cleaning_ctes("prior_applications")}, {_build_cleaning_ctes("pos_balances")}, {_build_cleaning_ctes("card_balances")},
joined_loans AS (
    SELECT loan.sk_id_curr, loan.row_id AS prior_applications, pos.row_id AS pos_balances,
           card.row_id AS card_balances, missed
    FROM {sql.latest("prior_applications_rows", "sk_id_curr", "days_decision")} AS loan
    LEFT JOIN {sql.latest("pos_balances_rows", "sk_id_prev", "months_balance")} AS pos
        USING (sk_id_prev)
    LEFT JOIN {sql.latest("card_balances_rows", "sk_id_prev", "months_balance")} AS card
        USING (sk_id_prev)
    LEFT JOIN (SELECT sk_id_prev, {sql.COUNT_MISSED} AS missed
               FROM installment_payments GROUP BY sk_id_prev) USING (sk_id_prev)),
prior_features AS (
    SELECT sk_id_curr, source_table, column_type, feature,
           if(column_type = 'DOUBLE', avg(value), {sql.mode("value")}) AS value
    FROM ({_build_joined_values_sql("joined_loans", "prior_applications")}
          UNION ALL {_build_joined_values_sql("joined_loans", "pos_balances")}
          UNION ALL {_build_joined_values_sql("joined_loans", "card_balances")}
          UNION ALL
          SELECT sk_id_curr, 'installment_payments', 'INTEGER', 'num_missed_payments', missed
          FROM joined_loans)
    GROUP BY sk_id_curr, source_table, column_type, feature)"""

_FILL_CTES = f"""{_APPLICATION_FEATURES}, {_BUREAU_FEATURES}, {_PRIOR_FEATURES},
first_features AS (
    SELECT * EXCLUDE target FROM application_features UNION ALL FROM bureau_features),
all_features AS (
    FROM first_features
    UNION ALL
    SELECT * REPLACE (
        feature || if(feature IN (SELECT feature FROM first_features), '_prev', '') AS feature)
    FROM prior_features),
unfilled AS (
    FROM (SELECT sk_id_curr, target, feature.*
          FROM applications,
               (SELECT DISTINCT source_table, column_type, feature FROM all_features) AS feature)
    LEFT JOIN all_features USING (sk_id_curr, source_table, column_type, feature)),
fills AS (
    SELECT feature, source_table,
           CASE WHEN contains(feature, '_indexed') THEN 'max'
                WHEN source_table <> 'applications' THEN 'zero'
                WHEN column_type = 'DOUBLE' THEN 'mean' ELSE 'mode' END AS fill_rule,
           coalesce(CASE fill_rule WHEN 'max' THEN max(value) WHEN 'mean' THEN avg(value)
                                   WHEN 'mode' THEN {sql.mode("value")} END, 0) AS fill_value,
           count(*) - count(value) AS filled_rows
    FROM unfilled GROUP BY feature, source_table, column_type)"""


def documents_per_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents submitted with each application; null if any document flag is null."""
    applications = features.preprocess_applications(
        read_table(spark, data_dir, "applications")
    )
    return applications.select(APPLICANT_ID, DOCUMENT_COUNT_COL)


DOCUMENT_COUNT_SQL = f"SELECT sk_id_curr, flag_documents FROM {_TRIMMED_APPLICATIONS}"


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build application features: drop sparse columns, sum document flags and encode categories."""
    tables = read_tables(spark, data_dir, ["applications"])
    return to_long(
        features.application_features(tables).rows, [APPLICANT_ID, LABEL_COL]
    )


APPLICATION_FEATURES_SQL = f"""
WITH {_APPLICATION_FEATURES}
SELECT sk_id_curr, target, feature, value AS feature_value FROM application_features"""


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's latest bureau credit with its latest balance, averaging ties."""
    tables = read_tables(spark, data_dir, ["bureau_credits", "bureau_balances"])
    return to_long(features.bureau_features(tables).rows, [APPLICANT_ID])


BUREAU_FEATURES_SQL = f"""
WITH {_BUREAU_FEATURES}
SELECT sk_id_curr, feature, value AS feature_value FROM bureau_features"""


def prior_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's latest prior application with its statements and missed payments."""
    tables = read_tables(
        spark, data_dir, [*LOAN_TABLE_SUFFIXES, "installment_payments"]
    )
    return to_long(features.prior_application_features(tables).rows, [APPLICANT_ID])


PRIOR_FEATURES_SQL = f"""
WITH {_PRIOR_FEATURES}
SELECT sk_id_curr, feature, value AS feature_value FROM prior_features"""


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide feature table: one row per application, all numeric and without nulls."""
    return features.build_feature_table(read_tables(spark, data_dir)).rows


def fill_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's source table, fill value and number of imputed rows."""
    return features.build_feature_table(read_tables(spark, data_dir)).fill_report()


FILL_VALUES_SQL = f"WITH {_FILL_CTES} FROM fills"


def feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the seven tables as CSV, run the feature stage on them, and return its output."""
    scratch_dir = scratch_folder(spark, "feature-stage")
    export_csv(spark, read_tables(spark, data_dir), f"{scratch_dir}/tables")
    output_table = feature_stage(
        spark, f"{scratch_dir}/tables", f"{scratch_dir}/features"
    )
    return to_long(output_table.read(), [APPLICANT_ID, LABEL_COL])


FEATURE_TABLE_SQL = f"""
WITH {_FILL_CTES}
SELECT sk_id_curr, target, feature, coalesce(value, fill_value) AS feature_value
FROM unfilled JOIN fills USING (feature)"""


def preprocess_fit_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a preprocessor on the training set only, save and reload it, and transform the test set."""
    applications = features.preprocess_applications(
        read_table(spark, data_dir, "applications")
    )
    train_df, test_df = split(applications.drop(LABEL_COL), id_cols=[APPLICANT_ID])
    state_path = f"{scratch_folder(spark, 'preprocessor')}/state"
    Preprocessor.fit(
        train_df, untouched=[APPLICANT_ID], keep=[DOCUMENT_COUNT_COL]
    ).save(state_path)
    return to_long(
        Preprocessor.load(spark, state_path).transform(test_df), [APPLICANT_ID]
    )


PREPROCESSED_TEST_ROWS_SQL = f"""
WITH {_build_cleaning_ctes("applications", _TRIMMED_APPLICATIONS, learns=f"{sql.draw('split')} < 0.8")},
fills AS (
    SELECT feature, if(column_type = 'DOUBLE', avg(value), {sql.mode("value")}) AS fill_value
    FROM applications_values WHERE learns GROUP BY feature, column_type)
SELECT sk_id_curr, feature, coalesce(value, fill_value, 0) AS feature_value
FROM applications_values JOIN applications_rows USING (row_id) JOIN fills USING (feature)
WHERE NOT learns"""
