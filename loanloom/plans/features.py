"""Build one row of non-null numeric features per application from the lender's seven tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from loanloom.functions.values import named
from loanloom.operators.columns import (
    get_columns_by_type,
    row_sum,
    suffix_collisions,
    suffix_columns,
)
from loanloom.operators.encode import CODE_SUFFIX, CategoryDictionary
from loanloom.operators.history import latest_per_key
from loanloom.operators.impute import FillSpec, ColumnRoles, impute_by_role
from loanloom.operators.profile import prune_null_columns
from loanloom.operators.rollup import rollup_child
from loanloom.plans.lender import (
    APPLICANT_ID,
    CREDIT_ID,
    DOCUMENT_COUNT_COL,
    DOCUMENT_FLAG_COLUMNS,
    HISTORY_TABLES,
    ID_COLUMNS,
    LABEL_COL,
    LOAN_ID,
    LOAN_TABLE_SUFFIXES,
    MISSED_PAYMENTS_COL,
    REDUNDANT_COLUMNS,
    SHARED_LOAN_COLUMNS,
    STATEMENT_TABLES,
    STRUCTURAL_COLUMNS,
)
from loanloom.plans.payments import count_missed_payments_per_loan
from loanloom.sources.reports import create_report_df
from loanloom.sources.scratch import keeps_only_result
from loanloom.threads import run_in_parallel

Tables = Mapping[str, DataFrame]

FILL_REPORT_SCHEMA = "feature string, source_table string, fill_rule string, fill_value double, filled_rows bigint"


@dataclass(frozen=True)
class FeatureOrigin:
    """A feature's source table, and whether the feature is an encoded category."""

    table: str
    is_code: bool = False


@dataclass(frozen=True)
class FeatureSet:
    """A feature DataFrame and its lineage, tracked separately as column names and types change."""

    rows: DataFrame
    origins: dict[str, FeatureOrigin]


@dataclass(frozen=True)
class FeatureTable(FeatureSet):
    """The final feature table and the imputation applied to each feature."""

    fills: dict[str, FillSpec]

    def fill_report(self) -> DataFrame:
        """Return the imputation report, with one ``FILL_REPORT_SCHEMA`` row per feature."""
        rows = (
            {
                "feature": name,
                "source_table": self.origins[name].table,
                "fill_rule": fill_spec.rule,
                "fill_value": float(fill_spec.value),
                "filled_rows": fill_spec.missing_rows,
            }
            for name, fill_spec in self.fills.items()
        )
        return create_report_df(self.rows.sparkSession, rows, FILL_REPORT_SCHEMA)


def preprocess_applications(applications: DataFrame) -> DataFrame:
    """Drop the redundant columns and replace the document flags with their sum."""
    return row_sum(
        applications.drop(*REDUNDANT_COLUMNS), DOCUMENT_FLAG_COLUMNS, DOCUMENT_COUNT_COL
    )


def suffix_loan_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Add a table-specific suffix to the columns shared across loan tables.

    For statement tables, also drop the applicant ID, which can be derived from the loan.
    """
    if table_name in STATEMENT_TABLES:
        df = df.drop(APPLICANT_ID)
    return suffix_columns(df, SHARED_LOAN_COLUMNS, LOAN_TABLE_SUFFIXES[table_name])


def get_latest_history_rows(table_name: str, history_df: DataFrame) -> DataFrame:
    """Return the latest rows per key for one of the ``HISTORY_TABLES``.

    Loan tables must first be passed through ``suffix_loan_columns``.
    """
    key, offset_cols = HISTORY_TABLES[table_name]
    return latest_per_key(history_df, [key], offset_cols)


def _prune_and_encode(table_name: str, df: DataFrame) -> FeatureSet:
    """Drop sparse columns and encode non-numeric ones, using statistics from the full table.

    For history tables, only the latest rows are kept and encoded.
    """
    pruned_df = prune_null_columns(df, keep=[*STRUCTURAL_COLUMNS, DOCUMENT_COUNT_COL])
    categorical_cols = get_columns_by_type(
        pruned_df,
        exclude=[*get_columns_by_type(pruned_df, NumericType), *STRUCTURAL_COLUMNS],
    )
    cast_df = pruned_df.withColumns(
        {column: named(column).cast("string") for column in categorical_cols}
    )
    encoder = CategoryDictionary.fit(cast_df, categorical_cols)
    encoded_df = encoder.transform(
        get_latest_history_rows(table_name, cast_df)
        if table_name in HISTORY_TABLES
        else cast_df
    )
    encoded_cols = [column + CODE_SUFFIX for column in categorical_cols]
    feature_cols = get_columns_by_type(encoded_df, exclude=[*ID_COLUMNS, LABEL_COL])
    return FeatureSet(
        encoded_df,
        {
            column: FeatureOrigin(table_name, column in encoded_cols)
            for column in feature_cols
        },
    )


def _build_latest_features(history_tables: Tables) -> list[FeatureSet]:
    spark = next(iter(history_tables.values())).sparkSession
    return run_in_parallel(
        spark,
        lambda name: _prune_and_encode(name, history_tables[name]),
        history_tables,
    )


def _merge_origins(feature_sets: Sequence[FeatureSet]) -> dict[str, FeatureOrigin]:
    return {
        name: origin
        for feature_set in feature_sets
        for name, origin in feature_set.origins.items()
    }


def application_features(tables: Tables) -> FeatureSet:
    """Build features from the applications table, encoded but not imputed."""
    return _prune_and_encode(
        "applications", preprocess_applications(tables["applications"])
    )


def bureau_features(tables: Tables) -> FeatureSet:
    """Return each applicant's latest bureau credit with its latest balance, averaging ties."""
    table_names = ("bureau_credits", "bureau_balances")
    credits, balances = _build_latest_features(
        {name: tables[name] for name in table_names}
    )
    rollup_df = rollup_child(
        credits.rows, [balances.rows], key=APPLICANT_ID, link=CREDIT_ID, how="mean"
    )
    return FeatureSet(rollup_df, _merge_origins([credits, balances]))


def prior_application_features(tables: Tables) -> FeatureSet:
    """Return each applicant's latest prior application with its latest statements and missed
    payment count. Ties use the mode for integers and category codes, and the mean for doubles.
    """
    suffixed_tables = {
        name: suffix_loan_columns(name, tables[name]) for name in LOAN_TABLE_SUFFIXES
    }
    prior_features, *statement_features = _build_latest_features(suffixed_tables)
    loans_df = prior_features.rows.join(
        count_missed_payments_per_loan(tables["installment_payments"]), LOAN_ID, "left"
    )
    detail_dfs = [feature_set.rows for feature_set in statement_features]
    rollup_df = rollup_child(
        loans_df, detail_dfs, key=APPLICANT_ID, link=LOAN_ID, how="typed"
    )
    origins = _merge_origins([prior_features, *statement_features]) | {
        MISSED_PAYMENTS_COL: FeatureOrigin("installment_payments")
    }
    return FeatureSet(rollup_df, origins)


def join_features(
    base: FeatureSet, children: Sequence[FeatureSet], key: str
) -> FeatureSet:
    """Left-join feature sets with one row per key, suffixing colliding column names with _prev."""
    joined_df, origins = base.rows, dict(base.origins)
    for child in children:
        renamed_df = suffix_collisions(child.rows, joined_df.columns, [key])
        for old_name, new_name in zip(child.rows.columns, renamed_df.columns):
            if old_name != key:
                origins[new_name] = child.origins[old_name]
        joined_df = joined_df.join(renamed_df, key, "left")
    return FeatureSet(joined_df, origins)


def build_feature_table(tables: Tables) -> FeatureTable:
    """Build one row per application with its ID, label and non-null features.

    Imputation values are computed over all applications after the joins. The label is never
    imputed.
    """
    builders = (application_features, bureau_features, prior_application_features)
    spark = tables["applications"].sparkSession
    origins = {}

    @keeps_only_result
    def build_and_join_features() -> DataFrame:
        base, *history_features = run_in_parallel(
            spark, lambda builder: builder(tables), builders
        )
        joined_features = join_features(base, history_features, APPLICANT_ID)
        origins.update(joined_features.origins)
        return joined_features.rows

    features_df = build_and_join_features()
    roles = ColumnRoles(
        untouched=[APPLICANT_ID, LABEL_COL],
        codes=[name for name, origin in origins.items() if origin.is_code],
        children=[
            name for name, origin in origins.items() if origin.table != "applications"
        ],
    )
    imputed_df, fill_specs = impute_by_role(features_df, roles)
    return FeatureTable(imputed_df, origins, fill_specs)
