"""Queries for categorical encoding and missing-value imputation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import NumericType, StringType

from loanloom.operators.columns import get_columns_by_type, union_all
from loanloom.operators.encode import CODE_SUFFIX, CategoryDictionary, index_strings
from loanloom.operators.impute import ColumnRoles, impute_by_role
from loanloom.operators.joins import join_child_table
from loanloom.operators.profile import prune_null_columns
from loanloom.plans.lender import APPLICANT_ID, CREDIT_ID, LABEL_COL, LOAN_ID
from loanloom.queries.shared_sql import unpivot_tables, coded, known, mode
from loanloom.sources.scratch import materialize, scratch_folder
from loanloom.sources.tables import FEATURE_SOURCE_TABLES, read_table, read_tables
from loanloom.threads import run_in_parallel


def category_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and return category codes for every string column left after null pruning."""
    tables = read_tables(spark, data_dir, FEATURE_SOURCE_TABLES)
    scratch_dir = scratch_folder(spark, "dictionaries")

    def fit_and_save(table_name: str) -> DataFrame:
        categorical_df = prune_null_columns(
            tables[table_name].select(
                get_columns_by_type(tables[table_name], StringType)
            )
        )
        CategoryDictionary.fit(categorical_df).save(f"{scratch_dir}/{table_name}")
        dictionary = CategoryDictionary.load(spark, f"{scratch_dir}/{table_name}")
        return dictionary.entries.select(lit(table_name).alias("table_name"), "*")

    return union_all(run_in_parallel(spark, fit_and_save, tables))


CATEGORY_DICTIONARIES_SQL = f"""
SELECT table_name, column_name, text AS category,
       (row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, text) - 1)
           ::INTEGER AS code,
       count(*) AS n_rows
FROM (FROM {unpivot_tables(FEATURE_SOURCE_TABLES)} WHERE column_type = 'VARCHAR'
      WINDOW whole AS (PARTITION BY table_name, column_name)
      QUALIFY 100 * count_if(text IS NULL) OVER whole < count(*) OVER whole)
WHERE text IS NOT NULL
GROUP BY table_name, column_name, text"""


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the string columns of prior applications as indices ordered by frequency."""
    prior_applications = read_table(spark, data_dir, "prior_applications")
    encoded_df, _ = index_strings(
        prior_applications.select(
            LOAN_ID, *get_columns_by_type(prior_applications, StringType)
        )
    )
    return encoded_df


ENCODED_CATEGORIES_SQL = f"""
SELECT sk_id_prev,
       {coded("prior_applications", "name_contract_type")},
       {coded("prior_applications", "weekday_start")},
       {coded("prior_applications", "name_contract_status")},
       {coded("prior_applications", "code_reject_reason")},
       {coded("prior_applications", "name_goods_category")},
       {coded("prior_applications", "channel_type")}
FROM prior_applications"""


def impute_application_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute non-flag numeric application columns: mode for integers, mean for doubles."""
    applications = read_table(spark, data_dir, "applications")
    numeric_cols = [
        name
        for name in get_columns_by_type(applications, NumericType)
        if not name.startswith("flag_")
    ]
    imputed_df, _ = impute_by_role(
        applications.select(numeric_cols),
        ColumnRoles(untouched=[APPLICANT_ID, LABEL_COL]),
    )
    return imputed_df


def _fill_with_mode_sql(column: str) -> str:
    return (
        f"coalesce({column}, (SELECT {mode(column)} FROM applications), 0) AS {column}"
    )


def _fill_with_mean_sql(column: str) -> str:
    return f"coalesce({known(column)}, avg({known(column)}) OVER (), 0) AS {column}"


FILLED_APPLICATIONS_SQL = f"""
SELECT sk_id_curr, target, {_fill_with_mode_sql("cnt_children")}, {_fill_with_mean_sql("amt_income")},
       {_fill_with_mean_sql("amt_credit")}, {_fill_with_mean_sql("amt_annuity")}, {_fill_with_mean_sql("amt_goods_price")},
       {_fill_with_mean_sql("region_density")}, {_fill_with_mode_sql("days_birth")}, {_fill_with_mode_sql("days_employed")},
       {_fill_with_mode_sql("days_phone_change")}, {_fill_with_mean_sql("own_car_age")},
       {_fill_with_mode_sql("cnt_family_members")}, {_fill_with_mode_sql("region_rating_client")},
       {_fill_with_mode_sql("region_rating_city")}, {_fill_with_mode_sql("hour_start")}, {_fill_with_mean_sql("ext_score_1")},
       {_fill_with_mean_sql("ext_score_2")}, {_fill_with_mean_sql("ext_score_3")}, {_fill_with_mean_sql("living_area")},
       {_fill_with_mode_sql("cnt_social_defaults")}, {_fill_with_mode_sql("cnt_enquiries")}
FROM applications"""


def impute_child_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join applications to bureau credits; impute categories with the max code, numerics with 0."""
    categorical_cols = ["credit_active", "credit_type"]
    numeric_cols = ["days_credit", "days_overdue", "amt_credit_sum"]
    encoded_cols = [name + CODE_SUFFIX for name in categorical_cols]
    applications = read_table(spark, data_dir, "applications").select(
        APPLICANT_ID, LABEL_COL
    )
    credits, _ = index_strings(
        read_table(spark, data_dir, "bureau_credits"), categorical_cols
    )
    credits = credits.select(APPLICANT_ID, CREDIT_ID, *encoded_cols, *numeric_cols)
    roles = ColumnRoles(
        untouched=[APPLICANT_ID, LABEL_COL, CREDIT_ID],
        codes=encoded_cols,
        children=numeric_cols,
    )
    imputed_df, _ = impute_by_role(
        materialize(join_child_table(applications, credits, APPLICANT_ID)), roles
    )
    return imputed_df


FILLED_CREDITS_SQL = f"""
WITH credits AS (
    SELECT *, {coded("bureau_credits", "credit_active")}, {coded("bureau_credits", "credit_type")}
    FROM bureau_credits)
SELECT sk_id_curr, target, sk_id_bureau,
       coalesce(credit_active_indexed, max(credit_active_indexed) OVER (), 0)
           AS credit_active_indexed,
       coalesce(credit_type_indexed, max(credit_type_indexed) OVER (), 0) AS credit_type_indexed,
       coalesce(days_credit, 0) AS days_credit, coalesce(days_overdue, 0) AS days_overdue,
       coalesce({known("amt_credit_sum")}, 0) AS amt_credit_sum
FROM applications LEFT JOIN credits USING (sk_id_curr)"""
