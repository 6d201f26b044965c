"""Impute null and NaN values using statistics computed from a DataFrame."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, isnull, lit, struct
from pyspark.sql.types import FractionalType, NumericType

from loanloom.functions.values import order_free_mean, nan_to_null
from loanloom.operators.collapse import group_mode
from loanloom.threads import run_in_parallel

IMPUTE_STRATEGIES = ("max", "mode", "mean", "zero")


@dataclass(frozen=True)
class FillSpec:
    """A column's imputation strategy, fill value and missing value count at fit time."""

    rule: str
    value: Any
    missing_rows: int


@dataclass(frozen=True)
class ColumnRoles:
    """Column roles in a joined table. Unlisted columns belong to the base table."""

    untouched: Collection[str] = ()
    codes: Collection[str] = ()
    children: Collection[str] = ()


def choose_impute_strategies(df: DataFrame, roles: ColumnRoles) -> dict[str, str]:
    """Choose an imputation strategy for each column.

    Category codes use the maximum and other child columns use zero. Base columns use the mean if
    fractional, otherwise the mode. IDs and labels listed in ``roles.untouched`` are skipped.
    """

    def choose_strategy(name: str) -> str:
        if name in roles.codes:
            return "max"
        if name in roles.children:
            return "zero"
        return (
            "mean" if isinstance(df.schema[name].dataType, FractionalType) else "mode"
        )

    return {
        name: choose_strategy(name)
        for name in df.columns
        if name not in roles.untouched
    }


def compute_fill_specs(
    df: DataFrame, strategies: Mapping[str, str]
) -> dict[str, FillSpec]:
    """Compute only the statistic each column's strategy needs, in at most two jobs.

    Statistics ignore null and NaN. A numeric column with no valid values is filled with 0.
    """
    if unknown := sorted(set(strategies.values()) - set(IMPUTE_STRATEGIES)):
        raise ValueError(
            f"unknown fill rules {unknown}; choose from {IMPUTE_STRATEGIES}"
        )
    if not strategies:
        return {}

    agg_fns = {"max": lambda field: F.max(nan_to_null(field)), "mean": order_free_mean}
    agg_exprs = []
    for name, strategy in strategies.items():
        field = df.schema[name]
        statistic = agg_fns[strategy](field) if strategy in agg_fns else lit(0)
        agg_exprs.append(
            struct(statistic, count_if(isnull(nan_to_null(field)))).alias(name)
        )
    queries = [df.agg(*agg_exprs)]
    if mode_cols := [
        name for name, strategy in strategies.items() if strategy == "mode"
    ]:
        queries.append(group_mode(df, [], mode_cols))
    summary, *modes = run_in_parallel(
        df.sparkSession, lambda query: query.collect()[0], queries
    )

    fill_specs = {}
    for name, strategy in strategies.items():
        value, missing_rows = summary[name]
        if strategy == "mode":
            value = modes[0][name]
        if value is None and isinstance(df.schema[name].dataType, NumericType):
            value = 0
        fill_specs[name] = FillSpec(strategy, value, missing_rows)
    return fill_specs


def fill_missing_values(df: DataFrame, fill_specs: Mapping[str, FillSpec]) -> DataFrame:
    """Replace null and NaN in a single projection, preserving column types."""
    fields = [df.schema[name] for name in fill_specs]
    return df.withColumns(
        {
            f.name: coalesce(
                nan_to_null(f), lit(fill_specs[f.name].value).cast(f.dataType)
            )
            for f in fields
        }
    )


def impute(
    df: DataFrame, strategies: Mapping[str, str]
) -> tuple[DataFrame, dict[str, FillSpec]]:
    """Impute ``df`` from its own statistics and return the result with the fill specs."""
    fill_specs = compute_fill_specs(df, strategies)
    return fill_missing_values(df, fill_specs), fill_specs


def impute_by_role(
    df: DataFrame, roles: ColumnRoles
) -> tuple[DataFrame, dict[str, FillSpec]]:
    """Run ``impute`` with the strategies from ``choose_impute_strategies``."""
    return impute(df, choose_impute_strategies(df, roles))
