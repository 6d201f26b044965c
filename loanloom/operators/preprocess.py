"""Fit sparse column pruning, encoding and imputation on training data and apply to new data."""

from collections.abc import Collection
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from loanloom.functions.values import named
from loanloom.operators.columns import get_columns_by_type
from loanloom.operators.encode import CategoryDictionary
from loanloom.operators.impute import (
    FillSpec,
    ColumnRoles,
    fill_missing_values,
    compute_fill_specs,
    choose_impute_strategies,
)
from loanloom.operators.profile import prune_null_columns
from loanloom.sources import files


@dataclass(frozen=True)
class Preprocessor:
    """Fitted state for converting each raw row to numeric features independently of other rows."""

    untouched: list[str]
    features: list[str]
    dictionary: CategoryDictionary
    fills: dict[str, FillSpec]

    @classmethod
    def fit(
        cls, train_df: DataFrame, untouched: Collection[str], keep: Collection[str] = ()
    ) -> "Preprocessor":
        """Fit the preprocessor on ``train_df``.

        ``untouched`` lists the passthrough columns (IDs and labels). ``keep`` lists the features
        to retain regardless of their null fraction.
        """
        features_df = prune_null_columns(train_df.drop(*untouched), keep=keep)
        numeric_df = features_df.drop(*get_columns_by_type(features_df, StringType))
        fill_specs = compute_fill_specs(
            numeric_df, choose_impute_strategies(numeric_df, ColumnRoles())
        )
        return cls(
            list(untouched),
            features_df.columns,
            CategoryDictionary.fit(features_df),
            fill_specs,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Return the passthrough columns found in ``df``, then the encoded and imputed features."""
        selected_cols = [
            name for name in self.untouched if name in df.columns
        ] + self.features
        return fill_missing_values(
            self.dictionary.transform(df.select(*map(named, selected_cols))), self.fills
        )

    def save(self, path: str) -> None:
        """Save the fitted state to ``path``, overwriting any existing state."""
        self.dictionary.save(path)
        fill_specs = {name: asdict(spec) for name, spec in self.fills.items()}
        state = {
            "untouched": self.untouched,
            "features": self.features,
            "fills": fill_specs,
        }
        files.write_json(
            self.dictionary.entries.sparkSession, f"{path}/_state.json", state
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessor":
        """Load a saved preprocessor from ``path``."""
        state = files.read_json(spark, f"{path}/_state.json")
        if state is None:
            raise FileNotFoundError(f"{path} holds no complete preprocessing state")
        fill_specs = {name: FillSpec(**spec) for name, spec in state["fills"].items()}
        dictionary = CategoryDictionary.load(spark, path)
        return cls(state["untouched"], state["features"], dictionary, fill_specs)
