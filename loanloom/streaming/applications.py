"""Streaming feature encoding for incoming applications."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.operators.preprocess import Preprocessor
from loanloom.operators.sampling import filter_labelled
from loanloom.plans.lender import APPLICANT_ID, LABEL_COL
from loanloom.sources import files
from loanloom.sources.scratch import write_table
from loanloom.streaming.job import StreamJob


class ApplicationEncoder(StreamJob):
    """Encodes and imputes each application, and adds the day of its latest external credit.

    ``learn`` persists all required state before the stream starts, so a row's output does not
    depend on which micro-batch it arrives in.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self._state = f"{base_dir}/preprocessor"
        self._history = f"{base_dir}/credit_history"
        self._schema = f"{base_dir}/schema.json"

    def learn(
        self, applications_df: DataFrame, credits_df: DataFrame, feature_cols: list[str]
    ) -> None:
        """Fit the preprocessor on labelled applications and save it, along with the input
        schema and the credit history aggregated to one row per applicant."""
        labelled_df = filter_labelled(applications_df, LABEL_COL).select(
            APPLICANT_ID, *feature_cols
        )
        Preprocessor.fit(labelled_df, untouched=[APPLICANT_ID], keep=feature_cols).save(
            self._state
        )
        latest_credit_df = credits_df.groupBy(APPLICANT_ID).agg(
            F.max("days_credit").alias("days_credit")
        )
        write_table(latest_credit_df, self._history)
        files.write_json(self.spark, self._schema, labelled_df.schema.jsonValue())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.append("encoded", self._encode(batch_df), batch_id)

    def result(self) -> DataFrame:
        input_schema = StructType.fromJson(files.read_json(self.spark, self._schema))
        empty_df = self.spark.read.schema(input_schema).parquet()
        return self.appended("encoded", self._encode(empty_df).schema)

    @cached_property
    def _learned(self) -> tuple[Preprocessor, DataFrame]:
        return Preprocessor.load(self.spark, self._state), self.spark.read.parquet(
            self._history
        )

    def _encode(self, applications_df: DataFrame) -> DataFrame:
        preprocessor, history_df = self._learned
        # Semi-join on the batch's keys first so a small batch does not shuffle the full history.
        history_df = history_df.join(
            applications_df.select(APPLICANT_ID), APPLICANT_ID, "left_semi"
        )
        encoded_df = preprocessor.transform(applications_df).join(
            history_df, APPLICANT_ID, "left"
        )
        return encoded_df.fillna(0, subset="days_credit")
