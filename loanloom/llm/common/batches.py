"""Running vectorised Python on rows, a bounded amount of text at a time."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from loanloom.llm.common.ragged import bounded_slices
from loanloom.shipping import ship_package

# The arrays that are derived from a text take 20 to 50 times its size.
SLICE_BYTES = 2 << 20

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, object]


def _slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes)


def slice_text_batches(
    batches: Batches, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each part has at most so much ``text`` or is one row."""
    for batch in batches:
        for part in _slices(batch["text"], slice_bytes):
            yield batch[part]
        # Workers outlive their tasks, and would otherwise each keep the most that any has needed.
        pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame, work: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Turn each partition's batches into rows of ``schema``, which ``work`` yields as columns."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Batches) -> Batches:
        for columns in work(batches):
            yield pa.record_batch(dict(columns)).select(arrow_schema.names).cast(
                arrow_schema
            )

    run.__name__ = work.__name__
    return df.mapInArrow(run, schema)


def make_text_udf(
    work: Callable[..., pa.Array], result_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """A column function of texts, and perhaps further columns, from one of Arrow arrays."""
    ship_package(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def run(*columns: pa.Array) -> pa.Array:
        parts = [
            work(*(column[part] for column in columns)).cast(arrow_type)
            for part in _slices(columns[0], slice_bytes)
        ]
        return pa.chunked_array(parts, arrow_type).combine_chunks()

    run.__name__ = work.__name__
    # Otherwise the optimiser copies the call into every filter on its result.
    return arrow_udf(run, result_type).asNondeterministic()
