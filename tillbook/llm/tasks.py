"""Helpers for applying vectorized functions to a text column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.types import StructType

Columns = Sequence[pa.Array | np.ndarray]

# Maximum bytes of text a task processes at once. A larger text is processed on its own.
SLICE_BYTES = 2 << 20
# Size of the Arrow batches Spark sends to Python. Set explicitly because several batches are
# buffered on both the JVM and Python sides, which multiplies the default's memory use.
BATCH_BYTES = 8 << 20


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.StringArray], Columns],
    added_ddl: str,
    column: str = "text",
) -> DataFrame:
    """Add the columns declared in `added_ddl` by applying `func` to each slice of texts.

    Existing columns with the same names are replaced. Does not trigger a shuffle.
    """
    added_schema = StructType.fromDDL(added_ddl)
    base_df = docs.drop(*added_schema.names)
    # Use temporary aliases: Spark can't pass a column to Python if its name needs quoting.
    aliases = [
        column if name.lower() == column else f"_{i}"
        for i, name in enumerate(base_df.columns)
    ]
    aliased_df = base_df.toDF(*aliases)
    schema = StructType([*aliased_df.schema.toNullable(), *added_schema])
    result_df = flat_map_texts(
        aliased_df, lambda batch, texts: [*batch.columns, *func(texts)], schema, column
    )
    return result_df.toDF(*base_df.columns, *added_schema.names)


def flat_map_texts(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch, pa.StringArray], Columns],
    schema: StructType | str,
    column: str = "text",
) -> DataFrame:
    """Apply `func` to each slice of `docs` and its texts, producing any number of output rows.

    Null texts are passed as empty strings, and invalid UTF-8 is replaced with U+FFFD. As a side
    effect, this sets the session's Arrow batch size to `BATCH_BYTES`.
    """
    names = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch[column]):
                chunk = batch[row_slice]
                yield pa.record_batch(
                    list(func(chunk, chunk[column].fill_null(""))), names
                )

    docs.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )
    sanitized_df = docs.withColumn(column, make_valid_utf8(col(column).cast("string")))
    return sanitized_df.mapInArrow(process_batches, schema)


def slice_by_bytes(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of a string or binary array, each covering at most `max_bytes` bytes.

    A value that exceeds the limit gets its own slice.
    """
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(values):
        offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, offset + max_bytes, side="right")),
        )
        yield slice(start, stop)
        start = stop
