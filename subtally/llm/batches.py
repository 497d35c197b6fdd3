"""Helpers for processing text with NumPy in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MEGABYTE = 1 << 20


def to_utf8(column: str = "text") -> Column:
    """Cast a column to UTF-8 bytes aliased as ``text``, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary").alias("text")


def row_key() -> Column:
    """Return a non-null hash of ``doc_id`` and ``text`` that only duplicate rows share."""
    prefix = concat_ws("", col("doc_id").cast("string"), lit(":")).cast("binary")
    return unhex(md5(concat(prefix, to_utf8()))).alias("row_key")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices that exceed ``limit`` by less than their last item."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return map(slice, bounds, bounds[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that each holds about ``limit`` bytes of ``text``."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[row_slice]


def map_batches(
    df: DataFrame, func: Callable, schema: str | StructType, limit: int = MEGABYTE
) -> DataFrame:
    """Apply ``func``, which maps a record batch to output columns, to each size-bounded batch."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches):
        for batch in split_batches(batches, limit):
            yield pa.record_batch(list(func(batch)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[list[bytes]], Iterable[Sequence]],
    result_schema: str,
    passthrough_cols: Sequence[str | Column] = ("doc_id",),
    text_col: str = "text",
    limit: int = MEGABYTE,
) -> DataFrame:
    """Apply ``func`` to batches of texts, producing one output row per input row.

    The output has ``passthrough_cols`` followed by the columns that ``func`` returns. ``text_col``
    may be a string or binary column; ``func`` always receives bytes.
    """
    passthrough_schema = df.select(*passthrough_cols).schema
    packed_df = df.select(struct(*passthrough_cols).alias("carried"), to_utf8(text_col))

    def compute_columns(batch):
        return [*batch["carried"].flatten(), *func(batch["text"].to_pylist())]

    schema = StructType([*passthrough_schema, *StructType.fromDDL(result_schema)])
    return map_batches(packed_df, compute_columns, schema, limit)
