"""Apply vectorized functions to DataFrame rows in size-limited Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Vectorized functions need tens of bytes of working memory per byte of text.
SLICE_BYTES = 2**20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to `SLICE_BYTES`. This does not affect results.

    By default a batch holds up to 64 MB, and each task keeps several copies of it off-heap.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(SLICE_BYTES))


def map_texts(
    documents: DataFrame,
    func: Callable[[pa.StringArray], Sequence],
    output_ddl: str,
    keep: Sequence[str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `map_columns` to `text`. `func` receives valid UTF-8, with nulls replaced by empty strings."""
    sanitized_df = documents.withColumn("text", make_valid_utf8("text"))
    return map_columns(
        sanitized_df,
        ["text"],
        lambda texts: func(texts.fill_null("")),
        output_ddl,
        keep,
        slice_bytes,
    )


def map_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Sequence],
    output_ddl: str,
    keep: Sequence[str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the `keep` columns followed by the computed columns declared in `output_ddl`.

    `func` takes one Arrow array per input column and returns the values of each computed column.
    A computed column replaces a `keep` column of the same name.
    """
    output_schema = StructType.fromDDL(output_ddl)
    output_types = to_arrow_schema(output_schema).types
    keep = [name for name in keep if name not in output_schema.names]
    input_df = df.select(*dict.fromkeys([*keep, *input_cols]))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            values = func(*(batch[name] for name in input_cols))
            computed = [
                pa.array(column, dtype)
                for column, dtype in zip(values, output_types, strict=True)
            ]
            yield pa.record_batch(
                [*(batch[name] for name in keep), *computed],
                [*keep, *output_schema.names],
            )

    return input_df.mapInArrow(
        process_batches,
        StructType([*(input_df.schema[name] for name in keep), *output_schema]),
    )


def slice_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `max_bytes`, preserving row order. An oversized row gets its own slice."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            midpoint = batch.num_rows // 2
            yield from slice_batches(
                iter([batch.slice(0, midpoint), batch.slice(midpoint)]), max_bytes
            )
        elif batch.num_rows:
            yield batch


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_lists(lists: pa.ListArray, indices: pa.ListArray) -> pa.ListArray:
    """For each row of `indices`, concatenate the `lists` at those indices."""
    selected = lists.take(indices.flatten())
    return pa.ListArray.from_arrays(
        selected.offsets.take(lengths_to_offsets(indices.value_lengths().to_numpy())),
        selected.values,
    )


def find_sorted(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in `sorted_values`, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(queries.shape, -1)
    indices = np.searchsorted(sorted_values, queries).clip(max=len(sorted_values) - 1)
    return np.where(sorted_values[indices] == queries, indices, -1)
