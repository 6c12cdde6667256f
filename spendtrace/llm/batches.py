"""Run NumPy and Arrow code on a DataFrame's record batches with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from spendtrace.llm.columns import sanitize_text
from spendtrace.session import distribute_package

Batches = Iterator[pa.RecordBatch]

MAX_TEXT_BYTES_PER_SLICE = 4 << 20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to the Arrow record batches of each partition."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_column(
    column: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to a column, one Arrow array at a time."""
    return _map_in_chunks(column, lambda values: [func(values)], return_type)


def map_texts(
    text_col: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    bytes_at_once: int = MAX_TEXT_BYTES_PER_SLICE,
) -> Column:
    """Apply `func` to a text column in size-bounded slices of whole, non-null texts.

    Each slice's result is yielded to Spark before the next slice is processed.
    """

    def map_slices(texts: pa.Array) -> Iterator[pa.Array]:
        return (
            func(texts[text_slice])
            for text_slice in iter_text_slices(texts, bytes_at_once)
        )

    return _map_in_chunks(sanitize_text(text_col), map_slices, return_type)


def iter_text_slices(
    texts: pa.Array, bytes_at_once: int = MAX_TEXT_BYTES_PER_SLICE
) -> Iterator[slice]:
    """Yield consecutive slices, each covering at most `bytes_at_once` bytes plus one text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // bytes_at_once)) + 1
    for start, stop in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield slice(start, stop)
        # Arrow's pool would retain the memory freed after each slice, which executors count as used.
        pa.default_memory_pool().release_unused()


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), width)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sum_partitions(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum all batches into a fixed-shape array, using `accumulate(array, batch)` to add in place.

    Each partition computes a partial sum and Spark adds these element-wise, so the driver collects
    only one array's worth of data regardless of the partition count.
    """

    def aggregate_partition(batches: Batches) -> Batches:
        partial_sum = np.zeros(shape)
        for batch in batches:
            accumulate(partial_sum, batch)
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": partial_sum.flat[nonzero_indices]}
        )

    partial_sums_df = map_batches(df, aggregate_partition, "cell long, value double")
    cell_sums = (
        partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    total = np.zeros(shape)
    total.flat[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    return total


def _map_in_chunks(
    column: Column,
    chunk_func: Callable[[pa.Array], Iterable[pa.Array]],
    return_type: str,
) -> Column:
    distribute_package(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            chunk.cast(arrow_type) for values in batches for chunk in chunk_func(values)
        )

    # Nondeterministic only to stop the optimizer duplicating the UDF in filters and join conditions.
    return arrow_udf(transform_batches, return_type).asNondeterministic()(column)
