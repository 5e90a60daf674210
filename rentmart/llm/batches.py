"""Helpers for running NumPy and Arrow code on executors in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.runtime.shipping import ship_package

SLICE_BYTES = 2 * 1024 * 1024
_ROW_BYTES = 32
# Each Arrow batch has several off-heap copies between the JVM and the Python worker.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 1024 * 1024

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function from this package to the Arrow batches of each partition."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap an array-to-array function as an Arrow UDF."""
    _prepare_session(spark)
    return F.arrow_udf(func, return_type)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size unless already configured."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def compute_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return row slices of about ``target_bytes`` of text each, without splitting any value."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_bytes, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    ]


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches by the byte size of a text column to bound per-batch memory usage."""
    for batch in batches:
        yield from (batch[rows] for rows in compute_slices(batch[column], target_bytes))


def iter_utf8(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating null as empty."""
    for rows in compute_slices(texts):
        yield from texts[rows].cast(pa.large_binary()).fill_null(b"").to_numpy(
            zero_copy_only=False
        )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each item, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
