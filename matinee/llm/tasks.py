"""Utilities for Python workers: model broadcasting and size-bounded Arrow batches."""

import ctypes
import pickle
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    Batches are copied several times off-heap. The setting is not restored, because plans are
    evaluated lazily, after the operator that built them has returned.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, 4 * SLICE_BYTES)


def share[Model](spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast a model with its class definition, so executors do not need it installed."""

    class ByValue:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(ByValue())


def release_unused_memory() -> None:
    """Release unused memory held by the Arrow and glibc allocators to the OS.

    Spark reuses Python workers across tasks, and one allocator cannot reuse memory freed by the
    other. A worker would otherwise retain the sum of their peaks for the executor's lifetime.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about `SLICE_BYTES` of text, never splitting an individual text.

    Unused memory is released before the first slice and again after the last.
    """
    release_unused_memory()
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        stop = int(
            np.searchsorted(end_offsets, end_offsets[start] + SLICE_BYTES, side="right")
        )
        yield slice(start, stop)
        start = stop
    release_unused_memory()


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that several working copies of the `text` column fit in memory."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            yield batch[row_slice]
