"""Helpers to reduce Python worker memory usage, which counts toward the executor's limit."""

import ctypes
import gc
import sys
from collections.abc import Callable
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

from apptally.session import set_default_conf

T = TypeVar("T")


def configure_small_batches(spark: SparkSession) -> None:
    """Default to small Arrow batches, as each is copied several times on its way to a worker."""
    set_default_conf(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "8m")


class _MemoryReleasingHolder:
    """Wraps an object and returns its memory to the OS when the wrapper is garbage collected.

    Workers are reused across jobs, and their allocators would otherwise retain the freed memory.
    """

    def __init__(self, value: object):
        self.value = value

    def __del__(self):
        del self.value
        if sys.is_finalizing():
            return
        gc.collect()
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            trim(0)


class WorkerLocal(Generic[T]):
    """Lazily builds an expensive object, such as a tokenizer, once per Python worker.

    A worker releases the object as soon as it runs a task that does not use it. The arguments are
    broadcast, so they must be plain values of bounded size.
    """

    def __init__(self, spark: SparkSession, factory: Callable[..., T], *arguments):
        configure_small_batches(spark)
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        state = self._shared.value
        if "built" not in state:
            state["built"] = _MemoryReleasingHolder(self._build(*state["arguments"]))
        return state["built"].value
