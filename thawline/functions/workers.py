"""Serialization, broadcast, accumulator, caching and memory utilities for Python workers."""

import gc
import pickle
import sys
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

_FRACTION_BITS = 128


class PickledValue:
    """A value eagerly serialized with its code. It unpickles as the original value in any number of stages."""

    def __init__(self, value: Any) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


class ArrayAccumulator:
    """An accumulator for a small, fixed-shape array that tasks update while writing their rows.

    Update it only in a job's result stage, where Spark counts each task once even if it is retried.
    The sum uses fixed-point integers, so it does not depend on task completion order.
    """

    def __init__(self, spark: SparkSession, shape: tuple[int, ...]) -> None:
        self._sum = spark.sparkContext.accumulator(0)
        self._shape = shape

    def add(self, values: np.ndarray) -> None:
        """Add `values` from within a task. They must be finite."""
        self._sum.add(np.frompyfunc(int, 1, 1)(np.ldexp(values, _FRACTION_BITS)))

    def value(self) -> np.ndarray:
        """Return the accumulated total. Call this after the job has finished."""
        return np.ldexp(
            np.full(self._shape, self._sum.value, np.float64), -_FRACTION_BITS
        )


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value of bounded size. It may use this package's classes even if executors lack the package."""
    return spark.sparkContext.broadcast(PickledValue(value))


def get_worker_cache() -> dict[str, Any]:
    """Return a per-process cache shared across tasks. Module globals do not persist, as code ships with each task."""
    return vars(sys).setdefault("thawline_memory", {})


def freeze_loaded_objects() -> None:
    """Exempt already loaded libraries from garbage collection, once per worker.

    Spark runs a full GC after every task. Traversing NumPy, Arrow and pandas objects takes
    longer than a short task itself, and blocks the worker from starting the next one.
    """
    if not get_worker_cache().get("frozen"):
        get_worker_cache()["frozen"] = True
        gc.freeze()


def enable_arrow_memory_release() -> None:
    """Make Arrow release large buffers to the OS, so that a worker does not stay at its peak memory usage."""
    pa.set_memory_pool(pa.system_memory_pool())
