"""Broadcast this package's objects to executors that do not have the package installed."""

from __future__ import annotations

import pickle
from typing import TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


def broadcast_with_code(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a value along with its class definitions. By default, Spark pickles classes by reference only."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
