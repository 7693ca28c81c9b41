"""Broadcast this package's objects to executors that do not have the package installed."""

from __future__ import annotations

import pickle
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class PickleByValue:
    """Unpickles as ``value``, embedding class definitions that plain pickle stores by reference."""

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size. Each Python worker loads it once for all its tasks."""
    return spark.sparkContext.broadcast(PickleByValue(value))
