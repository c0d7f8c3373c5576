"""Utilities for broadcasting models of bounded size to executors."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """A wrapper that unpickles to the wrapped value, embedding this package's class definitions."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value together with its class definition.

    A plain broadcast pickles the class by reference, and executors may not be able to import it.
    """
    return spark.sparkContext.broadcast(_PickleByValue(value))
