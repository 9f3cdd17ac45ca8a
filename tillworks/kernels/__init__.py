"""NumPy kernels that rank candidates on executors, using Arrow batches partitioned by Spark."""

from __future__ import annotations

import sys
from typing import Generic, TypeVar

from pyspark import SparkContext, cloudpickle

Arrays = TypeVar("Arrays")

# Pickle this package by value so executors need numpy and pyarrow installed, but not tillworks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ArrayBroadcast(Generic[Arrays]):
    """Broadcasts a dataclass of arrays. Only the fields are sent, so executors need not import the class."""

    def __init__(self, sc: SparkContext, arrays: Arrays) -> None:
        self._kind = type(arrays)
        self._fields = sc.broadcast(vars(arrays))

    @property
    def value(self) -> Arrays:
        return self._kind(**self._fields.value)
