"""Measure the shuffle write size of Spark jobs."""

from pyspark.sql import SparkSession


class ShuffleMeter:
    """Track shuffle bytes written by the session's tasks since this meter was created."""

    def __init__(self, spark: SparkSession):
        self._context = spark.sparkContext._jsc.sc()
        self._before = self._total()

    def bytes(self) -> int:
        return self._total() - self._before

    def _total(self) -> int:
        self._context.listenerBus().waitUntilEmpty()
        executors = self._context.statusStore().executorList(True)
        return sum(
            executors.apply(n).totalShuffleWrite() for n in range(executors.size())
        )
