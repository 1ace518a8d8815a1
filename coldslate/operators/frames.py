"""Small helpers for combining DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union the DataFrames, prepending a ``label_column`` with each one's key in ``dfs``."""
    labelled = [
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def label_combinations(spark: SparkSession, **labels: Iterable) -> DataFrame:
    """Return the Cartesian product of the label values, so reports can include empty groups."""
    rows = [dict(zip(labels, values)) for values in product(*labels.values())]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
