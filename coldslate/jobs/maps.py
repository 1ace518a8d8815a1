"""Jobs that save both 2D item maps and project new items onto them in a later run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from coldslate.embeddings.maps import LinearMap, NeighbourhoodMap
from coldslate.runtime import checkpoint
from coldslate.sources.store import VersionedFolder


def save_maps(train: DataFrame, path: str) -> None:
    """Fit the linear and neighbourhood maps on the training items and save them as one version."""
    spark = train.sparkSession
    train = checkpoint(train.select("item_id", "embedding"))
    linear_map = LinearMap.fit(train)
    with VersionedFolder(spark, path).new_version() as folder:
        linear_map.write(spark, f"{folder}/linear")
        NeighbourhoodMap.fit(train, linear_map).write(f"{folder}/neighbourhood")
        train.select("item_id").write.parquet(f"{folder}/fitted")


def project_onto_saved_maps(
    spark: SparkSession, path: str, items: DataFrame
) -> DataFrame:
    """Return each item's coordinates on both maps; ``fitted`` flags items in the training set."""
    folder = VersionedFolder(spark, path).current()
    train_ids = spark.read.parquet(f"{folder}/fitted").withColumn("fitted", lit(True))
    coords = NeighbourhoodMap.read(spark, f"{folder}/neighbourhood").place(items)
    coords = coords.withColumn("point", struct("x", "y")).join(
        train_ids, "item_id", "left"
    )
    coords = LinearMap.read(spark, f"{folder}/linear").place(
        coords.fillna({"fitted": False})
    )
    return coords.selectExpr(
        "item_id", "fitted", "placed", "x AS linear_x", "y AS linear_y", "point.*"
    )
