"""Ingestion of raw log lines and catalogue updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coldslate.defaults import TARGET_CATEGORY
from coldslate.jobs.workspace import Workspace
from coldslate.operators.catalogue import main_catalogue, merge_delivery
from coldslate.operators.ingest import FIELDS, STATUS_OK, parse_slate_lines
from coldslate.runtime import checkpoint
from coldslate.schemas import CATALOGUE
from coldslate.sources.store import VersionedFolder


def ingest_lines(workspace: Workspace, lines: DataFrame) -> DataFrame:
    """Store valid lines as typed slates and quarantine invalid ones; return all parsed lines."""
    parsed = checkpoint(parse_slate_lines(lines))
    is_valid = col("status") == STATUS_OK
    workspace.table("ingested_slates").write(
        parsed.filter(is_valid).select(*FIELDS, "ts")
    )
    workspace.table("quarantine").write(
        parsed.filter(~is_valid).select("line_id", "status", "raw_line")
    )
    return parsed


class CatalogueStore:
    """Versioned store that updates the full and main catalogues atomically.

    A merge writes a new version of both, so readers see the previous version until it completes.
    """

    def __init__(self, spark: SparkSession, path: str, category: str = TARGET_CATEGORY):
        self.spark = spark
        self.versions = VersionedFolder(spark, path)
        self.category = category

    def articles(self) -> DataFrame:
        return self._read(self.versions.current(), "articles")

    def main(self) -> DataFrame:
        return self._read(self.versions.current(), "main")

    def publish(self, articles: DataFrame) -> str:
        """Replace the catalogue; return the folder of the new version."""
        with self.versions.new_version() as folder:
            articles.write.parquet(f"{folder}/articles")
            main = main_catalogue(self._read(folder, "articles"), self.category)
            main.write.parquet(f"{folder}/main")
        return folder

    def merge(self, delivery: DataFrame) -> DataFrame:
        """Upsert ``delivery`` into the catalogue; return every article with its ``outcome``."""
        merged = merge_delivery(self.articles(), delivery)
        return self.spark.read.schema(merged.schema).parquet(
            f"{self.publish(merged)}/articles"
        )

    def _read(self, folder: str, name: str) -> DataFrame:
        return self.spark.read.schema(CATALOGUE).parquet(f"{folder}/{name}")
