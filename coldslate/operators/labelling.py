"""Predicting the category and subcategory of an article from its title and abstract."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    rint,
    size,
    struct,
    transform,
)

from coldslate.operators.joins import join_table
from coldslate.operators.ordering import first_per_group
from coldslate.runtime import checkpoint, repartition_if_small
from coldslate.sources.store import VersionedFolder

LABELS = ("category", "subcategory")

# Dirichlet smoothing: each label gets this many pseudo-words from the catalogue-wide distribution.
SMOOTHING_PSEUDOCOUNT = 2000

# Log-probabilities are fixed-point integers, so their sums do not depend on summation order.
FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class ArticleClassifier:
    """Naive Bayes over an article's distinct words, with (category, subcategory) as the class.

    ``words`` holds each ``word``'s score contribution to the labels it co-occurred with. ``labels``
    holds each ``label``'s log prior and its ``cost``, a penalty per in-vocabulary word. Both grow
    with the catalogue, so they are kept as DataFrames.
    """

    words: DataFrame
    labels: DataFrame

    @classmethod
    def fit(cls, catalogue: DataFrame) -> "ArticleClassifier":
        """Train on all articles that have both a category and a subcategory."""
        train_df = repartition_if_small(
            catalogue.dropna(subset=list(LABELS)), "item_id"
        )
        train_df = checkpoint(
            train_df.select(struct(*LABELS).alias("label"), _words().alias("words"))
        )
        total_words = train_df.agg(F.sum(size("words"))).first()[0] or 0
        labels = train_df.groupBy("label").agg(
            _to_fixed_point(log(count("*"))).alias("prior"),
            _to_fixed_point(log1p(F.sum(size("words")) / SMOOTHING_PSEUDOCOUNT)).alias(
                "cost"
            ),
        )

        def compute_gain(entry: Column) -> Column:
            lift = entry["count"] * (total_words / SMOOTHING_PSEUDOCOUNT) / col("uses")
            return struct(
                entry["label"].alias("label"),
                _to_fixed_point(log1p(lift)).alias("gain"),
            )

        counts = (
            train_df.withColumn("word", explode("words"))
            .groupBy("word", "label")
            .count()
        )
        words = counts.groupBy("word").agg(
            F.sum("count").alias("uses"),
            collect_list(struct("label", "count")).alias("seen"),
        )
        return cls(
            words.select("word", transform("seen", compute_gain).alias("gains")), labels
        )

    def predict(self, articles: DataFrame) -> DataFrame:
        """Add ``predicted_category`` and ``predicted_subcategory``.

        The likeliest pair wins among those that share a word with the article. An article without
        known words gets the commonest pair, which is null if nothing was learned.
        """
        tokens = repartition_if_small(articles, "item_id").withColumn(
            "word", explode(_words())
        )
        tokens = join_table(
            tokens.select("item_id", "word"), self.words, ["word"], salt_by="item_id"
        )
        word_counts = tokens.groupBy("item_id").agg(count("*").alias("known_words"))
        gains = tokens.select("item_id", inline("gains")).groupBy("item_id", "label")
        gains = gains.agg(F.sum("gain").alias("gain")).join(word_counts, "item_id")
        scored = join_table(gains, self.labels, ["label"], salt_by="item_id")
        order = [expr("prior + gain - known_words * cost").desc(), "label"]
        best = first_per_group(scored, ["item_id"], order).select("item_id", "label")

        majority_class = (
            self.labels.orderBy(desc("prior"), "label").select("label.*").first()
        )
        predictions = {
            f"predicted_{name}": coalesce(best["label"][name], lit(fallback))
            for name, fallback in zip(LABELS, majority_class or (None, None))
        }
        return (
            articles.join(best, "item_id", "left")
            .withColumns(predictions)
            .drop(best["label"])
        )

    def save(self, path: str) -> None:
        with VersionedFolder(self.words.sparkSession, path).new_version() as folder:
            self.words.write.parquet(f"{folder}/words")
            self.labels.write.parquet(f"{folder}/labels")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ArticleClassifier":
        folder = VersionedFolder(spark, path).current()
        return cls(
            spark.read.parquet(f"{folder}/words"),
            spark.read.parquet(f"{folder}/labels"),
        )


def _words() -> Column:
    text = lower(concat_ws(" ", "title", "abstract"))
    return array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0))


def _to_fixed_point(value: Column) -> Column:
    return rint(value * FIXED_POINT_SCALE).cast("long")
