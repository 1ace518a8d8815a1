"""Descriptive statistics for prepared slates with a ``split`` column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    size,
    struct,
)

from coldslate.defaults import SPLITS
from coldslate.functions.vectors import is_non_zero
from coldslate.operators.frames import label_combinations, union_with_label
from coldslate.operators.joins import join_table
from coldslate.operators.sequences import regroup_sequence, explode_sequence
from coldslate.operators.slates import explode_topics, first_row_per_user, slate_key

# Maximum history size included in the distribution. It shares a bin with the next smaller size.
MAX_CHARTED_SIZE = 49


def profile(table: DataFrame) -> DataFrame:
    """Compute each column's data type, row count and non-null count in a single scan."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count(name).alias("non_null"),
        )
        for name, data_type in table.dtypes
    ]
    return table.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def topic_distribution(slates: DataFrame) -> DataFrame:
    """Return the ``amount`` and ``share`` of reads per category and subcategory.

    Each user's history is counted once.
    """
    counts = (
        explode_topics(first_row_per_user(slates))
        .groupBy("level", "split", "token")
        .count()
    )
    return counts.selectExpr(
        "level",
        "split",
        "token",
        "count AS amount",
        "count / sum(count) OVER (PARTITION BY level, split) AS share",
    )


def compare_topic_distributions(slates: DataFrame) -> DataFrame:
    """Return each topic's train and test counts and shares, ranked by train count."""
    counts = (
        explode_topics(first_row_per_user(slates))
        .groupBy("level", "token")
        .agg(
            *[expr(f"count_if(split = '{split}') AS {split}_count") for split in SPLITS]
        )
    )
    shares = [
        f"try_divide({split}_count, sum({split}_count) OVER (PARTITION BY level)) AS {split}_share"
        for split in SPLITS
    ]
    rank = "row_number() OVER (PARTITION BY level ORDER BY train_count DESC, token) AS train_rank"
    return counts.selectExpr("*", *shares, rank)


def history_size_cdf(slates: DataFrame, largest: int = MAX_CHARTED_SIZE) -> DataFrame:
    """Return the ``slates`` count and ``cumulative_share`` per history size below ``largest``.

    The last bin also includes size ``largest``. Longer histories are excluded from both the
    counts and the denominator.
    """
    sizes = slates.filter(size("history") <= largest).selectExpr(
        "split", f"least(size(history), {largest - 1}) AS history_size", "slate_id"
    )
    all_sizes = label_combinations(
        slates.sparkSession, split=SPLITS, history_size=range(largest)
    )
    return (
        sizes.unionByName(all_sizes, allowMissingColumns=True)
        .groupBy("split", "history_size")
        .agg(count("slate_id").alias("slates"))
        .selectExpr(
            "split",
            "int(history_size)",
            "slates",
            "try_divide(sum(slates) OVER (PARTITION BY split ORDER BY history_size),"
            " sum(slates) OVER (PARTITION BY split)) AS cumulative_share",
        )
    )


def label_counts(slates: DataFrame) -> DataFrame:
    """Return the ``amount`` and ``share`` of impressions per split and ``click`` value."""
    labels = slates.select(
        "split", explode("impressions.click").alias("click"), "slate_id"
    )
    all_labels = label_combinations(slates.sparkSession, split=SPLITS, click=(0, 1))
    return (
        labels.unionByName(all_labels, allowMissingColumns=True)
        .groupBy("split", "click")
        .agg(count("slate_id").alias("amount"))
        .withColumn(
            "share", expr("try_divide(amount, sum(amount) OVER (PARTITION BY split))")
        )
    )


def item_universe(slates: DataFrame) -> DataFrame:
    """Flag the splits in which each item is read or shown. Test-only items are ``cold``."""
    items = slates.selectExpr(
        "split", "explode(concat(history, impressions.item_id)) AS item_id"
    )
    return (
        items.groupBy("item_id")
        .agg(*[expr(f"bool_or(split = '{split}') AS in_{split}") for split in SPLITS])
        .withColumn("cold", expr("in_test AND NOT in_train"))
    )


def item_overlap(universe: DataFrame) -> DataFrame:
    """Return a single row with the counts of train, test, common and cold items."""
    return universe.selectExpr(
        "count_if(in_train) AS train_items",
        "count_if(in_test) AS test_items",
        "count_if(in_train AND in_test) AS common_items",
        "count_if(cold) AS cold_items",
    )


def dataset_report(slates: DataFrame) -> DataFrame:
    """Combine the dataset statistics in long format: ``section, split, entry, amount, share``."""
    overlap = item_overlap(item_universe(slates)).selectExpr("""stack(4,
            'train', 'all', train_items, train_items,
            'train', 'common', common_items, train_items,
            'test', 'all', test_items, test_items,
            'test', 'common', common_items, test_items
        ) AS (split, entry, amount, total)""")
    sections = {
        "history_size": history_size_cdf(slates).selectExpr(
            "split",
            "string(history_size) AS entry",
            "slates AS amount",
            "cumulative_share AS share",
        ),
        "label": label_counts(slates).selectExpr(
            "split", "string(click) AS entry", "amount", "share"
        ),
        "items": overlap.selectExpr(
            "split", "entry", "amount", "try_divide(amount, total) AS share"
        ),
    }
    topics = topic_distribution(slates).withColumnsRenamed(
        {"level": "section", "token": "entry"}
    )
    return topics.unionByName(union_with_label(sections, "section"))


def side_data_coverage(slates: DataFrame, item_vectors: DataFrame) -> DataFrame:
    """Summarize side data volume and non-zero embedding coverage for cold and warm users."""
    enriched = slates.selectExpr(
        "*",
        "size(history) = 0 AS cold",
        "size(array_distinct(history_all_subcategories)) AS subcategories",
    )
    key = [*slate_key(slates), "user_id"]
    fields = {"item_id": col("token")}
    items = explode_sequence(
        enriched, key, "history_all", fields, carry=["cold", "subcategories"]
    )
    covered = item_vectors.filter(is_non_zero("embedding")).selectExpr(
        "item_id", "true AS covered"
    )
    per_slate = regroup_sequence(
        join_table(items, covered, ["item_id"], "left"),
        key,
        {"items": count("item_id"), "covered_items": count("covered")},
    )
    return per_slate.groupBy("split", "cold").agg(
        count("*").alias("slates"),
        count_distinct("user_id").alias("users"),
        avg("items").alias("mean_items"),
        avg("subcategories").alias("mean_subcategories"),
        expr("try_divide(sum(covered_items), sum(items)) AS vector_coverage"),
        expr("count_if(covered_items = 0) AS uncovered_slates"),
    )
