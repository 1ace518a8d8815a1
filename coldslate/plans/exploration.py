"""Queries that profile the logs and measure cold-start severity."""

from pyspark.sql import DataFrame, SparkSession

from coldslate.jobs.explore import explore_dataset
from coldslate.jobs.workspace import Workspace
from coldslate.operators import exploration, popularity, sketches
from coldslate.operators.cold_start import sweep_categories
from coldslate.operators.frames import union_with_label
from coldslate.plans.inputs import (
    articles,
    load_prepared_slates,
    load_raw_slates,
    table,
    create_workspace_with_slates,
)
from coldslate.runtime import checkpoint


def explore_cold_start_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Report the published dataset's category mix, history sizes, label balance and item overlap."""
    return explore_dataset(create_workspace_with_slates(spark, folder))


def profile_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, type and non-null count of each raw log and catalogue column."""
    table_names = ("slates_train", "slates_test", "articles")
    profiles = {
        name: exploration.profile(table(spark, folder, name)) for name in table_names
    }
    return union_with_label(profiles, "table_name")


def compare_category_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the category and subcategory distributions of train and test user histories."""
    return exploration.compare_topic_distributions(load_prepared_slates(spark, folder))


def history_size_cdf(spark: SparkSession, folder: str) -> DataFrame:
    """Measure user cold start as the cumulative distribution of target-category history sizes."""
    return exploration.history_size_cdf(load_prepared_slates(spark, folder))


def item_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's split membership and cold-start flag, and write the overlap counts."""
    universe = checkpoint(
        exploration.item_universe(load_prepared_slates(spark, folder))
    )
    Workspace.scratch(spark).table("item_overlap").write(
        exploration.item_overlap(universe)
    )
    return universe


def item_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the target items in each split, in both splits, and in the test split only."""
    return exploration.item_overlap(
        exploration.item_universe(load_prepared_slates(spark, folder))
    )


def item_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Count item occurrences in each split's histories, using one history per user."""
    return popularity.item_popularity(load_prepared_slates(spark, folder))


def item_cold_start_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the share of raw test impressions for items unseen in training."""
    table_names = ("slates_train", "slates_test", "articles", "articles_later")
    return popularity.cold_start_exposure(
        *(table(spark, folder, name) for name in table_names)
    )


def cold_start_category_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the training set that results from using each category as the target."""
    return sweep_categories(
        load_raw_slates(spark, folder, "train"), articles(spark, folder)
    )


def cold_user_side_data(spark: SparkSession, folder: str) -> DataFrame:
    """Compare side data and vector coverage for users with and without target-category history."""
    vectors = table(spark, folder, "pretrained_vectors")
    return exploration.side_data_coverage(load_prepared_slates(spark, folder), vectors)


def approx_item_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct item counts and overlap of the raw train and test logs."""
    return sketches.approx_item_overlap(load_raw_slates(spark, folder))


def approx_popular_items(spark: SparkSession, folder: str) -> DataFrame:
    """Find the items that account for at least 0.1% of raw train history tokens."""
    return sketches.approx_popular_items(load_raw_slates(spark, folder, "train"))
