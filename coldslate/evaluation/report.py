"""Model comparison reports, overall and by user history size.

A *scored* table has one row per example with ``history_size``, ``click`` and one score column
per model.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, when

from coldslate.evaluation.custom import ScoreMetric, score_metrics
from coldslate.evaluation.lists import ListMetric, list_metrics, novelty, perplexity
from coldslate.evaluation.scores import (
    classification_metrics,
    get_model_names,
    roc_auc,
    scores_by_model,
    unpivot_scores,
)
from coldslate.operators.binning import EMPTY_HISTORY_BIN, HistoryBins
from coldslate.operators.slates import first_row_per_user
from coldslate.runtime import checkpoint
from coldslate.schemas import SCORE_PREFIX

OVERALL_BIN = -1


def build_evaluation_report(
    scored: DataFrame, lists: DataFrame, include_empty: bool = False
) -> DataFrame:
    """Compute each model's ROC AUC and list novelty, overall (bin -1) and per history bin.

    Each list is assigned the bin of its user's first scored row. Users with no scored row count
    only toward the overall bin, as do empty histories unless ``include_empty`` is set.
    """
    binned, _ = bin_scores(scored, "slate_id", "pos", "user_id")
    min_bin = EMPTY_HISTORY_BIN if include_empty else EMPTY_HISTORY_BIN + 1
    bins = expr(
        f"explode(IF(bin >= {min_bin}, array({OVERALL_BIN}, bin), array({OVERALL_BIN})))"
    )
    by = ["model", "bin"]
    auc_df = roc_auc(scores_by_model(binned).withColumn("bin", bins), by)
    binned_lists = _bin_lists(lists, binned, "left").withColumn("bin", bins)
    novelty_df = list_metrics(binned_lists, by, novelty=novelty)
    report = auc_df.join(novelty_df, by, "left").fillna({"users": 0})
    return report.select(*by, "examples", "users", "auc", "novelty")


def pivot_by_model(
    results: DataFrame, metric: str, models: Sequence[str], by: Sequence[str] = ("bin",)
) -> DataFrame:
    """Pivot from one row per ``model`` to one ``<metric>_<model>`` column per model."""
    pivoted = results.groupBy(*by).pivot("model", list(models)).agg(first(metric))
    return pivoted.withColumnsRenamed({model: f"{metric}_{model}" for model in models})


def auc_by_history_bin(scored: DataFrame, baseline: str) -> DataFrame:
    """Compute each model's AUC and its gain over ``baseline`` per bin, including bin 0."""
    models = get_model_names(scored)
    binned, bins = bin_scores(scored)
    auc_df = pivot_by_model(
        roc_auc(unpivot_scores(binned), ["model", "bin"]), "auc", models
    )
    grouped = bins.describe(binned).groupBy("bin", "bin_lo", "bin_hi")
    gains = {
        f"gain_{model}": col(f"`auc_{model}`") - col(f"`auc_{baseline}`")
        for model in models
        if model != baseline
    }
    return (
        grouped.agg(count("*").alias("examples")).join(auc_df, "bin").withColumns(gains)
    )


def add_overall_bin(scored: DataFrame, *extra_columns: str) -> DataFrame:
    """Return labels, scores and ``extra_columns`` twice: in their history ``bin`` and in bin -1."""
    binned, _ = bin_scores(scored, *extra_columns)
    return binned.withColumn("bin", expr(f"explode(array({OVERALL_BIN}, bin))"))


def score_metrics_by_history_bin(scored: DataFrame) -> DataFrame:
    """Compute :func:`classification_metrics` per model and bin, including bin 0."""
    binned, _ = bin_scores(scored)
    return classification_metrics(unpivot_scores(binned), ["model", "bin"])


def list_metrics_by_history_bin(scored: DataFrame, lists: DataFrame) -> DataFrame:
    """Compute novelty and perplexity per model and bin, including bin 0, for scored users."""
    sizes = checkpoint(scored.select("slate_id", "pos", "user_id", "history_size"))
    binned = _bin_lists(lists, HistoryBins.fit(sizes).assign(sizes), "inner")
    metrics = list_metrics(
        binned, ["model", "bin"], novelty=novelty, perplexity=perplexity
    )
    return metrics.filter("users > 0").drop("distinct_items")


def metrics_by_bin(
    binned: DataFrame,
    lists: DataFrame,
    of_scores: Mapping[str, ScoreMetric],
    of_lists: Mapping[str, ListMetric],
    titles: Mapping[str, str],
    bin_column: str = "bin",
) -> DataFrame:
    """Compute custom metrics as ``<metric>_<title>`` columns, with one row per non-null bin.

    ``titles`` maps the models to compare to their display names. Each list is assigned the bin of
    its user's first scored row. A metric is null where a model has no scores or no lists.
    """
    by, models = ["model", bin_column], list(titles)
    user_bins = first_row_per_user(binned).select("user_id", bin_column)
    sources = [
        (of_scores, score_metrics, unpivot_scores(binned)),
        (of_lists, list_metrics, lists.join(user_bins, "user_id")),
    ]
    report = binned.select(bin_column).dropna().distinct()
    for metrics, compute_metrics, df in sources:
        if metrics:
            results = compute_metrics(
                df.filter(col("model").isin(models)), by, **metrics
            )
            columns = [
                F.max(when(col("model") == model, col(metric))).alias(
                    f"{metric}_{title}"
                )
                for metric in metrics
                for model, title in titles.items()
            ]
            report = report.join(
                results.groupBy(bin_column).agg(*columns), bin_column, "left"
            )
    return report


def evaluate_click_rate_baseline(examples: DataFrame) -> DataFrame:
    """Compute AUC per bin, scoring test examples by their item's smoothed training click rate.

    ``examples`` contains both splits. They are pre-aggregated to counts before joining the rates,
    so popular items contribute only a few rows and do not skew the join.
    """
    counts = checkpoint(
        examples.groupBy("split", "item_id", "history_size", "click").count()
    )
    click_rates = (
        counts.filter("split = 'train'")
        .groupBy("item_id")
        .agg(expr("(sum(click * count) + 1) / (sum(count) + 2) AS score"))
    )
    test = counts.filter("split = 'test'")
    bins = HistoryBins.fit(test, weight="count")
    scored = (
        bins.assign(test).join(click_rates, "item_id", "left").fillna({"score": 0.5})
    )
    auc_df = bins.describe(roc_auc(scored, ["bin"], weight="count"))
    return auc_df.select("bin", "bin_lo", "bin_hi", "examples", "clicks", "auc")


def bin_scores(scored: DataFrame, *extra_columns: str) -> tuple[DataFrame, HistoryBins]:
    """Checkpoint the metric input columns and return the binned rows and the fitted bins."""
    score_columns = [f"`{SCORE_PREFIX}{model}`" for model in get_model_names(scored)]
    projected = checkpoint(
        scored.select(*extra_columns, "history_size", "click", *score_columns)
    )
    bins = HistoryBins.fit(projected)
    return bins.assign(projected), bins


def _bin_lists(lists: DataFrame, binned: DataFrame, how: str) -> DataFrame:
    return lists.join(
        first_row_per_user(binned).select("user_id", "bin"), "user_id", how
    )
