"""Queries that evaluate rankers on their logged scores and recommendation lists."""

from pyspark.sql import DataFrame, SparkSession

from coldslate.evaluation import custom, lists, report, scores
from coldslate.evaluation.calibration import CalibrationMetric
from coldslate.evaluation.mergeable import compute_mergeable_metric
from coldslate.evaluation.scores import scores_by_model, unpivot_scores
from coldslate.evaluation.significance import compute_auc_gains
from coldslate.functions.text import token_count
from coldslate.jobs.compare import store_report
from coldslate.jobs.workspace import Workspace
from coldslate.operators import binning, sketches, slates
from coldslate.operators.examples import build_examples
from coldslate.plans.inputs import (
    load_prepared_slates,
    table,
    load_trial_examples,
    trial_lists,
)
from coldslate.runtime import checkpoint

MODEL_KEY = ("model",)

# The trial model that the others are compared against.
BASELINE_MODEL = "control"


def evaluation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return ROC AUC and novelty for the trial's models, overall and per history bin."""
    scored = load_trial_examples(spark, folder)
    recommendations = trial_lists(spark, folder)
    return store_report(
        Workspace.scratch(spark), scored, recommendations, made_from=[folder]
    )


def first_row_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trial user's first scored row in log order."""
    first_rows = slates.first_row_per_user(table(spark, folder, "trial_scores"))
    history_size = token_count("history").alias("history_size")
    return first_rows.select(
        "user_id", "slate_id", "pos", "item_id", "click", history_size
    )


def history_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact history size quintiles of the scored rows."""
    return binning.history_quantiles(load_trial_examples(spark, folder))


def approx_history_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the history size quintiles with a quantile sketch."""
    return sketches.approx_history_quantiles(load_trial_examples(spark, folder))


def history_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each scored row to a history bin and include the bin's bounds."""
    sizes = checkpoint(
        load_trial_examples(spark, folder).select("slate_id", "pos", "history_size")
    )
    bins = binning.HistoryBins.fit(sizes)
    return bins.describe(bins.assign(sizes))


def top_k_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 highest-scoring items per user and model."""
    return lists.top_items_per_user(
        unpivot_scores(table(spark, folder, "trial_scores"))
    )


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    return scores.roc_auc(_trial_scores(spark, folder), MODEL_KEY)


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each model's ROC AUC from a histogram, with a checked error bound."""
    return scores.approx_roc_auc(_trial_scores(spark, folder), MODEL_KEY)


def confusion_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confusion counts, precision and recall per model, unweighted and class-weighted."""
    return scores.confusion_metrics(_trial_scores(spark, folder), MODEL_KEY)


def pr_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's precision-recall AUC, unweighted and class-weighted."""
    return scores.pr_auc(_trial_scores(spark, folder), MODEL_KEY)


def log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's cross-entropy, unweighted and class-weighted."""
    return scores.log_loss(_trial_scores(spark, folder), MODEL_KEY)


def novelty(spark: SparkSession, folder: str) -> DataFrame:
    """Compute novelty: how much each model avoids recommending the same items to everyone."""
    metrics = lists.list_metrics(
        trial_lists(spark, folder), MODEL_KEY, novelty=lists.novelty
    )
    return metrics.drop("distinct_items")


def perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute perplexity: how widely each model spreads its recommendations over the catalogue."""
    return lists.list_metrics(
        trial_lists(spark, folder), MODEL_KEY, perplexity=lists.perplexity
    )


def auc_by_history_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the models' ROC AUC per history bin, including their gain over the baseline."""
    return report.auc_by_history_bin(load_trial_examples(spark, folder), BASELINE_MODEL)


def score_metrics_by_history_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Compute log loss, precision-recall AUC and confusion counts per model and history bin."""
    return report.score_metrics_by_history_bin(load_trial_examples(spark, folder))


def list_metrics_by_history_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Compute novelty and perplexity per model and history bin."""
    scored = load_trial_examples(spark, folder)
    recommendations = trial_lists(spark, folder)
    return report.list_metrics_by_history_bin(scored, recommendations)


def custom_group_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a custom metric (average precision) per model and user."""
    model_scores = unpivot_scores(load_trial_examples(spark, folder))
    return custom.score_metrics(
        model_scores, ["model", "user_id"], metric_value=custom.average_precision
    )


def custom_metrics_by_history_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Compute custom metrics (average precision and coverage) per history bin, in wide format."""
    binned, bins = report.bin_scores(
        load_trial_examples(spark, folder), "slate_id", "pos", "user_id"
    )
    wide_metrics = report.metrics_by_bin(
        binned,
        trial_lists(spark, folder),
        of_scores={"average_precision": custom.average_precision},
        of_lists={"coverage": lists.coverage},
        titles={model: model for model in scores.get_model_names(binned)},
    )
    return bins.describe(wide_metrics).select(
        "bin", "bin_lo", "bin_hi", *wide_metrics.columns[1:]
    )


def custom_calibration_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a custom Python metric (calibration) per model, overall and by history bin."""
    model_scores = unpivot_scores(
        report.add_overall_bin(load_trial_examples(spark, folder))
    )
    return compute_mergeable_metric(
        model_scores.dropna(subset="score"), ["model", "bin"], CalibrationMetric()
    )


def auc_gain_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute AUC gains over baseline, overall and by bin, with user-level confidence intervals."""
    scored = report.add_overall_bin(load_trial_examples(spark, folder), "user_id")
    return compute_auc_gains(scored, BASELINE_MODEL, by=["bin"])


def click_rate_baseline_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute test AUC per history bin for a baseline that ranks by train click rate alone."""
    return report.evaluate_click_rate_baseline(
        build_examples(load_prepared_slates(spark, folder))
    )


def _trial_scores(spark: SparkSession, folder: str) -> DataFrame:
    return scores_by_model(load_trial_examples(spark, folder))
