"""Build a ranker's retrieval index and use it to recommend items from the full catalogue."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide

from coldslate.jobs.workspace import Workspace
from coldslate.operators.examples import attach_user_vectors
from coldslate.operators.slates import first_row_per_user
from coldslate.ranking.model import Ranker
from coldslate.ranking.retrieval import IndexSettings, RetrievalIndex

log = logging.getLogger(__name__)


def store_index(
    workspace: Workspace,
    ranker: Ranker,
    users: DataFrame,
    items: DataFrame,
    made_from: Sequence,
    settings: IndexSettings = IndexSettings(),
) -> None:
    """Fit and save the ranker's item index if it is missing or stale, or ``overwrite`` is set."""
    index_folder = workspace.retrieval_index(ranker.name)
    made_from = [*made_from, settings]
    if workspace.overwrite or not index_folder.is_fresh(made_from):
        with index_folder.new_version(made_from) as version_path:
            RetrievalIndex.fit(ranker, users, items, settings).write(version_path)


def store_recommendations(
    workspace: Workspace, ranker: Ranker, users: DataFrame
) -> DataFrame:
    """Write and return each user's recommendations, using the saved index and exact ranker scores.

    The ``retrieval_report_<ranker>`` table records the fraction of user-item pairs that were scored.
    """
    index = RetrievalIndex.read(
        workspace.spark, workspace.retrieval_index(ranker.name).current()
    )
    recommendations = (
        workspace.table(f"retrieved_{ranker.name}")
        .write(index.recommend(users, ranker))
        .read()
    )
    scored_pairs = coalesce(F.sum("shortlisted"), lit(0))
    report = recommendations.filter("rank = 1").agg(
        count("*").alias("users"),
        lit(index.item_count).alias("items"),
        scored_pairs.alias("scored_pairs"),
        try_divide(scored_pairs, count("*") * float(index.item_count)).alias(
            "scored_share"
        ),
        lit(index.audited_recall).cast("double").alias("audited_recall"),
    )
    report_table = workspace.table(f"retrieval_report_{ranker.name}").write(report)
    log.info("retrieval for %s: %s", ranker.name, report_table.read().first().asDict())
    return recommendations


def retrieve_on_workspace(
    workspace: Workspace, model_name: str, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Fit a trained ranker's index on the train users and recommend items to the test users."""

    def load_users(split: str) -> DataFrame:
        unique_users = first_row_per_user(workspace.slates(split).read())
        return attach_user_vectors(unique_users, workspace.user_vectors(split).read())

    models = workspace.models()
    items = workspace.catalogue("main")
    dependencies = [
        models.checkpoint(model_name),
        items,
        workspace.user_vectors("train"),
    ]
    ranker = models.load(model_name)
    store_index(
        workspace, ranker, load_users("train"), items.read(), dependencies, settings
    )
    return store_recommendations(workspace, ranker, load_users("test"))
