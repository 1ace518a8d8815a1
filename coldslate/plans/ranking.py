"""Queries that save, apply and train click rankers."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Params
from pyspark.sql import DataFrame, SparkSession

from coldslate.evaluation.report import auc_by_history_bin
from coldslate.evaluation.scores import unpivot_scores
from coldslate.jobs.end_to_end import evaluate_saved_rankers, train_and_evaluate
from coldslate.jobs.retrieve import store_index, store_recommendations
from coldslate.jobs.train import train_and_save
from coldslate.jobs.workspace import Workspace
from coldslate.ml.stages import ClickRanker, DesignMatrix, UserVectorPooler
from coldslate.operators.catalogue import build_vocabularies, main_catalogue
from coldslate.operators.design_matrix import ALL_BLOCKS, SparseEncoder
from coldslate.operators.frames import union_with_label
from coldslate.operators.slates import first_row_per_user
from coldslate.plans.examples import evaluation_samples
from coldslate.plans.inputs import (
    articles,
    load_prepared_slates,
    load_saved_ranker,
    table,
    with_pretrained_user_vectors,
)
from coldslate.ranking.fine_tuning import fine_tune
from coldslate.ranking.forest import SparseForest
from coldslate.ranking.model import Ranker, tensor_checksums
from coldslate.ranking.recommend import recommend, recommend_from_catalogue
from coldslate.ranking.schedule import Schedule, TrainingPlan
from coldslate.ranking.scoring import score_slates
from coldslate.ranking.settings import COMPARED_MODELS, PRESETS, SIDE_DATA_MODELS
from coldslate.ranking.training import new_ranker, train_ranker
from coldslate.runtime import (
    TemporaryFolder,
    map_concurrently,
    scratch_folder,
    write_scratch_table,
)
from coldslate.sources.tables import InputTables

SCORED_COLUMNS = ("slate_id", "pos", "item_id", "click", "score")


def ranker_checkpoint_store(spark: SparkSession, folder: str) -> DataFrame:
    """Save each exported ranker as a checkpoint, reload it, and return its tensor checksums."""
    store = Workspace.scratch(spark).models()
    models = table(spark, folder, "ranker_layers").select("model").distinct()
    model_names = sorted(row.model for row in models.collect())

    def save_and_load(name: str) -> DataFrame:
        store.save(load_saved_ranker(spark, folder, name))
        return store.load(name).weights

    loaded_weights = map_concurrently(spark, save_and_load, model_names)
    return tensor_checksums(
        union_with_label(dict(zip(model_names, loaded_weights)), "model")
    )


def score_stacked(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test examples with the saved ranker that uses no side data."""
    return _score_test_split(load_saved_ranker(spark, folder, "stacked"), folder)


def score_with_subcategories(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test examples with the saved ranker that also uses subcategory history."""
    return _score_test_split(load_saved_ranker(spark, folder, "subcategories"), folder)


def score_parallel(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test examples with the saved two-tower ranker that also uses the user vector."""
    return _score_test_split(load_saved_ranker(spark, folder, "parallel"), folder)


def score_ranker_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test examples with the saved low-rank and unnormalised rankers in one pass."""
    rankers = [
        load_saved_ranker(spark, folder, name) for name in ("low_rank", "unnormalised")
    ]
    scored = score_slates(load_prepared_slates(spark, folder, "test"), rankers)
    return unpivot_scores(scored).select("model", "slate_id", "pos", "score")


def side_data_auc_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Compute saved rankers' AUC gain from side data per history bin, including empty histories."""
    rankers = [load_saved_ranker(spark, folder, name) for name in COMPARED_MODELS]
    slates = with_pretrained_user_vectors(
        load_prepared_slates(spark, folder, "test"), folder
    )
    return auc_by_history_bin(score_slates(slates, rankers), baseline="stacked")


def recommend_sampled_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 sampled items per sampled user for each of the three compared rankers."""
    users, items = evaluation_samples(spark, folder)
    rankers = [load_saved_ranker(spark, folder, name) for name in COMPARED_MODELS]
    recommendations = recommend(users, items, rankers).join(users, "user_id")
    return recommendations.select(
        "model", "bin", "user_draw", "rank", "user_id", "item_id", "score"
    )


def recommend_full_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Write each test user's top 20 recommendations, using all target items as candidates."""
    users = first_row_per_user(load_prepared_slates(spark, folder, "test"))
    items = main_catalogue(articles(spark, folder))
    recommendations = recommend_from_catalogue(
        users, items, load_saved_ranker(spark, folder, "unnormalised")
    )
    output_table = (
        Workspace.scratch(spark)
        .table("recommendations")
        .write(recommendations.drop("model"))
    )
    return output_table.read().drop("audited_recall")


def retrieve_and_rerank(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save an index, retrieve and rerank 50 items per test user, and write the top 20."""
    workspace = Workspace.scratch(spark)
    ranker = load_saved_ranker(spark, folder, "parallel")

    def load_users(split: str) -> DataFrame:
        first_slates = first_row_per_user(load_prepared_slates(spark, folder, split))
        histories = first_slates.select("user_id", "history", "history_all")
        return with_pretrained_user_vectors(histories, folder)

    items = main_catalogue(articles(spark, folder))
    store_index(workspace, ranker, load_users("train"), items, made_from=[folder])
    return store_recommendations(workspace, ranker, load_users("test"))


def raw_logs_to_ranker_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline from raw logs to the evaluation report for the three saved rankers."""
    return evaluate_saved_rankers(spark, folder, scratch_folder(spark, "workspace"))


def train_and_evaluate_rankers(spark: SparkSession, folder: str) -> DataFrame:
    """Train the three compared rankers, and report their accuracy and novelty by history size."""
    return train_and_evaluate(spark, folder, scratch_folder(spark, "workspace"))


def train_stacked_ranker(spark: SparkSession, folder: str) -> DataFrame:
    """Train the ranker without side data and score the test examples."""
    return _train_and_score(spark, folder, "stacked")


def train_subcategory_ranker(spark: SparkSession, folder: str) -> DataFrame:
    """Train the ranker with subcategory history as side data and score the test examples."""
    return _train_and_score(spark, folder, "subcategories")


def train_parallel_ranker(spark: SparkSession, folder: str) -> DataFrame:
    """Train the ranker with the user vector as side data and score the test examples."""
    return _train_and_score(spark, folder, "parallel")


def train_side_data_rankers(spark: SparkSession, folder: str) -> DataFrame:
    """Train rankers on only the candidate item and side data, and score the test examples.

    Also write their ROC AUC per history bin to the same workspace.
    """
    workspace = Workspace.scratch(spark)
    rankers = map_concurrently(
        spark, lambda name: _train(workspace, folder, name), SIDE_DATA_MODELS
    )
    slates = with_pretrained_user_vectors(
        load_prepared_slates(spark, folder, "test"), folder
    )
    scored = write_scratch_table(score_slates(slates, rankers), "scores")
    workspace.table("report_auc_by_bin").write(
        auc_by_history_bin(scored, SIDE_DATA_MODELS[0])
    )
    columns = ("model", "slate_id", "pos", "item_id", "click", "history_size", "score")
    return unpivot_scores(scored).select(*columns)


def ranker_training_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Train the ranker without side data and return class-weighted loss and accuracy per epoch."""
    vocabularies = build_vocabularies(articles(spark, folder))
    slates = load_prepared_slates(spark, folder, "train")
    _, progress = train_ranker(
        new_ranker("stacked", PRESETS["stacked"], vocabularies), slates
    )
    return progress


def ranker_training_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise tasks, examples and updated embeddings per merge in stacked ranker training."""
    ranker = new_ranker(
        "stacked", PRESETS["stacked"], build_vocabularies(articles(spark, folder))
    )
    plan = TrainingPlan.of(
        ranker, load_prepared_slates(spark, folder, "train"), Schedule()
    )
    return plan.summary(ranker)


def train_ranker_pipeline(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save an ML pipeline of pooling and the parallel ranker; score the test examples."""
    pooler = UserVectorPooler(
        vectorsPath=InputTables(spark, folder).path("pretrained_vectors")
    )
    scored = _transform_with_saved_pipeline(
        spark, folder, pooler, ClickRanker(network="parallel")
    )
    return scored.select(*SCORED_COLUMNS)


def train_logistic_pipeline(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a baseline ML pipeline, and score the test examples.

    The pipeline applies MLlib's logistic regression to the sparse design matrix.
    """
    design_matrix = DesignMatrix(length=True, categories=True, subcategories=True)
    classifier = LogisticRegression(labelCol="click", maxIter=20, regParam=0.1)
    scored = _transform_with_saved_pipeline(spark, folder, design_matrix, classifier)
    click_probability = vector_to_array(scored["probability"])[1]
    return scored.withColumn("score", click_probability).select(*SCORED_COLUMNS)


def resume_ranker_training(spark: SparkSession, folder: str) -> DataFrame:
    """Fine-tune the saved unnormalised ranker for three steps and return train and test losses."""
    ranker = load_saved_ranker(spark, folder, "unnormalised")
    slates = load_prepared_slates(spark, folder)
    _, losses = fine_tune(ranker, slates, scratch_folder(spark, "fine-tuning"))
    return losses


def train_sparse_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a random forest on the sparse features, and score the test examples."""
    encoder = SparseEncoder(build_vocabularies(articles(spark, folder)), ALL_BLOCKS)
    forest = SparseForest.fit(load_prepared_slates(spark, folder, "train"), encoder)
    forest.save(scratch_folder(spark, "forest"))
    return forest.score(load_prepared_slates(spark, folder, "test")).select(
        *SCORED_COLUMNS
    )


def _transform_with_saved_pipeline(
    spark: SparkSession, folder: str, *stages: Params
) -> DataFrame:
    path = scratch_folder(spark, "ml-pipeline")
    with TemporaryFolder(spark, "slates") as temp_folder:
        Pipeline(stages=stages).fit(
            temp_folder.table(load_prepared_slates(spark, folder, "train"))
        ).save(path)
    return PipelineModel.load(path).transform(
        load_prepared_slates(spark, folder, "test")
    )


def _load_model_slates(
    spark: SparkSession, folder: str, split: str, model_name: str
) -> DataFrame:
    """Load a split's prepared slates, adding user vectors if the ranker requires them."""
    slates = load_prepared_slates(spark, folder, split)
    settings = PRESETS[model_name]
    if all(feature.table for feature in settings.features):
        return slates
    sequence_cols = {
        "history",
        *(feature.column for feature in settings.user_features if feature.table),
    }
    inputs = slates.select(
        "slate_id", "user_id", "impressions", "history_all", *sorted(sequence_cols)
    )
    return with_pretrained_user_vectors(inputs, folder)


def _score_test_split(ranker: Ranker, folder: str) -> DataFrame:
    slates = _load_model_slates(
        ranker.weights.sparkSession, folder, "test", ranker.name
    )
    return unpivot_scores(score_slates(slates, [ranker])).select(*SCORED_COLUMNS)


def _train(workspace: Workspace, folder: str, model_name: str) -> Ranker:
    slates = _load_model_slates(workspace.spark, folder, "train", model_name)
    vocabularies = build_vocabularies(articles(workspace.spark, folder))
    return train_and_save(
        workspace, model_name, PRESETS[model_name], slates, vocabularies, [folder]
    )


def _train_and_score(spark: SparkSession, folder: str, model_name: str) -> DataFrame:
    return _score_test_split(
        _train(Workspace.scratch(spark), folder, model_name), folder
    )
