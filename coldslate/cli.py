"""The command line: one subcommand per job. Each prints the first rows of its result."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from coldslate.defaults import SEED, SPLITS, TARGET_CATEGORY
from coldslate.embeddings.skipgram import SkipGram
from coldslate.jobs import represent
from coldslate.jobs.deliver import append_slates, apply_delivery, index_slates
from coldslate.jobs.end_to_end import evaluate_saved_rankers, train_on_workspace
from coldslate.jobs.examples import DailyExamples
from coldslate.jobs.explore import explore_dataset
from coldslate.jobs.prepare import RawLogs, prepare_dataset
from coldslate.jobs.refresh import refresh_dataset
from coldslate.jobs.retrieve import retrieve_on_workspace
from coldslate.jobs.workspace import Workspace
from coldslate.operators.sampling import SampleFractions
from coldslate.ranking.retrieval import IndexSettings
from coldslate.ranking.schedule import Schedule
from coldslate.ranking.settings import COMPARED_MODELS, PRESETS
from coldslate.schemas import ITEM_VECTORS
from coldslate.session import build_session
from coldslate.sources.tables import InputTables
from coldslate.sources.tsv import read_raw_catalogue, read_raw_slates

Job = Callable[[Workspace, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("coldslate").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    options.job(Workspace(spark, options.workspace, options.overwrite), options).show(
        options.show
    )


def _run_prepare(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Publish the cold-start dataset from raw tab-separated logs."""
    logs = _read_raw_logs(workspace, options)
    if options.index:
        index_slates(workspace, logs)
    return prepare_dataset(workspace, logs, options.category)


def _run_deliver(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Merge a catalogue delivery into an indexed dataset, reprocessing only affected slates."""
    delivery = read_raw_catalogue(workspace.spark, options.catalogue, options.quoted)
    affected_slates = apply_delivery(workspace, delivery, options.category)
    return affected_slates.groupBy("split", "prepared_before", "prepared_after").count()


def _run_append(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Append raw logs to an indexed dataset, processing only new slates."""
    paths = {split: path for split in SPLITS if (path := getattr(options, split))}
    slates = {
        split: read_raw_slates(workspace.spark, path) for split, path in paths.items()
    }
    return (
        append_slates(workspace, slates, options.category)
        .groupBy("split", "outcome")
        .count()
    )


def _run_refresh(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Merge a new catalogue delivery into the published dataset."""
    logs = _read_raw_logs(workspace, options)
    changes = refresh_dataset(workspace, logs.slates, logs.catalogue, options.category)
    return changes.groupBy("split", "outcome").count()


def _read_raw_logs(workspace: Workspace, options: argparse.Namespace) -> RawLogs:
    paths = (options.train, options.test, options.catalogue)
    return RawLogs.from_text(workspace.spark, *paths, options.quoted)


def _run_explore(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Report on the published dataset."""
    return explore_dataset(workspace)


def _run_represent(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Write user vectors and an item map, from pretrained or newly trained item vectors."""
    if options.vectors:
        vectors = workspace.spark.read.schema(ITEM_VECTORS).parquet(options.vectors)
        represent.import_item_vectors(workspace, vectors, options.vectors)
    elif options.word_vectors:
        represent.import_word_vector_file(workspace, options.word_vectors)
    else:
        represent.learn_item_vectors(workspace, SkipGram(seed=options.seed))
    return represent.represent_users(workspace, map_without=options.category)


def _run_train(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Train rankers on the published dataset and its user vectors, and compare them."""
    params = {
        name: getattr(options, name)
        for name in ("epochs", "shards", "merges", "momentum")
    }
    schedule = Schedule(seed=options.seed, **params)
    fractions = SampleFractions(*options.sample, *options.sample_sizes)
    return train_on_workspace(
        workspace, options.category, schedule, options.models, fractions
    )


def _run_recommend(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Index a trained ranker and recommend items from the full catalogue to every test user."""
    settings = IndexSettings(shortlist=options.shortlist, seed=options.seed)
    return retrieve_on_workspace(workspace, options.model, settings)


def _run_evaluate(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Run the full pipeline on a folder of input tables and evaluate its exported rankers."""
    return evaluate_saved_rankers(
        workspace.spark,
        options.tables,
        workspace.root,
        options.category,
        options.seed,
        workspace.overwrite,
        options.models,
        SampleFractions(*options.sample, *options.sample_sizes),
    )


def _run_backfill(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Backfill the missing days of training examples."""
    logs = RawLogs.from_tables(InputTables(workspace.spark, options.tables))
    path = f"{workspace.root}/daily_examples"
    daily = DailyExamples(
        logs.slates["train"], logs.catalogue, path, logs.origin, options.category
    )
    daily.backfill(workspace.overwrite, options.max_days)
    return daily.summary()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="coldslate", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(name: str, job: Job) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        cmd.set_defaults(job=job)
        cmd.add_argument(
            "workspace", help="the folder that the jobs read from and write to"
        )
        cmd.add_argument(
            "--category", default=TARGET_CATEGORY, help="the target category"
        )
        cmd.add_argument("--seed", type=int, default=SEED)
        cmd.add_argument(
            "--overwrite", action="store_true", help="redo finished stages too"
        )
        cmd.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        return cmd

    prepare = add_job("prepare", _run_prepare)
    refresh = add_job("refresh", _run_refresh)
    prepare.add_argument(
        "--index", action="store_true", help="also index the logs for deliveries"
    )
    logs = ("train", "test")
    for cmd, names in (
        (prepare, logs),
        (refresh, logs),
        (add_job("deliver", _run_deliver), ()),
    ):
        for name in (*names, "catalogue"):
            cmd.add_argument(
                f"--{name}", required=True, metavar="PATH", help="a file or folder"
            )
        cmd.add_argument(
            "--quoted", action="store_true", help="the catalogue has quoted fields"
        )
    append = add_job("append", _run_append)
    for name in logs:
        append.add_argument(f"--{name}", metavar="PATH", help="a file or folder")
    add_job("explore", _run_explore)
    vectors = add_job("represent", _run_represent).add_mutually_exclusive_group()
    vectors.add_argument(
        "--vectors", metavar="PATH", help="Parquet rows of item_id and embedding"
    )
    vectors.add_argument(
        "--word-vectors", metavar="PATH", help="a word-vector text file"
    )
    train = add_job("train", _run_train)
    evaluate = add_job("evaluate", _run_evaluate)
    train.add_argument("--epochs", type=int, default=Schedule.epochs)
    train.add_argument(
        "--shards", type=int, default=Schedule.shards, help="tasks that add a merge"
    )
    train.add_argument(
        "--merges", type=int, default=Schedule.merges, help="the most in an epoch"
    )
    train.add_argument(
        "--momentum", type=float, default=Schedule.momentum, help="across merges"
    )
    recommend = add_job("recommend", _run_recommend)
    recommend.add_argument(
        "--model", required=True, help="a ranker that train has saved"
    )
    recommend.add_argument("--shortlist", type=int, default=IndexSettings.shortlist)
    backfill = add_job("backfill", _run_backfill)
    backfill.add_argument("--max-days", type=int, help="stop after this many days")
    for cmd in (train, evaluate):
        cmd.add_argument(
            "--models", nargs="+", choices=PRESETS, default=COMPARED_MODELS
        )
        cmd.add_argument(
            "--sample",
            nargs=2,
            type=float,
            default=SampleFractions()[:2],
            metavar=("USERS", "ITEMS"),
            help="the fractions of users and of items that novelty is measured on",
        )
        cmd.add_argument(
            "--sample-sizes",
            nargs=2,
            type=int,
            default=(),
            metavar=("USERS", "ITEMS"),
            help="lower those fractions to give about so many users and items",
        )
    for cmd in (evaluate, backfill):
        cmd.add_argument(
            "--tables", required=True, metavar="FOLDER", help="the input tables"
        )
    return parser
