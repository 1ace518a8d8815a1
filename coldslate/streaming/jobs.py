"""Streaming jobs whose output matches the equivalent batch job over all input received so far.

Duplicate and late rows can arrive days apart and must still be counted once in the correct group,
so no job sets a watermark. State holds keys and at most one slate per user; use the RocksDB state
store, as :func:`coldslate.session.build_session` does.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    current_timestamp,
    explode,
    expr,
    spark_partition_id,
    struct,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from coldslate.defaults import MIN_OCCURRENCES, TARGET_CATEGORY
from coldslate.embeddings.pooling import with_user_vectors
from coldslate.evaluation.scores import (
    DECISION_THRESHOLD,
    cross_entropy,
    unpivot_scores,
)
from coldslate.functions.text import parse_time, tokens
from coldslate.operators.cold_start import prepare_slates
from coldslate.operators.slates import first_slate_per_user, pack_sequences
from coldslate.ranking.model import Ranker
from coldslate.ranking.scoring import score_slates
from coldslate.schemas import PREPARED_SLATES
from coldslate.streaming.tables import (
    AppendTable,
    KeyedTable,
    additive_merge,
    upsert_merge,
)

COUNTED_SLATE_SCHEMA = "time string, slate_id bigint, history_all string"
COUNT_DELTA_SCHEMA = "history_all string, occurrences bigint"


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch writer and a reader for the stored result.

    The checkpoint is stored alongside the result under ``folder``, so a job using the same folder
    resumes from it. ``feeder`` is an optional upstream job whose output this job consumes.
    """

    rows: DataFrame
    folder: str
    store_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    feeder: "StreamJob | None" = None

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start in the background, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        upstream_queries = self.feeder.start(**trigger) if self.feeder else []
        return [
            *upstream_queries,
            self._start(trigger or {"processingTime": "1 minute"}),
        ]

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        if self.feeder:
            self.feeder.catch_up()
        self._start({"availableNow": True}).awaitTermination()
        return self.result()

    def _start(self, trigger: dict) -> StreamingQuery:
        return (
            self.rows.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .foreachBatch(self._process)
            .start()
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the micro-batch using the caller's SparkSession.

        Stateful streams run in a session with adaptive query execution disabled, where skewed
        joins on popular items would not be split.
        """
        spark = self.rows.sparkSession
        view_name = f"batch_{uuid.uuid4().hex}"
        batch_df.createGlobalTempView(view_name)
        try:
            database = spark.conf.get("spark.sql.globalTempDatabase")
            self.store_batch(spark.table(f"{database}.{view_name}"), batch_id)
        finally:
            spark.catalog.dropGlobalTempView(view_name)


def deduplicate_stream(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row for each key, with no state expiry.

    Spark's streaming deduplication sends all rows for a key to one task. To limit skew, a first
    pass salted with the input partition id spreads hot keys and removes most duplicates.
    """
    salted_df = stream_df.withColumn("reader", spark_partition_id())
    return (
        salted_df.dropDuplicates([*keys, "reader"]).drop("reader").dropDuplicates(keys)
    )


def cold_start_slates(
    raw_df: DataFrame,
    catalogue: DataFrame,
    folder: str,
    category: str = TARGET_CATEGORY,
) -> StreamJob:
    """Build a job that appends each incoming slate to the cold-start dataset exactly once."""
    table = AppendTable(raw_df.sparkSession, f"{folder}/slates", PREPARED_SLATES)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(batch_id, prepare_slates(batch_df, catalogue, category))

    return StreamJob(
        deduplicate_stream(raw_df, ["slate_id"]), folder, write_batch, table.read
    )


def scored_slates(
    raw_df: DataFrame,
    catalogue: DataFrame,
    ranker: Ranker,
    folder: str,
    category: str = TARGET_CATEGORY,
    item_vectors: DataFrame | None = None,
) -> StreamJob:
    """Build a job that scores and ranks the target items of each incoming slate exactly once.

    If the ranker uses user vectors, ``item_vectors`` is required to compute them by pooling.
    """
    schema = "slate_id bigint, pos int, user_id string, item_id string, score double, rank int"
    table = AppendTable(raw_df.sparkSession, f"{folder}/scores", schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        slates = prepare_slates(batch_df, catalogue, category)
        if item_vectors is not None:
            slates = with_user_vectors(slates, item_vectors)
        scored_df = unpivot_scores(score_slates(slates, [ranker]))
        rank_expr = (
            "row_number() OVER (PARTITION BY slate_id ORDER BY score DESC, pos) AS rank"
        )
        ranked_df = scored_df.selectExpr(
            "slate_id", "pos", "user_id", "item_id", "score", rank_expr
        )
        table.add(batch_id, ranked_df)

    return StreamJob(
        deduplicate_stream(raw_df, ["slate_id"]), folder, write_batch, table.read
    )


def current_user_vectors(
    raw_df: DataFrame, item_vectors: DataFrame, folder: str
) -> StreamJob:
    """Build a job that upserts each user's vector from their latest slate with a valid timestamp.

    The latest slate is a running maximum, so it is partially aggregated before the shuffle and is
    unaffected by duplicate or older slates. Vectors are recomputed only for users in the batch.
    """
    schema = (
        "user_id string, slate_id bigint, ts timestamp_ntz, known_items int, "
        "user_embedding array<float>"
    )
    table = KeyedTable(
        raw_df.sparkSession, f"{folder}/users", schema, upsert_merge(["user_id"])
    )
    latest_slates = (
        raw_df.withColumn("ts", parse_time("shown_at"))
        .dropna(subset=["user_id", "ts"])
        .groupBy("user_id")
        .agg(
            expr(
                "max_by(struct(slate_id, ts, history), struct(ts, slate_id)) AS latest"
            )
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        slates = batch_df.select("user_id", "latest.*").withColumn(
            "history", tokens("history")
        )
        table.add(batch_id, with_user_vectors(slates, item_vectors, "history"))

    return StreamJob(latest_slates, folder, write_batch, table.read)


def item_popularity(
    raw_df: DataFrame,
    catalogue: DataFrame,
    folder: str,
    category: str = TARGET_CATEGORY,
) -> StreamJob:
    """Build a job that counts history items in users' first slates, retracting superseded counts.

    The first stream prepares slates and writes each user's earliest per batch as a candidate. The
    second keeps only candidates that precede all of that user's other slates. The third tracks each
    user's counted slate in the state store, calling Python only when their first slate changes.
    """
    spark = raw_df.sparkSession
    candidates = AppendTable(
        spark, f"{folder}/candidates", f"user_id string, {COUNTED_SLATE_SCHEMA}"
    )
    first_slates = AppendTable(
        spark, f"{folder}/firsts", f"user_id string, {COUNTED_SLATE_SCHEMA}"
    )
    counts = KeyedTable(
        spark,
        f"{folder}/counts",
        "item_id string, occurrences bigint",
        additive_merge(["item_id"], "occurrences"),
    )

    def write_candidates(batch_df: DataFrame, batch_id: int) -> None:
        slates = pack_sequences(
            first_slate_per_user(prepare_slates(batch_df, catalogue, category))
        )
        # Timestamp strings sort chronologically and before any letter, so invalid times sort last.
        time_expr = "coalesce(string(ts), 'unreadable') AS time"
        candidates.add(
            batch_id, slates.selectExpr("user_id", time_expr, "slate_id", "history_all")
        )

    def write_first_slates(batch_df: DataFrame, batch_id: int) -> None:
        first_slates.add(batch_id, batch_df)

    def write_count_deltas(batch_df: DataFrame, batch_id: int) -> None:
        deltas = batch_df.select(
            explode(tokens("history_all")).alias("item_id"), "occurrences"
        )
        counts.add(batch_id, counts.merge(deltas))

    def read_counts() -> DataFrame:
        return counts.read().withColumn(
            "long_tail", col("occurrences") < MIN_OCCURRENCES
        )

    prepare_job = StreamJob(
        raw_df, f"{folder}/preparation", write_candidates, candidates.read
    )
    earliest_df = _new_first_slates(candidates.stream())
    filter_job = StreamJob(
        earliest_df,
        f"{folder}/screening",
        write_first_slates,
        first_slates.read,
        prepare_job,
    )
    deltas = (
        first_slates.stream()
        .groupBy("user_id")
        .applyInPandasWithState(
            _update_earliest_slate,
            COUNT_DELTA_SCHEMA,
            COUNTED_SLATE_SCHEMA,
            "update",
            "NoTimeout",
        )
    )
    return StreamJob(deltas, folder, write_count_deltas, read_counts, filter_job)


def hourly_model_quality(scored: DataFrame, folder: str) -> StreamJob:
    """Build a job that tracks label counts, TP, FP and log loss by model and ``logged_at`` hour."""
    group_keys = ["model", "hour_start"]
    # Truncate to the hour by subtraction so the result is independent of the session time zone.
    past_the_hour = (
        "make_dt_interval(0, 0, minute(logged_at), date_part('SECOND', logged_at))"
    )
    deduped_df = deduplicate_stream(
        scored.drop("user_id", "history", "item_id"), ["slate_id", "pos"]
    )
    metrics = (
        unpivot_scores(deduped_df)
        .dropna(subset="score")
        .withColumn("hour_start", expr(f"logged_at - {past_the_hour}"))
        .groupBy(group_keys)
        .agg(
            count("*").alias("examples"),
            expr("count_if(click = 1) AS clicks"),
            expr(f"count_if(score > {DECISION_THRESHOLD} AND click = 1) AS tp"),
            expr(f"count_if(score > {DECISION_THRESHOLD} AND click = 0) AS fp"),
            avg(cross_entropy()).alias("log_loss"),
        )
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in metrics.dtypes)
    table = KeyedTable(
        scored.sparkSession, f"{folder}/hours", schema, upsert_merge(group_keys)
    )
    return StreamJob(
        metrics,
        folder,
        lambda batch_df, batch_id: table.add(batch_id, batch_df),
        table.read,
    )


def _new_first_slates(candidates: DataFrame) -> DataFrame:
    """Emit only the slates that become their user's earliest in the current batch.

    A running minimum emits every user in a batch, even if unchanged. Each slate is therefore tagged
    with the batch timestamp, which is stable across replays, and only current minimums are kept.
    """
    timestamped_df = candidates.withColumn("arrived", current_timestamp())
    earliest = F.min(struct("time", "slate_id", "history_all", "arrived")).alias(
        "earliest"
    )
    first_slates = (
        timestamped_df.groupBy("user_id").agg(earliest).select("user_id", "earliest.*")
    )
    return first_slates.where(col("arrived") == current_timestamp()).drop("arrived")


def _update_earliest_slate(
    user: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Store a user's new earliest slate, emitting +1 for its history and -1 for any it replaces."""
    earliest = min(
        min(zip(pdf.time, pdf.slate_id, pdf.history_all)) for pdf in arrivals
    )
    previous = state.getOption
    if previous is None or earliest < previous:
        state.update(earliest)
        deltas = [(earliest[-1], 1)] + ([(previous[-1], -1)] if previous else [])
        yield pd.DataFrame(deltas, columns=["history_all", "occurrences"])
