"""Assign topics to an unlabelled corpus using spherical k-means on hashed TF-IDF features.

Languages have disjoint vocabularies, so clustering them together would only recover the languages.
Each language is clustered separately, and its topics are numbered from 0 by descending size.

Long texts resemble the language as a whole, so plain cosine similarity would assign them all to the
most generic centroid and leave only a few short texts for the other topics. Each centroid is
therefore standardised: its weights have mean 0 and variance 1 over the words of its language.
Only built-in DataFrame functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    expr,
    get,
    lit,
    pmod,
    posexplode,
    split,
    xxhash64,
)

from coldslate.functions.hashing import random_order, random_share
from coldslate.llm.frames import sanitised_text
from coldslate.runtime import checkpoint

# Feature hashing size and minimum word length in bytes. Shorter words carry little topic signal.
NUM_HASH_SLOTS = 2048
MIN_WORD_LENGTH = 4

# The centroids are broadcast, so topics and languages are capped to keep them within 32 MiB.
MAX_TOPICS, MAX_LANGUAGES = 64, 64

# Weights are fixed-point integers with this scale, so that sums do not depend on row order.
WEIGHT_SCALE = 1000

# A variance below this fraction of the mean square is only rounding error.
MIN_VARIANCE = 1e-12


@dataclass(frozen=True)
class TopicModel:
    """Fitted model. ``centres`` holds integer ``weights`` per ``language``, by slot and then topic."""

    centres: DataFrame
    topics: int

    def label(self, docs: DataFrame, *keep_cols: Column | str) -> DataFrame:
        """Predict ``topic`` from ``lang`` and ``text``, and return it with the narrow ``keep_cols``.

        The topic is 0 if a text has no known words or its language has no centroids. Word scores
        are aggregated map-side, so only one row per text is shuffled.
        """
        df = docs.select(*keep_cols, _language_key(), sanitised_text().alias("whole"))
        col_names = df.columns[: len(keep_cols)]
        df = df.withColumn("content", xxhash64("language", "whole"))
        words = _with_hash_slots(df.join(broadcast(self.centres), "language", "left"))
        scores = [
            expr(f"sum(weights[slot * {self.topics} + {n}])")
            for n in range(self.topics)
        ]
        doc_scores = (
            words.filter("pos = 0 OR slot IS NOT NULL")
            .groupBy(*col_names, "content")
            .agg(array(*scores).alias("scores"), expr("count_if(pos = 0) AS repeats"))
        )
        return doc_scores.withColumn(
            "repeat", expr("explode(sequence(1, repeats))")
        ).select(
            *col_names,
            expr(
                "int(ifnull(array_position(scores, array_max(scores)), 1)) - 1 AS topic"
            ),
        )


def fit_topics(
    docs: DataFrame,
    num_topics: int = 8,
    max_training_docs: int = 4096,
    num_iterations: int = 4,
    seed: int = 42,
) -> TopicModel:
    """Run Lloyd's algorithm from a random assignment of at most ``max_training_docs`` documents."""
    if not 0 < num_topics <= MAX_TOPICS:
        raise ValueError(f"between 1 and {MAX_TOPICS} topics can be learned")
    fraction = max_training_docs / max(docs.count(), 1)
    candidates = docs.filter(random_share(seed + 1, "doc_id") < fraction)
    candidates = candidates.select(
        random_order(seed, "doc_id", "text").alias("draw"), "lang", "text"
    )
    # Coalesce the bounded sample to one partition so that clustering needs no shuffle.
    sample = checkpoint(candidates.orderBy("draw").limit(max_training_docs)).coalesce(1)
    words = _with_hash_slots(
        sample.select("draw", _language_key(), sanitised_text().alias("whole"))
    )
    features = words.dropna(subset="slot").groupBy("draw", "language", "slot").count()
    doc_window = Window.partitionBy("draw")
    fraction = 1 / count("*").over(doc_window)
    term_frequency = col("count") / F.sum("count").over(doc_window)
    features = features.withColumns(
        {"share": fraction, "frequency": term_frequency}
    ).drop("count")
    features = checkpoint(features).coalesce(1)

    assignments = features.withColumn("topic", pmod("draw", lit(num_topics)))
    for _ in range(num_iterations + 1):
        model = TopicModel(
            checkpoint(_compute_centroids(assignments, num_topics)), num_topics
        )
        assignments = features.join(broadcast(model.label(sample, "draw")), "draw")
    return model


def _language_key() -> Column:
    """Hash ``lang`` into a null-safe join key."""
    return xxhash64(col("lang").cast("string")).alias("language")


def _with_hash_slots(docs: DataFrame) -> DataFrame:
    """Explode ``whole`` into one or more word rows with ``pos`` and ``slot`` (null for short words)."""
    words = docs.select("*", posexplode(split("whole", " ")).alias("pos", "word"))
    slot = expr(
        f"IF(octet_length(word) >= {MIN_WORD_LENGTH}, hash(word) & {NUM_HASH_SLOTS - 1}, NULL)"
    )
    return words.withColumn("slot", slot).drop("whole", "word")


def _compute_centroids(assignments: DataFrame, num_topics: int) -> DataFrame:
    """Compute standardised centroids. Each document has weight 1, split across its distinct slots.
    A slot's inverse document frequency is applied twice: once for the centroid and once for the
    document being scored. Unseen slots and empty topics have null weights.

    ``echoes`` holds the documents' scores against their own contribution to a centroid. New
    documents have no such contribution, so it is excluded from the mean.
    """

    def sum_by_topic(value_sql: str) -> Column:
        return array(
            *(expr(f"sum(IF(topic = {n}, {value_sql}, 0))") for n in range(num_topics))
        )

    slot_stats = assignments.groupBy("language", "slot").agg(
        count("*").alias("texts"),
        F.sum("frequency").alias("uses"),
        sum_by_topic("share").alias("shares"),
        sum_by_topic("share * frequency").alias("echoes"),
    )
    language_stats = slot_stats.groupBy("language").agg(
        expr(
            "map_from_entries(collect_list((slot, (texts, uses, shares, echoes)))) AS by_slot"
        ),
        array(*(F.round(F.sum(get("shares", n))) for n in range(num_topics))).alias(
            "sizes"
        ),
    )
    language_stats = language_stats.withColumn(
        "size", expr("aggregate(sizes, 0D, (a, b) -> a + b)")
    )
    language_stats = language_stats.orderBy(desc("size"), "language").limit(
        MAX_LANGUAGES
    )

    idf_squared = "pow(ln((size + 1) / slot.texts), 2)"

    def average_over_docs(term_sql: str) -> str:
        return f"aggregate(map_values(by_slot), 0D, (sum, slot) -> sum + {term_sql}) / size"

    mean = average_over_docs(
        f"(slot.uses * slot.shares[place] - slot.echoes[place]) * {idf_squared}"
    )
    mean_square = average_over_docs(
        f"slot.uses * pow(slot.shares[place] * {idf_squared}, 2)"
    )
    cluster = f"named_struct('rank', -own, 'place', place, 'mean', {mean}, 'square', {mean_square})"
    variance = f"greatest(cluster.square - pow(cluster.mean, 2), cluster.square * {MIN_VARIANCE})"
    weight = f"try_divide(slot.shares[cluster.place] * {idf_squared} - cluster.mean, sqrt({variance}))"
    slot_weights = f"transform(clusters, cluster -> int({weight} * {WEIGHT_SCALE}))"
    slots = f"transform(sequence(0, {NUM_HASH_SLOTS - 1}), number -> by_slot[number])"
    sorted_clusters = f"explode(array(sort_array(transform(sizes, (own, place) -> {cluster})))) AS clusters"
    weights = f"flatten(transform({slots}, slot -> {slot_weights})) AS weights"
    return language_stats.selectExpr("*", sorted_clusters).selectExpr(
        "language", weights
    )
