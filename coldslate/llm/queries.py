"""Predefined queries that each apply one corpus operator to a DataFrame or a Parquet table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    get,
    lit,
    map_entries,
    map_from_entries,
    octet_length,
    posexplode,
    sha2,
    size,
    sort_array,
    to_json,
    when,
)

from coldslate.llm.bpe import Tokenizer, read_ranks
from coldslate.llm.digests import compute_id_list_digests
from coldslate.llm.embedding_dedup import find_embedding_duplicates
from coldslate.llm.jaccard import find_near_duplicate_classes
from coldslate.llm.mixing import compute_mixing_decisions
from coldslate.llm.nearest import build_index
from coldslate.llm.prefix_trie import build_prefix_trie
from coldslate.llm.quality import classify_quality, fit_quality_model
from coldslate.llm.revisits import resolve_revisits
from coldslate.llm.sharding import shuffle_into_shards
from coldslate.llm.suffixes import with_deduplicated_bytes
from coldslate.llm.toxicity import fit_toxicity_model, score_toxicity
from coldslate.llm.url_filter import classify_pages, rules_from_list
from coldslate.llm.vectors import is_finite
from coldslate.llm.warc import parse_records
from coldslate.llm.whitening import exact_deviation, fit_whitening, identity_error
from coldslate.operators.joins import join_table
from coldslate.runtime import write_scratch_table

# Allow and block rules for filtering pages by host and path.
URL_RULES = (
    "allow org/",
    "block example.org/es/",
    "block example.org/en/1",
    "allow com/fr/",
    "block com/de/",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and ``kept`` flag from a weakly supervised model."""
    docs = read_table(spark, folder, "documents")
    return classify_quality(docs, fit_quality_model(docs)).select(
        "doc_id", "quality_score", "kept"
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's match count (same label, cosine >= 0.98) and connected component."""
    return find_embedding_duplicates(
        read_table(spark, folder, "embeddings"), 0.98, within="label"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes; return removal stats and output digest per document."""
    deduplicated = with_deduplicated_bytes(
        read_table(spark, folder, "documents"), min_bytes=100
    )
    return deduplicated.select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        (_text_bytes() - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the documents from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    labels = (
        read_table(spark, folder, "labels")
        .select("doc_id", "toxic")
        .filter(~is_held_out)
    )
    model = fit_toxicity_model(join_table(docs, labels, ["doc_id"], salt_by="doc_id"))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's duplicate class and match count (5-word shingles, Jaccard >= 0.8)."""
    return find_near_duplicate_classes(read_table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded bytes."""
    round_tripped = Tokenizer(spark, read_ranks()).round_trip(
        read_table(spark, folder, "documents")
    )
    return round_tripped.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For each ``vec_id`` divisible by 20, return the top 20 of all vectors by inner product."""
    vectors = read_table(spark, folder, "embeddings")
    return build_index(vectors).search(vectors.filter(col("vec_id") % 20 == 0), k=20)


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position after a uniform shuffle into 16 shards of equal row count."""
    sharded = shuffle_into_shards(read_table(spark, folder, "documents"), shards=16)
    return sharded.select(
        "doc_id",
        (_text_bytes() + 1).alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's topic, raking weight, sampling probability and ``kept`` flag.

    Rare sources, languages and topics may fall short by a combined 0.5% of the tokens, so that
    they do not force the rest to be downsampled.
    """
    docs = read_table(spark, folder, "documents")
    decisions = compute_mixing_decisions(docs, shortfall=0.005, strays_only=True)
    decisions = decisions.withColumn("kept", col("copies") > 0).drop("copies")
    return decisions.withColumnRenamed("rate", "probability")


def revisit_digests(records: DataFrame) -> DataFrame:
    """Return the outcome, original record, headers and payload digest of each WARC revisit."""
    digests = {
        "headers": to_json(map_from_entries(sort_array(map_entries("headers")))),
        "payload_bytes": octet_length("payload"),
        "payload_sha256": sha2("payload", 256),
    }
    return resolve_revisits(parse_records(records)).withColumns(digests).drop("payload")


def url_verdicts(pages: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Return each page's verdict under ``URL_RULES`` and the rule or alias that determined it."""
    classified = classify_pages(
        pages, rules_from_list(pages.sparkSession, URL_RULES), redirects
    )
    columns = (
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "alias_group",
        "blocked_alias",
    )
    return classified.select(*columns)


def whitening_report(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Audit whitening, with one row per integer-valued vector and 1-based principal ``component``.

    Each row has the ``whitened`` value, the component's ``explained`` variance ratio, and the
    ``identity_error`` measured on the output. ``deviation`` is the exact squared distance from the
    mean multiplied by ``n`` squared, or null if that overflows 64 bits.
    """
    vectors = vectors.filter(is_finite("embedding")).select("vec_id", "embedding")
    whitening = fit_whitening(vectors, components)
    deviation = exact_deviation(vectors, whitening.size).alias("deviation")
    whitened = write_scratch_table(
        whitening.apply(vectors).select("vec_id", deviation, "whitened"), "white"
    )
    variance_ratios = lit(whitening.explained.tolist()).cast("array<double>")
    return whitened.select("*", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(whitening.size).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(variance_ratios, "pos").alias("explained"),
        lit(identity_error(whitened)).alias("identity_error"),
    )


def prefix_trie_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each prefix trie node with a digest of the IDs of the conversations that end there."""
    trie = build_prefix_trie(turns, conversations)
    digests = compute_id_list_digests(
        trie.ends.filter("maybe_shared"), "node", "conv_id"
    )
    shared_nodes = trie.nodes.filter("n_convs > 1").join(digests, "node", "left")
    ending_id = when(col("n_ends") > 0, col("conv_id").cast("string"))
    unshared_nodes = trie.nodes.filter("n_convs = 1").withColumn(
        "sha256", sha2(ending_id, 256)
    )
    nodes = shared_nodes.unionByName(unshared_nodes)
    nodes = nodes.withColumn("ends_sha256", coalesce("sha256", sha2(lit(""), 256)))
    return nodes.drop("node", "parent", "n_ends", "sha256")


def _text_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long")
