"""Encode token sequences as numeric features for embedding tables and classical models.

Vocabularies are DataFrames from :func:`coldslate.operators.catalogue.build_vocabularies`. The
item vocabulary grows with the catalogue, so they are joined and never collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
)

from coldslate.operators.catalogue import VOCABULARIES
from coldslate.operators.cold_start import explode_items
from coldslate.operators.joins import join_table
from coldslate.operators.sequences import collect_ordered, regroup_sequence
from coldslate.operators.slates import (
    explode_topics,
    first_slate_per_user,
    slate_key,
    split_key,
)
from coldslate.runtime import checkpoint

# Embedding ids: 0 is reserved for padding, 1 is any unknown token, known tokens follow.
PADDING_ID = 0
UNKNOWN_ID = 1
FIRST_TOKEN_ID = 2


def get_vocabulary(vocabularies: DataFrame, name: str) -> DataFrame:
    """Return the ``(token, ord)`` rows of the named vocabulary."""
    return vocabularies.filter(col("vocabulary") == name).select("token", "ord")


def vocabulary_sizes(vocabularies: DataFrame) -> dict[str, int]:
    """Return the number of tokens in each vocabulary."""
    counts = vocabularies.groupBy("vocabulary").count().collect()
    return dict.fromkeys(VOCABULARIES, 0) | dict(counts)


def encode_tokens(
    raw: DataFrame, catalogue: DataFrame, vocabularies: DataFrame
) -> DataFrame:
    """Encode each raw slate's history, impressions and history subcategories as embedding ids.

    Order and duplicates are preserved. History items missing from the catalogue produce no
    subcategory id. The catalogue is encoded first, so the log's tokens need only one join.
    """
    items = get_vocabulary(vocabularies, "item").toDF("item_id", "item_ord")
    subcategories = get_vocabulary(vocabularies, "subcategory").toDF(
        "subcategory", "subcategory_ord"
    )
    encoded = (
        join_table(catalogue, subcategories, ["subcategory"], "left", salt_by="item_id")
        .join(items, "item_id", "left")
        .selectExpr("item_id", "item_ord", "subcategory_ord", "true AS listed")
    )
    item_code, subcategory_code = (
        expr(f"int(coalesce({name} + {FIRST_TOKEN_ID}, {UNKNOWN_ID}))")
        for name in ("item_ord", "subcategory_ord")
    )
    return regroup_sequence(
        join_table(explode_items(raw), checkpoint(encoded), ["item_id"], "left"),
        slate_key(raw),
        {
            "history_ids": collect_ordered(
                item_code, expr("click IS NULL AND pos IS NOT NULL")
            ),
            "shown_ids": collect_ordered(item_code, isnotnull("click")),
            "subcategory_ids": collect_ordered(
                subcategory_code, expr("click IS NULL AND listed")
            ),
        },
    )


def encode_multi_hot(raw: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Encode each raw slate's history and impressions as sorted sets of indices below ``width``."""
    items = get_vocabulary(vocabularies, "item").selectExpr(
        "token AS item_id", "int(ord)"
    )
    index_sets = regroup_sequence(
        join_table(explode_items(raw), items, ["item_id"], "left"),
        slate_key(raw),
        {
            "history_indices": expr(
                "sort_array(collect_set(IF(click IS NULL, ord, NULL)))"
            ),
            "shown_indices": expr(
                "sort_array(collect_set(IF(click IS NULL, NULL, ord)))"
            ),
        },
        needed=isnotnull("ord"),
    )
    width = lit(items.count()).alias("width")
    return index_sets.select(*slate_key(raw), width, "history_indices", "shown_indices")


def count_vectors(slates: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Encode prepared slates as sparse counts: ``occurrences`` per ``vocabulary`` and ``ord``."""
    topics = vocabularies.filter("vocabulary != 'item'")
    key = slate_key(slates)
    grouped = explode_topics(slates).groupBy(
        *key, col("level").alias("vocabulary"), "token"
    )
    return join_table(grouped.count(), topics, ["vocabulary", "token"]).selectExpr(
        *split_key(slates),
        "slate_id",
        "vocabulary",
        "int(ord)",
        "int(count) AS occurrences",
    )


def subcategory_tfidf(slates: DataFrame) -> DataFrame:
    """Build an interpretable TF-IDF profile per user: ``tf * ln(users / df)`` per subcategory read.

    A user's document is the side data of their first slate among one split's prepared slates.
    """
    first_slates = first_slate_per_user(slates)
    documents = checkpoint(
        first_slates.selectExpr("user_id", "history_all_subcategories AS terms")
    )
    terms = documents.withColumn("subcategory", explode(array_distinct("terms")))
    doc_frequencies = checkpoint(
        terms.groupBy("subcategory").agg(count("*").alias("df"))
    )
    return join_table(
        terms, doc_frequencies, ["subcategory"], salt_by="user_id"
    ).selectExpr(
        "user_id",
        "subcategory",
        "size(terms) - size(array_remove(terms, subcategory)) AS tf",
        "df",
        f"tf * ln({documents.count()} / df) AS tfidf",
    )
