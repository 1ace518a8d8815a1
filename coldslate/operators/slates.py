"""Basic operators over slates.

A *raw* slate stores its history and impressions as delimited strings. A *prepared* slate (see
:mod:`coldslate.operators.cold_start`) stores them as arrays. Either may have a ``split`` column,
which is then part of its key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat,
    count,
    explode,
    expr,
    posexplode,
    size,
    transform,
)

from coldslate.functions.text import (
    extract_clicked_ids,
    pack_shown_items,
    parse_time,
    extract_click_flag,
    shown_id,
    shown_items,
    extract_impression_tokens,
    tokens,
)
from coldslate.operators.ordering import first_per_group, running_totals
from coldslate.operators.sequences import collect_ordered
from coldslate.runtime import repartition_if_small

TOKEN_SEQUENCES = (
    "history",
    "history_all",
    "history_all_categories",
    "history_all_subcategories",
)

# Clicks per sequence chunk: for stored chunks, and for intermediate chunks of a full sequence.
PIECE_CLICKS, LARGE_PIECE_CLICKS = 128, 65_536


def slate_key(slates: DataFrame) -> list[str]:
    """Return the columns that identify a slate."""
    return ["slate_id", *split_key(slates)]


def split_key(slates: DataFrame) -> list[str]:
    """Return the per-split grouping key: ``["split"]`` if the column exists, otherwise ``[]``."""
    return ["split"] if "split" in slates.columns else []


def deduplicate_slates(raw_slates: DataFrame) -> DataFrame:
    """Keep one row per slate key, deduplicating map-side first. Assumes duplicates are identical."""
    return repartition_if_small(
        raw_slates.dropDuplicates(slate_key(raw_slates)), "slate_id"
    )


def pack_sequences(df: DataFrame) -> DataFrame:
    """Serialize any sequence columns present to delimited strings."""
    serializers = {
        **dict.fromkeys(TOKEN_SEQUENCES, lambda name: array_join(name, " ")),
        "history_all_title": lambda name: array_join(name, ";"),
        "impressions": pack_shown_items,
    }
    return df.withColumns(
        {name: serializers[name](name) for name in df.columns if name in serializers}
    )


def unpack_sequences(df: DataFrame) -> DataFrame:
    """Parse delimited id and category sequences into arrays. Titles cannot be split reliably."""
    parsers = {**dict.fromkeys(TOKEN_SEQUENCES, tokens), "impressions": shown_items}
    return df.withColumns(
        {name: parsers[name](name) for name in df.columns if name in parsers}
    )


def explode_history(raw_slates: DataFrame) -> DataFrame:
    """Explode raw slates into one row per history token, with a zero-based ``pos``."""
    history_items = posexplode(tokens("history")).alias("pos", "item_id")
    return deduplicate_slates(raw_slates).select(
        *split_key(raw_slates), "slate_id", "user_id", history_items
    )


def explode_impressions(raw_slates: DataFrame) -> DataFrame:
    """Explode raw slates into one row per impression, with ``click`` and a zero-based ``pos``."""
    impressions = posexplode(extract_impression_tokens("impressions")).alias(
        "pos", "token"
    )
    exploded = deduplicate_slates(raw_slates).select(
        *split_key(raw_slates), "slate_id", "user_id", impressions
    )
    token = col("token")
    return exploded.withColumns(
        {"item_id": shown_id(token), "click": extract_click_flag(token)}
    ).drop("token")


def explode_topics(slates: DataFrame) -> DataFrame:
    """Explode prepared slates into one row per ``token`` and ``level`` (category, subcategory)."""
    levels = slates.selectExpr(
        "*",
        "stack(2, 'category', history_all_categories, 'subcategory', history_all_subcategories)"
        " AS (level, tokens)",
    )
    return levels.withColumn("token", explode("tokens")).drop("tokens")


def explode_item_ids(raw_slates: DataFrame) -> DataFrame:
    """Return one ``item_id`` row per history token and impression, without deduplicating."""
    ids = concat(
        tokens("history"), transform(extract_impression_tokens("impressions"), shown_id)
    )
    return repartition_if_small(raw_slates).select(
        *split_key(raw_slates), explode(ids).alias("item_id")
    )


def first_slate_per_user(slates: DataFrame) -> DataFrame:
    """Return each user's earliest slate, with its parsed timestamp ``ts``.

    Unparseable timestamps sort last, and ties are broken by the lowest ``slate_id``.
    """
    timestamped = slates.withColumn("ts", parse_time("shown_at"))
    group_keys = ["user_id", *split_key(slates)]
    return first_per_group(timestamped, group_keys, [asc_nulls_last("ts"), "slate_id"])


def first_row_per_user(df: DataFrame) -> DataFrame:
    """Return each user's first slate or example in log order (``slate_id``, then ``pos``)."""
    sort_cols = [name for name in ("slate_id", "pos") if name in df.columns]
    return first_per_group(df, ["user_id", *split_key(df)], sort_cols)


def click_sequence_pieces(
    raw_slates: DataFrame, piece_clicks: int = PIECE_CLICKS
) -> DataFrame:
    """Split each user's time-ordered clicks into delimited chunks with a zero-based ``piece_no``.

    Every chunk except a user's last has ``piece_clicks`` clicks, so stored rows stay bounded in
    size for any user. ``slates`` counts the slates whose first click is in the chunk.
    """
    clicks = raw_slates.withColumn("clicked", extract_clicked_ids("impressions"))
    slates = (
        deduplicate_slates(clicks.dropna(subset="user_id"))
        .filter("size(clicked) > 0")
        .withColumn("ts", parse_time("shown_at"))
        .select("user_id", "ts", "slate_id", "clicked", size("clicked").alias("clicks"))
    )
    with_offsets = running_totals(
        slates, ["user_id"], [asc_nulls_last("ts"), "slate_id"], ["clicks"]
    )
    return (
        with_offsets.select(
            "user_id", "clicks_before", posexplode("clicked").alias("pos", "item_id")
        )
        .withColumn("click_no", col("clicks_before") + col("pos"))
        .groupBy("user_id", expr(f"int(click_no DIV {piece_clicks:d}) AS piece_no"))
        .agg(
            array_join(collect_ordered("item_id", order=["click_no"]), " ").alias(
                "clicked"
            ),
            count("*").alias("clicks"),
            expr("count_if(pos = 0) AS slates"),
        )
    )


def click_sequences(raw_slates: DataFrame) -> DataFrame:
    """Return one row per user with all their clicks, space-delimited like a raw history.

    Parsing, sorting and serialization stay distributed even when the data is skewed towards one
    user; only the serialized chunks are collected into that user's row.
    """
    return (
        click_sequence_pieces(raw_slates, LARGE_PIECE_CLICKS)
        .groupBy("user_id")
        .agg(
            array_join(collect_ordered("clicked", order=["piece_no"]), " ").alias(
                "clicked"
            ),
            F.sum("clicks").alias("clicks"),
            F.sum("slates").alias("slates"),
        )
    )
