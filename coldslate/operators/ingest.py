"""Slate log parsing that flags malformed and duplicate lines instead of failing on them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    size,
    split,
    when,
)

from coldslate import schemas
from coldslate.functions.text import parse_time, shown_items, token_count, tokens

FIELDS = schemas.column_names(schemas.RAW_SLATES)

STATUS_OK = "ok"


def parse_slate_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` to each ``(line_id, raw_line)`` and parse the fields of well-formed lines.

    The first matching status applies: ``field_count`` if the line does not have five fields;
    ``bad_id`` if the first field is not a 64-bit integer in ASCII digits; ``repeat`` if an earlier
    well-formed line has the same id; otherwise ``ok``. ``bad_tokens`` counts malformed impressions.
    """
    with_fields = lines.withColumn("fields", split("raw_line", "\t"))
    is_complete = size("fields") == len(FIELDS)
    raw_id = get("fields", 0)
    with_slate_id = with_fields.withColumn(
        "slate_id",
        when(is_complete & raw_id.rlike(r"\A[0-9]+\z"), raw_id.try_cast("bigint")),
    )
    # Join on the first occurrence's line_id to avoid skew from heavily duplicated slates.
    first_occurrences = (
        with_slate_id.dropna(subset="slate_id")
        .groupBy("slate_id")
        .agg(F.min("line_id").alias("line_id"))
        .selectExpr("line_id", "true AS original")
    )
    status = (
        when(~is_complete, "field_count")
        .when(isnull("slate_id"), "bad_id")
        .when(isnull("original"), "repeat")
        .otherwise(STATUS_OK)
    )
    raw_cols = {
        name: nullif(get("fields", i), lit("")) for i, name in enumerate(FIELDS) if i
    }
    typed_cols = {
        "user_id": F.col("user_id"),
        "shown_at": F.col("shown_at"),
        "ts": parse_time("shown_at"),
        "history": tokens("history"),
        "impressions": shown_items("impressions"),
        "all_tokens": token_count("impressions"),
    }
    parsed = (
        with_slate_id.join(first_occurrences, "line_id", "left")
        .withColumns(raw_cols)
        .select(
            "line_id",
            "raw_line",
            status.alias("status"),
            "slate_id",
            *[
                when(isnotnull("slate_id"), col).alias(name)
                for name, col in typed_cols.items()
            ],
        )
    )
    bad_token_count = F.col("all_tokens") - array_size("impressions")
    return parsed.withColumn("bad_tokens", bad_token_count).drop("all_tokens")
