"""Column expressions for the packed text fields of a slate log."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    left,
    length,
    lit,
    make_dt_interval,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

# An impression is a whole token: a non-empty id, a final hyphen and the click flag, e.g. N5-1.
IMPRESSION_TOKEN_PATTERN = r"(?<!\S)\S+-[01](?!\S)"
CLICKED_ID_PATTERN = r"(?<!\S)(\S+)-1(?!\S)"

# Month/day/year and 12-hour time, e.g. 9/27/2023 1:05:58 PM.
TIME_PATTERN = (
    r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (0?[1-9]|1[0-2]):([0-5]\d):([0-5]\d) [AP]M\z"
)


def tokens(text: Column | str) -> Column:
    """Split text on ASCII whitespace; null or blank text gives an empty array."""
    return array_remove(split(coalesce(text, lit("")), r"\s+"), "")


def token_count(text: Column | str) -> Column:
    """Count the tokens in the text, including duplicates."""
    return size(tokens(text))


def extract_impression_tokens(text: Column | str) -> Column:
    """Extract the well-formed tokens from an impressions field, in order."""
    return regexp_extract_all(coalesce(text, lit("")), lit(IMPRESSION_TOKEN_PATTERN), 0)


def shown_id(token: Column) -> Column:
    """Extract the item id from a well-formed impression token."""
    return left(token, length(token) - 2)


def extract_click_flag(token: Column) -> Column:
    """Extract the click flag (0 or 1) from a well-formed impression token."""
    return token.endswith("1").cast("int")


def shown_items(text: Column | str) -> Column:
    """Parse well-formed impression tokens into ``(item_id, click)`` structs, in order."""
    return transform(
        extract_impression_tokens(text),
        lambda token: struct(
            shown_id(token).alias("item_id"), extract_click_flag(token).alias("click")
        ),
    )


def extract_clicked_ids(text: Column | str) -> Column:
    """Extract the clicked item ids from an impressions field, in order."""
    return regexp_extract_all(coalesce(text, lit("")), lit(CLICKED_ID_PATTERN), 1)


def pack_shown_items(items: Column | str) -> Column:
    """Serialise items to an impressions field; the inverse of :func:`shown_items`."""
    packed = transform(
        items, lambda item: concat_ws("-", item["item_id"], item["click"])
    )
    return array_join(packed, " ")


def parse_time(column: str) -> Column:
    """Parse a log's time field as ``timestamp_ntz``, returning null if it is invalid.

    The text is rewritten to ISO order and cast, because the pattern parsers either raise on
    invalid dates or convert through the session time zone and its daylight-saving gaps.
    """
    text = col(column)
    iso_12h = regexp_replace(text, TIME_PATTERN, "$3-$1-$2 $4:$5:$6")
    half_days = text.endswith("PM").cast("int") - text.contains(" 12:").cast("int")
    timestamp = iso_12h.try_cast("timestamp_ntz") + make_dt_interval(
        hours=half_days * 12
    )
    return when(text.rlike(TIME_PATTERN), timestamp)
