"""Resolve "304 Not Modified" revisit records in a web archive to full responses.

A revisit has no payload and only records that the page is unchanged. An as-of join matches it to
the latest earlier full response with the same canonical URL. If their validators match, it inherits
that response's payload and headers, updated as an HTTP cache would (RFC 9111, 3.2 and 4.3.4).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    btrim,
    coalesce,
    col,
    concat,
    create_map,
    desc,
    lit,
    map_entries,
    map_filter,
    map_zip_with,
    regexp_replace,
    split,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from coldslate.llm.urls import canonical_url, lower_ascii
from coldslate.operators.joins import salted_join
from coldslate.operators.ordering import cut_into_ranges, first_per_group
from coldslate.runtime import write_scratch_table

# Payload metadata and hop-by-hop headers, which a revisit must not overwrite.
PROTECTED_HEADERS = (
    "content-length",
    "content-encoding",
    "content-range",
    "content-type",
    "content-md5",
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the output of :func:`~.warc.parse_records`.

    This covers revisits with profile ``server-not-modified`` and any capture with status 304. A full
    response has status 200 and a payload (possibly empty) and is not truncated. ``outcome`` is:

    - ``resolved``: at least one check against the original passes and none fails, or neither record
      has a validator. ``headers`` are merged and ``payload`` comes from the original;
    - ``validator_mismatch``: the revisit's referenced record, referenced date, or ETag (falling back
      to Last-Modified) does not match the latest earlier full response;
    - ``unverifiable``: one record has a validator, but the other has none of the same type;
    - ``no_original``: there is no strictly earlier full response, or no valid URL or timestamp.

    Unresolved revisits keep their own headers and have a null payload. Timestamp ties between
    responses go to the greatest ``record_id``. Duplicate revisits are preserved, while responses
    are deduplicated. Columns outside the capture schema are ignored.
    """
    has_profile = col("profile").endswith("/server-not-modified") & (
        col("warc_type") == "revisit"
    )
    is_revisit = coalesce(has_profile | (col("status") == 304), lit(False))
    is_full = (col("warc_type") == "response") & (col("status") == 200)
    is_full &= col("payload").isNotNull() & ~coalesce("truncated", lit(False))
    version = xxhash64("payload", map_entries("headers"))
    labelled = captures.select(
        "record_id",
        "url",
        canonical_url(col("url")).alias("canonical_url"),
        "captured_at",
        "headers",
        struct("refers_to", "refers_to_date", "warc_etag").alias("pointers"),
        when(is_full, col("payload")).alias("payload"),
        is_revisit.alias("is_revisit"),
        when(is_full, version).alias("version"),
    )
    labelled = write_scratch_table(labelled, "captures")

    keys = ["canonical_url", "original"]
    original = struct("captured_at", "record_id", "version")
    has_url_and_time = col("canonical_url").isNotNull() & col("captured_at").isNotNull()
    labelled = labelled.withColumn(
        "original", when(col("version").isNotNull(), original)
    )
    responses = labelled.filter(has_url_and_time & col("version").isNotNull())
    revisits = labelled.filter("is_revisit").drop("payload", "version")

    timeline = responses.select(*keys, "captured_at", "is_revisit")
    timeline = revisits.filter(has_url_and_time).unionByName(
        timeline, allowMissingColumns=True
    )
    matched = _forward_fill_original(timeline).filter("is_revisit")
    matched = write_scratch_table(
        matched.unionByName(revisits.filter(~has_url_and_time)), "revisits"
    )

    originals = responses.select(*keys, col("headers").alias("stored"), "payload")
    has_original = col("original").isNotNull()
    joined = salted_join(
        matched.filter(has_original),
        first_per_group(originals, keys, keys),
        keys,
        "inner",
        salt_by="record_id",
    )
    return _validate_and_merge_headers(
        joined.unionByName(matched.filter(~has_original), allowMissingColumns=True)
    )


def _forward_fill_original(timeline: DataFrame) -> DataFrame:
    """Forward-fill ``original`` with the latest response for the same URL as of each row.

    The sorted captures are range-partitioned so that one URL can span many tasks. One window fills
    within each range, and a second carries forward the latest response from earlier ranges.
    """
    # Sort revisits first on timestamp ties, so that only strictly earlier responses match.
    sort_keys = ["captured_at", desc("is_revisit")]
    range_keys = ["canonical_url", "range_no"]
    ranged = write_scratch_table(
        cut_into_ranges(timeline, range_keys[:1], [*sort_keys, "record_id"]), "timeline"
    )
    start = Window.unboundedPreceding
    running_window = (
        Window.partitionBy(*range_keys).orderBy(*sort_keys).rowsBetween(start, 0)
    )
    preceding_window = (
        Window.partitionBy("canonical_url").orderBy("range_no").rowsBetween(start, -1)
    )

    latest_per_range = ranged.groupBy(range_keys).agg(F.max("original").alias("latest"))
    carryover = latest_per_range.select(
        *range_keys, F.max("latest").over(preceding_window).alias("carried")
    )
    joined = ranged.join(carryover.filter("carried IS NOT NULL"), range_keys, "left")
    original = coalesce(F.max("original").over(running_window), "carried")
    return joined.withColumn("original", original).drop("range_no", "carried")


def _validate_and_merge_headers(joined: DataFrame) -> DataFrame:
    """Validate each revisit's ``headers`` against the ``stored`` headers and merge them on a match."""
    empty_map = create_map().cast("map<string, string>")
    revisit_headers = coalesce("headers", empty_map)
    stored_headers = coalesce("stored", empty_map)
    # ETags take precedence over Last-Modified, and a weak ETag matches its strong form.
    etags = [
        coalesce(revisit_headers["etag"], "pointers.warc_etag"),
        stored_headers["etag"],
    ]
    normalised_etags = [
        btrim(regexp_replace(etag, "^W/", ""), lit('"')) for etag in etags
    ]
    dates = [revisit_headers["last-modified"], stored_headers["last-modified"]]
    checks = array(
        coalesce(normalised_etags[0] == normalised_etags[1], dates[0] == dates[1]),
        col("pointers.refers_to") == col("original.record_id"),
        unix_seconds("pointers.refers_to_date") == unix_seconds("original.captured_at"),
    )
    outcome = (
        when(col("original").isNull(), "no_original")
        .when(~array_min(checks), "validator_mismatch")
        .when(array_min(checks) | coalesce(*etags, *dates).isNull(), "resolved")
        .otherwise("unverifiable")
    )

    hop_by_hop = split(
        lower_ascii(coalesce(revisit_headers["connection"], lit(""))), r"\s*,\s*"
    )
    protected = concat(lit(list(PROTECTED_HEADERS)), hop_by_hop)
    updates = map_filter(
        revisit_headers, lambda name, _: ~array_contains(protected, name)
    )
    merged_headers = map_zip_with(
        stored_headers, updates, lambda _, old, new: coalesce(new, old)
    )
    is_resolved = col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "canonical_url",
        "captured_at",
        "outcome",
        col("original.record_id").alias("original_id"),
        col("original.captured_at").alias("original_at"),
        when(is_resolved, merged_headers).otherwise(col("headers")).alias("headers"),
        when(is_resolved, col("payload")).alias("payload"),
    )
