"""Allowlist and blocklist filtering of web pages by their URLs and URL aliases.

A blocked page can also be reached through short links, mirrors and old URLs. Redirects and
canonical links group URLs into connected components, and a block on any URL propagates to its whole
component. A direct rule match always takes precedence, so an explicit allow is never overridden.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    raise_error,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from coldslate.llm.components import connected_components
from coldslate.llm.frames import left_join_lookup
from coldslate.llm.page_links import extract_declared_links
from coldslate.llm.urls import (
    canonical_url,
    extract_host,
    lower_ascii,
    normalize_url,
    extract_path,
)
from coldslate.operators.joins import join_table, salted_join
from coldslate.runtime import run_concurrently, write_scratch_table

ALLOW, BLOCK = "allow", "block"

# A verdict, a host and an optional path prefix, e.g. "block example.org/ads/".
RULE_LINE_PATTERN = rf"^\s*({ALLOW}|{BLOCK})\s+([^/\s]+)(\S*)\s*$"


def parse_rules(lines: DataFrame) -> DataFrame:
    """Parse each ``value`` from :meth:`spark.read.text` into ``verdict``, ``host`` and ``path``.

    Null lines, blank lines and lines starting with ``#`` are skipped. Any malformed line fails the
    job, so that no rule is silently dropped.
    """
    parse_error = raise_error(concat(lit("not a rule: "), "value"))
    line = when(col("value").rlike(RULE_LINE_PATTERN), col("value")).otherwise(
        parse_error
    )
    fields = [regexp_extract(line, RULE_LINE_PATTERN, group) for group in (1, 2, 3)]
    rule_lines = lines.filter(col("value").rlike(r"^\s*[^#\s]"))
    return rule_lines.select(*fields).toDF("verdict", "host", "path")


def rules_from_list(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """Parse a small in-memory list of rules with :func:`parse_rules`."""
    return parse_rules(
        spark.createDataFrame(pa.table({"value": pa.array(lines, pa.string())}))
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best matching ``rule`` and its ``verdict`` for each ``url`` that has a match.

    A rule matches its host and all subdomains, by path prefix. The longest rule takes precedence,
    and ties resolve to allow. Both joins are equi-joins, so the cost per URL does not grow with the
    number of rules for its host.
    """
    host = lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    rules = rules.filter(col("verdict").isin(ALLOW, BLOCK) & (host != ""))
    rules = rules.select("verdict", host.alias("suffix"), path.alias("prefix"))
    rules = write_scratch_table(rules.distinct(), "rules")
    max_labels = rules.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1
    prefix_lengths = rules.groupBy("suffix").agg(
        collect_set(length("prefix")).alias("lengths")
    )

    url = col("url")
    url_parts = urls.select(
        url, extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    suffixes = [
        substring_index("host", ".", -n_labels) for n_labels in range(1, max_labels + 1)
    ]
    url_parts = url_parts.withColumn(
        "suffix", explode(array_distinct(array(*suffixes)))
    )
    candidates = join_table(url_parts, prefix_lengths, ["suffix"], salt_by="url")
    candidates = candidates.withColumn("length", explode("lengths")).filter(
        "length <= length(path)"
    )
    candidates = candidates.select(
        "url", "suffix", left("path", "length").alias("prefix")
    )
    matches = join_table(candidates, rules, ["suffix", "prefix"], salt_by="url")

    rule = concat("suffix", "prefix").alias("rule")
    precedence = struct(length(rule), col("verdict") == ALLOW, rule, "verdict")
    best_matches = matches.groupBy("url").agg(F.max(precedence).alias("winner"))
    return best_matches.select("url", "winner.rule", "winner.verdict")


def classify_urls(
    urls: DataFrame,
    rules: DataFrame,
    links: DataFrame,
    allow_covers_aliases: bool = False,
) -> DataFrame:
    """Return one row per distinct ``url`` in ``urls`` and ``links``, including normalized forms.

    URLs are aliases if they share a :func:`~.urls.canonical_url`, or are connected by ``source`` to
    ``target`` links in either direction over any number of hops. Output columns:

    - ``rule``: the rule from :func:`match_rules`, or null;
    - ``verdict``: that rule's verdict, else ``block`` if a rule blocks an alias, else ``allow``;
    - ``alias_group``: the minimum canonical URL among the aliases; null if not an HTTP(S) URL;
    - ``blocked_alias``: for an inherited block, the minimum directly blocked URL in the group.

    With ``allow_covers_aliases``, blocks do not propagate in groups with an explicitly allowed URL.
    """
    links = write_scratch_table(
        links.select("source", "target").dropna().distinct(), "links"
    )
    raw_urls = urls.select("url").union(
        links.select(explode(array("source", "target")))
    )
    # Also check the normalized URL so that escapes, ports or credentials cannot bypass a block.
    variants = array_distinct(array_compact(array("url", normalize_url(col("url")))))
    all_urls = raw_urls.select(explode(variants).alias("url")).distinct()
    all_urls = write_scratch_table(
        all_urls.withColumn("node", canonical_url(col("url"))), "addresses"
    )

    urls_with_rules, roots = run_concurrently(
        urls.sparkSession,
        lambda: write_scratch_table(
            all_urls.join(match_rules(all_urls, rules), "url", "left"), "ruled"
        ),
        lambda: _find_alias_roots(links),
    )
    aliases = salted_join(urls_with_rules, roots, ["node"], "left", salt_by="url")
    aliases = aliases.withColumn("alias_group", coalesce("root", "node")).drop(
        "root", "node"
    )
    aliases = write_scratch_table(aliases, "aliases")

    verdicts_by_group = aliases.dropna(subset=["alias_group", "verdict"]).groupBy(
        "alias_group"
    )
    blocks = verdicts_by_group.agg(
        F.min(when(col("verdict") == BLOCK, col("url"))).alias("blocked_alias"),
        bool_or(col("verdict") == ALLOW).alias("has_allow"),
    )
    propagates = isnotnull("blocked_alias") & ~(col("has_allow") & allow_covers_aliases)
    joined = salted_join(
        aliases, blocks.filter(propagates), ["alias_group"], "left", salt_by="url"
    )
    inherited_from = when(isnull("rule"), col("blocked_alias"))
    verdict = coalesce("verdict", when(inherited_from.isNotNull(), BLOCK), lit(ALLOW))
    return joined.select(
        "url",
        "rule",
        verdict.alias("verdict"),
        "alias_group",
        inherited_from.alias("blocked_alias"),
    )


def classify_pages(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    allow_covers_aliases: bool = False,
) -> DataFrame:
    """Add ``host``, ``path`` and the columns of :func:`classify_urls` to every row.

    ``pages`` must have ``page_id``, ``url`` and ``html``. Links come from the HTML and from the
    ``source`` and ``target`` of any crawler-logged ``redirects``. A URL that is null or lacks
    ``://`` has an empty host and path, no rule and no aliases, and is allowed. Null HTML yields no
    links. Duplicate rows are preserved, and rows with the same URL get the same verdict.
    """
    links = extract_declared_links(pages).select("source", "target")
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    verdicts = write_scratch_table(
        classify_urls(pages, rules, links, allow_covers_aliases), "verdicts"
    )
    parsed = pages.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    classified = left_join_lookup(parsed, verdicts, "url", salt_by="page_id")
    return classified.withColumn("verdict", coalesce("verdict", lit(ALLOW)))


def _find_alias_roots(links: DataFrame) -> DataFrame:
    """Map each non-root canonical URL (``node``) to its component's minimum URL (``root``)."""
    endpoints = sort_array(transform(array("source", "target"), canonical_url))
    # The explode blocks filter pushdown, which would compute the canonical URLs a second time.
    pairs = links.select(explode(array(endpoints)).alias("ends"))
    edges = pairs.selectExpr("ends[1] AS node", "ends[0] AS lower")
    return connected_components(edges.filter("node > lower"))
