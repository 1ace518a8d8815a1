"""Extract canonical links and meta refresh redirects from the HTML of web pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    conv,
    get,
    inline,
    instr,
    left,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    substr,
    transform,
    when,
)

from coldslate.llm.frames import evaluate_once
from coldslate.llm.urls import lower_ascii, resolve_link

# Comments and raw text elements are matched only so that they are skipped. Anything unclosed
# consumes the rest of the page, so no input is scanned twice.
TAG_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<(script|style|textarea|title)(?=[\s/>]).*?(?:</\1|\z)"
    r"""|<((?:link|meta|base)\s(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)"""
)
ATTRIBUTE_PATTERN = r"""[^\s=/]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|\S*+))?"""

# Captures the target URL in the content attribute of a meta refresh, e.g. "0; url='/next'".
REFRESH_TARGET_PATTERN = (
    r"""(?is)^\s*+[\d.]++[\s;,]++(?:url\s*+=\s*+)?+(['"]?)(.+?)(?:\1\s*+)?\z"""
)

# Named HTML character references that occur in URLs.
NAMED_REFERENCES = {
    "&quot;": '"',
    "&apos;": "'",
    "&lt;": "<",
    "&gt;": ">",
    "&amp;": "&",
}


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Return ``source``, ``target`` and ``kind`` per ``canonical`` link and refresh ``redirect``.

    ``pages`` needs ``url`` and ``html`` columns, and the full HTML is scanned. Relative targets are
    resolved against the page's first ``base`` element, falling back to its URL. Null and malformed
    pages are parsed on a best-effort basis and may produce no rows.
    """
    tags = array_remove(regexp_extract_all("html", lit(TAG_PATTERN), 2), "")
    parsed = pages.select(
        col("url").alias("source"), transform(tags, _parse_tag).alias("tags")
    )
    base_tags = F.filter(
        "tags", lambda tag: (tag["kind"] == "base") & tag["link"].isNotNull()
    )
    links = parsed.select(
        "source", get(base_tags, 0)["link"].alias("base"), inline("tags")
    )
    links = links.filter("kind != 'base' AND link != '' AND source IS NOT NULL")
    base_url = coalesce(resolve_link(col("source"), col("base")), "source")
    target = evaluate_once(base_url, lambda base: resolve_link(base, col("link")))
    return links.select("source", target.alias("target"), "kind")


def _parse_tag(tag: Column) -> Column:
    """Parse a tag into a struct of its link type (``kind``, null if none) and URL (``link``)."""

    def parse_attributes(attributes: Column) -> Column:
        def get_attribute(name: str) -> Column:
            match = get(
                F.filter(attributes, lambda attr: attr.rlike(rf"(?i)^{name}\s*=")), 0
            )
            return regexp_extract(match, r"""(?s)=\s*+(['"]?)(.*)\1\z""", 2)

        is_canonical = get_attribute("rel").rlike(r"(?i)(?<!\S)canonical(?!\S)")
        is_refresh = get_attribute("http-equiv").rlike(r"(?i)^\s*refresh\s*$")
        tag_name = lower_ascii(left(tag, lit(4)))
        kind = (
            when(tag_name == "base", "base")
            .when((tag_name == "link") & is_canonical, "canonical")
            .when((tag_name == "meta") & is_refresh, "redirect")
        )
        redirect_url = regexp_extract(
            _unescape(get_attribute("content")), REFRESH_TARGET_PATTERN, 2
        )
        link = when(tag_name == "meta", redirect_url).otherwise(
            _unescape(get_attribute("href"))
        )
        return struct(kind.alias("kind"), btrim(link, lit(" \t\r\n")).alias("link"))

    return evaluate_once(
        regexp_extract_all(tag, lit(ATTRIBUTE_PATTERN), 0), parse_attributes
    )


def _unescape(text: Column) -> Column:
    """Decode the entities in ``NAMED_REFERENCES`` and numeric references to ASCII characters."""

    def decode_reference(part: Column) -> Column:
        decimal = regexp_extract(part, r"^&#0*(\d{1,3});", 1).try_cast("int")
        hex_digits = regexp_extract(part, r"^&#[xX]0*(\p{XDigit}{1,2});", 1)
        code_point = coalesce(decimal, conv(hex_digits, 16, 10).try_cast("int"))
        named = [
            when(part.startswith(name), char) for name, char in NAMED_REFERENCES.items()
        ]
        character = coalesce(
            *named, when(code_point.between(1, 127), F.char(code_point))
        )
        return coalesce(concat(character, substr(part, instr(part, ";") + 1)), part)

    return array_join(transform(split(text, "(?=&)"), decode_reference), "")
