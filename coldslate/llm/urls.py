"""Column expressions for parsing, normalizing and resolving URLs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    char,
    coalesce,
    concat,
    concat_ws,
    conv,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    substr,
    transform,
    translate,
    when,
)

from coldslate.llm.frames import evaluate_once

# Query parameters that track the traffic source and do not affect page content.
TRACKING_PARAMETER_PATTERN = (
    r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid|mc_cid|mc_eid)(=|$)"
)

# Captures the scheme, host (with port), path and query of an HTTP(S) URL.
URL_PATTERN = r"(?i)^\s*+(https?)://(?:[^/?#]*@)?([^/?#\s]++)([^?#]*+)\??([^#]*+)"

# Percent-encoded letters, digits and - . _ ~, equivalent to their decoded form (RFC 3986, 2.3).
UNRESERVED_ESCAPE_PATTERN = "(?i)^%(2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Return the lowercased text between the first ``://`` and ``/``, ``?`` or ``#``, or empty."""
    return lower_ascii(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Return the raw text between the host (:func:`extract_host`) and ``?`` or ``#``, or empty."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def normalize_url(url: Column) -> Column:
    """Normalize a URL (RFC 3986, 6.2), returning null if it is not an HTTP(S) URL.

    Removes credentials, default ports, unnecessary percent-encoding, dot segments and the fragment.
    """
    scheme, host, path, query = _normalize_parts(url)
    base_url = concat(scheme, lit("://"), host, regexp_replace(path, r"\A\z", "/"))
    return when(host != "", concat_ws("?", base_url, _null_if_empty(query)))


def canonical_url(url: Column) -> Column:
    """Return the canonical form shared by a page's URL variants, or null if not an HTTP(S) URL.

    In addition to :func:`normalize_url`, removes the scheme, ``www.``, a trailing slash and
    tracking parameters, and sorts the remaining parameters.
    """
    _, host, path, query = _normalize_parts(url)
    params = F.filter(
        split(query, "&"), lambda x: (x != "") & ~x.rlike(TRACKING_PARAMETER_PATTERN)
    )
    query = _null_if_empty(array_join(sort_array(params), "&"))
    host_path = concat(
        regexp_replace(host, r"^www\.", ""), regexp_replace(path, r"/\z", "")
    )
    return when(host != "", concat_ws("?", host_path, query))


def resolve_link(base_url: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base_url``. Dot segments are not removed."""

    def prepend_base(prefix_pattern: str, separator: str = "") -> Column:
        return concat(regexp_extract(base_url, prefix_pattern, 0), lit(separator), link)

    origin_pattern = "^[^:/?#]+://[^/?#]*"
    return (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), prepend_base("^[^:/?#]+:"))
        .when(link.startswith("/"), prepend_base(origin_pattern))
        .when(link.startswith("?"), prepend_base("^[^?#]*"))
        .when(link.startswith("#") | (link == ""), prepend_base("^[^#]*"))
        .otherwise(prepend_base(f"{origin_pattern}(?:[^?#]*(?=/))?", "/"))
    )


def _null_if_empty(text: Column) -> Column:
    return evaluate_once(text, lambda value: when(value != "", value))


def _normalize_parts(url: Column) -> tuple[Column, Column, Column, Column]:
    parts = (regexp_extract(rtrim(url), URL_PATTERN, group) for group in (1, 2, 3, 4))
    scheme, host, path, query = parts
    host = regexp_replace(lower_ascii(host), r"\.?(:80|:443|:)?\z", "")
    path = evaluate_once(_normalize_escapes(path), _remove_dot_segments)
    return lower_ascii(scheme), host, path, _normalize_escapes(query)


def _normalize_escapes(text: Column) -> Column:
    def normalize_token(token: Column) -> Column:
        hex_digits = substr(token, lit(2), lit(2))
        rest = substr(token, lit(4))
        decoded = char(conv(hex_digits, 16, 10).cast("int"))
        return (
            when(~token.rlike(r"^%\p{XDigit}{2}"), token)
            .when(token.rlike(UNRESERVED_ESCAPE_PATTERN), concat(decoded, rest))
            .otherwise(
                concat(lit("%"), translate(hex_digits, "abcdef", "ABCDEF"), rest)
            )
        )

    return array_join(transform(split(text, "(?=%)"), normalize_token), "")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "/.", acc)
            .when(segment == "/..", regexp_replace(acc, r"/[^/]*+\z", ""))
            .otherwise(concat(acc, segment))
        )

    # A path that ends in a dot segment refers to a directory, so add a trailing slash.
    segments = split(regexp_replace(path, r"/\.\.?\z", "$0/"), "(?=/)")
    resolved = aggregate(segments, lit(""), apply_segment)
    return when(path.rlike(r"/\.\.?(/|\z)"), resolved).otherwise(path)
