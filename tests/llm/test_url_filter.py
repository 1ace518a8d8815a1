"""Test URL rule matching, link extraction and block propagation, using synthetic URLs and pages."""

import random
import re
from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col, isnotnull, lit

from coldslate.llm.page_links import extract_declared_links
from coldslate.llm.queries import URL_RULES, read_table, url_verdicts
from coldslate.llm.url_filter import classify_pages, rules_from_list, match_rules
from coldslate.llm.urls import canonical_url, normalize_url, resolve_link
from tests.llm.support import (
    CLASHING_NAMES,
    brute_force_components,
    with_clashing_columns,
)
from tests.support.compare import make_dataframe, rows
from tests.test_retries import fail_first_attempt

PAGES = "page_id long, url string, html string"
LINKS = "source string, target string"


def reference_split_url(url: str | None) -> tuple[str, str]:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    return re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + path


def reference_match_rule(
    url: str | None, rules=URL_RULES
) -> tuple[str | None, str | None]:
    host, path = reference_split_url(url)
    matches = []
    for verdict, rule in map(str.split, rules):
        suffix, slash, prefix = rule.partition("/")
        if f".{host}".endswith(f".{suffix}") and path.startswith(slash + prefix):
            matches.append((len(rule), verdict == "allow", rule, verdict))
    return max(matches, default=(0, 0, None, None))[2:]


def test_classifies_sample_pages_by_longest_matching_rule(spark, sample_folder):
    pages = read_table(spark, sample_folder, "pages")
    expected = []
    for page_id, url in rows(pages, "page_id", "url"):
        rule, verdict = reference_match_rule(url)
        expected.append((page_id, *reference_split_url(url), rule, verdict or "allow"))
    assert (
        rows(url_verdicts(pages), "page_id", "host", "path", "rule", "verdict")
        == expected
    )
    assert {row[3] for row in expected} == {
        None,
        *(rule.split()[1] for rule in URL_RULES),
    }


def test_classifies_edge_case_urls(spark):
    cases = [
        (None, None, "allow"),
        ("", None, "allow"),
        ("example.org/es/1", None, "allow"),
        ("http://example.org", None, "allow"),
        ("http://example.org?next=/es/", None, "allow"),
        ("HTTP://A.EXAMPLE.ORG/es/?to=http://b.com/fr/", "example.org/es/", "block"),
        ("http://É.example.org/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "org/", "allow"),
        ("ftp://com/de/\n", "com/de/", "block"),
        (f"http://{'a.' * 50_000}com/de{'/x' * 50_000}", "com/de/", "block"),
        # These URL variants match a rule only after normalization.
        ("http://someone@a.com:80/de/1", None, "block"),
        ("http://a.com./en/../%64e/2", None, "block"),
    ] * 2
    pages = [(index % 2 or None, url, None) for index, (url, _, _) in enumerate(cases)]
    pages = with_clashing_columns(make_dataframe(spark, pages, PAGES)).withColumn(
        "verdict", lit(0)
    )
    classified_df = classify_pages(pages, rules_from_list(spark, URL_RULES))
    expected = [
        (url, *reference_split_url(url), rule, verdict) for url, rule, verdict in cases
    ]
    actual = rows(classified_df, "url", "host", "path", "rule", "verdict")
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert set(CLASHING_NAMES) <= set(classified_df.columns)


def test_empty_pages_and_rules_return_no_rows(spark):
    assert (
        classify_pages(
            make_dataframe(spark, [], PAGES), rules_from_list(spark, [])
        ).collect()
        == []
    )


def test_rule_parsing_and_tie_breaking(spark):
    lines = [
        "# sites",
        " ",
        "block A.com",
        "block b.a.com/",
        "allow a.com/xy",
        "allow c.com",
    ]
    rules = rules_from_list(spark, [*lines, "block c.com"])
    urls = make_dataframe(
        spark, zip(["x://a.com", "x://b.a.com/xy", "x://c.com/"]), "url string"
    )
    assert rows(match_rules(urls, rules), "rule", "verdict") == [
        ("a.com", "block"),
        ("a.com/xy", "allow"),
        ("c.com", "allow"),
    ]
    with pytest.raises(Exception, match="not a rule: deny a.com"):
        rules_from_list(spark, ["deny a.com"]).collect()


@pytest.mark.parametrize("allow_covers_aliases", [False, True])
def test_block_propagation_matches_reference_graph_search(
    spark, as_if_large, allow_covers_aliases
):
    rng = random.Random(3)
    prefixes = ["a.net/x"] * 20 + ["a.com/de", "a.com/de", "a.com/fr"]
    urls = [f"http://{rng.choice(prefixes)}/{index:03}" for index in range(400)]
    chain = rng.sample(urls[:40], 40)
    links = list(zip(chain, chain[1:])) + [(url, urls[40]) for url in urls[40:170]]
    links += [tuple(rng.choices(urls[170:], k=2)) for _ in range(100)]
    # Every tenth URL is only a redirect hop, and one hot URL accounts for a third of all pages.
    fetched_urls = [url for index, url in enumerate(urls) if index % 10] + [
        urls[41]
    ] * 200
    declared_links = {
        source: target for source, target in links[::2] if source in fetched_urls
    }
    tags = [
        '<link rel="canonical" href="{}">',
        '<meta http-equiv="refresh" content="0; url={}">',
    ]
    pages = [
        (
            page_id,
            url,
            (
                rng.choice(tags).format(declared_links[url])
                if url in declared_links
                else "<p>"
            ),
        )
        for page_id, url in enumerate(fetched_urls)
    ]
    redirects = [(f"{a}/#top", b) for a, b in links if declared_links.get(a) != b] + [
        (urls[0], None)
    ]

    edges = set(links) | {(b, a) for a, b in links}
    components = brute_force_components(
        dict(zip(urls, urls)), lambda *pair: pair in edges
    )
    group_by_url = {url: min_url for url, _, min_url, _ in components}
    expected = []
    for page_id, url in enumerate(fetched_urls):
        verdicts = {
            a: reference_match_rule(a)[1]
            for a in urls
            if group_by_url[a] == group_by_url[url]
        }.values()
        group_blocked = "block" in verdicts and not (
            allow_covers_aliases and "allow" in verdicts
        )
        direct_verdict = reference_match_rule(url)[1]
        verdict = direct_verdict or ("block" if group_blocked else "allow")
        expected.append(
            (
                page_id,
                verdict,
                group_by_url[url][7:],
                group_blocked and not direct_verdict,
            )
        )
    assert 5 < sum(row[3] for row in expected) < len(expected) - 50

    pages_df = fail_first_attempt(make_dataframe(spark, pages, PAGES))
    redirects_df = make_dataframe(spark, redirects, LINKS)
    classified_df = classify_pages(
        pages_df, rules_from_list(spark, URL_RULES), redirects_df, allow_covers_aliases
    )
    inherits_block = isnotnull("blocked_alias")
    assert (
        rows(classified_df.select("page_id", "verdict", "alias_group", inherits_block))
        == expected
    )


def test_link_extraction_follows_browser_parsing_rules(spark):
    cases = {
        "<LINK title='a>b rel=next' HREF=/one REL='alternate Canonical'>": [
            "http://a.net/one"
        ],
        '<link rel=canonical href="?a=1&amp;b=&#x32;&#51;&c"/>': [
            "http://a.net/x/y?a=1&b=23&c"
        ],
        '<base target=top><link rel=canonical href=" z "><base href="//b.net/w/">': [
            "http://b.net/w/z"
        ],
        "<meta content=\"5;URL='https://c.net/'\" http-equiv=Refresh>": [
            "https://c.net/"
        ],
        '<meta http-equiv="refresh" content="0, next">': ["http://a.net/x/next"],
        "<p>" * 300_000 + "<link rel=canonical href=late>": ["http://a.net/x/late"],
        '<meta http-equiv="refresh" content="30"><meta name="refresh" content="0;url=/no">': [],
        "<!-- <link rel=canonical href=/no> --><script>'<link rel=canonical href=/no>'": [],
        '<link data-rel="canonical" href="/no"><link rel="canonical"><link rel=icon href=/no>': [],
        '<link a="' * 50_000: [],
        None: [],
    }
    pages = [
        (0, f"http://a.net/x/y#{index:02}", html) for index, html in enumerate(cases)
    ]
    expected = [(url, target) for _, url, html in pages for target in cases[html]]
    assert (
        rows(
            extract_declared_links(make_dataframe(spark, pages, PAGES)),
            "source",
            "target",
        )
        == expected
    )


def test_link_resolution_matches_urljoin(spark):
    bases = ["http://a.net/b/c/d;p?q", "https://a.net", "http://a.net/b/?x=/y"]
    links = "g ./g g/ /g //g.net/ ?y g?y #s . ./ .. ../g ../.. ../../../g /./g g. ..g g/../h"
    cases = [
        (base, link, urljoin(base, link)) for base in bases for link in links.split()
    ]
    links_df = make_dataframe(spark, cases, "base string, link string, wanted string")
    resolved_url = normalize_url(resolve_link(col("base"), col("link")))
    for expected, actual in rows(links_df.select("wanted", resolved_url)):
        assert actual == re.sub(r"net(?!/)", "net/", expected.partition("#")[0])


def test_canonical_urls(spark):
    cases = [
        (
            "HTTPS://WWW.Example.org:443/Path/?b=2&utm_medium=x&a=1#part",
            "example.org/Path?a=1&b=2",
        ),
        ("http://someone@example.org:8080", "example.org:8080"),
        ("http://example.org/?", "example.org"),
        (
            "http://example.org/%7euser/./b/%2E%2E/a?%61=%2f%zz",
            "example.org/~user/a?a=%2F%zz",
        ),
        ("mailto:someone@example.org", None),
        (None, None),
    ]
    urls = make_dataframe(spark, cases, "url string, canonical string")
    assert rows(urls.select("url", canonical_url(col("url")))) == rows(urls)
