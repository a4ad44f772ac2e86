"""Tests for boilerplate removal. All sites and pages are synthetic."""

import pytest
from pyspark.sql import functions as F

from docforge.llm.boilerplate import (
    drop_boilerplate,
    extract_host,
    extract_visible_text,
)
from docforge.session import session_settings
from tests.llm.corpora import MANY_PARTITIONS_SETTINGS, corpus, max_partition_fraction
from tests.support import to_multiset

SCHEMA = "page_id long, url string, text string"


def test_drops_line_only_on_hosts_where_it_exceeds_max_ratio(spark):
    pages = [
        (
            n,
            "http://a.example/",
            f"own {n}\n" + (" Menu\t\nMenu\n" if n < 5 else "half\n\n"),
        )
        for n in range(8)
    ]
    pages[0] = (0, "https://A.example./x", "half\n  own 0\nMenu")
    pages += [
        (n, "http://b.example/", "Menu" if n < 13 else f"own {n}")
        for n in range(10, 20)
    ]
    cleaned = {
        row.page_id: row[2:]
        for row in drop_boilerplate(
            corpus(spark, pages, SCHEMA), max_ratio=0.5
        ).collect()
    }
    assert len(cleaned) == len(pages)
    assert cleaned[0] == (3, 1, "half\n  own 0")
    assert cleaned[1] == (3, 2, "own 1")
    assert cleaned[5] == (2, 0, "own 5\nhalf")
    assert cleaned[10] == (1, 0, "Menu")


def test_handles_edge_case_pages(spark):
    long_text = "\n".join(f"line {n}" for n in range(60_000))
    pages = [
        *[(1, "http://a.example", "crawled three times")] * 3,
        (1, "http://a.example", "same id"),
        (2, "http://a.example", None),
        (3, "http://a.example", ""),
        *[
            (page_id, url, "no host")
            for page_id, url in enumerate([None, None, None, "not an address"], start=4)
        ],
        *[
            (page_id, "http://big.example", f"{long_text}\nend {page_id}")
            for page_id in (10, 11, 12)
        ],
    ]
    assert to_multiset(drop_boilerplate(corpus(spark, pages, SCHEMA))) == to_multiset(
        [
            *[(1, "a.example", 1, 0, "crawled three times")] * 3,
            (1, "a.example", 1, 0, "same id"),
            *[(page_id, "a.example", 0, 0, "") for page_id in (2, 3)],
            *[(page_id, None, 1, 0, "no host") for page_id in range(4, 8)],
            *[
                (page_id, "big.example", 60_001, 60_000, f"end {page_id}")
                for page_id in (10, 11, 12)
            ],
        ]
    )
    assert drop_boilerplate(corpus(spark, [], SCHEMA)).isEmpty()


def test_skewed_host_is_spread_across_partitions(spark):
    pages_df = spark.range(6000).selectExpr(
        "id AS page_id", "'http://a.example' AS url", "'Menu\\n' || id AS text"
    )
    with session_settings(spark, MANY_PARTITIONS_SETTINGS):
        cleaned_df = drop_boilerplate(pages_df)
        assert max_partition_fraction(cleaned_df) < 0.1
    assert cleaned_df.filter("text = string(page_id)").count() == 6000


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            '<SCRIPT>var t="</p>"</script><p class="x">a <b>b</b><br/>c</P>',
            ["a b", "c"],
        ),
        (
            "<!DOCTYPE html><!-- <p>ad --><li>1 < 2 &amp;lt; &copy;<param>x",
            ["1 < 2 &lt; ©x"],
        ),
        ("shown<style>never closed", ["shown"]),
    ],
)
def test_extract_visible_text_returns_one_line_per_block(spark, html, lines):
    assert (
        list(
            filter(
                None,
                spark.range(1)
                .select(extract_visible_text(F.lit(html)))
                .first()[0]
                .split("\n"),
            )
        )
        == lines
    )


def test_extract_host_lowercases_and_strips_user_and_port(spark):
    urls = [
        "HTTP://me@WWW.Example.org:80/a@b",
        "//[::1]:8/",
        "http://example.org?x=//y",
        "mailto:me@example.org",
    ]
    hosts = spark.range(1).select(*(extract_host(F.lit(url)) for url in urls)).first()
    assert list(hosts) == ["www.example.org", "[::1]", "example.org", None]
