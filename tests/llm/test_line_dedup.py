"""All sites and pages in these tests are synthetic."""

import random
import re
from collections import Counter

from tests.helpers import row_counts, get_executed_plan
from tests.llm.corpora import make_df, with_conflicting_columns
from tillwise.llm.line_dedup import (
    extract_host,
    remove_boilerplate,
    extract_visible_text,
)

PAGES_SCHEMA = "page_id bigint, url string, text string"


def test_line_frequencies_are_computed_per_host(spark, capsys):
    rows = [
        (1, "http://a.test/1", "menu\none\nhalf\nmenu\n\nend"),
        (2, "https://A.test:8080/2", " menu \nhalf\nown\nown\nown\n"),
        (3, "http://a.test/3", "menu\n\n"),
        (None, "http://a.test/4", None),
        *[(5, "http://b.test/", "menu\nalone")] * 2,
        (6, None, "menu"),
        (6, "no url", "menu"),
        (7, "http://c.test/", ""),
    ]
    cleaned = remove_boilerplate(
        with_conflicting_columns(
            make_df(spark, rows, PAGES_SCHEMA), "dropped", "n_lines"
        )
    )
    assert row_counts(cleaned) == {
        (1, "a.test", "one\nhalf\n\nend", 6, 2): 1,
        (2, "a.test", "half\nown\nown\nown\n", 6, 1): 1,
        (3, "a.test", "\n", 3, 1): 1,
        (None, "a.test", None, 0, 0): 1,
        (5, "b.test", "menu\nalone", 2, 0): 2,
        (6, None, "menu", 1, 0): 2,
        (7, "c.test", "", 0, 0): 1,
    }
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(cleaned, capsys))


def test_skewed_host_and_long_page_match_brute_force(spark, as_if_large):
    rng = random.Random(0)
    hosts = rng.choices(range(12), [12] + [1] * 11, k=400)
    pages = [
        [f"line {int(rng.expovariate(0.3)) + host}" for _ in range(5)] for host in hosts
    ]
    pages[0] += [f"line {n}" for n in range(30_000)]
    pages_per_line = Counter(
        (host, line) for host, lines in zip(hosts, pages) for line in set(lines)
    )
    pages_per_host = Counter(hosts)

    def is_content(host, line):
        return (
            pages_per_line[host, line] < 3
            or pages_per_line[host, line] / pages_per_host[host] <= 0.3
        )

    rows = [
        (id, f"//{hosts[id]}.test", "\n".join(lines)) for id, lines in enumerate(pages)
    ]
    cleaned = remove_boilerplate(
        make_df(spark, rows, PAGES_SCHEMA), max_ratio=0.3, min_pages=3
    )
    assert dict(cleaned.select("page_id", "text").collect()) == {
        id: "\n".join(line for line in lines if is_content(hosts[id], line))
        for id, lines in enumerate(pages)
    }


def test_extracts_host_and_visible_text(spark):
    html = (
        '<title>T</title><script>var t="</p>";</script><!-- <p>ad --><P class="x">a <b>bold</b> '
        "move &amp;lt; 1 < 2<br/>&copy; us</p><style>p{}"
    )
    rows = [
        (1, "HTTP://me:pw@Shop.Test:80/a?b=//c", html),
        (2, "/path", None),
        (3, "//[::1]", ""),
    ]
    actual = (
        make_df(spark, rows, PAGES_SCHEMA)
        .select(extract_host("url"), extract_visible_text("text"))
        .collect()
    )
    assert actual == [
        ("shop.test", "T\na bold move &lt; 1 < 2\n© us"),
        (None, None),
        ("[::1]", ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(make_df(spark, [], PAGES_SCHEMA)).collect() == []
