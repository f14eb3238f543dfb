from __future__ import annotations

from collections import Counter
from statistics import mean
from urllib.parse import urlsplit

from pyspark.sql import functions as F

from tests.llm.support import (
    assert_no_python_or_cartesian,
    collect_by_id,
    random_text,
    with_clashing_columns,
)
from tests.support import get_data_dir, make_df, collect_rows
from tillhouse.llm.boilerplate import (
    extract_host,
    strip_boilerplate,
    extract_visible_text,
)
from tillhouse.llm.corpus import PAGES
from tillhouse.llm.queries import pages_without_boilerplate
from tillhouse.sources.snapshots import read_snapshot


def run_strip_boilerplate(spark, rows, **options) -> dict:
    pages = with_clashing_columns(
        make_df(spark, PAGES, rows).withColumnRenamed("html", "text")
    )
    return collect_by_id(
        strip_boilerplate(pages, **options), "text", "n_lines", "n_dropped"
    )


def test_query_matches_reference_implementation(spark):
    data_dir = get_data_dir("sf0.1")
    pages = read_snapshot(spark, data_dir, PAGES).select(
        "page_id", "url", extract_visible_text("html")
    )
    pages = [
        (page_id, urlsplit(url).hostname, text.split("\n"))
        for page_id, url, text in collect_rows(pages)
    ]
    pages_per_host = Counter(host for _, host, _ in pages)
    line_counts = Counter(
        (host, line) for _, host, lines in pages for line in set(map(str.strip, lines))
    )
    boilerplate = {
        key
        for key, count in line_counts.items()
        if count >= 3 and 100 * count > pages_per_host[key[0]]
    }
    expected = {}
    for page_id, host, lines in pages:
        content_lines = [
            line for line in lines if (host, line.strip()) not in boilerplate
        ]
        expected[page_id] = (
            host,
            "\n".join(content_lines),
            len(lines),
            len(lines) - len(content_lines),
        )
    result = pages_without_boilerplate(spark, data_dir)
    assert boilerplate and collect_by_id(result) == expected
    assert_no_python_or_cartesian(result)


def test_removes_menus_ads_and_footers_but_keeps_articles_on_largest_site(spark):
    data_dir = get_data_dir("sf0.1")
    pages = read_snapshot(spark, data_dir, PAGES)
    pages = pages.join(pages_without_boilerplate(spark, data_dir), "page_id")
    (largest_host,) = pages.select(F.mode("host")).first()

    def compute_drop_rate(pattern: str) -> float:
        section_text = extract_visible_text(
            F.regexp_extract("html", f"(?s){pattern}", 0)
        )
        texts = collect_rows(
            pages.filter(F.col("host") == largest_host).select(section_text, "text")
        )
        lines = [
            (section.split("\n"), cleaned.split("\n")) for section, cleaned in texts
        ]
        return mean(
            line not in cleaned
            for section, cleaned in lines
            for line in section
            if line
        )

    for pattern in (
        "<nav>.*?</nav>",
        '<div class="ad">.*?</div>',
        "<footer>.*?</footer>",
    ):
        assert compute_drop_rate(pattern) > 0.9
    assert compute_drop_rate("<article>.*</article>") < 0.1


def test_keeps_only_articles_on_large_site_with_many_templates(spark, tmp_path):
    # Synthetic pages: 60 templates with ten pages each, plus a quotation shared by six pages.
    html = (
        '<nav><li>Menu {0}</li></nav><div class="ad">Offer {0}</div>'
        "<article>{1}</article><footer>&copy; Branch {0}</footer>"
    )
    articles = {
        n: random_text(n, 20) + ("\nA quotation" if n < 6 else "") for n in range(600)
    }
    rows = [
        (n, "http://a.example/", html.format(n % 60, text))
        for n, text in articles.items()
    ]
    make_df(spark, PAGES, rows).write.parquet(str(tmp_path / "pages.parquet"))
    result = pages_without_boilerplate(spark, str(tmp_path))
    assert collect_by_id(result, "text", "n_dropped") == {
        n: (text, 3) for n, text in articles.items()
    }


def test_line_frequency_is_computed_per_host(spark, spread_out):
    shop = [
        "Menu\nHalf\nfirst",
        " Menu \nHalf\nMenu",
        "Menu\n\nthird",
        "Echo\nEcho\nEcho",
    ]
    blog = ["Menu", "Menu", "Menu", "a", "b", "c", "d"]
    rows = [(n, "http://shop.example/", text) for n, text in enumerate(shop)]
    rows += [(n, "http://blog.example/", text) for n, text in enumerate(blog, 10)]
    rows += [(20, "http://tiny.example/", "Menu")]
    assert run_strip_boilerplate(spark, rows, ratio=0.5, min_pages=2) == {
        **{n: (text, 1, 0) for n, _, text in rows},
        0: ("Half\nfirst", 3, 1),
        1: ("Half", 3, 2),
        2: ("\nthird", 2, 1),
        3: ("Echo\nEcho\nEcho", 3, 0),
    }


def test_handles_edge_case_rows(spark):
    url = "http://a.example/"
    long_text = "\n".join(f"line {n}" for n in range(100_000))
    rows = [(1, url, None), (2, url, ""), (3, url, "Menu"), (4, url, "Menu\nOnce")]
    rows += [
        (5, url, f"Menu\n{long_text}"),
        *[(4, url, "Menu\nOnce")] * 3,
        (None, url, "Once"),
    ]
    rows += [
        (n, invalid_url, "Menu")
        for n, invalid_url in enumerate([None, None, None, "no url"], 6)
    ]
    assert run_strip_boilerplate(spark, rows) == {
        1: ("", 0, 0),
        2: ("", 0, 0),
        3: ("", 1, 1),
        4: ("Once", 2, 1),
        5: (long_text, 100_001, 1),
        **dict.fromkeys(range(6, 10), ("Menu", 1, 0)),
    }


def test_handles_empty_input(spark):
    assert run_strip_boilerplate(spark, []) == {}


def test_extracts_host_from_url(spark):
    expected_hosts = {
        "HTTPS://ann@Shop.Example:8080/a@b?c": "shop.example",
        "//cdn.example#top": "cdn.example",
        "http://[::1]:80/": "[::1]",
        "/relative/path": None,
    }
    actual = (
        spark.range(1)
        .select(*(extract_host(F.lit(url)) for url in expected_hosts))
        .first()
    )
    assert dict(zip(expected_hosts, actual)) == expected_hosts


def test_extracts_visible_text_from_html(spark):
    html = (
        '<!DOCTYPE html><title>Hidden</title><script>let p = "</p>";</script><!-- <p>no</p> -->'
        "<P class=x>One <b>bold</b> word</P><ul><li>1 < 2 &amp;lt; &copy;</li></ul><style>open"
    )
    (text,) = spark.range(1).select(extract_visible_text(F.lit(html))).first()
    assert text == "One bold word\n1 < 2 &lt; ©"
