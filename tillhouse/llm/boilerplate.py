"""Remove boilerplate lines that a website repeats across its pages, such as menus and footers.

Line frequency is computed per host, so a sentence that appears once on many sites is kept. Only
line hashes are aggregated and joined; page text is shuffled at most once, by page id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import deduplicate_by_key
from tillhouse.llm.expressions import let
from tillhouse.operators.joins import materialize_with_stats, prepare_skew_join
from tillhouse.workspace import Workspace

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
)
# HTML elements that are not rendered, and elements that introduce a line break.
_HIDDEN_TAGS = "script|style|noscript|template|title"
_BLOCK_TAGS = (
    "p|li|div|br|h[1-6]|ul|ol|dl|dt|dd|tr|td|th|table|nav|main|article|section|aside|header|footer"
    "|blockquote|pre|form|hr"
)
_LINE_BREAK_PATTERN = rf"(?is)<(?:/?(?:{_BLOCK_TAGS})\b[^<>]*>|({_HIDDEN_TAGS})\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z))"
_TAG_PATTERN = r"<[A-Za-z/!?][^<>]*>"
# Decode the ampersand last to avoid double decoding.
_HTML_ENTITIES = {
    "nbsp": " ",
    "lt": "<",
    "gt": ">",
    "quot": '"',
    "#39": "'",
    "copy": "©",
    "amp": "&",
}


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without user info or port, or null if it has no host."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))


def extract_visible_text(html: Column | str) -> Column:
    """Extract visible text from HTML, with one line per block and common entities decoded."""
    text = F.regexp_replace(
        F.regexp_replace(html, _LINE_BREAK_PATTERN, "\n"), _TAG_PATTERN, ""
    )

    def decode_entities(line: Column) -> Column:
        decoded = line
        for entity, character in _HTML_ENTITIES.items():
            decoded = F.replace(decoded, F.lit(f"&{entity};"), F.lit(character))
        return F.when(line.contains("&"), decoded).otherwise(line)

    return F.array_join(
        F.filter(F.transform(F.split(text, "\n"), decode_entities), _has_content), "\n"
    )


def strip_boilerplate(
    pages: DataFrame, ratio: float = 0.01, min_pages: int = 3
) -> DataFrame:
    """Drop lines that appear on more than ``ratio`` of their host's pages.

    ``pages`` has ``page_id``, ``url`` and ``text``; other columns are ignored. The result has
    ``page_id``, ``host``, the remaining ``text``, and ``n_lines`` and ``n_dropped``, which count
    non-blank lines. Lines are compared after trimming spaces and are counted once per page. A
    line must also appear on at least ``min_pages`` pages, or small sites would lose all their text.
    The default ratio is low because a large site has many templates, each on few of its pages.

    Blank lines and lines exactly at the ratio are kept. A page without a host keeps all its lines.
    Null text becomes an empty string and still counts as a page. Null and duplicate ids are
    handled by ``deduplicate_by_key``.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    pages = deduplicate_by_key(
        pages.select("page_id", extract_host("url").alias("host"), text), "page_id"
    )
    with Workspace(pages.sparkSession) as workspace:
        boilerplate_lines = materialize_with_stats(
            _find_boilerplate_lines(pages, ratio, min_pages, workspace)
        )

    def clean_page(lines: Column) -> Column:
        drop_positions = F.coalesce("unwanted", F.array().cast("array<int>"))
        keep_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), drop_positions
        )
        return F.struct(
            F.array_join(
                F.transform(keep_positions, lambda pos: lines[pos]), "\n"
            ).alias("text"),
            F.size(F.filter(lines, _has_content)).cast("long").alias("n_lines"),
            F.size(drop_positions).cast("long").alias("n_dropped"),
        )

    cleaned_columns = F.inline(F.array(let(F.split("text", "\n"), clean_page)))
    return pages.join(boilerplate_lines, "page_id", "left").select(
        "page_id", "host", cleaned_columns
    )


def _find_boilerplate_lines(
    pages: DataFrame, ratio: float, min_pages: int, workspace: Workspace
) -> DataFrame:
    """Return ``page_id`` and the positions of the page's boilerplate lines as ``unwanted``."""
    pages = pages.filter(F.col("host").isNotNull())
    exploded_lines = pages.select(
        "page_id", "host", F.posexplode(F.split("text", "\n"))
    )
    line_hashes = workspace.store(
        exploded_lines.filter(_has_content(F.col("col"))).select(
            "page_id", "host", "pos", F.xxhash64(F.trim("col")).alias("line")
        )
    )
    host_page_counts = pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    boilerplate = workspace.store(
        line_hashes.groupBy("host", "line")
        .agg(F.count_distinct("page_id").alias("line_pages"))
        .filter(F.col("line_pages") >= min_pages)
        .join(prepare_skew_join(host_page_counts, "host"), "host")
        .filter(F.col("line_pages") / F.col("host_pages") > ratio)
        .select("host", "line")
    )
    matched_lines = line_hashes.join(boilerplate, ["host", "line"], "left_semi")
    return matched_lines.groupBy("page_id").agg(F.collect_list("pos").alias("unwanted"))


def _has_content(line: Column) -> Column:
    return line.rlike(r"\S")
