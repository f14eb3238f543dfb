"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_data_dir, make_df, collect_rows
from tillhouse.llm.corpus import DOCUMENTS
from tillhouse.sources.snapshots import read_snapshot

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = (
    "size shard slot count value cell rate score kept n_words n_tokens probability sampled digest"
    " start end data position term words host line label features class_id row _start _text"
).split()


def random_text(seed: int, n_words: int) -> str:
    """Generate random text that shares no phrases with text from other seeds."""
    rng = random.Random(seed)
    letters = (rng.choices("aeioulmnrst", k=rng.randint(3, 9)) for _ in range(n_words))
    return " ".join(map("".join, letters))


def make_document(doc_id, text, lang="en", source="web") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_corpus(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from an ID-to-text dict or ``make_document`` argument tuples."""
    rows = rows.items() if isinstance(rows, dict) else rows
    return make_df(spark, DOCUMENTS, [make_document(*row) for row in rows])


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.lit("other") for name in CONFLICTING_COLUMNS})


def read_exported_texts(
    spark: SparkSession, dataset: str = "sf0.001"
) -> dict[int, str]:
    docs = read_snapshot(spark, get_data_dir(dataset), DOCUMENTS)
    return dict(collect_rows(docs.select("doc_id", "text")))


def collect_by_id(rows: DataFrame, *columns: str) -> dict:
    """Collect column values into a dict keyed by the first column, which must be unique."""
    collected = collect_rows(
        rows.select(rows.columns[0], *(columns or rows.columns[1:]))
    )
    rows_by_id = {row[0]: row[1:] for row in collected}
    assert len(rows_by_id) == len(collected)
    return rows_by_id


def assert_no_python_or_cartesian(rows: DataFrame) -> None:
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "InArrow", "InPandas", "Cartesian")
    )
