"""Table definitions for a text corpus and transformations shared by several operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.draws import RowRandom
from tillhouse.schemas import COUNT, ID, INT, TEXT, Table, schema

DOCUMENTS = Table(
    "documents", schema(doc_id=ID, text=TEXT, lang=TEXT, source=TEXT, n_chars=COUNT)
)
PAGES = Table("pages", schema(page_id=ID, url=TEXT, html=TEXT))
LABELS = Table("labels", schema(doc_id=ID, quality=INT, toxic=INT))
BENCHMARK = Table("benchmark", schema(item_id=ID, text=TEXT))

MAX_BROADCAST_ROWS = 1_000_000


def deduplicate_by_key(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per ``key``, dropping rows with a null key.

    Among duplicates, the row that sorts highest by the other columns is kept. Keys are checked
    for duplicates first, so full rows are not shuffled when the keys are already unique.
    """
    non_null_rows = df.filter(F.col(key).isNotNull())
    duplicate_keys = non_null_rows.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_keys.isEmpty():
        return non_null_rows
    max_row = F.max(F.struct(*non_null_rows.columns)).alias("row")
    deduplicated = (
        non_null_rows.join(duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(max_row)
        .select("row.*")
    )
    return deduplicated.unionByName(
        non_null_rows.join(duplicate_keys, key, "left_anti")
    )


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` after ``deduplicate_by_key``; null text becomes empty."""
    text = F.coalesce("text", F.lit("")).alias("text")
    return deduplicate_by_key(docs.select(F.col("doc_id").cast("long"), text))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows.

    ``df`` should already be materialized and hold only a few numeric values per row.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def sample_documents(docs: DataFrame, ids: DataFrame, limit: int) -> DataFrame:
    """Return the documents for a deterministic, uniform sample of at most ``limit`` of ``ids``."""
    ids = ids.select("doc_id").distinct()
    random_value = RowRandom(0, "doc_id").fraction("sample")
    # Downsample first so that each task does not send ``limit`` ids to the final top-k merge.
    candidate_ids = ids.filter(random_value * ids.count() < 2 * limit)
    return docs.join(
        F.broadcast(candidate_ids.orderBy(random_value).limit(limit)),
        "doc_id",
        "left_semi",
    )
