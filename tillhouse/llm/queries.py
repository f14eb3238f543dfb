"""Queries that run each corpus operator with production settings over a full Parquet export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import warc
from tillhouse.llm.boilerplate import strip_boilerplate, extract_visible_text
from tillhouse.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, PAGES
from tillhouse.llm.decontamination import detect_contamination
from tillhouse.llm.expressions import encode_utf8
from tillhouse.llm.jaccard_join import cluster_near_duplicates
from tillhouse.llm.licences import LicenceModel, scan_licences
from tillhouse.llm.mixing import mix, vocabulary_topic
from tillhouse.llm.quality import (
    LikelihoodRatio,
    score_quality,
    sample_trusted_documents,
)
from tillhouse.llm.repeated_spans import remove_repeated_spans
from tillhouse.llm.sharding import assign_shards
from tillhouse.session import scratch_location
from tillhouse.sources.snapshots import read_snapshot


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and links at 0.8 Jaccard similarity on five-word shingles."""
    return cluster_near_duplicates(read_snapshot(spark, folder, DOCUMENTS))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size and add a checksum of each text.

    Shard boundaries depend on the whole corpus, so assignments after adding a 17th shard cannot be
    guaranteed and ``grown_shard`` is null.
    """
    docs = read_snapshot(spark, folder, DOCUMENTS)
    return assign_shards(docs, 16, text_crc32=F.crc32(encode_utf8("text"))).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files in shared scratch storage, and list the records read back."""
    archive_dir = scratch_location(spark, "archives")
    pages = read_snapshot(spark, folder, PAGES)
    warc.write_archives(
        warc.build_page_chunks(pages, dt.datetime.now(dt.UTC)), archive_dir
    )
    return warc.summarize_records(warc.read_chunks(spark, archive_dir)).select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
        "n_chunks",
    )


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove spans that duplicate earlier 100-byte substrings.

    Returns each document's removal counts and a digest of its remaining content.
    """
    return remove_repeated_spans(read_snapshot(spark, folder, DOCUMENTS)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's visible text and remove lines found on over 1% of its host's pages."""
    pages = read_snapshot(spark, folder, PAGES)
    return strip_boilerplate(pages.withColumn("text", extract_visible_text("html")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 10-gram benchmark matches, and summarise the matched items."""
    docs, benchmark_items = (
        read_snapshot(spark, folder, table) for table in (DOCUMENTS, BENCHMARK)
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return detect_contamination(docs, benchmark_items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def raked_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents for a 50% token sample with a flattened source, language and topic mix."""
    docs = read_snapshot(spark, folder, DOCUMENTS).withColumn(
        "topic", vocabulary_topic("text")
    )
    return mix(docs).drop("text", "n_chars")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, score and filter flags, with trusted text as the target."""
    docs, labels = (
        read_snapshot(spark, folder, table) for table in (DOCUMENTS, LABELS)
    )
    model = LikelihoodRatio.fit(sample_trusted_documents(docs, labels), docs)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return score_quality(docs, model).select(
        "doc_id", *count_cols, "base_failed", "kept", "score"
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's licence notices, using corpus text as negative training examples."""
    docs = read_snapshot(spark, folder, DOCUMENTS)
    return scan_licences(docs, LicenceModel.fit(docs))
