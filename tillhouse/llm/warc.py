"""Read and write WARC web archives as DataFrames with one row per payload chunk.

A chunk is keyed by ``record_id`` and ``chunk_no``, and repeats its record's header. Tasks stream
both reads and writes and hash payloads incrementally, so a record of any size needs no more memory
than one batch of chunks. Files are opened through PyArrow's file systems.
"""

from __future__ import annotations

import datetime as dt
import io
import itertools
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.llm.batches import Batches, map_batches
from tillhouse.llm.corpus import PAGES, broadcast_if_small, deduplicate_by_key
from tillhouse.llm.expressions import let, encode_utf8
from tillhouse.llm.warc_format import read_records, write_records
from tillhouse.operators.joins import materialize_with_stats
from tillhouse.schemas import COUNT, INT, TEXT, schema
from tillhouse.sources.folders import Folder
from tillhouse.workspace import Workspace

CHUNK_BYTES = 1 << 16
CHUNK_SCHEMA = schema(
    record_id=TEXT,
    chunk_no=INT,
    is_last=BooleanType(),
    record_type=TEXT,
    date=TEXT,
    target_uri=TEXT,
    refers_to=TEXT,
    content_type=TEXT,
    http_head=BinaryType(),
    payload_bytes=COUNT,
    payload_digest=TEXT,
    data=BinaryType(),
    running_digest=TEXT,
)

_PAGE_URN_PREFIX = "urn:page:"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 1 << 24
_BATCH_ROWS = 256


def build_page_chunks(
    pages: DataFrame,
    captured_at: dt.datetime,
    min_revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build the chunks of one WARC record per page, using its UTF-8 ``html`` as the payload.

    Among identical payloads of at least ``min_revisit_bytes``, the largest ``page_id`` becomes the
    response record. The others become revisit records that refer to it and store no payload.

    Null html gives an empty payload, and a page without a URL uses its record id as the target URI.
    Ids are handled by ``deduplicate_by_key``, and other columns are ignored.
    """
    pages = deduplicate_by_key(PAGES.conform(pages), "page_id").select(
        "page_id",
        "url",
        encode_utf8("html").alias("payload"),
        F.octet_length(encode_utf8("html")).cast("long").alias("payload_bytes"),
        F.sha1(encode_utf8("html")).alias("payload_digest"),
    )
    revisits = broadcast_if_small(
        _find_revisits(pages.where(F.col("payload_bytes") >= min_revisit_bytes))
    )
    is_revisit = F.col("original").isNotNull()

    def split_payload(payload: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(payload), F.lit(1)), F.lit(chunk_bytes)
        )
        return F.transform(
            starts, lambda start: F.substring(payload, start, chunk_bytes)
        )

    records = pages.join(revisits, "page_id", "left").select(
        _record_id("page_id").alias("record_id"),
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        F.lit(f"{captured_at.astimezone(dt.UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.coalesce("url", _record_id("page_id")).alias("target_uri"),
        _record_id("original").alias("refers_to"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.format_string(_HTTP_HEADER_TEMPLATE, "payload_bytes")
        .cast("binary")
        .alias("http_head"),
        "payload_bytes",
        "payload_digest",
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("stored"),
    )
    chunks = F.posexplode(let(F.col("stored"), split_payload)).alias("chunk_no", "data")
    return records.select("*", chunks).drop("stored")


def parse_page_id(record_id_col: str) -> Column:
    """Extract the page id from a ``build_page_chunks`` record id; return null for any other id."""
    return F.regexp_extract(record_id_col, rf"^{_PAGE_URN_PREFIX}(-?\d+)$", 1).try_cast(
        "long"
    )


def regroup_chunks_by_record(chunks: DataFrame) -> DataFrame:
    """Repartition and sort so each record's chunks are contiguous again after a shuffle."""
    return chunks.repartition("record_id").sortWithinPartitions("record_id", "chunk_no")


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write a ``.warc.gz`` per task to a new folder; return each ``file`` and its ``records`` count.

    A record's chunks must be contiguous and ordered within one partition, as this module produces
    them; otherwise its length or digest check fails. A file is renamed to its final name only once
    complete, and a retried task overwrites it, so executor loss neither drops nor duplicates records.
    """
    spark = chunks.sparkSession
    manifest = map_batches(
        chunks, _write, "file string, records long", Folder(spark, folder).uri
    )
    manifest.write.parquet(f"{folder}/_archives")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/_archives/*")


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files in a folder as ``CHUNK_SCHEMA`` rows.

    ``running_digest`` is the SHA-1 of the payload up to and including the chunk. ``payload_digest``
    is the SHA-1 declared in the record's header, if any. A corrupt record fails the job.
    """
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}"
    )
    paths = files.select("_metadata.file_path")
    return map_batches(
        paths,
        _read_archive_batches,
        CHUNK_SCHEMA.simpleString(),
        chunk_bytes,
        to_arrow_schema(CHUNK_SCHEMA),
    )


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record read. Only a revisit's ``payload_digest`` is left unverified."""
    is_revisit = F.col("record_type") == "revisit"
    digest = F.when(is_revisit, F.col("payload_digest")).otherwise(
        F.col("running_digest")
    )
    return (
        chunks.where("is_last")
        .withColumns({"payload_digest": digest, "n_chunks": F.col("chunk_no") + 1})
        .drop("chunk_no", "is_last", "data", "running_digest")
    )


def _record_id(page_id_col: str) -> Column:
    return F.concat(F.lit(_PAGE_URN_PREFIX), F.col(page_id_col).cast("string"))


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Map each duplicate's ``page_id`` to its ``original`` by payload SHA-256; SHA-1 can collide."""
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    with Workspace(pages.sparkSession) as workspace:
        digests = workspace.store(pages.select("page_id", digest))
        originals = workspace.store(
            digests.groupBy("digest")
            .agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
            .where("pages > 1")
        )
        duplicates = digests.join(originals, "digest").where(
            F.col("page_id") != F.col("original")
        )
        return materialize_with_stats(duplicates.select("page_id", "original"))


def _write(batches: Batches, folder_uri: str) -> Batches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    chunks = (
        chunk
        for batch in itertools.chain([first_batch], batches)
        for offset in range(0, batch.num_rows, _BATCH_ROWS)
        for chunk in batch.slice(offset, _BATCH_ROWS).to_pylist()
    )
    filesystem, folder = FileSystem.from_uri(folder_uri)
    file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    temp_path = f"{folder}/.{file_name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as stream:
        num_records = write_records(chunks, stream)
    filesystem.move(temp_path, f"{folder}/{file_name}")
    yield pa.record_batch({"file": [file_name], "records": [num_records]})


def _read_archive_batches(
    batches: Batches, chunk_bytes: int, layout: pa.Schema
) -> Batches:
    rows_per_batch = min(max(_BATCH_BYTES // chunk_bytes, 1), _BATCH_ROWS)
    for batch in batches:
        for uri in batch["file_path"].to_pylist():
            filesystem, path = FileSystem.from_uri(quote(uri, safe="%/:@"))
            with io.BufferedReader(
                filesystem.open_input_stream(path), CHUNK_BYTES
            ) as stream:
                chunks = read_records(stream, chunk_bytes)
                while rows := list(itertools.islice(chunks, rows_per_batch)):
                    yield pa.RecordBatch.from_pylist(rows, layout)
