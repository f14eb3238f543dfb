from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import io
import tracemalloc

import pytest
from pyspark.errors import AnalysisException, PythonException

from tests.llm.support import collect_by_id, with_clashing_columns
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    get_data_dir,
    make_df,
    collect_rows,
)
from tillhouse.definitions import get_definition_sql
from tillhouse.llm import warc
from tillhouse.llm.corpus import PAGES
from tillhouse.llm.queries import archived_pages
from tillhouse.llm.warc_format import CorruptRecordError, read_records

CAPTURED_AT = dt.datetime(2024, 5, 1, 12, tzinfo=dt.UTC)
# A synthetic archive in the style of a third-party crawler, with a folded header and a hex digest.
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\n"
    b"Content-Length: 13\r\n\r\nsoftware: x\r\n\r\n\r\n"
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:uuid:2>\r\n"
    b"Content-Type: application/http;\r\n msgtype=response\r\n"
    b"WARC-Payload-Digest: sha1:aaf4c61ddcc5e8a2dabede0f3b482cd9aea9434d\r\n"
    b"Content-Length: 24\r\n\r\nHTTP/1.1 200 OK\r\n\r\nhello\r\n\r\n"
)


def write_test_archive(spark, output_dir, rows, **options):
    pages_df = with_clashing_columns(make_df(spark, PAGES, rows))
    return warc.write_archives(
        warc.build_page_chunks(pages_df, CAPTURED_AT, **options), str(output_dir)
    )


def collect_records(spark, archive_dir, *columns) -> dict:
    records_df = warc.summarize_records(warc.read_chunks(spark, str(archive_dir)))
    return collect_by_id(
        records_df.select(warc.parse_page_id("record_id").alias("page_id"), *columns)
    )


def sha1(data: bytes) -> str:
    return hashlib.sha1(data).hexdigest()


def test_query_matches_sql_definition(spark):
    data_dir = get_data_dir("sf0.01")
    assert_matches_sql(
        archived_pages(spark, data_dir),
        data_dir,
        get_definition_sql("archived_records"),
    )


def test_large_duplicates_become_revisit_records_referencing_max_id(
    spark, spread_out, tmp_path
):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [
        (n, "http://a.example/", html)
        for n, html in enumerate([large_html, small_html] * 3, -1)
    ]
    make_df(spark, PAGES, rows).write.parquet(str(tmp_path / "pages.parquet"))
    result_df = archived_pages(spark, str(tmp_path))
    assert_matches_sql(result_df, str(tmp_path), get_definition_sql("archived_records"))
    assert collect_by_id(result_df.filter("record_type = 'revisit'"), "refers_to") == {
        -1: (3,),
        1: (3,),
    }


def test_chunks_reassemble_payload_with_correct_running_digests(spark, tmp_path):
    # The payload contains bytes that look like a WARC record boundary.
    html = "née\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00" * 40
    write_test_archive(
        spark, tmp_path / "an archivé", [(1, "http://a.example/", html)], chunk_bytes=7
    )
    chunks_df = warc.read_chunks(spark, str(tmp_path / "an archivé"), chunk_bytes=100)
    payload = b""
    rows = collect_rows(
        chunks_df.select("chunk_no", "data", "running_digest", "is_last")
    )
    for chunk_no, data, digest, is_last in rows:
        assert len(payload) == 100 * chunk_no
        payload += data
        assert (digest, is_last) == (sha1(payload), payload == html.encode())
    assert payload == html.encode()


def test_handles_edge_case_rows(spark, tmp_path):
    long_text = "long " * 1_000_000
    rows = [
        (1, None, None),
        (2, "http://a.example/\r\nX: 1", ""),
        (3, "u", long_text),
        (3, "u", long_text),
    ]
    write_test_archive(spark, tmp_path, [*rows, (None, "u", "no id")])
    records = collect_records(
        spark, tmp_path, "target_uri", "payload_bytes", "payload_digest", "n_chunks"
    )
    assert records == {
        1: ("urn:page:1", 0, sha1(b""), 1),
        2: ("http://a.example/%0D%0AX: 1", 0, sha1(b""), 1),
        3: ("u", len(long_text), sha1(long_text.encode()), 77),
    }


def test_handles_empty_input(spark, tmp_path):
    assert write_test_archive(spark, tmp_path / "new", []).isEmpty()
    assert collect_records(spark, tmp_path / "new", "record_type") == {}


def test_writes_standard_gzip_members_and_refuses_to_overwrite(spark, tmp_path):
    [(file_name, record_count)] = collect_rows(
        write_test_archive(spark, tmp_path, [(7, "http://a.example/", "hello")])
    )
    warc_header, http_header, payload, rest = gzip.decompress(
        (tmp_path / file_name).read_bytes()
    ).split(b"\r\n\r\n")
    assert (record_count, payload, rest) == (1, b"hello", b"")
    assert warc_header.decode().splitlines() == [
        "WARC/1.1",
        "WARC-Type: response",
        "WARC-Record-ID: <urn:page:7>",
        "WARC-Date: 2024-05-01T12:00:00Z",
        "WARC-Target-URI: http://a.example/",
        "Content-Type: application/http; msgtype=response",
        "WARC-Payload-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N",
        f"Content-Length: {len(http_header) + 4 + 5}",
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_test_archive(spark, tmp_path, [(8, "u", "other")])


def test_third_party_archive_round_trips_after_shuffle(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(THIRD_PARTY_WARC)
    (tmp_path / ".part-000000.warc.gz.unfinished").write_bytes(b"left by a lost task")
    chunks_df = warc.read_chunks(spark, str(tmp_path), chunk_bytes=2)
    assert collect_by_id(
        warc.summarize_records(chunks_df),
        "record_type",
        "payload_bytes",
        "payload_digest",
    ) == {
        "urn:uuid:1": ("warcinfo", 13, sha1(b"software: x\r\n")),
        "urn:uuid:2": ("response", 5, sha1(b"hello")),
    }
    warc.write_archives(
        warc.regroup_chunks_by_record(chunks_df.repartition(5)), str(tmp_path / "copy")
    )
    assert collect_multiset(
        warc.read_chunks(spark, str(tmp_path / "copy"), chunk_bytes=2)
    ) == collect_multiset(chunks_df)
    with pytest.raises(PythonException, match="incomplete"):
        warc.write_archives(chunks_df.filter("chunk_no != 1"), str(tmp_path / "holes"))


@pytest.mark.parametrize(
    "damaged",
    [
        THIRD_PARTY_WARC[:-6],
        THIRD_PARTY_WARC.replace(b"hello", b"jello"),
        THIRD_PARTY_WARC.replace(b": 13", b": 12"),
        b"<p>",
    ],
    ids=["cut short", "altered", "wrong length", "no archive"],
)
def test_corrupt_archive_raises(damaged):
    with pytest.raises(CorruptRecordError):
        list(read_records(io.BytesIO(damaged), 4))


def test_streams_large_record_with_bounded_memory():
    size = 50_000_000
    header = (
        f"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: {size}\r\n\r\n".encode()
    )
    compressed = gzip.compress(header + bytes(size) + b"\r\n\r\n", 1)
    tracemalloc.start()
    bytes_read = sum(
        len(chunk["data"])
        for chunk in read_records(gzip.open(io.BytesIO(compressed)), 1 << 16)
    )
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == size and peak_memory < 2_000_000
