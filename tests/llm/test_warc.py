import gzip
from datetime import datetime, timezone
from io import BytesIO

import pytest
from pyspark.sql import functions as F

from orderloom.llm import frames
from orderloom.llm.queries import archive_round_trip, read_table
from orderloom.llm.warc import (
    _resolve_capture_ids,
    assemble_captures,
    list_archives,
    read_records,
    write_archives,
)
from orderloom.llm.warc_records import parse_records
from tests.llm.corpus import run_reference_query, make_edge_case_pages
from tests.support.checks import assert_same_rows


def make_warc_record(warc_type: str, record_id: str, *concurrent_to: str) -> bytes:
    """Build a synthetic WARC record formatted as a third-party crawler might write it."""
    concurrent_headers = "".join(
        f"warc-concurrent-to:\r\n <urn:{related_id}>\r\n"
        for related_id in concurrent_to
    )
    header = f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <urn:{record_id}>\r\n{concurrent_headers}Content-Length: {len(record_id)}"
    return f"{header}\r\n\r\n{record_id}\r\n\r\n".encode()


def test_pages_round_trip_losslessly_through_size_limited_archives(
    spark, odd_corpus, tmp_path
):
    pages = read_table(spark, odd_corpus, "pages")
    output_dir = str(tmp_path / "with space")
    capture_time = datetime(2025, 3, 10, 12, tzinfo=timezone.utc)
    archives = write_archives(
        pages, output_dir, capture_time, min_revisit_bytes=10**9, archive_bytes=3000
    ).collect()
    assert len(archives) > 3 and sum(row.captures for row in archives) == len(
        make_edge_case_pages()
    )

    captures = assemble_captures(
        read_records(list_archives(spark, output_dir))
    ).collect()
    assert {
        row.metadata[0].payload.decode(): row.response.payload.decode()
        for row in captures
    } == {
        "" if page_id is None else f"page-id: {page_id}\r\n": html or ""
        for page_id, _, html in make_edge_case_pages()
    }
    assert all(
        row.response.date == "2025-03-10T12:00:00Z" and not row.other_requests
        for row in captures
    )
    assert "GET /a%20b%0D%0AX:%20y HTTP/1.1\r\nHost: site.example" in {
        row.request.http_head for row in captures
    }
    with pytest.raises(FileExistsError):
        write_archives(pages, output_dir)


def test_revisits_round_trip_with_broadcast_disabled(spark, odd_corpus, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(
        archive_round_trip(spark, odd_corpus).collect(),
        run_reference_query("archive_round_trip", odd_corpus),
    )


def test_concurrent_records_are_joined_across_files_in_either_direction(
    spark, tmp_path
):
    first_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("response", "a", "a-request"),
        make_warc_record("metadata", "b-note", "b-request"),
    ]
    second_records = [
        make_warc_record("request", "a-request"),
        make_warc_record("request", "b-request", "b"),
        make_warc_record("revisit", "b"),
        make_warc_record("request", "b-retry", "b"),
        make_warc_record("metadata", "shared", "b", "a"),
        make_warc_record("request", "lost", "gone"),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_records * 2))
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress(b"".join(second_records)))

    captures_df = assemble_captures(read_records(list_archives(spark, str(tmp_path))))
    id_columns = [
        f"{field}.record_id"
        for field in ("response", "request", "other_requests", "metadata")
    ]
    assert captures_df.orderBy("capture_id").select(id_columns).collect() == [
        ("urn:a", "urn:a-request", [], ["urn:shared"]),
        ("urn:b", "urn:b-request", ["urn:b-retry"], ["urn:b-note"]),
        (None, "urn:lost", [], []),
    ]


# These archives are intentionally corrupted.
@pytest.mark.parametrize(
    "damaged",
    [
        make_warc_record("response", "name")[:-6],
        make_warc_record("response", "name")[:30],
        b"<html>",
    ],
)
def test_corrupt_record_raises_value_error(damaged):
    with pytest.raises(ValueError, match="Record 1 of crawl"):
        list(
            parse_records(
                BytesIO(make_warc_record("request", "whole") + damaged), "crawl"
            )
        )


def test_duplicate_records_resolve_to_one_capture_and_are_deduplicated(spread_spark):
    records_df = spread_spark.createDataFrame(
        [
            ("a", "response", [], b"page"),
            ("a-request", "request", ["a"], b""),
            ("a-note", "metadata", ["a"], b"note"),
        ],
        "record_id string, warc_type string, concurrent_to array<string>, payload binary",
    )
    duplicates_df = (
        records_df.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(300))))
        .repartition(5)
        .drop("copy")
    )
    with frames.workspace(spread_spark) as scratch:
        assert sorted(_resolve_capture_ids(duplicates_df, scratch).collect()) == [
            ("a", "a"),
            ("a-note", "a"),
            ("a-request", "a"),
        ]
    (capture,) = assemble_captures(duplicates_df).collect()
    assert (
        capture.response.payload,
        capture.other_requests,
        len(capture.metadata),
    ) == (b"page", [], 1)
