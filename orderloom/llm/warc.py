"""Write pages to WARC files, read WARC records, and assemble them into one row per capture.

The records of an HTTP transaction reference each other through ``WARC-Concurrent-To``. They need not be adjacent or
even in the same file, and crawlers differ in which record carries the reference, so they are assembled with joins.
"""

from collections.abc import Iterator
from datetime import datetime, timezone
from io import BufferedReader

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.llm.frames import join_wide, join_lookup, string_or_empty, workspace
from orderloom.llm.storage import new_file, open_stream
from orderloom.llm.warc_records import (
    PAGE_ID_FIELD,
    Capture,
    Record,
    parse_records,
    render_capture,
)
from orderloom.llm.words import CHUNK_BYTES, rechunk_batches
from orderloom.operators.frames import union_all
from orderloom.sources import files
from orderloom.sources.scratch import Workspace, materialize

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 128 << 20
# Each record of these types defines a capture, to which other records may be linked.
CAPTURE_TYPES = ("response", "revisit", "resource")
RECORD_SCHEMA = (
    "record_id string, warc_type string, target_uri string, date string, concurrent_to array<string>, "
    "refers_to string, payload_digest string, http_head string, payload binary"
)
_HEADER_BYTES = 400


def _record_id(warc_type: str, key_column: str) -> Column:
    """Build a deterministic name-based UUID, so a revisit can reference a response written by another task."""
    hex_digest = F.md5(F.concat(F.lit(warc_type), key_column))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _find_revisits(pages: DataFrame, min_bytes: int, scratch: Workspace) -> DataFrame:
    """Map the ``page_key`` of each page with a duplicate payload to that of the ``original`` page storing it."""
    candidates = scratch.write(
        pages.where(F.length("payload") >= min_bytes).select(
            "page_id", "page_key", "digest"
        )
    )
    max_page = F.max(F.struct("page_id", "page_key"))
    by_digest = candidates.groupBy("digest").agg(
        max_page.alias("last"), F.count("*").alias("n")
    )
    originals = scratch.write(
        by_digest.where(F.col("n") > 1).select(
            "digest", F.col("last.page_key").alias("original")
        )
    )
    duplicates = join_lookup(
        candidates, originals, ["digest"], spread_by="page_key"
    ).where(F.col("page_key") != F.col("original"))
    return scratch.write(duplicates.select("page_key", "original").distinct())


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` in a new directory, and return each file's ``path`` and ``captures``.

    Each page is written as a request, a response and a metadata record containing its id. The payload is the UTF-8
    HTML, with null treated as empty. A missing URL defaults to ``about:blank``. Payloads of ``min_revisit_bytes`` or
    more are deduplicated: the page with the highest id stores the payload, and the others become revisit records.
    Null ids sort lowest. Rows that match on all three columns get the same record ids, so they form a single capture.
    ``captured_at`` defaults to the current time.
    """
    spark = pages.sparkSession
    output_dir = files.make_empty_folder(spark, output_dir)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for chunk in rechunk_batches(batches, "payload")
            for row in zip(*chunk.to_pydict().values())
        )
        serialized = (render_capture(Capture(*row), date) for row in rows)
        for file_index, first_capture in enumerate(serialized):
            filename = (
                f"pages-{TaskContext.get().partitionId():06}-{file_index:04}.warc.gz"
            )
            with new_file(output_dir, filename) as archive:
                bytes_written, capture_count = archive.write(first_capture), 1
                while bytes_written < archive_bytes and (
                    capture := next(serialized, None)
                ):
                    bytes_written, capture_count = (
                        bytes_written + archive.write(capture),
                        capture_count + 1,
                    )
            yield pa.record_batch(
                {"path": [f"{output_dir}/{filename}"], "captures": [capture_count]}
            )

    keyed_pages = (
        pages.select(
            "page_id", "url", string_or_empty("html").cast("binary").alias("payload")
        )
        .withColumn("digest", F.sha1("payload"))
        .withColumn(
            "page_key",
            F.md5(F.concat_ws(" ", string_or_empty("page_id"), "digest", "url")),
        )
    )
    with workspace(spark) as scratch:
        captures = join_wide(
            keyed_pages,
            _find_revisits(keyed_pages, min_revisit_bytes, scratch),
            "page_key",
            "left",
        )
        captures = captures.withColumns(
            {
                "url": F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank")),
                "refers_to": _record_id("response", "original"),
                **{
                    f"{kind}_id": _record_id(kind, "page_key")
                    for kind in ("request", "response", "metadata")
                },
            }
        )
        return materialize(
            captures.select(*Capture._fields).mapInArrow(
                write_partition, "path string, captures long"
            )
        )


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ``path`` of every ``.warc`` and ``.warc.gz`` file under a directory, recursively."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(input_dir).select("path")


def read_records(archives: DataFrame) -> DataFrame:
    """Read the files in ``path`` into one row per record. Files are streamed, so only a record must fit in memory."""
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def to_record_batch(records: list[Record]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(pa.array(records, pa.struct(schema)))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with BufferedReader(open_stream(path), 1 << 20) as stream:
                for record in parse_records(stream, path):
                    records.append(record)
                    buffered_bytes += len(record.payload) + _HEADER_BYTES
                    if buffered_bytes >= CHUNK_BYTES:
                        yield to_record_batch(records)
                        records, buffered_bytes = [], 0
        yield to_record_batch(records)

    num_partitions = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        archives.select("path")
        .repartition(num_partitions)
        .mapInArrow(read_partition, RECORD_SCHEMA)
    )


def _resolve_capture_ids(records: DataFrame, scratch: Workspace) -> DataFrame:
    """Map each ``record_id`` reachable from a capture to its ``capture_id``, using undirected breadth-first search.

    The result is unique on ``record_id`` even if records are duplicated, so joining to it cannot fan out rows.
    """
    is_capture = F.col("warc_type").isin(*CAPTURE_TYPES)
    edge_pair = F.array(F.array("record_id", "other"), F.array("other", "record_id"))
    edges = records.select(
        "record_id", F.explode("concurrent_to").alias("other")
    ).select(F.explode(edge_pair))
    edges = edges.select(
        F.col("col")[0].alias("record_id"), F.col("col")[1].alias("other")
    )
    captures = scratch.write(records.where(is_capture).select("record_id").distinct())
    frontiers = [captures.withColumn("capture_id", F.col("record_id"))]
    while True:
        edges = scratch.write(edges.join(frontiers[-1], "record_id", "left_anti"))
        if edges.isEmpty() or frontiers[-1].isEmpty():
            return union_all(frontiers)
        neighbors = edges.join(frontiers[-1].toDF("other", "capture_id"), "other")
        frontiers.append(
            scratch.write(
                neighbors.groupBy("record_id").agg(
                    F.min("capture_id").alias("capture_id")
                )
            )
        )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group records into one row per capture: ``capture_id``, ``response``, ``request`` and a ``metadata`` array.

    Each nested struct has all the columns of ``records``, so drop unneeded columns first; only ``record_id``,
    ``warc_type`` and ``concurrent_to`` are required. Revisits and resources are treated as responses. A record linked
    to several captures is assigned to the nearest, with ties broken by lowest id. A record linked to no capture
    becomes a capture without a response. Additional requests are listed in ``other_requests``, records are
    deduplicated, and other record types are filtered out.
    """
    types = {
        "responses": CAPTURE_TYPES,
        "requests": ("request",),
        "metadata": ("metadata",),
    }
    with workspace(records.sparkSession) as scratch:
        records = scratch.write(
            records.where(
                F.col("warc_type").isin(*CAPTURE_TYPES, "request", "metadata")
            )
        )
        nested = records.select("record_id", F.struct("*").alias("record"))
        grouped = (
            nested.join(_resolve_capture_ids(records, scratch), "record_id", "left")
            .groupBy(F.coalesce("capture_id", "record_id").alias("capture_id"))
            .agg(F.sort_array(F.collect_set("record")).alias("all"))
            .withColumns(
                {
                    name: F.filter("all", lambda x: x["warc_type"].isin(*types[name]))
                    for name in types
                }
            )
        )
        return materialize(
            grouped.select(
                "capture_id",
                F.get("responses", 0).alias("response"),
                F.get("requests", 0).alias("request"),
                F.slice("requests", 2, F.size("requests")).alias("other_requests"),
                "metadata",
            )
        )


def read_archived_pages(archives: DataFrame) -> DataFrame:
    """Read files produced by ``write_archives`` into one row per capture.

    Returns ``page_id``, the length and SHA-1 of the full payload as read (``payload_bytes``, ``payload_digest``),
    ``record_type``, ``refers_to`` (the original page's id, for revisits), and ``url``.
    """
    parsed_page_id = F.regexp_extract(
        F.col("payload").cast("string"), f"{PAGE_ID_FIELD}: (.*)", 1
    ).try_cast("long")
    records = read_records(archives).withColumns(
        {
            "page_id": F.when(F.col("warc_type") == "metadata", parsed_page_id),
            "payload_bytes": F.length("payload").cast("long"),
            "payload_digest": F.when(
                F.col("warc_type") == "response", F.sha1("payload")
            ),
        }
    )
    pages = assemble_captures(records.drop("payload", "http_head", "date")).select(
        "capture_id",
        F.get("metadata", 0)["page_id"].alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.warc_type").alias("record_type"),
        F.col("response.refers_to").alias("original"),
        F.col("request.target_uri").alias("url"),
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    is_revisit = F.col("original").isNotNull()
    payloads = pages.select(
        F.col("capture_id").alias("original"),
        F.col("page_id").alias("refers_to"),
        *payload_cols,
    )
    originals = materialize(
        payloads.join(pages.select("original").distinct(), "original")
    )
    revisits = join_lookup(
        pages.where(is_revisit).drop(*payload_cols),
        originals,
        ["original"],
        "capture_id",
        how="left",
    )
    resolved = union_all([pages.where(~is_revisit), revisits])
    return resolved.select("page_id", *payload_cols, "record_type", "refers_to", "url")
