"""Write pages as WARC transactions, read WARC records, and join the records into one row per capture.

All I/O goes through Spark's built-in readers and writers, so any Hadoop file system works and retried tasks leave no
partial output. The records of a capture may appear in any order and span multiple files.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartloom.llm import warc_format
from chartloom.llm.rows import null_to_empty
from chartloom.operators.relational import union_all
from chartloom.operators.skew import find_hot_keys, look_up, salted_join
from chartloom.runtime import files
from chartloom.runtime.workspace import stage

MIN_REVISIT_BYTES = 1000
CAPTURE_TYPES = ("response", "revisit", "resource")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8 * 2**20
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7F]")
_HOST_AND_PATH = re.compile(r"(?:[^:/?#]+:)?(?://([^/?#]*))?([^#]*)")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write request, response and metadata records for each page to ``.warc.gz`` files in a new ``output_dir``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` (then URL) stores
    the payload, and the others get a revisit record that references it. The metadata record contains the page ID.

    A null ``html`` becomes an empty payload, and payloads are never truncated. Null IDs and URLs are omitted from the
    records; spaces and control characters in URLs are percent-encoded. Duplicate rows produce identical records, which
    ``assemble_captures`` deduplicates. Other columns are ignored, and empty input produces an empty archive.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        F.struct("page_id", "url").alias("page"),
        null_to_empty("html").cast("binary").alias("payload"),
    )
    payloads = payloads.withColumn("digest", F.sha1("payload"))
    original_pages = (
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("holder"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    joined = look_up(
        payloads,
        stage(original_pages.drop("copies"), "payload-holders"),
        "digest",
        by="page",
    )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            captures = (
                _serialize_capture(date, *(value.as_py() for value in row))
                for row in zip(*batch.columns)
            )
            yield pa.record_batch(
                [pa.array(map(warc_format.without_final_zero, captures), pa.binary())],
                ["members"],
            )

    members = joined.select("page", "holder", "digest", "payload").mapInArrow(
        serialize_batches, "members binary"
    )
    members.select(F.col("members").cast("string")).write.text(
        output_dir, compression="none", lineSep="\0"
    )
    files.change_part_file_suffix(pages.sparkSession, output_dir, ".txt", ".warc.gz")


def read_records(
    spark: SparkSession, paths: files.Paths, keep_payloads: bool = True
) -> DataFrame:
    """Read ``.warc.gz`` and ``.warc`` files under ``paths`` into one ``warc_format.RECORDS_SCHEMA`` row per record.

    ``fields`` holds the HTTP headers or the block's named fields. ``payload_bytes`` and ``payload_digest`` (SHA-1) are
    computed from the payload as stored, even when ``keep_payloads`` is false. Each file is streamed by a single task,
    regardless of size. A corrupt file fails the job with an error that names the file.
    """
    schema = to_arrow_schema(StructType.fromDDL(warc_format.RECORDS_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        fragments = (
            (file.as_py(), part.as_py())
            for batch in batches
            for file, part in zip(*batch.columns)
        )
        for file, parts in groupby(fragments, itemgetter(0)):
            chunks = (
                warc_format.VERSION_PREFIX + part if i else part
                for i, (_, part) in enumerate(parts)
            )
            for record in warc_format.parse_records(chunks, file):
                records.append(record if keep_payloads else {**record, "payload": None})
                buffered_bytes += 1000 + record["payload_bytes"]
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    def read_fragments(suffix: str) -> DataFrame:
        """Read files with the given suffix, splitting them at every possible record boundary."""
        options = {
            "pathGlobFilter": f"*{suffix}",
            "lineSep": warc_format.VERSION_PREFIX.decode(),
        }
        fragments = spark.read.text(
            files.as_path_list(paths), recursiveFileLookup=True, **options
        )
        return fragments.select(
            "_metadata.file_path",
            F.col("value").cast("binary"),
            "_metadata.file_block_start",
        )

    # A gzip file is read sequentially by one task. Uncompressed files are splittable, so their order must be restored.
    indexed = (
        read_fragments(".warc")
        .withColumn("place", F.monotonically_increasing_id())
        .repartition("file_path")
    )
    uncompressed = indexed.sortWithinPartitions(
        "file_path", "file_block_start", "place"
    )
    ordered_dfs = (
        df.select("file_path", "value")
        for df in (read_fragments(".warc.gz"), uncompressed)
    )
    return union_all(
        [df.mapInArrow(parse_batches, warc_format.RECORDS_SCHEMA) for df in ordered_dfs]
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join each response, revisit or resource record with its concurrent records into one nested row.

    The output columns are ``record_id``, ``record_type``, ``url``, ``date``, ``request``, ``response``, ``metadata``,
    ``payload`` and ``original``. Concurrent links are followed in both directions, and metadata may also be linked via
    the request. The earliest request and the earliest value of each metadata field are kept. A revisit takes its
    payload from its ``original``; if that or any other part is missing, the value is null. Records are deduplicated by
    ID, and those with no ID or no matching capture are dropped. Empty input produces no rows.
    """
    with_ids = records.select(
        *StructType.fromDDL(warc_format.RECORDS_SCHEMA).names
    ).where(F.col("record_id").isNotNull())
    records = stage(with_ids, "warc-records")
    is_revisit = F.col("record_type") == "revisit"
    payload_cols = [
        F.col(f"payload_{name}").alias(name) for name in ("bytes", "digest")
    ]
    captures = (
        records.where(F.col("record_type").isin(*CAPTURE_TYPES))
        .dropDuplicates(["record_id"])
        .select(
            *["record_id", "record_type", "url", "date"],
            F.struct("http_start", "fields").alias("response"),
            F.when(
                ~is_revisit, F.struct(*payload_cols, F.col("payload").alias("content"))
            ).alias("payload"),
            F.when(is_revisit, F.col("refers_to")).alias("refers_to"),
        )
    )
    captures = stage(
        captures.join(_aggregate_concurrent_records(records), "record_id", "left"),
        "captures",
    )

    originals = captures.where(~is_revisit).select(
        F.col("record_id").alias("refers_to"),
        "payload",
        F.struct("record_id", "url", "date", "metadata").alias("original"),
    )
    revisits = captures.where(F.col("refers_to").isNotNull()).drop("payload")
    resolved = salted_join(revisits, originals, "refers_to", by="record_id", how="left")
    all_captures = resolved.unionByName(
        captures.where(F.col("refers_to").isNull()), allowMissingColumns=True
    )
    nested_cols = ("request", "response", "metadata", "payload", "original")
    return all_captures.select("record_id", "record_type", "url", "date", *nested_cols)


def _aggregate_concurrent_records(records: DataFrame) -> DataFrame:
    """Return the ``request`` and merged ``metadata`` for each ``record_id``, salting joins on heavily linked IDs."""
    forward_links = records.select(
        "record_id", F.explode("concurrent_to").alias("other")
    )
    links = forward_links.union(forward_links.select("other", "record_id"))
    part = F.struct("record_type", "date", "record_id", "http_start", "fields")
    parts = records.where(F.col("record_type").isin("request", "metadata")).select(
        "record_id", part.alias("part")
    )
    is_request = F.col("part.record_type") == "request"
    hot_keys = find_hot_keys(links, "record_id")
    direct = salted_join(links, parts, "record_id", by="other", hot=hot_keys)
    request_links = direct.where(is_request).select(
        F.col("record_id").alias("other"), F.col("other").alias("capture")
    )
    indirect = salted_join(
        direct.where(~is_request), request_links, "other", by="record_id", hot=hot_keys
    )
    linked_parts = (
        direct.select("other", "part")
        .union(indirect.select("capture", "part"))
        .toDF("record_id", "part")
    )

    sort_key = F.struct("part.date", "part.record_id")
    request = F.min_by(
        F.struct("part.record_id", "part.http_start", "part.fields"),
        F.when(is_request, sort_key),
    )
    fields = linked_parts.select(
        "*", F.explode_outer(F.when(~is_request, F.col("part.fields")))
    )
    earliest = fields.groupBy("record_id", "key").agg(
        request.alias("request"), F.min_by("value", sort_key).alias("value")
    )
    entries = F.sort_array(
        F.collect_list(F.when(F.isnotnull("key"), F.struct("key", "value")))
    )
    metadata = F.when(F.count("key") > 0, F.map_from_entries(entries)).alias("metadata")
    return earliest.groupBy("record_id").agg(
        F.first("request", ignorenulls=True).alias("request"), metadata
    )


def _serialize_capture(
    date: str, page: dict, original_page: dict | None, digest: str, payload: bytes
) -> bytes:
    """Serialize the request, response (or revisit) and metadata records for one page."""

    def make_record_id(source_page: dict, role: str) -> str:
        id_hash = hashlib.sha1(
            repr((source_page["page_id"], source_page["url"], digest, role)).encode()
        ).digest()
        return f"<{uuid.UUID(bytes=id_hash[:16], version=5).urn}>"

    def encode_target_uri(source_page: dict) -> str | None:
        return source_page["url"] and _UNSAFE_IN_HEADER.sub(
            lambda match: quote(match[0]), source_page["url"]
        )

    def build_record(
        record_type: str,
        record_id: str,
        content_type: str,
        block: bytes,
        extra_headers: dict,
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": url,
        }
        return warc_format.serialize_record(
            {**headers, **extra_headers, "Content-Type": content_type}, block
        )

    def build_http_head(start_line: str, fields: dict) -> bytes:
        return (
            f"{start_line}\r\n".encode()
            + warc_format.serialize_fields(fields)
            + b"\r\n"
        )

    url = encode_target_uri(page)
    capture_id = make_record_id(page, "capture")
    is_revisit = original_page not in (None, page)
    host, path = _HOST_AND_PATH.match(url or "").groups()
    link_headers = {"WARC-Concurrent-To": capture_id}
    capture_headers = {"WARC-Payload-Digest": f"sha1:{digest}"}
    if is_revisit:
        capture_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original_page, "capture"),
        }
        capture_headers |= {
            "WARC-Refers-To-Target-URI": encode_target_uri(original_page),
            "WARC-Refers-To-Date": date,
        }
    request = build_http_head(f"GET {path or '/'} HTTP/1.1", {"Host": host})
    response_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    response = build_http_head("HTTP/1.1 200 OK", response_headers)
    capture_type, response = (
        ("revisit", response) if is_revisit else ("response", response + payload)
    )
    metadata = warc_format.serialize_fields({"page-id": page["page_id"]})
    return (
        build_record(
            "request",
            make_record_id(page, "request"),
            "application/http; msgtype=request",
            request,
            link_headers,
        )
        + build_record(
            capture_type,
            capture_id,
            "application/http; msgtype=response",
            response,
            capture_headers,
        )
        + build_record(
            "metadata",
            make_record_id(page, "metadata"),
            "application/warc-fields",
            metadata,
            link_headers,
        )
    )
