"""Build WARC records (ISO 28500) from pages, and read and write WARC files.

A record consists of its *head* (the raw bytes of the WARC header and any HTTP header), its payload and a
blank line. A revisit record has only a head and references another record's payload by digest.
"""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    nullif,
    regexp_extract,
    replace,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tapemart.llm.files import MANIFEST, task_attempt_file_name, create, open_file
from tapemart.operators.skew import prepare_for_skew_join, spread_out
from tapemart.session import materialize
from tapemart.sources.folders import qualify_path, make_folder

RECORD_END = b"\r\n\r\n"

_PAGE_URN = "urn:tapemart:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 2**24
_HEADER_FIELD_PATTERN = re.compile(rb"^([\w-]+):[ \t]*(.*?)[ \t]*\r$", re.MULTILINE)
_PARSED_RECORD_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "position": pa.int64(),
        "head": pa.binary(),
        "digest": pa.string(),
        "has_payload": pa.bool_(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class WarcRecords:
    """WARC records split into headers and payloads.

    ``heads`` has one row per record: the sort keys ``origin`` and ``position``, ``head``, the SHA-256
    ``digest`` of the payload, and ``has_payload``, which is false for a revisit. ``payloads`` has the
    single column ``payload``; it is unordered and may contain duplicates.
    """

    heads: DataFrame
    payloads: DataFrame


def build_page_records(
    pages: DataFrame, captured_at: str, min_revisit_bytes: int = 100
) -> WarcRecords:
    """Build one record per page, with the UTF-8 HTML as its payload and ``captured_at`` (ISO 8601) as its date.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` becomes the response
    record and the others become revisit records. Smaller payloads are always responses.

    Null HTML becomes an empty payload. A null or empty URL becomes ``about:blank``; spaces, tabs and line
    breaks in a URL are percent-encoded. Duplicate rows produce duplicate records, and a row with a null ID
    is never the target of a revisit. Other columns are ignored, and empty input produces no records.
    """
    payload = (
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload")
    )
    page_payloads = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload
    )
    digests = page_payloads.selectExpr(
        "page_id", "url", "sha2(payload, 256) AS digest", "length(payload) AS bytes"
    )
    digests = materialize(digests, "digests")
    canonical_pages = (
        digests.where(col("bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"))
    )
    is_revisit = col("first").isNotNull() & ~col("first").eqNullSafe(col("page_id"))

    uri = coalesce(nullif("url", lit("")), lit("about:blank"))
    for character in " \t\r\n":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("bytes")},
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": coalesce(
            _build_record_id("page_id"), _build_record_id("digest")
        ),
        "WARC-Date": captured_at,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _build_record_id("first")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(col("bytes")),
    }
    heads = digests.join(
        prepare_for_skew_join(canonical_pages), "digest", "left"
    ).select(
        lit("pages").alias("origin"),
        col("page_id").alias("position"),
        concat(_build_header("WARC/1.1", fields), http_header)
        .cast("binary")
        .alias("head"),
        "digest",
        (~is_revisit).alias("has_payload"),
    )
    return WarcRecords(heads, page_payloads.select("payload"))


def _build_record_id(column: str) -> Column:
    return concat(lit(f"<{_PAGE_URN}"), col(column).cast("string"), lit(">"))


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header terminated by a blank line, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def extract_header_field(record: Column, name: str) -> Column:
    """Extract a field from the WARC header at the start of ``record``, or null if it is missing or empty."""
    header = substring_index(record.cast("string"), RECORD_END.decode(), 1)
    return nullif(regexp_extract(header, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), lit(""))


def extract_page_id(record_id: Column) -> Column:
    """Extract the page ID from a record ID generated by ``build_page_records``, or null if it has none."""
    return regexp_extract(record_id, rf"^<{_PAGE_URN}(-?\d+)>$", 1).try_cast("long")


def read_warc_files(spark: SparkSession, path: str) -> WarcRecords:
    """Parse plain or gzipped WARC files into records, streaming one file per task.

    A truncated or malformed record, or a payload that does not match its declared digest, fails the job.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            with open_file(file_path) as raw:
                stream = (
                    gzip.GzipFile(fileobj=raw)
                    if file_path.endswith(".gz")
                    else io.BufferedReader(raw)
                )
                rows, buffered_bytes = [], 0
                for row in _parse_records(stream, file_path):
                    rows.append(row)
                    buffered_bytes += len(row["head"]) + len(row["payload"])
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _PARSED_RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, _PARSED_RECORD_SCHEMA)

    files = spread_out(
        spark.read.format("binaryFile").load(path).select("path"), "path"
    )
    records = materialize(
        files.mapInArrow(parse_files, from_arrow_schema(_PARSED_RECORD_SCHEMA)),
        "records",
    )
    return WarcRecords(
        records.drop("payload"), records.where("has_payload").select("payload")
    )


def _parse_records(stream: io.BufferedIOBase, origin: str) -> Iterator[dict]:
    position = 0
    while header := stream.readline():
        while (
            header.startswith(b"WARC/")
            and not header.endswith(RECORD_END)
            and (line := stream.readline())
        ):
            header += line
        fields = {
            name.decode().lower(): value.decode("latin-1")
            for name, value in _HEADER_FIELD_PATTERN.findall(header)
        }
        block = stream.read(int(fields.get("content-length", 0)))
        if "content-length" not in fields or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(f"{origin}: no whole WARC record at byte {position}")

        http_header, payload = b"", block
        if fields.get("content-type", "").startswith("application/http"):
            header_lines, separator, payload = block.partition(RECORD_END)
            http_header = header_lines + separator
        algorithm, declared_digest = _parse_digest(
            fields.get("warc-payload-digest", "")
        )
        is_revisit = fields.get("warc-type") == "revisit"
        is_segment = "warc-segment-number" in fields
        if (
            declared_digest
            and not (is_revisit or is_segment)
            and hashlib.new(algorithm, payload).hexdigest() != declared_digest
        ):
            raise ValueError(
                f"{origin}: the payload at byte {position} does not match its digest"
            )
        has_payload = bool(payload) or not is_revisit
        digest = (
            hashlib.sha256(payload).hexdigest()
            if has_payload
            else declared_digest if algorithm == "sha256" else None
        )
        yield dict(
            zip(
                _PARSED_RECORD_SCHEMA.names,
                (origin, position, header + http_header, digest, has_payload, payload),
            )
        )
        position += len(header) + len(block) + len(RECORD_END)


def _parse_digest(field: str) -> tuple[str, str | None]:
    """Parse a base16 or base32 digest into its algorithm and hex value. The value is None for unknown algorithms."""
    algorithm, _, value = field.lower().partition(":")
    if algorithm not in ("sha1", "sha256", "sha512"):
        return algorithm, None
    if len(value) == 2 * hashlib.new(algorithm).digest_size:
        return algorithm, value
    return (
        algorithm,
        base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex(),
    )


def write_warc_files(records: DataFrame, folder: str) -> DataFrame:
    """Write WARC files to a new folder and return the manifest.

    Rows are sorted by ``origin`` and ``position``, and each ``record`` is written as a separate gzip member.
    """
    spark = records.sparkSession
    folder = qualify_path(spark, folder)
    make_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        manifest_entry = {"file": task_attempt_file_name(".warc.gz"), "n_records": 0}
        with create(f"{folder}/{manifest_entry['file']}") as sink:
            for batch in chain([first_batch], batches):
                sink.writelines(
                    gzip.compress(record.as_py(), 6, mtime=0)
                    for record in batch["record"]
                )
                manifest_entry["n_records"] += len(batch)
        yield pa.RecordBatch.from_pylist([manifest_entry])

    manifest_schema = "file string, n_records long"
    sort_keys = ("origin", "position")
    sorted_records = (
        records.select(*sort_keys, "record")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    sorted_records.mapInArrow(write_partition, manifest_schema).write.parquet(
        f"{folder}/{MANIFEST}"
    )
    return spark.read.schema(manifest_schema).parquet(f"{folder}/{MANIFEST}")
