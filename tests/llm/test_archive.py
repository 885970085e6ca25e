"""Round-trip tests for the content-addressed archive. All records, including the corrupted ones, are synthetic."""

import base64
import gzip
import hashlib
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, spark_partition_id

from tapemart.llm import queries
from tapemart.llm.content_archive import ContentArchive
from tapemart.llm.warc import (
    WarcRecords,
    build_page_records,
    read_warc_files,
    write_warc_files,
)
from tests.compare import assert_same_rows
from tests.feeds import frame
from tests.llm.samples import (
    get_reference_rows,
    get_query_plan,
    with_conflicting_columns,
)

CAPTURED_AT = "2024-05-06T07:08:09Z"
PAGES_SCHEMA = "page_id long, url string, html string"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nX-Odd:   spacing \xff\r\n\r\n"


def record(warc_type, block, *fields):
    lines = [
        b"WARC/1.0",
        b"warc-type:  " + warc_type,
        *fields,
        b"Content-Length: %d" % len(block),
    ]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


def response(payload, digest_input=None):
    digest = b"WARC-Payload-Digest: sha1:" + base64.b32encode(
        hashlib.sha1(digest_input or payload).digest()
    )
    return record(
        b"response",
        HTTP_HEADER + payload,
        b"Content-Type: application/http;msgtype=response",
        digest,
    )


def write_page_archive(spark, folder, rows, **options):
    archive = ContentArchive(spark, str(folder))
    archive.write(
        build_page_records(
            with_conflicting_columns(frame(spark, rows, PAGES_SCHEMA)), CAPTURED_AT
        ),
        **options,
    )
    return archive


def test_edge_case_pages_match_reference(spark, corpus, tmp_path):
    htmls = [
        None,
        "",
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        "é" * 50,
        "\r\n\r\nWARC-Type: revisit\r\n" * 200_000,
    ]
    urls = [
        None,
        "",
        "http://example.org/a b\r\nWARC-Refers-To: <urn:tapemart:page:1>",
    ] * 3
    edge_cases = pa.table({"page_id": range(-1, -10, -1), "url": urls, "html": htmls})
    pages = pa.concat_tables(
        [
            pq.read_table(f"{corpus.folder}/pages.parquet").cast(edge_cases.schema),
            edge_cases,
            edge_cases.slice(5, 1),
        ]
    )
    pq.write_table(
        pages.append_column("digest", pages["url"]), tmp_path / "pages.parquet"
    )
    result = queries.archived_pages(spark, str(tmp_path)).collect()
    assert_same_rows(result, get_reference_rows(str(tmp_path), "archived_pages"))
    assert sorted((row.page_id, row.refers_to) for row in result if row.refers_to) == [
        (-7, -8),
        (-6, -8),
        (-6, -8),
    ]


def test_round_trip_preserves_bytes_and_deduplicates_payloads(spark, tmp_path):
    body = bytes(range(256)) * 40 + b"\r\n\r\n"
    digest_header = (
        b"WARC-Payload-Digest: sha256:" + hashlib.sha256(body).hexdigest().encode()
    )
    plain_records = [
        record(b"warcinfo", b"software: test\r\n"),
        response(body),
        response(b""),
        response(body),
    ]
    revisit = record(
        b"revisit", HTTP_HEADER, b"Content-Type: application/http", digest_header
    )
    gzip_records = [response(body), revisit, record(b"revisit", b"")]
    (tmp_path / "in put").mkdir()
    (tmp_path / "in put" / "a.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "in put" / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_records))
    )

    ContentArchive(spark, f"{tmp_path}/archive").write(
        read_warc_files(spark, f"{tmp_path}/in put")
    )
    for table in spark.catalog.listTables(pattern="payloads_*"):
        spark.sql(f"DROP TABLE {table.name}")
    reopened = ContentArchive(spark, f"{tmp_path}/archive")
    assert sorted(bytes(row.payload) for row in reopened.payloads().collect()) == [
        b"",
        body,
        b"software: test\r\n",
    ]
    assert [
        row.payload for row in reopened.records().orderBy("origin", "position").tail(2)
    ] == [body, None]

    manifest = (
        write_warc_files(reopened.records(), f"{tmp_path}/out")
        .orderBy("file")
        .collect()
    )
    written = b"".join(Path(tmp_path, "out", row.file).read_bytes() for row in manifest)
    assert gzip.decompress(written) == b"".join(plain_records + gzip_records)


@pytest.mark.parametrize(
    ("content", "complaint"),
    [(response(b"x", b"y"), "its digest"), (response(b"xyz")[:-5], "no whole")],
)
def test_rejects_corrupt_file(spark, tmp_path, content, complaint):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(Exception, match=complaint):
        read_warc_files(spark, str(tmp_path))


def test_raises_on_missing_payload(spark, tmp_path):
    records = build_page_records(
        frame(spark, [(1, "u", "text")], PAGES_SCHEMA), CAPTURED_AT
    )
    archive = ContentArchive(spark, str(tmp_path))
    archive.write(
        WarcRecords(
            records.heads, records.payloads.select(lit(b"other").alias("payload"))
        )
    )
    with pytest.raises(PySparkException, match="Missing or corrupt"):
        archive.records().collect()


def test_skewed_payload_is_spread_across_partitions_and_records_are_well_formed(
    cluster_like, tmp_path
):
    rows = [
        (i, f"http://example.org/{i}", ["gone", "gone", "z" * 100, f"page {i}"][i % 4])
        for i in range(4000)
    ]
    records = write_page_archive(
        cluster_like, tmp_path, rows, lane_records=50
    ).records()
    assert "Bucketed: true" in get_query_plan(records)
    rebuilt = records.withColumn("task", spark_partition_id()).collect()
    partition_ids = [row.task for row in rebuilt if row.payload == b"gone"]
    assert len(rebuilt) == 4000 and max(
        map(partition_ids.count, set(partition_ids))
    ) < 0.5 * len(partition_ids)
    for row in rebuilt:
        header, _, block = bytes(row.record).partition(b"\r\n\r\n")
        assert int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(block) - 4
        assert block.endswith(
            b"\r\n\r\n"
            + (b"" if b"Type: revisit" in header else row.payload)
            + b"\r\n\r\n"
        )


def test_empty_table(spark, tmp_path):
    assert write_page_archive(spark, tmp_path, []).records().collect() == []
