"""A content-addressed web archive that deduplicates payloads by SHA-256 digest.

Its folder holds three Parquet tables:

- ``payloads``: the distinct payloads, bucketed by digest, so reading records never shuffles them;
- ``heads``: the exact header bytes of every record, with the digest of its payload;
- ``layout``: the number of buckets. It is written last, so an incomplete archive cannot be opened.

Many records may share one payload, such as an error page. To limit join skew, their headers are salted
into groups of bounded size, with the salt stored in ``lane``. Salt 0 joins the payload's bucket directly,
and the payload is replicated for every other salt.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    lit,
    pmod,
    raise_error,
    sha2,
    when,
    xxhash64,
)

from tapemart.llm.warc import RECORD_END, WarcRecords
from tapemart.operators.skew import prepare_for_skew_join
from tapemart.sources.folders import qualify_path


@dataclass(frozen=True)
class ContentArchive:
    """Reader and writer for the content-addressed archive in ``folder``."""

    spark: SparkSession
    folder: str

    @property
    def _payload_folder(self) -> str:
        return qualify_path(self.spark, f"{self.folder}/payloads")

    @property
    def _payload_table(self) -> str:
        """The catalog table name for the payloads. Spark supports bucketing only on catalog tables."""
        return (
            f"payloads_{hashlib.sha256(self._payload_folder.encode()).hexdigest()[:16]}"
        )

    def write(self, records: WarcRecords, lane_records: int = 1000) -> None:
        """Write records to a new folder, using one bucket per shuffle partition.

        Payloads are keyed by a digest computed here, never by one declared in a header.
        """
        salt_counts = records.heads.groupBy("digest").agg(
            ceil(count("*") / lane_records).alias("lanes")
        )
        headers = records.heads.join(
            prepare_for_skew_join(salt_counts.filter("lanes > 1")), "digest", "left"
        )
        salt = pmod(xxhash64("origin", "position"), coalesce("lanes", lit(1)))
        headers.withColumn("lane", salt).drop("lanes").write.parquet(
            f"{self.folder}/heads", compression="zstd"
        )

        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        payloads = records.payloads.select(
            sha2("payload", 256).alias("digest"), "payload"
        ).dropDuplicates(["digest"])
        writer = payloads.write.bucketBy(num_buckets, "digest").options(
            path=self._payload_folder, compression="zstd"
        )
        writer.saveAsTable(self._payload_table, format="parquet")
        layout = self.spark.range(1, numPartitions=1).select(
            lit(num_buckets).alias("buckets")
        )
        layout.write.parquet(f"{self.folder}/layout")

    def heads(self) -> DataFrame:
        """Read the record headers, for queries that do not need payloads."""
        return self.spark.read.parquet(f"{self.folder}/heads")

    def payloads(self) -> DataFrame:
        """Read the bucketed table of ``digest`` and ``payload``."""
        num_buckets = self.spark.read.parquet(f"{self.folder}/layout").first().buckets
        location = self._payload_folder.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._payload_table} (digest string, payload binary) USING parquet "
            f"CLUSTERED BY (digest) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return self.spark.table(self._payload_table)

    def records(self) -> DataFrame:
        """Reconstruct every record: ``origin``, ``position``, the exact ``record`` bytes, ``digest`` and ``payload``.

        For a revisit record, ``payload`` is the referenced payload, or null if it is not in the archive.
        Reading a payload that is missing or no longer matches its digest raises an error.
        """
        headers, payloads = self.heads(), self.payloads()
        unsalted = headers.filter("lane = 0 AND digest IS NOT NULL")
        salted = headers.filter("lane > 0")
        replicated_payloads = (
            salted.select("digest", "lane").distinct().join(payloads, "digest")
        )
        joined = unsalted.join(payloads, "digest", "left").unionByName(
            salted.join(replicated_payloads, ["digest", "lane"], "left")
        )
        joined = joined.unionByName(
            headers.filter("digest IS NULL"), allowMissingColumns=True
        )

        is_valid = coalesce(sha2("payload", 256) == col("digest"), ~col("has_payload"))
        integrity_error = raise_error(
            concat(lit("Missing or corrupt payload "), "digest")
        )
        verified = joined.withColumn(
            "payload", when(is_valid, col("payload")).otherwise(integrity_error)
        )
        body = when(col("has_payload"), col("payload")).otherwise(lit(b""))
        record = concat("head", body, lit(RECORD_END))
        return verified.select(
            "origin", "position", record.alias("record"), "digest", "payload"
        )
