"""Incremental report updates between full refreshes."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, coalesce, lit, xxhash64

from tapemart.incremental.star_schema import StarSchema
from tapemart.jobs.ingest import FINWIRE, PRICES
from tapemart.jobs.refresh import REFERENCE_LAYER
from tapemart.sources.archive import filter_batch
from tapemart.sources.tables import INITIAL_STEP, AppendTable
from tapemart.sources.warehouse import Warehouse

MERGED_LAYER = "merged"

_LEDGER_SCHEMA = "batch_no bigint, contents bigint"


def merge_deliveries(warehouse: Warehouse) -> list[int]:
    """Merge pending batches from the landing tables into a persisted star schema.

    Publishes both reports, as of the latest batch, to the ``merged`` layer and returns the applied
    batch numbers. Records keep the lookup names that were current when they were merged.

    A ledger records each batch's checksum at merge time. If rows have since been added to or withdrawn
    from that batch or an earlier one, all batches are replayed into a new star schema.
    """
    lines = FINWIRE.table(warehouse).read()
    bars = PRICES.table(warehouse).read()
    landed_checksums = _compute_batch_checksums(lines, bars)
    for generation in count(1):
        root = f"{warehouse.root}/star_schema/{generation}"
        ledger = AppendTable(warehouse.spark, f"{root}/ledger", _LEDGER_SCHEMA)
        merged_checksums = sorted(map(tuple, ledger.read().collect()))
        if merged_checksums == landed_checksums[: len(merged_checksums)]:
            break

    lookups = [
        warehouse.read_table(REFERENCE_LAYER, name)
        for name in ("status_type", "industry")
    ]
    star_schema = StarSchema(warehouse.spark, root, *lookups)
    applied_batches = []
    for batch_no, checksum in landed_checksums:
        entry = [lit(value).cast("bigint") for value in (batch_no, checksum)]
        ledger.append(
            batch_no,
            warehouse.spark.range(1, numPartitions=1)
            .select(*entry)
            .toDF(*ledger.columns),
        )
        if batch_no == INITIAL_STEP:
            star_schema.start(bars.filter("batch_no IS NULL"))
        elif not star_schema.has(batch_no):
            star_schema.merge(
                batch_no, filter_batch(lines, batch_no), filter_batch(bars, batch_no)
            )
            applied_batches.append(batch_no)
    if len(landed_checksums) > 1:
        with warehouse.refresh(MERGED_LAYER) as edition:
            for name, report in star_schema.reports.items():
                edition.replace_table(
                    name, report.read_step(landed_checksums[-1][0]).drop("batch_no")
                )
    return applied_batches


def _compute_batch_checksums(
    lines: DataFrame, bars: DataFrame
) -> list[tuple[int, int]]:
    """Return ``(batch_no, checksum)`` pairs over file names and row counts, initial load first."""
    step = coalesce("batch_no", lit(INITIAL_STEP)).alias("step")
    row_counts = (
        lines.select(step, "file_name")
        .union(bars.select(step, "file_name"))
        .groupBy("step", "file_name")
        .count()
    )
    checksums = (
        row_counts.groupBy("step")
        .agg(bit_xor(xxhash64("file_name", "count")))
        .collect()
    )
    return sorted({INITIAL_STEP: 0, **dict(checksums)}.items())
