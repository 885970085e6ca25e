"""Rollback of faulty uploads from the warehouse."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from tapemart.jobs.ingest import UPLOAD, Feed
from tapemart.jobs.refresh import refresh_layers
from tapemart.session import materialize, run_concurrently, make_unique_name
from tapemart.sources.warehouse import Warehouse


def withdraw_uploads(
    warehouse: Warehouse, uploads: Mapping[Feed, DataFrame]
) -> list[str]:
    """Delete the given uploads from the landing tables, then rebuild and publish all layers.

    Each feed's uploads are identified by ``file_name`` and ``batch_no``; identical rows from other uploads
    are kept. The withdrawal is recorded first so that later loads cannot re-ingest an upload. Only loads
    that contain matching rows are rewritten, so the job is idempotent and safe to rerun after a failure.
    """
    run_concurrently(
        warehouse.spark,
        *[partial(_delete_landed_rows, warehouse, *item) for item in uploads.items()]
    )
    return refresh_layers(warehouse)


def _delete_landed_rows(warehouse: Warehouse, feed: Feed, uploads: DataFrame) -> None:
    withdrawals = feed.withdrawals(warehouse)
    upload_keys = uploads.select(*UPLOAD).to(withdrawals.read().schema)
    new_withdrawals = materialize(
        upload_keys.subtract(withdrawals.read()), "withdrawals"
    )
    if not new_withdrawals.isEmpty():
        withdrawals.append(make_unique_name("withdrawal"), new_withdrawals)
    feed.table(warehouse).remove(withdrawals.read())
    feed.register(warehouse)
