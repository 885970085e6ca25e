"""Versioned tables updated incrementally by append, upsert or monthly partition overwrite.

A step is an input batch or a streaming micro-batch. Writing an already committed step is a no-op, so
jobs built on these tables are idempotent and resumable. Reading ``through`` a step returns the table
as of that step (time travel). Each table supports a single writer at a time.
"""

from collections.abc import Collection, Sequence
from datetime import date
from posixpath import basename
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, input_file_name, lit, trunc
from pyspark.sql.types import StructType

from tapemart.session import materialize
from tapemart.sources.folders import (
    CommitLog,
    list_paths,
    make_folder,
    read_parquet,
    write_parquet,
)

# Step number of a table's initial load; sorts before every batch number.
INITIAL_STEP = -(2**63)

_METADATA_COLUMNS = {"_is_row": "boolean", "_is_scope": "boolean", "_step": "bigint"}


class _BaseTable:
    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).fieldNames()
        self.commits = CommitLog(spark, f"{path}/steps")

    def _labels(self) -> set[str]:
        return set(self.commits.folders())

    def has(self, step: int | str) -> bool:
        """Return whether the step has been committed."""
        return str(step) in self._labels()

    def require_no_later_step(self, step: int) -> None:
        """Raise ``ValueError`` if a later step has already been committed."""
        if any(int(label) > step for label in self._labels()):
            raise ValueError(
                f"{self.path} already holds a step after {step}; apply steps in ascending order."
            )

    def _step_before_latest(self) -> int:
        return max(sorted(map(int, self._labels()))[:-1], default=INITIAL_STEP)


class AppendTable(_BaseTable):
    """A table in which each step appends rows. Steps may be identified by name or number."""

    def append(self, step: int | str, df: DataFrame) -> None:
        """Append the rows of a step, unless the step is already committed."""
        if not self.has(step):
            write_parquet(df.selectExpr(*self.columns), self.commits.new_folder(step))

    def read(self, through: int | None = None) -> DataFrame:
        """Read all rows, or only those of the steps up to and including ``through``."""
        folders = (
            self.commits.folders() if through is None else self.commits.steps(through)
        )
        return read_parquet(self.spark, folders.values(), self.schema)

    def read_step(self, step: int | str) -> DataFrame:
        """Read the rows of one committed step."""
        return read_parquet(
            self.spark, [self.commits.folders()[str(step)]], self.schema
        )

    def remove(self, deletes_df: DataFrame) -> None:
        """Delete rows that match ``deletes_df`` on all of its columns, rewriting only the affected steps."""
        matched_df = (
            self.read()
            .withColumn("_file", input_file_name())
            .join(deletes_df, deletes_df.columns, "left_semi")
        )
        affected_folders = {
            row[0]
            for row in matched_df.selectExpr("split_part(_file, '/', -2)")
            .distinct()
            .collect()
        }
        for folder in self.commits.folders().values():
            if basename(folder) in map(unquote, affected_folders):
                remaining_df = read_parquet(self.spark, [folder], self.schema).join(
                    deletes_df, deletes_df.columns, "left_anti"
                )
                write_parquet(
                    remaining_df.select(*self.columns),
                    self.commits.revised_folder(folder),
                )

    def retired_folders(self) -> list[str]:
        """List the superseded revisions and failed attempts of committed steps, for manual cleanup."""
        current_folders = self.commits.folders()
        return [
            folder
            for label, folder in self.commits.attempts()
            if current_folders.get(label, folder) != folder
        ]


class KeyedTable(_BaseTable):
    """A merge-on-read table in which each step replaces the rows for a set of keys, called its scope.

    If ``since`` names a date column, the scope includes a start date for each key, and the key's earlier
    rows are retained. A step writes only a delta (its scope and new rows), regardless of how the keys are
    distributed, and reads filter out rows replaced by later steps. After ``compact_after`` deltas, the
    next step compacts the table into a full snapshot, which bounds read amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        since: str | None = None,
        compact_after: int = 16,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self._scope_tests = {
            **dict.fromkeys(keys, "<=>"),
            **({since: ">="} if since else {}),
        }
        self._compact_after = compact_after
        self._snapshots = CommitLog(spark, f"{path}/snapshots")

    def _labels(self) -> set[str]:
        return super()._labels() | set(self._snapshots.folders())

    def read(self, through: int | None = None) -> DataFrame:
        """Read the current table, or the table as of step ``through``."""
        return self._stored(through).drop(*_METADATA_COLUMNS)

    def read_step(self, step: int) -> DataFrame:
        """Read the rows inserted or updated by one committed step."""
        return (
            self._scan([self._live_folders(step)[step]])
            .filter(f"_is_row AND _step = {step}")
            .drop(*_METADATA_COLUMNS)
        )

    def upsert(self, step: int, df: DataFrame) -> None:
        """Upsert ``df`` into a table with one row per key. Idempotent per step."""
        self._write(
            step, df.selectExpr(*self.columns, "true AS _is_row", "true AS _is_scope")
        )

    def replace(self, step: int, scope_df: DataFrame, df: DataFrame) -> None:
        """Replace the rows within ``scope_df`` with ``df``, which must fall within that scope. Idempotent per step."""
        changes_df = df.selectExpr(
            *self.columns, "true AS _is_row", "false AS _is_scope"
        )
        if self._live_folders(None):
            tombstones_df = (
                scope_df.select(*self._scope_tests)
                .distinct()
                .selectExpr("*", "false AS _is_row", "true AS _is_scope")
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(step, changes_df)

    def retired_folders(self) -> list[str]:
        """List the folders not needed to read the table as of the last two steps, for manual cleanup."""
        min_required_step = min(
            self._live_folders(self._step_before_latest()), default=INITIAL_STEP
        )
        attempts = self._snapshots.attempts() + self.commits.attempts()
        return [folder for label, folder in attempts if int(label) < min_required_step]

    def _write(self, step: int, changes_df: DataFrame) -> None:
        if self.has(step):
            return
        self.require_no_later_step(step)
        live_folders = self._live_folders(None)
        changes_df = changes_df.withColumn("_step", lit(step).cast("bigint"))
        should_compact = len(live_folders) > self._compact_after
        if should_compact:
            # Compaction reads the changes twice, but a stateful stream's output can only be evaluated once.
            changes_df = materialize(changes_df, "changes")
            changes_df = self._not_replaced(
                self._stored(None).unionByName(changes_df), changes_df
            )
        write_parquet(
            changes_df,
            (
                self._snapshots if should_compact or not live_folders else self.commits
            ).new_folder(step),
        )

    def _live_folders(self, through: int | None) -> dict[int, str]:
        """Return the folders of the latest snapshot and the deltas after it, keyed by step."""
        snapshots = self._snapshots.steps(through)
        if not snapshots:
            return {}
        snapshot_step = max(snapshots)
        deltas = {
            step: folder
            for step, folder in self.commits.steps(through).items()
            if step > snapshot_step
        }
        return {snapshot_step: snapshots[snapshot_step], **deltas}

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        metadata_schema = ", ".join(
            f"{name} {dtype}" for name, dtype in _METADATA_COLUMNS.items()
        )
        return read_parquet(self.spark, folders, f"{self.schema}, {metadata_schema}")

    def _stored(self, through: int | None) -> DataFrame:
        folders = list(self._live_folders(through).values())
        df = self._scan(folders)
        return (
            self._not_replaced(df, self._scan(folders[1:])) if len(folders) > 1 else df
        )

    def _not_replaced(self, df: DataFrame, changes_df: DataFrame) -> DataFrame:
        operators = {**self._scope_tests, "_step": "<"}
        scopes_df = changes_df.filter("_is_scope").selectExpr(
            *[f"{name} AS _scope_{name}" for name in operators]
        )
        join_condition = " AND ".join(
            f"{name} {op} _scope_{name}" for name, op in operators.items()
        )
        return df.filter("_is_row").join(scopes_df, expr(join_condition), "left_anti")


class MonthPartitionedTable(_BaseTable):
    """A table partitioned by the calendar month of a date column; steps overwrite whole partitions.

    An overwritten partition is written to a new folder, and all other partitions are left untouched.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, date_column: str
    ) -> None:
        super().__init__(spark, path, schema)
        self._month = trunc(date_column, "month").alias("month_start")

    def partitions(self, through: int | None = None) -> dict[date, str]:
        """Map each month to its partition folder."""
        return {
            date.fromisoformat(folder.rpartition("=")[2]): folder
            for folder in self._month_folders(through)
        }

    def months_of(self, df: DataFrame) -> set[date]:
        """Return the distinct partition months in ``df``."""
        return {row.month_start for row in df.select(self._month).distinct().collect()}

    def read(
        self, months: Collection[date] | None = None, through: int | None = None
    ) -> DataFrame:
        """Read the table, optionally pruned to the given months."""
        folders = [
            folder
            for month, folder in self.partitions(through).items()
            if months is None or month in months
        ]
        return read_parquet(self.spark, folders, self.schema)

    def replace(
        self,
        step: int,
        df: DataFrame,
        clear: Collection[date] = (),
        arranged: bool = False,
    ) -> None:
        """Overwrite the monthly partitions present in ``df``. Idempotent per step.

        Months listed in ``clear`` are overwritten even if ``df`` has no rows for them. Set ``arranged``
        if ``df`` is already range-partitioned by month, to write it without another shuffle.
        """
        if self.has(step):
            return
        self.require_no_later_step(step)
        folder = self.commits.new_folder(step)
        for month in clear:
            make_folder(self.spark, f"{folder}/month_start={month.isoformat()}")
        output_df = df.select(*self.columns, self._month)
        # Rebalancing coalesces a small month into one file and splits a large one across many tasks.
        write_parquet(
            output_df if arranged else output_df.hint("rebalance", "month_start"),
            folder,
            ["month_start"],
        )

    def retired_folders(self) -> list[str]:
        """List the folders not needed to read the table as of the last two steps, for manual cleanup."""
        previous_step = self._step_before_latest()
        required_folders = set(self.partitions(previous_step).values())
        return [
            folder
            for folder in self._month_folders(previous_step)
            if folder not in required_folders
        ]

    def _month_folders(self, through: int | None) -> list[str]:
        step_folders = self.commits.steps(through).values()
        return [
            folder
            for step_folder in step_folders
            for folder in list_paths(self.spark, f"{step_folder}/month_start=*")
        ]
