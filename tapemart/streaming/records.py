"""Streaming jobs over fixed-width feed lines."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tapemart import schemas
from tapemart.functions.market import is_low_grade
from tapemart.functions.validity import VALID_FROM
from tapemart.operators.aggregates import keep_max_per_key
from tapemart.plans import bronze, silver
from tapemart.session import run_concurrently
from tapemart.sources.streams import run_available, upsert_updates
from tapemart.sources.tables import AppendTable, KeyedTable

_DESTINATION_SCHEMAS = {
    "company": f"batch_no bigint, {schemas.COMPANY_RECORDS}",
    "security": f"batch_no bigint, {schemas.SECURITY_RECORDS}",
    "financial": f"batch_no bigint, {schemas.FINANCIAL_RECORDS}",
    "rejected": schemas.REJECTS,
    "ignored": schemas.UPLOAD_LINES,
}
_CURRENT_COMPANIES_SCHEMA = """
    company_id string, name string, status string, industry string, sp_rating string,
    is_lowgrade boolean, effective_timestamp timestamp_ntz, versions bigint
"""


class RecordRouter:
    """Routes each line to exactly one table: company, security, financial, rejected or ignored."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._checkpoint = f"{root}/checkpoint"
        self.tables = {
            name: AppendTable(spark, f"{root}/{name}", schema)
            for name, schema in _DESTINATION_SCHEMAS.items()
        }

    def run(self, lines_df: DataFrame) -> None:
        """Append all available lines to their destination tables."""
        run_available(lines_df, self._checkpoint, self._store)

    def _store(self, lines_df: DataFrame, batch_id: int) -> None:
        parsed_df = bronze.parse_line_headers(lines_df.select("batch_no", "line"))
        routed_dfs = {
            name: model(parsed_df) for name, model in bronze.RECORD_MODELS.items()
        }
        routed_dfs.update(
            rejected=bronze.finwire_rejects(lines_df),
            ignored=bronze.get_ignored_lines(lines_df),
        )
        run_concurrently(
            self._spark,
            *[
                partial(self.tables[name].append, batch_id, routed_dfs[name])
                for name in routed_dfs
            ],
        )

    def summary(self) -> DataFrame:
        """Return the line count and the first and last posting time per batch and destination."""
        table_dfs = [
            table.read().withColumn("destination", lit(name))
            for name, table in self.tables.items()
        ]
        lines_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            map(_select_routing_metadata, table_dfs),
        )
        return lines_df.groupBy("batch_no", "destination").agg(
            count("*").alias("line_count"),
            F.min("pts").alias("first_pts"),
            F.max("pts").alias("last_pts"),
        )


def _select_routing_metadata(rows: DataFrame) -> DataFrame:
    return rows.select(
        *[
            column
            for column in ("batch_no", "destination", "pts")
            if column in rows.columns
        ]
    )


class CurrentCompanies:
    """Maintains a table of each company's latest record. The streaming state is one row per company."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        status_type: DataFrame,
        industry: DataFrame,
    ) -> None:
        self._lookups = (status_type, industry)
        self._checkpoint = f"{root}/checkpoint"
        self.table = KeyedTable(
            spark,
            f"{root}/current_companies",
            _CURRENT_COMPANIES_SCHEMA,
            ["company_id"],
        )

    def run(self, lines_df: DataFrame) -> None:
        """Upsert the companies that appear in the new lines."""
        records_df = silver.decode_companies(
            bronze.bronze_company(bronze.finwire_shared(lines_df)), *self._lookups
        )
        latest_df = keep_max_per_key(
            records_df,
            ["company_id"],
            [VALID_FROM, *silver.COMPANY_ATTRIBUTES],
            count_as="versions",
        )
        flagged_df = latest_df.withColumn("is_lowgrade", is_low_grade(col("sp_rating")))
        run_available(
            flagged_df, self._checkpoint, partial(upsert_updates, self.table), "update"
        )
