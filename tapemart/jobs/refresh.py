"""Full refresh jobs for the warehouse layers.

Each job reads the published views of the upstream layer, writes a new edition of its own layer and
publishes it once complete. Every job is safe to rerun after an interruption and returns the names
of the tables it wrote.
"""

from functools import partial

from pyspark.sql import DataFrame

from tapemart.analytics.splits import split_adjusted_history
from tapemart.jobs.ingest import FINWIRE, PRICES, ingest_files
from tapemart.plans import bronze, gold, prices, reports, silver
from tapemart.session import materialize, run_concurrently
from tapemart.sources.warehouse import Edition, Warehouse

REFERENCE_LAYER = "reference"
BRONZE_LAYER = "bronze"
SILVER_LAYER = "silver"
GOLD_LAYER = "gold"
ADJUSTED_LAYER = "adjusted"


class MalformedLineError(ValueError):
    """Raised when a strict refresh cannot parse a line from the landing table."""


def _replace_tables_concurrently(
    warehouse: Warehouse, edition: Edition, tables: dict[str, DataFrame]
) -> None:
    run_concurrently(
        warehouse.spark,
        *[partial(edition.replace_table, name, df) for name, df in tables.items()],
    )


def snapshot_lookups(
    warehouse: Warehouse, status_type: DataFrame, industry: DataFrame
) -> list[str]:
    """Snapshot both lookup tables so that a refresh does not depend on their external source."""
    with warehouse.refresh(REFERENCE_LAYER) as edition:
        _replace_tables_concurrently(
            warehouse, edition, {"status_type": status_type, "industry": industry}
        )
    return sorted(edition.schemas)


def publish_landed_bars(warehouse: Warehouse) -> None:
    """Publish the price landing table as bronze ``daily_market``; it is already typed and needs no copy."""
    query = f"SELECT {', '.join(bronze.BAR_COLUMNS)} FROM {PRICES.register(warehouse)}"
    warehouse.publish_view(BRONZE_LAYER, "daily_market", query)


def run_bronze(
    warehouse: Warehouse, strict: bool = False, trim: bool = True
) -> list[str]:
    """Rebuild ``finwire_shared`` and the three record tables from all landed lines.

    Malformed lines go to ``rejects``; with ``strict``, any malformed line fails the job and nothing is
    published. With ``trim=False`` text fields keep their padding.
    """
    lines = FINWIRE.table(warehouse).read()
    with warehouse.refresh(BRONZE_LAYER) as edition:

        def write_records() -> None:
            # Sort by record type so that each record table can skip the row groups of the other two.
            sorted_lines = bronze.finwire_shared(lines).sortWithinPartitions("rec_type")
            shared = edition.replace_table("finwire_shared", sorted_lines)
            record_tables = {
                name: model(shared, trim)
                for name, model in bronze.RECORD_MODELS.items()
            }
            _replace_tables_concurrently(warehouse, edition, record_tables)

        def write_rejects() -> None:
            rejects = edition.replace_table("rejects", bronze.finwire_rejects(lines))
            if strict and (reject := rejects.first()):
                raise MalformedLineError(
                    f"Malformed {reject.bad_field} in {reject.file_name}: {reject.line!r}"
                )

        run_concurrently(warehouse.spark, write_records, write_rejects)
    publish_landed_bars(warehouse)
    return sorted(edition.schemas)


def run_silver(warehouse: Warehouse) -> list[str]:
    """Rebuild the three history tables and the 52-week price table."""
    if not warehouse.is_published(BRONZE_LAYER, "daily_market"):
        publish_landed_bars(warehouse)
    company, security, financial, daily_market = (
        warehouse.read_table(BRONZE_LAYER, name)
        for name in ("company", "security", "financial", "daily_market")
    )
    status_type, industry = (
        warehouse.read_table(REFERENCE_LAYER, name)
        for name in ("status_type", "industry")
    )
    with warehouse.refresh(SILVER_LAYER) as edition:

        def write_prices() -> None:
            # Bucket by symbol, the key on which gold joins bars to securities.
            edition.replace_table(
                "daily_market",
                prices.market_52_week(daily_market),
                bucket_by=prices.SYMBOL,
            )

        # Running writes are not cancelled, so start the largest only after the small companies write succeeds.
        companies = edition.replace_table(
            "companies", silver.companies(company, status_type, industry)
        )
        run_concurrently(
            warehouse.spark,
            lambda: edition.replace_table(
                "financials", silver.financials(financial, companies)
            ),
            lambda: edition.replace_table(
                "securities", silver.securities(security, companies)
            ),
            write_prices,
        )
    return sorted(edition.schemas)


def run_gold(warehouse: Warehouse) -> list[str]:
    """Rebuild the two dimensions, then the fact table, then the two reports.

    The reports weight each bar by its repeat count to avoid reading back the much larger fact table.
    """
    companies, securities, financials, market = (
        warehouse.read_table(SILVER_LAYER, name)
        for name in ("companies", "securities", "financials", "daily_market")
    )
    with warehouse.refresh(GOLD_LAYER) as edition:
        keyed_companies = gold.dim_company(companies)
        dim_company, dim_security, filing_counts = run_concurrently(
            warehouse.spark,
            lambda: edition.replace_table("dim_company", keyed_companies),
            lambda: edition.replace_table(
                "dim_security", gold.dim_security(securities, keyed_companies)
            ),
            lambda: materialize(
                gold.filing_counts(financials, keyed_companies), "filing_counts"
            ),
        )
        security_versions = gold.with_filing_counts(dim_security, filing_counts)
        weighted_bars = gold.fact_market_daily(market, security_versions)
        totals = reports.report_totals(
            weighted_bars, dim_company, dim_security, gold.FACT_REPEAT_COUNT_EXPR
        )
        _, materialized_totals = run_concurrently(
            warehouse.spark,
            lambda: edition.replace_table(
                "fact_market_history",
                gold.fact_market_history(market, security_versions),
            ),
            lambda: materialize(totals, "report_totals"),
        )
        ranked_reports = {
            name: reports.ranked_report(materialized_totals, group)
            for name, group in reports.REPORT_GROUPS.items()
        }
        _replace_tables_concurrently(warehouse, edition, ranked_reports)
    return sorted(edition.schemas)


def adjust_for_splits(
    warehouse: Warehouse, daily_market: DataFrame, delivered_bars: DataFrame
) -> list[str]:
    """Publish the price history, split-adjusted to match ``delivered_bars``, to the ``adjusted`` layer."""
    with warehouse.refresh(ADJUSTED_LAYER) as edition:
        edition.replace_table(
            "daily_market", split_adjusted_history(daily_market, delivered_bars)
        )
    return sorted(edition.schemas)


def refresh_layers(warehouse: Warehouse) -> list[str]:
    """Rebuild bronze, silver and gold from the landing tables."""
    return [*run_bronze(warehouse), *run_silver(warehouse), *run_gold(warehouse)]


def run_all(
    warehouse: Warehouse,
    finwire_folder: str,
    price_folder: str,
    batch_no: int,
    status_type: DataFrame,
    industry: DataFrame,
) -> list[str]:
    """Run the full pipeline: ingest new files, snapshot the lookups and rebuild every layer."""
    ingest_files(warehouse, finwire_folder, price_folder, batch_no)
    return [
        *snapshot_lookups(warehouse, status_type, industry),
        *refresh_layers(warehouse),
    ]
