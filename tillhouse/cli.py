"""Load and maintain a restaurant-order warehouse."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date
from decimal import Decimal

from pyspark.sql import SparkSession

from tillhouse.named_queries import named_queries
from tillhouse.operators.constraints import DataQualityError
from tillhouse.plans.audits.warehouse import count_integrity_violations
from tillhouse.plans.dimensional.loads import (
    retry_rejected_orders,
    retry_rejected_sales,
)
from tillhouse.plans.dimensional.star import StoredStar
from tillhouse.plans.extraction.live import extract_all
from tillhouse.plans.privacy.erasure import erase
from tillhouse.plans.refresh import (
    REFRESHED_TABLES,
    SourceFeeds,
    load_from_staging,
    refresh,
)
from tillhouse.plans.reports.sales import publish_wide_sales
from tillhouse.plans.settlement.mart import (
    SETTLEMENT_REPORT,
    backfill_mart,
    recompute_mart,
    update_mart,
)
from tillhouse.plans.staging.bonus_system import STG_EVENTS, stage_bonus_system
from tillhouse.plans.staging.documents import (
    STG_ORDERS,
    STG_RESTAURANTS,
    STG_USERS,
    stage_exports,
    stage_late_changes,
)
from tillhouse.plans.staging.event_archive import compact_events
from tillhouse.session import build_session
from tillhouse.sources import schemas
from tillhouse.sources.exports import list_export_folders
from tillhouse.sources.feeds import CursorFeed
from tillhouse.sources.folder import Sources
from tillhouse.sources.jdbc import Database
from tillhouse.sources.mongodb import DocumentDatabase
from tillhouse.storage.database_table import DatabaseTable
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.warehouse import start_warehouse

OPTIONS = {
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--sources": {
        "required": True,
        "help": "folder with one <table>.parquet per source table",
    },
    "--exports": {
        "required": True,
        "help": "folder with one folder of JSON-lines files per collection",
    },
    "--landing": {
        "required": True,
        "help": "folder with one folder of arriving Parquet files per source table",
    },
    "--jdbc-url": {
        "required": True,
        "help": "the database; keep its password in a password file, not in the URL",
    },
    "--mongodb-uri": {
        "required": True,
        "help": "the connection string of the document database",
    },
    "--mongodb-name": {
        "required": True,
        "help": "the database that holds the collections",
    },
    "--table": {"required": True, "help": "the database table to upsert into"},
    "--requests": {"required": True, "help": "text file with one user id per line"},
    "--output": {
        "help": "new folder to write the result to as Parquet; without it a few rows are shown"
    },
    "--page-size": {
        "type": int,
        "help": "stage documents this many at a time and stop after this many events",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on bad rows instead of setting them aside",
    },
    "--interval": {
        "help": "such as '15 minutes'; without it the stream stops once it has caught up"
    },
    "--first-day": {"required": True, "type": date.fromisoformat},
    "--last-day": {"required": True, "type": date.fromisoformat},
    "--fee-rate": {"required": True, "type": Decimal},
}


def _refresh(warehouse: Warehouse, sources: str, page_size: int | None, strict: bool):
    """Incrementally load staging, dimensions, facts and the mart."""
    return refresh(
        warehouse,
        SourceFeeds.by_cursor(Sources(warehouse.spark, sources), page_size),
        strict,
    )


def _refresh_live(
    warehouse: Warehouse,
    jdbc_url: str,
    mongodb_uri: str,
    mongodb_name: str,
    strict: bool,
):
    """Refresh directly from the bonus database and the document database."""
    document_db = DocumentDatabase(warehouse.spark, mongodb_uri, mongodb_name)
    staging_results = extract_all(
        warehouse,
        Database(warehouse.spark, jdbc_url),
        document_db.changed_after,
        strict,
    )
    return staging_results | load_from_staging(warehouse, strict)


def _stream(warehouse: Warehouse, landing: str, interval: str | None):
    """Stream files from the landing folder into all warehouse layers."""
    table_schemas = {
        "restaurant_docs": schemas.RESTAURANT_DOCS_SCHEMA,
        "user_docs": schemas.USER_DOCS_SCHEMA,
        "order_docs": schemas.ORDER_DOCS_SCHEMA,
        "outbox": schemas.OUTBOX_SCHEMA,
    }
    spark = warehouse.spark
    streams = [
        spark.readStream.schema(schema).parquet(f"{landing}/{name}")
        for name, schema in table_schemas.items()
    ]
    start_warehouse(warehouse, *streams, interval=interval).awaitTermination()


def _stage_bonus(warehouse: Warehouse, sources: str):
    """Stage the bonus system's ranks, accounts and new events."""
    tables = Sources(warehouse.spark, sources)
    return stage_bonus_system(
        warehouse,
        tables.bonus_ranks,
        tables.bonus_users,
        CursorFeed("outbox", tables.outbox),
    )


def _stage_exports(warehouse: Warehouse, exports: str):
    """Bootstrap document staging from export files."""
    return stage_exports(warehouse, list_export_folders(warehouse.spark, exports))


def _catch_up(warehouse: Warehouse, sources: str):
    """Stage late-arriving document changes missed by the timestamp cursors; the next refresh loads them downstream."""
    tables = Sources(warehouse.spark, sources)
    feeds = {
        STG_USERS: tables.user_docs,
        STG_RESTAURANTS: tables.restaurant_docs,
        STG_ORDERS: tables.order_docs,
    }
    return {
        spec.name: stage_late_changes(warehouse, spec, docs)
        for spec, docs in feeds.items()
    }


def _retry_rejects(warehouse: Warehouse):
    """Reprocess rejected orders and sales, then update the settlement mart."""
    orders = retry_rejected_orders(warehouse)
    sales = retry_rejected_sales(warehouse)
    return {
        "orders": orders,
        "sales": sales,
        "settlement_report": update_mart(warehouse),
    }


def _recompute(warehouse: Warehouse):
    """Recompute the settlement mart over the full history."""
    return recompute_mart(warehouse, StoredStar(warehouse))


def _backfill(warehouse: Warehouse, first_day: date, last_day: date, fee_rate: Decimal):
    """Backfill the settlement mart for a date range with a different fee rate."""
    return backfill_mart(
        warehouse, StoredStar(warehouse), first_day, last_day, fee_rate
    )


def _publish(warehouse: Warehouse):
    """Overwrite the wide sales table used by dashboards."""
    return publish_wide_sales(warehouse, StoredStar(warehouse))


def _export_mart(warehouse: Warehouse, jdbc_url: str, table: str):
    """Atomically upsert the mart into a database table, for dashboards that can't read Parquet."""
    target = DatabaseTable(
        Database(warehouse.spark, jdbc_url), replace(SETTLEMENT_REPORT, name=table)
    )
    target.upsert(warehouse.read(SETTLEMENT_REPORT))


def _erase(warehouse: Warehouse, requests: str):
    """Permanently erase users' personal data and list the superseded folders, which must be deleted manually."""
    return erase(warehouse, warehouse.spark.read.text(requests).toDF("user_id"))


def _compact(warehouse: Warehouse):
    """Partition new events by day, compact each table, and list the folders no longer in use."""
    compact_events(warehouse, STG_EVENTS)
    tables = [warehouse.table(spec) for spec in REFRESHED_TABLES]
    for table in tables:
        table.compact()
    return [folder for table in tables for folder in table.unused_folders()]


def _status(warehouse: Warehouse):
    """Show each table's version, row count and cursors."""
    return {
        table.spec.name: {
            "version": table.version,
            "rows": table.count(),
            "cursors": table.cursors,
        }
        for table in map(warehouse.table, REFRESHED_TABLES)
    }


def _verify(warehouse: Warehouse):
    """Validate the star schema's keys, foreign keys and SCD2 histories, failing on any violation."""
    failures = count_integrity_violations(warehouse).where("violations > 0").collect()
    if failures:
        raise DataQualityError(
            warehouse.root,
            {f"{row.table_name} {row.rule}": row.violations for row in failures},
        )


def _query(spark: SparkSession, name: str, sources: str, output: str | None):
    """Run a named query on a source folder."""
    result = named_queries()[name](spark, sources)
    if output:
        result.write.parquet(output)
    else:
        result.show()


COMMANDS: dict[str, tuple[Callable, list[str]]] = {
    "refresh": (_refresh, ["--warehouse", "--sources", "--page-size", "--strict"]),
    "refresh-live": (
        _refresh_live,
        ["--warehouse", "--jdbc-url", "--mongodb-uri", "--mongodb-name", "--strict"],
    ),
    "stream": (_stream, ["--warehouse", "--landing", "--interval"]),
    "stage-bonus": (_stage_bonus, ["--warehouse", "--sources"]),
    "stage-exports": (_stage_exports, ["--warehouse", "--exports"]),
    "catch-up": (_catch_up, ["--warehouse", "--sources"]),
    "retry": (_retry_rejects, ["--warehouse"]),
    "recompute": (_recompute, ["--warehouse"]),
    "backfill": (_backfill, ["--warehouse", "--first-day", "--last-day", "--fee-rate"]),
    "publish": (_publish, ["--warehouse"]),
    "export-mart": (_export_mart, ["--warehouse", "--jdbc-url", "--table"]),
    "erase": (_erase, ["--warehouse", "--requests"]),
    "compact": (_compact, ["--warehouse"]),
    "status": (_status, ["--warehouse"]),
    "verify": (_verify, ["--warehouse"]),
    "query": (_query, ["name", "--sources", "--output"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its result as JSON."""
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = vars(parser.parse_args(argv))

    logging.basicConfig()
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = build_session()
    target = Warehouse(spark, args.pop("warehouse")) if "warehouse" in args else spark
    result = args.pop("run")(target, **args)
    if result is not None:
        print(json.dumps(result, indent=2, default=asdict))
