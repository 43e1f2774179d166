import json
from decimal import Decimal

import pytest

from tests.samples import EXPECTED_MART, worked_example
from tests.support import collect_sorted
from tillhouse.cli import main
from tillhouse.operators.constraints import DataQualityError
from tillhouse.plans.dimensional.tables import DM_PRODUCTS
from tillhouse.plans.reports.sales import WIDE_SALES
from tillhouse.plans.settlement.mart import SETTLEMENT_REPORT


@pytest.fixture
def run(warehouse, capsys):
    def run_command(name, *options):
        main([name, "--warehouse", warehouse.root, *map(str, options)])
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def test_warehouse_commands_end_to_end(warehouse, sources_of, run):
    folder = sources_of(**worked_example(), bonus_users=[(1, "u1")]).folder
    assert (
        run("refresh", "--sources", folder, "--page-size", 3)["stg_bonus_events"][
            "rows_read"
        ]
        == 3
    )
    assert run("stage-bonus", "--sources", folder)["events"]["rows_read"] == 3
    assert run("refresh", "--sources", folder)["fct_product_sales"]["rows_written"] == 2
    assert run("retry")["sales"] == {"rows": 0, "rejects": 2}
    assert run("compact")
    assert run("recompute")["rows"] == 0
    assert collect_sorted(warehouse.read(SETTLEMENT_REPORT)) == EXPECTED_MART
    assert (
        run(
            "backfill",
            "--first-day",
            "2022-10-02",
            "--last-day",
            "2022-10-02",
            "--fee-rate",
            "0.2",
        )["rows"]
        == 1
    )
    assert [
        run("publish")["rows"],
        run("publish")["rows"],
        warehouse.table(WIDE_SALES).count(),
    ] == [5, 5, 5]
    assert run("status")["stg/bonus_events"]["cursors"] == {
        "outbox": {"last_loaded_id": 6}
    }
    assert not any(
        report["rows_written"]
        for report in run("catch-up", "--sources", folder).values()
    )

    # Embedded Derby runs inside the Spark process, so no database server is needed.
    url = "jdbc:derby:memory:dashboards;create=true"
    for _ in range(2):
        run("export-mart", "--jdbc-url", url, "--table", "mart")
    backfilled_row = (*EXPECTED_MART[0][:-2], Decimal("64.1"), Decimal("246.4"))
    assert collect_sorted(warehouse.spark.read.jdbc(url, "mart")) == [
        backfilled_row,
        EXPECTED_MART[1],
    ]

    run("verify")
    products = warehouse.table(DM_PRODUCTS)
    products.overwrite(
        products.read()
        .where("product_id = 'p1'")
        .union(products.read().where("product_id <> 'p3'"))
    )
    with pytest.raises(DataQualityError) as exc_info:
        run("verify")
    assert exc_info.value.problems == {
        "dm_products unique key": 1,
        "dm_products unique id": 1,
        "dm_products one open version": 1,
        "fct_product_sales refers to dm_products": 2,
    }


def test_bootstraps_warehouse_from_export_then_streams_updates(
    warehouse, sources_of, run, tmp_path
):
    menu = [
        {"_id": {"$oid": f"x{n}"}, "price": price}
        for n, price in enumerate(["on request", "2.5", 3])
    ]
    exported_doc = {
        "_id": {"$oid": "r7"},
        "update_ts": {"$date": "2022-09-01T00:00:00Z"},
        "name": "Old",
        "menu": menu,
    }
    (tmp_path / "export/restaurants").mkdir(parents=True)
    (tmp_path / "export/restaurants/all.jsonl").write_text(json.dumps(exported_doc))
    assert (
        run("stage-exports", "--exports", tmp_path / "export")["restaurants"][
            "rows_written"
        ]
        == 1
    )

    sources = sources_of(**worked_example())
    for name in worked_example():
        getattr(sources, name).write.parquet(str(tmp_path / "landing" / name))
    run("stream", "--landing", tmp_path / "landing")
    assert collect_sorted(warehouse.read(SETTLEMENT_REPORT)) == EXPECTED_MART
    prices = collect_sorted(
        warehouse.read(DM_PRODUCTS).where("restaurant_id = 'r7'"),
        "product_id",
        "product_price",
    )
    assert prices == [("x0", 0), ("x1", Decimal("2.5")), ("x2", 3)]


def test_named_query_writes_result_to_parquet(spark, sources_of, tmp_path):
    folder = sources_of(**worked_example()).folder
    main(
        [
            "query",
            "settlement_report",
            "--sources",
            folder,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "out"))) == EXPECTED_MART
