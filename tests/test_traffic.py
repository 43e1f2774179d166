"""Test that jobs avoid unnecessary shuffling and checkpointing of large fields."""

import json
from random import Random

import pytest

from tests.samples import (
    SOURCE_SCHEMAS,
    EXPECTED_MART,
    day,
    make_df,
    item,
    order,
    make_payment_event,
    restaurant,
    worked_example,
)
from tests.support import collect_sorted, traffic
from tillhouse.operators.lookups import lookup_join
from tillhouse.operators.merge import get_new_records
from tillhouse.operators.sieve import Sieve
from tillhouse.plans.audits.warehouse import (
    count_integrity_violations,
    find_duplicate_sales,
    find_duplicate_sale_candidates,
)
from tillhouse.plans.dimensional.loads import (
    StarFeeds,
    load_dimensions,
    load_products,
    load_restaurants,
    load_sales,
)
from tillhouse.plans.dimensional.menu_edits import get_changed_items
from tillhouse.plans.dimensional.rules import lookup_menu_owners
from tillhouse.plans.dimensional.star import DerivedStar, StoredStar
from tillhouse.plans.dimensional.tables import (
    DM_ORDERS,
    DM_PRODUCTS,
    DM_RESTAURANTS,
    FCT_PRODUCT_SALES,
)
from tillhouse.plans.privacy.erasure import erase
from tillhouse.plans.settlement.mart import SETTLEMENT_REPORT, update_mart
from tillhouse.plans.staging.documents import STG_ORDERS, stage_documents
from tillhouse.session import get_shared_folder
from tillhouse.sources.feeds import CollectionFeed, CursorFeed
from tillhouse.storage.files import list_names
from tillhouse.storage.table import TableSpec
from tillhouse.streaming.warehouse import start_warehouse

BULK = 1_000_000


@pytest.fixture(autouse=True)
def without_automatic_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def incompressible_text(length, seed=0):
    """Generate random hex text that shuffle compression cannot shrink."""
    return Random(seed).randbytes(length // 2).hex()


@pytest.mark.parametrize(
    "room", [10, 480, 1 << 20], ids=["no room", "crowded", "roomy"]
)
def test_prefiltered_deduplication_is_exact_at_any_broadcast_limit(
    spark, configure, room
):
    configure({"spark.tillhouse.broadcastBytes": str(room)})
    df = spark.range(1100).selectExpr("nullif(id % 1000, 7) AS key")
    assert collect_sorted(
        Sieve.of_repeats(df).apply(lambda candidates_df: candidates_df.distinct(), df)
    ) == collect_sorted(df.distinct())


def test_streaming_does_not_shuffle_or_checkpoint_payloads_or_superseded_states(
    spark, warehouse, sources_of
):
    tables = worked_example()
    tables["order_docs"].append(
        tables["order_docs"][4]
        | {"polled_ts": day(1), "note": incompressible_text(BULK)}
    )
    tables["outbox"] += [
        (7, day(4), "rank_change", incompressible_text(BULK)),
        tables["outbox"][0],
    ]
    folder = sources_of(**tables).folder
    streams = [
        spark.readStream.schema(SOURCE_SCHEMAS[name]).parquet(
            folder, pathGlobFilter=f"{name}.*"
        )
        for name in tables
    ]
    with traffic(spark) as metrics:
        start_warehouse(warehouse, *streams).awaitTermination()
    assert 0 < metrics.shuffled < BULK and 0 < metrics.checkpointed < BULK
    assert collect_sorted(warehouse.read(SETTLEMENT_REPORT)) == EXPECTED_MART
    assert not any(
        name.startswith("temporary")
        for name in list_names(spark, get_shared_folder(spark))
    )


def test_erasure_rewrites_unaffected_orders_without_shuffling_them(
    spark, warehouse, configure
):
    configure({"spark.tillhouse.rowsToSift": "0"})
    docs = [
        order(f"o{n}", day(1), "r1", f"u{n}", "", note=incompressible_text(BULK, n))
        for n in (1, 2)
    ]
    for day_number in (1, 2):
        docs.append(order("o3", day(day_number), "r1", "u2", "", note="x" * day_number))
        stage_documents(
            warehouse,
            STG_ORDERS,
            CollectionFeed(
                "orders", make_df(spark, docs, SOURCE_SCHEMAS["order_docs"])
            ),
        )
    with traffic(spark) as metrics:
        erase(warehouse, make_df(spark, [("u1",)], "user_id string"))
    assert 0 < metrics.shuffled < BULK
    note_lengths = collect_sorted(
        warehouse.read(STG_ORDERS),
        "object_id",
        "length(get_json_object(object_value, '$.note'))",
    )
    assert note_lengths == [("o1", None), ("o2", BULK), ("o3", 2)]


def make_bulk_sales():
    """Build source data for 1,000 orders of ten lines each, plus a duplicate line and an unknown-product line."""
    rng = Random(0)
    prices = {f"p{n}": 1 for n in range(10)}

    def make_line_items():
        return [
            item(product, *[rng.randrange(10**13) for _ in range(3)])
            for product in prices
        ]

    late_payment = make_payment_event(1000, "o1", item("p1", 1), item("x", 1))
    return worked_example() | {
        "restaurant_docs": [restaurant("r1", day(1), "Grill", **prices)],
        "order_docs": [
            order(f"o{n}", day(4), "r1", "u1", "2022-10-02 12:00:00")
            for n in range(1000)
        ],
        "outbox": [
            *[make_payment_event(n, f"o{n}", *make_line_items()) for n in range(1000)],
            late_payment,
        ],
    }


def test_derived_sales_reshuffle_only_potentially_duplicate_or_invalid_lines(
    spark, sources_of, configure
):
    tables = make_bulk_sales()
    star = DerivedStar(sources_of(**tables))
    events_df = make_df(spark, tables["outbox"], SOURCE_SCHEMAS["outbox"])
    expected = collect_sorted(star.sales)
    with traffic(spark) as baseline:
        collect_sorted(
            spark.createDataFrame(expected, star.sales.schema).repartition("order_key")
        )
    configure({"spark.tillhouse.rowsToSift": "0"})
    with traffic(spark) as metrics:
        assert collect_sorted(star.sales_in(events_df)) == expected
    assert len(expected) == 10_000 and metrics.shuffled < 2 * baseline.shuffled


def test_lookup_join_shuffles_no_more_than_plain_join(spark):
    fact_df = spark.range(50_000)
    dimension_df = spark.range(50_000).selectExpr("id", "id % 2 AS odd")
    with traffic(spark) as baseline:
        expected = collect_sorted(fact_df.join(dimension_df, "id", "left"), "sum(odd)")
    with traffic(spark) as metrics:
        assert (
            collect_sorted(lookup_join(fact_df, dimension_df, ["id"]), "sum(odd)")
            == expected
        )
    assert metrics.shuffled < 1.2 * baseline.shuffled


def test_invalid_foreign_key_is_looked_up_once_and_counted_per_row(spark, warehouse):
    facts = [
        {"order_sk": 1, "order_key": incompressible_text(BULK // 10), "product_sk": n}
        for n in range(30)
    ]
    warehouse.table(FCT_PRODUCT_SALES).append(
        make_df(spark, facts, FCT_PRODUCT_SALES.schema).coalesce(1)
    )
    warehouse.table(DM_ORDERS).append(
        make_df(spark, [{"id": 1, "order_key": "o1"}], DM_ORDERS.schema)
    )
    with traffic(spark) as metrics:
        assert ("fct_product_sales", "refers to dm_orders", 30) in collect_sorted(
            count_integrity_violations(warehouse)
        )
    assert 0 < metrics.shuffled < BULK


def test_duplicate_sales_audit_checks_only_orders_with_repeated_products(
    spark, warehouse
):
    orders = [
        {"id": n, "order_key": f"o{n}", "order_status": "CLOSED"} for n in range(100)
    ]
    sale = {
        "product_id": "p1",
        "product_version": 1,
        "total_sum": 100,
        "bonus_payment": 0,
    }
    facts = [sale | {"order_key": f"o{n}"} for n in range(100)] + [
        sale | {"order_key": "o7", "product_version": 2}
    ]
    for spec, rows in ((DM_ORDERS, orders), (FCT_PRODUCT_SALES, facts)):
        warehouse.table(spec).append(make_df(spark, rows, spec.schema))
    candidates_df = find_duplicate_sale_candidates(StoredStar(warehouse))
    assert collect_sorted(candidates_df, "order_key", "product_version") == [
        ("o7", 1),
        ("o7", 2),
    ]
    assert collect_sorted(
        find_duplicate_sales(candidates_df), "order_key", "facts", "overpaid"
    ) == [("o7", 2, 75)]


def test_get_new_records_shuffles_only_rows_with_conflicting_keys(spark, configure):
    configure({"spark.tillhouse.rowsToSift": "0"})
    rows = [
        (None, 1, ""),
        (None, 2, ""),
        ("alone", 3, incompressible_text(BULK)),
        ("stored", 4, ""),
        ("twice", 5, ""),
    ]
    batch_df = make_df(
        spark, [("twice", 6, ""), *rows], "key string, arrival int, text string"
    )
    stored_df = make_df(spark, [("stored",), (None,)], "key string")
    with traffic(spark) as metrics:
        assert (
            collect_sorted(
                get_new_records(batch_df, stored_df, ["key"], ["arrival"], size=6)
            )
            == rows[::2]
        )
    assert 0 < metrics.shuffled < BULK / 2


def test_fact_load_shuffles_only_rejected_payloads(
    spark, warehouse, sources_of, configure
):
    load_dimensions(warehouse, StarFeeds.polled(sources_of(**worked_example())))
    configure({"spark.tillhouse.rowsToSift": "0"})
    *header, payload = make_payment_event(1, "o1", item("p1", 1))
    large_event = (
        *header,
        json.dumps(json.loads(payload) | {"receipt": incompressible_text(BULK)}),
    )
    rejected_event = make_payment_event(2, "unknown")
    with traffic(spark) as metrics:
        report = load_sales(
            warehouse,
            CursorFeed(
                "sales",
                make_df(spark, [large_event, rejected_event], SOURCE_SCHEMAS["outbox"]),
            ),
        )
    assert 0 < metrics.shuffled < BULK / 2 and report.rows_written == 1
    assert collect_sorted(
        warehouse.table(FCT_PRODUCT_SALES).rejects(), "reason", "event_value"
    ) == [("order", rejected_event[-1])]


def test_skipping_unchanged_menu_items_preserves_product_history(
    warehouse, sources_of, configure
):
    configure({"spark.tillhouse.menusToCompare": "0"})
    rng, docs = Random(0), []
    for hour in range(300):
        restaurant_id, prices = f"r{hour % 3}", {
            "shared": rng.choice("12"),
            f"own{hour % 3}": rng.choice("112"),
        }
        # A document dated before the restaurant's first version has no match in the menu owner lookup.
        update_ts = day(1) if hour > 3 and rng.random() < 0.2 else day(2, hour)
        doc = restaurant(
            restaurant_id,
            update_ts,
            "Grill",
            day(2, hour),
            **prices,
            **{f"{restaurant_id}-{n}": 1 for n in range(20)},
        )
        edge_case_items = [
            None,
            {"name": restaurant_id},
            doc["menu"][1] | {"name": "Listed twice"},
        ]
        if rng.random() < 0.3:
            doc["menu"].insert(rng.choice([0, 22]), rng.choice(edge_case_items))
        docs += [doc] * rng.choice([1, 2])
    sources = sources_of(restaurant_docs=docs)
    for load in (load_restaurants, load_products):
        load(warehouse, StarFeeds.polled(sources).restaurants)
    stored_df = warehouse.read(DM_PRODUCTS).drop("id", "restaurant_sk")
    assert collect_sorted(stored_df) == collect_sorted(
        DerivedStar(sources).products, *stored_df.columns
    )
    owners_df = lookup_menu_owners(
        sources.restaurant_docs, warehouse.read(DM_RESTAURANTS)
    )
    assert get_changed_items(sources.restaurant_docs, owners_df).count() < 300 * 22 / 2


def test_staging_shuffles_document_once_without_checkpointing_it(spark, warehouse):
    states = [
        order("o1", day(n), "r1", "u1", "", note=incompressible_text(BULK, n))
        for n in (1, 3, 2)
    ]
    with traffic(spark) as metrics:
        stage_documents(
            warehouse,
            STG_ORDERS,
            CollectionFeed(
                "orders", make_df(spark, states, SOURCE_SCHEMAS["order_docs"])
            ),
        )
    assert 0 < metrics.shuffled < 1.5 * BULK and metrics.checkpointed < BULK / 10
    assert collect_sorted(
        warehouse.read(STG_ORDERS), "get_json_object(object_value, '$.note')"
    ) == [(incompressible_text(BULK, 3),)]


def test_read_for_filters_table_only_when_batch_is_much_smaller(
    spark, warehouse, configure
):
    configure({"spark.tillhouse.rowsToShuffle": "100"})
    table = warehouse.table(TableSpec("numbers", "id bigint", key=("id",)))
    table.append(spark.range(1000))
    assert table.read_for(spark.range(10), ["id"], size=10).count() == 10
    with traffic(spark) as metrics:
        stored_df = table.read_for(spark.range(500), ["id"], size=500)
    assert (metrics.shuffled, metrics.checkpointed, stored_df.count()) == (0, 0, 1000)


def test_mart_update_uses_surrogate_keys_and_counts_distinct_orders(
    spark, warehouse, sources_of
):
    order_key = incompressible_text(BULK // 10)
    tables = worked_example() | {
        "order_docs": [order(order_key, day(4), "r1", "u1", "2022-10-02")]
    }
    load_dimensions(warehouse, StarFeeds.polled(sources_of(**tables)))
    for payment_number in (1, 2):
        events_df = make_df(
            spark,
            [
                make_payment_event(
                    payment_number, order_key, item(f"p{payment_number}", 100)
                )
            ],
            SOURCE_SCHEMAS["outbox"],
        )
        load_sales(warehouse, CursorFeed("sales", events_df))
        with traffic(spark) as metrics:
            update_mart(warehouse)
        assert 0 < metrics.shuffled + metrics.checkpointed < len(order_key)
        assert collect_sorted(
            warehouse.read(SETTLEMENT_REPORT), "orders_count", "orders_total_sum"
        ) == [(1, 100 * payment_number)]
