"""Builders for small test source tables. All names are fictional."""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources import schemas
from tillhouse.sources.folder import Sources

SOURCE_SCHEMAS = {
    "restaurant_docs": schemas.RESTAURANT_DOCS_SCHEMA,
    "user_docs": schemas.USER_DOCS_SCHEMA,
    "order_docs": schemas.ORDER_DOCS_SCHEMA,
    "doc_export": schemas.DOC_EXPORT_SCHEMA,
    "outbox": schemas.OUTBOX_SCHEMA,
    "bonus_users": schemas.BONUS_USERS_SCHEMA,
    "bonus_ranks": schemas.BONUS_RANKS_SCHEMA,
    "staged_ranks": schemas.BONUS_RANKS_SCHEMA,
    "wf_settings": schemas.WF_SETTINGS_SCHEMA,
}


def make_arrow_table(rows, schema):
    """Build an Arrow table from dict or tuple rows and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema):
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_sources(spark, folder, **tables):
    """Write the given rows to a Parquet source folder. Unspecified tables are written empty."""
    Path(folder).mkdir(parents=True)
    for name, schema in SOURCE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return Sources(spark, str(folder))


def day(day_of_month, hours=0.0):
    """Return a timestamp in October 2022."""
    return datetime(2022, 10, day_of_month) + timedelta(hours=hours)


def document(key, at, polled_at=None, **fields):
    return {"_id": key, "update_ts": at, "polled_ts": polled_at or at, **fields}


def restaurant(key, at, name, polled_at=None, **prices):
    menu = [
        {"_id": product_id, "name": f"Dish {product_id}", "price": Decimal(price)}
        for product_id, price in prices.items()
    ]
    return document(key, at, polled_at, name=name, menu=menu)


def order(
    key, at, restaurant_id, user_id, date, status="CLOSED", polled_at=None, **fields
):
    references = {"restaurant": {"id": restaurant_id}, "user": {"id": user_id}}
    return document(
        key, at, polled_at, date=date, final_status=status, **references, **fields
    )


def item(product_id, cost, bonus_payment=0, bonus_grant=0):
    amounts = {
        "price": cost,
        "product_cost": cost,
        "bonus_payment": bonus_payment,
        "bonus_grant": bonus_grant,
    }
    return {"product_id": product_id, "quantity": 1, **amounts}


def make_payment_event(event_id, order_key, *items, at=None, account_id=7):
    payload = {
        "user_id": account_id,
        "order_id": order_key,
        "product_payments": list(items),
    }
    return event_id, at or day(4), "bonus_transaction", json.dumps(payload)


def worked_example():
    """Return sources with two restaurants and eight orders, one per business rule. They should produce `EXPECTED_MART`."""
    return {
        "restaurant_docs": [
            restaurant("r1", day(1), "Борщ", p1="100", p2="20.5"),
            restaurant("r2", day(1), "Grill", p3="300"),
        ],
        "user_docs": [
            document("u1", day(1), login="first", name="First"),
            document("u2", day(1), name="Second"),
        ],
        "order_docs": [
            order("o1", day(4), "r1", "u1", "2022-10-02 12:00:00"),
            order("o2", day(4), "r1", "u2", "2022-10-02T23:30:00-05:00"),
            order("o3", day(4), "r2", "u1", "2022-10-02 12:00:00", "CANCELLED"),
            order("o4", day(4), "r2", "u1", "2022-10-03 09:00:00"),
            order("o5", day(4), "r1", "u1", "2022-10-03 10:00:00", "OPEN"),
            order("o6", day(4), "r1", "u9", "2022-10-03 11:00:00"),
            order("o7", day(4), "r1", "u1", ""),
            order("o8", day(4), "r2", "u2", "2022-10-03 13:00:00"),
        ],
        "outbox": [
            make_payment_event(
                1, "o1", item("p1", 200, 10, 5), item("p2", 20.5, 0, 1), item("p1", 100)
            ),
            make_payment_event(
                2, "o2", {"product_id": "p1", "product_cost": 100}, item("p9", 50)
            ),
            (3, day(4), "rank_change", '{"user_id": 7, "rank_id": 1}'),
            make_payment_event(4, "o3", item("p3", 300, 0, 15)),
            make_payment_event(5, "o4", item("p3", 300, 300)),
            make_payment_event(6, "o6", item("p1", 100)),
        ],
    }


EXPECTED_MART = [
    (
        "r1",
        "Борщ",
        day(2).date(),
        2,
        Decimal("320.5"),
        10,
        6,
        Decimal("80.125"),
        Decimal("230.375"),
    ),
    ("r2", "Grill", day(3).date(), 1, 300, 300, 0, 75, -75),
]
