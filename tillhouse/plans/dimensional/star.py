"""The star schema as DataFrames for reporting, read from a warehouse or derived directly from the sources.

Both variants expose the dimensions `users`, `restaurants`, `products` and `orders`. `sales` holds the facts
enriched with order attributes, and `versioned_sales` is also guaranteed to include `product_version`.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillhouse.operators.constraints import split_rejects
from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.history import build_scd2_history, get_latest_versions
from tillhouse.operators.lookups import lookup_join
from tillhouse.operators.merge import new_keys
from tillhouse.operators.sieve import Sieve
from tillhouse.plans.dimensional import rules
from tillhouse.plans.dimensional.payments import (
    LINE_ORDER,
    MEASURES,
    first_lines,
    extract_payment_lines,
)
from tillhouse.plans.dimensional.tables import (
    DM_ORDERS,
    DM_PRODUCTS,
    DM_RESTAURANTS,
    DM_USERS,
    FCT_PRODUCT_SALES,
)
from tillhouse.session import (
    limit,
    materialize,
    materialize_with_count,
    run_concurrently,
)
from tillhouse.sources.folder import Sources
from tillhouse.sources.polls import loadable_changes
from tillhouse.storage.warehouse import Warehouse


class StoredStar:
    """The star schema currently stored in a warehouse.

    Facts are read first, so every dimension row they reference is present.
    """

    def __init__(self, warehouse: Warehouse):
        self.facts = warehouse.read(FCT_PRODUCT_SALES)
        self.orders = warehouse.read(DM_ORDERS)
        self.products = warehouse.read(DM_PRODUCTS)
        self.restaurants = warehouse.read(DM_RESTAURANTS)
        self.users = warehouse.read(DM_USERS)
        self.sales = self.versioned_sales = rules.with_orders(self.facts, self.orders)


class DerivedStar:
    """The star that loading all of `sources` at once would store, without surrogate ids or rejects.

    It serves one-off reports and checks of a warehouse. Each part is computed when first asked for.
    """

    def __init__(self, sources: Sources):
        self._sources = sources

    @cached_property
    def users(self) -> DataFrame:
        changes = rules.extract_user_changes(loadable_changes(self._sources.user_docs))
        return _with_null_ids(keep_first(changes, ["user_id"], ["polled_ts"]))

    @cached_property
    def restaurants(self) -> DataFrame:
        changes = rules.extract_restaurant_changes(
            loadable_changes(self._sources.restaurant_docs)
        )
        return _with_null_ids(build_scd2_history(changes, rules.RESTAURANT_HISTORY))

    @cached_property
    def products(self) -> DataFrame:
        changes = self._product_changes(self._sources.restaurant_docs)
        return _with_null_ids(build_scd2_history(changes, rules.PRODUCT_HISTORY))

    @cached_property
    def product_ids(self) -> DataFrame:
        """The IDs of products with at least one version, computed without building the SCD2 history."""
        menu_ids_only = expr(
            "transform(menu, item -> if(item IS NULL, NULL, struct(item._id AS _id)))"
        )
        changes = self._product_changes(
            self._sources.restaurant_docs.withColumn("menu", menu_ids_only)
        )
        return materialize(changes.select("product_id").distinct())

    @cached_property
    def judged_orders(self) -> DataFrame:
        """All finished order states, with a reject `reason` on those that fail validation."""
        finished_orders = rules.finished_orders(
            loadable_changes(self._sources.order_docs)
        )
        return rules.validate_orders(finished_orders, self.restaurants, self.users)

    @cached_property
    def orders(self) -> DataFrame:
        valid_orders, _ = split_rejects(
            self.judged_orders.drop("date_text", "restaurant_sk", "user_sk")
        )
        return _with_null_ids(
            materialize(keep_first(valid_orders, ["order_key"], ["polled_ts"]))
        )

    @cached_property
    def sales(self) -> DataFrame:
        return self.sales_in(self._sources.outbox)

    def sales_in(self, events: DataFrame) -> DataFrame:
        """Derive sales from the given subset of events, resolved against these dimensions."""
        sale_key = ["order_key", "product_id"]
        keyed_lines = (
            extract_payment_lines(events)
            .where("order_key IS NOT NULL")
            .select(*sale_key, *MEASURES, *LINE_ORDER)
        )
        (lines, line_count), orders, product_ids = self.side_by_side(
            lambda: materialize_with_count(keyed_lines),
            lambda: self.orders,
            lambda: self.product_ids,
        )
        duplicate_filter = unknown_product_filter = Sieve()
        if line_count > limit(events.sparkSession, "rowsToSift"):
            duplicate_filter, unknown_product_filter = self.side_by_side(
                lambda: Sieve.of_repeats(lines.select(*sale_key)),
                lambda: Sieve.of(
                    new_keys(
                        lines.select("product_id").distinct(),
                        product_ids,
                        ["product_id"],
                    )
                ),
            )
        deduped_lines = duplicate_filter.apply(first_lines, lines).drop(*LINE_ORDER)
        matched_lines = unknown_product_filter.apply(
            lambda df: lookup_join(df, product_ids, ["product_id"], "inner"),
            deduped_lines,
        )
        return rules.with_orders(matched_lines, orders)

    @cached_property
    def versioned_sales(self) -> DataFrame:
        version_exprs = ["product_id", "version AS product_version"]
        deduped_lines = first_lines(extract_payment_lines(self._sources.outbox)).select(
            "order_key", "product_id", *MEASURES
        )
        lines, orders, products = self.side_by_side(
            lambda: materialize(deduped_lines),
            lambda: self.orders,
            lambda: self.products,
        )
        latest_products = get_latest_versions(products, ["product_id"]).selectExpr(
            *version_exprs
        )
        return rules.with_orders(
            lookup_join(lines, latest_products, ["product_id"], "inner"), orders
        )

    def side_by_side(self, *tasks: Callable[[], object]) -> list:
        """Run `tasks` concurrently. `restaurants` is computed first because orders and products both depend on it."""
        return run_concurrently(self.restaurants.sparkSession, *tasks)

    def _product_changes(self, docs: DataFrame) -> DataFrame:
        valid_menus, _ = split_rejects(
            rules.validate_menus(loadable_changes(docs), self.restaurants)
        )
        return rules.extract_product_changes(valid_menus)


Star = StoredStar | DerivedStar


def _with_null_ids(dimension: DataFrame) -> DataFrame:
    return dimension.withColumn("id", lit(None).cast("bigint"))
