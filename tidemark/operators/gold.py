"""Business tables derived from current state.

Every input is current state (latest version per key, tombstones removed),
never the raw version log: updates, deletes and dimension changes must
retract what they replace.  Children are aggregated per parent key before
they are joined, so lines and payments cannot multiply each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.scalar import (
    int_div_or_zero,
    line_cents,
    sum_if,
    sum_or_zero,
    utc_date,
    utc_month,
)
from tidemark.operators.skew import spread_lookup

ORDERS_ENRICHED_COLUMNS = [
    "order_id",
    "customer_id",
    "customer_email",
    "customer_country",
    "status",
    "order_total_cents",
    "item_count",
    "units",
    "items_total_cents",
    "paid_cents",
    "created_at",
    "updated_at",
]

CUSTOMER_LTV_COLUMNS = [
    "customer_id",
    "email",
    "country",
    "orders",
    "lifetime_value_cents",
    "avg_order_value_cents",
    "first_order_at",
    "last_order_at",
]

REVENUE_COLUMNS = ["orders", "units", "revenue_cents"]


def line_totals(order_items: DataFrame) -> DataFrame:
    """Per order: line count, quantity sum and exact 64-bit line value."""
    return order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        sum_or_zero(F.col("quantity").cast("long")).alias("units"),
        sum_or_zero(line_cents("quantity", "unit_price_cents")).alias("items_total_cents"),
    )


def succeeded_payments(payments: DataFrame) -> DataFrame:
    """Per order: the sum of succeeded payments (refunds are not subtracted)."""
    return payments.groupBy("order_id").agg(
        sum_if(F.col("status") == "succeeded", F.col("amount_cents").cast("long")).alias(
            "paid_cents"
        )
    )


def orders_enriched(
    orders: DataFrame, customers: DataFrame, order_items: DataFrame, payments: DataFrame
) -> DataFrame:
    """One wide row per current order, cancelled ones included.

    The three order-keyed inputs are joined first: each is already hash
    partitioned by ``order_id`` after its own aggregation or version
    resolution, so only the customer lookup shuffles the orders again.
    Missing matches give 0 and ``''`` rather than NULL.
    """
    per_order = (
        orders.select(
            "order_id", "customer_id", "status", "order_total_cents", "created_at", "updated_at"
        )
        .join(line_totals(order_items), "order_id", "left")
        .join(succeeded_payments(payments), "order_id", "left")
    )
    cust = customers.select(
        "customer_id",
        F.col("email").alias("customer_email"),
        F.col("country").alias("customer_country"),
    )
    joined = spread_lookup(per_order, cust, "customer_id", by="order_id", how="left")
    return joined.select(
        "order_id",
        "customer_id",
        F.coalesce("customer_email", F.lit("")).alias("customer_email"),
        F.coalesce("customer_country", F.lit("")).alias("customer_country"),
        "status",
        F.col("order_total_cents").cast("long").alias("order_total_cents"),
        F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        F.coalesce("items_total_cents", F.lit(0)).cast("long").alias("items_total_cents"),
        F.coalesce("paid_cents", F.lit(0)).cast("long").alias("paid_cents"),
        "created_at",
        "updated_at",
    )


def qualifying_orders(orders: DataFrame) -> DataFrame:
    """Current orders that count towards value: every status but cancelled."""
    return orders.where(F.col("status") != F.lit("cancelled"))


def customer_ltv(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per current customer with count, value, average and first/last order.

    The order side is aggregated per customer before the join (partial
    aggregation absorbs a customer holding a large share of all orders).
    Customers without a qualifying order keep 0 counts and NULL times.
    """
    per_customer = qualifying_orders(orders).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("order_total_cents").cast("long")).alias("lifetime_value_cents"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )
    joined = customers.select("customer_id", "email", "country").join(
        per_customer, "customer_id", "left"
    )
    n = F.coalesce("orders", F.lit(0)).cast("long")
    value = F.coalesce("lifetime_value_cents", F.lit(0)).cast("long")
    return joined.select(
        "customer_id",
        "email",
        "country",
        n.alias("orders"),
        value.alias("lifetime_value_cents"),
        int_div_or_zero(value, n).alias("avg_order_value_cents"),
        "first_order_at",
        "last_order_at",
    )


def qualifying_lines(
    order_items: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Current lines of non-cancelled current orders whose product and category exist.

    Lines and orders are both partitioned by ``order_id``; the product join
    spreads the lines of a hot product over several tasks.
    Categories are a small dimension that adaptive execution broadcasts once
    its measured size is under the broadcast threshold.
    """
    live_orders = qualifying_orders(orders).select("order_id", "created_at")
    lines = order_items.select("order_id", "product_id", "quantity", "unit_price_cents").join(
        live_orders, "order_id", "inner"
    )
    prod = products.select("product_id", "category_id")
    cat = categories.select("category_id", F.col("name").alias("category"))
    return spread_lookup(lines, prod, "product_id", by="order_id").join(cat, "category_id", "inner")


def revenue_by(lines: DataFrame, bucket: Column, bucket_name: str) -> DataFrame:
    """Distinct orders, units and revenue per time bucket and category name."""
    return (
        lines.withColumn(bucket_name, bucket)
        .groupBy(bucket_name, "category")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum(F.col("quantity").cast("long")).alias("units"),
            F.sum(line_cents("quantity", "unit_price_cents")).alias("revenue_cents"),
        )
        .select(
            bucket_name,
            "category",
            F.col("orders").cast("long"),
            F.col("units").cast("long"),
            F.col("revenue_cents").cast("long"),
        )
    )


def daily_revenue_by_category(
    order_items: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Revenue per UTC order day and category name; any change restates history."""
    lines = qualifying_lines(order_items, orders, products, categories)
    return revenue_by(lines, utc_date("created_at"), "day")


def monthly_revenue_by_category(
    order_items: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Revenue per UTC month and category; distinct orders counted over the month."""
    lines = qualifying_lines(order_items, orders, products, categories)
    return revenue_by(lines, utc_month("created_at"), "month")


def customer_ltv_by_country(ltv: DataFrame) -> DataFrame:
    """Customer value rolled up to countries exactly as stored."""
    return ltv.groupBy("country").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.count_if(F.col("orders") > 0).cast("long").alias("buyers"),
        F.sum("orders").cast("long").alias("orders"),
        F.sum("lifetime_value_cents").cast("long").alias("lifetime_value_cents"),
    )


def top_customers_by_value(ltv: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest value; ties broken by customer id.

    ``orderBy().limit()`` plans as a single top-k (each task keeps k rows).
    """
    top = ltv.orderBy(F.col("lifetime_value_cents").desc(), F.col("customer_id").asc()).limit(k)
    # Rank inside the k rows only; the window sees at most k rows.
    w = Window.orderBy(F.col("lifetime_value_cents").desc(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "customer_id",
        "email",
        "orders",
        "lifetime_value_cents",
    )
