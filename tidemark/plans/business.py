"""Business tables and analytics over the mirror's current state.

Each job takes a Spark session and a data root holding the snapshot
(``src_*``) and ``change_feed`` tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import SNAPSHOT_LSN, TABLES
from tidemark.functions.scalar import (
    int_div_or_zero,
    line_cents,
    sum_if,
    utc_date,
    whole_hours_between,
)
from tidemark.operators import gold
from tidemark.operators import versions as V
from tidemark.plans.mirror import ShopMirror
from tidemark.plans.sqltext import version_log_sql, with_current

# End of the change window the reports measure ages against.
WINDOW_END = "2026-03-31 00:00:00"


def _m(spark: SparkSession, root: str) -> ShopMirror:
    return ShopMirror(spark, root)


def orders_enriched_from(m: ShopMirror) -> DataFrame:
    return gold.orders_enriched(
        m.current("orders"), m.current("customers"), m.current("order_items"), m.current("payments")
    )


def customer_ltv_from(m: ShopMirror) -> DataFrame:
    return gold.customer_ltv(m.current("customers"), m.current("orders"))


def daily_revenue_from(m: ShopMirror, upto: int | None = None) -> DataFrame:
    return gold.daily_revenue_by_category(
        m.current("order_items", upto),
        m.current("orders", upto),
        m.current("products", upto),
        m.current("categories", upto),
    )


def orders_enriched(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per live order with its current customer, line totals and payments."""
    return orders_enriched_from(_m(spark, root))


ORDERS_ENRICHED_SQL = with_current("orders", "customers", "order_items", "payments") + """
SELECT o.order_id, o.customer_id, coalesce(c.email, '') AS customer_email,
       coalesce(c.country, '') AS customer_country, o.status,
       CAST(o.order_total_cents AS BIGINT) AS order_total_cents,
       CAST(coalesce(i.n, 0) AS BIGINT) AS item_count, CAST(coalesce(i.u, 0) AS BIGINT) AS units,
       CAST(coalesce(i.v, 0) AS BIGINT) AS items_total_cents,
       CAST(coalesce(p.paid, 0) AS BIGINT) AS paid_cents, o.created_at, o.updated_at
FROM cur_orders o
LEFT JOIN cur_customers c ON c.customer_id = o.customer_id
LEFT JOIN (SELECT order_id, count(*) AS n, sum(quantity) AS u,
                  sum(CAST(quantity AS BIGINT) * unit_price_cents) AS v
           FROM cur_order_items GROUP BY order_id) i ON i.order_id = o.order_id
LEFT JOIN (SELECT order_id, sum(amount_cents) FILTER (WHERE status = 'succeeded') AS paid
           FROM cur_payments GROUP BY order_id) p ON p.order_id = o.order_id
"""


def customer_ltv(spark: SparkSession, root: str) -> DataFrame:
    """One row per live customer with count, value, average and first/last non-cancelled order."""
    return customer_ltv_from(_m(spark, root))


CUSTOMER_LTV_BODY = """
SELECT c.customer_id, c.email, c.country, CAST(coalesce(a.n, 0) AS BIGINT) AS orders,
       CAST(coalesce(a.v, 0) AS BIGINT) AS lifetime_value_cents,
       CAST(CASE WHEN coalesce(a.n, 0) = 0 THEN 0 ELSE trunc(a.v / a.n) END AS BIGINT)
           AS avg_order_value_cents,
       a.f AS first_order_at, a.l AS last_order_at
FROM cur_customers c
LEFT JOIN (SELECT customer_id, count(*) AS n, sum(order_total_cents) AS v,
                  min(created_at) AS f, max(created_at) AS l
           FROM cur_orders WHERE status <> 'cancelled' GROUP BY customer_id) a
  ON a.customer_id = c.customer_id
"""

CUSTOMER_LTV_SQL = with_current("customers", "orders") + CUSTOMER_LTV_BODY


def daily_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and distinct orders per UTC day and category, restated by every change."""
    return daily_revenue_from(_m(spark, root))


_LINES_SQL = """
SELECT i.order_id, i.quantity, i.unit_price_cents, o.created_at, k.name AS category
FROM cur_order_items i
JOIN cur_orders o ON o.order_id = i.order_id AND o.status <> 'cancelled'
JOIN cur_products p ON p.product_id = i.product_id
JOIN cur_categories k ON k.category_id = p.category_id
"""

DAILY_REVENUE_BY_CATEGORY_SQL = with_current("order_items", "orders", "products", "categories") + f"""
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, category,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CAST(quantity AS BIGINT) * unit_price_cents) AS BIGINT) AS revenue_cents
FROM ({_LINES_SQL}) GROUP BY 1, 2
"""


def monthly_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and distinct orders per UTC month and category."""
    m = _m(spark, root)
    return gold.monthly_revenue_by_category(
        m.current("order_items"), m.current("orders"), m.current("products"), m.current("categories")
    )


MONTHLY_REVENUE_BY_CATEGORY_SQL = with_current("order_items", "orders", "products", "categories") + f"""
SELECT CAST(date_trunc('month', CAST(timezone('UTC', created_at) AS DATE)) AS DATE) AS month, category,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CAST(quantity AS BIGINT) * unit_price_cents) AS BIGINT) AS revenue_cents
FROM ({_LINES_SQL}) GROUP BY 1, 2
"""


def customer_ltv_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Customer lifetime value rolled up to countries exactly as stored."""
    return gold.customer_ltv_by_country(customer_ltv_from(_m(spark, root)))


CUSTOMER_LTV_BY_COUNTRY_SQL = with_current("customers", "orders") + f"""
SELECT country, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE orders > 0) AS BIGINT) AS buyers,
       CAST(sum(orders) AS BIGINT) AS orders,
       CAST(sum(lifetime_value_cents) AS BIGINT) AS lifetime_value_cents
FROM ({CUSTOMER_LTV_BODY}) GROUP BY country
"""


def top_customers_by_value(spark: SparkSession, root: str) -> DataFrame:
    """The ten customers with the highest lifetime value."""
    return gold.top_customers_by_value(customer_ltv_from(_m(spark, root)), 10)


TOP_CUSTOMERS_BY_VALUE_SQL = with_current("customers", "orders") + f"""
SELECT CAST(row_number() OVER (ORDER BY lifetime_value_cents DESC, customer_id) AS INTEGER) AS rank,
       customer_id, email, orders, lifetime_value_cents
FROM ({CUSTOMER_LTV_BODY}) ORDER BY lifetime_value_cents DESC, customer_id LIMIT 10
"""


def overcount_audit(spark: SparkSession, root: str) -> DataFrame:
    """How much a sum over raw versions overstates each customer's value.

    An insert-triggered aggregate adds every version of an order; the truth
    is a sum over current state.  Both sums come from the same deduplicated
    version log, and the current side reuses its latest-version choice.
    """
    m = _m(spark, root)
    log = m.distinct_versions("orders").where(~F.col("_is_deleted"))
    raw = log.where(F.col("status") != "cancelled").groupBy("customer_id").agg(
        F.sum(F.col("order_total_cents").cast("long")).alias("raw_value_cents")
    )
    current = gold.qualifying_orders(m.current("orders")).groupBy("customer_id").agg(
        F.sum(F.col("order_total_cents").cast("long")).alias("current_value_cents")
    )
    customers = log.select("customer_id").distinct()
    out = customers.join(raw, "customer_id", "left").join(current, "customer_id", "left")
    raw_v = F.coalesce("raw_value_cents", F.lit(0)).cast("long")
    cur_v = F.coalesce("current_value_cents", F.lit(0)).cast("long")
    return out.select(
        "customer_id",
        raw_v.alias("raw_value_cents"),
        cur_v.alias("current_value_cents"),
        (raw_v - cur_v).alias("overcount_cents"),
    )


def underpaid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Live paid, shipped or delivered orders whose succeeded payments fall short."""
    m = _m(spark, root)
    orders = m.current("orders").where(F.col("status").isin("paid", "shipped", "delivered"))
    paid = gold.succeeded_payments(m.current("payments"))
    joined = orders.join(paid, "order_id", "left").withColumn(
        "paid_cents", F.coalesce("paid_cents", F.lit(0)).cast("long")
    )
    total = F.col("order_total_cents").cast("long")
    return joined.where(F.col("paid_cents") < total).select(
        "order_id",
        "status",
        total.alias("order_total_cents"),
        "paid_cents",
        (total - F.col("paid_cents")).alias("gap_cents"),
    )


UNDERPAID_ORDERS_SQL = with_current("orders", "payments") + """
SELECT o.order_id, o.status, CAST(o.order_total_cents AS BIGINT) AS order_total_cents,
       CAST(coalesce(p.paid, 0) AS BIGINT) AS paid_cents,
       CAST(o.order_total_cents - coalesce(p.paid, 0) AS BIGINT) AS gap_cents
FROM cur_orders o
LEFT JOIN (SELECT order_id, sum(amount_cents) AS paid FROM cur_payments
           WHERE status = 'succeeded' GROUP BY order_id) p ON p.order_id = o.order_id
WHERE o.status IN ('paid', 'shipped', 'delivered') AND coalesce(p.paid, 0) < o.order_total_cents
"""


def refunds_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Refunded payments and amounts per UTC day of processing."""
    pays = _m(spark, root).current("payments")
    refunded = pays.where((F.col("status") == "refunded") & F.col("processed_at").isNotNull())
    return refunded.groupBy(utc_date("processed_at").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("refunds"),
        F.sum(F.col("amount_cents").cast("long")).cast("long").alias("refunded_cents"),
    )


REFUNDS_BY_DAY_SQL = with_current("payments") + """
SELECT CAST(timezone('UTC', processed_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS refunds,
       CAST(sum(amount_cents) AS BIGINT) AS refunded_cents
FROM cur_payments WHERE status = 'refunded' AND processed_at IS NOT NULL GROUP BY 1
"""


def orders_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Live orders and their header value per status."""
    orders = _m(spark, root).current("orders")
    return orders.groupBy("status").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum(F.col("order_total_cents").cast("long")).cast("long").alias("total_cents"),
    )


ORDERS_BY_STATUS_SQL = with_current("orders") + """
SELECT status, CAST(count(*) AS BIGINT) AS orders, CAST(sum(order_total_cents) AS BIGINT) AS total_cents
FROM cur_orders GROUP BY status
"""


def open_orders(spark: SparkSession, root: str) -> DataFrame:
    """Live orders still open, with their age in whole hours at the end of the window."""
    orders = _m(spark, root).current("orders").where(
        F.col("status").isin("pending", "paid", "shipped")
    )
    end = F.to_timestamp(F.lit(WINDOW_END + "Z"), "yyyy-MM-dd HH:mm:ssX")
    return orders.select(
        "order_id",
        "customer_id",
        "status",
        "order_total_cents",
        "created_at",
        whole_hours_between("created_at", end).alias("age_hours"),
    )


OPEN_ORDERS_SQL = with_current("orders") + """
SELECT order_id, customer_id, status, order_total_cents, created_at,
       CAST(trunc((epoch_us(TIMESTAMPTZ '2026-03-31 00:00:00+00') - epoch_us(created_at)) / 3600000000.0)
            AS BIGINT) AS age_hours
FROM cur_orders WHERE status IN ('pending', 'paid', 'shipped')
"""


def orders_with_items(spark: SparkSession, root: str) -> DataFrame:
    """Live orders with at least one live line (a semi join: one row per order)."""
    m = _m(spark, root)
    return (
        m.current("orders")
        .join(m.current("order_items").select("order_id"), "order_id", "left_semi")
        .select("order_id", "status")
    )


ORDERS_WITH_ITEMS_SQL = with_current("orders", "order_items") + """
SELECT o.order_id, o.status FROM cur_orders o
WHERE EXISTS (SELECT 1 FROM cur_order_items i WHERE i.order_id = o.order_id)
"""


def multi_item_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Live lines of orders that have more than one live line.

    The per-order line count is an aggregate joined back on ``order_id``;
    both sides share the partitioning of the lines' version resolution.
    """
    lines = _m(spark, root).current("order_items").select("order_item_id", "order_id")
    counts = lines.groupBy("order_id").agg(F.count(F.lit(1)).cast("long").alias("lines_in_order"))
    return (
        lines.join(counts.where(F.col("lines_in_order") > 1), "order_id", "inner")
        .select("order_item_id", "order_id", "lines_in_order")
    )


MULTI_ITEM_ORDER_LINES_SQL = with_current("order_items") + """
SELECT i.order_item_id, i.order_id,
       CAST((SELECT count(*) FROM cur_order_items j WHERE j.order_id = i.order_id) AS BIGINT)
           AS lines_in_order
FROM cur_order_items i
WHERE (SELECT count(*) FROM cur_order_items j WHERE j.order_id = i.order_id) > 1
"""


def line_revenue_overflow(spark: SparkSession, root: str) -> DataFrame:
    """Live lines whose exact value does not fit 32 bits."""
    lines = _m(spark, root).current("order_items")
    value = line_cents("quantity", "unit_price_cents")
    return lines.where(value > F.lit(2_147_483_647)).select(
        "order_item_id", "order_id", "quantity", "unit_price_cents", value.alias("line_cents")
    )


LINE_REVENUE_OVERFLOW_SQL = with_current("order_items") + """
SELECT order_item_id, order_id, quantity, unit_price_cents,
       CAST(quantity AS BIGINT) * unit_price_cents AS line_cents
FROM cur_order_items WHERE CAST(quantity AS BIGINT) * unit_price_cents > 2147483647
"""


def avg_line_value_per_order(spark: SparkSession, root: str) -> DataFrame:
    """Average line value per live order; integer division, 0 with no lines."""
    m = _m(spark, root)
    totals = gold.line_totals(m.current("order_items"))
    joined = m.current("orders").select("order_id").join(totals, "order_id", "left")
    n = F.coalesce("item_count", F.lit(0)).cast("long")
    value = F.coalesce("items_total_cents", F.lit(0)).cast("long")
    return joined.select(
        "order_id",
        n.alias("item_count"),
        value.alias("items_total_cents"),
        int_div_or_zero(value, n).alias("avg_line_cents"),
    )


AVG_LINE_VALUE_PER_ORDER_SQL = with_current("orders", "order_items") + """
SELECT o.order_id, CAST(coalesce(i.n, 0) AS BIGINT) AS item_count,
       CAST(coalesce(i.v, 0) AS BIGINT) AS items_total_cents,
       CAST(CASE WHEN coalesce(i.n, 0) = 0 THEN 0 ELSE trunc(i.v / i.n) END AS BIGINT) AS avg_line_cents
FROM cur_orders o
LEFT JOIN (SELECT order_id, count(*) AS n, sum(CAST(quantity AS BIGINT) * unit_price_cents) AS v
           FROM cur_order_items GROUP BY order_id) i ON i.order_id = o.order_id
"""


def distinct_buyers_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct buyers, orders and units per product over live non-cancelled orders."""
    m = _m(spark, root)
    orders = gold.qualifying_orders(m.current("orders")).select("order_id", "customer_id")
    lines = m.current("order_items").select("order_id", "product_id", "quantity")
    return (
        lines.join(orders, "order_id", "inner")
        .groupBy("product_id")
        .agg(
            F.count_distinct("customer_id").cast("long").alias("buyers"),
            F.count_distinct("order_id").cast("long").alias("orders"),
            F.sum(F.col("quantity").cast("long")).cast("long").alias("units"),
        )
    )


DISTINCT_BUYERS_PER_PRODUCT_SQL = with_current("orders", "order_items") + """
SELECT i.product_id, CAST(count(DISTINCT o.customer_id) AS BIGINT) AS buyers,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders, CAST(sum(i.quantity) AS BIGINT) AS units
FROM cur_order_items i JOIN cur_orders o ON o.order_id = i.order_id AND o.status <> 'cancelled'
GROUP BY i.product_id
"""


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    """Amounts per payment method split by payment status."""
    pays = _m(spark, root).current("payments")
    amount = F.col("amount_cents").cast("long")
    return pays.groupBy("method").agg(
        F.count(F.lit(1)).cast("long").alias("payments"),
        *[
            sum_if(F.col("status") == s, amount).alias(f"{s}_cents")
            for s in ("succeeded", "failed", "refunded", "pending")
        ],
    )


PAYMENT_METHOD_MIX_SQL = with_current("payments") + """
SELECT method, CAST(count(*) AS BIGINT) AS payments,
       CAST(coalesce(sum(amount_cents) FILTER (WHERE status = 'succeeded'), 0) AS BIGINT) AS succeeded_cents,
       CAST(coalesce(sum(amount_cents) FILTER (WHERE status = 'failed'), 0) AS BIGINT) AS failed_cents,
       CAST(coalesce(sum(amount_cents) FILTER (WHERE status = 'refunded'), 0) AS BIGINT) AS refunded_cents,
       CAST(coalesce(sum(amount_cents) FILTER (WHERE status = 'pending'), 0) AS BIGINT) AS pending_cents
FROM cur_payments GROUP BY method
"""


def daily_orders(spark: SparkSession, root: str) -> DataFrame:
    """Live orders per UTC creation day, with the non-cancelled count and value."""
    orders = _m(spark, root).current("orders")
    kept = F.col("status") != F.lit("cancelled")
    return orders.groupBy(utc_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.count_if(kept).cast("long").alias("kept"),
        sum_if(kept, F.col("order_total_cents").cast("long")).alias("kept_value_cents"),
    )


DAILY_ORDERS_SQL = with_current("orders") + """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE status <> 'cancelled') AS BIGINT) AS kept,
       CAST(coalesce(sum(order_total_cents) FILTER (WHERE status <> 'cancelled'), 0) AS BIGINT)
           AS kept_value_cents
FROM cur_orders GROUP BY 1
"""

OVERCOUNT_AUDIT_SQL = f"""
WITH v AS (SELECT order_id, customer_id, status, order_total_cents, _version, _is_deleted
           FROM (SELECT order_id, customer_id, status, order_total_cents,
                        CAST({SNAPSHOT_LSN} AS BIGINT) AS _version, FALSE AS _is_deleted FROM src_orders
                 UNION ALL
                 SELECT TRY_CAST(payload->>'order_id' AS BIGINT), TRY_CAST(payload->>'customer_id' AS BIGINT),
                        payload->>'status', TRY_CAST(payload->>'order_total_cents' AS INTEGER), _lsn, _op = 'D'
                 FROM (SELECT DISTINCT _lsn, _op, payload FROM change_feed
                       WHERE _table = 'public.orders' AND _lsn > {SNAPSHOT_LSN}))),
cur AS (SELECT v.* FROM v JOIN (SELECT order_id, max(_version) AS _version FROM v GROUP BY order_id) m
        USING (order_id, _version) WHERE NOT _is_deleted),
raw AS (SELECT customer_id, sum(order_total_cents) FILTER (WHERE status <> 'cancelled') AS r
        FROM v WHERE NOT _is_deleted GROUP BY customer_id),
now AS (SELECT customer_id, sum(order_total_cents) AS c FROM cur WHERE status <> 'cancelled'
        GROUP BY customer_id)
SELECT raw.customer_id, CAST(coalesce(r, 0) AS BIGINT) AS raw_value_cents,
       CAST(coalesce(c, 0) AS BIGINT) AS current_value_cents,
       CAST(coalesce(r, 0) - coalesce(c, 0) AS BIGINT) AS overcount_cents
FROM raw LEFT JOIN now USING (customer_id)
"""


def order_customer_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each order version with the customer as they stood at that position (an as-of join).

    Orders show the current customer; auditing what a change saw needs the
    customer version valid at the order version's position instead.  Rather
    than pairing every order of a customer with every customer version, both
    go into one position-ordered sequence per customer and the last customer
    version is carried forward (skew safe for a customer with many orders).
    At an equal position the customer version counts first.
    """
    from tidemark.operators import versions as V

    m = _m(spark, root)
    orders = m.distinct_versions("orders").where(~F.col("_is_deleted")).select(
        "customer_id", "order_id", "_version", (F.col("_version") * 2 + 1).alias("_ord"),
        F.lit(None).cast("struct<v:bigint,live:boolean,email:string,country:string>").alias("_cust"),
    )
    customers = m.distinct_versions("customers").select(
        "customer_id",
        F.lit(None).cast("long").alias("order_id"),
        "_version",
        (F.col("_version") * 2).alias("_ord"),
        F.struct(
            F.col("_version").alias("v"), (~F.col("_is_deleted")).alias("live"), "email", "country"
        ).alias("_cust"),
    )
    seq = V.carry_last(orders.unionByName(customers), "customer_id", "_ord", "_cust", "_then")
    then = F.col("_then")
    live = F.coalesce(then["live"], F.lit(False))
    return seq.where(F.col("order_id").isNotNull()).select(
        "order_id",
        "_version",
        "customer_id",
        F.when(live, then["email"]).alias("email"),
        F.when(live, then["country"]).alias("country"),
        F.when(live, then["v"]).alias("customer_version"),
    )


ORDER_CUSTOMER_AS_OF_SQL = f"""
WITH o AS (SELECT order_id, customer_id, _version FROM ({version_log_sql('orders')}) WHERE NOT _is_deleted),
c AS (SELECT customer_id, email, country, _version, _is_deleted FROM ({version_log_sql('customers')}))
SELECT o.order_id, o._version, o.customer_id,
       CASE WHEN NOT c._is_deleted THEN c.email END AS email,
       CASE WHEN NOT c._is_deleted THEN c.country END AS country,
       CASE WHEN NOT c._is_deleted THEN c._version END AS customer_version
FROM o ASOF LEFT JOIN c ON o.customer_id = c.customer_id AND o._version >= c._version
"""


# The instant the as-of report looks back to: the mirror's state as confirmed then.
AS_OF_INSTANT = "2026-03-17 14:00:00Z"


def customer_ltv_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Customer lifetime value as the mirror had confirmed it at a past instant.

    The position is the highest ``batch_end_lsn`` of a sync batch finished by
    the instant; every input is resolved as of that position, so the report
    is what the business table showed then, before later changes restated it.
    """
    m = _m(spark, root)
    instant = F.to_timestamp(F.lit(AS_OF_INSTANT), "yyyy-MM-dd HH:mm:ssX")
    confirmed = (
        m.table("sync_batches")
        .where(F.col("end_time").isNotNull() & (F.col("end_time") <= instant))
        .agg(F.coalesce(F.max("batch_end_lsn"), F.lit(SNAPSHOT_LSN).cast("long")))
        .scalar()
    )
    return gold.customer_ltv(m.current("customers", confirmed), m.current("orders", confirmed))


_CONFIRMED_SQL = (
    f"(SELECT coalesce(max(batch_end_lsn), {SNAPSHOT_LSN}) FROM sync_batches "
    "WHERE end_time IS NOT NULL AND end_time <= TIMESTAMPTZ '2026-03-17 14:00:00+00')"
)

CUSTOMER_LTV_AS_OF_SQL = with_current("customers", "orders", upto=_CONFIRMED_SQL) + CUSTOMER_LTV_BODY


def _daily_intervals(m: ShopMirror, table: str) -> DataFrame:
    """The last version of each key per UTC day, with the days it held from and until.

    Snapshot rows hold from before the first day; ``until`` is NULL for the latest version.
    """
    key = TABLES[table].key
    day = F.coalesce(utc_date("_commit_ts"), F.to_date(F.lit("0001-01-01")))
    last = V.latest_version(m.versions(table).withColumn("since", day), [key, "since"])
    return last.withColumn("until", F.lead("since").over(Window.partitionBy(key).orderBy("since")))


def customer_ltv_changes(spark: SparkSession, root: str) -> DataFrame:
    """The rows of customer lifetime value that differ between the start and end of each day.

    A customer's orders are added up per span of days that they counted for, so even a
    customer with very many orders has few rows to combine for a day.
    """
    m = _m(spark, root)
    orders = _daily_intervals(m, "orders").where(~F.col(V.DELETED) & (F.col("status") != "cancelled"))
    spans = orders.groupBy("customer_id", "since", "until").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("order_total_cents").cast("long")).alias("cents"), F.min("created_at").alias("first"), F.max("created_at").alias("last")
    )
    people = _daily_intervals(m, "customers").where(~F.col(V.DELETED)).select("customer_id", "since", "until", F.struct("email", "country").alias("who"))
    held = spans.unionByName(people, allowMissingColumns=True)
    days = held.select("customer_id", F.explode(F.array("since", "until")).alias("day")).where(F.col("day") > "0001-01-01").distinct()
    near = held.join(days, "customer_id").where((F.col("since") <= F.col("day")) & (F.col("until").isNull() | (F.col("until") >= F.col("day"))))
    sides = {"old": F.col("since") < F.col("day"), "new": F.col("until").isNull() | (F.col("until") > F.col("day"))}
    sums = []
    for side, there in sides.items():
        sums += [sum_if(there, F.col(c)).alias(f"{side}_{c}") for c in ("n", "cents")]
        sums += [F.min(F.when(there, F.col("first"))).alias(f"{side}_first"), F.max(F.when(there, F.col("last"))).alias(f"{side}_last"), F.max(F.when(there, F.col("who"))).alias(f"{side}_who")]

    def row(side: str) -> Column:
        n, cents = F.col(f"{side}_n"), F.col(f"{side}_cents")
        who = F.col(f"{side}_who")
        columns = [who["email"], who["country"], n, cents, int_div_or_zero(cents, n), F.col(f"{side}_first"), F.col(f"{side}_last")]
        return F.when(who.isNotNull(), F.struct(*[c.alias(name) for c, name in zip(columns, gold.CUSTOMER_LTV_COLUMNS[1:])]))

    compared = near.groupBy("customer_id", "day").agg(*sums).select("customer_id", "day", row("old").alias("old"), row("new").alias("new"))
    op = F.when(F.col("old").isNull(), "I").when(F.col("new").isNull(), "D").otherwise("U")
    return compared.where(~F.col("old").eqNullSafe(F.col("new"))).select("day", "customer_id", op.alias("op"), "new.*")
