"""Reconciliation, verification and data-quality jobs over the mirror."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.config import (
    ORDER_STATUSES,
    PAYMENT_METHODS,
    PAYMENT_STATUSES,
    SNAPSHOT_LSN,
    TABLES,
)
from tidemark.operators import late_changes, quality
from tidemark.operators.quarantine import quarantine
from tidemark.operators import versions as V
from tidemark.plans.business import daily_revenue_from
from tidemark.plans.mirror import ShopMirror
from tidemark.plans.sqltext import current_sql, version_log_sql, with_current
from tidemark.plans.streaming_jobs import build_mirror
from tidemark.session import run_folder
from tidemark.streaming.refresh import VIEW_NAMES, SilverMirror, read_view, refresh_views

L0 = SNAPSHOT_LSN
RESTATEMENT_CUTOFF = "2026-03-16 00:00:00Z"


def _ts(text: str):
    return F.to_timestamp(F.lit(text), "yyyy-MM-dd HH:mm:ssX")


def _m(spark: SparkSession, root: str) -> ShopMirror:
    return ShopMirror(spark, root)


def reconcile_rows(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot orders against current orders as multisets, rows on one side only."""
    m = _m(spark, root)
    cols = TABLES["orders"].column_names
    return quality.reconcile_rows(m.snapshot("orders"), m.current("orders"), cols)


RECONCILE_ROWS_SQL = with_current("orders") + """
, d AS (SELECT order_id, customer_id, status, order_total_cents, created_at, updated_at, sum(s) AS n FROM (
        SELECT order_id, customer_id, status, order_total_cents, created_at, updated_at, 1 AS s FROM src_orders
        UNION ALL
        SELECT order_id, customer_id, status, order_total_cents, created_at, updated_at, -1 FROM cur_orders)
      GROUP BY ALL HAVING sum(s) <> 0)
SELECT CASE WHEN n > 0 THEN 'expected_only' ELSE 'actual_only' END AS side, order_id, customer_id, status,
       order_total_cents, created_at, updated_at, CAST(abs(n) AS BIGINT) AS copies
FROM d
"""


def propagation_check(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """Whether the latest insert, update and delete of each table are visible in the stored mirror.

    Without a ``silver`` folder to check, a mirror is built first.
    """
    return propagated(_m(spark, root), SilverMirror(spark, silver or build_mirror(spark, root, "propagation_check").silver))


def propagated(source: ShopMirror, mirror: SilverMirror) -> DataFrame:
    """The latest change of each kind per source table, looked up in the mirror's stored logs."""
    probes = source.key_log().where(F.col(V.VERSION) > F.lit(L0)).groupBy("table_name", F.col("_op").alias("op")).agg(
        F.max(V.VERSION).alias("probe_lsn"), F.max_by("key", V.VERSION).alias("key")
    )
    logs = [
        mirror.versions(t).select(F.lit(t).alias("table_name"), F.col(spec.key).alias("key"), V.VERSION, V.DELETED)
        for t, spec in TABLES.items()
    ]
    latest = V.latest_version(reduce(DataFrame.unionByName, logs), ["table_name", "key"]).select(
        "table_name", "key", F.col(V.VERSION).alias("_seen"), F.col(V.DELETED).alias("_gone")
    )
    joined = probes.join(latest, ["table_name", "key"], "left")
    reached = F.coalesce(F.col("_seen") >= F.col("probe_lsn"), F.lit(False))
    right_kind = F.when(F.col("op") == "D", F.col("_gone")).otherwise(~F.col("_gone"))
    return joined.select(
        "table_name",
        "op",
        "key",
        "probe_lsn",
        (reached & F.coalesce(right_kind, F.lit(False))).alias("visible"),
    )


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the source's rules in current state, one row per rule (0 included)."""
    m = _m(spark, root)
    unique = {
        "customers": {"customers.email_unique": "email"},
        "products": {"products.sku_unique": "sku"},
        "categories": {"categories.name_unique": "name"},
    }
    broken = {
        "products": {"products.price_nonnegative": F.col("price_cents") < 0},
        "order_items": {
            "order_items.price_nonnegative": F.col("unit_price_cents") < 0,
            "order_items.quantity_positive": F.col("quantity") <= 0,
        },
        "orders": {"orders.status_allowed": _not_in("status", ORDER_STATUSES)},
        "payments": {
            "payments.amount_nonnegative": F.col("amount_cents") < 0,
            "payments.status_allowed": _not_in("status", PAYMENT_STATUSES),
            "payments.method_allowed": _not_in("method", PAYMENT_METHODS),
        },
    }
    parts = []
    for t, spec in TABLES.items():
        # Columns added after the snapshot are nullable at the source.
        rules = broken.get(t, {}) | {f"{t}.not_null": quality.not_null_violation(spec, spec.column_names)}
        parts.append(quality.rule_counts(m.current(t), rules, unique.get(t)))
    return reduce(DataFrame.unionByName, parts)


def _not_in(column: str, allowed) -> Column:
    """True where the value is NULL or not among the allowed ones."""
    return F.coalesce(~F.col(column).isin(allowed), F.lit(True))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Live rows whose foreign key points to no live parent row."""
    m = _m(spark, root)
    cur = {t: m.current(t) for t in TABLES}
    refs = [
        ("products", "product_id", "category_id", "categories", "category_id"),
        ("orders", "order_id", "customer_id", "customers", "customer_id"),
        ("order_items", "order_item_id", "order_id", "orders", "order_id"),
        ("order_items", "order_item_id", "product_id", "products", "product_id"),
        ("payments", "payment_id", "order_id", "orders", "order_id"),
    ]
    parts = [
        quality.orphan_rows(cur[c], ck, fk, cur[p], pk, f"{c}.{fk}") for c, ck, fk, p, pk in refs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ORPHAN_ROWS_SQL = with_current(*TABLES) + """
SELECT 'products.category_id' AS fk, product_id AS child_key, category_id AS parent_key FROM cur_products c
WHERE category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cur_categories p WHERE p.category_id = c.category_id)
UNION ALL
SELECT 'orders.customer_id', order_id, customer_id FROM cur_orders c
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cur_customers p WHERE p.customer_id = c.customer_id)
UNION ALL
SELECT 'order_items.order_id', order_item_id, order_id FROM cur_order_items c
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cur_orders p WHERE p.order_id = c.order_id)
UNION ALL
SELECT 'order_items.product_id', order_item_id, product_id FROM cur_order_items c
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cur_products p WHERE p.product_id = c.product_id)
UNION ALL
SELECT 'payments.order_id', payment_id, order_id FROM cur_payments c
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cur_orders p WHERE p.order_id = c.order_id)
"""


def conflicting_versions(spark: SparkSession, root: str) -> DataFrame:
    """Positions delivered more than once with differing content."""
    return quality.conflicting_versions(_m(spark, root).feed)


CONFLICTING_VERSIONS_SQL = """
SELECT _lsn, CAST(count(DISTINCT (_table, _op, _commit_ts, payload)) AS BIGINT) AS variants,
       CAST(count(*) AS BIGINT) AS deliveries
FROM change_feed GROUP BY _lsn HAVING count(DISTINCT (_table, _op, _commit_ts, payload)) > 1
"""


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Daily category revenues that late changes restated after a cut-off."""
    m = _m(spark, root)
    cutoff = (
        m.feed.where(F.col("_commit_ts") < _ts(RESTATEMENT_CUTOFF)).agg(F.max("_lsn")).scalar()
    )
    mid = daily_revenue_from(m, upto=cutoff).select("day", "category", F.col("revenue_cents").alias("_mid"))
    final = daily_revenue_from(m).select("day", "category", F.col("revenue_cents").alias("_final"))
    both = mid.join(final, ["day", "category"], "full_outer")
    rm = F.coalesce("_mid", F.lit(0)).cast("long")
    rf = F.coalesce("_final", F.lit(0)).cast("long")
    return both.where(rm != rf).select(
        "day", "category", rm.alias("revenue_mid"), rf.alias("revenue_final"), (rf - rm).alias("delta_cents")
    )


def _revenue_sql(upto: str | None) -> str:
    return with_current("order_items", "orders", "products", "categories", upto=upto) + """
SELECT CAST(timezone('UTC', o.created_at) AS DATE) AS day, k.name AS category,
       sum(CAST(i.quantity AS BIGINT) * i.unit_price_cents) AS revenue
FROM cur_order_items i JOIN cur_orders o ON o.order_id = i.order_id AND o.status <> 'cancelled'
JOIN cur_products p ON p.product_id = i.product_id JOIN cur_categories k ON k.category_id = p.category_id
GROUP BY 1, 2"""


_CUTOFF_SQL = "(SELECT max(_lsn) FROM change_feed WHERE _commit_ts < TIMESTAMPTZ '2026-03-16 00:00:00+00')"

REVENUE_RESTATEMENTS_SQL = f"""
SELECT day, category, CAST(coalesce(a.revenue, 0) AS BIGINT) AS revenue_mid,
       CAST(coalesce(b.revenue, 0) AS BIGINT) AS revenue_final,
       CAST(coalesce(b.revenue, 0) - coalesce(a.revenue, 0) AS BIGINT) AS delta_cents
FROM ({_revenue_sql(_CUTOFF_SQL)}) a FULL OUTER JOIN ({_revenue_sql(None)}) b USING (day, category)
WHERE coalesce(a.revenue, 0) <> coalesce(b.revenue, 0)
"""


_COUNT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("source_rows", LongType()),
        StructField("mirror_rows", LongType()),
        StructField("verdict", StringType()),
    ]
)


class MirrorMismatch(RuntimeError):
    """The mirror's live row counts differ from the source's."""


def replayed_source(m: ShopMirror, table: str) -> DataFrame:
    """A stand-in source: the snapshot with each distinct change applied in position order.

    Applying inserts, updates and deletes in order leaves each key as its
    last change made it, so the stand-in keeps, per key, the last change by
    position and drops keys whose last change removed them.  This is
    computed with a grouped ``max_by`` rather than the mirror's window, so
    the two sides share no resolution code.
    """
    spec = TABLES[table]
    cols = [c for c, _ in spec.mirrored_columns]
    log = m.versions(table)
    last = log.groupBy(spec.key).agg(
        F.max_by(F.struct(*[c for c in cols if c != spec.key], V.DELETED), F.col(V.VERSION)).alias("_row")
    )
    return last.where(~F.col("_row")[V.DELETED]).select(
        spec.key, *[F.col("_row")[c].alias(c) for c in cols if c != spec.key]
    )


def verify_mirror_counts(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """Live row counts of source and stored mirror per table; fail on a mismatch.

    Without a ``silver`` folder to check, a mirror is built first.
    """
    return compare_counts(_m(spark, root), SilverMirror(spark, silver or build_mirror(spark, root, "verify_mirror_counts").silver))


def compare_counts(source: ShopMirror, mirror: SilverMirror) -> DataFrame:
    """Count the live rows of each table on both sides; raise `MirrorMismatch` where they differ.

    The source's live keys are those whose last change is not a delete, found in one
    pass over its changes; the mirror's rows come from its stored logs.
    """
    last = source.key_log().where("key IS NOT NULL").groupBy("table_name", "key").agg(F.max_by(V.DELETED, V.VERSION).alias("_gone"))
    marks = last.where(~F.col("_gone")).select("table_name", F.lit(1).alias("_src"))
    for t in TABLES:
        marks = marks.unionByName(mirror.current(t).select(F.lit(t).alias("table_name"), F.lit(0).alias("_src")))
    counted = marks.groupBy("table_name").agg(
        F.count_if(F.col("_src") == 1).alias("source_rows"),
        F.count_if(F.col("_src") == 0).alias("mirror_rows"),
    )
    found = {r["table_name"]: r for r in counted.collect()}  # six verdict rows
    rows = [
        found.get(t) or {"table_name": t, "source_rows": 0, "mirror_rows": 0} for t in TABLES
    ]
    result = [
        (r["table_name"], r["source_rows"], r["mirror_rows"],
         "OK" if r["source_rows"] == r["mirror_rows"] else "MISMATCH")
        for r in rows
    ]
    bad = [r[0] for r in result if r[3] == "MISMATCH"]
    if bad:
        raise MirrorMismatch(f"live row counts differ for: {', '.join(bad)}")
    return source.spark.createDataFrame(result, _COUNT_SCHEMA)


VERIFY_MIRROR_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM ({current_sql(t)})) AS BIGINT) AS source_rows, "
    f"CAST((SELECT count(*) FROM ({current_sql(t)})) AS BIGINT) AS mirror_rows, 'OK' AS verdict"
    for t in TABLES
)


# The business tables stated once more, in SQL over the source's rows: the gold operators
# take no part, so a fault in one of their rules shows as a difference.  Orders of one
# customer, and lines of one product, are dealt over eight shares.
EXPECTED_GOLD_SQL = {
    "orders_enriched": """
        SELECT o.order_id, o.customer_id, coalesce(c.email, '') AS customer_email,
               coalesce(c.country, '') AS customer_country, o.status, CAST(o.order_total_cents AS BIGINT) AS order_total_cents,
               coalesce(i.n, 0) AS item_count, coalesce(i.units, 0) AS units, coalesce(i.cents, 0) AS items_total_cents,
               coalesce(p.cents, 0) AS paid_cents, o.created_at, o.updated_at
        FROM {orders} o
        LEFT JOIN (SELECT order_id, count(*) AS n, sum(CAST(quantity AS BIGINT)) AS units,
                          sum(CAST(quantity AS BIGINT) * unit_price_cents) AS cents
                   FROM {order_items} GROUP BY order_id) i ON i.order_id = o.order_id
        LEFT JOIN (SELECT order_id, sum(CAST(amount_cents AS BIGINT)) AS cents
                   FROM {payments} WHERE status = 'succeeded' GROUP BY order_id) p ON p.order_id = o.order_id
        LEFT JOIN (SELECT *, explode(sequence(0, 7)) AS share FROM {customers}) c
               ON c.customer_id = o.customer_id AND c.share = pmod(hash(o.order_id), 8)""",
    "customer_ltv": """
        SELECT c.customer_id, c.email, c.country, coalesce(o.n, 0) AS orders, coalesce(o.cents, 0) AS lifetime_value_cents,
               coalesce(o.cents DIV o.n, 0) AS avg_order_value_cents, o.first_order_at, o.last_order_at
        FROM {customers} c
        LEFT JOIN (SELECT customer_id, count(*) AS n, sum(CAST(order_total_cents AS BIGINT)) AS cents,
                          min(created_at) AS first_order_at, max(created_at) AS last_order_at
                   FROM {orders} WHERE status <> 'cancelled' GROUP BY customer_id) o ON o.customer_id = c.customer_id""",
    "daily_revenue_by_category": """
        SELECT date_from_unix_date(CAST(floor(unix_seconds(o.created_at) / 86400) AS INT)) AS day, k.name AS category,
               count(DISTINCT o.order_id) AS orders, sum(CAST(i.quantity AS BIGINT)) AS units,
               sum(CAST(i.quantity AS BIGINT) * i.unit_price_cents) AS revenue_cents
        FROM {order_items} i
        JOIN {orders} o ON o.order_id = i.order_id AND o.status <> 'cancelled'
        JOIN (SELECT *, explode(sequence(0, 7)) AS share FROM {products}) p
          ON p.product_id = i.product_id AND p.share = pmod(hash(i.order_id), 8)
        JOIN {categories} k ON k.category_id = p.category_id
        GROUP BY 1, 2""",
}


def expected_views(m: ShopMirror) -> dict[str, DataFrame]:
    """The three business views computed in SQL from the stand-in source."""
    source = {t: replayed_source(m, t) for t in TABLES}
    return {
        name: m.spark.sql(sql, **{t: df for t, df in source.items() if f"{{{t}}}" in sql})
        for name, sql in EXPECTED_GOLD_SQL.items()
    }


def verify_gold_views(spark: SparkSession, root: str) -> DataFrame:
    """Each published business table checked row for row against a recomputation.

    The views are published by one refresh cycle, then compared with SQL over the source.
    """
    m = _m(spark, root)
    base = run_folder(spark, "verify_gold_views")
    refresh_views(m, f"{base}/gold", f"{base}/refresh_log")
    return compare_views(m, {name: read_view(spark, f"{base}/gold", name) for name in VIEW_NAMES}, base)


def compare_views(source: ShopMirror, published: dict[str, DataFrame], folder: str) -> DataFrame:
    """Compare views with the source on every column, as multisets: one row and verdict per view.

    Writes the report to ``folder``/report, and the differing rows of each view that does
    not match to ``folder``/differences/<view>.
    """
    expected = expected_views(source)
    counts = [
        quality.difference_counts(expected[name], actual, expected[name].columns).withColumn("view_name", F.lit(name))
        for name, actual in published.items()
    ]
    same = (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0)
    report = reduce(DataFrame.unionByName, counts).select(
        "view_name",
        "expected_rows",
        "actual_rows",
        "missing_rows",
        "extra_rows",
        F.when(same, F.lit("MATCH")).otherwise(F.lit("DIFF")).alias("verdict"),
    )
    report.write.parquet(f"{folder}/report")
    report = source.spark.read.schema(report.schema).parquet(f"{folder}/report")
    for row in report.where(F.col("verdict") == "DIFF").select("view_name").collect():
        name = row["view_name"]
        differing = quality.reconcile_rows(expected[name], published[name], expected[name].columns)
        differing.write.parquet(f"{folder}/differences/{name}")
    return report


def quarantine_bad_changes(spark: SparkSession, root: str) -> DataFrame:
    """Mapped change rows that cannot be applied, set aside with the reason."""
    return quarantine(_m(spark, root).feed, TABLES)


def quarantine_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Damaged rows of both writers' feeds per sync batch and reason, with the batch's finish time."""
    m = _m(spark, root)
    bad = quarantine(m.feed.unionByName(m.table("raw_feed").select(m.feed.columns)), TABLES)
    counts = bad.groupBy("batch_id", "reason").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_lsn").alias("changes"))
    finished = m.table("sync_batches").select("batch_id", F.col("end_time").alias("finished_at"))
    return counts.join(finished, "batch_id", "left")


def late_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per sync batch, the business-table rows that its late-arriving changes restated.

    Every log is written with its arrivals first, as the three tables read them several times.
    """
    m, folder = _m(spark, root), run_folder(spark, "late_change_impact")
    batches, logs = late_changes.finished_batches(m.table("sync_batches")), {}
    for table, spec in TABLES.items():
        changes = m.changes(table).where(F.col(V.VERSION) > L0)
        arrived = late_changes.with_arrival(changes, batches, spec.key)
        snapshot = V.stamp_snapshot(m.snapshot(table), spec, L0).withColumn(late_changes.AT, F.lit(late_changes.FIRST).cast("long"))
        log = snapshot.select(arrived.columns).union(arrived)
        log.write.parquet(f"{folder}/{table}")
        logs[table] = spark.read.schema(log.schema).parquet(f"{folder}/{table}")
    return late_changes.late_change_impact(logs)


def gold_convergence(spark: SparkSession, root: str) -> DataFrame:
    """From which confirmed sync position on customer lifetime value stopped changing.

    Evaluating the view at every sync position would cost positions x data.
    Instead each customer's row is followed through its own events only: its
    customer versions, and the order versions that add or retract one of its
    orders.  Counts and sums are running totals of signed deltas; first and
    last order time are checked against the final value with running counts
    of orders at, before and after it, which retract exactly.  The view
    differs from its final state on [event, next event) whenever the row
    after an event differs from the final row, so the converged position is
    the least sync position at or after the end of the last such interval.
    """
    from tidemark.plans.business import customer_ltv_from

    m = _m(spark, root)
    final = customer_ltv_from(m).select(
        "customer_id",
        F.col("email").alias("f_email"),
        F.col("country").alias("f_country"),
        F.col("orders").alias("f_orders"),
        F.col("lifetime_value_cents").alias("f_value"),
        F.col("first_order_at").alias("f_first"),
        F.col("last_order_at").alias("f_last"),
    )

    orders = m.distinct_versions("orders").select(
        "order_id", V.VERSION, V.DELETED, "customer_id", "status", "order_total_cents", "created_at"
    )
    carried = [V.DELETED, "customer_id", "status", "order_total_cents", "created_at"]
    orders = V.neighbour_version(orders, "order_id", carried, "previous")

    def counts(deleted, status) -> Column:
        return (~deleted) & (status != F.lit("cancelled"))

    now = counts(F.col(V.DELETED), F.col("status"))
    before = F.col("prev_version").isNotNull() & counts(F.col(f"prev_{V.DELETED}"), F.col("prev_status"))
    deltas = orders.where(before).select(
        F.col("prev_customer_id").alias("customer_id"),
        V.VERSION,
        F.lit(-1).alias("sign"),
        F.col("prev_order_total_cents").cast("long").alias("total"),
        F.col("prev_created_at").alias("ts"),
    ).unionByName(
        orders.where(now).select(
            "customer_id",
            V.VERSION,
            F.lit(1).alias("sign"),
            F.col("order_total_cents").cast("long").alias("total"),
            F.col("created_at").alias("ts"),
        )
    )
    marks = deltas.join(final.select("customer_id", "f_first", "f_last"), "customer_id", "left")
    sign = F.col("sign").cast("long")

    def flag(cond) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), sign).otherwise(F.lit(0).cast("long"))

    order_events = marks.groupBy("customer_id", V.VERSION).agg(
        F.sum(sign).alias("d_n"),
        F.sum(sign * F.col("total")).alias("d_v"),
        F.sum(flag(F.col("ts") == F.col("f_first"))).alias("d_eq_first"),
        F.sum(flag(F.col("ts") < F.col("f_first"))).alias("d_before_first"),
        F.sum(flag(F.col("ts") == F.col("f_last"))).alias("d_eq_last"),
        F.sum(flag(F.col("ts") > F.col("f_last"))).alias("d_after_last"),
    )
    measures = ["d_n", "d_v", "d_eq_first", "d_before_first", "d_eq_last", "d_after_last"]
    customer_events = m.distinct_versions("customers").select(
        "customer_id",
        V.VERSION,
        F.struct((~F.col(V.DELETED)).alias("present"), "email", "country").alias("_cust"),
        *[F.lit(0).cast("long").alias(c) for c in measures],
    )
    events = (
        order_events.withColumn("_cust", F.lit(None).cast(customer_events.schema["_cust"].dataType))
        .unionByName(customer_events)
        .groupBy("customer_id", V.VERSION)
        .agg(*[F.sum(c).alias(c) for c in measures], F.max("_cust").alias("_own"))
    )
    events = V.running_totals(events, "customer_id", V.VERSION, measures)
    events = V.carry_last(events, "customer_id", V.VERSION, "_own", "_prior")
    events = V.neighbour_version(events, "customer_id", [], "next")

    state = F.coalesce(F.col("_own"), F.col("_prior"))
    present = F.coalesce(state["present"], F.lit(False))
    same_row = (
        present
        & state["email"].eqNullSafe(F.col("f_email"))
        & state["country"].eqNullSafe(F.col("f_country"))
        & (F.col("d_n_total") == F.col("f_orders"))
        & (F.col("d_v_total") == F.col("f_value"))
        & (
            (F.col("f_orders") == 0)
            | (
                (F.col("d_eq_first_total") > 0)
                & (F.col("d_before_first_total") == 0)
                & (F.col("d_eq_last_total") > 0)
                & (F.col("d_after_last_total") == 0)
            )
        )
    )
    compared = events.join(final, "customer_id", "left").withColumn(
        "_equal", F.when(F.col("f_orders").isNull(), ~present).otherwise(F.coalesce(same_row, F.lit(False)))
    )
    # A differing state lasts from its event until the customer's next one; a
    # differing last state never ends.  Customers of the final result are
    # absent before their first event.
    never = F.lit(2**61).cast("long")
    differing = compared.where(~F.col("_equal")).select(
        F.col(V.VERSION).alias("_from"), F.coalesce("next_version", never).alias("_until")
    )
    absent = (
        compared.where(F.col("f_orders").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(V.VERSION).alias("_until"))
        .select(F.lit(-1).cast("long").alias("_from"), "_until")
    )
    batches = spark.read.parquet(f"{root.rstrip('/')}/sync_batches.parquet")
    per_position = batches.groupBy("batch_end_lsn").agg(F.min("batch_id").alias("_batch"))
    # A difference shows only if a sync position lies within it: carry the
    # last position before each end, and compare it with the beginning.
    marks = per_position.select(
        F.lit(0).alias("_all"),
        (F.col("batch_end_lsn") * 2 + 1).alias("_at"),
        F.lit(None).cast("long").alias("_from"),
        F.col("batch_end_lsn").alias("_position"),
    )
    spans = differing.unionByName(absent).distinct().select(
        F.lit(0).alias("_all"), (F.col("_until") * 2).alias("_at"), "_from", F.lit(None).cast("long").alias("_position")
    )
    # Stored once: the steps below read it several times.
    folder = run_folder(spark, "gold_convergence")
    spans.unionByName(marks).write.parquet(folder)
    carried = V.carry_last(spark.read.parquet(folder), "_all", "_at", "_position", "_last")
    settle = carried.where(F.col("_last") >= F.col("_from")).agg(F.max("_last")).scalar()
    eligible = per_position.where(settle.isNull() | (F.col("batch_end_lsn") > settle))
    converged = eligible.agg(F.min_by(F.struct("batch_end_lsn", "_batch"), F.col("batch_end_lsn")).alias("c"))
    return converged.select(
        per_position.agg(F.count(F.lit(1))).scalar().cast("long").alias("positions"),
        F.col("c")["batch_end_lsn"].alias("converged_lsn"),
        F.col("c")["_batch"].alias("converged_batch_id"),
    )


def _ltv_at_sql(bound: str) -> str:
    return f"""
SELECT c.customer_id, c.email, c.country, count(o.order_id) AS n, coalesce(sum(o.order_total_cents), 0) AS v,
       min(o.created_at) AS f, max(o.created_at) AS l
FROM (SELECT * FROM cv WHERE _version <= {bound}
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _version DESC) = 1) c
LEFT JOIN (SELECT * FROM ov WHERE _version <= {bound}
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _version DESC) = 1) o
  ON o.customer_id = c.customer_id AND NOT o._is_deleted AND o.status <> 'cancelled'
WHERE NOT c._is_deleted
GROUP BY 1, 2, 3"""


GOLD_CONVERGENCE_SQL = f"""
WITH ov AS (SELECT order_id, customer_id, status, order_total_cents, created_at, _version, _is_deleted
            FROM ({version_log_sql('orders')})),
cv AS (SELECT customer_id, email, country, _version, _is_deleted FROM ({version_log_sql('customers')})),
pos AS (SELECT batch_end_lsn AS p, min(batch_id) AS b FROM sync_batches GROUP BY 1),
fin AS ({_ltv_at_sql('9223372036854775807')}),
at_p AS (SELECT p.p, x.* FROM pos p, LATERAL ({_ltv_at_sql('p.p')}) x),
bad AS (SELECT p.p FROM pos p WHERE
          EXISTS (SELECT customer_id, email, country, n, v, f, l FROM at_p WHERE at_p.p = p.p
                  EXCEPT SELECT * FROM fin)
          OR EXISTS (SELECT * FROM fin EXCEPT SELECT customer_id, email, country, n, v, f, l FROM at_p
                     WHERE at_p.p = p.p)),
conv AS (SELECT min(p) AS p FROM pos WHERE p > coalesce((SELECT max(p) FROM bad), -1))
SELECT CAST((SELECT count(*) FROM pos) AS BIGINT) AS positions, conv.p AS converged_lsn,
       (SELECT b FROM pos WHERE pos.p = conv.p) AS converged_batch_id
FROM conv
"""
