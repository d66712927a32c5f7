"""Business-table rows that late changes restated, without replaying every batch.

Row versions have two time axes: their log position, which decides the winner, and the
batch they arrived with.  Resolving a key along its arrivals gives the few periods during
which readers saw one state of it.  What a batch restated follows from the periods that
begin or end with its late changes, so the work grows with the changes, not with
batches times tables.

Arrivals are counted in half batches: batch ``b``'s late changes arrive at ``2 * b`` and its
others at ``2 * b + 1``, so that the late ones are seen on their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.scalar import line_cents, utc_date
from tidemark.operators import versions as V
from tidemark.operators.skew import spread_lookup

AT = "_at"
#: Arrival of the snapshot, before every batch.
FIRST = -1
#: Batches per group in which the greatest position is followed.
_RUN = 1 << 16


def finished_batches(sync_batches: DataFrame) -> DataFrame:
    """Finished batches, each with ``reached``: the greatest end position of earlier ones."""
    ends = sync_batches.where("end_time IS NOT NULL").groupBy("batch_id").agg(F.max("batch_end_lsn").alias("end"))
    ends = ends.withColumn("run", F.floor(F.col("batch_id") / _RUN))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    runs = ends.groupBy("run").agg(F.max("end").alias("end")).select("run", F.max("end").over(earlier(Window.orderBy("run"))).alias("before"))
    within = F.max("end").over(earlier(Window.partitionBy("run").orderBy("batch_id")))
    return ends.withColumn("within", within).join(runs, "run").select("batch_id", F.greatest("within", "before").alias("reached"))


def with_arrival(changes: DataFrame, batches: DataFrame, key: str) -> DataFrame:
    """Each change once, with its arrival; changes that no finished batch brought are left out."""
    late = F.coalesce(F.col(V.VERSION) < F.col("reached"), F.lit(False))
    known = V.distinct_versions(changes.join(batches, "batch_id"), key)
    return known.withColumn(AT, F.col("batch_id") * 2 + F.when(late, 0).otherwise(1)).drop("reached")


def is_late(at: str | Column) -> Column:
    """Whether an arrival is that of late changes."""
    at = F.col(at) if isinstance(at, str) else at
    return (at >= 0) & (at % 2 == 0)


def seen_states(log: DataFrame, key: str, values: dict[str, Column], counts: Column | None = None) -> DataFrame:
    """Periods during which readers saw other values of a key than before.

    Columns: the key, ``since`` and ``until`` (NULL: still), ``now`` and ``was``, which are NULL
    where there is no live row or ``counts`` is not true.  A version that arrives after a
    higher one is never seen.  A key has at most two rows per batch to put in order.
    """
    there = ~F.col(V.DELETED) if counts is None else ~F.col(V.DELETED) & F.coalesce(counts, F.lit(False))
    row = F.when(there, F.struct(*[c.alias(name) for name, c in values.items()]))
    last = log.select(key, AT, V.VERSION, row.alias("now")).groupBy(key, AT).agg(F.max(V.VERSION).alias("v"), F.max_by(F.struct("now"), V.VERSION).alias("s"))
    w = Window.partitionBy(key).orderBy(AT)
    best = F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1))
    seen = last.withColumn("best", best).where("best IS NULL OR v > best").select(key, F.col(AT).alias("since"), "s.now")
    w = Window.partitionBy(key).orderBy("since")
    other = seen.withColumn("was", F.lag("now").over(w)).where(~F.col("now").eqNullSafe(F.col("was")))
    return other.withColumn("until", F.lead("since").over(w))


def _open_at(at: str) -> Column:
    return (F.col("since") <= F.col(at)) & (F.col("until").isNull() | (F.col("until") > F.col(at)))


def _late(states: DataFrame) -> DataFrame:
    return states.where(is_late("since")).withColumnRenamed("since", AT).drop("until")


def _signed(states: DataFrame) -> DataFrame:
    """What late changes took away (``n`` = -1) and brought (``n`` = 1)."""
    sides = F.array(F.struct(F.lit(-1).alias("n"), F.col("was").alias("row")), F.struct(F.lit(1).alias("n"), F.col("now").alias("row")))
    return _late(states).select(AT, F.inline(sides)).where("row IS NOT NULL").select(AT, "n", "row.*")


def _counted(restated: list[DataFrame], name: str) -> DataFrame:
    rows = reduce(DataFrame.union, restated).distinct()
    return rows.groupBy(AT).agg(F.count(F.lit(1)).alias(name))


def restated_orders(orders: DataFrame, customers: DataFrame, order_items: DataFrame, payments: DataFrame) -> DataFrame:
    """Rows of the wide order table restated per arrival of late changes.

    Takes version logs with arrivals.  Its columns depend on the order, the sums of its lines
    and payments, and its customer, each of which is looked at on its own.
    """
    columns = ("customer_id", "status", "order_total_cents", "created_at", "updated_at")
    seen = seen_states(orders, "order_id", {c: F.col(c) for c in columns})
    live = seen.where("now IS NOT NULL").select("order_id", "since", "until", "now.customer_id")
    lines = seen_states(
        order_items, "order_item_id", {"order_id": F.col("order_id"), "units": F.col("quantity").cast("long"), "cents": line_cents("quantity", "unit_price_cents")}
    )
    paid = seen_states(payments, "payment_id", {"order_id": F.col("order_id"), "paid": F.col("amount_cents").cast("long")}, F.col("status") == "succeeded")
    parts = _signed(lines).withColumn("lines", F.lit(1)).unionByName(_signed(paid), allowMissingColumns=True)
    sums = ("lines", "units", "cents", "paid")
    moved = parts.groupBy("order_id", AT).agg(*[F.coalesce(F.sum(F.col(c) * F.col("n")), F.lit(0)).alias(c) for c in sums])
    moved = moved.where(" OR ".join(f"{c} <> 0" for c in sums)).select("order_id", AT)
    of_parts = live.join(moved, "order_id").where(_open_at(AT))

    # An absent customer shows as empty text, like one with empty columns.
    shown = lambda side: F.struct(*[F.coalesce(F.col(f"{side}.{c}"), F.lit("")).alias(c) for c in ("email", "country")])
    people = _late(seen_states(customers, "customer_id", {"email": F.col("email"), "country": F.col("country")}))
    people = people.where(shown("was") != shown("now")).select("customer_id", AT)
    of_people = spread_lookup(live, people, "customer_id", by="order_id").where(_open_at(AT))
    return _counted([f.select("order_id", AT) for f in (_late(seen), of_parts, of_people)], "orders_enriched_rows")


def restated_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows of customer lifetime value restated per arrival of late changes.

    Counts and sums differ by what the late changes took and brought.  Only where those
    cancel out are the first and last order looked up on both sides.
    """
    seen = seen_states(customers, "customer_id", {"email": F.col("email"), "country": F.col("country")})
    live = seen.where("now IS NOT NULL").select("customer_id", "since", "until")
    values = {"customer_id": F.col("customer_id"), "cents": F.col("order_total_cents").cast("long"), "created_at": F.col("created_at")}
    counted = seen_states(orders, "order_id", values, F.col("status") != "cancelled")
    moved = _signed(counted).groupBy("customer_id", AT).agg(F.sum("n").alias("n"), F.coalesce(F.sum(F.col("cents") * F.col("n")), F.lit(0)).alias("cents"))
    even = (F.col("n") == 0) & (F.col("cents") == 0)
    held = counted.where("now IS NOT NULL").select("now.customer_id", "now.created_at", "since", "until", "order_id")
    both = spread_lookup(held, moved.where(even).select("customer_id", AT, (F.col(AT) - 1).alias("_before")), "customer_id", by="order_id")
    ends = [f(F.when(_open_at(side), F.col("created_at"))).alias(f"{name}{side}") for side in ("_before", AT) for name, f in (("first", F.min), ("last", F.max))]
    swapped = both.groupBy("customer_id", AT).agg(*ends).where(f"NOT (first_before <=> first{AT} AND last_before <=> last{AT})")
    of_orders = moved.where(~even).select("customer_id", AT).union(swapped.select("customer_id", AT))
    return _counted([_late(seen).select("customer_id", AT), live.join(of_orders, "customer_id").where(_open_at(AT)).select("customer_id", AT)], "customer_ltv_rows")


def restated_revenue(order_items: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Rows of daily revenue per category restated per arrival of late changes.

    Finds the orders that late changes touched and compares what these contribute to each day
    and category with what they did before; all others cancel out.
    """
    alive = lambda states: states.where("now IS NOT NULL").select(states.columns[0], "since", "until", "now.*")
    days = seen_states(orders, "order_id", {"day": utc_date("created_at")}, F.col("status") != "cancelled")
    columns = {"order_id": F.col("order_id"), "product_id": F.col("product_id"), "units": F.col("quantity").cast("long"), "cents": line_cents("quantity", "unit_price_cents")}
    lines = seen_states(order_items, "order_item_id", columns)
    held = alive(lines)

    # A product's category name holds while both the product and the category do.
    named = alive(seen_states(categories, "category_id", {"category": F.col("name")}))
    sorts = alive(seen_states(products, "product_id", {"category_id": F.col("category_id")}))
    named = named.withColumnsRenamed({"since": "_from", "until": "_to"})
    since, until = F.greatest("since", "_from"), F.least("until", "_to")
    names = sorts.join(named, "category_id").select("product_id", "category", since.alias("_from"), until.alias("_to")).where("_to IS NULL OR _from < _to")
    edges = names.select("product_id", F.explode(F.array("_from", "_to")).alias(AT)).where(is_late(AT)).distinct()

    touched = reduce(
        DataFrame.union,
        [
            _late(days).select("order_id", AT),
            _signed(lines).select("order_id", AT),
            spread_lookup(held, edges, "product_id", by="order_id").where(_open_at(AT)).select("order_id", AT),
        ],
    ).distinct()
    sides = F.array(F.struct(F.lit(-1).alias("n"), (F.col(AT) - 1).alias("_side")), F.struct(F.lit(1).alias("n"), F.col(AT).alias("_side")))
    compared = touched.select("order_id", AT, F.inline(sides))
    dated = compared.join(alive(days), "order_id").where(_open_at("_side")).drop("since", "until")
    sold = dated.join(held, "order_id").where(_open_at("_side")).drop("since", "until")
    priced = spread_lookup(sold, names, "product_id", by="order_id").where("_from <= _side AND (_to IS NULL OR _side < _to)")
    per_order = priced.groupBy(AT, "day", "category", "order_id", "n").agg(F.sum("units").alias("units"), F.sum("cents").alias("cents"))
    sums = [F.sum("n").alias("orders"), *[F.coalesce(F.sum(F.col(c) * F.col("n")), F.lit(0)).alias(c) for c in ("units", "cents")]]
    moved = per_order.groupBy(AT, "day", "category").agg(*sums).where("orders <> 0 OR units <> 0 OR cents <> 0")
    return _counted([moved.select(AT, "day", "category")], "daily_revenue_rows")


def late_change_impact(logs: dict[str, DataFrame]) -> DataFrame:
    """Per batch with late changes: their number, and the rows of each business table they restated.

    ``logs`` has the six tables' versions with arrivals; see :func:`with_arrival`.
    """
    late = [log.where(is_late(AT)).select(AT) for log in logs.values()]
    counts = reduce(DataFrame.union, late).groupBy(AT).agg(F.count(F.lit(1)).alias("late_changes"))
    restated = [
        restated_orders(logs["orders"], logs["customers"], logs["order_items"], logs["payments"]),
        restated_customers(logs["customers"], logs["orders"]),
        restated_revenue(logs["order_items"], logs["orders"], logs["products"], logs["categories"]),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [counts, *restated])
    names = ("late_changes", "orders_enriched_rows", "customer_ltv_rows", "daily_revenue_rows")
    summed = rows.groupBy(AT).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in names])
    return summed.select((F.col(AT) / 2).cast("long").alias("batch_id"), *names)
