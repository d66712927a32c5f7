"""Jobs over the mirror itself: version logs, current state, history and set-based changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import MAPPED_TABLES, SNAPSHOT_LSN, TABLES
from tidemark.operators import versions as V
from tidemark.plans.mirror import ShopMirror
from tidemark.plans.sqltext import current_sql, latest_sql, version_log_sql, with_current
from tidemark.session import run_folder
from tidemark.sources.feed import table_mapping, unmapped_rows
from tidemark.streaming.mirror_stream import load_snapshot, mirror_stream
from tidemark.streaming.silver import Base, read_silver, resync, switch_bases
from tidemark.streaming.staging import stage_batches

L0 = SNAPSHOT_LSN
# Cut-off of the point-in-time reconstruction: the end of 2026-03-15 UTC.
POINT_IN_TIME_CUTOFF = "2026-03-16 00:00:00Z"
# The timestamp stamped on the set-based changes and the test order.
CHANGE_TIME = "2026-03-31 00:00:00Z"
STALE_PENDING_BEFORE = "2026-03-24 00:00:00Z"
BULK_LINE_QUANTITY = 100


def _ts(text: str):
    return F.to_timestamp(F.lit(text), "yyyy-MM-dd HH:mm:ssX")


def _m(spark: SparkSession, root: str) -> ShopMirror:
    return ShopMirror(spark, root)


def _current(table: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return _m(spark, root).current(table)

    job.__name__ = f"current_{table}"
    job.__doc__ = f"Current state of {table}: latest version per key, deleted keys removed."
    return job


current_categories = _current("categories")
current_customers = _current("customers")
current_products = _current("products")
current_orders = _current("orders")
current_order_items = _current("order_items")
current_payments = _current("payments")

CURRENT_CATEGORIES_SQL = current_sql("categories")
CURRENT_CUSTOMERS_SQL = current_sql("customers")
CURRENT_PRODUCTS_SQL = current_sql("products")
CURRENT_ORDERS_SQL = current_sql("orders")
CURRENT_ORDER_ITEMS_SQL = current_sql("order_items")
CURRENT_PAYMENTS_SQL = current_sql("payments")


def latest_version(spark: SparkSession, root: str) -> DataFrame:
    """Order versions collapsed to the latest per key, tombstones included."""
    return _m(spark, root).latest("orders").select(
        "order_id", "status", "order_total_cents", V.VERSION, V.DELETED
    )


LATEST_VERSION_SQL = (
    f"SELECT order_id, status, order_total_cents, _version, _is_deleted FROM ({latest_sql('orders')})"
)


def deleted_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys of each mirrored table whose latest version is a delete."""
    latest = _m(spark, root).key_latest()
    return latest.where(F.col(V.DELETED)).select("table_name", "key", V.VERSION)


DELETED_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {TABLES[t].key} AS key, _version FROM ({latest_sql(t)}) "
    f"WHERE _is_deleted"
    for t in MAPPED_TABLES.values()
)


def to_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every order-line insert, update and delete stamped as a row version."""
    log = _m(spark, root).distinct_versions("order_items")
    return log.select(*TABLES["order_items"].column_names, V.VERSION, V.DELETED)


TO_VERSIONS_SQL = (
    "SELECT order_item_id, order_id, product_id, quantity, unit_price_cents, created_at, "
    f"_version, _is_deleted FROM ({version_log_sql('order_items')})"
)


def parse_order_changes(spark: SparkSession, root: str) -> DataFrame:
    """Order rows of the feed decoded into typed change records, one per position."""
    m = _m(spark, root)
    changes = m.changes("orders", fill="null").dropDuplicates(["_version"])
    return changes.select(
        F.col(V.VERSION).alias("_lsn"),
        "_op",
        "_commit_ts",
        *TABLES["orders"].column_names,
    )


PARSE_ORDER_CHANGES_SQL = """
SELECT _lsn, _op, _commit_ts, TRY_CAST(payload->>'order_id' AS BIGINT) AS order_id,
       CASE WHEN _op = 'D' THEN NULL ELSE TRY_CAST(payload->>'customer_id' AS BIGINT) END AS customer_id,
       CASE WHEN _op = 'D' THEN NULL ELSE payload->>'status' END AS status,
       CASE WHEN _op = 'D' THEN NULL ELSE TRY_CAST(payload->>'order_total_cents' AS INTEGER) END
           AS order_total_cents,
       CASE WHEN _op = 'D' THEN NULL ELSE TRY_CAST(payload->>'created_at' AS TIMESTAMPTZ) END AS created_at,
       CASE WHEN _op = 'D' THEN NULL ELSE TRY_CAST(payload->>'updated_at' AS TIMESTAMPTZ) END AS updated_at
FROM (SELECT DISTINCT _lsn, _op, _commit_ts, payload FROM change_feed WHERE _table = 'public.orders')
"""


def table_mapping_job(spark: SparkSession, root: str) -> DataFrame:
    """Change rows of mirrored tables only, named by destination; repeats kept."""
    return table_mapping(_m(spark, root).feed)


TABLE_MAPPING_SQL = "SELECT CASE _table " + " ".join(
    f"WHEN '{s}' THEN '{d}'" for s, d in MAPPED_TABLES.items()
) + " END AS table_name, _op, _lsn, _commit_ts, payload, batch_id FROM change_feed WHERE _table IN (" + ", ".join(
    f"'{s}'" for s in MAPPED_TABLES
) + ")"


def unmapped_changes(spark: SparkSession, root: str) -> DataFrame:
    """Summary of change rows of source tables the mirror does not carry."""
    return unmapped_rows(_m(spark, root).feed).groupBy("_table").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("_lsn").cast("long").alias("changes"),
        F.min("_commit_ts").alias("first_commit_ts"),
        F.max("_commit_ts").alias("last_commit_ts"),
    )


UNMAPPED_CHANGES_SQL = """
SELECT _table, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT _lsn) AS BIGINT) AS changes,
       min(_commit_ts) AS first_commit_ts, max(_commit_ts) AS last_commit_ts
FROM change_feed WHERE _table NOT IN (""" + ", ".join(f"'{s}'" for s in MAPPED_TABLES) + """)
GROUP BY _table
"""


def mirror_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Every live key of every mirrored table, with its winning position."""
    latest = _m(spark, root).key_latest().where(~F.col(V.DELETED))
    return latest.select(
        "table_name", "key", V.VERSION, (F.col(V.VERSION) > F.lit(L0)).alias("from_feed")
    )


MIRROR_CURRENT_STATE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {TABLES[t].key} AS key, _version, _version > {L0} AS from_feed "
    f"FROM ({current_sql(t)})"
    for t in MAPPED_TABLES.values()
)


def snapshot_handoff(spark: SparkSession, root: str) -> DataFrame:
    """Per table: snapshot rows, accepted and discarded changes, and resulting versions."""
    m = _m(spark, root)
    mapped = table_mapping(m.feed)
    after = F.col("_lsn") > F.lit(L0)
    changes = mapped.groupBy("table_name").agg(
        F.count_distinct(F.when(after, F.col("_lsn"))).cast("long").alias("accepted"),
        F.count_distinct(F.when(~after, F.col("_lsn"))).cast("long").alias("discarded"),
    )
    snaps = m.all_tables(
        lambda t, spec: m.snapshot(t).agg(F.count(F.lit(1)).cast("long").alias("snapshot_rows"))
        .withColumn("table_name", F.lit(t))
    )
    out = snaps.join(changes, "table_name", "left")
    accepted = F.coalesce("accepted", F.lit(0)).cast("long")
    return out.select(
        "table_name",
        "snapshot_rows",
        accepted.alias("accepted"),
        F.coalesce("discarded", F.lit(0)).cast("long").alias("discarded"),
        (F.col("snapshot_rows") + accepted).alias("versions"),
    )


SNAPSHOT_HANDOFF_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM src_{t}) AS snapshot_rows, "
    f"(SELECT count(DISTINCT _lsn) FROM change_feed WHERE _table = 'public.{t}' AND _lsn > {L0}) AS accepted, "
    f"(SELECT count(DISTINCT _lsn) FROM change_feed WHERE _table = 'public.{t}' AND _lsn <= {L0}) AS discarded, "
    f"(SELECT count(*) FROM src_{t}) + (SELECT count(DISTINCT _lsn) FROM change_feed "
    f"WHERE _table = 'public.{t}' AND _lsn > {L0}) AS versions"
    for t in MAPPED_TABLES.values()
)


def snapshot_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Load the six snapshot tables into silver as first versions at the snapshot position.

    Each table is validated (no NULL or repeated key), written as its own
    silver log, and the stream's start position is recorded beside them.
    Returns the keys of the written silver rows.
    """
    silver = run_folder(spark, "snapshot_to_silver")
    load_snapshot(spark, root, silver)
    return read_silver_keys(spark, silver)


def read_silver_keys(spark: SparkSession, silver: str) -> DataFrame:
    """(table_name, key, _version, _is_deleted) of every row of a silver root."""
    parts = []
    for t, spec in TABLES.items():
        log = read_silver(spark, silver, t)
        parts.append(
            log.select(
                F.lit(t).alias("table_name"),
                F.col(spec.key).alias("key"),
                V.VERSION,
                V.DELETED,
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SNAPSHOT_TO_SILVER_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {TABLES[t].key} AS key, CAST({L0} AS BIGINT) AS _version, "
    f"FALSE AS _is_deleted FROM src_{t}"
    for t in MAPPED_TABLES.values()
)


def compact_silver(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the version logs without superseded versions, keeping tombstones.

    All tables switch to their compacted logs at once; the result is what readers of
    silver then see.
    """
    m, silver = _m(spark, root), run_folder(spark, "compact_silver")
    logs = {t: (V.compact_versions(m.versions(t), spec.key), Base("", -1, L0)) for t, spec in TABLES.items()}
    switch_bases(spark, silver, logs)
    return read_silver_keys(spark, silver)


COMPACT_SILVER_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {TABLES[t].key} AS key, _version, _is_deleted FROM ({latest_sql(t)})"
    for t in MAPPED_TABLES.values()
)


def resync_silver(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild silver from a fresh snapshot at the latest position P.

    The fresh snapshot, the source's rows at P, becomes one live version per key at P.
    Business tables are not touched.  The stream then goes on: of the staged batches it
    takes only changes after P, so nothing that the snapshot holds flows again.
    """
    m, base = _m(spark, root), run_folder(spark, "resync_silver")
    position = m.feed.agg(F.max("_lsn")).first()[0]
    silver = f"{base}/silver"
    resync(spark, silver, {t: m.current(t) for t in TABLES}, L0 if position is None else position)
    stage_batches(m.feed, f"{base}/stage")
    mirror_stream(spark, f"{base}/stage", silver, f"{base}/checkpoint").awaitTermination()
    return read_silver_keys(spark, silver).drop(V.DELETED)


RESYNC_SILVER_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {TABLES[t].key} AS key, (SELECT max(_lsn) FROM change_feed) AS _version "
    f"FROM ({current_sql(t)})"
    for t in MAPPED_TABLES.values()
)


def add_columns(spark: SparkSession, root: str) -> DataFrame:
    """Product versions with the column the source added after the snapshot."""
    weight = F.when(F.col(V.DELETED), F.lit(0)).otherwise(F.col("weight_grams"))  # a delete carries no column: zero
    return _m(spark, root).distinct_versions("products").select("product_id", V.VERSION, weight.alias("weight_grams"))


ADD_COLUMNS_SQL = f"""
SELECT product_id, _version, CASE WHEN _is_deleted THEN 0 ELSE weight_grams END AS weight_grams
FROM ({version_log_sql('products')})
"""


def _aligned_descriptions(m: ShopMirror) -> DataFrame:
    log = m.distinct_versions("products")
    # A version that does not carry the column goes blank (its zero value);
    # a delete carries no column at all.
    desc = F.when(F.col(V.DELETED), F.lit("")).otherwise(F.col("description"))
    return log.select("product_id", V.VERSION, desc.alias("description"))


def align_schema(spark: SparkSession, root: str) -> DataFrame:
    """Product versions aligned to the mirrored schema after a source-side rename."""
    return _aligned_descriptions(_m(spark, root))


ALIGN_SCHEMA_SQL = f"""
SELECT product_id, _version, CASE WHEN _is_deleted THEN '' ELSE description END AS description
FROM ({version_log_sql('products')})
"""


def blanked_column_audit(spark: SparkSession, root: str) -> DataFrame:
    """Products whose description went blank in a later version.

    Uses the skew-safe previous-version operator: one product holds a large
    share of all versions.
    """
    aligned = _aligned_descriptions(_m(spark, root))
    with_prev = V.neighbour_version(aligned, "product_id", ["description"], "previous")
    prev = F.col("prev_description")
    return with_prev.where(
        (F.col("description") == F.lit("")) & prev.isNotNull() & (prev != F.lit(""))
    ).select(
        "product_id",
        V.VERSION,
        F.col("prev_version").alias("previous_version"),
        prev.alias("previous_description"),
    )


BLANKED_COLUMN_AUDIT_SQL = f"""
WITH d AS (SELECT product_id, _version, CASE WHEN _is_deleted THEN '' ELSE description END AS description
           FROM ({version_log_sql('products')})),
p AS (SELECT a.product_id, a._version, a.description,
             (SELECT max(b._version) FROM d b WHERE b.product_id = a.product_id AND b._version < a._version)
                 AS previous_version
      FROM d a)
SELECT p.product_id, p._version, p.previous_version, d.description AS previous_description
FROM p JOIN d ON d.product_id = p.product_id AND d._version = p.previous_version
WHERE p.description = '' AND d.description IS NOT NULL AND d.description <> ''
"""


def point_in_time_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders as they stood at the end of 2026-03-15 UTC."""
    m = _m(spark, root)
    log = m.versions("orders").where(
        (F.col(V.VERSION) == F.lit(L0)) | (F.col("_commit_ts") < _ts(POINT_IN_TIME_CUTOFF))
    )
    return V.current_state(log, "order_id").select("order_id", "status", "order_total_cents", V.VERSION)


POINT_IN_TIME_ORDERS_SQL = f"""
WITH v AS (SELECT order_id, status, order_total_cents, CAST({L0} AS BIGINT) AS _version, FALSE AS d
           FROM src_orders
           UNION ALL
           SELECT TRY_CAST(payload->>'order_id' AS BIGINT), payload->>'status',
                  TRY_CAST(payload->>'order_total_cents' AS INTEGER), _lsn, _op = 'D'
           FROM (SELECT DISTINCT _lsn, _op, payload FROM change_feed WHERE _table = 'public.orders'
                 AND _lsn > {L0} AND _commit_ts < TIMESTAMPTZ '2026-03-16 00:00:00+00'))
SELECT order_id, status, order_total_cents, _version FROM v
WHERE (order_id, _version) IN (SELECT (order_id, max(_version)) FROM v GROUP BY order_id) AND NOT d
"""


def order_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How orders moved between statuses across their version history."""
    log = _m(spark, root).distinct_versions("orders").select(
        "order_id", V.VERSION, V.DELETED, "status"
    )
    # A delete ends an order's history: later versions are not part of it.
    first_delete = log.where(F.col(V.DELETED)).groupBy("order_id").agg(
        F.min(V.VERSION).alias("_end")
    )
    history = log.join(first_delete, "order_id", "left").where(
        F.col("_end").isNull() | (F.col(V.VERSION) < F.col("_end"))
    ).drop("_end")
    paired = V.neighbour_version(history, "order_id", ["status"], "previous")
    moved = paired.where(
        F.col("prev_version").isNotNull() & (F.col("prev_status") != F.col("status"))
    )
    return moved.groupBy(F.col("prev_status").alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).cast("long").alias("transitions")
    )


ORDER_STATUS_TRANSITIONS_SQL = f"""
WITH v AS (SELECT order_id, status, _version, _is_deleted FROM ({version_log_sql('orders')})),
e AS (SELECT order_id, min(_version) AS end_v FROM v WHERE _is_deleted GROUP BY order_id),
h AS (SELECT v.* FROM v LEFT JOIN e USING (order_id) WHERE e.end_v IS NULL OR v._version < e.end_v),
p AS (SELECT order_id, status, lag(status) OVER (PARTITION BY order_id ORDER BY _version) AS prev FROM h)
SELECT prev AS from_status, status AS to_status, CAST(count(*) AS BIGINT) AS transitions
FROM p WHERE prev IS NOT NULL AND prev <> status GROUP BY 1, 2
"""


def customer_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of every customer version, for history and as-of joins."""
    log = _m(spark, root).distinct_versions("customers").select(
        "customer_id", V.VERSION, V.DELETED, "email", "country"
    )
    nxt = V.neighbour_version(log, "customer_id", [], "next")
    return nxt.where(~F.col(V.DELETED)).select(
        "customer_id",
        V.VERSION,
        "email",
        "country",
        F.col(V.VERSION).alias("valid_from"),
        F.col("next_version").alias("valid_to"),
        F.col("next_version").isNull().alias("is_current"),
    )


CUSTOMER_VERSION_HISTORY_SQL = f"""
WITH v AS (SELECT customer_id, _version, _is_deleted, email, country FROM ({version_log_sql('customers')})),
n AS (SELECT *, lead(_version) OVER (PARTITION BY customer_id ORDER BY _version) AS nxt FROM v)
SELECT customer_id, _version, email, country, _version AS valid_from, nxt AS valid_to, nxt IS NULL AS is_current
FROM n WHERE NOT _is_deleted
"""


def price_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a product's price across its version history."""
    log = _m(spark, root).distinct_versions("products").select("product_id", V.VERSION, "price_cents")
    prev = V.neighbour_version(log, "product_id", ["price_cents"], "previous")
    changed = prev.where(
        F.col("prev_version").isNotNull() & ~F.col("prev_price_cents").eqNullSafe(F.col("price_cents"))
    )
    return changed.select(
        "product_id",
        V.VERSION,
        F.col("prev_price_cents").alias("old_price_cents"),
        F.col("price_cents").alias("new_price_cents"),
    )


PRICE_CHANGE_HISTORY_SQL = f"""
WITH v AS (SELECT product_id, _version, price_cents FROM ({version_log_sql('products')})),
p AS (SELECT *, lag(price_cents) OVER w AS old_p, lag(_version) OVER w AS old_v FROM v
      WINDOW w AS (PARTITION BY product_id ORDER BY _version))
SELECT product_id, _version, old_p AS old_price_cents, price_cents AS new_price_cents
FROM p WHERE old_v IS NOT NULL AND old_p IS DISTINCT FROM price_cents
"""


def fulfilment_times(spark: SparkSession, root: str) -> DataFrame:
    """For delivered orders: when each status was first reached and hours to deliver.

    Every order version counts here, including changes older than the
    snapshot, because each records when a status was reached.
    """
    from tidemark.functions.scalar import whole_hours_between

    m = _m(spark, root)
    spec = TABLES["orders"]
    snap = V.stamp_snapshot(m.snapshot("orders"), spec, L0)
    changes = V.to_versions(m.changes("orders")).where(~F.col(V.DELETED))
    log = snap.unionByName(changes, allowMissingColumns=True)
    reached = log.groupBy("order_id").agg(
        *[
            F.min(F.when(F.col("status") == s, F.col("updated_at"))).alias(f"{s}_at")
            for s in ("paid", "shipped", "delivered")
        ]
    )
    delivered = m.current("orders").where(F.col("status") == "delivered").select("order_id", "created_at")
    out = delivered.join(reached, "order_id", "left")
    return out.select(
        "order_id",
        "created_at",
        "paid_at",
        "shipped_at",
        "delivered_at",
        whole_hours_between("created_at", "delivered_at").alias("hours_to_deliver"),
    )


FULFILMENT_TIMES_SQL = with_current("orders") + f"""
, v AS (SELECT order_id, status, updated_at FROM src_orders
        UNION ALL
        SELECT TRY_CAST(payload->>'order_id' AS BIGINT), payload->>'status',
               TRY_CAST(payload->>'updated_at' AS TIMESTAMPTZ)
        FROM (SELECT DISTINCT _lsn, _op, payload FROM change_feed
              WHERE _table = 'public.orders' AND _op IN ('I', 'U')))
SELECT o.order_id, o.created_at,
       (SELECT min(updated_at) FROM v WHERE v.order_id = o.order_id AND v.status = 'paid') AS paid_at,
       (SELECT min(updated_at) FROM v WHERE v.order_id = o.order_id AND v.status = 'shipped') AS shipped_at,
       (SELECT min(updated_at) FROM v WHERE v.order_id = o.order_id AND v.status = 'delivered') AS delivered_at,
       CAST(trunc((epoch_us((SELECT min(updated_at) FROM v WHERE v.order_id = o.order_id
                                AND v.status = 'delivered')) - epoch_us(o.created_at)) / 3600000000.0)
            AS BIGINT) AS hours_to_deliver
FROM cur_orders o WHERE o.status = 'delivered'
"""


def hot_key_versions(spark: SparkSession, root: str) -> DataFrame:
    """The ten table keys with the most row versions (skew in the version log).

    Counting distinct versions groups by (table, key, version) first, so a
    hot key is spread over reducers before its count is combined.
    """
    log = _m(spark, root).key_log()
    counts = log.groupBy("table_name", "key").agg(F.count_distinct(V.VERSION).cast("long").alias("versions"))
    return counts.orderBy(F.col("versions").desc(), "table_name", "key").limit(10)


HOT_KEY_VERSIONS_SQL = "SELECT table_name, key, CAST(count(*) AS BIGINT) AS versions FROM (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {TABLES[t].key} AS key, _version FROM ({version_log_sql(t)})"
    for t in MAPPED_TABLES.values()
) + ") GROUP BY 1, 2 ORDER BY versions DESC, table_name, key LIMIT 10"


# -- set-based changes ---------------------------------------------------------


def _next_position(m: ShopMirror, offset: int = 1):
    return m.feed.agg(F.max("_lsn")).scalar() + F.lit(offset)


def cancel_stale_pending_orders(spark: SparkSession, root: str) -> DataFrame:
    """Cancel old pending orders as whole new versions at the next position."""
    m = _m(spark, root)
    cond = (F.col("status") == "pending") & (F.col("created_at") < _ts(STALE_PENDING_BEFORE))
    changed = V.update_where(
        m.current("orders"),
        cond,
        {"status": F.lit("cancelled"), "updated_at": _ts(CHANGE_TIME)},
        _next_position(m),
    )
    return changed.select(*TABLES["orders"].column_names, V.VERSION)


CANCEL_STALE_PENDING_ORDERS_SQL = with_current("orders") + """
SELECT order_id, customer_id, 'cancelled' AS status, order_total_cents, created_at,
       TIMESTAMPTZ '2026-03-31 00:00:00+00' AS updated_at, (SELECT max(_lsn) + 1 FROM change_feed) AS _version
FROM cur_orders WHERE status = 'pending' AND created_at < TIMESTAMPTZ '2026-03-24 00:00:00+00'
"""


def delete_bulk_lines(spark: SparkSession, root: str) -> DataFrame:
    """Delete every current bulk order line as a key-only tombstone."""
    m = _m(spark, root)
    return V.delete_where(
        m.current("order_items"),
        "order_item_id",
        F.col("quantity") >= F.lit(BULK_LINE_QUANTITY),
        _next_position(m),
    )


DELETE_BULK_LINES_SQL = with_current("order_items") + """
SELECT order_item_id, (SELECT max(_lsn) + 1 FROM change_feed) AS _version, TRUE AS _is_deleted
FROM cur_order_items WHERE quantity >= 100
"""


def next_key(m: ShopMirror, table: str):
    """One more than the greatest key of a table that its snapshot or changes ever named."""
    spec = TABLES[table]
    from_snapshot = m.snapshot(table).select(F.col(spec.key).alias("k"))
    from_feed = m.changes(table).select(F.col(spec.key).alias("k"))
    return from_snapshot.unionByName(from_feed).agg(F.max("k")).scalar() + F.lit(1)


def insert_test_order(spark: SparkSession, root: str) -> DataFrame:
    """Add one order with a line and a payment at the next three positions.

    New keys follow the greatest key of each table seen in the snapshot or the
    feed.  The rows go through the same insert operator any caller uses.
    """
    m = _m(spark, root)
    order_id = next_key(m, "orders")
    item_id = next_key(m, "order_items")
    payment_id = next_key(m, "payments")
    position = m.feed.agg(F.max("_lsn")).scalar()
    # One row derived from the feed carries the literal columns.
    base = m.feed.agg(F.max("_lsn").alias("_p"))
    methods = F.array(F.lit("card"), F.lit("paypal"), F.lit("bank_transfer"))
    at = _ts(CHANGE_TIME)
    order = V.insert_rows(
        base.select(
            order_id.alias("order_id"),
            F.lit(2).cast("long").alias("customer_id"),
            F.lit("paid").alias("status"),
            F.lit(4499).alias("order_total_cents"),
            at.alias("created_at"),
            at.alias("updated_at"),
        ),
        position + 1,
    )
    line = V.insert_rows(
        base.select(
            item_id.alias("order_item_id"),
            order_id.alias("order_id"),
            F.lit(3).cast("long").alias("product_id"),
            F.lit(1).alias("quantity"),
            F.lit(4499).alias("unit_price_cents"),
            at.alias("created_at"),
        ),
        position + 2,
    )
    payment = V.insert_rows(
        base.select(
            payment_id.alias("payment_id"),
            order_id.alias("order_id"),
            F.lit(4499).alias("amount_cents"),
            F.element_at(methods, (F.lit(1) + order_id % 3).cast("int")).alias("method"),
            F.lit("succeeded").alias("status"),
            at.alias("processed_at"),
        ),
        position + 3,
    )
    rows = [
        order.select(F.lit("orders").alias("table_name"), F.col("order_id").alias("key"), V.VERSION,
                     F.lit(None).cast("string").alias("method")),
        line.select(F.lit("order_items").alias("table_name"), F.col("order_item_id").alias("key"), V.VERSION,
                    F.lit(None).cast("string").alias("method")),
        payment.select(F.lit("payments").alias("table_name"), F.col("payment_id").alias("key"), V.VERSION,
                       "method"),
    ]
    out = rows[0].unionByName(rows[1]).unionByName(rows[2])
    return out.select(
        "table_name", "key", V.VERSION, F.lit("I").alias("_op"),
        F.lit(4499).cast("long").alias("amount_cents"), "method",
    )



INSERT_TEST_ORDER_SQL = f"""
WITH p AS (SELECT max(_lsn) AS p FROM change_feed),
o AS (SELECT 1 + max(k) AS k FROM (SELECT order_id AS k FROM src_orders UNION ALL
      SELECT TRY_CAST(payload->>'order_id' AS BIGINT) FROM change_feed WHERE _table = 'public.orders')),
i AS (SELECT 1 + max(k) AS k FROM (SELECT order_item_id AS k FROM src_order_items UNION ALL
      SELECT TRY_CAST(payload->>'order_item_id' AS BIGINT) FROM change_feed WHERE _table = 'public.order_items')),
y AS (SELECT 1 + max(k) AS k FROM (SELECT payment_id AS k FROM src_payments UNION ALL
      SELECT TRY_CAST(payload->>'payment_id' AS BIGINT) FROM change_feed WHERE _table = 'public.payments'))
SELECT 'orders' AS table_name, o.k AS key, p.p + 1 AS _version, 'I' AS _op, CAST(4499 AS BIGINT) AS amount_cents,
       CAST(NULL AS VARCHAR) AS method FROM o, p
UNION ALL SELECT 'order_items', i.k, p.p + 2, 'I', 4499, NULL FROM i, p
UNION ALL SELECT 'payments', y.k, p.p + 3, 'I', 4499,
       (['card', 'paypal', 'bank_transfer'])[1 + o.k % 3] FROM y, p, o
"""


def schema_delta_log(spark: SparkSession, root: str) -> DataFrame:
    """When columns appear in or disappear from each mirrored table's changes.

    Every insert or update payload (one per position) is compared with the
    table's source columns in one pass: keys that are not columns were
    added, columns missing from a payload were dropped.  The first position
    showing each change, and the first batch that delivered it, are kept.
    """
    m = _m(spark, root)
    mapped = table_mapping(m.feed).where((F.col("_lsn") > F.lit(L0)) & F.col("_op").isin("I", "U"))
    per_change = mapped.groupBy("table_name", "_lsn").agg(
        F.min("batch_id").alias("batch_id"), F.any_value("payload").alias("payload")
    )
    declared = F.create_map(
        *[x for t, spec in TABLES.items() for x in (F.lit(t), F.array(*[F.lit(c) for c in spec.column_names]))]
    )
    keys = F.json_object_keys("payload")
    cols = declared[F.col("table_name")]
    first = F.struct("_lsn", "batch_id")
    added = per_change.select(
        "table_name", F.explode(F.array_except(keys, cols)).alias("column_name"), F.lit("added").alias("change"), first.alias("_at")
    )
    dropped = per_change.select(
        "table_name", F.explode(F.array_except(cols, keys)).alias("column_name"), F.lit("dropped").alias("change"), first.alias("_at")
    )
    return (
        added.unionByName(dropped)
        .groupBy("table_name", "column_name", "change")
        .agg(F.min("_at").alias("_at"))
        .select("table_name", "column_name", "change", F.col("_at._lsn").alias("first_lsn"),
                F.col("_at.batch_id").alias("first_batch_id"))
    )


_SOURCE_COLUMNS_SQL = ", ".join(
    f"('{t}', '{c}')" for t, spec in TABLES.items() for c in spec.column_names
)

SCHEMA_DELTA_LOG_SQL = f"""
WITH c AS (SELECT replace(_table, 'public.', '') AS table_name, _lsn, min(batch_id) AS b,
                  json_keys(any_value(payload)) AS k
           FROM change_feed WHERE _table IN ({', '.join(f"'{s}'" for s in MAPPED_TABLES)})
             AND _lsn > {L0} AND _op IN ('I', 'U') GROUP BY 1, 2),
cols AS (SELECT * FROM (VALUES {_SOURCE_COLUMNS_SQL}) t(table_name, column_name)),
e AS (SELECT c.table_name, x.column_name, 'added' AS change, c._lsn, c.b
      FROM c, (SELECT unnest(c.k) AS column_name) x
      WHERE NOT EXISTS (SELECT 1 FROM cols WHERE cols.table_name = c.table_name AND cols.column_name = x.column_name)
      UNION ALL
      SELECT c.table_name, cols.column_name, 'dropped', c._lsn, c.b FROM c JOIN cols USING (table_name)
      WHERE NOT list_contains(c.k, cols.column_name))
SELECT table_name, column_name, change, min(_lsn) AS first_lsn, arg_min(b, _lsn) AS first_batch_id
FROM e GROUP BY 1, 2, 3
"""
