"""Jobs that run the mirror stream, stage and load batches, and publish gold.

Each job works in a fresh folder under the session's shared checkpoint root
(``spark.checkpoint.dir``) and returns a DataFrame read back from what it
wrote, so the result shows what readers of the mirror would see.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import MAPPED_TABLES, SNAPSHOT_LSN, TABLES
from tidemark.operators import gold
from tidemark.operators import versions as V
from tidemark.plans.business import customer_ltv_from, daily_revenue_from
from tidemark.plans.mirror import ShopMirror
from tidemark.session import run_folder
from tidemark.sources.feed import table_mapping
from tidemark.sources.publish import canonical_rows as render_lines
from tidemark.sources.publish import latest_generation, publish, write_lines
from tidemark.streaming.incremental import read_refreshed, refresh_touched
from tidemark.streaming.mirror_stream import (
    load_snapshot,
    mirror_stream,
    silver_changes,
    silver_version_counts,
)
from tidemark.streaming.silver import read_manifest
from tidemark.streaming.refresh import VIEW_NAMES, SilverMirror, read_view, refresh_views
from tidemark.streaming.staging import read_staged, stage_batches as write_stage
from tidemark.streaming.staging import staged_batch_summary

L0 = SNAPSHOT_LSN


class MirrorRun:
    """Folders of one mirror run: stage, silver, checkpoint, gold and refresh log."""

    def __init__(self, spark: SparkSession, job: str):
        base = run_folder(spark, job)
        self.stage = f"{base}/stage"
        self.silver = f"{base}/silver"
        self.checkpoint = f"{base}/checkpoint"
        self.gold = f"{base}/gold"
        self.log = f"{base}/refresh_log"


def drain(spark: SparkSession, run: MirrorRun, on_batch=None, after_write=None) -> None:
    query = mirror_stream(
        spark,
        run.stage,
        run.silver,
        run.checkpoint,
        trigger={"availableNow": True},
        on_batch=on_batch,
        after_write=after_write,
    )
    query.awaitTermination()


def build_mirror(spark: SparkSession, root: str, job: str) -> MirrorRun:
    """Stage the feed, load the snapshot, and stream every batch into silver."""
    run = MirrorRun(spark, job)
    m = ShopMirror(spark, root)
    write_stage(m.feed, run.stage)
    load_snapshot(spark, root, run.silver)
    drain(spark, run)
    return run


def change_stream_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Stream the change feed into per-table silver logs, exactly once."""
    run = build_mirror(spark, root, "change_stream_to_silver")
    return silver_changes(spark, run.silver)


CHANGE_STREAM_TO_SILVER_SQL = "SELECT CASE _table " + " ".join(
    f"WHEN '{s}' THEN '{d}'" for s, d in MAPPED_TABLES.items()
) + " END AS table_name, TRY_CAST(payload->>(CASE _table " + " ".join(
    f"WHEN '{s}' THEN '{TABLES[d].key}'" for s, d in MAPPED_TABLES.items()
) + f" END) AS BIGINT) AS key, _lsn AS _version, _op, _op = 'D' AS _is_deleted, _commit_ts, batch_id FROM (" \
    "SELECT _table, _lsn, any_value(_op) AS _op, any_value(payload) AS payload, " \
    "any_value(_commit_ts) AS _commit_ts, min(batch_id) AS batch_id FROM change_feed WHERE _table IN (" + ", ".join(
    f"'{s}'" for s in MAPPED_TABLES
) + f") AND _lsn > {L0} GROUP BY _table, _lsn)"


def crash_replay_exactly_once(spark: SparkSession, root: str) -> DataFrame:
    """A micro-batch fails after a partial write; the restart replays it exactly once."""
    run = MirrorRun(spark, "crash_replay_exactly_once")
    m = ShopMirror(spark, root)
    write_stage(m.feed, run.stage)
    load_snapshot(spark, root, run.silver)
    crashed = {"done": False}

    def crash_once(epoch: int, table: str) -> None:
        # Fail the first micro-batch after three of its six tables are written.
        if table == "products" and not crashed["done"]:
            crashed["done"] = True
            raise RuntimeError("simulated worker loss in the middle of a batch")

    try:
        drain(spark, run, after_write=crash_once)
    except StreamingQueryException:
        pass
    drain(spark, run)
    counts = silver_version_counts(spark, run.silver)
    expected = (
        table_mapping(m.feed)
        .where(F.col("_lsn") > F.lit(L0))
        .groupBy("table_name")
        .agg(F.count_distinct("_lsn").cast("long").alias("expected"))
    )
    return counts.join(expected, "table_name", "left").select(
        "table_name",
        "versions",
        "distinct_versions",
        F.coalesce("expected", F.lit(0)).cast("long").alias("expected"),
    )


def stream_pause_resume(spark: SparkSession, root: str) -> DataFrame:
    """Stop the stream, let the feed grow, resume from the checkpoint and drain.

    The feed arrives in two waves: batches up to the median batch id are
    staged and consumed, the stream stops, the later batches are staged, and
    the same checkpoint resumes after the last batch consumed, in batch order.
    """
    run = MirrorRun(spark, "stream_pause_resume")
    m = ShopMirror(spark, root)
    split = m.feed.agg(F.percentile("batch_id", 0.5).alias("p")).first()["p"]
    write_stage(m.feed.where(F.col("batch_id") <= F.lit(split)), run.stage)
    load_snapshot(spark, root, run.silver)
    drain(spark, run)
    write_stage(m.feed.where(F.col("batch_id") > F.lit(split)), run.stage)
    drain(spark, run)
    state = SilverMirror(spark, run.silver)
    changes = (
        silver_changes(spark, run.silver)
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).cast("long").alias("changes"), F.max(V.VERSION).alias("max_version"))
    )
    live = state_counts(state)
    return live.join(changes, "table_name", "left").select(
        "table_name",
        F.coalesce("changes", F.lit(0)).cast("long").alias("changes"),
        "max_version",
        "live_rows",
    )


def state_counts(state) -> DataFrame:
    """Current row count per mapped table of a mirror state."""
    parts = [
        state.current(t).agg(F.count(F.lit(1)).cast("long").alias("live_rows")).withColumn(
            "table_name", F.lit(t)
        )
        for t in TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage_batches(spark: SparkSession, root: str) -> DataFrame:
    """Write each delivered sync batch as its own folder; summarize what was staged."""
    run = MirrorRun(spark, "stage_batches")
    write_stage(ShopMirror(spark, root).feed, run.stage)
    return staged_batch_summary(read_staged(spark, run.stage))


STAGE_BATCHES_SQL = """
SELECT batch_id, CAST(count(*) FILTER (WHERE _table IN (""" + ", ".join(f"'{s}'" for s in MAPPED_TABLES) + """))
       AS BIGINT) AS mapped_rows, CAST(count(DISTINCT _lsn) AS BIGINT) AS changes,
       min(_lsn) AS min_lsn, max(_lsn) AS max_lsn
FROM change_feed GROUP BY batch_id
"""


def load_staged_batches(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-load staged batches into silver and count new changes, skips and repeats.

    Batches load in the order of their ids, each as one append.  A change counts for the
    batch that stored it; what else a batch delivered is skipped, if the snapshot covers
    it, or a repeat.
    """
    run = build_mirror(spark, root, "load_staged_batches")
    return delivery_summary(spark, run.silver)


def delivery_summary(spark: SparkSession, silver: str) -> DataFrame:
    """Per stored batch with mapped rows: new changes, skipped rows and repeats."""
    stored = silver_changes(spark, silver).groupBy("batch_id").agg(F.count(F.lit(1)).alias("stored"))
    delivered = read_manifest(spark, silver).where("table_name IS NOT NULL").groupBy("batch_id").agg(
        F.sum("delivered").alias("delivered"), F.sum("skipped").alias("skipped")
    )
    new = F.coalesce("stored", F.lit(0)).cast("long")
    return delivered.join(stored, "batch_id", "left").select(
        "batch_id", new.alias("new_changes"), "skipped", (F.col("delivered") - F.col("skipped") - new).alias("repeats")
    )


LOAD_STAGED_BATCHES_SQL = f"""
WITH m AS (SELECT * FROM change_feed WHERE _table IN (""" + ", ".join(f"'{s}'" for s in MAPPED_TABLES) + f""")),
f AS (SELECT _lsn, min(batch_id) AS batch_id FROM m WHERE _lsn > {L0} GROUP BY _lsn),
n AS (SELECT batch_id, count(*) AS new_changes FROM f GROUP BY batch_id),
b AS (SELECT batch_id, count(*) AS total, count(*) FILTER (WHERE _lsn <= {L0}) AS skipped FROM m GROUP BY batch_id)
SELECT b.batch_id, CAST(coalesce(n.new_changes, 0) AS BIGINT) AS new_changes, CAST(b.skipped AS BIGINT) AS skipped,
       CAST(b.total - b.skipped - coalesce(n.new_changes, 0) AS BIGINT) AS repeats
FROM b LEFT JOIN n USING (batch_id)
"""


def publish_view(spark: SparkSession, root: str) -> DataFrame:
    """Publish daily revenue as a sorted generation; return its rows in stored order."""
    run = MirrorRun(spark, "publish_view")
    view_root = f"{run.gold}/daily_revenue_by_category"
    publish(daily_revenue_from(ShopMirror(spark, root)), view_root, ["day", "category"])
    stored = spark.read.parquet(latest_generation(spark, view_root))
    return stored.select("day", "category", *gold.REVENUE_COLUMNS).orderBy("day", "category")


def canonical_rows(spark: SparkSession, root: str) -> DataFrame:
    """Customer lifetime value as tab-separated lines in byte order, written as text."""
    run = MirrorRun(spark, "canonical_rows")
    lines = render_lines(customer_ltv_from(ShopMirror(spark, root)), gold.CUSTOMER_LTV_COLUMNS)
    path = write_lines(lines, f"{run.gold}/customer_ltv_lines")
    return spark.read.text(path).select(F.col("value").alias("line")).orderBy("line")


def gold_refresh_cycle(spark: SparkSession, root: str) -> DataFrame:
    """One refresh cycle of the three business tables at one pinned position."""
    run = MirrorRun(spark, "gold_refresh_cycle")
    m = ShopMirror(spark, root)
    pinned = m.feed.agg(F.max("_lsn")).first()[0]
    refresh_views(m, run.gold, run.log, upto=pinned)
    return _published_counts(spark, run.gold)


def _published_counts(spark: SparkSession, gold_root: str) -> DataFrame:
    parts = [
        read_view(spark, gold_root, v).agg(F.count(F.lit(1)).cast("long").alias("rows")).withColumn(
            "view_name", F.lit(v)
        )
        for v in VIEW_NAMES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("view_name", "rows")


def _streaming_gold(spark: SparkSession, root: str, view: str) -> DataFrame:
    """Mirror the feed as a stream and bring one view up to date whenever batches were applied."""
    m, run = ShopMirror(spark, root), MirrorRun(spark, f"streaming_{view}")
    load_snapshot(spark, root, run.silver)
    refresh_touched(spark, run.silver, run.gold, view)
    write_stage(m.feed, run.stage)
    drain(spark, run, on_batch=lambda _batch: refresh_touched(spark, run.silver, run.gold, view))
    return read_refreshed(spark, run.gold, view)


def streaming_orders_enriched(spark: SparkSession, root: str) -> DataFrame:
    """orders_enriched kept up to date while the change feed streams in."""
    return _streaming_gold(spark, root, "orders_enriched").select(*gold.ORDERS_ENRICHED_COLUMNS)


def streaming_customer_ltv(spark: SparkSession, root: str) -> DataFrame:
    """customer_ltv kept up to date while the change feed streams in."""
    return _streaming_gold(spark, root, "customer_ltv").select(*gold.CUSTOMER_LTV_COLUMNS)


def streaming_daily_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue per category kept up to date while the feed streams in; no watermark."""
    return _streaming_gold(spark, root, "daily_revenue_by_category").select("day", "category", *gold.REVENUE_COLUMNS)
