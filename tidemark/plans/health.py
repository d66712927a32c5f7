"""Pipeline health: lag, batches, change counts, backlog, errors and refresh status.

These jobs read the mirror's own logs (``sync_batches``, ``flow_errors``,
``view_refreshes``, ``slot_sizes``) and the change feed.  Clocks are fixed
parameters, never the current time, so every report is reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import MAPPED_TABLES, SNAPSHOT_LSN, SYNC_BATCHES_SCHEMA
from tidemark.functions.scalar import left_text, millis_between, utc_date
from tidemark.operators import versions as V
from tidemark.sources.feed import table_mapping
from tidemark.sources.tables import read_feed, read_table, table_path

L0 = SNAPSHOT_LSN
BACKLOG_AS_OF = "2026-03-17 14:00:00Z"
BACKLOG_ALERT_BYTES = 1_000_000
SLOT_ALERT_BYTES = 1_073_741_824
REFRESH_INTERVAL_SECONDS = 10
_MAPPED_SQL = ", ".join(f"'{s}'" for s in MAPPED_TABLES)


def _ts(text: str):
    return F.to_timestamp(F.lit(text), "yyyy-MM-dd HH:mm:ssX")


def _batches(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(SYNC_BATCHES_SCHEMA).parquet(table_path(root, "sync_batches"))


def replication_lag(spark: SparkSession, root: str) -> DataFrame:
    """Latest source position against the latest position applied, per flow."""
    source = read_feed(spark, root).agg(F.max("_lsn")).scalar()
    batches = _batches(spark, root)
    per_flow = batches.groupBy("flow_name").agg(
        F.max(F.when(F.col("end_time").isNotNull(), F.col("batch_end_lsn"))).alias("latest_lsn_at_target")
    )
    return per_flow.select(
        "flow_name",
        source.alias("latest_lsn_at_source"),
        "latest_lsn_at_target",
        (source - F.col("latest_lsn_at_target")).alias("lsn_lag"),
    )


REPLICATION_LAG_SQL = """
SELECT flow_name, (SELECT max(_lsn) FROM change_feed) AS latest_lsn_at_source,
       max(batch_end_lsn) FILTER (WHERE end_time IS NOT NULL) AS latest_lsn_at_target,
       (SELECT max(_lsn) FROM change_feed) - max(batch_end_lsn) FILTER (WHERE end_time IS NOT NULL) AS lsn_lag
FROM sync_batches GROUP BY flow_name
"""


def recent_batches(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Rows and duration of the newest sync batches (a top-k, not a sort)."""
    top = _batches(spark, root).orderBy(F.col("batch_id").desc()).limit(n)
    return top.select(
        "flow_name",
        "batch_id",
        "rows_in_batch",
        "start_time",
        millis_between("start_time", "end_time").alias("batch_duration_ms"),
    )


RECENT_BATCHES_SQL = """
SELECT flow_name, batch_id, rows_in_batch, start_time,
       CAST(trunc((epoch_us(end_time) - epoch_us(start_time)) / 1000.0) AS BIGINT) AS batch_duration_ms
FROM sync_batches ORDER BY batch_id DESC LIMIT 5
"""


def _distinct_mapped_changes(spark: SparkSession, root: str) -> DataFrame:
    """One row per mapped change after the snapshot: its table, op, time and first batch."""
    mapped = table_mapping(read_feed(spark, root)).where(F.col("_lsn") > F.lit(L0))
    return mapped.groupBy("table_name", "_lsn").agg(
        F.any_value("_op").alias("_op"),
        F.max("_commit_ts").alias("_commit_ts"),
        F.min("batch_id").alias("batch_id"),
    )


def table_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Inserts, updates, deletes, total and last change per mirrored table."""
    changes = _distinct_mapped_changes(spark, root)
    op = F.col("_op")
    out = changes.groupBy(F.col("table_name").alias("destination_table_name")).agg(
        F.count_if(op == "I").cast("long").alias("inserts_count"),
        F.count_if(op == "U").cast("long").alias("updates_count"),
        F.count_if(op == "D").cast("long").alias("deletes_count"),
        F.count_if(op.isin("I", "U", "D")).cast("long").alias("total_count"),
        F.max("_commit_ts").alias("last_updated_at"),
    )
    return out.orderBy("destination_table_name")


TABLE_CHANGE_COUNTS_SQL = f"""
SELECT replace(_table, 'public.', '') AS destination_table_name,
       CAST(count(*) FILTER (WHERE _op = 'I') AS BIGINT) AS inserts_count,
       CAST(count(*) FILTER (WHERE _op = 'U') AS BIGINT) AS updates_count,
       CAST(count(*) FILTER (WHERE _op = 'D') AS BIGINT) AS deletes_count,
       CAST(count(*) FILTER (WHERE _op IN ('I', 'U', 'D')) AS BIGINT) AS total_count,
       max(_commit_ts) AS last_updated_at
FROM (SELECT DISTINCT _table, _lsn, _op, _commit_ts FROM change_feed
      WHERE _table IN ({_MAPPED_SQL}) AND _lsn > {L0})
GROUP BY 1 ORDER BY 1
"""


def changes_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Inserts, updates and deletes per mirrored table and UTC hour."""
    from tidemark.functions.scalar import utc_hour

    changes = _distinct_mapped_changes(spark, root)
    op = F.col("_op")
    return changes.groupBy("table_name", utc_hour("_commit_ts").alias("hour")).agg(
        F.count_if(op == "I").cast("long").alias("inserts"),
        F.count_if(op == "U").cast("long").alias("updates"),
        F.count_if(op == "D").cast("long").alias("deletes"),
    )


CHANGES_PER_HOUR_SQL = f"""
SELECT replace(_table, 'public.', '') AS table_name,
       timezone('UTC', date_trunc('hour', timezone('UTC', _commit_ts))) AS hour,
       CAST(count(*) FILTER (WHERE _op = 'I') AS BIGINT) AS inserts,
       CAST(count(*) FILTER (WHERE _op = 'U') AS BIGINT) AS updates,
       CAST(count(*) FILTER (WHERE _op = 'D') AS BIGINT) AS deletes
FROM (SELECT DISTINCT _table, _lsn, _op, _commit_ts FROM change_feed
      WHERE _table IN ({_MAPPED_SQL}) AND _lsn > {L0})
GROUP BY 1, 2
"""


def backlog_size(spark: SparkSession, root: str) -> DataFrame:
    """Changes committed but not confirmed at a given instant, with an alert flag."""
    as_of = _ts(BACKLOG_AS_OF)
    batches = _batches(spark, root)
    confirmed = (
        batches.where(F.col("end_time").isNotNull() & (F.col("end_time") <= as_of))
        .agg(F.coalesce(F.max("batch_end_lsn"), F.lit(L0).cast("long")))
        .scalar()
    )
    feed = read_feed(spark, root)
    pending = (
        feed.where((F.col("_commit_ts") <= as_of) & (F.col("_lsn") > confirmed))
        .groupBy("_lsn")
        .agg(F.max(F.octet_length("payload")).alias("_bytes"))
    )
    totals = pending.agg(
        F.count(F.lit(1)).cast("long").alias("backlog_changes"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("long").alias("backlog_bytes"),
    )
    return totals.select(
        as_of.alias("as_of"),
        confirmed.alias("confirmed_lsn"),
        "backlog_changes",
        "backlog_bytes",
        (F.col("backlog_bytes") > F.lit(BACKLOG_ALERT_BYTES)).alias("alert"),
    )


BACKLOG_SIZE_SQL = f"""
WITH c AS (SELECT coalesce(max(batch_end_lsn), {L0}) AS lsn FROM sync_batches
           WHERE end_time IS NOT NULL AND end_time <= TIMESTAMPTZ '2026-03-17 14:00:00+00'),
b AS (SELECT _lsn, max(octet_length(encode(payload))) AS bytes FROM change_feed, c
      WHERE _commit_ts <= TIMESTAMPTZ '2026-03-17 14:00:00+00' AND _lsn > c.lsn GROUP BY _lsn)
SELECT TIMESTAMPTZ '2026-03-17 14:00:00+00' AS as_of, (SELECT lsn FROM c) AS confirmed_lsn,
       CAST(count(*) AS BIGINT) AS backlog_changes, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS backlog_bytes,
       coalesce(sum(bytes), 0) > {BACKLOG_ALERT_BYTES} AS alert
FROM b
"""


def latest_slot_size(spark: SparkSession, root: str) -> DataFrame:
    """The newest retained-log sample, with an alert flag (NULL when the size is)."""
    slots = read_table(spark, root, "slot_sizes")
    newest = slots.orderBy(F.col("updated_at").desc(), F.col("slot_size").desc_nulls_last()).limit(1)
    return newest.select(
        "slot_name",
        "peer_name",
        "slot_size",
        "wal_status",
        "updated_at",
        (F.col("slot_size") > F.lit(SLOT_ALERT_BYTES)).alias("alert"),
    )


LATEST_SLOT_SIZE_SQL = f"""
SELECT slot_name, peer_name, slot_size, wal_status, updated_at, slot_size > {SLOT_ALERT_BYTES} AS alert
FROM slot_sizes ORDER BY updated_at DESC, slot_size DESC NULLS LAST LIMIT 1
"""


def recent_errors(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The newest flow errors that are not routine info lines, messages cut to 120 characters."""
    errors = read_table(spark, root, "flow_errors").where(F.col("error_type") != F.lit("info"))
    top = errors.orderBy(
        F.col("error_timestamp").desc(),
        F.col("flow_name").asc_nulls_first(),
        F.col("error_type").asc_nulls_first(),
        F.col("error_message").asc_nulls_first(),
    ).limit(n)
    return top.select(
        "error_timestamp", "flow_name", "error_type", left_text("error_message", 120).alias("message")
    )


RECENT_ERRORS_SQL = """
SELECT error_timestamp, flow_name, error_type, left(error_message, 120) AS message
FROM flow_errors WHERE error_type <> 'info'
ORDER BY error_timestamp DESC, flow_name ASC NULLS FIRST, error_type ASC NULLS FIRST,
         error_message ASC NULLS FIRST
LIMIT 10
"""


def _gold_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Refresh attempts of the business views, with a long ordering key.

    At equal times a succeeded attempt counts as earlier, so the key is the
    attempt's microseconds times two, plus one for a failure.
    """
    attempts = read_table(spark, root, "view_refreshes").where(F.col("database") == F.lit("gold"))
    failed = (F.col("status") != F.lit("succeeded")).cast("long")
    return attempts.withColumn("_ord", F.unix_micros("attempt_at") * F.lit(2) + failed).withColumn(
        "_failed", F.col("status") != F.lit("succeeded")
    )


def refresh_health(spark: SparkSession, root: str) -> DataFrame:
    """Per business view: latest status, last success, next refresh, rows, retries, error.

    Everything is a per-view aggregate (partial aggregation, no per-view
    sort); the retry count compares each attempt with its view's last
    success through a join with the one-row-per-view summary.
    """
    attempts = _gold_attempts(spark, root)
    ok = ~F.col("_failed")
    summary = attempts.groupBy("view_name").agg(
        F.max_by(F.struct("status", "exception", "attempt_at"), F.col("_ord")).alias("_latest"),
        F.max(F.when(ok, F.col("_ord"))).alias("_last_ok"),
        F.max_by(
            F.struct("attempt_at", "duration_ms", "written_rows"), F.when(ok, F.col("_ord"))
        ).alias("_ok"),
    )
    retries = (
        attempts.select("view_name", "_ord", "_failed")
        .join(summary.select("view_name", "_last_ok"), "view_name")
        .where(F.col("_failed") & (F.col("_last_ok").isNull() | (F.col("_ord") > F.col("_last_ok"))))
        .groupBy("view_name")
        .agg(F.count(F.lit(1)).cast("long").alias("retry"))
    )
    latest = F.col("_latest")
    out = summary.join(retries, "view_name", "left").select(
        "view_name",
        latest["status"].alias("status"),
        F.col("_ok")["attempt_at"].alias("last_success_time"),
        F.col("_ok")["duration_ms"].alias("last_success_duration_ms"),
        (latest["attempt_at"] + F.expr(f"INTERVAL {REFRESH_INTERVAL_SECONDS} SECONDS")).alias(
            "next_refresh_time"
        ),
        F.col("_ok")["written_rows"].alias("written_rows"),
        F.coalesce("retry", F.lit(0)).cast("long").alias("retry"),
        F.when(latest["status"] == "succeeded", F.lit(None).cast("string"))
        .otherwise(left_text(latest["exception"], 80))
        .alias("exception"),
    )
    return out.orderBy("view_name")


REFRESH_HEALTH_SQL = """
WITH a AS (SELECT *, epoch_us(attempt_at) * 2 + CASE WHEN status = 'succeeded' THEN 0 ELSE 1 END AS o
           FROM view_refreshes WHERE database = 'gold'),
l AS (SELECT view_name, arg_max(status, o) AS status, arg_max(exception, o) AS exc, max(attempt_at) AS last_at
      FROM a GROUP BY view_name),
s AS (SELECT view_name, max(o) AS ok_o, arg_max(attempt_at, o) AS t, arg_max(duration_ms, o) AS d,
             arg_max(written_rows, o) AS w
      FROM a WHERE status = 'succeeded' GROUP BY view_name),
r AS (SELECT a.view_name, count(*) AS retry FROM a LEFT JOIN s USING (view_name)
      WHERE a.status <> 'succeeded' AND (s.ok_o IS NULL OR a.o > s.ok_o) GROUP BY a.view_name)
SELECT l.view_name, l.status, s.t AS last_success_time, s.d AS last_success_duration_ms,
       l.last_at + INTERVAL 10 SECOND AS next_refresh_time, s.w AS written_rows,
       CAST(coalesce(r.retry, 0) AS BIGINT) AS retry,
       CASE WHEN l.status = 'succeeded' THEN NULL ELSE left(l.exc, 80) END AS exception
FROM l LEFT JOIN s USING (view_name) LEFT JOIN r USING (view_name) ORDER BY l.view_name
"""


def _with_surrounding_successes(spark: SparkSession, root: str) -> DataFrame:
    """Gold attempts with the last success before and the next success after each."""
    attempts = _gold_attempts(spark, root).withColumn(
        "_ok_at", F.when(~F.col("_failed"), F.col("attempt_at"))
    ).withColumn("_ok_ord", F.when(~F.col("_failed"), F.col("_ord")))
    attempts = V.carry_last(attempts, "view_name", "_ord", "_ok_at", "served_since")
    attempts = V.carry_last(attempts, "view_name", "_ord", "_ok_ord", "_run")
    return V.carry_last(attempts, "view_name", "_ord", "_ok_at", "recovered_at", direction="next")


def refresh_failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive failed refreshes per view, and when each recovered.

    A run is identified by the last success before it, found with the
    skew-safe carry operator, so no view's history is sorted in one task.
    """
    failed = _with_surrounding_successes(spark, root).where(F.col("_failed"))
    return failed.groupBy("view_name", "_run").agg(
        F.min("attempt_at").alias("first_failed_at"),
        F.max("attempt_at").alias("last_failed_at"),
        F.count(F.lit(1)).cast("long").alias("attempts"),
        F.min("recovered_at").alias("recovered_at"),
    ).drop("_run")


REFRESH_FAILURE_STREAKS_SQL = """
WITH a AS (SELECT *, epoch_us(attempt_at) * 2 + CASE WHEN status = 'succeeded' THEN 0 ELSE 1 END AS o
           FROM view_refreshes WHERE database = 'gold'),
f AS (SELECT a.*, (SELECT max(b.o) FROM a b WHERE b.view_name = a.view_name AND b.status = 'succeeded'
                   AND b.o < a.o) AS run,
             (SELECT min(b.attempt_at) FROM a b WHERE b.view_name = a.view_name AND b.status = 'succeeded'
                   AND b.o > a.o) AS rec
      FROM a WHERE status <> 'succeeded')
SELECT view_name, min(attempt_at) AS first_failed_at, max(attempt_at) AS last_failed_at,
       CAST(count(*) AS BIGINT) AS attempts, min(rec) AS recovered_at
FROM f GROUP BY view_name, run
"""


def failed_refresh_serves_last_good(spark: SparkSession, root: str) -> DataFrame:
    """For every failed refresh: the success still being served and the retry count."""
    failed = _with_surrounding_successes(spark, root).where(F.col("_failed"))
    # The retry number is the failure's place in its run.  Repeated rows
    # share an ordering key, so they are counted per key first; a running
    # total over the keys (segmented, so a long outage is not one task)
    # gives each key's last place, and its copies take the places before it.
    # A run before any success has no previous success; name it explicitly so
    # grouping and joining never compare NULL keys.
    failed = failed.withColumn("_run", F.coalesce(F.col("_run"), F.lit(-1).cast("long")))
    copies = failed.groupBy("view_name", "_run", "_ord", "attempt_at", "exception", "served_since").agg(
        F.count(F.lit(1)).alias("_n")
    )
    keyed = copies.groupBy("view_name", "_run", "_ord").agg(F.sum("_n").alias("_k"))
    places = V.running_totals(keyed, ["view_name", "_run"], "_ord", ["_k"]).select(
        "view_name", "_run", "_ord", (F.col("_k_total") - F.col("_k")).alias("_before")
    )
    within = Window.partitionBy("view_name", "_run", "_ord").orderBy("exception", "attempt_at")
    numbered = (
        copies.join(places, ["view_name", "_run", "_ord"], "left")
        .withColumn("_first", F.col("_before") + F.sum("_n").over(within) - F.col("_n") + 1)
        .withColumn("retry", F.explode(F.sequence(F.col("_first"), F.col("_first") + F.col("_n") - 1)))
    )
    return numbered.select(
        "view_name",
        "attempt_at",
        left_text("exception", 80).alias("exception"),
        "served_since",
        F.col("retry").cast("long").alias("retry"),
    )


FAILED_REFRESH_SERVES_LAST_GOOD_SQL = """
WITH a AS (SELECT *, epoch_us(attempt_at) * 2 + CASE WHEN status = 'succeeded' THEN 0 ELSE 1 END AS o
           FROM view_refreshes WHERE database = 'gold'),
f AS (SELECT a.*, (SELECT max(b.o) FROM a b WHERE b.view_name = a.view_name AND b.status = 'succeeded'
                   AND b.o < a.o) AS run
      FROM a WHERE status <> 'succeeded')
SELECT view_name, attempt_at, left(exception, 80) AS exception,
       (SELECT max(b.attempt_at) FROM a b WHERE b.view_name = f.view_name AND b.status = 'succeeded'
            AND b.o < f.o) AS served_since,
       CAST(row_number() OVER (PARTITION BY view_name, run ORDER BY o) AS BIGINT) AS retry
FROM f
"""


def row_sync_lag(spark: SparkSession, root: str) -> DataFrame:
    """Delay from source commit to mirror write per table, as exact percentiles.

    A change's sync time is the end of the first finished batch that
    delivered it.  Percentiles are exact: lags are counted per distinct
    millisecond value first, so the ordered pass per table runs over value
    counts instead of rows.
    """
    feed = table_mapping(read_feed(spark, root)).where(F.col("_lsn") > F.lit(L0))
    done = _batches(spark, root).where(F.col("end_time").isNotNull()).select("batch_id", "end_time")
    synced = (
        feed.select("table_name", "_lsn", "_commit_ts", "batch_id")
        .join(done, "batch_id", "inner")
        .groupBy("table_name", "_lsn")
        .agg(F.max("_commit_ts").alias("_commit_ts"), F.min_by("end_time", "batch_id").alias("_sync"))
        .select("table_name", millis_between("_commit_ts", "_sync").alias("lag_ms"))
    )
    values = synced.groupBy("table_name", "lag_ms").agg(F.count(F.lit(1)).alias("_n"))
    totals = values.groupBy("table_name").agg(F.sum("_n").alias("_total"))
    # Cumulative counts in lag order, segmented so a table with a wide range
    # of lags is not sorted in one task.
    ranked = V.running_totals(values, "table_name", "lag_ms", ["_n"]).join(totals, "table_name")

    def pct(p: int):
        return F.min(F.when(F.col("_n_total") * 100 >= F.col("_total") * p, F.col("lag_ms")))

    return ranked.groupBy("table_name").agg(
        F.max("_total").cast("long").alias("changes"),
        pct(50).alias("p50_ms"),
        pct(95).alias("p95_ms"),
        F.max("lag_ms").alias("max_ms"),
    )


ROW_SYNC_LAG_SQL = f"""
WITH d AS (SELECT replace(f._table, 'public.', '') AS table_name, f._lsn, max(f._commit_ts) AS c,
                  arg_min(b.end_time, b.batch_id) AS s
           FROM change_feed f JOIN sync_batches b ON b.batch_id = f.batch_id AND b.end_time IS NOT NULL
           WHERE f._table IN ({_MAPPED_SQL}) AND f._lsn > {L0} GROUP BY 1, 2),
l AS (SELECT table_name, CAST(trunc((epoch_us(s) - epoch_us(c)) / 1000.0) AS BIGINT) AS lag FROM d)
SELECT table_name, CAST(count(*) AS BIGINT) AS changes,
       CAST(quantile_disc(lag, 0.5) AS BIGINT) AS p50_ms, CAST(quantile_disc(lag, 0.95) AS BIGINT) AS p95_ms,
       max(lag) AS max_ms
FROM l GROUP BY table_name
"""


def batch_stats_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Sync batch volume, failures and durations per UTC day."""
    b = _batches(spark, root)
    duration = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1000.0)
    return b.groupBy(utc_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("batches"),
        F.sum("rows_in_batch").cast("long").alias("rows"),
        F.count_if(F.col("end_time").isNull()).cast("long").alias("unfinished"),
        F.avg(duration).alias("avg_duration_ms"),
        F.max(duration).alias("max_duration_ms"),
    )


BATCH_STATS_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', start_time) AS DATE) AS day, CAST(count(*) AS BIGINT) AS batches,
       CAST(sum(rows_in_batch) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE end_time IS NULL) AS BIGINT) AS unfinished,
       avg((epoch_us(end_time) - epoch_us(start_time)) / 1000.0) AS avg_duration_ms,
       max((epoch_us(end_time) - epoch_us(start_time)) / 1000.0) AS max_duration_ms
FROM sync_batches GROUP BY 1
"""


def error_counts_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Flow log lines per UTC day and type, with distinct messages and flows."""
    errors = read_table(spark, root, "flow_errors")
    return errors.groupBy(utc_date("error_timestamp").alias("day"), "error_type").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_distinct("error_message").cast("long").alias("distinct_messages"),
        F.count_distinct("flow_name").cast("long").alias("flows"),
    )


ERROR_COUNTS_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', error_timestamp) AS DATE) AS day, error_type, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT error_message) AS BIGINT) AS distinct_messages,
       CAST(count(DISTINCT flow_name) AS BIGINT) AS flows
FROM flow_errors GROUP BY 1, 2
"""


def mirror_status_report(spark: SparkSession, root: str) -> DataFrame:
    """One status run: lag, recent batches, change counts, slot size, errors, refresh health.

    Each section's rows are rendered as text in one (section, position,
    line) table, the way a status script prints them one after another.
    """
    sections = {
        "replication_lag": replication_lag(spark, root),
        "recent_batches": recent_batches(spark, root),
        "table_change_counts": table_change_counts(spark, root),
        "latest_slot_size": latest_slot_size(spark, root),
        "recent_errors": recent_errors(spark, root),
        "refresh_health": refresh_health(spark, root),
    }
    parts = []
    for i, (name, df) in enumerate(sections.items()):
        text = F.concat_ws(
            " | ", *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("NULL"))) for c in df.columns]
        )
        parts.append(df.select(F.lit(i).alias("position"), F.lit(name).alias("section"), text.alias("line")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("section", "line").orderBy("section", "line")


#: When the pipeline pages someone: no finished sync, or more retained log, than this.
SYNC_ALERT_HOURS = 4
SLOT_PAGE_BYTES = 10_000_000
WATCHED_UNTIL = "2026-03-31 00:00:00Z"


def alert_periods(spark: SparkSession, root: str) -> DataFrame:
    """(kind, start, end) in microseconds of all alerts; an open one has no end."""
    ends = _batches(spark, root).where("end_time IS NOT NULL").select(F.lit(0).alias("k"), F.unix_micros("end_time").alias(V.VERSION)).distinct()
    gaps = V.neighbour_version(ends, "k", [], "next")
    until = F.coalesce("next_version", F.unix_micros(_ts(WATCHED_UNTIL)))
    sync = gaps.where(until - F.col(V.VERSION) > SYNC_ALERT_HOURS * 3_600_000_000).select(
        F.lit("sync").alias("kind"), F.col(V.VERSION).alias("start"), F.col("next_version").alias("end")
    )
    sizes = read_table(spark, root, "slot_sizes").where("slot_size IS NOT NULL").groupBy(F.unix_micros("updated_at").alias("at")).agg(F.max("slot_size").alias("size"))
    sizes = sizes.select(F.lit(0).alias("k"), "at", F.when(F.col("size") <= SLOT_PAGE_BYTES, F.col("at")).alias("calm"))
    swollen = V.carry_last(sizes, "k", "at", "calm", "end", "next").where("calm IS NULL")
    slot = swollen.groupBy("end").agg(F.min("at").alias("start")).select(F.lit("slot").alias("kind"), "start", "end")
    refresh = refresh_failure_streaks(spark, root).select(
        F.lit("refresh").alias("kind"), F.unix_micros("first_failed_at").alias("start"), F.unix_micros("recovered_at").alias("end")
    )
    return sync.unionByName(slot).unionByName(refresh)


def pipeline_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Alerts of any kind that overlap or touch, joined into incidents, with the errors logged meanwhile.

    On one time line each start adds an open alert and each end takes one away; an incident
    lasts until none is open.  The counts run in segments of time, so a long history is not
    sorted in one task.
    """
    alerts = alert_periods(spark, root)
    kinds = ["sync", "slot", "refresh"]
    # At one instant, starts and errors come before ends, so that touching alerts join.
    starts = alerts.select((F.col("start") * 2).alias("at"), F.lit(1).alias("open"), *[(F.col("kind") == k).cast("long").alias(k) for k in kinds])
    ends = alerts.where("end IS NOT NULL").select((F.col("end") * 2 + 1).alias("at"), F.lit(-1).alias("open"))
    errors = read_table(spark, root, "flow_errors").where("error_type <> 'info'")
    errors = errors.select((F.unix_micros("error_timestamp") * 2).alias("at"), F.lit(0).alias("open"), F.lit(1).alias("errors"))
    line = starts.unionByName(ends, allowMissingColumns=True).unionByName(errors, allowMissingColumns=True)
    line = line.groupBy(F.lit(0).alias("k"), "at").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("open", *kinds, "errors")])
    line = V.running_totals(line, "k", "at", ["open"]).withColumn("quiet", F.when(F.col("open_total") == 0, F.col("at")))
    line = V.carry_last(line, "k", "at", "quiet", "later", "next").withColumn("over", F.coalesce("quiet", "later"))
    found = line.groupBy("over").agg(F.min("at").alias("at"), *[F.sum(c).alias(c) for c in (*kinds, "errors")])
    instant = lambda c: F.timestamp_micros(F.shiftright(c, 1))
    return found.where(" + ".join(kinds) + " > 0").select(
        instant("at").alias("started_at"), instant("over").alias("ended_at"), *[F.col(k).alias(f"{k}_alerts") for k in kinds], "errors"
    )
