"""Daily and lifetime rollups of the delivery log, and their upsert.

Campaign rows and the global row of each day come from one scan of the log:
a ``rollup(date, campaign_id)`` aggregate yields both grouping levels. The
global top-colleges ranking is at most 15 entries; it is computed once and
attached to every row as a literal array instead of a join.

Rollup tables are keyed by (date, campaign_id) where a null campaign_id is
the global row; upserts match null keys with each other.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard import defaults
from mailyard.functions.frames import broadcast_if_small, distinct_by_copies, save
from mailyard.functions.numbers import rate
from mailyard.functions.timeutil import as_date, day_after, utc_date, utc_midnight
from mailyard.operators.reporting import top_colleges
from mailyard.plans.writes import path_exists, write_parts
from mailyard.sources.tables import Tables

DISTRIBUTION_TYPE = "array<struct<college:string,count:bigint>>"
ROLLUP_COLUMNS = (
    "date",
    "campaign_id",
    "total_sent",
    "total_failed",
    "total_pending",
    "success_rate",
    "delivery_rate",
)
STORED_COLUMNS = ROLLUP_COLUMNS + ("college_distribution",)


def college_distribution_value(contacts: DataFrame) -> Column:
    """The global top colleges (at most 15 rows) as a literal array column."""
    rows = top_colleges(contacts).orderBy("rank").collect()
    if not rows:
        return F.array().cast(DISTRIBUTION_TYPE)
    return F.array(
        *[F.struct(F.lit(r["college"]).alias("college"), F.lit(r["count"]).cast("bigint").alias("count")) for r in rows]
    )


def daily_counts(logs: DataFrame, first, last) -> DataFrame:
    """Sent and failed per (date, campaign) and per date, in one aggregate.

    ``level`` is 0 for campaign rows and 1 for the day's global row.
    """
    first, last = as_date(first), as_date(last)
    in_range = logs.where(
        (F.col("sent_at") >= F.lit(utc_midnight(first))) & (F.col("sent_at") < F.lit(utc_midnight(day_after(last))))
    )
    dedup = distinct_by_copies(in_range, ["id", "campaign_id", "status", "sent_at"]).withColumn(
        "date", utc_date(F.col("sent_at"))
    )
    return (
        dedup.rollup("date", "campaign_id")
        .agg(
            F.count_if(F.col("status") == "sent").alias("sent"),
            F.count_if(F.col("status") == "failed").alias("failed"),
            F.grouping_id().alias("level"),
        )
        .where(F.col("level").isin(0, 1))
    )


def _campaign_measures(counts: DataFrame, campaigns: DataFrame) -> DataFrame:
    totals = broadcast_if_small(
        campaigns.select(F.col("id").alias("campaign_id"), F.col("total_recipients").alias("_total")), bound=campaigns
    )
    j = counts.join(totals, "campaign_id", "left")
    total = F.coalesce(F.col("_total"), F.lit(0))
    attempted = F.col("sent") + F.col("failed")
    return j.select(
        "date",
        "campaign_id",
        F.col("sent").cast("bigint").alias("total_sent"),
        F.col("failed").cast("bigint").alias("total_failed"),
        F.greatest(total - attempted, F.lit(0)).cast("bigint").alias("total_pending"),
        rate(F.col("sent"), attempted).alias("success_rate"),
        rate(F.col("sent"), total).alias("delivery_rate"),
    )


def _live_figures(contacts: DataFrame) -> tuple[int, int]:
    row = contacts.where(F.col("is_valid")).agg(
        F.count(F.lit(1)).alias("live"), F.count_if(F.col("email_status") == "pending").alias("pending")
    ).first()
    return int(row["live"]), int(row["pending"])


def _global_measures(counts: DataFrame, contacts: DataFrame, first, last) -> DataFrame:
    spark = counts.sparkSession
    live, pending = _live_figures(contacts)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(as_date(first)), F.lit(as_date(last)))).alias("date")
    )
    j = days.join(counts.where(F.col("level") == 1).select("date", "sent", "failed"), "date", "left")
    sent, failed = F.coalesce(F.col("sent"), F.lit(0)), F.coalesce(F.col("failed"), F.lit(0))
    return j.select(
        "date",
        F.lit(None).cast("bigint").alias("campaign_id"),
        sent.cast("bigint").alias("total_sent"),
        failed.cast("bigint").alias("total_failed"),
        F.lit(pending).cast("bigint").alias("total_pending"),
        rate(sent, sent + failed).alias("success_rate"),
        rate(sent, F.lit(live)).alias("delivery_rate"),
    )


def campaign_rows(counts: DataFrame, campaigns: DataFrame, contacts: DataFrame) -> DataFrame:
    """Rollup rows from sent and failed counts per date and campaign."""
    return _campaign_measures(counts, campaigns).withColumn("college_distribution", college_distribution_value(contacts))


def daily_campaign_rollup(logs, campaigns, contacts, first, last) -> DataFrame:
    return campaign_rows(daily_counts(logs, first, last).where(F.col("level") == 0), campaigns, contacts)


def daily_global_rollup(logs, contacts, first, last) -> DataFrame:
    counts = daily_counts(logs, first, last)
    dist = college_distribution_value(contacts)
    return _global_measures(counts, contacts, first, last).withColumn("college_distribution", dist)


def daily_rollups(logs, campaigns, contacts, first, last) -> DataFrame:
    """Campaign and global rows for a date range from one scan of the log."""
    counts = daily_counts(logs, first, last)
    dist = college_distribution_value(contacts)
    per_campaign = _campaign_measures(counts.where(F.col("level") == 0), campaigns)
    per_day = _global_measures(counts, contacts, first, last)
    return per_campaign.unionByName(per_day).withColumn("college_distribution", dist)


def lifetime_counts(logs: DataFrame) -> DataFrame:
    """Sent and failed per campaign over all the given logs."""
    return (
        distinct_by_copies(logs, ["id", "campaign_id", "status"])
        .groupBy("campaign_id")
        .agg(
            F.count_if(F.col("status") == "sent").alias("sent"),
            F.count_if(F.col("status") == "failed").alias("failed"),
        )
    )


def lifetime_rows(counts: DataFrame, campaigns: DataFrame, contacts: DataFrame, as_of) -> DataFrame:
    """Rollup rows dated as_of for every campaign; zeros for those without counts."""
    every = campaigns.select(F.col("id").alias("campaign_id")).join(counts, "campaign_id", "left").select(
        F.lit(as_date(as_of)).alias("date"),
        "campaign_id",
        F.coalesce(F.col("sent"), F.lit(0)).alias("sent"),
        F.coalesce(F.col("failed"), F.lit(0)).alias("failed"),
    )
    return campaign_rows(every, campaigns, contacts)


def campaign_lifetime_rollup(logs, campaigns, contacts, as_of) -> DataFrame:
    """The daily campaign measures over all of each campaign's logs, dated as_of; zeros without logs."""
    return lifetime_rows(lifetime_counts(logs), campaigns, contacts, as_of)


def outside_days(time: Column, days: list[date]) -> Column:
    """True for times on none of the days; one range for each run of consecutive days, so scans can skip them."""
    days, outside = sorted(set(days)), F.lit(True)
    starts = [d for d in days if d - timedelta(days=1) not in set(days)]
    ends = [day_after(d) for d in days if day_after(d) not in set(days)]
    for start, end in zip(starts, ends):
        outside = outside & ((time < F.lit(utc_midnight(start))) | (time >= F.lit(utc_midnight(end))))
    return outside | time.isNull()


def lifetime_from_days(rollups, logs, campaigns, contacts, as_of) -> DataFrame:
    """The lifetime rollup from stored daily rollups and the log of just the days that they lack.

    A day counts as stored when its global row is. Copies of a log row share
    their day, so no row counts twice. Days must be rolled up again if log
    rows for them arrive later.
    """
    # One value for each stored day.
    stored = [r["date"] for r in rollups.where("campaign_id is null").select("date").distinct().collect()]
    earlier = rollups.where(F.col("campaign_id").isNotNull() & F.col("date").isin(stored))
    counts = lifetime_counts(logs.where(outside_days(F.col("sent_at"), stored))).unionByName(
        earlier.select("campaign_id", F.col("total_sent").alias("sent"), F.col("total_failed").alias("failed"))
    )
    summed = counts.groupBy("campaign_id").agg(F.sum("sent").alias("sent"), F.sum("failed").alias("failed"))
    return lifetime_rows(summed, campaigns, contacts, as_of)


def rollup_upsert(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Change rows replace existing rows with the same (date, campaign_id); null campaigns match."""
    keys = changes.select(F.col("date").alias("_d"), F.col("campaign_id").alias("_c")).distinct()
    cond = (existing["date"] == keys["_d"]) & existing["campaign_id"].eqNullSafe(keys["_c"])
    kept = existing.join(keys, cond, "left_anti")
    return kept.unionByName(changes.select(*existing.columns))


def upsert_days(rows: DataFrame, rollups_dir: str) -> DataFrame:
    """Upsert rows into the stored rollups, a Parquet folder with a partition for each date.

    Only the days that the rows belong to are read and written again, so
    repeating an upsert changes nothing. Returns the stored table.
    """
    spark, rows = rows.sparkSession, save(rows.select(*STORED_COLUMNS))
    if path_exists(spark, rollups_dir):
        # One value for each day of the change.
        days = [r["date"] for r in rows.select("date").distinct().collect()]
        stored = spark.read.schema(rows.schema).parquet(rollups_dir).where(F.col("date").isin(days))
        rows = rollup_upsert(stored.select(*STORED_COLUMNS), rows)
    write_parts(rows, rollups_dir, "date")
    return spark.read.schema(rows.schema).parquet(rollups_dir).select(*STORED_COLUMNS)


# ---------------------------------------------------------------------------
# SQL statements of the same results
# ---------------------------------------------------------------------------

_DAILY_COUNTS_SQL = """
l AS (SELECT DISTINCT id, campaign_id, status, sent_at FROM email_logs
      WHERE sent_at >= TIMESTAMPTZ '{first} 00:00:00+00' AND sent_at < TIMESTAMPTZ '{after} 00:00:00+00'),
c AS (SELECT CAST(timezone('UTC', sent_at) AS DATE) AS date, campaign_id,
        count(*) FILTER (WHERE status = 'sent') AS s, count(*) FILTER (WHERE status = 'failed') AS f
      FROM l GROUP BY 1, 2),
top AS (SELECT college, count(*) AS n FROM contacts
        WHERE is_valid AND college IS NOT NULL AND college <> ''
        GROUP BY college ORDER BY n DESC, college LIMIT 15),
dist AS (SELECT list({{'college': college, 'count': n}} ORDER BY n DESC, college) AS d FROM top)
"""

_CAMPAIGN_ROWS_SQL = """
SELECT c.date, c.campaign_id, c.s AS total_sent, c.f AS total_failed,
  CAST(greatest(coalesce(k.total_recipients, 0) - (c.s + c.f), 0) AS BIGINT) AS total_pending,
  CASE WHEN c.s + c.f = 0 THEN 0.0
       ELSE CAST(printf('%.2f', c.s::DOUBLE / (c.s + c.f)::DOUBLE * 100) AS DOUBLE) END AS success_rate,
  CASE WHEN coalesce(k.total_recipients, 0) = 0 THEN 0.0
       ELSE CAST(printf('%.2f', c.s::DOUBLE / k.total_recipients::DOUBLE * 100) AS DOUBLE) END AS delivery_rate
  {dist}
FROM c LEFT JOIN campaigns k ON k.id = c.campaign_id
"""

_GLOBAL_ROWS_SQL = """
SELECT CAST(g.date AS DATE) AS date, CAST(NULL AS BIGINT) AS campaign_id,
  coalesce(sum(c.s), 0) AS total_sent, coalesce(sum(c.f), 0) AS total_failed,
  (SELECT count(*) FROM contacts WHERE is_valid AND email_status = 'pending') AS total_pending,
  CASE WHEN coalesce(sum(c.s), 0) + coalesce(sum(c.f), 0) = 0 THEN 0.0
       ELSE CAST(printf('%.2f', sum(c.s)::DOUBLE / (sum(c.s) + sum(c.f))::DOUBLE * 100) AS DOUBLE) END AS success_rate,
  CASE WHEN (SELECT count(*) FROM contacts WHERE is_valid) = 0 THEN 0.0
       ELSE CAST(printf('%.2f', coalesce(sum(c.s), 0)::DOUBLE
            / (SELECT count(*) FROM contacts WHERE is_valid)::DOUBLE * 100) AS DOUBLE) END AS delivery_rate
  {dist}
FROM (SELECT unnest(generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY)) AS date) g
LEFT JOIN c ON c.date = CAST(g.date AS DATE)
GROUP BY g.date
"""

WEEK_FIRST, WEEK_LAST = date(2026, 11, 23), date(2026, 11, 29)


def _range_sql(first: date, last: date, body: str, with_dist: bool = True) -> str:
    dist = ", (SELECT d FROM dist) AS college_distribution" if with_dist else ""
    head = "WITH " + _DAILY_COUNTS_SQL.format(first=first, after=day_after(last))
    return head + body.format(dist=dist, first=first, last=last)


DAILY_CAMPAIGN_ROLLUP_SQL = _range_sql(WEEK_FIRST, WEEK_LAST, _CAMPAIGN_ROWS_SQL)
DAILY_GLOBAL_ROLLUP_SQL = _range_sql(WEEK_FIRST, WEEK_LAST, _GLOBAL_ROWS_SQL)
NIGHTLY_ROLLUP_SQL = (
    _range_sql(defaults.ROLLUP_FIRST, defaults.ROLLUP_LAST, _CAMPAIGN_ROWS_SQL, with_dist=False)
    + " UNION ALL "
    + _GLOBAL_ROWS_SQL.format(dist="", first=defaults.ROLLUP_FIRST, last=defaults.ROLLUP_LAST)
)

CAMPAIGN_LIFETIME_ROLLUP_SQL = """
WITH c AS (
  SELECT k.id AS campaign_id,
    count(l.id) FILTER (WHERE l.status = 'sent') AS s,
    count(l.id) FILTER (WHERE l.status = 'failed') AS f
  FROM campaigns k LEFT JOIN (SELECT DISTINCT id, campaign_id, status FROM email_logs) l ON l.campaign_id = k.id
  GROUP BY k.id
)
SELECT DATE '2026-11-30' AS date, c.campaign_id, c.s AS total_sent, c.f AS total_failed,
  CAST(greatest(coalesce(k.total_recipients, 0) - (c.s + c.f), 0) AS BIGINT) AS total_pending,
  CASE WHEN c.s + c.f = 0 THEN 0.0
       ELSE CAST(printf('%.2f', c.s::DOUBLE / (c.s + c.f)::DOUBLE * 100) AS DOUBLE) END AS success_rate,
  CASE WHEN coalesce(k.total_recipients, 0) = 0 THEN 0.0
       ELSE CAST(printf('%.2f', c.s::DOUBLE / k.total_recipients::DOUBLE * 100) AS DOUBLE) END AS delivery_rate
FROM c LEFT JOIN campaigns k ON k.id = c.campaign_id
"""

# Upsert of a later, overlapping week over an earlier one.
UPSERT_EXISTING = (date(2026, 11, 16), date(2026, 11, 25))
UPSERT_CHANGES = (date(2026, 11, 22), date(2026, 11, 29))

ROLLUP_UPSERT_SQL = (
    "WITH e AS ("
    + _range_sql(*UPSERT_EXISTING, _CAMPAIGN_ROWS_SQL, with_dist=False)
    + " UNION ALL "
    + _GLOBAL_ROWS_SQL.format(dist="", first=UPSERT_EXISTING[0], last=UPSERT_EXISTING[1])
    + "), n AS ("
    + _range_sql(*UPSERT_CHANGES, _CAMPAIGN_ROWS_SQL, with_dist=False)
    + " UNION ALL "
    + _GLOBAL_ROWS_SQL.format(dist="", first=UPSERT_CHANGES[0], last=UPSERT_CHANGES[1])
    + """)
SELECT * FROM e WHERE NOT EXISTS (
  SELECT 1 FROM n WHERE n.date = e.date AND n.campaign_id IS NOT DISTINCT FROM e.campaign_id)
UNION ALL SELECT * FROM n
"""
)


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------


def run_daily_campaign_rollup(spark: SparkSession, base_dir: str, first=WEEK_FIRST, last=WEEK_LAST):
    t = Tables(spark, base_dir)
    return daily_campaign_rollup(t.email_logs, t.campaigns, t.contacts, first, last)


def run_daily_global_rollup(spark: SparkSession, base_dir: str, first=WEEK_FIRST, last=WEEK_LAST):
    t = Tables(spark, base_dir)
    return daily_global_rollup(t.email_logs, t.contacts, first, last)


def run_campaign_lifetime_rollup(spark: SparkSession, base_dir: str, as_of=defaults.AS_OF):
    from mailyard.session import new_run_dir

    t = Tables(spark, base_dir)
    rows = campaign_lifetime_rollup(t.email_logs, t.campaigns, t.contacts, as_of)
    out = new_run_dir(spark, "campaign_lifetime_rollup")
    rows.write.parquet(f"{out}/campaign_lifetime_rollups.parquet")
    return spark.read.parquet(f"{out}/campaign_lifetime_rollups.parquet").select(*ROLLUP_COLUMNS)


def run_rollup_upsert(spark: SparkSession, base_dir: str):
    t = Tables(spark, base_dir)
    existing = daily_rollups(t.email_logs, t.campaigns, t.contacts, *UPSERT_EXISTING)
    changes = daily_rollups(t.email_logs, t.campaigns, t.contacts, *UPSERT_CHANGES)
    return rollup_upsert(existing, changes).select(*ROLLUP_COLUMNS)
