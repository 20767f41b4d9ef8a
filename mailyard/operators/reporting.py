"""Dashboard and progress reports over contacts, campaigns and the delivery log.

All log-based figures count a log once per id: the log table may hold exact
copies of a row, while rows with different ids are different results.
Counts are conditional aggregates, planned as partial (map-side) plus final
aggregation, so a campaign holding a large share of the log does not skew
any task.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard import defaults
from mailyard.functions.frames import (
    broadcast_if_small,
    combine_one_row,
    distinct_by_copies,
    top_k,
)
from mailyard.functions.numbers import rate, round_exact, whole_percent
from mailyard.functions.timeutil import (
    as_date,
    day_after,
    utc_date,
    utc_hour,
    utc_midnight,
    utc_weekday_sunday0,
    window_start,
)
from mailyard.sources.tables import Tables

TOP_COLLEGES = 15
RECENT_CAMPAIGNS = 5
PERFORMANCE_CAMPAIGNS = 10


def _count_status(status: str) -> F.Column:
    return F.count_if(F.col("status") == status)


def live_contacts(contacts: DataFrame) -> DataFrame:
    """Contacts that are not soft-deleted."""
    return contacts.where(F.col("is_valid"))


def window_logs(logs: DataFrame, as_of: date, days: int, columns=("id", "status", "sent_at")) -> DataFrame:
    """Logs sent on or after the window start (no upper bound), one row per id."""
    start = utc_midnight(window_start(as_of, days))
    return distinct_by_copies(logs.where(F.col("sent_at") >= F.lit(start)), list(columns))


def dashboard_kpis(
    contacts: DataFrame, campaigns: DataFrame, logs: DataFrame, as_of: date, days: int = 7
) -> DataFrame:
    """Headline figures of the dashboard as one row."""
    as_of = as_date(as_of)
    today_start, today_end = utc_midnight(as_of), utc_midnight(day_after(as_of))
    contact_part = live_contacts(contacts).agg(
        F.count(F.lit(1)).alias("total_contacts"),
        F.count_if(F.col("email_status") == "pending").alias("emails_pending"),
    )
    campaign_part = campaigns.agg(F.count(F.lit(1)).alias("total_campaigns"))
    sent_today = (F.col("status") == "sent") & (F.col("sent_at") >= F.lit(today_start)) & (
        F.col("sent_at") < F.lit(today_end)
    )
    log_part = window_logs(logs, as_of, days).agg(
        _count_status("sent").alias("emails_sent"),
        _count_status("failed").alias("emails_failed"),
        F.count_if(sent_today).alias("today_sent"),
    )
    row = combine_one_row(contact_part, campaign_part, log_part)
    return row.select(
        "total_contacts",
        "total_campaigns",
        "emails_sent",
        "emails_failed",
        "emails_pending",
        rate(F.col("emails_sent"), F.col("emails_sent") + F.col("emails_failed")).alias("success_rate"),
        rate(F.col("emails_sent"), F.col("total_contacts")).alias("delivery_rate"),
        "today_sent",
    )


DASHBOARD_KPIS_SQL = """
WITH w AS (
  SELECT DISTINCT id, status, sent_at FROM email_logs
  WHERE sent_at >= TIMESTAMPTZ '2026-11-24 00:00:00+00'
), k AS (
  SELECT
    (SELECT count(*) FROM contacts WHERE is_valid) AS total_contacts,
    (SELECT count(*) FROM campaigns) AS total_campaigns,
    (SELECT count(*) FILTER (WHERE status = 'sent') FROM w) AS emails_sent,
    (SELECT count(*) FILTER (WHERE status = 'failed') FROM w) AS emails_failed,
    (SELECT count(*) FROM contacts WHERE is_valid AND email_status = 'pending') AS emails_pending,
    (SELECT count(*) FILTER (WHERE status = 'sent'
        AND sent_at >= TIMESTAMPTZ '2026-11-30 00:00:00+00'
        AND sent_at < TIMESTAMPTZ '2026-12-01 00:00:00+00') FROM w) AS today_sent
)
SELECT total_contacts, total_campaigns, emails_sent, emails_failed, emails_pending,
  CASE WHEN emails_sent + emails_failed = 0 THEN 0.0
       ELSE CAST(printf('%.2f', emails_sent::DOUBLE / (emails_sent + emails_failed)::DOUBLE * 100) AS DOUBLE)
  END AS success_rate,
  CASE WHEN total_contacts = 0 THEN 0.0
       ELSE CAST(printf('%.2f', emails_sent::DOUBLE / total_contacts::DOUBLE * 100) AS DOUBLE)
  END AS delivery_rate,
  today_sent
FROM k
"""


def daily_trend(logs: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """Sent and failed counts per UTC date with any log in the window."""
    w = window_logs(logs, as_date(as_of), days)
    return (
        w.groupBy(utc_date(F.col("sent_at")).alias("date"))
        .agg(_count_status("sent").alias("sent"), _count_status("failed").alias("failed"))
        .orderBy("date")
    )


DAILY_TREND_SQL = """
SELECT CAST(timezone('UTC', sent_at) AS DATE) AS date,
  count(*) FILTER (WHERE status = 'sent') AS sent,
  count(*) FILTER (WHERE status = 'failed') AS failed
FROM (SELECT DISTINCT id, status, sent_at FROM email_logs
      WHERE sent_at >= TIMESTAMPTZ '2026-11-24 00:00:00+00')
GROUP BY 1 ORDER BY 1
"""


def volume_failure_rate(logs: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """Windowed attempted volume (sent + failed) and failed share as a whole percent."""
    counts = window_logs(logs, as_date(as_of), days).agg(
        _count_status("sent").alias("sent"), _count_status("failed").alias("failed")
    )
    attempted = F.col("sent") + F.col("failed")
    pct = F.when(attempted == 0, F.lit(0)).otherwise(
        whole_percent(F.col("failed").cast("double") * F.lit(100.0) / attempted.cast("double"))
    )
    return counts.select(attempted.alias("attempted"), pct.cast("int").alias("failure_percent"))


VOLUME_FAILURE_RATE_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE status = 'sent') AS sent,
         count(*) FILTER (WHERE status = 'failed') AS failed
  FROM (SELECT DISTINCT id, status, sent_at FROM email_logs
        WHERE sent_at >= TIMESTAMPTZ '2026-11-24 00:00:00+00')
)
SELECT sent + failed AS attempted,
  CAST(CASE WHEN sent + failed = 0 THEN 0
       ELSE floor(failed::DOUBLE * 100.0 / (sent + failed)::DOUBLE + 0.5) END AS INTEGER) AS failure_percent
FROM c
"""


def campaign_performance(campaigns: DataFrame, logs: DataFrame, k: int = PERFORMANCE_CAMPAIGNS) -> DataFrame:
    """All-time sent and failed log counts of the ``k`` newest campaigns."""
    return ranked_campaign_performance(campaigns, logs, k).orderBy("rank").drop("rank")


def ranked_campaign_performance(campaigns: DataFrame, logs: DataFrame, k: int = PERFORMANCE_CAMPAIGNS) -> DataFrame:
    """campaign_performance with the newest-first rank of each campaign."""
    newest = top_k(
        campaigns.select("id", "name", "created_at"),
        k,
        [F.col("created_at").desc(), F.col("id").asc()],
    )
    # k rows: a proven broadcast bound.
    chosen = F.broadcast(newest.select(F.col("id").alias("campaign_id"), "name", "rank"))
    their_logs = logs.select("id", "campaign_id", "status").join(
        chosen.select("campaign_id"), "campaign_id", "left_semi"
    )
    counts = (
        distinct_by_copies(their_logs, ["id", "campaign_id", "status"])
        .groupBy("campaign_id")
        .agg(_count_status("sent").alias("sent"), _count_status("failed").alias("failed"))
    )
    return (
        chosen.join(counts, "campaign_id", "left")
        .select(
            "campaign_id",
            "name",
            F.coalesce("sent", F.lit(0)).cast("bigint").alias("sent"),
            F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
            "rank",
        )
    )


CAMPAIGN_PERFORMANCE_SQL = """
WITH top AS (
  SELECT id, name, created_at FROM campaigns ORDER BY created_at DESC, id ASC LIMIT 10
), l AS (
  SELECT DISTINCT id, campaign_id, status FROM email_logs
)
SELECT top.id AS campaign_id, top.name,
  count(l.id) FILTER (WHERE l.status = 'sent') AS sent,
  count(l.id) FILTER (WHERE l.status = 'failed') AS failed
FROM top LEFT JOIN l ON l.campaign_id = top.id
GROUP BY top.id, top.name, top.created_at
ORDER BY top.created_at DESC, top.id ASC
"""


def send_heatmap(logs: DataFrame, as_of: date) -> DataFrame:
    """Logs of any status per (weekday, UTC hour) since as_of - 30 days."""
    start = utc_midnight(as_date(as_of) - timedelta(days=30))
    recent = distinct_by_copies(logs.where(F.col("sent_at") >= F.lit(start)), ["id", "sent_at"])
    return recent.groupBy(
        utc_weekday_sunday0(F.col("sent_at")).alias("weekday"),
        utc_hour(F.col("sent_at")).alias("hour"),
    ).agg(F.count(F.lit(1)).alias("count"))


SEND_HEATMAP_SQL = """
SELECT CAST(dayofweek(timezone('UTC', sent_at)) AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', sent_at)) AS INTEGER) AS hour,
       count(*) AS count
FROM (SELECT DISTINCT id, sent_at FROM email_logs
      WHERE sent_at >= TIMESTAMPTZ '2026-10-31 00:00:00+00')
GROUP BY 1, 2
"""


def campaign_progress(campaigns: DataFrame) -> DataFrame:
    """Stored counters of each campaign as the progress views show them."""
    total, sent, failed = F.col("total_recipients"), F.col("sent_count"), F.col("failed_count")
    d = F.when(total == 0, F.lit(1)).otherwise(total).cast("double")
    processed = F.least(whole_percent((sent + failed).cast("double") / d * F.lit(100.0)), F.lit(100))

    def pct(x):
        return F.when(total == 0, F.lit(0)).otherwise(
            whole_percent(x.cast("double") / total.cast("double") * F.lit(100.0))
        )

    sent_pct = pct(sent)
    band = (
        F.when(sent_pct > 90, F.lit("success"))
        .when(sent_pct > 70, F.lit("warning"))
        .otherwise(F.lit("danger"))
    )
    return campaigns.select(
        F.col("id").alias("campaign_id"),
        total.cast("int").alias("total"),
        sent.cast("int").alias("sent"),
        failed.cast("int").alias("failed"),
        F.greatest(total - sent - failed, F.lit(0)).cast("int").alias("pending"),
        processed.cast("int").alias("processed_percent"),
        sent_pct.cast("int").alias("sent_percent"),
        pct(failed).cast("int").alias("failed_percent"),
        band.alias("band"),
    )


CAMPAIGN_PROGRESS_SQL = """
WITH c AS (
  SELECT id, total_recipients AS total, sent_count AS sent, failed_count AS failed,
    CASE WHEN total_recipients = 0 THEN 0
         ELSE CAST(floor(sent_count::DOUBLE / total_recipients::DOUBLE * 100.0 + 0.5) AS INTEGER) END AS sp,
    CASE WHEN total_recipients = 0 THEN 0
         ELSE CAST(floor(failed_count::DOUBLE / total_recipients::DOUBLE * 100.0 + 0.5) AS INTEGER) END AS fp,
    CAST(least(floor((sent_count + failed_count)::DOUBLE
         / (CASE WHEN total_recipients = 0 THEN 1 ELSE total_recipients END)::DOUBLE * 100.0 + 0.5), 100) AS INTEGER) AS pp
  FROM campaigns
)
SELECT id AS campaign_id, total, sent, failed,
  CAST(greatest(total - sent - failed, 0) AS INTEGER) AS pending,
  pp AS processed_percent, sp AS sent_percent, fp AS failed_percent,
  CASE WHEN sp > 90 THEN 'success' WHEN sp > 70 THEN 'warning' ELSE 'danger' END AS band
FROM c
"""


def failure_alerts(campaigns: DataFrame) -> DataFrame:
    """Completion notice per completed campaign; alert when over a tenth failed."""
    total = F.col("total_recipients")
    d = F.when(total == 0, F.lit(1)).otherwise(total).cast("double")
    failure = F.col("failed_count").cast("double") / d * F.lit(100.0)
    return campaigns.where(F.col("status") == "completed").select(
        F.col("id").alias("campaign_id"),
        "name",
        round_exact(failure, 1).alias("failure_rate"),
        round_exact(F.lit(100.0) - failure, 1).alias("success_rate"),
        (failure > 10).alias("alert"),
    )


FAILURE_ALERTS_SQL = """
WITH c AS (
  SELECT id, name, failed_count::DOUBLE
    / (CASE WHEN total_recipients = 0 THEN 1 ELSE total_recipients END)::DOUBLE * 100.0 AS failure
  FROM campaigns WHERE status = 'completed'
)
SELECT id AS campaign_id, name,
  CAST(printf('%.1f', failure) AS DOUBLE) AS failure_rate,
  CAST(printf('%.1f', 100.0 - failure) AS DOUBLE) AS success_rate,
  failure > 10 AS alert
FROM c
"""


def status_distribution(contacts: DataFrame) -> DataFrame:
    """Live contacts per email status, ordered by status."""
    return (
        live_contacts(contacts)
        .groupBy("email_status")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("email_status")
    )


STATUS_DISTRIBUTION_SQL = """
SELECT email_status, count(*) AS count FROM contacts WHERE is_valid
GROUP BY email_status ORDER BY email_status
"""


def college_counts(contacts: DataFrame) -> DataFrame:
    return (
        live_contacts(contacts)
        .where(F.col("college").isNotNull() & (F.col("college") != ""))
        .groupBy("college")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_colleges(contacts: DataFrame, k: int = TOP_COLLEGES) -> DataFrame:
    """The ``k`` non-empty colleges with most live contacts, ties by name."""
    ranked = top_k(college_counts(contacts), k, [F.col("count").desc(), F.col("college").asc()])
    return ranked.select(F.col("rank").cast("int"), "college", "count")


TOP_COLLEGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, college ASC) AS INTEGER) AS rank,
  college, count(*) AS count
FROM contacts WHERE is_valid AND college IS NOT NULL AND college <> ''
GROUP BY college
ORDER BY rank LIMIT 15
"""


def college_distribution(contacts: DataFrame, k: int = TOP_COLLEGES) -> DataFrame:
    """The top colleges as one ranked array<struct<college, count>> value."""
    ranked = top_colleges(contacts, k)
    return ranked.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "college", "count"))),
            lambda s: F.struct(s["college"].alias("college"), s["count"].alias("count")),
        ).alias("college_distribution")
    )


def recent_campaigns(campaigns: DataFrame, k: int = RECENT_CAMPAIGNS) -> DataFrame:
    """The ``k`` newest campaigns with their stored counters."""
    ranked = top_k(campaigns, k, [F.col("created_at").desc(), F.col("id").asc()])
    return ranked.select(
        F.col("rank").cast("int"),
        "id",
        "name",
        "status",
        "total_recipients",
        "sent_count",
        "failed_count",
        "pending_count",
    )


RECENT_CAMPAIGNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id ASC) AS INTEGER) AS rank,
  id, name, status, total_recipients, sent_count, failed_count, pending_count
FROM campaigns ORDER BY created_at DESC, id ASC LIMIT 5
"""


def distinct_colleges(contacts: DataFrame) -> DataFrame:
    """Each non-empty college value of live contacts once (exact comparison)."""
    return (
        live_contacts(contacts)
        .where(F.col("college").isNotNull() & (F.col("college") != ""))
        .select("college")
        .distinct()
    )


DISTINCT_COLLEGES_SQL = """
SELECT DISTINCT college FROM contacts WHERE is_valid AND college IS NOT NULL AND college <> ''
"""


def best_template(campaigns: DataFrame, templates: DataFrame) -> DataFrame:
    """The template name used by most campaigns (ties by name), with that count."""
    tpl = broadcast_if_small(templates.select(F.col("id").alias("template_id"), "name"), bound=templates)
    per_name = (
        campaigns.select("template_id")
        .join(tpl, "template_id")
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("campaigns"))
    )
    return per_name.orderBy(F.col("campaigns").desc(), F.col("name").asc()).limit(1)


BEST_TEMPLATE_SQL = """
SELECT t.name, count(*) AS campaigns
FROM campaigns c JOIN email_templates t ON t.id = c.template_id
GROUP BY t.name ORDER BY campaigns DESC, t.name ASC LIMIT 1
"""


def analytics_dashboard(
    contacts: DataFrame,
    campaigns: DataFrame,
    logs: DataFrame,
    templates: DataFrame,
    as_of: date,
    days: int = 7,
) -> DataFrame:
    """The whole dashboard for one window as a single row of nested values.

    Each section is a small aggregate (bounded by the window length, the
    number of statuses, 15 colleges, 10 campaigns and one template), so they
    are gathered into arrays and merged into one row without a join.
    """
    as_of = as_date(as_of)
    kpis = dashboard_kpis(contacts, campaigns, logs, as_of, days)
    kpi_part = kpis.select(F.struct(*kpis.columns).alias("kpis"))
    trend_part = daily_trend(logs, as_of, days).agg(
        F.array_sort(F.collect_list(F.struct("date", "sent", "failed"))).alias("trend")
    )
    status_part = status_distribution(contacts).agg(
        F.array_sort(F.collect_list(F.struct("email_status", "count"))).alias("status_mix")
    )
    college_part = college_distribution(contacts).withColumnRenamed(
        "college_distribution", "top_colleges"
    )
    perf = ranked_campaign_performance(campaigns, logs)
    perf_part = perf.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "campaign_id", "name", "sent", "failed"))),
            lambda p: F.struct(
                p["campaign_id"].alias("campaign_id"),
                p["name"].alias("name"),
                p["sent"].alias("sent"),
                p["failed"].alias("failed"),
            ),
        ).alias("performance")
    )
    best_part = best_template(campaigns, templates).agg(
        F.first(F.struct("name", "campaigns"), ignorenulls=True).alias("best_template")
    )
    return combine_one_row(
        kpi_part, trend_part, status_part, college_part, perf_part, best_part
    ).select(
        F.lit(as_of).alias("as_of"),
        F.lit(window_start(as_of, days)).alias("window_start"),
        "kpis",
        "trend",
        "status_mix",
        "top_colleges",
        "performance",
        "best_template",
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------


def run_dashboard_kpis(spark: SparkSession, base_dir: str, as_of=defaults.AS_OF, days=defaults.DAYS):
    t = Tables(spark, base_dir)
    return dashboard_kpis(t.contacts, t.campaigns, t.email_logs, as_of, days)


def run_daily_trend(spark: SparkSession, base_dir: str, as_of=defaults.AS_OF, days=defaults.DAYS):
    return daily_trend(Tables(spark, base_dir).email_logs, as_of, days)


def run_volume_failure_rate(spark: SparkSession, base_dir: str, as_of=defaults.AS_OF, days=defaults.DAYS):
    return volume_failure_rate(Tables(spark, base_dir).email_logs, as_of, days)


def run_campaign_performance(spark: SparkSession, base_dir: str):
    t = Tables(spark, base_dir)
    return campaign_performance(t.campaigns, t.email_logs)


def run_send_heatmap(spark: SparkSession, base_dir: str, as_of=defaults.AS_OF):
    return send_heatmap(Tables(spark, base_dir).email_logs, as_of)


def run_campaign_progress(spark: SparkSession, base_dir: str):
    return campaign_progress(Tables(spark, base_dir).campaigns)


def run_failure_alerts(spark: SparkSession, base_dir: str):
    return failure_alerts(Tables(spark, base_dir).campaigns)


def run_status_distribution(spark: SparkSession, base_dir: str):
    return status_distribution(Tables(spark, base_dir).contacts)


def run_top_colleges(spark: SparkSession, base_dir: str):
    return top_colleges(Tables(spark, base_dir).contacts)


def run_recent_campaigns(spark: SparkSession, base_dir: str):
    return recent_campaigns(Tables(spark, base_dir).campaigns)


def run_distinct_colleges(spark: SparkSession, base_dir: str):
    return distinct_colleges(Tables(spark, base_dir).contacts)


def run_best_template(spark: SparkSession, base_dir: str):
    t = Tables(spark, base_dir)
    return best_template(t.campaigns, t.email_templates)


def run_analytics_dashboard(spark: SparkSession, base_dir: str, as_of=defaults.AS_OF, days=defaults.DAYS):
    t = Tables(spark, base_dir)
    return analytics_dashboard(t.contacts, t.campaigns, t.email_logs, t.email_templates, as_of, days)
