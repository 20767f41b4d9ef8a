"""Queries over the delivery log: filtered lists, cross-campaign search,
replay repair and approximate statistics.

The log is the largest table and one campaign can hold a large share of it,
so lists are numbered with ``add_positions`` (range-partitioned, no single
sorting task), repeated rows are removed by id before counting, and the
approximate statistics use mergeable sketches computed partially per task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.functions.frames import add_positions, broadcast_if_small, distinct_by_copies
from mailyard.functions.numbers import rate
from mailyard.functions.text import icontains, strip
from mailyard.functions.timeutil import as_date, day_after, utc_date, utc_midnight
from mailyard.sources.tables import Tables

LOG_COLUMNS = (
    "id",
    "campaign_id",
    "contact_id",
    "recipient_email",
    "subject_used",
    "status",
    "provider_response",
    "error_message",
    "retry_count",
    "sent_at",
    "created_at",
)


def _given(v) -> bool:
    return v is not None and v != ""


def busiest_campaign(logs: DataFrame):
    """Campaign id with the most distinct logs (ties: smallest id)."""
    row = (
        distinct_by_copies(logs, ["id", "campaign_id"])
        .groupBy("campaign_id")
        .count()
        .orderBy(F.col("count").desc(), F.col("campaign_id").asc())
        .first()
    )
    return None if row is None else row["campaign_id"]


def campaign_logs(logs: DataFrame, campaign_id: int, status: str | None = None, email: str | None = None) -> DataFrame:
    """One campaign's logs by status and recipient substring, newest first."""
    cond = F.col("campaign_id") == F.lit(campaign_id)
    if _given(status):
        cond = cond & (F.col("status") == F.lit(status))
    if _given(email):
        cond = cond & icontains(F.col("recipient_email"), email)
    rows = distinct_by_copies(
        logs.where(cond), ["id", "recipient_email", "status", "error_message", "created_at"]
    )
    return add_positions(rows, [F.col("created_at").desc(), F.col("id").asc()]).select(
        "position", "id", "recipient_email", "status", "error_message", "created_at"
    )


CAMPAIGN_LOGS_SQL = """
WITH l AS (SELECT DISTINCT id, campaign_id, recipient_email, status, error_message, created_at FROM email_logs),
c AS (SELECT campaign_id FROM l GROUP BY campaign_id ORDER BY count(*) DESC, campaign_id ASC LIMIT 1)
SELECT row_number() OVER (ORDER BY created_at DESC, id ASC) AS position, id, recipient_email, status,
  error_message, created_at
FROM l WHERE campaign_id = (SELECT campaign_id FROM c) AND status = 'failed'
  AND strpos(lower(recipient_email), 'example') > 0
"""


def logs_date_range(
    logs: DataFrame,
    campaign_id=None,
    status: str | None = None,
    email: str | None = None,
    from_date=None,
    to_date=None,
) -> DataFrame:
    """Logs by campaign, status, recipient substring and an inclusive UTC sent-date range.

    Date bounds become timestamp bounds on sent_at, which Parquet can use to
    skip row groups.
    """
    cond = F.lit(True)
    if _given(campaign_id):
        cond = cond & (F.col("campaign_id") == F.lit(int(campaign_id)))
    if _given(status):
        cond = cond & (F.col("status") == F.lit(status))
    if _given(email):
        cond = cond & icontains(F.col("recipient_email"), email)
    if _given(from_date):
        cond = cond & (F.col("sent_at") >= F.lit(utc_midnight(as_date(from_date))))
    if _given(to_date):
        cond = cond & (F.col("sent_at") < F.lit(utc_midnight(day_after(as_date(to_date)))))
    return distinct_by_copies(
        logs.where(cond), ["id", "campaign_id", "contact_id", "recipient_email", "status", "sent_at"]
    )


LOGS_DATE_RANGE_SQL = """
SELECT DISTINCT id, campaign_id, contact_id, recipient_email, status, sent_at FROM email_logs
WHERE status = 'sent'
  AND CAST(timezone('UTC', sent_at) AS DATE) BETWEEN DATE '2026-10-01' AND DATE '2026-10-07'
"""


def logs_search(
    logs: DataFrame,
    campaigns: DataFrame,
    contacts: DataFrame,
    status: str | None = None,
    campaign_id=None,
    search: str | None = None,
) -> DataFrame:
    """Logs across campaigns with campaign and contact names; latest sent first.

    The phrase is not stripped; it matches recipient email, campaign name or
    contact name, ignoring case.
    """
    cond = F.lit(True)
    if _given(status):
        cond = cond & (F.col("status") == F.lit(status))
    if _given(campaign_id):
        cond = cond & (F.col("campaign_id") == F.lit(int(campaign_id)))
    base = distinct_by_copies(logs.where(cond), ["id", "campaign_id", "contact_id", "recipient_email", "status", "sent_at"])
    names = broadcast_if_small(
        campaigns.select(F.col("id").alias("campaign_id"), F.col("name").alias("campaign_name")), bound=campaigns
    )
    people = contacts.select(
        F.col("id").alias("contact_id"), F.col("name").alias("contact_name"), F.col("email").alias("contact_email")
    )
    j = base.join(names, "campaign_id", "left").join(people, "contact_id", "left")
    if _given(search):
        j = j.where(
            icontains(F.col("recipient_email"), search)
            | icontains(F.col("campaign_name"), search)
            | icontains(F.col("contact_name"), search)
        )
    rows = j.select("id", "campaign_name", "recipient_email", "contact_name", "contact_email", "status", "sent_at")
    return add_positions(rows, [F.col("sent_at").desc(), F.col("id").asc()]).select(
        "position", "id", "campaign_name", "recipient_email", "contact_name", "contact_email", "status", "sent_at"
    )


LOGS_SEARCH_SQL = """
WITH l AS (SELECT DISTINCT id, campaign_id, contact_id, recipient_email, status, sent_at FROM email_logs
           WHERE status = 'failed'),
j AS (
  SELECT l.*, k.name AS campaign_name, c.name AS contact_name, c.email AS contact_email
  FROM l LEFT JOIN campaigns k ON k.id = l.campaign_id LEFT JOIN contacts c ON c.id = l.contact_id
  WHERE coalesce(strpos(lower(l.recipient_email), 'north') > 0, false)
     OR coalesce(strpos(lower(k.name), 'north') > 0, false)
     OR coalesce(strpos(lower(c.name), 'north') > 0, false)
)
SELECT row_number() OVER (ORDER BY sent_at DESC, id ASC) AS position, id, campaign_name, recipient_email,
  contact_name, contact_email, status, sent_at
FROM j
"""


RESULT_KEY = ("campaign_id", "contact_id", "status", "sent_at", "retry_count", "error_message")


def log_replay_repair(logs: DataFrame) -> DataFrame:
    """One row per real result: copies and replays collapse to the smallest id.

    ``copies`` counts every row (identical repeats included) the kept row
    stands for. Written as one aggregation keyed by the result's fields,
    computed partially on each task.
    """
    cols = [c for c in LOG_COLUMNS if c in logs.columns]
    kept = F.min_by(F.struct(*cols), F.col("id"))
    weight = F.count(F.lit(1))
    return (
        logs.groupBy(*RESULT_KEY)
        .agg(kept.alias("r"), weight.alias("copies"))
        .select("r.*", F.col("copies").cast("bigint").alias("copies"))
    )


LOG_REPLAY_REPAIR_SQL = """
SELECT min(id) AS id, campaign_id, contact_id, status, sent_at, arg_min(created_at, id) AS created_at,
  count(*) AS copies
FROM email_logs
GROUP BY campaign_id, contact_id, status, sent_at, retry_count, error_message
"""


def domain_deliverability(logs: DataFrame) -> DataFrame:
    """Per mail domain: real results by status, failure and bounce rates and the most frequent error."""
    results = log_replay_repair(logs.select("id", *RESULT_KEY, "recipient_email"))
    email = F.col("recipient_email")
    domain = F.when(F.contains(email, F.lit("@")), F.lower(strip(F.substring_index(email, "@", -1)))).otherwise("")
    # Counted by error first, so a very large domain is a few rows per task.
    per_error = results.groupBy(domain.alias("domain"), "status", "error_message").agg(F.count(F.lit(1)).alias("n"))

    def total(status: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("status") == status, F.col("n"))), F.lit(0)).alias(status)

    named = (F.col("status") == "failed") & (F.col("error_message") != "")
    top = F.min(F.when(named, F.struct((-F.col("n")).alias("n"), "error_message")))
    counts = per_error.groupBy("domain").agg(total("sent"), total("failed"), total("bounced"), top.alias("top"))
    attempted = F.col("sent") + F.col("failed") + F.col("bounced")
    return counts.select(
        "domain",
        "sent",
        "failed",
        "bounced",
        rate(F.col("failed"), attempted).alias("failure_rate"),
        rate(F.col("bounced"), attempted).alias("bounce_rate"),
        F.col("top.error_message").alias("top_error"),
    )


DOMAIN_DELIVERABILITY_SQL = """
WITH r AS (
  SELECT arg_min(recipient_email, id) AS email, status, error_message FROM email_logs
  GROUP BY campaign_id, contact_id, status, sent_at, retry_count, error_message
), d AS (
  SELECT CASE WHEN contains(email, '@') THEN lower(trim(split_part(email, '@', -1))) ELSE '' END AS domain, * FROM r
), e AS (
  SELECT domain, error_message, row_number() OVER (PARTITION BY domain ORDER BY count(*) DESC, error_message) AS place
  FROM d WHERE status = 'failed' AND error_message <> '' GROUP BY domain, error_message
), c AS (
  SELECT domain, count(*) FILTER (WHERE status = 'sent') AS s, count(*) FILTER (WHERE status = 'failed') AS f,
    count(*) FILTER (WHERE status = 'bounced') AS b
  FROM d GROUP BY domain
)
SELECT c.domain, s AS sent, f AS failed, b AS bounced,
  CASE WHEN s + f + b = 0 THEN 0.0 ELSE CAST(printf('%.2f', f::DOUBLE / (s + f + b)::DOUBLE * 100) AS DOUBLE) END AS failure_rate,
  CASE WHEN s + f + b = 0 THEN 0.0 ELSE CAST(printf('%.2f', b::DOUBLE / (s + f + b)::DOUBLE * 100) AS DOUBLE) END AS bounce_rate,
  e.error_message AS top_error
FROM c LEFT JOIN e ON e.domain = c.domain AND e.place = 1
"""


def approx_distinct_recipients(logs: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct recipients per (UTC date, campaign) with HLL sketches.

    Sketches are mergeable, so the aggregate is computed partially per task
    and day-level sketches could be rolled up further without rescanning.
    Small sets are held exactly by the sketch.
    """
    key = F.lower(strip(F.col("recipient_email")))
    return (
        logs.select(utc_date(F.col("sent_at")).alias("date"), "campaign_id", key.alias("k"))
        .groupBy("date", "campaign_id")
        .agg(F.hll_sketch_agg("k", lg_config_k).alias("s"))
        .select("date", "campaign_id", F.hll_sketch_estimate("s").cast("bigint").alias("recipients"))
    )


def approx_response_latency(attempts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of response delay per (run, pass)."""
    a = distinct_by_copies(attempts, ["attempt_id", "run_id", "pass_no", "attempted_at", "received_at"])
    delay = (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("attempted_at"))) / F.lit(1_000_000.0)
    q = F.percentile_approx(delay, [0.5, 0.95], accuracy)
    return (
        a.groupBy("run_id", "pass_no")
        .agg(F.count(F.lit(1)).alias("attempts"), q.alias("q"))
        .select(
            "run_id",
            "pass_no",
            "attempts",
            F.col("q")[0].alias("p50_seconds"),
            F.col("q")[1].alias("p95_seconds"),
        )
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------


def run_campaign_logs(spark: SparkSession, base_dir: str, campaign_id=None, status="failed", email="EXAMPLE"):
    logs = Tables(spark, base_dir).email_logs
    if campaign_id is None:
        campaign_id = busiest_campaign(logs)
    return campaign_logs(logs, campaign_id, status, email)


def run_logs_date_range(
    spark: SparkSession,
    base_dir: str,
    campaign_id=None,
    status="sent",
    email=None,
    from_date=date(2026, 10, 1),
    to_date=date(2026, 10, 7),
):
    return logs_date_range(Tables(spark, base_dir).email_logs, campaign_id, status, email, from_date, to_date)


def run_logs_search(spark: SparkSession, base_dir: str, status="failed", campaign_id=None, search="north"):
    t = Tables(spark, base_dir)
    return logs_search(t.email_logs, t.campaigns, t.contacts, status, campaign_id, search)


def run_log_replay_repair(spark: SparkSession, base_dir: str):
    from mailyard.session import new_run_dir

    repaired = log_replay_repair(Tables(spark, base_dir).email_logs)
    out = new_run_dir(spark, "log_replay_repair")
    repaired.write.parquet(f"{out}/email_logs.parquet")
    return spark.read.parquet(f"{out}/email_logs.parquet").select(
        "id", "campaign_id", "contact_id", "status", "sent_at", "created_at", "copies"
    )


def run_approx_distinct_recipients(spark: SparkSession, base_dir: str):
    return approx_distinct_recipients(Tables(spark, base_dir).email_logs)


def run_approx_response_latency(spark: SparkSession, base_dir: str):
    return approx_response_latency(Tables(spark, base_dir).delivery_attempts)


def run_domain_deliverability(spark: SparkSession, base_dir: str):
    return domain_deliverability(Tables(spark, base_dir).email_logs)
