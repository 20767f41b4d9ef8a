"""CSV exports of contacts and delivery logs.

Exports are written with Spark's CSV writer set to the common spreadsheet
dialect: header line, fields quoted only when they contain a comma, quote or
line break, quotes doubled, CRLF line ends, empty fields written empty and
whitespace kept as is. Times are UTC text. Each export job returns the rows it
wrote; the rows carry the CSV header names as column names.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.functions.frames import broadcast_if_small
from mailyard.functions.timeutil import MICROS_PER_HOUR, utc_date
from mailyard.functions.text import icontains
from mailyard.operators.audience import filter_condition, live, parse_id, phrase_condition
from mailyard.operators.logs import logs_date_range
from mailyard.session import new_run_dir
from mailyard.sources.tables import Tables

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "lineSep": "\r\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def utc_second_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of a timestamp in UTC ('' when null)."""
    micros = F.unix_micros(ts)
    hh = F.pmod(F.floor(micros / F.lit(MICROS_PER_HOUR)), F.lit(24))
    mm = F.pmod(F.floor(micros / F.lit(60_000_000)), F.lit(60))
    ss = F.pmod(F.floor(micros / F.lit(1_000_000)), F.lit(60))
    text = F.concat(
        F.date_format(utc_date(ts), "yyyy-MM-dd"),
        F.lit(" "),
        F.lpad(hh.cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(mm.cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(ss.cast("string"), 2, "0"),
    )
    return F.coalesce(text, F.lit(""))


def utc_iso_text(ts: Column) -> Column:
    """ISO-8601 UTC text ending in +00:00; the fraction is omitted when it is zero."""
    micros = F.unix_micros(ts)
    frac = F.pmod(micros, F.lit(1_000_000))
    text = F.concat(
        F.regexp_replace(utc_second_text(ts), " ", "T"),
        F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit("")),
        F.lit("+00:00"),
    )
    return F.when(ts.isNull(), F.lit("")).otherwise(text)


def write_csv(df: DataFrame, path: str) -> None:
    df.write.options(**CSV_OPTIONS).csv(path)


def contacts_export(contacts: DataFrame, contact_ids=None, filters: dict | None = None) -> DataFrame:
    """Live contacts chosen by ids (when given), else by the filter."""
    people = live(contacts)
    if contact_ids:
        ids = contacts.sparkSession.createDataFrame([(str(i),) for i in contact_ids], "raw string")
        wanted = ids.select(parse_id(F.col("raw")).alias("id")).where(F.col("id").isNotNull()).distinct()
        people = people.join(F.broadcast(wanted), "id", "left_semi")
    elif filters:
        people = people.where(
            filter_condition(
                status=filters.get("status"),
                source_file_id=filters.get("source_file"),
                college=filters.get("college"),
            )
            & phrase_condition(filters.get("search"))
        )
    return people.select(
        F.col("name").alias("Name"),
        F.col("email").alias("Email"),
        F.coalesce(F.col("phone"), F.lit("")).alias("Phone"),
        F.coalesce(F.col("college"), F.lit("")).alias("College"),
        F.col("email_status").alias("Status"),
        utc_second_text(F.col("created_at")).alias("Imported At"),
    )


CONTACTS_EXPORT_SQL = """
SELECT name AS "Name", email AS "Email", coalesce(phone, '') AS "Phone", coalesce(college, '') AS "College",
  email_status AS "Status", coalesce(strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S'), '') AS "Imported At"
FROM contacts WHERE is_valid AND strpos(lower(college), 'north') > 0
"""


def logs_export_detail(logs, contacts, campaigns, campaign_id=None, status=None, email=None, from_date=None, to_date=None):
    """Filtered logs with contact and campaign names, as the detailed export."""
    chosen = logs_date_range(logs, campaign_id, status, email, from_date, to_date).select("id")
    full = logs.join(chosen, "id", "left_semi").select(
        "id", "campaign_id", "contact_id", "recipient_email", "subject_used", "status", "sent_at", "retry_count", "error_message"
    ).distinct()
    names = broadcast_if_small(
        campaigns.select(F.col("id").alias("campaign_id"), F.col("name").alias("_campaign")), bound=campaigns
    )
    people = contacts.select(F.col("id").alias("contact_id"), F.col("name").alias("_contact"))
    j = full.join(names, "campaign_id", "left").join(people, "contact_id", "left")
    return j.select(
        F.col("recipient_email").alias("Recipient Email"),
        F.coalesce(F.col("_contact"), F.lit("")).alias("Contact Name"),
        F.coalesce(F.col("_campaign"), F.lit("")).alias("Campaign"),
        F.col("subject_used").alias("Subject"),
        F.col("status").alias("Status"),
        utc_second_text(F.col("sent_at")).alias("Sent At"),
        F.col("retry_count").alias("Retry Count"),
        F.col("error_message").alias("Error"),
    )


LOGS_EXPORT_DETAIL_SQL = """
SELECT l.recipient_email AS "Recipient Email", coalesce(c.name, '') AS "Contact Name",
  coalesce(k.name, '') AS "Campaign", l.subject_used AS "Subject", l.status AS "Status",
  coalesce(strftime(timezone('UTC', l.sent_at), '%Y-%m-%d %H:%M:%S'), '') AS "Sent At",
  l.retry_count AS "Retry Count", l.error_message AS "Error"
FROM (SELECT DISTINCT * FROM email_logs) l
LEFT JOIN contacts c ON c.id = l.contact_id LEFT JOIN campaigns k ON k.id = l.campaign_id
WHERE l.status = 'failed'
  AND CAST(timezone('UTC', l.sent_at) AS DATE) BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'
"""


def logs_export_provider(logs, campaigns, contacts, status=None, campaign_id=None, search=None) -> DataFrame:
    """Log search rows with the raw provider response, latest sent first."""
    cond = F.lit(True)
    if status:
        cond = cond & (F.col("status") == F.lit(status))
    if campaign_id not in (None, ""):
        cond = cond & (F.col("campaign_id") == F.lit(int(campaign_id)))
    base = logs.where(cond).select(
        "id", "campaign_id", "contact_id", "recipient_email", "status", "error_message", "provider_response", "sent_at"
    ).distinct()
    names = broadcast_if_small(
        campaigns.select(F.col("id").alias("campaign_id"), F.col("name").alias("_campaign")), bound=campaigns
    )
    j = base.join(names, "campaign_id", "left")
    if search:
        people = contacts.select(F.col("id").alias("contact_id"), F.col("name").alias("_contact"))
        j = j.join(people, "contact_id", "left").where(
            icontains(F.col("recipient_email"), search)
            | icontains(F.col("_campaign"), search)
            | icontains(F.col("_contact"), search)
        )
    return j.orderBy(F.col("sent_at").desc(), F.col("id").asc()).select(
        F.coalesce(F.col("_campaign"), F.lit("")).alias("Campaign"),
        F.col("recipient_email").alias("Recipient"),
        F.col("status").alias("Status"),
        F.col("error_message").alias("Error"),
        F.col("provider_response").alias("Provider"),
        utc_iso_text(F.col("sent_at")).alias("Sent At"),
    )


LOGS_EXPORT_PROVIDER_SQL = """
SELECT coalesce(k.name, '') AS "Campaign", l.recipient_email AS "Recipient", l.status AS "Status",
  l.error_message AS "Error", l.provider_response AS "Provider",
  CASE WHEN microsecond(l.sent_at) % 1000000 = 0
       THEN strftime(timezone('UTC', l.sent_at), '%Y-%m-%dT%H:%M:%S+00:00')
       ELSE strftime(timezone('UTC', l.sent_at), '%Y-%m-%dT%H:%M:%S.%f+00:00') END AS "Sent At"
FROM (SELECT DISTINCT id, campaign_id, recipient_email, status, error_message, provider_response, sent_at
      FROM email_logs WHERE status = 'failed') l
LEFT JOIN campaigns k ON k.id = l.campaign_id
"""


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------


def run_contacts_export(spark: SparkSession, base_dir: str, contact_ids=None, filters=None):
    rows = contacts_export(Tables(spark, base_dir).contacts, contact_ids, filters or {"college": "north"})
    out = new_run_dir(spark, "contacts_export") + "/contacts.csv"
    write_csv(rows, out)
    return rows


def run_logs_export_detail(
    spark: SparkSession, base_dir: str, campaign_id=None, status="failed", email=None,
    from_date=date(2026, 11, 1), to_date=date(2026, 11, 30),
):
    t = Tables(spark, base_dir)
    rows = logs_export_detail(t.email_logs, t.contacts, t.campaigns, campaign_id, status, email, from_date, to_date)
    write_csv(rows, new_run_dir(spark, "logs_export_detail") + "/email_logs.csv")
    return rows


def run_logs_export_provider(spark: SparkSession, base_dir: str, status="failed", campaign_id=None, search=None):
    t = Tables(spark, base_dir)
    rows = logs_export_provider(t.email_logs, t.campaigns, t.contacts, status, campaign_id, search)
    write_csv(rows, new_run_dir(spark, "logs_export_provider") + "/email_logs.csv")
    return rows
