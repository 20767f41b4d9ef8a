"""Outbound job: launch campaigns and write a provider-ready outbox.

Steps: launch transitions (with failed recipients of finished campaigns
requeued first), the send queue, batch numbers, mail merge and one request
body per message. Batches are numbered on the queue rows before the message
texts exist, so the range shuffle that spreads a large campaign moves ids and
contact fields, not rendered bodies; rendering is a projection after it.

A launch writes its outbox and the changed tables to a folder of its own; a run
that stopped starts again from the same tables, with a new folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard import defaults
from mailyard.functions.frames import broadcast_if_small
from mailyard.operators.campaigns import (
    CAMPAIGN_TRANSITIONS_SQL,
    apply_transitions,
    campaign_transitions,
    number_batches,
    requeue_failed,
)
from mailyard.operators.templates import mail_merge_sql, merge_queue, send_queue, usable_templates
from mailyard.session import checkpoint_dir, new_run_dir
from mailyard.sources.tables import Tables

OUTBOX_COLUMNS = (
    "campaign_contact_id",
    "campaign_id",
    "contact_id",
    "email",
    "subject",
    "body_html",
    "body_plain",
    "batch_no",
)


def ses_request(sender: str, email: Column, subject: Column, html: Column, text: Column) -> Column:
    """Request body of the first provider: the text part is always present."""

    def part(value):
        return F.struct(value.alias("Data"), F.lit("UTF-8").alias("Charset"))

    body = F.struct(
        F.lit(sender).alias("FromEmailAddress"),
        F.struct(F.array(email).alias("ToAddresses")).alias("Destination"),
        F.struct(
            F.struct(
                part(subject).alias("Subject"),
                F.struct(part(html).alias("Html"), part(F.coalesce(text, F.lit(""))).alias("Text")).alias("Body"),
            ).alias("Simple")
        ).alias("Content"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})


def brevo_request(sender_email: str, sender_name: str, email: Column, name: Column, subject: Column, html: Column, text: Column) -> Column:
    """Request body of the second provider: textContent only when non-empty."""
    body = F.struct(
        F.struct(F.lit(sender_email).alias("email"), F.lit(sender_name).alias("name")).alias("sender"),
        F.array(F.struct(email.alias("email"), name.alias("name"))).alias("to"),
        subject.alias("subject"),
        html.alias("htmlContent"),
        F.when(text != "", text).alias("textContent"),
    )
    return F.to_json(body, {"ignoreNullFields": "true"})


@dataclass
class Launch:
    outbox: DataFrame
    campaigns: DataFrame
    enrolments: DataFrame
    contacts: DataFrame
    transitions: DataFrame


PROVIDERS = ("ses", "brevo")


def _outbox(batched: DataFrame, campaigns: DataFrame, templates: DataFrame, provider: str, sender_email: str, sender_name: str) -> DataFrame:
    """Rendered messages with one request body each, for the chosen provider."""
    if provider not in PROVIDERS:
        raise ValueError(f"unknown provider {provider!r}")
    texts = [F.col(c) for c in ("subject", "body_html", "body_plain")]
    if provider == "ses":
        request = ses_request(sender_email, F.col("email"), *texts)
    else:
        request = brevo_request(sender_email, sender_name, F.col("email"), F.col("name"), *texts)
    merged = merge_queue(batched, campaigns, templates)
    return merged.select(*OUTBOX_COLUMNS, "start_offset_seconds", request.alias("request"))


def launch_campaigns(
    campaigns: DataFrame,
    enrolments: DataFrame,
    contacts: DataFrame,
    templates: DataFrame,
    as_of=defaults.AS_OF,
    action: str = "launch",
    sender_email: str = defaults.SENDER_EMAIL,
    sender_name: str = defaults.SENDER_NAME,
    provider: str = "ses",
) -> Launch:
    """Launch (or retry) every campaign the action accepts and build its outbox.

    A launch leaves campaigns without a usable template as they are: they would
    run without a message to send.
    """
    # One row per campaign, read by every output below: saved once.
    checkpoint_dir(campaigns.sparkSession)
    trans = campaign_transitions(campaigns, enrolments, templates, action)
    if action == "launch":
        ready = usable_templates(campaigns, templates).select("campaign_id", F.lit(True).alias("_ready"))
        trans = trans.join(ready, "campaign_id", "left")
        stopped = F.col("accepted") & F.col("_ready").isNull()
        trans = trans.select(
            "campaign_id",
            "old_status",
            F.when(stopped, F.col("old_status")).otherwise(F.col("new_status")).alias("new_status"),
            (F.col("accepted") & ~stopped).alias("accepted"),
            F.when(stopped, F.lit("Template missing or invalid")).otherwise(F.col("reason")).alias("reason"),
        )
    trans = trans.checkpoint(eager=True)
    accepted = trans.where(F.col("accepted"))
    if action == "launch":
        scope = accepted.where(F.col("old_status").isin("completed", "failed")).select("campaign_id")
    else:
        scope = accepted.select("campaign_id")
    rq = requeue_failed(campaigns, enrolments, contacts, scope)
    next_campaigns = apply_transitions(rq.campaigns, trans, as_of)
    launched = broadcast_if_small(accepted.select(F.col("campaign_id").alias("id")), bound=campaigns)
    running = next_campaigns.join(launched, "id", "left_semi")
    batched = number_batches(send_queue(running, rq.enrolments, rq.contacts), next_campaigns)
    if action == "retry":
        # Before rendering, so that no message texts are shuffled.
        batched = batched.join(rq.requeued.select("campaign_contact_id"), "campaign_contact_id", "left_semi")
    outbox = _outbox(batched, next_campaigns, templates, provider, sender_email, sender_name)
    return Launch(outbox, next_campaigns, rq.enrolments, rq.contacts, trans)


def launch(tables: Tables, folder: str, action: str, as_of=defaults.AS_OF, **sender) -> Tables:
    """Launch or retry campaigns; returns the tables with the launched campaigns and the ``outbox``."""
    t = tables
    made = launch_campaigns(t.campaigns, t.campaign_contacts, t.contacts, t.email_templates, as_of, action, **sender)
    return t.then(
        folder, outbox=made.outbox, campaigns=made.campaigns, campaign_contacts=made.enrolments, contacts=made.contacts
    )


def mail_merge_rows(campaigns, enrolments, contacts, templates) -> DataFrame:
    """mail_merge with the queue fields kept (email and name for request bodies)."""
    return merge_queue(send_queue(campaigns, enrolments, contacts), campaigns, templates)


def outbox_ses(campaigns, enrolments, contacts, templates, sender_email=defaults.SENDER_EMAIL) -> DataFrame:
    m = mail_merge_rows(campaigns, enrolments, contacts, templates)
    return m.select(
        "campaign_contact_id",
        ses_request(sender_email, F.col("email"), F.col("subject"), F.col("body_html"), F.col("body_plain")).alias("request"),
    )


def outbox_brevo(campaigns, enrolments, contacts, templates, sender_email=defaults.SENDER_EMAIL, sender_name=defaults.SENDER_NAME) -> DataFrame:
    m = mail_merge_rows(campaigns, enrolments, contacts, templates)
    return m.select(
        "campaign_contact_id",
        brevo_request(
            sender_email, sender_name, F.col("email"), F.col("name"), F.col("subject"), F.col("body_html"), F.col("body_plain")
        ).alias("request"),
    )


# ---------------------------------------------------------------------------
# SQL statements of the same results
# ---------------------------------------------------------------------------


def _queue_sql(campaign_ids_sql: str) -> str:
    """Unsent enrolments of the given campaigns with their live contacts (send-queue columns)."""
    return f"""
SELECT cc.id AS campaign_contact_id, cc.campaign_id, cc.contact_id, c.name, c.email, c.phone,
  c.college, c.extra_fields, k.name AS campaign_name
FROM campaign_contacts cc
JOIN campaigns k ON k.id = cc.campaign_id AND k.id IN ({campaign_ids_sql})
JOIN contacts c ON c.id = cc.contact_id AND c.is_valid
WHERE cc.delivery_status <> 'sent'
"""


def _outbox_sql(queue_sql: str, keep_sql: str = "") -> str:
    return (
        "WITH m AS ("
        + mail_merge_sql(queue_sql)
        + "), q AS ("
        + queue_sql
        + f"""), b AS (
  SELECT q.campaign_contact_id, q.campaign_id, q.contact_id, q.email,
    row_number() OVER (PARTITION BY q.campaign_id ORDER BY q.campaign_contact_id) AS rk,
    CASE WHEN k.batch_size IS NULL OR k.batch_size <= 0 THEN 50
         WHEN k.batch_size > 2000 THEN 2000 ELSE k.batch_size END AS size
  FROM q JOIN campaigns k ON k.id = q.campaign_id
)
SELECT b.campaign_contact_id, b.campaign_id, b.contact_id, b.email, m.subject, m.body_html, m.body_plain,
  CAST((b.rk - 1) // b.size AS BIGINT) AS batch_no
FROM b JOIN m USING (campaign_contact_id)
{keep_sql}
"""
    )


# Requeueing turns failed enrolments into pending ones, so the queue after a
# launch is the unsent enrolments of every accepted campaign.
LAUNCH_OUTBOX_SQL = _outbox_sql(
    _queue_sql("SELECT campaign_id FROM (" + CAMPAIGN_TRANSITIONS_SQL + ") WHERE accepted")
)

RETRY_OUTBOX_SQL = _outbox_sql(
    _queue_sql(
        "SELECT cc.campaign_id FROM campaign_contacts cc JOIN campaigns k ON k.id = cc.campaign_id "
        "WHERE cc.delivery_status = 'failed'"
    ),
    "WHERE b.campaign_contact_id IN (SELECT id FROM campaign_contacts WHERE delivery_status = 'failed')",
)


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------


def run_campaign_launch_outbox(spark: SparkSession, base_dir: str, as_of=defaults.AS_OF):
    after = launch(Tables(spark, base_dir), new_run_dir(spark, "campaign_launch_outbox"), "launch", as_of)
    return after.stored("outbox").select(*OUTBOX_COLUMNS)


def run_campaign_retry(spark: SparkSession, base_dir: str, as_of=defaults.AS_OF):
    after = launch(Tables(spark, base_dir), new_run_dir(spark, "campaign_retry"), "retry", as_of)
    return after.stored("outbox").select(*OUTBOX_COLUMNS)


def run_outbox_ses(spark: SparkSession, base_dir: str):
    t = Tables(spark, base_dir)
    return outbox_ses(t.campaigns, t.campaign_contacts, t.contacts, t.email_templates)


def run_outbox_brevo(spark: SparkSession, base_dir: str):
    t = Tables(spark, base_dir)
    return outbox_brevo(t.campaigns, t.campaign_contacts, t.contacts, t.email_templates)
