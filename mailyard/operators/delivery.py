"""Inbound delivery work: recorded provider attempts -> outcomes -> results,
and results applied to enrolments, contacts, logs and campaign counters.

Every step is keyed: attempts by attempt_id (repeated records are copies),
outcomes per (recipient, pass) by the smallest deciding attempt, results
by a result id derived from (run id, enrolment id). Applying results skips
result ids already present in the log, so running the job again on the
same attempts changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard import defaults
from mailyard.functions.frames import broadcast_if_small, distinct_by_copies, number_saved_rows
from mailyard.functions.jsontext import is_json, json_map
from mailyard.functions.text import strip
from mailyard.functions.timeutil import as_instant
from mailyard.operators.templates import merge_queue
from mailyard.session import checkpoint_dir, new_run_dir
from mailyard.sources.tables import Tables

# Seconds to wait before retrying, per response (a Retry-After of at most
# this many seconds is honoured on the first attempt, plus half a second).
RETRY_AFTER_LIMIT = 10
RETRY_AFTER_PAD = 0.5
WAIT_SERVER_ERROR = 2.0
WAIT_GATEWAY_TIMEOUT = 5.0
WAIT_TRANSPORT = 0.0
DEFERRED_ERROR = "Rate limited, deferred to second pass."
SERVER_ERRORS = (500, 502, 503)

ATTEMPT_COLUMNS = (
    "attempt_id",
    "run_id",
    "campaign_contact_id",
    "pass_no",
    "attempt_no",
    "status_code",
    "retry_after",
    "response_body",
    "error_text",
    "attempted_at",
    "received_at",
)


def retry_after_seconds(raw: Column) -> Column:
    """Retry-After as a signed integer clamped at 0; null when absent or not an integer."""
    s = strip(raw)
    n = F.when(s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast("bigint"))
    return F.when(n.isNotNull(), F.greatest(n, F.lit(0)))


def label_attempts(a: DataFrame) -> DataFrame:
    """Outcome, wait and error text of each recorded attempt."""
    code, first = F.col("status_code"), F.col("attempt_no") == 1
    ra = retry_after_seconds(F.col("retry_after"))
    is_2xx = code.between(200, 299)
    quick_429 = (code == 429) & first & ra.isNotNull() & (ra <= RETRY_AFTER_LIMIT)
    outcome = (
        F.when(is_2xx, F.lit("sent"))
        .when(quick_429, F.lit("retry"))
        .when(code == 429, F.when(F.col("pass_no") == 1, F.lit("deferred")).otherwise(F.lit("failed")))
        .when(code.isin(*SERVER_ERRORS) | (code == 504) | code.isNull(), F.when(first, F.lit("retry")).otherwise(F.lit("failed")))
        .otherwise(F.lit("failed"))
    )
    wait = (
        F.when(quick_429, ra.cast("double") + F.lit(RETRY_AFTER_PAD))
        .when(code.isin(*SERVER_ERRORS), F.lit(WAIT_SERVER_ERROR))
        .when(code == 504, F.lit(WAIT_GATEWAY_TIMEOUT))
        .when(code.isNull(), F.lit(WAIT_TRANSPORT))
    )
    labelled = a.withColumn("outcome", outcome)
    failure = F.coalesce(F.concat(F.lit("HTTP "), code.cast("string")), F.col("error_text"))
    error = F.when(F.col("outcome") == "failed", failure).when(F.col("outcome") == "deferred", F.lit(DEFERRED_ERROR))
    return labelled.withColumn(
        "wait_seconds", F.when(F.col("outcome") == "retry", wait)
    ).withColumn("error", error)


def attempt_outcomes(attempts: DataFrame) -> DataFrame:
    return label_attempts(distinct_by_copies(attempts, list(ATTEMPT_COLUMNS))).select(
        "attempt_id", "campaign_contact_id", "pass_no", "attempt_no", "outcome", "wait_seconds", "error"
    )


ATTEMPT_OUTCOMES_SQL = """
WITH a AS (
  SELECT DISTINCT attempt_id, campaign_contact_id, pass_no, attempt_no, status_code, retry_after, error_text
  FROM delivery_attempts
), b AS (
  SELECT *, CASE WHEN regexp_full_match(trim(retry_after, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+')
                 THEN greatest(TRY_CAST(trim(retry_after, ' ' || chr(9) || chr(10) || chr(13)) AS BIGINT), 0) END AS ra
  FROM a
), c AS (
  SELECT *,
    CASE WHEN status_code BETWEEN 200 AND 299 THEN 'sent'
         WHEN status_code = 429 AND attempt_no = 1 AND ra IS NOT NULL AND ra <= 10 THEN 'retry'
         WHEN status_code = 429 THEN CASE WHEN pass_no = 1 THEN 'deferred' ELSE 'failed' END
         WHEN status_code IN (500, 502, 503, 504) OR status_code IS NULL
              THEN CASE WHEN attempt_no = 1 THEN 'retry' ELSE 'failed' END
         ELSE 'failed' END AS outcome
  FROM b
)
SELECT attempt_id, campaign_contact_id, pass_no, attempt_no, outcome,
  CASE WHEN outcome <> 'retry' THEN NULL
       WHEN status_code = 429 THEN ra + 0.5
       WHEN status_code IN (500, 502, 503) THEN 2.0
       WHEN status_code = 504 THEN 5.0
       ELSE 0.0 END AS wait_seconds,
  CASE WHEN outcome = 'deferred' THEN 'Rate limited, deferred to second pass.'
       WHEN outcome = 'failed' THEN coalesce('HTTP ' || CAST(status_code AS VARCHAR), error_text) END AS error
FROM c
"""


def deciding_attempts(attempts: DataFrame) -> DataFrame:
    """Per recipient, the deciding attempt of each pass and whether its first attempt was seen.

    The deciding attempt is the non-retry attempt with the smallest attempt
    number. Repeated records change nothing, and neither does their order, so
    the same aggregate serves as the keyed state of a stream.
    """
    detail = F.struct("attempt_no", "outcome", "error", "run_id", "response_body")
    decides = F.col("outcome") != "retry"

    def of_pass(n: int) -> list[Column]:
        here = F.col("pass_no") == n
        first = F.max(here & (F.col("attempt_no") == 1))
        return [F.min_by(detail, F.when(here & decides, F.col("attempt_no"))).alias(f"p{n}"), first.alias(f"p{n}_first")]

    return label_attempts(attempts).groupBy("campaign_contact_id").agg(*of_pass(1), *of_pass(2))


def decided_results(deciding: DataFrame) -> DataFrame:
    """One result per recipient: pass 1's deciding attempt, or pass 2's when pass 1 deferred.

    ``settled`` tells whether a record still to arrive could change it: a
    decision on attempt 2 is settled only once attempt 1 of that pass has been
    seen, and a pass-2 decision also needs pass 1 settled.
    """
    settled = [(F.col(f"p{n}.attempt_no") == 1) | F.col(f"p{n}_first") for n in (1, 2)]
    use_p2 = (F.col("p1.outcome") == "deferred") & F.col("p2").isNotNull()
    d = F.when(use_p2, F.col("p2")).otherwise(F.col("p1"))
    decided = deciding.where(F.col("p1").isNotNull()).select(
        "campaign_contact_id",
        d.alias("d"),
        F.when(use_p2, 2).otherwise(1).alias("decided_pass"),
        # A deferral waits for the second pass.
        F.when(use_p2, settled[0] & settled[1]).otherwise(settled[0] & (F.col("p1.outcome") != "deferred")).alias("settled"),
    )
    return decided.select(
        "campaign_contact_id",
        F.when(F.col("d.outcome") == "deferred", F.lit("retrying")).otherwise(F.col("d.outcome")).alias("status"),
        (F.col("d.attempt_no") - 1).cast("int").alias("retry_count"),
        F.when(F.col("d.outcome") == "failed", F.col("d.error")).alias("error"),
        F.col("decided_pass").cast("int").alias("decided_pass"),
        F.col("d.run_id").alias("run_id"),
        F.col("d.response_body").alias("response_body"),
        "settled",
    )


def final_outcomes(attempts: DataFrame, with_details: bool = False) -> DataFrame:
    """One result per recipient; with details also the run id, the deciding response and ``settled``."""
    results = decided_results(deciding_attempts(attempts))
    return results if with_details else results.drop("run_id", "response_body", "settled")


FINAL_OUTCOMES_SQL = (
    "WITH o AS ("
    + ATTEMPT_OUTCOMES_SQL
    + """), d AS (
  SELECT campaign_contact_id, pass_no, arg_min(outcome, attempt_no) AS outcome,
         arg_min(error, attempt_no) AS error, min(attempt_no) AS attempt_no
  FROM o WHERE outcome <> 'retry' GROUP BY campaign_contact_id, pass_no
), p AS (
  SELECT p1.campaign_contact_id,
    CASE WHEN p1.outcome = 'deferred' AND p2.campaign_contact_id IS NOT NULL THEN 2 ELSE 1 END AS decided_pass,
    CASE WHEN p1.outcome = 'deferred' AND p2.campaign_contact_id IS NOT NULL THEN p2.outcome ELSE p1.outcome END AS outcome,
    CASE WHEN p1.outcome = 'deferred' AND p2.campaign_contact_id IS NOT NULL THEN p2.error ELSE p1.error END AS error,
    CASE WHEN p1.outcome = 'deferred' AND p2.campaign_contact_id IS NOT NULL THEN p2.attempt_no ELSE p1.attempt_no END AS attempt_no
  FROM (SELECT * FROM d WHERE pass_no = 1) p1
  LEFT JOIN (SELECT * FROM d WHERE pass_no = 2) p2 USING (campaign_contact_id)
)
SELECT campaign_contact_id,
  CASE WHEN outcome = 'deferred' THEN 'retrying' ELSE outcome END AS status,
  CAST(attempt_no - 1 AS INTEGER) AS retry_count,
  CASE WHEN outcome = 'failed' THEN error END AS error,
  CAST(decided_pass AS INTEGER) AS decided_pass
FROM p
"""
)


# ---------------------------------------------------------------------------
# Provider responses
# ---------------------------------------------------------------------------


def normalise_response(text: Column) -> Column:
    """Empty -> {}; not valid JSON -> {"raw": text}; else the JSON text itself."""
    empty = text.isNull() | (text == "")
    return (
        F.when(empty, F.lit("{}"))
        .when(is_json(text), text)
        .otherwise(F.to_json(F.struct(text.alias("raw"))))
    )


def response_detail(status: Column, error_message: Column, response: Column) -> Column:
    """What the log view shows: the error for failed rows, else the message id or 'N/A'."""
    fields = json_map(F.when(is_json(response), response))
    mid = F.nullif(F.try_element_at(fields, F.lit("messageId")), F.lit(""))
    alt = F.nullif(F.try_element_at(fields, F.lit("message_id")), F.lit(""))
    return F.when(status == "failed", error_message).otherwise(F.coalesce(mid, alt, F.lit("N/A")))


def provider_response_parse(logs: DataFrame) -> DataFrame:
    d = distinct_by_copies(logs, ["id", "status", "provider_response", "error_message"])
    return d.select(
        "id",
        "status",
        normalise_response(F.col("provider_response")).alias("response_json"),
        response_detail(F.col("status"), F.col("error_message"), F.col("provider_response")).alias("detail"),
    )


PROVIDER_RESPONSE_PARSE_SQL = """
WITH l AS (SELECT DISTINCT id, status, provider_response AS r, error_message FROM email_logs),
j AS (SELECT *, r IS NOT NULL AND r <> '' AND json_valid(r) AS ok FROM l)
SELECT id, status,
  CASE WHEN r IS NULL OR r = '' THEN '{}' WHEN ok THEN r ELSE CAST(json_object('raw', r) AS VARCHAR) END AS response_json,
  CASE WHEN status = 'failed' THEN error_message
       ELSE coalesce(nullif(CASE WHEN ok THEN json_extract_string(r, '$.messageId') END, ''),
                     nullif(CASE WHEN ok THEN json_extract_string(r, '$.message_id') END, ''), 'N/A') END AS detail
FROM j
"""


# ---------------------------------------------------------------------------
# Recovery view of the log
# ---------------------------------------------------------------------------


def results_latest(logs: DataFrame) -> DataFrame:
    """Last sent or failed log per (campaign, contact): latest created_at, then larger id."""
    outcome = logs.where(F.col("status").isin("sent", "failed")).select(
        "id", "campaign_id", "contact_id", "status", "error_message", "created_at"
    )
    last = F.max_by(F.struct("id", "status", "error_message", "created_at"), F.struct("created_at", "id"))
    return (
        outcome.groupBy("campaign_id", "contact_id")
        .agg(last.alias("r"))
        .select(
            "campaign_id",
            "contact_id",
            F.col("r.id").alias("log_id"),
            F.col("r.status").alias("status"),
            F.col("r.error_message").alias("error_message"),
            F.col("r.created_at").alias("created_at"),
        )
    )


RESULTS_LATEST_SQL = """
SELECT campaign_id, contact_id, id AS log_id, status, error_message, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign_id, contact_id ORDER BY created_at DESC, id DESC) AS rn
  FROM (SELECT DISTINCT id, campaign_id, contact_id, status, error_message, created_at FROM email_logs
        WHERE status IN ('sent', 'failed'))
) WHERE rn = 1
"""


# ---------------------------------------------------------------------------
# Applying results
# ---------------------------------------------------------------------------

LOG_ENTRY_COLUMNS = (
    "campaign_contact_id",
    "campaign_id",
    "contact_id",
    "recipient_email",
    "subject_used",
    "status",
    "provider_response",
    "error_message",
    "retry_count",
    "sent_at",
)
SENT_ERROR = ""
FAILED_ERROR = "Send failed"


def result_id(run_id: Column, campaign_contact_id: Column) -> Column:
    """Stable id of one delivery result: a hash of the run and the enrolment."""
    return F.sha2(F.concat_ws(":", F.coalesce(run_id, F.lit("")), campaign_contact_id.cast("string")), 256)


@dataclass
class Applied:
    enrolment_rows: DataFrame
    report: DataFrame
    enrolments: DataFrame
    contacts: DataFrame
    campaigns: DataFrame
    log_entries: DataFrame
    new_logs: DataFrame
    logs: DataFrame


def pending_results(attempts: DataFrame, enrolments: DataFrame, logs: DataFrame) -> DataFrame:
    """Sent or failed results of enrolments whose result id is not yet logged."""
    res = final_outcomes(attempts, with_details=True).where(F.col("status").isin("sent", "failed"))
    owners = enrolments.select(F.col("id").alias("campaign_contact_id"), "campaign_id", "contact_id")
    res = res.join(owners, "campaign_contact_id").withColumn(
        "result_id", result_id(F.col("run_id"), F.col("campaign_contact_id"))
    )
    if "result_id" in logs.columns:
        done = logs.select("result_id").where(F.col("result_id").isNotNull()).distinct()
        res = res.join(done, "result_id", "left_anti")
    return res


def apply_results(
    attempts: DataFrame,
    enrolments: DataFrame,
    contacts: DataFrame,
    campaigns: DataFrame,
    logs: DataFrame,
    as_of=defaults.AS_OF,
    templates: DataFrame | None = None,
) -> Applied:
    """Apply each not-yet-applied sent or failed result once.

    With ``templates``, log entries carry the subject that the recipient got.
    """
    res = pending_results(attempts, enrolments, logs)
    return apply_result_rows(res, enrolments, contacts, campaigns, logs, as_of, templates)


def with_subjects(res: DataFrame, contacts: DataFrame, campaigns: DataFrame, templates: DataFrame | None) -> DataFrame:
    """Results with the recipient's email and the subject rendered for them (null without a usable template)."""
    if templates is None:
        people = contacts.select(F.col("id").alias("contact_id"), "email")
        return res.join(people, "contact_id", "left").withColumn("subject", F.lit(None).cast("string"))
    people = contacts.select(F.col("id").alias("contact_id"), "name", "email", "phone", "college", "extra_fields")
    names = campaigns.select(F.col("id").alias("campaign_id"), F.col("name").alias("campaign_name"))
    queue = res.join(people, "contact_id", "left").join(
        broadcast_if_small(names, bound=campaigns), "campaign_id", "left"
    )
    return merge_queue(queue, campaigns, templates, fields=("subject",), how="left")


def apply_result_rows(
    res: DataFrame,
    enrolments: DataFrame,
    contacts: DataFrame,
    campaigns: DataFrame,
    logs: DataFrame,
    as_of=defaults.AS_OF,
    templates: DataFrame | None = None,
) -> Applied:
    """Apply result rows (campaign_contact_id, campaign_id, contact_id, result_id,
    status, retry_count, error, response_body) to the tables."""
    stamp = F.lit(as_instant(as_of)).cast("timestamp")
    # The results feed five outputs; saving them once means each output reads
    # them instead of recomputing outcomes from the attempts.
    checkpoint_dir(res.sparkSession)
    res = res.checkpoint(eager=True)
    sent = F.col("status") == "sent"
    rows = res.select(
        "campaign_contact_id",
        "campaign_id",
        "contact_id",
        "result_id",
        "status",
        "error",
        "response_body",
        F.col("status").alias("delivery_status"),
        F.when(sent, stamp).alias("sent_at"),
        "retry_count",
        F.when(sent, F.lit(SENT_ERROR)).otherwise(F.lit(FAILED_ERROR)).alias("last_error_message"),
    )

    upd = rows.select(
        F.col("campaign_contact_id").alias("id"),
        F.col("delivery_status").alias("_st"),
        F.col("sent_at").alias("_sent_at"),
        F.col("retry_count").alias("_rc"),
        F.col("last_error_message").alias("_err"),
        F.lit(True).alias("_hit"),
    )
    j = enrolments.join(upd, "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    next_enrolments = j.select(
        *[
            F.when(hit, F.col("_st")).otherwise(F.col(c)).alias(c)
            if c == "delivery_status"
            else F.when(hit, F.col("_sent_at")).otherwise(F.col(c)).cast("timestamp").alias(c)
            if c == "sent_at"
            else F.when(hit, F.col("_rc")).otherwise(F.col(c)).cast("int").alias(c)
            if c == "retry_count"
            else F.when(hit, F.col("_err")).otherwise(F.col(c)).alias(c)
            if c == "last_error_message"
            else F.col(c)
            for c in enrolments.columns
        ]
    )

    per_contact = rows.groupBy(F.col("contact_id").alias("id")).agg(
        F.when(F.max(F.col("status") == "failed"), F.lit("failed")).otherwise(F.lit("sent")).alias("_cst")
    )
    next_contacts = contacts.join(per_contact, "id", "left").withColumn(
        "email_status", F.coalesce(F.col("_cst"), F.col("email_status"))
    ).select(*contacts.columns)

    deltas = rows.groupBy("campaign_id").agg(
        F.count_if(sent).alias("sent_delta"), F.count_if(~sent).alias("failed_delta")
    )
    open_left = next_enrolments.groupBy("campaign_id").agg(
        F.count_if(F.col("delivery_status").isin("pending", "retrying")).alias("_open")
    )
    stored = campaigns.select(F.col("id").alias("campaign_id"), "sent_count", "failed_count", "pending_count", "status")
    report = (
        deltas.join(broadcast_if_small(stored, bound=campaigns), "campaign_id", "left")
        .join(open_left, "campaign_id", "left")
        .select(
            "campaign_id",
            "sent_delta",
            "failed_delta",
            (F.col("sent_count") + F.col("sent_delta")).cast("bigint").alias("sent_count"),
            (F.col("failed_count") + F.col("failed_delta")).cast("bigint").alias("failed_count"),
            (F.col("pending_count") - F.col("sent_delta") - F.col("failed_delta")).cast("bigint").alias("pending_count"),
            F.when(F.coalesce(F.col("_open"), F.lit(0)) == 0, F.lit("completed")).otherwise(F.col("status")).alias("status"),
        )
    )
    # Per-campaign deltas: AQE broadcasts them from their measured size.
    moved = (
        report.select(
            F.col("campaign_id").alias("id"),
            F.col("sent_count").alias("_s"),
            F.col("failed_count").alias("_f"),
            F.col("pending_count").alias("_p"),
            F.col("status").alias("_status"),
        )
    )
    cj = campaigns.join(moved, "id", "left")
    touched = F.col("_s").isNotNull()
    closed = touched & (F.col("_status") == "completed")
    next_campaigns = cj.select(
        *[
            F.when(touched, F.col("_s")).otherwise(F.col(c)).cast("int").alias(c)
            if c == "sent_count"
            else F.when(touched, F.col("_f")).otherwise(F.col(c)).cast("int").alias(c)
            if c == "failed_count"
            else F.when(touched, F.col("_p")).otherwise(F.col(c)).cast("int").alias(c)
            if c == "pending_count"
            else F.when(touched, F.col("_status")).otherwise(F.col(c)).alias(c)
            if c == "status"
            else F.when(closed, stamp).otherwise(F.col(c)).alias(c)
            if c == "completed_at"
            else F.when(closed, F.lit("")).otherwise(F.col(c)).alias(c)
            if c == "failure_reason"
            else F.col(c)
            for c in campaigns.columns
        ]
    )

    base = logs.agg(F.max("id")).first()[0] or 0
    # The result rows are saved, so they can be numbered without a shuffle.
    entries = with_subjects(number_saved_rows(res, "_pos"), contacts, campaigns, templates).select(
        "campaign_contact_id",
        (F.lit(int(base)) + F.col("_pos")).alias("id"),
        "campaign_id",
        "contact_id",
        F.coalesce(F.col("email"), F.lit("")).alias("recipient_email"),
        F.coalesce(F.col("subject"), F.lit("")).alias("subject_used"),
        "status",
        normalise_response(F.col("response_body")).alias("provider_response"),
        F.coalesce(F.col("error"), F.lit("")).alias("error_message"),
        "retry_count",
        stamp.alias("sent_at"),
        stamp.alias("created_at"),
        "result_id",
    )
    new_logs = entries.drop("campaign_contact_id")
    prior = logs if "result_id" in logs.columns else logs.withColumn("result_id", F.lit(None).cast("string"))
    all_logs = prior.unionByName(new_logs.select(*prior.columns))
    enrolment_rows = rows.select("campaign_contact_id", "delivery_status", "sent_at", "retry_count", "last_error_message")
    return Applied(enrolment_rows, report, next_enrolments, next_contacts, next_campaigns, entries, new_logs, all_logs)


APPLY_RESULTS_SQL = (
    "WITH f AS ("
    + FINAL_OUTCOMES_SQL
    + """)
SELECT f.campaign_contact_id, f.status AS delivery_status,
  CASE WHEN f.status = 'sent' THEN TIMESTAMPTZ '2026-11-30 00:00:00+00' END AS sent_at,
  f.retry_count,
  CASE WHEN f.status = 'sent' THEN '' ELSE 'Send failed' END AS last_error_message
FROM f JOIN campaign_contacts cc ON cc.id = f.campaign_contact_id
WHERE f.status IN ('sent', 'failed')
"""
)

DELIVERY_COMMIT_SQL = (
    "WITH f AS ("
    + FINAL_OUTCOMES_SQL
    + """), r AS (
  SELECT cc.id, cc.campaign_id, f.status FROM f JOIN campaign_contacts cc ON cc.id = f.campaign_contact_id
  WHERE f.status IN ('sent', 'failed')
), d AS (
  SELECT campaign_id, count(*) FILTER (WHERE status = 'sent') AS sent_delta,
         count(*) FILTER (WHERE status = 'failed') AS failed_delta
  FROM r GROUP BY campaign_id
), o AS (
  SELECT cc.campaign_id, count(*) FILTER (
    WHERE r.id IS NULL AND cc.delivery_status IN ('pending', 'retrying')) AS open_left
  FROM campaign_contacts cc LEFT JOIN r ON r.id = cc.id GROUP BY cc.campaign_id
)
SELECT d.campaign_id, d.sent_delta, d.failed_delta,
  CAST(k.sent_count + d.sent_delta AS BIGINT) AS sent_count,
  CAST(k.failed_count + d.failed_delta AS BIGINT) AS failed_count,
  CAST(k.pending_count - d.sent_delta - d.failed_delta AS BIGINT) AS pending_count,
  CASE WHEN coalesce(o.open_left, 0) = 0 THEN 'completed' ELSE k.status END AS status
FROM d LEFT JOIN campaigns k ON k.id = d.campaign_id LEFT JOIN o ON o.campaign_id = d.campaign_id
"""
)


def commit_results(tables: Tables, folder: str, as_of=defaults.AS_OF) -> tuple[Applied, Tables]:
    """Apply the recorded attempts; returns what was applied, and the tables with it.

    The log only grows, so only its new rows are written. They carry their
    result ids: a second run on the resulting tables applies nothing.
    """
    t = tables
    applied = apply_results(
        t.delivery_attempts, t.campaign_contacts, t.contacts, t.campaigns, t.email_logs, as_of, t.email_templates
    )
    after = t.then(
        folder,
        added={"email_logs": applied.new_logs},
        campaign_contacts=applied.enrolments,
        contacts=applied.contacts,
        campaigns=applied.campaigns,
        delivery_report=applied.report,
    )
    return applied, after


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------


def run_attempt_outcomes(spark: SparkSession, base_dir: str):
    return attempt_outcomes(Tables(spark, base_dir).delivery_attempts)


def run_final_outcomes(spark: SparkSession, base_dir: str):
    return final_outcomes(Tables(spark, base_dir).delivery_attempts)


def run_provider_response_parse(spark: SparkSession, base_dir: str):
    return provider_response_parse(Tables(spark, base_dir).email_logs)


def run_results_latest(spark: SparkSession, base_dir: str):
    return results_latest(Tables(spark, base_dir).email_logs)


def run_apply_results(spark: SparkSession, base_dir: str, as_of=defaults.AS_OF):
    applied, _ = commit_results(Tables(spark, base_dir), new_run_dir(spark, "apply_results"), as_of)
    return applied.enrolment_rows


def run_delivery_commit(spark: SparkSession, base_dir: str, as_of=defaults.AS_OF):
    _, after = commit_results(Tables(spark, base_dir), new_run_dir(spark, "delivery_commit"), as_of)
    return after.stored("delivery_report")


def run_delivery_log_append(spark: SparkSession, base_dir: str, as_of=defaults.RUN_TIME):
    applied, _ = commit_results(Tables(spark, base_dir), new_run_dir(spark, "delivery_log_append"), as_of)
    return applied.log_entries.select(*LOG_ENTRY_COLUMNS)
