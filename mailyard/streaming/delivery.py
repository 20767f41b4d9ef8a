"""Streaming delivery results: tables and campaign progress that follow every micro-batch.

The stream's state is keyed by recipient and holds the deciding attempt of each
pass, so a batch costs what its own records cost, however long the history is.
Repeated records and late ones leave the state as any other order would.

Each batch brings the recipients it changed, and writes plain Parquet folders
under one folder of tables, replacing only the partitions that hold them:

* ``campaign_contacts``, ``contacts`` and ``campaigns``: the current tables.
  Enrolments also carry the recipient's latest ``outcome`` and the batch that
  applied it; a result is applied once no later record can change it.
* ``email_logs``: the log entries, in one partition for each batch.
* ``progress``: sent, failed and deferred recipients per campaign.

A batch that is run again after a stop writes the same rows once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard import defaults
from mailyard.functions.frames import save
from mailyard.operators.delivery import apply_result_rows, deciding_attempts, decided_results, result_id
from mailyard.plans.writes import batch_before, committed, write_parts
from mailyard.sources.tables import Tables

ATTEMPT_SCHEMA = (
    "attempt_id bigint, run_id string, campaign_contact_id bigint, pass_no int, attempt_no int, "
    "status_code int, retry_after string, response_body string, error_text string, "
    "attempted_at timestamp, received_at timestamp"
)
OUTCOME = ("status", "retry_count", "error", "run_id", "response_body", "settled")
OUTCOME_TYPE = "struct<status string, retry_count int, error string, run_id string, response_body string, settled boolean>"
APPLIED = ("sent", "failed")
# The batch number under which results still waiting at the end are applied.
LAST_BATCH = 2**31 - 1


def part_of(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def open_tables(base: Tables, tables_dir: str, parts: int = 64) -> None:
    """Lay out the tables that the stream changes, unless an earlier run has done so.

    An enrolment lies with the others of its campaign, so that a batch touches
    the campaigns that are being sent. ``parts`` is the number of partitions.
    """
    if committed(base.spark, f"{tables_dir}/opened"):
        return
    enrolments = base.campaign_contacts.withColumn("outcome", F.lit(None).cast(OUTCOME_TYPE)).withColumn("applied_batch", F.lit(None).cast("int"))
    layout = {
        "campaign_contacts": enrolments.withColumn("part", part_of("campaign_id", parts)),
        "contacts": base.contacts.withColumn("part", part_of("id", parts)),
        "campaigns": base.campaigns.withColumn("last_batch", F.lit(-1)).withColumn("part", part_of("id", parts)),
    }
    for name, df in layout.items():
        write_parts(df, f"{tables_dir}/{name}")
    base.spark.range(parts).write.parquet(f"{tables_dir}/opened")


def table_parts(spark: SparkSession, path: str, hits: DataFrame, key: str) -> DataFrame:
    """The partitions of a table that hold the keys of ``hits`` (a column named ``key``)."""
    table = spark.read.parquet(path)
    found = table.select(F.col(key).alias("key"), "part").join(hits.select("key"), "key", "left_semi")
    # At most one row for each partition of the table.
    return table.where(F.col("part").isin([r["part"] for r in found.select("part").distinct().collect()]))


def last_log_id(base: Tables, tables_dir: str, batch: int) -> DataFrame:
    """A log of one row, with the largest id so far; only the newest batch is read for it."""
    logs = batch_before(base.spark, f"{tables_dir}/email_logs", batch)
    logs = base.email_logs if logs is None else logs
    return logs.agg(F.max("id").alias("id")).withColumn("result_id", F.lit(None).cast("string"))


def merge_outcomes(enrolments: DataFrame, changes: DataFrame, batch: int) -> DataFrame:
    """Enrolments with the latest outcomes; those that can be applied now get this batch's number."""
    new = changes.select(F.col("campaign_contact_id").alias("id"), F.struct(*OUTCOME).alias("new"))
    merged = enrolments.join(new, "id", "left").withColumn("outcome", F.coalesce("new", "outcome"))
    ready = F.col("new").isNotNull() & F.col("outcome.settled") & F.col("outcome.status").isin(*APPLIED)
    first = F.coalesce("applied_batch", F.when(ready, F.lit(batch)))
    return merged.withColumn("applied_batch", first).select(*enrolments.columns)


def commit_batch(changes: DataFrame, batch: int, base: Tables, tables_dir: str, as_of=defaults.AS_OF) -> None:
    """Bring the tables up to date with the results that a batch changed."""
    spark = base.spark
    changes = save(changes)
    if changes.isEmpty():
        return
    hits = changes.select(F.col("campaign_contact_id").alias("key"))
    enrolments = save(merge_outcomes(table_parts(spark, f"{tables_dir}/campaign_contacts", hits, "id"), changes, batch))
    results = enrolments.where(F.col("applied_batch") == batch).select(
        F.col("id").alias("campaign_contact_id"), "campaign_id", "contact_id", "outcome.*"
    )
    results = results.withColumn("result_id", result_id(F.col("run_id"), F.col("campaign_contact_id")))
    if "result_id" in base.email_logs.columns:
        results = results.join(base.email_logs.select("result_id"), "result_id", "left_anti")
    results = save(results)
    if not results.isEmpty():
        contacts = table_parts(spark, f"{tables_dir}/contacts", results.select(F.col("contact_id").alias("key")), "id")
        campaigns = table_parts(spark, f"{tables_dir}/campaigns", results.select(F.col("campaign_id").alias("key")), "id")
        logs = last_log_id(base, tables_dir, batch)
        applied = apply_result_rows(results, enrolments, contacts, campaigns, logs, as_of, base.email_templates)
        write_parts(applied.new_logs.withColumn("batch", F.lit(batch)), f"{tables_dir}/email_logs", "batch")
        write_parts(applied.contacts, f"{tables_dir}/contacts")
        # Counters move once: what this batch counted before a stop stays as it is.
        moved = applied.campaigns.where(F.col("last_batch") < batch).withColumn("last_batch", F.lit(batch))
        write_parts(moved.unionByName(campaigns.where(F.col("last_batch") >= batch)), f"{tables_dir}/campaigns")
        enrolments = applied.enrolments
    count = lambda status: F.count_if(F.col("outcome.status") == status)
    counts = enrolments.groupBy("part", "campaign_id").agg(count("sent").alias("sent"), count("failed").alias("failed"), count("retrying").alias("deferred"))
    write_parts(counts, f"{tables_dir}/progress")
    write_parts(enrolments, f"{tables_dir}/campaign_contacts")


def run_delivery_stream(
    base: Tables, landing_dir: str, tables_dir: str, checkpoint: str, files_per_batch: int = 10, as_of=defaults.AS_OF, parts: int = 64
) -> None:
    """Process every landed attempt file that is available now, then stop.

    ``base`` holds the tables to start from. The same ``tables_dir`` and
    ``checkpoint`` continue where an earlier run stopped.
    """
    open_tables(base, tables_dir, parts)
    stream = (
        base.spark.readStream.schema(ATTEMPT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )
    query = (
        decided_results(deciding_attempts(stream))
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, batch: commit_batch(df, batch, base, tables_dir, as_of))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def close_run(base: Tables, tables_dir: str, as_of=defaults.AS_OF) -> None:
    """Apply results that still wait for an earlier attempt, once the input is known to be complete."""
    waiting = F.col("applied_batch").isNull() & F.col("outcome.status").isin(*APPLIED)
    left = base.spark.read.parquet(f"{tables_dir}/campaign_contacts").where(waiting)
    left = left.select(F.col("id").alias("campaign_contact_id"), "outcome.*").withColumn("settled", F.lit(True))
    commit_batch(left, LAST_BATCH, base, tables_dir, as_of)


def applied_enrolments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrolments whose result the stream has applied."""
    applied = spark.read.parquet(f"{tables_dir}/campaign_contacts").where(F.col("applied_batch").isNotNull())
    return applied.select(F.col("id").alias("campaign_contact_id"), "delivery_status", "retry_count", "last_error_message")


def running_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sent, failed, deferred and pending recipients of every campaign with a result so far."""
    counts = spark.read.parquet(f"{tables_dir}/progress").where("sent + failed + deferred > 0")
    totals = spark.read.parquet(f"{tables_dir}/campaigns").select(F.col("id").alias("campaign_id"), "total_recipients")
    pending = F.greatest(F.coalesce("total_recipients", F.lit(0)) - F.col("sent") - F.col("failed"), F.lit(0))
    return counts.join(totals, "campaign_id", "left").select("campaign_id", "sent", "failed", "deferred", pending.cast("bigint").alias("pending"))
