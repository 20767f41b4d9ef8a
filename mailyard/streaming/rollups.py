"""Streaming daily rollup of the delivery log.

Log rows arrive in write order. Repeated rows are dropped by id within the
watermark, and sent and failed logs are counted in one-day UTC windows per
campaign. A day is final once the watermark (latest sent_at seen minus one
day) passes its end; each micro-batch upserts the days it finished into the
rollup table that the nightly job keeps too.

A row written more than a day after its sent_at can arrive behind the
watermark and be dropped by the stream, and the last days stay open when the
input ends. The backfill counts those campaigns' days from the stored log and
upserts them; all other rows stay as the stream counted them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.functions.frames import distinct_by_copies, save
from mailyard.functions.timeutil import utc_date
from mailyard.operators.rollups import campaign_rows, upsert_days
from mailyard.sources.tables import Tables

LOG_SCHEMA = (
    "id bigint, campaign_id bigint, contact_id bigint, recipient_email string, subject_used string, "
    "status string, provider_response string, error_message string, retry_count int, "
    "sent_at timestamp, created_at timestamp"
)
LATENESS = "1 day"
DAY_MICROS = 86_400_000_000


def windowed_counts(logs: DataFrame) -> DataFrame:
    dedup = logs.withWatermark("sent_at", LATENESS).dropDuplicatesWithinWatermark(["id"])
    return dedup.groupBy(F.window("sent_at", "1 day"), "campaign_id").agg(
        F.count_if(F.col("status") == "sent").alias("sent"),
        F.count_if(F.col("status") == "failed").alias("failed"),
    )


def run_daily_rollup_stream(
    tables: Tables, landing_dir: str, rollups_dir: str, checkpoint: str, files_per_batch: int = 7
) -> None:
    """Process every landed log file that is available now, then stop."""
    stream = (
        tables.spark.readStream.schema(LOG_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )

    def finished_days(df: DataFrame, epoch: int) -> None:
        counts = save(df.select(utc_date(F.col("window.start")).alias("date"), "campaign_id", "sent", "failed"))
        if not counts.isEmpty():  # run again after a stop, it writes the same rows
            upsert_days(campaign_rows(counts, tables.campaigns, tables.contacts), rollups_dir)

    query = (
        windowed_counts(stream)
        .writeStream.outputMode("append")
        .foreachBatch(finished_days)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def missed_counts(logs: DataFrame) -> DataFrame:
    """Counts of every (date, campaign) that the stream may have left incomplete.

    These have rows written over a day late, or their day was still open when
    the log ended.
    """
    last = logs.agg(F.max("sent_at")).first()[0]
    late = F.unix_micros("created_at") - F.unix_micros("sent_at") > DAY_MICROS
    still_open = F.col("date") >= utc_date(F.lit(last).cast("timestamp") - F.expr("INTERVAL 1 DAY"))
    return (
        distinct_by_copies(logs, ["id", "campaign_id", "status", "sent_at", "created_at"])
        .groupBy(utc_date(F.col("sent_at")).alias("date"), "campaign_id")
        .agg(
            F.count_if(F.col("status") == "sent").alias("sent"),
            F.count_if(F.col("status") == "failed").alias("failed"),
            F.bool_or(late).alias("late"),
        )
        .where(F.col("late") | still_open)
        .drop("late")
    )


def backfill_rollups(tables: Tables, rollups_dir: str) -> DataFrame:
    """Upsert what the stream missed; returns the stored rollups."""
    counts = save(missed_counts(tables.email_logs))
    return upsert_days(campaign_rows(counts, tables.campaigns, tables.contacts), rollups_dir)
