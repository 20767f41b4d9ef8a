"""Nightly rollup job: yesterday (or a backfill range) per campaign and
globally, upserted into the stored rollups.

A run for the same range replaces its days instead of adding to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard import defaults
from mailyard.functions.timeutil import utc_date
from mailyard.operators.rollups import ROLLUP_COLUMNS, daily_rollups, lifetime_from_days, upsert_days
from mailyard.session import new_run_dir
from mailyard.sources.tables import Tables


def roll_up(tables: Tables, rollups_dir: str, first=defaults.ROLLUP_FIRST, last=defaults.ROLLUP_LAST) -> DataFrame:
    """Upsert the range into the stored rollups; returns the range's rows as written."""
    rows = daily_rollups(tables.email_logs, tables.campaigns, tables.contacts, first, last)
    written = upsert_days(rows, rollups_dir)
    return written.where(F.col("date").between(F.lit(first), F.lit(last))).select(*ROLLUP_COLUMNS)


def run_nightly_rollup(spark: SparkSession, base_dir: str, first=defaults.ROLLUP_FIRST, last=defaults.ROLLUP_LAST):
    return roll_up(Tables(spark, base_dir), new_run_dir(spark, "nightly_rollup"), first, last)


def run_lifetime_from_days(spark: SparkSession, base_dir: str, last=defaults.ROLLUP_LAST, as_of=defaults.AS_OF) -> DataFrame:
    """Roll up every day of the log to ``last``, then bring the lifetime figures up to date from those days and the rest of the log."""
    tables, folder = Tables(spark, base_dir), new_run_dir(spark, "lifetime_from_days")
    first = tables.email_logs.agg(F.min(utc_date(F.col("sent_at")))).first()[0]
    roll_up(tables, folder, min(first or last, last), last)
    rows = lifetime_from_days(spark.read.parquet(folder), tables.email_logs, tables.campaigns, tables.contacts, as_of)
    return rows.select(*ROLLUP_COLUMNS)
