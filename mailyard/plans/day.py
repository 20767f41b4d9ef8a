"""A day's jobs in turn: import uploads, commit delivery results, roll the days up.

Each job reads the tables that the one before left. None changes its input, so
a day that stopped is run again with a new folder.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mailyard import defaults
from mailyard.operators.delivery import commit_results
from mailyard.plans.importing import import_uploads
from mailyard.plans.nightly import roll_up
from mailyard.session import new_run_dir
from mailyard.sources.tables import Tables


def run_day(
    tables: Tables, folder: str, rollups_dir: str, first: date, last: date, as_of=defaults.RUN_TIME
) -> tuple[DataFrame, Tables]:
    """Run the day's jobs; returns the rollup rows of ``first`` to ``last``, and the tables afterwards."""
    tables = import_uploads(tables, f"{folder}/import")
    _, tables = commit_results(tables, f"{folder}/delivery", as_of)
    return roll_up(tables, rollups_dir, first, last), tables


def run_campaign_day_cycle(
    spark: SparkSession, base_dir: str, first: date = defaults.DAY_CYCLE_FIRST, last: date = defaults.AS_OF
) -> DataFrame:
    folder = new_run_dir(spark, "campaign_day_cycle")
    return run_day(Tables(spark, base_dir), folder, f"{folder}/rollups", first, last)[0]
