"""Streaming jobs against their batch counterparts on small made-up inputs.

Each input file is written with an increasing modification time, which is
the order the file stream source picks files up in.
"""

import datetime as dt
import os
import time

import pytest
from compare import spark_rows
from pyspark.sql import functions as F

from mailyard.operators import delivery
from mailyard.operators.rollups import daily_counts
from mailyard.plans.importing import import_basic
from mailyard.sources.tables import Tables
from mailyard.streaming import delivery as delivery_stream
from mailyard.streaming import rollups as rollup_stream

UTC = dt.timezone.utc


def land(spark, rows, schema, folder, name, stamp):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (stamp, stamp))


def attempt(aid, cc, p, a, code, received_day, ra=None):
    t = dt.datetime(2026, 10, received_day, 12, 0, tzinfo=UTC)
    return (aid, "run-1", cc, p, a, code, ra, "{}", None if code else "TimeoutError()", t, t)


def small_base(spark, folder):
    """Three enrolments in two campaigns, made up for these tests."""
    day = dt.datetime(2026, 10, 1, tzinfo=UTC)
    tables = {
        "campaign_contacts": ([(i, c, p, "pending", None, 0, "") for i, c, p in ((10, 7, 100), (11, 7, 101), (12, 8, 102))],
                              "id long, campaign_id long, contact_id long, delivery_status string, sent_at timestamp, retry_count int, last_error_message string"),
        "contacts": ([(i, "N", f"{i}@x.org", None, None, "{}", "pending", True) for i in (100, 101, 102, 103)],
                     "id long, name string, email string, phone string, college string, extra_fields string, email_status string, is_valid boolean"),
        "campaigns": ([(7, "A", 1, "running", 5, 0, 0, 5, None, ""), (8, "B", 1, "running", 1, 0, 0, 1, None, "")],
                      "id long, name string, template_id long, status string, total_recipients int, sent_count int, failed_count int, pending_count int, completed_at timestamp, failure_reason string"),
        "email_templates": ([(1, "T", "Hello {{ name }}", "b", "", True, True, day)],
                            "id long, name string, subject string, body_html string, body_plain string, is_active boolean, is_valid boolean, created_at timestamp"),
        "email_logs": ([(500,)], "id long"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return Tables(spark, folder)


def test_delivery_stream_changes_tables_in_every_batch(spark, tmp_path, monkeypatch):
    schema = delivery_stream.ATTEMPT_SCHEMA
    first = [attempt(1, 10, 1, 2, 201, 1), attempt(3, 11, 1, 1, 429, 1, "60"), attempt(5, 12, 1, 1, 503, 1), attempt(8, 12, 1, 2, 201, 1)]
    second = [
        attempt(1, 10, 1, 2, 201, 1),  # a repeated record
        attempt(2, 10, 1, 1, 401, 4),  # arrives days late and decides recipient 10
        attempt(4, 11, 2, 2, 201, 2),  # its first attempt never arrives
    ]
    base = small_base(spark, str(tmp_path / "base"))
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    run = lambda: delivery_stream.run_delivery_stream(base, landing, out, ckpt, files_per_batch=1, parts=4)
    read = lambda name, *cols: sorted(tuple(r) for r in spark.read.parquet(f"{out}/{name}").select(*cols).collect())
    progress = lambda: sorted(tuple(r) for r in delivery_stream.running_progress(spark, out).collect())
    now = time.time()
    land(spark, first, schema, landing, "a", now - 20)
    run()
    # Recipient 10 counts as sent, but isn't applied before its first attempt is known.
    assert progress() == [(7, 1, 0, 1, 4), (8, 1, 0, 0, 0)]
    assert read("campaign_contacts", "id", "delivery_status") == [(10, "pending"), (11, "pending"), (12, "sent")]
    assert read("campaigns", "id", "status", "sent_count", "failed_count", "pending_count") == [(7, "running", 0, 0, 5), (8, "completed", 1, 0, 0)]
    land(spark, second, schema, landing, "b", now - 10)
    # The second batch stops after its counters are written, and is run again.
    write, stops = delivery_stream.write_parts, ["progress"]

    def stopping(df, path, *by):
        if stops and path.endswith(stops[0]):
            stops.clear()
            raise RuntimeError("stopped")
        write(df, path, *by)

    monkeypatch.setattr(delivery_stream, "write_parts", stopping)
    with pytest.raises(Exception, match="stopped"):
        run()
    run()
    assert progress() == [(7, 1, 1, 0, 3), (8, 1, 0, 0, 0)]
    assert read("campaigns", "id", "sent_count", "failed_count", "pending_count") == [(7, 0, 1, 4), (8, 1, 0, 0)]
    delivery_stream.close_run(base, out)
    run()  # nothing new: nothing changes
    assert read("campaigns", "id", "status", "sent_count", "failed_count", "pending_count") == [(7, "completed", 1, 1, 3), (8, "completed", 1, 0, 0)]
    assert read("contacts", "id", "email_status") == [(100, "failed"), (101, "sent"), (102, "sent"), (103, "pending")]
    logs = read("email_logs", "contact_id", "status", "error_message", "subject_used")
    assert logs == [(100, "failed", "HTTP 401", "Hello N"), (101, "sent", "", "Hello N"), (102, "sent", "", "Hello N")]
    assert len(set(read("email_logs", "id"))) == 3 and min(read("email_logs", "id")) > (500,)
    got = delivery_stream.applied_enrolments(spark, out).select("campaign_contact_id", "delivery_status", "retry_count")
    want = delivery.final_outcomes(spark.createDataFrame(first + second, schema)).select("campaign_contact_id", "status", "retry_count")
    assert sorted(spark_rows(got)) == sorted(spark_rows(want))


def log(i, campaign, status, sent_day, written_day, hour=10):
    sent = dt.datetime(2026, 10, sent_day, hour, 0, tzinfo=UTC)
    written = dt.datetime(2026, 10, written_day, hour, 30, tzinfo=UTC)
    return (i, campaign, 1, "a@x.org", "s", status, "{}", "", 0, sent, written)


def test_daily_rollup_stream_with_late_rows_and_backfill(spark, sf_small, tmp_path):
    schema = rollup_stream.LOG_SCHEMA
    chunks = [
        [log(1, 1, "sent", 1, 1), log(2, 1, "failed", 1, 1), log(3, 2, "sent", 1, 1)],
        [log(4, 1, "sent", 2, 2), log(4, 1, "sent", 2, 2), log(5, 2, "failed", 2, 2)],
        [log(6, 1, "sent", 5, 5), log(7, 1, "sent", 1, 5)],  # log 7 is late, but its day is still open
        [log(8, 2, "sent", 7, 7), log(9, 1, "bounced", 7, 7)],
        [log(10, 1, "sent", 2, 8)],  # the day of log 10 is closed
    ]
    landing = str(tmp_path / "landing")
    now = time.time()
    for i, rows in enumerate(chunks):
        land(spark, rows, schema, landing, f"c{i}", now - 100 + i)
    base, root, ckpt = tmp_path / "base", str(tmp_path / "tables"), str(tmp_path / "ckpt")
    logs = spark.createDataFrame([r for c in chunks for r in c], schema)
    logs.write.parquet(str(base / "email_logs.parquet"))
    for name in ("campaigns", "contacts"):
        getattr(Tables(spark, sf_small), name).write.parquet(str(base / f"{name}.parquet"))
    tables = Tables(spark, str(base))
    for _ in range(2):  # a restart changes nothing
        rollup_stream.run_daily_rollup_stream(tables, landing, root, ckpt, files_per_batch=1)

    def counts(table):
        return {(r.date.day, r.campaign_id): (r.total_sent, r.total_failed) for r in table.collect()}

    # The stream itself: finished days, without log 10.
    assert counts(spark.read.parquet(root)) == {(1, 1): (2, 1), (1, 2): (1, 0), (2, 1): (1, 0), (2, 2): (0, 1), (5, 1): (1, 0)}
    missed = {(r.date.day, r.campaign_id) for r in rollup_stream.missed_counts(logs).collect()}
    assert missed == {(1, 1), (2, 1), (7, 1), (7, 2)}
    got = rollup_stream.backfill_rollups(tables, root)
    want = (
        daily_counts(logs, dt.date(2026, 10, 1), dt.date(2026, 10, 7))
        .where(F.col("level") == 0)
        .select("date", "campaign_id", F.col("sent").alias("total_sent"), F.col("failed").alias("total_failed"))
    )
    assert sorted(spark_rows(got.select(*want.columns))) == sorted(spark_rows(want))
