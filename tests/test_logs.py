import math

import pyarrow.parquet as pq
import pytest
from compare import assert_same, duck_connection

from mailyard.operators import logs as lg
from mailyard.sources.tables import Tables

CASES = [
    ("campaign_logs", lg.run_campaign_logs, lg.CAMPAIGN_LOGS_SQL),
    ("logs_date_range", lg.run_logs_date_range, lg.LOGS_DATE_RANGE_SQL),
    ("logs_search", lg.run_logs_search, lg.LOGS_SEARCH_SQL),
    ("log_replay_repair", lg.run_log_replay_repair, lg.LOG_REPLAY_REPAIR_SQL),
]


@pytest.mark.parametrize("data", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, data, name, run, sql):
    data_dir = request.getfixturevalue(data)
    assert_same(run(spark, data_dir), duck_connection(data_dir), sql)


def test_repair_is_stable_on_its_own_output(spark, odd_dir, tmp_path):
    once = lg.log_replay_repair(Tables(spark, odd_dir).email_logs)
    path = str(tmp_path / "repaired.parquet")
    once.write.parquet(path)
    twice = lg.log_replay_repair(spark.read.parquet(path))
    a = sorted((r.id, r.campaign_id, r.contact_id, r.status) for r in once.collect())
    b = sorted((r.id, r.campaign_id, r.contact_id, r.status) for r in twice.collect())
    assert a == b
    assert {r.copies for r in twice.collect()} == {1}


@pytest.mark.parametrize("data", ["sf_mid", "odd_dir"])
def test_approx_distinct_recipients(spark, request, data):
    d = request.getfixturevalue(data)
    exact = {}
    for row in pq.read_table(f"{d}/email_logs.parquet").to_pylist():
        key = (row["sent_at"].date(), row["campaign_id"])
        exact.setdefault(key, set()).add(row["recipient_email"].strip().lower())
    got = {(r.date, r.campaign_id): r.recipients for r in lg.run_approx_distinct_recipients(spark, d).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        n = len(v)
        if n <= 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_approx_distinct_large_group(spark):
    from pyspark.sql import functions as F

    df = spark.range(200_000).select(
        F.lit(1).alias("campaign_id"),
        F.concat(F.lit(" User"), F.col("id").cast("string"), F.lit("@X.org ")).alias("recipient_email"),
        F.lit("2026-10-01 10:00:00").cast("timestamp").alias("sent_at"),
    )
    row = lg.approx_distinct_recipients(df).collect()[0]
    assert abs(row.recipients - 200_000) <= 0.05 * 200_000


@pytest.mark.parametrize("data", ["sf_mid", "odd_dir"])
def test_approx_latency_ranks(spark, request, data):
    d = request.getfixturevalue(data)
    groups = {}
    seen = set()
    for row in pq.read_table(f"{d}/delivery_attempts.parquet").to_pylist():
        if row["attempt_id"] in seen:
            continue
        seen.add(row["attempt_id"])
        delay = (row["received_at"] - row["attempted_at"]).total_seconds()
        groups.setdefault((row["run_id"], row["pass_no"]), []).append(delay)
    got = {(r.run_id, r.pass_no): r for r in lg.run_approx_response_latency(spark, d).collect()}
    assert set(got) == set(groups)
    for k, values in groups.items():
        values.sort()
        n = len(values)
        r = got[k]
        assert r.attempts == n
        for q, v in ((0.5, r.p50_seconds), (0.95, r.p95_seconds)):
            target = max(1, math.ceil(q * n))
            lo = sum(1 for x in values if x < v - 1e-9) + 1
            hi = sum(1 for x in values if x <= v + 1e-9)
            slack = max(1, 0.01 * n)
            assert lo - slack <= target <= hi + slack
