from datetime import date

import pytest
from compare import assert_same, duck_connection
from pyspark.sql import functions as F

from mailyard.operators import rollups as ru
from mailyard.plans import nightly
from mailyard.sources.tables import Tables

CASES = [
    ("daily_campaign_rollup", ru.run_daily_campaign_rollup, ru.DAILY_CAMPAIGN_ROLLUP_SQL),
    ("daily_global_rollup", ru.run_daily_global_rollup, ru.DAILY_GLOBAL_ROLLUP_SQL),
    ("campaign_lifetime_rollup", ru.run_campaign_lifetime_rollup, ru.CAMPAIGN_LIFETIME_ROLLUP_SQL),
    ("rollup_upsert", ru.run_rollup_upsert, ru.ROLLUP_UPSERT_SQL),
    ("lifetime_from_days", nightly.run_lifetime_from_days, ru.CAMPAIGN_LIFETIME_ROLLUP_SQL),
    ("nightly_rollup", nightly.run_nightly_rollup, ru.NIGHTLY_ROLLUP_SQL),
]


@pytest.mark.parametrize("data", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, data, name, run, sql):
    data_dir = request.getfixturevalue(data)
    assert_same(run(spark, data_dir), duck_connection(data_dir), sql)


def test_campaign_rows_sum_to_global_rows(spark, sf_mid):
    t = Tables(spark, sf_mid)
    rows = ru.daily_rollups(t.email_logs, t.campaigns, t.contacts, date(2026, 10, 1), date(2026, 10, 31))
    per_campaign = (
        rows.where(F.col("campaign_id").isNotNull()).groupBy("date").agg(F.sum("total_sent"), F.sum("total_failed"))
    )
    glob = {r.date: (r.total_sent, r.total_failed) for r in rows.where(F.col("campaign_id").isNull()).collect()}
    assert len(glob) == 31
    for r in per_campaign.collect():
        assert glob[r.date] == (r[1], r[2])


def test_day_without_logs_has_global_row(spark):
    logs = spark.createDataFrame([], "id long, campaign_id long, status string, sent_at timestamp")
    contacts = spark.createDataFrame(
        [(1, True, "pending", "A"), (2, True, "sent", "A"), (3, False, "pending", "B")],
        "id long, is_valid boolean, email_status string, college string",
    )
    campaigns = spark.createDataFrame([], "id long, total_recipients int")
    rows = ru.daily_rollups(logs, campaigns, contacts, date(2026, 1, 1), date(2026, 1, 1)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.campaign_id, r.total_sent, r.total_pending, r.success_rate, r.delivery_rate) == (None, 0, 1, 0.0, 0.0)
    assert [tuple(x) for x in r.college_distribution] == [("A", 2)]


def test_lifetime_reads_only_the_days_that_are_not_stored(spark, sf_small):
    t = Tables(spark, sf_small)
    days = [date(2026, 10, d) for d in (1, 2, 3, 7, 31)]  # with gaps
    stored = ru.daily_rollups(t.email_logs, t.campaigns, t.contacts, days[0], days[-1]).where(F.col("date").isin(days))
    unread = t.email_logs.where(ru.outside_days(F.col("sent_at"), days))
    assert 0 < unread.count() < t.email_logs.count()
    # The log of stored days isn't needed, and repeated rows don't count.
    found = ru.lifetime_from_days(stored, unread.union(unread), t.campaigns, t.contacts, days[-1])
    expected = ru.campaign_lifetime_rollup(t.email_logs, t.campaigns, t.contacts, days[-1])
    assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))
