import pytest
from compare import assert_same, duck_connection

from mailyard.operators import reporting as r

CASES = [
    ("dashboard_kpis", r.run_dashboard_kpis, r.DASHBOARD_KPIS_SQL, False),
    ("daily_trend", r.run_daily_trend, r.DAILY_TREND_SQL, True),
    ("volume_failure_rate", r.run_volume_failure_rate, r.VOLUME_FAILURE_RATE_SQL, False),
    ("campaign_performance", r.run_campaign_performance, r.CAMPAIGN_PERFORMANCE_SQL, True),
    ("send_heatmap", r.run_send_heatmap, r.SEND_HEATMAP_SQL, False),
    ("campaign_progress", r.run_campaign_progress, r.CAMPAIGN_PROGRESS_SQL, False),
    ("failure_alerts", r.run_failure_alerts, r.FAILURE_ALERTS_SQL, False),
    ("status_distribution", r.run_status_distribution, r.STATUS_DISTRIBUTION_SQL, True),
    ("top_colleges", r.run_top_colleges, r.TOP_COLLEGES_SQL, True),
    ("recent_campaigns", r.run_recent_campaigns, r.RECENT_CAMPAIGNS_SQL, True),
    ("distinct_colleges", r.run_distinct_colleges, r.DISTINCT_COLLEGES_SQL, False),
    ("best_template", r.run_best_template, r.BEST_TEMPLATE_SQL, False),
]


@pytest.mark.parametrize("data", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("name,run,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, data, name, run, sql, ordered):
    data_dir = request.getfixturevalue(data)
    assert_same(run(spark, data_dir), duck_connection(data_dir), sql, ordered=ordered)


def test_rate_rounds_like_python(spark):
    from pyspark.sql import functions as F

    from mailyard.functions.numbers import rate

    pairs = [(1, 4000), (1, 3), (2, 3), (0, 5), (5, 0), (1, 8), (3, 8), (7, 9), (10, 7)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [row[0] for row in df.select(rate(F.col("a"), F.col("b"))).collect()]
    want = [0.0 if b == 0 else round((a / b) * 100, 2) for a, b in pairs]
    assert got == want


def test_window_boundaries_and_weekday(spark):
    import datetime as dt

    from mailyard.operators.reporting import daily_trend, send_heatmap

    utc = dt.timezone.utc
    # Made-up log rows around the window start, with a repeated row.
    rows = [
        (1, "sent", dt.datetime(2024, 1, 23, 23, 59, 59, tzinfo=utc)),
        (2, "sent", dt.datetime(2024, 1, 24, 0, 0, 0, tzinfo=utc)),
        (2, "sent", dt.datetime(2024, 1, 24, 0, 0, 0, tzinfo=utc)),
        (3, "bounced", dt.datetime(2024, 1, 25, 5, 0, 0, tzinfo=utc)),
        (4, "failed", dt.datetime(2024, 1, 7, 13, 0, 0, tzinfo=utc)),
    ]
    logs = spark.createDataFrame(rows, "id long, status string, sent_at timestamp")
    trend = [tuple(r) for r in daily_trend(logs, dt.date(2024, 1, 30), 14).collect()]
    assert trend == [(dt.date(2024, 1, 24), 1, 0), (dt.date(2024, 1, 25), 0, 0)]
    heat = {(r.weekday, r.hour): r["count"] for r in send_heatmap(logs, dt.date(2024, 1, 30)).collect()}
    assert heat[(0, 13)] == 1  # 2024-01-07 was a Sunday


def test_empty_log_gives_zero_rates(spark, sf_small):
    import datetime as dt

    from mailyard.operators.reporting import dashboard_kpis, daily_trend, volume_failure_rate
    from mailyard.sources.tables import Tables

    t = Tables(spark, sf_small)
    empty = t.email_logs.limit(0)
    k = dashboard_kpis(t.contacts, t.campaigns, empty, dt.date(2026, 11, 30)).first()
    assert (k.emails_sent, k.emails_failed, k.success_rate, k.delivery_rate, k.today_sent) == (0, 0, 0.0, 0.0, 0)
    assert daily_trend(empty, dt.date(2026, 11, 30)).count() == 0
    v = volume_failure_rate(empty, dt.date(2026, 11, 30)).first()
    assert (v.attempted, v.failure_percent) == (0, 0)


def test_dashboard_row_agrees_with_its_parts(spark, sf_mid):
    d = sf_mid
    row = r.run_analytics_dashboard(spark, d).first()
    assert tuple(row.kpis) == tuple(r.run_dashboard_kpis(spark, d).first())
    assert [tuple(x) for x in row.trend] == [tuple(x) for x in r.run_daily_trend(spark, d).collect()]
    assert [tuple(x) for x in row.top_colleges] == [(x.college, x["count"]) for x in r.run_top_colleges(spark, d).collect()]
    assert [tuple(x) for x in row.performance] == [tuple(x) for x in r.run_campaign_performance(spark, d).collect()]
    best = r.run_best_template(spark, d).first()
    assert tuple(row.best_template) == tuple(best)
