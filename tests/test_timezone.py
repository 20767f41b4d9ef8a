"""Dates, hours and weekdays are UTC whatever the session time zone is."""

import pytest
from compare import assert_same, duck_connection

from mailyard.operators import logs, reporting, rollups


@pytest.fixture
def far_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    yield
    spark.conf.set("spark.sql.session.timeZone", old)


CASES = [
    (reporting.run_daily_trend, reporting.DAILY_TREND_SQL),
    (reporting.run_send_heatmap, reporting.SEND_HEATMAP_SQL),
    (reporting.run_dashboard_kpis, reporting.DASHBOARD_KPIS_SQL),
    (logs.run_logs_date_range, logs.LOGS_DATE_RANGE_SQL),
    (rollups.run_daily_campaign_rollup, rollups.DAILY_CAMPAIGN_ROLLUP_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_results_do_not_depend_on_session_time_zone(spark, sf_mid, far_time_zone, run, sql):
    assert_same(run(spark, sf_mid), duck_connection(sf_mid), sql)
