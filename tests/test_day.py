import pytest

from mailyard import defaults
from mailyard.operators.delivery import commit_results
from mailyard.plans.day import run_day
from mailyard.sources.tables import Tables


def test_day_reads_what_each_job_wrote(spark, sf_small, tmp_path):
    before, days = Tables(spark, sf_small), (defaults.DAY_CYCLE_FIRST, defaults.AS_OF)
    rows, t = run_day(before, str(tmp_path / "a"), str(tmp_path / "rollups"), *days)
    rows = rows.collect()
    sizes = [t.contacts.count(), t.email_logs.count()]
    assert sizes[0] > before.contacts.count() and sizes[1] > before.email_logs.count()
    last = max(rows, key=lambda r: (r.date, r.campaign_id is None))
    assert last.campaign_id is None and last.total_pending == t.contacts.where("is_valid and email_status = 'pending'").count()
    # A whole second day over the same uploads and attempts adds nothing.
    again, t = run_day(t, str(tmp_path / "b"), str(tmp_path / "rollups"), *days)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, rows))
    assert [t.contacts.count(), t.email_logs.count()] == sizes
