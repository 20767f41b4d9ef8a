"""Default parameters of the registered jobs.

The stored data covers 2026-09-01 .. 2026-11-30, so reports default to the
last day of that range. Every job also takes these values as arguments.
"""

from datetime import date, datetime, timezone

AS_OF = date(2026, 11, 30)
DAYS = 7
# Moment at which the day's jobs run.
RUN_TIME = datetime(2026, 11, 30, 12, tzinfo=timezone.utc)
# Nightly rollups cover the day before the run date by default.
ROLLUP_FIRST = date(2026, 11, 29)
ROLLUP_LAST = date(2026, 11, 29)
# First day that the day's jobs roll up.
DAY_CYCLE_FIRST = date(2026, 11, 24)
SENDER_EMAIL = "noreply@example.org"
SENDER_NAME = "Campaign Team"
