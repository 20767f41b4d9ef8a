import csv
import glob
import io

import pytest
from compare import assert_same, duck_connection

from mailyard.operators import exports as ex

CASES = [
    ("contacts_export", ex.run_contacts_export, ex.CONTACTS_EXPORT_SQL, False),
    ("logs_export_detail", ex.run_logs_export_detail, ex.LOGS_EXPORT_DETAIL_SQL, False),
    ("logs_export_provider", ex.run_logs_export_provider, ex.LOGS_EXPORT_PROVIDER_SQL, False),
]


@pytest.mark.parametrize("data", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("name,run,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, data, name, run, sql, ordered):
    data_dir = request.getfixturevalue(data)
    assert_same(run(spark, data_dir), duck_connection(data_dir), sql, ordered=ordered)


def test_csv_round_trips_with_the_standard_dialect(spark, tmp_path):
    # Made-up rows that need quoting: commas, quotes, leading spaces, empty values.
    rows = [("A, B", 'say "hi"', "  padded ", ""), ("plain", "", None, "x\ny")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string").coalesce(1)
    path = str(tmp_path / "out.csv")
    ex.write_csv(df, path)
    text = "".join(open(f, newline="").read() for f in sorted(glob.glob(f"{path}/part-*.csv")))
    want = io.StringIO()
    w = csv.writer(want)
    w.writerow(["a", "b", "c", "d"])
    for r in rows:
        w.writerow(["" if v is None else v for v in r])
    # Spark's writer ends a line break inside a quoted value with CRLF, where
    # Python's writer keeps LF; everything else is byte-identical.
    assert text == want.getvalue().replace('"x\ny"', '"x\r\ny"')


def test_iso_times(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    utc = dt.timezone.utc
    values = [dt.datetime(2026, 11, 3, 4, 5, 6, tzinfo=utc), dt.datetime(2026, 11, 3, 4, 5, 6, 120, tzinfo=utc)]
    df = spark.createDataFrame([(v,) for v in values], "t timestamp")
    got = [r[0] for r in df.select(ex.utc_iso_text(F.col("t"))).collect()]
    assert got == [v.isoformat() for v in values]
