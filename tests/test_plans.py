"""Physical-plan checks: pushdown, no Python row functions, no unpartitioned
windows over the large tables."""

import contextlib
import io
import re

import pytest

from mailyard.operators import ingest, logs, reporting, rollups, templates


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


WINDOWED_LOG_JOBS = [
    reporting.run_dashboard_kpis,
    reporting.run_daily_trend,
    reporting.run_volume_failure_rate,
    reporting.run_send_heatmap,
    logs.run_logs_date_range,
    rollups.run_daily_campaign_rollup,
]


@pytest.mark.parametrize("run", WINDOWED_LOG_JOBS, ids=lambda f: f.__name__)
def test_log_windows_reach_the_parquet_scan(spark, sf_small, run):
    text = plan_text(run(spark, sf_small))
    scans = [block for block in text.split("Scan parquet") if "email_logs.parquet" in block]
    assert scans
    assert all(re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(sent_at", s) for s in scans)


@pytest.fixture
def large_data_paths(spark):
    # Numbering takes its large-group path for every group, as it would on big tables.
    spark.conf.set("mailyard.smallGroupRows", "0")
    yield
    spark.conf.unset("mailyard.smallGroupRows")


def test_window_check_sees_global_windows(spark, sf_small):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.read.parquet(f"{sf_small}/email_logs.parquet").withColumn(
        "n", F.row_number().over(Window.orderBy("id"))
    )
    text = plan_text(df)
    args = re.findall(r"\(\d+\) Window\s*\nInput \[\d+\]: \[[^\]]*\]\s*\nArguments: ([^\n]*)", text)
    first = re.search(r"windowspecdefinition\(([^,)]*)", args[0]).group(1)
    assert " ASC" in first


def test_only_projected_columns_are_read(spark, sf_small):
    text = plan_text(reporting.run_send_heatmap(spark, sf_small))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas == ["struct<id:bigint,sent_at:timestamp>"]


@pytest.fixture
def no_measured_broadcasts(spark):
    # Joins are planned as for tables that are too large for Spark to broadcast by itself.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def shuffled_columns(df) -> list[str]:
    return re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan_text(df))


def test_preview_does_not_shuffle_template_texts(spark, no_measured_broadcasts):
    templates_ = spark.createDataFrame([(1, "Hi {{ name }}", "b", "p")], "id long, subject string, body_html string, body_plain string")
    people = spark.createDataFrame(
        [(5, "Ann", "a@x.org", None, None, "{}")], "id long, name string, email string, phone string, college string, extra_fields string"
    )
    pairs = spark.createDataFrame([(1, 5), (1, 6), (2, 5)], "template_id long, contact_id long")
    rows = templates.template_preview(pairs, templates_, people)
    shuffles = shuffled_columns(rows)
    assert shuffles and not any("contact_id" in columns and "_lits" in columns for columns in shuffles)
    assert sorted((r.template_id, r.contact_id, r.subject, r.error) for r in rows.collect()) == [
        (1, 5, "Hi Ann", None), (1, 6, None, "Contact not found"), (2, 5, None, "Template not found"),
    ]


def test_queue_ids_are_found_without_shuffling_enrolments(spark, no_measured_broadcasts):
    fields = "name string, email string, phone string, college string, extra_fields string"
    ids = [0, 63, 64, -1, -64, 2**40, 7, 7, None]  # 7 is stored twice
    people = spark.createDataFrame([(i, True, "N", "e", None, None, "{}") for i in ids] + [(8, False, "N", "e", None, None, "{}")], f"id long, is_valid boolean, {fields}")
    running = spark.createDataFrame([(1, "A", "running"), (2, "B", "draft")], "id long, name string, status string")
    wanted = [0, 63, 64, -1, -64, 2**40, 7, 8, 9, 1, 65, None]
    enrolments = spark.createDataFrame(
        [(100 * c + n, c, i, "pending") for c in (1, 2) for n, i in enumerate(wanted)] + [(999, 1, 0, "sent")],
        "id long, campaign_id long, contact_id long, delivery_status string",
    )
    queue = templates.send_queue(running, enrolments, people, ids_only=True)
    whole = templates.send_queue(running, enrolments, people).select(*queue.columns)
    assert sorted(queue.collect()) == sorted(whole.collect())
    assert queue.count() == 8
    assert not shuffled_columns(queue)


@pytest.mark.parametrize(
    "run,costly", [(templates.run_merge_context, "from_json("), (ingest.run_extra_fields_pack, "element_at(names")], ids=["merge_context", "extra_fields"]
)
def test_costly_values_are_computed_once_a_row(spark, sf_small, run, costly):
    plan = run(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(costly) == 1
