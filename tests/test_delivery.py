import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from compare import assert_same, duck_connection

from mailyard.operators import delivery as dv
from mailyard.operators.templates import mail_merge
from mailyard.sources.tables import Tables

CASES = [
    ("attempt_outcomes", dv.run_attempt_outcomes, dv.ATTEMPT_OUTCOMES_SQL),
    ("final_outcomes", dv.run_final_outcomes, dv.FINAL_OUTCOMES_SQL),
    ("results_latest", dv.run_results_latest, dv.RESULTS_LATEST_SQL),
    ("apply_results", dv.run_apply_results, dv.APPLY_RESULTS_SQL),
    ("delivery_commit", dv.run_delivery_commit, dv.DELIVERY_COMMIT_SQL),
    ("provider_response_parse", dv.run_provider_response_parse, dv.PROVIDER_RESPONSE_PARSE_SQL),
]


@pytest.mark.parametrize("data", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, data, name, run, sql):
    data_dir = request.getfixturevalue(data)
    assert_same(run(spark, data_dir), duck_connection(data_dir), sql)


def test_delivery_rules_table(spark):
    # One recipient per case: (pass, attempt, code, retry_after, error_text).
    cases = {
        1: [(1, 1, 201, None, None)],
        2: [(1, 1, 503, None, None), (1, 2, 201, None, None)],
        3: [(1, 1, 504, None, None), (1, 2, 500, None, None)],
        4: [(1, 1, 401, None, None)],
        5: [(1, 1, 429, "10", None), (1, 2, 201, None, None)],
        6: [(1, 1, 429, "11", None), (2, 1, 201, None, None)],
        7: [(1, 1, 429, "soon", None), (2, 1, 429, None, None)],
        8: [(1, 1, None, None, "TimeoutError()"), (1, 2, None, None, "TimeoutError()")],
        9: [(1, 1, 429, "11", None)],
        10: [(1, 1, 201, None, None), (1, 2, 500, None, None)],
    }
    rows, aid = [], 0
    for cc, attempts in cases.items():
        for p, a, code, ra, err in attempts:
            aid += 1
            rows.append((aid, "run-x", cc, p, a, code, ra, None, err))
    rows.append(rows[0])  # a repeated record
    df = spark.createDataFrame(
        rows,
        "attempt_id long, run_id string, campaign_contact_id long, pass_no int, attempt_no int, "
        "status_code int, retry_after string, response_body string, error_text string",
    ).selectExpr("*", "current_timestamp() as attempted_at", "current_timestamp() as received_at")
    got = {r.campaign_contact_id: (r.status, r.retry_count, r.error) for r in dv.final_outcomes(df).collect()}
    assert got == {
        1: ("sent", 0, None),
        2: ("sent", 1, None),
        3: ("failed", 1, "HTTP 500"),
        4: ("failed", 0, "HTTP 401"),
        5: ("sent", 1, None),
        6: ("sent", 0, None),
        7: ("failed", 0, "HTTP 429"),
        8: ("failed", 1, "TimeoutError()"),
        9: ("retrying", 0, None),
        10: ("sent", 0, None),
    }
    errors = {(r.campaign_contact_id, r.pass_no, r.attempt_no): r.error for r in dv.attempt_outcomes(df).collect()}
    assert errors[(5, 1, 1)] is None and errors[(8, 1, 1)] is None and errors[(8, 1, 2)] == "TimeoutError()"
    assert errors[(6, 1, 1)] == "Rate limited, deferred to second pass." and errors[(7, 2, 1)] == "HTTP 429"
    waits = {(r.campaign_contact_id, r.pass_no, r.attempt_no): r.wait_seconds for r in dv.attempt_outcomes(df).collect()}
    assert waits[(5, 1, 1)] == 10.5 and waits[(2, 1, 1)] == 2.0 and waits[(3, 1, 1)] == 5.0 and waits[(8, 1, 1)] == 0.0


@pytest.mark.parametrize("data", ["sf_mid", "odd_dir"])
def test_provider_response_parse(spark, request, data):
    d = request.getfixturevalue(data)
    got = {r.id: (json.loads(r.response_json), r.detail) for r in dv.run_provider_response_parse(spark, d).collect()}
    want = {}
    for row in pq.read_table(f"{d}/email_logs.parquet").to_pylist():
        text = row["provider_response"]
        if not text:
            parsed = {}
        else:
            try:
                parsed = json.loads(text)
            except ValueError:
                parsed = {"raw": text}
        if row["status"] == "failed":
            detail = row["error_message"]
        else:
            obj = parsed if isinstance(parsed, dict) else {}
            detail = obj.get("messageId") or obj.get("message_id") or "N/A"
        want[row["id"]] = (parsed, detail)
    assert got == want


def test_commit_twice_changes_nothing(spark, sf_small, tmp_path):
    before = Tables(spark, sf_small)
    _, t = dv.commit_results(before, str(tmp_path / "first"))
    first = {r.campaign_id: r for r in t.stored("delivery_report").collect()}
    applied = sum(r.sent_delta + r.failed_delta for r in first.values())
    assert t.email_logs.count() == before.email_logs.count() + applied > before.email_logs.count()
    for row in t.campaigns.where(F.col("id").isin(*first)).collect():
        r = first[row.id]
        assert (row.sent_count, row.failed_count, row.status) == (r.sent_count, r.failed_count, r.status)
        assert row.status != "completed" or (row.completed_at is not None and row.failure_reason == "")
    _, again = dv.commit_results(t, str(tmp_path / "second"))
    assert again.stored("delivery_report").count() == 0
    for name in ("email_logs", "campaigns", "contacts", "campaign_contacts"):
        assert sorted(map(repr, getattr(again, name).collect())) == sorted(map(repr, getattr(t, name).collect()))


def test_jobs_on_different_folders_keep_their_tables(spark, sf_small, tmp_path):
    t = Tables(spark, sf_small)
    one = t.then(str(tmp_path / "one"), campaigns=t.campaigns.limit(1))
    two = t.then(str(tmp_path / "two"), added={"campaigns": t.campaigns.limit(2)}, notes=t.campaigns.limit(3))
    n = t.campaigns.count()
    assert (one.campaigns.count(), two.campaigns.count(), Tables(spark, sf_small).campaigns.count()) == (1, n + 2, n)
    assert two.stored("notes").count() == 3 and one.stored("notes") is None
    assert Tables(spark, *one.folders, *two.folders[1:]).campaigns.count() == 3


def test_log_entries_carry_the_merged_subject(spark, sf_small):
    rows = {r.campaign_contact_id: r for r in dv.run_delivery_log_append(spark, sf_small).collect()}
    t = Tables(spark, sf_small)
    merged = mail_merge(t.campaigns, t.campaign_contacts, t.contacts, t.email_templates).collect()
    both = [(m.subject, rows[m.campaign_contact_id].subject_used) for m in merged if m.campaign_contact_id in rows]
    assert both and all(a == b for a, b in both)


# Provider responses made up for the test.
RESPONSES = {
    '{"messageId":"a"} x': ({"raw": '{"messageId":"a"} x'}, "N/A"),
    '{"messageId":"a"}}': ({"raw": '{"messageId":"a"}}'}, "N/A"),
    '{"messageId":"a"}]': ({"raw": '{"messageId":"a"}]'}, "N/A"),
    '{"messageId":"a","messageId":"b"}': ({"messageId": "b"}, "b"),
    '{"messageId":null,"message_id":"c"}': ({"messageId": None, "message_id": "c"}, "c"),
    '{"MessageId":"a"}': ({"MessageId": "a"}, "N/A"),
    "{'messageId':'a'}": ({"raw": "{'messageId':'a'}"}, "N/A"),
    '{"outer":{"messageId":"a"}}': ({"outer": {"messageId": "a"}}, "N/A"),
    "1,2": ({"raw": "1,2"}, "N/A"),
    "[1, 2]": ([1, 2], "N/A"),
    " ": ({"raw": " "}, "N/A"),
    "null": (None, "N/A"),
    "": ({}, "N/A"),
}


def test_only_whole_json_values_are_kept(spark):
    logs = spark.createDataFrame(
        [(i, "sent", text, "") for i, text in enumerate(RESPONSES)],
        "id long, status string, provider_response string, error_message string",
    )
    got = {r.id: (json.loads(r.response_json), r.detail) for r in dv.provider_response_parse(logs).collect()}
    assert [got[i] for i in range(len(RESPONSES))] == list(RESPONSES.values())
