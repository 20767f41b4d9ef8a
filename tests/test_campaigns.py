import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from compare import assert_same, duck_connection

from mailyard.operators import  templates as tp
from mailyard.plans import outbound
from mailyard.sources.tables import Tables


def load(d, name):
    return pq.read_table(f"{d}/{name}.parquet").to_pylist()


def test_outboxes_parse_to_the_provider_shapes(spark, sf_mid):
    t = Tables(spark, sf_mid)
    merged = {r.campaign_contact_id: r for r in outbound.mail_merge_rows(t.campaigns, t.campaign_contacts, t.contacts, t.email_templates).collect()}
    ses = {r.campaign_contact_id: json.loads(r.request) for r in outbound.outbox_ses(t.campaigns, t.campaign_contacts, t.contacts, t.email_templates).collect()}
    brevo = {r.campaign_contact_id: json.loads(r.request) for r in outbound.outbox_brevo(t.campaigns, t.campaign_contacts, t.contacts, t.email_templates).collect()}
    assert set(ses) == set(merged) == set(brevo) and merged
    for k, m in merged.items():
        s = ses[k]
        assert s["Destination"]["ToAddresses"] == [m.email]
        assert s["Content"]["Simple"]["Body"]["Text"] == {"Data": m.body_plain, "Charset": "UTF-8"}
        assert s["Content"]["Simple"]["Subject"]["Data"] == m.subject
        b = brevo[k]
        assert b["to"] == [{"email": m.email, "name": m.name}]
        assert ("textContent" in b) == (m.body_plain != "")


def test_a_repeated_launch_queues_nobody_twice(spark, sf_small, tmp_path):
    t = Tables(spark, sf_small)
    first, again = (outbound.launch(t, str(tmp_path / name), "launch").stored("outbox").collect() for name in ("stopped", "again"))
    assert sorted(map(repr, again)) == sorted(map(repr, first)) and first
    assert len({r.campaign_contact_id for r in again}) == len(again)


def test_campaigns_without_a_usable_template_stay_as_they_are(spark, sf_mid):
    t = Tables(spark, sf_mid)
    launch = outbound.launch_campaigns(t.campaigns, t.campaign_contacts, t.contacts, t.email_templates)
    usable = {r.campaign_id for r in tp.usable_templates(t.campaigns, t.email_templates).collect()}
    before = {r.id: r for r in t.campaigns.collect()}
    changed = {r.id for r in launch.campaigns.collect() if r != before[r.id]}
    assert changed and changed <= usable


def test_launch_queue_matches_transitions(spark, sf_mid):
    t = Tables(spark, sf_mid)
    launch = outbound.launch_campaigns(t.campaigns, t.campaign_contacts, t.contacts, t.email_templates)
    accepted = {r.campaign_id for r in launch.transitions.where("accepted").collect()}
    out = launch.outbox.collect()
    assert {r.campaign_id for r in out} <= accepted
    usable = {r.campaign_id for r in tp.usable_templates(t.campaigns, t.email_templates).collect()}
    assert {r.campaign_id for r in out} <= usable
    sizes = {r.id: r for r in t.campaigns.collect()}
    for r in out:
        size = sizes[r.campaign_id].batch_size
        size = 50 if size is None or size <= 0 else min(size, 2000)
        assert r.batch_no >= 0 and r.batch_no * size < 10**9


OUTBOX_CASES = [
    ("campaign_launch_outbox", outbound.run_campaign_launch_outbox, outbound.LAUNCH_OUTBOX_SQL),
    ("campaign_retry", outbound.run_campaign_retry, outbound.RETRY_OUTBOX_SQL),
]


@pytest.mark.parametrize("data", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("name,run,sql", OUTBOX_CASES, ids=[c[0] for c in OUTBOX_CASES])
def test_outbox_jobs_match_sql(spark, request, data, name, run, sql):
    data_dir = request.getfixturevalue(data)
    assert_same(run(spark, data_dir), duck_connection(data_dir), sql)
