import json
import re

import pyarrow.parquet as pq
import pytest
from compare import assert_same, duck_connection
from pyspark.sql import functions as F

from mailyard.operators import templates as tp
from mailyard.sources.tables import Tables

PLACE = re.compile(r"\{\{\s*(\w+)\s*\}\}", re.ASCII)


def load(d, name):
    return pq.read_table(f"{d}/{name}.parquet").to_pylist()


def esc(v):
    return v.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace('"', "&#34;").replace("'", "&#39;")


def render(text, ctx):
    t = (text or "").replace("\r\n", "\n")
    if t.endswith("\n"):
        t = t[:-1]
    return PLACE.sub(lambda m: esc(ctx.get(m.group(1), "")), t)


def audit_text(t):
    t = t or ""
    for i in range(len(t) - 1):
        two = t[i : i + 2]
        if two in ("{%", "{#"):
            return "Unsupported tag", t[:i].count("\n") + 1
        if two == "{{" and not PLACE.match(t, i):
            return ("Unsupported tag" if "}}" in t[i + 2 :] else "Unclosed tag"), t[:i].count("\n") + 1
    return None, None


def brute_audit(d):
    out = {}
    for row in load(d, "email_templates"):
        res = (True, None, None, None)
        for f in ("subject", "body_html", "body_plain"):
            err, line = audit_text(row[f])
            if err:
                res = (False, err, f, line)
                break
        out[row["id"]] = res
    return out


def brute_merge(d):
    audit = brute_audit(d)
    tpls = {t["id"]: t for t in load(d, "email_templates")}
    usable = [t for t in tpls.values() if t["is_active"] and t["is_valid"]]
    usable.sort(key=lambda t: (-t["created_at"].timestamp(), t["id"]))
    fallback = usable[0]["id"] if usable else None
    camps = {c["id"]: c for c in load(d, "campaigns") if c["status"] == "running"}
    people = {c["id"]: c for c in load(d, "contacts") if c["is_valid"]}
    out = {}
    for e in load(d, "campaign_contacts"):
        if e["delivery_status"] == "sent" or e["campaign_id"] not in camps or e["contact_id"] not in people:
            continue
        camp, c = camps[e["campaign_id"]], people[e["contact_id"]]
        t = tpls.get(camp["template_id"])
        tid = fallback if t is None else (t["id"] if t["is_active"] and t["is_valid"] else None)
        if tid is None or not audit[tid][0]:
            continue
        name = c["name"] or ""
        first, _, last = name.partition(" ")
        ctx = {
            "name": name, "first_name": first, "last_name": last,
            "email": c["email"] or "", "phone": c["phone"] or "", "college": c["college"] or "",
            "campaign_name": camp["name"] or "", "contact_id": str(c["id"]),
        }
        try:
            extra = json.loads(c["extra_fields"]) if c["extra_fields"] else {}
        except ValueError:
            extra = {}
        if isinstance(extra, dict):
            ctx.update({k: v if isinstance(v, str) else json.dumps(v) for k, v in extra.items()})
        tpl = tpls[tid]
        out[e["id"]] = (render(tpl["subject"], ctx), render(tpl["body_html"], ctx), render(tpl["body_plain"], ctx))
    return out


CASES = [
    ("send_queue", tp.run_send_queue, tp.SEND_QUEUE_SQL, False),
    ("template_resolve", tp.run_template_resolve, tp.TEMPLATE_RESOLVE_SQL, False),
    ("template_catalog", tp.run_template_catalog, tp.TEMPLATE_CATALOG_SQL, False),
    ("template_audit", tp.run_template_audit, tp.TEMPLATE_AUDIT_SQL, False),
    ("merge_context", tp.run_merge_context, tp.MERGE_CONTEXT_SQL, False),
    ("mail_merge", tp.run_mail_merge, tp.MAIL_MERGE_SQL, False),
]


@pytest.mark.parametrize("data", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("name,run,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, data, name, run, sql, ordered):
    data_dir = request.getfixturevalue(data)
    assert_same(run(spark, data_dir), duck_connection(data_dir), sql, ordered=ordered)


@pytest.mark.parametrize("data", ["sf_mid", "odd_dir"])
def test_audit_matches_scanner(spark, request, data):
    d = request.getfixturevalue(data)
    got = {
        r.id: (r.is_valid, r.error, r.error_field, r.error_line)
        for r in tp.template_audit(Tables(spark, d).email_templates).collect()
    }
    assert got == brute_audit(d)


@pytest.mark.parametrize("data", ["sf_mid", "odd_dir"])
def test_mail_merge_matches_plain_render(spark, request, data):
    d = request.getfixturevalue(data)
    t = Tables(spark, d)
    got = {
        r.campaign_contact_id: (r.subject, r.body_html, r.body_plain)
        for r in tp.mail_merge(t.campaigns, t.campaign_contacts, t.contacts, t.email_templates).collect()
    }
    assert got == brute_merge(d)


def test_merge_examples(spark):
    # Made-up templates and contact names for the test.
    rows = [
        (1, "{{first_name}}/{{ last_name }}", "Ana de Sol", "{}"),
        (2, "<b>{{name}}</b>", "O'Neil & Co", "{}"),
        (3, "[{{missing}}]", "Bo", "{}"),
        (4, "{{name}}", "Cy", '{"name": "Override"}'),
        (5, "{{name}}", "{{email}}", "{}"),
        (6, "a\r\nb\n", "Di", "{}"),
    ]
    df = spark.createDataFrame(rows, "id long, tpl string, name string, extra string")
    ctx = tp.send_context(F.col("name"), F.lit("e@x.org"), F.lit(None), F.lit(None), F.lit("C"), F.col("id"), F.col("extra"))
    lits, names = tp.cut_template(F.col("tpl"), "t")
    out = df.select("id", tp.render(lits, names, ctx).alias("text")).orderBy("id").collect()
    assert [r.text for r in out] == ["Ana/de Sol", "<b>O&#39;Neil &amp; Co</b>", "[]", "Override", "{{email}}", "a\nb"]


def test_audit_examples(spark):
    rows = [(1, "{{name", "", ""), (2, "ok", "x\n{% if name %}x{% endif %}", ""), (3, "{{ a.b }}", "", ""), (4, "{{ n }}", "", "{# c #}")]
    df = spark.createDataFrame(rows, "id long, subject string, body_html string, body_plain string")
    got = {r.id: (r.is_valid, r.error, r.error_field, r.error_line) for r in tp.template_audit(df).collect()}
    assert got[1] == (False, "Unclosed tag", "subject", 1)
    assert got[2] == (False, "Unsupported tag", "body_html", 2)
    assert got[3] == (False, "Unsupported tag", "subject", 1)
    assert got[4] == (False, "Unsupported tag", "body_plain", 1)


def test_the_last_of_repeated_extra_fields_counts(spark):
    df = spark.createDataFrame([('{"team":"red","city":"x","team":"blue"}',), ("[1]",), (None,)], "extra string")
    got = [r[0] for r in df.select(tp.preview_context(*[F.lit("n")] * 4, F.col("extra"))).collect()]
    assert (got[0]["team"], got[0]["city"]) == ("blue", "x")
    assert got[1] == got[2] == {"name": "n", "email": "n", "phone": "n", "college": "n"}
