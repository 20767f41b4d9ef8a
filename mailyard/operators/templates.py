"""Message templates: audit, resolution, merge context and mail merge.

Templates use ``{{ variable }}`` placeholders only. A template is cut once
into its literal pieces and its variable names (a few template rows, cut
before the join), and each recipient's text is the pieces interleaved with
HTML-escaped values from the recipient's context map. The substitution is a
single pass, so a value that itself contains ``{{ ... }}`` is never expanded.
No Python runs per row: the merge is ``zip_with`` over arrays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.functions.frames import add_positions, broadcast_if_small, join_ids
from mailyard.functions.jsontext import json_map, once
from mailyard.functions.text import icontains, split_terms
from mailyard.sources.tables import Tables

# A plain placeholder: '{{', optional spaces, a name of letters, digits and
# underscores, optional spaces, '}}'.
PLACEHOLDER = r"\{\{\s*(\w+)\s*\}\}"
# The first thing that is not a plain placeholder: a block or comment tag, or
# a '{{' that does not start a plain placeholder.
PROBLEM = r"\{%|\{#|\{\{(?!\s*\w+\s*\}\})"

TEXT_FIELDS = ("subject", "body_html", "body_plain")

# Template texts can be tens of kilobytes, so a broadcast of cut templates is
# limited to this many rows (about 100 MB at 50 KB per template); beyond it
# the merge joins templates by a shuffle.
TEMPLATE_BROADCAST_MAX_ROWS = 2_000

ERROR_UNSUPPORTED = "Unsupported tag"
ERROR_UNCLOSED = "Unclosed tag"


# ---------------------------------------------------------------------------
# Audit
# ---------------------------------------------------------------------------


def _problem(text: Column):
    """(position, error, line) of the first problem in a text; position 0 = none."""
    pos = F.coalesce(F.regexp_instr(text, F.lit(PROBLEM)), F.lit(0))
    starts_braces = F.substr(text, pos, F.lit(2)) == "{{"
    closed_later = F.instr(F.substr(text, pos + 2), "}}") > 0
    error = F.when(pos == 0, F.lit(None)).when(
        starts_braces & ~closed_later, F.lit(ERROR_UNCLOSED)
    ).otherwise(F.lit(ERROR_UNSUPPORTED))
    before = F.substr(text, F.lit(1), pos - 1)
    line = F.lit(1) + F.length(before) - F.length(F.regexp_replace(before, "\n", ""))
    return pos, error, line


def template_audit(templates: DataFrame) -> DataFrame:
    """is_valid and the first problem (field, line) of every template.

    Texts are checked in the order subject, body_html, body_plain. The stored
    is_valid flag is ignored.
    """
    cols = [F.col("id")]
    for f in TEXT_FIELDS:
        pos, error, line = _problem(F.coalesce(F.col(f), F.lit("")))
        cols += [pos.alias(f"{f}_pos"), error.alias(f"{f}_err"), line.alias(f"{f}_line")]
    audited = templates.select(*cols)
    error = F.coalesce(*[F.col(f"{f}_err") for f in TEXT_FIELDS])
    field = F.coalesce(*[F.when(F.col(f"{f}_pos") > 0, F.lit(f)) for f in TEXT_FIELDS])
    line = F.coalesce(*[F.when(F.col(f"{f}_pos") > 0, F.col(f"{f}_line")) for f in TEXT_FIELDS])
    return audited.select(
        "id",
        error.isNull().alias("is_valid"),
        error.alias("error"),
        field.alias("error_field"),
        line.cast("int").alias("error_line"),
    )


def _audit_field_sql(field: str) -> str:
    text = f"coalesce({field}, '')"
    ws = "[\\t\\n\\x{0b}\\f\\r ]"
    plain = f"^\\{{\\{{{ws}*[0-9A-Za-z_]+{ws}*\\}}\\}}"
    brace = (
        f"list_filter(range(1, length({text}) + 1), lambda i: substr({text}, i, 2) = '{{{{' "
        f"AND NOT regexp_matches(substr({text}, i), '{plain}'))[1]"
    )
    block = f"least(nullif(strpos({text}, '{{%'), 0), nullif(strpos({text}, '{{#'), 0))"
    return f"least({block}, {brace})"


def template_audit_sql(source: str) -> str:
    """SQL of the audit of every row of ``source`` (id, subject, body_html, body_plain)."""
    return f"""
WITH p AS (
  SELECT id, subject, body_html, body_plain,
    {_audit_field_sql("subject")} AS p_subject,
    {_audit_field_sql("body_html")} AS p_body_html,
    {_audit_field_sql("body_plain")} AS p_body_plain
  FROM {source}
), f AS (
  SELECT id,
    CASE WHEN p_subject IS NOT NULL THEN 'subject' WHEN p_body_html IS NOT NULL THEN 'body_html'
         WHEN p_body_plain IS NOT NULL THEN 'body_plain' END AS error_field,
    coalesce(p_subject, p_body_html, p_body_plain) AS pos,
    CASE WHEN p_subject IS NOT NULL THEN coalesce(subject, '') WHEN p_body_html IS NOT NULL THEN coalesce(body_html, '')
         ELSE coalesce(body_plain, '') END AS txt
  FROM p
)
SELECT id, pos IS NULL AS is_valid,
  CASE WHEN pos IS NULL THEN NULL
       WHEN substr(txt, pos, 2) = '{{{{' AND strpos(substr(txt, pos + 2), '}}}}') = 0 THEN 'Unclosed tag'
       ELSE 'Unsupported tag' END AS error,
  error_field,
  CASE WHEN pos IS NULL THEN NULL
       ELSE CAST(1 + length(substr(txt, 1, pos - 1)) - length(replace(substr(txt, 1, pos - 1), chr(10), '')) AS INTEGER)
  END AS error_line
FROM f
"""


TEMPLATE_AUDIT_SQL = template_audit_sql("email_templates")


# ---------------------------------------------------------------------------
# Resolution
# ---------------------------------------------------------------------------

ERROR_NO_VALID_TEMPLATE = "No valid template"
ERROR_TEMPLATE_UNUSABLE = "Template inactive or invalid"


def newest_usable_template_id(templates: DataFrame):
    """Id of the newest active, valid template (ties: smallest id), or None."""
    row = (
        templates.where(F.col("is_active") & F.col("is_valid"))
        .orderBy(F.col("created_at").desc(), F.col("id").asc())
        .select("id")
        .first()
    )
    return None if row is None else row[0]


def resolve_template_ids(campaigns: DataFrame, templates: DataFrame, id_col: str = "template_id") -> DataFrame:
    """Adds resolved_id and template_error for each row's requested template id."""
    fallback = newest_usable_template_id(templates)
    known = broadcast_if_small(
        templates.select(
            F.col("id").alias("_tpl_id"), (F.col("is_active") & F.col("is_valid")).alias("_tpl_usable")
        ),
        bound=templates,
    )
    j = campaigns.join(known, campaigns[id_col] == known["_tpl_id"], "left")
    missing = j["_tpl_id"].isNull()
    resolved = F.when(missing, F.lit(fallback).cast("bigint")).when(j["_tpl_usable"], j[id_col])
    error = (
        F.when(missing & F.lit(fallback is None), F.lit(ERROR_NO_VALID_TEMPLATE))
        .when(~missing & ~F.coalesce(j["_tpl_usable"], F.lit(False)), F.lit(ERROR_TEMPLATE_UNUSABLE))
    )
    return j.withColumn("resolved_id", resolved).withColumn("template_error", error).drop("_tpl_id", "_tpl_usable")


def template_resolve(campaigns: DataFrame, templates: DataFrame) -> DataFrame:
    r = resolve_template_ids(campaigns.select("id", "template_id"), templates)
    return r.select(F.col("id").alias("campaign_id"), "resolved_id", F.col("template_error").alias("error"))


TEMPLATE_RESOLVE_SQL = """
WITH fb AS (
  SELECT id FROM email_templates WHERE is_active AND is_valid
  ORDER BY created_at DESC, id ASC LIMIT 1
)
SELECT c.id AS campaign_id,
  CASE WHEN t.id IS NULL THEN (SELECT id FROM fb)
       WHEN t.is_active AND t.is_valid THEN c.template_id END AS resolved_id,
  CASE WHEN t.id IS NULL AND (SELECT count(*) FROM fb) = 0 THEN 'No valid template'
       WHEN t.id IS NOT NULL AND NOT (t.is_active AND t.is_valid) THEN 'Template inactive or invalid' END AS error
FROM campaigns c LEFT JOIN email_templates t ON t.id = c.template_id
"""


# ---------------------------------------------------------------------------
# Merge context and mail merge
# ---------------------------------------------------------------------------


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def overlay(base: Column, extra: Column) -> Column:
    """Right-biased map merge: keys of ``extra`` replace those of ``base``."""
    return once(extra, lambda e: F.map_concat(F.map_filter(base, lambda k, v: ~F.array_contains(F.map_keys(e), k)), e))


def send_context(name, email, phone, college, campaign_name, contact_id, extra_fields) -> Column:
    """Variable map used to personalise a queued recipient's message."""
    n = _text(name)
    space = F.instr(n, " ")
    first = F.when(space > 0, F.substr(n, F.lit(1), space - 1)).otherwise(n)
    last = F.when(space > 0, F.substr(n, space + 1)).otherwise(F.lit(""))
    builtins = F.create_map(
        F.lit("name"), n,
        F.lit("first_name"), first,
        F.lit("last_name"), last,
        F.lit("email"), _text(email),
        F.lit("phone"), _text(phone),
        F.lit("college"), _text(college),
        F.lit("campaign_name"), _text(campaign_name),
        F.lit("contact_id"), _text(contact_id),
    )
    return overlay(builtins, json_map(extra_fields))


def preview_context(name, email, phone, college, extra_fields) -> Column:
    builtins = F.create_map(
        F.lit("name"), _text(name),
        F.lit("email"), _text(email),
        F.lit("phone"), _text(phone),
        F.lit("college"), _text(college),
    )
    return overlay(builtins, json_map(extra_fields))


def html_escape(value: Column) -> Column:
    """Escape &, <, >, double and single quotes (ampersand first)."""
    v = F.replace(value, F.lit("&"), F.lit("&amp;"))
    v = F.replace(v, F.lit("<"), F.lit("&lt;"))
    v = F.replace(v, F.lit(">"), F.lit("&gt;"))
    v = F.replace(v, F.lit('"'), F.lit("&#34;"))
    return F.replace(v, F.lit("'"), F.lit("&#39;"))


def normalise_template_text(text: Column) -> Column:
    """CRLF becomes LF and one final newline is removed."""
    t = F.replace(F.coalesce(text, F.lit("")), F.lit("\r\n"), F.lit("\n"))
    return F.regexp_replace(t, r"\n\z", "")


def cut_template(text: Column, prefix: str) -> list[Column]:
    """Literal pieces and placeholder names of a template text."""
    t = normalise_template_text(text)
    return [
        F.split(t, PLACEHOLDER, -1).alias(f"{prefix}_lits"),
        F.regexp_extract_all(t, F.lit(PLACEHOLDER), 1).alias(f"{prefix}_vars"),
    ]


def cut_templates(templates: DataFrame) -> DataFrame:
    """One row per template with each text cut into pieces and names."""
    cols = [F.col("id").alias("template_id")]
    for f in TEXT_FIELDS:
        cols += cut_template(F.col(f), f)
    return templates.select(*cols)


def render(lits: Column, names: Column, context: Column) -> Column:
    """Interleave literal pieces with escaped context values (missing -> '')."""
    values = once(context, lambda c: F.transform(names, lambda n: html_escape(F.coalesce(F.try_element_at(c, n), F.lit("")))))
    tail = F.zip_with(values, F.slice(lits, 2, F.size(lits)), lambda v, lit: F.concat(v, lit))
    return F.concat(F.element_at(lits, 1), F.array_join(tail, ""))


def send_queue(campaigns: DataFrame, enrolments: DataFrame, contacts: DataFrame, ids_only: bool = False) -> DataFrame:
    """Unsent enrolments of running campaigns with their live contact's fields.

    With ``ids_only`` the rows are the same but have just their ids, which
    spares the enrolments a shuffle to their contacts.
    """
    running = broadcast_if_small(
        campaigns.where(F.col("status") == "running").select(
            F.col("id").alias("campaign_id"), F.col("name").alias("campaign_name")
        ),
        bound=campaigns,
    )
    todo = enrolments.where(F.col("delivery_status") != "sent").select(
        F.col("id").alias("campaign_contact_id"), "campaign_id", "contact_id"
    )
    if ids_only:
        return join_ids(todo.join(running.select("campaign_id"), "campaign_id"), "contact_id", contacts.where(F.col("is_valid")))
    people = contacts.where(F.col("is_valid")).select(
        F.col("id").alias("contact_id"), "name", "email", "phone", "college", "extra_fields"
    )
    return (
        todo.join(running, "campaign_id")
        .join(people, "contact_id")
        .select(
            "campaign_contact_id",
            "campaign_id",
            "contact_id",
            "name",
            "email",
            "phone",
            "college",
            "extra_fields",
            "campaign_name",
        )
    )


SEND_QUEUE_SQL = """
SELECT cc.id AS campaign_contact_id, cc.campaign_id, cc.contact_id, c.name, c.email, c.phone,
  c.college, c.extra_fields, k.name AS campaign_name
FROM campaign_contacts cc
JOIN campaigns k ON k.id = cc.campaign_id AND k.status = 'running'
JOIN contacts c ON c.id = cc.contact_id AND c.is_valid
WHERE cc.delivery_status <> 'sent'
"""


def merge_context_sql(queue_sql: str) -> str:
    """SQL of the merge context of the rows of ``queue_sql`` (send-queue columns)."""
    return (
    "WITH q AS ("
    + queue_sql
    + """), b AS (
  SELECT campaign_contact_id, coalesce(name, '') AS n, coalesce(email, '') AS e, coalesce(phone, '') AS ph,
    coalesce(college, '') AS co, coalesce(campaign_name, '') AS cn, CAST(contact_id AS VARCHAR) AS ci,
    CASE WHEN json_valid(extra_fields) AND json_type(extra_fields) = 'OBJECT' THEN json_keys(extra_fields)
         ELSE [] END AS keys,
    extra_fields
  FROM q
), c AS (
  SELECT campaign_contact_id, keys,
    [('name', n),
     ('first_name', CASE WHEN strpos(n, ' ') > 0 THEN substr(n, 1, strpos(n, ' ') - 1) ELSE n END),
     ('last_name', CASE WHEN strpos(n, ' ') > 0 THEN substr(n, strpos(n, ' ') + 1) ELSE '' END),
     ('email', e), ('phone', ph), ('college', co), ('campaign_name', cn), ('contact_id', ci)] AS builtins,
    list_transform(keys, lambda k: (k, json_extract_string(extra_fields, '$."' || k || '"'))) AS extras
  FROM b
)
SELECT campaign_contact_id,
  map_from_entries(list_concat(list_filter(builtins, lambda x: NOT list_contains(keys, x[1])), extras)) AS context
FROM c
"""
)


MERGE_CONTEXT_SQL = merge_context_sql(SEND_QUEUE_SQL)


def merge_context(queue: DataFrame) -> DataFrame:
    ctx = send_context(
        F.col("name"), F.col("email"), F.col("phone"), F.col("college"),
        F.col("campaign_name"), F.col("contact_id"), F.col("extra_fields"),
    )
    return queue.select("campaign_contact_id", ctx.alias("context"))


def usable_templates(campaigns: DataFrame, templates: DataFrame) -> DataFrame:
    """campaign_id -> template_id for campaigns whose resolved template passes the audit."""
    resolved = resolve_template_ids(campaigns.select(F.col("id").alias("campaign_id"), "template_id"), templates)
    passing = template_audit(templates).where(F.col("is_valid")).select(F.col("id").alias("resolved_id"))
    return resolved.where(F.col("resolved_id").isNotNull()).join(
        broadcast_if_small(passing, bound=templates), "resolved_id", "left_semi"
    ).select("campaign_id", F.col("resolved_id").alias("template_id"))


def merge_queue(
    queue: DataFrame, campaigns: DataFrame, templates: DataFrame, fields: Sequence[str] = TEXT_FIELDS, how: str = "inner"
) -> DataFrame:
    """Rendered texts (``fields``) for each queued row whose campaign has a usable template.

    With ``how="left"`` the other rows stay too, with null texts.
    """
    tpl_of = usable_templates(campaigns, templates)
    cut = broadcast_if_small(cut_templates(templates), max_rows=TEMPLATE_BROADCAST_MAX_ROWS, bound=templates)
    ctx = send_context(
        F.col("name"), F.col("email"), F.col("phone"), F.col("college"),
        F.col("campaign_name"), F.col("contact_id"), F.col("extra_fields"),
    )
    j = queue.join(broadcast_if_small(tpl_of, bound=campaigns), "campaign_id", how).join(cut, "template_id", how).withColumn("_ctx", ctx)
    out = [F.col(c) for c in queue.columns]
    for f in fields:
        out.append(render(F.col(f"{f}_lits"), F.col(f"{f}_vars"), F.col("_ctx")).alias(f))
    return j.select(*out, "template_id")


_SQL_WS = r"[\t\n\x{0b}\f\r ]"
_SQL_PLACEHOLDER = r"\{\{" + _SQL_WS + r"*([0-9A-Za-z_]+)" + _SQL_WS + r"*\}\}"


def _sql_norm(col: str) -> str:
    return f"regexp_replace(replace(coalesce({col}, ''), chr(13) || chr(10), chr(10)), '\\n$', '')"


def _sql_render(text: str) -> str:
    parts = f"regexp_split_to_array({text}, '{_SQL_PLACEHOLDER}')"
    names = f"regexp_extract_all({text}, '{_SQL_PLACEHOLDER}', 1)"
    value = f"coalesce(context[{names}[i]], '')"
    escaped = value
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&#34;"), ("''", "&#39;")):
        escaped = f"replace({escaped}, '{raw}', '{entity}')"
    piece = f"{parts}[i] || CASE WHEN i <= len({names}) THEN {escaped} ELSE '' END"
    return f"array_to_string(list_transform(range(1, len({parts}) + 1), lambda i: {piece}), '')"


def mail_merge_sql(queue_sql: str) -> str:
    """SQL of the merged texts of the rows of ``queue_sql`` whose template is usable."""
    return (
    "WITH ctx AS ("
    + merge_context_sql(queue_sql)
    + "), q AS ("
    + queue_sql
    + "), audit AS ("
    + TEMPLATE_AUDIT_SQL
    + f"""), fb AS (
  SELECT id FROM email_templates WHERE is_active AND is_valid ORDER BY created_at DESC, id ASC LIMIT 1
), res AS (
  SELECT k.id AS campaign_id,
    CASE WHEN t.id IS NULL THEN (SELECT id FROM fb) WHEN t.is_active AND t.is_valid THEN k.template_id END AS template_id
  FROM campaigns k LEFT JOIN email_templates t ON t.id = k.template_id
), tpl AS (
  SELECT id, {_sql_norm("subject")} AS s, {_sql_norm("body_html")} AS h, {_sql_norm("body_plain")} AS p
  FROM email_templates WHERE id IN (SELECT id FROM audit WHERE is_valid)
), j AS (
  SELECT q.campaign_contact_id, ctx.context, tpl.s, tpl.h, tpl.p
  FROM q JOIN res USING (campaign_id) JOIN tpl ON tpl.id = res.template_id JOIN ctx USING (campaign_contact_id)
)
SELECT campaign_contact_id, {_sql_render("s")} AS subject, {_sql_render("h")} AS body_html,
  {_sql_render("p")} AS body_plain
FROM j
"""
)


MAIL_MERGE_SQL = mail_merge_sql(SEND_QUEUE_SQL)


def mail_merge(campaigns, enrolments, contacts, templates) -> DataFrame:
    merged = merge_queue(send_queue(campaigns, enrolments, contacts), campaigns, templates)
    return merged.select("campaign_contact_id", "subject", "body_html", "body_plain")


def template_preview(pairs: DataFrame, templates: DataFrame, contacts: DataFrame) -> DataFrame:
    """Render (template_id, contact_id) pairs with the preview context.

    Soft-deleted contacts can be previewed; unknown ids and templates that
    fail the audit give an error row instead of text.
    """
    audit = template_audit(templates).select(F.col("id").alias("template_id"), F.col("is_valid").alias("_ok"))
    cut = broadcast_if_small(cut_templates(templates).join(audit, "template_id"), max_rows=TEMPLATE_BROADCAST_MAX_ROWS, bound=templates)
    people = contacts.select(
        F.col("id").alias("contact_id"), "name", "email", "phone", "college", "extra_fields",
        F.lit(True).alias("_known_contact"),
    )
    # Templates come last, so that their texts aren't shuffled with every pair.
    j = pairs.select("template_id", "contact_id").join(people, "contact_id", "left").join(cut, "template_id", "left")
    error = (
        F.when(F.col("_ok").isNull(), F.lit("Template not found"))
        .when(F.col("_known_contact").isNull(), F.lit("Contact not found"))
        .when(~F.col("_ok"), F.lit("Invalid template"))
    )
    ctx = preview_context(F.col("name"), F.col("email"), F.col("phone"), F.col("college"), F.col("extra_fields"))
    j = j.withColumn("error", error).withColumn("_ctx", ctx)

    def text(f):
        return F.when(F.col("error").isNull(), render(F.col(f"{f}_lits"), F.col(f"{f}_vars"), F.col("_ctx")))

    return j.select(
        "template_id",
        "contact_id",
        text("subject").alias("subject"),
        text("body_html").alias("html"),
        text("body_plain").alias("plain"),
        "error",
    )


# ---------------------------------------------------------------------------
# Catalog
# ---------------------------------------------------------------------------

TEMPLATE_ORDER_FIELDS = ("created_at", "name", "usage_count")


def template_catalog(templates: DataFrame, search: str | None = None, ordering: str | None = None) -> DataFrame:
    text = ordering or "-created_at"
    desc = text.startswith("-")
    field = text[1:] if desc else text
    if field not in TEMPLATE_ORDER_FIELDS:
        raise ValueError(f"cannot order by {field!r}")
    cond = F.col("is_active")
    for term in split_terms(search):
        cond = cond & (icontains(F.col("name"), term) | icontains(F.col("subject"), term))
    chosen = templates.where(cond).select("id", "name", "subject", "usage_count", "created_at")
    order = [F.col(field).desc() if desc else F.col(field).asc(), F.col("id").asc()]
    return add_positions(chosen, order).select("position", "id", "name", "subject", "usage_count", "created_at")


TEMPLATE_CATALOG_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC, id ASC) AS position, id, name, subject, usage_count, created_at
FROM email_templates
WHERE is_active
  AND (strpos(lower(name), 'notice') > 0 OR strpos(lower(subject), 'notice') > 0)
"""


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------


def run_template_audit(spark: SparkSession, base_dir: str):
    return template_audit(Tables(spark, base_dir).email_templates)


def run_template_resolve(spark: SparkSession, base_dir: str):
    t = Tables(spark, base_dir)
    return template_resolve(t.campaigns, t.email_templates)


def run_send_queue(spark: SparkSession, base_dir: str):
    t = Tables(spark, base_dir)
    return send_queue(t.campaigns, t.campaign_contacts, t.contacts)


def run_merge_context(spark: SparkSession, base_dir: str):
    t = Tables(spark, base_dir)
    return merge_context(send_queue(t.campaigns, t.campaign_contacts, t.contacts))


def run_mail_merge(spark: SparkSession, base_dir: str):
    t = Tables(spark, base_dir)
    return mail_merge(t.campaigns, t.campaign_contacts, t.contacts, t.email_templates)


def run_template_catalog(spark: SparkSession, base_dir: str, search="notice", ordering="-created_at"):
    return template_catalog(Tables(spark, base_dir).email_templates, search, ordering)
