"""Contact import: header mapping, cleaning, validation and de-duplication.

Two profiles exist. ``basic`` is the import used in production: a loose email
check and first-wins de-duplication against live contacts. ``strict`` adds
full validation with reasons (strict email pattern, repeated email within a
file, empty name, bad phone) and quarantines rejected rows.

De-duplication is written as aggregations (a min over a struct per email key)
and anti-joins against the distinct keys of live contacts, so a very common
email never lands all its rows in one sorted window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyard.functions.jsontext import once
from mailyard.functions.text import strip
from mailyard.sources.uploads import (
    BASIC_KEYWORDS,
    SQL_MISSING_TOKENS,
    SQL_NAMED_HEADERS,
    SQL_WHITESPACE_CHARS,
    STRICT_KEYWORDS,
    clean_cell,
    file_layouts,
    rows_with_layout,
    sql_strip,
)

# Loose pattern of the live import: something@something.something with no
# whitespace or second '@'. \s covers Unicode whitespace, as in Python.
LOOSE_EMAIL = r"(?U)^[^@\s\x1c-\x1f]+@[^@\s\x1c-\x1f]+\.[^@\s\x1c-\x1f]+\z"
# Strict ASCII address pattern.
STRICT_EMAIL = r"^[a-zA-Z0-9._%+\-]+@[a-zA-Z0-9.\-]+\.[a-zA-Z]{2,}\z"

# Rejection reasons, in the order they are reported.
REASON_NO_EMAIL_COLUMN = "No email column found"
REASON_BAD_EMAIL = "Invalid email format"
REASON_DUPLICATE = "Duplicate email"
REASON_NO_NAME = "Name is empty or missing"
REASON_BAD_PHONE = "Invalid phone number"


def loose_email_ok(email: Column) -> Column:
    return F.coalesce(email.rlike(LOOSE_EMAIL), F.lit(False))


def strict_email_ok(email: Column) -> Column:
    return F.coalesce(email.rlike(STRICT_EMAIL), F.lit(False))


def email_key(email: Column) -> Column:
    return F.lower(strip(email))


# ---------------------------------------------------------------------------
# Header maps (long form, one row per file and header position)
# ---------------------------------------------------------------------------


def header_map_basic(files: DataFrame) -> DataFrame:
    lay = file_layouts(files, "basic")
    ex = lay.select(
        "file_id", F.posexplode(F.arrays_zip("names", "raw_fields", "fields")).alias("pos", "h")
    )
    return ex.select(
        "file_id",
        F.col("pos").cast("int").alias("ordinal"),
        F.col("h.names").alias("header"),
        F.col("h.raw_fields").alias("field"),
        (F.col("h.fields") != "dropped").alias("used"),
    )


def header_map_strict(files: DataFrame) -> DataFrame:
    lay = file_layouts(files, "strict")
    ex = lay.select("file_id", F.posexplode(F.arrays_zip("names", "fields")).alias("pos", "h"))
    return ex.select(
        "file_id",
        F.col("pos").cast("int").alias("ordinal"),
        F.col("h.names").alias("header"),
        F.col("h.fields").alias("field"),
    )


# ---------------------------------------------------------------------------
# Per-row fields
# ---------------------------------------------------------------------------


def mapped_rows(files: DataFrame, rows: DataFrame, profile: str = "basic") -> DataFrame:
    """Each data row of an accepted file with its cleaned contact fields.

    Columns: file_id, row_no, uploaded_at, has_email_col, has_name_col,
    email, name, phone, college, extra_fields (map, tags included).
    """
    j = rows_with_layout(files, rows, profile)
    cells = F.col("cells")
    return j.select(
        "file_id",
        "row_no",
        "uploaded_at",
        (F.col("email_pos") > 0).alias("has_email_col"),
        (F.col("name_pos") > 0).alias("has_name_col"),
        (F.col("phone_pos") > 0).alias("has_phone_col"),
        clean_cell(cells, F.col("email_pos")).alias("email"),
        clean_cell(cells, F.col("name_pos")).alias("name"),
        clean_cell(cells, F.col("phone_pos")).alias("phone"),
        clean_cell(cells, F.col("college_pos")).alias("college"),
        pack_extra_fields(cells, F.col("names"), F.col("extra_idx"), F.col("tags")).alias("extra_fields"),
    )


def pack_extra_fields(cells: Column, names: Column, extra_idx: Column, tags: Column) -> Column:
    """Map of stripped header -> cleaned cell for non-blank extra cells, plus tags.

    The upload's tags (when there are any) go under 'tags' unless an extra column
    named 'tags' has a non-blank cell, which wins. A later column whose
    stripped header repeats an earlier one replaces it.
    """
    entries = F.transform(
        extra_idx,
        lambda p: F.struct(
            strip(F.element_at(names, p)).alias("key"), clean_cell(cells, p).alias("value")
        ),
    )
    entries = F.filter(entries, lambda e: e["value"].isNotNull() & (e["value"] != ""))
    tag_entry = F.when(tags != "", F.array(F.struct(F.lit("tags").alias("key"), tags.alias("value"))))
    no_entries = F.array().cast("array<struct<key:string,value:string>>")
    entries = F.concat(F.coalesce(tag_entry, no_entries), entries)
    last_wins = once(
        entries,
        lambda all_: F.filter(all_, lambda e, i: ~F.exists(F.slice(all_, i + 2, F.size(all_)), lambda x: x["key"] == e["key"])),
    )
    return F.map_from_entries(last_wins)


def phone_normalized(phone: Column) -> Column:
    """Last ten ASCII digits after removing '+', '-', spaces and parentheses
    and cutting at the first '.'; null when blank or not all digits."""
    s = strip(phone)
    digits = F.substring_index(F.translate(s, "+- ()", ""), ".", 1)
    ok = digits.rlike(r"^[0-9]+\z")
    return F.when(_phone_absent(phone), F.lit(None).cast("string")).when(ok, F.right(digits, F.lit(10)))


def phone_invalid(phone: Column) -> Column:
    s = strip(phone)
    digits = F.substring_index(F.translate(s, "+- ()", ""), ".", 1)
    return F.when(_phone_absent(phone), F.lit(False)).otherwise(~F.coalesce(digits.rlike(r"^[0-9]+\z"), F.lit(False)))


def _phone_absent(phone: Column) -> Column:
    s = strip(phone)
    return phone.isNull() | (s == "") | (F.lower(s) == "nan")


def name_missing(name: Column) -> Column:
    s = strip(name)
    return name.isNull() | (s == "") | (F.lower(s) == "nan")


# ---------------------------------------------------------------------------
# Checks
# ---------------------------------------------------------------------------


def email_check_basic(files: DataFrame, rows: DataFrame) -> DataFrame:
    m = mapped_rows(files, rows, "basic")
    return m.select("file_id", "row_no", "email", loose_email_ok(F.col("email")).alias("valid"))


def email_check_strict(files: DataFrame, rows: DataFrame) -> DataFrame:
    m = mapped_rows(files, rows, "strict")
    return m.select("file_id", "row_no", "email", strict_email_ok(F.col("email")).alias("valid"))


def phone_normalize(contacts: DataFrame) -> DataFrame:
    p = F.col("phone")
    return contacts.select("id", "phone", phone_normalized(p).alias("phone_norm"), phone_invalid(p).alias("invalid"))


def duplicate_flags(mapped: DataFrame) -> DataFrame:
    """Flag rows whose email key already occurred earlier in the same file.

    The first row number per (file, key) comes from an aggregation (partial
    aggregation on each task), and is joined back; repeated keys are split
    across tasks by AQE's skew handling instead of being sorted in one task.
    Rows without an email can't match, so they are dealt out by row number.
    """
    keyed = mapped.withColumn("email_key", F.lower(F.col("email")))
    present = F.col("email_key").isNotNull() & (F.col("email_key") != "")
    keyed = keyed.withColumn(
        "_key", F.when(present, F.concat(F.lit("="), F.col("email_key"))).otherwise(F.col("row_no").cast("string"))
    )
    firsts = keyed.where(present).groupBy("file_id", "_key").agg(F.min("row_no").alias("_first_row"))
    flagged = keyed.join(firsts, ["file_id", "_key"], "left").drop("_key")
    return flagged.withColumn(
        "duplicate", F.coalesce(F.col("row_no") > F.col("_first_row"), F.lit(False))
    ).drop("_first_row")


def duplicate_flag(files: DataFrame, rows: DataFrame) -> DataFrame:
    flagged = duplicate_flags(mapped_rows(files, rows, "strict"))
    return flagged.select("file_id", "row_no", "email_key", "duplicate")


def validate_rows(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Strict judgement of every upload row with its reasons in fixed order."""
    flagged = duplicate_flags(mapped_rows(files, rows, "strict"))
    email_reason = F.when(~F.col("has_email_col"), F.lit(REASON_NO_EMAIL_COLUMN)).when(
        ~strict_email_ok(F.col("email")), F.lit(REASON_BAD_EMAIL)
    )
    reasons = F.concat_ws(
        "; ",
        email_reason,
        F.when(F.col("duplicate"), F.lit(REASON_DUPLICATE)),
        F.when(F.col("has_name_col") & name_missing(F.col("name")), F.lit(REASON_NO_NAME)),
        F.when(phone_invalid(F.col("phone")), F.lit(REASON_BAD_PHONE)),
    )
    judged = flagged.withColumn("reasons", reasons)
    valid = F.col("reasons") == ""
    return judged.select(
        "file_id",
        "row_no",
        "uploaded_at",
        F.coalesce(F.col("email"), F.lit("")).alias("email"),
        "name",
        "phone",
        "college",
        "extra_fields",
        "email_key",
        phone_normalized(F.col("phone")).alias("phone_norm"),
        valid.alias("valid"),
        F.when(valid, F.lit("pending")).otherwise(F.lit("rejected")).alias("status"),
        "reasons",
    )


# ---------------------------------------------------------------------------
# De-duplication (basic profile)
# ---------------------------------------------------------------------------


def basic_candidates(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Mapped rows of the basic profile with their loose-check verdict and key."""
    m = mapped_rows(files, rows, "basic")
    return m.withColumn("valid", F.col("has_email_col") & loose_email_ok(F.col("email"))).withColumn(
        "email_key", F.when(F.col("valid"), F.lower(F.col("email")))
    )


def first_wins(candidates: DataFrame) -> DataFrame:
    """The earliest valid row per email key: smallest (uploaded_at, file_id, row_no).

    A min over a struct is a plain aggregate, so it is computed partially on
    every task before the shuffle; a key shared by many rows costs one
    partial row per task.
    """
    first = F.min(F.struct("uploaded_at", "file_id", "row_no", "email"))
    return (
        candidates.where(F.col("valid"))
        .groupBy("email_key")
        .agg(first.alias("f"))
        .select("email_key", "f.file_id", "f.row_no", "f.email")
    )


def live_email_keys(contacts: DataFrame, fold_existing: bool = True) -> DataFrame:
    """Distinct email keys of live contacts (soft-deleted contacts never block).

    ``fold_existing=False`` compares with stored emails as they are, without
    case folding (the older behaviour).
    """
    key = email_key(F.col("email")) if fold_existing else F.col("email")
    return contacts.where(F.col("is_valid")).select(key.alias("email_key")).distinct()


def dedup_first_wins(files: DataFrame, rows: DataFrame) -> DataFrame:
    return first_wins(basic_candidates(files, rows))


def dedup_against_existing(files: DataFrame, rows: DataFrame, contacts: DataFrame) -> DataFrame:
    return first_wins(basic_candidates(files, rows)).join(live_email_keys(contacts), "email_key", "left_anti")


def extra_fields_pack(files: DataFrame, rows: DataFrame) -> DataFrame:
    m = mapped_rows(files, rows, "basic")
    return m.select("file_id", "row_no", "extra_fields")


# ---------------------------------------------------------------------------
# SQL statements (DuckDB) of the same rules, used to test the jobs
# ---------------------------------------------------------------------------


def _sql_field(norm: str, keywords) -> str:
    whens = []
    for field, words in keywords:
        cond = " OR ".join(f"strpos({norm}, '{w}') > 0" for w in words)
        whens.append(f"WHEN {cond} THEN '{field}'")
    return "CASE " + " ".join(whens) + " ELSE 'extra' END"


_BASIC_FIELDS = f"""{SQL_NAMED_HEADERS},
fb AS (SELECT file_id, i, name, {_sql_field("lower(" + sql_strip("name") + ")", BASIC_KEYWORDS)} AS field FROM h)"""

_STRICT_FIELDS = f"""{SQL_NAMED_HEADERS},
fs0 AS (
  SELECT file_id, i, name,
    {_sql_field("replace(lower(" + sql_strip("name") + "), ' ', '_')", STRICT_KEYWORDS)} AS raw_field FROM h
), fs AS (
  SELECT file_id, i, name,
    CASE WHEN raw_field <> 'extra' AND row_number() OVER (PARTITION BY file_id, raw_field ORDER BY i) > 1
         THEN 'extra' ELSE raw_field END AS field
  FROM fs0
)"""

HEADER_MAP_BASIC_SQL = f"""
WITH {_BASIC_FIELDS}
SELECT file_id, CAST(i - 1 AS INTEGER) AS ordinal, name AS header, field,
  field = 'extra' OR row_number() OVER (PARTITION BY file_id, field ORDER BY i) = 1 AS used
FROM fb
"""

HEADER_MAP_STRICT_SQL = f"""
WITH {_STRICT_FIELDS}
SELECT file_id, CAST(i - 1 AS INTEGER) AS ordinal, name AS header, field FROM fs
"""


def _sql_clean(expr: str) -> str:
    stripped = sql_strip(expr)
    return (
        f"CASE WHEN {expr} IS NULL OR {expr} IN ({SQL_MISSING_TOKENS}) THEN NULL "
        f"WHEN {stripped} IN ('nan', 'None') THEN NULL ELSE {stripped} END"
    )


def _sql_email_rows(fields: str, table: str) -> str:
    """e(file_id, row_no, uploaded_at, email): the cleaned email cell of each row."""
    return f"""{fields},
pos AS (SELECT file_id, min(i) FILTER (WHERE field = 'email') AS email_pos FROM {table} GROUP BY file_id),
r AS (
  SELECT u.file_id, u.row_no, acc.uploaded_at,
    CASE WHEN pos.email_pos IS NULL THEN NULL ELSE u.cells[pos.email_pos] END AS raw
  FROM upload_rows u JOIN pos USING (file_id) JOIN acc USING (file_id)
), e AS (SELECT file_id, row_no, uploaded_at, {_sql_clean("raw")} AS email FROM r)"""


_LOOSE_SQL = "[^@{ws}]+@[^@{ws}]+\\.[^@{ws}]+".format(ws=SQL_WHITESPACE_CHARS)
_STRICT_SQL = "[a-zA-Z0-9._%+\\-]+@[a-zA-Z0-9.\\-]+\\.[a-zA-Z]{2,}"

EMAIL_CHECK_BASIC_SQL = f"""
WITH {_sql_email_rows(_BASIC_FIELDS, "fb")}
SELECT file_id, row_no, email, coalesce(regexp_full_match(email, '{_LOOSE_SQL}'), false) AS valid FROM e
"""

EMAIL_CHECK_STRICT_SQL = f"""
WITH {_sql_email_rows(_STRICT_FIELDS, "fs")}
SELECT file_id, row_no, email, coalesce(regexp_full_match(email, '{_STRICT_SQL}'), false) AS valid FROM e
"""

DUPLICATE_FLAG_SQL = f"""
WITH {_sql_email_rows(_STRICT_FIELDS, "fs")},
k AS (SELECT file_id, row_no, lower(email) AS email_key FROM e)
SELECT file_id, row_no, email_key,
  coalesce(email_key <> '' AND row_no > min(row_no) OVER (PARTITION BY file_id, email_key), false) AS duplicate
FROM k
"""

DEDUP_FIRST_WINS_SQL = f"""
WITH {_sql_email_rows(_BASIC_FIELDS, "fb")},
v AS (SELECT *, lower(email) AS email_key FROM e WHERE coalesce(regexp_full_match(email, '{_LOOSE_SQL}'), false))
SELECT email_key, arg_min(file_id, (uploaded_at, file_id, row_no)) AS file_id,
  arg_min(row_no, (uploaded_at, file_id, row_no)) AS row_no, arg_min(email, (uploaded_at, file_id, row_no)) AS email
FROM v GROUP BY email_key
"""

DEDUP_AGAINST_EXISTING_SQL = f"""
WITH d AS ({DEDUP_FIRST_WINS_SQL})
SELECT * FROM d WHERE email_key NOT IN (
  SELECT lower({sql_strip("email")}) FROM contacts WHERE is_valid AND email IS NOT NULL)
"""

_LIVE_KEYS_SQL = f"SELECT lower({sql_strip('email')}) FROM contacts WHERE is_valid AND email IS NOT NULL"

BASIC_IMPORT_STATS_SQL = f"""
WITH {_sql_email_rows(_BASIC_FIELDS, "fb")},
v AS (SELECT *, lower(email) AS k, coalesce(regexp_full_match(email, '{_LOOSE_SQL}'), false) AS ok FROM e),
firsts AS (
  SELECT k, arg_min(file_id, (uploaded_at, file_id, row_no)) AS file_id FROM v WHERE ok GROUP BY k
), added AS (
  SELECT file_id, count(*) AS n FROM firsts WHERE k NOT IN ({_LIVE_KEYS_SQL}) GROUP BY file_id
), per AS (
  SELECT file_id, count(*) AS total, count(*) FILTER (WHERE NOT ok) AS invalid FROM v GROUP BY file_id
)
SELECT acc.file_id, coalesce(per.total, 0) AS total_rows, coalesce(added.n, 0) AS valid_rows,
  coalesce(per.invalid, 0) AS invalid_rows,
  coalesce(per.total, 0) - coalesce(added.n, 0) - coalesce(per.invalid, 0) AS duplicate_rows,
  'completed' AS upload_status
FROM acc LEFT JOIN per USING (file_id) LEFT JOIN added USING (file_id)
"""

IMPORT_STATS_SQL = f"""
SELECT file_id, total_rows, total_rows AS processed_rows, valid_rows, invalid_rows, duplicate_rows, upload_status
FROM ({BASIC_IMPORT_STATS_SQL})
"""

IMPORT_PROGRESS_SQL = f"""
SELECT file_id, total_rows AS total, total_rows AS processed,
  CAST(CASE WHEN upload_status = 'completed' THEN 100 WHEN total_rows = 0 THEN 0
            ELSE floor(total_rows * 100 / total_rows) END AS INTEGER) AS progress_percent,
  upload_status
FROM ({BASIC_IMPORT_STATS_SQL})
"""

STRICT_IMPORT_STATS_SQL = f"""
WITH {_STRICT_FIELDS},
pos AS (
  SELECT file_id, min(i) FILTER (WHERE field = 'email') AS email_pos, min(i) FILTER (WHERE field = 'name') AS name_pos,
    min(i) FILTER (WHERE field = 'phone') AS phone_pos
  FROM fs GROUP BY file_id
), r AS (
  SELECT u.file_id, u.row_no, acc.uploaded_at, pos.email_pos IS NOT NULL AS has_email, pos.name_pos IS NOT NULL AS has_name,
    CASE WHEN pos.email_pos IS NULL THEN NULL ELSE u.cells[pos.email_pos] END AS raw_email,
    CASE WHEN pos.name_pos IS NULL THEN NULL ELSE u.cells[pos.name_pos] END AS raw_name,
    CASE WHEN pos.phone_pos IS NULL THEN NULL ELSE u.cells[pos.phone_pos] END AS raw_phone
  FROM upload_rows u JOIN pos USING (file_id) JOIN acc USING (file_id)
), c AS (
  SELECT file_id, row_no, uploaded_at, has_email, has_name, {_sql_clean("raw_email")} AS email,
    {_sql_clean("raw_name")} AS name, {_sql_clean("raw_phone")} AS phone
  FROM r
), d AS (
  SELECT *, lower(email) AS k,
    coalesce(lower(email) <> '' AND row_no > min(row_no) OVER (PARTITION BY file_id, lower(email)), false) AS dup,
    split_part(regexp_replace({sql_strip("phone")}, '[+\\- ()]', '', 'g'), '.', 1) AS digits
  FROM c
), j AS (
  SELECT file_id, row_no, uploaded_at, k,
    has_email AND coalesce(regexp_full_match(email, '{_STRICT_SQL}'), false) AND NOT dup
    AND NOT (has_name AND (name IS NULL OR {sql_strip("name")} = '' OR lower({sql_strip("name")}) = 'nan'))
    AND (phone IS NULL OR {sql_strip("phone")} = '' OR lower({sql_strip("phone")}) = 'nan'
         OR coalesce(regexp_full_match(digits, '[0-9]+'), false)) AS ok
  FROM d
), firsts AS (
  SELECT k, arg_min(file_id, (uploaded_at, file_id, row_no)) AS file_id FROM j WHERE ok GROUP BY k
), added AS (
  SELECT file_id, count(*) AS n FROM firsts WHERE k NOT IN ({_LIVE_KEYS_SQL}) GROUP BY file_id
), per AS (
  SELECT file_id, count(*) AS total, count(*) FILTER (WHERE NOT ok) AS rejected FROM j GROUP BY file_id
)
SELECT acc.file_id, coalesce(per.total, 0) AS total_rows, coalesce(added.n, 0) AS valid_rows,
  coalesce(per.rejected, 0) AS rejected_rows,
  coalesce(per.total, 0) - coalesce(added.n, 0) - coalesce(per.rejected, 0) AS duplicate_rows,
  'completed' AS upload_status
FROM acc LEFT JOIN per USING (file_id) LEFT JOIN added USING (file_id)
"""


VALIDATE_ROWS_SQL = f"""
WITH {_STRICT_FIELDS},
pos AS (
  SELECT file_id, min(i) FILTER (WHERE field = 'email') AS email_pos, min(i) FILTER (WHERE field = 'name') AS name_pos,
    min(i) FILTER (WHERE field = 'phone') AS phone_pos
  FROM fs GROUP BY file_id
), r AS (
  SELECT u.file_id, u.row_no, pos.email_pos IS NOT NULL AS has_email, pos.name_pos IS NOT NULL AS has_name,
    CASE WHEN pos.email_pos IS NULL THEN NULL ELSE u.cells[pos.email_pos] END AS raw_email,
    CASE WHEN pos.name_pos IS NULL THEN NULL ELSE u.cells[pos.name_pos] END AS raw_name,
    CASE WHEN pos.phone_pos IS NULL THEN NULL ELSE u.cells[pos.phone_pos] END AS raw_phone
  FROM upload_rows u JOIN pos USING (file_id)
), c AS (
  SELECT file_id, row_no, has_email, has_name, {_sql_clean("raw_email")} AS email,
    {_sql_clean("raw_name")} AS name, {_sql_clean("raw_phone")} AS phone
  FROM r
), d AS (
  SELECT *,
    coalesce(lower(email) <> '' AND row_no > min(row_no) OVER (PARTITION BY file_id, lower(email)), false) AS dup,
    phone IS NULL OR {sql_strip("phone")} = '' OR lower({sql_strip("phone")}) = 'nan' AS no_phone,
    split_part(regexp_replace({sql_strip("phone")}, '[+\\- ()]', '', 'g'), '.', 1) AS digits
  FROM c
), j AS (
  SELECT file_id, row_no, coalesce(email, '') AS email,
    CASE WHEN no_phone THEN NULL WHEN regexp_full_match(digits, '[0-9]+') THEN right(digits, 10) END AS phone_norm,
    concat_ws('; ',
      CASE WHEN NOT has_email THEN '{REASON_NO_EMAIL_COLUMN}'
           WHEN NOT coalesce(regexp_full_match(email, '{_STRICT_SQL}'), false) THEN '{REASON_BAD_EMAIL}' END,
      CASE WHEN dup THEN '{REASON_DUPLICATE}' END,
      CASE WHEN has_name AND (name IS NULL OR {sql_strip("name")} = '' OR lower({sql_strip("name")}) = 'nan')
           THEN '{REASON_NO_NAME}' END,
      CASE WHEN NOT no_phone AND NOT coalesce(regexp_full_match(digits, '[0-9]+'), false)
           THEN '{REASON_BAD_PHONE}' END) AS reasons
  FROM d
)
SELECT file_id, row_no, email, phone_norm, reasons = '' AS valid,
  CASE WHEN reasons = '' THEN 'pending' ELSE 'rejected' END AS status, reasons
FROM j
"""


CONTACT_PROJECT_SQL = f"""
WITH {_BASIC_FIELDS},
pos AS (
  SELECT file_id, min(i) FILTER (WHERE field = 'email') AS email_pos, min(i) FILTER (WHERE field = 'name') AS name_pos,
    min(i) FILTER (WHERE field = 'phone') AS phone_pos, min(i) FILTER (WHERE field = 'college') AS college_pos
  FROM fb GROUP BY file_id
), r AS (
  SELECT u.file_id, u.row_no, acc.uploaded_at,
    CASE WHEN pos.email_pos IS NULL THEN NULL ELSE u.cells[pos.email_pos] END AS raw_email,
    CASE WHEN pos.name_pos IS NULL THEN NULL ELSE u.cells[pos.name_pos] END AS raw_name,
    CASE WHEN pos.phone_pos IS NULL THEN NULL ELSE u.cells[pos.phone_pos] END AS raw_phone,
    CASE WHEN pos.college_pos IS NULL THEN NULL ELSE u.cells[pos.college_pos] END AS raw_college
  FROM upload_rows u JOIN pos USING (file_id) JOIN acc USING (file_id)
), c AS (
  SELECT file_id, row_no, uploaded_at, {_sql_clean("raw_email")} AS email, {_sql_clean("raw_name")} AS name,
    {_sql_clean("raw_phone")} AS phone, {_sql_clean("raw_college")} AS college
  FROM r
), v AS (
  SELECT *, lower(email) AS k FROM c WHERE coalesce(regexp_full_match(email, '{_LOOSE_SQL}'), false)
), firsts AS (
  SELECT k, arg_min({{'file_id': file_id, 'row_no': row_no, 'email': email, 'name': name, 'phone': phone,
                     'college': college}}, (uploaded_at, file_id, row_no)) AS f
  FROM v GROUP BY k
), new_rows AS (
  SELECT unnest(f) FROM firsts WHERE k NOT IN ({_LIVE_KEYS_SQL})
), sizes AS (
  SELECT u.file_id, max(u.row_no) AS n FROM upload_rows u JOIN acc USING (file_id) GROUP BY u.file_id
), offsets AS (
  SELECT file_id, coalesce(sum(n) OVER (ORDER BY file_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o
  FROM sizes
)
SELECT (SELECT coalesce(max(id), 0) FROM contacts) + offsets.o + new_rows.row_no AS id,
  new_rows.file_id AS source_file_id, new_rows.row_no, coalesce(new_rows.name, '') AS name, new_rows.email,
  CASE WHEN new_rows.phone = '' THEN NULL ELSE new_rows.phone END AS phone,
  CASE WHEN new_rows.college = '' THEN NULL ELSE new_rows.college END AS college,
  'pending' AS email_status, true AS is_valid
FROM new_rows JOIN offsets USING (file_id)
"""

EXTRA_FIELDS_PACK_SQL = f"""
WITH {_BASIC_FIELDS},
x AS (SELECT file_id, i, {sql_strip("name")} AS key FROM fb WHERE field = 'extra'),
cells AS (
  SELECT u.file_id, u.row_no, x.i, x.key, u.cells[x.i] AS raw FROM upload_rows u JOIN x USING (file_id)
), kept AS (
  SELECT file_id, row_no, i, key, {_sql_clean("raw")} AS value FROM cells
), entries AS (
  SELECT file_id, row_no, 1 + i AS ord, key, value FROM kept WHERE value IS NOT NULL AND value <> ''
  UNION ALL
  SELECT u.file_id, u.row_no, 0 AS ord, 'tags' AS key, acc.tags AS value
  FROM upload_rows u JOIN acc USING (file_id) WHERE acc.tags <> ''
), last AS (
  SELECT file_id, row_no, key, arg_max(value, ord) AS value FROM entries GROUP BY file_id, row_no, key
), packed AS (
  SELECT file_id, row_no, map_from_entries(list((key, value))) AS extra_fields FROM last GROUP BY file_id, row_no
)
SELECT u.file_id, u.row_no, coalesce(p.extra_fields, MAP {{}}::MAP(VARCHAR, VARCHAR)) AS extra_fields
FROM upload_rows u JOIN acc USING (file_id) LEFT JOIN packed p USING (file_id, row_no)
"""


PHONE_NORMALIZE_SQL = f"""
WITH p AS (
  SELECT id, phone,
    phone IS NULL OR {sql_strip("phone")} = '' OR lower({sql_strip("phone")}) = 'nan' AS absent,
    split_part(regexp_replace({sql_strip("phone")}, '[+\\- ()]', '', 'g'), '.', 1) AS d
  FROM contacts
)
SELECT id, phone,
  CASE WHEN absent THEN NULL WHEN regexp_full_match(d, '[0-9]+') THEN right(d, 10) END AS phone_norm,
  CASE WHEN absent THEN false ELSE NOT coalesce(regexp_full_match(d, '[0-9]+'), false) END AS invalid
FROM p
"""


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------


def _tables(spark, base_dir):
    from mailyard.sources.tables import Tables

    return Tables(spark, base_dir)


def run_header_map_basic(spark, base_dir: str) -> DataFrame:
    return header_map_basic(_tables(spark, base_dir).uploaded_files)


def run_header_map_strict(spark, base_dir: str) -> DataFrame:
    return header_map_strict(_tables(spark, base_dir).uploaded_files)


def run_email_check_basic(spark, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return email_check_basic(t.uploaded_files, t.upload_rows)


def run_email_check_strict(spark, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return email_check_strict(t.uploaded_files, t.upload_rows)


def run_phone_normalize(spark, base_dir: str) -> DataFrame:
    return phone_normalize(_tables(spark, base_dir).contacts)


def run_validate_rows(spark, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return validate_rows(t.uploaded_files, t.upload_rows).select(
        "file_id", "row_no", "email", "phone_norm", "valid", "status", "reasons"
    )


def run_duplicate_flag(spark, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return duplicate_flag(t.uploaded_files, t.upload_rows)


def run_dedup_first_wins(spark, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return dedup_first_wins(t.uploaded_files, t.upload_rows)


def run_dedup_against_existing(spark, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return dedup_against_existing(t.uploaded_files, t.upload_rows, t.contacts)


def run_extra_fields_pack(spark, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return extra_fields_pack(t.uploaded_files, t.upload_rows)
