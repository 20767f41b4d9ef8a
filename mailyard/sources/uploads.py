"""Landed uploads: the manifest of files and their rows read as text.

``uploaded_files`` holds one row per landed file with its header line;
``upload_rows`` holds one row per data row with its cells in header order.
A file's layout (named headers and which column feeds which contact field)
is computed per file with array functions, without exploding rows, and then
joined to the rows. The layout table has one row per file, so it is
broadcast when its size is proven small and otherwise shuffle-joined, where
AQE splits a file with very many rows across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyard.functions.frames import broadcast_if_small
from mailyard.functions.text import MISSING_TOKENS, NULL_WORDS, strip

ACCEPTED_FORMATS = ("csv", "xlsx", "xls")


def file_format(filename: Column) -> Column:
    """Lower-cased text after the last '.', or the whole lower-cased name without one."""
    return F.lower(F.substring_index(filename, ".", -1))


def upload_manifest(files: DataFrame) -> DataFrame:
    """One record per landed upload with its format, acceptance and initial status."""
    fmt = file_format(F.col("original_filename"))
    accepted = fmt.isin(*ACCEPTED_FORMATS)
    return files.select(
        "file_id",
        "original_filename",
        fmt.alias("file_format"),
        accepted.alias("accepted"),
        F.when(accepted, F.lit("processing")).alias("upload_status"),
        "tags",
        "uploaded_at",
    )


UPLOAD_MANIFEST_SQL = """
SELECT file_id, original_filename,
  lower(CASE WHEN strpos(original_filename, '.') > 0
             THEN regexp_extract(original_filename, '\\.([^.]*)$', 1)
             ELSE original_filename END) AS file_format,
  lower(CASE WHEN strpos(original_filename, '.') > 0
             THEN regexp_extract(original_filename, '\\.([^.]*)$', 1)
             ELSE original_filename END) IN ('csv', 'xlsx', 'xls') AS accepted,
  CASE WHEN lower(CASE WHEN strpos(original_filename, '.') > 0
             THEN regexp_extract(original_filename, '\\.([^.]*)$', 1)
             ELSE original_filename END) IN ('csv', 'xlsx', 'xls') THEN 'processing' END AS upload_status,
  tags, uploaded_at
FROM uploaded_files
"""


# ---------------------------------------------------------------------------
# SQL statements (DuckDB) of the same rules, used to test the jobs
# ---------------------------------------------------------------------------

# Whitespace stripped by cleaning, as a regular-expression character class
# body: Unicode White_Space plus U+001C..U+001F.
SQL_WHITESPACE_CHARS = (
    r"\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)


def sql_strip(expr: str) -> str:
    ws = SQL_WHITESPACE_CHARS
    return f"regexp_replace({expr}, '^[{ws}]+|[{ws}]+$', '', 'g')"


SQL_MISSING_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)

SQL_FORMAT = (
    "lower(CASE WHEN strpos(original_filename, '.') > 0 "
    "THEN regexp_extract(original_filename, '\\.([^.]*)$', 1) ELSE original_filename END)"
)

# Accepted files and their named headers: h(file_id, i, name) with i 1-based.
SQL_NAMED_HEADERS = f"""
acc AS (
  SELECT file_id, uploaded_at, tags, headers FROM uploaded_files
  WHERE {SQL_FORMAT} IN ('csv', 'xlsx', 'xls')
), h0 AS (
  SELECT file_id, unnest(headers) AS raw, generate_subscripts(headers, 1) AS i FROM acc
), h1 AS (
  SELECT file_id, i,
    CASE WHEN raw IS NULL OR raw = '' THEN 'Unnamed: ' || CAST(i - 1 AS VARCHAR) ELSE raw END AS base
  FROM h0
), h AS (
  SELECT file_id, i, CASE WHEN k > 0 THEN base || '.' || CAST(k AS VARCHAR) ELSE base END AS name
  FROM (SELECT *, count(*) OVER (PARTITION BY file_id, base ORDER BY i
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS k FROM h1)
)"""

CSV_INGEST_SQL = f"""
WITH {SQL_NAMED_HEADERS}
SELECT r.file_id, r.row_no, CAST(h.i - 1 AS INTEGER) AS ordinal, h.name AS header,
  CASE WHEN r.cells[h.i] IN ({SQL_MISSING_TOKENS}) THEN NULL ELSE r.cells[h.i] END AS value
FROM upload_rows r JOIN h USING (file_id)
"""

CLEAN_CELLS_SQL = f"""
WITH c AS ({CSV_INGEST_SQL}), s AS (
  SELECT file_id, row_no, ordinal, {sql_strip("header")} AS header, {sql_strip("value")} AS value FROM c
)
SELECT file_id, row_no, ordinal, header, CASE WHEN value IN ('nan', 'None') THEN NULL ELSE value END AS value
FROM s
"""


def accepted_files(files: DataFrame) -> DataFrame:
    """Uploaded files whose format is supported."""
    return files.where(file_format(F.col("original_filename")).isin(*ACCEPTED_FORMATS))


def named_headers(headers: Column) -> Column:
    """Header names as the upload reader gives them.

    A blank header becomes 'Unnamed: i' (0-based position) and a repeated
    name gets '.1', '.2', ... in order of appearance.
    """
    base = F.transform(
        headers,
        lambda h, i: F.when(h.isNull() | (h == ""), F.concat(F.lit("Unnamed: "), i.cast("string"))).otherwise(h),
    )

    def rename(h, i):
        earlier = F.size(F.filter(F.slice(base, 1, i), lambda x: x == h))
        return F.when(earlier > 0, F.concat(h, F.lit("."), earlier.cast("string"))).otherwise(h)

    return F.transform(base, rename)


# Header keywords of the live import, tested in this order on the stripped,
# lower-cased header: the first field whose keyword occurs wins.
BASIC_KEYWORDS = (
    ("email", ("email",)),
    ("name", ("name",)),
    ("phone", ("phone", "mobile")),
    ("college", ("college", "organization", "company")),
)

# Header keywords of the strict recogniser, tested on the stripped,
# lower-cased header with spaces turned into underscores.
STRICT_KEYWORDS = (
    ("email", ("mail",)),
    ("name", ("name",)),
    ("phone", ("phone", "mob", "contact", "number")),
    ("college", ("college", "institution", "institute", "university", "campus", "school", "org")),
)

FIELDS = ("email", "name", "phone", "college")


def _keyword_field(normalised: Column, keywords) -> Column:
    expr = None
    for field, words in keywords:
        cond = None
        for w in words:
            c = normalised.contains(w)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(field)) if expr is None else expr.when(cond, F.lit(field))
    return expr.otherwise(F.lit("extra"))


def header_fields(names: Column, profile: str) -> Column:
    """Raw field of each header (before resolving repeats)."""
    if profile == "basic":
        return F.transform(names, lambda h: _keyword_field(F.lower(strip(h)), BASIC_KEYWORDS))
    if profile == "strict":
        return F.transform(
            names,
            lambda h: _keyword_field(F.regexp_replace(F.lower(strip(h)), " ", "_"), STRICT_KEYWORDS),
        )
    raise ValueError(f"unknown profile {profile!r}")


def _first_of_field(fields: Column) -> Column:
    """True where a header is the lowest position of its (non-extra) field."""
    return F.transform(
        fields,
        lambda f, i: (f != "extra") & ~F.exists(F.slice(fields, 1, i), lambda x: x == f),
    )


def file_layouts(files: DataFrame, profile: str = "basic") -> DataFrame:
    """One row per accepted file: named headers, their fields, and field positions.

    Positions are 1-based array indexes into ``cells`` (0 = the file has no
    such column). In the basic profile a repeated field's later columns are
    dropped; in the strict profile they become extra columns.
    """
    acc = accepted_files(files)
    names = named_headers(F.col("headers"))
    laid = acc.select(
        "file_id", "uploaded_at", "tags", names.alias("names"), header_fields(names, profile).alias("raw_fields")
    ).withColumn("first", _first_of_field(F.col("raw_fields")))
    if profile == "basic":
        fields = F.transform(
            F.col("raw_fields"),
            lambda f, i: F.when((f == "extra") | F.col("first")[i], f).otherwise(F.lit("dropped")),
        )
    else:
        fields = F.transform(
            F.col("raw_fields"),
            lambda f, i: F.when(F.col("first")[i], f).otherwise(F.lit("extra")),
        )
    laid = laid.withColumn("fields", fields)
    positions = [F.array_position(F.col("fields"), f).cast("int").alias(f"{f}_pos") for f in FIELDS]
    extra_idx = F.filter(
        F.transform(F.col("fields"), lambda f, i: F.when(f == "extra", i + 1)),
        lambda x: x.isNotNull(),
    )
    return laid.select(
        "file_id",
        "uploaded_at",
        "tags",
        "names",
        "raw_fields",
        "fields",
        *positions,
        extra_idx.alias("extra_idx"),
    )


def raw_cell(cells: Column, pos: Column) -> Column:
    """Cell at a 1-based position as read: null when absent or a missing-value marker."""
    cell = F.when(pos > 0, F.try_element_at(cells, pos))
    return F.when(cell.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(cell)


def clean_text(value: Column) -> Column:
    """Strip a read cell; leftover 'nan' and 'None' become null."""
    s = strip(value)
    return F.when(s.isin(*NULL_WORDS), F.lit(None).cast("string")).otherwise(s)


def clean_cell(cells: Column, pos: Column) -> Column:
    return clean_text(raw_cell(cells, pos))


def rows_with_layout(files: DataFrame, rows: DataFrame, profile: str = "basic") -> DataFrame:
    """Upload rows of accepted files joined to their file's layout."""
    layouts = broadcast_if_small(file_layouts(files, profile), bound=files)
    return rows.select("file_id", "row_no", "cells").join(layouts, "file_id")


def csv_ingest(files: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per (file, data row, header position) with the cell as read."""
    joined = rows_with_layout(files, rows)
    exploded = joined.select(
        "file_id", "row_no", "cells", F.posexplode("names").alias("ordinal0", "header")
    )
    return exploded.select(
        "file_id",
        "row_no",
        F.col("ordinal0").cast("int").alias("ordinal"),
        "header",
        raw_cell(F.col("cells"), F.col("ordinal0") + 1).alias("value"),
    )


def clean_cells(files: DataFrame, rows: DataFrame) -> DataFrame:
    """csv_ingest with headers and cells stripped and leftover null words nulled."""
    return csv_ingest(files, rows).select(
        "file_id", "row_no", "ordinal", strip(F.col("header")).alias("header"), clean_text(F.col("value")).alias("value")
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------


def run_upload_manifest(spark, base_dir: str) -> DataFrame:
    from mailyard.sources.tables import Tables

    return upload_manifest(Tables(spark, base_dir).uploaded_files)


def run_csv_ingest(spark, base_dir: str) -> DataFrame:
    from mailyard.sources.tables import Tables

    t = Tables(spark, base_dir)
    return csv_ingest(t.uploaded_files, t.upload_rows)


def run_clean_cells(spark, base_dir: str) -> DataFrame:
    from mailyard.sources.tables import Tables

    t = Tables(spark, base_dir)
    return clean_cells(t.uploaded_files, t.upload_rows)
