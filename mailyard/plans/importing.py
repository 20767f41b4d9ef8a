"""End-to-end contact import jobs.

Every data row of every accepted file is mapped and judged once, and saved.
The earliest valid row per email key is new unless a live contact already has
that key (anti-join against distinct keys); this reads only the rows' keys.
The winning rows are then fetched and become contacts, and per-file counts
come from the same saved rows.

New contact ids are ``max(existing id) + offset(file) + row_no``, where a
file's offset is the running total of the largest row numbers of the files
before it.
The ids are unique, and the same on every re-run over the same input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.functions.frames import broadcast_if_small, running_total_before, save, save_columns
from mailyard.operators.ingest import (
    basic_candidates,
    first_wins,
    live_email_keys,
    validate_rows,
)
from mailyard.session import new_run_dir
from mailyard.sources.tables import Tables
from mailyard.sources.uploads import accepted_files

CONTACT_COLUMNS = (
    "id",
    "tenant_id",
    "source_file_id",
    "name",
    "email",
    "phone",
    "college",
    "extra_fields",
    "email_status",
    "is_duplicate",
    "is_valid",
    "created_at",
    "updated_at",
)


@dataclass
class ImportResult:
    stats: DataFrame
    new_contacts: DataFrame
    contacts: DataFrame
    rejects: DataFrame | None = None


# What counting outcomes needs to know of a row.
LABELS = ("file_id", "row_no", "uploaded_at", "email", "email_key", "valid")


def _file_offsets(judged: DataFrame) -> DataFrame:
    """Per file, the id offset: total rows of the files before it.

    One row per uploaded file, ordered by file id; the running sum is over
    this per-file table, not over rows, and is itself computed in parallel.
    """
    sizes = judged.groupBy("file_id").agg(F.max("row_no").alias("_rows"))
    return running_total_before(sizes, [F.col("file_id").asc()], "_rows", name="_offset").select("file_id", "_offset")


def _winners(judged: DataFrame, contacts: DataFrame, fold_existing: bool = True) -> DataFrame:
    """(file_id, row_no) of the rows that become contacts."""
    new = first_wins(judged).join(live_email_keys(contacts, fold_existing), "email_key", "left_anti")
    return new.select("file_id", "row_no")


def _file_stats(files: DataFrame, judged: DataFrame, winners: DataFrame, failed: str) -> DataFrame:
    """Outcome counts per accepted file; rows that aren't valid are counted as ``failed``."""
    per_file = judged.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(~F.col("valid")).alias(failed)
    )
    added = winners.groupBy("file_id").agg(F.count(F.lit(1)).alias("valid_rows"))
    return (
        accepted_files(files)
        .select("file_id")
        .join(per_file, "file_id", "left")
        .join(added, "file_id", "left")
        .select("file_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("total_rows", "valid_rows", failed)])
        .withColumn("duplicate_rows", F.col("total_rows") - F.col("valid_rows") - F.col(failed))
        .withColumn("upload_status", F.lit("completed"))
    )


def _max_id(contacts: DataFrame) -> int:
    value = contacts.agg(F.max("id")).first()[0]
    return int(value or 0)


def as_contacts(picked: DataFrame, phone_col: str = "phone") -> DataFrame:
    """Shape new rows (with ``new_id``, and extra_fields as a map or as JSON) as stored contacts."""
    extra = F.col("extra_fields")
    if picked.schema["extra_fields"].dataType.typeName() == "map":
        extra = F.to_json(extra)
    college = F.when(F.col("college") == "", F.lit(None)).otherwise(F.col("college"))
    phone = F.when(F.col(phone_col) == "", F.lit(None)).otherwise(F.col(phone_col))
    return picked.select(
        F.col("new_id").alias("id"),
        F.lit(None).cast("bigint").alias("tenant_id"),
        F.col("file_id").alias("source_file_id"),
        F.coalesce(F.col("name"), F.lit("")).alias("name"),
        F.col("email"),
        phone.alias("phone"),
        college.alias("college"),
        extra.alias("extra_fields"),
        F.lit("pending").alias("email_status"),
        F.lit(False).alias("is_duplicate"),
        F.lit(True).alias("is_valid"),
        F.col("uploaded_at").alias("created_at"),
        F.col("uploaded_at").alias("updated_at"),
        F.col("row_no"),
    )


def _new_contacts(judged: DataFrame, winners: DataFrame, files: DataFrame, contacts: DataFrame, phone_col: str) -> DataFrame:
    """The winning rows as contacts, with their new ids."""
    offsets = broadcast_if_small(_file_offsets(judged), bound=files)
    picked = judged.join(winners, ["file_id", "row_no"], "left_semi").dropDuplicates(["file_id", "row_no"])
    new_id = F.lit(_max_id(contacts)) + F.col("_offset") + F.col("row_no")
    return as_contacts(picked.join(offsets, "file_id").withColumn("new_id", new_id), phone_col)


def _next_contacts(contacts: DataFrame, new_contacts: DataFrame) -> DataFrame:
    existing = contacts.select(*CONTACT_COLUMNS)
    appended = new_contacts.select(*[F.col(c).cast(existing.schema[c].dataType) for c in CONTACT_COLUMNS])
    return existing.unionByName(appended)


def _import(
    files: DataFrame, judged: DataFrame, contacts: DataFrame, failed: str, phone_col: str = "phone", fold_existing: bool = True
) -> ImportResult:
    winners = save(_winners(judged, contacts, fold_existing))  # for both the new contacts and the counts
    new_contacts = _new_contacts(judged, winners, files, contacts, phone_col)
    return ImportResult(
        stats=_file_stats(files, judged, winners, failed),
        new_contacts=new_contacts,
        contacts=_next_contacts(contacts, new_contacts),
    )


def import_basic(files: DataFrame, rows: DataFrame, contacts: DataFrame, fold_existing: bool = True) -> ImportResult:
    """Label rows, pick new contacts and count outcomes per accepted file."""
    fields = basic_candidates(files, rows).select(*LABELS, "name", "phone", "college", "extra_fields")
    return _import(files, save_columns(fields, "import_rows"), contacts, "invalid_rows", fold_existing=fold_existing)


def import_strict(files: DataFrame, rows: DataFrame, contacts: DataFrame) -> ImportResult:
    """Strict import: reasons per rejected row, valid new rows appended."""
    fields = validate_rows(files, rows).select(*LABELS, "name", "phone_norm", "college", "extra_fields", "reasons")
    judged = save_columns(fields, "import_rows")
    result = _import(files, judged, contacts, "rejected_rows", phone_col="phone_norm")
    result.rejects = judged.where(~F.col("valid")).select("file_id", "row_no", "email", "reasons")
    return result


def import_uploads(tables: Tables, folder: str, strict: bool = False) -> Tables:
    """Import the uploads; returns the tables with the new contacts and ``import_stats``.

    Only the new contacts are written; nothing of the existing table is rewritten.
    """
    t = tables
    result = (import_strict if strict else import_basic)(t.uploaded_files, t.upload_rows, t.contacts)
    shape = t.contacts.schema
    new = result.new_contacts.select(*[F.col(c).cast(shape[c].dataType).alias(c) for c in CONTACT_COLUMNS])
    reports = {"import_stats": result.stats} | ({} if result.rejects is None else {"import_rejects": result.rejects})
    return t.then(folder, added={"contacts": new}, **reports)


def import_stats(files: DataFrame, rows: DataFrame, contacts: DataFrame) -> DataFrame:
    """Outcome counts of the basic import, without making contacts."""
    judged = save_columns(basic_candidates(files, rows).select(*LABELS), "import_rows")
    return _file_stats(files, judged, _winners(judged, contacts), "invalid_rows").select(
        "file_id",
        "total_rows",
        F.col("total_rows").alias("processed_rows"),
        "valid_rows",
        "invalid_rows",
        "duplicate_rows",
        "upload_status",
    )


def import_progress(files: DataFrame, rows: DataFrame, contacts: DataFrame) -> DataFrame:
    """Progress figure per file: 100 once completed, else processed / total."""
    s = import_stats(files, rows, contacts)
    total = F.when(F.col("total_rows") != 0, F.col("total_rows")).otherwise(F.col("processed_rows"))
    pct = (
        F.when(F.col("upload_status") == "completed", F.lit(100))
        .when(total == 0, F.lit(0))
        .otherwise(F.floor(F.col("processed_rows") * 100 / total))
    )
    return s.select(
        "file_id",
        total.alias("total"),
        F.col("processed_rows").alias("processed"),
        pct.cast("int").alias("progress_percent"),
        "upload_status",
    )


def contact_project(files: DataFrame, rows: DataFrame, contacts: DataFrame) -> DataFrame:
    nc = import_basic(files, rows, contacts).new_contacts
    return nc.select("id", "source_file_id", "row_no", "name", "email", "phone", "college", "email_status", "is_valid")


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------


def run_import_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    return import_uploads(Tables(spark, base_dir), new_run_dir(spark, "import_contacts")).stored("import_stats")


def run_import_contacts_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = new_run_dir(spark, "import_contacts_strict")
    return import_uploads(Tables(spark, base_dir), folder, strict=True).stored("import_stats")


def run_import_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return import_stats(t.uploaded_files, t.upload_rows, t.contacts)


def run_import_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return import_progress(t.uploaded_files, t.upload_rows, t.contacts)


def run_contact_project(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return contact_project(t.uploaded_files, t.upload_rows, t.contacts)
