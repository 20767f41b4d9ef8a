import json

import brute_ingest as bi
import pytest
from compare import assert_same, duck_connection
from pyspark.sql import functions as F

from mailyard.operators import ingest
from mailyard.plans import importing
from mailyard.sources import uploads
from mailyard.sources.tables import Tables

DATASETS = ["sf_mid", "odd_dir"]


@pytest.fixture(params=DATASETS)
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_manifest_matches_sql(spark, data_dir):
    t = Tables(spark, data_dir)
    assert_same(uploads.upload_manifest(t.uploaded_files), duck_connection(data_dir), uploads.UPLOAD_MANIFEST_SQL)


def test_basic_import_matches_sequential_import(spark, data_dir):
    t = Tables(spark, data_dir)
    result = importing.import_basic(t.uploaded_files, t.upload_rows, t.contacts)
    want_stats, want_new = bi.import_basic(data_dir)
    got_stats = {
        r.file_id: (r.total_rows, r.valid_rows, r.invalid_rows, r.duplicate_rows) for r in result.stats.collect()
    }
    assert got_stats == want_stats
    got_new = {
        (r.source_file_id, r.row_no): (r.email, r.name, r.phone, r.college, json.loads(r.extra_fields))
        for r in result.new_contacts.collect()
    }
    want = {
        (n["file_id"], n["row_no"]): (n["email"], n["name"], n["phone"], n["college"], n["extra_fields"])
        for n in want_new
    }
    assert got_new == want
    ids = [r.id for r in result.new_contacts.select("id").collect()]
    existing = {r.id for r in t.contacts.select("id").collect()}
    assert len(ids) == len(set(ids)) and not set(ids) & existing


def test_reimport_adds_nothing(spark, sf_small, tmp_path):
    t = Tables(spark, sf_small)
    first = importing.import_basic(t.uploaded_files, t.upload_rows, t.contacts)
    path = str(tmp_path / "contacts.parquet")
    first.contacts.write.parquet(path)
    again = importing.import_basic(t.uploaded_files, t.upload_rows, spark.read.parquet(path))
    assert again.new_contacts.count() == 0
    totals = again.stats.agg(F.sum("total_rows"), F.sum("valid_rows")).first()
    assert totals[1] == 0 and totals[0] > 0


def test_validate_rows_matches_rules(spark, data_dir):
    t = Tables(spark, data_dir)
    got = {
        (r.file_id, r.row_no): (r.email, r.phone_norm, r.valid, r.reasons)
        for r in ingest.validate_rows(t.uploaded_files, t.upload_rows).collect()
    }
    assert got == bi.validate(data_dir)


def test_strict_import_counts_add_up(spark, data_dir):
    t = Tables(spark, data_dir)
    res = importing.import_strict(t.uploaded_files, t.upload_rows, t.contacts)
    for r in res.stats.collect():
        assert r.total_rows == r.valid_rows + r.rejected_rows + r.duplicate_rows
        assert min(r.valid_rows, r.rejected_rows, r.duplicate_rows) >= 0
    assert res.rejects.count() == sum(r.rejected_rows for r in res.stats.collect())


def test_header_maps_on_examples(spark):
    # Made-up uploads with tricky header lines.
    rows = [
        (1, "a.csv", ["E-mail", "Mailing Address", "College Name", "Roll Number", "Company", "Organization"]),
        (2, "b.CSV", ["Email", "Backup Email", "", "Unnamed: 2", "email"]),
        (3, "c.txt", ["email"]),
    ]
    files = spark.createDataFrame(rows, "file_id long, original_filename string, headers array<string>").withColumn(
        "tags", F.lit(None).cast("string")
    ).withColumn("uploaded_at", F.current_timestamp())
    basic = {(r.file_id, r.ordinal): (r.header, r.field, r.used) for r in ingest.header_map_basic(files).collect()}
    strict = {(r.file_id, r.ordinal): r.field for r in ingest.header_map_strict(files).collect()}
    assert [basic[(1, i)][1] for i in range(6)] == ["extra", "extra", "name", "extra", "college", "college"]
    assert basic[(1, 5)][2] is False and basic[(1, 4)][2] is True
    assert [strict[(1, i)] for i in range(6)] == ["email", "extra", "name", "phone", "extra", "college"]
    assert [basic[(2, i)][0] for i in range(5)] == ["Email", "Backup Email", "Unnamed: 2", "Unnamed: 2.1", "email"]
    assert [basic[(2, i)][2] for i in range(5)] == [True, False, True, False, False]
    assert [strict[(2, i)] for i in range(5)] == ["email", "extra", "name", "extra", "extra"]
    assert not any(k[0] == 3 for k in basic)


def test_phone_rules(spark):
    # Made-up phone values, including full-width digits and words.
    values = ["+1 (202) 555-0100", "2025550101.0", "202.555.0102", "call me", None, "  ", "NaN", "１２３", "12345"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, phone string")
    got = [(r.phone_norm, r.invalid) for r in ingest.phone_normalize(df).orderBy("id").collect()]
    assert got == [bi.phone_norm(v) for v in values]


def test_hand_worked_import_example(spark):
    import datetime as dt

    # Made-up upload: one CSV with name, email and phone columns.
    files = spark.createDataFrame(
        [(1, "people.csv", None, ["name", "email", "phone"], dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc))],
        "file_id long, original_filename string, tags string, headers array<string>, uploaded_at timestamp",
    )
    cells = [
        ["Ana", "ana@example.com", "+1 (202) 555-0100"],
        ["Ana", "ANA@example.com", None],
        [None, "bo@example.com", None],
        ["Bo", "bo@example.com", None],
        ["Cy", "cy@example.c", "call me"],
        ["Di", "di@example.com", "2025550101.0"],
        ["Ed", "ed@example.com", "202.555.0102"],
        ["Flo", None, None],
    ]
    rows = spark.createDataFrame([(1, i + 1, c) for i, c in enumerate(cells)], "file_id long, row_no long, cells array<string>")
    contacts = spark.createDataFrame(
        [],
        "id long, tenant_id long, source_file_id long, name string, email string, phone string, college string, "
        "extra_fields string, email_status string, is_duplicate boolean, is_valid boolean, created_at timestamp, "
        "updated_at timestamp",
    )
    stats = importing.import_basic(files, rows, contacts).stats.first()
    assert (stats.valid_rows, stats.invalid_rows, stats.duplicate_rows) == (5, 1, 2)
    judged = {r.row_no: (r.valid, r.reasons, r.phone_norm) for r in ingest.validate_rows(files, rows).collect()}
    assert judged[1] == (True, "", "2025550100")
    assert judged[2][1] == "Duplicate email" and judged[4][1] == "Duplicate email"
    assert judged[3][1] == "Name is empty or missing"
    assert judged[5][1] == "Invalid email format; Invalid phone number"
    assert judged[6] == (True, "", "2025550101") and judged[7] == (True, "", "202")
    assert judged[8][1] == "Invalid email format"
    assert sum(1 for v in judged.values() if v[0]) == 3


SQL_CASES = [
    ("csv_ingest", uploads.run_csv_ingest, uploads.CSV_INGEST_SQL),
    ("clean_cells", uploads.run_clean_cells, uploads.CLEAN_CELLS_SQL),
    ("header_map_basic", ingest.run_header_map_basic, ingest.HEADER_MAP_BASIC_SQL),
    ("header_map_strict", ingest.run_header_map_strict, ingest.HEADER_MAP_STRICT_SQL),
    ("email_check_basic", ingest.run_email_check_basic, ingest.EMAIL_CHECK_BASIC_SQL),
    ("email_check_strict", ingest.run_email_check_strict, ingest.EMAIL_CHECK_STRICT_SQL),
    ("duplicate_flag", ingest.run_duplicate_flag, ingest.DUPLICATE_FLAG_SQL),
    ("dedup_first_wins", ingest.run_dedup_first_wins, ingest.DEDUP_FIRST_WINS_SQL),
    ("dedup_against_existing", ingest.run_dedup_against_existing, ingest.DEDUP_AGAINST_EXISTING_SQL),
    ("phone_normalize", ingest.run_phone_normalize, ingest.PHONE_NORMALIZE_SQL),
    ("validate_rows", ingest.run_validate_rows, ingest.VALIDATE_ROWS_SQL),
    ("contact_project", importing.run_contact_project, ingest.CONTACT_PROJECT_SQL),
    ("extra_fields_pack", ingest.run_extra_fields_pack, ingest.EXTRA_FIELDS_PACK_SQL),
]


@pytest.mark.parametrize("name,run,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_import_steps_match_sql(spark, data_dir, name, run, sql):
    assert_same(run(spark, data_dir), duck_connection(data_dir), sql)


STATS_CASES = [
    ("import_contacts", importing.run_import_contacts, ingest.BASIC_IMPORT_STATS_SQL),
    ("import_stats", importing.run_import_stats, ingest.IMPORT_STATS_SQL),
    ("import_progress", importing.run_import_progress, ingest.IMPORT_PROGRESS_SQL),
    ("import_contacts_strict", importing.run_import_contacts_strict, ingest.STRICT_IMPORT_STATS_SQL),
]


@pytest.mark.parametrize("name,run,sql", STATS_CASES, ids=[c[0] for c in STATS_CASES])
def test_import_stats_match_sql(spark, data_dir, name, run, sql):
    assert_same(run(spark, data_dir), duck_connection(data_dir), sql)
