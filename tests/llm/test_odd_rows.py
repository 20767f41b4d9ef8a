"""Every text operator on missing and empty texts, long words, repeated rows, empty tables and clashing columns."""

import os

import pytest

from mailyard.llm import bpe, exact_dedup, importance, language_model, mixing, quality_rules, secrets, simhash, token_files, toxicity
from mailyard.session import new_run_dir

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
SCHEMA = "doc_id long, text string, lang string, source string, key string, row int, size int, place string, code string"
# Made up for this test; the last columns clash with names used inside the operators.
ROWS = [
    (1, None, None, None, "k", 1, 1, "p", "c"),
    (2, "", "en", "a", None, None, None, None, None),
    (3, " \t\n", "en", "a", "k", 1, 1, "p", "c"),
    (4, "x" * 30_000, "en", "b", "k", 1, 1, "p", "c"),
    (5, "the same words in the same order as before and after " * 3, "en", "b", "k", 1, 1, "p", "c"),
    (6, "The same words in the same order as before and after " * 3, "en", "b", "k", 1, 1, "p", "c"),
    (7, "naïve Ünïcode ΟΔΟΣ \U0001f600 a\x1cb\x85c\xa0d", "de", "c", "k", 1, 1, "p", "c"),
    (7, "naïve Ünïcode ΟΔΟΣ \U0001f600 a\x1cb\x85c\xa0d", "de", "c", "k", 1, 1, "p", "c"),
    (None, "no id here", "de", None, "k", 1, 1, "p", "c"),
]


def labelled(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


OPERATORS = {
    "exact_dedup": exact_dedup.group_copies,
    "mixing": mixing.mix_documents,
    "secrets": secrets.find_secrets,
    "bpe": lambda docs: bpe.encode_documents(docs, VOCABULARY),
    "simhash": simhash.group_near_copies,
    "language_model": lambda docs: language_model.score_texts(docs, ~language_model.held_out()),
    "toxicity": lambda docs: toxicity.score_documents(docs, labelled(docs.sparkSession, [(5, 1), (6, 0), (4, 0), (None, 1), (2, None)])),
    "toxicity_unlabelled": lambda docs: toxicity.score_documents(docs, labelled(docs.sparkSession, [])),
    "quality_rules": lambda docs: quality_rules.judge_quality(docs, labelled(docs.sparkSession, [(5, 1), (6, 0), (2, None)])),
    "importance": lambda docs: importance.resample(docs, labelled(docs.sparkSession, [(5, 1), (None, 1)]), 0.5),
    "token_files": lambda docs: token_files.read_token_files(
        token_files.write_token_files(docs, VOCABULARY, new_run_dir(docs.sparkSession, "token_files"))
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_per_row(spark, name):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    found = OPERATORS[name](docs).collect()
    assert sorted(str(r["doc_id"]) for r in found) == sorted(str(r[0]) for r in ROWS)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).collect() == []


def test_filters_keep_columns_and_rows_without_id(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    for kept in (exact_dedup.drop_copies(docs), simhash.drop_near_copies(docs)):
        assert kept.columns == docs.columns
        assert None in {r["doc_id"] for r in kept.collect()}
    mixed = mixing.mixed_corpus(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0


def test_filters_and_mix_with_missing_and_repeated_ids(spark):
    # Made up for this test: equal rows, one id for two texts, copies without an id.
    same, other, copied, single = (" ".join(f"{w}{i}" for i in range(40)) for w in ("same", "other", "copied", "single"))
    rows = [(1, same)] * 3 + [(2, same), (2, other)] + [(None, copied)] * 2 + [(3, single)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id long, text string, source string")
    for kept in (exact_dedup.drop_copies(docs), simhash.drop_near_copies(docs)):
        assert sorted(r["text"] for r in kept.collect()) == sorted([same, other, copied, single])
    mixed = mixing.mixed_corpus(docs, share=2.0).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in mixed) == sorted((str(i), t) for i, t in rows * 2)
