"""Removal of repeated passages against a brute-force statement of the rule."""

import hashlib
import random
from collections import Counter

import pytest

from mailyard.llm import repeats


def slow(texts, threshold):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + threshold] for d in data for i in range(len(d) - threshold + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - threshold + 1):
            if seen[d[i : i + threshold]] > 1:
                gone[i : i + threshold] = b"\1" * threshold
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()


def made_texts(draw, letters, size):
    """Texts that share passages in differing surroundings, with copies and near copies."""
    word = lambda n: "".join(draw.choices(letters, k=n))
    passages = [word(size + draw.randrange(-3, size)) for _ in range(5)]
    texts = ["".join(draw.choice([word(draw.randrange(2 * size)), draw.choice(passages)]) for _ in range(draw.randrange(6))) for _ in range(40)]
    texts += texts[:5] + [t[: len(t) // 2] + "é" + t[len(t) // 2 :] for t in texts[5:15]]
    return texts + [None, "", "x" * (size - 1), "y" * size, "z" * (size + 1), "ab" * 3 * size]


@pytest.mark.parametrize(("threshold", "letters"), [(200, "abcdefghij klmnop"), (12, "ab"), (1, "abcdefghijklmnopqrstuvwxyzäöü")])
def test_equals_brute_force(spark, monkeypatch, threshold, letters):
    texts = made_texts(random.Random(threshold), letters, threshold)
    for block in (1 << 19, 50):  # long texts are looked at in blocks
        monkeypatch.setattr(repeats, "BLOCK", block)
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        found = repeats.remove_repeats(docs, threshold).orderBy("doc_id").collect()
        assert [tuple(r)[1:] for r in found] == list(slow(texts, threshold))


def test_repeated_and_missing_ids(spark):
    texts = ["a long line that is there twice", "a long line that is there twice", "one that is there once, alone"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i in (None, 7) for t in texts[:2]] + [(7, texts[2], "x", 1)], "doc_id long, text string, gram string, first int")
    found = {(r["doc_id"], r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in repeats.remove_repeats(docs, 20, with_text=True).collect()}
    assert found == {(None, 31, 31, b""), (7, 31, 31, b""), (7, 29, 0, texts[2].encode())}
    assert repeats.remove_repeats(docs.limit(0)).collect() == []
