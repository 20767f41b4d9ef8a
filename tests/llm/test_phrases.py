"""Phrase mining against brute force, and the guarantee of its summaries."""

import random
import re
import uuid
from collections import Counter, defaultdict

import numpy as np

from mailyard.llm import corpus, phrases
from mailyard.llm.corpus import UPPER


def slow(rows, longest, least, share, count):
    totals, seen = Counter(), defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(str.maketrans(UPPER, UPPER.lower()))):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                seen[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in seen.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        found = []
        for p, a in frequent.items():
            inside = [b for q, b in frequent.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= share * a for b in inside):
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:count], 1):
            yield lang, rank, p.decode(), -a, left, right, totals[lang], -score


def test_equals_brute_force(spark, monkeypatch):
    draw = random.Random(1)
    words = ["the", "The", "of", "új", "x-ray", "b\x1cc", "日本", *"abcdefgh"]
    text = lambda: "".join(draw.choice(words[: draw.randrange(4, len(words))]) + draw.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(draw.randrange(150)))
    rows = [(draw.choice(["en", "en", "hu", "und", None]), text()) for _ in range(150)] + [("en", None), (None, ""), ("xx", " . ")]
    monkeypatch.setattr(phrases, "CHUNK_TEXT", 3000)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, a int")
    for longest, least, share, count in ((3, 10, 50, 2000), (4, 3, 70, 5), (2, 1, 50, 20)):
        found = [tuple(r) for r in phrases.mine_phrases(docs, longest, least, share, count).collect()]
        assert sorted(found) == sorted(slow(rows, longest, least, share, count))
    assert phrases.mine_phrases(docs.limit(0)).collect() == []


def test_summary_keeps_frequent_keys():
    draw = np.random.default_rng(0)
    stream = np.minimum(draw.zipf(1.3, 60_000), 50_000)
    for parts in (1, 40):
        summary = phrases.Summary(len(stream) // 10 + 1)
        for part in np.array_split(stream, parts):
            summary.merge(*np.unique(part, return_counts=True))
            assert len(summary.keys) <= summary.capacity
        keys, counts = np.unique(stream, return_counts=True)
        assert set(keys[counts >= 10]) <= set(summary.frequent(10))


def test_leaves_little_on_disk(spark, monkeypatch, tmp_path):
    draw = random.Random(2)
    texts = [" ".join(f"w{int(draw.paretovariate(0.7)) % 5000}" for _ in range(400)) for _ in range(300)]
    monkeypatch.setattr(corpus, "new_run_dir", lambda spark, job: str(tmp_path / uuid.uuid4().hex))
    assert phrases.mine_phrases(spark.createDataFrame([("en", t) for t in texts], "lang string, text string")).count()
    assert sum(f.stat().st_size for f in tmp_path.rglob("*") if f.is_file()) < 0.5 * sum(map(len, texts))
