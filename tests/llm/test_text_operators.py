"""The text operators against brute force, the tokenizers library, round trips and held-out rows."""

import hashlib
import io
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash
from tokenizers import Tokenizer

from mailyard.llm import bpe, components, corpus, exact_dedup, importance, language_model, mixing, quality_rules, secrets, simhash, token_files, toxicity

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
TEXTS = [
    "a<|endoftext|>b  c", "ΟΔΟΣ Σ", "x\x1cy z\x85q\xa0r", "don't I'LL we'Re 12½²", "é ́x", "İstanbul ß ﬁ", "ab" * 2000, "日本語 \U0001f600x", "", "Hello, WORLD!!",
]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_bpe_equals_the_library_and_decodes(spark):
    library = Tokenizer.from_file(VOCABULARY)
    rows = bpe.encode_documents(frame(spark, TEXTS), VOCABULARY)
    for row in rows.collect():
        ids = library.encode(TEXTS[row["doc_id"]], add_special_tokens=False).ids
        assert list(np.frombuffer(row["ids"], "<u4")) == ids and row["n_tokens"] == len(ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    again = bpe.decode_ids(rows.withColumnRenamed("decoded", "first"), VOCABULARY)
    assert again.where("first <> decoded").count() == 0


def test_token_files_round_trip(spark, tmp_path):
    library = Tokenizer.from_file(VOCABULARY)
    docs = frame(spark, TEXTS).orderBy("text")
    found = token_files.read_token_files(token_files.write_token_files(docs, VOCABULARY, str(tmp_path))).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(found, TEXTS, strict=True):
        assert list(np.frombuffer(row["ids"], "<u4")) == [*library.encode(text, add_special_tokens=False).ids, 2]
        assert row["start"] == start
        start += row["n_tokens"]


def test_blocks_split_inside_documents():
    out, docs = io.BytesIO(), [(i, np.arange(n, dtype="<u4").tobytes()) for i, n in enumerate([5, 0, 23, 7, 1])]
    writer = token_files.PlaneWriter(out, block_ids=4)
    for doc in docs:
        writer.add(*doc)
    writer.close()
    assert list(token_files.read_planes(out, len(out.getvalue()))) == docs


def test_exact_groups(spark):
    long = "Vowel data grid and other words. " * 2000
    texts = ["Same Text", "same text", "same  text", long, long.upper(), long + "x", None, "", "É", "é"]
    found = {r["doc_id"]: r for r in exact_dedup.group_copies(frame(spark, texts)).collect()}
    lower = str.maketrans(corpus.UPPER, corpus.UPPER.lower())
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[(text or "").translate(lower)].append(i)
    for text, ids in groups.items():
        for i in ids:
            row = found[i]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (max(ids), len(ids), i == max(ids))
            assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_chunks_with_one_key_and_two_digests_stay_apart(spark):
    chunk = "array<struct<key:bigint,digest:binary>>"
    rows = [(1, [(5, b"a")]), (2, [(5, b"b")]), (3, [(5, b"a")])]
    named = {r["row"]: r["recipe"] for r in exact_dedup.recipes(spark.createDataFrame(rows, f"row long, chunks {chunk}")).collect()}
    assert named[1] == named[3] != named[2]


def test_fingerprint_links_equal_brute_force(spark, monkeypatch):
    draw = random.Random(5)
    codes = {draw.getrandbits(64) for _ in range(300)}
    for code in list(codes)[:60]:
        for _ in range(6):  # chains and dense groups
            code ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
            codes.add(code)
    signed = [simhash.signed(c) for c in codes]
    for most in (50, 2):  # pairs only, and nearly all by shared neighbours
        monkeypatch.setattr(simhash, "MOST_SHARING", most)
        edges = simhash.near_pairs(spark.createDataFrame([(c,) for c in signed], "code long"), 2)
        roots = {r["node"]: r["root"] for r in components.connected_components(edges).collect()}
        parent = {c: c for c in signed}

        def find(c):
            while parent[c] != c:
                c = parent[c]
            return c

        for a in signed:
            for b in signed:
                if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2:
                    low, high = sorted((find(a), find(b)))
                    parent[high] = low
        assert {c: roots.get(c, c) for c in signed} == {c: find(c) for c in signed}


def test_fingerprint_of_known_shingles():
    def slow(text):
        words = text.lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
        return simhash.signed(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))

    for text in ("one", "one two", "one two three four one two three", "a b " * 500):
        assert simhash.fingerprint(text, 3) == slow(text)


def test_mix_reaches_targets(spark):
    draw = random.Random(3)
    rows = [(i, " ".join(["w"] * draw.randrange(1, 400)), draw.choice("aaaabcd") if i % 50 else None) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_documents(docs, shard_words=5000).toPandas().merge(docs.toPandas(), on="doc_id")
    assert (found["taken"] <= 2 * found["size"]).all()
    by_source = found.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(by_source["target"].sum() / by_source["size"].sum() - 1.5) < 1e-9
    assert (abs(by_source["taken"] / by_source["target"] - 1) < 0.02).all()
    mixed = mixing.mixed_corpus(docs, shard_words=5000).toPandas()
    assert set(mixed["text"]) <= set(found["text"])  # whole texts only
    words, shards = sum(len(t.split()) for t in mixed["text"]), -(-found["size"].sum() // 5000) + found["source"].nunique()
    assert abs(words - found["taken"].sum()) <= shards * found["size"].max() / 2


def test_secrets(spark):
    draw = random.Random(1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    # Invented credentials, drawn here.
    keys = ["".join(draw.choices(letters, k=40)) for _ in range(30)]
    texts = [f"prose before {k} and after" for k in keys]
    texts += ["Chapter1Chapter1Chapter1Chapter1Chapter1" for _ in range(30)]
    texts += [f'é API_KEY = "{keys[0]}" token=ab Token: abcdef', "AKIA" + "A1" * 9 + " " + "0f" * 12 + "g" + "0f" * 11]
    found = secrets.find_secrets(frame(spark, texts)).orderBy("doc_id").collect()
    random_spans = [[s for s in r["found"] if s["kind"] == "random"] for r in found]
    assert sum(len(s) == 1 for s in random_spans[:30]) >= 27
    assert not any(random_spans[30:60])
    assert (found[60]["n_assign"], found[61]["n_access"], found[61]["n_hex"]) == (2, 1, 1)
    first = found[60]["base"][0]
    assert texts[60][first["start"] : first["stop"]].endswith(keys[0])


def test_secrets_in_one_case_with_marks_or_without_digits(spark):
    draw = random.Random(3)
    lower, letters = "abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    # Invented credentials, drawn here.
    keys = ["key-" + "".join(draw.choices(lower, k=32)) for _ in range(30)]
    keys += ["".join(draw.choices(lower.upper(), k=30)) + "_A/" for _ in range(30)] + ["".join(draw.choices(letters, k=24)) for _ in range(30)]
    found = secrets.find_secrets(frame(spark, [*keys, "-" * 40 + "a"])).orderBy("doc_id").collect()
    hits = [any(s["kind"] == "random" for s in r["found"]) for r in found]
    assert all(sum(hits[at : at + 30]) >= 27 for at in (0, 30, 60)) and not hits[90]


def test_text_counts_equal_brute_force():
    draw = random.Random(2)
    for _ in range(50):
        text = "".join(draw.choice(["a ", "b ", "c\n", "# ", "\n", "É\xa0x "]) for _ in range(draw.randrange(60)))
        words = re.findall(corpus.WORD, text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(corpus.WORD, line)]
        expected = (len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(inside))
        assert quality_rules.text_counts(text)[:5] == expected


def test_decision_list_finds_a_planted_rule():
    draw = np.random.default_rng(0)
    rows = pd.DataFrame({"a": draw.random(2000), "b": draw.random(2000)})
    rows["bad"] = (rows["a"] > 0.8) & (rows["b"] < 0.5)
    rules = quality_rules.learn_rules(rows, ["a", "b"])
    hit = np.logical_or.reduce([quality_rules.covered(r, rows) for r in rules])
    assert (hit == rows["bad"]).mean() > 0.98


def test_language_model_learns_from_context(spark):
    texts = ["x a b a b a b", "a b a b c d c d"] * 20 + ["a b a b zz"]
    from pyspark.sql import functions as F

    found = {r["doc_id"]: r for r in language_model.score_texts(frame(spark, texts), F.col("doc_id") < 40).collect()}
    assert found[40]["n_known"] == 5 and found[40]["n_tokens"] == 6
    assert found[0]["score"] > found[0]["base_score"]


def test_language_model_tells_all_preceding_words_apart(spark):
    from pyspark.sql import functions as F

    # Each of 200 words is always followed by its own.
    texts = [f"a{i} b{i}" for i in range(200)] * 5
    texts += [f"a{i} b{i}" for i in range(200)] + [f"a{i} b{j}" for i in range(200) for j in range(0, 200, 10) if i != j]
    scored = language_model.score_texts(frame(spark, texts), F.col("doc_id") < 1000, bucket_bytes=5000, batch_tokens=700).toPandas()
    scores = scored.set_index("doc_id")["score"].sort_index()
    assert scores[1000:1199].min() > scores[1200:].max() + 1


def test_toxicity_gradients():
    network = toxicity.Network(["a", "b", "c"])
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    windows = np.random.default_rng(0).integers(0, 5, (6, toxicity.WINDOW))
    labels, words = np.array([0, 1, 1, 0, 1, 0]), ["", "a", "b", "c", "zz"]

    def loss():
        inputs = network.word_inputs(words)[0].astype(np.float64)
        scores = network.score(network.projected(inputs, "ahead"), network.projected(inputs, "back"), windows)
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, gradient in network.gradients(words, windows, labels).items():
        weights = network.weights[name]
        place = np.unravel_index(np.argmax(np.abs(gradient)), weights.shape)
        before, ends = weights[place], []
        for step in (0.01, -0.01):
            weights[place] = before + step
            ends.append(loss())
        weights[place] = before
        assert gradient[place] == pytest.approx((ends[0] - ends[1]) / 0.02, rel=0.1, abs=1e-4)


def test_toxicity_reads_runs_without_blanks_to_their_end():
    scorer = toxicity.Scorer(toxicity.Network(["idiot"]))
    # Made up for this test.
    for start, ends in (("日本語の文章" * 40, ("馬鹿", "元気")), ("x" * 18, ("idiot", "lucky")), ("what.a.very/nice_day." * 5, ("idiot", "lucky"))):
        scores = scorer.score(pd.Series([start + end for end in ends]))
        assert scores[0] != scores[1]
    assert toxicity.split_words("so.you_are/such.an.i.d.i.o.t.today") == ["so", "you", "are", "such", "an", "i.d.i.o.t", "today"]


def test_toxicity_on_held_out_rows(spark):
    draw = random.Random(4)
    plain = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(12) for j in range(12)]
    # Made-up insults mark the toxic texts.
    texts = [[*draw.choices(plain, k=120), *(["grobble", "snark!!"] if i % 4 == 0 else [])] for i in range(400)]
    rows = [" ".join(draw.sample(t, len(t))) for t in texts]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400) if i % 3], "doc_id long, label int")
    found = toxicity.score_documents(frame(spark, rows), labels).toPandas()
    held = found[found["doc_id"] % 3 == 0]
    assert ((held["score"] >= 0.7) == (held["doc_id"] % 4 == 0)).mean() > 0.95


def test_resampling_prefers_good_texts(spark):
    draw = random.Random(6)
    texts = [" ".join(draw.choices("abcdef" if i % 2 else "uvwxyz", k=40)) for i in range(400)]
    good = spark.createDataFrame([(i,) for i in range(1, 100, 2)], "doc_id long")
    found = importance.resample(frame(spark, texts), good, 0.5).toPandas()
    chosen = found[found["selected"]]
    assert len(chosen) == 200 and (chosen["doc_id"] % 2).mean() > 0.95


def test_language_model_sends_a_word_to_few_buckets():
    draw, buckets = np.random.default_rng(1), 64
    words = draw.integers(0, 1 << 64, 300, dtype=np.uint64)
    docs = [(i, True, words[draw.integers(0, len(words), 20_000)]) for i in range(3)]
    rows = language_model.batch_rows("0-0", docs, buckets)
    rows = rows[rows["bucket"] >= 0]
    knowing = Counter(word for used in rows["used"] for word in language_model.unpacked_hashes(used).tolist())
    assert len(rows) == buckets
    assert max(knowing.values()) <= 15  # one row and one column of eight buckets each


def test_language_model_base_score_equals_plain_counts(spark):
    from pyspark.sql import functions as F

    draw = random.Random(5)
    texts = [" ".join(draw.choices(["A", "a", "b", "Ä", "c d", "x,"] + [f"w{draw.randrange(300)}"], k=draw.randrange(60))) for _ in range(120)] + [None, ""]
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in texts]
    seen = Counter(w for i, words in enumerate(tokens) if i % 4 for w in words)
    total = sum(seen.values())
    scored = language_model.score_texts(frame(spark, texts), F.col("doc_id") % 4 != 0, bucket_bytes=700, batch_tokens=500).collect()
    assert len(scored) == len(texts)
    for row in scored:
        words = tokens[row["doc_id"]]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(w in seen for w in words), total)
        expected = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in words)
        assert abs(row["base_score"] - expected) < 1e-6
