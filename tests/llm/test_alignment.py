"""Tokenizer alignment against a whole-text statement of the rule."""

import hashlib
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from mailyard.llm import alignment, chunks
from mailyard.llm.bpe import byte_symbols, vocabulary_path

FILES = vocabulary_path(alignment.BYTE_LEVEL), vocabulary_path(alignment.PIECES)
TEXTS = [
    "Hello, wörld 😀😀 naïve", "  two spaces  and\n\nlines \t tab ", " ", "", None, "x▁y lost", "日本語の 文章 ﬁ ½ é", "don't we'LL 's <|endoftext|> <s> <0x41>",
    "a\x00b \x1c c　d\xa0e   f", "same words same words", "same words same words", "word " * 300, "a" * 3000, "​ ́x ́ y",
]


def slow(texts):
    """Groups of (A ids, B ids) of each text, by encoding it whole."""
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    symbols = {s: b for b, s in enumerate(byte_symbols())}
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(symbols[s] for s in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            yield []
            continue
        ends = lambda parts: [sum(map(len, parts[: i + 1])) for i in range(len(parts))]
        a_ends, b_ends = ends(a_bytes), ends(b_bytes)
        start, groups = 0, []
        for end in sorted({*a_ends} & {*b_ends}):
            groups.append(([i for i, e in zip(a, a_ends) if start < e <= end], [i for i, e in zip(b, b_ends) if start < e <= end]))
            start = end
        yield groups


def test_equals_whole_texts(spark, monkeypatch):
    draw = random.Random(8)
    texts = TEXTS + ["".join(draw.choices(["the ", "wor", "ld", " ", "é", "\n", "1", ",", "'s", "日"], k=60)) for _ in range(60)]
    all_groups = list(slow(texts))
    links = [[(x, y) for a, b in groups for x in a for y in b] for groups in all_groups]
    count = Counter(p for pairs in links for p in set(pairs))
    highest = {}
    for (a, _), n in count.items():
        highest[a] = max(n, highest.get(a, 0))
    monkeypatch.setattr(chunks, "CHUNK", 2000)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, docs int")
    for row, groups, pairs in zip(alignment.align_tokenizers(docs, *FILES).orderBy("doc_id").collect(), all_groups, links, strict=True):
        joined = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert row["groups_sha256"] == (hashlib.sha256(joined.encode()).hexdigest() if groups else "")
        assert (row["n_a"], row["n_b"]) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert (row["n_groups"], row["n_links"]) == (len(groups), len(pairs))
        assert row["n_best"] == sum(count[p] == highest[p[0]] for p in pairs)
        assert row["count_sum"] == sum(count[p] for p in pairs)


def test_empty_and_unnamed(spark):
    docs = spark.createDataFrame([(None, None), (None, "a b"), (3, "")], "doc_id long, text string")
    assert sorted((str(r["doc_id"]), r["n_a"]) for r in alignment.align_tokenizers(docs, *FILES).collect()) == [("3", 0), ("None", 0), ("None", 2)]
    assert alignment.align_tokenizers(docs.limit(0), *FILES).collect() == []
