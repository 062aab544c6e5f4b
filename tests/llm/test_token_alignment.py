"""The token alignment against loops over single tokens. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import pytest

from panelforge.llm import token_alignment

ODD = [None, "", " ", "  two  spaces \n\t", "▁ low line", "a\u0000b", "日本語 と ñ é 🙂", "<|endoftext|> </s> <s>", "don't", "x" * 3000, " ﬁ"]


def ends(tokens: list[tuple[int, bytes]]) -> dict[int, int]:
    at, found = 0, {}
    for i, data in tokens:
        at += len(data)
        found[at] = i
    return found


def brute_force(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    both = [
        token_alignment.byte_level(os.path.join(folder, token_alignment.BYTE_LEVEL)),
        token_alignment.pieces(os.path.join(folder, token_alignment.PIECES)),
    ]
    rows, counts = [], Counter()
    for text in texts:
        cut = [[(i, v.tokens[i].as_py()) for i in v.encode([text or ""])[0]] for v in both]
        if not text or any(b"".join(d for _, d in tokens) != b" " + text.encode() for tokens in cut):
            rows.append(None)
            continue
        a, b = ends(cut[0]), ends(cut[1])
        shared = sorted(a.keys() & b.keys())
        links = [(a[e], b[e]) for e in shared]
        counts.update(links)
        groups, last = [], 0
        for e in shared:
            groups.append("|".join(",".join(str(i) for at, i in side.items() if last < at <= e) for side in (a, b)))
            last = e
        rows.append((len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        (0, 0, 0, 0, 0, 0, "") if r is None
        else (r[0], r[1], len(r[2]), len(r[2]), sum(counts[k] == best[k[1]] for k in r[2]), sum(counts[k] for k in r[2]), r[3])
        for r in rows
    ]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(5)
    words = ["the", "of", "unhappiness", "naïve", "12,345", "Straße", "x=y;", "e.g.", "...", "can't"]
    return [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(40)] + ODD + ODD


def test_alignment_matches_loops(spark, tmp_path, texts):
    rows = [(i, text, 1) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, n_a int").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r[0]: tuple(r)[1:] for r in token_alignment.aligned_documents(spark, str(tmp_path)).collect()}
    assert got == dict(enumerate(brute_force(texts)))


def test_words_and_parts_tokenize_like_whole_texts(monkeypatch, texts):
    folder = os.environ["TOKENIZER_DIR"]
    lexicon = token_alignment.Lexicon(
        token_alignment.byte_level(f"{folder}/{token_alignment.BYTE_LEVEL}"), token_alignment.pieces(f"{folder}/{token_alignment.PIECES}")
    )
    for text in texts:
        words = token_alignment._SINGLE_SPACE.split(text or "")
        for v, lists in zip(lexicon.vocabularies, lexicon.tokens(words), strict=True):
            assert [i for ids in lists.to_pylist() for i in ids] == v.encode([text or ""])[0]

    def aligned() -> list[dict]:
        found = [token_alignment.align(pa.array([t], pa.string()), lexicon) for t in texts]
        return [{k: v.to_pylist() for k, v in f.items() if k not in ("pairs", "uses")} | {"n": dict(zip(f["pairs"].to_pylist()[0], f["uses"].to_pylist()[0], strict=True))} for f in found]

    whole = aligned()
    monkeypatch.setattr(token_alignment, "PIECE_BYTES", 10)
    monkeypatch.setattr(token_alignment, "WORDS_KEPT", 5)
    assert aligned() == whole


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokenizers(empty).count() == 0
