"""The dataset manifest against a plain Python tree. All rows are made up for the test."""

from __future__ import annotations

import hashlib

import pytest

from panelforge.llm import manifests

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over nodes, and for each node the digests before and after its way."""
    ways: list[list[tuple[str, str]]] = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [(nodes[a : a + 8], under[a : a + 8]) for a in range(0, len(nodes), 8)]
        for run, members in runs:
            for at, ids in enumerate(members):
                for i in ids:
                    ways[i].append(("".join(run[:at]), "".join(run[at + 1 :])))
        nodes = [sha("".join(run)) for run, _ in runs]
        under = [[i for ids in members for i in ids] for _, members in runs]
    return nodes[0], ways


def rows(sizes: dict[str | None, int]) -> list[tuple]:
    made = [(lang, i) for lang, n in sizes.items() for i in range(n)]
    return [
        (k * 7 % 100_003, None if k % 5 == 0 else "web", lang, k, None if k % 11 == 0 else "" if k % 13 == 0 else f"Text É {k}", "extra")
        for k, (lang, _) in enumerate(made)
    ]


@pytest.mark.parametrize(
    "sizes",
    [{"en": 1}, {"en": 8}, {"en": 9}, {"en": 1, None: 1}, {None: 70, "en": 600, "de": 1, "é": 65, "": 8, **{f"x{i}": 2 for i in range(9)}}],
    ids=["one", "one run", "two runs", "two groups", "many groups"],
)
def test_audit_matches_a_plain_tree(spark, monkeypatch, sizes):
    monkeypatch.setattr(manifests, "SHARED", 1)  # so that small trees have copied nodes too
    table = rows(sizes)
    docs = spark.createDataFrame(table, SCHEMA)
    changed = {"text": manifests.F.when(manifests.F.col("doc_id") % 2 == 0, manifests.F.lower("text")).otherwise(manifests.F.col("text"))}
    got = {r.key: r for r in manifests.audit(manifests.build(docs, now=changed)).collect()}
    assert len(got) == len(table)

    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted(r for r in table if r[2] == g) if g is not None else sorted((r for r in table if r[2] is None), key=lambda r: r[0]) for g in groups}
    inner = {g: climb([leaf(r[:5]) for r in members[g]]) for g in groups}
    root, outer = climb([inner[g][0] for g in groups])
    for g, above in zip(groups, outer, strict=True):
        for row, way in zip(members[g], inner[g][1], strict=True):
            text = row[4].lower() if row[4] and row[0] % 2 == 0 else row[4]
            fold = leaf((*row[:4], text))
            for before, after in way + above:
                fold = sha(before + fold + after)
            found = got[row[0]]
            assert found.leaf.hex() == leaf(row[:5]) and found.subroot.hex() == inner[g][0] and found.root.hex() == root
            assert found.proof.hex() == "".join(b + a for b, a in way + above)
            assert found.folded_root.hex() == fold and found.verified == (fold == root)


def test_equal_keys_and_empty_table(spark):
    twice = spark.createDataFrame(rows({"en": 20}) * 2, SCHEMA)
    found = manifests.audit(manifests.build(twice))
    assert found.count() == 40 and found.where("verified").count() == 40
    empty = manifests.build(twice.limit(0))
    assert empty.root is None and manifests.audit(empty).count() == 0
