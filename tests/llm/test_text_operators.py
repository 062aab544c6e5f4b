"""The text operators on small tables, against brute force and with odd rows. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.llm import decontamination, fingerprints, language_model, licenses, mixing, near_duplicates, personal_data, repeated_passages, secrets, toxicity

draw = random.Random(4)
VOCABULARY = ["".join(draw.choices("abcdefghilmnorstu", k=draw.randint(2, 8))) for _ in range(900)]
ODD = [None, "", " \n\t ", "one", "é" * 30, "word " * 3000]


def prose(n: int) -> str:
    return " ".join(draw.choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    long = prose(120)
    near = long.split()
    near[60] = "changed"
    return [*(prose(80) for _ in range(30)), long, long, " ".join(near), prose(30) + " " + " ".join(long.split()[20:70]), *ODD, *ODD]


@pytest.fixture(scope="module")
def data_dir(spark, texts, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", None if i % 5 == 0 else "web", len(t or ""), "extra") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 3 == 0) for i in range(len(texts))], "doc_id long, t boolean").selectExpr("doc_id", "int(t) toxic").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, texts[0])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_repeated_passages_match_brute_force(spark, data_dir, texts):
    seen: set[tuple] = set()
    want = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        want[i] = (len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    got = {r[0]: tuple(r)[1:] for r in repeated_passages.unrepeated_documents(spark, data_dir).collect()}
    assert got == want


def test_near_duplicates_match_brute_force(spark, data_dir, texts):
    def shingles(text):
        words = (text or "").split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(spark, data_dir).collect()}
    assert len(got) == len(texts)
    for i, a in enumerate(sets):
        for j in range(i):
            alike = (texts[i] or "") == (texts[j] or "") or bool(a and sets[j]) and len(a & sets[j]) >= 0.8 * len(a | sets[j])
            assert (got[i] == got[j]) == alike, (i, j)


def test_a_large_group_of_near_copies_is_one_class(spark):
    words = prose(150).split()
    rows = [(i, " ".join([*words[: i % 150], f"new{i}", *words[i % 150 + 1 :]])) for i in range(200)]
    _, found = near_duplicates._grouped(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.select("class_id").distinct().collect() == [(0,)]
    assert found.select("n_links").distinct().collect() == [(199,)]  # any two differ in two words at most


def test_all_links_of_a_large_family_are_found(spark):
    # pages of one template, most of them just less similar to each other than wanted, and pairs that are similar
    template = prose(200).split()
    pages = [" ".join([*template, *prose(26).split()]) for _ in range(150)]
    pages += [p.rsplit(" ", 12)[0] + " " + prose(12) for p in pages]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, pages)]
    want = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    _, found = near_duplicates._grouped(spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string").repartition(4))
    ids = {r.key: r.doc_id for r in spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string").select("doc_id", near_duplicates.text_key(F.col("text")).alias("key")).collect()}
    got = {ids[r.key]: r.n_links for r in found.collect()}
    assert 0 < sum(want) < len(pages) ** 2 / 2 and [got[i] for i in range(len(pages))] == want


def test_fingerprints_follow_the_next_document(spark, data_dir, texts):
    rows = sorted(fingerprints.document_fingerprints(spark, data_dir).collect())
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for r, text, after in zip(rows, texts, [*texts[1:], texts[0]], strict=True):
        changed = fingerprints.edited(text or "", after or "")
        assert (r.n_chars, r.edited_sha256) == (len(text or ""), hashlib.sha256(changed.encode()).hexdigest())
    assert rows[30].fingerprint == rows[31].fingerprint and rows[30].near_next == 1


def test_templates_match_other_numbers_but_not_other_equalities(spark):
    item = "A farmer sells 3 boxes with 3 apples to every buyer at the market this morning"
    docs = [(1, item.replace("3", "7")), (2, item.replace("3 boxes", "5 boxes")), (3, prose(40)), (4, None), (None, item)]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(9, item)], "item_id long, text string"))
    got = {r.doc_id: r.verbatim for r in found.collect()}
    assert got[1] is False and got[None] is True and 3 not in got and 4 not in got


def test_short_and_number_rich_items_are_found_as_a_whole(spark):
    # made-up items: a short sum, one that is mostly numbers, one without words of its own, and one too short to tell
    items = [(1, "What is 17 + 25?"), (2, "Please add up 1 2 3 4 5 6 7 8 9 now"), (3, "12 + 15 = 27"), (4, "Yes")]
    docs = [
        (1, prose(20) + " What is 17 + 25? " + prose(20)), (2, "What is 3 + 40?"), (3, "x Please add up 9 8 7 6 5 4 3 2 1 now y"), (4, "12 + 15 = 27"),
        (5, "13 + 15 = 28"), (6, "Yes"), (7, "Please add up 1 1 3 4 5 6 7 8 9 now"), (8, None),
    ]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.verbatim) for r in found.collect()} == {(1, 1, True), (2, 1, False), (3, 2, False), (4, 3, True)}


def test_secrets_and_personal_data_positions(spark, tmp_path):
    # made-up credentials and contact details
    key = "AKIA" + "Q7" * 8
    text = f'é😀 token = "abcDEF12345" and {key}, a.b@mail.example.com then 10.0.0.255 or 10.0.0.256, +1 (555) 010-9999; card 4111 1111 1111 1111.'
    spark.createDataFrame([(1, text), (2, None), (3, ""), (3, "")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in secrets.secrets(spark, str(tmp_path)).collect()}
    at = text.index(key)
    assert f"access:{at}:{at + len(key)}" in found[1].spans and (found[1].n_assign, found[1].n_access, found[1].n_hex) == (1, 1, 0)
    assert found[2].spans == "" and found[2].base_sha256 == hashlib.sha256(b"").hexdigest()
    person = {r.doc_id: r for r in personal_data.personal_data(spark, str(tmp_path)).collect()}
    assert (person[1].n_email, person[1].n_ip, person[1].n_card, person[1].n_phone) == (1, 1, 1, 1)
    masked = secrets.mask_secrets(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), "").where("doc_id = 1").first().text
    assert key not in masked and "abcDEF12345" not in masked and masked.endswith("1111.") and masked.startswith("é😀 ")


def test_national_phone_numbers_are_learnt_from_their_context(spark, tmp_path):
    # made-up phone numbers, half of them without a telling word, among days, amounts and a card number with a wrong check sum
    phones = [f"{'Call me at' if i % 2 else 'We meet, then'} (555) 010-1{i:03}" for i in range(60)]
    others = [f"{prose(3)} 2021-05-{i % 28 + 1:02} {prose(3)} {7654321 + i} {prose(2)}" for i in range(200)] + ["my card 4111 1111 1111 1112", "call 2021-05-06", "the host 10.0.0.256", None, ""]
    rows = list(enumerate([*phones, *others, "+1 (555) 010-9999", "a.b@mail.example.com"]))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.spans for r in personal_data.personal_data(spark, str(tmp_path)).collect()}
    for i, text in rows[:60]:
        assert got[i] == f"number:{text.index('(')}:{len(text)}"
    assert all(got[i] == "" for i, _ in rows[60:-2]) and got[len(rows) - 2] == "phone:0:17"


def test_base_patterns_match_plain_regular_expressions(spark, tmp_path):
    # made-up contact details, cut and glued at random
    pieces = ["a.b@mail.example.com", "x@y", "@", "10.0.0.255", "1.2.3.4.5", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+", "12", " ", "é", ".", "-", "word"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(1, 9))) for _ in range(300)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda v: re.sub("[^0-9]", "", v)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: max(map(int, v.split("."))) <= 255),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
    ]
    for r in personal_data.personal_data(spark, str(tmp_path)).collect():
        spans = sorted((m.start(), rank, m.end(), kind) for rank, (kind, pattern, keep) in enumerate(kinds) for m in re.finditer(pattern, texts[r.doc_id]) if keep(m.group()))
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, b, k in spans).encode()).hexdigest(), texts[r.doc_id]


def test_random_keys_without_a_format_are_secrets(spark):
    # made-up keys; most long tokens of this corpus are secrets
    letters = random.Random(8)
    keys = ["".join(letters.choices(secrets.ALPHABET[:62], k=32)) for _ in range(40)]
    names = ["read_configuration_from_file", "sendNotificationToSubscribers", "Donaudampfschifffahrt", "content/uploads/2022/05/holiday", "-" * 40, "12345678901234567890"]
    docs = spark.createDataFrame([(f"before {t} after",) for t in keys + names], "text string")
    masked = [r.text for r in secrets.mask_secrets(spark, docs, "").collect()]
    assert sum(secrets.MASK in t for t in masked) >= 38 and set(masked) - {f"before {secrets.MASK} after"} >= {f"before {n} after" for n in names}


def test_license_notices(spark):
    docs = spark.createDataFrame([(1, prose(50) + "\nReleased under the MIT License. " + prose(9)), (2, prose(60)), (3, None), (4, "MIT")], "doc_id long, text string")
    notices = spark.createDataFrame([("MIT", "Released under the MIT License")], "license string, text string")
    assert [(r.doc_id, r.license) for r in licenses.find_notices(docs, notices).collect()] == [(1, "MIT")]


def test_notices_at_the_edges_of_documents_and_long_ones(spark):
    short, long = "Licensed under the Apache License, Version 2.0", prose(100)
    notices = spark.createDataFrame([("short", short), ("long", long)], "license string, text string")
    other = " ".join([*long.split()[:40], *prose(60).split()])
    found = lambda rows: {(r.doc_id, r.license) for r in licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), notices).collect()}
    assert found([(1, short)]) == {(1, "short")}
    rows = [(1, prose(33) + " " + long + " " + prose(20)), (2, other), (3, ""), (4, long), (5, prose(7) + " " + short)]
    assert found(rows) == {(1, "long"), (4, "long"), (5, "short")}


def test_toxicity_learns_marked_words():
    ordinary, toxic = [prose(60) for _ in range(300)], [prose(30) + " zorgblat you zorgblat " + prose(30) for _ in range(150)]
    model = toxicity.train(ordinary[:200] + toxic[:100], [0] * 200 + [1] * 100)
    score = model.score(model.features(ordinary[200:] + toxic[100:] + [None, ""]))
    assert (score[:100] < 0.5).mean() > 0.95 and (score[100:150] >= 0.5).mean() > 0.95 and score[150] == score[151] < 0.5


def test_language_model_and_toxicity_score_every_row(spark, data_dir, texts):
    rows = language_model.document_likelihoods(spark, data_dir).collect()
    assert sorted(r.n_tokens for r in rows) == sorted(len((t or "").split()) + 1 for t in texts)
    assert all(r.score < 0 and r.base_score < 0 for r in rows)
    assert toxicity.toxicity(spark, data_dir).count() == len(texts)


def test_the_language_model_learns_from_every_part_of_the_documents(spark):
    docs = spark.createDataFrame([(prose(30),) for _ in range(400)], "text string")
    known, frequencies = language_model.vocabulary(language_model.count_words(docs))
    untrained = language_model.Network(frequencies).flat()
    for part in (2, 3, 6, 7):
        some = docs.where(F.pmod(F.xxhash64("text"), F.lit(8)) == part)
        assert (language_model.train(some, known, frequencies).flat() != untrained).any(), part


def test_mixing_reaches_equal_shares(spark):
    rows = [(i, prose(20), "en", "big" if i % 4 else "small") for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    even = lambda cells, margin: mixing.tempered(cells, margin, 0.0 if margin == "source" else 1.0)
    drawn = {r.source: r.n for r in mixing.mix(docs, even, 0.4).groupBy("row.source").agg(F.count("*").alias("n")).collect()}
    assert abs(drawn["small"] - drawn["big"]) < 60


def test_a_scarce_category_makes_the_mixture_smaller_not_unequal(spark):
    rows = [(i, prose(20), "en", "rare" if i % 20 == 0 else "common", "old") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, Mix_Probability string")
    even = lambda cells, margin: mixing.tempered(cells, margin, 0.0 if margin == "source" else 1.0)
    drawn = mixing.mix(docs, even, 0.5).select("row.source", "shares.*").groupBy("source").agg(F.count("*").alias("n"), F.first("target_source").alias("t"), F.first("reached_source").alias("r")).collect()
    assert len(drawn) == 2 and all(abs(r.t - 0.5) < 1e-9 and abs(r.r - 0.5) < 0.02 and 80 <= r.n <= 120 for r in drawn)


def test_the_last_stage_replaces_a_clashing_column(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("Mix_Probability", F.lit("old"))
    mixed = mixing.draw_mixture(spark, docs, data_dir)
    assert [c for c in mixed.columns if c.lower() == "mix_probability"] == ["mix_probability"] and mixed.count() > 0
    assert mixing.draw_mixture(spark, docs.limit(0), data_dir).count() == 0


def test_the_language_models_slopes_match_its_loss():
    draw = np.random.default_rng(3)
    network = language_model.Network(draw.integers(1, 99, language_model.SHORT_LIST).astype(float))
    network.load(network.flat() + draw.normal(0, 0.2, len(network.flat())))
    shape = (6, 40)
    inputs, targets = draw.integers(0, language_model.SHORT_LIST, (2, *shape))
    fresh, real, state = draw.random(shape) < 0.1, draw.random(shape) < 0.9, draw.normal(size=(40, language_model.STATE)).astype(np.float32)
    slopes, last = network.gradient(inputs, fresh, targets, real, state)
    assert np.array_equal(last, network.run(inputs, fresh, state)[-1])

    def loss() -> float:
        return -float(network.losses(network.run(inputs, fresh, state)[real], targets[real])[0].astype(float).mean())

    for name, slope in slopes.items():
        size, own = np.linalg.norm(slope), network.weights[name]
        ends = []
        for step in (0.02, -0.02):
            network.weights[name] = own + np.float32(step) * slope / size
            ends.append(loss())
        network.weights[name] = own
        assert abs((ends[0] - ends[1]) / 0.04 - size) < 0.02 * size + 1e-4, name
