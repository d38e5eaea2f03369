"""Exact and near copies against brute-force versions on small rows."""

import hashlib
import random
import re

import numpy as np
import pytest

from cardwatch.llm import dedup, minhash
from cardwatch.session import new_run_dir

#: Extra columns bear the names that the operators use themselves.
SCHEMA = "doc_id long, text string, digest string, kept string, set_id int, first int"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", 1, 2) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def varied():
    """Made-up texts: edited copies, repeats, white space variants, nulls, short and long texts."""
    rng = random.Random(5)
    words = [f"w{n}" for n in range(400)]
    texts = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice((3, 30, 120, 400)))]
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [texts[0], texts[0].replace(" ", "\n \t"), texts[1].upper(), None, "", " \n ", None, "one", "One", "one two",
              "Été  x", "été  x", "long " * 20_000]
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


def test_exact_copies(spark, varied):
    groups = {}
    for i, text in varied:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    expected = {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids}
    got = {r["doc_id"]: tuple(r)[1:] for r in dedup.find_copies(documents(spark, varied)).collect()}
    assert got == expected


def test_exact_copies_with_repeated_and_missing_ids(spark):
    """Made-up rows: a repeated one, a second text under one id, and ids that are null."""
    docs = documents(spark, [(1, "a  b"), (1, "a b"), (1, "c"), (2, "c"), (None, "d"), (3, "d"), (4, "d"), (None, "e"),
                             (None, "e"), (5, "f"), (0, "c")])
    found = sorted((r["text_sha256"][:4], -1 if r["doc_id"] is None else r["doc_id"], r["keep_id"], r["group_size"], r["kept"])
                   for r in dedup.find_copies(docs).collect())
    name = {t: hashlib.sha256(t.encode()).hexdigest()[:4] for t in ("a b", "c", "d", "e", "f")}
    assert found == sorted([(name["a b"], 1, 1, 2, True)] * 2 + [
        (name["c"], 0, 0, 3, True), (name["c"], 1, 0, 3, False), (name["c"], 2, 0, 3, False),
        (name["d"], -1, 3, 3, False), (name["d"], 3, 3, 3, True), (name["d"], 4, 3, 3, False),
        (name["e"], -1, None, 2, True), (name["e"], -1, None, 2, True), (name["f"], 5, 5, 1, True)],
        key=lambda row: row[:2])
    kept = sorted((r["text"], r["doc_id"]) for r in dedup.drop_copies(docs).collect())
    assert kept == [("a  b", 1), ("c", 0), ("d", 3), ("e", None), ("f", 5)]


def test_dropping_copies_leaves_columns_alone(spark, varied):
    docs = documents(spark, varied)
    for drop in (dedup.drop_copies, minhash.drop_near_copies):
        kept = drop(docs)
        assert kept.columns == docs.columns
        assert 0 < kept.count() < docs.count()
        assert drop(documents(spark, [])).count() == 0


def test_digest_state_goes_on_with_later_files(spark):
    run = new_run_dir(spark, "test")
    schema = "doc_id long, digest binary, locator string"
    spark.createDataFrame([(5, b"a", "p"), (7, b"b", "p")], schema).write.parquet(f"{run}/in")
    assert dedup.digest_state(spark, f"{run}/in", f"{run}/state").count() == 2
    spark.createDataFrame([(3, b"a", "q"), (9, b"c", "q")], schema).write.mode("append").parquet(f"{run}/in")
    state = dedup.digest_state(spark, f"{run}/in", f"{run}/state")
    assert sorted(map(tuple, state.collect())) == [(b"a", 3, "q", 2), (b"b", 7, "p", 1), (b"c", 9, "q", 1)]


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))} if words else set()


def components(texts):
    sets = {i: shingle_set(text) for i, text in texts}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, left in sets.items():
            for b, right in sets.items():
                if left and right and 100 * len(left & right) >= 75 * len(left | right) and component[b] < component[a]:
                    component[a], changed = component[b], True
    return {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


@pytest.mark.parametrize("block_docs", [minhash.BLOCK_DOCS, 3])
def test_near_copies(spark, varied, monkeypatch, block_docs):
    """Also where a cluster is too large for one task."""
    monkeypatch.setattr(minhash, "BLOCK_DOCS", block_docs)
    got = {r["doc_id"]: tuple(r)[1:] for r in minhash.find_near_copies(documents(spark, varied)).collect()}
    assert got == components(varied)


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    misses = []
    for size, common in ((1, 1), (7, 5), (60, 40), (900, 700)):
        for _ in range(50):
            numbers = rng.integers(0, 2**63, 2 * size - common).astype(np.uint64)
            a, b = minhash.signatures([numbers[:size], numbers[size - common :]], 128)
            assert np.isfinite(a).all()
            misses.append((a == b).mean() - common / (2 * size - common))
    assert abs(np.mean(misses)) < 0.02
    assert np.abs(misses).max() < 0.25


def test_ranks_of_an_element_are_a_permutation():
    signature = minhash.signatures([np.array([12345], dtype=np.uint64)], 50)[0]
    assert sorted(np.floor(signature)) == list(range(50))
