"""SimHash groups against comparing every fingerprint with every other."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cardwatch.llm import simhash


def plain_fingerprint(text):
    words = text.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).encode().split()
    runs = [b" ".join(words[at : at + 3]) for at in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """For each row the smallest doc_id of its group, by comparing all with all; doc_ids may be None."""
    group = list(range(len(prints)))
    for a, (_, one) in enumerate(prints):
        for b, (_, other) in enumerate(prints[:a]):
            if (one ^ other).bit_count() <= 3 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    ids = {g: [i for (i, _), h in zip(prints, group) if h == g and i is not None] for g in set(group)}
    return [min(ids[g], default=None) for g in group]


@pytest.mark.parametrize("text", ["", " \t\n", "one", "Two Words", "ÀB c d c d c d c d", "x\x1cy z\xa0z q", "a b c " * 40_000])
def test_fingerprint(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_groups_equal_comparing_all(spark):
    rng = random.Random(5)
    words = [f"w{n}" for n in range(50)]
    texts = [None, "", "\n", "one", "ONE"]
    for _ in range(12):
        text = rng.choices(words, k=rng.randint(40, 400))
        for _ in range(rng.randint(1, 12)):
            changed = list(text)
            changed[rng.randrange(len(text))] = rng.choice(words)
            texts.append(" ".join(changed))
    rows = list(enumerate(texts)) + [(None, texts[-1]), (None, "alone"), (7, "one doc_id, two texts")]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, fingerprint int")
    found = sorted(map(tuple, simhash.find_similar_prints(docs).collect()), key=str)
    prints = [(doc_id, plain_fingerprint(text or "")) for doc_id, text in rows]
    signed = [int(np.uint64(value).astype(np.int64)) for _, value in prints]
    expected = [(doc_id, value, group) for (doc_id, _), value, group in zip(prints, signed, plain_groups(prints))]
    assert found == sorted(expected, key=str)


@pytest.mark.parametrize("crowd", [0, 3, 1000])
def test_crowded_halves_are_linked_alike(spark, tmp_path, monkeypatch, crowd):
    """Fingerprints a few bits apart, all near each other, whichever way the table is searched."""
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(crowd)
    values = {0, 2**64 - 1}
    for _ in range(6):
        start = rng.getrandbits(64)
        for _ in range(30):
            start ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            values.add(start)
    values = sorted(values)
    prints = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)),) for v in values], "fingerprint long")
    links = {tuple(int(np.int64(v).astype(np.uint64)) for v in row)
             for row in simhash.fingerprint_links(prints, str(tmp_path)).collect()}
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    group = {value: value for value in values}
    for a, b in links:
        old, new = sorted((group[a], group[b]), reverse=True)
        group = {value: new if g == old else g for value, g in group.items()}
    assert [group[v] for v in values] == plain_groups([(v, v) for v in values])


def test_empty_table(spark):
    assert simhash.find_similar_prints(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
