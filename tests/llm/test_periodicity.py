"""Runs against trying every period at every place."""

import hashlib
import random

import pandas as pd

from cardwatch.llm import periodicity


def plain_runs(words):
    """Start, length and period of each run, by trying all periods."""
    runs = []
    for period in range(1, len(words) // 4 + 1):
        same = [words[at] == words[at + period] for at in range(len(words) - period)]
        at = 0
        while at < len(same):
            start = at
            while at < len(same) and same[at]:
                at += 1
            length = at - start + period
            # A run of a shorter period is also one of its multiples.
            shorter = any(period % part == 0 and all(words[n] == words[n + part] for n in range(start, start + length - part))
                          for part in range(1, period))
            if at > start and length >= max(6, 4 * period) and not shorter:
                runs.append((start, length, period))
            at += 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def plain_collapse(words, runs):
    dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
    return " ".join(word for at, word in enumerate(words) if at not in dropped)


def random_words(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        words += rng.choices("ab" if rng.random() < 0.5 else "abcdefg", k=rng.randint(1, 9)) * rng.randint(1, 6)
    return words


def test_runs_equal_trying_all_periods():
    rng = random.Random(3)
    for _ in range(300):
        texts = [random_words(rng) for _ in range(rng.randint(1, 5))]
        found = periodicity.repeats(pd.Series([" ".join(words) for words in texts]))
        for words, row in zip(texts, found.itertuples()):
            runs = plain_runs(words)
            assert list(zip(row.starts.tolist(), row.lengths.tolist(), row.periods.tolist())) == runs
            assert row.collapsed == plain_collapse(words, runs)


def test_long_periods_and_long_texts():
    words = [f"w{n}" for n in range(7_001)]
    found = periodicity.repeats(pd.Series([" ".join(["x", *words * 5, "y"]), "la " * 100_000, " ".join(words * 3)]))
    assert [row.tolist() for row in found["lengths"]] == [[35_005], [100_000], []]
    assert [row.tolist() for row in found["periods"]] == [[7_001], [1], []]
    assert found["collapsed"].tolist() == [" ".join(["x", *words, "y"]), "la", " ".join(words * 3)]


def test_digests_of_odd_rows(spark):
    texts = [None, "", " \n", "one", "a b a b a b a b", "Ab ab Ab ab Ab\tab  Ab ab c c c c c c", "b b b b b b a a a a a a"]
    docs = spark.createDataFrame([(n, text, 1) for n, text in enumerate(texts)] + [(6, texts[6], 2), (None, "x", 3)],
                                 "doc_id long, text string, runs int")
    rows = periodicity.repeat_digests(docs).collect()
    assert len(rows) == len(texts) + 2
    by_id = {row["doc_id"]: row for row in rows}
    for doc_id, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words)
        best = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=(None,) * 3)
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        assert tuple(by_id[doc_id])[1:] == (
            len(runs), *best, 1000 * best[1] // best[2] if runs else None, hashlib.sha256(lines.encode()).hexdigest(),
            hashlib.sha256(plain_collapse(words, runs).encode()).hexdigest())


def test_empty_table(spark):
    assert periodicity.repeat_digests(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
