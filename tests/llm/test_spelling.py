"""Spelling variants against comparing every word with every other."""

import random
import re
from collections import Counter

from cardwatch.llm import spelling


def one_edit_apart(one, other):
    if len(one) > len(other):
        one, other = other, one
    if len(other) - len(one) > 1 or one == other:
        return False
    at = next((n for n, (a, b) in enumerate(zip(one, other)) if a != b), len(one))
    return one[at + (len(one) == len(other)) :] == other[at + 1 :]


def plain_variants(texts):
    lowered = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(word.translate(lowered) for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in counts if one_edit_apart(word, other)] for word in counts}
    form = {word: min(near[word], key=lambda other: (-counts[other], other), default=None) for word in counts}
    form = {word: other if other and counts[other] >= 2 * counts[word] else None for word, other in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(word, form[word], root(word), n, len(near[word]), counts.get(form[word])) for word, n in counts.items()}


def test_variants_equal_comparing_all(spark):
    rng, words = random.Random(8), []
    for _ in range(25):
        word = "".join(rng.choices("abé", k=rng.randint(5, 11)))
        for _ in range(12):
            at = rng.randint(0, len(word))
            word = word[:at] + rng.choice(["", "a", "b", "é", "À"]) + word[at + rng.randint(0, 1) :]
            words += [word] * rng.choice([1, 3, 4, 8, 20, 50])
    rng.shuffle(words)
    texts = [None, "", "123 --", "aaaaa AAAAA aaaaa", "aaaaaa-aaaaaa_aaaaaa " * 9, *(" ".join(words[at::9]) for at in range(9))]
    docs = spark.createDataFrame([(None, text, "x") for text in texts], "doc_id long, text string, word string")
    found = list(map(tuple, spelling.group_variants(docs).collect()))
    assert len(found) == len(set(found)) and set(found) == plain_variants(texts)


def test_near_words_share_a_list():
    """Whatever grams are common, and wherever the edit is."""
    rng = random.Random(4)
    for _ in range(2_000):
        word = "".join(rng.choices("abc", k=rng.randint(1, 9)))
        at = rng.randint(0, len(word))
        other = word[:at] + rng.choice(["a", "b", "", "d"]) + word[at + rng.randint(0, 1) :]
        if other == word:
            continue
        common = {"".join(rng.choices("abc$", k=rng.randint(2, 4))): rng.randint(1, 5) for _ in range(rng.randint(0, 60))}
        index = spelling.GramIndex(common)
        assert index.lists(word) & index.lists(other)


def test_empty_table(spark):
    assert spelling.group_variants(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
