"""Group spelling variants: words that differ by one letter, of which the rarer ones follow the most frequent.

Words are found through an index of grams of variable length. From every letter of a word a gram goes on until it is
rare enough, so that common beginnings don't fill the lists of the index. One edit changes only the grams that cover
its place. Wherever it may be, it is bounded by the last gram before it and the first one after it that stay as they
are, and two words that are one edit apart are in the lists of both. These two lists are merged by keeping one for both
grams, together with the letters beyond them, which are the same too. Words that meet in a list are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.text import whole_text
from cardwatch.session import new_run_dir

LETTERS = "[A-Za-zÀ-ÿ]+"
#: Words of so many letters, found so often, are compared.
LEAST_LETTERS, LEAST_COUNT = 5, 3
#: The shortest and the longest gram; a gram may have the word's end as its last letter.
SHORTEST, LONGEST = 2, 4
END = "$"
#: A gram is common if it makes up this share of all grams of its length. At most (LONGEST - SHORTEST + 1) / share are.
COMMON_SHARE = 1 / 10_000
#: A word whose count is this many times a near word's is what that word may be a variant of.
TIMES_AS_FREQUENT = 2


def word_counts(docs: DataFrame) -> DataFrame:
    """The words of all texts, A to Z lowered, and how often they occur: word, n. A null text has no words."""
    words = docs.select(F.explode(F.regexp_extract_all(whole_text("text"), F.lit(LETTERS), F.lit(0))).alias("word"))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (words.groupBy("word").count().groupBy(F.translate("word", capitals, capitals.lower()).alias("word"))
            .agg(F.sum("count").alias("n")))


def common_grams(words: DataFrame) -> dict[str, int]:
    """The grams that are common among different words, and their counts.

    The dictionary's size is limited by COMMON_SHARE, whatever the number of words.
    """
    ended = F.concat("word", F.lit(END))
    grams = F.flatten(F.array(*[
        F.transform(F.sequence(F.lit(1), F.length(ended) - (size - 1)), lambda at, size=size: F.substring(ended, at, size))
        for size in range(SHORTEST, LONGEST + 1)]))
    total = words.agg(F.sum(F.length("word"))).first()[0] or 0
    counts = words.select(F.explode(grams).alias("gram")).groupBy("gram").count()
    return {row["gram"]: row["count"] for row in counts.where(F.col("count") > COMMON_SHARE * total).collect()}


class GramIndex:
    """Takes words apart and tells the lists in which they are kept and looked up."""

    def __init__(self, common: dict[str, int]):
        self.common = common

    def grams(self, word: str) -> list[str]:
        """From each letter the shortest gram that isn't common, or else the longest one, or what is left of the word."""
        word, grams = word + END, []
        for start in range(len(word) - 1):
            end = start + SHORTEST
            while end < min(start + LONGEST, len(word)) and word[start:end] in self.common:
                end += 1
            grams.append(word[start:end])
        return grams

    def lists(self, word: str) -> set[str]:
        """The word's lists, one for each place of an edit: what is before the place and after it, in whole grams."""
        before = [0] * (len(word) + 2)
        for start, gram in enumerate(self.grams(word)):
            before[start + len(gram)] = start + len(gram)
        before = list(accumulate(before, max))
        changed = {(before[at], at + 1) for at in range(len(word))}
        inserted = {(before[at], at) for at in range(len(word) + 1)}
        return {f"{word[:left]}*{word[right:]}" for left, right in changed | inserted}


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, both ways: word, n, other, other_n."""
    index = GramIndex(common_grams(words))

    def lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["list"] = [sorted(index.lists(word)) for word in batch["word"]]
            yield batch.explode("list")

    # Neither the size of a list nor that of all lists is bounded by the words', so nothing is broadcast.
    listed = words.mapInPandas(lists, "word string, n long, list string").withColumn("list", F.xxhash64("list")).hint("merge")
    one, other = listed.alias("one"), listed.alias("other")
    near = (F.col("one.word") < F.col("other.word")) & (F.levenshtein("one.word", "other.word", 1) == 1)
    pairs = (one.join(other, F.col("one.list") == F.col("other.list")).where(near)
             .select(F.struct("one.word", "one.n").alias("a"), F.struct("other.word", "other.n").alias("b")).distinct())
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return pairs.select(both.alias("pair")).select(
        "pair.a.word", "pair.a.n", F.col("pair.b.word").alias("other"), F.col("pair.b.n").alias("other_n"))


def last_forms(forms: DataFrame, run: str) -> DataFrame:
    """Follow forms to the last one: word, root. ``forms`` has word and form, which is null for a last one.

    Each turn doubles the steps taken. A form is at least twice as frequent, so there are few.
    """
    spark, turn = forms.sparkSession, 0
    forms.select("word", F.coalesce("form", "word").alias("root")).write.parquet(f"{run}/roots-0")
    while True:
        roots = spark.read.parquet(f"{run}/roots-{turn}")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = roots.join(further, "root").select(
            "word", F.col("further").alias("root"), (F.col("root") != F.col("further")).alias("moved"))
        turn += 1
        moved.write.parquet(f"{run}/roots-{turn}")
        if spark.read.parquet(f"{run}/roots-{turn}").where("moved").isEmpty():
            return spark.read.parquet(f"{run}/roots-{turn}").select("word", "root")


def group_variants(docs: DataFrame) -> DataFrame:
    """One row per word of the documents that is long and frequent enough.

    Returns word, form, root, n, n_near, form_n: its count, the number of near words, and the most frequent near word
    if that is at least twice as frequent (the first in the order of code points if several are). The root is where
    forms lead to, the word itself if it has none. Only the texts are read; an empty table has no words.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "spelling")
    counted = word_counts(docs).where((F.length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT))
    counted.write.parquet(f"{run}/words")
    words = spark.read.parquet(f"{run}/words")
    best = F.min(F.struct((-F.col("other_n")).alias("fewer"), F.col("other").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    form_n = -F.col("best.fewer")
    leads = form_n >= TIMES_AS_FREQUENT * F.col("n")
    (words.join(near, "word", "left").select(
        "word", F.when(leads, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(leads, form_n).alias("form_n")).write.parquet(f"{run}/forms"))
    forms = spark.read.parquet(f"{run}/forms")
    return forms.join(last_forms(forms, run), "word").select("word", "form", "root", "n", "n_near", "form_n")
