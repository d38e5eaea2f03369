"""Identify the language of documents by rank-order n-gram profiles.

A language's profile is the ranking of its most frequent letter n-grams. A document is ranked the same way over its
whole text and compared with each profile: every n-gram adds how far it is out of place, or the profile's length if
it is not in there. The nearest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cardwatch.llm.text import read_documents, whole_text

UNKNOWN = "und"
PROFILE_GRAMS = 400
#: About how many documents of each language are read to learn its profile.
TRAINING_DOCS = 3000
#: Bits of a code point; three of them fit in a 64-bit n-gram.
BITS = 21


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), dtype=bool, count=0x110000)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of one to three letters, in order, and their counts.

    Case is ignored. Anything between words is one border, which an n-gram may start or end with.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    codes = np.concatenate(([0], np.where(letters()[codes], codes, 0), [0]))
    codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
    pairs = codes[:-1] << BITS | codes[1:]
    triples = (pairs[:-1] << BITS | codes[2:])[codes[1:-1] != 0]
    return np.unique(np.concatenate((codes[codes != 0], pairs[pairs != 0], triples)), return_counts=True)


def learn_profiles(docs: DataFrame) -> dict[str, list[int]]:
    """Per language its most frequent n-grams, most frequent first, from rows (doc_id, text, lang).

    Of a language with more documents, a fixed hash of doc_id picks about TRAINING_DOCS; rows without a language
    teach nothing. The result holds PROFILE_GRAMS numbers per language, whatever the size of the corpus.
    """
    docs = docs.where(F.col("lang").isNotNull())
    sizes = {row["lang"]: row["count"] for row in docs.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*(F.lit(x) for lang, size in sizes.items() for x in (lang, TRAINING_DOCS / size)))[F.col("lang")]
    picked = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, counts = gram_counts("\n".join(texts))
                yield pd.DataFrame({"lang": lang, "gram": grams, "count": counts})

    counts = (picked.select("lang", whole_text("text").alias("text")).mapInPandas(count, "lang string, gram long, count long")
              .groupBy("lang", "gram").agg(F.sum("count").alias("count")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in counts.withColumn("place", place).where(F.col("place") <= PROFILE_GRAMS).orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class Profiles:
    """Compares texts with all profiles at once."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.langs = sorted(profiles)
        self.grams = np.unique(np.array([g for lang in self.langs for g in profiles[lang]], dtype=np.int64))
        #: Place by language and n-gram; the last column is for n-grams that no profile has.
        self.places = np.full((len(self.langs), len(self.grams) + 1), -1, dtype=np.int64)
        for row, lang in enumerate(self.langs):
            self.places[row, np.searchsorted(self.grams, profiles[lang])] = np.arange(len(profiles[lang]))

    def nearest(self, text: str) -> tuple[str, float]:
        """The language and its score: 1 with every n-gram in place, 0 with none in the profile."""
        grams, counts = gram_counts(text)
        if not len(grams) or not self.langs:
            return UNKNOWN, 0.0
        top = grams[np.argsort(-counts, kind="stable")[:PROFILE_GRAMS]]
        at = np.searchsorted(self.grams, top)
        at[np.append(self.grams, -1)[at] != top] = len(self.grams)
        places = self.places[:, at]
        off = np.where(places < 0, PROFILE_GRAMS, np.abs(places - np.arange(len(top)))).sum(axis=1)
        best = int(off.argmin())
        return self.langs[best], float(1 - off[best] / (PROFILE_GRAMS * len(top)))


def language_of(text: Column | str, profiles: dict[str, list[int]]) -> Column:
    """A struct (lang_pred, score) for a text column; ``und`` and 0 for a text that is null or has no letter."""
    known = Profiles(profiles)

    @pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([known.nearest(text) for text in texts], columns=["lang_pred", "score"])

    return identify(whole_text(text))


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept for testing and teaches no profile."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def identify_languages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred, score; the profiles are learnt from those not held out."""
    profiles = learn_profiles(docs.where(~held_out("doc_id")).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", language_of("text", profiles).alias("found"))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "found.lang_pred", "found.score")


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """The documents that have letters and share n-grams with some language; all columns stay as they are.

    If no document teaches a language, as where lang is null in every row, all that have letters stay.
    """
    profiles = learn_profiles(docs.select("doc_id", "text", "lang"))
    if not profiles:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    found = language_of(docs["text"], profiles)
    return docs.where((found["lang_pred"] != UNKNOWN) & (found["score"] > 0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document."""
    return identify_languages(read_documents(spark, folder))
