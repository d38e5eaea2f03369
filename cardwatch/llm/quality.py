"""Score the quality of documents with a classifier that learns from heuristics, not from labels.

Several rough heuristics vote good or bad on each document, or abstain. Expectation-maximisation over the votes of the
whole corpus estimates how reliable each heuristic is on good and on bad documents, and from that how probably each
document is good. A linear scorer over hashed byte trigrams then learns these probabilities, so that it also judges
what the heuristics can't see.
"""

from __future__ import annotations

import operator
import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cardwatch.llm.text import read_documents, whole_text

GOOD, BAD, ABSTAIN = 1, 0, 2
#: Per heuristic: what it measures, up to which value a document is good, and from which it is bad.
HEURISTICS = (
    ("symbols per character", 0.02, 0.04),
    ("upper-case share of letters", 0.10, 0.25),
    ("words equal to the one before, per word", 0.03, 0.10),
    ("repeated words per word, less what any text of the length has", 0.00, 0.10),
    ("words without a letter, per word", 0.02, 0.15),
    ("characters per word", 12.0, 18.0),
)
#: Documents with fewer words get no votes on what is counted per word.
FEWEST_WORDS = 10
BUCKETS = 4096
#: About how many documents of either kind the scorer learns from; they are all that reaches the driver.
TRAINING_DOCS = 2000
ROUNDS = 300

SPACE, LETTER, UPPER, SYMBOL, OTHER = range(5)


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of each code point."""

    def kind(character: str) -> int:
        if character.isspace():
            return SPACE
        if character.isalpha():
            return UPPER if character.isupper() else LETTER
        return SYMBOL if unicodedata.category(character)[0] in "PS" and character not in ".,'" else OTHER

    return np.fromiter((kind(chr(code)) for code in range(0x110000)), dtype=np.int8, count=0x110000)


def measures(text: str) -> list[float]:
    """The value of each heuristic, or NaN where it can't tell."""
    words = text.split()
    kinds = np.bincount(character_kinds()[np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)], minlength=5)
    letters, marks = kinds[LETTER] + kinds[UPPER], len(text) - kinds[SPACE]
    found = [kinds[SYMBOL] / marks if marks else np.nan, kinds[UPPER] / letters if letters else np.nan]
    if len(words) < FEWEST_WORDS:
        return found + [np.nan] * (len(HEURISTICS) - 2)
    usual = 0.25 + 0.05 * np.log(len(words) / FEWEST_WORDS)
    return found + [sum(map(operator.eq, words, words[1:])) / len(words), 1 - len(set(words)) / len(words) - usual,
                    sum(not any(map(str.isalpha, word)) for word in set(words)) / len(set(words)), marks / len(words)]


def votes(text: str) -> int:
    """The votes of all heuristics, as digits to base 3."""
    code = 0
    for value, (_, good, bad) in zip(measures(text), HEURISTICS):
        code = 3 * code + (GOOD if value <= good else BAD if value >= bad else ABSTAIN)
    return code


def learn_reliability(codes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """For each pattern of votes the probability that such a document is good.

    Junk comes in kinds that different heuristics see, so there is one kind of good documents and for each heuristic
    one of bad ones, which starts as what it finds; the others may come to overlap with it. Given the kind, votes are
    taken as independent. Each round weighs the patterns by the current estimate and estimates anew. A kind on which
    its own heuristic ends up voting bad less than half the time counts as good.
    """
    size = len(HEURISTICS)
    digits = codes[:, None] // 3 ** np.arange(size)[::-1] % 3
    said = np.stack([digits == BAD, digits == GOOD, digits == ABSTAIN]).astype(float)
    chance = np.tile(np.array([0.05, 0.85, 0.10])[:, None], (size + 1, 1, 1)) * np.ones(size)
    chance[1:, BAD] += 0.75 * np.eye(size)
    chance[1:, GOOD] -= 0.75 * np.eye(size)
    share = np.array([0.8, *[0.2 / size] * size])
    for _ in range(rounds):
        log = np.log(share) + np.einsum("vph,kvh->pk", said, np.log(chance))
        belief = np.exp(log - log.max(axis=1, keepdims=True))
        belief /= belief.sum(axis=1, keepdims=True)
        weight = belief * counts[:, None]
        share = (weight.sum(axis=0) + 1) / (counts.sum() + size + 1)
        chance = np.einsum("pk,vph->kvh", weight, said) + 0.1
        chance /= chance.sum(axis=1, keepdims=True)
    bad = chance[np.arange(1, size + 1), BAD, np.arange(size)] >= 0.5
    return np.clip(1 - belief[:, 1:] @ bad, 0, 1)


def hashed(text: str) -> np.ndarray:
    """Square roots of the shares of byte trigrams by bucket, and in the first bucket that of doubled words."""
    codes = np.frombuffer(text.encode(), dtype=np.uint8).astype(np.uint32)
    vector = np.zeros(BUCKETS, dtype=np.float32)
    if len(codes) > 2:
        grams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(0x9E3779B1)
        vector[:] = np.bincount(1 + (grams >> np.uint32(16)) % np.uint32(BUCKETS - 1), minlength=BUCKETS) / len(grams)
    words = text.split()
    vector[0] = sum(map(operator.eq, words, words[1:])) / max(1, len(words))
    return np.sqrt(vector)


def fit_scorer(vectors: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Weights, the constant last, of a logistic regression on probabilities, by gradient descent with momentum."""
    vectors = np.hstack([vectors, np.ones((len(vectors), 1), dtype=np.float32)])
    weights, speed = np.zeros(vectors.shape[1], dtype=np.float32), 0
    for _ in range(ROUNDS):
        miss = 1 / (1 + np.exp(-(vectors @ weights))) - targets
        speed = 0.9 * speed - 2.0 * (vectors.T @ miss / len(vectors) + 1e-5 * weights)
        weights = (weights + speed).astype(np.float32)
    return weights


def judge(weak_labels: np.ndarray, weights: np.ndarray) -> Column:
    """What the heuristics and the linear scorer make of each text: weak_label and quality."""

    @pandas_udf("weak_label double, quality double")
    def judged(texts: pd.Series) -> pd.DataFrame:
        scores = [float(1 / (1 + np.exp(-(hashed(text) @ weights[:-1] + weights[-1])))) if text else 0.0 for text in texts]
        return pd.DataFrame({"weak_label": weak_labels[[votes(text) for text in texts]], "quality": scores})

    return judged(whole_text("text"))


def training_sample(docs: DataFrame, weak_labels: np.ndarray, shares: dict[bool, float]) -> pd.DataFrame:
    """Vectors and weak labels of the given share of good (True) and bad (False) documents, chosen by doc_id.

    Rows without an id aren't chosen, and of rows with one id only one, so the sample stays small.
    """
    label = pandas_udf(lambda texts: pd.Series(weak_labels[texts.map(votes).to_numpy(dtype=int)]), "double")
    vectorised = pandas_udf(lambda texts: texts.map(lambda text: hashed(text).tobytes()), "binary")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("weak_label") >= 0.5, shares.get(True, 0.0)).otherwise(shares.get(False, 0.0))
    picked = (docs.where(F.col("doc_id").isNotNull() & (chance < max(shares.values(), default=0.0)))
              .select("doc_id", whole_text("text").alias("text")).withColumn("weak_label", label("text")).where(chance < share))
    one = picked.groupBy("doc_id").agg(F.min(F.struct("text", "weak_label")).alias("one"))
    return one.orderBy("doc_id").select(vectorised("one.text").alias("vector"), "one.weak_label").toPandas()


def score_quality(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, weak_label, quality and kept.

    ``weak_label`` is the probability by the heuristics' votes, ``quality`` that of the scorer, and ``kept`` whether
    their mean is one half or more, so that neither alone condemns a text of a few words. An empty or null text gets a
    quality of 0. Rows without a doc_id or with a repeated one are each judged by their own text. Without any good or any
    bad documents to learn from, the scorer gives what it learns from the other kind.
    """
    voted = pandas_udf(lambda texts: texts.map(votes).astype("int64"), "long")
    # One row per pattern, 3 ** len(HEURISTICS) at most.
    patterns = docs.select(voted(whole_text("text")).alias("votes")).groupBy("votes").count().toPandas().sort_values("votes")
    weak_labels = np.full(3 ** len(HEURISTICS), 0.5)
    shares = {}
    if len(patterns):
        codes, counts = patterns["votes"].to_numpy(), patterns["count"].to_numpy()
        weak_labels[codes] = learn_reliability(codes, counts)
        good = weak_labels[codes] >= 0.5
        shares = {kind: TRAINING_DOCS / counts[good == kind].sum() for kind in (True, False) if (good == kind).any()}
    sample = training_sample(docs, weak_labels, shares)
    vectors = np.frombuffer(b"".join(sample["vector"]), dtype=np.float32).reshape(-1, BUCKETS)
    weights = fit_scorer(vectors, sample["weak_label"].to_numpy(dtype=np.float32)) if len(sample) else np.zeros(BUCKETS + 1)
    judged = docs.select("doc_id", judge(weak_labels, weights).alias("judged")).select("doc_id", "judged.*")
    return judged.withColumn("kept", F.col("quality") + F.col("weak_label") >= 1)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, to leave out junk before training."""
    return score_quality(read_documents(spark, folder))
