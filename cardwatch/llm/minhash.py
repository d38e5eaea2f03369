"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

SuperMinHash signatures give each shingle a random permutation of the signature's places; a place keeps the lowest
rank, with a random fraction, that any shingle gave it. Working through the ranks in order, a document is done as
soon as every place has a lower rank than the next, so long texts need one or two. Documents that agree in one band of
their signatures are candidates. Candidates are grouped first, and within each group the links are computed from the
full shingle sets; what leaves a task is a spanning tree of its links, never all pairs.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cardwatch.llm.text import chunks, read_documents, whole_text, without_ids
from cardwatch.operators.components import connected_components
from cardwatch.session import new_run_dir

WORDS = 5
#: Texts are linked from this many hundredths of similarity on.
LEAST_PERCENT = 75
#: A pair at the least similarity shares no band with a probability of (1 - 0.75 ** 5) ** 40, or 0.00002.
BANDS, BAND_ROWS = 40, 5
#: Documents, shingles and characters that a task compares with as many others.
BLOCK_DOCS, BLOCK_SHINGLES, BLOCK_CHARS = 2_000, 2_000_000, 20_000_000

#: Characters of text that are hashed at a time.
CHUNK_CHARS = 1_000_000

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
WORD_FACTORS = (np.arange(1, WORDS + 1, dtype=np.uint64) * GOLDEN) | np.uint64(1)
#: An odd factor and its inverse modulo 2 ** 64: words are hashed as polynomials of their bytes.
FACTOR = 0xD6E8FEB86659FD93
INVERSE = pow(FACTOR, -1, 2**64)
SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", dtype=np.uint8))
LOWERED = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8).astype(np.uint64) + np.uint64(1)


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of SplitMix64)."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


@lru_cache(maxsize=4)
def powers(factor: int, bits: int) -> np.ndarray:
    """The first 2 ** bits powers of a factor, modulo 2 ** 64."""
    factors = np.full(1 << bits, factor, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def hashed_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start that ends with white space, and their 64-bit hashes; A to Z are lowered."""
    codes = np.frombuffer(data, dtype=np.uint8)
    space, bits = SPACE[codes], max(20, len(codes).bit_length())
    total = np.cumsum(np.where(space, np.uint64(0), LOWERED[codes]) * powers(FACTOR, bits)[: len(codes)])
    edges = np.diff(space.astype(np.int8), prepend=np.int8(1))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    before = np.where(starts > 0, total[starts - 1], np.uint64(0))
    return starts, mixed((total[ends] - before) * powers(INVERSE, bits)[starts])


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """For each text the hashes of its distinct runs of five words, in order; of all its words if it has fewer.

    Words are what ASCII white space separates.
    """
    encoded = [text.encode() + b"\n" for text in texts]
    starts, words = hashed_words(b"".join(encoded))
    bounds = np.searchsorted(starts, np.cumsum([0, *map(len, encoded)]))
    runs = np.zeros(max(0, len(words) - WORDS + 1), dtype=np.uint64)
    for n, factor in enumerate(WORD_FACTORS):
        runs += words[n : n + len(runs)] * factor
    runs, sets = mixed(runs), []
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= WORDS:
            sets.append(np.unique(runs[first : last - WORDS + 1]))
        else:
            whole = (words[first:last] * WORD_FACTORS[: last - first]).sum(dtype=np.uint64, keepdims=True)
            sets.append(mixed(whole + np.uint64(last - first)) if last > first else whole[:0])
    return sets


def signatures(sets: list[np.ndarray], places: int = BANDS * BAND_ROWS) -> np.ndarray:
    """A row with the SuperMinHash signature of each set of 64-bit hashes; sets have one or more.

    Rank by rank, every element draws a place that it had not drawn before: a Fisher-Yates shuffle, of which only
    the draws are kept. Elements of sets whose places all have a lower rank than the next drop out.
    """
    lowest = np.full((len(sets), places), np.inf)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements, draws = np.concatenate(sets) if sets else np.empty(0, dtype=np.uint64), []
    for rank, seed in enumerate(np.arange(1, places + 1, dtype=np.uint64) * GOLDEN):
        draw = mixed(elements + seed)
        pick = (rank + ((draw >> np.uint64(32)) * np.uint64(places - rank) >> np.uint64(32))).astype(np.int16)
        place = pick.copy()
        for earlier in range(rank - 1, -1, -1):
            place[draws[earlier] == place] = earlier
        np.minimum.at(lowest.reshape(-1), row * places + place, rank + (draw & np.uint64(0xFFFFFFFF)) / 2.0**32)
        going = (lowest.max(axis=1) >= rank + 1)[row]
        if not going.any():
            break
        elements, row, draws = elements[going], row[going], [d[going] for d in (*draws, pick)]
    return lowest


def band_keys(signed: np.ndarray) -> np.ndarray:
    """For each signature one number per band."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signed), 1))
    values = signed.view(np.uint64).reshape(len(signed), BANDS, BAND_ROWS)
    for column in range(BAND_ROWS):
        keys = mixed(keys * GOLDEN + values[:, :, column])
    return keys.view(np.int64)


def sketch(texts: pd.Series) -> pd.DataFrame:
    """Size and digest of each text's shingle set, and its band keys; none of these for a text without words."""
    sketches = []
    for chunk in chunks(texts, CHUNK_CHARS):
        sets = shingle_sets(chunk)
        keys = iter(band_keys(signatures([s for s in sets if len(s)])))
        for found in sets:
            digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
            sketches.append((len(found), digest, next(keys)) if len(found) else (0, None, None))
    return pd.DataFrame(sketches, columns=["n_shingles", "set_id", "bands"])


def common_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    total = int(shared.sum())
    width = max(1, min(total, max(256, 8_000_000 // len(sets))))
    for start in range(0, total, width):
        part = slice(*np.searchsorted(column, (start, start + width)))
        has = np.zeros((len(sets), width), dtype=np.float32)
        has[owner[part], column[part] - start] = 1
        common += has @ has.T
    return common


def tree_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between sets of sufficient similarity, as few as join all that are linked."""
    common, sizes = common_sizes(sets), np.array([len(s) for s in sets])
    waiting, links = np.ones(len(sets), dtype=bool), []
    for root in range(len(sets)):
        todo = [root] if waiting[root] else []
        waiting[root] = False
        while todo:
            one = todo.pop()
            both = common[one].astype(np.int64)
            near = np.flatnonzero(waiting & (100 * both >= LEAST_PERCENT * (sizes + sizes[one] - both)))
            waiting[near] = False
            links += [(one, int(other)) for other in near]
            todo += near.tolist()
    return links


def verify(group: pd.DataFrame) -> pd.DataFrame:
    """The links among the documents of each cluster in a group (cluster, doc_id, text)."""
    links = []
    for _, docs in group.groupby("cluster"):
        docs = docs.drop_duplicates("doc_id")
        ids = docs["doc_id"].tolist()
        sets = [found for chunk in chunks(docs["text"], CHUNK_CHARS) for found in shingle_sets(chunk)]
        links += [(ids[a], ids[b]) for a, b in tree_links(sets)]
    return pd.DataFrame(links, columns=["a", "b"])


def candidate_clusters(spark: SparkSession, sketches: DataFrame, run: str) -> DataFrame:
    """Documents that share bands, directly or through others: node and component. ``sketches`` has distinct sets."""
    keyed = sketches.select("doc_id", F.explode("bands").alias("key"))
    (keyed.groupBy("key").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("docs"))
     .where("docs > 1").select("key", "first").write.parquet(f"{run}/buckets"))
    together = keyed.join(spark.read.parquet(f"{run}/buckets"), "key").where("doc_id != first")
    return connected_components(together.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))


def comparisons(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Deal clusters to tasks: task, cluster, doc_id, text.

    Small clusters share tasks. The documents of a large one are dealt into blocks, and each two blocks meet in a task.
    """
    # How many blocks some documents fill.
    load = F.greatest(F.count(F.lit(1)) / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES, F.sum("chars") / BLOCK_CHARS)
    sizes = members.groupBy("cluster").agg(F.ceil(load).alias("blocks"))
    packs = int(members.agg(load).first()[0]) + 1
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: other != F.col("block"))
    tasks = F.when(F.col("blocks") == 1, F.array(F.pmod(F.xxhash64("cluster"), F.lit(packs)))).otherwise(
        F.transform(others, lambda other: F.xxhash64(
            "cluster", F.least("block", other), F.greatest("block", other))))
    return (members.join(sizes, "cluster").withColumn("block", block)
            .select("doc_id", "cluster", tasks.alias("tasks")).hint("merge").join(texts, "doc_id")
            .select(F.explode("tasks").alias("task"), "cluster", "doc_id", "text"))


def find_near_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest doc_id linked to it), kept.

    Documents without words are linked with nothing, not even each other; a null text has no words. Rows that repeat
    a doc_id share its component.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "near-copies")
    texts = docs.select("doc_id", whole_text("text").alias("text"))
    sketched = pandas_udf(sketch, "n_shingles long, set_id binary, bands array<long>")
    (texts.select("doc_id", F.length("text").alias("chars"), sketched("text").alias("sketch"))
     .select("doc_id", "chars", "sketch.*")
     .write.parquet(f"{run}/sketches"))
    sketches = spark.read.parquet(f"{run}/sketches")
    sketches.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first")).write.parquet(f"{run}/sets")
    sets = spark.read.parquet(f"{run}/sets")

    distinct = sketches.join(sets.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    distinct.select("doc_id", "n_shingles", "chars", "bands").write.parquet(f"{run}/distinct")
    distinct = spark.read.parquet(f"{run}/distinct")
    clusters = candidate_clusters(spark, distinct, run)
    members = clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")).join(
        distinct.select("doc_id", "n_shingles", "chars"), "doc_id")
    members.write.parquet(f"{run}/members")
    links = (comparisons(spark.read.parquet(f"{run}/members"), texts)
             .groupBy("task").applyInPandas(verify, "a long, b long"))
    linked = connected_components(links)

    final = sets.join(linked, F.col("first") == F.col("node"), "left").select(
        "set_id", F.coalesce("component", "first").alias("component_id"))
    final.write.parquet(f"{run}/final")
    component = F.coalesce("component_id", "doc_id")
    return sketches.join(spark.read.parquet(f"{run}/final"), "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates; all columns stay as they are."""
    return without_ids(docs, find_near_copies(docs).where(~F.col("kept")))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near-duplicates, and which of each group stays."""
    return find_near_copies(read_documents(spark, folder))
