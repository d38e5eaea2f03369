"""Count the word pieces of texts by greedy longest match, in one pass over each word.

The vocabulary is a trie. Where a node has no child for the next byte, the longest match so far is known: the
node's failure link leads to the node that what remains of the word would have reached, and its popped count says
how many pieces are complete by then. Both are computed once, so a word is counted without building its pieces.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterable
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cardwatch.llm.bpe import KnownPieces, byte_letters
from cardwatch.llm.text import read_documents, whole_text

VOCABULARY_FILE = "byte_bpe_50k.json"


class PieceCounter:
    """Counts the pieces of a word that greedy longest match takes from ``pieces``.

    A word that no sequence of longest matches covers counts as one unknown piece.
    """

    def __init__(self, pieces: Iterable[bytes]):
        self.child: dict[tuple[int, int], int] = {}
        parent, is_piece = [(0, 0)], [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                if (node, byte) not in self.child:
                    self.child[node, byte] = len(parent)
                    parent.append((node, byte))
                    is_piece.append(False)
                node = self.child[node, byte]
            is_piece[node] = bool(node)
        self.link: list[int | None] = [None] * len(parent)
        self.popped = [0] * len(parent)
        below: list[list[int]] = [[] for _ in parent]
        for node, (above, _) in enumerate(parent[1:], 1):
            below[above].append(node)
        todo = deque(below[0])
        while todo:
            node = todo.popleft()
            todo.extend(below[node])
            if is_piece[node]:
                self.link[node], self.popped[node] = 0, 1
                continue
            above, byte = parent[node]
            rest, count = self.link[above], self.popped[above]
            while rest is not None and (rest, byte) not in self.child:
                count += self.popped[rest]
                rest = self.link[rest]
            if rest is not None:
                self.link[node], self.popped[node] = self.child[rest, byte], count

    def count(self, word: bytes) -> int:
        node = total = 0
        for byte in word:
            while (node, byte) not in self.child:
                total += self.popped[node]
                node = self.link[node]
                if node is None:
                    return 1
            node = self.child[node, byte]
        while node:
            total += self.popped[node]
            node = self.link[node]
            if node is None:
                return 1
        return total


@lru_cache(maxsize=2)
def known_words(path: str) -> KnownPieces:
    """Piece counts by word for a byte-level vocabulary, in which pieces that start a word start with a space."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    value = {letter: byte for byte, letter in enumerate(byte_letters())}
    pieces = [bytes(map(value.__getitem__, piece)) for piece in vocabulary if all(x in value for x in piece)]
    counter = PieceCounter(pieces)
    return KnownPieces(lambda word: counter.count(b" " + word))


def piece_count(text: Column | str, vocabulary: str | None = None) -> Column:
    """The number of word pieces of a text column; null counts as empty and gives 0.

    Words are what ASCII white space separates. The vocabulary file must lie at the same path on every executor.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)

    @pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        words = known_words(path)
        return texts.map(lambda text: sum(map(words.__getitem__, text.encode().split()))).astype("int64")

    return count(whole_text(text))


def document_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's length in characters and in word pieces, to plan token budgets before encoding."""
    docs = read_documents(spark, folder)
    return docs.select("doc_id", F.length(whole_text("text")).cast("long").alias("chars"), piece_count("text").alias("n_pieces"))
