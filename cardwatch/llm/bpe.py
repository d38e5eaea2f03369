"""Encode texts to byte-pair tokens with a merge automaton, and decode them again.

A state of the automaton is the last token read; its arcs are the tokens that may follow. It starts with every
symbol following every other. Each merge, in order, adds one gadget: wherever the left token had led to the right
one, an arc with the merged token now leads past both, and the old arc from left to right is cut. The paths that
remain spell exactly the token sequences that applying the merges would give, and each text has one.

A gadget is stored as what it changes: the cut, and from which tokens the merged one takes over arcs. The answer to
"may this token follow that one" is looked up there once and kept in a transition table.
"""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cardwatch.llm.text import read_documents, whole_text

TOKENIZER_FILE = "word_bpe_49k.json"
#: About how many bytes a Python worker keeps in a table of known words, and how many transitions it keeps.
KEPT_BYTES = 48_000_000
KEPT_ARCS = 300_000
#: Longer pieces are not kept, as they hardly come again.
LONGEST_KEPT = 64
#: Lengths to try where no token of four symbols or more starts.
SHORT = (3, 2, 1)


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself if printable, else one from U+0100 on, in order."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class MergeAutomaton:
    """Tokens of one word by table-driven transitions.

    ``merges`` holds pairs of token strings, first merge first; ``end`` marks tokens that end a word.
    """

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]], end: str = ""):
        self.end = end
        self.unused: set[int] = set()
        self.halves: dict[int, tuple[int, int, int]] = {}
        self.cuts: dict[int, dict[int, int]] = {}
        self.arcs: dict[tuple[int, int], bool] = {}
        for turn, (left, right) in enumerate(merges):
            self.add_merge(turn, vocabulary[left], vocabulary[right], vocabulary[left + right])
        self.ids = {token: i for token, i in vocabulary.items() if i not in self.unused}
        #: By the first four symbols, how long the tokens are that start so, longest first.
        self.lengths: dict[str, list[int]] = {}
        for token in self.ids:
            plain = token.removesuffix(end)
            if len(plain) > 3:
                self.lengths.setdefault(plain[:4], [1, 2, 3]).append(len(plain))
        self.lengths = {start: sorted({*sizes}, reverse=True) for start, sizes in self.lengths.items()}

    def add_merge(self, turn: int, left: int, right: int, merged: int) -> None:
        """Add the gadget of one merge; none if earlier merges let its halves never meet."""
        if merged in self.halves:
            raise ValueError("a token has two merges")
        if left in self.unused or right in self.unused or not self.may_follow(left, right):
            self.unused.add(merged)
            return
        self.halves[merged] = (turn, left, right)
        self.cuts.setdefault(left, {})[right] = turn

    def may_follow(self, last: int, token: int) -> bool:
        """Whether the state ``last`` has an arc ``token``.

        A merged token's state is that of its right half when the merge came, so cuts made there before count.
        Its arcs start where its left half had arcs at that time, so a cut of the left half before counts.
        """
        before = sys.maxsize
        while True:
            cuts = self.cuts.get(last)
            if cuts:
                arc, by = token, sys.maxsize
                while True:
                    turn = cuts.get(arc)
                    if turn is not None and turn < before and turn <= by:
                        return False
                    if arc not in self.halves:
                        break
                    by, arc, _ = self.halves[arc]
            if last not in self.halves:
                return True
            before, _, last = self.halves[last]

    def tokens(self, symbols: str) -> list[int]:
        """The tokens of a word given as symbols.

        Takes the arc with the longest token at each place, and goes back where no arc leads on. Any start of a
        word has one path, so a place that once led nowhere is not tried again.
        """
        size, ids, known, lengths = len(symbols), self.ids, self.arcs.get, self.lengths.get
        path: list[int] = []
        places: list[int] = []
        lost: set[int] = set()
        at, last = 0, None
        while at < size:
            for length in lengths(symbols[at : at + 4], SHORT):
                upto = at + length
                if upto < size:
                    token = ids.get(symbols[at:upto])
                elif upto == size:
                    token = ids.get(symbols[at:] + self.end)
                else:
                    continue
                if token is None or (lost and upto in lost):
                    continue
                if last is not None:
                    follows = known((last, token))
                    if not (self.follows(last, token) if follows is None else follows):
                        continue
                path.append(token)
                places.append(at)
                at, last = upto, token
                break
            else:
                if not path:
                    raise ValueError("the vocabulary lacks a symbol of this word")
                lost.add(at)
                path.pop()
                at, last = places.pop(), path[-1] if path else None
        return path

    def follows(self, state: int, token: int) -> bool:
        """Look an arc up that the transition table lacks, and keep it there."""
        if len(self.arcs) >= KEPT_ARCS:
            self.arcs.clear()
        known = self.arcs[state, token] = self.may_follow(state, token)
        return known


class KnownPieces(dict):
    """What a function gave for each short piece of text, kept up to about KEPT_BYTES and then built anew."""

    #: Bytes that an entry takes in the table besides its key and value.
    ENTRY = 100

    def __init__(self, find: Callable):
        super().__init__()
        self.find, self.size = find, 0

    def __missing__(self, piece):
        value = self.find(piece)
        if len(piece) <= LONGEST_KEPT:
            self.size += sys.getsizeof(piece) + sys.getsizeof(value) + self.ENTRY
            if self.size > KEPT_BYTES:
                self.clear()
                self.size = 0
            self[piece] = value
        return value


class WordCodec:
    """Encodes and decodes whole texts by the rules of a word-level byte-pair tokenizer file.

    Texts are NFC-normalised, letters become lower case, and words are split by the file's pattern; white space is
    dropped. The strings of added tokens keep their own ids wherever they stand. Decoding gives the tokens' own
    strings with a space between them.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        model, added = rules["model"], {x["content"]: x["id"] for x in rules["added_tokens"]}
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.automaton = MergeAutomaton(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.labels = {i: s for s, i in (model["vocab"] | added).items()}
        self.added = {s: array("I", [i]).tobytes() for s, i in added.items()}
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, added)) + ")").split if added else None
        splits = [x["pattern"]["Regex"] for x in rules["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split"]
        self.find_words = regex.compile(splits[0]).findall
        self.letters = byte_letters()
        self.words = KnownPieces(self.encode_word)

    def encode_word(self, word: str) -> bytes:
        # Printable ASCII stands for itself.
        symbols = word if word.isascii() and word.isprintable() and " " not in word else "".join(
            [self.letters[b] for b in word.encode()])
        return array("I", self.automaton.tokens(symbols)).tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids as packed unsigned 32-bit integers, lowest byte first."""
        if self.split_added and any(map(text.__contains__, self.added)):
            return b"".join([self.added.get(part) or self.encode_plain(part) for part in self.split_added(text)])
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        # Letter by letter, a final sigma is lowered like any other.
        plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join(map(self.words.__getitem__, self.find_words(plain)))

    def decode(self, packed: bytes) -> str:
        """The labels of the arcs taken."""
        return " ".join(map(self.labels.__getitem__, memoryview(packed).cast("I")))


@lru_cache(maxsize=2)
def codec(path: str) -> WordCodec:
    """One codec per Python worker and file."""
    return WordCodec(path)


def tokenizer_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def encoded(text: Column | str, tokenizer: str | None = None) -> Column:
    """The tokens of a text column as packed unsigned 32-bit integers; null counts as empty.

    The tokenizer file must lie at the same path on every executor.
    """
    path = tokenizer_path(tokenizer)

    @pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(codec(path).encode)

    return encode(whole_text(text))


def decoded(tokens: Column | str, tokenizer: str | None = None) -> Column:
    """The text that packed tokens stand for."""
    path = tokenizer_path(tokenizer)

    @pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        return packed.map(codec(path).decode)

    return decode(tokens)


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Documents as training input: doc_id, n_tokens and tokens."""
    return (docs.select("doc_id", encoded("text", tokenizer).alias("tokens"))
            .select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), "tokens"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their tokens and of the text decoded from them."""
    tokens = encode_documents(read_documents(spark, folder))
    return tokens.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
                         F.sha2(decoded("tokens"), 256).alias("decoded_sha256"))
