"""Token operators: against the tokenizers library, and against plain versions of the same rules."""

import hashlib
import os
import random
from array import array

import pytest
from tokenizers import Tokenizer

from cardwatch.llm import bpe, wordpiece

#: Made-up texts with what encoders get wrong: marks, scripts, white space and long runs.
ODD_TEXTS = [None, "", " ", "Hello, world's end. I'LL don't", "a<|endoftext|>b <|startoftext|>", "ΣΑΣ İ ǅ ẞ",
             "東京タワー \U0001f642\U0001f642", "é é", "x\x1cy\x85z​q r", "a" * 999, "=" * 777 + "! " * 99,
             "1234 ½² 3.14", "naive " * 30_000]


def test_encoding_equals_the_library(spark, sf001):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string").unionByName(
        spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("doc_id + 1000 as doc_id", "text"))
    encoded = bpe.encode_documents(docs)
    decoded = {r[0]: r[1] for r in encoded.select("doc_id", bpe.decoded("tokens")).collect()}
    tokens = {r["doc_id"]: r for r in encoded.collect()}
    for doc_id, text in docs.collect():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert bytes(tokens[doc_id]["tokens"]) == array("I", ids).tobytes()
        assert tokens[doc_id]["n_tokens"] == len(ids)
        assert decoded[doc_id] == library.decode(ids, skip_special_tokens=False)


def test_round_trip_digests(spark, sf001):
    row = bpe.token_round_trip(spark, sf001).orderBy("doc_id").first()
    text = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").first()["text"]
    codec = bpe.codec(bpe.tokenizer_path(None))
    assert row["ids_sha256"] == hashlib.sha256(codec.encode(text)).hexdigest()
    assert row["decoded_sha256"] == hashlib.sha256(codec.decode(codec.encode(text)).encode()).hexdigest()


def apply_merges(word, merges):
    parts = list(word)
    for left, right in merges:
        at = 0
        while at < len(parts) - 1:
            if parts[at] == left and parts[at + 1] == right:
                parts[at : at + 2] = [left + right]
            at += 1
    return parts


def test_automaton_equals_applying_merges():
    rng = random.Random(11)
    for _ in range(150):
        vocabulary, merges = {"a": 0, "b": 1, "c": 2}, []
        for _ in range(rng.randint(1, 14)):
            left, right = rng.choice(list(vocabulary)), rng.choice(list(vocabulary))
            if left + right not in vocabulary:
                vocabulary[left + right] = len(vocabulary)
                merges.append((left, right))
        automaton, label = bpe.MergeAutomaton(vocabulary, merges), {i: s for s, i in vocabulary.items()}
        for _ in range(60):
            word = "".join(rng.choice("abc") for _ in range(rng.randint(0, 12)))
            assert [label[i] for i in automaton.tokens(word)] == apply_merges(word, merges)


def test_unknown_symbol_is_an_error():
    with pytest.raises(ValueError):
        bpe.MergeAutomaton({"a": 0}, []).tokens("ab")


def longest_matches(word, pieces):
    count = 0
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in pieces), 0)
        if not size:
            return 1
        count, word = count + 1, word[size:]
    return count


def test_piece_counts_equal_longest_matches():
    rng = random.Random(2)
    for _ in range(200):
        pieces = {bytes(rng.choice(b"abcd") for _ in range(rng.randint(1, 5))) for _ in range(rng.randint(1, 9))}
        counter = wordpiece.PieceCounter(pieces)
        for _ in range(60):
            word = bytes(rng.choice(b"abcd") for _ in range(rng.randint(0, 9)))
            assert counter.count(word) == longest_matches(word, pieces)


def test_piece_counts_of_odd_texts(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    counts = dict(map(tuple, docs.select("doc_id", wordpiece.piece_count("text")).collect()))
    assert [counts[n] for n in range(3)] == [0, 0, 0]
    assert counts[len(ODD_TEXTS) - 1] % 30_000 == 0


def test_known_pieces_take_bounded_memory(monkeypatch):
    monkeypatch.setattr(bpe, "KEPT_BYTES", 50_000)
    known = bpe.KnownPieces(str.encode)
    for n in range(5_000):
        assert known[f"{n}"] == b"%d" % n
        assert known["x" * 999 + str(n)].endswith(b"x%d" % n)
        assert len(known) * known.ENTRY < bpe.KEPT_BYTES and all(len(piece) < 10 for piece in known)
    assert known["4999"] == b"4999"
