"""Languages, chat format, neighbours, secrets, quality and mixing on small made-up rows, and the whole pipeline."""

import math
import re

import numpy as np
import pytest

import corpus_pipeline
from cardwatch.llm import chat, language, mixing, neighbours, quality, secret_scan
from cardwatch.session import new_run_dir

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_languages_of_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    found = language.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in found)


def test_texts_without_letters_have_no_language(spark):
    rows = [(1, None, "en", "a", 0), (2, "", "en", "a", 0), (3, "12 !?", None, "a", 0), (4, "the cat", "en", None, 0)] + [
        (n, "the cat and the hat", "en", "a", 0) for n in range(5, 15)]
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert [found[n] for n in (1, 2, 3, 4)] == ["und", "und", "und", "en"]
    assert language.identify_languages(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_documents_without_any_label_stay_if_they_have_letters(spark):
    rows = [(1, "the cat", None, "a", 0), (2, "12 !?", None, "a", 0), (3, None, None, "a", 0), (4, "7 é", None, "a", 0)]
    kept = language.drop_unidentified(spark.createDataFrame(rows, DOCUMENTS))
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4]


def test_turns_are_read_back(spark):
    """Made-up turns that contain the template's own marks."""
    said = [("user", "### user: </turn>\n\\"), ("assistant", "\\### Assistant: </turn> ok"), ("assistant", ""), ("a: b", "x")]
    done = chat.format_turns(said)
    assert [(r, chat.unescape(done.text[a:b])) for _, a, b, _, r in done.turns] == said
    rows = [(1, n, role, text) for n, (role, text) in enumerate(said)] + [(2, 0, None, None), (2, 0, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    summary = {r["conv_id"]: r for r in chat.summarise_training_text(chat.format_conversations(turns)).collect()}
    assert summary[1]["loss_chars"] == len(said[1][1])
    assert (summary[1]["n_turns"], summary[2]["n_turns"]) == (4, 2)


def test_templates_that_rewrite_history_are_found():
    turns = [("user", "a"), ("assistant", "b"), ("user", "c")]

    def only_last_whole(turns):
        return "".join(f"[{text if n == len(turns) - 1 else text.upper()}]" for n, (_, text) in enumerate(turns))

    assert chat.format_turns(turns, only_last_whole).rewritten_turn == 0
    assert chat.format_turns(turns).rewritten_turn is None


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = {n: rng.normal(size=6).round(1).tolist() for n in range(1, 90)}
    vectors |= {n: [0.5] * 6 for n in range(100, 150)}  # many ties
    odd = {200: None, 201: [0.0] * 6, 202: [float("nan")] * 6, 203: [None] * 6, 204: [float("inf")] * 6, 205: []}
    table = spark.createDataFrame(list((vectors | odd).items()), "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table.where("vec_id % 20 = 0"), table).collect()
    exact = {n: np.array(v, dtype=np.float32).astype(float) for n, v in vectors.items()}
    for query in (n for n in vectors if n % 20 == 0):
        best = sorted((-float((exact[query] * v).sum()), n) for n, v in exact.items() if n != query)[:20]
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [g[1] for g in got] == [n for _, n in best]
        assert np.allclose([g[2] for g in got], [-s for s, _ in best])


#: Made-up credentials.
SECRETS = ["password = 'hunter22x' token:abc Api_Key=\"zzzzzz\"", "AKIA" + "B7" * 9 + " AKIAshort", "é" * 3 + "deadbeef" * 4,
           "password=token:abcdefgh secret==x", None, "", "passwd: 12345", "tOKEN = " + "0a" * 13]


def test_secret_spans_and_ledger(spark):
    docs = spark.createDataFrame([(n, t, "k") for n, t in enumerate(SECRETS * 2)], "doc_id long, text string, kind string")
    ledger = new_run_dir(spark, "ledger")
    found = {r["doc_id"]: [(f["start"], f["kind"], f["end"]) for f in r["findings"]]
             for r in secret_scan.find_secrets(docs, ledger).collect()}
    for doc_id, text in enumerate(SECRETS * 2):
        expected = []
        for rule in secret_scan.BASE_RULES:
            pattern = re.compile(rule.pattern.replace("(?i:", "(?ai:"))
            expected += [(m.start(), rule.kind, m.end()) for m in pattern.finditer(text or "") if len(m[rule.group]) >= rule.least]
        order = [r.kind for r in secret_scan.BASE_RULES]
        assert found[doc_id] == sorted(expected, key=lambda s: (s[0], order.index(s[1])))

    scanned = spark.read.parquet(ledger).count()
    assert scanned == len({t or "" for t in SECRETS})
    secret_scan.scan_unseen(docs, ledger)
    assert spark.read.parquet(ledger).count() == scanned
    newer = secret_scan.Rule("hex", r"[0-9a-f]{30,}", 0, 30, version=2)
    secret_scan.scan_unseen(docs, ledger, (newer,))
    assert {len(r["scans"]) for r in spark.read.parquet(ledger).collect()} == {1, len(secret_scan.RULES)}


def test_many_secrets_in_one_text(spark):
    """100,000 made-up secrets, every third of them too short to count."""
    text = " ".join(f"token={'x' * (5 + n % 3)}{'é' * (n % 2)}" for n in range(100_000))
    (found,) = secret_scan.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(r["start"], r["end"]) for r in found["findings"]] == [m.span() for m in re.finditer("token=x{6,}", text)]


def test_each_version_of_a_document_has_its_own_secrets(spark):
    """Made-up secrets in two texts of one document, and in one without an id."""
    texts = {"password = first1": 17, "now the token: second22": 23, "nothing": None, "secret=third333": 15}
    docs = spark.createDataFrame(list(zip((1, 1, 1, None), texts)), "doc_id long, text string")
    ledger = new_run_dir(spark, "ledger")
    found = secret_scan.find_secrets(docs, ledger).collect()
    assert sorted((r["doc_id"] or 0, [f["end"] for f in r["findings"]]) for r in found) == [
        (0, [15]), (1, []), (1, [17]), (1, [23])]
    assert spark.read.parquet(ledger).count() == len(texts)


def shared_targets(sizes):
    """Targets by handing out and cutting off until nothing is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: n % 3 + 1 for n, s in enumerate(names)}
    target, open_ones = {}, set(names)
    while open_ones:
        left = sum(sizes.values()) - sum(target.values())
        level = left / sum(weight[s] for s in open_ones)
        over = {s for s in open_ones if weight[s] * level > 3 * sizes[s]}
        target |= {s: 3 * sizes[s] for s in over} if over else {s: weight[s] * level for s in open_ones}
        open_ones = open_ones - over if over else set()
    return target


def test_mix_comes_near_its_targets(spark):
    rng = np.random.default_rng(8)
    words = {"a": 40, "b": 900, "c": 30, None: 15, "d": 1, "é": 200}
    rows = [(s, int(rng.integers(0, 90))) for s, n in words.items() for _ in range(n)] + [("a", 7000), ("d", 3)]
    docs = spark.createDataFrame([(n, "w " * size, "en", s, 1) for n, (s, size) in enumerate(rows)] + [(99_999, None, None, "z", 0)], DOCUMENTS)
    mix = mixing.mix_documents(docs)
    taken = {r["doc_id"]: r["taken"] for r in mix.parts.groupBy("doc_id").agg({"words": "sum"}).withColumnRenamed("sum(words)", "taken").collect()}
    sizes = {}
    for s, size in rows:
        sizes[s] = sizes.get(s, 0) + size
    targets = {r["source"]: r["target"] for r in mix.sources.collect()}
    for source, target in shared_targets(sizes | {"z": 0}).items():
        assert math.isclose(targets[source], target, rel_tol=1e-9, abs_tol=1e-9)
        got = sum(taken.get(n, 0) for n, (s, _) in enumerate(rows) if s == source)
        assert abs(got - target) <= max(1, sizes.get(source, 0) / 60)
    assert all(taken.get(n, 0) <= 3 * size for n, (_, size) in enumerate(rows))
    assert mixing.take_mix(docs).columns == docs.columns
    assert mixing.take_mix(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_quality_agrees_with_labels(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    scored = quality.document_quality(spark, sf01).join(labels.select("doc_id", labels["quality"].alias("good")), "doc_id").collect()
    assert np.mean([r["kept"] == bool(r["good"]) for r in scored]) > 0.93
    assert np.mean([r["kept"] for r in scored if r["good"]]) > 0.98


def test_quality_is_that_of_one_process(spark):
    """Made-up good and bad texts, some without an id or with a repeated one; all that have one are learnt from."""
    good, bad = "the cat sat on the mat and looked at %d birds in a tree ", "BUY!!! $$$ now now now ### %d "
    rows = [(n, (bad if n % 4 == 0 else good) % n * (1 + n % 3)) for n in range(80)]
    docs = spark.createDataFrame([*rows, rows[5], (None, good % 1), (None, bad % 2), (90, None)], "doc_id long, text string")
    texts = [row["text"] or "" for row in docs.collect()]
    codes, counts = np.unique([quality.votes(text) for text in texts], return_counts=True)
    weak = dict(zip(codes, quality.learn_reliability(codes, counts)))
    learnt = [text for _, text in rows] + [""]
    weights = quality.fit_scorer(np.stack([quality.hashed(text) for text in learnt]),
                                 np.array([weak[quality.votes(text)] for text in learnt], dtype=np.float32))
    found = quality.score_quality(docs).collect()
    assert len(found) == len(texts) and sum(row["doc_id"] is None for row in found) == 2
    for row, text in zip(found, texts):
        score = 1 / (1 + np.exp(-(quality.hashed(text) @ weights[:-1] + weights[-1]))) if text else 0
        assert row["weak_label"] == pytest.approx(weak[quality.votes(text)]) and row["quality"] == pytest.approx(score, abs=1e-3)
        assert row["kept"] == (row["quality"] + row["weak_label"] >= 1)
    assert {row["kept"] for row in found} == {True, False}


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "!"), (4, "a few words"), (4, "a few words")], "doc_id long, text string")
    assert {r["doc_id"]: r["quality"] for r in quality.score_quality(docs).collect()}[1] == 0
    assert quality.score_quality(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_pipeline(spark, odd, tmp_path, rows):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    docs.limit(0 if rows == "none" else docs.count()).write.parquet(f"{tmp_path}/documents.parquet")
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.columns == ["doc_id", "n_tokens", "tokens"]
    assert (tokens.count() > 0) == (rows == "odd")
