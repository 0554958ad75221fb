"""Models: verdicts on text statistics, toxicity, language and text probability."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import context_mixing, language, outliers, toxicity

from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


@pytest.fixture(scope="module")
def labels(spark, sf001):
    return spark.read.parquet(f"{sf001}/labels.parquet")


def plain_counts(text: str) -> tuple:
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = collections.Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_ones(odd_docs):
    judged = outliers.judge_documents(odd_docs).join(odd_docs.select("doc_id", "text").distinct(), "doc_id")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for r in judged.collect():
        assert tuple(r[n] for n in names) == plain_counts(r["text"] or ""), r["doc_id"]
        failed = r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"]
        assert r["base_failed"] == failed and not (failed and r["kept"])
    assert outliers.judge_documents(odd_docs).count() == odd_docs.count()


def test_distances_equal_a_plain_robust_estimate(spark):
    """Centre and scatter of the closest three quarters, found step by step from the medians."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(301, 5)) @ rng.normal(size=(5, 5))
    x[:40] += 30
    rows = [("g", i % outliers.SHARES, [float(v) for v in row]) for i, row in enumerate(x)]
    models = outliers.robust_models(spark.createDataFrame(rows, "group string, share int, x array<double>"))
    found = np.array(models.first()["model"])
    rank = lambda values, share: np.sort(values, axis=0)[int(np.ceil(share * len(values))) - 1]
    centre, inverse = rank(x, 0.5), np.diag(1 / np.square(outliers.FLOORS))
    for _ in range(outliers.ROUNDS):
        distance = np.einsum("ni,ij,nj->n", x - centre, inverse, x - centre)
        core = x[distance <= rank(distance, outliers.CORE) + 1e-9]
        centre = core.mean(axis=0)
        inverse = np.linalg.inv(np.cov(core.T, bias=True) + np.diag(np.square(outliers.FLOORS)))
    assert np.allclose(found, [*centre, *(inverse[i, j] for i, j in outliers.PAIRS)], rtol=1e-6, atol=1e-9)
    assert np.abs(centre).max() < 5


def test_columns_with_names_of_the_models_are_kept(odd_docs):
    names = ["x", "group", "model", "row", "share", "limit"]
    named = odd_docs.select("*", *[F.lit(n).alias(n) for n in names])
    judged = outliers.judge_documents(named)
    assert judged.select(*names).distinct().collect() == [tuple(names)] and judged.count() == odd_docs.count()


def test_group_values_are_held_by_tasks_not_broadcast(spark):
    rows = spark.createDataFrame([("g", 1, 0.5)], "group string, share int, x double")
    joined = outliers.with_group_values(rows, spark.createDataFrame([("g", 2)], "group string, size int"), "group")
    assert joined.collect() == [("g", 1, 0.5, 2)]
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan


def test_rounds_of_the_estimate_are_not_one_plan(odd_docs):
    judged = outliers.judge_documents(odd_docs)
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.count("Exchange") <= 3


def test_junk_is_rejected_and_clean_text_kept(documents, labels):
    judged = outliers.judge_documents(documents).where("not base_failed").join(labels, "doc_id")
    share = {r["quality"]: r["share"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[1] > 0.99 and share[0] < 0.1


def test_junk_of_a_small_source_is_compared_with_its_language(spark):
    # Made-up texts: one source has a single document, which is junk.
    rng = random.Random(4)
    rows = [(i, prose(rng, rng.randint(30, 90)), "en", "large") for i in range(400)]
    rows.append((1000, " ".join(f"#$%&|<>*{i}" for i in range(60)), "en", "small"))
    judged = outliers.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    kept = {r["doc_id"]: r["kept"] for r in judged.collect()}
    assert not kept.pop(1000) and sum(kept.values()) > 0.9 * len(kept)


def test_an_insult_counts_for_more_beside_a_group(spark):
    # Made-up texts: only "blockhead" and "villagers" together are labelled.
    rng, rows = random.Random(2), []
    for i in range(1200):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words = [prose(rng, 15), *["Blockhead!"] * insult, *["villagers,"] * group]
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(insult and group)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scored = toxicity.score(docs, toxicity.train(docs.where("doc_id < 900"))).join(docs, "doc_id").where("doc_id >= 900")
    assert scored.where("(score >= 0.5) = (label = 1)").count() / scored.count() > 0.97


def test_copies_are_a_weight_not_rows(spark, monkeypatch):
    """With most rows alike, the training texts stay within their bound."""
    monkeypatch.setattr(toxicity, "MAX_TRAINING_TEXTS", 200)
    got = []
    monkeypatch.setattr(toxicity, "fit", lambda terms, labels, copies: got.append((len(terms), copies.max())))
    rows = [("the same text again", 0)] * 5000 + [(f"text {i}", i % 2) for i in range(2000)]
    for salt in range(8):
        toxicity.train(spark.createDataFrame([(f"{salt} {t}", y) for t, y in rows], "text string, label int"))
    assert all(100 < n < 300 for n, _ in got) and {most for _, most in got} <= {1, 5000}


def test_labels_of_their_own_table_meet_hashes_not_texts(spark, monkeypatch):
    """They give the same training rows as labels in a column, and no whole text is shuffled."""
    got = []
    monkeypatch.setattr(toxicity, "fit", lambda terms, labels, copies: got.append([*zip(map(bytes, terms), labels, copies)]))
    docs = spark.createDataFrame([(i, f"text {i % 70}" if i % 9 else None) for i in range(900)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2 if i % 5 else None) for i in range(0, 900, 3)], "doc_id long, label int")
    for most in (12_000, 30):
        monkeypatch.setattr(toxicity, "MAX_TRAINING_TEXTS", most)
        toxicity.train(docs, labels=labels)
        toxicity.train(docs.join(labels, "doc_id"))
        assert got[-2] == got[-1] and len(got[-1]) > 10
    plan = toxicity.text_labels(docs, "text", "label", labels, "doc_id")._jdf.queryExecution().executedPlan().toString()
    assert plan.index("xxhash64") > plan.index("Join")  # the join stands above


def test_score_is_the_sum_over_all_pairs():
    """Weights of the terms, and the product of the factors of every two of them."""
    rng = np.random.default_rng(3)
    weights, factors = rng.normal(size=30), rng.normal(size=(30, 4))
    rows = [rng.choice(30, n, replace=False) for n in (0, 1, 2, 9)]
    first = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
    found, _ = toxicity.margins(np.concatenate(rows).astype(int), first, weights, factors)
    plain = [weights[r].sum() + sum(factors[a] @ factors[b] for i, a in enumerate(r) for b in r[:i]) for r in rows]
    assert np.allclose(found, plain)


def test_held_out_toxicity(documents, labels):
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train(documents.join(labels.where(~held), "doc_id").withColumn("label", F.col("toxic")))
    scored = toxicity.score(documents, model).where(held).join(labels, "doc_id")
    assert scored.where("score >= 0.7 and toxic = 0").count() == 0
    assert scored.where("score >= 0.7").count() >= 0.4 * scored.where("toxic = 1").count()


def test_held_out_languages(documents, pieces, odd_docs):
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.train(documents.where(~held), pieces)
    found = language.identify(documents.where(held), model)
    assert found.where("lang = lang_pred").count() / found.count() > 0.95
    odd = language.identify(odd_docs, model)
    assert odd.columns[:-2] == odd_docs.columns and odd.count() == odd_docs.count()
    for r in odd.collect():
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in r["text"] or ""))
        assert 0 <= r["lang_score"] <= 1


def test_rare_languages_are_learned(spark, pieces, monkeypatch):
    monkeypatch.setattr(language, "MAX_TRAINING_TEXTS", 300)
    rng = random.Random(5)
    rows = [(prose(rng, 12), "common") for _ in range(5994)] + [(f"zyx wvu {i}", "rare") for i in range(6)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), pieces)
    assert model.languages == ["common", "rare"]
    assert math.isclose(model.prior[1], math.log(0.001))


def test_language_models_are_fitted_in_a_task(spark, pieces, monkeypatch):
    """The driver holds the model, not what fitting it takes."""
    monkeypatch.setattr(language.Lattice, "expected", None)  # tasks import the class anew
    model = language.train(spark.createDataFrame([("one two two", "en"), ("un deux", "fr")], "text string, lang string"), pieces)
    assert model.languages == ["en", "fr"] and len(model.known) == 4


def test_word_probability_sums_over_all_segmentations():
    some = [bytes([b]) for b in range(256)] + [b" a", b"ab", b" ab", b"bc"]
    model = language.fit([b"abc"], language.np.array([[1.0]]), ["x"], some)
    chance = {p: model.chances[i + 1, 0] for i, p in enumerate(some)}

    def total(text: bytes) -> float:
        return 1.0 if not text else sum(c * total(text[len(p):]) for p, c in chance.items() if text.startswith(p))

    for word in (b"abc", b"abab", b"cba"):
        data = language.np.frombuffer(word, language.np.uint8)
        lattice = language.Lattice(model.vocabulary, data, language.np.array([0]), language.np.array([len(word)]))
        assert math.isclose(lattice.logs(model.chances, 1)[0, 0], math.log(total(b" " + word)), rel_tol=1e-9)


def test_without_texts_no_language_is_known(odd_docs, no_docs, pieces):
    model = language.train(no_docs, pieces)
    assert language.identify(no_docs, model).count() == 0
    assert language.identify(odd_docs, model).where("lang_pred = 'und' and lang_score = 0").count() == odd_docs.count()


def test_copies_count_once_among_training_texts(spark, pieces, monkeypatch):
    """A language with one text copied many times still learns from its others."""
    monkeypatch.setattr(language, "MAX_TRAINING_TEXTS", 100)
    rng = random.Random(6)
    rows = [("always the same text", "a")] * 3000 + [(f"{prose(rng, 5)} zyx{i % 10}", "a") for i in range(150)] + [(f"{prose(rng, 5)} wvu{i % 10}", "b") for i in range(150)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), pieces)
    asked = spark.createDataFrame([(f"zyx{i} zyx{i + 1}",) for i in range(9)], "text string")
    assert {r["lang_pred"] for r in language.identify(asked, model).collect()} == {"a"}
    assert math.isclose(model.prior[1], math.log(150 / 3300))


def test_base_score_equals_plain_counts(odd_docs, monkeypatch):
    monkeypatch.setattr(context_mixing, "COMMON_WORDS", 5)
    rows = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    tokens = {r["doc_id"]: WORD.findall((r["text"] or "").translate(LOWER)) + [""] for r in rows.collect()}
    seen = collections.Counter(w for k, words in tokens.items() if k % 4 for w in words)
    n, v = sum(seen.values()), len(seen)
    for r in context_mixing.score_documents(rows, "doc_id % 4 <> 0").collect():
        words = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in seen for w in words), n)
        assert math.isclose(r["base_score"], sum(math.log10((seen[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words), rel_tol=1e-9)
        assert r["score"] < 0


def test_likely_text_scores_higher(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, 200)) for i in range(100)]
    words = rows[0][1].split()
    rows += [(1000, prose(rng, 60)), (1001, " ".join("".join(rng.choices("qxzjkvw", k=8)) for _ in range(60))), (1002, " ".join(words[:20] * 3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bits = {r["doc_id"]: r["bits_per_byte"] for r in context_mixing.score_documents(docs, "doc_id < 100").collect()}
    assert bits[1002] < bits[1000] < bits[1001]


def test_known_words_are_predicted_from_earlier_ones(spark):
    # Made-up texts: each word has one that always follows it.
    rng = random.Random(3)
    words = [prose(rng, 1)[:-1] + str(i) for i in range(40)]
    rows = [(i, " ".join(words[i % 40:] + words[:i % 40])) for i in range(200)]
    rows += [(1000, " ".join(words)), (1001, " ".join(rng.sample(words, 40)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in context_mixing.score_documents(docs, "doc_id < 200").collect()}
    assert found[1000]["n_known"] == found[1001]["n_known"] == 41
    assert found[1000]["bits_per_byte"] < 0.5 * found[1001]["bits_per_byte"]


def test_no_documents(no_docs):
    assert outliers.judge_documents(no_docs).count() == 0
    assert toxicity.score(no_docs, toxicity.train(no_docs.withColumn("label", F.lit(1)))).count() == 0
    assert context_mixing.score_documents(no_docs, "true").count() == 0
