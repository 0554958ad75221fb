"""The mixing model bit by bit, and against word counts on texts it hasn't seen."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.llm import context_mixing as cm
from millrace.llm.arrow_text import Words, mix, utf8


@pytest.fixture(scope="module")
def model(odd_texts) -> tuple:
    """A model of some odd texts, and the texts as it reads them."""
    words = Words(*utf8(pa.array(odd_texts * 3)), lower=True)
    hashes, counts = np.unique(np.append(words.hashes(), np.zeros(60, np.uint64)), return_counts=True)
    often = counts > 3
    code = cm.Code.of(hashes[often], np.append(counts[often], counts[~often].sum()))
    stream = cm.Stream(words, code)
    table, mixer = np.zeros(1 << 16, np.uint32), cm.Mixer.new()
    cm.remember(table, stream)
    mixer.learn(cm.Bits(stream, code, table))
    return cm.Model(code, table, mixer, mixer.corrected(), np.zeros(0)), stream


def test_codes_are_those_of_the_counts():
    counts = np.array([50, 1, 7, 7, 20, 3])
    code = cm.Code.of(np.arange(1, 6, dtype=np.uint64), counts)
    texts = [f"{int(b):052b}"[:n] for b, n in zip(code.bits, code.length)]
    assert not any(a != b and b.startswith(a) for a in texts for b in texts)
    assert np.allclose(10.0 ** code.rest[code.start[:-1]], counts / counts.sum(), rtol=0.01)
    assert sum(code.length * counts) == 4 + 11 + 18 + 38 + 88  # the weight of each joined group


def test_score_equals_a_loop_over_bits(model):
    model, stream = model
    code, found = model.code, model.logs(stream)
    bits = [f"{int(b):052b}"[:n] for b, n in zip(code.bits, code.length)]
    for row in range(len(stream.first) - 1):
        own = range(stream.first[row], stream.first[row + 1])
        if len(own) > 1000:
            continue
        last, tries, hits = {}, 0, 0
        for place, i in enumerate(own):
            before = [int(stream.hashes[i - k]) if place >= k else 0 for k in (1, 2, 3)]
            context, expected = np.uint64(0), []
            for k, name in enumerate(before, 1):
                context = mix(np.array([int(context) ^ name], np.uint64))[0]
                if k in cm.ORDERS:
                    record = int(model.table[int(context) >> 48])
                    known = record >> 27 == int(context) & 0x1F
                    expected.append((record >> 8 & 0x7FFFF, int(cm.level(np.array(record >> 4 & 15), np.array(record & 15))) * known))
            guess = last.get(tuple(before))
            expected.append((guess[0], int(cm.level(np.array(hits + 1), np.array(tries - hits)))) if guess else (0, 0))
            if guess:
                tries, hits = tries + 1, hits + (guess[1] == stream.hashes[i])
            last[tuple(before)] = stream.code[i], stream.hashes[i]
            total, word = 0.0, bits[stream.code[i]]
            for j in range(len(word)):
                odds, gate, inputs = float(code.odds[code.start[stream.code[i]] + j]), 0, []
                for other, sure in expected:
                    sure = sure if bits[other][:j] == word[:j] else 0
                    inputs.append((1 if bits[other][j] == word[j] else -1) if sure else 0)
                    gate = gate * 8 + sure
                chance = 1 / (1 + math.exp(-odds))
                if gate:
                    margin = float(np.dot(model.mixer.weights[gate], [odds, *inputs]))
                    chance = (1 / (1 + math.exp(-margin)) + model.corrected[gate, int(cm.step_of(np.array(margin)))]) / 2
                total += math.log10(chance)
            assert math.isclose(total, found[i], rel_tol=1e-3, abs_tol=1e-3), (row, place)


def test_both_values_of_a_bit_share_its_probability(model):
    corrected = model[0].corrected
    assert np.allclose(corrected + corrected[:, ::-1], 1, atol=1e-5)


def test_unseen_texts_are_likelier_than_by_word_counts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    training = "crc32(cast(doc_id as string)) % 10 <> 0"
    unseen = cm.score_documents(docs, training).where(~F.expr(training))
    model, base = unseen.agg(F.sum("score"), F.sum("base_score")).first()
    assert model > 0.9 * base


def test_tasks_may_hold_no_words_or_no_rare_ones(spark):
    rows = [(i, text) for text in ("", "the same words", "the same words new%d") for i in range(4)]
    docs = spark.createDataFrame([(i, t % i if "%" in t else t) for i, t in rows], "doc_id long, text string").repartition(12, "text")
    found = cm.score_documents(docs, "text not like '%new%'").collect()
    assert len(found) == 12 and all(r["score"] <= 0 and r["base_score"] < 0 for r in found)
