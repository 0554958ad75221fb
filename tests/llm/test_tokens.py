"""Packing and encoding against the tokenizer itself."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from millrace.llm import chunk_encoding, packing


def ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@pytest.fixture(scope="module")
def plain(tokenizer):
    library = Tokenizer.from_file(tokenizer)
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_tokenizers_own(odd_docs, tokenizer, plain):
    texts = sorted((r["text"] or "") for r in odd_docs.select("text").collect())
    coded = chunk_encoding.encode_documents(odd_docs, tokenizer).collect()
    assert sorted(ids(r["ids"]) for r in coded) == sorted(map(plain, texts))
    assert sorted(r["decoded"].decode() for r in coded) == texts


def test_joins_of_short_chunks_are_repaired(tokenizer, plain, monkeypatch):
    monkeypatch.setattr(chunk_encoding, "MEAN_CHUNK", 6)
    monkeypatch.setattr(chunk_encoding, "ROLLING_BYTES", 2)
    store, rng = chunk_encoding.ChunkStore(chunk_encoding.word_encoder(tokenizer)), random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices(" \n\ta'sb.1é\x1c\x85ll", k=rng.randint(0, 60)))
        assert ids(chunk_encoding.encode_text(store, np.frombuffer(text.encode(), np.uint8))) == plain(text)


def test_shared_passages_are_encoded_once(tokenizer):
    store = chunk_encoding.ChunkStore(chunk_encoding.word_encoder(tokenizer))
    rng = random.Random(5)
    passage = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(3000))
    for start in ("one", "another start", ""):
        chunk_encoding.encode_text(store, np.frombuffer((start + passage).encode(), np.uint8))
    assert store.encoded < 1.5 * len(passage) / chunk_encoding.MEAN_CHUNK + 6


def test_each_token_lies_in_one_piece(odd_docs, tokenizer, plain, monkeypatch):
    monkeypatch.setattr(packing, "RUN_TOKENS", 5000)
    pieces = packing.pack_documents(odd_docs, tokenizer).toPandas()
    windows = pieces.sort_values("offset").groupby("sequence_id")
    assert windows["length"].sum().max() <= packing.WINDOW
    for _, w in windows:
        assert w["offset"].tolist() == [0, *w["length"].cumsum().tolist()[:-1]]
    texts: dict = {}
    for r in odd_docs.collect():
        texts.setdefault(r["doc_id"], []).append(plain(r["text"]) + [packing.SEPARATOR])
    for name, some in texts.items():
        own = pieces[pieces["doc_id"].isna() if name is None else pieces["doc_id"] == name].sort_values(["start", "length"])
        got = [i for data in own["ids"] for i in ids(data)]
        assert len(got) == sum(map(len, some))
        if len(some) == 1:
            assert got == some[0] and set(own["doc_tokens"]) == {len(got)}


def padding(ends: list[int], costs: dict[int, int], window: int) -> int:
    free = {n for n in (window, *packing.FREE_LENGTHS) if n <= window}
    sizes = np.diff([0, *ends]).tolist()
    return sum(0 if n in free else window - n for n in sizes) + sum(costs[e] for e in ends)


def test_cuts_are_the_best_ones():
    rng = np.random.default_rng(2)
    for _ in range(40):
        places = np.cumsum(rng.integers(10, 70, 12))
        costs = rng.choice([0, 4, 16], 12)
        by_place = dict(zip(places.tolist(), costs.tolist()))
        best = None
        for chosen in range(1 << 11):
            ends = [int(p) for i, p in enumerate(places) if i == 11 or chosen >> i & 1]
            if max(np.diff([0, *ends])) <= 128:
                best = min(best or 1e9, padding(ends, by_place, 128)) if best != 0 else 0
        found = packing.best_cuts(places, costs, 128)
        assert padding([*found], by_place, 128) == best


def test_no_documents(no_docs, tokenizer):
    assert packing.pack_documents(no_docs, tokenizer).count() == 0
    assert chunk_encoding.encode_documents(no_docs, tokenizer).count() == 0
