"""Small tables of odd documents, made up for these tests."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text2 string, id string, fingerprint string, word string"


def prose(rng: random.Random, words: int) -> str:
    parts = ["the", "of", "tion", "and", "er", "ing", "ha", "st", "le", "é"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words)) + "."


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Nulls, empty and blank texts, copies, unusual spaces and characters, one long text."""
    rng = random.Random(7)
    base = [prose(rng, n) for n in (3, 12, 40, 300)]
    return [
        None, "", " ", "\n\n", "a", "  two  spaces   and\ttabs \n \n end ", *base, *base, base[3] + " more", base[3].upper(),
        "no-break space   \x1c sep \x85 ½ x² 漢字 🙂🙂", "<|endoftext|> in <|endoftext|>the text", "x" * 5000, prose(rng, 20_000),
        "don't we'll\n'tis '' 's", "\n".join([base[1]] * 6), "Word " * 60, "%%% $$$ ### *** " * 20,
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """One row per text, two repeated rows, a null id, nulls elsewhere, and columns whose
    names the operators use themselves."""
    rows = [(i, t, ["en", "fr", None][i % 3], f"s{i % 2}" if i % 5 else None, None if t is None else len(t), "x", "y", "z", "w") for i, t in enumerate(odd_texts)]
    rows += [rows[8], rows[8], (None, "a text without an id", "en", "s1", 20, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
