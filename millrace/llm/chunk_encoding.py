"""BPE encoding that reuses the encodings of passages shared by many documents.

A rolling hash over the bytes decides where a text is cut into chunks, so a passage that
occurs in several documents gives the same chunks in each, wherever it stands. A chunk is
encoded once and kept. Ids at the joins can differ from those of the whole text, so the
stretch around each join is encoded again, reaching out until it meets a place where the
encodings of both sides must agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrow_text import blocks, utf8
from millrace.llm.tokens import WordEncoder, token_bytes, word_encoder

ROLLING_BYTES = 16
MEAN_CHUNK = 1024
KEPT_BYTES = 48 << 20
# Every encoding breaks before a single space between two words.
AGREED = re.compile(r"(?<=\S) (?=\S)")
LAST_AGREED = re.compile(r"(?s:.*)(?<=\S)( )(?=\S)")


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Ends of content-defined chunks: after each character where the hash of the last
    ``ROLLING_BYTES`` bytes hits one value in ``MEAN_CHUNK``. Runs of one repeated pattern
    may give many short chunks or none."""
    if len(data) <= ROLLING_BYTES:
        return np.zeros(0, np.int64)
    rolling, factor = data.astype(np.uint32), 0x01000193
    step = 1
    while step < ROLLING_BYTES:
        rolling = rolling[:-step] * np.uint32(factor) + rolling[step:]
        factor = factor * factor % 2**32
        step *= 2
    rolling = (rolling * np.uint32(0x9E3779B1)) >> np.uint32(16)
    ends = np.flatnonzero(rolling % np.uint32(MEAN_CHUNK) == 0) + ROLLING_BYTES
    ends = ends[ends < len(data)]
    return ends[(data[ends] & 0xC0) != 0x80]


class ChunkStore(dict):
    """Encoded chunks by the hash of their bytes: the text before the first agreed break,
    the ids between the first and the last, and the text after the last. When it holds
    ``KEPT_BYTES`` it starts anew."""

    def __init__(self, encoder: WordEncoder):
        super().__init__()
        self.encoder, self.size, self.encoded = encoder, 0, 0

    def parts(self, chunk: bytes) -> tuple[str, bytes | None, str]:
        key = xxhash.xxh3_128_digest(chunk)
        if (found := self.get(key)) is not None:
            return found
        text = chunk.decode("utf-8")
        first, last = AGREED.search(text), LAST_AGREED.match(text)
        if first is None:
            found = (text, None, "")
        else:
            a, b = first.start(), last.start(1)
            found = (text[:a], self.encoder.encode(text[a:b]) if a < b else b"", text[b:])
        self.encoded += 1
        self.size += 200 + len(chunk) // 8 + len(found[1] or b"")
        if self.size > KEPT_BYTES:
            self.clear()
            self.size = 0
        self[key] = found
        return found

    def encode(self, chunks: Iterator[bytes]) -> bytes:
        """Ids of the text that the chunks make up."""
        out, join = [], []
        for chunk in chunks:
            head, ids, tail = self.parts(chunk)
            join.append(head)
            if ids is not None:
                out += [self.encoder.encode("".join(join)), ids]
                join = [tail]
        out.append(self.encoder.encode("".join(join)))
        return b"".join(out)


@lru_cache(maxsize=2)
def chunk_store(tokenizer: str) -> ChunkStore:
    """One store for all tasks of a Python worker."""
    return ChunkStore(word_encoder(tokenizer))


def encode_text(store: ChunkStore, data: np.ndarray) -> bytes:
    """Ids (32-bit little-endian) of a UTF-8 text."""
    text = data.tobytes()
    special = store.encoder.special
    if any(s.encode() in text for s in special):
        return store.encoder.plain(text.decode("utf-8"))
    ends = [0, *chunk_ends(data).tolist(), len(text)]
    return store.encode(text[a:b] for a, b in zip(ends, ends[1:]))


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text (null: empty) and decode the ids again.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can read. Returns
    the id, ``ids`` (32-bit little-endian, binary) and ``decoded`` (the text of those ids,
    UTF-8, binary), one row per input row; other columns are dropped. The ids are those that
    the tokenizer gives for the whole text without its template's special tokens; a special
    token's own string in a text counts as that token.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, pieces = chunk_store(tokenizer), token_bytes(tokenizer)
        for block in blocks(batches):
            data, offsets = utf8(block.column("text"))
            ids = [encode_text(store, data[a:b]) for a, b in zip(offsets, offsets[1:])]
            decoded = [b"".join(map(pieces.__getitem__, np.frombuffer(x, "<u4").tolist())) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                names=["id", "ids", "decoded"],
            )

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(encode, f"id {kind}, ids binary, decoded binary").withColumnRenamed("id", id_col)
