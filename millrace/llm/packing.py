"""Pack tokenized documents, in order, into training sequences of a fixed length.

Documents are joined in the order in which their partition holds them and the stream is
cut into windows. Cuts fall between documents or sentences; a dynamic programme over those
places minimises the padding plus a penalty for each document that a cut divides. A window
whose length is a power of two needs no padding.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrow_text import blocks
from millrace.llm.tokens import token_bytes, word_encoder

WINDOW = 1024
SEPARATOR = 0
# Penalties, in tokens of padding, for a cut after a sentence of a document that goes on,
# and for one inside a sentence.
SENTENCE_CUT = 4
INNER_CUT = 16
# A sentence over LONG_SENTENCE tokens may also be cut after every STEP of them.
LONG_SENTENCE = 128
STEP = 32
RUN_TOKENS = 1 << 18
FREE_LENGTHS = (512, 256, 128, 64)


@lru_cache(maxsize=2)
def sentence_tokens(path: str) -> tuple[np.ndarray, np.ndarray]:
    """Per token id: whether it can end a sentence, and whether it starts with white space."""
    tokens = token_bytes(path)
    ends = np.array([t.rstrip(b"\"')")[-1:] in (b".", b"!", b"?") or b"\n" in t for t in tokens])
    opens = np.array([t[:1].isspace() for t in tokens])
    return ends, opens


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a window may end, with their penalties; the stream's end is the last."""
    ends, opens = sentence_tokens(path)
    cost = np.full(len(ids) + 1, -1, np.int64)
    sentence = np.flatnonzero(ends[ids[:-1]] & opens[ids[1:]]) + 1
    solid = np.union1d(sentence, doc_ends)
    gaps = np.diff(solid, prepend=0)
    for end, gap in zip(solid[gaps > LONG_SENTENCE], gaps[gaps > LONG_SENTENCE]):
        cost[end - gap + STEP:end:STEP] = INNER_CUT
    cost[sentence] = SENTENCE_CUT
    cost[doc_ends] = 0
    places = np.flatnonzero(cost[1:] >= 0) + 1
    return places, cost[places]


def best_cuts(places: np.ndarray, costs: np.ndarray, window: int = WINDOW) -> list[int]:
    """Ends of the windows with the least padding and penalties together.

    ``places`` must be at most ``window`` apart. The padding of a window is linear in its
    start, so the best start within reach is the front of a queue that is kept monotone;
    each place enters and leaves it once.
    """
    index = np.full(int(places[-1]) + 1, -1)
    index[0], index[places] = 0, np.arange(1, len(places) + 1)
    unpadded: dict[int, list[int]] = {}
    for n in (window, *(n for n in FREE_LENGTHS if n < window)):
        reach = np.flatnonzero(places >= n)
        starts = index[places[reach] - n]
        for j, i in zip((reach[starts >= 0] + 1).tolist(), starts[starts >= 0].tolist()):
            unpadded.setdefault(j, []).append(i)
    total, back = [0], [0]
    queue = deque([(0, 0, 0)])  # start's total and position together, its number, its position
    for j, (end, cost) in enumerate(zip(places.tolist(), costs.tolist()), 1):
        while queue[0][2] < end - window:
            queue.popleft()
        key, start, _ = queue[0]
        least = key + window - end
        for i in unpadded.get(j, ()):
            if total[i] < least:
                least, start = total[i], i
        least += cost
        total.append(least)
        back.append(start)
        key = least + end
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j, end))
    out, j = [], len(places)
    while j:
        out.append(int(places[j - 1]))
        j = back[j]
    return out[::-1]


PIECES = pa.schema([
    ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
])


class Run:
    """Documents that wait to be cut: their ids, and of each the part not yet packed."""

    def __init__(self, first_sequence: int, path: str):
        self.sequence, self.path = first_sequence, path
        self.names, self.totals, self.starts = [], [], []
        self.parts: list[bytes] = []
        self.tokens = 0

    def add(self, name: pa.Scalar, ids: bytes) -> None:
        self.names.append(name)
        self.totals.append(len(ids) // 4)
        self.starts.append(0)
        self.parts.append(ids)
        self.tokens += len(ids) // 4

    def cut(self, id_type: pa.DataType, last: bool) -> pa.RecordBatch:
        """Pack what is held. Unless it is the last, the final two windows stay, as later
        documents may improve them."""
        joined = b"".join(self.parts)
        ids = np.frombuffer(joined, "<u4")
        sizes = np.array([len(p) // 4 for p in self.parts])
        doc_ends = np.cumsum(sizes)
        places, costs = cut_places(ids, doc_ends, self.path)
        ends = best_cuts(places, costs)
        ends = np.array(ends if last else ends[:-2])
        packed = int(ends[-1])
        stops = np.union1d(ends, doc_ends[doc_ends < packed])
        starts = np.concatenate([[0], stops[:-1]])
        doc = np.searchsorted(doc_ends, starts, side="right")
        window = np.searchsorted(ends, starts, side="right")
        window_starts = np.concatenate([[0], ends[:-1]])
        doc_starts = doc_ends - sizes - np.array(self.starts)
        offsets = pa.py_buffer(np.append(starts * 4, packed * 4).astype("<i4"))
        columns = [
            pa.array(self.names, id_type).take(pa.array(doc)),
            starts - doc_starts[doc], stops - starts, np.array(self.totals)[doc],
            self.sequence + window, starts - window_starts[window],
            pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, pa.py_buffer(joined)]),
        ]
        self.sequence += len(ends)
        rest = int(np.searchsorted(doc_ends, packed, side="right"))
        if rest < len(self.parts):
            used = packed - int(doc_ends[rest] - sizes[rest])
            self.parts[rest] = self.parts[rest][4 * used:]
            self.starts[rest] += used
        for held in (self.names, self.totals, self.starts, self.parts):
            del held[:rest]
        self.tokens -= packed
        schema = pa.schema([pa.field("id", id_type), *PIECES])
        return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns], schema=schema)


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents with their places in sequences of at most 1024 tokens.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can read. A
    document's tokens are those of its whole text (null: empty) and one separator; each of
    them lies in exactly one piece. Columns: the id, ``start`` (tokens of the document before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (of the piece in its sequence)
    and ``ids`` (32-bit little-endian). Other columns are dropped; rows with the same id or
    a null id are packed as separate documents; no rows give no pieces.

    Each partition is packed by itself in one pass, without a shuffle, and holds a bounded
    run of documents at a time. Sequence ids count up from a start of the partition's own.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    separator = SEPARATOR.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer).encode
        run, id_type = Run(TaskContext.get().partitionId() << 36, tokenizer), None
        for block in blocks(batches):
            id_type = block.schema.field("id").type
            for name, text in zip(block.column("id"), block.column("text").to_pylist()):
                run.add(name.as_py(), encode(text or "") + separator)
                if run.tokens >= RUN_TOKENS:
                    yield run.cut(id_type, last=False)
        if run.parts:
            yield run.cut(id_type, last=True)

    kind = source.schema["id"].dataType.simpleString()
    schema = f"id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return source.mapInArrow(pack, schema).withColumnRenamed("id", id_col)
