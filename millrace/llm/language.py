"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a public vocabulary. The probability of
a word in a language is the sum over all ways to cut it into pieces, so a text's score does
not hang on one tokenization. Piece probabilities are fitted by expectation-maximisation.
"""

from __future__ import annotations

import base64
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from millrace.llm.arrow_text import Words, blocks, mix, utf8

PIECE_BYTES = 8
# Longer words are scored in stretches of this many bytes.
STRETCH = 32
SLOT_BITS = 22
# Texts that the model learns from, about; a language has at least LEAST_TEXTS of them, or
# all it has.
MAX_TRAINING_TEXTS = 1_500
LEAST_TEXTS = 200
ROUNDS = 3
FLOOR = 1e-9
# A text speaks for its language as if it had this many words, so that the score tells how
# clear the words are and not how many.
WEIGHED_WORDS = 20
# Words whose segmentations are held at a time.
LATTICE_WORDS = 5_000
UNKNOWN = "und"
COUNTED = pa.schema([("lang", pa.string()), ("word", pa.binary()), ("n", pa.int64())])


def read_pieces(path: str) -> list[bytes]:
    """Pieces of up to eight bytes from a file of base64 pieces with their ranks; all single
    bytes are among them."""
    with open(path, "rb") as lines:
        pieces = [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
    single = [bytes([b]) for b in range(256)]
    return list(dict.fromkeys(single + [p for p in pieces if len(p) <= PIECE_BYTES]))


class Vocabulary:
    """Finds the numbers of pieces, from 1; 0 means none. Of two pieces in one slot of the
    table the first counts, which concerns about one in a hundred."""

    def __init__(self, pieces: list[bytes]):
        self.keys = np.array([0] + [int.from_bytes(p, "little") for p in pieces], np.uint64)
        self.sizes = np.array([0] + [len(p) for p in pieces], np.uint8)
        self.slots = np.zeros(1 << SLOT_BITS, np.int32)
        numbers = np.arange(len(self.keys) - 1, 0, -1)
        self.slots[self.slot(self.keys[numbers], self.sizes[numbers])] = numbers

    @staticmethod
    def slot(keys: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return (mix(keys ^ np.uint64(0x5851F42D4C957F2D) * np.asarray(sizes, np.uint64)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def find(self, keys: np.ndarray, size: int) -> np.ndarray:
        found = self.slots[self.slot(keys, size)]
        return np.where((self.keys[found] == keys) & (self.sizes[found] == size), found, 0)


class Lattice:
    """All segmentations of some words, each preceded by a space. ``steps`` holds the pieces
    by their place in the word: node before, node after and number of the piece."""

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, start: np.ndarray, end: np.ndarray):
        size = end - start + 1
        begin = np.cumsum(size) - size
        text = np.zeros(int(size.sum()) + PIECE_BYTES, np.uint8)
        text[:-PIECE_BYTES] = data[np.arange(size.sum()) + np.repeat(start - 1 - begin, size)]
        text[begin] = 0x20
        eight = np.ndarray((len(text) - PIECE_BYTES + 1,), "<u8", text, strides=(1,))

        stretches = -(-size // STRETCH)
        self.word = np.repeat(np.arange(len(size)), stretches)
        part = np.arange(len(self.word)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        begin = begin[self.word] + part * STRETCH
        size = np.minimum(size[self.word] - part * STRETCH, STRETCH)
        self.first = begin + np.arange(len(begin))  # one node more than bytes for each
        self.last = self.first + size
        self.nodes = int(self.last[-1]) + 1 if len(size) else 0
        self.steps = []
        for k in range(int(size.max(initial=0))):
            on = np.flatnonzero(size > k)
            here, left, node = eight[begin[on] + k], size[on] - k, self.first[on] + k
            found = []
            for n in range(1, PIECE_BYTES + 1):
                fits = left >= n
                piece = vocabulary.find(here[fits] & np.uint64(2 ** (8 * n) - 1), n)
                known = piece > 0
                found.append((node[fits][known], node[fits][known] + n, piece[known]))
            self.steps.append(tuple(np.concatenate(x) for x in zip(*found)))

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Per node and language, the chance of all that comes before."""
        out = np.zeros((self.nodes, chances.shape[1]))
        out[self.first] = 1
        for before, after, piece in self.steps:
            out[after] += out[before] * chances[piece]
        return out

    def logs(self, chances: np.ndarray, words: int) -> np.ndarray:
        """Per word and language, the logarithm of its probability."""
        out = np.zeros((words, chances.shape[1]))
        np.add.at(out, self.word, np.log(self.forward(chances)[self.last]))
        return out

    def expected(self, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is used in the words, given how often those occur."""
        ahead = self.forward(chances)
        behind = np.zeros_like(ahead)
        behind[self.last] = counts[self.word] / ahead[self.last]
        out = np.zeros_like(chances)
        for before, after, piece in reversed(self.steps):
            flow = behind[after] * chances[piece]
            for c in range(chances.shape[1]):
                out[:, c] += np.bincount(piece, flow[:, c] * ahead[before, c], len(out))
            # Pieces that leave one node end at different nodes, so they add up here.
            order = np.argsort(before, kind="stable")
            nodes, at = np.unique(before[order], return_index=True)
            behind[nodes] += np.add.reduceat(flow[order], at) if len(at) else 0
        return out


@dataclass
class Model:
    languages: list[str]
    vocabulary: Vocabulary
    chances: np.ndarray
    prior: np.ndarray
    # Hashes of the words learned from, ascending, and their logarithms per language.
    known: np.ndarray
    known_logs: np.ndarray

    def word_logs(self, words: Words, one: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Logarithms of the words numbered ``one``, which have these hashes."""
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        out = self.known_logs[at]
        new = np.flatnonzero(self.known[at] != hashes)
        for some in np.split(new, range(LATTICE_WORDS, len(new), LATTICE_WORDS)):
            if len(some):
                lattice = Lattice(self.vocabulary, words.data, words.start[one[some]], words.end[one[some]])
                out[some] = lattice.logs(self.chances, len(some))
        return out

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language of each text, and how likely it is."""
        words = Words(data, offsets, lower=True)
        hashes, one, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        logs = self.word_logs(words, one, hashes)
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        n = np.diff(words.first)
        full = np.flatnonzero(n)
        if len(full):
            total[full] = np.add.reduceat(logs[which], words.first[full])
        total = total * np.minimum(1, WEIGHED_WORDS / np.maximum(n, 1))[:, None] + self.prior
        share = np.exp(total - total.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        return share.argmax(axis=1), share.max(axis=1)


def fit(words: list[bytes], counts: np.ndarray, languages: list[str], pieces: list[bytes]) -> Model:
    """Fit to words (lower-cased) with their counts in each language."""
    vocabulary = Vocabulary(pieces)
    if not languages:
        return Model([], vocabulary, np.zeros((len(pieces) + 1, 0)), np.zeros(0), np.zeros(0, np.uint64), np.zeros((0, 0)))
    data = np.frombuffer(b" ".join(words), np.uint8)
    spans = Words(data, np.array([0, len(data)]))
    parts = [slice(a, a + LATTICE_WORDS) for a in range(0, len(words), LATTICE_WORDS)]
    lattice = lambda part: Lattice(vocabulary, data, spans.start[part], spans.end[part])
    chances = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
    for _ in range(ROUNDS):
        used = sum(lattice(part).expected(chances, counts[part]) for part in parts)
        chances = used / used.sum(axis=0) + FLOOR
    total = counts.sum(axis=0)
    hashes = spans.hashes()
    order = np.argsort(hashes)
    logs = np.concatenate([lattice(part).logs(chances, len(counts[part])) for part in parts])
    return Model(languages, vocabulary, chances, np.log(total / total.sum()), hashes[order], logs[order])


def train(texts: DataFrame, vocabulary: str, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Fit on texts whose language is known. ``vocabulary`` is the path of a piece file. Of
    more than ``MAX_TRAINING_TEXTS`` different ones, those with the least hashes are used, once
    each, chosen for each language so that none is left out. One task fits the model to their
    distinct words with counts, and only the model reaches the driver. How common a language is follows from all texts. Without texts the model
    knows no language."""
    known = texts.where(F.col(lang_col).isNotNull()).select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    least = F.min(F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), place))
    sizes = known.groupBy("lang").agg(F.count("*").alias("texts"), F.approx_count_distinct(place).alias("different"), least.alias("least")).dropna().collect()
    total, different = (sum(r[c] for r in sizes) for c in ("texts", "different"))
    if different > MAX_TRAINING_TEXTS:
        share = lambda n: min(1, max(MAX_TRAINING_TEXTS / different, LEAST_TEXTS / n))
        limits = [(r["lang"], max(r["least"], int(share(r["different"]) * (1 << 30)))) for r in sizes]
        limits = texts.sparkSession.createDataFrame(limits, "lang string, most long")
        known = known.join(F.broadcast(limits), "lang").where(place <= F.col("most")).select("text", "lang").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = Words(*utf8(block.column("text")), lower=True)
            lang = block.column("lang").dictionary_encode()
            key = mix(words.hashes() ^ lang.indices.to_numpy()[words.row].astype(np.uint64))
            _, one, n = np.unique(key, return_index=True, return_counts=True)
            columns = [lang.take(pa.array(words.row[one])).cast(pa.string()), pa.array([words.text(i) for i in one], pa.binary()), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "n"])

    pieces = read_pieces(vocabulary)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, schema=COUNTED).to_pandas()
        if len(rows):
            table = rows.pivot(index="word", columns="lang", values="n").fillna(0).sort_index()
            model = fit(list(table.index), table.to_numpy(float), list(table.columns), pieces)
            learned = pickle.dumps((model.languages, model.chances, model.known, model.known_logs))
            yield pa.RecordBatch.from_arrays([pa.array([learned], pa.binary())], names=["model"])

    counted = known.mapInArrow(count, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    found = counted.repartition(1).mapInArrow(learn, "model binary").collect()
    if not found:
        return fit([], np.zeros((0, 0)), [], pieces)
    languages, chances, hashes, logs = pickle.loads(found[0]["model"])
    number = {r["lang"]: r["texts"] for r in sizes}
    return Model(languages, Vocabulary(pieces), chances, np.log([number[lang] / total for lang in languages]), hashes, logs)


def identify(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The input with ``lang_pred`` and ``lang_score`` (0 to 1), which replace columns of the
    same names. Null texts and those without a letter get ``und`` and 0, and so do all texts
    if the model knows no language."""
    kept = docs.select(*(c for c in docs.columns if c not in ("lang_pred", "lang_score")))
    if not model.languages:
        return kept.withColumns({"lang_pred": F.lit(UNKNOWN), "lang_score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([*kept.schema.fields, StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(shared.value.languages, pa.string())
        for batch in batches:
            for block in blocks(batch_with_text(batch, text_col)):
                best, score = shared.value.predict(*utf8(block.column("text")))
                yield pa.RecordBatch.from_arrays([*block.columns[:-1], names.take(pa.array(best)), pa.array(score)], names=schema.names)

    lettered = F.coalesce(F.col(text_col).cast("string").rlike(r"\p{L}"), F.lit(False))
    found = kept.mapInArrow(predict, schema)
    return found.select(
        *kept.columns, F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(lettered, F.col("lang_score")).otherwise(0.0).alias("lang_score"))


def batch_with_text(batch: pa.RecordBatch, text_col: str) -> Iterator[pa.RecordBatch]:
    """The batch with its texts once more, as the last column, under the name ``text``."""
    columns = [*batch.columns, batch.column(text_col).cast(pa.string())]
    yield pa.RecordBatch.from_arrays(columns, names=[*(f"_{i}" for i in range(batch.num_columns)), "text"])
