"""Score texts by the bits that a context-mixing model needs for them.

A text is read as its lower-cased words and one empty word as its end. Every word has a prefix
code, short for frequent words, whose bits are predicted one after another:

- How often the words occur in the whole corpus gives the odds of each bit by itself.
- Three predictors expect a certain word, and so its bits up to the first that differs: the word
  that most often followed the same two words, or the same three, in the corpus, both found by
  a hash of those words; and the word that followed the same three earlier in the text.

A logistic mixer adds up their log odds. A gate picks its weights by how reliable each predictor
has been; they are learned online, and a last table corrects the odds where they have been wrong.
Bits that no predictor speaks for keep the odds of the words' counts.

Words without a code of their own share one. It is followed by the word's share of such words,
or by its letters if the corpus lacks it, so all texts together have a probability of at most one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrow_text import Words, blocks, mix, utf8
from millrace.session import written

# Words before the present one by which the corpus predicts it.
ORDERS = (2, 3)
# Contexts that are remembered: more for a larger corpus, up to 2^24, which are 64 MB in every
# worker. Beyond, those seen more often stay.
SLOT_BITS = range(22, 25)
TOKENS_PER_SLOT = 16
# Words with a code of their own; the others are looked up by a join.
COMMON_WORDS = 400_000
WORD_BITS, CHECK_BITS, COUNT_BITS = 19, 5, 4  # of a 32-bit record
KEY_BITS = WORD_BITS + CHECK_BITS
MAX_COUNT = (1 << COUNT_BITS) - 1
# Partitions of the input, at most, whose contexts one table remembers. Each is shuffled whole.
SHARED_PARTITIONS = 32
CHUNK_SLOTS = 1 << 16
# One text in so many teaches the mixer, with the contexts of the others.
LESSONS = 8
LEVELS = 8  # of reliability; 0 for a predictor that is silent
INPUTS = 2 + len(ORDERS)
GATES = LEVELS ** (INPUTS - 1)
STEPS = 64
RATE = 0.3
BATCH_BITS = 1 << 13
LETTER_ROWS = 1 << 12
# Texts that are read at a time; every word takes some hundred bytes of working arrays.
BLOCK_BYTES = 1 << 19


def low(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


@dataclass
class Code:
    """Prefix codes. ``hashes`` are those of the words, ascending; the code after the last is
    for all other words. ``bits`` are aligned to the left of 52. By bit, from the word's
    ``start``: ``odds``, the log odds by the counts that it is what it is, and ``rest``, the
    log10 probability by the counts of this and the word's later bits."""

    hashes: np.ndarray
    bits: np.ndarray
    length: np.ndarray
    start: np.ndarray
    odds: np.ndarray
    rest: np.ndarray = None

    def __post_init__(self):
        after = np.cumsum(log_share(self.odds[::-1].astype(float)))[::-1]
        self.rest = (after - np.append(np.repeat(after[self.start[1:]], self.length), after[-1])).astype(np.float32)

    def __reduce__(self):
        return Code, (self.hashes, self.bits, self.length, self.start, self.odds)

    @staticmethod
    def of(hashes: np.ndarray, counts: np.ndarray) -> Code:
        """Join the two rarest words or groups of words until one is left."""
        n = len(counts)
        parent, side, weight = np.zeros(2 * n, np.int64), np.zeros(2 * n, np.uint64), np.append(counts, np.zeros(n))
        heap = list(zip(counts.tolist(), range(n)))
        heapq.heapify(heap)
        for group in range(n, 2 * n - 1):
            a, first = heapq.heappop(heap)
            b, second = heap[0]
            parent[first] = parent[second] = group
            side[second], weight[group] = 1, a + b
            heapq.heapreplace(heap, (a + b, group))
        bits, length, steps = np.zeros(n, np.uint64), np.zeros(n, np.int64), []
        word, at = np.arange(n), np.arange(n)
        while len(word := word[at != 2 * n - 2]):
            at = at[at != 2 * n - 2]
            bits[word] |= side[at] << length[word].astype(np.uint64)
            length[word] += 1
            steps.append((word, np.log(weight[at] / (weight[parent[at]] - weight[at]))))
            at = parent[at]
        start = np.concatenate([[0], np.cumsum(length)])
        odds = np.zeros(start[-1] + 1, np.float16)
        for k, (word, found) in enumerate(steps):
            odds[start[word + 1] - 1 - k] = found
        return Code(hashes, bits << (np.uint64(52) - length.astype(np.uint64)), length.astype(np.int8), start, odds)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.hashes, hashes)
        return np.where(np.append(self.hashes, np.uint64(0))[at] == hashes, at, len(self.hashes))

    def agreed(self, word: np.ndarray, expected: np.ndarray) -> np.ndarray:
        """How many first bits two words have in common."""
        differ = (self.bits[word] ^ self.bits[expected]).astype(np.float64)
        return np.where(differ > 0, 52 - np.frexp(differ)[1], self.length[word])


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -20, 20)))


def log_share(odds: np.ndarray) -> np.ndarray:
    return -np.log10(1 + np.exp(-odds))


class Stream:
    """The texts of a block as the model reads them. By word, with an empty one at the end of
    each text: ``row``, ``hashes``, ``code`` (its number) and ``contexts``, hashes of the words
    before it. ``first`` is the index of each row's first word (rows + 1 entries)."""

    def __init__(self, words: Words, code: Code):
        ends = words.first[1:]
        self.first = words.first + np.arange(len(words.first))
        self.row = np.repeat(np.arange(len(ends)), np.diff(self.first))
        self.hashes = np.insert(words.hashes(), ends, 0)
        self.code = code.numbers(self.hashes)
        place = np.arange(len(self.row)) - self.first[self.row]
        context, self.contexts = np.zeros(len(self.row), np.uint64), []
        for k in range(1, max(ORDERS) + 1):
            context = mix(context ^ np.where(place >= k, np.roll(self.hashes, k), np.uint64(0)))
            if k in ORDERS:
                self.contexts.append(context)


def place_of(contexts: np.ndarray, slot_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each context, and bits that tell it from most others in that slot."""
    return contexts >> np.uint64(64 - slot_bits), contexts & low(CHECK_BITS)


def remember(table: np.ndarray, stream: Stream) -> None:
    """Add what followed each context to ``table``: for each slot, from the highest bits, the
    context's check, the word that it expects, and how often that was right and wrong."""
    slot_bits, found = len(table).bit_length() - 1, []
    for contexts in stream.contexts:
        slot, check = place_of(contexts, slot_bits)
        found.append(slot << np.uint64(KEY_BITS) | check << np.uint64(WORD_BITS) | stream.code.astype(np.uint64))
    found, hits = np.unique(np.concatenate(found), return_counts=True)
    slot, begin = np.unique(found >> np.uint64(KEY_BITS), return_index=True)
    if len(found):
        best = np.maximum.reduceat(np.minimum(hits, MAX_COUNT).astype(np.uint64) << np.uint64(KEY_BITS) | found & low(KEY_BITS), begin)
        hits, every = (best >> np.uint64(KEY_BITS)).astype(np.int64), np.add.reduceat(hits, begin)
        merge(table, slot.astype(np.int64), best & low(KEY_BITS), hits, every - hits)


def parts(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key (check and word), hits and misses."""
    records = records.astype(np.uint64)
    return records >> np.uint64(2 * COUNT_BITS), (records >> np.uint64(COUNT_BITS) & low(COUNT_BITS)).astype(np.int64), (records & low(COUNT_BITS)).astype(np.int64)


def merge(table: np.ndarray, slot: np.ndarray, key: np.ndarray, hits: np.ndarray, misses: np.ndarray) -> None:
    """Add records, one for each slot. Of two words the one seen more often stays, and counts
    the other as a miss. Of two contexts the one seen more often stays, but counts for less."""
    old, right, wrong = parts(table[slot])
    same, one = old == key, (old ^ key) >> np.uint64(WORD_BITS) == 0
    wins = hits > right
    new_right = np.where(same, right + hits, np.where(wins, hits, np.where(one, right, right - hits)))
    new_wrong = np.where(one, wrong + misses + np.where(same, 0, np.minimum(right, hits)), np.where(wins, misses, wrong))
    over = np.maximum(np.maximum(new_right, new_wrong) / MAX_COUNT, 1)
    counts = (new_right / over).astype(np.uint64) << np.uint64(COUNT_BITS) | (new_wrong / over).astype(np.uint64)
    table[slot] = np.where(same | wins, key, old) << np.uint64(2 * COUNT_BITS) | counts


def level(hits: np.ndarray, misses: np.ndarray) -> np.ndarray:
    """How reliable a predictor is: 1 to 3 if it was never wrong, 4 to 7 by its share of hits."""
    share = hits / np.maximum(hits + misses, 1)
    never = 1 + (hits > 1) + (hits > 3)
    return np.where(hits > 0, np.where(misses == 0, never, 7 - (share > 0.12) - (share > 0.35) - (share > 0.7)), 0)


def echoes(stream: Stream) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the one that followed the same three words when they last occurred in its
    text, and how reliable such guesses are by then."""
    context = mix(stream.contexts[-1] ^ stream.row.astype(np.uint64))
    order = np.argsort(context, kind="stable")
    again = np.flatnonzero(context[order][1:] == context[order][:-1])
    guess, right = np.full(len(context), -1), np.zeros(len(context), bool)
    guess[order[again + 1]] = stream.code[order[again]]
    right[order[again + 1]] = stream.hashes[order[again + 1]] == stream.hashes[order[again]]
    tries, hits = (np.concatenate([[0], np.cumsum(x)]) for x in (guess >= 0, right))
    tries, hits = (x[:-1] - x[stream.first[stream.row]] for x in (tries, hits))
    return np.maximum(guess, 0), np.where(guess >= 0, level(hits + 1, tries - hits), 0)


class Bits:
    """The bits that a predictor speaks for: the ``word`` each is of, its ``gate``, and its log
    odds by each ``inputs``. ``reach`` is how many there are of each word."""

    def __init__(self, stream: Stream, code: Code, table: np.ndarray):
        expected = []
        for contexts in stream.contexts:
            slot, check = place_of(contexts, len(table).bit_length() - 1)
            key, hits, misses = parts(table[slot.astype(np.int64)])
            known = key >> np.uint64(WORD_BITS) == check
            expected.append(((key & low(WORD_BITS)).astype(np.int64), np.where(known, level(hits, misses), 0)))
        expected.append(echoes(stream))
        agreed = [code.agreed(stream.code, word) for word, _ in expected]
        self.reach = np.zeros(len(stream.code), np.int64)
        for right, (_, sure) in zip(agreed, expected):
            self.reach = np.maximum(self.reach, np.where(sure > 0, np.minimum(right + 1, code.length[stream.code]), 0))
        self.word = np.repeat(np.arange(len(self.reach)), self.reach)
        at = np.arange(len(self.word)) - np.repeat(np.cumsum(self.reach) - self.reach, self.reach)
        self.inputs, self.gate = [code.odds[code.start[stream.code[self.word]] + at].astype(np.float32)], np.zeros(len(at), np.int64)
        for right, (_, sure) in zip(agreed, expected):
            right, sure = right[self.word], sure[self.word]
            sure = np.where(at <= right, sure, 0)
            self.inputs.append(np.where(sure > 0, np.where(at < right, 1, -1), 0).astype(np.float32))
            self.gate = self.gate * LEVELS + sure


def step_of(margin: np.ndarray) -> np.ndarray:
    """Place of log odds in the table of corrections; that of the opposite odds mirrors it."""
    return np.clip((margin + 12) * (STEPS / 24), 0, STEPS - 1).astype(np.int64)


@dataclass
class Mixer:
    """All odds are those of the bit that is there, so right predictions have positive ones."""

    weights: np.ndarray  # by gate and input
    slopes: np.ndarray  # squares of past gradients
    seen: np.ndarray  # bits by gate and step of their log odds

    @staticmethod
    def new() -> Mixer:
        return Mixer(np.ones((GATES, INPUTS), np.float32), np.full((GATES, INPUTS), 1e-3, np.float32), np.zeros((GATES, STEPS), np.float32))

    def learn(self, bits: Bits) -> None:
        """One online step for each few thousand bits."""
        for a in range(0, len(bits.gate), BATCH_BITS):
            gate, inputs = bits.gate[a:a + BATCH_BITS], [x[a:a + BATCH_BITS] for x in bits.inputs]
            margin = self.margin(gate, inputs)
            error = 1 - squash(margin)
            norm = np.sqrt(np.bincount(gate, minlength=GATES) + 1)
            for i, x in enumerate(inputs):
                slope = np.bincount(gate, error * x, GATES) / norm
                self.slopes[:, i] += np.square(slope)
                self.weights[:, i] += RATE * slope / np.sqrt(self.slopes[:, i])
            np.add.at(self.seen.reshape(-1), gate * STEPS + step_of(margin), np.float32(1))

    def margin(self, gate: np.ndarray, inputs: list[np.ndarray]) -> np.ndarray:
        return sum(x * self.weights[gate, i] for i, x in enumerate(inputs))

    def corrected(self) -> np.ndarray:
        """The share of bits that were right at each step. A step and its mirror are the two
        sides of the same bits, so their shares add up to one."""
        middle = squash((np.arange(STEPS) + 0.5) * (24 / STEPS) - 12)
        return ((self.seen + 2 * middle) / (self.seen + self.seen[:, ::-1] + 2)).astype(np.float32)


@dataclass
class Model:
    code: Code
    table: np.ndarray
    mixer: Mixer
    corrected: np.ndarray
    letters: np.ndarray  # log10 probability of each byte, by a hash of the two before it

    def logs(self, stream: Stream) -> np.ndarray:
        """The log10 probability of each word's code after all before it."""
        bits = Bits(stream, self.code, self.table)
        margin = self.mixer.margin(bits.gate, bits.inputs)
        chance = (squash(margin) + self.corrected[bits.gate, step_of(margin)]) / 2
        silent = bits.reach < self.code.length[stream.code]
        rest = np.where(silent, self.code.rest[np.where(silent, self.code.start[stream.code] + bits.reach, 0)], 0)
        return np.bincount(bits.word, np.log10(chance), len(rest)) + rest

    def spelled(self, words: Words, which: np.ndarray) -> np.ndarray:
        """The log10 probability of the letters of some words, each with a blank after it."""
        word, cells = letters(words, which)
        return np.bincount(word, self.letters[cells], len(which))


def letters(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each letter of some words and the blank after them: which of these words it is of,
    and its cell in a table with a row for each hash of the two letters before."""
    size = words.end[which] - words.start[which] + 1
    word = np.repeat(np.arange(len(which)), size)
    at = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size)
    text = np.append(words.data, np.uint8(0))
    here = words.start[which][word] + at
    letter = np.where(at < size[word] - 1, text[np.minimum(here, len(words.data))], 0x20).astype(np.int64)
    before = [np.where(at >= k, text[here - k], 0).astype(np.int64) for k in (1, 2)]
    return word, (before[0] * 16 + before[1] * 257) % LETTER_ROWS * 256 + letter


def corpus_words(texts: DataFrame) -> DataFrame:
    """``(hash, word, n)``: every distinct word of column ``text``, lower-cased, and the empty
    word, once for each text. Each task adds up its own words first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, int] = {}
        ends = 0
        for block in blocks(batches, size=BLOCK_BYTES):
            words = Words(*utf8(block.column("text")), lower=True)
            ends += block.num_rows
            _, one, n = np.unique(words.hashes(), return_index=True, return_counts=True)
            text = words.data.tobytes()
            for a, b, k in zip(words.start[one].tolist(), words.end[one].tolist(), n.tolist()):
                word = text[a:b]
                held[word] = held.get(word, 0) + k
            if len(held) > 300_000:
                yield counted(held)
                held = {}
        if ends:
            held[b""] = ends
        yield counted(held)

    spread = texts.mapInArrow(count, "hash long, word binary, n long")
    return spread.groupBy("hash", "word").agg(F.sum("n").alias("n"))


def counted(held: dict[bytes, int]) -> pa.RecordBatch:
    joined = np.frombuffer(b" ".join(held), np.uint8)
    hashes = np.zeros(len(held), np.uint64)
    hashes[[bool(w) for w in held]] = Words(joined, np.array([0, len(joined)])).hashes()
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes.view(np.int64)), pa.array(list(held), pa.binary()), pa.array(held.values(), pa.int64())], names=["hash", "word", "n"])


def streams(batches: Iterator[pa.RecordBatch], code: Code) -> Iterator[tuple[pa.RecordBatch, Words, Stream]]:
    for block in blocks(batches, size=BLOCK_BYTES):
        words = Words(*utf8(block.column("text")), lower=True)
        yield block, words, Stream(words, code)


def letter_table(words: DataFrame) -> np.ndarray:
    """Learn spelling from the words that the corpus has once, which are most like new ones."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTER_ROWS * 256, np.int64)
        for batch in batches:
            held = Words(*utf8(batch.column("word")))
            np.add.at(total, letters(held, np.arange(len(held)))[1], 1)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])

    table = np.zeros(LETTER_ROWS * 256)
    for row in words.where("n = 1").select("word").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        table[row["cell"]] = row["n"]
    table = table.reshape(-1, 256)
    plain = (table.sum(axis=0) + 1) / (table.sum() + 256)
    return np.log10((table + 2 * plain) / (table.sum(axis=1, keepdims=True) + 2)).astype(np.float32).reshape(-1)


def train(texts: DataFrame, code: Code, spelling: np.ndarray, tokens: int) -> Model:
    """Fit to column ``text``; one text in ``LESSONS`` has ``lesson`` true.

    Every task remembers the contexts of its texts, and tables are merged by ranges of slots.
    The lessons' contexts are kept apart until the mixer has learned from them how reliable the
    others are. What reaches the driver has one record for each slot.
    """
    size = 1 << min(SLOT_BITS[-1], max(SLOT_BITS[0], (tokens // TOKENS_PER_SLOT).bit_length()))
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(code)
    shape = "lesson boolean, start long, slots binary, records binary"

    def record(tables: dict[tuple, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for (lesson, start), part in tables.items():
            slots = np.flatnonzero(part)
            if len(slots):
                values = [[lesson], [start], [slots.astype(np.uint16).tobytes()], [part[slots].tobytes()]]
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=["lesson", "start", "slots", "records"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {lesson: np.zeros(size, np.uint32) for lesson in (False, True)}
        for batch in batches:
            for lesson in tables:
                for _, _, stream in streams(iter([batch.filter(pc.equal(batch.column("lesson"), lesson))]), shared.value):
                    remember(tables[lesson], stream)
        yield from record({(lesson, a): table[a:a + CHUNK_SLOTS] for lesson, table in tables.items() for a in range(0, size, CHUNK_SLOTS)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                put(held.setdefault((row["lesson"], row["start"]), np.zeros(CHUNK_SLOTS, np.uint32)), row)
        yield from record(held)

    def put(part: np.ndarray, row) -> None:
        merge(part, np.frombuffer(row["slots"], np.uint16).astype(np.int64), *parts(np.frombuffer(row["records"], np.uint32)))

    tables = max(spark.sparkContext.defaultParallelism, texts.rdd.getNumPartitions() // SHARED_PARTITIONS)
    found = written(texts.coalesce(tables).mapInArrow(fill, shape).repartition("start").mapInArrow(add, shape), "contexts")
    table = np.zeros(size, np.uint32)
    for row in found.where("not lesson").toLocalIterator():
        put(table[row["start"]:row["start"] + CHUNK_SLOTS], row)
    known = spark.sparkContext.broadcast(table)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, total = Mixer.new(), 0.0
        for _, _, stream in streams(batches, shared.value):
            mixer.learn(bits := Bits(stream, shared.value, known.value))
            total += len(bits.gate)
        if total:
            gates = np.flatnonzero(mixer.seen.any(axis=1))
            own = mixer.seen[gates].sum(axis=1)
            yield pa.RecordBatch.from_arrays([
                pa.array(gates), pa.array(own.astype(float)), pa.array([(w * n).astype(float).tolist() for w, n in zip(mixer.weights[gates], own)], pa.list_(pa.float64())),
                pa.array(mixer.seen[gates].astype(float).tolist(), pa.list_(pa.float64())),
            ], names=["gate", "n", "weights", "seen"])

    # Each task's weights count by the bits that taught them.
    each = lambda name, many: F.array(*(F.sum(F.col(name)[i]) for i in range(many))).alias(name)
    lessons = texts.where("lesson").mapInArrow(learn, "gate long, n double, weights array<double>, seen array<double>")
    mixer = Mixer.new()
    for row in lessons.groupBy("gate").agg(F.sum("n").alias("n"), each("weights", INPUTS), each("seen", STEPS)).collect():
        mixer.weights[row["gate"]] = np.array(row["weights"]) / row["n"]
        mixer.seen[row["gate"]] = row["seen"]
    known.destroy()
    shared.destroy()
    for row in found.where("lesson").toLocalIterator():
        put(table[row["start"]:row["start"] + CHUNK_SLOTS], row)
    return Model(code, table, mixer, mixer.corrected(), spelling)


def common_words(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the words with a code of their own, by hash: those found twice or
    more, from the count on at which no more than ``COMMON_WORDS`` are left."""
    size = F.floor(F.log2("n") * 8)
    limit, many = None, 0
    for row in words.where("n > 1").groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        many += row["count"]
        if many > COMMON_WORDS:
            break
        limit = row["size"]
    if limit is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    found = words.where((F.col("n") > 1) & (size >= limit)).select("hash", "n").toArrow()
    hashes, n = found.column("hash").to_numpy().view(np.uint64), found.column("n").to_numpy()
    order = np.argsort(hashes)
    return hashes[order], n[order]


def score_documents(docs: DataFrame, training: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text (null: empty), learning from the rows where the SQL condition
    ``training`` holds.

    Returns the id, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word counts), ``score``
    (the mixing model's) and ``bits_per_byte`` (null for an empty text), one row per input
    row; other columns are dropped. Without training rows every token is unknown.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    lesson = (F.pmod(F.xxhash64(F.col(id_col).cast("string"), text), F.lit(LESSONS)) == 0).alias("lesson")
    texts = docs.where(training).select(text, lesson)
    words = written(corpus_words(texts.select("text")), "words")
    ends = F.max(F.when(F.col("word") == F.lit(b""), F.col("n")))
    tokens, distinct, ends, once = (x or 0 for x in words.agg(F.sum("n"), F.count("*"), ends, F.count_if(F.col("n") == 1)).first())
    hashes, counts = common_words(words)
    others = tokens - int(counts.sum())
    code = Code.of(hashes, np.append(counts, max(others, 1)))
    model = train(texts, code, letter_table(words), tokens)
    shared = spark.sparkContext.broadcast((model, counts))
    source = docs.select(F.col(id_col).alias("id"), text)
    floor = tokens + 0.1 * (distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, counts = shared.value
        row_id = TaskContext.get().partitionId() << 36
        for block, words, stream in streams(batches, model.code):
            many = block.num_rows
            cost = np.bincount(stream.row, model.logs(stream), many)
            # The ends of texts are known without a lookup.
            number = np.delete(stream.code, stream.first[1:] - 1)
            rare = np.flatnonzero(number == len(counts))
            base = np.append(np.log10((counts + 0.1) / floor), 0)[number]
            cuts = pa.array(np.searchsorted(words.row[rare], np.arange(many + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([
                block.column("id"), pa.array(row_id + np.arange(many)), pa.array(np.diff(stream.first)), pa.array(np.diff(words.offsets)),
                pa.array(cost, pa.float64()), pa.array(np.bincount(words.row, base, many), pa.float64()), pa.array(np.bincount(words.row[number < len(counts)], minlength=many)),
                pa.ListArray.from_arrays(cuts, pa.array(words.hashes()[rare].view(np.int64))), pa.ListArray.from_arrays(cuts, pa.array(model.spelled(words, rare), pa.float64())),
            ], names=["id", "row", "n_tokens", "bytes", "score", "base", "known", "rare", "spelled"])
            row_id += many

    kind = source.schema["id"].dataType.simpleString()
    shape = f"id {kind}, row long, n_tokens long, bytes long, score double, base double, known long, rare array<long>, spelled array<double>"
    scored = written(source.mapInArrow(score, shape), "scores")
    rare = scored.select("row", F.inline(F.arrays_zip(F.col("rare").alias("hash"), F.col("spelled"))))
    n = F.coalesce("n", F.lit(0))
    share = F.when(n > 0, F.log10(n)).otherwise(F.log10(F.lit(once + 1)) + F.col("spelled")) - F.log10(F.lit(others + once + 1))
    more = rare.join(words.select("hash", "n"), "hash", "left").groupBy("row").agg(
        F.sum(F.log10((n + 0.1) / floor)).alias("base_more"), F.sum((n > 0).cast("long")).alias("known_more"), F.sum(share).alias("score_more"),
    )
    end_base = float(np.log10((ends + 0.1) / floor))
    total = F.col("score") + F.coalesce("score_more", F.lit(0.0))
    return scored.join(more, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("known") + F.coalesce("known_more", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("base_more", F.lit(0.0)) + end_base).alias("base_score"),
        total.alias("score"), F.when(F.col("bytes") > 0, total / F.col("bytes") * float(-np.log2(10))).alias("bits_per_byte"),
    )
