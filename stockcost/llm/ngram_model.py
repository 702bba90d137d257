"""N-gram language model in sharded Elias-Fano tries, and scores of whole texts.

The model knows every word and every pair of neighbours of the training texts.  A
pair's probability is its discounted share of its context, plus what the discount
leaves times the word's own probability: counts plus one half over their sum, one
share being left for unknown words.

Pairs are dealt to shards by their context, so the number of shards grows with the
corpus and the size of each does not; a context too frequent for one shard is split
by the word that follows.  A shard is a trie: its contexts point to ranges of
successors, both monotone sequences in Elias-Fano code, and each successor has its
discounted share as a 12-bit code.  A pair is found by a successor search inside the
range of its context.  All levels lie in one buffer and are read where they are.

To score texts, their pairs are counted by text and sent to the shards, which answer
with sums per text.  Words with at least ``WORD_SHARE`` of all training tokens, of which
there is a bounded number, are known everywhere; the others are joined with the table
of all words.

A null text counts as empty and has one token, its end.  Repeated rows are scored
each.  A model of no texts gives every token the share of unknown words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcost.llm.words import hash_words, mix, runs
from stockcost.session import store

WORD_SHARE = 2.0**-20
# Training tokens whose pairs make up one shard.
SHARD_TOKENS = 1 << 21
# Tokens whose pairs are counted together before they are shuffled.
RUN_TOKENS = 1 << 20
DISCOUNT = 0.5
CODES = 4096
# Stands for the end of a text, which is a token, and for what comes before its first word.
END = np.uint64(0x5851F42D4C957F2D)


class Monotone:
    """A sequence that never falls, in Elias-Fano code: low bits as they are, high bits in unary."""

    def __init__(self, low: np.ndarray, high: np.ndarray, zeros: np.ndarray, low_bits: int):
        self.low, self.high, self.zeros, self.low_bits = low, high, zeros, low_bits

    @classmethod
    def encode(cls, values: np.ndarray, limit: int) -> "Monotone":
        """Encode values below ``limit``."""
        n = max(len(values), 1)
        width = max(0, int(np.log2(max(limit, 1) / n))) if limit > n else 0
        kind = np.uint8 if width <= 8 else np.uint16 if width <= 16 else np.uint32
        width = min(width, 32)
        top = (values >> width).astype(np.int64)
        bits = np.zeros(len(values) + (limit >> width) + 2, dtype=np.uint8)
        bits[top + np.arange(len(values))] = 1
        bits = np.concatenate([bits, np.zeros(-len(bits) % 64, dtype=np.uint8)])
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        # Zeros before each word of the high part, the directory for finding the k-th zero.
        zeros = np.append(0, np.cumsum(64 - np.bitwise_count(high).astype(np.int64)))
        return cls((values & ((1 << width) - 1)).astype(kind), high, zeros.astype(np.uint32), width)

    def _ones_before_zero(self, k: np.ndarray) -> np.ndarray:
        """Elements before the k-th zero, which ends the bucket of high part k."""
        word = np.searchsorted(self.zeros, k, side="right") - 1
        rest, bits, base = k - self.zeros[word], ~self.high[word], np.zeros(len(k), dtype=np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            here = np.bitwise_count((bits >> base.astype(np.uint64)) & np.uint64((1 << step) - 1)).astype(np.int64)
            skip = here <= rest
            rest, base = rest - here * skip, base + step * skip
        return word * 64 + base - k

    def get(self, at: np.ndarray) -> np.ndarray:
        """Values at the given places, by halving the range of their high parts."""
        low, high = np.zeros(len(at), dtype=np.int64), np.full(len(at), int(self.zeros[-1]) - 1, dtype=np.int64)
        while (low < high).any():
            middle = (low + high) // 2
            beyond = self._ones_before_zero(middle) > at
            low, high = np.where(beyond, low, np.minimum(middle + 1, high)), np.where(beyond, middle, high)
        return (low << self.low_bits) | self.low[at].astype(np.int64)

    def find(self, values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The place of each value between ``begin`` and ``end``, or -1: a search for its successor among equal high parts."""
        top, rest = values >> self.low_bits, values & ((1 << self.low_bits) - 1)
        low = np.maximum(begin, np.where(top > 0, self._ones_before_zero(np.maximum(top - 1, 0)), 0))
        end = np.minimum(end, self._ones_before_zero(top))
        if not len(self.low):
            return np.full(len(values), -1, dtype=np.int64)
        high, last = end, len(self.low) - 1
        while (low < high).any():
            middle = (low + high) // 2
            below = self.low[np.minimum(middle, last)] < rest
            low, high = np.where(below & (low < high), middle + 1, low), np.where(below, high, middle)
        return np.where((low < end) & (self.low[np.minimum(low, last)] == rest), low, -1)


def quantise(values: np.ndarray, codes: int = CODES) -> tuple[np.ndarray, np.ndarray]:
    """Codes of values and what each code stands for: the middle of equally filled bins."""
    if not len(values):
        return np.zeros(0, dtype=np.uint16), np.zeros(1)
    edges = np.unique(np.quantile(values, np.linspace(0, 1, codes + 1)))
    code = np.clip(np.searchsorted(edges, values, side="right") - 1, 0, max(len(edges) - 2, 0))
    sums, counts = np.bincount(code, values, minlength=len(edges)), np.bincount(code, minlength=len(edges))
    return code.astype(np.uint16), sums / np.maximum(counts, 1)


def pack(parts: list[np.ndarray]) -> bytes:
    """Arrays behind one another, each after its type and length and aligned to 8 bytes."""
    out = []
    for part in parts:
        out.append(part.dtype.str.encode().ljust(8) + np.int64(part.size).tobytes() + part.tobytes() + b"\0" * (-part.nbytes % 8))
    return b"".join(out)


def unpack(buffer) -> list[np.ndarray]:
    """The arrays of :func:`pack`, read where they are."""
    data, at, parts = np.frombuffer(buffer, dtype=np.uint8), 0, []
    while at < len(data):
        kind, size = np.dtype(data[at : at + 8].tobytes().decode().strip()), int(data[at + 8 : at + 16].view(np.int64)[0])
        parts.append(data[at + 16 : at + 16 + size * kind.itemsize].view(kind))
        at += 16 + size * kind.itemsize + -size * kind.itemsize % 8
    return parts


def squeeze(parts: list[np.ndarray]) -> bytes:
    """Arrays of numbers from 0 up in their smallest types, packed and compressed."""
    data = pack([part.astype(np.min_scalar_type(int(part.max(initial=0)))) for part in parts])
    return np.int64(len(data)).tobytes() + pa.compress(data, codec="zstd", asbytes=True)


def unsqueeze(data: bytes) -> list[np.ndarray]:
    """The arrays of :func:`squeeze`."""
    return unpack(pa.decompress(data[8:], int(np.frombuffer(data[:8], dtype=np.int64)[0]), codec="zstd"))


def place(names: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Where each value lies in sorted ``names``, or -1."""
    if not len(names):
        return np.full(len(asked), -1, dtype=np.int64)
    at = np.minimum(np.searchsorted(names, asked), len(names) - 1)
    return np.where(names[at] == asked, at, -1)


class Trie:
    """Words of a shard, the range of successors of each, and the discounted shares of these."""

    def __init__(self, parts: list[np.ndarray]):
        self.parts = parts
        self.words, self.backoff, self.codes, self.book, bits = parts[:5]
        self.pointers, self.successors = Monotone(*parts[5:8], int(bits[0])), Monotone(*parts[8:11], int(bits[1]))

    @classmethod
    def build(cls, words: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray, counts: np.ndarray) -> "Trie":
        """``words`` sorted by hash, with their ``counts`` as contexts; ``pairs`` sorted, as context number * len(words) + word number."""
        n = max(len(words), 1)
        context = pairs // n
        first = np.searchsorted(context, np.arange(len(words) + 1))
        codes, book = quantise(np.log10((pair_counts - DISCOUNT) / counts[context]))
        pointers, successors = Monotone.encode(first, len(pairs) + 1), Monotone.encode(pairs, n * n)
        # Words that are no contexts here leave everything to the word's own probability.
        backoff = np.where(np.diff(first) > 0, DISCOUNT * np.diff(first) / np.maximum(counts, 1), 1.0)
        levels = [part for level in (pointers, successors) for part in (level.low, level.high, level.zeros)]
        return cls([words, backoff.astype(np.float32), codes, 10**book, np.array([pointers.low_bits, successors.low_bits]), *levels])

    def shares(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Discounted share of each word after its context, both known by number or -1; 0 where the pair never occurred."""
        out, both = np.zeros(len(word)), np.flatnonzero((context >= 0) & (word >= 0))
        if len(both) and len(self.codes):
            asked, back = np.unique(context[both], return_inverse=True)
            begin, end = self.pointers.get(asked), self.pointers.get(asked + 1)
            at = self.successors.find(context[both] * len(self.words) + word[both], begin[back], end[back])
            out[both] = np.where(at >= 0, self.book[self.codes[at]], 0.0)
        return out


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with one end behind those of each text, and where each text begins."""
    words = hash_words(texts)
    first = words.first + np.arange(len(words.first))
    hashes = np.full(first[-1], END, dtype=np.uint64)
    hashes[np.arange(len(words.hashes)) + words.owner()] = words.hashes
    return hashes, first


def _count(texts: DataFrame, keys) -> DataFrame:
    """Sum the keys that ``keys`` finds in runs of texts; each batch is counted before it is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            found = [keys(*tokens(column.slice(a, b - a))) for a, b in runs(column)]
            if found:
                key, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])

    return texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


class Frequent(NamedTuple):
    """Sorted words that many places ask for, with a number each."""

    words: np.ndarray
    n: np.ndarray

    def get(self, asked: np.ndarray, otherwise: float) -> np.ndarray:
        """The number of each word, or ``otherwise``."""
        return np.append(self.n, otherwise)[place(self.words, asked)]


class Shards(NamedTuple):
    """Deals pairs to shards by context; contexts in ``split`` have several parts, by the word that follows."""

    number: int
    split: Frequent

    def of(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        part = mix(word) % self.split.get(before, 1).astype(np.uint64)
        return (mix(before + part) % np.uint64(self.number)).astype(np.int64)


class Model(NamedTuple):
    """A trained model: all words with their counts, a trie per shard, and what every task knows."""

    words: DataFrame
    tries: DataFrame
    shards: Shards
    frequent: Broadcast
    backoff: Broadcast
    total: int
    distinct: int

    @property
    def whole(self) -> float:
        return self.total + 0.5 * (self.distinct + 1)


def _runs_of_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Table]]:
    """Tokens of about ``RUN_TOKENS`` at a time, how many each text has, and the rows of the texts; a longer text comes alone."""
    held, rows, size = [], [], 0
    for batch in batches:
        texts = batch.column("text")
        for a, b in runs(texts):
            hashes, first = tokens(texts.slice(a, b - a))
            if held and size + len(hashes) > RUN_TOKENS:
                yield *map(np.concatenate, zip(*held)), pa.Table.from_batches(rows)
                held, rows, size = [], [], 0
            held.append((hashes, np.diff(first)))
            rows.append(batch.slice(a, b - a))
            size += len(hashes)
    if held:
        yield *map(np.concatenate, zip(*held)), pa.Table.from_batches(rows)


def _deal(hashes: np.ndarray, lengths: np.ndarray, shards: Shards, frequent: np.ndarray, by_text: bool) -> Iterator[tuple[int, bytes]]:
    """Count the pairs of a run of texts, together or by text, and pack them for each shard.

    Of ``frequent`` words only the steps between their numbers are packed, of others the hashes."""
    names, at = np.unique(np.append(hashes, END), return_inverse=True)
    word, size, texts = at[:-1], len(names), len(lengths) if by_text else 1
    before = np.append(at[-1], word[:-1])
    before[np.cumsum(lengths) - lengths] = at[-1]
    key = before * size + word
    if by_text:
        key = key * texts + np.repeat(np.arange(texts), lengths)
    key, n = np.unique(key, return_counts=True)
    text, key = key % texts, key // texts
    before, word = key // size, key % size
    shard = shards.of(names[before], names[word])
    order = np.argsort(shard, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
        held, at = np.unique(np.concatenate([before[part], word[part]]), return_inverse=True)
        number = place(frequent, names[held])
        yield int(shard[part[0]]), squeeze([np.diff(number[number >= 0], prepend=0), names[held[number < 0]], np.diff(at[: len(part)], prepend=0), at[len(part) :], text[part], n[part]])


def _dealt(data: bytes, frequent: np.ndarray) -> list[np.ndarray]:
    """What :func:`_deal` packed: sorted words, the numbers of contexts and of words among them, texts and counts."""
    steps, rare, before, *others = unsqueeze(data)
    return [np.sort(np.concatenate([frequent[np.cumsum(steps, dtype=np.int64)], rare.astype(np.uint64)])), np.cumsum(before, dtype=np.int64), *others]


def train(texts: DataFrame, word_share: float = WORD_SHARE, shard_tokens: int = SHARD_TOKENS) -> Model:
    """Learn from a table with one text column."""
    spark = texts.sparkSession
    texts = texts.toDF("text")
    words = store(_count(texts, lambda hashes, first: hashes), "word_counts")
    total, distinct = (int(x or 0) for x in words.agg(F.sum("n"), F.count(F.lit(1))).first())

    def at_least(n: float) -> Frequent:
        found = words.where(F.col("n") >= n).toArrow()
        names = found["key"].to_numpy().view(np.uint64)
        return Frequent(np.sort(names), found["n"].to_numpy()[np.argsort(names)])

    part = max(1, shard_tokens // 4)
    hot = at_least(part)
    shards = Shards(max(1, -(-total // shard_tokens)), Frequent(hot.words, -(-hot.n // part)))
    frequent = spark.sparkContext.broadcast(at_least(max(1, total * word_share)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, lengths, _ in _runs_of_tokens(batches):
            for shard, data in _deal(hashes, lengths, shards, frequent.value.words, by_text=False):
                yield pa.RecordBatch.from_pylist([{"shard": shard, "data": data}], pa.schema([("shard", pa.int32()), ("data", pa.binary())]))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, found = 0, []
        for batch in batches:
            for shard, data in zip(batch.column("shard").to_pylist(), batch.column("data").to_pylist()):
                found.append(_dealt(data, frequent.value.words))
        if not found:
            return
        names, at = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
        pairs, counts, first = [], [], 0
        for held, before, word, _, n in found:
            here = at[first : first + len(held)]
            pairs.append(here[before] * len(names) + here[word])
            counts.append(n.astype(np.int64))
            first += len(held)
        pairs, counts = np.concatenate(pairs), np.concatenate(counts)
        order = np.argsort(pairs)
        start = np.flatnonzero(np.diff(pairs[order], prepend=-1))
        pairs, counts = pairs[order[start]], np.add.reduceat(counts[order], start)
        context = pairs // len(names)
        # Each token is the context of one, so counts add up here but for split contexts.
        n = np.bincount(context, counts, minlength=len(names))
        types, split = np.bincount(context, minlength=len(names)), place(names, hot.words)
        n[split[split >= 0]] = hot.n[split >= 0]
        parts = [{"context": int(name), "types": int(k)} for name, k in zip(hot.words[split >= 0].view(np.int64), types[split[split >= 0]])]
        yield pa.RecordBatch.from_pylist([{"shard": shard, "data": pack(Trie.build(names, pairs, counts, n).parts), "split": parts}], pa.schema([("shard", pa.int32()), ("data", pa.binary()), ("split", pa.list_(pa.struct([("context", pa.int64()), ("types", pa.int64())])))]))

    dealt = texts.mapInArrow(deal, "shard int, data binary").repartitionById(shards.number, "shard")
    tries = store(dealt.mapInArrow(build, "shard int, data binary, split array<struct<context: bigint, types: bigint>>"), "ngram_tries")
    followers = tries.select(F.inline("split")).groupBy("context").agg(F.sum("types").alias("types")).toArrow()
    names, types = followers["context"].to_numpy().view(np.uint64), followers["types"].to_numpy()
    order = np.argsort(names)  # every split context follows some word, so these are the same words as before
    backoff = Frequent(hot.words, DISCOUNT * types[order] / hot.n)
    return Model(words, tries.select("shard", "data"), shards, frequent, spark.sparkContext.broadcast(backoff), total, distinct)


def score_texts(docs: DataFrame, model: Model, id_col: str, text_col: str) -> DataFrame:
    """Per row: number of tokens and of known ones, the unigram ``base_score`` and the model's ``score``, in log10.

    Shards answer with one sum per text and run of texts.  Pairs that end in a rare
    word come back singly and are joined with the word's count; no rare word has more
    than a bounded share of the training tokens."""
    shards, frequent, split, whole = model.shards, model.frequent, model.backoff, model.whole

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, lengths, rows in _runs_of_tokens(batches):
            n, owner = frequent.value.get(hashes, 0), np.repeat(np.arange(len(lengths)), lengths)
            base = np.bincount(owner, np.where(n > 0, np.log10((n + 0.5) / whole), 0.0), minlength=len(lengths))
            known = np.bincount(owner, n > 0, minlength=len(lengths)).astype(np.int64)
            run = rows["row"][0].as_py()
            # Rows of texts pass through a shard too, so that texts are read and numbered only once.
            to = pa.array(np.full(len(lengths), run % shards.number, dtype=np.int32))
            texts = [rows["id"], rows["row"], pa.array(lengths), pa.array(known), pa.array(base), pa.nulls(len(lengths), pa.int64()), to, pa.nulls(len(lengths), pa.binary())]
            yield from pa.table(texts, names).combine_chunks().to_batches()
            for shard, data in _deal(hashes, lengths, shards, frequent.value.words, by_text=True):
                pairs = [pa.nulls(1, column.type) for column in texts[:5]] + [pa.array([run]), pa.array([shard], pa.int32()), pa.array([data], pa.binary())]
                yield pa.RecordBatch.from_arrays(pairs, names)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie.build(np.zeros(0, dtype=np.uint64), *[np.zeros(0, dtype=np.int64)] * 3)
        for batch in batches:
            texts = batch.filter(batch.column("row").is_valid())
            n = len(texts)
            yield pa.RecordBatch.from_arrays([*texts.columns[:5], *(pa.nulls(n, kind) for kind in kinds)], names[:5] + replies)
            batch = batch.filter(batch.column("data").is_valid())
            blank = lambda n: [pa.nulls(n, column.type) for column in texts.columns[:5]]
            for run, data in zip(batch.column("run").to_pylist(), batch.column("data")):
                if run is None:  # the shard's trie comes before the pairs that ask it
                    trie = Trie(unpack(data.as_buffer()))
                    continue
                held, before, word, text, times = _dealt(data.as_py(), frequent.value.words)
                number, count = place(trie.words, held), frequent.value.get(held, 0)
                share, left = trie.shares(number[before], number[word]), split.value.get(held, np.nan)
                left = np.where(np.isnan(left), np.append(trie.backoff, 1.0)[number], left)[before]
                common = count[word] > 0
                sums = np.bincount(text, np.where(common, times * np.log10(share + left * (count[word] + 0.5) / whole), 0.0))
                some, rare = np.flatnonzero(sums), np.flatnonzero(~common)
                if len(some):
                    found = pack([some.astype(np.uint32), sums[some].astype(np.float32)])
                    yield pa.RecordBatch.from_arrays([*blank(1), pa.array([run]), pa.array([found], pa.binary()), *(pa.nulls(1, kind) for kind in kinds[2:])], names[:5] + replies)
                at = blank(len(rare))
                at[1] = pa.array(run + text[rare].astype(np.int64))
                yield pa.RecordBatch.from_arrays([
                    *at, pa.nulls(len(rare), pa.int64()), pa.nulls(len(rare), pa.binary()), pa.array(held[word[rare]].view(np.int64)),
                    pa.array(times[rare].astype(np.int64)), pa.array(share[rare]), pa.array(left[rare])], names[:5] + replies)

    def add(parts: pa.Table) -> pa.Table:
        found = [unpack(data.as_buffer()) for data in parts["data"]]
        sums = np.bincount(np.concatenate([texts for texts, _ in found]), np.concatenate([sums for _, sums in found]))
        return pa.table({"row": np.arange(len(sums)) + parts["run"][0].as_py(), "score": sums})

    names, replies = ["id", "row", "n", "known", "base", "run", "shard", "data"], ["run", "data", "key", "times", "share", "left"]
    kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    described = f"id {docs.schema[id_col].dataType.simpleString()}, row long, n long, known long, base double, run long"
    # Rows of one partition are numbered in order, so a run needs only the number of its first row.
    numbered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
    asked = numbered.mapInArrow(ask, f"{described}, shard int, data binary")
    pairs = asked.unionByName(model.tries, allowMissingColumns=True).repartitionById(shards.number, "shard").sortWithinPartitions(F.col("run").asc_nulls_first())
    answers = store(pairs.mapInArrow(answer, f"{described}, data binary, key long, times long, share double, left double"), "shard_answers")

    common = answers.where("run is not null").select("run", "data").groupBy("run").applyInArrow(add, "row long, score double").select("row", F.lit(0).cast("long").alias("known"), F.lit(0.0).alias("base"), "score")
    chance = (F.coalesce("n", F.lit(0)) + 0.5) / whole
    rare = answers.where("key is not null").select("row", "key", "times", "share", "left").join(model.words, "key", "left").select(
        "row", F.when(F.col("n") > 0, F.col("times")).otherwise(0).alias("known"), (F.col("times") * F.log10(chance)).alias("base"), (F.col("times") * F.log10(F.col("share") + F.col("left") * chance)).alias("score"))
    sums = common.unionByName(rare).groupBy("row").agg(F.sum("known").alias("more_known"), F.sum("base").alias("more_base"), F.sum("score").alias("score"))
    return answers.where("n is not null").select("id", "row", "n", "known", "base").join(sums, "row", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_tokens"), (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"), F.coalesce("score", F.lit(0.0)).alias("score"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """log10 probability of every document under a model of four fifths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model = train(docs.where(~held_out).select("text"))
    return score_texts(docs, model, "doc_id", "text").select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
