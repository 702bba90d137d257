"""Fuzzy repeated passages, found by chaining shared seeds.

Seeds are runs of ``SEED_WORDS`` words, one chosen from every window of
neighbours, so any passage that two texts share word for word over
``SEED_WORDS + WINDOW - 1`` words has a common seed.  Each occurrence of a seed is
matched with the seed's first occurrence, in the document of the smallest id, so
the number of matches grows with the text and not with its square.  Matches of
two documents are chained in order, with a cost for gaps and a bound on them, and
the chain is aligned word by word between its seeds and beyond its ends.

Null and empty texts, and texts shorter than a seed, have no passages.  Rows
without an id are left out; a document is never matched with itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcost.llm.words import combine, hash_words, runs
from stockcost.session import store

SEED_WORDS = 8
WINDOW = 12
GAP_COST = 0.05
LARGEST_GAP = 100
LEAST_WORDS = 50
LEAST_IDENTITY = 0.8
_LAST = np.uint64(2**64 - 1)


def seeds(docs: DataFrame) -> DataFrame:
    """``seed``, ``id`` and ``at``, the number of the seed's first word, for the smallest seed of every window."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = batch.column("text"), batch.column("id").to_numpy()
            for begin, end in runs(texts):
                words = hash_words(texts.slice(begin, end - begin))
                found = combine(words.hashes, SEED_WORDS)
                if not len(found):
                    continue
                owner = words.owner()
                inside = owner[: len(found)] == owner[SEED_WORDS - 1 :]
                found = np.where(inside, found, _LAST)
                padded = np.concatenate([found, np.full(WINDOW - 1, _LAST)])
                place = np.arange(len(found)) + np.lib.stride_tricks.sliding_window_view(padded, WINDOW).argmin(axis=1)
                place = np.unique(place)
                place = place[found[place] != _LAST]
                at = place - words.first[owner[place]]
                yield pa.RecordBatch.from_arrays([pa.array(found[place].view(np.int64)), pa.array(ids[begin + owner[place]]), pa.array(at.astype(np.int32))], ["seed", "id", "at"])

    return docs.mapInArrow(pick, "seed long, id long, at int")


def first_matches(found: DataFrame) -> DataFrame:
    """Every occurrence of a seed beside the seed's first one in another document."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted; only the first occurrence of the last seed is carried over.
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            seed, ids, at = (batch.column(c).to_numpy() for c in ("seed", "id", "at"))
            first = np.maximum.accumulate(np.where(np.append(True, seed[1:] != seed[:-1]), np.arange(len(seed)), 0))
            source, source_at = ids[first], at[first]
            if last is not None:
                same = seed == last[0]
                source, source_at = np.where(same, last[1], source), np.where(same, last[2], source_at)
            last = seed[-1], source[-1], source_at[-1]
            other = ids != source
            yield pa.RecordBatch.from_arrays([pa.array(c[other]) for c in (ids, source, at, source_at)], ["id", "source", "at", "source_at"])

    return found.repartition("seed").sortWithinPartitions("seed", "id", "at").mapInArrow(match, "id long, source long, at int, source_at int")


def chain(x: np.ndarray, y: np.ndarray) -> list[list[int]]:
    """Chains of matches that rise in both texts, best first; each match is in at most one.

    A chain gains a seed's words with every match, up to what overlaps the one before,
    and loses ``GAP_COST`` for each word it skips.  The best predecessor is sought among
    all matches at most ``LARGEST_GAP`` words back in both texts, so a text's later
    passages are chained whatever lies before them."""
    order = np.lexsort((-y, x)).tolist()
    x, y = x.tolist(), y.tolist()
    score, before, low = [float(SEED_WORDS)] * len(x), [-1] * len(x), 0
    for n, i in enumerate(order):
        while x[i] - x[order[low]] > LARGEST_GAP:
            low += 1
        for j in reversed(order[low:n]):
            right, down = x[i] - x[j], y[i] - y[j]
            if right > 0 and 0 < down <= LARGEST_GAP:
                joined = score[j] + min(SEED_WORDS, right, down) - GAP_COST * (right + down) / 2
                if joined > score[i]:
                    score[i], before[i] = joined, j
    used, chains = [False] * len(x), []
    for i in sorted(range(len(x)), key=score.__getitem__, reverse=True):
        found = []
        while i >= 0 and not used[i]:
            used[i] = True
            found.append(i)
            i = before[i]
        if found:
            chains.append(found[::-1])
    return chains


def chains_of(matches: DataFrame) -> DataFrame:
    """Chains of two documents that may reach ``LEAST_WORDS`` when aligned, with their matches as ``xs`` and ``ys``."""
    kind = pa.schema([("id", pa.int64()), ("source", pa.int64()), ("xs", pa.list_(pa.int32())), ("ys", pa.list_(pa.int32()))])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, source, pairs in zip(*(batch.column(c).to_pylist() for c in ("id", "source", "pairs"))):
                x, y = np.array([(p["at"], p["source_at"]) for p in pairs]).T
                for found in chain(x, y):
                    # Unseen words before the first and after the last seed are fewer than a window on each side.
                    if x[found[-1]] - x[found[0]] + SEED_WORDS + 2 * (WINDOW + SEED_WORDS) >= LEAST_WORDS:
                        rows.append({"id": key, "source": source, "xs": x[found].tolist(), "ys": y[found].tolist()})
            yield pa.RecordBatch.from_pylist(rows, kind)

    grouped = matches.groupBy("id", "source").agg(F.collect_list(F.struct("at", "source_at")).alias("pairs"))
    return grouped.mapInArrow(build, "id long, source long, xs array<int>, ys array<int>")


def _same(a: np.ndarray, b: np.ndarray) -> int:
    """Words that two short stretches have in common, in order."""
    if len(a) == len(b):
        return int((a == b).sum())
    line = np.zeros(len(b) + 1, dtype=np.int64)
    for word in a:
        line[1:] = np.maximum.accumulate(np.maximum(line[1:], line[:-1] + (b == word)))
    return int(line[-1])


def _reach(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """How far two stretches go on together, and with how many equal words: the best sum of +1 and -2."""
    n = min(len(a), len(b))
    if not n:
        return 0, 0
    equal = a[:n] == b[:n]
    total = np.cumsum(np.where(equal, 1, -2))
    best = int(total.argmax())
    return (best + 1, int(equal[: best + 1].sum())) if total[best] > 0 else (0, 0)


def align(x: list[int], y: list[int], a: np.ndarray, b: np.ndarray, a_at: int, b_at: int) -> tuple[int, int, int, int, float]:
    """Aligned begin and end in both texts and the share of equal words; ``a`` and ``b`` are the words from ``a_at`` and ``b_at`` on."""
    equal = 0
    for i in range(1, len(x)):
        equal += _same(a[x[i - 1] - a_at : x[i] - a_at], b[y[i - 1] - b_at : y[i] - b_at])
    before, equal_before = _reach(a[: x[0] - a_at][::-1], b[: y[0] - b_at][::-1])
    after, equal_after = _reach(a[x[-1] - a_at :], b[y[-1] - b_at :])
    begin, end, other, other_end = x[0] - before, x[-1] + after, y[0] - before, y[-1] + after
    return begin, end, other, other_end, (equal + equal_before + equal_after) / max(end - begin, other_end - other, 1)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages of at least ``least_words`` words that a document shares with an earlier one.

    One row per passage: the id, its first and end word, the earlier document
    ``source_id`` with the same, and ``identity``, the share of equal words."""
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    chains = store(chains_of(first_matches(seeds(rows))), "chains")
    stretch = lambda key, places: F.struct(F.col(key).alias("id"), F.element_at(places, 1).alias("begin"), F.element_at(places, -1).alias("end"))
    chains = chains.withColumns({"mine": stretch("id", "xs"), "theirs": stretch("source", "ys")})
    # Many documents may share one stretch of an earlier one; its words are cut out once.
    wanted = chains.select(F.explode(F.array("mine", "theirs")).alias("e")).distinct().groupBy("e.id").agg(F.collect_list(F.struct("e.begin", "e.end")).alias("stretches"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (key, stretches) in enumerate(zip(batch.column("id").to_pylist(), batch.column("stretches").to_pylist())):
                hashes = hash_words(batch.column("text").slice(k, 1)).hashes.astype(np.uint32)
                begin = [max(0, s["begin"] - LARGEST_GAP) for s in stretches]
                words = [hashes[i : s["end"] + SEED_WORDS + LARGEST_GAP].tobytes() for i, s in zip(begin, stretches)]
                keys = pa.array([{"id": key, **s} for s in stretches], pa.struct([("id", pa.int64()), ("begin", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays([keys, pa.array(begin, pa.int32()), pa.array(words, pa.binary())], ["stretch", "start", "words"])

    pieces = store(rows.join(wanted, "id").select("id", "text", "stretches").mapInArrow(cut, "stretch struct<id:long,begin:int,end:int>, start int, words binary"), "passage_words")
    mine = pieces.toDF("mine", "a_at", "a")
    theirs = pieces.toDF("theirs", "b_at", "b")
    kind = pa.schema([("id", pa.int64()), ("begin_word", pa.int32()), ("end_word", pa.int32()), ("source_id", pa.int64()), ("source_begin", pa.int32()), ("source_end", pa.int32()), ("identity", pa.float64())])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                a, b = np.frombuffer(row["a"], dtype=np.uint32), np.frombuffer(row["b"], dtype=np.uint32)
                out.append((row["id"], *(found := align(row["xs"], row["ys"], a, b, row["a_at"], row["b_at"]))[:2], row["source"], *found[2:]))
            yield pa.RecordBatch.from_pylist([dict(zip(kind.names, row)) for row in out], kind)

    aligned = chains.join(mine, "mine").join(theirs, "theirs").select("id", "source", "xs", "ys", "a_at", "a", "b_at", "b").mapInArrow(finish, "id long, begin_word int, end_word int, source_id long, source_begin int, source_end int, identity double")
    return aligned.where((F.col("end_word") - F.col("begin_word") >= least_words) & (F.col("identity") >= LEAST_IDENTITY)).withColumnRenamed("id", id_col)


def shared_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share, allowing for edits."""
    return repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
