"""Token ids of a corpus in compressed shards that can be read at any position.

Documents are sorted by id, encoded, and each closed with an end id.  Every
shard holds whole documents, about ``SHARD_IDS`` ids, as one row of a Parquet
table: Spark's commit protocol then publishes complete shards only, wherever
the table lies.  Columns of a shard:

* ``part``, ``shard``, ``before``: the writing task, the shard's number in it, and
  the ids that the task wrote before it;
* ``ids_of``, ``counts``: its documents and the number of ids of each;
* ``blocks``: its ids in order, each block a grammar (Re-Pair): ``symbols`` are ids
  or rules, rule k stands for the two symbols ``rules[2k]`` and ``rules[2k + 1]``, and
  ``lengths[k]`` is the number of ids that it expands to.  Numbers are
  little-endian unsigned 32-bit integers; rules count from ``first_rule`` on.

A grammar is built in passes.  Each pass counts neighbouring pairs, gives the most
frequent ones that do not overlap a rule each, and replaces them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockcost.llm.bpe import codec, tokenizer_path
from stockcost.llm.stretches import encode_texts, spread
from stockcost.llm.words import bound_batches, runs
from stockcost.session import store

SHARD_IDS = 1 << 20
BLOCK_IDS = 1 << 19
# Texts encoded at a time: the more, the more of their words are repeats.
RUN_BYTES = 1 << 23
END_ID = 2
_SLOT_BITS = 17
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# A rule costs two symbols and a length, so it has to save more than that.
LEAST_USES = 4

BLOCK = "struct<first_rule: long, symbols: binary, rules: binary, lengths: binary>"
_BLOCK = pa.struct([("first_rule", pa.int64()), ("symbols", pa.binary()), ("rules", pa.binary()), ("lengths", pa.binary())])


class Grammar(NamedTuple):
    """Symbols at or above ``first_rule`` stand for the rule of that number."""

    first_rule: int
    symbols: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray


def compress(ids: np.ndarray, passes: int = 12) -> Grammar:
    """Replace frequent pairs by rules until no pass saves a hundredth of the symbols."""
    first = int(ids.max()) + 1 if len(ids) else 1
    symbols, rules = ids.astype(np.uint64), [np.zeros((0, 2), dtype=np.uint64)]
    known = 0
    for _ in range(passes):
        before = len(symbols)
        if before < 2:
            break
        symbols, added = _replace_pairs(symbols, first + known)
        rules.append(added)
        known += len(added)
        if before - len(symbols) < before // 100 + 1:
            break
    pairs = np.concatenate(rules)
    lengths = np.ones(known, dtype=np.uint64)
    done = 0
    for added in rules:  # the symbols of a pass's rules are older than the pass
        size = [np.where(side >= first, lengths[np.maximum(side - first, 0)], 1) for side in added.T.astype(np.int64)]
        lengths[done : done + len(added)] = size[0] + size[1]
        done += len(added)
    return Grammar(first, symbols.astype("<u4"), pairs.astype("<u4").ravel(), lengths.astype("<u4"))


def _replace_pairs(symbols: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
    """One pass: the shortened symbols and the rules added, which are numbered from ``first``."""
    pair = symbols[:-1] << np.uint64(32) | symbols[1:]
    slot = (pair * _FACTOR >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
    weight = (np.bincount(slot, minlength=1 << _SLOT_BITS) << _SLOT_BITS)[slot] | slot
    # A pair wins where it outweighs both pairs that overlap it; in a run of one pair every second one may.
    same = np.concatenate([[False], weight[1:] == weight[:-1], [False]])
    place = np.arange(len(pair))
    odd = (place - np.maximum.accumulate(np.where(same[:-1], 0, place))) & 1
    up = np.concatenate([[True], weight[1:] > weight[:-1]])
    down = np.concatenate([weight[:-1] > weight[1:], [True]])
    won = np.flatnonzero((odd == 0) & (up | same[:-1]) & (down | same[1:]) & (weight >= LEAST_USES << _SLOT_BITS))
    # Of different pairs in one slot only one gets a rule in this pass.
    holder = np.zeros(1 << _SLOT_BITS, dtype=np.uint64)
    holder[slot[won]] = pair[won]
    won = won[holder[slot[won]] == pair[won]]
    useful = np.bincount(slot[won], minlength=1 << _SLOT_BITS) >= LEAST_USES
    won = won[useful[slot[won]]]
    number = np.cumsum(useful) - 1
    symbols = symbols.copy()
    symbols[won] = (first + number[slot[won]]).astype(np.uint64)
    keep = np.ones(len(symbols), dtype=bool)
    keep[won + 1] = False
    chosen = holder[useful]
    return symbols[keep], np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], axis=1)


def expand(grammar: Grammar, begin: int = 0, end: int | None = None) -> np.ndarray:
    """The ids from position ``begin`` to ``end``; only the symbols that cover them are expanded."""
    first, symbols = grammar.first_rule, grammar.symbols.astype(np.int64)
    size = np.concatenate([np.ones(first, dtype=np.int64), grammar.lengths.astype(np.int64)])
    ends = np.cumsum(size[symbols])
    total = int(ends[-1]) if len(ends) else 0
    end = total if end is None else min(end, total)
    if begin >= end:
        return np.zeros(0, dtype="<u4")
    low, high = np.searchsorted(ends, [begin, end - 1], side="right")
    skipped = int(ends[low] - size[symbols[low]])
    symbols = symbols[low : high + 1]
    used = np.unique(symbols[symbols >= first])
    flat, rules = used, grammar.rules.astype(np.int64).reshape(-1, 2)
    while len(flat) and flat.max() >= first:  # each step opens one level of rules
        is_rule = flat >= first
        at = np.cumsum(1 + is_rule) - 1 - is_rule
        opened = np.empty(len(flat) + int(is_rule.sum()), dtype=np.int64)
        opened[at[~is_rule]] = flat[~is_rule]
        opened[at[is_rule]], opened[at[is_rule] + 1] = rules[flat[is_rule] - first].T
        flat = opened
    # Ids stand for themselves; the ids of rule k begin where those of the used rules before it end.
    start = np.arange(len(size))
    start[used] = first + np.cumsum(size[used]) - size[used]
    table = np.concatenate([np.arange(first), flat])
    return table[spread(start[symbols], size[symbols])][begin - skipped : end - skipped].astype("<u4")


def _pack(ids: np.ndarray) -> list[dict]:
    """The blocks of a shard."""
    blocks = [compress(ids[a : a + BLOCK_IDS]) for a in range(0, len(ids), BLOCK_IDS)]
    return [{"first_rule": b.first_rule, "symbols": b.symbols.tobytes(), "rules": b.rules.tobytes(), "lengths": b.lengths.tobytes()} for b in blocks]


def _unpack(blocks: list[dict]) -> np.ndarray:
    return np.concatenate([expand(Grammar(b["first_rule"], *(np.frombuffer(b[c], dtype="<u4") for c in ("symbols", "rules", "lengths")))) for b in blocks])


def token_shards(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID, shard_ids: int = SHARD_IDS) -> DataFrame:
    """Encode all documents into shards, in ascending order of their ids.

    Null counts as the empty text, which leaves just the end id.  A null document id
    comes first; rows of one id follow each other in an order that their texts fix.
    Write the result as Parquet and read it with :func:`documents_of`."""
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    rows = rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, before = TaskContext.get().partitionId(), 0, 0
        coder = codec(SparkFiles.get(name))
        for batch in batches:
            keys, texts = batch.column("id"), batch.column("text")
            for a, b in runs(texts, RUN_BYTES):
                ids, size = encode_texts(texts[a:b], coder.encode, coder.bytes_of)
                ids = np.insert(ids, np.cumsum(size), end_id).astype("<u4")
                ends = np.cumsum(size + 1)
                while a < b:  # whole documents, as many as fit a shard, or one longer one
                    count = max(1, int(np.searchsorted(ends, shard_ids, side="right")))
                    held = int(ends[count - 1])
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([part], pa.int32()), "shard": pa.array([shard], pa.int32()), "before": pa.array([before], pa.int64()),
                        "ids_of": pa.array([keys[a : a + count].to_pylist()], pa.list_(keys.type)),
                        "counts": pa.array([np.diff(ends[:count], prepend=0).tolist()], pa.list_(pa.int64())),
                        "blocks": pa.array([_pack(ids[:held])], pa.list_(_BLOCK)),
                    })
                    a, shard, before = a + count, shard + 1, before + held
                    ids, ends = ids[held:], ends[count:] - held

    return rows.select("id", "text").mapInArrow(write, f"part int, shard int, before long, ids_of array<{kind}>, counts array<long>, blocks array<{BLOCK}>")


def documents_of(shards: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Documents read back from stored shards: id, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""
    kind = shards.schema["ids_of"].dataType.elementType.simpleString()
    # One row per writing task: where its first id lies among all ids.
    parts = shards.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids = _unpack(batch.column("blocks")[i].as_py())
                size = batch.column("counts")[i].values.to_numpy()
                ends = np.cumsum(size)
                start = ends - size + batch.column("begin")[i].as_py()
                data = pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(np.concatenate([[0], ends * 4])), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([batch.column("ids_of")[i].values, pa.array(start), pa.array(size), data.cast(pa.binary())], ["id", "start", "n_tokens", "ids"])

    placed = shards.join(parts, "part").select("ids_of", "counts", "blocks", (F.col("before") + F.col("offset")).alias("begin"))
    return placed.mapInArrow(read, f"id {kind}, start long, n_tokens long, ids binary").withColumnRenamed("id", id_col)


def stored_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents as shards, read them back, and return each document's place and checksum."""
    bound_batches(spark, 4000)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    shards = store(token_shards(docs, tokenizer_path(tokenizer_dir)), "token_shards")
    return documents_of(shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
