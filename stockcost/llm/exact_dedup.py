"""Exact deduplication of texts behind a two-pass Bloom filter.

The first pass counts, in a filter of fixed size, how often each text digest may
occur.  The second pass looks every digest up: a text that surely occurs once
passes straight through, and only rows that may be repeated are shuffled and
compared by their full digest.  False alarms cost a little shuffle and never
change a result.

Texts are equal when they are identical after lower-casing A-Z.  Null counts as
the empty text.  Of equal texts the row with the largest id stays, a null id
being the smallest; of rows that also share the id, one stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from stockcost.llm.words import text_bytes
from stockcost.session import store

# Cells of one filter: two bits each, so 2**27 cells take 32 MB on every executor.
FILTER_CELLS = 1 << 27
CELLS_PER_ROW = 16
PROBES = 4
# Rows are dealt to at most this many tasks to build a filter, which bounds what is merged.
BUILDERS = 32
_PIECE = 1 << 17


@arrow_udf(T.BinaryType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of each text in UTF-8 after lower-casing A-Z; null counts as empty."""
    data, at = text_bytes(texts)
    view = memoryview(np.ascontiguousarray(data))
    return pa.array([hashlib.sha256(bytes(view[a:b]).lower()).digest() for a, b in zip(at[:-1].tolist(), at[1:].tolist())], pa.binary())


def _cells(digests: pa.Array, cells: int) -> np.ndarray:
    """The filter cells of each digest, one row per digest."""
    words = np.frombuffer(b"".join(digests.to_pylist()), dtype="<u4").reshape(-1, 8)
    return words[:, 1 : 1 + PROBES].astype(np.int64) % cells


def build_filter(digests: DataFrame, cells: int) -> np.ndarray:
    """Bits that are set for cells hit at least twice by the ``digest`` column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(cells, dtype=bool), np.zeros(cells, dtype=bool)
        for batch in batches:
            for probe in _cells(batch.column(0), cells).T:
                hit, n = np.unique(probe, return_counts=True)
                again[hit] |= once[hit] | (n > 1)
                once[hit] = True
        for piece in range(0, cells, _PIECE):
            part = slice(piece, piece + _PIECE)
            if once[part].any():
                yield pa.RecordBatch.from_pylist([{"piece": piece, "once": np.packbits(once[part]).tobytes(), "again": np.packbits(again[part]).tobytes()}], pa.schema([("piece", pa.int64()), ("once", pa.binary()), ("again", pa.binary())]))

    def merge(parts: pa.Table) -> pa.Table:
        once = again = np.zeros(0, dtype=np.uint8)
        for row in parts.to_pylist():
            a, b = np.frombuffer(row["once"], dtype=np.uint8), np.frombuffer(row["again"], dtype=np.uint8)
            again = again | b | (once & a) if len(once) else b
            once = once | a if len(once) else a
        return pa.table({"piece": parts["piece"][:1], "again": [again.tobytes()]})

    parts = digests.select("digest").coalesce(BUILDERS).mapInArrow(count, "piece long, once binary, again binary")
    again = np.zeros((cells + 7) // 8, dtype=np.uint8)
    for row in parts.groupBy("piece").applyInArrow(merge, "piece long, again binary").toLocalIterator():
        bits = np.frombuffer(row["again"], dtype=np.uint8)
        again[row["piece"] // 8 : row["piece"] // 8 + len(bits)] = bits
    return again


def may_repeat(spark: SparkSession, filter_bits: np.ndarray, cells: int):
    """A column function that tells which digests may occur more than once."""
    shared = spark.sparkContext.broadcast(filter_bits)

    @arrow_udf("boolean")
    def look_up(digests: pa.Array) -> pa.Array:
        found = np.ones(len(digests), dtype=bool)
        for probe in _cells(digests, cells).T:
            found &= (shared.value[probe >> 3] >> (7 - (probe & 7)).astype(np.uint8)) & 1 == 1
        return pa.array(found)

    return look_up


def label_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_cells: int = FILTER_CELLS) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the id that stays), ``group_size``, ``kept`` and ``digest``.

    Digests are cut into slices by their first bits when one filter would be too
    small for all of them, so that the filter stays selective at any size."""
    rows = docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"), F.monotonically_increasing_id().alias("row"))
    rows = store(rows, "text_digests")
    total = rows.count()
    slices = max(1, -(-total * CELLS_PER_ROW // max_cells))
    cells = min(max_cells, 1 << max(10, (total * CELLS_PER_ROW // slices).bit_length()))
    slice_no = F.conv(F.hex(F.substring("digest", 1, 3)), 16, 10).cast("long") % slices
    labelled = None
    for number in range(slices):
        part = rows.where(slice_no == number) if slices > 1 else rows
        repeated = may_repeat(docs.sparkSession, build_filter(part, cells), cells)
        part = part.withColumn("again", repeated("digest"))
        single = part.where(~F.col("again")).select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
        suspects = part.where("again")
        groups = suspects.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("top"), F.count(F.lit(1)).alias("group_size"))
        copies = suspects.join(groups, "digest").select("id", F.col("top.id").alias("keep_id"), "group_size", (F.col("row") == F.col("top.row")).alias("kept"), "digest")
        both = single.unionByName(copies)
        labelled = both if labelled is None else labelled.unionByName(both)
    return labelled.withColumnRenamed("id", id_col)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_cells: int = FILTER_CELLS) -> DataFrame:
    """``docs`` with one row per distinct text, all columns unchanged.

    Rows whose text surely occurs once are passed on where they are; the others
    are grouped by digest, copies being combined before they are shuffled."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    rows = docs.toDF(*names)
    identity, text = names[docs.columns.index(id_col)], names[docs.columns.index(text_col)]
    digests = store(rows.select(text_digest(F.col(text)).alias("digest")), "text_digests")
    total = digests.count()
    cells = min(max_cells, 1 << max(10, (total * CELLS_PER_ROW).bit_length()))
    repeated = may_repeat(docs.sparkSession, build_filter(digests, cells), cells)
    rows = rows.withColumn("digest", text_digest(F.col(text))).withColumn("again", repeated("digest"))
    single = rows.where(~F.col("again")).select(*names)
    best = rows.where("again").groupBy("digest").agg(F.max_by(F.struct(*names), F.struct(F.col(identity))).alias("top"))
    return single.unionByName(best.select("top.*")).toDF(*docs.columns)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are exact copies, and which row of each group of copies stays."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return label_copies(docs).withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
