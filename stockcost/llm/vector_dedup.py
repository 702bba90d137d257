"""Near-duplicate vectors by a forest of random-projection trees.

Every tree halves the vectors again and again along random directions.  Vectors
near a split go to both sides, so close pairs seldom part, and never in all trees
but for a vanishing share.  Vectors that meet in a leaf are compared exactly, in
blocks; a pair that meets more than once counts in its first common leaf only.
Each leaf returns link counts and a few links that connect what is linked, never
all pairs.

Vectors link when their labels are equal and their cosine, in double precision,
reaches the threshold.  Vectors that are null, empty, zero, or hold null or
non-finite numbers, and vectors without a label, link with nothing; nor do vectors
of different length.  Equal vectors are compared once.  Rows without an id are
returned without a component.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcost.llm.graph import components, join_groups
from stockcost.session import store

TREES = 6
LEAF_ROWS = 1000
# Trees are fitted to at most this many vectors; every vector is then sorted into them.
SAMPLE = 20_000
BLOCK = 1024
# A leaf with more rows is compared part by part, by several tasks.
PART_ROWS = 4096


class Forest(NamedTuple):
    """Full binary trees: ``directions[t, node]``, ``splits[t, node]``; children of node n are 2n+1 and 2n+2."""

    directions: np.ndarray
    splits: np.ndarray
    margin: float
    depth: int

    def leaves(self, vectors: np.ndarray, tree: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and leaf number of every place of the vectors in a tree; a vector may have several."""
        row, node = np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64)
        for _ in range(self.depth):
            side = np.einsum("ij,ij->i", vectors[row], self.directions[tree, node]) - self.splits[tree, node]
            left, right = side <= self.margin, side >= -self.margin
            row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left] + 1, 2 * node[right] + 2])
        return row, node


def fit_forest(sample: np.ndarray, depth: int, threshold: float, trees: int = TREES) -> Forest:
    """Split a sample of unit vectors at medians along random directions."""
    rng, size = np.random.default_rng(11), sample.shape[1] if len(sample) else 1
    nodes = 2**depth - 1
    directions = rng.standard_normal((trees, max(nodes, 1), size))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    splits = np.zeros((trees, max(nodes, 1)))
    for tree in range(trees):
        members = {0: sample}
        for node in range(nodes):
            mine = members.pop(node)
            along = mine @ directions[tree, node]
            splits[tree, node] = np.median(along) if len(along) else 0.0
            members[2 * node + 1], members[2 * node + 2] = mine[along <= splits[tree, node]], mine[along > splits[tree, node]]
    # Two vectors at the threshold lie about this far apart along a random direction.
    apart = np.sqrt(2 - 2 * threshold) / np.sqrt(size)
    return Forest(directions, splits, apart / 2, depth)


def _unit(column: pa.Array) -> np.ndarray:
    """Vectors of equal length, stored as bytes, scaled to length 1."""
    found = np.frombuffer(b"".join(column.to_pylist()), dtype=np.float64).reshape(len(column), -1)
    found = found / np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` as bytes, for rows that can link at all."""
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("v"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("v")
            values, at = column.flatten().to_numpy(), np.append(0, np.cumsum(column.value_lengths().to_numpy()))
            # Adding 0 turns a negative zero into a plain one, so equal vectors have equal bytes.
            packed = [(values[a:b] + 0.0).tobytes() for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(packed, pa.binary())], ["id", "label", "vector"])

    return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite).mapInArrow(pack, "id long, label string, vector binary")


def compare_leaf(rows: pa.Table, threshold: float) -> pa.Table:
    """Link counts and connecting links of the vectors of one leaf, or of two parts of it."""
    first, second = rows["part_a"][0].as_py(), rows["part_b"][0].as_py()
    part = rows["part"].to_numpy()
    order = np.argsort(part, kind="stable")
    ids, many, part = rows["id"].to_numpy()[order], rows["members"].to_numpy()[order], part[order]
    vectors = _unit(rows["vector"].combine_chunks())[order]
    earlier = rows["earlier"].to_pylist()
    places = {leaf: k for k, leaf in enumerate(sorted({leaf for row in earlier for leaf in row}))}
    met = np.zeros((len(ids), len(places)), dtype=np.float32)
    for k, row in enumerate(order.tolist()):
        met[k, [places[leaf] for leaf in earlier[row]]] = 1
    links, root = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
    begin = int(np.searchsorted(part, second)) if first != second else 0
    for i in range(0, begin if first != second else len(ids), BLOCK):
        a = slice(i, min(i + BLOCK, begin) if first != second else i + BLOCK)
        for j in range(begin if first != second else i, len(ids), BLOCK):
            b = slice(j, j + BLOCK)
            near = vectors[a] @ vectors[b].T >= threshold
            if i == j and first == second:
                near = np.triu(near, 1)
            if not near.any():
                continue
            new = near & (met[a] @ met[b].T == 0) if places else near
            links[a] += new @ many[b]
            links[b] += many[a] @ new
            x, y = np.nonzero(near)
            _connect(root, x + i, y + j)
    return pa.table({"id": ids, "links": links, "root": ids[root]})


def _connect(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Let linked rows and all that they are connected with share the smallest root."""
    while len(x):
        a, b = root[x], root[y]
        apart = a != b
        x, y, a, b = x[apart], y[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", threshold: float = 0.98, trees: int = TREES, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """One row per row of ``vectors``: its id, ``n_links``, ``component_id`` (the smallest id that links reach) and ``kept``."""
    usable = store(usable_vectors(vectors, id_col, vector_col, label_col).withColumn("same", F.sha2(F.concat(F.col("vector"), F.encode("label", "utf-8")), 256)), "vectors")
    equal = usable.groupBy("same").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("members"))
    member = store(join_groups(usable.select("id", "same"), equal.where("members > 1"), "same").select("id", "first", "members"), "equal_vectors")
    single = usable.join(member.select("id"), "id", "left_anti").withColumn("members", F.lit(1).cast("long"))
    chosen = usable.join(member.where("id = first").select("id", "members").distinct(), "id")
    distinct = single.unionByName(chosen).withColumn("size", F.length("vector"))

    most = usable.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    picked = usable.select("vector").orderBy(F.xxhash64("same")).limit(SAMPLE).toArrow()["vector"].to_pylist() if most else []
    longest = max(map(len, picked), default=8)
    depth = int(min(np.ceil(np.log2(max(1, most / leaf_rows))), np.log2(max(1, len(picked) / 32)))) if picked else 0
    forest = fit_forest(_unit(pa.array([v for v in picked if len(v) == longest], pa.binary())) if picked else np.zeros((0, 1)), depth, threshold, trees)
    shared = usable.sparkSession.sparkContext.broadcast(forest)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = shared.value
        dimensions = forest.directions.shape[2]
        for batch in batches:
            if not batch.num_rows:
                continue
            units = np.zeros((batch.num_rows, dimensions))
            for k, vector in enumerate(batch.column("vector").to_pylist()):
                values = np.frombuffer(vector, dtype=np.float64)[:dimensions]
                units[k, : len(values)] = values / max(np.linalg.norm(values), 1e-300)
            earlier: list[list[int]] = [[] for _ in range(batch.num_rows)]
            for tree in range(trees):
                row, leaf = forest.leaves(units, tree)
                order = np.lexsort((leaf, row))
                row, leaf = row[order], leaf[order] * trees + tree
                before = []
                for r, l in zip(row.tolist(), leaf.tolist()):
                    before.append(list(earlier[r]))
                    earlier[r].append(l)
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(row)) for c in batch.columns), pa.array(leaf), pa.array(before, pa.list_(pa.int64()))], [*batch.schema.names, "leaf", "earlier"])

    columns = "id long, label string, vector binary, members long, size int"
    placed = store(distinct.select("id", "label", "vector", "members", "size").mapInArrow(place, f"{columns}, leaf long, earlier array<long>").withColumn("cell", F.struct("label", "size", "leaf")), "leaves")
    cells = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("parts"), F.count(F.lit(1)).alias("rows")).where("rows > 1").drop("rows")
    dealt = join_groups(placed.drop("label", "size", "leaf"), cells, "cell").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumns({"part_a": F.least("part", "other"), "part_b": F.greatest("part", "other")}).drop("parts", "other")
    found = store(dealt.groupBy("cell", "part_a", "part_b").applyInArrow(lambda rows: compare_leaf(rows, threshold), "id long, links long, root long"), "vector_links")

    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")).unionByName(member.select(F.col("id").alias("a"), F.col("first").alias("b"))))
    rows = vectors.select(F.col(id_col).cast("long").alias("id")).join(member, "id", "left")
    rows = rows.withColumn("same", F.coalesce("first", "id")).join(counts.withColumnRenamed("id", "same"), "same", "left").select("id", (F.coalesce("links", F.lit(0)) + F.coalesce("members", F.lit(1)) - 1).alias("n_links"))
    rows = rows.join(parts.withColumnRenamed("node", "id"), "id", "left").withColumn("component_id", F.coalesce("component", "id"))
    return rows.select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of all embeddings of equal label with a cosine of at least 0.98."""
    return link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
