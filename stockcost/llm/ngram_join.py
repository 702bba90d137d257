"""Exact Jaccard self-join of texts on their word shingles.

Every text becomes the set of its distinct shingles of ``width`` words.  Two sets
link when the size of their intersection is at least ``percent`` per cent of that
of their union.  An index list names the sets that hold one of its smallest
shingle hashes; two sets that link always meet in such a list.

Relations between sets save most comparisons:

* Equal sets are one set from the start.
* In every list each set is first compared with the list's leader, its smallest
  id.  Sets linked with one leader share its component, so their answers follow
  from the leader's and they are not compared with each other.
* What is left are lists that span several components.  Each set is compared with
  the nearest one of another component first; only then are all pairs compared
  that are still in different components.  The lists are sorted by set size
  and read in blocks: blocks whose sizes are too far apart are skipped, and
  a bitmap of each set, which bounds the difference of two sets from below, rules
  out nearly all other pairs.
* Sets that the last pairs connect form groups, and the same group found in many
  lists is read once.  A group's task compares its full sets and returns only the
  links that join components, so no table of all its pairs is ever made.

Other candidates are compared by their full sets after a join.  A text with fewer words than a
shingle is one shingle; a text without words, or null, is empty and links with
nothing.  Rows without an id have no component; rows that share an id are one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from stockcost.llm.graph import components, join_groups
from stockcost.llm.words import combine, hash_words, mix, runs
from stockcost.session import discard, store, store_last

# A bitmap has at least half as many bits as its set has items: unrelated sets then differ in more
# bits than sets that link may.
LEAST_BITS = 512
BLOCK = 512
# Stored hashes keep 40 bits, enough to compare two sets without chance matches.
_HASH_BYTES = 5


def pack(hashes: np.ndarray) -> bytes:
    """Sorted 64-bit hashes as 5 bytes each, most significant first."""
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // _HASH_BYTES, 8), dtype=np.uint8)
    wide[:, 8 - _HASH_BYTES :] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, _HASH_BYTES)
    return wide.reshape(-1).view(">u8").astype(np.int64)


def shingle_sets(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Per row: id, number of distinct shingles ``n``, digest ``same`` that equal sets share, the packed ``items`` and a bitmap with the parity of each bucket, which grows with the set."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for begin, end in runs(texts):
                words = hash_words(texts.slice(begin, end - begin))
                shingles = combine(words.hashes, width)
                n, same, items, bits = [], [], [], []
                for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
                    found = np.unique(shingles[a : b - width + 1]) if b - a >= width else combine(words.hashes[a:b], b - a)[: b > a]
                    n.append(len(found))
                    same.append(np.array([found.sum(), mix(found).sum()], dtype=np.uint64).tobytes())
                    items.append(pack(found))
                    size = max(LEAST_BITS, (1 << len(found).bit_length()) // 2)
                    parity = np.bincount((found & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
                    bits.append(np.packbits(parity.astype(np.uint8)).tobytes())
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(begin, end - begin), pa.array(n, pa.int64()), pa.array(same, pa.binary()), pa.array(items, pa.binary()), pa.array(bits, pa.binary())], ["id", "n", "same", "items", "bits"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(build, "id long, n long, same binary, items binary, bits binary")


def index_lists(sets: DataFrame, percent: int) -> DataFrame:
    """Lists with at least two sets: ``token``, ``id``, and ``leader``, the smallest id of the list."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            keep = [unpack(items[: _HASH_BYTES * (n - (percent * n + 99) // 100 + 1)]) for items, n in zip(batch.column("items").to_pylist(), batch.column("n").to_pylist())]
            if keep:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keep)), pa.array(np.repeat(ids, [len(k) for k in keep]))], ["token", "id"])

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by token and id; only the last list's leader is carried from batch to batch.
        held = token = leader = None
        for batch in batches:
            tokens, ids = (batch.column(c).to_numpy() for c in ("token", "id"))
            if not len(tokens):
                continue
            if held is not None:
                tokens, ids = np.append(held[0], tokens), np.append(held[1], ids)
            new = np.append(True, tokens[1:] != tokens[:-1])
            leaders = ids[np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))]
            if tokens[0] == token:
                leaders[tokens == token] = leader
            alone = new & np.append(new[1:], True) & (tokens != token)
            held = (tokens[-1], ids[-1]) if alone[-1] else None
            token, leader = (None, None) if held else (tokens[-1], leaders[-1])
            yield pa.RecordBatch.from_arrays([pa.array(tokens[~alone]), pa.array(ids[~alone]), pa.array(leaders[~alone])], ["token", "id", "leader"])

    postings = sets.where("n > 0").select("id", "n", "items").mapInArrow(post, "token long, id long")
    return postings.repartition("token").sortWithinPartitions("token", "id").mapInArrow(lead, "token long, id long, leader long")


class Bitmaps:
    """Parity bitmaps of many sets, halved where needed to compare sets of different sizes."""

    def __init__(self, column: pa.Array):
        self.rows = column.to_pylist()
        self.size = np.array([len(row) for row in self.rows], dtype=np.int64)
        self._folded: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _fold(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Bitmaps of ``size`` bytes for the sets that have this or twice this size, and where each set's is."""
        if size not in self._folded:
            place = np.zeros(len(self.rows), dtype=np.int64)
            parts, begin = [], 0
            for factor in (1, 2):
                chosen = np.flatnonzero(self.size == size * factor)
                bits = np.frombuffer(b"".join(self.rows[i] for i in chosen), dtype=np.uint64).reshape(len(chosen), factor, size // 8)
                parts.append(np.bitwise_xor.reduce(bits, axis=1))
                place[chosen] = np.arange(begin, begin + len(chosen))
                begin += len(chosen)
            self._folded[size] = np.concatenate(parts), place
        return self._folded[size]

    def differ(self, mine: np.ndarray, other: "Bitmaps", theirs: np.ndarray) -> np.ndarray:
        """At least so many elements lie in one of the two sets only; bitmaps may differ in size by one halving."""
        sizes, out = np.minimum(self.size[mine], other.size[theirs]), np.zeros(len(mine), dtype=np.int64)
        for size in np.unique(sizes).tolist():
            at = np.flatnonzero(sizes == size)
            (a, place_a), (b, place_b) = self._fold(size), other._fold(size)
            step = max(1, (1 << 22) // size)
            for k in range(0, len(at), step):
                part = at[k : k + step]
                out[part] = np.bitwise_count(a[place_a[mine[part]]] ^ b[place_b[theirs[part]]]).sum(axis=1, dtype=np.int64)
        return out


def _may_link(percent: int):
    """Whether sizes and bitmaps leave room for a link."""

    @arrow_udf(T.BooleanType())
    def check(n_a: pa.Array, n_b: pa.Array, bits_a: pa.Array, bits_b: pa.Array) -> pa.Array:
        x, y = n_a.to_numpy(), n_b.to_numpy()
        ok = 100 * np.minimum(x, y) >= percent * np.maximum(x, y)
        at = np.flatnonzero(ok)
        ok[at] = _reachable((x + y)[at], Bitmaps(bits_a).differ(at, Bitmaps(bits_b), at), percent)
        return pa.array(ok)

    return check


def _reachable(total: np.ndarray, differ: np.ndarray, percent: int) -> np.ndarray:
    """At least ``differ`` elements lie in one set only: is 100 * intersection >= percent * union possible?"""
    return 100 * (total - differ) >= percent * (total + differ)


def _links(percent: int):
    """Whether two packed sets link."""

    @arrow_udf(T.BooleanType())
    def check(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a.to_pylist(), b.to_pylist()):
            x, y = unpack(x), unpack(y)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    return check


def verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a`` and ``b`` whose sets link."""
    small = sets.select("id", "n", "bits")
    side = lambda table, end: table.toDF(*(end if c == "id" else f"{c}_{end}" for c in table.columns))
    near = pairs.join(side(small, "a"), "a").join(side(small, "b"), "b").where(_may_link(percent)("n_a", "n_b", "bits_a", "bits_b")).select("a", "b")
    near = store(near, "near_pairs")
    full = sets.select("id", "items")
    wanted = near.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    full = full.join(wanted, "id", "left_semi")
    return near.join(side(full, "a"), "a").join(side(full, "b"), "b").where(_links(percent)("items_a", "items_b")).select("a", "b")


def _possible_pairs(members: pa.Table, part: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs x < y of members, sorted by size, that are in different components and that sizes and bitmaps leave possible.

    They come in blocks, each sorted by x, with the least share of elements that the two do not have in common.  The caller may join components in ``part`` between blocks."""
    n, bits = members["n"].to_numpy(), Bitmaps(members["bits"])
    for i in range(0, len(n), BLOCK):
        a = slice(i, i + BLOCK)
        for j in range(i, len(n), BLOCK):
            b = slice(j, j + BLOCK)
            if 100 * n[a][-1] < percent * n[b][0]:
                break  # every later block holds still larger sets
            open_pairs = (part[a][:, None] != part[b][None, :]) & (100 * n[a][:, None] >= percent * n[b][None, :])
            if i == j:
                open_pairs = np.triu(open_pairs, 1)
            x, y = np.nonzero(open_pairs)
            x, y = x + i, y + j
            differ = bits.differ(x, bits, y)
            ok = _reachable(n[x] + n[y], differ, percent)
            yield x[ok], y[ok], differ[ok] / (n[x] + n[y])[ok]


def _by_size(members: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Members sorted by size, their ids and a copy of their components."""
    members = members.sort_by([("n", "ascending"), ("id", "ascending")])
    return members, members["id"].to_numpy(), members["component"].to_numpy().copy()


def _pairs(p: np.ndarray, q: np.ndarray) -> pa.Table:
    return pa.table({"a": pa.array(np.minimum(p, q), pa.int64()), "b": pa.array(np.maximum(p, q), pa.int64())})


def _with_components(rows: DataFrame, parts: DataFrame) -> DataFrame:
    return rows.join(parts.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))


def _mixed_lists(lists: DataFrame, sets: DataFrame, parts: DataFrame) -> DataFrame:
    """Members of the lists that span several components."""
    # Leaders have been compared with their whole lists already.
    rows = _with_components(lists.where("id > leader").select("token", "id"), parts)
    mixed = rows.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("id")).alias("who"))
    # Lists with the same members, as a shared passage leaves them, are read once.
    mixed = mixed.where("low < high").groupBy("low", "high", "members", "who").agg(F.min("token").alias("token")).select("token")
    return rows.join(mixed, "token", "left_semi").join(sets.select("id", "n", "bits"), "id")


def across_components(lists: DataFrame, sets: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Each set of a list with the nearest of the sets after it that is in another component, if a link is possible."""

    def nearest(members: pa.Table) -> pa.Table:
        members, ids, part = _by_size(members)
        share, partner = np.full(len(ids), np.inf), np.zeros(len(ids), dtype=np.int64)
        for x, y, apart in _possible_pairs(members, part, percent):
            order = np.lexsort((ids[y], apart, x))
            order = order[np.append(True, np.diff(x[order]) > 0)[: len(order)]]
            order = order[apart[order] < share[x[order]]]
            share[x[order]], partner[x[order]] = apart[order], y[order]
        found = np.flatnonzero(share < np.inf)
        return _pairs(ids[found], ids[partner[found]])

    return _mixed_lists(lists, sets, parts).groupBy("token").applyInArrow(nearest, "a long, b long").distinct()


def joining_links(lists: DataFrame, sets: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Links ``a`` and ``b`` that join all components with a link between them in some list."""

    def gather(members: pa.Table) -> pa.Table:
        members, ids, part = _by_size(members)
        group, paired = np.arange(len(ids)), np.zeros(len(ids), dtype=bool)
        for x, y, _ in _possible_pairs(members, part, percent):
            paired[x] = paired[y] = True
            while (group[x] != group[y]).any():
                np.minimum.at(group, np.maximum(group[x], group[y]), np.minimum(group[x], group[y]))
                while (group != group[group]).any():
                    group = group[group]
        # Equal groups get equal names, whatever list they are from.
        name = np.zeros(len(ids), dtype=np.uint64)
        np.add.at(name, group, mix(ids.astype(np.uint64) + np.uint64(1)))
        return pa.table({"group": name[group][paired].view(np.int64), "id": ids[paired]})

    def connect(members: pa.Table) -> pa.Table:
        members, ids, part = _by_size(members)
        n, items = members["n"].to_numpy(), [unpack(packed) for packed in members["items"].to_pylist()]
        known, codes = np.unique(np.concatenate(items), return_inverse=True)
        codes = np.split(codes, np.cumsum([len(found) for found in items])[:-1])
        mine, links = np.zeros(len(known), dtype=bool), []
        for x, y, _ in _possible_pairs(members, part, percent):
            for i, others in zip(np.unique(x).tolist(), np.split(y, np.flatnonzero(np.diff(x)) + 1)):
                mine[codes[i]] = True
                for j in others.tolist():
                    if part[i] != part[j]:
                        both = np.count_nonzero(mine[codes[j]])
                        if 100 * both >= percent * (n[i] + n[j] - both):
                            links.append((ids[i], ids[j]))
                            part[part == part[j]] = part[i]
                mine[codes[i]] = False
        return _pairs(*np.array(links, dtype=np.int64).reshape(-1, 2).T)

    groups = store(_mixed_lists(lists, sets, parts).groupBy("token").applyInArrow(gather, "group long, id long").distinct(), "groups")
    full = sets.select("id", "n", "bits", "items").join(groups.select("id").distinct(), "id", "left_semi")
    return _with_components(groups, parts).join(full, "id").groupBy("group").applyInArrow(connect, "a long, b long").distinct()


def link_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``, the smallest id that links reach."""
    sets = store(shingle_sets(docs, id_col, text_col, width), "shingle_sets")
    known = sets.where("id is not null")
    equal = known.where("n > 0").groupBy("same").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("members")).where("members > 1").select("same", "first")
    copies = store(join_groups(known.where("n > 0").select("id", "same"), equal, "same").where("id > first").select("id", "first").distinct(), "equal_sets")
    one_each = known.join(copies, "id", "left_anti")
    lists = store(index_lists(one_each, percent), "index_lists")
    with_leader = lists.where("id > leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    links = store(verify(with_leader, sets, percent), "links")
    parts = components(links)
    # Nearest sets first: their links join most components, so few pairs are left to compare in full.
    links = links.unionByName(store(verify(across_components(lists, sets, parts, percent), sets, percent), "links"))
    parts = components(links)
    links = links.unionByName(store(joining_links(lists, sets, parts, percent), "links"))
    discard(lists)
    parts = components(links.unionByName(copies.select(F.col("first").alias("a"), F.col("id").alias("b"))))
    return sets.select("id", F.col("n").alias("n_shingles")).join(parts.withColumnRenamed("node", "id"), "id", "left").select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def keep_one_of_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each component; all columns unchanged."""

    def similar() -> DataFrame:
        found = link_components(docs, id_col, text_col, width, percent)
        return found.where(F.col(id_col) != F.col("component_id")).select(id_col)

    dropped = store_last(docs.sparkSession, similar, "similar_documents")
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents that share at least 85 % of their distinct 4-word shingles."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return link_components(docs, width=4, percent=85)
