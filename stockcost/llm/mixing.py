"""Mixing of sources, languages and topics to target token shares.

Documents are counted into cells, one per combination of categories.  Iterative
proportional fitting rakes the cells' token weights to the target share of every
category of one dimension after another until all dimensions fit.  A document is
then sampled with the probability that gives its cell its weight, within a token
budget; a hash of its id decides, so the same documents are drawn again.

A missing category is a category of its own.  Empty texts have no tokens, count
as one, and are sampled like others of their cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from stockcost.llm.words import hash_words, runs
from stockcost.session import discard, store

TOPICS = 8
TOPIC_BUCKETS = 512
MISSING = "(missing)"
OTHER = "(other)"


def word_profile(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word count of each text, and its hashed words damped by the logarithm and scaled to length 1."""
    counts, profiles = [np.zeros(0, dtype=np.int64)], [np.zeros((0, TOPIC_BUCKETS), dtype=np.float32)]
    for begin, end in runs(texts):
        words, n = hash_words(texts.slice(begin, end - begin)), end - begin
        cell = words.owner() * TOPIC_BUCKETS + (words.hashes % np.uint64(TOPIC_BUCKETS)).astype(np.int64)
        seen = np.log1p(np.bincount(cell, minlength=n * TOPIC_BUCKETS).reshape(n, TOPIC_BUCKETS)).astype(np.float32)
        counts.append(np.diff(words.first))
        profiles.append(seen / np.maximum(1e-9, np.linalg.norm(seen, axis=1))[:, None])
    return np.concatenate(counts), np.concatenate(profiles)


def _points(profiles: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(profiles.to_pylist()), dtype=np.float16).reshape(-1, TOPIC_BUCKETS).astype(np.float32)


def _far_profile(profiles: DataFrame, centres: np.ndarray) -> np.ndarray | None:
    """A profile drawn with a chance in proportion to its distance from the nearest centre; none if there are no profiles."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                nearest = np.max(_points(batch.column("profile")) @ centres.T, axis=1, initial=0)
                # The shortest of waiting times with these rates falls to each in proportion to its rate.
                wait = -np.log(batch.column("luck").to_numpy()) / np.maximum(1e-9, 1 - nearest)
                first = int(wait.argmin())
                yield pa.RecordBatch.from_arrays([pa.array(wait[first : first + 1], pa.float64()), batch.column("profile").slice(first, 1)], ["wait", "profile"])

    found = profiles.mapInArrow(pick, "wait double, profile binary").agg(F.min_by("profile", F.struct("wait", "profile"))).first()[0]
    return None if found is None else _points(pa.array([found], pa.binary()))


def fit_topics(docs: DataFrame, text_col: str = "text", topics: int = TOPICS, rounds: int = 20) -> np.ndarray:
    """Topic centres by k-means on the word profiles of all documents that have words."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = word_profile(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in found[counts > 0].astype(np.float16)], pa.binary())], ["profile"])

    # Luck depends on the profile alone, so the same documents give the same topics however they are partitioned.
    luck = (F.pmod(F.xxhash64("profile"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    profiles = store(docs.select(text_col).mapInArrow(profile, "profile binary").withColumn("luck", luck), "profiles")
    centres = np.zeros((0, TOPIC_BUCKETS), dtype=np.float32)
    while len(centres) < topics and (far := _far_profile(profiles, centres)) is not None:
        centres = np.concatenate([centres, far])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(centres.shape)
        for batch in batches:
            points = _points(batch.column("profile"))
            nearest = np.argmax(points @ centres.T, axis=1)
            for k in np.unique(nearest):
                total[k] += points[nearest == k].sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    for _ in range(rounds if len(centres) else 0):
        total = np.sum([np.frombuffer(row.total) for row in profiles.mapInArrow(add, "total binary").collect()], axis=0).reshape(centres.shape)
        length = np.linalg.norm(total, axis=1, keepdims=True)
        before, centres = centres, np.where(length > 0, total / np.maximum(length, 1e-9), centres).astype(np.float32)
        if np.abs(centres - before).max() < 1e-6:
            break
    discard(profiles)
    return centres if len(centres) else np.zeros((1, TOPIC_BUCKETS), dtype=np.float32)


def with_topics(docs: DataFrame, centres: np.ndarray, text: str) -> DataFrame:
    """Add ``tokens``, the number of words (at least 1), and ``topic``, the nearest topic centre."""

    @arrow_udf("struct<tokens: bigint, topic: string>")
    def describe(texts: pa.Array) -> pa.Array:
        counts, profiles = word_profile(texts)
        nearest = np.argmax(profiles @ centres.T, axis=1)
        return pa.StructArray.from_arrays([pa.array(np.maximum(1, counts)), pa.array([f"topic{k}" for k in nearest], pa.string())], ["tokens", "topic"])

    return docs.withColumn("described", describe(F.col(text))).select("*", "described.*").drop("described")


def large_categories(docs: DataFrame, column: str, least_share: float) -> list[str]:
    """Categories with at least ``least_share`` of all tokens, of which there are at most ``1 / least_share``."""
    total = docs.agg(F.sum("tokens")).first()[0] or 0
    sizes = docs.groupBy(column).agg(F.sum("tokens").alias("size"))
    return [row[0] for row in sizes.where(F.col("size") >= total * least_share).collect()]


def pool_small(docs: DataFrame, column: str, large: list[str]) -> DataFrame:
    """Let all categories but the large ones count as one."""
    known = docs.sparkSession.createDataFrame([(name,) for name in large], "large string")
    joined = docs.join(F.broadcast(known), F.col(column) == F.col("large"), "left")
    return joined.withColumn(column, F.coalesce("large", F.lit(OTHER))).drop("large")


def tempered_shares(categories: np.ndarray, tokens: np.ndarray, power: float) -> dict[str, float]:
    """Target shares in proportion to a power of the present ones; below 1 it lifts small categories."""
    names, at = np.unique(categories, return_inverse=True)
    return dict(zip(names.tolist(), (np.bincount(at, tokens) ** power).tolist()))


def rake(cells: dict[str, np.ndarray], tokens: np.ndarray, targets: dict[str, dict[str, float]], tolerance: float = 1e-6, sweeps: int = 1000) -> np.ndarray:
    """Token weights of the cells that fit the target shares of every dimension.

    ``cells`` has the category of each cell by dimension.  Categories without a
    target get weight 0, targets without tokens are left out, and shares count
    relative to their sum.  Weights sum to the tokens.  Raking ends when no weight
    changes by more than ``tolerance`` of itself, or after ``sweeps`` rounds where
    targets contradict each other."""
    weight, total = tokens.astype(np.float64), float(tokens.sum())
    dimensions = []
    for name, shares in targets.items():
        found, at = np.unique(cells[name], return_inverse=True)
        goal = np.array([shares.get(category, 0.0) for category in found.tolist()])
        dimensions.append((at, goal / max(goal.sum(), 1e-300) * total))
    for _ in range(sweeps):
        before = weight
        for at, goal in dimensions:
            present = np.bincount(at, weight, minlength=len(goal))
            weight = weight * np.divide(goal, present, out=np.zeros_like(goal), where=present > 0)[at]
        if np.all(np.abs(weight - before) <= tolerance * before):
            break
    return weight


def calibrate(weight: np.ndarray, tokens: np.ndarray, keep: float) -> np.ndarray:
    """Probabilities in proportion to weight over tokens, at most 1, that draw ``keep`` of all tokens on average.

    Where even probability 1 for every cell with a weight draws fewer, all of those are drawn."""
    ratio = weight / np.maximum(tokens, 1)
    low, high = 0.0, 1 / max(float(ratio[ratio > 0].min(initial=np.inf)), 1e-300) if (ratio > 0).any() else 0.0
    for _ in range(200):
        middle = (low + high) / 2
        if (tokens * np.minimum(1, ratio * middle)).sum() < keep * tokens.sum():
            low = middle
        else:
            high = middle
    return np.minimum(1, ratio * high)


def sampling_rates(docs: DataFrame, powers: dict[str, float], keep: float) -> DataFrame:
    """One row per cell of documents that have ``tokens`` and the dimensions named in ``powers``: ``factor``, by which its token weight differs from its tokens, and ``probability``.

    The number of cells is bounded by the numbers of categories, so they are raked on the driver."""
    table = docs.groupBy(*powers).agg(F.sum("tokens").alias("tokens")).orderBy(*powers).toArrow()
    cells = {name: np.array(table[name].to_pylist(), dtype=object).astype(str) for name in powers}
    tokens = table["tokens"].to_numpy().astype(np.float64)
    weight = rake(cells, tokens, {name: tempered_shares(cells[name], tokens, power) for name, power in powers.items()})
    rates = table.drop_columns("tokens").append_column("factor", pa.array(weight / np.maximum(tokens, 1))).append_column("probability", pa.array(calibrate(weight, tokens, keep)))
    return docs.sparkSession.createDataFrame(rates)


def draw(identity: str) -> Column:
    """A repeatable number from 0 to 1 for each id."""
    return F.pmod(F.xxhash64(F.col(identity), F.lit("mixing")), F.lit(1 << 52)) / float(1 << 52)


def category(column: str) -> Column:
    """A column as text in which null is a category of its own."""
    return F.coalesce(F.col(column).cast("string"), F.lit(MISSING))


# Powers below 1 lift small sources and languages; topics keep their shares.
POWERS = {"source": 0.7, "lang": 0.7, "topic": 1.0}
KEEP = 0.8
# Smaller sources and languages count as one, so there are at most 1,001 * 101 * TOPICS cells.
LEAST_SHARE = {"source": 0.001, "lang": 0.01}


class Mix(NamedTuple):
    """What a corpus needs to be sampled: topic centres, large categories and the rates of all cells."""

    centres: np.ndarray
    large: dict[str, list[str]]
    rates: DataFrame

    def plan(self, docs: DataFrame, id_col: str, tokens_known: bool = False) -> DataFrame:
        """Add ``weight`` in tokens, ``probability`` and ``sampled`` to rows with ``text``, ``source`` and ``lang``."""
        described = docs if tokens_known else with_topics(docs, self.centres, "text")
        for column, names in self.large.items():
            described = pool_small(described, column, names)
        planned = described.join(F.broadcast(self.rates), list(POWERS))
        return planned.withColumn("weight", F.col("tokens") * F.col("factor")).drop("factor").withColumn("sampled", draw(id_col) < F.col("probability"))


def fit_mix(rows: DataFrame, id_col: str, keep: float = KEEP) -> tuple[Mix, DataFrame]:
    """Fit a mix to rows with an id, ``text``, ``source`` and ``lang``; also returns the rows' categories and tokens."""
    centres = fit_topics(rows)
    described = store(with_topics(rows.select(id_col, "text", "source", "lang"), centres, "text").drop("text"), "described")
    large, pooled = {}, described
    for column, share in LEAST_SHARE.items():
        large[column] = large_categories(described, column, share)
        pooled = pool_small(pooled, column, large[column])
    return Mix(centres, large, sampling_rates(pooled, POWERS, keep)), described


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sampling plan of every document: its categories, token weight, probability and whether it is drawn."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    mix, described = fit_mix(docs.select("doc_id", "text", category("source").alias("source"), category("lang").alias("lang")), "doc_id")
    return mix.plan(described, "doc_id", tokens_known=True).select("doc_id", *POWERS, "tokens", "weight", "probability", "sampled")


def draw_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", lang_col: str = "lang", keep: float = KEEP) -> DataFrame:
    """The documents that the mix draws, all columns unchanged."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    name = dict(zip(docs.columns, names))
    rows = docs.toDF(*names).withColumns({"text": F.col(name[text_col]), "source": category(name[source_col]), "lang": category(name[lang_col])})
    mix, described = fit_mix(rows, name[id_col], keep)
    discard(described)
    return mix.plan(rows, name[id_col]).where("sampled").select(*names).toDF(*docs.columns)
