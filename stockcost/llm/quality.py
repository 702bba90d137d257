"""Quality scores for texts, learned from pairs by the Bradley-Terry model.

A text's strength is a weighted sum of features of its characters, words and
lines.  The probability that a good text beats a bad one is the logistic
function of the difference of their strengths, so the weights come from a
logistic loss on feature differences.  Every labelled text is in several pairs: texts
are dealt into blocks, and Newton's method adds up slopes over all blocks.  The
strength below which the share of bad labels lies among the labelled texts becomes
the threshold: it has the score 0.7.

Null and empty texts have all features 0 and get a score like any other text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from stockcost.llm.words import hash_words, runs
from stockcost.session import discard, store

# Texts of each kind in a block, and the pairs that each text of the commoner kind is in.
BLOCK_TEXTS = 250
PARTNERS = 8
THRESHOLD_SCORE = 0.7

_KINDS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:?",
    "shout": b"!",
    "bar": b"|",
    "symbol": b"#$%&*+/<=>@\\^_`~{}[]",
    "quote": b"\"'()-",
    "blank": b" \t\r\x0b\x0c",
    "line": b"\n",
}
_KIND = np.full(256, len(_KINDS), dtype=np.uint8)  # bytes of letters outside ASCII are a kind of their own
for _i, _bytes in enumerate(_KINDS.values()):
    _KIND[list(_bytes)] = _i
_N_KINDS = len(_KINDS) + 1
_EDGES = (0.02, 0.1, 0.3)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features per text, each between 0 and 1."""
    blocks = [np.zeros((0, N_FEATURES), dtype=np.float32)]
    for begin, end in runs(texts):
        words = hash_words(texts.slice(begin, end - begin))
        n = end - begin
        size = np.diff(words.at)
        of_text = np.repeat(np.arange(n), size)
        kinds = np.bincount(of_text * _N_KINDS + _KIND[words.data], minlength=n * _N_KINDS).reshape(n, _N_KINDS)
        shares = kinds / np.maximum(size, 1)[:, None]
        owner, count = words.owner(), np.diff(words.first)
        many = np.maximum(count, 1)
        per_text = lambda flags: np.bincount(owner[flags], minlength=n) / many
        same_as_last = np.zeros(len(owner), dtype=bool)
        same_as_last[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
        kind_of_end = _KIND[words.data[words.end - 1]] if len(owner) else np.zeros(0, dtype=np.uint8)
        kind_of_start = _KIND[words.data[words.start]] if len(owner) else np.zeros(0, dtype=np.uint8)
        length = words.end - words.start
        distinct = _distinct(owner, words.hashes, n)
        basic = np.column_stack([
            shares,
            per_text(same_as_last),
            per_text(kind_of_end == 4),
            per_text(kind_of_end == 6),
            per_text((kind_of_start == 5) & (length == 1)),
            per_text((kind_of_start == 1) & (kind_of_end != 0)),
            per_text(length > 20),
            distinct / many,
            np.minimum(1, np.log1p(count) / 12),
        ])
        steps = [np.clip((basic - edge) / edge, -1, 1) * (size > 0)[:, None] for edge in _EDGES]
        blocks.append(np.column_stack([basic, np.sqrt(basic), *steps]).astype(np.float32))
    return np.concatenate(blocks)


def _distinct(owner: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """Distinct words of each text."""
    order = np.lexsort((hashes, owner))
    o, h = owner[order], hashes[order]
    new = np.ones(len(o), dtype=bool)
    new[1:] = (o[1:] != o[:-1]) | (h[1:] != h[:-1])
    return np.bincount(o[new], minlength=n)


N_BASIC = _N_KINDS + 8
N_FEATURES = N_BASIC * (2 + len(_EDGES))


class Ranker(NamedTuple):
    """Weights of the features, and the strength and scale that turn strengths into scores."""

    weights: np.ndarray
    threshold: float
    scale: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; at least 0.7 from the threshold on."""
        above = (features @ self.weights - self.threshold) / self.scale
        return 1 / (1 + np.exp(-np.clip(above + np.log(THRESHOLD_SCORE / (1 - THRESHOLD_SCORE)), -500, 500)))


@arrow_udf(T.ArrayType(T.FloatType()))
def feature_column(texts: pa.Array) -> pa.Array:
    """The features of each text."""
    values = text_features(texts)
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, N_FEATURES, dtype=np.int32), pa.array(values.ravel(), pa.float32()))


def pair_blocks(texts: DataFrame, good: int, bad: int, size: int = BLOCK_TEXTS) -> DataFrame:
    """Deal all texts into blocks with about ``size`` of the commoner kind and as many, or all, of the rarer one.

    A text of the rarer kind is in several blocks where its kind would not fill them.  One row per block, with the packed features of its ``good`` and ``bad`` texts."""
    many, few = max(good, bad), min(good, bad)
    blocks = -(-many // size)
    copies = min(blocks, -(-many // few))
    rare = F.col("label") == (0 if good >= bad else 1)
    turn = F.explode(F.sequence(F.lit(0), F.when(rare, copies - 1).otherwise(0)))
    dealt = texts.withColumn("hash", F.xxhash64("id", "features")).select("*", turn.alias("turn"))
    dealt = dealt.select("hash", "label", "features", F.pmod(F.pmod("hash", F.lit(blocks)) + F.col("turn") * (blocks // copies), F.lit(blocks)).alias("block"))

    def pack(members: pa.Table) -> pa.Table:
        members = members.sort_by("hash").combine_chunks()
        features = np.array(members["features"].to_pylist(), dtype=np.float32)
        label = members["label"].to_numpy()
        return pa.table({"good": [features[label == 1].tobytes()], "bad": [features[label == 0].tobytes()]})

    return dealt.groupBy("block").applyInArrow(pack, "good binary, bad binary")


def fit_pairs(blocks: DataFrame, penalty: float = 1e-4, steps: int = 30) -> np.ndarray:
    """Weights of a Bradley-Terry model of the pairs of a good and a bad text in each block, by Newton's method."""
    weights = np.zeros(N_FEATURES)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, slope, curve = 0, np.zeros(N_FEATURES), np.zeros((N_FEATURES, N_FEATURES))
        for batch in batches:
            for kinds in zip(batch.column("good"), batch.column("bad")):
                good, bad = (np.frombuffer(kind.as_py(), dtype=np.float32).reshape(-1, N_FEATURES) for kind in kinds)
                if not len(good) or not len(bad):
                    continue
                at = np.arange(max(len(good), len(bad)))
                for shift in range(PARTNERS):
                    gap = (good[at % len(good)] - bad[(at + shift) % len(bad)]).astype(np.float64)
                    lost = 1 / (1 + np.exp(np.clip(gap @ weights, -500, 500)))
                    pairs += len(gap)
                    slope += gap.T @ lost
                    curve += (gap * (lost * (1 - lost))[:, None]).T @ gap
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([[pairs], slope, curve.ravel()]).tobytes()], pa.binary())], ["sums"])

    for _ in range(steps):
        sums = np.sum([np.frombuffer(row.sums) for row in blocks.mapInArrow(add, "sums binary").collect()], axis=0)
        slope = sums[1 : N_FEATURES + 1] / sums[0] - penalty * weights
        curve = sums[N_FEATURES + 1 :].reshape(N_FEATURES, N_FEATURES) / sums[0] + penalty * np.eye(N_FEATURES)
        step = np.linalg.solve(curve, slope)
        weights = weights + step * min(1.0, 10 / max(1e-12, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def nth_smallest(values: DataFrame, number: int, bins: int = 1000) -> float:
    """The value of rank ``number``, from 1, in the column ``value``: counts by bin narrow its range down until one value is left."""
    low, high = values.agg(F.min("value"), F.max("value")).first()
    while low < high:
        place = F.least(F.floor((F.col("value") - low) / (high - low) * bins), F.lit(bins - 1))
        counts = values.where(F.col("value").between(low, high)).groupBy(place.alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        for row in counts.orderBy("bin").collect():
            if number <= row.n:
                break
            number -= row.n
        low, high = row.low, row.high
    return low


def train_ranker(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Ranker:
    """Learn from all labelled texts; ``labels`` has one row per id with 1 for good and 0 for bad.

    Without texts of both kinds nothing can be told apart, and every text passes."""
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    # Features are far smaller than texts, so they are what the join moves.
    texts = store(docs.select(F.col(id_col).alias("id"), feature_column(text_col).alias("features")).join(known, "id"), "labelled_texts")
    good, bad = texts.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    if not good or not bad:
        discard(texts)
        return Ranker(np.zeros(N_FEATURES), -0.001, 1.0)
    blocks = store(pair_blocks(texts, good, bad), "text_blocks")
    weights = fit_pairs(blocks)

    @arrow_udf("double")
    def strength(features: pa.Array) -> pa.Array:
        return pa.array(features.flatten().to_numpy().reshape(-1, N_FEATURES) @ weights)

    strengths = store(texts.select(strength("features").alias("value")), "strengths")
    # As many texts lie below the threshold as are labelled bad.
    below = nth_smallest(strengths, bad)
    spread, up_to, above = strengths.agg(F.stddev_pop("value"), F.count_if(F.col("value") <= below), F.min(F.when(F.col("value") > below, F.col("value")))).first()
    threshold = (below + above) / 2 if up_to == bad else below
    discard(texts, blocks, strengths)
    return Ranker(weights, threshold, max(1e-9, spread / 4))


def score_column(ranker: Ranker, text: str) -> Column:
    """The quality score of a text column."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(ranker.scores(text_features(texts)), pa.float64())

    return score(F.col(text))


def is_training_row(id_col: str) -> Column:
    """Rows whose label may be learned; the others test the model."""
    return F.crc32(F.col(id_col).cast("string")) % 4 != 2


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that score at least 0.7, all columns unchanged."""
    return docs.where(score_column(train_ranker(docs, labels, id_col, text_col), text_col) >= THRESHOLD_SCORE)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of three quarters of the ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(is_training_row("doc_id"))
    ranker = train_ranker(docs, labels)
    scored = docs.select("doc_id", (~is_training_row("doc_id")).alias("held_out"), score_column(ranker, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD_SCORE).cast("int"))
