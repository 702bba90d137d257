"""Phrases whose words occur together far more often than each alone.

Only numbers travel while phrases are counted.  Every run of one to three words
gets a 64-bit Rabin-Karp fingerprint from prefix sums of its text's word hashes.
Tasks add up equal fingerprints of many texts and send them on in sorted packs,
each with its count, one document that holds it, and the sum of a second hash.
The packs of one range of fingerprints are added up together.

Frequent fingerprints are then looked up in the documents they point to, which
gives their text.  The text's second hash times the count has to equal the sum;
where it does not, different phrases share the fingerprint, and these few are
counted again by their text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockcost.llm.words import Words, bound_batches, hash_words, mix, rolling, runs
from stockcost.session import store

LONGEST = 3
LEAST_COUNT = 10
COVERED_PERCENT = 50
TOP = 2000

_BREAKS = np.isin(np.arange(256), [*b".,;:!?", 10, 11, 12, 13])
_IN_WORD = ~_BREAKS
_IN_WORD[[9, 32]] = False
WORD = r"[^ \t.,;:!?\n-\r]+"

# Fingerprints that a task adds up before it sends them on, and that a range of them holds on average.
PACK = 3_000_000
RANGE = 2_000_000
PACKED = "range int, keys binary, counts binary, docs binary, checks binary"
_KINDS = {"keys": np.dtype("<u8"), "counts": np.dtype("<i8"), "docs": np.dtype("<u4"), "checks": np.dtype("<u2")}


def _fingerprints(words: Words, langs: np.ndarray, longest: int, bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each phrase length: first word, fingerprint and second hash of every phrase within a piece of text."""
    owner = words.owner()
    piece = np.concatenate([[0], np.cumsum(_BREAKS[words.data])])[words.start] + owner
    second = mix(words.hashes ^ np.uint64(0xD6E8FEB86659FD93))
    for length in range(1, longest + 1):
        n = max(0, len(piece) - length + 1)
        at = np.flatnonzero(piece[:n] == piece[length - 1 :][:n])
        lang = langs[owner[at]] + np.uint64(length)
        keys = mix(rolling(words.hashes, length)[at] ^ mix(lang))
        checks = mix(rolling(second, length)[at] + lang) >> np.uint64(48)
        yield length, at, keys >> np.uint64(64 - bits) << np.uint64(64 - bits), checks.astype("<u2")


def _add_up(keys: np.ndarray, counts: np.ndarray | None, docs: np.ndarray, checks: np.ndarray) -> dict[str, np.ndarray]:
    """One entry per key in ascending order: its count, one of its documents and the sum of its second hashes."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[len(keys) > 0], keys[1:] != keys[:-1]]))
    if not len(first):
        return {name: np.zeros(0, dtype=kind) for name, kind in _KINDS.items()}
    size = np.diff(first, append=len(keys)) if counts is None else np.add.reduceat(counts[order], first)
    return {"keys": keys[first], "counts": size, "docs": np.minimum.reduceat(docs[order], first), "checks": np.add.reduceat(checks[order], first, dtype="<u2")}


def _packs(entries: dict[str, np.ndarray], ranges: int) -> Iterator[pa.RecordBatch]:
    """The entries of every range of keys as one row."""
    borders = np.array([(i << 64) // ranges for i in range(1, ranges)], dtype=np.uint64)
    cuts = np.concatenate([[0], np.searchsorted(entries["keys"], borders), [len(entries["keys"])]])
    full = np.flatnonzero(np.diff(cuts))
    for part in np.array_split(full, len(full) // 64 + 1):
        columns = [pa.array([entries[name][cuts[i] : cuts[i + 1]].astype(kind).tobytes() for i in part], pa.binary()) for name, kind in _KINDS.items()]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), *columns], ["range", *_KINDS])


def _rows(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """Texts with their language, its hash, and 32 bits that point to the document."""
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"), F.shiftrightunsigned(F.xxhash64(F.col(id_col), text), 32).alias("doc"), text.alias("text"))


def _hashed(batch: pa.RecordBatch) -> Iterator[tuple[int, Words, np.ndarray]]:
    """Runs of a batch's texts: where each begins, its words and the language hash of each text."""
    langs = batch.column("lang_hash").to_numpy().view(np.uint64)
    for a, b in runs(batch.column("text"), 1 << 20):
        yield a, hash_words(batch.column("text")[a:b], _IN_WORD), langs[a:b]


def _frequent(rows: DataFrame, ranges: int, longest: int, least: int, bits: int) -> DataFrame:
    """Fingerprints of at least ``least`` phrases: ``key``, ``n``, ``doc`` and ``checks``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        count = 0
        for batch in batches:
            doc = batch.column("doc").to_numpy().astype("<u4")
            for a, words, langs in _hashed(batch):
                owner = doc[a + words.owner()]
                for _, at, keys, checks in _fingerprints(words, langs, longest, bits):
                    held.append((keys, owner[at], checks))
                    count += len(keys)
                if count >= PACK:
                    yield from _packs(_add_up(*_joined(held)), ranges)
                    held, count = [], 0
        if held:
            yield from _packs(_add_up(*_joined(held)), ranges)

    def _joined(held: list[tuple[np.ndarray, ...]]) -> tuple:
        keys, docs, checks = (np.concatenate(column) for column in zip(*held))
        return keys, None, docs, checks

    def merge(packs: pa.Table) -> pa.Table:
        entries = _add_up(*(np.concatenate([np.frombuffer(pack, dtype=kind) for pack in packs[name].to_pylist()]) for name, kind in _KINDS.items()))
        often = entries["counts"] >= least
        found = {name: column[often] for name, column in entries.items()}
        return pa.table({"key": found["keys"].view(np.int64), "n": found["counts"], "doc": found["docs"].astype(np.int64), "checks": found["checks"].astype(np.int32)})

    packed = rows.select("lang_hash", "doc", "text").mapInArrow(pack, PACKED)
    return packed.groupBy("range").applyInArrow(merge, "key long, n long, doc long, checks int")


def _phrase(words: Words, at: int, length: int) -> str:
    """The text of a phrase, its words in lower case (A-Z only) and one space apart."""
    parts = zip(words.start[at : at + length].tolist(), words.end[at : at + length].tolist())
    return b" ".join(words.data[a:b].tobytes().lower() for a, b in parts).decode()


def _look_up(rows: DataFrame, frequent: DataFrame, longest: int, bits: int) -> DataFrame:
    """The text of every frequent fingerprint, read from the document that it points to."""
    wanted = frequent.groupBy("doc").agg(F.collect_list("key").alias("wanted"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch.column("lang")
            for a, words, langs in _hashed(batch):
                wanted = np.unique(batch.column("wanted")[a : a + len(langs)].flatten().to_numpy().view(np.uint64))
                owner, found = words.owner(), []
                for length, at, keys, checks in _fingerprints(words, langs, longest, bits):
                    keys, first = np.unique(keys, return_index=True)
                    hit = np.isin(keys, wanted, assume_unique=True)
                    for key, i in zip(keys[hit].view(np.int64).tolist(), first[hit].tolist()):
                        found.append((key, lang[a + int(owner[at[i]])].as_py(), _phrase(words, int(at[i]), length), length, int(checks[i])))
                columns = zip(*found) if found else [[]] * 5
                kinds = [pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["key", "lang", "phrase", "words", "check"])

    holders = rows.join(wanted, "doc").select("lang", "lang_hash", "text", "wanted")
    texts = holders.mapInArrow(find, "key long, lang string, phrase string, words int, check int")
    return texts.groupBy("key").agg(F.min(F.struct("lang", "phrase", "words", "check")).alias("found")).select("key", "found.*")


def _recount(rows: DataFrame, keys: np.ndarray, longest: int, least: int, bits: int) -> DataFrame:
    """Count the phrases behind the given fingerprints by their text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch.column("lang")
            for a, words, langs in _hashed(batch):
                owner, found = words.owner(), Counter()
                for length, at, own, _ in _fingerprints(words, langs, longest, bits):
                    found.update((lang[a + int(owner[i])].as_py(), _phrase(words, int(i), length), length) for i in at[np.isin(own, keys)])
                columns = zip(*((*phrase, n) for phrase, n in found.items())) if found else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.string(), pa.string(), pa.int32(), pa.int64()])], ["lang", "phrase", "words", "n"])

    counted = rows.mapInArrow(count, "lang string, phrase string, words int, n long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def frequent_phrases(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST, least: int = LEAST_COUNT, bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur at least ``least`` times in a language, and the words of each language.

    Returns (``lang``, ``phrase``, ``words``, ``n``) and (``lang``, ``total``).  A null language is
    ``und``; null texts count as empty; repeated rows count each.  Fewer ``bits`` in a fingerprint
    only cause more recounting.  ``docs`` is read several times and has to give the same rows each time."""
    rows = _rows(docs, id_col, text_col, lang_col)
    totals = store(rows.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(WORD))).cast("long").alias("total")), "phrase_totals")
    size = totals.agg(F.sum("total")).first()[0] or 0
    frequent = store(_frequent(rows, longest * size // RANGE + 1, longest, least, bits), "phrase_counts")
    texts = store(frequent.join(_look_up(rows, frequent, longest, bits), "key"), "phrase_texts")
    pure = (F.col("check") * F.col("n") - F.col("checks")) % 65536 == 0
    phrases = texts.where(pure).select("lang", "phrase", "words", "n")
    # Of N frequent and M different phrases about N * M / 2**64 share a fingerprint: a handful at any real size.
    shared = np.array([row.key for row in texts.where(~pure).select("key").collect()], dtype=np.int64).view(np.uint64)
    if len(shared):
        phrases = phrases.unionByName(_recount(rows, shared, longest, least, bits))
    return store(phrases, "phrases"), totals


def _joined(words: Column, begin: int, length: int) -> Column:
    return F.array_join(F.slice(words, begin, length), " ")


def score_phrases(phrases: DataFrame, longest: int = LONGEST, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """Score phrases of two or more words by their weakest cut, and drop those that mostly occur inside a longer one.

    Cut into two parts that occur ``l`` and ``r`` times, a phrase that occurs ``a`` times scores
    floor(1,000,000 a² / (l r)); the lowest score counts, of equal ones that of the first cut."""
    several = phrases.where("words >= 2").withColumnRenamed("n", "a").withColumn("w", F.split("phrase", " "))
    cuts, inner = F.array(), F.array().cast("array<string>")
    for n in range(2, longest + 1):
        own = F.array(*(F.struct(F.lit(k).alias("k"), _joined(F.col("w"), 1, k).alias("left"), _joined(F.col("w"), k + 1, n - k).alias("right")) for k in range(1, n)))
        cuts = F.when(F.col("words") == n, own) if n == 2 else cuts.when(F.col("words") == n, own)
        parts = [_joined(F.col("w"), i, m) for m in range(2, n) for i in range(1, n - m + 2)]
        inner = F.when(F.col("words") == n, F.array(*parts)).otherwise(inner) if parts else inner
    parts = phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    score = F.expr("""cast(1000000 * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0)) as decimal(38, 0))
                      div cast(cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)) as decimal(38, 0))""")
    scored = (
        several.select("lang", "phrase", "a", F.explode(cuts).alias("cut"))
        .select("lang", "phrase", "a", "cut.*")
        .join(parts, ["lang", "left"])
        .join(parts.withColumnsRenamed({"left": "right", "l": "r"}), ["lang", "right"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    longer = several.select("lang", "a", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))
    return scored.join(longer, ["lang", "phrase"], "left").where(alone).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def top_phrases(spark: SparkSession, sf_dir: str, top: int = TOP) -> DataFrame:
    """The best-scored phrases of every language in the documents."""
    bound_batches(spark, 4000)
    phrases, totals = frequent_phrases(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    ranked = score_phrases(phrases).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
