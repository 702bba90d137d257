"""Which tokens of one tokenizer go with which of another, over a whole corpus.

Both tokenizers encode the same bytes.  Where a token of each ends at the same
byte, a group ends; all tokens of a group are linked with each other.  Links are
judged by how many documents of the corpus hold the same pair of ids linked.

The corpus is handled in runs of documents.  A run aligns each distinct stretch
of text once and keeps, per pair of ids, how many of its documents hold it.  These
records are sorted by the first tokenizer's id, cut into radix partitions by it
and compressed.  One task per partition merges the sorted runs with a heap: equal
pairs meet, which counts them, and when the first id changes, its highest count is
known.  Counts stream back to the runs they came from, where documents add them up.
No task ever holds the documents of a pair.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcost.llm.bpe import codec, tokenizer_path
from stockcost.llm.stretches import cut, encode_each, spread
from stockcost.llm.words import bound_batches, runs
from stockcost.session import store

RUN_BYTES = 1 << 21
# Records that one radix partition holds on average.
PARTITION_RECORDS = 1 << 19
# Runs that one task or file holds: a run takes some megabytes, however large the corpus is.
RUNS_TOGETHER = 8
_BLOCK = 1 << 6

DOC_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
RUN_COLUMNS = ["first", "numbers", "lengths", "pairs", "times", "keys", "holders"]


class Pieces:
    """A sentencepiece model: encodes text that begins with the space which the model would add."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        if any("\u2581" in piece.lstrip("\u2581") for piece in pieces):
            raise ValueError("the model has pieces that reach over a space into the next word")
        self._space = self._model.piece_to_id("\u2581")
        texts = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(pieces)]
        self.bytes_of = np.array([len(text) for text in texts], dtype=np.int64)
        self._data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self._starts = np.cumsum(self.bytes_of) - self.bytes_of

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text[1:]) if len(text) > 1 else [self._space]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the tokens stand for."""
        return self._data[spread(self._starts[ids], self.bytes_of[ids])]


@lru_cache(maxsize=1)
def piece_model(path: str) -> Pieces:
    """One model per worker process."""
    return Pieces(path)


def _same_text(stretches: pa.Array, pieces: Pieces, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the tokens of each stretch stand for exactly its bytes."""
    size = np.diff(np.frombuffer(stretches.buffers()[1], dtype=np.int32)[stretches.offset :][: len(stretches) + 1]).astype(np.int64)
    owner = np.repeat(np.arange(len(size)), lengths)
    same = np.bincount(owner, pieces.bytes_of[ids], len(size)).astype(np.int64) == size
    source = np.frombuffer(stretches.buffers()[2], dtype=np.uint8)[spread(np.cumsum(size)[same] - size[same], size[same])]
    wrong = source != pieces.decode(ids[same[owner]])
    same[np.repeat(np.flatnonzero(same), size[same])[wrong]] = False
    return same


def _spelled(number: np.ndarray, mark: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Numbers in decimal, each followed by its mark, in one text, and where each ends."""
    digits = np.char.mod("%d", np.arange(int(number.max()) + 1 if len(number) else 0)).astype("S")
    size = np.char.str_len(digits)
    data = np.frombuffer(digits.tobytes(), dtype=np.uint8)
    ends = np.cumsum(size[number] + 1)
    text = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint8)
    text[ends - 1] = mark
    inside = np.ones(len(text), dtype=bool)
    inside[ends - 1] = False
    text[inside] = data[spread(number * digits.dtype.itemsize, size[number])]
    return text.tobytes(), ends


def align(texts: pa.Array, bytes_tokenizer, pieces: Pieces) -> tuple[dict[str, np.ndarray], list[str]]:
    """Align the tokens of a run of texts, each with a space in front; empty texts have no tokens.

    Returns per text the columns ``DOC_COLUMNS``, for the whole run ``RUN_COLUMNS``, and the hash of each text's groups."""
    stretches, numbers, first = cut(texts)
    count = len(stretches)
    a, b = encode_each(stretches, bytes_tokenizer.encode_plain, bytes_tokenizer.bytes_of), encode_each(stretches, pieces.encode, pieces.bytes_of, 1 << 16)
    every = np.arange(count)
    same = _same_text(stretches, pieces, b.take(every), b.lengths) if count else np.zeros(0, dtype=bool)
    # A text with any stretch that the second tokenizer changes has no tokens at all.
    changed = np.concatenate([[0], np.cumsum(~same[numbers])])
    whole = np.diff(changed[first]) == 0
    numbers = numbers[np.repeat(whole, np.diff(first))]
    first = np.concatenate([[0], np.cumsum(np.diff(first) * whole)])

    kept = np.flatnonzero(same)
    ids_a, ids_b = a.take(kept), b.take(kept)
    ends_a, ends_b = np.cumsum(bytes_tokenizer.bytes_of[ids_a]), np.cumsum(pieces.bytes_of[ids_b])
    closes_a, closes_b = np.isin(ends_a, ends_b, assume_unique=True), np.isin(ends_b, ends_a, assume_unique=True)
    group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
    groups = int(closes_a.sum())
    stretch = np.repeat(kept, a.lengths[kept])[closes_a]
    in_a, in_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)

    # Distinct ids of every group, so that a long group without a shared border stays small.
    own_a, times_a = np.unique(group_a << 20 | ids_a, return_counts=True)
    own_b, times_b = np.unique(group_b << 20 | ids_b, return_counts=True)
    kinds_b = np.bincount(own_b >> 20, minlength=groups)
    partners = kinds_b[own_a >> 20]
    right = spread((np.cumsum(kinds_b) - kinds_b)[own_a >> 20], partners)
    left = np.repeat(np.arange(len(own_a)), partners)
    mask = (1 << 20) - 1
    keys, pairs = np.unique((own_a[left] & mask) << 32 | own_b[right] & mask, return_inverse=True)
    lengths = np.bincount(stretch[own_a[left] >> 20], minlength=count)
    starts = np.cumsum(lengths) - lengths

    # Documents of this run that hold each pair.
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    once = np.unique(owner * max(count, 1) + numbers)
    doc, number = np.divmod(once, max(count, 1))
    held = np.unique(np.repeat(doc, lengths[number]) * max(len(keys), 1) + pairs[spread(starts[number], lengths[number])])
    holders = np.bincount(held % max(len(keys), 1), minlength=len(keys))

    # Groups as text, token by token: all of a group's first ids, then its second ones.
    place_a = np.arange(len(ids_a)) + (np.cumsum(in_b) - in_b)[group_a]
    place_b = np.arange(len(ids_b)) + np.cumsum(in_a)[group_b]
    number, mark = np.zeros(len(ids_a) + len(ids_b), dtype=np.int64), np.zeros(len(ids_a) + len(ids_b), dtype=np.uint8)
    number[place_a], number[place_b] = ids_a, ids_b
    mark[place_a], mark[place_b] = np.where(closes_a, ord("|"), ord(",")), np.where(closes_b, ord(";"), ord(","))
    text, ends = _spelled(number, mark)
    tokens = np.where(same, a.lengths + b.lengths, 0)
    ends = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(tokens)])].tolist()
    spelled = [text[begin:end] for begin, end in zip(ends, ends[1:])]
    names = numbers.tolist()
    hashes = [hashlib.sha256(b"".join([spelled[i] for i in names[x:y]])[:-1]).hexdigest() if y > x else "" for x, y in zip(first.tolist(), first[1:].tolist())]

    def per_text(of_stretch: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(of_stretch[numbers])])[first])

    links = np.zeros(count, dtype=np.int64)
    np.add.at(links, stretch, in_a * in_b)
    return {
        "n_a": per_text(a.lengths), "n_b": per_text(b.lengths), "n_groups": per_text(np.bincount(stretch, minlength=count)), "n_links": per_text(links),
        "first": first, "numbers": numbers, "lengths": lengths, "pairs": pairs, "times": times_a[left] * times_b[right], "keys": keys, "holders": holders,
    }, hashes


def _runs(docs: DataFrame, tokenizer: str, model: str, id_col: str, text_col: str, run_bytes: int) -> DataFrame:
    """All runs of documents, aligned; one row each."""
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    for path in (tokenizer, model):
        spark.sparkContext.addFile(path)
    names = [os.path.basename(path) for path in (tokenizer, model)]
    text = F.when(F.col(text_col) != "", F.concat(F.lit(" "), F.col(text_col))).otherwise("")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, pieces = codec(SparkFiles.get(names[0])), piece_model(SparkFiles.get(names[1]))
        run = TaskContext.get().partitionId() << 32
        for batch in batches:
            keys, texts = batch.column("id"), batch.column("text")
            for x, y in runs(texts, run_bytes):
                found, hashes = align(texts[x:y], coder, pieces)
                columns = {"run": pa.array([run], pa.int64()), "ids": pa.array([keys[x:y].to_pylist()], pa.list_(keys.type)), "hashes": pa.array([hashes], pa.list_(pa.string()))}
                columns |= {name: pa.array([found[name].tolist()], pa.list_(pa.int64())) for name in DOC_COLUMNS}
                columns |= {name: pa.array([found[name].astype("<i8" if name == "keys" else "<i4").tobytes()], pa.binary()) for name in RUN_COLUMNS}
                yield pa.RecordBatch.from_pydict(columns)
                run += 1

    schema = [f"run long, ids array<{kind}>, hashes array<string>", *(f"{c} array<long>" for c in DOC_COLUMNS), *(f"{c} binary" for c in RUN_COLUMNS)]
    return docs.select(F.col(id_col).alias("id"), text.alias("text")).mapInArrow(encode, ", ".join(schema))


def _stream(source: int, keys: np.ndarray) -> Iterator[int]:
    """The pairs of one sorted run, each with the run's number in its last 32 bits.

    Only a small block at a time becomes Python numbers, since thousands of runs are read side by side."""
    for begin in range(0, len(keys), _BLOCK):
        yield from (pair << 32 | source for pair in keys[begin : begin + _BLOCK].tolist())


def merge_runs(runs_of_keys: list[np.ndarray], holders: list[np.ndarray]) -> tuple[list[array], list[bytearray]]:
    """Merge sorted runs of pairs: for every pair of every run its count over all runs, and whether that is its first id's highest."""
    counts, best = [array("q") for _ in runs_of_keys], [bytearray() for _ in runs_of_keys]
    at = [0] * len(runs_of_keys)
    merged = heapq.merge(*(_stream(i, keys) for i, keys in enumerate(runs_of_keys)))
    for _, of_first in groupby(merged, key=lambda entry: entry >> 64):
        found = []
        for _, same in groupby(of_first, key=lambda entry: entry >> 32):
            sources, total = [entry & 0xFFFFFFFF for entry in same], 0
            for i in sources:
                total += int(holders[i][at[i]])
                at[i] += 1
            found.append((total, sources))
        highest = max(total for total, _ in found)
        for total, sources in found:
            for i in sources:
                counts[i].append(total)
                best[i].append(total == highest)
    return counts, best


def _count_pairs(aligned: DataFrame, partitions: int) -> DataFrame:
    """For every run and radix partition, the corpus-wide counts of its pairs."""

    def spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for run, keys, holders in zip(*(batch.column(c).to_pylist() for c in ("run", "keys", "holders"))):
                keys, holders = np.frombuffer(keys, dtype="<i8"), np.frombuffer(holders, dtype="<i4")
                digit = (keys >> 32) % partitions
                for part in np.unique(digit).tolist():
                    mine = digit == part
                    yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "run": pa.array([run], pa.int64()), "keys": [packer.compress(keys[mine].tobytes())], "holders": [packer.compress(holders[mine].tobytes())]})

    def merge(records: pa.Table) -> pa.Table:
        opener = zstandard.ZstdDecompressor()
        keys, holders = ([np.frombuffer(opener.decompress(run.as_py()), dtype=kind) for run in records[c]] for c, kind in (("keys", "<i8"), ("holders", "<i4")))
        counts, best = merge_runs(keys, holders)
        return pa.table({"run": records["run"], "part": records["part"], "counts": pa.array([c.tobytes() for c in counts], pa.binary()), "best": pa.array([bytes(b) for b in best], pa.binary())})

    packed = aligned.select("run", "keys", "holders").mapInArrow(spill, "part int, run long, keys binary, holders binary")
    return packed.groupBy("part").applyInArrow(merge, "run long, part int, counts binary, best binary")


def align_tokens(docs: DataFrame, tokenizer: str, model: str, id_col: str = "doc_id", text_col: str = "text", run_bytes: int = RUN_BYTES, partition_records: int = PARTITION_RECORDS) -> DataFrame:
    """Align the tokens of a byte-level BPE file and a sentencepiece model in every text.

    Returns per row of ``docs`` its id, the number of tokens of both, of groups and of links, how many links are
    between ids that no other partner of the first id occurs in more documents with (``n_best``), the sum of the
    links' document counts (``count_sum``) and the SHA-256 of the groups.  Null and empty texts, and texts that the
    second tokenizer does not give back unchanged, have no tokens.  Repeated rows count as documents of their own."""
    aligned = store(_runs(docs, tokenizer, model, id_col, text_col, run_bytes), "aligned_runs", RUNS_TOGETHER)
    kind = docs.schema[id_col].dataType.simpleString()
    records, n_runs = aligned.agg(F.sum(F.octet_length("holders") / 4), F.count(F.lit(1))).first()
    partitions = int(records or 0) // partition_records + 1
    tasks = n_runs // RUNS_TOGETHER + 1
    replies = _count_pairs(aligned, partitions).repartition(tasks, "run").groupBy("run").agg(F.collect_list(F.struct("part", "counts", "best")).alias("replies"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                run = {c: np.frombuffer(batch.column(c)[i].as_py(), dtype="<i8" if c == "keys" else "<i4").astype(np.int64) for c in RUN_COLUMNS if c != "holders"}
                count, best = np.zeros(len(run["keys"]), dtype=np.int64), np.zeros(len(run["keys"]), dtype=np.int64)
                digit = (run["keys"] >> 32) % partitions
                for reply in batch.column("replies")[i].as_py() or []:
                    mine = digit == reply["part"]
                    count[mine], best[mine] = np.frombuffer(reply["counts"], dtype="<i8"), np.frombuffer(reply["best"], dtype=np.uint8)
                upto = np.concatenate([[0], np.cumsum(run["lengths"])])
                sums = []
                for of_pair in (best, count):
                    of_stretch = np.diff(np.concatenate([[0], np.cumsum(of_pair[run["pairs"]] * run["times"])])[upto])
                    sums.append(pa.array(np.diff(np.concatenate([[0], np.cumsum(of_stretch[run["numbers"]])])[run["first"]])))
                yield pa.RecordBatch.from_arrays([*(batch.column(c)[i].values for c in ("ids", *DOC_COLUMNS)), *sums, batch.column("hashes")[i].values], ["id", *DOC_COLUMNS, "n_best", "count_sum", "groups_sha256"])

    schema = ", ".join([f"id {kind}", *(f"{c} long" for c in (*DOC_COLUMNS, "n_best", "count_sum")), "groups_sha256 string"])
    return aligned.repartition(tasks, "run").join(replies, "run", "left").mapInArrow(finish, schema).withColumnRenamed("id", id_col)


def aligned_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the byte-level and the piece tokenizer over all documents."""
    bound_batches(spark, 2000)
    tokenizer = tokenizer_path(tokenizer_dir)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return align_tokens(docs, tokenizer, os.path.join(os.path.dirname(tokenizer), "piece_bpe_32k.model"))
