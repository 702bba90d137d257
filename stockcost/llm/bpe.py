"""Byte-level BPE encoding and decoding of whole texts, long ones in parallel pieces.

A text longer than ``LEAF_CHARS`` is halved until its pieces are short enough.
The pieces are encoded by different tasks, then joined again in the order of the
tree.  At each join a window of text around the cut is encoded anew and widened
until it begins and ends at places where its tokens and those of both sides meet
exactly.  A token always begins where a white-space character follows another
character, whatever stands around it, so tokens that meet there are the tokens
of the undivided text.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcost.llm.words import give_back_memory

LEAF_CHARS = 1 << 15
FIRST_WINDOW = 64
LONGEST_BLANK = 50_000
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A token border whatever stands around it: white space after another character.
_MEETING = re.compile(r"(?<=\S)(?=[ \t\r\n])")
_LONG_BLANK = re.compile(rf"(?<!\s)\s{{{LONGEST_BLANK}}}")
DIGESTS = "n_tokens long, ids_sha256 string, decoded_sha256 string"


class Codec:
    """Encodes and decodes with the vocabulary and special tokens of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        byte_of = {c: b for b, c in _printable_bytes().items()}
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._path = path
        # Bytes of every token.
        self.bytes_of = np.zeros(self._encoding.n_vocab, dtype=np.int64)
        for token, i in [*ranks.items(), *((name.encode(), i) for name, i in special.items())]:
            self.bytes_of[i] = len(token)
        del model, ranks
        give_back_memory()

    def encode(self, text: str) -> np.ndarray:
        """Token ids; the names of special tokens count as those tokens."""
        if has_long_blank(text):
            return np.array(self._whole().encode(text, add_special_tokens=False).ids, dtype="<u4")
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype("<u4")

    def encode_plain(self, text: str) -> np.ndarray:
        """Token ids; the names of special tokens are text like any other."""
        if has_long_blank(text):
            whole = self._whole()
            whole.encode_special_tokens = True
            return np.array(whole.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return self._encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4")

    def _whole(self):
        """A slower tokenizer whose pattern matching has no limit on white space; few workers ever load it."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self._path)

    def decode(self, ids: np.ndarray) -> str:
        return self._encoding.decode(ids.tolist())

    def lengths(self, ids: np.ndarray) -> np.ndarray:
        """Bytes of each token."""
        return np.array([len(piece) for piece in self._encoding.decode_tokens_bytes(ids.tolist())], dtype=np.int64)

    def join(self, left_text: str, left: np.ndarray, right_text: str, right: np.ndarray) -> np.ndarray:
        """Tokens of ``left_text + right_text``, given the tokens of both."""
        size = FIRST_WINDOW
        while True:
            begin = _last_meeting(left_text, size)
            end = _first_meeting(right_text, size)
            # A side without a meeting place inside the window is taken whole only once the window covers it.
            if (begin is not None or size >= len(left_text)) and (end is not None or size >= len(right_text)):
                begin, end = begin or 0, len(right_text) if end is None else end
                head = self._tokens_before(left, left_text[begin:], from_end=True)
                tail = self._tokens_before(right, right_text[:end], from_end=False)
                if head is not None and tail is not None:
                    return np.concatenate([left[:head], self.encode(left_text[begin:] + right_text[:end]), right[tail:]])
            if size >= len(left_text) and size >= len(right_text):
                return self.encode(left_text + right_text)
            size *= 2

    def _tokens_before(self, ids: np.ndarray, text: str, from_end: bool) -> int | None:
        """The place in ``ids`` where ``text``, its last or first part, begins or ends; None inside a token."""
        wanted = len(text.encode())
        near = ids[-wanted:] if from_end and wanted else ids[:wanted]
        if not wanted:
            return len(ids) if from_end else 0
        ends = np.cumsum(self.lengths(near[::-1] if from_end else near))
        at = int(np.searchsorted(ends, wanted))
        if at == len(ends) or ends[at] != wanted:
            return None
        return len(ids) - at - 1 if from_end else at + 1


def has_long_blank(text: str) -> bool:
    """Whether the text has more white space in a row than the fast tokenizer's pattern matching can take."""
    return len(text) >= LONGEST_BLANK and _LONG_BLANK.search(text) is not None


def _printable_bytes() -> dict[int, str]:
    """The character that stands for each byte in the vocabulary of a byte-level tokenizer."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def _last_meeting(text: str, size: int) -> int | None:
    """Where the first sure token border lies within the last ``size`` characters but for the outermost few."""
    found = _MEETING.search(text, max(1, len(text) - size), max(1, len(text) - 1))
    return found.start() if found else None


def _first_meeting(text: str, size: int) -> int | None:
    """Where the last sure token border lies within the first ``size`` characters."""
    places = [m.start() for m in _MEETING.finditer(text, 0, min(len(text), size)) if m.start()]
    return places[-1] if places else None


@lru_cache(maxsize=1)
def codec(path: str) -> Codec:
    """One codec per worker process."""
    return Codec(path)


def halves(begin: int, end: int, leaf: int) -> list[tuple[int, int]]:
    """The leaves of the tree that halves a text until pieces have at most ``leaf`` characters."""
    if end - begin <= leaf:
        return [(begin, end)]
    middle = (begin + end) // 2
    return halves(begin, middle, leaf) + halves(middle, end, leaf)


def join_leaves(coder: Codec, pieces: list[tuple[str, np.ndarray]]) -> tuple[str, np.ndarray]:
    """Join neighbours level by level until one text is left."""
    while len(pieces) > 1:
        pairs = zip(pieces[::2], pieces[1::2])
        joined = [(a[0] + b[0], coder.join(*a, *b)) for a, b in pairs]
        pieces = joined + pieces[len(pieces) // 2 * 2 :]
    return pieces[0]


def _digests(coder: Codec, ids: np.ndarray) -> tuple[int, str, str]:
    return len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(coder.decode(ids).encode()).hexdigest()


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """Token ids of every text as ``ids`` (little-endian unsigned 32-bit integers), with ``row``, which numbers the rows.

    Null counts as the empty text, which has no tokens.  ``tokenizer`` is the path of
    a byte-level BPE file that Spark can read; every executor gets its own copy of it."""
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    is_long = F.length("text") > leaf_chars

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(SparkFiles.get(name))
        for batch in batches:
            ids = [coder.encode(text).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in batch.schema.names if c != "text"), pa.array(ids, pa.binary())], [*(c for c in batch.schema.names if c != "text"), "ids"])
            give_back_memory()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, key, text in zip(*(batch.column(c) for c in ("row", "id", "text"))):
                text = text.as_py()
                spans = halves(0, len(text), leaf_chars)
                yield pa.RecordBatch.from_arrays([pa.array([row.as_py()] * len(spans), pa.int64()), pa.array([key.as_py()] * len(spans), key.type), pa.array(range(len(spans)), pa.int32()), pa.array([text[a:b] for a, b in spans])], ["row", "id", "leaf", "text"])

    def join(pieces: pa.Table) -> pa.Table:
        coder = codec(SparkFiles.get(name))
        pieces = pieces.sort_by("leaf")
        parts = [np.frombuffer(ids, dtype="<u4") for ids in pieces["ids"].to_pylist()]
        _, ids = join_leaves(coder, [(coder.decode(part), part) for part in parts])
        return pa.table({"row": pieces["row"][:1], "id": pieces["id"][:1], "ids": pa.array([ids.tobytes()], pa.binary())})

    short = rows.where(~is_long).mapInArrow(encode, f"row long, id {kind}, ids binary")
    leaves = rows.where(is_long).mapInArrow(cut, f"row long, id {kind}, leaf int, text string")
    spread = leaves.repartition(F.col("row"), F.col("leaf")).mapInArrow(encode, f"row long, id {kind}, leaf int, ids binary")
    long = spread.groupBy("row").applyInArrow(join, f"row long, id {kind}, ids binary")
    return short.unionByName(long).withColumnRenamed("id", id_col)


def digest_tokens(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id", keep_ids: bool = False) -> DataFrame:
    """Per encoded text: number of tokens, and SHA-256 of its ids and of the text decoded from them; with ``keep_ids`` also the ids."""
    name = os.path.basename(tokenizer)
    kind = encoded.schema[id_col].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(SparkFiles.get(name))
        for batch in batches:
            out = [_digests(coder, np.frombuffer(ids, dtype="<u4")) for ids in batch.column(1).to_pylist()]
            n, ids, text = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(text, pa.string()), *batch.columns[1 : 1 + keep_ids]], ["id", "n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * keep_ids])
            give_back_memory()

    return encoded.select(F.col(id_col).alias("id"), "ids").mapInArrow(digest, f"id {kind}, {DIGESTS}" + ", ids binary" * keep_ids).withColumnRenamed("id", id_col)


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_round_trip(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return digests of both."""
    tokenizer = tokenizer_path(tokenizer_dir)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return digest_tokens(encode_texts(docs, tokenizer), tokenizer)
