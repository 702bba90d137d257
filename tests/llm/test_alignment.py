"""Token alignment against a plain computation, on texts made up for the test."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockcost.llm import alignment, bpe
from stockcost.session import store

PIECES = [" the", " cat", "unbelievable", "  ", "\n", "é", "😀", " 12345", "<|endoftext|>", "<s>", "x" * 40, " ", "!?", " Wörter", "　", "\t", " и", "▁"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = ["".join(rng.choices(PIECES[:-1], k=rng.randrange(1, 120))) for _ in range(50)]
    texts += [None, "", " ", "  ", "word ", "a▁b c", "the cat " * 300, texts[0], texts[0], "=" * 3000]
    return [(i, text, "extra") for i, text in enumerate(texts)]


def plain(rows):
    """Counts per document by going through every link."""
    path = bpe.tokenizer_path()
    first, second = Tokenizer.from_file(path), sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.path.dirname(path), "piece_bpe_32k.model"))
    first.encode_special_tokens = True
    byte_of = {c: b for b, c in bpe._printable_bytes().items()}
    groups = {}
    for key, text, _ in rows:
        groups[key] = []
        if not text:
            continue
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i in second.encode(text) for p in [second.id_to_piece(i)]]
        if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
            continue
        ends = []
        for tokens in (a, b):
            at, found = 0, []
            for i, t in tokens:
                at += len(t)
                found.append((at, i))
            ends.append(found)
        begin = 0
        for end in sorted({e for e, _ in ends[0]} & {e for e, _ in ends[1]}):
            groups[key].append(tuple([i for e, i in side if begin < e <= end] for side in ends))
            begin = end
    links = {key: [(x, y) for a, b in own for x in a for y in b] for key, own in groups.items()}
    held = Counter(pair for own in links.values() for pair in set(own))
    highest = defaultdict(int)
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    for key, own in groups.items():
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        yield (
            key, sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(links[key]),
            sum(held[p] == highest[p[0]] for p in links[key]), sum(held[p] for p in links[key]), hashlib.sha256(text.encode()).hexdigest() if own else "",
        )


@pytest.mark.parametrize("sizes", [{}, {"run_bytes": 500, "partition_records": 20}])
def test_links(spark, rows, sizes):
    docs = spark.createDataFrame(rows, "key int, text string, run string").repartition(4)
    path = bpe.tokenizer_path()
    found = alignment.align_tokens(docs, path, os.path.join(os.path.dirname(path), "piece_bpe_32k.model"), "key", **sizes)
    assert {tuple(r) for r in found.collect()} == set(plain(rows))
    assert found.count() == len(rows)


def test_no_rows(spark):
    path = bpe.tokenizer_path()
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokens(nothing, path, os.path.join(os.path.dirname(path), "piece_bpe_32k.model")).count() == 0


def test_many_runs_are_merged_in_little_memory():
    runs = [np.arange(i % 7, 84, dtype="<i8") << 20 for i in range(4000)]
    tracemalloc.start()
    try:
        counts, best = alignment.merge_runs(runs, [np.ones(len(run), dtype="<i4") for run in runs])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counts[0][-1] == 4000 and [len(c) for c in counts] == [len(b) for b in best] == [len(run) for run in runs]
    assert peak < 48 << 20


def test_a_file_holds_few_runs(spark, rows):
    docs = spark.createDataFrame(rows, "key int, text string, run string").coalesce(1)
    path = bpe.tokenizer_path()
    runs = alignment._runs(docs, path, os.path.join(os.path.dirname(path), "piece_bpe_32k.model"), "key", "text", 100)
    stored = store(runs, "few_runs", alignment.RUNS_TOGETHER)
    per_file = stored.groupBy(F.input_file_name()).count().select("count").collect()
    assert len(per_file) > 1 and max(n for n, in per_file) <= alignment.RUNS_TOGETHER
