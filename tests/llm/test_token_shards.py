"""Token shards against the tokenizers library, on texts made up for the test."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from stockcost.llm import token_shards
from stockcost.llm.bpe import tokenizer_path
from stockcost.session import store

PIECES = ["the ", "  ", "\n\n", "don't", "'re", "é", "😀", "12 345", "<|endoftext|>", "x" * 40, " ", "!?", " word", "　", "\t", " и ", "\x1f"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(0, 400))) for _ in range(60)]
    texts += [None, "", " ", "a" + " " * 60_000 + "b", "same again " * 5000, texts[3]]
    return [(i * 7 % 66 if i < 66 else i, text, "kept") for i, text in enumerate(texts)]


def test_documents_come_back_in_order(spark, rows):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    docs = spark.createDataFrame(rows, "key int, body string, ids string").repartition(5)
    shards = store(token_shards.token_shards(docs, tokenizer_path(), "key", "body", shard_ids=3000))
    assert shards.count() > 5
    found = token_shards.documents_of(shards, "key").orderBy("key").collect()
    start = 0
    for r, (key, text, _) in zip(found, sorted(rows, key=lambda row: row[0]), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4").tobytes()
        assert (r.key, r.start, r.n_tokens, zlib.crc32(r.ids)) == (key, start, len(ids) // 4, zlib.crc32(ids))
        start += r.n_tokens


def test_repeated_and_null_ids_and_no_rows(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(5, "a"), (5, "a"), (None, "b"), (5, None)], schema)
    found = token_shards.documents_of(store(token_shards.token_shards(docs, tokenizer_path()))).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, 5, 5, 5]
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found[:-1])]).tolist()
    nothing = store(token_shards.token_shards(docs.limit(0), tokenizer_path()))
    assert token_shards.documents_of(nothing).count() == 0


@pytest.mark.parametrize("ids", [[], [7], [7] * 5000, [0, 1] * 3000, list(range(3000)), random.Random(1).choices(range(50), k=20_000)])
def test_any_range_of_a_grammar_expands(ids):
    ids = np.array(ids, dtype="<u4")
    grammar = token_shards.compress(ids)
    assert token_shards.expand(grammar).tolist() == ids.tolist()
    for a in {0, len(ids) // 3, max(0, len(ids) - 9)}:
        for n in (0, 1, 100):
            assert token_shards.expand(grammar, a, a + n).tolist() == ids[a : a + n].tolist()


def test_repeats_take_less_room():
    ids = np.array(random.Random(2).choices([[1, 2, 3, 4], [5, 6], [2, 9, 9]], k=20_000), dtype=object)
    ids = np.concatenate(ids).astype("<u4")
    grammar = token_shards.compress(ids)
    assert len(grammar.symbols) + len(grammar.rules) + len(grammar.lengths) < len(ids) / 4
