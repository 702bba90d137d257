"""Text operators against plain computations on small, odd tables."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stockcost.llm import bpe, exact_dedup, mixing, ngram_join, ngram_model, passages, quality

SCHEMA = "doc_id long, text string, lang string, source string, row string"
WORDS = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(3000)]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, edited copies, null, empty, blank, one word, and a long one without white space."""
    base = [prose(i, 200) for i in range(6)]
    edited = base[0].split()
    edited[100] = "changed"
    texts = [*base, base[1], base[1].upper(), " ".join(edited), None, "", " \n\t", "one", "ONE", "x" * 3000, base[2] + " " + prose(50, 5), base[2], prose(60, 30) + " " + base[3][:700]]
    return [(i, text, None if i % 5 == 0 else "en", "a" if i % 3 else None, "kept") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return (text or "").encode().lower()


@pytest.mark.parametrize("max_cells", [1 << 27, 64])
def test_copies(docs, rows, max_cells):
    groups = defaultdict(list)
    for key, text, *_ in rows:
        groups[lower(text)].append(key)
    for r in exact_dedup.label_copies(docs, max_cells=max_cells).collect():
        group = next(g for g in groups.values() if r.doc_id in g)
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups.values()))


def test_of_rows_with_equal_id_and_text_one_stays(spark):
    twice = spark.createDataFrame([(1, "a", "en", "s", "r"), (1, "a", "en", "s", "r"), (None, "a", "en", "s", "r")], SCHEMA)
    assert [r.kept for r in exact_dedup.label_copies(twice).collect()].count(True) == 1
    assert exact_dedup.drop_copies(twice).count() == 1


def links_of(rows, width, percent):
    sets = {}
    for key, text, *_ in rows:
        words = lower(text).split()
        sets[key] = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    part = {key: key for key in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    part[a] = part[b] = min(part[a], part[b])
    return {key: (len(sets[key]), part[key]) for key in sets}


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_jaccard_components(docs, rows, width, percent):
    found = ngram_join.link_components(docs, width=width, percent=percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == links_of(rows, width, percent)


def test_leaves_join_to_the_tokens_of_the_whole_text():
    path = bpe.tokenizer_path()
    whole, coder, rng = Tokenizer.from_file(path), bpe.Codec(path), random.Random(1)
    pieces = ["the ", "  ", "\n\n", "don't", "'re", "é", "😀", "12 345", "<|endoftext|>", "x" * 40, " ", "!?", " word", "　", "\t"]
    for _ in range(300):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 60)))
        leaves = [text[a:b] for a, b in bpe.halves(0, len(text), 9)]
        _, ids = bpe.join_leaves(coder, [(leaf, coder.encode(leaf)) for leaf in leaves])
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids


def test_round_trip(docs, rows):
    path = bpe.tokenizer_path()
    whole, texts = Tokenizer.from_file(path), {key: text or "" for key, text, *_ in rows}
    found = bpe.digest_tokens(bpe.encode_texts(docs, path, leaf_chars=500), path).collect()
    assert len(found) == len(rows)
    for r in found:
        ids = np.array(whole.encode(texts[r.doc_id], add_special_tokens=False).ids, dtype="<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_raked_weights_fit_all_targets():
    cells = {"source": np.array(list("aabb")), "lang": np.array(list("xyxy"))}
    weight = mixing.rake(cells, np.array([700.0, 100, 100, 100]), {"source": {"a": 1, "b": 1}, "lang": {"x": 3, "y": 1}})
    assert np.allclose([weight[:2].sum(), weight[[0, 2]].sum(), weight.sum()], [500, 750, 1000])
    chance = mixing.calibrate(weight, np.array([700.0, 100, 100, 100]), 0.5)
    assert np.isclose((chance * [700, 100, 100, 100]).sum(), 500) and chance.max() <= 1


def test_mix_keeps_columns_and_most_tokens(docs, rows):
    drawn = mixing.draw_mix(docs)
    assert drawn.columns == docs.columns
    assert 0 < drawn.count() <= len(rows)
    assert mixing.draw_mix(docs, keep=1.0).count() == len(rows)


def test_topics_come_from_all_documents(spark):
    """Two made-up themes, one of them in 6 of 5,006 documents: its topic is found, and is the mean of all six."""
    common = [("alpha beta gamma",)] * 5000
    rare = [(f"delta epsilon zeta {word}",) for word in ("one", "two", "three", "four", "five", "six")]
    centres = mixing.fit_topics(spark.createDataFrame([*common, *rare], "text string"), topics=2)
    _, profiles = mixing.word_profile(pa.array([text for text, in rare]))
    mean = profiles.mean(axis=0) / np.linalg.norm(profiles.mean(axis=0))
    assert np.max(centres @ mean) > 0.9999


def test_quality_learns_from_pairs(spark):
    good = [(i, prose(i, 60).capitalize() + ".", 1) for i in range(80)]
    bad = [(100 + i, prose(i, 60).upper().replace(" ", "!! "), 0) for i in range(40)]
    docs = spark.createDataFrame([(k, t) for k, t, _ in [*good, *bad]] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, q) for k, _, q in [*good[::2], *bad[::2]]] + [(5000, None), (None, 1)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.keep_good(docs, labels).collect()}
    assert kept - {900, 901} == {k for k, *_ in good}


@pytest.mark.parametrize("good, bad", [(1200, 30), (40, 700)])
def test_every_labelled_text_is_paired(spark, good, bad):
    """Made-up features that name their text: blocks hold every text, and texts of both kinds each."""
    rows = [(i, int(i < good), [float(i)] * quality.N_FEATURES) for i in range(good + bad)]
    texts = spark.createDataFrame(rows, "id long, label int, features array<float>")
    blocks = [[np.frombuffer(kind, dtype=np.float32)[:: quality.N_FEATURES].astype(int).tolist() for kind in row] for row in quality.pair_blocks(texts, good, bad, size=100).collect()]
    assert len(blocks) > 5 and all(a and b for a, b in blocks)
    assert {i for pair in blocks for kind in pair for i in kind} == set(range(good + bad))


def test_nth_smallest(spark):
    values = [1.5, -2.0, 1.5, 1.5, 7.25, 1e9, 0.0, -2.0, 1.5000001]
    table = spark.createDataFrame([(v,) for v in values], "value double")
    assert [quality.nth_smallest(table, n + 1, bins=3) for n in range(len(values))] == sorted(values)


def test_without_bad_texts_all_pass(spark, docs, nothing):
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        assert quality.keep_good(docs, known).count() == docs.count()
    assert quality.keep_good(nothing, labels).count() == 0


def test_a_million_spaces():
    path, text = bpe.tokenizer_path(), "a" + " " * 1_000_000
    assert bpe.Codec(path).encode(text).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_elias_fano_finds_what_it_holds():
    rng = np.random.default_rng(0)
    for n, limit in ((0, 10), (1, 1), (5, 10**6), (4000, 9000), (3000, 10**10)):
        values = np.unique(rng.integers(0, limit, n))
        code = ngram_model.Monotone.encode(values, limit)
        asked = np.concatenate([values, rng.integers(0, limit, 500)])
        held, none, whole = set(values.tolist()), np.zeros(len(asked), dtype=np.int64), np.full(len(asked), len(values))
        assert [at >= 0 for at in code.find(asked, none, whole)] == [x in held for x in asked.tolist()]
        half = whole // 2
        assert [at >= 0 for at in code.find(asked, half, whole)] == [x in set(values[len(values) // 2 :].tolist()) for x in asked.tolist()]
        assert (code.get(np.arange(len(values))) == values).all()


def test_language_model_prefers_known_order(spark, docs, rows):
    model = ngram_model.train(docs.select("text"))
    scores = {r.doc_id: r for r in ngram_model.score_texts(docs, model, "doc_id", "text").collect()}
    assert len(scores) == len(rows)
    assert all(r.n_tokens == len(lower(text).split()) + 1 == scores[key].n_known for key, text, *_ in rows for r in [scores[key]])
    assert sum(r.score for r in scores.values()) > sum(r.base_score for r in scores.values())


@pytest.mark.parametrize(("share", "shard_tokens"), [(0.0, 1 << 21), (0.003, 300), (2.0, 40)])
def test_every_pair_counts_however_the_model_is_cut(docs, rows, share, shard_tokens):
    """Scores against plain counts, with all, some or no words known everywhere, in one shard or many with split contexts."""
    texts = {key: [None, *lower(text).split(), None] for key, text, *_ in rows}
    trained = [t for key, t in texts.items() if key % 4]
    words, pairs = Counter(w for t in trained for w in t[1:]), Counter(p for t in trained for p in zip(t, t[1:]))
    types, whole = Counter(a for a, _ in pairs), sum(words.values()) + 0.5 * (len(words) + 1)

    def chance(a, b):
        alone = (words[b] + 0.5) / whole
        return (max(pairs[a, b] - 0.5, 0) + 0.5 * types[a] * alone) / words[a] if words[a] else alone

    model = ngram_model.train(docs.where("doc_id % 4 != 0").select("text"), share, shard_tokens)
    found = ngram_model.score_texts(docs, model, "doc_id", "text").collect()
    assert len(found) == len(rows)
    for r in found:
        text = texts[r.doc_id]
        assert r.score == pytest.approx(sum(np.log10(chance(a, b)) for a, b in zip(text, text[1:])), rel=0.002)
        assert r.base_score == pytest.approx(sum(np.log10((words[b] + 0.5) / whole) for b in text[1:]))


def test_edited_passage_is_found_whole(spark):
    shared = prose(1, 90).split()
    edited = [*shared[:40], "new", *shared[41:60], *shared[62:]]
    rows = [(1, prose(2, 50) + " " + " ".join(shared)), (2, " ".join(edited) + " " + prose(3, 40)), (3, prose(4, 200)), (4, None), (5, ""), (None, " ".join(shared))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.source_id, r.begin_word, r.end_word, r.source_begin, r.source_end) for r in found] == [(2, 1, 0, 88, 50, 140)]


def test_every_passage_of_two_texts_is_found(spark):
    """Made-up texts: a second shared passage far behind the first, and a long insertion into a copy."""
    first, second, whole = prose(10, 100), prose(11, 60), prose(12, 2000).split()
    rows = [
        (1, " ".join([first, prose(13, 200), second])),
        (2, " ".join([first, prose(14, 200), second])),
        (3, " ".join(whole)),
        (4, " ".join([*whole[:1000], prose(15, 150), *whole[1000:]])),
    ]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.source_id, r.begin_word, r.end_word, r.source_begin, r.source_end) for r in found) == [
        (2, 1, 0, 100, 0, 100), (2, 1, 300, 360, 300, 360), (4, 3, 0, 1000, 0, 1000), (4, 3, 1150, 2150, 1000, 2000)]


def test_empty_tables(nothing):
    path = bpe.tokenizer_path()
    assert exact_dedup.label_copies(nothing).count() == 0
    assert exact_dedup.drop_copies(nothing).count() == 0
    assert ngram_join.link_components(nothing).count() == 0
    assert bpe.digest_tokens(bpe.encode_texts(nothing, path), path).count() == 0
    assert mixing.draw_mix(nothing).count() == 0
    assert passages.repeated_passages(nothing).count() == 0
    model = ngram_model.train(nothing.select("text"))
    assert ngram_model.score_texts(nothing, model, "doc_id", "text").count() == 0


def test_near_copies_are_joined_without_all_their_pairs(spark, monkeypatch):
    """Two made-up halves lead every index list but link with no copy, so the copies have to find each other."""
    base = prose(70, 300).split()
    copies = [" ".join([*base[:k], f"new{k}", *base[k + 1 :]]) for k in range(5, 285, 7)]
    texts = [" ".join(base[:155]), " ".join(base[145:]), *copies]
    compared, across = [], ngram_join.across_components

    def count(*args, **options):
        pairs = across(*args, **options)
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(ngram_join, "across_components", count)
    found = ngram_join.link_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {0: 0, 1: 1} | {i + 2: 2 for i in range(len(copies))}
    assert 0 < sum(compared) < len(copies) * (len(copies) - 1) // 4


def test_links_of_a_large_group_are_few(spark):
    """Made-up copies, each with one word changed, all link with each other; a few links join them all."""
    base = prose(71, 300).split()
    texts = [" ".join([*base[:k], f"new{k}", *base[k + 1 :]]) for k in range(5, 285, 4)]
    sets = ngram_join.shingle_sets(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), "id", "text", 5).localCheckpoint()
    apart = spark.createDataFrame([], "node long, component long")
    links = [(r.a, r.b) for r in ngram_join.joining_links(ngram_join.index_lists(sets, 80), sets, apart, 80).collect()]
    assert len(links) < 3 * len(texts)
    reached = {1}
    for _ in texts:
        reached |= {end for link in links if reached & set(link) for end in link}
    assert reached >= set(range(2, len(texts)))
