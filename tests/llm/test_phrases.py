"""Phrases against a plain count, on texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from stockcost.llm import phrases

WORDS = ["The", "the", "cat", "Émile", "émile", "new", "york", "a", "b", "c", "d-e", "x\x1fy"]
GAPS = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "! ", " \x0b"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    texts = ["".join(w + g for w, g in zip(rng.choices(WORDS, k=80), rng.choices(GAPS, k=80))) for _ in range(40)]
    texts += ["New York City hall " * 30, "new york " * 4, None, "", " .,", texts[0], texts[0], "only " * 9]
    return [(i, text, None if i % 4 == 0 else "en" if i % 3 else "de", "extra") for i, text in enumerate(texts)]


def counted(rows):
    """All phrases of up to three words per language, and the words of each."""
    found, total = Counter(), Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            found.update((lang, *words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    return found, total


def scored(found):
    """Score, parts and count of every phrase that is kept."""
    often = {p: n for p, n in found.items() if n >= 10 and len(p) > 2}
    for (lang, *words), a in often.items():
        if any(q[0] == lang and len(q) > len(words) + 1 and f" {' '.join(words)} " in f" {' '.join(q[1:])} " and 100 * n >= 50 * a for q, n in often.items()):
            continue
        cuts = [(10**6 * a * a // (l * r), k, l, r) for k in range(1, len(words)) for l, r in [(found[lang, *words[:k]], found[lang, *words[k:]])]]
        score, _, l, r = min(cuts)
        yield lang, " ".join(words), a, l, r, score


@pytest.mark.parametrize("bits", [64, 5])
def test_counts_and_scores(spark, rows, bits):
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, phrase string").repartition(4)
    found, total = counted(rows)
    often, totals = phrases.frequent_phrases(docs, bits=bits)
    assert {(r.lang, *r.phrase.split(" ")): r.n for r in often.collect()} == {p: n for p, n in found.items() if n >= 10}
    assert dict(totals.collect()) == {lang: total[lang] for lang in ("en", "de", "und")}
    assert {tuple(r) for r in phrases.score_phrases(often).collect()} == set(scored(found))


def test_ranks(spark, rows, tmp_path):
    spark.createDataFrame(rows, "doc_id int, text string, lang string, rank string").write.parquet(f"{tmp_path}/documents.parquet")
    found, total = counted(rows)
    want = sorted(scored(found), key=lambda r: (r[0], -r[5], -r[2], r[1].encode()))
    got = phrases.top_phrases(spark, str(tmp_path), top=5).orderBy("lang", "rank").collect()
    expected = [(lang, i + 1, *r[1:5], total[lang], r[5]) for lang in ("de", "en", "und") for i, r in enumerate([r for r in want if r[0] == lang][:5])]
    assert [tuple(r) for r in got] == expected


def test_no_rows_and_large_counts(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string")
    often, totals = phrases.frequent_phrases(nothing)
    assert often.count() == totals.count() == phrases.score_phrases(often).count() == 0
    n = 10**14 + 7
    huge = spark.createDataFrame([("en", "a", 1, n + 2), ("en", "b", 1, n + 1), ("en", "a b", 2, n)], "lang string, phrase string, words int, n long")
    assert phrases.score_phrases(huge).first().score == 10**6 * n * n // ((n + 1) * (n + 2))
