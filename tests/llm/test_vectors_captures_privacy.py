"""Vector links, resolved revisits and personal data against plain computations."""

import datetime
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockcost.llm import privacy, revisits, vector_dedup


def test_vector_links(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 16))
    vectors = np.concatenate([centres[i % 12] + rng.standard_normal((1, 16)) * 0.12 for i in range(400)])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, vectors[0].tolist()[:8]]
    rows += [(400 + i, v, 0) for i, v in enumerate(odd)] + [(450, vectors[0].tolist(), None), (451, vectors[0].tolist(), 0), (452, vectors[0].tolist(), 0)]
    found = vector_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), leaf_rows=60)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()}
    usable = [r for r in rows if r[0] < 400 or r[0] in (451, 452)]
    unit = np.array([v for _, v, _ in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([x for *_, x in usable])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    part = np.array([k for k, *_ in usable])
    for _ in range(20):
        part = np.array([part[row].min() for row in near])
    want = {k: (0, k, True) for k, *_ in rows} | {k: (int(row.sum()) - 1, int(p), k == p) for (k, *_), row, p in zip(usable, near, part)}
    assert got == want
    assert sum(n for n, *_ in got.values()) > 1000


def test_no_vectors(spark):
    assert vector_dedup.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_revisits(spark):
    at = lambda day, hour=0: datetime.datetime(2024, 1, day, hour)
    rows = [
        (1, "http://www.A.example/x/?b=2&a=1#top", at(1), "response", {"etag": '"1"', "server": "s", "date": "old"}),
        (2, "https://a.example/x?a=1&utm_source=f&b=2", at(9), "revisit", {"etag": 'W/"1"', "date": "new", "server": "other"}),
        (3, "http://a.example/x?a=1&b=2", at(9, 5), "response", {"etag": '"2"'}),
        (4, "http://a.example/x?a=1&b=2", at(9, 5), "revisit", {"etag": '"1"'}),
        (5, "http://a.example/never", at(9), "revisit", None),
        (6, None, at(9), "revisit", {}),
        (7, "http://a.example/x?a=1&b=2", None, "revisit", {}),
    ]
    found = revisits.resolve_revisits(spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, kind string, headers map<string,string>"))
    got = {r.record_id: (r.status, r.response_id, r.headers) for r in found.collect()}
    assert got[2] == ("resolved", 1, {"etag": 'W/"1"', "server": "s", "date": "new"})
    assert got[4][:2] == ("changed", None)
    assert {got[k][0] for k in (5, 6, 7)} == {"no_response"}


def test_addresses_without_scheme_stay_apart(spark):
    urls = ["http://a.example/x", "other.example/b", "dns:third.example", "other.example/b", "", "http:///x", "a.example/x"]
    rows = [(i, url, datetime.datetime(2024, 1, 1, i), "response" if i < 3 else "revisit", None) for i, url in enumerate(urls)]
    captures = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, kind string, headers map<string,string>")
    assert {r.record_id: r.response_id for r in revisits.resolve_revisits(captures).collect()} == {3: 1, 4: None, 5: None, 6: 0}
    assert revisits.resolve_revisits(captures.limit(0)).count() == 0


# Made-up personal data.
TEXTS = ["a@b.c_x@d.e", "a@b..c x@y.z", "1.2.3.4.5.6.7.8", "999.1.1.1 0001.2.3.004", "4111 1111 1111 1111", "é😀 a@b.co +49 (30) 1234-567 .", "@", None, "", "1" * 30000, "x" * 30000]
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.mark.parametrize("kind", sorted(PLAIN))
def test_patterns_find_what_the_plain_ones_find(spark, kind):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = docs.select("doc_id", privacy.spans(F.coalesce("text", F.lit("")), F.lit(privacy.PATTERNS[kind])).alias("s")).collect()
    for r in found:
        assert [(s.begin, s.end) for s in r.s] == [m.span() for m in re.finditer(PLAIN[kind], TEXTS[r.doc_id] or "")]


def test_terms_that_give_an_entity_away(spark):
    """A made-up nickname that always stands beside one address is found where the address is missing, too."""
    lines = [f"write to zorblax at z@mail.example about thing{i} the day" for i in range(6)]
    rows = [(i, line) for i, line in enumerate(lines)] + [(10 + i, f"the day number{i} of to at write about") for i in range(300)] + [(900, "Here is ZORBLAX again"), (901, None)]
    found = {r.doc_id: r for r in privacy.find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found) == len(rows)
    assert [(t.begin, t.end) for t in found[900].terms] == [(8, 15)]
    assert not found[11].terms and [s.found for s in found[0].email] == ["z@mail.example"]


@pytest.fixture(scope="module")
def revealed(spark):
    """Made-up names beside a made-up address: one hardly occurs elsewhere, the other now and then."""
    rows = [(i, f"Émilou of Blorp writes from z@mail.example on {i}") for i in range(6)] + [(10 + i, f"blorp {i}") for i in range(4)]
    rows += [(100 + i, f"the day number{i} of writes from on") for i in range(300)] + [(900, "here is ÉMILOU again"), (901, None)]
    return {r.doc_id: r for r in privacy.find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}


def test_capital_letters_outside_ascii(revealed):
    assert [(t.begin, t.end, t.action) for t in revealed[900].terms] == [(8, 14, "remove")]
    assert [(t.begin, t.end, t.action) for t in revealed[0].terms] == [(0, 6, "remove"), (10, 15, "generalise")]


def test_sanitised_text(revealed):
    assert revealed[0].sanitised == " of [word] writes from [email] on 0"
    assert [revealed[k].sanitised for k in (900, 901, 105)] == ["here is  again", "", "the day number5 of writes from on"]


def test_overlapping_spans_leave_nothing_behind(spark):
    change = "array(named_struct('begin', 6, 'end', 9, 'put', 'C'), named_struct('begin', 1, 'end', 4, 'put', 'A'), named_struct('begin', 2, 'end', 5, 'put', 'B'))"
    text = spark.createDataFrame([("é123456789",)], "text string")
    assert text.select(privacy.replace_spans(F.col("text"), F.expr(change))).first()[0] == "éA5C9"
