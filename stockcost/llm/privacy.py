"""Personal data in texts, and terms that give it away.

Addresses, network addresses, card and phone numbers are found by pattern.  They
are the protected entities.  Terms that share a line with an entity again and
again, and hardly occur elsewhere, reveal it even where the entity itself is
removed.  How much a term discloses is its normalised pointwise mutual
information with the entity over the distinct lines of the corpus: 0 for chance,
1 if the two only occur together.  Terms over the upper threshold are to be
removed, those over the lower one generalised.  The sanitised text has the kind of
each entity in its place, nothing for a removed term, and for a generalised one
whether it is a number, a word or a code of both.

All work is done by built-in functions.  Null counts as the empty text, which has
no spans.  Offsets count code points from 0; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcost.session import store

# Each pattern finds the same spans as the plain one in its comment, but never
# tries to begin inside a run that it has already refused.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+ with 16 to 19 digits
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for the pattern to be tried at all.
_HINTS = {"email": "@", "ip": ".", "phone": "+"}

LEAST_LINES = 3
GENERALISE = 0.8
REMOVE = 0.95
_BREAK = r"[\x20\x09-\x0D]+"


def _small_part(part: Column) -> Column:
    bare = F.ltrim(part, F.lit("0"))
    return (F.length(bare) < 3) | ((F.length(bare) == 3) & (bare <= "255"))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(found: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    digits = F.reverse(_digits(found))
    places = F.sequence(F.lit(1), F.length(digits))

    def value(place: Column) -> Column:
        doubled = F.substr(digits, place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(places, F.lit(0), lambda total, place: total + value(place)) % 10 == 0


VALID = {
    "email": lambda found: F.lit(True),
    "ip": lambda found: F.forall(F.split(found, r"\."), _small_part),
    "card": _luhn,
    "phone": lambda found: F.length(_digits(found)).between(8, 15),
}


def spans(text: Column, pattern: Column, hint: str | None = None) -> Column:
    """All matches with their places: what lies between matches gives their offsets."""
    nothing = F.array().cast("array<string>")
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    if hint:
        found = F.when(F.contains(text, F.lit(hint)), found).otherwise(nothing)
    between = F.split(text, pattern, -1)
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,end:int,found:string>>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["between"])
        end = begin + F.length(pair["found"])
        span = F.struct(begin.alias("begin"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda a, b: F.struct(a.alias("found"), b.alias("between")))
    return F.when(F.size(found) > 0, F.aggregate(pairs, empty, add, lambda state: state["spans"])).otherwise(empty["spans"])


def entity_spans(text: Column) -> dict[str, Column]:
    """The valid spans of each kind of entity."""

    def valid(kind: str) -> Column:
        return F.filter(spans(text, F.lit(PATTERNS[kind]), _HINTS.get(kind)), lambda span: VALID[kind](span["found"]))

    return {kind: valid(kind) for kind in PATTERNS}


def revealing_terms(docs: DataFrame, found: DataFrame, text_col: str = "text", least_lines: int = LEAST_LINES, threshold: float = GENERALISE) -> DataFrame:
    """Terms whose ``disclosure`` of some entity reaches the threshold, with the highest one of each.

    ``found`` has the lines that hold entities: ``line`` and ``entities``, an array.
    Only distinct lines count, so copies of a text add nothing; how many lines of the
    corpus hold a term is estimated to about 2 %."""
    lines = found.select("line", "entities").distinct().withColumn("id", F.xxhash64("line"))
    pairs = lines.select("id", F.explode("entities").alias("entity"), F.array_distinct(F.split(F.lower("line"), _BREAK)).alias("terms"))
    often = pairs.groupBy("entity").agg(F.countDistinct("id").alias("entity_lines")).where(F.col("entity_lines") >= least_lines)
    together = pairs.join(often, "entity").select("id", "entity", "entity_lines", F.explode("terms").alias("term")).where("term != '' and not contains(term, lower(entity))")
    together = together.groupBy("entity", "entity_lines", "term").agg(F.countDistinct("id").alias("both")).where(F.col("both") >= least_lines)
    together = store(together, "entity_terms")
    # Stored, so that its size is known when the join is planned and the words need no shuffle where it is small.
    candidates = store(together.select("term").distinct(), "candidate_terms")
    all_lines = docs.select(F.explode(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n")).alias("line"))
    words = all_lines.select(F.xxhash64("line").alias("id"), F.explode(F.split(F.lower("line"), _BREAK)).alias("term"))
    spread = words.join(candidates, "term", "left_semi").groupBy("term").agg(F.approx_count_distinct("id", 0.02).alias("term_lines"))
    total = all_lines.agg(F.count(F.lit(1))).first()[0]
    share = F.col("both") / float(max(total, 2))
    information = F.log2(F.col("both") * float(max(total, 2)) / (F.col("term_lines") * F.col("entity_lines")))
    scored = together.join(spread, "term").withColumn("disclosure", F.when(share < 1, information / -F.log2(share)).otherwise(0.0))
    return scored.where(F.col("disclosure") >= threshold).groupBy("term").agg(F.max("disclosure").alias("disclosure"))


def _class_of(term: Column) -> Column:
    """The broader class that stands for a generalised term."""
    digits, letters = F.rlike(term, F.lit("[0-9]")), F.rlike(term, F.lit(r"\p{L}"))
    return F.when(digits & letters, "[code]").when(digits, "[number]").otherwise("[word]")


def replace_spans(text: Column, changes: Column) -> Column:
    """The text with ``put`` in place of each span; of spans that overlap, the first one's stands for all."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(state: Column, change: Column) -> Column:
        kept = F.substr(text, state["at"] + 1, change["begin"] - state["at"])
        parts = F.when(change["begin"] >= state["at"], F.array(kept, change["put"])).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(state["at"], change["end"]).alias("at"), F.concat(state["parts"], parts).alias("parts"))

    return F.aggregate(F.array_sort(changes), empty, add, lambda state: F.concat(F.array_join(state["parts"], ""), F.substr(text, state["at"] + 1)))


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, an array of spans for each kind of entity, ``terms`` with ``disclosure`` and ``action``, and the ``sanitised`` text."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    entities = F.array_distinct(F.flatten(F.array(*(F.transform(F.col(kind), lambda s: s["found"]) for kind in PATTERNS))))
    lines = F.filter(F.split("text", "\n"), lambda line: F.exists("entities", lambda e: F.contains(line, e)))
    base = rows.withColumns(entity_spans(F.col("text"))).select("text", entities.alias("entities")).where(F.size("entities") > 0)
    base = store(base.select("entities", lines.alias("lines")), "entities")
    lines = base.select("entities", F.explode("lines").alias("line"))
    found = lines.select("line", F.filter("entities", lambda e: F.contains(F.col("line"), e)).alias("entities"))
    terms = store(revealing_terms(rows, found), "revealing_terms")
    words = rows.select(F.xxhash64("text").alias("key"), F.length("text").alias("length"), F.explode(F.array_distinct(F.split(F.lower("text"), _BREAK))).alias("term"))
    hits = store(words.join(terms, "term").groupBy("key", "length").agg(F.collect_set(F.struct("term", "disclosure")).alias("hits")), "term_hits")
    texts = rows.withColumns({"key": F.xxhash64("text"), "length": F.length("text")}).join(hits, ["key", "length"], "left")
    quoted = F.array_join(F.transform("hits", lambda h: F.concat(F.lit("\\Q"), F.replace(h["term"], F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))), "|")
    pattern = F.concat(F.lit(r"(?iu)(?<![^\x20\x09-\x0D])(?:"), quoted, F.lit(r")(?![^\x20\x09-\x0D])"))
    disclosure = F.map_from_entries("hits")
    located = F.transform(spans(F.col("text"), pattern), lambda s: F.struct(s["begin"].alias("begin"), s["end"].alias("end"), F.element_at(disclosure, F.lower(s["found"])).alias("disclosure"), s["found"].alias("found")))
    marked = F.transform("located", lambda s: F.struct(s["begin"].alias("begin"), s["end"].alias("end"), s["disclosure"].alias("disclosure"), F.when(s["disclosure"] >= REMOVE, "remove").otherwise("generalise").alias("action"), s["found"].alias("found")))
    texts = texts.withColumns(entity_spans(F.col("text"))).withColumn("located", F.when(F.col("hits").isNotNull(), located)).withColumn("terms", marked)
    change = lambda s, put: F.struct(s["begin"].alias("begin"), s["end"].alias("end"), put.alias("put"))
    as_kind = lambda kind: lambda s: change(s, F.lit(f"[{kind}]"))
    changes = [F.transform(F.col(kind), as_kind(kind)) for kind in PATTERNS]
    changes.append(F.coalesce(F.transform("terms", lambda s: change(s, F.when(s["action"] == "remove", "").otherwise(_class_of(s["found"])))), F.array().cast("array<struct<begin:int,end:int,put:string>>")))
    texts = texts.withColumn("changes", F.concat(*changes))
    sanitised = F.when(F.size("changes") > 0, replace_spans(F.col("text"), F.col("changes"))).otherwise(F.col("text"))
    return texts.select(F.col("id").alias(id_col), *PATTERNS, "terms", sanitised.alias("sanitised"))


def _listed(kind: str, name: str) -> Column:
    """Each span as ``name:begin:end``."""
    return F.transform(kind, lambda s: F.concat_ws(":", F.lit(name), s["begin"], s["end"]))


def private_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the entities' spans, all spans with those of revealing terms, and the sanitised text."""
    found = find_private_data(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    entities = [_listed(kind, kind) for kind in PATTERNS]
    terms = F.coalesce(_listed("terms", "term"), F.array().cast("array<string>"))
    joined = lambda lists: F.array_join(F.flatten(F.array(*lists)), ",")
    return found.select("doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS), F.sha2(joined(entities), 256).alias("base_sha256"), joined([*entities, terms]).alias("spans"), "sanitised")
