"""Purchase lots from lines and documents that were sent more than once."""

from pyspark.sql import functions as F

from stockcost.operators.clean import clean_headers, clean_lines, purchase_lots
from stockcost.plans import quality
from stockcost.schema import INVENTORY, PURCHASE_HEADER, PURCHASE_LINE, Ledger
from stockcost.session import passing, store


def test_line_ids_under_several_documents(spark):
    """Made-up rows: a copy in other letter case, an id under two documents, one of them unknown, and a missing id."""
    text = "line_id string, header_id string, item_id int, quantity string, cost string"
    rows = [("a", "H1", 1, "1", "2"), ("A", "h1", 1, "1", "2"), ("b", "h2", 1, "3", "2"), ("B", "h1", 2, "4", "2"),
            ("c", "h0", 1, "5", "2"), ("c", "h1", 1, "5", "2"), (None, "h1", 1, "6", "2"), (None, "h2", 1, "6", "2")]
    lines = spark.createDataFrame(rows, text).select(*(F.col(f.name).cast(f.dataType) for f in PURCHASE_LINE))
    heads = spark.createDataFrame([("h1", 1), ("H1", 1), ("h2", 2)], "header_id string, unit_id int")
    heads = heads.select("header_id", "unit_id", F.lit("2023-01-01").cast("date").alias("business_date"), F.lit("2023-01-01").cast("timestamp_ntz").alias("entered_at"))
    assert heads.columns == PURCHASE_HEADER.names
    found = purchase_lots(Ledger(heads, lines, spark.createDataFrame([], INVENTORY)))
    want = clean_lines(lines).join(clean_headers(heads), "header_id").select(*found.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))
    assert {(r.line_id, r.header_id) for r in found.collect()} == {("a", "h1"), ("b", "h1"), (None, "h1")}


def test_passing_tables_are_deleted(spark):
    kept = store(spark.range(3), "kept")
    with passing(spark):
        table = store(spark.range(3), "passing")
        folder = table.inputFiles()[0].rsplit("/", 1)[0]
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    assert not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    assert kept.count() == 3


def test_keys_are_counted_after_the_shuffle(spark):
    """Counted before it, the keys of a whole file would lie in one task's memory."""
    lines = spark.createDataFrame([("A",), ("a",), ("b",), (None,)], "line_id string")
    counted = quality._duplicate_key(lines, "purchase_line", ["line_id"])
    assert sorted(r._rows for r in counted.collect()) == [0, 0, 2]
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan[plan.rindex("Exchange") :]
