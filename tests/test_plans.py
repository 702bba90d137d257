"""Physical plans of the costing jobs stay JVM-side, partitioned and pruned."""

import re

from pyspark.sql import functions as F

from stockcost.operators.clean import purchase_lots
from stockcost.operators.layers import fifo_layers, index_lots, lot_positions
from stockcost.operators.valuation import cost_counts
from stockcost.plans.costing import count_requests_of
from stockcost.schema import read_ledger

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_all_count_costing_plan(spark, data_dir):
    ledger = read_ledger(spark, f"{data_dir}/sf0.001")
    index = index_lots(purchase_lots(ledger), keep=False)
    requests = count_requests_of(ledger.inventory)
    _, layers = fifo_layers(index, requests)
    for df in (layers, cost_counts(index, requests, on_error="null")):
        plan = _plan(df)
        for node in FORBIDDEN:
            assert node not in plan, node
        # Every window is partitioned by some key.
        for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
            assert spec.strip(), plan


def test_unit_and_date_filters_reach_the_scan(spark, data_dir):
    ledger = read_ledger(spark, f"{data_dir}/sf0.001")
    lots = purchase_lots(ledger, (F.col("unit_id") == 1) & (F.col("business_date") < F.lit("2024-01-01").cast("date")))
    plan = _plan(lots)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "entered_at" in line]
    assert scans and "EqualTo(unit_id,1)" in scans[0] and "LessThan(business_date" in scans[0]
    # Only the needed columns are read from the lines.
    assert any("ReadSchema: struct<line_id:string,header_id:string,item_id:int,quantity:decimal(12,2),cost:decimal(8,2)>" in line for line in plan.splitlines())


def test_wanted_items_never_gather_lots_by_item(spark, data_dir):
    """With joins that can't broadcast, every exchange of lots is on the whole chunk key or on ids."""
    ledger = read_ledger(spark, f"{data_dir}/sf0.001")
    wanted = ledger.inventory.select("unit_id", "item_id").distinct()
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        plan = index_lots(purchase_lots(ledger), keep=False, wanted=wanted).ranked._jdf.queryExecution().executedPlan()
        tree = plan.toString().splitlines()
    finally:
        spark.conf.set(setting, before)
    joins = [line for line in tree if "SortMergeJoin" in line and "LeftSemi" not in line]
    assert any("_pfx" in line for line in joins)
    semi = next(i for i, line in enumerate(tree) if "LeftSemi" in line)
    # What the semi-join reads are chunk totals, grouped after an exchange on the chunk key.
    assert next(line for line in tree[semi + 1 :] if "Aggregate" in line).count("_pfx")
    exchanges = [line for line in tree[semi:] if "Exchange hashpartitioning" in line]
    assert "unit_id" in exchanges[0] and "_pfx" in exchanges[1]


def test_lots_are_shuffled_once_to_place_counts(spark, data_dir):
    lots = spark.createDataFrame([], "unit_id int, item_id int, business_date date, line_id string, quantity decimal(12,2), cost decimal(8,2)")
    requests = spark.createDataFrame([], "unit_id int, item_id int, count_date date")
    assert _plan(lot_positions(index_lots(lots, keep=False), requests)).count("Exchange hashpartitioning") == 1
