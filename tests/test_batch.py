"""A batch of costing requests answers each one as a single costing would."""

from pyspark.sql import functions as F

from stockcost.plans.costing import cost_request_table, cost_work_list
from stockcost.schema import WORK_ITEMS, read_ledger, read_table


def test_batch_equals_single_runs(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    ledger = read_ledger(spark, path)
    requests = read_table(spark, path, "cost_requests")
    batch = {
        (r.unit_id, r.count_date, r.item_id): (r.fifo_cost, r.method)
        for r in cost_request_table(ledger, requests, on_error="null").collect()
    }
    groups = requests.select("unit_id", "count_date").distinct().orderBy("unit_id", "count_date").limit(3).collect()
    assert groups
    for g in groups:
        items = [r.item_id for r in requests.where((F.col("unit_id") == g.unit_id) & (F.col("count_date") == g.count_date)).collect()]
        work = spark.createDataFrame([(i,) for i in items], WORK_ITEMS)
        single = cost_work_list(ledger, work, g.unit_id, g.count_date, on_error="null").collect()
        for r in single:
            assert batch[(g.unit_id, g.count_date, r.item_id)] == (r.fifo_cost, r.method)
