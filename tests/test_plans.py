"""Physical plans keep the shapes the jobs are built for."""

from __future__ import annotations

import re

from tillroll.operators import features as feat


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_training_table_reads_three_columns_and_shuffles_once(spark, small_dir):
    usable = feat.usable_lines(spark.read.parquet(f"{small_dir}/original_data.parquet"))
    plan = plan_of(feat.training_table(usable, feat.resolve_horizon(usable)))
    assert "ReadSchema: struct<customer_id:bigint,date:string,price:decimal(18,2)>" in plan
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan
    assert len(re.findall(r"Exchange hashpartitioning\(customer_id", plan)) == 1
    assert "partial_sum" in plan and "partial_max" in plan


def test_horizon_aggregates_days_before_gathering(spark, small_dir):
    usable = feat.usable_lines(spark.read.parquet(f"{small_dir}/original_data.parquet"))
    plan = plan_of(feat.horizon_dates_frame(usable))
    assert "ReadSchema: struct<customer_id:bigint,date:string>" in plan
    assert plan.index("Exchange hashpartitioning(purchase_date") < plan.index("FileScan")
    assert "partial_collect_list" in plan
