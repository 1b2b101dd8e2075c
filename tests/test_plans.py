from windward.operators.bronze_typing import bronze_to_silver


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_typing_is_one_native_projection(spark, small):
    bronze = spark.read.parquet(f"{small}/bronze_reports.parquet")
    plan = plan_text(bronze_to_silver(bronze, "20251201_000000"))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan
