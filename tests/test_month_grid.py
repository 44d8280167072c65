"""Check that the contract-month grid is partitioned by size without changing its rows."""

from datetime import date

from offerlens.operators import usage
from offerlens.sources.schemas import ACCOUNT, BILLING_MONTH
from tests.support import collect_sorted_rows


def test_month_grid_scales_partitions_and_aggregates_across_input_splits(
    spark, monkeypatch
):
    monkeypatch.setattr(usage, "GRID_ROWS_PER_TASK", 100)
    contracts_df = spark.range(1500, numPartitions=1).toDF(ACCOUNT)
    usage_df = spark.range(3000, numPartitions=6).selectExpr(
        f"least(id, 1000) AS {ACCOUNT}",
        f"'2024-04-01' AS {BILLING_MONTH}",
        "double(nullif(id, 2999)) AS used_gb",
    )
    april, may = date(2024, 4, 1), date(2024, 5, 1)
    grid_df = usage.build_month_grid(contracts_df, usage_df, april, may)
    expected_usage = {(account, april): (1, account) for account in range(1000)} | {
        (1000, april): (2000, 1999)
    }
    grid_keys = [(account, month) for account in range(1500) for month in (april, may)]
    assert collect_sorted_rows(grid_df) == [
        (*key, *expected_usage.get(key, (0, None))) for key in grid_keys
    ]
    assert max(grid_df.rdd.glom().map(len).collect()) < 200
