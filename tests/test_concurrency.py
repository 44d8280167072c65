import time

from offerlens.concurrency import run_concurrently, locked_cached_property


def test_actions_inherit_caller_scheduler_pool(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.scheduler.pool", "reports")
    try:
        assert run_concurrently(
            spark, [lambda: sc.getLocalProperty("spark.scheduler.pool"), int]
        ) == ["reports", 0]
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)


def test_locked_cached_property_is_computed_once_across_threads(spark):
    class SharedResource:
        @locked_cached_property
        def value(self):
            time.sleep(0.2)
            return object()

    resource = SharedResource()
    assert len(set(run_concurrently(spark, [lambda: resource.value] * 4))) == 1
