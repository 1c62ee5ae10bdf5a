from shortlist.operators.events import number_events
from shortlist.settings import BLOCK_ROWS_KEY
from tests.support import assert_same_rows, session_settings


def test_number_events_bounds_partition_size_on_large_skewed_log(spark):
    log_df = spark.range(20_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 500) AS user_id",
        "id % 7 AS item_id",
        "id % 997 AS rated_at",
    )
    duplicates_df = spark.range(3000).selectExpr("0L", "3L", "400L")
    events_df = log_df.union(log_df.filter("item_id = 1")).union(duplicates_df)
    row_number_expr = (
        "row_number() OVER (PARTITION BY user_id ORDER BY rated_at, item_id)"
    )
    with session_settings(spark, {BLOCK_ROWS_KEY: "32"}):
        result = (
            number_events(events_df)
            .selectExpr("*", "spark_partition_id() AS task")
            .toArrow()
        )
    assert (
        max(result["task"].value_counts().field("counts").to_pylist()) < len(result) / 6
    )
    assert_same_rows(
        result.drop_columns("task"),
        events_df.selectExpr("user_id", row_number_expr, "item_id", "rated_at"),
    )
