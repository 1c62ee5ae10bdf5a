"""Serve and monitor a request stream. Requests are deduplicated, however late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    size,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shortlist.operators.recommender import RESPONSE_SCHEMA, Recommender
from shortlist.operators.requests import REQUEST_FIELDS, check_requests
from shortlist.operators.skew import lookup_join
from shortlist.operators.splits import filter_known_users
from shortlist.plans.serving import load_stream_recommender
from shortlist.sources.stored_table import StoredTable
from shortlist.streaming.batches import Run, arriving, first_arrivals

MICROS_PER_HOUR = 3_600_000_000


def get_response_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, folder, schema=RESPONSE_SCHEMA)


def serve_requests(
    spark: SparkSession,
    requests_dir: str,
    models_dir: str,
    data_dir: str,
    responses_dir: str,
    run: Run,
) -> StreamingQuery:
    """Serve requests from incoming Parquet files, loading models and features only once.

    User histories are stored in the checkpoint directory, so a restart does not rebuild them.
    """
    histories_dir = f"{run.checkpoint_dir}/histories"
    recommender = load_stream_recommender(spark, models_dir, data_dir, histories_dir)
    return serve_request_stream(
        arriving(spark, requests_dir, "requests"), recommender, responses_dir, run
    )


def serve_request_stream(
    requests_df: DataFrame, recommender: Recommender, responses_dir: str, run: Run
) -> StreamingQuery:
    """Append one response to the response table for each distinct request in a stream."""
    response_table = get_response_table(requests_df.sparkSession, responses_dir)

    def write_responses(batch_df: DataFrame, label: str) -> None:
        response_table.apply(recommender.respond_to_few(batch_df), label)

    return run.start(
        first_arrivals(requests_df.select(*REQUEST_FIELDS)), write_responses, "update"
    )


def get_hourly_metrics_table(spark: SparkSession, folder: str) -> StoredTable:
    schema = "hour_start timestamp, outcome string, request_count long, users long"
    return StoredTable(spark, folder, ["hour_start", "outcome"], schema)


def monitor_requests(
    requests_df: DataFrame, known_users: StoredTable, folder: str, run: Run
) -> StreamingQuery:
    """Maintain request counts and distinct user counts per UTC hour and outcome.

    Each request is exploded into two deduplication keys, one with its ID and one with a null ID.
    The second is shared by all of a user's requests with the same hour and validity, so counting
    new keys of each type gives both metrics exactly, without collecting a set of users. Each
    micro-batch reads only its own users' pages of ``known_users`` (see ``load_known_users``).
    """
    table = get_hourly_metrics_table(requests_df.sparkSession, folder)
    received_micros = unix_micros("received_at")
    dedup_keys_df = check_requests(requests_df).select(
        timestamp_micros(
            received_micros - pmod(received_micros, lit(MICROS_PER_HOUR))
        ).alias("hour_start"),
        (size("errors") == 0).alias("valid"),
        "user_id",
        explode(array("request_id", lit(None))).alias("request_id"),
    )
    outcome = when(~col("valid"), "invalid").when(col("known"), "accepted")

    def upsert_metrics(new_keys_df: DataFrame, label: str) -> None:
        known_users_df = filter_known_users(known_users, new_keys_df).withColumn(
            "known", lit(True)
        )
        increments_df = (
            lookup_join(new_keys_df, known_users_df, "user_id")
            .groupBy("hour_start", outcome.otherwise("unknown_user").alias("outcome"))
            .agg(
                count("request_id").alias("request_count"),
                expr("count_if(request_id IS NULL AND user_id IS NOT NULL) AS users"),
            )
        )
        stored_df = table.read().join(increments_df, list(table.key), "left_semi")
        sum_aggs = (F.sum(name).alias(name) for name in ("request_count", "users"))
        table.apply(
            increments_df.unionByName(stored_df).groupBy(*table.key).agg(*sum_aggs),
            label,
        )

    return run.start(first_arrivals(dedup_keys_df), upsert_metrics, "update")
