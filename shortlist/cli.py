"""CLI entry points: ``python -m shortlist <command> --help``. Reports are printed as JSON."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shortlist.commands import Args, CommandLineApp, settings_from_args
from shortlist.models.ranker import BoostingParams, Ranker
from shortlist.models.retrieval import AlsParams, RetrievalModel
from shortlist.operators import boosting
from shortlist.operators.events import filter_complete_events, to_implicit
from shortlist.operators.ranker_table import TableParams
from shortlist.operators.retrieval import Retriever
from shortlist.operators.splits import VAL
from shortlist.plans import (
    end_to_end,
    erasure,
    neighbours,
    ranking,
    retrieval,
    serving,
    splits,
    upserts,
)
from shortlist.queries import find_query
from shortlist.session import build_session
from shortlist.sources import text
from shortlist.sources.stored_table import StoredTable
from shortlist.streaming import candidates, features, ingest, list_hits, requests
from shortlist.streaming.batches import Run, arriving, await_all
from shortlist.streaming.retraining import LiveModels

PROGRAM = CommandLineApp("shortlist", "Two-stage recommendations on Spark.")
command, main = PROGRAM.command, PROGRAM.main


@command("ratings splits")
def prepare_splits(spark: SparkSession, args: Args):
    """Split '::'-delimited rating files into train, val and test tables."""
    return splits.prepare_splits(spark, args.ratings, args.splits)


@command("events splits delivery")
def update_splits(spark: SparkSession, args: Args):
    """Merge a Parquet batch of typed events into the stored splits."""
    new_events_df = to_implicit(filter_complete_events(spark.read.parquet(args.events)))
    splits.add_arrivals(new_events_df, args.splits, args.delivery)


@command("ratings events delivery")
def merge_ratings(spark: SparkSession, args: Args):
    """Upsert '::'-delimited rating files into the stored event table."""
    upserts.merge_ratings(
        text.read_rating_lines(spark, args.ratings), args.events, args.delivery
    )


@command("feed catalog delivery")
def merge_catalog(spark: SparkSession, args: Args):
    """Upsert Latin-1, '::'-delimited catalog files into the stored catalog."""
    upserts.merge_catalog(
        text.read_catalog_lines(spark, args.feed), args.catalog, args.delivery
    )


@command("users events lists examples popularity")
def erase_users(spark: SparkSession, args: Args):
    """Delete the users in a Parquet table from the stores and report stale directories to purge."""
    stores = erasure.UserStores.open(
        spark, args.events, args.lists, args.examples, args.popularity
    )
    return erasure.erase_users(spark.read.parquet(args.users), stores)


@command("splits retrieval", AlsParams)
def train_retrieval(spark: SparkSession, args: Args):
    """Fit, evaluate and save the retrieval model."""
    return retrieval.train_retrieval(
        spark, args.splits, args.retrieval, settings_from_args(AlsParams, args)
    )


@command("splits retrieval")
def retrain_retrieval(spark: SparkSession, args: Args):
    """Retrain on the current train split, warm-starting from the saved retrieval model."""
    saved_model = RetrievalModel.load(spark, args.retrieval)
    current_splits = splits.load_splits(spark, args.splits)
    return retrieval.retrain_retrieval(current_splits, saved_model, args.retrieval)


@command("splits model output")
def train_neighbours(spark: SparkSession, args: Args):
    """Save each item's nearest neighbours, then write and evaluate the resulting candidates."""
    return neighbours.train_neighbours(spark, args.splits, args.model, args.output)


@command("splits catalog retrieval tables", TableParams)
def build_ranker_tables(spark: SparkSession, args: Args):
    """Write labelled candidates and negative samples with their features."""
    paths = args.splits, args.catalog, args.retrieval, args.tables
    return ranking.build_ranker_tables(
        spark, *paths, settings_from_args(TableParams, args)
    )


@command("tables ranker", BoostingParams)
def train_ranker(spark: SparkSession, args: Args):
    """Fit, evaluate and save the ranker."""
    return ranking.train_ranker(
        spark, args.tables, args.ranker, settings_from_args(BoostingParams, args)
    )


@command("tables ranker", BoostingParams)
def train_ranker_until_no_gain(spark: SparkSession, args: Args):
    """Fit the ranker with early stopping on held-out users."""
    params = settings_from_args(BoostingParams, args)
    return ranking.train_ranker_until_no_gain(spark, args.tables, args.ranker, params)


@command("tables ranker", BoostingParams)
def extend_ranker(spark: SparkSession, args: Args):
    """Add trees to the saved ranker."""
    saved_ranker = Ranker.load(spark, args.ranker)
    val_examples = ranking.load_examples(spark, args.tables).split(VAL)
    boosting.extend_ranker(
        saved_ranker, val_examples, settings_from_args(BoostingParams, args)
    ).save(args.ranker)


@command("tables ranker")
def refit_ranker(spark: SparkSession, args: Args):
    """Refit the saved ranker's leaf values."""
    saved_ranker = Ranker.load(spark, args.ranker)
    val_examples = ranking.load_examples(spark, args.tables).split(VAL)
    boosting.refit_leaves(saved_ranker, val_examples).save(args.ranker)


@command("ratings catalog work", AlsParams, TableParams, BoostingParams)
def train_all(spark: SparkSession, args: Args):
    """Run the full pipeline from raw files to recommendations, reusing completed stages."""
    stage_params = (
        settings_from_args(cls, args)
        for cls in (AlsParams, TableParams, BoostingParams)
    )
    params = end_to_end.TrainingParams(*stage_params)
    return end_to_end.train_all(spark, args.ratings, args.catalog, args.work, params)


@command("requests models data responses")
def recommend(spark: SparkSession, args: Args):
    """Serve a Parquet table of requests and write the responses as JSON Lines."""
    serving.answer_requests(
        spark, args.requests, args.models, args.data, args.responses
    )


@command("models data output")
def recommend_all(spark: SparkSession, args: Args):
    """Write the top 10 recommendations for every known user."""
    recommender = serving.load_recommender(spark, args.models, args.data)
    serving.store_recommendations(recommender, args.output)


@command("models data output")
def explain_all(spark: SparkSession, args: Args):
    """Write every known user's top 10 recommendations with the history items that explain them."""
    serving.store_explanations(
        serving.load_recommender(spark, args.models, args.data), args.output
    )


@command("lists events catalog retrieval output")
def backfill_lists(spark: SparkSession, args: Args):
    """Backfill labelled ranker examples from list impressions, with point-in-time features."""
    ranking.backfill_lists(
        spark, args.lists, args.events, args.catalog, args.retrieval, args.output
    )


@command("events models data output delivery")
def refresh_recommendations(spark: SparkSession, args: Args):
    """Refresh the stored top 10 recommendations for users in a Parquet batch of events."""
    recommender = serving.load_recommender(spark, args.models, args.data)
    new_events_df = filter_complete_events(spark.read.parquet(args.events))
    serving.refresh_recommendations(
        recommender, new_events_df, args.output, args.delivery
    )


@command("name data output")
def query(spark: SparkSession, args: Args):
    """Run a predefined query on a directory of standard tables and write the result."""
    StoredTable(spark, args.output).replace(find_query(args.name)(spark, args.data))


@command("requests models data responses checkpoint_dir", Run)
def stream_recommend(spark: SparkSession, args: Args):
    """Serve recommendations for a stream of Parquet request files."""
    paths = args.requests, args.models, args.data, args.responses
    return requests.serve_requests(spark, *paths, settings_from_args(Run, args))


@command("requests data output checkpoint_dir", Run)
def stream_request_counts(spark: SparkSession, args: Args):
    """Count incoming requests by hour and outcome."""
    known_users = serving.load_known_users(
        spark, args.data, f"{args.checkpoint_dir}/known_users"
    )
    stream = arriving(spark, args.requests, "requests")
    return requests.monitor_requests(
        stream, known_users, args.output, settings_from_args(Run, args)
    )


@command("lines events quarantine checkpoint_dir", Run)
def stream_ingest(spark: SparkSession, args: Args):
    """Append incoming rating lines to the typed event table."""
    stream = arriving(spark, args.lines, "rating_lines")
    return ingest.ingest_ratings(
        stream, args.events, args.quarantine, settings_from_args(Run, args)
    )


@command("ratings output checkpoint_dir", Run)
def stream_counts(spark: SparkSession, args: Args):
    """Incrementally update item popularity and user activity counts."""
    stream = arriving(spark, args.ratings, "ratings")
    return features.track_counts(stream, args.output, settings_from_args(Run, args))


@command("ratings output checkpoint_dir", Run)
def stream_holdouts(spark: SparkSession, args: Args):
    """Incrementally update each user's val and test holdout events."""
    stream = arriving(spark, args.ratings, "ratings")
    return features.track_holdouts(stream, args.output, settings_from_args(Run, args))


@command("ratings output checkpoint_dir", Run)
def stream_charts(spark: SparkSession, args: Args):
    """Incrementally update the most-rated items per week."""
    stream = arriving(spark, args.ratings, "ratings")
    return features.track_weekly_top_items(
        stream, args.output, settings_from_args(Run, args)
    )


@command("ratings retrieval output checkpoint_dir", Run)
def stream_candidates(spark: SparkSession, args: Args):
    """Refresh a user's candidates whenever they rate an item."""
    stream = arriving(spark, args.ratings, "ratings")
    retriever = Retriever.of_model(RetrievalModel.load(spark, args.retrieval))
    return candidates.track_candidates(
        stream, retriever, args.output, settings_from_args(Run, args)
    )


@command("lists ratings output checkpoint_dir", Run)
def stream_hits(spark: SparkSession, args: Args):
    """Join list impressions with subsequent ratings."""
    streams = arriving(spark, args.lists, "ranked_lists"), arriving(
        spark, args.ratings, "ratings"
    )
    return list_hits.track_hits(*streams, args.output, settings_from_args(Run, args))


@command(
    "history ratings requests catalog models work checkpoint_dir", Run, BoostingParams
)
def stream_retrain(spark: SparkSession, args: Args):
    """Serve incoming requests while retraining both models on the ratings stream."""
    live_models = LiveModels(
        spark, args.work, upserts.load_catalog(spark, args.catalog)
    )
    live_models.begin(
        spark.read.parquet(args.history), *serving.load_models(spark, args.models)
    )
    serving_run, training_run = (
        Run(f"{args.checkpoint_dir}/{name}", args.interval)
        for name in ("serving", "training")
    )
    ratings_stream = arriving(spark, args.ratings, "ratings")
    await_all(
        live_models.serve(arriving(spark, args.requests, "requests"), serving_run),
        live_models.retrain(
            ratings_stream, training_run, settings_from_args(BoostingParams, args)
        ),
    )
