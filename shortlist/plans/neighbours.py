"""Train, save, apply and evaluate the item-item neighbour model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shortlist.operators.evaluation import REPORTED_KS
from shortlist.operators.neighbours import fit_neighbours, neighbour_candidates
from shortlist.operators.retrieval_quality import position_metrics
from shortlist.plans.reports import Report, to_report, write_report
from shortlist.plans.splits import load_splits
from shortlist.sources import versions
from shortlist.sources.scratch import scratch_scope
from shortlist.sources.stored_table import StoredTable


def train_neighbours(
    spark: SparkSession, splits_dir: str, model_dir: str, output_dir: str
) -> Report:
    """Fit and save item neighbours on the train split, write each user's candidates from the saved
    model, and report val and test metrics. Replaces the previous run's model and output.
    """
    model = StoredTable(spark, model_dir)
    with scratch_scope(), versions.publish(spark, output_dir) as path:
        splits = load_splits(spark, splits_dir).materialized()
        model.replace(fit_neighbours(splits.cells))
        candidates = neighbour_candidates(model.read(), splits.cells)
        versions.write_parquet(candidates, f"{path}/candidates")
        positions = load_candidates(spark, path).withColumnRenamed(
            "rank_no", "position"
        )
        metrics = position_metrics(splits, positions, REPORTED_KS)
        return write_report(spark, path, to_report(metrics))


def load_candidates(spark: SparkSession, output_dir: str) -> DataFrame:
    """Load the latest run's candidates as ``user_id, rank_no, item_id, score, supporters``."""
    return versions.read_parquet(
        spark, f"{versions.current_path(spark, output_dir)}/candidates"
    )
