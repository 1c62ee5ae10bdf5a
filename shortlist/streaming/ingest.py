"""Parse a stream of raw rating lines and append them to the typed event table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shortlist.operators.events import to_implicit
from shortlist.sources import text
from shortlist.sources.stored_table import StoredTable
from shortlist.streaming.batches import Run


def ingest_ratings(
    lines_df: DataFrame, events_dir: str, quarantine_dir: str, run: Run
) -> StreamingQuery:
    """Write each line exactly once: to the event table, or to quarantine with its source location."""
    events_table = StoredTable(lines_df.sparkSession, events_dir)
    quarantine_table = StoredTable(lines_df.sparkSession, quarantine_dir)

    def write_batch(parsed_df: DataFrame, label: str) -> None:
        quarantine_table.apply(text.bad_lines(parsed_df), label)
        events_table.apply(to_implicit(text.good_rows(parsed_df)), label)

    return run.start(text.parse_ratings(lines_df), write_batch)
