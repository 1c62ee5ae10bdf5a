import pyarrow as pa
from pyspark.sql.functions import length, lit, repeat

from shortlist import workers
from shortlist.llm.documents import (
    SLICE_BYTES,
    CHECKPOINT_SETTINGS,
    map_text_batches,
    materialize,
)
from shortlist.session import TEXT_SETTINGS
from tests.support import session_settings


def make_texts_df(spark, n_rows, text_length):
    return spark.range(0, n_rows, 1, 1).select(
        repeat(lit("x"), text_length).alias("text")
    )


def get_stored_batch_sizes(spark):
    sizes_df = workers.map_batches(
        make_texts_df(spark, 200, 100_000),
        lambda batch: pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]}),
        "rows long, bytes long",
    )
    return materialize(sizes_df, "sizes").collect()


def test_arrow_batch_size_is_bounded(spark):
    sizes = get_stored_batch_sizes(spark)
    assert sum(size.rows for size in sizes) == 200
    assert max(size.bytes for size in sizes) < 5 * SLICE_BYTES


def test_oversized_text_is_not_split_and_session_conf_is_restored(spark):
    original_conf = spark.conf.getAll
    texts_df = map_text_batches(
        make_texts_df(spark, 2, 5 * SLICE_BYTES), lambda batch: batch, "text string"
    )
    assert (
        materialize(texts_df, "texts").select(length("text")).collect()
        == [(5 * SLICE_BYTES,)] * 2
    )
    assert (
        spark.conf.getAll == original_conf
        and not original_conf.keys() & CHECKPOINT_SETTINGS.keys()
    )


def test_respects_session_batch_size_limit(spark):
    overrides = dict.fromkeys(TEXT_SETTINGS, "123456")
    with session_settings(spark, overrides):
        assert max(size.rows for size in get_stored_batch_sizes(spark)) == 2
        assert overrides.items() <= spark.conf.getAll.items()
