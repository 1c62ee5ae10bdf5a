"""Test disk usage when fitting a model with more users than fit in a worker's memory."""

import time
from pathlib import Path

import numpy as np
import pytest

from shortlist.models.retrieval import AlsParams
from shortlist.operators import vectors
from shortlist.settings import BROADCAST_BYTES_KEY
from shortlist.sources.scratch import materialize, scratch_scope
from tests.support import session_settings

ALS_PARAMS = AlsParams(n_factors=4, sweeps=3)
SMALL_BROADCAST_CONF = {BROADCAST_BYTES_KEY: str(50 * 8 * (ALS_PARAMS.n_factors + 1))}


@pytest.mark.parametrize("count", [10, 100])
def test_vector_shuffle_files_are_deleted_on_scope_exit(spark, count):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    df = (
        spark.range(count)
        .repartition(3)
        .selectExpr("id", "array(id, 1, 2, 3) AS factors")
    )
    with session_settings(spark, SMALL_BROADCAST_CONF), scratch_scope():
        table = vectors.VectorTable.compute(df, count, 4)
        assert table.fits == (count == 10) and list_shuffle_files() - existing_files
    deadline = time.monotonic() + 10
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - existing_files
