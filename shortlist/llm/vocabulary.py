"""Locate a tokenizer's vocabulary file and broadcast it to the executors."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

from shortlist import workers

MAX_VOCABULARY_BYTES = 64 * 2**20


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the file's bytes, so the file only needs to exist on the driver."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    return workers.share(spark, Path(path).read_bytes())
