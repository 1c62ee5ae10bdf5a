import numpy as np

from shortlist.operators.vectors import VectorStep, VectorTable


def test_step_processes_large_batches_in_bounded_chunks(spark):
    table = VectorTable.load(spark.range(1).selectExpr("id", "array(1D) AS factors"))
    step = VectorStep(
        lambda batch, _: {"held": np.full(len(batch), len(batch))}, "held long", ["id"]
    )
    result = step.with_broadcast(spark.range(0, 9000, 1, 1), table).toArrow()
    assert result["id"].to_pylist() == list(range(9000))
    assert max(result["held"].to_pylist()) <= 1024


def test_chained_steps_process_large_batches_in_bounded_chunks(spark):
    table = VectorTable.load(spark.range(1).selectExpr("id", "array(1D) AS factors"))
    first = VectorStep(
        lambda batch, _: {"rows": [len(batch)] * len(batch)}, "rows long", ["id"]
    )
    second = VectorStep(lambda batch, _: {"held": batch["rows"]}, "held long", ["id"])
    result = (
        first.then(second).with_broadcast(spark.range(0, 9000, 1, 1), table).toArrow()
    )
    assert result["id"].to_pylist() == list(range(9000))
    assert max(result["held"].to_pylist()) <= 1024
