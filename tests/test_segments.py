"""Tests for splitting neural network training data into segments."""

from cardloom.models.inputs import TrainingSet
from tests.comparison import get_physical_plan


def test_segments_are_partitioned_once_and_reused(spark):
    training_set = TrainingSet.of(
        spark.range(600).selectExpr("id", "array(float(id)) AS inputs"), ["id"], "id"
    )
    segments = training_set.segments(2, 100)
    assert not any("Exchange" in get_physical_plan(segment) for segment in segments)
    assert training_set.segments(2, 100) is segments

    segment_rows = [
        segment.selectExpr("spark_partition_id() AS task", "ticket", "label").collect()
        for segment in segments
    ]
    assert len(segment_rows) == 3
    assert sorted(row.label for rows in segment_rows for row in rows) == list(
        range(600)
    )
    assert all(
        rows == sorted(rows) and all(row.task == row.ticket % 2 for row in rows)
        for rows in segment_rows
    )
