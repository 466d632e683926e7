"""Tests that streaming matches batch results regardless of micro-batch boundaries, arrival order and restarts."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from cardloom.sources.filesystem import Folder
from cardloom.streaming.arrivals import BATCH_BYTES_SETTING
from cardloom.streaming.cards import stream_score_cards
from tests.awkward_data import build_arrow_table, make_edge_case_tables
from tests.comparison import collect_by_key


class FileStreamSimulator:
    """Simulate a file stream source by incrementally writing one table's shuffled rows to a data directory."""

    def __init__(self, data_dir, table_name, files):
        tables = make_edge_case_tables()
        self.data_dir = str(data_dir)
        self.table = table_name
        self.inbox = data_dir / f"{table_name}.parquet"
        rows = tables.pop(table_name)
        random.Random(0).shuffle(rows)
        self.waiting = [rows[start::files] for start in range(files)]
        self.inbox.mkdir(parents=True)
        for name, static_rows in tables.items():
            pq.write_table(
                build_arrow_table(name, static_rows), data_dir / f"{name}.parquet"
            )

    def deliver(self, files):
        """Write the given number of pending files, each with a modification time 30 days before the previous one."""
        for _ in range(files):
            rows = self.waiting.pop()
            path = self.inbox / f"{len(self.waiting)}.parquet"
            pq.write_table(build_arrow_table(self.table, rows), path)
            os.utime(path, (0, 1.5e9 + len(self.waiting) * 30 * 86_400))


@pytest.fixture(autouse=True)
def one_file_per_batch(configure):
    configure(BATCH_BYTES_SETTING, "1")


def run_until_interrupted(run_stream, after_commit):
    """Run a stream and interrupt it just before or after the sink writes its next batch's commit marker."""
    original_touch = Folder.touch

    def failing_touch(folder, name):
        if after_commit or "batch" not in name:
            original_touch(folder, name)
        if "batch" in name:
            raise InterruptedError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Folder, "touch", failing_touch)
        run_stream()


def corrupt_files(files):
    """Corrupt the given files so that any attempt to read them fails."""
    assert [file.write_bytes(b"made-up damage") for file in files]


def test_stream_scores_each_card_once_and_matches_batch(spark, tmp_path):
    source = FileStreamSimulator(tmp_path / "data", "test_cards", files=2)

    def run_stream():
        return stream_score_cards(spark, source.data_dir, str(tmp_path / "out"))

    source.deliver(2)
    run_until_interrupted(run_stream, after_commit=True)
    corrupt_files(tmp_path.glob("data/*_transactions.parquet"))
    scores = collect_by_key(run_stream(), "card_id")
    assert scores.keys() == {
        card["card_id"] for card in make_edge_case_tables()["test_cards"]
    }
    assert all(
        row.prediction == pytest.approx(row.batch_prediction) for row in scores.values()
    )
    assert len(list(tmp_path.glob("out/fit/*/model"))) == 1
