"""Tests for the file format of the enriched purchases export."""

import gzip

from cardloom.plans.preparation.purchases import enriched_csv_round_trip


def test_export_writes_gzipped_csv_with_header(spark, awkward_dir, tmp_path):
    header = ",".join(
        enriched_csv_round_trip(spark, awkward_dir, str(tmp_path)).columns[1:]
    )
    for source in ("historical", "new"):
        file_contents = [
            gzip.decompress(file.read_bytes()).decode()
            for file in tmp_path.glob(f"{source}/part-*")
        ]
        assert {text.partition("\n")[0] for text in file_contents} == {header}
