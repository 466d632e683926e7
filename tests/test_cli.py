"""Tests for the CLI, running each pipeline step from raw tables to scores."""

import pytest

from cardloom.cli import main
from tests.comparison import assert_same_rows, run_reference_query


@pytest.mark.parametrize(
    "arguments",
    [["run", "nothing", "data"], ["run", "table_profile", "data", "--output", "x"]],
)
def test_invalid_arguments_exit_with_error_message(spark, arguments):
    with pytest.raises(SystemExit, match=arguments[1]):
        main(arguments)


def test_no_merchant_gap_flag_omits_column(spark, awkward_dir, tmp_path):
    main(
        [
            "clean",
            f"{awkward_dir}/historical_transactions.parquet",
            f"{tmp_path}/clean",
            "--no-merchant-gap",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/clean").columns[-2:] == [
        "purchase_Elapsed",
        "elapsed_since_last_purchase",
    ]


def test_pipeline_steps_run_end_to_end(spark, awkward_dir, tmp_path):
    def run_cli(command):
        main(command.format(data=awkward_dir, out=tmp_path).split())

    run_cli("run clean_merchants {data} --result {out}/merchants")
    for table in ("historical", "new_merchant"):
        run_cli(f"clean {{data}}/{table}_transactions.parquet {{out}}/clean_{table}")
        run_cli(f"enrich {{out}}/clean_{table} {{out}}/merchants {{out}}/{table}")
    run_cli(
        "features {data}/train_cards.parquet {out}/historical {out}/new_merchant {out}/features"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/features"),
        run_reference_query("card_features", awkward_dir),
    )

    run_cli("fit {out}/features {out}/fit --network")
    run_cli("score {out}/fit/model {out}/features {out}/scores")
    predictions_df = spark.read.parquet(f"{tmp_path}/fit/predictions").select(
        "card_id", "prediction"
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/scores"), predictions_df)
    run_cli("export-csv {out}/scores {out}/csv --compression gzip")
    assert list(tmp_path.glob("csv/*.csv.gz"))
