"""Run a job on a data directory, or a single pipeline step on tables at arbitrary paths."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from cardloom.catalog import all_jobs
from cardloom.plans.features.cards import build_card_features, summarise_enriched
from cardloom.plans.ingest.csv_stages import (
    clean_merchant_csv,
    clean_purchase_csv,
    enrich_csv,
    read_stage,
)
from cardloom.plans.ingest.deliveries import (
    FEED_LAYOUTS,
    LINE_KEY,
    import_csv_files,
    load_csv,
)
from cardloom.plans.loyalty.experiment import Experiment
from cardloom.plans.loyalty.prediction import (
    LOYALTY_NETWORK,
    LOYALTY_TREES,
    score_cards,
)
from cardloom.plans.preparation.purchases import join_merchants, clean_purchases
from cardloom.session import build_session
from cardloom.sources.csv_files import read_header, write_csv
from cardloom.sources.outputs import Output, log


def run(
    spark: SparkSession,
    job: str,
    data_dir: str,
    output: str | None = None,
    result: str | None = None,
    options: str = "{}",
) -> None:
    """Run a job by name. Its tables are written under --output; its result is written to --result or previewed.

    ``options`` is a JSON object of extra keyword arguments for the job, such as {"trials": 50}.
    """
    job_func = all_jobs().get(job)
    if job_func is None:
        raise SystemExit(f"there is no job {job!r}; the command 'list' shows them all")
    accepted_params = list(inspect.signature(job_func).parameters)[2:]
    job_kwargs = json.loads(options)
    if output and "output" not in accepted_params:
        raise SystemExit(
            f"{job} keeps no tables of its own; use --result to store what it returns"
        )
    if unknown_params := job_kwargs.keys() - accepted_params:
        raise SystemExit(
            f"{job} takes the options {accepted_params}, not {sorted(unknown_params)}"
        )
    result_df = job_func(
        spark, data_dir, **job_kwargs | ({"output": output} if output else {})
    )
    if result:
        result_df.write.parquet(result)
    else:
        result_df.show(
            vertical=len(result_df.columns) > 12,
            n=20 if len(result_df.columns) <= 12 else 1,
        )


def import_csv(spark: SparkSession, csv_dir: str, data_dir: str) -> None:
    """Import the five raw CSV files into a data directory."""
    import_csv_files(spark, csv_dir, data_dir)


def clean(
    spark: SparkSession, purchases: str, output: str, merchant_gap: bool = True
) -> None:
    """Add date parts and time gaps to a purchase table."""
    clean_purchases(spark.read.parquet(purchases), merchant_gap).write.parquet(output)


def enrich(spark: SparkSession, purchases: str, merchants: str, output: str) -> None:
    """Join a cleaned purchase table to the cleaned merchant table."""
    join_merchants(
        spark.read.parquet(purchases), spark.read.parquet(merchants)
    ).write.parquet(output)


def features(
    spark: SparkSession, cards: str, historical: str, new: str, output: str
) -> None:
    """Build wide features for a card table from both enriched purchase tables."""
    paths = {"historical": historical, "new": new}
    summaries = {
        source: summarise_enriched(spark.read.parquet(paths[source]), source)
        for source in paths
    }
    build_card_features(spark.read.parquet(cards), **summaries).write.parquet(output)


def features_csv(
    spark: SparkSession, cards: str, historical: str, new: str, output: str
) -> None:
    """Write wide features for a raw CSV file of train or test cards, using two enrich-csv outputs."""
    feed = "train" if "target" in map(str.strip, read_header(spark, cards)) else "test"
    paths = {"historical": historical, "new": new}
    summaries = {
        source: summarise_enriched(read_stage(spark, paths[source]), source)
        for source in paths
    }
    write_csv(
        build_card_features(
            load_csv(spark, cards, FEED_LAYOUTS[feed])[0].drop(*LINE_KEY), **summaries
        ),
        output,
    )


def fit(spark: SparkSession, features: str, output: str, network: bool = False) -> None:
    """Fit a loyalty model on the wide features of the training cards and save it to OUTPUT/model."""
    experiment = Experiment.from_wide_features(spark.read.parquet(features))
    experiment.fit_and_save(
        LOYALTY_NETWORK if network else LOYALTY_TREES, Output(spark, output)
    )


def score(spark: SparkSession, model: str, features: str, output: str) -> None:
    """Score a wide feature table with a saved loyalty model."""
    score_cards(spark, model, spark.read.parquet(features)).write.parquet(output)


def export_csv(
    spark: SparkSession, table: str, output: str, compression: str = "none"
) -> None:
    """Export a Parquet table as CSV with a header row."""
    write_csv(spark.read.parquet(table), output, compression)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    master = args.pop("master")
    if command is None:
        for name, job_func in all_jobs().items():
            print(f"{name}: {_summary(job_func)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    command(SparkSession.getActiveSession() or build_session(master), **args)


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function. Required parameters are positional; the rest are options."""
    parser = argparse.ArgumentParser(prog="cardloom", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Show all jobs.").set_defaults(command=None)
    csv_stages = clean_merchant_csv, clean_purchase_csv, enrich_csv, features_csv
    for func in (
        run,
        import_csv,
        clean,
        enrich,
        features,
        fit,
        score,
        export_csv,
        *csv_stages,
    ):
        summary = _summary(func)
        subparser = subparsers.add_parser(
            func.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=func)
        for name, parameter in list(inspect.signature(func).parameters.items())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(name)
            else:
                action = (
                    argparse.BooleanOptionalAction
                    if isinstance(parameter.default, bool)
                    else "store"
                )
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    default=parameter.default,
                    action=action,
                )
    return parser


def _summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")
