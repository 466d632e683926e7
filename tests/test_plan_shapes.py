"""Regression tests for the physical plans that determine performance at scale."""

import re

from cardloom.plans.exploration.amounts import frequent_amount_funnel
from cardloom.plans.features.cards import card_features, raw_card_features
from cardloom.plans.ingest.deliveries import csv_load_audit
from cardloom.plans.outliers.baselines import baseline_threshold_metrics
from cardloom.plans.preparation.merchants import read_clean_merchants
from cardloom.plans.preparation.purchases import clean_purchases, plan_enrichment
from cardloom.sources.tables import read_table
from tests.comparison import get_physical_plan

UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython|InPandas|InArrow|Expand"
)


def get_shuffle_keys(df):
    keys = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\),", get_physical_plan(df)
    )
    return sorted(re.sub(r"#\d+L?", "", key) for key in keys)


def test_wide_features_shuffle_each_purchase_table_by_card_once(spark, small_dir):
    features = card_features(spark, small_dir)
    assert not UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(features))
    assert get_physical_plan(features).count("REPARTITION_BY_COL") == 2
    assert set(get_shuffle_keys(features)) == {"card_id", "merchant_id"}
    assert get_shuffle_keys(features).count("card_id") <= 3


def test_skewed_cards_are_partitioned_by_day_and_by_value(
    spark, awkward_dir, as_if_large
):
    features = card_features(spark, awkward_dir)
    assert not UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(features))
    assert {
        "card_id, _day",
        "card_id, merchant_id, _day",
        "card_id, column_name, value",
    } <= set(get_shuffle_keys(features))


def test_merchant_join_respects_broadcast_threshold(spark, small_dir, configure):
    assert plan_enrichment(spark, small_dir)["historical"].heavy_merchants is None
    configure("spark.sql.autoBroadcastJoinThreshold", "1kb")
    features = card_features(spark, small_dir)
    assert "Broadcast" not in get_physical_plan(features)
    assert get_physical_plan(features).count("REPARTITION_BY_COL") == 2


def test_both_gap_columns_share_one_shuffle(spark, small_dir):
    assert get_shuffle_keys(
        clean_purchases(read_table(spark, small_dir, "historical_transactions"))
    ) == ["card_id"]


def test_filtering_by_card_does_not_reshuffle_purchases(spark, small_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    purchases_key, card_ids_key, cards_key = get_shuffle_keys(
        raw_card_features(spark, small_dir)
    )
    assert purchases_key == card_ids_key == cards_key == "card_id"


def test_merchant_deduplication_uses_partial_hash_aggregate_and_one_shuffle(
    spark, small_dir
):
    merchants = read_clean_merchants(spark, small_dir)
    assert get_shuffle_keys(merchants) == ["merchant_id"]
    assert re.findall(r"\w*Aggregate", get_physical_plan(merchants)) == [
        "HashAggregate",
        "HashAggregate",
    ]


def test_load_audit_does_not_shuffle_line_text(spark, small_dir):
    assert get_shuffle_keys(csv_load_audit(spark, small_dir)) == [
        "file_name, feed",
        "file_name, feed, line_no, verdict",
    ]


def test_scans_prune_unused_columns(spark, small_dir):
    dfs_by_read_schema = {
        "purchase_amount:double": frequent_amount_funnel(spark, small_dir),
        "card_id:string,authorized_flag:string": baseline_threshold_metrics(
            spark, small_dir
        ),
        "card_id:string,city_id:bigint": raw_card_features(spark, small_dir).select(
            "city_id_top"
        ),
    }
    for read_schema, df in dfs_by_read_schema.items():
        assert f"ReadSchema: struct<{read_schema}>" in get_physical_plan(df)


def test_enrichment_joins_merchants_after_shuffle_by_card(
    spark, awkward_dir, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_physical_plan(plan_enrichment(spark, awkward_dir)["historical"].rows())
    assert plan.index("SortMergeJoin") < plan.index("Exchange hashpartitioning(card_id")
