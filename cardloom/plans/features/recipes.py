"""Feature specifications for cards and merchants."""

from __future__ import annotations

from dataclasses import replace

from cardloom.operators.rollup import FeatureSpec
from cardloom.plans.preparation.merchants import BAND_COLUMNS, BANDS
from cardloom.plans.preparation.purchases import CARD_GAP, MERCHANT_GAP

# The activation date is always the first of a month, so only these date parts are informative.
ACTIVATION_PARTS = (
    "Year",
    "Month",
    "Week",
    "Is_quarter_start",
    "Is_year_start",
    "Elapsed",
)
CARD_CATEGORIES = ("feature_1", "feature_2", "feature_3")

MERCHANT_MEASURES = (
    "numerical_1",
    "numerical_2",
    *(
        f"{name}_lag{months}"
        for name in ("avg_sales", "avg_purchases", "active_months")
        for months in (3, 6, 12)
    ),
)

# The values that get a share column. Any other value still counts in the denominator.
YES_NO = ("Y", "N")
MERCHANT_FLAGS = ("Y", "N", "Both")
CATEGORY_2_VALUES = (1, 2, 3, 4, 5)
CATEGORY_3_VALUES = ("A", "B", "C")
PURCHASE_YEARS = (2017, 2018)

_SUMMARY_STATS = ("sum", "mean", "min", "max", "std")
_RANGE_STATS = ("mean", "min", "max")
_DISTINCT_STATS = ("nunique",)

RAW_PURCHASE_RECIPE = FeatureSpec(
    statistics={
        "purchase_amount": (*_SUMMARY_STATS, "count"),
        "installments": _SUMMARY_STATS,
        "month_lag": _RANGE_STATS,
        **dict.fromkeys(
            (
                "merchant_id",
                "merchant_category_id",
                "state_id",
                "city_id",
                "subsector_id",
            ),
            _DISTINCT_STATS,
        ),
    },
    shares={
        "authorized_flag": YES_NO,
        "category_1": YES_NO,
        "category_2": CATEGORY_2_VALUES,
        "category_3": CATEGORY_3_VALUES,
    },
    tops=("authorized_flag", "category_1", "subsector_id", "city_id", "state_id"),
)

_FLAG_SHARES = {
    "authorized_flag": YES_NO,
    "category_1_transaction": YES_NO,
    "category_1_merchant": MERCHANT_FLAGS,
    "category_2": CATEGORY_2_VALUES,
    "category_3": CATEGORY_3_VALUES,
    "category_4": MERCHANT_FLAGS,
}
_LOCATION_COLUMNS = ("city_id", "state_id")
_SUBSECTOR_COLUMNS = ("subsector_id_transaction", "subsector_id_merchant")
_MERCHANT_CATEGORY_COLUMNS = (
    "merchant_category_id_transaction",
    "merchant_category_id_merchant",
    *_SUBSECTOR_COLUMNS,
)
_CALENDAR_COLUMNS = tuple(
    f"purchase_{part}" for part in ("Year", "Month", "Week", "Day", "Dayofweek")
)

_ENRICHED_PURCHASE_RECIPE = FeatureSpec(
    statistics={
        **dict.fromkeys(("purchase_amount", "installments"), _SUMMARY_STATS),
        "month_lag": _RANGE_STATS,
        **dict.fromkeys(
            (
                "merchant_id",
                "merchant_group_id",
                *_LOCATION_COLUMNS,
                *_MERCHANT_CATEGORY_COLUMNS,
                *BAND_COLUMNS,
            ),
            _DISTINCT_STATS,
        ),
        **dict.fromkeys((*MERCHANT_MEASURES, CARD_GAP), _SUMMARY_STATS),
    },
    shares={
        **_FLAG_SHARES,
        **dict.fromkeys(
            ("purchase_Is_month_start", "purchase_Is_month_end"), (True, False)
        ),
        "purchase_Year": PURCHASE_YEARS,
        **dict.fromkeys(BAND_COLUMNS, tuple(sorted(BANDS))),
    },
    tops=(
        *_FLAG_SHARES,
        *_SUBSECTOR_COLUMNS,
        *_LOCATION_COLUMNS,
        *_CALENDAR_COLUMNS,
        *BAND_COLUMNS,
    ),
    # After cleaning, these merchant attributes contain only the listed values.
    domains={
        "category_1_merchant": MERCHANT_FLAGS,
        "category_4": MERCHANT_FLAGS,
        **dict.fromkeys(BAND_COLUMNS, BANDS),
    },
)

# A new purchase is the card's first at that merchant, so the merchant gap applies only to historical purchases.
WIDE_RECIPES = {
    "historical": replace(
        _ENRICHED_PURCHASE_RECIPE,
        statistics={
            **_ENRICHED_PURCHASE_RECIPE.statistics,
            MERCHANT_GAP: _SUMMARY_STATS,
        },
    ),
    "new": replace(_ENRICHED_PURCHASE_RECIPE, prefix="merch_"),
}

MERCHANT_PURCHASE_RECIPE = FeatureSpec(
    statistics={
        "purchase_amount": (*_SUMMARY_STATS, "count"),
        "card_id": _DISTINCT_STATS,
        **dict.fromkeys(("merchant_category_id", "city_id"), ("top",)),
    },
    shares={"authorized_flag": ("Y",)},
)

# Column groups of the feature table built from ``RAW_PURCHASE_RECIPE``.
RAW_MODE_FEATURES = tuple(
    feature.name
    for feature in RAW_PURCHASE_RECIPE.features
    if feature.statistic == "top"
)
RAW_CONTINUOUS = tuple(
    feature.name
    for feature in RAW_PURCHASE_RECIPE.features
    if feature.statistic != "top"
)
RAW_CATEGORICAL = (*CARD_CATEGORIES, *RAW_MODE_FEATURES)
