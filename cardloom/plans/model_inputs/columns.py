"""Model input columns from the wide feature table: 42 categorical and 221 continuous."""

from __future__ import annotations

from cardloom.plans.features.recipes import (
    ACTIVATION_PARTS,
    CARD_CATEGORIES,
    WIDE_RECIPES,
)

# The two ratios of a binary category are nearly redundant, so only those listed are inputs. Unlisted categories
# keep all their ratios. New purchases are nearly always authorised, so that flag carries no signal.
_SELECTED_SHARES = {
    "historical": {
        "authorized_flag": ("Y",),
        "category_1_transaction": ("N",),
        "category_1_merchant": ("N",),
        "category_4": ("N",),
        "purchase_Is_month_start": (True,),
        "purchase_Is_month_end": (False,),
        "purchase_Year": (2017,),
    },
    "new": {
        "authorized_flag": (),
        "category_1_transaction": ("N",),
        "category_1_merchant": ("N",),
        "category_4": ("Y", "N"),
        "purchase_Is_month_start": (True,),
        "purchase_Is_month_end": (False,),
    },
}
# These are the same for almost every card.
_NEAR_CONSTANT_FEATURES = ("active_months_lag3_max", "active_months_lag6_max")

_EXCLUDED_FEATURES = {
    *_NEAR_CONSTANT_FEATURES,
    *(
        f"{WIDE_RECIPES[source].prefix}{column}_{value}_ratio"
        for source, selected_values in _SELECTED_SHARES.items()
        for column in selected_values
        for value in WIDE_RECIPES[source].shares[column]
        if value not in selected_values[column]
    ),
}
_FEATURES = [feature for recipe in WIDE_RECIPES.values() for feature in recipe.features]

CATEGORICAL_INPUTS = (
    *(f"first_active_month{part}" for part in ACTIVATION_PARTS if part != "Elapsed"),
    *CARD_CATEGORIES,
    *(feature.name for feature in _FEATURES if feature.statistic == "top"),
)
CONTINUOUS_INPUTS = (
    "first_active_monthElapsed",
    *(
        feature.name
        for feature in _FEATURES
        if feature.statistic != "top" and feature.name not in _EXCLUDED_FEATURES
    ),
)
