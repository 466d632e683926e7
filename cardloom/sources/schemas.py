"""Input table schemas, declared as mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Mapping

from cardloom.functions.text import quoted

CARD_FIELDS = {
    "card_id": "string",
    "first_active_month": "date",
    "feature_1": "int",
    "feature_2": "int",
    "feature_3": "int",
}
LABELLED_CARD_FIELDS = {**CARD_FIELDS, "target": "double"}

PURCHASE_FIELDS = {
    "card_id": "string",
    "merchant_id": "string",
    "purchase_date": "timestamp_ntz",
    "purchase_amount": "double",
    "installments": "int",
    "month_lag": "int",
    "authorized_flag": "string",
    "category_1": "string",
    "category_2": "int",
    "category_3": "string",
    "merchant_category_id": "bigint",
    "subsector_id": "bigint",
    "city_id": "bigint",
    "state_id": "bigint",
}

MERCHANT_FIELDS = {
    "merchant_id": "string",
    "merchant_group_id": "bigint",
    "merchant_category_id": "bigint",
    "subsector_id": "bigint",
    "numerical_1": "double",
    "numerical_2": "double",
    "category_1": "string",
    "most_recent_sales_range": "string",
    "most_recent_purchases_range": "string",
    "avg_sales_lag3": "double",
    "avg_purchases_lag3": "double",
    "active_months_lag3": "int",
    "avg_sales_lag6": "double",
    "avg_purchases_lag6": "double",
    "active_months_lag6": "int",
    "avg_sales_lag12": "double",
    "avg_purchases_lag12": "double",
    "active_months_lag12": "int",
    "category_4": "string",
    "city_id": "bigint",
    "state_id": "bigint",
    "category_2": "int",
}

TABLE_SCHEMAS = {
    "train_cards": LABELLED_CARD_FIELDS,
    "test_cards": CARD_FIELDS,
    "historical_transactions": {"txn_id": "bigint", **PURCHASE_FIELDS},
    "new_merchant_transactions": {"txn_id": "bigint", **PURCHASE_FIELDS},
    "merchants": {"row_id": "bigint", **MERCHANT_FIELDS},
    "csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "feed": "string",
        "line_text": "string",
    },
}
RAW_TABLES = tuple(name for name in TABLE_SCHEMAS if name != "csv_lines")

# Maps each source alias used in job outputs to its purchase table.
PURCHASE_SOURCES = {
    "historical": "historical_transactions",
    "new": "new_merchant_transactions",
}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert ``fields`` to a DDL schema string for Spark readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in fields.items())
