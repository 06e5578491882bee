"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()


def _make_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


_CARD_FIELDS = _make_fields(
    card_id=_TEXT,
    first_active_month=_TEXT,
    feature_1=_INT,
    feature_2=_INT,
    feature_3=_INT,
)

PURCHASE_SCHEMA = StructType(
    _make_fields(
        authorized_flag=_TEXT,
        card_id=_TEXT,
        city_id=_INT,
        category_1=_TEXT,
        installments=_INT,
        category_3=_TEXT,
        merchant_category_id=_INT,
        merchant_id=_TEXT,
        month_lag=_INT,
        purchase_amount=_DOUBLE,
        purchase_date=_TIME,
        category_2=_DOUBLE,
        state_id=_INT,
        subsector_id=_INT,
    )
)
REQUIRED_PURCHASE_COLUMNS = (
    "authorized_flag",
    "card_id",
    "category_1",
    "month_lag",
    "purchase_amount",
    "purchase_date",
)

_MERCHANT_FIELDS = _make_fields(
    merchant_id=_TEXT,
    merchant_group_id=_LONG,
    merchant_category_id=_INT,
    subsector_id=_INT,
    numerical_1=_DOUBLE,
    numerical_2=_DOUBLE,
    category_1=_TEXT,
    most_recent_sales_range=_TEXT,
    most_recent_purchases_range=_TEXT,
    avg_sales_lag3=_DOUBLE,
    avg_purchases_lag3=_DOUBLE,
    active_months_lag3=_INT,
    avg_sales_lag6=_DOUBLE,
    avg_purchases_lag6=_DOUBLE,
    active_months_lag6=_INT,
    avg_sales_lag12=_DOUBLE,
    avg_purchases_lag12=_DOUBLE,
    active_months_lag12=_INT,
    category_4=_TEXT,
    city_id=_INT,
    state_id=_INT,
    category_2=_DOUBLE,
)

TABLE_SCHEMAS = {
    "train_cards": StructType(_CARD_FIELDS + _make_fields(target=_DOUBLE)),
    "test_cards": StructType(_CARD_FIELDS),
    "historical_transactions": StructType(
        _make_fields(txn_id=_LONG) + PURCHASE_SCHEMA.fields
    ),
    "new_transactions": StructType(_make_fields(txn_id=_LONG) + PURCHASE_SCHEMA.fields),
    "merchants": StructType(_make_fields(row_order=_LONG) + _MERCHANT_FIELDS),
    "purchase_feed": StructType(
        _make_fields(line_no=_LONG, file_name=_TEXT, raw_line=_TEXT)
    ),
    "base_predictions": StructType(
        _make_fields(
            card_id=_TEXT, model=_TEXT, task=_TEXT, fold=_INT, prediction=_DOUBLE
        )
    ),
    "score_template": StructType(_make_fields(card_id=_TEXT, target=_DOUBLE)),
    "data_dictionary": StructType(
        _make_fields(
            column_name=_TEXT, table_name=_TEXT, column_role=_TEXT, description=_TEXT
        )
    ),
}

# Map each value of the `split` and `source` columns to its input table.
SPLIT_TABLES = {"train": "train_cards", "test": "test_cards"}
PURCHASE_TABLES = {"historical": "historical_transactions", "new": "new_transactions"}
SOURCE_TABLES = (*SPLIT_TABLES.values(), *PURCHASE_TABLES.values(), "merchants")

# When one of these is a table's first column, it holds each row's position in the source file.
ROW_POSITION_COLUMNS = ("txn_id", "row_order", "line_no")

CARD_CATEGORICAL_COLUMNS = ("feature_1", "feature_2", "feature_3")
CARD_COLUMNS = ("first_active_month", *CARD_CATEGORICAL_COLUMNS)
MERCHANT_CATEGORICAL_COLUMNS = (
    "most_recent_sales_range",
    "most_recent_purchases_range",
    "category_4",
)
MERCHANT_NUMERIC_COLUMNS = tuple(
    field.name
    for field in _MERCHANT_FIELDS
    if "numerical" in field.name or "_lag" in field.name
)
