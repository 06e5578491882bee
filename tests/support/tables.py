"""Helpers for building small input tables and comparing results."""

from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cardscope.plans.purchases import AMOUNT_OFFSET, AMOUNT_SCALE
from cardscope.sources.schemas import TABLE_SCHEMAS


def make_purchase(
    txn_id, card_id="a", at="2018-01-15 12:00:00", money=100.0, **overrides
):
    """Build a purchase record with default values. Keyword arguments override columns."""
    defaults = {
        "txn_id": txn_id,
        "authorized_flag": "Y",
        "card_id": card_id,
        "city_id": 10,
        "category_1": "N",
        "installments": 1,
        "category_3": "A",
        "merchant_category_id": 100,
        "merchant_id": "M_1",
        "month_lag": 0,
        "purchase_amount": (money - AMOUNT_OFFSET) * AMOUNT_SCALE,
        "purchase_date": datetime.fromisoformat(at),
        "category_2": 1.0,
        "state_id": 11,
        "subsector_id": 12,
    }
    return defaults | overrides


def make_card(card_id, **overrides):
    """Build a card record with default values. Keyword arguments override or add columns."""
    defaults = {
        "card_id": card_id,
        "first_active_month": "2017-06",
        "feature_1": 5,
        "feature_2": 2,
        "feature_3": 1,
    }
    return defaults | overrides


def to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def write_tables(data_dir, **rows):
    """Write every input table to ``data_dir`` as Parquet. Tables with no rows given are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(table_name, rows.get(table_name, [])),
            Path(data_dir) / f"{table_name}.parquet",
        )
    return str(data_dir)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(sql))


def collect_records(df, *keys):
    """Collect rows as a list of dicts, or as a dict indexed by the ``keys`` columns if any are given."""
    rows = df.toArrow().to_pylist()
    if not keys:
        return rows
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not a key"
    return rows_by_key


def assert_same_table(actual, expected):
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            actual_values = actual[name].drop_null()
            expected_values = expected[name].drop_null()
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=1e-9,
                atol=1e-9,
                equal_nan=False,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            row_index = next(
                row_index
                for row_index, (left, right) in enumerate(pairs)
                if left != right
            )
            actual_values = actual.slice(row_index, 1).to_pylist()
            expected_values = expected.slice(row_index, 1).to_pylist()
            raise AssertionError(f"{name}: {actual_values} != {expected_values}")


def assert_matches_sql(df, sql, data_dir):
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))
