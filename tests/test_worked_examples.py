"""Tests for feature definitions against hand-calculated examples rather than reference SQL."""

import math
from datetime import date

import pytest

from cardscope.plans import purchases
from tests.support.tables import make_card, make_purchase, collect_records, write_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write the example tables.

    Card ``a`` has historical purchases on two days, and its last one is declined.
    Card ``b`` has only unknown installment counts in its history.
    """
    history = [
        make_purchase(
            1, "a", "2018-02-26 09:00:00", money=1, category_3="A", city_id=25
        ),
        make_purchase(
            2, "a", "2018-02-26 10:00:00", money=2.5, category_3="B", city_id=7
        ),
        make_purchase(
            3, "a", "2018-02-26 11:00:00", money=3, category_3="A", city_id=None
        ),
        make_purchase(
            4,
            "a",
            "2018-02-28 18:00:00",
            money=10,
            category_3="A",
            city_id=25,
            authorized_flag="N",
        ),
        make_purchase(5, "b", "2018-01-10 00:00:00", month_lag=-1, installments=-1),
        make_purchase(6, "b", "2018-01-20 00:00:00", month_lag=-1, installments=999),
    ]
    new_transactions = [
        make_purchase(9, "a", "2018-03-02 08:00:00", money=40, month_lag=1, city_id=33),
        make_purchase(10, "b", "2018-03-31 23:59:59", money=30, month_lag=1),
        make_purchase(11, "b", "2018-04-01 00:00:00", money=70, month_lag=2),
    ]
    return write_tables(
        tmp_path_factory.mktemp("examples"),
        train_cards=[
            make_card("a", target=-30.0),
            make_card("b", first_active_month="2018-04", target=-30.01),
        ],
        test_cards=[make_card("c", first_active_month=None, feature_1=6)],
        historical_transactions=history,
        new_transactions=new_transactions,
    )


def assert_row_contains(row, **expected):
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_purchase_day_diff_is_computed_per_card_and_source(spark, data_dir):
    rows = collect_records(purchases.expand_transactions(spark, data_dir), "txn_id")
    assert [rows[txn_id]["purchase_day_diff"] for txn_id in sorted(rows)] == [
        None,
        0,
        0,
        2,
        None,
        10,
        None,
        None,
        1,
    ]
