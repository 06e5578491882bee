"""Tests for aggregates, audits and drift against hand-calculated expected values."""

import math
from datetime import datetime

import pytest
from cardscope.plans import (
    audit,
    combinatorial,
    encoded_tables,
    profiles,
)
from cardscope.plans.purchases import AMOUNT_OFFSET, AMOUNT_SCALE
from tests.support.tables import make_card, make_purchase, collect_records, write_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write tables where card ``a`` has one purchase on a January Saturday, two on a February Monday and one in March."""
    history = [
        make_purchase(
            1,
            "a",
            "2018-01-06 03:00:00",
            money=10,
            month_lag=-1,
            installments=0,
            city_id=20,
        ),
        make_purchase(
            2,
            "a",
            "2018-02-05 09:00:00",
            money=20,
            installments=4,
            merchant_id="M_2",
            category_3="B",
        ),
        make_purchase(
            3,
            "a",
            "2018-02-05 21:00:00",
            money=60,
            installments=-1,
            merchant_id=None,
            city_id=None,
        ),
        make_purchase(4, "b", "2018-02-10 12:00:00", money=110),
        make_purchase(5, "b", "2018-02-10 12:00:00", money=110),
        make_purchase(
            6, "c", "2018-02-11 12:00:00", authorized_flag="N", merchant_id="M_2"
        ),
        make_purchase(
            7, "unlisted", "2018-02-12 12:00:00", authorized_flag="N", merchant_id="m_1"
        ),
    ]
    new_transactions = [
        make_purchase(1, "a", "2018-03-01 12:00:00", month_lag=1, city_id=20),
        make_purchase(2, "b", "2018-03-02 12:00:00", month_lag=1, city_id=20),
        make_purchase(3, "c", "2018-03-02 12:00:00", month_lag=1, city_id=20),
        make_purchase(4, "d", "2018-03-02 12:00:00", month_lag=1, city_id=20),
    ]
    merchant = {
        "merchant_id": "M_1",
        "merchant_category_id": 100,
        "subsector_id": 12,
        "category_1": "N",
    }
    merchant |= {
        "state_id": 11,
        "category_2": 1.0,
        "most_recent_purchases_range": "B",
        "category_4": "Y",
    }
    return write_tables(
        tmp_path_factory.mktemp("aggregates"),
        train_cards=[
            make_card("a", target=1.0),
            make_card("b", feature_1=3, target=2.0),
            make_card("c", feature_1=None, target=6.0),
        ],
        test_cards=[make_card("d"), make_card("e", feature_1=4)],
        historical_transactions=history,
        new_transactions=new_transactions,
        merchants=[
            merchant | {"row_order": 9, "city_id": 20, "most_recent_sales_range": "A"},
            merchant | {"row_order": 2, "city_id": 10, "most_recent_sales_range": "D"},
        ],
        score_template=[{"card_id": "d"}, {"card_id": "a"}],
    )


def assert_row_contains(row, **expected):
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_cross_sums_aggregate_raw_values(spark, data_dir):
    sums = collect_records(
        combinatorial.cross_sums(spark, data_dir), "card_id", "category", "level"
    )
    assert_row_contains(
        sums["a", "purchase_month", 1],
        purchase_amount=(80 - 2 * AMOUNT_OFFSET) * AMOUNT_SCALE,
        installments=3,
    )
    assert_row_contains(
        sums["a", "city_id", -1],
        purchase_amount=(60 - AMOUNT_OFFSET) * AMOUNT_SCALE,
        installments=-1,
    )
    assert [
        sums["a", "purchase_hour_section", level]["installments"] for level in range(4)
    ] == [0, 4, 1, -1]
    assert {key[0] for key in sums} == set("abcd")


def test_enrichment_uses_file_order_and_first_merchant_record(spark, data_dir):
    rows = collect_records(
        encoded_tables.enrich_transactions(spark, data_dir), "source", "txn_id"
    )
    card_a_rows = [
        rows["new", 1],
        *(rows["historical", txn_id] for txn_id in (1, 2, 3)),
    ]
    assert [row["purchase_month_diff"] for row in card_a_rows] == [None, -2, 1, 0]
    assert [row["purchase_day_diff"] for row in card_a_rows] == [None, 1, -1, 0]
    assert [row["most_recent_sales_range"] for row in card_a_rows] == [1, 1, None, None]


def test_segment_stats_treat_last_historical_month_as_new(spark, data_dir):
    stats = collect_records(
        combinatorial.segment_stats(spark, data_dir), "card_id", "segment"
    )
    assert_row_contains(
        stats["a", "hist"], card_id_size=1, month_lag_var=None, purchase_day_sum=1
    )
    assert_row_contains(
        stats["a", "new"],
        installments_sum=4,
        month_lag_var=1 / 3,
        month_lag_skew=math.sqrt(3),
    )
    assert_row_contains(
        stats["a", "all"],
        merchant_id_nunique=3,
        city_id_nunique=3,
        purchase_month_diff_mean=-1 / 3,
    )


def test_input_checks(spark, data_dir):
    assert {
        row.check_name: (row.checked, row.failed)
        for row in audit.audit_inputs(spark, data_dir).collect()
    } == {
        "train_unique": (3, 0),
        "test_unique": (2, 0),
        "merchant_unique": (2, 1),
        "splits_disjoint": (5, 0),
        "template_matches": (3, 2),
        "historical_card_known": (7, 1),
        "new_card_known": (4, 0),
        "historical_merchant_known": (6, 3),
        "new_merchant_known": (4, 0),
        "historical_no_repeats": (7, 1),
        "new_no_repeats": (4, 0),
    }


def test_merchant_conflicts(spark, data_dir):
    rows = collect_records(
        audit.merchant_attribute_conflicts(spark, data_dir), "source", "merchant_id"
    )
    assert_row_contains(
        rows["historical", "M_1"],
        purchases=3,
        descriptions=2,
        listings=2,
        disagreeing=1,
    )
    assert_row_contains(
        rows["new", "M_1"], purchases=4, descriptions=1, listings=2, disagreeing=4
    )
    assert_row_contains(
        rows["historical", "m_1"],
        purchases=1,
        descriptions=1,
        listings=0,
        disagreeing=None,
    )


def test_drift_includes_nulls_in_denominator(spark, data_dir):
    univariate = collect_records(
        profiles.univariate_drift(spark, data_dir), "column_name", "level"
    )
    assert_row_contains(
        univariate["feature_1", "5"],
        train_count=1,
        test_count=1,
        train_share=1 / 3,
        test_share=1 / 2,
    )
    assert_row_contains(
        univariate["feature_1", "4"], train_count=0, train_share=0, test_share=1 / 2
    )
    joint = collect_records(
        profiles.joint_drift(spark, data_dir), "column_a", "column_b", "level"
    )
    assert_row_contains(
        joint["feature_1", "feature_2", "nan&2"],
        train_count=1,
        test_count=0,
        train_share=1 / 3,
    )


def test_preview_sorts_each_table_by_its_ordering_column(spark, data_dir):
    cells = collect_records(
        profiles.preview_tables(spark, data_dir, rows=2),
        "table_name",
        "row_no",
        "column_name",
    )
    assert [
        cells["merchants", row_no, "city_id"]["integer_value"] for row_no in (0, 1)
    ] == [10, 20]
    assert cells["historical_transactions", 1, "purchase_date"][
        "time_value"
    ] == datetime(2018, 2, 5, 9)
    assert_row_contains(
        cells["score_template", 0, "card_id"],
        text_value="a",
        integer_value=None,
        double_value=None,
    )
    assert {row_no for _, row_no, _ in cells} == {0, 1}
