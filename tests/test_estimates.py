"""Test that sketch estimates stay within their error bounds of the exact counts and ranks."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from cardscope.plans import estimates
from cardscope.sources.schemas import PURCHASE_SCHEMA
from tests.support.tables import make_purchase, collect_records, write_tables


def _make_purchases(rng, size):
    """Generate synthetic purchases, about half on one card. The card ``blank`` has null merchant and city IDs."""
    rows = [
        make_purchase(
            txn_id,
            rng.choice(["busy", f"card_{rng.randrange(300)}"]),
            at=str(datetime(2015, 1, 1) + timedelta(hours=rng.randrange(30_000))),
            money=(amount := round(rng.lognormvariate(6, 2))),
            merchant_id=rng.choice(
                [None, "", f"M_{rng.randrange(50_000)}", f"m_{rng.randrange(50_000)} "]
            ),
            city_id=rng.choice([None, -1, rng.randrange(400)]),
            merchant_category_id=rng.randrange(-1, 300),
            state_id=None,
        )
        | {"money": amount}
        for txn_id in range(size)
    ]
    return [
        *rows,
        make_purchase(size, "blank", merchant_id=None, city_id=None, state_id=None)
        | {"money": 100},
    ]


@pytest.fixture(scope="module")
def logs():
    rng = random.Random(9)
    return {
        "historical": _make_purchases(rng, 30_000),
        "new": _make_purchases(rng, 8_000),
    }


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, logs):
    directory = tmp_path_factory.mktemp("sketched")
    return write_tables(
        directory,
        historical_transactions=logs["historical"],
        new_transactions=logs["new"],
    )


def _group_by_card(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["card_id"]].append(row | {"day": row["purchase_date"].date()})
    return groups


def test_approx_cardinality_is_within_error_bounds(spark, data_dir, logs):
    actual = collect_records(
        estimates.approx_cardinality(spark, data_dir), "source", "column_name"
    )
    assert len(actual) == 3 * len(PURCHASE_SCHEMA)
    for (source, column), estimate in actual.items():
        rows = logs["historical"] + logs["new"] if source == "both" else logs[source]
        values = [row[column] for row in rows if row[column] is not None]
        assert estimate["non_null"] == len(values)
        assert estimate["distinct_estimate"] == pytest.approx(
            len(set(values)), rel=0.05
        )


def test_approx_card_diversity_is_within_error_bounds(spark, data_dir, logs):
    column_by_metric = {
        "merchant_count": "merchant_id",
        "category_count": "merchant_category_id",
        "city_count": "city_id",
        "day_count": "day",
    }
    actual = collect_records(
        estimates.approx_card_diversity(spark, data_dir), "card_id"
    )
    rows_by_card = _group_by_card(logs["historical"] + logs["new"])
    assert set(actual) == set(rows_by_card)
    for card_id, rows in rows_by_card.items():
        assert actual[card_id]["purchases"] == len(rows)
        for metric, column in column_by_metric.items():
            assert actual[card_id][metric] == pytest.approx(
                len({row[column] for row in rows} - {None}), rel=0.05
            )


def test_approx_card_quantiles_are_within_rank_tolerance(spark, data_dir, logs):
    actual = collect_records(
        estimates.approx_card_quantiles(spark, data_dir), "card_id"
    )
    rows_by_card = _group_by_card(logs["historical"])
    assert set(actual) == set(rows_by_card)
    for card_id, rows in rows_by_card.items():
        amounts = sorted(row["money"] for row in rows)
        tolerance = 0.005 * len(amounts) + 1
        for per_mille in (25, 250, 500, 750, 975):
            value = actual[card_id][f"q{per_mille:03}"]
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= len(amounts) * per_mille / 1000
                <= max_rank + tolerance
            )
