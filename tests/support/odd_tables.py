"""Small synthetic input tables consisting mostly of edge cases."""

import math
import random
from datetime import datetime, timedelta
from itertools import product

from cardscope.learning.tasks import TASKS
from cardscope.sources.schemas import MERCHANT_NUMERIC_COLUMNS
from tests.support.tables import make_purchase

_MERCHANT_IDS = [
    "M_1",
    "M_1 ",
    "m_1",
    "M_2",
    "M_3-sub4-x-sub5",
    "M_none",
    "-1",
    "x",
    "",
    'M_"a",b',
    "M_Ünï",
    "M_😀",
    "M_ｚ",
]
_TRAIN_IDS = [
    "busy",
    *(f"train_{i}" for i in range(40)),
    "Train_0",
    "train_0 ",
    "é",
    "😀",
    "ｚ",
]
_TEST_IDS = [f"test_{i}" for i in range(15)]

# Midnights, a DST gap and overlap, ISO year boundaries, and dates around the as-of date.
_TIMESTAMPS = [
    "2017-01-01 00:00:00",
    "2017-10-15 00:30:00",
    "2018-02-17 23:30:00",
    "2018-02-28 18:00:00",
    "2018-03-01 00:00:00",
    "2018-12-02 00:00:00",
    "2018-12-31 23:59:59",
    "2019-02-10 08:00:00",
]


def _make_cards(rng, card_ids):
    return [
        {
            "card_id": card_id,
            "first_active_month": rng.choice(
                [None, "2012-01", "2017-01", "2017-06", "2018-03", "2018-04"]
            ),
            "feature_1": rng.choice([None, -1, 1, 2, 10]),
            "feature_2": rng.choice([None, 1, 2]),
            "feature_3": rng.choice([None, 0, 1]),
            "target": rng.choice(
                [-33.219281, -30.0, rng.gauss(0, 2), rng.gauss(0, 2), rng.gauss(0, 2)]
            ),
        }
        for card_id in card_ids
    ]


def _make_merchant_attributes(rng):
    return {
        "merchant_category_id": rng.choice([None, -1, 7, 705]),
        "subsector_id": rng.choice([None, -1, 3, 67]),
        "category_1": rng.choice("YN"),
        "city_id": rng.choice([None, -1, -25, 25, 333]),
        "state_id": rng.choice([None, -1, 9, 16]),
        "category_2": rng.choice([None, 1.0, 5.0]),
    }


def _make_purchases(rng, num_rows, month_lags):
    rows = []
    for txn_id in rng.sample(range(-50, 10 * num_rows), num_rows):
        if rows and rng.random() < 0.1:
            rows.append(rng.choice(rows[:3]) | {"txn_id": txn_id})
            continue
        card_id = (
            "busy"
            if rng.random() < 0.35
            else rng.choice([*_TRAIN_IDS[4:], *_TEST_IDS[2:], "unlisted"])
        )
        random_timestamp = datetime(2017, 1, 1) + timedelta(
            seconds=rng.randrange(450 * 86400)
        )
        row = make_purchase(
            txn_id,
            card_id,
            at=rng.choice(
                [rng.choice(_TIMESTAMPS), str(random_timestamp), str(random_timestamp)]
            ),
            money=rng.choice(
                [
                    0.01,
                    0.5,
                    2.5,
                    3.5,
                    -20.0,
                    100.0,
                    2e6,
                    round(rng.lognormvariate(4, 2), 2),
                ]
            ),
            authorized_flag=rng.choice("YYN"),
            installments=rng.choice(
                [None, -1, 999]
                if card_id.endswith("7")
                else [None, -1, 999, 0, 1, 2, 12]
            ),
            category_3=rng.choice([None, "A", "B", "C", "b", ""]),
            merchant_id=rng.choice(
                [None, "M_2", rng.choice([*_MERCHANT_IDS, "M_unlisted"])]
            ),
            month_lag=rng.choice(month_lags),
            **_make_merchant_attributes(rng),
        )
        rows.append(
            row
            | ({"subsector_id": None, "city_id": None} if card_id.endswith("8") else {})
        )
    return rows


def _make_merchants(rng):
    def sample_numeric_value(name):
        if name.startswith("active"):
            return (
                rng.choice([None, 3])
                if name.endswith("3")
                else rng.choice([None, 1, 6, 127])
            )
        if name == "numerical_2":
            return None
        return rng.choice(
            [None, rng.uniform(-1, 9), math.inf if "purchases" in name else 1e-7]
        )

    return [
        {
            "row_order": row_order,
            "merchant_id": merchant_id,
            "merchant_group_id": rng.choice([None, 5, 2**40]),
            "most_recent_sales_range": rng.choice("ACE"),
            "most_recent_purchases_range": rng.choice("BDe"),
            "category_4": rng.choice("YN"),
            **_make_merchant_attributes(rng),
            **{name: sample_numeric_value(name) for name in MERCHANT_NUMERIC_COLUMNS},
        }
        for row_order, merchant_id in zip(
            rng.sample(range(1000), 100), [*_MERCHANT_IDS, *["M_2"] * 8, "M_1"]
        )
    ]


def _make_predictions(rng):
    rows = []
    for card_id, model, task in product(
        [*_TRAIN_IDS, *_TEST_IDS, "unlisted"], ["m1", "m2", "m3"], TASKS
    ):
        value = (
            rng.choice([0.0, 1.0, -0.1, 1.2, rng.random()])
            if task == "outlier"
            else rng.gauss(0, 3)
        )
        row = {
            "card_id": card_id,
            "model": model,
            "task": task,
            "fold": (
                rng.choice([None, 0, 1, 2, 3, 4]) if card_id in _TRAIN_IDS else None
            ),
            "prediction": (
                None
                if rng.random() < 0.05
                else 0.25 if (model, task) == ("m3", "normal") else value
            ),
        }
        rows += [row] * rng.choices([0, 1, 2], [1, 16, 3])[0]
    return [
        *rows,
        {
            "card_id": "busy",
            "model": "m 4/b",
            "task": "all",
            "fold": 1,
            "prediction": 1.0,
        },
    ]


def build():
    """Return rows for every table except the purchase feed, skewed so one card and one merchant each have a third of the purchases."""
    rng = random.Random(7)
    dictionary_entries = [
        ("card_id", "train_cards", "id"),
        ("card_id", "train_cards", None),
        ("feature_1", "train_cards", "categorical"),
        ("feature_1", "train_cards", "numeric"),
        ("City_id", "merchants", "categorical"),
        ("city_id", "merchants", None),
        ("city_id", "terminals", "id"),
    ]
    return {
        "train_cards": _make_cards(rng, _TRAIN_IDS),
        "test_cards": [
            *_make_cards(rng, _TEST_IDS[1:]),
            {"card_id": _TEST_IDS[0], "feature_1": 6},
        ],
        "historical_transactions": _make_purchases(rng, 500, [-70, -13, -3, -2, -1, 0]),
        "new_transactions": _make_purchases(rng, 160, [1, 2]),
        "merchants": _make_merchants(rng),
        "base_predictions": _make_predictions(rng),
        "score_template": [
            {"card_id": card_id} for card_id in [*_TEST_IDS[1:], "train_3", "nobody"]
        ],
        "data_dictionary": [
            dict(zip(["column_name", "table_name", "column_role"], entry))
            for entry in dictionary_entries
        ],
    }
