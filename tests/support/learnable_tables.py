"""Small synthetic input tables in which the loyalty score can be predicted from purchases."""

import random

from cardscope.learning.tasks import OUTLIER_SENTINEL
from tests.support.tables import make_card, make_purchase

TRAIN_IDS = [f"train_{i}" for i in range(405)]
TEST_IDS = [f"test_{i}" for i in range(60)]
UNSCORABLE_IDS = ["train_3", "nobody"]

# Edge cases: one card without purchases in each split, and one hot key with a third of the historical transactions.
IDLE = {TRAIN_IDS[0], TEST_IDS[0]}
BUSY = TRAIN_IDS[1]


def _make_purchases(rng, card_id, count, month, month_lag, **overrides):
    return [
        make_purchase(
            0,
            card_id,
            at=f"{month}-{rng.randint(1, 28):02} {rng.randrange(24):02}:00:00",
            money=round(rng.lognormvariate(4, 1), 2),
            month_lag=month_lag,
            merchant_id=rng.choice([None, "M_1", "M_2", "M_3", "M_unlisted"]),
            city_id=rng.choice([None, -1, 10, 20]),
            installments=rng.choice([-1, 999] if card_id.endswith("7") else [0, 1, 3]),
            **overrides,
        )
        for _ in range(count)
    ]


def build_tables():
    """Return the rows of each table and the ground-truth score of every card.

    Each new purchase adds one point to the score. Cards with frequent declines get the outlier sentinel instead.
    """
    rng = random.Random(11)
    cards, scores, historical_txns, new_txns = {}, {}, [], []
    for card_id in [*TRAIN_IDS, *TEST_IDS]:
        is_outlier = card_id not in IDLE and rng.random() < 0.2
        num_new_purchases = 0 if card_id in IDLE else rng.randrange(6)
        scores[card_id] = (
            OUTLIER_SENTINEL
            if is_outlier
            else num_new_purchases - 2.5 + rng.gauss(0, 0.3)
        )
        cards[card_id] = make_card(
            card_id,
            first_active_month=rng.choice([None, "2016-05", "2018-03"]),
            feature_1=rng.choice([None, 1, 2, 3]),
        )
        if card_id not in IDLE:
            historical_txns += _make_purchases(
                rng,
                card_id,
                1500 if card_id == BUSY else rng.randint(1, 4),
                "2017-10",
                -4,
            )
            historical_txns += _make_purchases(
                rng, card_id, rng.randint(1, 3), "2018-02", 0
            )
            historical_txns += _make_purchases(
                rng,
                card_id,
                4 * is_outlier + rng.randrange(2),
                "2018-01",
                -1,
                authorized_flag="N",
            )
            new_txns += _make_purchases(rng, card_id, num_new_purchases, "2018-03", 1)

    merchant_defaults = {
        "most_recent_sales_range": "A",
        "most_recent_purchases_range": "B",
        "category_1": "N",
        "category_4": "Y",
    }
    tables = {
        "train_cards": [
            cards[card_id] | {"target": scores[card_id]} for card_id in TRAIN_IDS
        ],
        "test_cards": [cards[card_id] for card_id in TEST_IDS],
        "historical_transactions": [
            row | {"txn_id": txn_id} for txn_id, row in enumerate(historical_txns)
        ],
        "new_transactions": [
            row | {"txn_id": txn_id} for txn_id, row in enumerate(new_txns)
        ],
        "merchants": [
            merchant_defaults | {"row_order": i, "merchant_id": f"M_{i % 3 + 1}"}
            for i in range(4)
        ],
        "score_template": [
            {"card_id": card_id} for card_id in [*TEST_IDS, *UNSCORABLE_IDS]
        ],
    }
    return tables, scores
