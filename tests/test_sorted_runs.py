"""Test the per-key sorted scans used to compute information scores. All data is synthetic."""

import math
from collections import Counter

import numpy as np

from cardscope.operators.bounded import create_local_table
from cardscope.operators.sorted_runs import scan_sorted_cells
from cardscope.runtime.settings import TASK_ROWS


def test_hot_key_is_fully_scanned_in_small_sorted_chunks(spark, setting):
    setting(TASK_ROWS.name, "200")
    values = [
        *np.random.default_rng(1).normal(size=2000).round(3),
        *[2.5] * 2000,
        math.inf,
        -math.inf,
        -0.0,
        0.0,
    ]
    rows = [("large", value, i % 3) for i, value in enumerate(values)] + [
        (None, 1.0, 2),
        ("empty", None, None),
    ]

    def collect_chunks(cells):
        chunks = [
            np.column_stack(
                [chunk.values[chunk.places], chunk.tags, chunk.counts]
            ).tolist()
            for chunk in cells.pieces
        ]
        yield cells.key, [cells.count, cells.with_tag_zero], chunks

    df = create_local_table(spark, rows, "name string, x double, tag int")
    actual = scan_sorted_cells(
        df,
        3,
        collect_chunks,
        "key string, sizes array<bigint>, pieces array<array<array<double>>>",
    )
    actual = {row.key: row for row in actual.collect()}
    assert {key: row.sizes for key, row in actual.items()} == {
        "large": [4004, 1335],
        None: [1, 0],
        "empty": [0, 0],
    }
    chunks = actual["large"].pieces
    cell_counts = Counter(
        (value, tag)
        for chunk in chunks
        for value, tag, count in chunk
        for _ in range(int(count))
    )
    assert cell_counts == Counter(row[1:] for row in rows[:-2])
    assert all(
        max(earlier)[0] < min(later)[0] for earlier, later in zip(chunks, chunks[1:])
    )
    assert max(map(len, chunks)) < 400
