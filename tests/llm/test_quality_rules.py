from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from cardscope.llm.quality_rules import (
    apply_rules,
    drop_rejected,
    fit_prior,
    with_host_verdicts,
)
from cardscope.llm.queries import rule_verdicts
from cardscope.llm.tables import MAX_BROADCAST_BYTES
from cardscope.operators.bounded import create_local_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_prose,
    shuffled_columns,
    split_on_whitespace,
    with_conflicting_columns,
    words,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
HOST_STATS_SCHEMA = "documents bigint, failures bigint"


def counts_of(text):
    doc_words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(doc_words[pos : pos + 5]) for pos in range(len(doc_words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(doc_words) < 10 or 100 * num_repeated > 20 * len(doc_words)
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_edge_case_text_counts_match_brute_force(spark):
    boundary_text = " ".join(["a b c d e", *map(str, range(40)), "a b c d e"])
    texts = [
        *EDGE_CASE_TEXTS,
        "x x x x x",
        "x x x x x x",
        "a\n\n \na\na \n \nb <#> a\na",
        boundary_text,
        make_prose(1) * 2,
    ]
    rows_by_id = collect_by_id(
        apply_rules(with_conflicting_columns(documents(spark, enumerate(texts))))
    )
    assert [
        tuple(rows_by_id[doc_id][column] for column in COUNT_COLUMNS)
        for doc_id in range(len(texts))
    ] == list(map(counts_of, texts))


def test_each_low_quality_text_fails_only_the_expected_rule(spark):
    # Synthetic texts, keyed by the rule each one should fail.
    texts = {
        "": make_prose(1),
        "too_short": "Just these words",
        "repeated_words": " ".join(words(2, 20) * 2),
        "symbols": " | ".join(words(3, 30)),
        "duplicate_lines": "\n".join(
            words(4, 9)[i] for i in (0, 1, 2, 0, 2, 1, 1, 0, 0, 2, 2, 1)
        ),
        "capitals": make_prose(5).upper(),
        "long_words": " ".join(word * 20 for word in words(6, 20)),
    }
    results = (
        apply_rules(documents(spark, enumerate(texts.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [",".join(row.failed_rules) for row in results] == list(texts)


def test_fit_prior_recovers_host_failure_rate_distribution(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(2, 200, 4000)
    failures = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    prior = fit_prior(
        create_local_table(
            spark, zip(doc_counts.tolist(), failures.tolist()), HOST_STATS_SCHEMA
        )
    )
    assert prior == pytest.approx((0.2, 10), rel=0.1)


@pytest.mark.parametrize(
    "hosts, rate",
    [([], 0), ([(4, 1)], 0.25), ([(1, 0), (1, 1)], 0.5), ([(3, 3), (5, 5)], 1)],
)
def test_prior_is_strong_without_evidence_of_between_host_variance(spark, hosts, rate):
    assert fit_prior(create_local_table(spark, hosts, HOST_STATS_SCHEMA)) == (rate, 100)


def test_rejects_large_low_quality_host_but_not_small_one(spark, nothing_broadcast):
    page_counts = {
        "farm": (10, 50),
        "small": (1, 2),
        "huge": (200, 10),
        None: (1, 9),
    } | {f"h{n}": (9, 1) for n in range(20)}
    texts = [
        (text, host)
        for host, (num_good, num_bad) in page_counts.items()
        for text in [make_prose(1, 20)] * num_good + ["junk"] * num_bad
    ]
    results = with_host_verdicts(
        apply_rules(
            documents(spark, [(doc_id, *row) for doc_id, row in enumerate(texts)])
        )
    ).collect()
    assert len(results) == len(texts)
    assert {row.source for row in results if row.host_rejected} == {"farm"}
    expected = {
        host: num_good for host, (num_good, _) in page_counts.items() if host != "farm"
    }
    assert Counter(row.source for row in results if row.kept) == expected


def test_drop_rejected_filters_rows_independently_and_preserves_columns(spark):
    rows = [
        (1, make_prose(1), "a"),
        (1, make_prose(1), "a"),
        (None, make_prose(2)),
        (1, "junk", "a"),
        (None, None),
        (2, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert drop_rejected(docs_df).collect() == docs_df.collect()[:3]


def test_drop_rejected_joins_only_rejected_hosts(spark, nothing_broadcast, setting):
    setting(MAX_BROADCAST_BYTES.name, "60")
    rows = [
        (i, make_prose(i) if i % 8 else "short", f"host{i % 7}") for i in range(280)
    ]
    rows += [(1000 + i, "short" if i else make_prose(i), "junk") for i in range(60)]
    filtered_df = drop_rejected(documents(spark, rows))
    assert sorted(collect_by_id(filtered_df)) == [i for i in range(280) if i % 8]
    assert shuffled_columns(filtered_df) == set()


def test_empty_input_returns_no_rows(spark):
    assert (
        with_host_verdicts(
            apply_rules(with_conflicting_columns(documents(spark, [])))
        ).collect()
        == []
    )


def test_sample_dataset_counts_match_brute_force(spark, tiny_dir):
    rows_by_id = collect_by_id(rule_verdicts(spark, tiny_dir))
    for doc in pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist():
        row = rows_by_id[doc["doc_id"]]
        assert tuple(row[column] for column in COUNT_COLUMNS) == counts_of(doc["text"])
        assert not (row.kept and row.base_failed)
