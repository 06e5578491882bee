import math
import random
import re
from collections import Counter, defaultdict
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from cardscope.llm.calibration import PlattCalibrator
from cardscope.llm.markov import MarkovClassifier
from cardscope.llm.queries import URL_RULES, url_verdicts
from cardscope.llm.url_filter import UrlModel, UrlRule, filter_urls
from cardscope.operators.bounded import create_local_table
from tests.llm.texts import with_conflicting_columns, words

EXAMPLE_SCHEMA = "url string, rejected boolean"


def make_pages(spark, urls):
    return create_local_table(spark, enumerate(urls), "page_id bigint, url string")


@pytest.fixture(scope="module")
def untrained(spark):
    return UrlModel.fit(
        create_local_table(
            spark, [(None, True), ("http://a.org", None)], EXAMPLE_SCHEMA
        )
    )


def log_likelihood(text, training_texts, order):
    def extract_transitions(sample):
        padded = "\x02" * order + sample + "\x03"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    transition_counts = defaultdict(Counter)
    for context, character in (
        transition
        for sample in training_texts
        for transition in extract_transitions(sample)
    ):
        for start in range(order + 1):
            transition_counts[context[start:]][character] += 1
    total = 0
    for context, character in extract_transitions(text):
        probability = 1 / 256
        for counts in filter(
            None, (transition_counts[context[start:]] for start in range(order, -1, -1))
        ):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        total += math.log(probability)
    return total / (len(text) + 1)


def test_log_ratios_match_brute_force_with_broadcast_disabled(spark, nothing_broadcast):
    accepted = words(1, 30)
    rejected = [f"{word}-win" for word in words(2, 30)]
    examples = [(text, False) for text in accepted] + [
        (text, True) for text in rejected
    ]
    classifier = MarkovClassifier.fit(
        create_local_table(spark, examples, "text string, rejected boolean"), order=2
    )
    texts = ["", "bake-win", "🙂é\nq", accepted[0]]
    actual = dict(
        classifier.log_ratios(
            create_local_table(spark, zip(texts, texts), "key string, text string")
        ).collect()
    )
    assert actual == pytest.approx(
        {
            t: log_likelihood(t, rejected, 2) - log_likelihood(t, accepted, 2)
            for t in texts
        }
    )


def test_calibration_recovers_true_sigmoid_parameters(spark):
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    labels = rng.random(len(scores)) < 1 / (1 + np.exp(1 - 2 * scores))
    df = create_local_table(
        spark, zip(scores.tolist(), labels.tolist()), "score double, label boolean"
    )
    assert PlattCalibrator.fit(df, col("score"), col("label")) == pytest.approx(
        (2, -1), abs=0.1
    )


def test_longest_matching_rule_takes_precedence(spark, untrained):
    expected = {
        "https://Shop.EXAMPLE.com/en/A?x=/1#y": (
            "shop.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://net/es/": ("net", "/es/", "net/es/", "block"),
        "http://example.com?next=http://a.net/fr/": ("example.com", "", None, "allow"),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://a.net/fr/"
        + "x" * 100_000: ("a.net", "/fr/" + "x" * 100_000, "net/fr/", "block"),
    }
    verdicts = filter_urls(
        with_conflicting_columns(make_pages(spark, expected)), URL_RULES, untrained
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in verdicts
    } == expected


def test_block_rule_wins_tie_for_each_duplicate_row(spark, untrained):
    pages_df = make_pages(spark, ["http://a.org/x"])
    verdicts_df = filter_urls(
        pages_df.union(pages_df),
        [UrlRule("allow", "a.org"), UrlRule("block", "a.org")],
        untrained,
    )
    assert [row.verdict for row in verdicts_df.collect()] == ["block", "block"]


def test_empty_input_returns_no_rows(spark, untrained):
    assert filter_urls(make_pages(spark, []), [], untrained).collect() == []


def test_model_generalizes_to_unseen_hosts(spark):
    # The hosts are synthetic.
    rng = random.Random(0)
    spam_keywords = ["casino", "slots", "pills"]
    hosts = [
        (f"{word}-{rng.choice(spam_keywords)}{rng.randrange(99)}", True)
        for word in words(1, 250)
    ]
    hosts += [
        (f"{word}{rng.choice(['news', 'library', ''])}", False)
        for word in words(2, 450)
    ]
    examples = [
        (f"https://{host}.invalid/{words(host, 1)[0]}", rejected)
        for host, rejected in rng.sample(hosts, len(hosts))
    ]
    model = UrlModel.fit(create_local_table(spark, examples[:500], EXAMPLE_SCHEMA))
    verdicts = (
        filter_urls(make_pages(spark, [url for url, _ in examples[500:]]), [], model)
        .orderBy("page_id")
        .collect()
    )
    assert (
        np.mean(
            [
                (row.verdict == "block") == rejected
                for row, (_, rejected) in zip(verdicts, examples[500:])
            ]
        )
        > 0.97
    )


def test_every_sample_page_gets_a_verdict(spark, tiny_dir):
    verdicts = url_verdicts(spark, tiny_dir).collect()
    assert len(verdicts) == spark.read.parquet(f"{tiny_dir}/pages.parquet").count()
    assert all(
        row.verdict in ("allow", "block") and 0 <= row.block_chance <= 1
        for row in verdicts
    )


def test_verdicts_match_reference_implementation_on_sample_data(spark, tiny_dir):
    verdicts_df = url_verdicts(spark, tiny_dir).join(
        spark.read.parquet(f"{tiny_dir}/pages.parquet"), "page_id"
    )
    rows = verdicts_df.withColumn(
        "held_out", expr("pmod(xxhash64(host), 5) = 0")
    ).collect()

    def match_rule(url):
        host = f".{urlsplit(url).netloc.lower()}"
        path = urlsplit(url).path
        matches = [
            candidate
            for candidate in URL_RULES
            if host.endswith(f".{candidate.host}") and path.startswith(candidate.path)
        ]
        return max(
            matches,
            key=lambda candidate: len(candidate.host + candidate.path),
            default=None,
        )

    def normalize_url(url):
        return re.sub(r"\d", "0", url.partition("://")[2].lower())

    train_labels = {
        row.url: match_rule(row.url).verdict
        for row in rows
        if match_rule(row.url) and not row.held_out
    }
    blocked, allowed = (
        [normalize_url(url) for url in train_labels if train_labels[url] == verdict]
        for verdict in ("block", "allow")
    )
    for row in rows:
        text = normalize_url(row.url)
        rule = match_rule(row.url)
        assert row.log_ratio == pytest.approx(
            log_likelihood(text, blocked, 4) - log_likelihood(text, allowed, 4)
        )
        assert row.verdict == (
            rule.verdict if rule else "block" if row.block_chance > 0.5 else "allow"
        )
