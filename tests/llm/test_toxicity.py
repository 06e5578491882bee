"""Tests for the toxicity classifier. The insults are test data injected into synthetic texts."""

import functools
import math
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardscope.llm import string_kernel
from cardscope.llm.queries import toxicity_scores
from cardscope.llm.string_kernel import (
    LETTER_DECAY,
    SPACE_DECAY,
    Landmarks,
    SentenceBatch,
    WindowSvm,
)
from cardscope.llm.toxicity import (
    WORST_WINDOW_WEIGHT,
    ToxicityClassifier,
    label_sentences,
    build_training_examples,
)
from cardscope.operators.bounded import create_local_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    shuffled_columns,
    with_conflicting_columns,
)

EXAMPLE_SCHEMA = "text string, toxic boolean"
INSULTS = ("nincompoop", "blockhead", "scoundrel", "dimwit")
LONG_INSULT = "goodfornothinglilyliveredpettifoggingjackanapes"


def make_text_with_word(seed, word):
    return f"{make_prose(seed, 25)[:-1]} {word} {make_prose(-seed, 15)}"


def make_labelled_examples(seeds):
    return [
        (
            (make_prose(seed), False)
            if seed % 5
            else (make_text_with_word(seed, INSULTS[seed // 5 % 4]), True)
        )
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    examples = [
        *make_labelled_examples(range(1, 300)),
        *make_labelled_examples(range(1, 9)),
        (None, True),
        ("", False),
        ("unrated", None),
    ]
    phrases = {
        "go die": True,
        LONG_INSULT: True,
        "go home": False,
        "die cast": False,
        "go": False,
        "die": False,
    }
    examples += [
        (make_text_with_word(seed, phrase), toxic)
        for seed, (phrase, toxic) in enumerate([*phrases.items()] * 12, 400)
    ]
    return ToxicityClassifier.fit(create_local_table(spark, examples, EXAMPLE_SCHEMA))


def scores(spark, classifier, texts):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    )
    return [row.score for row in classifier.score(docs_df).collect()]


@functools.cache
def features(window):
    weights = Counter()
    for indices in combinations(range(len(window)), 4):
        skipped = [
            window[i] for i in range(indices[0], indices[-1]) if i not in indices
        ]
        if len(skipped) <= 2:
            decay = SPACE_DECAY ** skipped.count(" ") * LETTER_DECAY ** (
                len(skipped) - skipped.count(" ")
            )
            weights[tuple(window[i] for i in indices)] += decay
    return weights


def kernel(left, right):
    dot_product = sum(
        weight * features(right)[key] for key, weight in features(left).items()
    )
    return dot_product / math.sqrt(len(left) * len(right))


def reference_max_margins(svm, text):
    """Return (margin, start, end) of the highest-margin window at each start boundary, using brute-force kernel sums."""
    padded, boundaries = f" {text} ", [0]
    for word in text.split(" "):
        word_end = boundaries[-1] + len(word) + 1
        boundaries += (
            [*range(boundaries[-1] + 8, word_end, 8), word_end]
            if len(word) > 24
            else [word_end]
        )

    def compute_margin(window):
        return svm.bias + svm.coefficients @ [
            kernel(window, landmark) for landmark in svm.landmarks
        ]

    return [
        max(
            (compute_margin(padded[start : end + 1]), start, end)
            for end in boundaries[i + 1 : i + 5]
            if end - start <= 25
        )
        for i, start in enumerate(boundaries[:-1])
    ]


def test_kernel_and_landmark_embedding_match_brute_force():
    landmark_windows = [" idiot ", " banana ", " a ", " größe ", " idiot ", " go die "]
    windows = [
        " idiiot ",
        " nana ",
        " 漢字 ",
        " a ",
        " große ",
        " xyz ",
        " go  id iot ",
    ]
    landmarks = Landmarks(landmark_windows)
    expected = np.array(
        [
            [kernel(window, landmark) for landmark in landmark_windows]
            for window in windows
        ]
    )
    assert landmarks.kernel(windows) == pytest.approx(expected, abs=1e-5)
    assert landmarks.embed(windows) @ landmarks.embed(
        landmark_windows
    ).T == pytest.approx(expected, abs=1e-4)


def test_scores_match_brute_force_kernel_sums_over_all_windows(spark, classifier):
    texts = [
        "the dimwit and the block head",
        "so go die now",
        f"an {LONG_INSULT}y of 漢字",
        "x",
        "liba keti of nuse",
    ]
    expected = []
    for text in texts:
        windows = reference_max_margins(classifier.svm, text)
        top_margin, top_start, top_end = max(windows)
        second_margin = max(
            [
                -1,
                *(
                    margin
                    for margin, start, end in windows
                    if end <= top_start or start >= top_end
                ),
            ]
        )
        margin = (
            WORST_WINDOW_WEIGHT * max(top_margin, -1)
            + (1 - WORST_WINDOW_WEIGHT) * second_margin
        )
        expected.append(
            1
            / (
                1
                + math.exp(
                    -classifier.calibration.slope * margin
                    - classifier.calibration.intercept
                )
            )
        )
    assert scores(spark, classifier, texts) == pytest.approx(expected, abs=1e-3)


def test_characters_of_large_alphabet_do_not_collide(monkeypatch):
    monkeypatch.setattr(string_kernel, "_WORDS_AT_ONCE", 7)
    words = [
        "".join(chr(0x4E00 + 12 * word_index + char_index) for char_index in range(12))
        for word_index in range(200)
    ]
    windows = [f" {word} " for word in words]
    signs = np.where(np.arange(len(words)) % 2, -1.0, 1.0)
    svm = WindowSvm.fit(Landmarks(windows), windows, signs, np.full(len(words), 10.0))
    assert (
        np.sign(svm.worst_windows(SentenceBatch.of(words))[0][::2]).tolist()
        == signs.tolist()
    )
    text = " ".join(words[:20])
    expected = [margin for margin, _, _ in reference_max_margins(svm, text)]
    assert svm.worst_windows(SentenceBatch.of([text]))[0][:-1] == pytest.approx(
        expected, abs=1e-3
    )


def test_detects_toxic_phrase_made_of_benign_words(spark, classifier):
    toxic_score, *benign_scores = scores(
        spark,
        classifier,
        [
            make_text_with_word(7, phrase)
            for phrase in ("go die", "go home", "die", "go")
        ],
    )
    assert toxic_score > 0.5 and max(benign_scores) < 0.3


def test_learns_word_longer_than_window(spark, classifier):
    assert (
        min(
            scores(
                spark,
                classifier,
                [
                    make_text_with_word(7, LONG_INSULT),
                    make_text_with_word(8, f"you{LONG_INSULT}"),
                ],
            )
        )
        > 0.5
    )


def test_build_training_examples_does_not_shuffle_text_column(spark, nothing_broadcast):
    labels = [(1, True), (1, False), (2, False), (3, None), (None, True)]
    docs_df = with_conflicting_columns(documents(spark, enumerate("abcd")))
    examples_df = build_training_examples(
        docs_df, create_local_table(spark, labels, "doc_id bigint, toxic boolean")
    )
    assert sorted(examples_df.collect()) == [("b", True), ("c", False)]
    assert "text" not in shuffled_columns(examples_df)


def test_only_sentence_with_insult_inherits_toxic_label(spark):
    toxic_rows = (
        label_sentences(
            create_local_table(
                spark, make_labelled_examples(range(1, 200)), EXAMPLE_SCHEMA
            )
        )
        .where("toxic")
        .collect()
    )
    assert len(toxic_rows) == 39
    assert all(
        len(row.suspects) == 1 and row.suspects[0] in INSULTS for row in toxic_rows
    )


def test_classifies_unseen_texts_correctly(spark, classifier):
    texts, labels = zip(*make_labelled_examples(range(1000, 1200)))
    assert tuple(score >= 0.3 for score in scores(spark, classifier, texts)) == labels


def test_detects_obfuscated_insults(spark, classifier):
    obfuscated = [
        "BLOCKHEAD",
        "blockkhead",
        "nincomp0oop",
        "scoundrels",
        "d i m w i t",
        "d.i.m.w.i.t",
        "scoun*drel",
    ]
    obfuscated += ["sc ou nd rel", "nincompop", "dim​wit"]
    assert (
        min(
            scores(
                spark, classifier, [make_text_with_word(7, word) for word in obfuscated]
            )
        )
        >= 0.3
    )


def test_edge_case_texts_score_low_and_insult_at_end_of_long_text_is_detected(
    spark, classifier
):
    *edge_case_scores, toxic_score, duplicate_score = scores(
        spark, classifier, [*EDGE_CASE_TEXTS, *[f"{EDGE_CASE_TEXTS[-1]} dimwit"] * 2]
    )
    assert all(0 <= score < 0.3 for score in edge_case_scores)
    assert toxic_score == duplicate_score > 0.5


@pytest.mark.parametrize(
    "examples, score", [([], 0.1), ([("fine", False), ("good", False)], 0.25)]
)
def test_scores_are_constant_without_toxic_examples(spark, examples, score):
    constant_model = ToxicityClassifier.fit(
        create_local_table(spark, examples, EXAMPLE_SCHEMA)
    )
    assert scores(spark, constant_model, ["dimwit", None]) == pytest.approx(
        [score, score], abs=1e-3
    )
    assert scores(spark, constant_model, []) == []


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    texts, labels = zip(*make_labelled_examples(range(1, 200)))
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(len(texts))
    ]
    corrupted_labels = [
        int(label != is_held_out) for label, is_held_out in zip(labels, held_out)
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "toxic": corrupted_labels}),
        tmp_path / "labels.parquet",
    )
    actual = toxicity_scores(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(row.held_out, row.predicted) for row in actual] == list(
        zip(held_out, labels)
    )
