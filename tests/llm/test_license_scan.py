import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardscope.llm.license_scan import scan_licenses
from cardscope.llm.license_templates import (
    BASE_PHRASES,
    LICENSE_NOTICES,
    TEMPLATES,
    LicenseTemplate,
)
from cardscope.llm.queries import license_labels
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    plain_words,
    make_prose,
    shuffled_columns,
    with_conflicting_columns,
)


def scan(spark, texts):
    return scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()


def test_detects_every_template_at_correct_position(spark):
    results = scan(
        spark,
        [
            f"{make_prose(1, 20)}\n{template.text.upper()}\n{make_prose(2, 20)}"
            for template in TEMPLATES
        ],
    )
    for template_id, (row, template) in enumerate(zip(results, TEMPLATES)):
        assert (
            20,
            19 + len(plain_words(template.text)),
            template_id,
            template.label,
            1.0,
        ) in map(tuple, row.spans)


def test_matches_edited_notice_as_one_span_and_ignores_fragments_and_shuffled_words(
    spark,
):
    notice = plain_words(LICENSE_NOTICES[0].text)
    edited = [
        *notice[:10],
        "and",
        "for",
        "ever",
        *notice[10:25],
        *notice[27:35],
        "else",
        *notice[36:],
    ]
    split_notice = [*notice[:22], make_prose(1), *notice[22:]]
    texts = [
        edited,
        notice * 2,
        notice[:20],
        random.Random(0).sample(notice, len(notice)),
        split_notice,
    ]
    edited_row, repeated_row, *unmatched_rows = scan(spark, map(" ".join, texts))
    assert [(span.first_word, span.last_word) for span in edited_row.spans] == [
        (0, len(edited) - 1)
    ]
    assert (edited_row.labels, edited_row.score) == (
        ["mit"],
        pytest.approx(1 - 3 / len(notice)),
    )
    assert [span.first_word for span in repeated_row.spans] == [0, len(notice)]
    assert [row.spans for row in unmatched_rows] == [[], [], []]


def test_phrase_positions_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    vocabulary = [
        "MIT",
        "apache",
        "License,",
        "license",
        "general_public",
        "public",
        "licenses",
        "émit",
    ]
    texts = [*EDGE_CASE_TEXTS, f"{EDGE_CASE_TEXTS[-1]} MIT\nLicense"]
    texts += [" ".join(rng.choices(vocabulary, k=25)) for _ in range(40)]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    rows_by_id = collect_by_id(license_labels(spark, str(tmp_path)))
    for doc_id, doc_words in enumerate(map(plain_words, texts)):
        phrases = [(label, text.split()) for label, text in BASE_PHRASES]
        matches = {
            pos: label
            for label, phrase in phrases
            for pos in range(len(doc_words))
            if doc_words[pos : pos + len(phrase)] == phrase
        }
        labels = ",".join(sorted(set(matches.values())))
        first_pos = min(matches, default=None)
        last_pos = max(matches, default=None)
        assert tuple(rows_by_id[doc_id]) == (
            doc_id,
            len(doc_words),
            len(matches),
            first_pos,
            last_pos,
            labels,
            labels,
            float(bool(matches)),
        )


def reference_license_spans(words, template):
    """Return (first word, last word, coverage) for each band of nearby diagonals with at least 70% template coverage."""
    diagonals = defaultdict(set)
    for doc_pos in range(len(words) - 2):
        for template_pos in range(len(template) - 2):
            if (
                words[doc_pos : doc_pos + 3]
                == template[template_pos : template_pos + 3]
            ):
                diagonals[doc_pos - template_pos].add((doc_pos, template_pos))
    bands, previous = [], None
    for diagonal in sorted(diagonals):
        if previous is None or diagonal - previous > len(template) // 5:
            bands.append(set())
        bands[-1] |= diagonals[diagonal]
        previous = diagonal
    coverages = [
        len({template_pos + offset for _, template_pos in band for offset in range(3)})
        / len(template)
        for band in bands
    ]
    return sorted(
        (min(band)[0], max(band)[0] + 2, coverage)
        for band, coverage in zip(bands, coverages)
        if coverage >= 0.7
    )


def test_spans_of_randomly_edited_notices_match_reference(spark):
    rng = random.Random(1)
    notice = plain_words(LICENSE_NOTICES[0].text)

    def make_edited_notice():
        return [
            new_word
            for word in notice
            for new_word in rng.choices(
                [[word], [], ["x"], [word, *"abcd"]], [20, 1, 1, 1]
            )[0]
        ]

    texts = [
        make_edited_notice() + ["filler"] * rng.randrange(12) + make_edited_notice()
        for _ in range(40)
    ]
    results = (
        scan_licenses(
            documents(spark, enumerate(map(" ".join, texts))), LICENSE_NOTICES[:1]
        )
        .orderBy("doc_id")
        .collect()
    )
    expected = [reference_license_spans(words, notice) for words in texts]
    assert [
        [(span.first_word, span.last_word, span.score) for span in row.spans]
        for row in results
    ] == expected
    assert {1, 2} <= set(map(len, expected))


def test_text_column_is_shuffled_only_with_keep_text(
    spark, tiny_dir, nothing_broadcast
):
    assert "text" not in shuffled_columns(license_labels(spark, tiny_dir))
    assert "text" in shuffled_columns(
        scan_licenses(documents(spark, [(1, "MIT license")]), keep_text=True)
    )


def test_duplicate_rows_and_null_ids_are_scanned_independently(
    spark, nothing_broadcast
):
    rows = [
        (1, "MIT license"),
        (1, "MIT license"),
        (1, "Apache license"),
        (None, "All rights reserved"),
        (None, None),
    ]
    results = scan_licenses(with_conflicting_columns(documents(spark, rows))).collect()
    assert sorted((row.labels, len(row.spans)) for row in results) == [
        ([], 0),
        (["apache"], 1),
        (["mit"], 1),
        (["mit"], 1),
        (["proprietary"], 1),
    ]
    assert {row.found for row in results} == {"mine"}


def test_empty_input_returns_no_rows(spark):
    assert scan(spark, []) == []


def test_rejects_template_with_too_few_words(spark):
    with pytest.raises(ValueError, match="2 words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("mit", "MIT")])
