"""Detect license names and notices by diagonal voting, using only DataFrame operations.

Each document's word k-grams are joined on their hash to the matching positions in the templates. For an exact copy of
a template, all matches lie on one diagonal (document position minus template position). An inserted or deleted word
shifts later matches to a neighbouring diagonal, so nearby diagonals are merged into one span. A span is reported if
its matches, each verified word by word, cover enough of the template.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    flatten,
    get,
    lag,
    lit,
    posexplode,
    regexp_count,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cardscope.llm.columns import (
    ALNUM_WORD_PATTERN,
    ascii_lower,
    document_key,
    let,
    literal_table,
    extract_matches,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
    count_covered_words,
)
from cardscope.llm.license_templates import TEMPLATES, LicenseTemplate
from cardscope.llm.tables import LookupTable
from cardscope.operators.relational import explode_records

# Templates below this length must match exactly and use bigrams. The rest use longer, more selective n-grams.
_MIN_NOTICE_WORDS = 12
_NAME_GRAM, _NOTICE_GRAM = 2, 3
# Two diagonals are merged if they differ by at most this fraction of the template's word count.
_MAX_DRIFT_RATIO = 0.2
# All template n-grams are broadcast. The texts of all well-known licenses total about half this limit.
MAX_TEMPLATE_WORDS = 2_000_000

_WORD_BYTES_PATTERN = re.compile(rb"[a-zA-Z0-9\x80-\xff]+")
_TEMPLATE_COLUMNS = ("template", "label", "template_words", "k", "drift", "needed")


def _explode_ngrams(texts: DataFrame) -> DataFrame:
    """Explode each ``text`` into one row per ``word`` position and n-gram size ``k``, with its ``gram`` and ``hash``."""
    tokenized = with_struct_fields(
        texts,
        struct(
            extract_matches(ascii_lower(text_or_empty()), ALNUM_WORD_PATTERN).alias(
                "words"
            )
        ),
    )
    exploded = tokenized.select("*", posexplode("words").alias("word", "first"))
    ngram_words = [
        col("first"),
        *(get("words", col("word") + offset) for offset in range(1, _NOTICE_GRAM)),
    ]
    ngram_hashes = explode_records(
        {"k": k, "hash": xxhash64(*ngram_words[:k])} for k in (_NAME_GRAM, _NOTICE_GRAM)
    )
    hashed = exploded.select("*", ngram_hashes).where(
        col("word") + col("k") <= array_size("words")
    )
    return hashed.withColumn("gram", F.slice("words", col("word") + 1, col("k"))).drop(
        "text", "words", "first"
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], min_coverage: float
) -> DataFrame:
    word_counts = [
        len(_WORD_BYTES_PATTERN.findall(template.text.encode()))
        for template in templates
    ]
    if (
        min(word_counts, default=_NAME_GRAM) < _NAME_GRAM
        or sum(word_counts) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"templates need {_NAME_GRAM} words each, and at most {MAX_TEMPLATE_WORDS} in all"
        )
    records = [
        (
            (index, *template, word_count, _NAME_GRAM, 0, 1.0)
            if word_count < _MIN_NOTICE_WORDS
            else (
                index,
                *template,
                word_count,
                _NOTICE_GRAM,
                int(word_count * _MAX_DRIFT_RATIO),
                min_coverage,
            )
        )
        for index, (template, word_count) in enumerate(zip(templates, word_counts))
    ]
    schema = "template int, label string, text string, template_words int, own_k int, drift int, needed double"
    ngrams = _explode_ngrams(literal_table(spark, records, schema)).where(
        col("k") == col("own_k")
    )
    return ngrams.select(
        *_TEMPLATE_COLUMNS,
        "hash",
        col("word").alias("place"),
        col("gram").alias("expected"),
    )


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Search each full ``text`` and return one row per template occurrence.

    Each row has the document ``key``, the ``template`` index and its ``label``, the zero-based ``first_word`` and
    ``last_word`` positions, and a ``score``: the fraction of the template's words that matched.
    """
    candidate_matches = _explode_ngrams(
        docs.select(document_key().alias("key"), "text")
    ).join(
        broadcast(_build_template_ngrams(docs.sparkSession, templates, min_coverage)),
        ["hash", "k"],
    )
    verified_positions = collect_set(when(col("gram") == col("expected"), col("place")))
    diagonal = (col("word") - col("place")).alias("diagonal")
    votes = candidate_matches.groupBy("key", *_TEMPLATE_COLUMNS, diagonal).agg(
        verified_positions.alias("places")
    )

    diagonal_window = Window.partitionBy("key", "template").orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(diagonal_window) > col("drift")
    banded = votes.withColumn("apart", is_new_band).withColumn(
        "band", count_if("apart").over(diagonal_window)
    )
    spans = banded.groupBy("key", *_TEMPLATE_COLUMNS, "band").agg(
        F.min(col("diagonal") + array_min("places")).cast("bigint").alias("first_word"),
        F.max(col("diagonal") + array_max("places") + col("k") - 1)
        .cast("bigint")
        .alias("last_word"),
        sort_array(flatten(collect_set("places"))).alias("places"),
    )
    scored = spans.withColumn(
        "score", count_covered_words(col("places"), col("k")) / col("template_words")
    )
    return scored.where(col("score") >= col("needed")).select(
        "key", "first_word", "last_word", "template", "label", "score"
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.7,
    keep_text: bool = False,
) -> DataFrame:
    """Add ``n_words``, ordered ``spans``, their sorted distinct ``labels`` and their highest ``score`` to each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Templates shorter than
    twelve words must match exactly; the rest must reach ``min_coverage``. Overlapping matches are all reported.
    A null or empty text has no words, no spans and a score of 0. Duplicate rows each get the same result, empty
    input returns no rows, and the added columns overwrite existing columns of the same name.

    Texts are never truncated. The ``text`` column is dropped from the result unless ``keep_text`` is set, because
    it would have to be shuffled when the spans are too large to broadcast.
    """
    spans = find_license_spans(docs, templates, min_coverage)
    sorted_spans = sort_array(collect_list(struct(*spans.columns[1:]))).alias("spans")
    key_col = unique_column_name(docs, "key")
    lookup_col = unique_column_name(docs, "found")
    n_words = regexp_count(text_or_empty(), lit(ALNUM_WORD_PATTERN)).cast("bigint")
    keyed_docs = docs.withColumns({key_col: document_key(), "n_words": n_words})
    projected = keyed_docs if keep_text else keyed_docs.drop("text")
    joined = LookupTable(spans.groupBy("key").agg(sorted_spans), "key").attach(
        projected, col(key_col), lookup_col, ["doc_id"]
    )

    def summarize_spans(doc_spans: Column) -> Column:
        return struct(
            doc_spans.alias("spans"),
            sort_array(array_distinct(doc_spans["label"])).alias("labels"),
            coalesce(array_max(doc_spans["score"]), lit(0.0)).alias("score"),
        )

    return with_struct_fields(
        joined, let(coalesce(col(lookup_col)["spans"], array()), summarize_spans)
    ).drop(key_col, lookup_col)
