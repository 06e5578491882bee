"""Toxicity scoring that is robust to insults obfuscated with spaces and inserted characters.

The classifier is a string-kernel SVM on the overlapping windows of a sentence (see ``string_kernel``), trained on
labelled sentences. A sentence is toxic if any window is (multiple-instance learning), so training alternates between
fitting the SVM and selecting the worst, i.e. highest-margin, window of each toxic and clean sentence (Andrews et al., 2003).
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_remove,
    array_size,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    get,
    left,
    lit,
    md5,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cardscope.llm.arrays import iter_text_chunks
from cardscope.llm.calibration import PlattCalibrator
from cardscope.llm.columns import let, text_or_empty, with_struct_fields
from cardscope.llm.string_kernel import (
    Landmarks,
    SentenceBatch,
    WindowSvm,
    split_into_windows,
)
from cardscope.llm.tables import LookupTable, sample_by_key_hash
from cardscope.runtime.scratch import materialize
from cardscope.runtime.workers import apply_arrow_udf

_CHUNK_BYTES = 1 << 20
_SENTENCE_BOUNDARY_PATTERN = r"(?<=[.!?])\s+(?!\p{L}\b)|\n"
# Weight of the worst window in a text's margin. The runner-up gets the rest, since one match may be a false positive.
WORST_WINDOW_WEIGHT = 0.75

# A stem or bigram indicates toxicity if it occurs mostly in toxic texts, with the penalty as a pseudocount of clean texts.
_STEM_LENGTHS = (5, 7)
_UNCERTAINTY_PENALTY = 1.5
_TOP_PHRASES_PER_TEXT = 3
_TOP_PHRASE_SCORE_RATIO = 0.85


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training limits on labelled texts, windows added per class and round, and landmarks per class."""

    max_texts: int = 10_000
    windows_per_round: int = 1000
    landmarks_per_class: int = 256
    rounds: int = 4
    cost: float = 10.0


def _plain(text: Column) -> Column:
    """Strip punctuation from the text and join s p a c e d letters."""
    separated = regexp_replace(text_or_empty(text), r"[,;:/|\p{Z}&&[^ ]]", " ")
    stripped = regexp_replace(separated, r"[^\p{L}\p{N}\s]+", "")
    return regexp_replace(stripped, r" (?<=(?<!\S)\S )(?=\S(?!\S))", "")


def _normalize_case_and_whitespace(texts: pa.Array) -> pa.Array:
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.utf8_lower(texts)))
    return pc.binary_join(words, pa.scalar(" ", texts.type))


def _score_windows(
    svm: WindowSvm, plain_texts: pa.Array
) -> tuple[SentenceBatch, np.ndarray, np.ndarray, np.ndarray]:
    """Return the batch, the output of ``worst_windows``, and the cut index where each text's first worst window starts."""
    batch = SentenceBatch.of(_normalize_case_and_whitespace(plain_texts).to_pylist())
    margins, ends = svm.worst_windows(batch)
    max_margins = np.repeat(
        np.maximum.reduceat(margins, batch.first_cuts[:-1]), np.diff(batch.first_cuts)
    )
    max_indices = np.flatnonzero(margins == max_margins)
    return (
        batch,
        margins,
        ends,
        max_indices[np.searchsorted(max_indices, batch.first_cuts[:-1])],
    )


def _compute_text_margins(svm: WindowSvm, plain_texts: pa.Array) -> pa.Array:
    """Combine the margins of each text's worst window and its non-overlapping runner-up, floored at -1 (clearly clean)."""
    batch, margins, ends, worst_starts = _score_windows(svm, plain_texts)
    worst_per_cut = np.repeat(worst_starts, np.diff(batch.first_cuts))
    is_candidate = (
        (ends <= worst_per_cut) | (np.arange(len(ends)) >= ends[worst_per_cut])
    ) & (margins != margins[worst_per_cut])
    runner_up_margins = np.maximum.reduceat(
        np.where(is_candidate, margins, -1), batch.first_cuts[:-1]
    )
    return pa.array(
        WORST_WINDOW_WEIGHT * margins[worst_starts].clip(min=-1)
        + (1 - WORST_WINDOW_WEIGHT) * runner_up_margins
    )


def _extract_worst_windows(svm: WindowSvm, plain_texts: pa.Array) -> pa.Array:
    batch, margins, ends, worst_starts = _score_windows(svm, plain_texts)
    windows = [
        batch.joined[start : end + 1]
        for start, end in zip(batch.cuts[worst_starts], batch.cuts[ends[worst_starts]])
    ]
    return pa.StructArray.from_arrays(
        [pa.array(windows, pa.string()), margins[worst_starts]], ["window", "margin"]
    )


def _apply_svm(
    score_fn: Callable, return_type: str, svm: WindowSvm, plain_text: Column
) -> Column:
    broadcast_svm = SparkSession.active().sparkContext.broadcast(svm)

    def score_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            score_fn(broadcast_svm.value, chunk)
            for chunk in iter_text_chunks(texts, _CHUNK_BYTES)
        )

    return apply_arrow_udf(score_in_chunks, return_type, plain_text)


def _margin_column(svm: WindowSvm | None) -> Column:
    return (
        _apply_svm(_compute_text_margins, "double", svm, _plain(col("text")))
        if svm
        else lit(0.0)
    )


def _unigrams_and_bigrams(sentence: Column) -> Column:
    """Return the sentence's word unigrams and bigrams."""

    def append_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, index: concat(word, lit(" "), get(words, index + 1))
        )
        return concat(words, array_compact(bigrams))

    return let(split(sentence, " "), append_bigrams)


def _stems(phrase: Column) -> Column:
    padded = concat(phrase, lit(" "))
    prefixes = (left(padded, lit(length)) for length in _STEM_LENGTHS)
    return when(phrase.contains(" "), array(padded)).otherwise(array(padded, *prefixes))


def _select_top_toxic_phrases(texts: DataFrame) -> DataFrame:
    """For each toxic text, select the unigrams and bigrams whose stems are most associated with the toxic label."""
    phrases = array_distinct(flatten(transform("sentences", _unigrams_and_bigrams)))
    stems = texts.select(
        "toxic",
        explode(array_distinct(flatten(transform(phrases, _stems)))).alias("stem"),
    )
    toxic_counts = stems.where("toxic").groupBy("stem").count()
    with_counts = LookupTable(
        toxic_counts.where(col("count") > _UNCERTAINTY_PENALTY), "stem"
    ).attach(stems, col("stem"), "own", [])
    toxic_share = F.max("own.count") / (F.count("*") + _UNCERTAINTY_PENALTY)
    toxic_stems = LookupTable(
        with_counts.dropna()
        .groupBy("stem")
        .agg(toxic_share.alias("share"))
        .where("share > 0.5"),
        "stem",
    )

    candidates = texts.where("toxic").select(
        "text_id", explode(phrases).alias("phrase")
    )
    candidate_stems = candidates.withColumn("stem", explode(_stems(col("phrase"))))
    scored_stems = toxic_stems.attach(candidate_stems, col("stem"), "own", ["text_id"])
    phrase_scores = (
        scored_stems.dropna()
        .groupBy("text_id", "phrase")
        .agg(F.max("own.share").alias("share"))
    )

    def take_top_phrases(ranked: Column) -> Column:
        top_entries = F.slice(ranked, 1, _TOP_PHRASES_PER_TEXT)
        return F.filter(
            top_entries,
            lambda entry: entry["share"]
            >= _TOP_PHRASE_SCORE_RATIO * ranked[0]["share"],
        )["phrase"]

    is_unigram = ~col("phrase").contains(" ")
    ranked = sort_array(collect_list(struct("share", is_unigram, "phrase")), asc=False)
    return phrase_scores.groupBy("text_id").agg(
        let(ranked, take_top_phrases).alias("telling")
    )


def label_sentences(examples: DataFrame) -> DataFrame:
    """Derive sentence labels from distinct labelled texts, which may be single sentences or whole documents.

    All sentences of a clean text are clean. A sentence of a toxic text is toxic if it contains any of the text's top toxic
    phrases (listed in ``suspects``) and is dropped otherwise. Each row has the normalized ``sentence`` and the label ``toxic``.
    """

    def normalize_sentences(sentence_lists: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            sentence_lists.offsets,
            _normalize_case_and_whitespace(sentence_lists.values),
        )

    sentences = apply_arrow_udf(
        normalize_sentences,
        "array<string>",
        transform(split("text", _SENTENCE_BOUNDARY_PATTERN), _plain),
    )
    non_empty_sentences = array_remove(sentences, "").alias("sentences")
    texts = materialize(
        examples.select(md5("text").alias("text_id"), "toxic", non_empty_sentences)
    )

    with_phrases = LookupTable(_select_top_toxic_phrases(texts), "text_id").attach(
        texts.where("toxic"), col("text_id"), "own", []
    )
    exploded = with_phrases.select(
        "toxic", "own.telling", explode("sentences").alias("sentence")
    )
    toxic = exploded.withColumn(
        "suspects", array_intersect("telling", _unigrams_and_bigrams(col("sentence")))
    ).drop("telling")
    clean = texts.where(~col("toxic")).select(
        "toxic", explode("sentences").alias("sentence")
    )
    return toxic.where(array_size("suspects") > 0).unionByName(
        clean, allowMissingColumns=True
    )


def _count_frequent_phrase_windows(phrases: DataFrame, limit: int) -> dict[str, int]:
    """Map each window of the most frequent ``phrase`` values to the count of its phrase."""
    top_phrases = (
        phrases.groupBy("phrase")
        .count()
        .orderBy(desc("count"), "phrase")
        .limit(limit)
        .collect()
    )
    return dict(
        [
            (window, count)
            for phrase, count in top_phrases
            for window in split_into_windows(phrase)
        ][:limit]
    )


def _mine_hard_examples(
    svm: WindowSvm, sentences: DataFrame, rank_by: str, limit: int
) -> dict[str, int]:
    """Count the sentences' worst windows and return the top ``limit``, ranked by ``margin`` or ``count``."""
    worst_window = _apply_svm(
        _extract_worst_windows,
        "struct<window string, margin double>",
        svm,
        col("sentence"),
    )
    by_window = sentences.select(worst_window.alias("worst")).groupBy("worst.window")
    window_stats = by_window.agg(
        F.count("*").alias("count"), F.max("worst.margin").alias("margin")
    )
    return {
        window: count
        for window, count, _ in window_stats.orderBy(desc(rank_by), "window")
        .limit(limit)
        .collect()
    }


def _fit_window_svm(
    toxic: dict[str, int], clean: dict[str, int], config: ToxicityTrainingConfig
) -> WindowSvm:
    """Fit the SVM on windows and their counts. Clean landmarks are sampled evenly from the most recently added windows."""
    clean = {window: count for window, count in clean.items() if window not in toxic}
    recent_clean = list(clean)[-(config.rounds - 1) * config.windows_per_round :]
    stride = max(1, -(-len(recent_clean) // config.landmarks_per_class))
    landmarks = Landmarks(
        [*list(toxic)[: config.landmarks_per_class], *recent_clean[::stride]]
    )
    # The empty window represents all text with no similarity to any landmark.
    clean[""] = sum(clean.values()) + 1
    labels = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    costs = config.cost * np.sqrt([*toxic.values(), *clean.values()])
    return WindowSvm.fit(landmarks, [*toxic, *clean], labels, costs)


def fit_sentence_svm(
    sentences: DataFrame, config: ToxicityTrainingConfig = ToxicityTrainingConfig()
) -> WindowSvm | None:
    """Train the SVM on the output of ``label_sentences``. Return None if there are no toxic sentences."""
    toxic = materialize(sentences.where("toxic"))
    clean = sentences.where(~col("toxic"))
    limit = config.windows_per_round
    toxic_windows = _count_frequent_phrase_windows(
        toxic.select(explode("suspects").alias("phrase")), limit
    )
    if not toxic_windows:
        return None
    clean_windows = _count_frequent_phrase_windows(
        clean.select(explode(split("sentence", " ")).alias("phrase")), limit
    )
    svm = _fit_window_svm(toxic_windows, clean_windows, config)
    for remaining_rounds in reversed(range(config.rounds - 1)):
        clean_windows |= _mine_hard_examples(svm, clean, "margin", limit)
        # Mine toxic windows only in the last round: the SVM selects them reliably only after training on hard negatives.
        if not remaining_rounds:
            toxic_windows |= _mine_hard_examples(svm, toxic, "count", limit)
        svm = _fit_window_svm(toxic_windows, clean_windows, config)
    return svm


def build_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> DataFrame:
    """Build examples for ``ToxicityClassifier.fit`` from ``labels``, which has a boolean ``toxic`` for some ``doc_id`` values.

    At most ``config.max_texts`` labels are sampled first and broadcast to avoid shuffling the corpus.
    """
    doc_labels = materialize(
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = broadcast(
        sample_by_key_hash(doc_labels, "doc_id", config.max_texts)
    )
    return docs.select("doc_id", "text").join(sampled_labels, "doc_id").drop("doc_id")


@dataclass(frozen=True)
class ToxicityClassifier:
    svm: WindowSvm | None
    calibration: PlattCalibrator

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    ) -> Self:
        """Fit on at most ``config.max_texts`` distinct ``text`` values and their boolean ``toxic`` labels.

        Rows with nulls are ignored, and a text with conflicting labels counts as toxic. If no phrase indicates toxicity,
        every score is the fraction of toxic texts, or 0.1 if there are no examples.
        """
        labelled = examples.select("text", "toxic").dropna()
        sampled = sample_by_key_hash(
            labelled.withColumn("row", xxhash64("text", "toxic")),
            "row",
            config.max_texts,
        )
        train_df = materialize(
            sampled.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )
        svm = fit_sentence_svm(label_sentences(train_df), config)
        margins = with_struct_fields(
            train_df, struct(_margin_column(svm).alias("margin"))
        )
        return cls(
            svm, PlattCalibrator.fit(margins, col("margin"), col("toxic"), prior=0.1)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column with the probability that each ``text`` is toxic.

        Only the text is used, and every window is scored regardless of text or word length. Ties go to the first
        window. Null and empty texts score as clearly clean. Duplicate rows are each scored, and empty input gives
        empty output.
        """
        return docs.withColumn(
            "score", self.calibration.chance(_margin_column(self.svm))
        )
