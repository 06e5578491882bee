"""Two character n-gram language models, for accepted and rejected texts, stored as count tables.

Each model interpolates all context lengths up to its order with Witten-Bell smoothing: frequent contexts with few
distinct continuations get more weight, and unseen contexts back off to shorter ones.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    left,
    lit,
    ln,
    regexp_extract_all,
    right,
    sort_array,
    struct,
    when,
)

from cardscope.llm.tables import LookupTable

_CLASSES = ("accepted", "rejected")
# Control characters used as start padding and as the end-of-text marker.
_START, _END = "\x02", "\x03"
# Fallback probability of each character when the model has no counts.
_UNIFORM_PROBABILITY = 1 / 256


def _explode_char_ngrams(text: Column, order: int) -> Column:
    """Emit one row per character and one for the end marker, each including the preceding ``order`` characters."""
    padded = concat(lit(_START * order), text, lit(_END))
    return explode(regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}})).")))


def _explode_suffixes(order: int) -> Column:
    return explode(
        array(*(right("gram", lit(length + 1)) for length in range(order + 1)))
    )


def _context(suffix: Column) -> Column:
    return left(suffix, F.length(suffix) - 1)


@dataclass(frozen=True)
class MarkovClassifier:
    """A text classifier backed by per-class character n-gram ``counts`` and their per-context totals in ``contexts``."""

    order: int
    counts: LookupTable
    contexts: LookupTable

    @classmethod
    def fit(cls, examples: DataFrame, order: int) -> Self:
        """Count the character n-grams of every ``text``, using the boolean ``rejected`` column as the class label."""
        by_ngram = examples.select(
            _explode_char_ngrams(col("text"), order).alias("gram"), "rejected"
        ).groupBy("gram")
        ngram_counts = by_ngram.agg(
            count_if(~col("rejected")).alias("accepted"),
            count_if("rejected").alias("rejected"),
        )
        by_suffix = ngram_counts.select(
            _explode_suffixes(order).alias("suffix"), *_CLASSES
        ).groupBy("suffix")
        counts = LookupTable(
            by_suffix.agg(*(F.sum(label).alias(label) for label in _CLASSES)), "suffix"
        )
        totals = [F.sum(label).alias(label) for label in _CLASSES]
        distinct_counts = [
            count_if(col(label) > 0).alias(f"{label}_kinds") for label in _CLASSES
        ]
        contexts = counts.rows.groupBy(_context(col("suffix")).alias("context")).agg(
            *totals, *distinct_counts
        )
        return cls(order, counts, LookupTable(contexts, "context"))

    def log_ratios(self, texts: DataFrame) -> DataFrame:
        """Return ln P(text | rejected) - ln P(text | accepted) for each distinct ``key``, averaged over its n-grams."""
        ngrams = texts.select(
            "key", _explode_char_ngrams(col("text"), self.order).alias("gram")
        )
        scored = self._gram_ratios(ngrams.select("gram").distinct()).attach(
            ngrams, col("gram"), "known", ["key"]
        )
        return scored.groupBy("key").agg(avg("known.log_ratio").alias("log_ratio"))

    def _gram_ratios(self, ngrams: DataFrame) -> LookupTable:
        levels = ngrams.withColumn("suffix", _explode_suffixes(self.order))
        levels = self.counts.attach(levels, col("suffix"), "seen", ["gram"])
        levels = self.contexts.attach(
            levels, _context(col("suffix")), "context", ["gram"]
        )
        levels_by_length = sort_array(
            collect_list(struct(F.length("suffix"), "seen", "context"))
        )

        def compute_log_prob(label: str) -> Column:
            def interpolate(lower_order_prob: Column, level: Column) -> Column:
                total = level["context"][label]
                num_distinct = level["context"][f"{label}_kinds"]
                count = coalesce(level["seen"][label], lit(0))
                return when(
                    total > 0,
                    (count + num_distinct * lower_order_prob) / (total + num_distinct),
                ).otherwise(lower_order_prob)

            return ln(aggregate("levels", lit(_UNIFORM_PROBABILITY), interpolate))

        ngram_levels = levels.groupBy("gram").agg(levels_by_length.alias("levels"))
        log_ratio = compute_log_prob("rejected") - compute_log_prob("accepted")
        return LookupTable(
            ngram_levels.select("gram", log_ratio.alias("log_ratio")), "gram"
        )
