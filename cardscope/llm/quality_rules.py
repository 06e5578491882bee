"""Document quality rules and host-level filtering based on rule failure rates.

Each host's failure rate is shrunk towards the mean host rate using a beta prior fitted to all hosts. This keeps one
bad page from rejecting a small site, while a mostly low-quality site is dropped entirely, including passing pages.
Implemented with DataFrame expressions only.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    length,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    var_samp,
    when,
    xxhash64,
)

from cardscope.llm.columns import (
    WHITESPACE_WORD_PATTERN,
    let,
    count_matched_chars,
    extract_matches,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
    count_covered_words,
    get_ngram_words,
)
from cardscope.llm.tables import LookupTable
from cardscope.runtime.scratch import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]+"

_WINDOW_WORDS = 5
# Lower and upper bounds on the prior's strength, as a pseudo-count of documents.
_PRIOR_DOCUMENTS = (2.0, 100.0)


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds that documents and hosts must meet to pass the quality filter."""

    min_words: int = 10
    max_repeated_words_percent: int = 20
    max_symbols_per_word: float = 0.2
    max_duplicate_line_share: float = 0.5
    max_capital_share: float = 0.4
    max_mean_word_length: float = 20.0
    max_host_failure_rate: float = 0.5


class BetaPrior(NamedTuple):
    """Beta prior on host failure rates, with mean ``rate`` and pseudo-count ``documents``."""

    rate: float
    documents: float


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once."""
    num_ngrams = array_size(words) - _WINDOW_WORDS + 1
    starts = sequence(lit(0), num_ngrams - 1)

    def get_ngram(start: Column) -> list[Column]:
        return get_ngram_words(words, start, _WINDOW_WORDS)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, i - 1)["words"], get(sorted_ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    # Fast path: most texts have no repeated n-grams, so skip the sort when all n-gram hashes are distinct.
    all_distinct = (
        array_size(array_distinct(transform(starts, lambda i: xxhash64(*get_ngram(i)))))
        == num_ngrams
    )
    ngrams = transform(
        starts,
        lambda i: struct(
            concat_ws(" ", *get_ngram(i)).alias("words"), i.alias("start")
        ),
    )
    exact_count = let(
        let(sort_array(ngrams), find_duplicate_starts),
        lambda dup_starts: count_covered_words(dup_starts, lit(_WINDOW_WORDS)),
    )
    return when(num_ngrams < 2, 0).when(all_distinct, 0).otherwise(exact_count)


def _compute_quality_signals(text: Column) -> Column:
    def build_signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": array_size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_matched_chars(text, SYMBOL_PATTERN),
            "n_capitals": count_matched_chars(text, r"\p{Lu}+"),
            "n_lines": array_size(lines),
            "n_dup_lines": array_size(lines) - array_size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(WHITESPACE_WORD_PATTERN)
    )
    return let(
        extract_matches(text, WHITESPACE_WORD_PATTERN),
        lambda words: let(non_blank_lines, lambda lines: build_signals(words, lines)),
    )


def apply_rules(
    docs: DataFrame, thresholds: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Add quality signals for each row's ``text`` and a ``failed_rules`` array of rule names.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_lines`` counts non-blank lines,
    ``n_dup_lines`` counts those that duplicate an earlier line, and ``n_repeat_words`` counts words covered by repeated
    5-grams. ``base_failed`` flags texts that are too short or too repetitive, including null and empty texts, whose
    counts are all 0. Texts are never truncated, and there is no maximum length rule. Existing columns with the same
    names are overwritten.
    """
    num_words = col("n_words")
    num_chars = col("word_chars")
    rules = {
        "too_short": num_words < thresholds.min_words,
        "repeated_words": 100 * col("n_repeat_words")
        > thresholds.max_repeated_words_percent * num_words,
        "symbols": col("n_symbols") > thresholds.max_symbols_per_word * num_words,
        "duplicate_lines": col("n_dup_lines")
        > thresholds.max_duplicate_line_share * col("n_lines"),
        "capitals": col("n_capitals") > thresholds.max_capital_share * num_chars,
        "long_words": num_chars > thresholds.max_mean_word_length * num_words,
    }
    return with_struct_fields(
        docs, _compute_quality_signals(text_or_empty())
    ).withColumns(
        {
            "base_failed": rules["too_short"] | rules["repeated_words"],
            "failed_rules": array_compact(
                array(*(when(failed, name) for name, failed in rules.items()))
            ),
        }
    )


def fit_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host ``failures`` and ``documents`` counts using the method of moments.

    Hosts are weighted equally so that a very large host cannot dominate. The less their rates vary beyond sampling
    noise, the stronger the prior.
    """
    rates = col("failures") / col("documents")
    mean, variance, mean_inv_size = host_stats.agg(
        avg(rates), var_samp(rates), avg(1 / col("documents"))
    ).first()
    min_strength, max_strength = _PRIOR_DOCUMENTS
    if not variance or mean_inv_size == 1:
        return BetaPrior(mean or 0.0, max_strength)
    correlation = (variance / (mean * (1 - mean)) - mean_inv_size) / (1 - mean_inv_size)
    return BetaPrior(
        mean, max(min_strength, 1 / max(correlation, 1 / (1 + max_strength)) - 1)
    )


def compute_host_verdicts(
    rule_results: DataFrame,
    host_column: str = "source",
    thresholds: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Aggregate ``apply_rules`` output into counts, a smoothed failure rate and a verdict per non-null host."""
    host_docs = rule_results.select(
        col(host_column).alias("host"), "failed_rules"
    ).where(col("host").isNotNull())
    failures = count_if(array_size("failed_rules") > 0)
    host_stats = materialize(
        host_docs.groupBy("host").agg(
            count("*").alias("documents"), failures.alias("failures")
        )
    )
    prior = fit_prior(host_stats)
    smoothed_rate = (col("failures") + prior.rate * prior.documents) / (
        col("documents") + prior.documents
    )
    return host_stats.withColumns(
        {
            "failure_rate": smoothed_rate,
            "rejected": smoothed_rate > thresholds.max_host_failure_rate,
        }
    )


def with_host_verdicts(
    rule_results: DataFrame,
    host_column: str = "source",
    thresholds: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Add ``host_failure_rate``, ``host_rejected`` and ``kept`` to the output of ``apply_rules``.

    A document is kept if it passes every rule and its host is not rejected; a rate equal to the threshold passes.
    Documents with a null host get a null rate and are evaluated on the document rules only. Duplicate rows are counted
    separately, and empty input gives empty output. The input is materialized because it is read twice, so drop the
    text column first if it is not needed.
    """
    materialized_df = materialize(rule_results)
    verdict_column = unique_column_name(materialized_df, "verdict")
    joined_df = LookupTable(
        compute_host_verdicts(materialized_df, host_column, thresholds), "host"
    ).attach(materialized_df, col(host_column), verdict_column, ["doc_id"])
    is_rejected = coalesce(col(verdict_column)["rejected"], lit(False))
    return joined_df.withColumns(
        {
            "host_failure_rate": col(verdict_column)["failure_rate"],
            "host_rejected": is_rejected,
            "kept": (array_size("failed_rules") == 0) & ~is_rejected,
        }
    ).drop(verdict_column)


def drop_rejected(
    docs: DataFrame,
    host_column: str = "source",
    thresholds: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Return the documents that ``with_host_verdicts`` would mark as kept, with their columns unchanged.

    Documents that fail a rule are discarded without a shuffle: only their host and failed rules are materialized
    alongside the passing rows. As a result, only the list of rejected hosts has to be joined back.
    """
    rule_results = apply_rules(
        docs.select(struct("*").alias("row"), "text", col(host_column).alias("host")),
        thresholds,
    )
    passing_row = when(array_size("failed_rules") == 0, col("row"))
    materialized_df = materialize(
        rule_results.select("host", "failed_rules", passing_row.alias("row"))
    )
    rejected_hosts = LookupTable(
        compute_host_verdicts(materialized_df, "host", thresholds)
        .where("rejected")
        .select("host"),
        "host",
    )
    return rejected_hosts.remove_from(
        materialized_df.dropna(subset="row").select("row.*"),
        col(host_column),
        ["doc_id"],
    )
