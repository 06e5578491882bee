"""Allow or block URLs using explicit rules, falling back to a classifier when no rule matches.

One character-level model is fitted to accepted URLs and one to rejected URLs. A URL's score is the difference of its
per-character log-likelihoods, calibrated on held-out examples into the probability that it should be blocked.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    lit,
    md5,
    pmod,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    when,
    xxhash64,
)

from cardscope.functions.arithmetic import constant_array
from cardscope.llm.calibration import PlattCalibrator
from cardscope.llm.columns import ascii_lower, let, text_or_empty, unique_column_name
from cardscope.llm.markov import MarkovClassifier
from cardscope.llm.tables import LookupTable
from cardscope.runtime.scratch import materialize

# Hold out one in this many hosts from training, so that scores are calibrated on hosts the models have not seen.
_CALIBRATION_SPLIT_DIVISOR = 5


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def url_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    return ascii_lower(regexp_extract(text_or_empty(url), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(text_or_empty(url), "://[^/?#]*([^?#]*)", 1)


def _best_matching_rule(url: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule. Ties go to the longer host, then to ``block``."""
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    rule_array = constant_array(
        [rule._asdict() for rule in sorted_rules],
        "struct<verdict string, host string, path string>",
    )

    def find_first_match(url_parts: Column) -> Column:
        def matches(rule: Column) -> Column:
            return url_parts[0].endswith(concat(lit("."), rule["host"])) & url_parts[
                1
            ].startswith(rule["path"])

        return get(F.filter(rule_array, matches), 0)

    return let(array(concat(lit("."), url_host(url)), url_path(url)), find_first_match)


def _normalize_url(url: Column) -> Column:
    """Normalize a URL for the models: strip the scheme, lowercase ASCII letters and replace every digit with 0."""
    return translate(
        ascii_lower(regexp_replace(text_or_empty(url), r"^\w+://", "")),
        "123456789",
        "0" * 9,
    )


def _key(url: Column) -> Column:
    return md5(_normalize_url(url))


@dataclass(frozen=True)
class UrlModel:
    models: MarkovClassifier
    calibration: PlattCalibrator

    @classmethod
    def fit(cls, examples: DataFrame, order: int = 4) -> Self:
        """Fit on all distinct pairs of ``url`` and the boolean ``rejected``. Pairs with a null are ignored."""
        deduplicated = examples.select("url", "rejected").dropna().distinct()
        normalized = materialize(
            deduplicated.withColumn("text", _normalize_url(col("url")))
        )
        is_held_out = (
            pmod(xxhash64(url_host(col("url"))), lit(_CALIBRATION_SPLIT_DIVISOR)) == 0
        )
        classifier = MarkovClassifier.fit(normalized.where(~is_held_out), order)
        key = struct(md5("url").alias("url"), "rejected").alias("key")
        held_out = normalized.where(is_held_out).select(key, "text")
        return cls(
            classifier,
            PlattCalibrator.fit(
                classifier.log_ratios(held_out), col("log_ratio"), col("key.rejected")
            ),
        )


def label_urls_by_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Label the URLs that match a rule, producing training examples for ``UrlModel.fit``."""
    is_rejected = _best_matching_rule(col("url"), rules)["verdict"] == "block"
    return pages.select("url", is_rejected.alias("rejected")).dropna()


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``verdict``, ``host``, ``path``, ``rule``, ``log_ratio`` and ``block_chance`` columns for each ``url``.

    The longest matching rule applies. If none matches, ``rule`` is null and the URL is blocked if its probability exceeds
    ``threshold``, so a model fitted on no examples blocks nothing. A null URL, or one without ``://``, has an empty host
    and path and falls back to the model. Duplicate rows get the same verdict, empty input gives empty output, and
    existing columns with the same names are overwritten. URLs are scored in full, without truncation.
    """
    url = col("url")
    distinct_urls = materialize(
        pages.select(
            _key(url).alias("key"), _normalize_url(url).alias("text")
        ).distinct()
    )
    lookup_column = unique_column_name(pages, "found")
    scored = LookupTable(model.models.log_ratios(distinct_urls), "key").attach(
        pages, _key(url), lookup_column, ["page_id"]
    )
    rule = _best_matching_rule(url, rules)
    block_probability = model.calibration.chance(col(lookup_column)["log_ratio"])
    columns = {
        "host": url_host(url),
        "path": url_path(url),
        "rule": concat(rule["host"], rule["path"]),
        "verdict": coalesce(
            rule["verdict"],
            when(block_probability > threshold, "block").otherwise("allow"),
        ),
        "log_ratio": col(lookup_column)["log_ratio"],
        "block_chance": block_probability,
    }
    return scored.withColumns(columns).drop(lookup_column)
