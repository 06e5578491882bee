"""Detect and redact credentials using only DataFrame operations.

Broad regexes extract candidates: assigned values, long tokens, passwords in URLs and private key blocks. Most are
checksums, identifiers or placeholders. A random forest trained on labelled findings filters out these false positives
using the candidate's length, character transitions and dictionary coverage, the document's path, and nearby words.
Each row is processed independently, so a scan requires no shuffle.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    left,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    right,
    split,
    struct,
    substr,
    to_json,
    transform,
    when,
    zip_with,
)

from cardscope.llm import secret_vocabulary as vocabulary
from cardscope.llm.columns import (
    let,
    count_matched_chars,
    extract_matches,
    prefix_sums,
    safe_ratio,
    text_or_empty,
    with_struct_fields,
)
from cardscope.llm.forest import Forest
from cardscope.llm.tables import sample_by_key_hash
from cardscope.operators.relational import alias_columns
from cardscope.runtime.scratch import checkpoint

REDACTED = "[REDACTED]"

_CONTEXT_CHARS = 48
_FINDINGS_PER_TASK = 50_000


def _regex_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, sorted(words, key=len, reverse=True)))})"


_KEY_PREFIX = _regex_alternation(vocabulary.KEY_PREFIXES)
_SECRET_NAME = "(?i)" + _regex_alternation(vocabulary.SECRET_NAMES)
_PLACEHOLDER = "(?i)" + _regex_alternation(vocabulary.PLACEHOLDER_WORDS)
_DICTIONARY = "(?i)" + _regex_alternation(
    vocabulary.COMMON_WORDS + vocabulary.SECRET_NAMES + vocabulary.PLACEHOLDER_WORDS
)
# Variables, calls, dotted names and paths reference a secret rather than contain one.
_CODE_OR_PATH = (
    r"^(?:\$[A-Z_]+$|\$?[{<(]|[~.]?/+[a-z]+[/.]|[A-Za-z_.]+(?:[(\[]|\.[a-z_]+$))"
)

_QUOTE = r"""(?:\\?["'`])"""
_ASSIGNMENT_OPERATOR = rf"{_QUOTE}?\s*+[=:]{{1,3}}+>?+"

# The prefix (the ``lead`` field) is the non-secret part of a match that precedes the value.
_URL_USER_PREFIX = r"://[^\s:/@]*+:"
_VALUE_PREFIX = rf"^(?:{_URL_USER_PREFIX}|(?:{_ASSIGNMENT_OPERATOR})?\s*+{_QUOTE}?)"

_KEY_LABEL = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
# The key body ends at the next five dashes, which keeps matching linear in the text length for any key size.
_PRIVATE_KEY = (
    rf"-----BEGIN {_KEY_LABEL}(?:[\w\s+/=:,.()\\]++|-(?!----))++-----END {_KEY_LABEL}"
)
_URL_CREDENTIALS = _URL_USER_PREFIX + r"[^\s/]+(?=@)"

# Exclude assigned URLs and key blocks so that their dedicated patterns can match them in full.
_NO_URL_OR_KEY = r"(?!//|\w{2,16}://|-----BEGIN )"
_QUOTED_VALUE = "|".join(
    rf"{quote}{_NO_URL_OR_KEY}(?:[^{quote}\\\n]++|\\.)++(?={quote})" for quote in "\"'`"
)
# An unquoted value ends at the next whitespace, quote or parameter, and excludes trailing punctuation.
_BARE_CHARACTER = r"""[^\s"'`&;,.:)\]}>\\]"""
_PUNCTUATION = r"[&;,.:)\]}>\\]"
_NEXT_PARAMETER = r"[&;,][\w.-]++=[^=\s]"
_UNQUOTED_VALUE = (
    rf"{_NO_URL_OR_KEY}(?:(?!{_NEXT_PARAMETER}){_PUNCTUATION}*+{_BARE_CHARACTER}++)++"
)

# After a secret name, match a value of any length following any amount of whitespace. A value on a later line must not
# be the name in the next assignment, and a value with no assignment operator must contain a digit.
_AFTER_SECRET_NAME = rf"(?<=(?i:{_regex_alternation(vocabulary.SECRET_NAMES)})s?(?:[\d_.-][\w.-]{{0,24}})?)"
_SPACING = rf"[ \t]*+(?:\s++(?!{_QUOTE}?[\w.-]++{_QUOTE}?[ \t]*+(?::|=[^=\s]|= )))?"
_NAMED_ASSIGNMENT = rf"(?<=\w)(?={_ASSIGNMENT_OPERATOR}){_AFTER_SECRET_NAME}{_ASSIGNMENT_OPERATOR}{_SPACING}(?:{_QUOTED_VALUE}|{_QUOTE}?+{_UNQUOTED_VALUE})"
_SPACE_SEPARATED_VALUE = rf"(?<=\w)(?=[ \t]++[^\s\d=:]*+\d){_AFTER_SECRET_NAME}[ \t]++(?![\w.-]++{_ASSIGNMENT_OPERATOR}[^=])(?:{_QUOTED_VALUE}|{_UNQUOTED_VALUE})"
# After any other name, a value needs at least eight characters and must not be the name in another assignment.
_LONG_RUN = r"""[^\s"'`,;:=&<>(){}\[\]]{8}[^\s"'`,;:=&]*+"""
_GENERIC_ASSIGNMENT = rf"[=:][ \t]*+{_QUOTE}?+(?={_LONG_RUN}(?!{_QUOTE}?[ \t]*+:|[ \t]++=|={_QUOTE}?\w)){_UNQUOTED_VALUE}"
# A standalone token has either a known prefix or both letters and digits. It may contain dots.
_TOKEN = (
    r"(?<![\w+/-])(?=[\w+/.-]{14})"
    rf"(?:(?={_KEY_PREFIX})|(?<![\w+/-]\.)(?=(?:[A-Za-z_+/-]++\.?)*+\d)(?=(?:[\d_+/-]++\.?)*+[A-Za-z]))"
    r"""[\w+/-]++(?:\.[\w+/-]++)*+(?:={1,2}+(?![^\s"'`,;.)\]}])(?!["'`]\w))?"""
)
# Only tokens start with a letter or digit, so the lookahead skips the other patterns at most positions.
_CANDIDATE = rf"(?=\W)(?:{_PRIVATE_KEY}|{_URL_CREDENTIALS}|{_NAMED_ASSIGNMENT}|{_SPACE_SEPARATED_VALUE}|{_GENERIC_ASSIGNMENT})|{_TOKEN}"


def _features(finding: Column) -> Column:
    """Build the feature vector from a struct of ``value``, its ``before`` and ``after`` context, and ``path``."""
    value, before, after, path = (
        text_or_empty(finding[field]) for field in ("value", "before", "after", "path")
    )
    length = F.length(value)
    char_class_runs = regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"))
    identifier = regexp_extract(
        right(before, lit(_CONTEXT_CHARS)), r"([\w.-]*)\W{0,8}$", 1
    )
    context = concat_ws(
        " ", right(before, lit(_CONTEXT_CHARS)), left(after, lit(_CONTEXT_CHARS))
    )
    features = [
        length,
        safe_ratio(char_class_runs - 1, length - 1),
        safe_ratio(count_matched_chars(value, r"(.)(?=\1)"), length - 1),
        safe_ratio(count_matched_chars(value, "[0-9]+"), length),
        safe_ratio(count_matched_chars(value, _DICTIONARY), length),
        value.rlike(rf"(?<!\w){_KEY_PREFIX}"),
        value.contains(" "),
        value.rlike(_CODE_OR_PATH),
        safe_ratio(count_matched_chars(value, _PLACEHOLDER), length),
        path.rlike("(?i)" + _regex_alternation(vocabulary.LOW_RISK_PATHS)),
        path.rlike("(?i)" + _regex_alternation(vocabulary.CONFIG_PATHS)),
        identifier.rlike(_SECRET_NAME),
        identifier.rlike(f"(?i){_regex_alternation(vocabulary.PASSWORD_NAMES)}$"),
        identifier.rlike("(?i)" + _regex_alternation(vocabulary.PUBLIC_NAMES)),
        before.rlike(_URL_USER_PREFIX + "$"),
        before.rlike(_QUOTE + "$"),
        context.rlike(_SECRET_NAME),
        context.rlike(_PLACEHOLDER),
    ]
    return array(*(feature.cast("double") for feature in features))


def fit_secret_forest(
    findings: DataFrame,
    num_trees: int = 24,
    max_depth: int = 12,
    max_findings: int = 1_000_000,
    seed: int = 0,
) -> Forest:
    """Train a random forest on findings with ``before``, ``value``, ``after``, ``path`` and an ``is_secret`` label.

    ``find_secret_candidates`` returns findings to label, and ``secret_examples`` provides starter data. At most
    ``max_findings`` distinct findings are used. Unlabelled rows are ignored; raises ``ValueError`` if no rows remain.
    """
    finding = struct("value", "before", "after", "path")
    labelled_df = findings.select(
        finding.alias("finding"), col("is_secret").alias("label")
    ).dropna()
    sampled_df = sample_by_key_hash(
        labelled_df.withColumn("row", to_json(struct("*"))), "row", max_findings
    )
    if not (row_count := sampled_df.count()):
        raise ValueError("there are no labelled findings to train on")
    # Per-tree row sampling depends on partitioning, so partition and sort by content to make training reproducible.
    sorted_df = sampled_df.repartition(
        -(-row_count // _FINDINGS_PER_TASK), "row"
    ).sortWithinPartitions("row")
    training_df = sorted_df.select(_features(col("finding")).alias("features"), "label")
    return Forest.fit(checkpoint(training_df), num_trees, max_depth, seed)


def _score_candidates(
    text: Column, path: Column, gaps: Column, forest: Forest
) -> Column:
    """Extract and score the candidates in ``text``. ``gaps`` holds the unmatched segments around the matches."""

    def score_matches(matches: Column, end_offsets: Column) -> Column:
        def score_match(match: Column, index: Column) -> Column:
            prefix = regexp_extract(match, _VALUE_PREFIX, 0)
            preceding_text = concat_ws(
                "",
                get(matches, index - 1),
                gaps[index],
                regexp_replace(prefix, r"\s+", " "),
            )
            fields = {
                "start": end_offsets[index] - F.length(match) + F.length(prefix),
                "lead": prefix,
                "before": right(
                    preceding_text, greatest(lit(_CONTEXT_CHARS), F.length(prefix))
                ),
                "value": substr(match, F.length(prefix) + 1),
                "after": left(gaps[index + 1], lit(_CONTEXT_CHARS)),
                "path": path,
            }
            return let(
                struct(*alias_columns(fields)),
                lambda finding: finding.withField(
                    "score", forest.chance(_features(finding))
                ),
            )

        return transform(matches, score_match)

    def locate_and_score(matches: Column) -> Column:
        segment_lengths = transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return let(
            prefix_sums(segment_lengths),
            lambda end_offsets: score_matches(matches, end_offsets),
        )

    return let(
        when(array_size(gaps) > 1, extract_matches(text, _CANDIDATE)).otherwise(
            array()
        ),
        locate_and_score,
    )


def _path(path_col: str | None) -> Column:
    return (col(path_col) if path_col else lit(None)).cast("string")


def _build_scan_column(
    forest: Forest, path_col: str | None, threshold: float
) -> Column:
    def build_result(gaps: Column, candidates: Column) -> Column:
        def redact_segment(gap: Column, candidate: Column) -> Column:
            value = when(candidate["score"] >= threshold, REDACTED).otherwise(
                candidate["value"]
            )
            return concat_ws("", gap, candidate["lead"], value)

        def to_span(secret: Column) -> Column:
            fields = {
                "start": secret["start"],
                "length": F.length(secret["value"]),
                "score": secret["score"],
            }
            return struct(*alias_columns(fields))

        secrets = F.filter(
            candidates, lambda candidate: candidate["score"] >= threshold
        )
        columns = {
            "text": when(
                col("text").isNotNull(),
                array_join(zip_with(gaps, candidates, redact_segment), ""),
            ),
            "n_candidates": array_size(candidates).cast("bigint"),
            "n_secrets": array_size(secrets).cast("bigint"),
            "secrets": transform(secrets, to_span),
        }
        return struct(*alias_columns(columns))

    def scan_text(gaps: Column) -> Column:
        return let(
            _score_candidates(text_or_empty(), _path(path_col), gaps, forest),
            lambda candidates: build_result(gaps, candidates),
        )

    return let(split(text_or_empty(), _CANDIDATE), scan_text)


def scan_secrets(
    docs: DataFrame,
    forest: Forest,
    path_col: str | None = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Replace secrets in ``text`` with ``[REDACTED]`` and add columns describing the findings.

    A candidate is a secret if its score is at least ``threshold``. ``path_col`` names the optional document path
    column. The added columns overwrite any of the same name: ``n_candidates``, ``n_secrets``, and ``secrets``, an
    array of ``start`` (zero-based), ``length`` and ``score``. Spans are measured in characters of the original text.
    Null and empty texts are unchanged and have no candidates, and a null path is treated as unknown. Duplicate rows
    get identical results, and empty input gives empty output. There is no length limit on texts or values. When
    candidates overlap, the leftmost match is used.
    """
    return with_struct_fields(docs, _build_scan_column(forest, path_col, threshold))


def redact_secrets(
    docs: DataFrame,
    forest: Forest,
    path_col: str | None = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Redact ``text`` as ``scan_secrets`` does, without adding or changing other columns."""
    return with_struct_fields(
        docs,
        struct(_build_scan_column(forest, path_col, threshold)["text"].alias("text")),
    )


def find_secret_candidates(
    docs: DataFrame, forest: Forest, path_col: str | None = "source"
) -> DataFrame:
    """Return one row per candidate with its unredacted value and score, for review and labelling as training data."""
    text = text_or_empty()
    candidates = let(
        split(text, _CANDIDATE),
        lambda gaps: _score_candidates(text, _path(path_col), gaps, forest),
    )
    return docs.select("doc_id", inline(candidates)).drop("lead")
