"""Synthetic texts and DataFrame helpers for testing the corpus operators."""

import contextlib
import io
import random
import re
import string

import numpy as np

from cardscope.operators.bounded import create_local_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = "ba ke li mo nu ra se ti vo wa en ar".split()
_STOP_WORDS = "the of and to in a is that".split()
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with operators' output or intermediate columns, in mixed case, plus one that needs quoting.
CONFLICTING_COLUMNS = """
score Kept n_words spans labels key row record found lookup_key words hashes fingerprint features host verdict
failed_rules secrets own_hits mark count start a.b
""".split()


def words(seed, num_words):
    rng = random.Random(seed)
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    ]


def make_prose(seed, num_words=80):
    """Generate synthetic text with ten words per sentence and three sentences per line."""
    tokens = words(seed, num_words)
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r ",
    "One",
    "two Words",
    "ÉCOLE Straße İstanbul ΟΔΟΣ 漢字 🙂 no break é it's <|endoftext|> a\x00b\x0bc\x1fd",
    "x" * 20_000,
    "again " * 3_000,
    make_prose("long", 40_000),
)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(_TO_LOWER)


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [
        (row[0], row[1], None, row[2] if len(row) > 2 else None, len(row[1] or ""))
        for row in rows
    ]
    return create_local_table(spark, records, DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def collect_by_id(df, id_col="doc_id"):
    return {row[id_col]: row for row in df.collect()}


def unpack_token_ids(token_ids):
    return np.frombuffer(token_ids, "<u4").tolist()


def shuffled_columns(df):
    """Return the names of all columns that pass through a shuffle exchange in the physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan.getvalue()
    )
    return set(re.findall(r"(\w+)#\d+", " ".join(exchange_inputs)))
