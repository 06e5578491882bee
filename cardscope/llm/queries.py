"""Queries that run each corpus operator with its production settings on the tables in an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    col,
    crc32,
    format_string,
    sha2,
    sort_array,
)

from cardscope.llm.bpe import round_trip
from cardscope.llm.decontamination import find_contamination
from cardscope.llm.lexical_search import search_documents
from cardscope.llm.license_scan import scan_licenses
from cardscope.llm.license_templates import BASE_PHRASES
from cardscope.llm.packing import pack_documents, explode_sequence_pieces
from cardscope.llm.quality_classifier import QualityClassifier
from cardscope.llm.quality_rules import apply_rules, with_host_verdicts
from cardscope.llm.secret_examples import generate_synthetic_findings
from cardscope.llm.secret_scan import fit_secret_forest, scan_secrets
from cardscope.llm.simhash import cluster_near_duplicates
from cardscope.llm.token_files import read_token_files, write_token_files
from cardscope.llm.tokens import tokenizer_path
from cardscope.llm.toxicity import ToxicityClassifier, build_training_examples
from cardscope.llm.url_filter import UrlModel, UrlRule, filter_urls, label_urls_by_rules
from cardscope.runtime.scratch import materialize, new_scratch_path
from cardscope.sources.tables import read_with_inferred_schema

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
TOXICITY_THRESHOLD = 0.3

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_inferred_schema(spark, data_dir, "documents")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and ``kept`` flag, from a model trained only on heuristic labels."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return QualityClassifier.fit(docs).score(docs).select("doc_id", "score", "kept")


def token_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to range-coded token files, then read back their offsets, token counts and checksums."""
    token_dir = output_dir or new_scratch_path(spark, "tokens")
    write_token_files(
        _read_documents(spark, data_dir),
        token_dir,
        tokenizer_path(TOKENIZER),
        END_OF_DOCUMENT_ID,
    )
    tokenized_docs = read_token_files(spark, token_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(_read_documents(spark, data_dir))
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def redacted_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's redacted text and the locations of the detected secrets."""
    scan_results = scan_secrets(
        _read_documents(spark, data_dir),
        fit_secret_forest(generate_synthetic_findings(spark)),
    )
    return scan_results.select("doc_id", "n_candidates", "n_secrets", "secrets", "text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL. Models trained on the rule-labelled URLs classify the rest."""
    pages = read_with_inferred_schema(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(
        pages, URL_RULES, UrlModel.fit(label_urls_by_rules(pages, URL_RULES))
    ).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out a quarter of the labels for evaluation."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    labels = (
        read_with_inferred_schema(spark, data_dir, "labels")
        .where(~is_held_out)
        .withColumn("toxic", col("toxic") == 1)
    )
    classifier = ToxicityClassifier.fit(
        materialize(build_training_examples(docs, labels))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return classifier.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, failed rules, host failure rate and ``kept`` flag."""
    rule_results = apply_rules(
        _read_documents(spark, data_dir).select("doc_id", "source", "text")
    ).drop("text")
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    reason_columns = (
        array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
    )
    return with_host_verdicts(rule_results).select(
        "doc_id", *count_columns, "base_failed", "kept", *reason_columns
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping the benchmark and a digest of the matched item ids."""
    contamination = find_contamination(
        _read_documents(spark, data_dir),
        read_with_inferred_schema(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, with match positions for the three common families."""
    scan_results = scan_licenses(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    base_spans = F.filter("spans", lambda span: span["template"] < len(BASE_PHRASES))
    return scan_results.select(
        "doc_id",
        "n_words",
        array_size(base_spans).cast("bigint").alias("n_base"),
        array_min(base_spans["first_word"]).alias("first_word"),
        array_max(base_spans["first_word"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_spans["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 4,096 tokens and return the placement of each document piece."""
    pieces = explode_sequence_pieces(
        pack_documents(
            _read_documents(spark, data_dir),
            tokenizer_path(TOKENIZER),
            END_OF_DOCUMENT_ID,
        )
    )
    placement_columns = (
        "doc_tokens",
        "sequence_id",
        "offset",
        "context_size",
        "step_group",
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        *placement_columns
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    decoded_docs = round_trip(
        _read_documents(spark, data_dir).select("doc_id", "text"),
        tokenizer_path(TOKENIZER),
    )
    return decoded_docs.select(
        "doc_id",
        array_size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def best_matching_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    return search_documents(
        _read_documents(spark, data_dir),
        read_with_inferred_schema(spark, data_dir, "benchmark"),
    )
