"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input directory. Its result is checkpointed
as Parquet under ``spark.checkpoint.dir``, so losing an executor only requires rerunning its active tasks.
Each checkpoint is deleted once the next is written, so a run leaves no unredacted copy of the corpus.

No stage truncates text, regardless of length. All stages except the last preserve their input columns, whatever
their names; the last uses only ``doc_id`` and ``text``. Each stage documents how it handles nulls, empty strings,
ties and duplicate rows. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from cardscope.llm.columns import unique_column_name
from cardscope.llm.decontamination import drop_contaminated
from cardscope.llm.packing import pack_documents, explode_sequence_pieces
from cardscope.llm.quality_rules import drop_rejected
from cardscope.llm.queries import END_OF_DOCUMENT_ID, TOKENIZER
from cardscope.llm.secret_examples import generate_synthetic_findings
from cardscope.llm.secret_scan import fit_secret_forest, redact_secrets
from cardscope.llm.simhash import drop_near_duplicates
from cardscope.llm.tokens import tokenizer_path
from cardscope.runtime.scratch import apply_stages
from cardscope.sources.tables import read_with_inferred_schema


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones, and entire sources that mostly fail."""
    return drop_rejected(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID. Documents with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs, read_with_inferred_schema(spark, sf_dir, "benchmark"), window_words=10
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. Documents without secrets, including null and empty ones, are unchanged."""
    original_text_col = unique_column_name(docs, "original")
    redacted = redact_secrets(
        docs.withColumn(original_text_col, col("text")),
        fit_secret_forest(generate_synthetic_findings(spark)),
    )
    n_chars = when(col("text") != col(original_text_col), length("text")).otherwise(
        col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(original_text_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed document chunk, with its token IDs and sequence position. Null text yields one token."""
    return explode_sequence_pieces(
        pack_documents(docs, tokenizer_path(TOKENIZER), END_OF_DOCUMENT_ID)
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the documents in ``sf_dir``."""
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    return apply_stages(
        docs, [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    )
