"""Read and write a corpus as a single compressed stream of token ids, sorted by ascending ``doc_id``.

``blocks/`` stores the stream as range-coded blocks (see ``range_coder``), each with its document ids and lengths.
Parquet is the container format, so Spark handles file commits and input splits. ``shards/`` stores each shard's
start offset in the stream. It is written last, so an output directory without it is incomplete.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, left, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardscope.llm.arrays import lengths_to_offsets
from cardscope.llm.range_coder import CorruptBlockError, decode_block, encode_block
from cardscope.llm.tokens import pack_token_ids, encode_token_blocks
from cardscope.operators.bounded import create_local_table
from cardscope.runtime import files
from cardscope.runtime.workers import map_batches

_BLOCK_SCHEMA = "shard int, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, block binary"
_SHARD_SCHEMA = "shard int, shard_start bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"

# Length of the text prefix in the range partitioning key, which spreads skewed or null ids across partitions.
_BOUND_CHARS = 64

# Blocks are large and already compressed. Small row groups limit how many are held in memory at once.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled#block": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_token_id: int,
    block_tokens: int = 1 << 21,
) -> None:
    """Tokenize each ``text`` in full, append ``eos_token_id``, and write the stream to a new directory at ``path``.

    A block ends with the document that brings it to ``block_tokens``, so a very long document produces a large block.
    Null and empty texts produce only the EOS token. Every row is written: null ids sort first, and rows with the same
    id are ordered by text. Other columns are ignored, and empty input produces an empty stream.
    """
    spark = docs.sparkSession
    schema = to_arrow_schema(StructType.fromDDL(_BLOCK_SCHEMA))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, offset = TaskContext.get().partitionId(), 0
        for doc_ids, lengths, token_ids in encode_token_blocks(
            batches, tokenizer_path, eos_token_id, block_tokens
        ):
            row = (
                shard,
                offset,
                len(token_ids),
                doc_ids.to_pylist(),
                lengths,
                encode_block(token_ids),
            )
            yield pa.record_batch([[value] for value in row], schema=schema)
            offset += len(token_ids)

    # Sort before tokenizing, because sampling the range partition bounds evaluates the input a second time.
    texts_df = docs.select(col("doc_id").cast("bigint"), "text")
    partitioned_df = texts_df.repartitionByRange(
        "doc_id", left("text", lit(_BOUND_CHARS))
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    map_batches(sorted_df, compress, _BLOCK_SCHEMA).write.options(
        **_PARQUET_WRITE_OPTIONS
    ).parquet(files.join(path, "blocks"))

    shard_sizes = sorted(
        _read_blocks(spark, path).groupBy("shard").sum("n_tokens").collect()
    )
    shard_offsets = lengths_to_offsets([size for _, size in shard_sizes]).tolist()
    shards_df = create_local_table(
        spark, zip((shard for shard, _ in shard_sizes), shard_offsets), _SHARD_SCHEMA
    )
    shards_df.coalesce(1).write.parquet(files.join(path, "shards"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, its ``start`` offset in the stream, ``n_tokens`` and ``token_ids``.

    ``token_ids`` holds little-endian unsigned 32-bit integers. A corrupt block fails the job.
    """
    # The shard index has one row per write task, so it is small enough to broadcast.
    shards_df = broadcast(
        spark.read.schema(_SHARD_SCHEMA).parquet(files.join(path, "shards"))
    )
    return map_batches(
        _read_blocks(spark, path).join(shards_df, "shard"),
        _decompress_blocks,
        _DOCUMENT_SCHEMA,
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(files.join(path, "blocks"))


def _decompress_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            token_ids = decode_block(batch["block"][row].as_py())
            lengths = batch["lengths"][row].values.to_numpy()
            if lengths.sum() != len(token_ids):
                raise CorruptBlockError(
                    "a token block does not hold the documents that are listed for it"
                )
            doc_offsets = (
                batch["shard_start"][row].as_py()
                + batch["offset"][row].as_py()
                + lengths_to_offsets(lengths)[:-1]
            )
            columns = [
                batch["doc_ids"][row].values,
                doc_offsets,
                lengths,
                pack_token_ids(token_ids, lengths),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "start", "n_tokens", "token_ids"]
            )
