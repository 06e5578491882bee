"""Hard negative mining for contrastive training: finds rows of another label that score almost as high as a positive.

Embeddings are quantised and stored in blocks along a Hilbert curve (see ``vector_blocks``). An anchor's own block gives
a lower bound on its positives' scores, and each positive defines a score window for its negatives. Both searches are
exact and read only the blocks whose zone maps overlap these windows. Anchors are broadcast in size-limited batches in
curve order, so the anchors in a batch tend to need the same blocks.

``mine_hard_negatives`` runs the whole pipeline. Indexing and mining can also run separately, so that a stored index can
be reused across configurations and an interrupted run can resume from its first incomplete batch.
"""

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    forall,
    lit,
    transform,
)

from cardscope.functions.arithmetic import is_finite
from cardscope.llm.arrays import to_list_array
from cardscope.llm.ranking import UNRANKED
from cardscope.llm.tables import MAX_BROADCAST_BYTES
from cardscope.llm.vector_blocks import (
    VectorBlocks,
    RangeQueries,
    as_matrix,
    iter_block_records,
)
from cardscope.operators.ordering import add_row_numbers
from cardscope.runtime import files
from cardscope.runtime.scratch import materialize, new_scratch_path, scratch_scope
from cardscope.runtime.workers import map_batches

_TRIPLES_SCHEMA = """anchor_id bigint, positive_id bigint, rank int, negative_id bigint,
              positive_score bigint, negative_score bigint"""


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings, including the number of ``positives`` per anchor and ``negatives`` per positive.

    A negative's score is at most its positive's score and at least ``least_percent`` percent of it. Each vector
    component x is quantised to ``floor(scale * x)``.
    """

    positives: int = 5
    negatives: int = 5
    least_percent: int = 80
    scale: int = 256
    block_rows: int = 1000


def _quantise_embeddings(
    embeddings_df: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    valid_df = embeddings_df.where(forall("embedding", is_finite)).dropna(
        subset=["vec_id", "label"]
    )
    return valid_df.select(
        col("vec_id").cast("bigint").alias("id"),
        col("label").cast("bigint"),
        transform("embedding", lambda value: floor(scale * value.cast("double"))).alias(
            "vector"
        ),
        coalesce(is_anchor, lit(False)).alias("marked"),
    )


def _build_positive_windows(
    ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lowest: np.ndarray
) -> RangeQueries:
    return RangeQueries(
        ids,
        labels,
        vectors,
        np.arange(len(ids)),
        lowest,
        np.full(len(ids), ~UNRANKED),
        same_label=True,
    )


def _select_anchors(index: VectorBlocks, positives: int) -> DataFrame:
    """Return each anchor with ``to_reach``, a lower bound on its positives' scores computed from its own block."""

    def compute_local_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_block_records(batches):
            ids = block["ids"][block["marks"]]
            labels = block["labels"][block["marks"]]
            vectors = block["components"].reshape(len(block["ids"]), -1)[block["marks"]]
            local_top_k = _build_positive_windows(
                ids, labels, vectors, np.full(len(ids), UNRANKED)
            ).leaders([block], positives)
            vector_array = to_list_array(
                vectors.ravel(), np.full(len(ids), vectors.shape[1])
            )
            columns = [
                np.full(len(ids), block["block"]),
                ids,
                labels,
                vector_array,
                local_top_k.to_reach,
            ]
            yield pa.record_batch(
                columns, names=["block", "id", "label", "vector", "to_reach"]
            )

    schema = (
        "block bigint, id bigint, label bigint, vector array<bigint>, to_reach bigint"
    )
    return map_batches(
        index.blocks.where(array_contains("marks", True)), compute_local_bounds, schema
    )


def _mine_batch(
    index: VectorBlocks, anchors: pa.Table, mining: MiningConfig
) -> DataFrame:
    ids, labels, lower_bounds = (
        anchors[name].to_numpy() for name in ("id", "label", "to_reach")
    )
    positive_queries = _build_positive_windows(
        ids,
        labels,
        as_matrix(anchors["vector"].combine_chunks(), index.width),
        lower_bounds,
    )
    # Smallest integer score with 100 * score >= least_percent * positive score, computed in parts to avoid overflow.
    percent = mining.least_percent
    min_score = expr(f"score DIV 100 * {percent} + ceil(score % 100 * {percent} / 100)")
    positives = (
        index.search(positive_queries, mining.positives)
        .select("window", "id", "score", min_score)
        .toArrow()
    )
    anchor_index, positive_id, positive_score, min_score = (
        column.to_numpy() for column in positives.columns
    )

    negative_queries = positive_queries._replace(
        query=anchor_index, lowest=min_score, highest=positive_score, same_label=False
    )
    matches_df = index.search(negative_queries, mining.negatives)
    negatives_df = matches_df.withColumnsRenamed(
        {"id": "negative_id", "score": "negative_score"}
    )
    pairs = {
        "anchor_id": ids[anchor_index],
        "positive_id": positive_id,
        "positive_score": positive_score,
    }
    pairs_df = index.blocks.sparkSession.createDataFrame(
        pa.table({"window": np.arange(len(anchor_index)), **pairs})
    )
    triples_df = negatives_df.join(broadcast(pairs_df), "window")
    return triples_df.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def index_embeddings(
    embeddings_df: DataFrame,
    is_anchor: Column,
    index_dir: str,
    mining: MiningConfig = MiningConfig(),
) -> None:
    """Index the valid embeddings in a new ``index_dir``, using the ``scale`` and ``block_rows`` from ``mining``."""
    with scratch_scope(embeddings_df.sparkSession):
        quantised_df = materialize(
            _quantise_embeddings(embeddings_df, is_anchor, mining.scale)
        )
        VectorBlocks.write(quantised_df, str(index_dir), mining.block_rows)


def mine_index(
    spark: SparkSession,
    index_dir: str,
    mining: MiningConfig = MiningConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Mine triples as in ``mine_hard_negatives`` for the anchors of a stored index, at the scale it was built with.

    Each anchor batch writes its triples to a new Parquet directory under ``output_dir``, then a completion marker that
    points to it. A rerun with the same index, config and broadcast limit skips the batches that have a marker.
    """
    index = VectorBlocks.open(spark, str(index_dir))
    bytes_per_anchor = 8 * (2 + index.width + 4 * mining.positives)
    batch_size = max(1, MAX_BROADCAST_BYTES.of(spark) // bytes_per_anchor)
    run_key = repr((files.fingerprint(spark, str(index_dir)), mining, batch_size))
    run_dir = files.join(
        output_dir or new_scratch_path(spark, "triples"),
        hashlib.sha256(run_key.encode()).hexdigest()[:16],
    )
    with scratch_scope(spark):
        # Anchors that tie on these columns are duplicates, so batching is deterministic across runs.
        sort_columns = ["block", "id", "label", "vector"]
        anchors_df, num_anchors = add_row_numbers(
            materialize(_select_anchors(index, mining.positives)),
            sort_columns,
            "number",
        )

    def ensure_batch_mined(start: int) -> str:
        marker_path = files.join(run_dir, f"anchors-{start}.done")
        if not files.exists(spark, marker_path):
            batch = anchors_df.where(
                col("number").between(start, start + batch_size - 1)
            ).toArrow()
            attempt_name = f"anchors-{start}-{uuid.uuid4().hex}"
            with scratch_scope(spark):
                _mine_batch(index, batch, mining).write.parquet(
                    files.join(run_dir, attempt_name)
                )
            files.publish_text(spark, marker_path, attempt_name)
        return files.join(run_dir, files.read_text(spark, marker_path))

    return spark.read.schema(_TRIPLES_SCHEMA).parquet(
        *map(ensure_batch_mined, range(0, max(num_anchors, 1), batch_size))
    )


def mine_hard_negatives(
    embeddings_df: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    index_dir: str | None = None,
) -> DataFrame:
    """Mine training triples for the anchor rows of ``embeddings_df`` (``vec_id``, ``embedding``, integer ``label``).

    A row's score is its quantised inner product with the anchor. Rows rank by descending score, then ascending
    ``vec_id``. Positives are the top rows with the anchor's label and a different id. Each positive's negatives are the
    top rows of other labels in its score window, which is empty if its score is below zero. Returns ``anchor_id``,
    ``positive_id``, 1-based ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. The index is
    persisted in a new ``index_dir``.

    Rows with a null id, label or vector, or with a null, infinite or NaN component, are excluded. Shorter vectors,
    including empty ones, are zero-padded. Duplicate rows are treated as separate anchors or candidates. Other columns
    are ignored, and an input without anchors returns no rows. Scores beyond 2^62 are rejected.
    """
    index_dir = index_dir or new_scratch_path(
        embeddings_df.sparkSession, "vector-blocks"
    )
    index_embeddings(embeddings_df, is_anchor, index_dir, mining)
    return mine_index(embeddings_df.sparkSession, index_dir, mining)
