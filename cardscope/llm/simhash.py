"""SimHash near-duplicate detection using Hamming ball intersections.

Two fingerprints within Hamming distance r share a bit-flipped variant halfway between them. Each distinct
fingerprint is exploded into its variants within half that radius, and the variant is used as the join key.
The number of fingerprints per key is bounded by the size of the Hamming ball, however many documents are similar.
"""

import math
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    row_number,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from cardscope.functions.arithmetic import constant_array
from cardscope.functions.text import quoted
from cardscope.llm.columns import (
    WHITESPACE_WORD_PATTERN,
    ascii_lower,
    document_key,
    let,
    extract_matches,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
    get_ngram_words,
)
from cardscope.llm.components import connected_components
from cardscope.llm.tables import LookupTable
from cardscope.runtime.scratch import materialize
from cardscope.runtime.settings import SHUFFLE_PARTITIONS
from cardscope.runtime.workers import apply_arrow_udf

_FINGERPRINT_BITS = 64
_MAX_DISTANCE = 5
# Target the minimum task size while there is spare parallelism. The maximum bounds each task's hash table size.
_FEWEST_VARIANTS_PER_TASK = 1 << 18
_MOST_VARIANTS_PER_TASK = 1 << 22
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)
_BYTE_BIN_OFFSETS = 256 * np.arange(8, dtype=np.uint16)


def _majority_bits(shingle_hashes: pa.Array) -> pa.Array:
    """Compute the strict bitwise majority of each list of hashes, using byte histograms to count set bits."""
    hash_bytes = shingle_hashes.values.to_numpy().view(np.uint8).reshape(-1, 8)
    majority = np.zeros((len(shingle_hashes), 8, 8), bool)
    for row, (start, end) in enumerate(pairwise(shingle_hashes.offsets.to_pylist())):
        histograms = np.bincount(
            (hash_bytes[start:end] + _BYTE_BIN_OFFSETS).ravel(), minlength=8 * 256
        )
        majority[row] = 2 * (histograms.reshape(8, 256) @ _BYTE_TO_BITS) > end - start
    return pa.array(np.packbits(majority).view(np.int64))


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a bigint ``fingerprint`` column: the bitwise majority of the XXH64 hashes of the shingles in ``text``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than a shingle counts as one
    shingle. Tied bits are 0. Null texts and texts without words have fingerprint 0.
    """

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(0), greatest(array_size(words) - shingle_words, lit(0)))
        hashes = transform(
            starts,
            lambda start: xxhash64(
                concat_ws(" ", *get_ngram_words(words, start, shingle_words))
            ),
        )
        return when(array_size(words) > 0, hashes).otherwise(array())

    hashes_col = unique_column_name(docs, "hashes")
    hashed_df = with_struct_fields(
        docs,
        struct(
            let(
                extract_matches(ascii_lower(text_or_empty()), WHITESPACE_WORD_PATTERN),
                hash_shingles,
            ).alias(hashes_col)
        ),
    )
    return hashed_df.withColumn(
        "fingerprint", apply_arrow_udf(_majority_bits, "bigint", col(hashes_col))
    ).drop(hashes_col)


def _generate_bitmasks(num_bits: int) -> list[int]:
    """Return all signed 64-bit values with exactly ``num_bits`` bits set."""
    bit_values = [
        *(1 << bit for bit in range(_FINGERPRINT_BITS - 1)),
        -(1 << _FINGERPRINT_BITS - 1),
    ]
    return [sum(bits) for bits in combinations(bit_values, num_bits)]


def find_fingerprint_edges(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Return verified edges (``left``, ``right``) connecting all ``fingerprint`` values within ``max_distance`` bits.

    The input must be deduplicated and cheap to scan. Fingerprints that share a variant are linked to the smallest
    one, which gives the same connected components as linking every pair. The output may contain duplicate edges.

    An odd distance has no exact midpoint, so one side must flip an extra bit. One of the two fingerprints has most of
    the differing bits set, so these outer variants only need to clear bits, which prunes three quarters of them.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(
            f"max_distance must lie between 0 and {_MAX_DISTANCE}, not {max_distance}"
        )
    radius, is_odd = divmod(max_distance, 2)
    inner_masks = [
        mask for num_bits in range(radius + 1) for mask in _generate_bitmasks(num_bits)
    ]
    masks = inner_masks + (_generate_bitmasks(radius + 1) if is_odd else [])
    num_inner_variants = max(1, fingerprints.count() * len(inner_masks))
    target_partitions = min(
        SHUFFLE_PARTITIONS.of(fingerprints.sparkSession),
        math.ceil(num_inner_variants / _FEWEST_VARIANTS_PER_TASK),
    )
    num_partitions = max(
        target_partitions, math.ceil(num_inner_variants / _MOST_VARIANTS_PER_TASK)
    )
    partitioned_df = fingerprints.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )

    # Shuffle each variant as a fingerprint and mask index, which compresses far better than the variant value.
    fingerprint = col("fingerprint")
    mask = constant_array(masks, "bigint")[col("flip")]
    variant = fingerprint.bitwiseXOR(mask)
    is_inner = col("flip") < len(inner_masks)

    def explode_variants(num_masks: int) -> DataFrame:
        exploded_df = partitioned_df.withColumn(
            "flip", explode(constant_array(range(num_masks), "int"))
        )
        return exploded_df.where(
            is_inner | (fingerprint.bitwiseAND(mask) == mask)
        ).repartition(num_partitions, variant)

    min_fingerprints_df = (
        explode_variants(len(inner_masks))
        .groupBy(variant.alias("variant"))
        .agg(F.min(fingerprint).alias("hub"))
    )
    candidates_df = explode_variants(len(masks)).join(
        min_fingerprints_df.hint("shuffle_hash"), variant == col("variant")
    )
    distance = bit_count(fingerprint.bitwiseXOR(col("hub")))
    # Outer variants only matter at exactly max_distance; closer pairs are already connected through inner variants.
    is_required_edge = distance.between(
        when(is_inner, 1).otherwise(max_distance), max_distance
    )
    return candidates_df.where(is_required_edge).select(
        fingerprint.alias("left"), col("hub").alias("right")
    )


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and its cluster's canonical key ``first`` (null for singletons)."""
    fingerprints_df = materialize(
        with_fingerprints(
            docs.select(document_key().alias("key"), "text"), shingle_words
        ).drop("text")
    )
    sort_key = struct(col("key.doc_id").isNull().alias("nameless"), "key")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("rank"), count("*").alias("copies")
        )
    )

    component_lookup = LookupTable(
        connected_components(find_fingerprint_edges(distinct_df, max_distance)), "node"
    )
    joined_df = component_lookup.attach(
        distinct_df, col("fingerprint"), "linked", ["fingerprint"]
    )
    members_df = joined_df.where(
        col("linked").isNotNull() | (col("copies") > 1)
    ).select(
        "fingerprint", "rank", coalesce("linked.leader", "fingerprint").alias("leader")
    )
    canonical_lookup = LookupTable(
        members_df.groupBy("leader").agg(F.min("rank")["key"].alias("first")), "leader"
    )
    assigned_df = canonical_lookup.attach(
        members_df, col("leader"), "class", ["fingerprint"]
    )
    cluster_lookup = LookupTable(
        assigned_df.select("fingerprint", "class.first"), "fingerprint"
    )
    return cluster_lookup.attach(
        fingerprints_df, col("fingerprint"), "class", ["key"]
    ).select("key", "fingerprint", "class.first")


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the cluster's smallest id) for each input row.

    A cluster is a connected component whose edges link fingerprints differing by at most ``max_distance`` bits. Null
    and empty texts have fingerprint 0 and are clustered normally. ``component_id`` is null only if all ids in the
    cluster are null. Duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    All shingles are used regardless of text length, and a bit set in exactly half of their hashes is 0.
    """
    clustered_df = _assign_clusters(docs, shingle_words, max_distance)
    return clustered_df.select(
        "key.doc_id",
        "fingerprint",
        coalesce("first", "key")["doc_id"].alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``cluster_near_duplicates`` cluster, preserving all columns.

    Exactly one row per cluster is kept, even if that id or the entire row is duplicated.
    """
    members_df = _assign_clusters(docs, shingle_words, max_distance).where(
        col("first").isNotNull()
    )
    key_counts_df = members_df.groupBy(
        "key", (col("key") == col("first")).alias("stays")
    ).count()
    duplicate_lookup = LookupTable(
        key_counts_df.where(~col("stays") | (col("count") > 1)).drop("count"), "key"
    )
    unique_df = duplicate_lookup.remove_from(docs, document_key(), ["doc_id"])
    if duplicate_lookup.rows.where("stays").isEmpty():
        return unique_df

    # Spark keeps only the first row per key in each task before it shuffles for this window.
    temp_col = unique_column_name(docs, "mark")
    canonical_duplicates_df = duplicate_lookup.attach(
        docs, document_key(), temp_col, ["doc_id"]
    ).where(col(temp_col)["stays"])
    dedup_window = Window.partitionBy(col(temp_col)["key"]).orderBy(
        to_json(struct(*map(quoted, docs.columns)))
    )
    return unique_df.union(
        canonical_duplicates_df.withColumn(temp_col, row_number().over(dedup_window))
        .where(col(temp_col) == 1)
        .drop(temp_col)
    )
