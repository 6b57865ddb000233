"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

Fingerprints are bucketed using the bit masks from Pagh, "Locality-sensitive Hashing without False
Negatives" (2016). For any set of differing bits within the radius, at least one mask excludes them
all, so every near-duplicate pair shares a bucket and the result is exact.

Only distinct fingerprints are searched, so exact duplicates add no search cost. Oversized buckets are
split again on their remaining bits, and each bucket emits a spanning forest instead of all its pairs.
"""

import json
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    isnull,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from quotemill.bloom import might_match
from quotemill.llm.batches import map_texts
from quotemill.operators.graph import with_component
from quotemill.operators.ranking import top_k_per_group
from quotemill.skew import join_lookup, with_group_totals
from quotemill.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_LIMIT = 2**16

_BITS = 64
_HASH_SEED = 42
_HASH_BLOCK = 2**15
_SMALL_BUCKET_SIZE = 16


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of a text as a long: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts. A
    text shorter than a shingle is treated as one shingle. Null or blank texts have fingerprint 0.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", text
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, dropping other columns.

    The component id is the lowest id reachable through edges of Hamming distance at most ``max_distance``.
    Texts without words are duplicates of each other. Duplicate rows and null ids are preserved, and a
    component id is null only if all ids in the group are null. Empty input produces empty output.
    """
    hashed = materialize(
        docs.select("doc_id", simhash(col("text"), shingle_words).alias("fingerprint"))
    )
    grouped = materialize(_group_fingerprints(hashed, col("doc_id"), max_distance))
    components = with_group_totals(
        grouped, ["group"], spread="fingerprint", component_id=(F.min, col("first"))
    )
    lookup = materialize(components.select("fingerprint", "component_id"))
    return join_lookup(hashed, lookup, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The lowest id is kept, with nulls last and ties broken by text hash. Rows with the same id and text
    are deduplicated too. Only texts that are candidates for removal are shuffled.
    """
    key_exprs = {
        "unnamed": isnull("doc_id"),
        "number": coalesce("doc_id", lit(0)),
        "hash": xxhash64("text"),
    }
    key_cols = list(key_exprs)
    keyed = docs.select(
        struct("*").alias("document"),
        *(expr.alias(name) for name, expr in key_exprs.items())
    )
    hashed = materialize(
        keyed.select(
            *key_cols, simhash(col("document.text"), shingle_words).alias("fingerprint")
        )
    )
    groups = _group_fingerprints(hashed, struct(*key_cols), max_distance).groupBy(
        "group"
    )
    canonical_keys = materialize(
        groups.agg(F.min("first").alias("first")).select("first.*")
    )

    deltas = hashed.select(*key_cols, lit(1).alias("surplus")).union(
        canonical_keys.withColumn("surplus", lit(-1))
    )
    duplicate_counts = (
        deltas.groupBy(key_cols)
        .agg(F.sum("surplus").alias("surplus"))
        .filter(col("surplus") > 0)
    )
    is_candidate = might_match(materialize(duplicate_counts.select(key_cols)))
    deduped = top_k_per_group(keyed.filter(is_candidate), key_cols, key_cols, 1).join(
        canonical_keys, key_cols, "semi"
    )
    return (
        keyed.filter(~is_candidate)
        .select("document.*")
        .union(deduped.select("document.*"))
    )


def covering_masks(bits: int, radius: int) -> list[int]:
    """Return submasks of ``bits`` such that any set of ``radius`` bits is disjoint from at least one.

    Each bit is assigned a non-zero code of ``radius + 1`` bits, and each non-zero vector selects the bits
    whose code has an odd dot product with it. For any ``radius`` codes, some vector is orthogonal to all.
    Unit codes are assigned first, so no mask is empty as long as there are more than ``radius`` bits.
    """
    codes = sorted(
        range(1, 2 ** (radius + 1)),
        key=lambda code: (code.bit_count() > 1, -code.bit_count()),
    )
    positions = [pos for pos in range(_BITS) if bits >> pos & 1]
    return [
        sum(
            1 << pos
            for i, pos in enumerate(positions)
            if (codes[i % len(codes)] & vector).bit_count() % 2
        )
        for vector in codes
    ]


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges between distinct fingerprints that give the same components as all near-duplicate pairs.

    No task processes a bucket larger than ``bucket_limit``. Oversized buckets are split with another
    covering, which preserves connectivity and roughly halves the bits in which members can differ. There
    are ``2 ** (max_distance + 1) - 1`` masks, so this method is best suited to small distances.
    """
    if max_distance < 0 or bucket_limit < 2**max_distance:
        raise ValueError(
            "max_distance must not be negative, nor bucket_limit below 2 ** max_distance."
        )
    bucket_key = col("fingerprint").bitwiseAND(col("mask"))
    pending = fingerprints.select(lit(0).alias("mask"), "fingerprint")
    masks = [0]
    edge_dfs = []
    while masks:
        members = pending.select(
            explode(_refine_masks(masks, max_distance)).alias("mask"), "fingerprint"
        )
        members = (members.distinct() if edge_dfs else members).withColumn(
            "bucket", bucket_key
        )
        oversized = materialize(
            members.groupBy("mask", "bucket")
            .count()
            .filter(col("count") > bucket_limit)
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if masks:
            pending = materialize(
                join_lookup(members, oversized, ["mask", "bucket"], "semi")
            )
            members = join_lookup(members, oversized, ["mask", "bucket"], "anti")
        partitioned = members.select("mask", "fingerprint").repartition(
            "mask", bucket_key
        )
        ordered = partitioned.sortWithinPartitions(bucket_key, "mask", "fingerprint")
        edge_dfs.append(
            ordered.mapInArrow(
                partial(_link_buckets, radius=max_distance), "member long, root long"
            )
        )
    return reduce(DataFrame.union, edge_dfs)


def _group_fingerprints(
    hashed: DataFrame, order_by: Column, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``group`` and its minimum ``order_by`` as ``first``."""
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min(order_by).alias("first"))
    )
    return with_component(
        distinct,
        "fingerprint",
        find_near_duplicate_edges(distinct, max_distance),
        "group",
    )


def _refine_masks(masks: list[int], radius: int) -> Column:
    """Return the masks that extend a row's ``mask`` (one of ``masks``) with a covering of its unset bits."""
    refined_masks = {
        mask: np.unique(
            np.array(covering_masks(~mask, radius), np.uint64).view(np.int64) | mask
        ).tolist()
        for mask in masks
    }
    return from_json(lit(json.dumps(refined_masks)), "map<string, array<long>>")[
        col("mask").cast("string")
    ]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    majority_bits = np.zeros((len(texts), _BITS), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, shift, None)
                for shift in range(min(shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)),
            np.uint64,
        )
        bit_counts = np.zeros(_BITS, np.int64)
        for start in range(0, len(hashes), _HASH_BLOCK):
            bits = np.unpackbits(hashes[start : start + _HASH_BLOCK].view(np.uint8))
            bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
        majority_bits[row] = 2 * bit_counts > len(hashes)
    return np.packbits(majority_bits).view(np.int64)


def _link_buckets(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Link each bucket member to the lowest fingerprint in its connected component within that bucket."""
    for fingerprints, offsets in _iter_complete_buckets(batches):
        roots = fingerprints.copy()
        for bucket in _candidate_buckets(fingerprints, np.diff(offsets), radius):
            members = slice(offsets[bucket], offsets[bucket + 1])
            roots[members] = _label_components(fingerprints[members], radius)
        has_edge = roots != fingerprints
        yield pa.record_batch(
            {"member": fingerprints[has_edge], "root": roots[has_edge]}
        )


def _iter_complete_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints and bucket offsets, carrying each batch's last bucket over to the next batch."""
    masks = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        masks = np.append(masks, batch["mask"])
        fingerprints = np.append(fingerprints, batch["fingerprint"])
        keys = fingerprints & masks
        offsets = np.append(
            0, np.flatnonzero((masks[1:] != masks[:-1]) | (keys[1:] != keys[:-1])) + 1
        )
        yield fingerprints[: offsets[-1]], offsets
        masks = masks[offsets[-1] :]
        fingerprints = fingerprints[offsets[-1] :]
    yield fingerprints, np.array([0, len(fingerprints)])


def _candidate_buckets(
    fingerprints: np.ndarray, sizes: np.ndarray, radius: int
) -> np.ndarray:
    """Return the indices of buckets to search, skipping the many small ones with only chance collisions."""
    bucket_ids = np.repeat(np.arange(len(sizes)), sizes)
    is_candidate = sizes > _SMALL_BUCKET_SIZE
    for lag in range(1, min(sizes.max(initial=0), _SMALL_BUCKET_SIZE)):
        is_near = (bucket_ids[lag:] == bucket_ids[:-lag]) & _within_hamming_distance(
            fingerprints[lag:], fingerprints[:-lag], radius
        )
        is_candidate[bucket_ids[lag:][is_near]] = True
    return np.flatnonzero(is_candidate)


def _label_components(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    """Label each fingerprint with the first in its connected component. Visited ones are not rescanned."""
    roots = fingerprints.copy()
    unvisited = np.arange(len(fingerprints))
    while len(unvisited) > 1:
        frontier = [unvisited[0]]
        unvisited = unvisited[1:]
        while frontier and len(unvisited):
            current = frontier.pop()
            is_near = _within_hamming_distance(
                fingerprints[unvisited], fingerprints[current], radius
            )
            roots[unvisited[is_near]] = roots[current]
            frontier.extend(unvisited[is_near])
            unvisited = unvisited[~is_near]
    return roots


def _within_hamming_distance(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)) <= radius
