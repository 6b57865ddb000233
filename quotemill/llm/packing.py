"""Best-fit packing of documents into training sequences, planned on a histogram of lengths.

Pieces of equal length are interchangeable, so best-fit decreasing can run on counts (Krell et al.,
"Efficient Sequence Packing without Cross-contamination", 2021). The plan's size depends only on the
sequence length, and the result matches a single best-fit run over the whole corpus. Each piece is
then assigned to a planned slot by its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from quotemill.llm.batches import (
    unflatten_bytes,
    map_texts,
    broadcast_with_worker_cache,
)
from quotemill.llm.token_ids import WordEncoder, read_byte_level_spec
from quotemill.operators.ranking import with_global_rank
from quotemill.sources.scratch import materialize

_ID_BYTES = 4


class SlotRange(NamedTuple):
    """Slots for pieces of one ``length`` with ranks from ``first_rank`` to ``end_rank`` (exclusive).

    The slots span consecutive sequences, each with ``per_sequence`` adjacent slots starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split only documents that exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids``, encoded as little-endian uint32. Every piece but a document's first has ``capacity`` tokens.
    A null or empty text yields one piece containing only ``end_id``. Duplicate rows and rows with null
    ids are processed like any other; other columns are dropped. Only the driver reads ``tokenizer_path``.
    """
    get_encoder = broadcast_with_worker_cache(
        docs.sparkSession, read_byte_level_spec(tokenizer_path), WordEncoder
    )

    def encode_and_split(texts: pa.Array) -> pa.Array:
        ids, offsets = get_encoder().encode(texts)
        return _split_token_ids(
            np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1, capacity
        )

    pieces = map_texts(
        encode_and_split, "array<struct<start: long, ids: binary>>", col("text")
    )
    length = (octet_length("cut.ids") / _ID_BYTES).cast("long")
    exploded_df = docs.select("doc_id", posexplode_outer(pieces).alias("piece", "cut"))
    return exploded_df.select(
        "doc_id", "piece", "cut.start", length.alias("length"), "cut.ids"
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add a ``sequence_id`` and the ``offset`` within that sequence to every row of ``pieces``.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Sequences are
    numbered from 0 and filled without gaps. Ties on length are broken by id (nulls first), then piece;
    duplicate rows each get a slot. Empty input yields empty output. Existing columns with the output
    names are overwritten. Ranking uses a range-partitioned sort, so a frequent length can span many tasks.
    """
    rows_df = materialize(
        pieces.select(
            "length", struct("*").dropFields("sequence_id", "offset").alias("row")
        )
    )
    ranked_df = with_global_rank(rows_df, ["length", "row.doc_id", "row.piece"])
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    histogram = (
        ranked_df.groupBy(length_or_zero).agg(F.count("*"), F.min("place")).collect()
    )
    min_rank_by_length = {length: min_rank for length, _, min_rank in histogram}
    plan = plan_slots({length: count for length, count, _ in histogram}, capacity)
    plan_table = pa.Table.from_pylist(
        [
            {**slots._asdict(), "first_place": min_rank_by_length[slots.length]}
            for slots in plan
        ],
        pa.schema([(name, pa.int64()) for name in (*SlotRange._fields, "first_place")]),
    )

    rank = col("place") - col("first_place")
    joined_df = ranked_df.join(
        broadcast(pieces.sparkSession.createDataFrame(plan_table)), "length"
    )
    slot = rank - col("first_rank")
    return joined_df.filter((slot >= 0) & (rank < col("end_rank"))).select(
        "row.*",
        (col("first_sequence") + floor(slot / col("per_sequence"))).alias(
            "sequence_id"
        ),
        (col("first_offset") + slot % col("per_sequence") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids`` and start ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "ids")))
    ids = aggregate(
        pieces["ids"], lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return packed_df.groupBy("sequence_id").agg(
        ids.alias("ids"), pieces["offset"].alias("offsets")
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan a best-fit decreasing packing for ``histogram[length]`` pieces of each length.

    Consecutive sequences with the same layout form a group, and each step fills a whole group. Each
    length adds at most two groups, regardless of the number of pieces.
    """
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every length must lie between 1 and {capacity}.")
    groups = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_sequence, n_sequences = groups.pop(
                bisect_left(groups, (length,))
            )
            per_sequence = min(free_space // length, count - rank)
            n_used = min(n_sequences, (count - rank) // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_used * per_sequence
            insort(groups, (free_space - per_sequence * length, first_sequence, n_used))
            if n_used < n_sequences:
                insort(
                    groups, (free_space, first_sequence + n_used, n_sequences - n_used)
                )
    return plan


def _split_token_ids(
    ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.Array:
    """Split the flattened token ``ids`` into a list of pieces per document, given each document's length."""
    n_pieces = -(-doc_lengths // capacity)
    list_offsets = np.append(0, n_pieces.cumsum())
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    starts = np.maximum(
        doc_lengths[doc_indices]
        - (list_offsets[1:][doc_indices] - np.arange(len(doc_indices))) * capacity,
        0,
    )
    split_points = np.append(
        (doc_lengths.cumsum() - doc_lengths)[doc_indices] + starts, len(ids)
    )
    piece_bytes = unflatten_bytes(ids.view(np.uint8), split_points * _ID_BYTES)
    return pa.ListArray.from_arrays(
        list_offsets,
        pa.StructArray.from_arrays([starts, piece_bytes], ["start", "ids"]),
    )
