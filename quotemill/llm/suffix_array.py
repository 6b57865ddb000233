"""A distributed suffix array over the concatenated token streams of pages, sorted globally by Spark.

Suffixes with a common prefix are adjacent in the array, so each repeated substring maps to an interval
where the longest common prefix (LCP) of adjacent suffixes is at least its length. The array is
range-partitioned, so neither a large host nor a substring on all its pages has to fit in one task.
Counts for intervals that touch a batch boundary are aggregated across batches.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, substring

from quotemill.llm.batches import flatten_bytes
from quotemill.skew import with_group_totals
from quotemill.sources.scratch import materialize

TOKEN_BYTES = 8

_INTERVALS_SCHEMA = "page long, offset int, length int, n_pages long, unfinished binary"


def find_repeated_substrings(streams: DataFrame) -> DataFrame:
    """Return ``page``, ``offset``, ``length`` and ``n_pages`` for candidate substrings on multiple pages.

    ``streams`` has one row per ``page``, with its concatenated ``tokens`` and the ``suffixes`` to index.
    Each suffix has an ``offset`` and the ``shortest`` and ``longest`` candidate prefix lengths, and is
    sorted on only its first ``longest`` tokens. Candidate substrings must be unique within a page.
    ``streams`` is read twice.
    """
    suffix = substring(
        "tokens", col("offset") * TOKEN_BYTES + 1, col("longest") * TOKEN_BYTES
    )
    suffixes = streams.select("page", "tokens", inline("suffixes"))
    partitioned = suffixes.select(
        suffix.alias("suffix"), "page", "offset", "shortest"
    ).repartitionByRange("suffix", "page")
    intervals = materialize(
        partitioned.sortWithinPartitions("suffix").mapInArrow(
            _lcp_intervals, _INTERVALS_SCHEMA
        )
    )
    is_complete = col("unfinished").isNull()
    boundary_rows = intervals.filter(~is_complete).drop("n_pages")
    merged = with_group_totals(
        boundary_rows, ["unfinished"], spread="page", n_pages=(F.sum, lit(1))
    )
    return (
        intervals.filter(is_complete)
        .unionByName(merged)
        .filter(col("n_pages") > 1)
        .drop("unfinished")
    )


def _lcp_intervals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the members of each LCP interval that has multiple members or touches a batch boundary.

    Boundary intervals may continue in another batch, so their rows store the substring in ``unfinished``.
    """
    for batch in batches:
        tokens, n_tokens = _token_matrix(batch["suffix"])
        match_lengths = np.logical_and.accumulate(
            tokens[1:] == tokens[:-1], axis=1
        ).sum(axis=1)
        lcp = np.append(
            0, np.minimum(match_lengths, np.minimum(n_tokens[1:], n_tokens[:-1]))
        )
        for length in range(1, tokens.shape[1] + 1):
            interval_ids = np.cumsum(lcp < length)
            members = np.flatnonzero(
                (batch["shortest"].to_numpy() <= length) & (length <= n_tokens)
            )
            n_pages = np.bincount(interval_ids[members])[interval_ids[members]]
            at_boundary = np.isin(interval_ids[members], interval_ids[[0, -1]])
            keep_mask = at_boundary | (n_pages > 1)
            rows = members[keep_mask]
            substrings = [
                tokens[row, :length].tobytes() if is_partial else None
                for row, is_partial in zip(rows, at_boundary[keep_mask])
            ]
            yield pa.record_batch(
                {
                    "page": batch["page"].take(rows),
                    "offset": batch["offset"].take(rows),
                    "length": np.full(len(rows), length, np.int32),
                    "n_pages": n_pages[keep_mask],
                    "unfinished": pa.array(substrings, batch["suffix"].type),
                }
            )


def _token_matrix(suffixes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded token matrix with one suffix per row, and the token count of each suffix."""
    data, offsets = flatten_bytes(suffixes)
    n_tokens = np.diff(offsets) // TOKEN_BYTES
    tokens = np.zeros((len(n_tokens), n_tokens.max(initial=0)), np.uint64)
    tokens[np.arange(tokens.shape[1]) < n_tokens[:, None]] = data.view(np.uint64)
    return tokens, n_tokens
