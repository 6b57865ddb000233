"""NumPy and pandas kernels that run in Python workers on partitions prepared by Spark.

The module is pickled by value with each task, so executors need NumPy and pandas but not this package.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark import cloudpickle

from quotemill.functions.numbers import STABLE_DECIMALS

_MAX_MATRIX_CELLS = 2**19
_ROUNDING_SCALE = 10.0**STABLE_DECIMALS


def exponential_means(
    batches: Iterable[pd.DataFrame], spans: Mapping[str, int]
) -> Iterator[pd.DataFrame]:
    """Add an exponential moving average of ``close`` for each span. Batches must be sorted by ticker and day."""
    for batch in _align_batches_by_ticker(batches):
        closes = batch["close"].groupby(batch["ticker"], sort=False)
        running_min, running_max = (
            closes.cummin().to_numpy(),
            closes.cummax().to_numpy(),
        )
        emas = {
            name: closes.ewm(span=span, adjust=False).mean().to_numpy()
            for name, span in spans.items()
        }
        yield batch.assign(
            **{name: ema.clip(running_min, running_max) for name, ema in emas.items()}
        )


def normalize_profiles(profiles: Iterable[np.ndarray]) -> np.ndarray:
    """Mean-centre and L2-normalize non-constant profiles so that their dot products are Pearson correlations."""
    matrix = np.stack(list(profiles))
    matrix = matrix - matrix.mean(axis=1, keepdims=True)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def top_k_correlations(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and correlations of the ``k`` most correlated candidates for each query.

    Both inputs must come from :func:`normalize_profiles`. Correlations are rounded to remove floating-point
    noise, and ties go to the lower index. The correlation matrix is computed in row chunks to limit memory use.
    """
    k = min(k, len(candidates))
    indices = np.empty((len(queries), k), dtype=np.int32)
    scores = np.empty((len(queries), k))
    chunk_size = max(_MAX_MATRIX_CELLS // len(candidates), 1)
    for start in range(0, len(queries), chunk_size):
        chunk = (queries[start : start + chunk_size] * _ROUNDING_SCALE) @ candidates.T
        np.rint(chunk, out=chunk)
        rows = np.arange(len(chunk))
        for rank in range(k):
            best_indices = chunk.argmax(axis=1)
            indices[start + rows, rank], scores[start + rows, rank] = (
                best_indices,
                chunk[rows, best_indices],
            )
            chunk[rows, best_indices] = -np.inf
    return indices, scores / _ROUNDING_SCALE


def find_top_peers(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Return up to ``k + 1`` (``peer``, ``correlation``) rows per query ticker, including its top ``k`` peers.

    If both inputs have a ``regions`` column, a query is compared only with candidates that share a region with it.
    """
    candidates = candidates.sort_values("ticker")
    vectors = normalize_profiles(queries["returns"]), normalize_profiles(
        candidates["returns"]
    )
    if "regions" in queries:
        indices, scores = _top_k_correlations_by_region(
            _members(queries), _members(candidates), *vectors, k + 1
        )
    else:
        indices, scores = top_k_correlations(*vectors, k + 1)
    pairs = queries.filter(["cell", "ticker"]).iloc[
        np.arange(len(queries)).repeat(indices.shape[1])
    ]
    pairs = pairs.assign(
        peer=candidates["ticker"].to_numpy()[indices.ravel()],
        correlation=scores.ravel(),
    )
    return pairs[(pairs["ticker"] != pairs["peer"]) & (pairs["correlation"] != -np.inf)]


def local_stars(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rewrite each batch of (``high``, ``low``) edges to link every node to its local component's minimum node."""
    for edges in batches:
        codes, nodes = pd.factorize(pd.concat([edges["high"], edges["low"]]), sort=True)
        parents = np.arange(len(nodes))
        endpoints = codes.reshape(2, -1)
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parents != parents[parents]).any():
                parents = parents[parents]
            endpoints = parents[endpoints]
        yield pd.DataFrame({"high": nodes, "low": nodes[parents]})[
            parents != np.arange(len(nodes))
        ]


def _members(tickers: pd.DataFrame) -> dict[int, np.ndarray]:
    """Map each region to the row indices of its tickers, in ascending order."""
    row_indices = np.arange(len(tickers)).repeat(tickers["regions"].map(len))
    by_region = pd.Series(row_indices).groupby(
        np.concatenate(tickers["regions"].to_list())
    )
    return {
        region: row_indices[offsets] for region, offsets in by_region.indices.items()
    }


def _top_k_correlations_by_region(
    queries_by_region: Mapping[int, np.ndarray],
    candidates_by_region: Mapping[int, np.ndarray],
    queries: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run :func:`top_k_correlations` per region and merge the results, padding missing scores with ``-inf``."""
    indices = np.zeros((len(queries), k), dtype=np.intp)
    scores = np.full((len(queries), k), -np.inf)
    for region in sorted(queries_by_region.keys() & candidates_by_region.keys()):
        rows = queries_by_region[region]
        columns = candidates_by_region[region]
        region_indices, region_scores = top_k_correlations(
            queries[rows], candidates[columns], k
        )
        merged_indices = np.hstack([indices[rows], columns[region_indices]])
        merged_scores = np.hstack([scores[rows], region_scores])
        top_k = np.argsort(-merged_scores, axis=1, kind="stable")[:, :k]
        indices[rows] = np.take_along_axis(merged_indices, top_k, axis=1)
        scores[rows] = np.take_along_axis(merged_scores, top_k, axis=1)
    return indices, scores


def _align_batches_by_ticker(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Realign batch boundaries so that no ticker is split across batches."""
    carryover = None
    for batch in batches:
        combined = pd.concat([carryover, batch], ignore_index=True)
        is_last_ticker = combined["ticker"] == combined["ticker"].iat[-1]
        carryover = combined[is_last_ticker]
        if not is_last_ticker.all():
            yield combined[~is_last_ticker]
    if carryover is not None:
        yield carryover


cloudpickle.register_pickle_by_value(sys.modules[__name__])
