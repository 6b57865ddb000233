"""Main text extraction from web pages by detecting boilerplate shared across a host's pages.

Each page is encoded as a stream with one token per text block. A suffix array over a host's streams
finds long substrings shared by distinct pages. Blocks covered by those substrings are boilerplate,
and the unique runs are the article.

Repetition alone would keep menus on single-page hosts and ads that vary between pages, and would
remove quotations and syndicated paragraphs from articles. Markup is therefore a second signal: blocks
it marks as boilerplate are dropped, and a repeated paragraph inside the article is kept unless it
appears on most of the host's pages.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lower,
    regexp_extract,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_digest

from quotemill.llm.batches import map_slices, map_texts, null_to_empty
from quotemill.llm.html_blocks import PROSE_TAGS, Block, Page
from quotemill.llm.suffix_array import find_repeated_substrings
from quotemill.skew import join_lookup
from quotemill.sources.scratch import materialize

MIN_REPEAT_CHARS = 20

# A block found on this fraction of a host's pages is boilerplate, even if it is a paragraph.
_SITEWIDE_SHARE = 0.8
# Minimum number of pages needed to override an article element or to drop all of a page's text.
_MIN_EVIDENCE_PAGES = 5
# An article element with less than this fraction of page-specific text is a near-duplicate, not a template.
_MIN_OWN_SHARE = 0.25
_MAX_LINK_SHARE = 0.5
_HEADLINE_WEIGHT = 4
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
_STREAM_SCHEMA = "struct<tokens: binary, suffixes: array<struct<offset: int, shortest: int, longest: int>>>"

# Pairs of (block, number of pages that share it).
CountedBlocks = list[tuple[Block, int]]


def extract_main_text(
    pages: DataFrame, min_repeat_chars: int = MIN_REPEAT_CHARS
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for every row, dropping other columns.

    The text is the article's blocks in page order, joined by single spaces, with character references
    decoded and whitespace collapsed. A run of blocks needs at least ``min_repeat_chars`` characters to
    count as a repeat.

    Null, empty or boilerplate-only HTML yields an empty string. Pages without a URL are grouped under
    one host. Pages with the same host and HTML count as one page, so duplicates are not mistaken for
    boilerplate. Duplicate rows and rows with null ids are preserved. Empty input yields empty output.
    """
    host = regexp_extract(lower(null_to_empty(col("url"))), _HOST_PATTERN, 1)
    html = col("html")
    page_key = xxhash64(host, null_to_empty(html)).alias("page")
    stream = map_texts(
        partial(_build_token_streams, min_chars=min_repeat_chars),
        _STREAM_SCHEMA,
        html,
        host,
    )
    streams_df = materialize(
        pages.select(page_key, stream.alias("stream"))
        .select("page", "stream.*")
        .distinct()
    )
    repeats = find_repeated_substrings(streams_df).groupBy("page")
    repeats = materialize(
        repeats.agg(
            collect_list(struct("offset", "length", "n_pages")).alias("repeats")
        )
    )

    # HTML dominates the join's shuffle size, and the shuffle codec alone would compress it far less.
    compressed_df = pages.select(
        "page_id",
        "url",
        page_key,
        map_texts(_compress_html, "binary", html).alias("packed"),
    )
    joined_df = join_lookup(compressed_df, repeats, ["page"], "left")
    text = map_slices(
        partial(_extract_batch_texts, min_chars=min_repeat_chars),
        "string",
        col("packed"),
        col("repeats"),
    )
    return joined_df.select("page_id", "url", text.alias("text"))


def _compress_html(htmls: pa.Array) -> list[bytes]:
    return list(
        map(
            zstandard.ZstdCompressor().compress,
            htmls.cast(pa.large_binary()).to_pylist(),
        )
    )


def _build_token_streams(
    htmls: pa.Array, hosts: pa.Array, min_chars: int
) -> list[tuple[bytes, list[tuple[int, int, int]]]]:
    """Build each page's tokens and suffixes. Token hashes include the host to prevent cross-host matches.

    Each stream ends with a host-specific separator, whose repeat count is the host's page count.
    """
    streams = []
    for html, host in zip(htmls.to_pylist(), hosts.to_pylist()):
        page = Page(html)
        tokens = _tokens(page, host)
        suffixes, seen = [(len(tokens), 1, 1)], set()
        for offset, lengths in _iter_minimal_runs(page.blocks, min_chars):
            runs = {
                b"".join(tokens[offset : offset + length]): length for length in lengths
            }
            if new_lengths := [
                length for run, length in runs.items() if run not in seen
            ]:
                suffixes.append((offset, new_lengths[0], new_lengths[-1]))
                seen.update(runs)
        streams.append((b"".join([*tokens, xxh3_64_digest(host.encode())]), suffixes))
    return streams


def _tokens(page: Page, host: str = "") -> list[bytes]:
    return [
        xxh3_64_digest(f"{host}/{page.places[block.place].tag}/{block.text}".encode())
        for block in page.blocks
    ]


def _iter_minimal_runs(
    blocks: list[Block], min_chars: int
) -> Iterator[tuple[int, range]]:
    """Yield each offset with the lengths of the minimal runs of blocks that start there.

    A minimal run has at least ``min_chars`` characters, but would not without its first or last block.
    Every longer run is a union of minimal runs, so suffixes never need to be compared any further.
    """
    char_offsets = [0, *accumulate(len(block.text) for block in blocks)]
    for offset in range(len(blocks)):
        end = bisect_left(char_offsets, char_offsets[offset] + min_chars)
        if end <= len(blocks):
            last_end = max(
                end, bisect_left(char_offsets, char_offsets[offset + 1] + min_chars) - 1
            )
            yield offset, range(end - offset, last_end - offset + 1)


def _extract_batch_texts(
    packed: pa.Array, repeats: pa.Array, min_chars: int
) -> list[str]:
    htmls = map(zstandard.ZstdDecompressor().decompress, packed.to_pylist())
    return [
        _extract_page_text(Page(html.decode()), page_repeats or [], min_chars)
        for html, page_repeats in zip(htmls, repeats.to_pylist())
    ]


def _extract_page_text(page: Page, repeats: list[dict], min_chars: int) -> str:
    """Join the unique blocks of the article region and any repeated blocks that belong to its body."""
    page_counts, n_host_pages = _count_pages_per_block(page, repeats, min_chars)
    depth = _wrapper_depth(page)
    content = [
        (block, n)
        for block, n in zip(page.blocks, page_counts)
        if page.places[block.place].furniture_depth <= depth
    ]
    if region := _find_semantic_region(page, content):
        page_specific = [
            (block, n)
            for block, n in region
            if n < max(_SITEWIDE_SHARE * n_host_pages, _MIN_EVIDENCE_PAGES)
        ]
        region = (
            page_specific
            if _count_chars(page_specific) >= _MIN_OWN_SHARE * _count_chars(region)
            else region
        )
    else:
        page_specific = [
            (block, n)
            for block, n in content
            if n == 1 or n < _SITEWIDE_SHARE * n_host_pages
        ]
        region = _infer_content_region(
            page,
            (
                page_specific
                if page_specific or n_host_pages >= _MIN_EVIDENCE_PAGES
                else content
            ),
        )
    min_page_count = min((n for _, n in region), default=1)
    body_path = _max_weight_path(
        (block.place, len(block.text) / n) for block, n in region
    )
    return " ".join(
        block.text
        for block, n in region
        if n == min_page_count
        or block.place == body_path
        or page.places[block.place].tag in PROSE_TAGS
    )


def _count_pages_per_block(
    page: Page, repeats: list[dict], min_chars: int
) -> tuple[list[int], int]:
    """Return the maximum page count of the runs covering each block, and the host's total page count."""
    tokens = _tokens(page)
    counts_by_run = {
        b"".join(
            tokens[repeat["offset"] : repeat["offset"] + repeat["length"]]
        ): repeat["n_pages"]
        for repeat in repeats
    }
    page_counts = [1] * len(tokens)
    for offset, lengths in _iter_minimal_runs(page.blocks, min_chars):
        for run in (slice(offset, offset + length) for length in lengths):
            if n_pages := counts_by_run.get(b"".join(tokens[run])):
                page_counts[run] = [max(n, n_pages) for n in page_counts[run]]
    return page_counts, counts_by_run.get(b"", 1)


def _wrapper_depth(page: Page) -> int:
    """Count the boilerplate-like wrappers, such as a page-wide form, around the page's only article."""
    paths = [page.places[block.place] for block in page.blocks]
    if any(path.tag in PROSE_TAGS and not path.furniture_depth for path in paths):
        return 0
    return min(
        (path.furniture_depth for path in paths if path.tag == "h1" and path.declared),
        default=0,
    )


def _find_semantic_region(page: Page, content: CountedBlocks) -> CountedBlocks:
    """Return the blocks of the ``article`` (or else ``main``) element with the most page-specific text, if any."""
    candidates = [(page.places[block.place].declared, block, n) for block, n in content]
    candidates = [candidate for candidate in candidates if candidate[0] is not None]
    candidates = [
        candidate
        for candidate in candidates
        if page.places[candidate[0]].tag == "article"
    ] or candidates
    best_container = _max_weight_path(
        (container, len(block.text) / n) for container, block, n in candidates
    )
    return [
        (block, n) for container, block, n in candidates if container == best_container
    ]


def _infer_content_region(page: Page, content: CountedBlocks) -> CountedBlocks:
    """Return the headline and the blocks of the container with the most page-specific text, minus link lists.

    Text length is averaged per element, so a long comment thread cannot outweigh the article. Text next
    to the headline gets extra weight.
    """
    paths = page.places
    prose = [
        (block, n)
        for block, n in content
        if block.link_chars <= _MAX_LINK_SHARE * len(block.text)
    ]
    headline_parents = {
        paths[block.place].parent
        for block, _ in prose
        if paths[block.place].tag == "h1"
    }

    def score_block(block: Block, n_pages: int) -> tuple[int, float]:
        container = (
            paths[block.place].parent
            if paths[block.place].tag in PROSE_TAGS
            else block.place
        )
        weight = (
            _HEADLINE_WEIGHT
            if headline_parents & {container, paths[container].parent}
            else 1
        )
        return (
            container,
            weight * len(block.text) / n_pages / page.n_elements[container],
        )

    best_container = _max_weight_path(score_block(block, n) for block, n in prose)
    subtree = {best_container}
    subtree.update(
        path_id for path_id, path in enumerate(paths) if path.parent in subtree
    )
    return [
        (block, n)
        for block, n in prose
        if block.place in subtree or paths[block.place].tag == "h1"
    ]


def _count_chars(blocks: CountedBlocks) -> int:
    return sum(len(block.text) for block, _ in blocks)


def _max_weight_path(path_weights: Iterator[tuple[int, float]]) -> int | None:
    """Return the id of the path with the highest total weight, breaking ties by first occurrence."""
    totals = Counter()
    for path_id, weight in path_weights:
        totals[path_id] += weight
    return max(totals, key=totals.get, default=None)
