"""Exact token counting with a compiled transducer, without materializing tokens.

A transducer is sequential, so texts are split into chunks that are processed in lockstep, one array
lookup per byte. A chunk's *state map* maps an entry state to an exit state and a token count. Maps
compose associatively, so a parallel prefix scan combines a text's maps in a logarithmic number of
steps (Mytkowicz, Musuvathi and Schulte, "Data-Parallel Finite-State Machines", 2014).

A map is computed only for its chunk's reachable entry states. The bytes preceding a chunk almost
always narrow these down to a single state.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from quotemill.llm.batches import map_texts, null_to_empty, broadcast_with_worker_cache
from quotemill.llm.transducer import END, START_STATE, Transducer, read_word_level_spec

CHUNK_BYTES = 256
MAX_STATES = 2**18

_LOOKBACK_BYTES = 24


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row, without a shuffle.

    Counts match the ``tokenizers`` file at ``tokenizer_path``, which is read only on the driver. No
    tokens are added or truncated, and a special token that appears in a text counts as one token.
    Null and empty texts have zero tokens. Runtime is linear in text length, even for a single long word.
    Duplicate rows and null ids are preserved; other columns are dropped.
    """
    get_transducer = broadcast_with_worker_cache(
        docs.sparkSession, read_word_level_spec(tokenizer_path), Transducer
    )

    def count_batch_tokens(texts: pa.Array) -> np.ndarray:
        if len(get_transducer()) > MAX_STATES:
            get_transducer().clear()
        return count_by_chunks(get_transducer(), texts.to_pylist())

    text = col("text")
    n_bytes = octet_length(null_to_empty(text)).cast("long")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        map_texts(count_batch_tokens, "long", text).alias("n_tokens"),
    )


def count_by_chunks(
    transducer: Transducer, texts: Sequence[str], chunk_bytes: int = CHUNK_BYTES
) -> np.ndarray:
    """Return the token count of each text. The result does not depend on ``chunk_bytes``."""
    inputs = [transducer.input_for(text) for text in texts]
    n_chunks = np.array([len(data) // chunk_bytes + 1 for data in inputs])
    padded = b"".join(
        data.ljust(n * chunk_bytes, END) for data, n in zip(inputs, n_chunks)
    )
    chunks = np.frombuffer(padded, np.uint8).reshape(-1, chunk_bytes)
    end_offsets = n_chunks.cumsum()
    return _compose_state_maps(
        *_build_state_maps(transducer, chunks, last_chunks=end_offsets - 1)
    )[end_offsets - n_chunks]


def _build_state_maps(
    transducer: Transducer, chunks: np.ndarray, last_chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count of every state map entry and the index of its successor in the next chunk.

    Entry ``k`` is for chunk ``k`` in its predicted state; entries for other reachable states follow.
    The end of a text points to the sentinel entry at index -1, which emits no tokens and points to itself.
    """
    predicted_states, _ = transducer.run(
        np.full(len(chunks), START_STATE),
        np.roll(chunks[:, -_LOOKBACK_BYTES:], 1, axis=0),
    )
    exit_states, counts = transducer.run(predicted_states, chunks)
    default_successors = np.arange(1, len(chunks) + 1)
    default_successors[last_chunks] = -1
    counts = counts.tolist()
    successors = default_successors.tolist()
    entry_index = {}
    mispredictions = [
        (i, i + 1, exit_states.item(i))
        for i in np.flatnonzero(exit_states[:-1] != predicted_states[1:]).tolist()
    ]
    while mispredictions:
        source, chunk, state = mispredictions.pop()
        if (chunk, state) not in entry_index:
            entry_index[chunk, state] = len(counts)
            exit_state, count = transducer.run_one(state, chunks[chunk].tobytes())
            counts.append(count)
            successors.append(default_successors[chunk])
            if (
                default_successors[chunk] >= 0
                and exit_state != predicted_states[chunk + 1]
            ):
                mispredictions.append(
                    (entry_index[chunk, state], chunk + 1, exit_state)
                )
        successors[source] = entry_index[chunk, state]
    return np.array([*counts, 0]), np.array([*successors, -1])


def _compose_state_maps(counts: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Sum token counts from each entry to the end of its text. Pointer jumping doubles the span each step."""
    while (successors >= 0).any():
        counts = counts + counts[successors]
        successors = successors[successors]
    return counts
