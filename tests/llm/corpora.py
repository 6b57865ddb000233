"""Small test corpora. All texts, credentials and insults are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.markets import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ba de ki lo mu na pe ri so tu va zé ño".split()
# Names the operators use for their output and intermediate columns.
_CONFLICTING_COLUMNS = """accepted chances component_id contaminated count digest document earlier findings fingerprint first group
    identity ids key length marks n_bytes n_tokens offset packed page part piece place repeats row score sequence_id
    shard size sketch slot spans start stream strength""".split()


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate a text of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


LONG_TEXT = generate_text(0, 150_000)

# Covers nulls, empty and very long texts, duplicate texts, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (None, generate_text(1)),
    (None, None),
    (4, generate_text(1)),
    (5, generate_text(2)),
    (5, generate_text(2)),
    (6, "One"),
    (6, "𠮷野家 İstanbul ΟΔΟΣ \0 <|endoftext|> it's"),
    (-(2**62), LONG_TEXT),
]


def create_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def create_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of ``EDGE_CASE_ROWS`` with extra columns that test for name collisions."""
    return with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any ``_CONFLICTING_COLUMNS`` missing from ``df``, each with its own name as the value."""
    return df.withColumns(
        {name: lit(name) for name in _CONFLICTING_COLUMNS if name not in df.columns}
    )
