"""Helpers for locating and parsing the JSON files of the ``tokenizers`` library."""

import os
import re
from pathlib import Path

# Byte-level vocabularies store visible bytes as is and map the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTE_MAP = dict(
    enumerate(
        (
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ),
        256,
    )
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass the folder that holds {name}, or set TOKENIZER_DIR to it."
        )
    return str(Path(directory) / name)


def token_to_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary entry to its raw bytes."""
    return token.translate(_NON_PRINTABLE_BYTE_MAP).encode("latin-1")


def special_token_pattern(spec: dict) -> re.Pattern:
    """Return a regex matching the added tokens, which a tokenizer extracts before any other processing."""
    contents = sorted(
        (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
    )
    return re.compile("|".join(map(re.escape, contents)) or r"[^\s\S]")
