"""Name normalization for matching spelling variants and building filesystem-safe names."""

import html
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    lit,
    lower,
    md5,
    nullif,
    regexp_replace,
    replace,
    split,
    substring,
    translate,
    trim,
    upper,
)

# Canonical abbreviations for words that stock listings may spell out or abbreviate.
ABBREVIATIONS = {
    "COMPANY": "CO",
    "CORPORATION": "CORP",
    "HOLDINGS": "HLDGS",
    "INCORPORATED": "INC",
    "INTERNATIONAL": "INTL",
    "LIMITED": "LTD",
}

# Legal suffixes of company names, as normalized by :func:`tokenize_name`.
LEGAL_FORMS = ("AG", "CO", "CORP", "INC", "LLC", "LP", "LTD", "NV", "PLC", "SA")

# Series marker of a fund or issue: a single letter, a Roman numeral or a token containing a digit.
_SERIES_MARKER_PATTERN = r"^(\p{L}|(XC|XL|L?X{0,3})(IX|IV|V?I{0,3})|.*\p{N}.*)$"

# HTML entities left in names scraped from web pages.
_HTML_ESCAPES = ("&amp;", "&#39;", "&apos;", "&quot;", "&nbsp;")

# Unicode ranges for accented Latin letters and full-width forms.
_ASCII_FOLDING_RANGES = (
    range(0x00C0, 0x0250),
    range(0x1E00, 0x1F00),
    range(0xFF01, 0xFF5F),
)

_MAX_SLUG_LENGTH = 40
_DIGEST_LENGTH = 16


def safe_folder_name(name: Column) -> Column:
    """Build a short, filesystem-safe slug. A hash suffix distinguishes even case or whitespace variants."""
    slug = substring(
        regexp_replace(lower(name), "[^a-z0-9]+", "-"), 1, _MAX_SLUG_LENGTH
    )
    return concat(slug, lit("_"), substring(md5(name), 1, _DIGEST_LENGTH))


def tokenize_name(name: Column) -> Column:
    """Split a name into uppercase tokens, removing accents and punctuation and applying abbreviations."""
    return array_remove(split(_normalize_name(name), " "), "")


def name_key(name: Column) -> Column:
    """Concatenate the :func:`tokenize_name` tokens into a match key, or use the raw name if there are none."""
    return coalesce(nullif(replace(_normalize_name(name), lit(" ")), lit("")), name)


def name_stem(name: Column) -> Column:
    """Return the :func:`name_key` without legal suffixes or series markers (see :func:`extract_series_markers`)."""
    base_name = regexp_replace(
        _normalize_name(name), rf"(?<=\S)( AND)?( ({'|'.join(LEGAL_FORMS)})\b)++ ?$", ""
    )
    return array_join(
        F.filter(
            split(base_name, " "), lambda token: ~token.rlike(_SERIES_MARKER_PATTERN)
        ),
        "",
    )


def extract_series_markers(name: Column) -> Column:
    """Extract the numerals and single letters that distinguish companies in a series."""
    return array_join(
        F.filter(
            tokenize_name(name), lambda token: token.rlike(_SERIES_MARKER_PATTERN)
        ),
        " ",
    )


def share_class_root(ticker: Column) -> Column:
    """Trim and uppercase a ticker, and strip any share class suffix such as ``.B``, ``-W`` or ``^A``."""
    return regexp_replace(upper(trim(ticker)), r"(?<=.)[.^-].*", "")


def _normalize_name(name: Column) -> Column:
    for entity in _HTML_ESCAPES:
        name = replace(name, lit(entity), lit(html.unescape(entity)))
    name = replace(
        translate(upper(name), *_build_ascii_folding_map()), lit("&"), lit(" AND ")
    )
    name = regexp_replace(
        regexp_replace(name, r"[.'\p{M}]", ""), r"[^\p{L}\p{N}]+", " "
    )
    for word, abbreviation in ABBREVIATIONS.items():
        name = regexp_replace(name, rf"(?<!\S){word}(?!\S)", abbreviation)
    return regexp_replace(name, r"^ ?THE ", "")


@cache
def _build_ascii_folding_map() -> tuple[str, str]:
    """Build the ``translate`` arguments for characters that decompose to one ASCII character plus any accents."""
    folding_map = {}
    for code_point in (
        code_point for block in _ASCII_FOLDING_RANGES for code_point in block
    ):
        base = "".join(
            c
            for c in unicodedata.normalize("NFKD", chr(code_point))
            if not unicodedata.combining(c)
        )
        if len(base) == 1 and base.isascii():
            folding_map[chr(code_point)] = base.upper()
    return "".join(folding_map), "".join(folding_map.values())
