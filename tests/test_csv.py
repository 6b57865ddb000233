"""Tests for CSV parsing and validation. The malformed lines are synthetic."""

import csv
import gzip
import io

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from quotemill.sources.csv import (
    validate_price_lines,
    validate_stock_lines,
    read_prices,
    read_stocks,
    parse_stock_lines,
)
from quotemill.sources.text import read_lines, read_numbered_lines, unpack_archive
from tests.compare import assert_rows_equal, collect_rows
from tests.markets import make_archive_rows, day, create_market_df, write_files

VALID_LINE = "A,1,2,3,4,5,6,2016-01-04"
VALID_ROW = ("A", 1.0, 2.0, 3.0, 4.0, 5.0, 6, day("2016-01-04"))


def create_price_lines_df(spark, lines):
    return create_market_df(
        spark, "price_lines", make_archive_rows({"file.csv": list(lines)})
    )


def test_rejection_reason_is_first_failed_validation(spark):
    expected_reasons = {
        VALID_LINE: None,
        f"{VALID_LINE},surplus,": None,
        '"A","1","2","3","4","5","6","2016-01-04"': None,
        "A,x,2,,NaN,null,6,2016-01-04": None,
        'ticker,"': None,
        "": "fields",
        "ticker": "fields",
        "A,1,2,3,4,5,6": "fields",
        f'"{VALID_LINE}': "fields",
        f'"B"{VALID_LINE}': "fields",
        f'{VALID_LINE},sur"plus': "fields",
        '"",1,x,3,4,5,x,x': "ticker",
        "A,1,NaN,3,4,5,x,x": "close",
        "A,1,2,3,4,5,1.5,x": "volume",
        "A,1,2,3,4,5,6,": "date",
    }
    assert (
        dict(
            collect_rows(
                validate_price_lines(
                    create_price_lines_df(spark, expected_reasons)
                ).select("line", "reason")
            )
        )
        == expected_reasons
    )


def test_stock_fields_are_unquoted_and_otherwise_unchanged(spark):
    listings = {
        'X,NYSE,X CO,"OIL, GAS",DRILLING': (
            "X",
            "NYSE",
            "X CO",
            "OIL, GAS",
            "DRILLING",
        ),
        'X,NYSE,"X, INC.","A, B","C, D"': ("X", "NYSE", "X, INC.", "A, B", "C, D"),
        'X,NYSE,"X ""Y"", CO","""","A\\"': ("X", "NYSE", 'X "Y", CO', '"', "A\\"),
        '"ticker",, x ,"",': ("ticker", "", " x ", "", ""),
    }
    assert_rows_equal(
        parse_stock_lines(create_price_lines_df(spark, listings)), listings.values()
    )


@hypothesis_settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(*[st.text('a,"\\ É𠮷\t#', max_size=4)] * 5), min_size=30, max_size=60
    )
)
def test_csv_writer_output_round_trips(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert_rows_equal(
        parse_stock_lines(create_price_lines_df(spark, buffer.getvalue().splitlines())),
        [row for row in records if row[0]],
    )


def test_long_lines_do_not_cause_stack_overflow(spark):
    escaped_quotes = 'a""' * 100_000
    fields = ',"a"' * 100_000
    lines = [
        f'X,NYSE,"{escaped_quotes}",S,I',
        f"X{fields}",
        f'X,NYSE,"{escaped_quotes}',
        f'X{fields}"',
    ]
    validated_df = validate_stock_lines(create_price_lines_df(spark, lines)).select(
        "line_no", "reason"
    )
    assert_rows_equal(
        validated_df, [(1, None), (2, None), (3, "fields"), (4, "fields")]
    )


def test_read_prices_handles_headers_line_endings_and_compression(spark, tmp_path):
    (tmp_path / "windows.csv").write_bytes(
        f"﻿ticker,open\r\n{VALID_LINE}\r\nticker,open\r\n{VALID_LINE}".encode()
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(VALID_LINE.encode()))
    (tmp_path / "header.csv").write_text("ticker,open\n")
    assert_rows_equal(read_prices(spark, tmp_path), [VALID_ROW] * 3)


def test_strict_read_fails_regardless_of_filters_and_column_pruning(spark, tmp_path):
    path = write_files(
        tmp_path, {"prices.csv": [VALID_LINE, "B,1,2,3,4,5,1.5,2016-01-04"]}
    )
    with pytest.raises(SparkRuntimeException, match=r"Malformed line \(volume\): B,1"):
        read_prices(spark, path).filter("ticker = 'A'").select("close").collect()
    with pytest.raises(SparkRuntimeException, match="Malformed line"):
        read_prices(spark, path).count()
    assert_rows_equal(read_prices(spark, path, strict=False), [VALID_ROW])


def test_strict_stock_read_fails_on_missing_fields(spark, tmp_path):
    with pytest.raises(SparkRuntimeException, match=r"Malformed line \(fields\)"):
        read_stocks(spark, write_files(tmp_path, {"stocks.csv": ["X,NYSE"]})).collect()


def test_line_numbers_are_consecutive_across_file_splits(spark, settings, tmp_path):
    settings("spark.sql.files.maxPartitionBytes", "500")
    settings("spark.sql.files.openCostInBytes", "1")
    line_counts = {"long.csv": 900, "short.csv": 3, "tiny.csv": 1}
    path = write_files(
        tmp_path,
        {
            name: [str(n + 1) for n in range(n_lines)]
            for name, n_lines in line_counts.items()
        },
    )
    expected = [
        (n + 1, str(n + 1)) for n_lines in line_counts.values() for n in range(n_lines)
    ]
    assert_rows_equal(
        read_numbered_lines(spark, path).select("line_no", "line"), expected
    )


def test_unpack_archive_handles_special_file_names(spark):
    names = [
        "",
        "_hidden.csv",
        ".dot",
        "a/b=c.csv",
        "É [1]*.csv",
        "x._COPYING_",
        "n" * 300,
    ]
    path = unpack_archive(
        create_market_df(
            spark,
            "price_lines",
            make_archive_rows({name: [f" {name}", ""] for name in names}),
        )
    )
    assert_rows_equal(
        read_lines(spark, path).select("line"),
        [(line,) for name in names for line in (f" {name}", "")],
    )
