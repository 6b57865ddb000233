"""End-to-end tests for batch jobs, including reruns and restarts. The malformed lines are synthetic."""

import math
from pathlib import Path

import pytest

from quotemill.jobs import exports, loads
from quotemill.jobs.reports import InputError, Report, ReportJob, ReportScope
from quotemill.plans import files, tickers
from quotemill.sources.csv import read_prices
from quotemill.sources.tables import VersionedTable
from quotemill.sources.text import read_numbered_lines
from tests import golden
from tests.compare import assert_rows_equal, collect_rows
from tests.faults import stopped_before_publishing
from tests.markets import create_market_df, make_listing, make_quote, write_files

MALFORMED_LINE = "AAA,1,x,1,1,1,1,2016-01-04"
N_QUOTES = len(golden.PRICE_LINES) - 1


def read_output_lines(output_dir):
    return [
        line
        for part_file in sorted(Path(output_dir).glob("part-*"))
        for line in part_file.read_text().splitlines()
    ]


def create_report_job(spark, base_dir, bad_prices=(), bad_stocks=(), strict=False):
    price_files = {
        "1.csv": golden.PRICE_LINES[:20],
        "2.csv": [*golden.PRICE_LINES[20:], *bad_prices],
    }
    prices_dir = write_files(base_dir / "prices", price_files)
    stocks_dir = write_files(
        base_dir / "stocks", {"1.csv": [*golden.STOCK_LINES, *bad_stocks]}
    )
    return ReportJob(spark, prices_dir, stocks_dir, str(base_dir / "out"), strict)


def test_interrupted_job_resumes_and_writes_expected_report_formats(spark, tmp_path):
    job = create_report_job(
        spark, tmp_path, bad_prices=[MALFORMED_LINE, ""], bad_stocks=["X,NYSE"]
    )
    with stopped_before_publishing("sector_report"):
        job.run()
    assert [job.is_finished(report) for report in Report] == [True, False, False]
    committed_files = set(Path(job.path(Report.TICKER)).iterdir())

    # The input files change between runs, but the remaining reports must stay consistent with the first.
    resumed_job = create_report_job(
        spark,
        tmp_path,
        bad_prices=["EEE,1,1,1,1,1,1,2018-12-31"],
        bad_stocks=["X,NYSE"],
    )
    assert_rows_equal(
        resumed_job.run(), [(1, 7, 2), (2, 3, 3), (3, 2, 3)], ordered=True
    )
    assert set(Path(job.path(Report.TICKER)).iterdir()) == committed_files

    ticker_lines = read_output_lines(job.path(Report.TICKER))
    assert ticker_lines[0] == "(AAA,150.0,50.0,125.0,138)"
    assert [line[1:4] for line in ticker_lines] == [
        row[1] for row in golden.EXPECTED_TICKER_STATS
    ]
    energy_line, unknown_line, tech_line = read_output_lines(job.path(Report.SECTOR))
    assert unknown_line == (
        "Risultati per il settore : N/A: Per l' anno 2018 : Volume annuale medio: 7.00 , "
        "Percentuale annuale media: 0.00, Quotazione giornaliera media: 30.00"
    )
    assert "media: 80.00 - Per l' anno 2017 : " in energy_line
    assert "anno 2008" not in tech_line and "anno 2019" in tech_line
    assert sorted(read_output_lines(job.path(Report.TREND))) == [
        "((2016: +10%,2017: -5%,2018: +25%),ALPHA, INC.; BETA CORP)",
        "((2016: 0%,2017: -2%,2018: +3%),DELTA CO; GAMMA, LTD.)",
    ]


def test_rerun_in_same_output_dir_rejects_different_input_or_scope(spark, tmp_path):
    job = create_report_job(spark, tmp_path)
    published_rows = collect_rows(job.publish(Report.TICKER))
    other_dir = write_files(
        tmp_path / "other", {"1.csv": ["NEW,1,1,1,1,1,1,2016-01-04"]}
    )
    for prices_dir, scope in (
        (other_dir, ReportScope()),
        (f"{tmp_path}/prices", ReportScope(start="2015-01-01")),
    ):
        rerun_job = ReportJob(spark, prices_dir, None, f"{tmp_path}/out", scope=scope)
        with pytest.raises(InputError, match="holds reports of"):
            rerun_job.run([Report.TICKER])
        with pytest.raises(InputError, match="holds reports of"):
            rerun_job.publish(Report.TICKER)
    same_input_job = ReportJob(
        spark, f"file://{tmp_path}/prices/", None, f"{tmp_path}/out"
    )
    assert_rows_equal(same_input_job.publish(Report.TICKER), published_rows)


def test_resumed_job_does_not_unpack_again_or_store_raw_quotes(
    spark, sample_dir, awkward_dir, tmp_path
):
    first_run_rows = collect_rows(
        files.ticker_report_job(spark, sample_dir, str(tmp_path))
    )
    written_paths = set(tmp_path.rglob("*"))
    assert_rows_equal(
        files.ticker_report_job(spark, sample_dir, str(tmp_path)), first_run_rows
    )
    assert set(tmp_path.rglob("*")) == written_paths
    n_stored, n_lines = (
        VersionedTable(spark, tmp_path / "loaded_prices")
        .read()
        .selectExpr("count(*)", "sum(n_rows)")
        .first()
    )
    assert n_stored < n_lines / 4
    with pytest.raises(InputError, match="holds reports of"):
        files.ticker_report_job(spark, awkward_dir, str(tmp_path))


def test_strict_job_writes_no_reports_until_all_inputs_are_valid(spark, tmp_path):
    job = create_report_job(spark, tmp_path, bad_stocks=["X,NYSE"], strict=True)
    with pytest.raises(InputError, match="1 malformed"):
        job.run()
    assert not any(map(job.is_finished, Report))
    assert_rows_equal(
        create_report_job(spark, tmp_path, strict=True).run([2]), [(2, 3, 0)]
    )
    assert [job.is_finished(report) for report in Report] == [False, True, False]


def test_ranking_report_round_trips_without_precision_loss(spark, sample_dir, tmp_path):
    files.write_report(spark, sample_dir, str(tmp_path / "ranking"))
    parsed = [
        (
            ticker,
            None if change == "NaN" else float(change),
            float(low),
            float(high),
            int(volume),
        )
        for ticker, change, low, high, volume in (
            line[1:-1].rsplit(",", 4)
            for line in read_output_lines(tmp_path / "ranking")
        )
    ]
    assert parsed == collect_rows(tickers.sort_by_change(spark, sample_dir))


def test_load_prices_is_idempotent_and_loads_or_quarantines_every_record(
    spark, tmp_path
):
    path = write_files(
        tmp_path / "in",
        {"a.csv": golden.PRICE_LINES * 2, "b.csv": [MALFORMED_LINE, MALFORMED_LINE]},
    )
    loads.load_prices(spark, path, tmp_path / "table")
    result = loads.load_prices(spark, path, tmp_path / "table")
    assert VersionedTable(spark, tmp_path / "table").read().count() == 2 * N_QUOTES + 2
    assert result.rows.count() == 2 * N_QUOTES
    assert [
        (Path(file).name, *rest) for file, *rest in collect_rows(result.quarantine)
    ] == [("b.csv", MALFORMED_LINE, "close")] * 2


def test_load_stocks_deduplicates_and_overwrites_previous_load(spark, tmp_path):
    loads.load_stocks(
        spark,
        write_files(tmp_path / "old", {"a.csv": golden.STOCK_LINES}),
        tmp_path / "table",
    )
    path = write_files(
        tmp_path / "new", {"a.csv": ["X,,N,S,I", "X", "X"], "b.csv": ['"X","",N,S,I']}
    )
    result = loads.load_stocks(spark, path, tmp_path / "table")
    assert_rows_equal(result.rows, [("X", "", "N", "S", "I")])
    assert result.n_malformed == 2


def test_strict_load_ingests_each_valid_file_exactly_once(spark, tmp_path):
    path = write_files(
        tmp_path / "in",
        {
            "a.csv": golden.PRICE_LINES,
            "b.csv": [*golden.PRICE_LINES[:3], MALFORMED_LINE],
        },
    )
    table = loads.StrictPriceTable(spark, tmp_path / "table")
    table.load(read_numbered_lines(spark, path))
    lines = read_numbered_lines(
        spark, write_files(tmp_path / "in", {"c.csv": golden.PRICE_LINES[1:2]})
    )
    with stopped_before_publishing("_versions"):
        table.load(lines)
    table.load(lines)
    expected = [
        (N_QUOTES + 1, 1, 0, None, True, N_QUOTES),
        (4, 1, 1, 4, False, 0),
        (1, 0, 0, None, True, 1),
    ]
    assert_rows_equal(
        table.verdicts().orderBy("file_name").drop("file_name"), expected, ordered=True
    )


def test_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    sectors = {
        "A": None,
        " a ": "Tech",
        'Q",\\': "TECH",
        "#": "TECH ",
        "𠮷": "OIL, GAS/..",
        "null": "007",
    }
    rows = [
        make_quote(
            ticker, "2016-01-04", 0.1 + 0.2, 2**62, open=None, low=1e-300, high=1e22
        )
        for ticker in sectors
    ]
    prices = create_market_df(spark, "prices", rows)
    exports.export_sector_files(
        prices,
        create_market_df(spark, "stocks", [make_listing("A", sector="GONE")]),
        tmp_path,
    )
    stocks = create_market_df(
        spark,
        "stocks",
        [make_listing(ticker, sector=sector) for ticker, sector in sectors.items()],
    )
    export_path = exports.export_sector_files(prices, stocks, tmp_path)

    expected = [(*row, sectors[row[0]] or "", 2016) for row in collect_rows(prices)]
    assert sorted(collect_rows(exports.read_sector_files(spark, tmp_path))) == sorted(
        expected
    )
    assert sorted(collect_rows(read_prices(spark, tmp_path, strict=True))) == sorted(
        collect_rows(prices)
    )
    assert len(
        {
            partition_dir.name.lower()
            for partition_dir in Path(export_path).glob("folder=*")
        }
    ) == len(sectors)


def test_compaction_keeps_one_intact_quote_and_quarantines_invalid_rows(
    spark, tmp_path
):
    rows = [
        make_quote("A", "2016-01-04", close, open=9 - close)
        for close in (1.0, 2.0, 2.0, math.nan)
    ]
    compacted_df = exports.compact_daily_quotes(
        create_market_df(spark, "prices", [*rows, make_quote("A", None, None)]),
        tmp_path,
    )
    assert_rows_equal(compacted_df.select("open", "close", "n_quotes"), [(7.0, 2.0, 3)])
    assert VersionedTable(spark, tmp_path / "unusable").read().count() == 2
