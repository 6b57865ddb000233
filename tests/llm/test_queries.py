"""Tests for the built-in corpus queries and the pipeline. The injected texts and the secret token are synthetic."""

import hashlib
import html
import re
import zlib

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, length, lit, when

import corpus_pipeline
from quotemill.llm import queries
from quotemill.llm.learning import is_held_out
from quotemill.sources.scratch import materialize
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.markets import create_df

BENCHMARK_ITEM = generate_text(500, 30)
SECRET_TOKEN = "9f3c1a7e5b0d48c2e6a1f7b3d9054c8e"
CLEAN_TEXTS = {n: generate_text(n, 60 + 10 * n) for n in range(60)}
LOW_QUALITY_TEXTS = {
    n: " ".join(f"{word.upper()}!!" for word in generate_text(n).split())
    for n in range(100, 120)
}
INJECTED_TEXTS = {
    200: CLEAN_TEXTS[3],
    201: f"{CLEAN_TEXTS[59]} more",
    202: f"{generate_text(202)} {BENCHMARK_ITEM}",
    203: f"token: {SECRET_TOKEN} {generate_text(203)}",
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def with_document_columns(df):
    return df.withColumns(
        {"lang": lit(None).cast("string"), "n_chars": length("text").cast("long")}
    )


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": with_document_columns(
            create_df(
                spark,
                DOCUMENTS_SCHEMA,
                (CLEAN_TEXTS | LOW_QUALITY_TEXTS | INJECTED_TEXTS).items(),
            )
        ),
        "labels": create_df(
            spark,
            "doc_id long, quality int",
            [(n, int(n in CLEAN_TEXTS)) for n in CLEAN_TEXTS | LOW_QUALITY_TEXTS],
        ),
        "benchmark": create_df(
            spark,
            "item_id long, text string",
            [(10, BENCHMARK_ITEM), (9, BENCHMARK_ITEM), (1, generate_text(501, 30))],
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_its_injected_defects(spark, planted_dir):
    docs = original = queries.read_table(spark, planted_dir, "documents")
    remaining_ids = set(CLEAN_TEXTS | LOW_QUALITY_TEXTS | INJECTED_TEXTS)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(LOW_QUALITY_TEXTS), {200, 201}, {202}, set()]
    ):
        docs, remaining_ids = (
            materialize(stage(spark, docs, planted_dir)),
            remaining_ids - dropped_ids,
        )
        assert docs.dtypes == original.dtypes
        assert sorted(row.doc_id for row in docs.collect()) == sorted(remaining_ids)
    texts = CLEAN_TEXTS | {203: INJECTED_TEXTS[203].replace(SECRET_TOKEN, "[REDACTED]")}
    assert_rows_equal(docs, [(n, text, None, len(text)) for n, text in texts.items()])
    assert_rows_equal(
        corpus_pipeline.run(spark, planted_dir), queries.packing_manifest_of(docs)
    )


@pytest.mark.parametrize(
    ("number", "n_kept"), [(0, 11), (1, 6), (2, 11), (3, 11), (4, 11)]
)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, planted_dir, number, n_kept
):
    _, stage = corpus_pipeline.STAGES[number]
    docs = with_conflicting_columns(
        with_document_columns(create_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS))
    )
    result = stage(spark, docs, planted_dir)
    if stage is corpus_pipeline.pack:
        assert result.filter("piece = 0").count() == n_kept
    else:
        output_rows = collect_rows(result)
        assert (
            result.dtypes == docs.dtypes
            and len(output_rows) == n_kept
            and set(output_rows) <= set(collect_rows(docs))
        )
    assert stage(spark, materialize(docs.limit(0)), planted_dir).isEmpty()


def test_queries_return_expected_digests(spark, planted_dir):
    overlap = queries.benchmark_overlap(spark, planted_dir).filter("doc_id IN (0, 202)")
    assert_rows_equal(
        overlap,
        [(0, 60, 0, 0, sha256(""), False), (202, 150, 30, 2, sha256("10,9"), True)],
    )
    secrets = queries.secret_findings(spark, planted_dir).filter("doc_id IN (0, 203)")
    pattern_spans = "assign:0:39,hex:7:39"
    assert_rows_equal(
        secrets,
        [
            (0, 0, 0, 0, sha256(""), ""),
            (203, 1, 0, 1, sha256(pattern_spans), f"{pattern_spans},entropy:7:39"),
        ],
    )
    manifest = (
        queries.shard_manifest(spark, planted_dir)
        .filter("doc_id = 0")
        .drop("shard", "slot")
    )
    assert_rows_equal(
        manifest,
        [
            (
                0,
                len(CLEAN_TEXTS[0].encode()) + 8,
                zlib.crc32(CLEAN_TEXTS[0].encode()),
                "bytes",
                None,
            )
        ],
    )
    groups = queries.near_duplicates(spark, planted_dir).filter(
        col("fingerprint").rlike("^[0-9a-f]{16}$")
    )
    expected = {n: n for n in CLEAN_TEXTS | LOW_QUALITY_TEXTS | INJECTED_TEXTS} | {
        200: 3,
        201: 59,
    }
    assert_rows_equal(groups.drop("fingerprint"), expected.items())


def test_secret_assignment_span_starts_at_keyword(spark, tmp_path):
    # These are fake credentials used only for testing.
    cases = {
        '𠮷é my_API_Key\' :  "hunter2" passwd=short': (1, 0, 0, "assign:6:26"),
        f"token={'a' * 24} secret: AKIA{'A' * 16}": (
            2,
            1,
            1,
            "assign:0:30,hex:6:30,assign:31:59,access:39:59",
        ),
        "secret=token: abcdefg": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    create_documents_df(spark, list(cases)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (doc_id, *counts, sha256(spans), spans)
        for doc_id, (*counts, spans) in enumerate(cases.values())
    ]
    assert_rows_equal(queries.secret_findings(spark, str(tmp_path)), expected)


def test_sample_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(queries.BENCHMARK_OVERLAP_SQL).fetchall()
    assert {contaminated for *_, contaminated in expected} == {True, False}
    assert_rows_equal(queries.benchmark_overlap(spark, sample_dir), expected)


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in collect_rows(
        queries.read_table(spark, sample_dir, "pages")
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, sample_dir), expected)


def test_over_limit_flags_only_documents_exceeding_context_length(spark, sample_dir):
    ranges = (
        queries.token_counts(spark, sample_dir)
        .groupBy("over_limit")
        .agg(F.min("n_tokens"), F.max("n_tokens"))
    )
    (_, _, max_within_limit), (_, min_over_limit, _) = sorted(collect_rows(ranges))
    assert max_within_limit <= 2048 < min_over_limit


@pytest.mark.parametrize(
    ("query", "decision", "label", "least"),
    [
        (queries.quality_scores, "predicted", "quality", 0.97),
        (queries.toxicity_scores, "toxic", "toxic", 0.93),
    ],
)
def test_held_out_accuracy_meets_threshold_without_label_leakage(
    spark, sample_dir, tmp_path, query, decision, label, least
):
    labels = queries.read_table(spark, sample_dir, "labels")
    held_out = is_held_out(col("doc_id"))
    scores = materialize(query(spark, sample_dir))
    held_out_predictions = scores.select(
        "doc_id", col(decision).cast("int").alias("guess")
    ).join(labels.filter(held_out), "doc_id")
    assert (
        held_out_predictions.agg(avg((col("guess") == col(label)).cast("int"))).first()[
            0
        ]
        >= least
    )

    flipped_label = when(held_out, 1 - col(label)).otherwise(col(label))
    labels.withColumn(label, flipped_label).write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows_equal(query(spark, str(tmp_path)), scores)
