"""Predefined queries over a corpus directory, each a function of ``(spark, data_dir)``.

The directory contains the Parquet tables ``documents``, ``pages``, ``benchmark`` and ``labels``. Each query
applies one operator to a whole table and returns digests in place of large texts, spans and ids.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from quotemill.llm import (
    decontamination,
    main_text,
    packing,
    quality,
    secret_scan,
    sharding,
    simhash,
    toxicity,
)
from quotemill.llm.batches import null_to_empty
from quotemill.llm.learning import is_held_out
from quotemill.llm.token_counts import count_tokens
from quotemill.llm.tokenizer_files import resolve_tokenizer_path

N_SHARDS = 24
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding held-out documents."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out(col("doc_id")))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in the size-balanced shards, with a checksum of its text."""
    return sharding.shard_documents(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), N_SHARDS
    ).select(
        "doc_id",
        "size",
        crc32(null_to_empty(col("text")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts_df = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("long"))


_WORDS_SQL = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS width FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, width, array_to_string(words[place:place + width - 1], ' ') AS passage
    FROM items, generate_series(1, len(words) - width + 1) AS places(place) WHERE width > 0),
passages AS (
    SELECT doc, place, width, string_agg(word, ' ') OVER (
        PARTITION BY doc, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS passage
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
         (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT doc, count(DISTINCT hit) AS n, list_sort(list_distinct(list(item_id))) AS ids
    FROM (SELECT doc, item_id, unnest(range(place, place + width)) AS hit FROM passages NATURAL JOIN windows)
    GROUP BY doc)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc)"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a count and digest of the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of those matching a known pattern.

    Spans cover the full pattern match, so an assignment span includes both the name and the value.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether the filter accepts it."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = quality.score_documents(
        docs, quality.fit_labels(docs, read_training_labels(spark, data_dir))
    )
    held_out = is_held_out(col("doc_id")).alias("held_out")
    return scored_df.select(
        "doc_id", held_out, "score", col("accepted").cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, whether it exceeds 0.5, and per-category probabilities."""
    docs = read_table(spark, data_dir, "documents")
    classifier_chain = toxicity.fit_flags(docs, read_training_labels(spark, data_dir))
    score = col("p_toxic")
    category_cols = [f"p_{name}" for name in classifier_chain.categories[:-1]]
    predictions_df = toxicity.predict_categories(docs, classifier_chain)
    return predictions_df.select(
        "doc_id", (score > 0.5).alias("toxic"), score.alias("score"), *category_cols
    )


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset assigned to each piece of each document."""
    return packing_manifest_of(read_table(spark, data_dir, "documents"), tokenizer_dir)


def packing_manifest_of(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into sequences, replacing each piece's token ids with a checksum."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.tokenize_and_split(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)
