"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm import pii, quality
from spendlake.llm.alignment import Aligner, align_tokens, count_links, score_links
from spendlake.llm.decontamination import find_contamination
from spendlake.llm.frames import configure_session, settled, text
from spendlake.llm.jaccard_join import jaccard_components
from spendlake.llm.lexicon import Lexicon
from spendlake.llm.line_dedup import dedup_lines
from spendlake.llm.neighbours import find_nearest_neighbours
from spendlake.llm.packing import place_pieces
from spendlake.llm.pii_patterns import BASE_KINDS
from spendlake.llm.substring_dedup import remove_duplicate_substrings
from spendlake.llm.token_counts import count_tokens, load_piece_scores
from spendlake.llm.tokenization import tokenize_and_chunk
from spendlake.llm.url_filter import apply_url_rules
from spendlake.llm.vector_codes import compress
from spendlake.operators.joins import lookup
from spendlake.operators.sets import create_placeholder_rows
from spendlake.runtime import materialize

QUERY_SAMPLE_INTERVAL = 20
SEQUENCE_TOKENS = 2048
BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
# Crawl policy rules as (host, path, verdict).
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session for the corpus operators and read a Parquet table from ``data_dir``."""
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fit_quality(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labels that are not held out."""
    return quality.train(
        docs, table(docs.sparkSession, data_dir, "labels").filter(~quality.held_out())
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document chunk to a packed sequence, replacing its token ids with a checksum."""
    chunks = tokenize_and_chunk(
        docs, tokenizer_file(BPE_FILE, tokenizer_dir), SEQUENCE_TOKENS
    )
    return place_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    predicted = (F.col("score") >= quality.THRESHOLD).cast("int")
    scored = quality.score(docs, fit_quality(docs, data_dir))
    return scored.select(
        "doc_id",
        quality.held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component of near-duplicates."""
    return jaccard_components(table(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, table(spark, data_dir, "benchmark")).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, plus counts and a digest of the regex matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(spans: Column, kind: str) -> Column:
        return (
            F.size(F.filter(spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    tagger = pii.train_on_corpus(docs, Lexicon.of_vocabulary(tokenizer_file(BPE_FILE)))
    return pii.detect_pii(docs, tagger).select(
        "doc_id",
        *(count_spans(pattern_spans, kind) for kind in BASE_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pre-tokens and unigram tokens in each document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(
        docs, load_piece_scores(tokenizer_file(SENTENCEPIECE_FILE))
    ).drop("text")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 200-byte substrings and hash the remaining content."""
    n_bytes = F.octet_length(text()).cast("long")
    return remove_duplicate_substrings(
        table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_plan(table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all vectors, using every 20th vector as a query."""
    vectors = table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the crawl policy allows or blocks each page."""
    rules = create_placeholder_rows(
        spark, [dict(zip(("host", "path", "verdict"), rule)) for rule in URL_RULES]
    )
    return apply_url_rules(table(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicates of earlier lines from each document."""
    return dedup_lines(table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations of each document and score its token id pairs by corpus frequency."""
    aligner = Aligner(tokenizer_file(BPE_FILE), tokenizer_file(SENTENCEPIECE_FILE))

    def build_query() -> DataFrame:
        aligned = align_tokens(
            table(spark, data_dir, "documents").select("doc_id", "text"), aligner
        )
        digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
        materialized = materialize(
            aligned.withColumn("groups_sha256", digest).drop("text", "groups"), "links"
        )
        scored = score_links(materialized, aligner, count_links(materialized, aligner))
        return scored.select(
            "doc_id",
            "n_a",
            "n_b",
            "n_groups",
            "n_links",
            "n_best",
            "count_sum",
            "groups_sha256",
        )

    return settled(spark, build_query)


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's four-byte code and quantization error, its label's total error and a codebook digest."""
    codes, codebooks = compress(
        table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    )
    codes = materialize(codes, "codes")
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel().tolist())).encode()
    ).hexdigest()
    return lookup(
        codes,
        codes.groupBy("label").agg(F.sum("error").alias("label_error")),
        ["label"],
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
