"""Predefined corpus queries. Each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, toxic), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding).
Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.embedding_dedup import group_by_embedding
from tillstar.llm.licenses import scan_licenses
from tillstar.llm.line_dedup import remove_boilerplate
from tillstar.llm.packing import tokenize_and_chunk, pack_pieces
from tillstar.llm.sentence_pieces import encode_pieces
from tillstar.llm.simhash import group_by_simhash
from tillstar.llm.suffix_dedup import remove_duplicate_substrings
from tillstar.llm.top_k import quantize, top_k_search
from tillstar.llm.toxicity import score_toxicity, train_toxicity_model
from tillstar.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    label_by_host_terms,
    train_url_model,
)

SITE_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# Hostname terms that indicate gambling, adult, pharma spam and link-farm sites.
UNWANTED_HOST_TERMS = (
    *("bet", "bets", "betting", "casino", "jackpot", "poker", "slots"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "viagra"),
    *("malware", "phishing", "spam", "warez"),
)
LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page by site rules, falling back to a weakly supervised tree model."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    model = train_url_model(label_by_host_terms(pages, UNWANTED_HOST_TERMS))
    return classify_urls(pages, SITE_RULES, model).drop("url")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th vector id by quantized inner product."""
    vectors = quantize(read_table(spark, source_dir, "embeddings"))
    return top_k_search(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def license_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report where each document mentions common licences and which licences it declares."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(_read_texts(spark, source_dir), LICENSE_PHRASES).select(
        "doc_id",
        "n_words",
        F.array_size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.first_word").alias("first_word"),
        F.array_max("mentions.first_word").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.col("labels")).alias("labels"),
        "score",
    )


def packed_pieces(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token training sequences."""
    return build_packing_manifest(_read_texts(spark, source_dir), tokenizer_dir)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs``, replacing each chunk's token ids with a checksum to avoid shuffling them."""
    chunks = tokenize_and_chunk(
        docs, _get_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json")
    )
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def sentence_piece_digests(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    model_file = _get_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    return encode_pieces(
        _read_texts(spark, source_dir), model_file, round_trip=True
    ).select(
        "doc_id",
        F.array_size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return per-document substring deduplication counts and a digest of the remaining bytes."""
    return remove_duplicate_substrings(_read_texts(spark, source_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.array_size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each vector's matches (cosine similarity >= 0.95), group and representative flag."""
    return group_by_embedding(read_table(spark, source_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity. A quarter of the labels is ``held_out`` for evaluation."""
    docs = _read_texts(spark, source_dir)
    scored = score_toxicity(
        docs, train_toxicity_model(docs, read_training_labels(spark, source_dir))
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def read_training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out split."""
    return read_table(spark, source_dir, "labels").filter(~_is_held_out())


def simhash_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return group_by_simhash(_read_texts(spark, source_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )


def texts_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(docs)


def _read_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _get_tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
