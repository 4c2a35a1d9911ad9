"""Corpus jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns one row a document, page or pair."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.llm.byte_pairs import decode_ids, encode_texts, read_vocabulary
from tidyfeed.llm.decontamination import find_benchmark_passages
from tidyfeed.llm.language_id import identify_language, language_profiles
from tidyfeed.llm.line_quality import learn_line_quality, score_quality
from tidyfeed.llm.near_duplicates import near_duplicate_components
from tidyfeed.llm.source_mixing import words_taken
from tidyfeed.llm.substring_dedup import cut_repeated_passages
from tidyfeed.llm.token_count import count_tokens, unigram_vocabulary
from tidyfeed.llm.url_rules import Rule, judge_urls
from tidyfeed.llm.vector_search import nearest_vectors

URL_RULES = [Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
             Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is passages of 35 words that occur again, and a digest of what is left."""
    cut = cut_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"), window=35)
    plain = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(plain, 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix at target weights takes of each document."""
    return words_taken(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of them."""
    docs = _table(spark, tables_dir, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)))
    profiles = language_profiles(docs.where(~F.col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), profiles).select(
        "doc_id", "held_out", "lang_pred", "score")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the item and where it begins."""
    return find_benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")).select(
        "doc_id", "item_id", "start", "words_in_common")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles, directly or over others."""
    return near_duplicate_components(_table(spark, tables_dir, "documents"), shingle_words=4, threshold=0.8)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    return nearest_vectors(_table(spark, tables_dir, "embeddings"), is_query="vec_id % 50 = 0", k=5)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document, learned from four fifths of the labels."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = learn_line_quality(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def document_tokens(spark: SparkSession, tables_dir: str,
                    vocabulary_file: str | None = None) -> DataFrame:
    """The tokens of each document under the vocabulary of a SentencePiece model file, which only the driver reads.

    The file defaults to ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``.
    """
    vocabulary = unigram_vocabulary(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(_table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary).drop("text")


def encoded_documents(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """How many byte-level BPE tokens each document has, with digests of the tokens and of the text decoded from them.

    Only the driver reads the vocabulary file, by default ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``.
    """
    vocabulary = read_vocabulary(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = encode_texts(_table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary).drop("text")
    return decode_ids(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
