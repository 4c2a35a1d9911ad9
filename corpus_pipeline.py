"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which
:func:`run` stores as Parquet and hands to the next stage.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.llm.decontamination import drop_contaminated
from tidyfeed.llm.language_id import identify_language, language_profiles
from tidyfeed.llm.near_duplicates import near_duplicate_components
from tidyfeed.llm.source_mixing import mixed_blocks
from tidyfeed.llm.substring_dedup import cut_repeated_passages
from tidyfeed.session import materialize, materialize_alone


def in_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without letters, which no language fits, and fills in ``lang`` where it is null.

    Null and empty texts go with them; repeated rows all stay.  If no row has a
    language to learn from, nothing can be told and every document goes.
    """
    # Other names keep the documents' own columns apart from the prediction.
    own = {c: f"own_{c}" for c in docs.columns if c != "text"}
    named = identify_language(docs.withColumnsRenamed(own), language_profiles(docs)).where("lang_pred <> 'und'")
    value = lambda c: F.coalesce("own_lang", "lang_pred") if c == "lang" else F.col(own.get(c, c))
    return named.select(*[value(c).alias(c) for c in docs.columns])


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    Of rows that repeat an id the first by their columns in order stays, so
    that no text is taken for a repeated passage of its own copy.  Documents
    without an id and texts without words stay.
    """
    # Stored first: their size is then known, and while they are small no text is moved to find them.
    gone = materialize_alone(spark, lambda: near_duplicate_components(docs).where(
        "not kept and doc_id is not null").select("doc_id").distinct(), "near-copies")
    repeated = materialize(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "repeated-ids")
    once = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")
    rest = docs.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return rest.unionByName(once).join(gone, "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of 35 words or more that occur more than once, in all places; every document stays, null texts too."""
    return cut_repeated_passages(docs).select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark; null and empty texts hold none."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Blocks of 1,024 words in the shards of a mix at target weights; documents without words add nothing."""
    return mixed_blocks(docs)


STAGES = [
    ("language", in_known_language),
    ("near duplicates", one_of_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark passages", without_benchmark_passages),
    ("mix", mixed_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
