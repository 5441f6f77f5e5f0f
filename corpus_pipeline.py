"""From raw documents to packed training sequences, in five stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import language
from sluice.llm.line_dedup import remove_boilerplate
from sluice.llm.mixing import mixed_documents
from sluice.llm.near_text import one_of_each
from sluice.llm.packing import pack
from sluice.llm.queries import documents, ranks_path
from sluice.session import fresh_dir, working_tables


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language: those without a letter, or without any word or n-gram of one."""
    found = language.identify(docs.select(F.struct("*").alias("doc_id"), "text"), language.fit(docs))
    return found.where("lang_pred <> 'und' and n_known > 0").select("doc_id.*")


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove the lines that ten or more sources repeat (long ones: three or more), but for their first copy."""
    return (remove_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return one_of_each(docs)


def to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw a mixture of 150 % of all words by source weight; a document stands there up to twice."""
    return mixed_documents(docs).select(docs.columns)


def into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the mixture and pack it into sequences of 1024 tokens."""
    return pack(docs, ranks_path(), with_ids=True)


STAGES = [
    ("language", known_language),
    ("lines", without_boilerplate),
    ("near copies", without_near_copies),
    ("mixture", to_target_weights),
    ("sequences", into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, writing each result before the next stage reads it.

    A stage's own working tables are removed once its result is written, so the
    disk holds those of one stage at a time.
    """
    docs = documents(spark, folder)
    for _, stage in STAGES[:-1]:
        kept = fresh_dir(spark, "stage")
        with working_tables(spark):
            result = stage(spark, docs, folder)
            result.write.parquet(kept)
        docs = spark.read.schema(result.schema).parquet(kept)
    return STAGES[-1][1](spark, docs, folder)
