"""The operators of this package, each applied to a whole table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import language, quality
from sluice.llm.collocations import collocations
from sluice.llm.licenses import find_licenses
from sluice.llm.line_dedup import remove_boilerplate
from sluice.llm.mixing import mixture
from sluice.llm.near_text import duplicate_classes
from sluice.llm.near_vectors import near_vectors
from sluice.llm.nearest import nearest
from sluice.llm.packing import pack
from sluice.llm.resampling import resample
from sluice.llm.secrets import find_secrets
from sluice.llm.sharding import interleave


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def ranks_path() -> str:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def cross_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more sources repeat, or three or more if they are long."""
    return remove_boilerplate(documents(spark, folder)).select("doc_id", "text", "lines_removed")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, as counts and spans."""
    return find_secrets(documents(spark, folder))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of its copies and near copies."""
    return duplicate_classes(documents(spark, folder))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document enter a mixture of 150 % of all words, weighted 3, 1, 2 by source."""
    return mixture(documents(spark, folder), keep=("doc_id",)).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.size("outputs")).alias("taken"), "outputs")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens."""
    return pack(documents(spark, folder), ranks_path())


def interleaved_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of eight shards with the same mixture of sources."""
    return interleave(documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = language.identify(docs, language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of 0.98 or more."""
    return near_vectors(embeddings(spark, folder))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return find_licenses(documents(spark, folder))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest of all embeddings for every fiftieth one."""
    return nearest(embeddings(spark, folder), F.col("vec_id") % 50 == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether its quality is good enough to keep it, learned from the labelled ones."""
    docs = documents(spark, folder)
    return quality.judge(docs, quality.fit(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of two or three words in each language whose words attract each other most."""
    return collocations(documents(spark, folder))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight by how much its words resemble the benchmark, and the tenth that is drawn by it."""
    return resample(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
