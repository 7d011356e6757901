"""From raw documents to token files for training.

Each stage takes what the one before kept, as stored parquet, and returns
documents with the same columns; the last returns what the token files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bdxlake.llm.contamination import find_contamination
from bdxlake.llm.jobs import END_ID, WORD_TOKENIZER, tokenizer_file
from bdxlake.llm.mixing import mix_documents
from bdxlake.llm.near_duplicates import near_duplicates
from bdxlake.llm.quality import quality_score, train_quality
from bdxlake.llm.token_files import read_token_files, write_token_files
from bdxlake.session import materialize

MIN_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below MIN_QUALITY."""
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(quality_score(docs, model) >= MIN_QUALITY)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group. Rows without an id stay."""
    groups = near_duplicates(docs, shingle=4, max_bits=4)
    return docs.join(groups.filter("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage. Rows without an id stay."""
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take words from each source by its weight; a document's text becomes what the mix takes of it."""
    return mix_documents(docs)


def store_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return what they hold of each document."""
    return read_token_files(write_token_files(docs, tokenizer_file(WORD_TOKENIZER), END_ID))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", store_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of `sf_dir`, each stored before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
