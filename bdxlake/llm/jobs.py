"""The corpus jobs: each reads its tables from a folder and returns a lazy result for every row of them.

Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bdxlake.llm.contamination import find_contamination
from bdxlake.llm.fill_in_middle import fill_in_middle, restored
from bdxlake.llm.language import identify_language, train_languages
from bdxlake.llm.mixing import mix_shares
from bdxlake.llm.near_duplicates import near_duplicates
from bdxlake.llm.neighbours import nearest_neighbours
from bdxlake.llm.packing import pack_documents
from bdxlake.llm.quality import score_quality, train_quality
from bdxlake.llm.token_files import read_token_files, write_token_files
from bdxlake.llm.tokens import count_tokens
from bdxlake.llm.toxicity import score_toxicity, train_toxicity
from bdxlake.llm.web_archive import read_archives, write_archives

WORD_TOKENIZER, PIECE_MODEL = "word_bpe_49k.json", "piece_bpe_32k.model"
#: Ends every document in token files.
END_ID = 2
CAPTURED = "2024-01-01T00:00:00Z"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, folder, "documents"), shingle=4, max_bits=4)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    docs = _table(spark, folder, "documents")
    return score_toxicity(docs, train_toxicity(docs, _table(spark, folder, "labels")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a weighted mix of the sources."""
    return mix_shares(_table(spark, folder, "documents"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and read back what they hold of every document."""
    docs = _table(spark, folder, "documents")
    return read_token_files(write_token_files(docs, tokenizer_file(WORD_TOKENIZER), END_ID))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages as web archives and read back what they hold of every page."""
    return read_archives(write_archives(_table(spark, folder, "pages"), CAPTURED))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), query_every=100, k=10)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 4096."""
    return count_tokens(_table(spark, folder, "documents"), tokenizer_file(PIECE_MODEL), limit=4096)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those that name theirs."""
    docs = _table(spark, folder, "documents")
    return identify_language(docs, train_languages(docs))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    docs = _table(spark, folder, "documents")
    return score_quality(docs, train_quality(docs, _table(spark, folder, "labels")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items they hold."""
    return find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def middles_moved(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as fill-in-the-middle texts: their parts, and digests of each output and of the text rebuilt from it."""
    moved = fill_in_middle(_table(spark, folder, "documents"))
    original = restored(F.col("output"), F.col("form"))
    return moved.withColumns({"output_sha256": F.sha2("output", 256), "restored_sha256": F.sha2(original, 256)}).drop("output")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of the corpus lies in training sequences of 2048 ids, with a checksum of its ids."""
    packed = pack_documents(_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER), end_id=0, size=2048)
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
