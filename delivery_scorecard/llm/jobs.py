"""The corpus operators as jobs over a folder of tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..sources.sinks import checkpoint_root
from .chosen_paths import chosen_path_groups
from .mixing import mixed
from .near_duplicates import near_duplicates
from .neighbours import nearest_neighbours
from .packing import packed
from .phrases import collocations
from .pii import replace_personal_data
from .quality import quality
from .repetition import repetition_rules
from .secret_scan import secrets
from .spelling import spelling_variants
from .token_counts import token_counts
from .toxicity import toxicity


def tokenizer(name: str) -> str:
    """Path of a file in the folder of tokenizers, TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    return packed(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return token_counts(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    return mixed(table(spark, folder, "documents")).drop("text_hash")


def repetition_job(spark: SparkSession, folder: str) -> DataFrame:
    return repetition_rules(table(spark, folder, "documents"))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    return replace_personal_data(table(spark, folder, "documents"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates(table(spark, folder, "documents"))


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    return secrets(table(spark, folder, "documents"))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def spelling_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent words of the documents with their commoner spellings."""
    return spelling_variants(table(spark, folder, "documents"))


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The leading collocations of each language in the documents."""
    return collocations(table(spark, folder, "documents"))


def chosen_path_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents by four-word shingles."""
    return chosen_path_groups(table(spark, folder, "documents"))
