"""From raw documents to packed training sequences, stage by stage.

Toxic documents go, one document of each near-duplicate group stays, personal data is replaced,
sources are mixed to their target weights, and the documents are packed into sequences. Every
stage's result is written as Parquet and read again as the next stage's documents, so a lost
executor never costs more than the stage it was working on.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from delivery_scorecard.llm.features import labelled_sample
from delivery_scorecard.llm.jobs import table, tokenizer
from delivery_scorecard.llm.mixing import mixed_documents
from delivery_scorecard.llm.near_duplicates import without_near_duplicates
from delivery_scorecard.llm.packing import packed
from delivery_scorecard.llm.pii import replace_personal_data
from delivery_scorecard.llm.toxicity import SAMPLE_ROWS, fit_severity, without_toxic
from delivery_scorecard.sources.sinks import checkpoint_root


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without the toxic ones, by a model fitted on the folder's labels."""
    return without_toxic(docs, fit_severity(*labelled_sample(docs, table(spark, folder, "labels"), "toxic", SAMPLE_ROWS)))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: that of the smallest doc_id. Texts without words stay."""
    return without_near_duplicates(docs)


def replace_personal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, the personal data in their texts replaced by surrogates."""
    return replace_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in the numbers that the sources' target weights ask for, some more than once."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packed(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", replace_personal),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the folder's documents. The stages' results stay in a new folder
    below the shared checkpoint folder."""
    target = f"{checkpoint_root(spark)}/corpus-{uuid4().hex}"
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
