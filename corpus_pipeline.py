"""Preparation of a document table for language-model training, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns what is left of ``docs``; ``folder`` holds the
other corpus tables. All but the last keep the columns of ``documents``: rejected documents are gone,
and changed texts come with their new length. The last packs the texts into training sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import lines, near_duplicates, packing, personal_data, toxicity
from starmart.llm.tables import read_table, shared_folder


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as long as the text now is."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return toxicity.without_toxic(spark, docs, folder)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return _measured(lines.without_boilerplate(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return _measured(personal_data.without_personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack_texts(docs, packing.tokenizer_file())


STAGES = [
    ("toxicity", reject_toxic),
    ("boilerplate lines", remove_boilerplate),
    ("near duplicates", keep_one_of_each),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the documents in ``folder``. Every stage's result is written to a new
    place in the cluster's shared folder and read from there by the next."""
    docs = read_table(spark, folder, "documents")
    place = f"{shared_folder(spark)}/pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
