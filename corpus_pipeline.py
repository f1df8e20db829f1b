"""Turn raw documents into training batches, stage by stage.

Each stage takes all documents that the one before kept, is written as a table in the shared
folder, and is read back by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm.decontamination import drop_leaks
from tillwise.llm.language_id import keep_known_languages
from tillwise.llm.near_duplicates import keep_one_of_each
from tillwise.llm.packing import pack_stage
from tillwise.llm.pseudonyms import protect_stage
from tillwise.session import new_run_dir

STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_leaks),
    ("personal data", protect_stage),
    ("batches", pack_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The batch of every document that all stages keep."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        folder = new_run_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
