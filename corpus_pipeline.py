"""Turn a table of documents into packed training windows.

Each stage is written as a table and read again by the next, so a lost executor
costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.llm.minhash import keep_one_of_each
from farebox.llm.packing import pack_for_training
from farebox.llm.quality_rules import keep_good_documents
from farebox.llm.secrets import redact_secrets
from farebox.llm.suffix_dedup import cut_repeated_passages
from farebox.sources.workspace import work_dir

STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed windows of the documents in `sf_dir` that pass all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        made = stage(spark, docs, sf_dir)
        made.write.parquet(path)
        docs = spark.read.schema(made.schema).parquet(path)
    return docs
