"""From raw documents to a training mixture, in stages that are each written before the next begins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelforge.llm.decontamination import drop_leaks
from panelforge.llm.mixing import draw_mixture
from panelforge.llm.near_duplicates import keep_one_of_each
from panelforge.llm.secrets import mask_secrets
from panelforge.llm.staging import staged
from panelforge.llm.toxicity import drop_toxic

#: Each function takes (spark, docs, data_dir); all but the last return the columns of documents.
STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("secret scans", mask_secrets),
    ("mixing to target weights", draw_mixture),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of data_dir; every stage's result is written as Parquet."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
