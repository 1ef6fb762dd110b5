"""From raw documents to packed training sequences, in stages that each work on what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.llm.near_duplicates import keep_first_copies
from wardflow.llm.packing import pack_kept
from wardflow.llm.quality import keep_good
from wardflow.llm.repeated_text import cut_repeats
from wardflow.llm.texts import read_documents, stored
from wardflow.llm.toxicity import drop_toxic

#: Each function takes (spark, docs, tables_dir). All but the last return the columns of the documents.
STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_first_copies),
    ("repeated_passages", cut_repeats),
    ("packing", pack_kept),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to the documents; each stage's result is written once and read by the next."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
