"""From raw documents to training tokens, stage by stage.

Each stage takes (spark, docs, base_dir) and returns the documents it keeps; the
last one returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.llm import bpe, mixing, quality, simhash, suffixes
from faultline.llm.common import saved
from faultline.sources.tables import read_table

STAGES = [
    ("quality rules", quality.keep_good_documents),
    ("near duplicates", simhash.keep_one_of_each_group),
    ("repeated text", suffixes.remove_repeats),
    ("source mixing", mixing.take_mix),
    ("tokens", bpe.tokenize_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each to what its predecessor wrote."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
