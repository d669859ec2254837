"""From raw documents to packed training batches.

Every stage takes the session, the documents that the stage before it returned, and the
folder of input tables.  ``run`` writes each result to the shared folder and reads it back
for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.boilerplate import remove_boilerplate
from eddy.llm.jaccard import similar_groups
from eddy.llm.mixing import mix_sources
from eddy.llm.packing import pack, word_count
from eddy.llm.queries import MIX, TOXIC, toxicity_model
from eddy.llm.storage import stored
from eddy.llm.toxicity import toxicity
from eddy.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    return docs.where(toxicity("text", toxicity_model(spark, docs, sf_dir)) < TOXIC)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that many sources carry."""
    return remove_boilerplate(docs).drop("lines_removed").withColumn("n_chars", F.length("text").cast("long"))


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles: that with the smallest id."""
    groups = similar_groups(docs, k=5, percent=80)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out to bring the sources to their target shares."""
    return mix_sources(docs, MIX).drop("copy")


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its place in a training batch."""
    return pack(docs, word_count("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("boilerplate lines", drop_boilerplate),
    ("similar documents", drop_similar),
    ("source mix", mix),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
