"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, documents, folder) and returns the documents that go on, with the
same columns; the last returns the packed token pieces with their token ids.  ``run`` writes every stage's result
to the shared folder before the next one starts, so a lost executor never costs more than
one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm.line_dedup import drop_repeated_lines
from campaignlens.llm.mixing import mix_sources
from campaignlens.llm.near_duplicates import drop_near_duplicates
from campaignlens.llm.packing import pack_in_order, read_ranks
from campaignlens.llm.quality_bands import keep_good
from campaignlens.tables import read_table, stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are long enough and neither repetitive nor noise."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier document holds."""
    kept = drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in an order that holds every source near its target share."""
    return mix_sources(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces, their ids and their places in sequences of 1024 tokens, which follow the order of the stored documents."""
    return pack_in_order(docs, read_ranks(), with_ids=True)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
