"""Cleaning and packing of a document corpus for language-model training.

The stages run in order; each reads what the one before it stored. All but the
last keep the columns of ``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldscope.llm.decontamination import remove_passages
from fieldscope.llm.jaccard_join import keep_one_of_each_group
from fieldscope.llm.line_dedup import drop_repeated_lines
from fieldscope.llm.packing import pack_documents
from fieldscope.llm.quality_rules import keep_good_documents
from fieldscope.llm.tokens import tokenizer_file
from fieldscope.session import stage_table
from fieldscope.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return keep_good_documents(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them repeat."""
    return drop_repeated_lines(docs).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark items, short overlaps cut out."""
    return remove_passages(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training windows of 1024 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality),
    ("line deduplication", repeated_lines),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each stored before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
