"""Prepare raw documents for language-model training, stage by stage.

Each stage takes all rows that its predecessor kept and is written before the next one reads
it, so a lost executor never costs more than one stage. All stages but the last return the columns
of the documents they get.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitlens.llm import (
    jaccard_join,
    language_id,
    repeated_passages,
    sequence_packing,
    source_mixing,
)
from benefitlens.llm.storage import store
from benefitlens.sources.tables import read_table


#: Columns that stages read or set. Any others only travel along.
OWN_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """Let other columns pass ``stage`` under neutral names, so that no name clashes with its own."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = {c: f"other_column_{i}" for i, c in enumerate(docs.columns) if c not in OWN_COLUMNS}
        done = stage(spark, docs.withColumnsRenamed(others), sf_dir)
        return done.withColumnsRenamed({new: old for old, new in others.items()}).select(*docs.columns)

    return run


@keeps_columns
def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language found in the text; texts without any letter go."""
    found = language_id.identify(docs, language_id.train(docs), keep=tuple(docs.columns))
    return (found.where(F.col("lang_pred") != language_id.UNKNOWN)
            .withColumn("lang", F.col("lang_pred")).select(*docs.columns))


@keeps_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard_join.one_of_each_group(docs)


@keeps_columns
def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand more than once out of the texts; every document stays."""
    return (repeated_passages.without_repeats(docs)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


@keeps_columns
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source as often as its target weight asks for."""
    return source_mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mix and give every piece its place in a training sequence."""
    return sequence_packing.pack(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
