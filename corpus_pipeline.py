"""Turns raw documents into packed training sequences, stage by stage.

Every stage takes ``(spark, docs, sf_dir)`` and works on what the one before
it kept. All but the last return the columns of ``documents``. Rows with null
ids or repeated rows pass through like any others; an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import decontamination, language_id, line_rules, near_dedup, packing
from stationflow.session import stored, table


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, longer where ``docs`` has such a column."""
    while name.lower() in map(str.lower, docs.columns):
        name += " again"
    return name


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key for every row, as ids may be null or repeated, and the key's column; stored, so that keys stay the same."""
    key = _unused(docs, "row key")
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents"), key


def _without(keyed: DataFrame, key: str, rejected: DataFrame) -> DataFrame:
    """The documents of ``keyed`` without the rows whose keys are in ``rejected`` (``id``), which are few beside them."""
    dropped = stored(rejected.select(F.col("id").alias(key)).distinct(), "dropped-keys")
    return keyed.join(dropped, key, "left_anti").drop(key).select(*[f"`{c}`" for c in keyed.columns if c != key])


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: those without a text or a letter."""
    parser = language_id.learn_languages(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    keyed, key = _keyed(docs)
    found = language_id.identify_languages(keyed.select(F.col(key).alias("id"), "text"), parser)
    return _without(keyed, key, found.filter(F.col("language") == language_id.UNKNOWN)).filter("text is not null")


def keep_well_written(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failing lines and drop the documents that the line rules reject."""
    rules = _unused(docs, "line rules")
    ruled = line_rules.apply_line_rules(docs, result_column=rules).filter(F.col(f"`{rules}`.kept"))
    text = F.col(f"`{rules}`.clean_text")
    changed = {"text": text, "n_chars": F.when(text == F.col("text"), F.col("n_chars")).otherwise(F.length(text))}
    return ruled.select(*(changed[c].cast(kind).alias(c) if c in changed else F.col(f"`{c}`") for c, kind in docs.dtypes))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return near_dedup.without_near_duplicates(docs)


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark, edited or not."""
    keyed, key = _keyed(docs)
    texts = keyed.select(F.col(key).alias("id"), "text")
    return _without(keyed, key, decontamination.find_contamination(texts, table(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in training sequences, a row for each piece."""
    return (packing.pack_examples(docs.select(F.col("doc_id").alias("id"), "text"), os.environ["TOKENIZER_DIR"])
            .withColumnsRenamed({"id": "doc_id", "example_tokens": "doc_tokens"}))


STAGES = [
    ("language", keep_readable),
    ("quality", keep_well_written),
    ("near_duplicates", keep_one_of_each),
    ("benchmark", keep_clean_of_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before wrote."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
