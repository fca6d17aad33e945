"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the corpus directory. All stages except the
last preserve the input schema. Rows with a null `doc_id` are dropped and the rest are deduplicated by `doc_id`;
see the operators' docstrings for how null and empty texts are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.llm.contamination import drop_contaminated
from knotwork.llm.corpus import read_corpus, materialise
from knotwork.llm.jobs import BYTE_TOKENIZER
from knotwork.llm.languages import keep_languages
from knotwork.llm.lines import drop_boilerplate
from knotwork.llm.near_copies import drop_near_copies
from knotwork.llm.packing import tokenize_and_split, assign_sequences
from knotwork.llm.tokens import get_tokenizer_path
from knotwork.llm.trigrams import fit_trigram_model


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a trigram model on the `lang` labels and keep the documents it classifies with high confidence."""
    return keep_languages(docs, fit_trigram_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines from its documents."""
    return drop_boilerplate(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates."""
    return drop_near_copies(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token `ids` and sequence position; see `packing.assemble_sequences`."""
    return assign_sequences(
        tokenize_and_split(docs, get_tokenizer_path(BYTE_TOKENIZER))
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materialising each result as Parquet for the next stage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
