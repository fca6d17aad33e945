"""Jobs that run each operator on a full table in a corpus directory, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.llm.chat import format_chats
from knotwork.llm.contamination import find_contamination
from knotwork.llm.corpus import document_texts, read_corpus
from knotwork.llm.html_text import extract_main_text
from knotwork.llm.languages import document_evidence, identify_languages
from knotwork.llm.lines import drop_boilerplate
from knotwork.llm.near_copies import find_near_copies
from knotwork.llm.packing import tokenize_and_split, assign_sequences
from knotwork.llm.recipes import find_exact_duplicates, fold_case
from knotwork.llm.repeats import remove_repeated_substrings
from knotwork.llm.spans import total_span_length
from knotwork.llm.token_files import read_token_files, write_token_files
from knotwork.llm.tokens import get_tokenizer_path
from knotwork.llm.trigrams import fit_trigram_model
from knotwork.scratch import new_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training, dropping any that are a prefix of a longer one."""
    return format_chats(read_corpus(spark, data_dir, "conversations"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark items, with a digest of the matched item ids."""
    matches = find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return matches.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of the remaining text."""
    return remove_repeated_substrings(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group."""
    return find_near_copies(read_corpus(spark, data_dir))


def token_file_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files, then read them back and report checksums of the token ids."""
    output_dir = output_dir or new_folder(spark, "tokens")
    write_token_files(
        read_corpus(spark, data_dir), output_dir, get_tokenizer_path(WORD_TOKENIZER)
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with each source's boilerplate lines removed."""
    return drop_boilerplate(read_corpus(spark, data_dir))


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed sequence and position assigned to each document chunk."""
    chunks = tokenize_and_split(
        read_corpus(spark, data_dir), get_tokenizer_path(BYTE_TOKENIZER)
    )
    return assign_sequences(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and page. Each row has either a `doc_id` or a `page_id`.

    The trigram model is trained on the labelled documents. Only pages have a declared language and a TLD.
    """
    documents = read_corpus(spark, data_dir)
    model = fit_trigram_model(documents)
    pages = extract_main_text(read_corpus(spark, data_dir, "pages")).toDF(
        "id", "address", "text", "declared"
    )
    document_languages = identify_languages(
        document_evidence(documents), model
    ).withColumnRenamed("id", "doc_id")
    page_languages = identify_languages(pages, model).withColumnRenamed("id", "page_id")
    combined = document_languages.unionByName(page_languages, allowMissingColumns=True)
    return combined.select("doc_id", "page_id", "language", "confidence", "accepted")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, with a digest of the group's text."""
    documents = read_corpus(spark, data_dir)
    digests = document_texts(documents).select(
        "doc_id", F.sha2(fold_case("text"), 256).alias("text_sha256")
    )
    return find_exact_duplicates(documents).join(digests, "doc_id")
