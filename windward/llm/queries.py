"""Jobs of ``(spark, root)`` that apply the corpus operators to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windward.config import run_dir, table_path
from windward.llm.best_fit import pack_best_fit
from windward.llm.html_text import extract_text
from windward.llm.language_model import classify_quality
from windward.llm.line_dedup import drop_repeated_lines
from windward.llm.mixing import mixture_report
from windward.llm.near_duplicates import near_duplicates
from windward.llm.packing import pack_documents
from windward.llm.passage_dedup import drop_repeated_passages
from windward.llm.quality_rules import judge_quality
from windward.llm.token_files import read_tokens, write_tokens
from windward.llm.vector_search import nearest_vectors


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def tokenizer_file(name: str) -> str:
    """A tokenizer of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to a token table, read it back, and give each document's place and checksum."""
    path = run_dir(spark, "token-files")
    write_tokens(_table(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    docs = read_tokens(spark, path)
    return docs.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens: one row per piece, with its checksum."""
    pieces = pack_documents(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def fewest_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into as few sequences of 2048 tokens as possible, whole where they fit: one row per piece."""
    places, _ = pack_best_fit(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return places.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "doc_tokens"
    )


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources at weights 1, 2, 3 in turn takes from each document."""
    return mixture_report(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(_table(spark, root, "pages"))


def quality_by_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document, and whether the votes of all rules speak for it."""
    return judge_quality(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents labelled as good and not toxic."""
    return _table(spark, root, "labels").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def quality_by_language_model(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether its language's limit allows it."""
    judged = classify_quality(_table(spark, root, "documents"), trusted_documents(spark, root))
    return judged.select("doc.doc_id", "doc.lang", "perplexity", "limit", "kept")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every embedding whose id is divisible by 20, among all embeddings."""
    vectors = _table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.where("id % 20 = 0"))


def texts_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without later copies of runs of lines, and how many lines went."""
    cleaned = drop_repeated_lines(_table(spark, root, "documents"))
    return cleaned.select("doc.doc_id", F.col("kept_text").alias("text"), "n_removed")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 85 percent or more."""
    return near_duplicates(_table(spark, root, "documents"), width=3, percent=85)


def texts_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document an earlier one has in passages of 50 words, and a checksum of the rest."""
    cleaned = drop_repeated_passages(_table(spark, root, "documents"))
    return cleaned.select("doc.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
