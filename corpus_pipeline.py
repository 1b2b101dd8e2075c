"""Prepare the ``documents`` table for training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that go on;
the last one returns packed training sequences.  Between stages the documents are
written to the folder that the cluster shares, so a stage is never computed twice
and a lost executor repeats only its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windward.config import table_path
from windward.llm.language_model import classify_quality
from windward.llm.line_dedup import drop_repeated_lines
from windward.llm.mixing import mix_documents
from windward.llm.near_duplicates import near_duplicates
from windward.llm.packing import pack_documents
from windward.llm.queries import tokenizer_file, trusted_documents
from windward.llm.tables import saved


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a language model of trusted text finds too surprising for their language."""
    return classify_quality(docs, trusted_documents(spark, sf_dir)).where("kept").select("doc.*")


def drop_line_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of repeated runs of lines, and documents of which nothing else is left."""
    cleaned = drop_repeated_lines(docs).where("n_removed = 0 OR length(trim(kept_text)) > 0")
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    changed = F.col("n_removed") > 0
    columns = [
        (F.when(changed, new[c]).otherwise(F.col("doc")[c]) if c in new else F.col("doc")[c]).alias(c)
        for c in docs.columns
    ]
    return cleaned.select(*columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    kept = near_duplicates(docs).where("kept AND doc_id IS NOT NULL").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("own_id"))
    joined = rows.join(kept.hint("merge"), F.col("own_id") == F.col("kept_id"), "left")
    return joined.where("own_id IS NULL OR kept_id IS NOT NULL").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that each source meets its target share."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mix and pack it into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_line_copies),
    ("MinHash near-dedup", keep_one_of_each_group),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
