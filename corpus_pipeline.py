"""Turns a folder of raw documents into packed training sequences.

Each stage takes all documents that the one before kept, as a table, and its
decisions take effect: toxic documents go, boilerplate lines go, one document of
each group of near duplicates stays, documents with benchmark passages go, and
the rest is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadledger import workspace
from spreadledger.llm.decontamination import benchmark_passages
from spreadledger.llm.line_dedup import remove_repeated_lines
from spreadledger.llm.near_duplicates import near_duplicate_classes
from spreadledger.llm.packing import pack, tokenized_pieces
from spreadledger.llm.queries import TOXIC_SCORE, tokenizer_path
from spreadledger.llm.toxicity import fit_toxicity, labelled_sample, score_toxicity
from spreadledger.sources import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not score as toxic, by a model of the stored labels."""
    model = fit_toxicity(labelled_sample(docs, read_table(spark, sf_dir, "labels")))
    return docs.where(score_toxicity(F.col("text").cast("string"), model) < TOXIC_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many share; ``n_chars`` follows the text."""
    cleaned = remove_repeated_lines(docs).select(*[F.col(f"`{name}`") for name in docs.columns])
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every near-duplicate class. Rows
    without doc_id stay."""
    others = near_duplicate_classes(docs).where("class_id < doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*[F.col(f"`{name}`") for name in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item. Rows without doc_id stay."""
    leaked = benchmark_passages(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*[F.col(f"`{name}`") for name in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document's pieces with their place in training
    sequences, and a checksum of the ids."""
    return pack(tokenized_pieces(docs, tokenizer_path())).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; every result is stored under the shared
    checkpoint folder and read back as the next stage's documents."""
    docs = read_table(spark, sf_dir, "documents")
    folder = workspace.run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
