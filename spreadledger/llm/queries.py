"""The operators applied to stored tables, with results small enough to compare:
digests stand for texts, token ids and payloads.

Every function takes the session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadledger import workspace
from spreadledger.llm.collocations import collocations
from spreadledger.llm.decontamination import benchmark_passages
from spreadledger.llm.filter_audit import audit_filters
from spreadledger.llm.language import identify_language, learn_languages
from spreadledger.llm.licenses import scan_licenses
from spreadledger.llm.line_dedup import remove_repeated_lines
from spreadledger.llm.near_duplicates import near_duplicate_classes
from spreadledger.llm.neighbours import nearest_neighbours
from spreadledger.llm.packing import pack, tokenized_pieces
from spreadledger.llm.quality import learn_quality, score_quality
from spreadledger.llm.secrets import find_secrets
from spreadledger.llm.toxicity import fit_toxicity, labelled_sample, score_toxicity
from spreadledger.llm.warc import read_archives, write_archives
from spreadledger.sources import read_table

#: The tokenizer's file in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"

#: Documents score at least this to count as toxic.
TOXIC_SCORE = 0.3

#: Documents score at least this to count as good.
GOOD_SCORE = 0.3


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _fold(folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, root, "documents"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document has and loses as boilerplate, and a digest of
    the text that stays."""
    return remove_repeated_lines(read_table(spark, root, "documents")).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence statements of every document."""
    places = F.col("places")
    return scan_licenses(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"), F.get(places, F.lit(0)).alias("first_word"), F.try_element_at(places, F.lit(-1)).alias("last_word"), "base_labels", "labels", "score", "permissive"
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces with their place in training sequences."""
    packed = pack(tokenized_pieces(read_table(spark, root, "documents"), tokenizer_path()))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document, as places in its text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    found = find_secrets(read_table(spark, root, "documents"))
    return found.select("doc_id", number("assign"), number("access"), number("hex"), F.sha2(listed("known").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its record in a web archive, read back from the files."""
    index = write_archives(read_table(spark, root, "pages"), workspace.run_folder(spark, "warc"))
    return read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    documents = read_table(spark, root, "documents")
    held_out = _fold(3) == 1
    learned = learn_languages(documents.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text").cast("string"), learned).alias("found")).select("doc_id", "held_out", "found.*")


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that documents contain."""
    return benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labels."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = _fold(4) == 2
    model = fit_toxicity(labelled_sample(documents, labels.where(~held_out)))
    scored = documents.select("doc_id", held_out.alias("held_out"), score_toxicity(F.col("text").cast("string"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def filter_effects(spark: SparkSession, root: str) -> DataFrame:
    """What each quality filter removes from every source, in every order of filters."""
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of every language."""
    return collocations(read_table(spark, root, "documents"))


def quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = _fold(5) == 0
    model = learn_quality(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), score_quality(F.col("text").cast("string"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
