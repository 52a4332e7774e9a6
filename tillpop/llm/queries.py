"""Jobs over a folder of corpus tables: documents, pages, benchmark and labels.

Each takes a session and the folder, reads whole tables and returns one result table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpop.llm.alignment import align_tokenizers
from tillpop.llm.decontaminate import find_leaks
from tillpop.llm.packing import pack_documents
from tillpop.llm.quality import judge_documents
from tillpop.llm.secrets import secret_digests
from tillpop.llm.similar import similar_documents
from tillpop.llm.substrings import removal_digests
from tillpop.llm.token_counts import count_tokens
from tillpop.llm.toxicity import learn_toxicity, score_toxicity
from tillpop.llm.urls import judge_urls

#: (host, path prefix, action) of the sites with a decision of their own.
HOST_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: From this score on a document counts as toxic in any language.
TOXIC_SCORE = 0.7
#: Documents with more tokens do not fit into a training sequence.
TOKEN_LIMIT = 1024


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    """A file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may be crawled for training, by host rules and vocabulary."""
    return judge_urls(read_table(spark, tables_dir, "pages"), HOST_RULES)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where credentials stand in every document."""
    return secret_digests(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, recurring lines and verdict of every document."""
    return judge_documents(read_table(spark, tables_dir, "documents")).drop("text_key")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which test items, up to a few edits."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats long strings of the corpus."""
    return removal_digests(read_table(spark, tables_dir, "documents"))


def held_out() -> Column:
    """A third of all documents, by their id; their labels are never learned."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    network = learn_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    return score_toxicity(docs, network).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "flagged")


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-identical documents that every document belongs to."""
    return similar_documents(read_table(spark, tables_dir, "documents"), words_each=4, percent=85)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"), vocabulary_file("byte_bpe_50k.json"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one sequence."""
    return (count_tokens(read_table(spark, tables_dir, "documents"), vocabulary_file("byte_bpe_50k.json"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    return align_tokenizers(read_table(spark, tables_dir, "documents"),
                            vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model"))
