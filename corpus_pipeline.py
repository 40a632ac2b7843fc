"""From raw documents to token ids for training, in five stages.

Every stage takes the documents that the one before it kept, and its result is written
to the shared work folder before the next stage reads it, so a lost executor costs one
stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlayer.llm.language_id import fit, predicted
from martlayer.llm.mixing import in_stored_order, mixed_documents
from martlayer.llm.piece_encoding import encoded_documents, read_model
from martlayer.llm.secrets import masked_documents
from martlayer.llm.similarity_join import without_near_copies
from martlayer.operators.materialize import checkpointed
from martlayer.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters go."""
    return predicted(docs, fit(docs.select("text", "lang"))).where("not rejected").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return without_near_copies(docs, words=5, percent=80)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    return masked_documents(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often and in the order in which training takes them."""
    return mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, with its position in training and a digest of the text that they decode to."""
    placed = in_stored_order(docs).select(F.struct("doc_id", "position").alias("doc_id"), "text")
    return encoded_documents(placed, read_model()).select(
        "doc_id.doc_id", "doc_id.position", F.size("ids").alias("n_tokens"), "ids", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


STAGES = [
    ("language ID", known_languages),
    ("near duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("source mixing", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = checkpointed(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
