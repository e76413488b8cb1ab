"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, as ``(spark, docs, root)`` with
``root`` the folder of raw tables, and returns documents with the same columns; the last
returns pieces of training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import packing, privacy, quality_model, simhash, toxicity
from quarry.llm.shared import saved
from quarry.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity score is below 0.5; learned from the labels of four fifths."""
    model = toxicity.fit(docs, read_table(spark, root, "labels").where(~toxicity.in_fifth()))
    return docs.where(model.column() < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are more likely of good quality than not."""
    return docs.where(quality_model.fit(docs).column() >= 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near copies; of rows that repeat a ``doc_id``, one stays.

    A document without ``doc_id`` belongs to no group and stays.
    """
    groups = saved(simhash.near_copies(docs).select("doc_id", "component_id"), "groups")
    # Both lists of ids are stored first: Spark then knows how short they are, and sends them to the texts
    # instead of shuffling the texts.
    copies = saved(groups.where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    repeated = saved(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
                     .join(copies, "doc_id", "left_anti"), "repeated")
    if repeated.isEmpty():
        return docs.join(copies, "doc_id", "left_anti")
    return docs.join(copies.unionByName(repeated), "doc_id", "left_anti") \
        .unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def remove_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts with personal data and the terms that reveal it replaced; ``n_chars`` follows."""
    clean = privacy.redacted(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 token ids."""
    definition = packing.read_definition(packing.tokenizer_file("word_bpe_49k.json"))
    return packing.pack_documents(docs, definition)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("personal data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents, saving the result of each."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
