"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is written to the
shared folder before the next one reads it, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.packing import pack_documents
from cinemetric.llm.quality import fit_quality, keep_good
from cinemetric.llm.repeated_text import remove_repeated_text
from cinemetric.llm.similar_documents import group_similar
from cinemetric.llm.toxicity import fit_toxicity, keep_civil
from cinemetric.session import new_run_dir, save_table
from cinemetric.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    return keep_good(docs, fit_quality(docs, read_table(spark, tables_dir, "labels")))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that are not toxic."""
    return keep_civil(docs, fit_toxicity(docs, read_table(spark, tables_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones.

    Rows that repeat an id are copies too, and one stays. Rows without an id cannot be told apart and all stay.
    """
    firsts = group_similar(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def cut_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that occur earlier; a character cut in half goes as a whole.

    Every document stays, with an empty text if all of it was said before.
    """
    rest = remove_repeated_text(docs.where("doc_id is not null"), characters=True).select("doc_id", F.col("kept").cast("string").alias("text"))
    others = docs.where("doc_id is not null").drop("text", "n_chars")
    cut = others.join(rest, "doc_id").withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(docs.columns).union(docs.where("doc_id is null"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and place them in sequences of 4096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated text", cut_repeated_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns where each piece of the kept text is packed."""
    work = new_run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = save_table(stage(spark, docs, tables_dir), f"{work}/stage-{number}")
    return docs
