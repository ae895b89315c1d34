"""Labelled documents for fitting classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinemetric.llm.batches import by_text_size, texts


def held_out(name: str = "doc_id") -> Column:
    """Whether a document's label is set aside for measuring: one in five, by a checksum of its id."""
    return F.crc32(F.col(name).cast("string")) % 5 == 0


def training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``most`` labelled documents that are not held out.

    The documents are those whose ids have the smallest hash, so the choice is repeatable. Their
    ids and labels are broadcast: ``most`` bounds their size, and no text is shuffled.
    """
    chosen = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out())
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(most)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def with_scores(docs: DataFrame, columns: Column, scorer: Callable[[], Callable[[list[str]], np.ndarray]]) -> DataFrame:
    """``(row, score)`` for every document: ``row`` is the struct ``columns``, which no name can clash with.

    ``scorer`` is called once in each task and returns the function that scores a list of texts; null is an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer()
        for batch in by_text_size(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(score(texts(batch.column("text"))), pa.float64())], ["row", "score"])

    rows = docs.select(columns.alias("row"), F.col("text").alias("text"))
    return rows.mapInArrow(run, T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())]))
