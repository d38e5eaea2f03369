"""Column expressions and readers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A run of ASCII white space; every other character belongs to a word.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def whole_text(text: Column | str) -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def word_count(text: Column | str) -> Column:
    return F.regexp_count(whole_text(text), F.lit(WORD)).cast("long")


def chunks(texts: Iterable[str], chars: int) -> Iterator[list[str]]:
    """Texts in lists of about so many characters; a longer text is a list of its own length."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= chars:
            yield chunk
            chunk, size = [], 0
    yield chunk


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not in ``dropped``, with the columns of ``docs`` as they are.

    The list of dropped ids grows with the corpus, so the join always shuffles rather than broadcast it.
    """
    gone = dropped.select(F.col("doc_id").alias("_dropped_doc_id"))
    return docs.join(gone.hint("merge"), docs["doc_id"] == gone["_dropped_doc_id"], "left_anti")
