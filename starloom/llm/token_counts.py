"""Token counts of documents, kept in a cache so that no text is encoded twice.

The cache is a Parquet folder with one row per text and tokenizer: the SHA-256
of the text, the tokenized length, and the SHA-256 of the tokenizer's file as
partition. A run looks up the digests of its documents, encodes one document of
every text that is missing, appends those counts, and answers all documents
from the cache. Another version of a tokenizer never reads the old counts.

A null text counts as an empty one, which has no tokens. Repeated rows are
answered one by one; rows with a null doc_id as well. Two runs that add the same
text at once leave two equal rows, which are read as one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.storage import documents, small, stored
from starloom.llm.vocabularies import parts, sentence_piece, vocabulary_file
from starloom.session import scratch_path

TOKENIZER = "piece_bpe_32k.model"
LIMIT = 4096
# A text is frequent if it makes up more than this share of all rows, so there
# are never more than a thousand of them.
FREQUENT = 1000

_CACHE = "content binary, n_tokens long, tokenizer string"


def count_tokens(text: str, tokenizer: str) -> int:
    """Tokens of a text, without any that mark its begin or end."""
    encoder = sentence_piece(tokenizer)
    # The encoder puts a space before what it is given; later parts have theirs.
    return sum(len(encoder.encode(part[1:] if k else part)) for k, part in enumerate(parts(text)))


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def _counter(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [count_tokens(text.as_py() or "", tokenizer) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(n, pa.int64())], ["content", "n_tokens"])

    return run


def cached_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """Counts that ``cache`` holds for one version of a tokenizer: content, n_tokens."""
    rows = spark.read.schema(_CACHE).parquet(cache).where(F.col("tokenizer") == version)
    return rows.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def token_counts(docs: DataFrame, cache: str, tokenizer: str | None = None) -> DataFrame:
    """Count the tokens of every row of ``docs`` (doc_id, text): doc_id, n_bytes, n_tokens.

    ``cache`` is a folder for the counts, made if it is missing. ``tokenizer``
    is a sentence-piece model; by default one in the folder TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    path = tokenizer or vocabulary_file(TOKENIZER)
    version = hashlib.sha256(Path(path).read_bytes()).hexdigest()
    spark.createDataFrame([], _CACHE).write.mode("append").partitionBy("tokenizer").parquet(cache)

    docs = docs.select("doc_id", "text")
    rows = stored(docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                              _digest(F.col("text")).alias("content")), "digests")
    texts = stored(rows.groupBy("content").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "texts")
    missing = stored(texts.join(cached_counts(spark, cache, version), "content", "left_anti").select(
        "content", "first"), "missing")
    chosen = docs.join(small(missing, F.lit(32)), F.col("doc_id").eqNullSafe(F.col("first"))
                       & (_digest(F.col("text")) == F.col("content"))).select("content", "text")
    # Rows that repeat the chosen document's id and text give one count.
    counted = chosen.mapInArrow(_counter(path), "content binary, n_tokens long").groupBy("content").agg(
        F.max("n_tokens").alias("n_tokens"))
    counted.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache)

    # Frequent texts are answered in place; the others are joined by digest.
    counts = cached_counts(spark, cache, version)
    often = texts.where(F.col("copies") * FREQUENT > rows.count()).select("content")
    often = F.broadcast(stored(counts.join(F.broadcast(often), "content", "left_semi"), "frequent"))
    rare = rows.join(often, "content", "left_anti").join(counts, "content")
    return rows.join(often, "content").unionByName(rare).select("doc_id", "n_bytes", "n_tokens")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Count the tokens of all documents, with a new cache."""
    counts = token_counts(documents(spark, root), scratch_path(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
