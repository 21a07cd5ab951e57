"""Quality rules for documents, with a language-model-free score of style.

Beside simple counts (words, symbols, repeated lines and word windows), every
document is scored by how much better a trusted corpus explains it than the raw
corpus does: both are modelled as multinomials over hashed n-grams of word
endings, and the score is the mean log-likelihood ratio per n-gram. Endings
rather than whole words let rare inflected words share statistics. Documents
below a fixed threshold are rejected; no document is sampled.

Null and empty texts have no words and fail the base rules. Without a trusted
corpus both models are equal, every score is 0 and only the base rules reject.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.storage import SPACE, documents, small, stored, words

BUCKETS = 8192
THRESHOLD = -0.3
ENDING = 3
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5


def ngram_buckets(tokens: Column, buckets: int = BUCKETS) -> Column:
    """Hash buckets of a document's single word endings and pairs of them."""
    ends = F.transform(tokens, lambda w: F.right(w, F.lit(ENDING)))

    def hashed(e: Column) -> Column:
        single = F.transform(e, lambda w: F.pmod(F.xxhash64(w), F.lit(buckets)).cast("int"))
        pairs = F.zip_with(e, F.slice(e, 2, F.greatest(F.size(e) - 1, F.lit(0))),
                           lambda a, b: F.pmod(F.xxhash64(a, F.coalesce(b, F.lit(""))), F.lit(buckets)).cast("int"))
        return F.concat(single, pairs)

    # A lambda parameter is computed once, a repeated expression each time.
    return F.flatten(F.transform(F.array(ends), hashed))


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Log ratio of trusted to raw frequency, for each of ``buckets`` buckets.

    Both corpora are counted whole. The raw one gets one more n-gram in every
    bucket, the trusted one as many in all, spread as in the raw corpus: a small
    trusted corpus then moves scores towards 0, not below the threshold. What
    reaches the driver is one row per bucket, whatever the corpora's size.
    """
    ids = stored(trusted.where("doc_id is not null").select(F.col("doc_id").alias("id")).distinct(), "trusted")
    # Few enough ids go to the texts; otherwise the texts are shuffled once.
    marked = docs.join(small(ids), F.col("doc_id") == F.col("id"), "left")
    grams = marked.select(F.col("id").isNotNull().cast("int").alias("good"),
                          F.explode(ngram_buckets(words(F.col("text")), buckets)).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.sum("good").alias("good"), F.count("*").alias("raw"))
    smooth = counts.join(docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket")),
                         "bucket", "right").na.fill(0).orderBy("bucket").collect()
    good, raw = (sum(r[c] for r in smooth) for c in ("good", "raw"))
    shares = [(r["raw"] + 1) / (raw + buckets) for r in smooth]
    return [log((r["good"] / share + buckets) / (good + buckets)) for r, share in zip(smooth, shares)]


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Words inside windows of ``window`` words that occur twice or more."""

    def covered(hashes: Column) -> Column:
        def repeated(s: Column) -> Column:
            same = lambda e, j: F.coalesce(e["h"] == F.get(s, j)["h"], F.lit(False))
            return F.transform(F.filter(s, lambda e, i: same(e, i - 1) | same(e, i + 1)), lambda e: e["i"])

        ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = F.array_sort(F.flatten(F.transform(F.array(ranked), repeated)))
        total = F.aggregate(
            starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda acc, i: F.struct((i + window).alias("end"),
                                    (acc["n"] + i + window - F.greatest(i, acc["end"])).alias("n")))["n"]
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), total).otherwise(0)

    def windows(w: Column) -> Column:
        starts = F.when(F.size(w) >= window, F.sequence(F.lit(1), F.size(w) - window + 1)).otherwise(
            F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, window)))

    hashes = F.transform(F.array(tokens), windows)
    return F.get(F.transform(hashes, covered), F.lit(0)).cast("long")


def base_counts(text: Column, tokens: Column) -> dict[str, Column]:
    """Whole-text counts; null texts count as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    extra = F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return {
        "n_words": F.size(tokens).cast("long"),
        "word_chars": F.length(F.regexp_replace(text, SPACE + "+", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": F.get(extra, F.lit(0)).cast("long"),
        "n_repeat_words": repeated_words(tokens),
    }


def score_documents(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD,
                    buckets: int = BUCKETS) -> DataFrame:
    """Add the counts, ``base_failed``, ``score`` and ``kept`` to ``docs``.

    ``trusted`` holds the doc_ids of the trusted corpus. Added columns replace
    columns of ``docs`` that have the same names.
    """
    table = F.lit(" ".join(f"{x:.6f}" for x in log_ratios(docs.select("doc_id", "text"), trusted, buckets)))
    ratios = F.split(table, " ").cast("array<double>")
    tokens = F.col("__words")
    rows = docs.withColumn("__words", words(F.col("text")))
    rows = rows.withColumns(base_counts(F.col("text"), tokens) | {"score": F.get(F.transform(
        F.array(ngram_buckets(tokens, buckets)),
        lambda g: F.aggregate(g, F.lit(0.0), lambda acc, b: acc + F.get(ratios, b)) / F.greatest(F.size(g), F.lit(1))),
        F.lit(0))}).drop("__words")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))


def labelled_good(spark: SparkSession, root: str) -> DataFrame:
    """The documents that people marked as good: the trusted corpus."""
    return spark.read.parquet(f"{root}/labels.parquet").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document."""
    scored = score_documents(documents(spark, root).select("doc_id", "text"), labelled_good(spark, root))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "score")


def keep_good(docs: DataFrame, trusted: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that pass, all their columns as they were."""
    own = docs.select(F.struct(*docs.columns).alias("__row"), "doc_id", "text")
    return score_documents(own, trusted, **options).where("kept").select("__row.*")
