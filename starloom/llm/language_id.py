"""Language identification with error-correcting output codes.

Each language gets a codeword of bits. One binary classifier per bit (naive
Bayes over hashed letter trigrams) predicts which side of the bit a text is on,
and the language whose codeword loses least against all predictions wins; bits
that separate the languages better weigh more. A close second flags the result
as ambiguous.

The trigram counts behind the classifiers cover every training text. A null
text, or one without letters, is ``und`` with score 0, and so is every text
when there is nothing to learn from.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.storage import documents

BUCKETS = 1 << 14
SHARPNESS = 8.0
AMBIGUOUS = 0.2
UNKNOWN = "und"
# Languages whose counts a task holds before it passes them on.
HELD_LANGUAGES = 64

# ASCII letters in lower case, other ASCII as a space, longer UTF-8 as it is.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)],
                    dtype=np.uint32)


def trigram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of a text's letter trigrams; None without any letter."""
    if not text or not any(map(str.isalpha, text)):
        return None
    b = _LETTERS[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), dtype=np.uint8)]
    mixed = (b[:-2] * np.uint32(0x9E3779B1)) ^ (b[1:-1] * np.uint32(0x85EBCA77)) ^ (b[2:] * np.uint32(0xC2B2AE3D))
    return np.bincount((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(18), minlength=BUCKETS)


def codewords(n: int, seed: int = 5) -> np.ndarray:
    """A row of +1 and -1 for each of ``n`` languages.

    Up to five languages use every way to split them in two; more use seeded
    random splits, about ten for each doubling of the number of languages.
    """
    if n <= 5:
        splits = range(1, 2 ** (n - 1)) if n > 1 else [0]
        return np.array([[1 if s >> i & 1 else -1 for s in splits] for i in range(n)])
    rng = np.random.default_rng(seed)
    columns = [rng.permutation([1] * (n // 2) + [-1] * (n - n // 2)) for _ in range(10 * int(np.ceil(np.log2(n))))]
    return np.array(columns).T


class Model:
    """Codewords, bit classifiers and bit weights for a set of languages."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        if not counts:
            return
        self.codes = codewords(len(self.languages))
        rates = np.array([(counts[x] + 0.5) / (counts[x].sum() + 0.5 * BUCKETS) for x in self.languages])

        def side(sign: int) -> np.ndarray:
            return np.array([rates[c == sign].mean(axis=0) if (c == sign).any() else np.full(BUCKETS, 1 / BUCKETS)
                             for c in self.codes.T])

        self.bits = np.log(side(1) / side(-1)).T
        apart = np.maximum((rates @ self.bits * self.codes).min(axis=0), 1e-6)
        self.weights = apart / apart.sum()

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        counts = trigram_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0, False
        margins = counts @ self.bits / counts.sum()
        losses = np.logaddexp(0, -SHARPNESS * self.codes * margins) @ self.weights
        odds = np.exp(SHARPNESS * (losses.min() - losses))
        odds /= odds.sum()
        first, *rest = np.sort(odds)[::-1]
        return self.languages[int(losses.argmin())], float(first), bool(rest and first - rest[0] < AMBIGUOUS)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, dtype=np.int64))

    def rows() -> Iterator[pd.DataFrame]:
        for lang, total in held.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": total[used]})
        held.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            if (found := trigram_counts(text)) is not None:
                held[lang] += found
            if len(held) > HELD_LANGUAGES:
                yield from rows()
    yield from rows()


def train(labelled: DataFrame) -> Model:
    """Learn from all rows of ``labelled`` (text, lang) that have both.

    The driver gets one row per language and trigram bucket.
    """
    known = labelled.where("lang is not null and text is not null").select("lang", "text")
    counts = known.mapInPandas(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toPandas()
    return Model({lang: np.bincount(g["bucket"], g["n"], BUCKETS) for lang, g in counts.groupby("lang")})


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """Add lang_pred, score (0 to 1) and ambiguous to ``docs``; reads only ``text``.

    Columns of ``docs`` with these names are replaced.
    """

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def guess(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score", "ambiguous"])

    added = docs.withColumn("__guess", guess(F.col("text").cast("string")))
    return added.withColumns({c: F.col("__guess")[c] for c in ("lang_pred", "score", "ambiguous")}).drop("__guess")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = documents(spark, root).select("doc_id", "text", "lang")
    rest = F.crc32(F.col("doc_id").cast("string")) % 5
    model = train(docs.where(rest != 0))
    return predict(docs.select("doc_id", "text", F.coalesce(rest == 0, F.lit(False)).alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous")
