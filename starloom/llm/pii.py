"""Find personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns with their checks give the base spans, which always stand. Wider
patterns then propose further spans in the rest of the text, such as numbers
without a country code, with other separators or with a mistyped digit, and
addresses that spell out their signs. Boosted trees tell base spans from
candidates by the words before them and the lengths of their last parts, never
by the signs that only strict patterns have. So a candidate that stands where
personal data usually stands scores like it. The score from which candidates of
a kind are taken makes the fewest errors on spans the trees were not fitted on.

Everything is a column expression. Null texts count as empty. A corpus without
base spans of a kind adds no spans of that kind.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import boosting
from starloom.llm.storage import documents, stored

# Each kind's strict pattern. What may repeat never gives back what it took, and
# a match starts where its run of characters starts, so long runs stay linear.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WIDER = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]++"
             r"(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:[.,:-][0-9]++){3}+",
    "card": r"[0-9](?:[ ./-]?[0-9]){11,}+",
    "phone": r"(?:\+|\(|(?<![0-9]))[0-9][ ()./0-9-]{7,}[0-9]",
}
KINDS = list(BASE)
_SMALL_PART = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
BLANK = "\0"
STRIDE = 256
# Words are sought in so many characters before a span, and counted by hash.
SEEN = 40
WORDS = 3
BUCKETS = 4096
# A word's cue runs from 0 (never before base spans) over NEUTRAL to twice that.
NEUTRAL = 3
DOUBT = 5.0
N_FEATURES = 7


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    value = lambda i: F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0),
                        lambda acc, i: acc + value(i) - F.when(value(i) > 9, 9).otherwise(0))
    return total % 10 == 0


def _valid(kind: str, hit: Column) -> Column:
    n = F.length(_digits(hit))
    if kind == "ip":
        return hit.rlike(_SMALL_PART)
    if kind == "card":
        return F.when(n.between(12, 19), luhn(_digits(hit))).otherwise(False)
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _parts(text: Column, pattern: str) -> Column:
    """The matches of a pattern and the texts before, between and after them."""
    return F.struct(F.split(text, pattern).alias("gaps"),
                    F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"))


def matches(text: Column, pattern: str) -> Column:
    """All matches with their start in code points the text just before and the next character.

    Starts are running sums of the lengths before; sums over strides keep them
    cheap for texts with very many matches.
    """
    def placed(p: Column) -> Column:
        steps = F.transform(p["hits"], lambda h, i: F.length(h) + F.length(F.get(p["gaps"], i)))
        total = lambda a: F.aggregate(a, F.lit(0), lambda acc, n: acc + n)

        def starts(s: Column) -> Column:
            strides = F.transform(F.sequence(F.lit(0), F.floor(F.size(s) / STRIDE).cast("int")),
                                  lambda b: total(F.slice(s, b * STRIDE + 1, STRIDE)))
            return _once(strides, lambda sums: F.transform(p["hits"], lambda h, i: F.struct(
                (total(F.slice(sums, F.lit(1), F.floor(i / STRIDE).cast("int")))
                 + total(F.slice(s, F.floor(i / STRIDE).cast("int") * STRIDE + 1, i % STRIDE))
                 + F.length(F.get(p["gaps"], i))).alias("start"), h.alias("hit"),
                F.right(F.get(p["gaps"], i), F.lit(SEEN)).alias("before"),
                F.left(F.get(p["gaps"], i + 1), F.lit(1)).alias("after"))))

        return _once(steps, starts)

    empty = F.array().cast("array<struct<start:int,hit:string,before:string,after:string>>")
    return F.when(text.rlike("[0-9@\\[(]"), _once(_parts(text, pattern), placed)).otherwise(empty)


def _blanked(text: Column, kind: str) -> Column:
    """``text`` with the base spans of one kind blanked, all else in place."""
    fill = lambda h: F.when(_valid(kind, h), F.repeat(F.lit(BLANK), F.length(h))).otherwise(h)
    joined = lambda p: F.array_join(F.zip_with(p["gaps"], p["hits"], lambda g, h: F.concat(
        g, F.coalesce(fill(h), F.lit("")))), "")
    return F.when(text.rlike("[0-9@]"), _once(_parts(text, BASE[kind]), joined)).otherwise(text)


def _format(kind: str, m: Column) -> Column:
    """The lengths of the last two parts of a match, and what stands on each side."""
    side = lambda c: F.when(c.rlike(r"^\s?$"), 0).when(c.rlike(r"[\p{L}\p{N}]"), 1).otherwise(2)
    spelt = F.regexp_replace(m["hit"], r" ?[(\[](?:at|dot)[)\]] ?", ".") if kind == "email" else m["hit"]
    part = lambda n: F.length(F.regexp_extract(spelt, r"([A-Za-z0-9]*)[^A-Za-z0-9]*([A-Za-z0-9]+)$", n))
    return F.array(F.least(part(1), F.lit(6)), F.least(part(2), F.lit(20)),
                   side(F.right(F.coalesce(m["before"], F.lit("")), F.lit(1))), side(F.coalesce(m["after"], F.lit(""))))


def _words_before(m: Column) -> Column:
    """Hashes of the last words before a match, the nearest first."""
    found = F.filter(F.split(F.lower(F.coalesce(m["before"], F.lit(""))), r"[^\p{L}]+"), lambda w: w != "")
    return F.transform(F.slice(F.reverse(found), 1, WORDS), lambda w: (F.crc32(w) % BUCKETS).cast("int"))


def _features(kind: Column, form: Column, words: Column, cues: bytes) -> Column:
    """Kind, format, and the cues of the nearest word and of the most telling one."""
    cue = lambda w: F.substring(F.lit(cues), kind * BUCKETS + w + 1, F.lit(1)).cast("string").cast("int")
    return _once(F.transform(words, cue), lambda c: F.concat(F.array(kind), form, F.array(
        F.coalesce(F.get(c, F.lit(0)), F.lit(NEUTRAL)), F.coalesce(F.array_max(c), F.lit(NEUTRAL)))))


def _checked(kind: str) -> Column:
    return F.filter(matches(F.coalesce("text", F.lit("")), BASE[kind]), lambda m: _valid(kind, m["hit"]))


def _with_spans(docs: DataFrame) -> DataFrame:
    """Add ``base``, a list of valid matches for each kind, and ``rest``, the text without them."""
    rows = docs.withColumn("rest", F.coalesce("text", F.lit(""))).withColumns({
        kind: _checked(kind) for kind in KINDS})
    for kind in KINDS:
        # Spans of different kinds may overlap; what is left of a blanked one no longer matches, so blank
        # those that still stand.
        rows = rows.withColumn("rest", F.when(F.size(kind) > 0, _blanked(F.col("rest"), kind)).otherwise(F.col("rest")))
    return rows


def _candidates(kind: str) -> Column:
    return matches(F.col("rest"), WIDER[kind])


def word_cues(counts: list) -> bytes:
    """A digit for each kind and word hash: how much more often base spans follow the word than other candidates do.

    ``counts`` has kind, word, base and n. Rare words stay close to neutral.
    """
    base, n = np.zeros((len(KINDS), BUCKETS)), np.zeros((len(KINDS), BUCKETS))
    for row in counts:
        base[row["kind"], row["word"]], n[row["kind"], row["word"]] = row["base"], row["n"]
    usual = ((base.sum(axis=1) + 1) / (n.sum(axis=1) + 2))[:, None]
    share = (base + DOUBT * usual) / (n + DOUBT)
    odds = np.log2(share / (1 - share)) - np.log2(usual / (1 - usual))
    return b"".join(b"%d" % x for x in np.clip(np.rint(odds) + NEUTRAL, 0, 2 * NEUTRAL).astype(int).ravel())


class Model:
    """Cues of words, fitted trees, and the score from which a candidate of each kind is taken."""

    def __init__(self, cues: bytes, counts: list):
        self.cues = cues
        x = np.array([r["features"] for r in counts], dtype=int).reshape(len(counts), len(counts and counts[0]["features"]))
        known, held = (np.array([bool(r[c]) for r in counts], dtype=bool) for c in ("known", "held"))
        n = np.array([r["n"] for r in counts], dtype=float)
        use = ~held
        self.trees = boosting.fit(x[use], n[use] * known[use], n[use] * ~known[use]) if (known & use).any() else []
        self.limits = dict.fromkeys(KINDS, float("inf"))
        for k, kind in enumerate(KINDS if self.trees else ()):
            mine = held & (x[:, 0] == k)
            if (known & mine).any():
                levels, at = np.unique(-boosting.predict(self.trees, x[mine]).round(9), return_inverse=True)
                gain = np.cumsum(np.bincount(at, np.where(known[mine], n[mine], -n[mine])))
                if gain.max() > 0:
                    self.limits[kind] = -float(levels[gain.argmax()]) - 1e-6

    def score(self, kind: str, m: Column) -> Column:
        found = _features(F.lit(KINDS.index(kind)), _format(kind, m), _words_before(m), self.cues)
        return _once(found, lambda f: boosting.score(self.trees, [f[i] for i in range(N_FEATURES)]))


def fit_model(docs: DataFrame) -> Model:
    """Fit on the base spans and candidates of all ``docs``; half calibrate the limits.

    The driver gets one row for each word hash and kind, and then one for each
    combination of feature levels.
    """
    def described(kind: str, found: Column, known: bool) -> Column:
        return F.transform(found, lambda m: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), _format(kind, m).alias("form"), _words_before(m).alias("words"),
            F.lit(known).alias("known"), (F.crc32(m["hit"]) % 2 == 0).alias("held")))

    listed = [described(kind, found, known) for kind in KINDS
              for found, known in ((F.col(kind), True), (_candidates(kind), False))]
    found = stored(_with_spans(docs.select("text")).select(F.explode(F.concat(*listed)).alias("m")).select("m.*"), "spans")
    words = found.where("not held").select("kind", "known", F.explode(F.array_distinct("words")).alias("word"))
    cues = word_cues(words.groupBy("kind", "word").agg(
        F.count_if("known").alias("base"), F.count("*").alias("n")).collect())
    levels = found.select(_features(F.col("kind"), F.col("form"), F.col("words"), cues).alias("features"), "known", "held")
    return Model(cues, levels.groupBy("features", "known", "held").agg(F.count("*").alias("n")).collect())


def find_personal_data(docs: DataFrame, model: Model | None = None) -> DataFrame:
    """Add ``base`` and ``added`` to ``docs``: lists of (start, kind number, end).

    Added spans overlap no base span; where two of them overlap, the one with
    the higher score stands. Columns of ``docs`` with these two names are replaced.
    """
    model = model or fit_model(docs)
    own = docs.select(F.struct(*[c for c in docs.columns if c.lower() not in ("base", "added")]).alias("__row"), "text")

    def place(kind: str, m: Column) -> list[Column]:
        return [m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                (m["start"] + F.length(m["hit"])).alias("end")]

    def spans(kind: str) -> Column:
        return F.transform(F.col(kind), lambda m: F.struct(*place(kind, m)))

    def taken(kind: str) -> Column:
        scored = F.transform(_candidates(kind), lambda m: F.struct(
            *place(kind, m), model.score(kind, m).alias("score")))
        return F.filter(scored, lambda c: c["score"] >= model.limits[kind])

    scored = [taken(kind) for kind in KINDS if model.limits[kind] < float("inf")]
    empty = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def best(found: Column) -> Column:
        def stands(c: Column, i: Column) -> Column:
            earlier, later = F.get(found, i - 1), F.get(found, i + 1)
            return ~F.coalesce((earlier["end"] > c["start"]) & (earlier["score"] >= c["score"]), F.lit(False)) & ~F.coalesce(
                (later["start"] < c["end"]) & (later["score"] > c["score"]), F.lit(False))
        return F.transform(F.filter(found, stands), lambda c: F.struct(
            c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end")))

    return _with_spans(own).select(
        "__row.*", F.array_sort(F.concat(*map(spans, KINDS))).alias("base"),
        (_once(F.array_sort(F.concat(*scored)), best) if scored else empty).alias("added"))


def listed_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: base counts, a digest of the base spans, and all spans."""
    found = find_personal_data(documents(spark, root).select("doc_id", "text"))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)],
                        F.sha2(listed_spans(F.col("base")), 256).alias("base_sha256"),
                        listed_spans(F.array_sort(F.concat("base", "added"))).alias("spans"))
