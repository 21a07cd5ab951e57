"""Quality, mixing, packing, languages, personal data, archives and tool calls."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm import language_id, mixing, packing, pii, quality, tool_calls, warc

from .conftest import prose


def test_quality_counts(docs, texts):
    rows = {r.doc_id: r for r in quality.score_documents(docs, docs.where("doc_id % 2 = 0").select("doc_id")).collect()}
    for i, t in enumerate(texts):
        words = re.findall(r"[^ \t-\r]+", t or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        again = {k + j for k, w in enumerate(windows) if len(words) < 500 and windows.count(w) > 1 for j in range(5)}
        lines = [x for x in (t or "").split("\n") if x.strip(" \t\n\v\f\r")]
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert r.n_repeat_words == (len(words) if len(words) >= 500 else len(again))
        assert not (r.base_failed and r.kept)


def test_quality_rejects_what_the_trusted_corpus_lacks(spark):
    vocabulary = prose(0, 8).split()
    clean = [(i, " ".join(random.Random(i).choices(vocabulary, k=100))) for i in range(40)]
    junk = [(100 + i, " ".join(w + "%%%" for w in t.split())) for i, t in clean[:10]]
    docs = spark.createDataFrame(clean + junk, "doc_id long, text string")
    kept = quality.keep_good(docs, docs.where("doc_id < 20").select("doc_id"))
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in clean}
    assert quality.keep_good(docs.where("doc_id < 0"), docs.select("doc_id")).count() == 0


def test_mix_meets_targets(docs, nothing):
    rows = mixing.mix_sources(docs).collect()
    sources = defaultdict(list)
    for r in rows:
        sources[r.source].append(r)
        assert 0 <= r.taken <= 2 * r.size
    size = {s: sum(r.size for r in rs) for s, rs in sources.items()}
    # The same result by clamping and resharing in rounds.
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(sorted(size, key=lambda s: (s is None, s or "")))}
    target, free, left = {}, dict(weight), 1.5 * sum(size.values())
    while over := {s for s in free if left * free[s] / sum(free.values()) > 2 * size[s]}:
        for s in over:
            target[s] = 2 * size[s]
        left -= sum(target[s] for s in over)
        free = {s: w for s, w in free.items() if s not in over}
    target |= {s: left * w / sum(free.values()) for s, w in free.items()}
    for s, rs in sources.items():
        assert rs[0].target == pytest.approx(target[s])
        assert abs(sum(r.taken for r in rs) - target[s]) <= 1
    assert sorted(rows) == sorted(mixing.mix_sources(docs).collect()) if None not in size else True
    assert mixing.repeat_documents(docs).columns == docs.columns
    assert mixing.mix_sources(nothing).count() == mixing.repeat_documents(nothing).count() == 0


def test_packing_round_trip(docs, texts, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, t in enumerate(texts):
        ids, at = np.append(packing.encode(t, path), 2).astype("<u4"), 0
        for k, r in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, at)
            assert r.ids == ids[at:at + r.length].tolist()
            assert k == 0 or r.length == packing.LENGTH
            at += r.length
        assert at == len(ids)
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= packing.LENGTH
    total = sum(r.length for rows in sequences.values() for r in rows)
    assert len(sequences) <= -(-total // packing.LENGTH) + 1
    assert packing.pack_documents(nothing).count() == 0


def test_special_tokens_in_texts():
    folder = os.environ["TOKENIZER_DIR"]
    vocabulary = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ("<|endoftext|>", "one <|endoftext|> two<|endoftext|><|endoftext|>\n", "<|endoftext |>", "a  b"):
        ids = packing.encode(text, os.path.join(folder, packing.TOKENIZER)).tolist()
        assert ids == vocabulary.encode(text, add_special_tokens=False).ids


def test_packed_documents_have_checksums_of_their_ids(spark, docs, workdir):
    docs.write.parquet(f"{workdir}/documents.parquet")
    pieces = {(r.doc_id, r.piece): r.ids for r in packing.pack_documents(docs).collect()}
    found = {(r.doc_id, r.piece): r.ids_crc32 for r in packing.packed_documents(spark, workdir).collect()}
    assert found == {k: zlib.crc32(np.array(ids, dtype="<u4").tobytes()) for k, ids in pieces.items()}


def test_languages(spark, nothing):
    # Two invented languages with letters of their own.
    say = {"aa": lambda i: prose(i, 20), "bb": lambda i: prose(i, 20).translate(str.maketrans("abcdeiou", "zyxwvtsr"))}
    rows = [(i, f(i), lang) for i in range(20) for lang, f in say.items()]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    fresh = [(i, f(i), lang) for i in range(50, 70) for lang, f in say.items()]
    odd = [(0, None, "und"), (1, "", "und"), (2, "12 + 3", "und")]
    found = language_id.predict(spark.createDataFrame(fresh + odd, "doc_id long, text string, lang string"), model)
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found.collect())
    again = language_id.predict(spark.createDataFrame([("12", "old")], "text string, lang_pred string"), model)
    assert [r.lang_pred for r in again.collect()] == ["und"]
    assert language_id.train(nothing).predict("text") == ("und", 0.0, False)


# Invented addresses and numbers.
PERSONAL = [
    "a@b.c.@d.e x", "..@a.b@c.d.e", "1.2.3.4.5.6.7.8 001.2.3.0255 1.2.3.256", "4111 1111 1111 1111 4111-1111-1111-1111",
    "+1 (017) 555-7713 +44 20 7946 0958-", "é@ü.x a@b.c-é 日本+12345678901", None, "", "1" * 20000, "+1+2+33333333333",
    "a." * 3000 + "@x.y", "1.2.3.4 " * 600, "a@b..c 12 34 56 78 90 12 3\n4"]
PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]"]


def valid(kind, hit):
    d = [int(c) for c in hit if c in "0123456789"]
    doubled = [sum(divmod(2 * x, 10)) if k % 2 else x for k, x in enumerate(reversed(d))]
    return (True, kind == 1 and all(int(x) <= 255 for x in hit.split(".")), 12 <= len(d) <= 19 and sum(doubled) % 10 == 0,
            9 <= len(d) <= 15)[kind]


def test_personal_data(spark, nothing):
    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    for r in pii.find_personal_data(docs).collect():
        base = sorted((m.start(), k, m.end()) for k, p in enumerate(PATTERNS)
                      for m in re.finditer(p, r.text or "") if valid(k, m[0]))
        assert [tuple(s) for s in r.base] == base
        assert all(a["end"] <= s or a["start"] >= e for a in r.added for s, _, e in base)
    assert pii.find_personal_data(nothing).count() == 0


def test_personal_data_in_familiar_surroundings(spark):
    # Invented numbers and addresses, most in the strict form; dates and sums have surroundings of their own.
    rng = random.Random(4)
    digits = lambda n: "".join(rng.choices("123456789", k=n))
    texts, wanted = [], {}
    for i in range(400):
        phone, name = f"({digits(3)}) {digits(3)}-{digits(4)}", prose(i, 1)
        if i % 5:
            texts.append(f"please call +1 {phone} today or write to {name}@mail.example.com soon")
        else:
            texts.append(f"please call {phone} today or write to {name}(at)mail(dot)example(dot)com soon")
            wanted[i] = {phone, f"{name}(at)mail(dot)example(dot)com"}
        texts[-1] += f" and the order of 2018-{digits(2)}-{digits(2)} {digits(2)} has number {digits(3)} {digits(3)}-{digits(4)} in all"
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, base string, Added int")
    found = pii.find_personal_data(docs)
    assert found.columns == ["doc_id", "text", "base", "added"]
    assert {r.doc_id: {r.text[s:e] for s, _, e in r.added} for r in found.collect() if r.added} == wanted


def test_archives_survive_magic_in_payloads(spark, tmp_path):
    html = ["x WARC/1.0\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", "WARC/1.0\r\n", "", "plain", "é\r\n\r\n", None,
            "WARC/1.0\r\nContent-Length: 0\r\n\r\n\r\n\r\nWARC/1.0\r\nContent-Length: 5\r\n\r\n"] * 9
    pages = spark.createDataFrame([(i, None if i % 5 == 0 else f"u\r\n{i}", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string").repartition(2)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        warc.write_archives(pages, str(tmp_path / "all"), least=10**6)
        assert {r.page_id: r.payload for r in warc.read_archives(spark, str(tmp_path / "all")).collect()} == {
            i: h or "" for i, h in enumerate(html)}
        warc.write_archives(pages, str(tmp_path / "once"))
        last = {h or "": i for i, h in enumerate(html)}
        assert {r.page_id: (r.record_type, r.refers_to) for r in warc.read_archives(spark, str(tmp_path / "once")).collect()} == {
            i: ("response", None) if last[h or ""] == i else ("revisit", last[h or ""]) for i, h in enumerate(html)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_tool_calls(spark):
    # An invented conversation: b builds on a, d and e on each other.
    calls = spark.createDataFrame(
        [(1, "b", 2, "add", '{"y": 2, "x": 1}', "a"), (1, "a", 5, "add", '{"x": "1"}', None), (1, "c", 7, "other", "{}", "gone"),
         (1, "d", 8, "add", "{", "e"), (1, "e", 9, "add", None, "d"), (None, None, None, None, None, None)],
        "conv_id long, call_id string, turn int, name string, arguments string, after string")
    results = spark.createDataFrame([(1, "b", 3, "3"), (1, "b", 4, "late"), (1, "z", 1, "lost")],
                                    "conv_id long, call_id string, turn int, content string")
    schema = {"add": {"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}}}}
    rows = tool_calls.link_tool_calls(calls, results, schema).collect()
    extra = [r for r in rows if r.status == "extra result"]
    assert [(r.call_id, r.turn, r.depth, r.json) for r in extra] == [
        ("b", 4, 1, '{"call":null,"result":{"content":"late","id":"b"}}')]
    found = {r.call_id: r for r in rows if r not in extra}
    assert {k: (r.depth, r.status, r.fault) for k, r in found.items()} == {
        "a": (0, "no result", "arguments.x is not of type integer"), "b": (1, "linked", None),
        "c": (0, "no result", "unknown tool"), "d": (None, "no result", "arguments are not JSON"),
        "e": (None, "no result", "arguments are not JSON"), "z": (None, "no call", None),
        None: (None, "no result", "arguments are not JSON")}
    assert found["b"].json == '{"call":{"arguments":{"x":1,"y":2},"id":"b","name":"add"},"result":{"content":"3","id":"b"}}'
