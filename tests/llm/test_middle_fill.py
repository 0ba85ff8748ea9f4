"""Rearranged texts against plain slicing, and the way back."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import middle_fill
from tillroll.llm.middle_fill import UnitFinder, chunk_ends, fill_in_middle, restored

PASSAGE = " ".join(random.Random(5).choices(["naïve", "text", "日本", "and", "some\nmore", "😀"], k=2000))
TEXTS = ["", "a", "é", "日本語" * 3000, "x" * 70_000, PASSAGE, "new start " + PASSAGE, PASSAGE[:777] + PASSAGE, "holds <S> a mark", "<P", "<<M>"[:2] * 9, " \n ", "two  words "]


def _plain(key: object, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_equal_plain_slices_and_come_back(spark):
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(len(TEXTS) * 12)] + [(1, "a"), (1, "a"), (None, "no key"), (900, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns({c: F.lit("clash") for c in ("form", "row", "moved", "n_units", "a.b")})
    table = table.withColumnsRenamed({"text": "body", "row": "text"})
    moved = fill_in_middle(table, "doc_id", "body").withColumnsRenamed({"text": "row", "body": "text"})
    found = moved.withColumn("back", restored(F.col("text"), F.col("form"))).collect()
    assert len(found) == len(rows)
    for (key, text), r in zip(rows, found, strict=True):
        assert (r["n_units"], r["form"], r["prefix_units"], r["middle_units"], r["text"]) == _plain(key, text or "")
        assert r["back"] == (text or "") and (r["row"], r["moved"], r["a.b"]) == ("clash",) * 3
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("unit", ["characters", "words"])
def test_units_are_found_in_every_chunk(unit, monkeypatch):
    monkeypatch.setattr(middle_fill, "LEAST_CHUNK", 1)
    monkeypatch.setattr(middle_fill, "CHUNK_BITS", 3)
    monkeypatch.setattr(middle_fill, "REMEMBERED", 500)
    finder = UnitFinder(unit)
    for text in (PASSAGE[:3000], "  lead and trail  ", "w" * 40_000, "a b" * 500):
        raw = text.encode()
        pattern = "(?s)." if unit == "characters" else r"[^\x20\x09-\x0D]+"
        starts = [len(text[: m.start()].encode()) for m in re.finditer(pattern, text)]
        measured = finder.measure(raw)
        assert measured[1][-1] == len(starts)
        assert [finder.place(raw, measured, k) for k in range(len(starts) + 1)] == [0, *starts[1:], len(raw)]


def test_shared_passages_give_shared_chunks():
    one, other = (np.frombuffer(t.encode(), np.uint8) for t in (PASSAGE, "another start " + PASSAGE))
    ends = [{len(data) - e for e in chunk_ends(data)} for data in (one, other)]
    assert len(ends[0] & ends[1]) > 0.8 * len(ends[0])


def test_no_rows_stay_no_rows(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string"), "doc_id", "text").count() == 0
