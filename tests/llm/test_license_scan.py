"""License detections against plain searches, and every signature on a text of its own."""

from __future__ import annotations

import re

import pytest
from hypothesis import Phase, find, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.llm import license_scan
from tillroll.llm.license_rules import SIGNATURES
from tillroll.llm.license_scan import find_licenses, normalised, signatures_here
from tillroll.llm.queries import LICENSE_PHRASES, license_report

RULES = [(line, group.partition("]")[0]) for group in SIGNATURES.split("\n[")[1:] for line in group.splitlines()[1:] if line]
TEXTS = [
    None,
    "",
    " -- ",
    "Licensed under CC BY-NC 4.0.",
    "This work is licensed under the GNU General Public License, version 3.",
    "MIT license; MIT\x00License, the mit licenses, é mit license ümit license",
    "CC BY CC BY cc-by apache LICENSE apache",
    "word " * 300_000 + "MIT License",
    "gnu general public gnu general public license",
    "# SPDX-License-Identifier: Apache-2.0",
    "mit license " * 20_000,
]


def _places(text: str | None) -> list[tuple[int, str]]:
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    out = []
    for phrase, label in LICENSE_PHRASES.items():
        parts = phrase.split()
        out += [(i, label) for i, word in enumerate(words) if word == parts[0] and words[i : i + len(parts)] == parts]
    return [(len(words), ""), *out]


def test_phrases_are_found_in_all_their_places(spark, monkeypatch):
    clashing = {c: F.lit("clash") for c in ("n_words", "licenses", "label", "a.b")}
    table = spark.createDataFrame([*enumerate(TEXTS), (3, TEXTS[3])], "doc_id bigint, text string").withColumns(clashing)
    report = license_report(table, "doc_id", "text").collect()
    assert len(report) == len(TEXTS) + 1
    for r in report:
        (n, _), *places = _places(TEXTS[r["doc_id"]])
        starts = [i for i, _ in places]
        want = (n, len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == want
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1
    labels = {r["doc_id"]: r["labels"] for r in report}
    assert (labels[3], labels[4], labels[9]) == ("cc-by,cc-by-nc-4.0", "gpl,gpl-3.0", "apache-2.0")
    assert find_licenses(table, "text").select("label", "`a.b`").distinct().collect() == [("clash", "clash")]
    assert find_licenses(table.limit(0), "text").count() == 0


def test_stronger_and_longer_detections_outrank_those_within():
    text = b"Licensed under the Apache License, Version 2.0. Apache 2.0"
    _, found = signatures_here((("apache license", "apache"),)).scan(text)
    assert [(first, last, label, kind) for first, last, label, kind, outranked in found if not outranked] == [
        (0, 7, "apache-2.0", "notice"),
        (8, 10, "apache-2.0", "name"),
    ]
    assert (3, 4, "apache", "phrase", True) in found


def test_words_are_counted_across_segments(monkeypatch):
    monkeypatch.setattr(license_scan, "SEGMENT", 7)
    text = "some words, then the MIT License and more"
    assert signatures_here((("mit license", "mit"),)).scan(text.encode()) == (8, [(4, 5, "mit", "phrase", False)])


@pytest.mark.parametrize(("line", "keyword"), RULES, ids=[f"{i}-{line.split()[1]}" for i, (line, _) in enumerate(RULES)])
def test_every_signature_finds_its_text(line, keyword):
    kind, label, expression = line.split(" ", 2)
    texts = st.from_regex(re.compile(expression, re.ASCII), fullmatch=True)
    example = find(texts, lambda text: normalised(text) == text, settings=settings(phases=[Phase.generate], database=None))
    assert keyword in example.split()
    _, found = signatures_here(()).scan(f"start {example} end".encode())
    assert (label, kind) in {(d[2], d[3]) for d in found}
