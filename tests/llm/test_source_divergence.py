"""Word use of sources against a plain count."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.source_divergence import audit_sources, radix_order

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _plain(rows: list[tuple], least: int, most: int) -> set[tuple]:
    """The same report with a counter a source."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        whole = sum((c for (g, _), c in counts.items() if g == lang), Counter())

        def shares(count: Counter, kept: list[str] = kept) -> dict[str, int]:
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        own = {s: shares(c) for (g, s), c in counts.items() if g == lang}
        for source, p in own.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other.encode()) for other, q in own.items() if other != source]
            over = [(q - p[t], t.encode()) for t, q in shares(whole).items() if counts[lang, source][t] and p[t] > q]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(over)[:most])):
                out |= {(lang, source, part, item.decode(), -value, rank + 1) for rank, (value, item) in enumerate(found)}
    return out


def test_report_equals_a_plain_count(spark):
    numbers = np.random.default_rng(3)
    words = ["a", "Hat", "hat", "eightlet", "ninelette", "sixteen_letters", "abcdefghijklmnop", "abcdefghijklmnopq", "é" * 9, "日本語" * 20, "z" * 5000, "q7q", "ÀB"]
    rows = []
    for i in range(400):
        lang, source = ["en", "fr", "", None][i % 4], ["web", "web", "web", "news", "forum", None][int(numbers.integers(6))]
        chosen = numbers.choice(words, int(numbers.integers(0, 30)), p=np.arange(13, 0, -1) / 91)
        rows.append((lang, source, ["\x00", " ", "-\n"][i % 3].join(chosen)))
    rows += [("en", "silent", None), ("en", "silent", ""), ("xx", "one", "rare"), ("xx", "two", "rare words"), rows[0], rows[0]]
    clashing = {c: F.lit("clash") for c in ("term", "n", "docs", "share", "block", "item", "value", "rank")}
    table = spark.createDataFrame(rows, "lang string, source string, text string").withColumns(clashing)
    found = [tuple(r) for r in audit_sources(table.repartition(5), "lang", "source", "text", 30, 4).collect()]
    want = _plain(rows, 30, 4)
    assert len(found) == len(want) and set(found) == want
    assert {r[4] for r in want if r[0] == "xx"} == {0}


def test_small_blocks_give_the_same_distances(spark, monkeypatch):
    rows = [("en", f"s{i % 5}", " ".join(f"{chr(97 + j)}w" for j in range(26) if (i * j) % 7 < 4)) for i in range(100)]
    table = spark.createDataFrame(rows, "lang string, source string, text string")
    monkeypatch.setattr("tillroll.llm.source_divergence.BLOCK_CELLS", 10)
    monkeypatch.setattr("tillroll.llm.source_divergence.BLOCK_TERMS", 2)
    assert {tuple(r) for r in audit_sources(table, "lang", "source", "text", 3, 50).collect()} == _plain(rows, 3, 50)


def test_radix_order_is_stable():
    numbers = np.random.default_rng(1)
    one, two = (numbers.integers(0, 5, 1000).astype(np.uint64) << np.uint64(s) for s in (60, 3))
    assert (radix_order([one, two]) == np.lexsort([two, one])).all()


def test_no_rows_give_no_report(spark):
    assert audit_sources(spark.createDataFrame([], "lang string, source string, text string"), "lang", "source", "text").count() == 0
