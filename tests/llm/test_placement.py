"""Shards, source mixture, URL rules, WARC archives and the whole pipeline."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.llm import mixing, sharding, url_filter, warc

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow")]


def test_slots_are_even_and_stay_when_a_shard_goes():
    names = [f"s{i}" for i in range(20)]
    before, after = sharding.slot_owners(names, 4099), sharding.slot_owners(names[:-1], 4099)
    sizes = Counter(before)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != 19)
    assert moved < 0.1 * 4099
    heavy = Counter(sharding.slot_owners({"a": 2.0, "b": 1.0}, 4099))
    assert heavy[0] == pytest.approx(2 * heavy[1], abs=3)
    with pytest.raises(ValueError):
        sharding.slot_owners(names, 4100)


def test_rows_without_a_key_are_spread(spark):
    rows = [(None, f"text {i}", "clash") for i in range(400)] + [(7, "a", "x"), (7, "b", "y")]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "id bigint, text string, shard string"), "id", ["a", "b", "c", "d"], 101)
    found = placed.collect()
    assert len(found) == 402 and len({r["shard"] for r in found if r["id"] == 7}) == 1
    assert max(Counter(r["shard"] for r in found).values()) < 150
    assert sharding.assign_shards(placed.limit(0), "id", ["a"], 101).count() == 0


def test_every_prefix_of_the_schedule_is_within_one_block():
    turns = mixing.turns_a_period({"a": 5, "b": 3, "c": 0.7, "d": 0.1}, 1000)
    served, period = Counter(), sum(turns.values())
    assert period == 1000
    for slot, (source, i) in enumerate(mixing.period_schedule(turns), 1):
        assert served[source] == i
        served[source] += 1
        assert all(abs(served[s] - slot * n / period) < 1 for s, n in turns.items())


def test_mixture_keeps_every_row_and_the_targets(spark):
    rows = [(i, "hot" if i % 3 else "small", "x" * 10) for i in range(3000)] + [(9000, None, None), (9000, None, None)]
    table = spark.createDataFrame(rows, "id bigint, source string, text string").withColumn("mix_slot", F.lit("clash"))
    weights = {"hot": 1, "small": 1, "": 0.01}
    mixed = mixing.mix_sources(table, "source", F.length("text"), F.xxhash64("id"), weights, period=100, block_size=100).collect()
    assert Counter(r["id"] for r in mixed) == Counter(i for i, _, _ in rows)
    first = Counter(r["source"] for r in mixed if r["mix_slot"] < 100)
    assert abs(first["hot"] - first["small"]) <= 20
    assert mixing.mix_sources(table.limit(0), "source", F.length("text"), F.xxhash64("id")).count() == 0


def test_url_rules(spark):
    urls = {
        "http://A.Example.org/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/18#top": ("example.org", "/en/18", "example.org/en/1", "block"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://x.org": ("x.org", "", None, "allow"),
        "https://shop.com/fr/a": ("shop.com", "/fr/a", "com/fr/", "allow"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    table = spark.createDataFrame([(u, "clash") for u in urls], "url string, rule string")
    for r in url_filter.filter_urls(table, "url", RULES).collect():
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == urls[r["url"]]
    assert url_filter.filter_urls(table, "url", [], "block").where("verdict = 'block'").count() == len(urls)


def test_a_digest_collision_does_not_decide(tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda text: 7)
    url_filter.write_rules(RULES, str(tmp_path / "rules"))
    found = url_filter.RuleFile(str(tmp_path / "rules"), (1, 4, 5))
    assert list(found.judge(["a.org", "b.net"], ["/", "/"])) == [("org/", "allow"), (None, None)]


def test_archives_round_trip(spark):
    long = "<p>" + "é" * 200
    pages = [(5, "http://a/1", long), (2, "http://a/2", long), (9, None, long), (3, "u", "tiny"), (4, "u", "tiny"), (6, "u", None), (7, "u", "z" * 3_000_000)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    found = {r["page_id"]: r for r in warc.archive_report(table, "page_id", "url", "html").collect()}
    assert len(found) == len(pages)
    for i, _, html in pages:
        raw = (html or "").encode()
        again = html == long and i != 2
        want = (len(raw), hashlib.sha256(raw).hexdigest(), "revisit" if again else "response", 2 if again else None)
        assert tuple(found[i])[1:] == want


def test_pushed_filters_and_records_of_other_writers(spark, tmp_path):
    import gzip

    warc.register(spark)
    block = b"HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\nhello"
    record = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: r%d\r\nContent-Type: application/http\r\nContent-Length: 43\r\n\r\n" + block + b"\r\n\r\n"
    (tmp_path / "a.warc.gz").write_bytes(b"".join(gzip.compress(record % i) for i in range(3)))
    read = spark.read.format("warc").load(str(tmp_path))
    assert [bytes(r["payload"]) for r in read.where("record_id = 'r1' and record_type = 'response'").collect()] == [b"hello"]
    assert read.where("record_type = 'revisit'").count() == 0
    bare = spark.read.format("warc").option("payload", "false").load(str(tmp_path)).collect()
    assert [(r["payload_bytes"], r["payload"]) for r in bare] == [(5, None)] * 3


def test_pipeline_on_documents(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    ids = {r["doc_id"] for r in docs.select("doc_id").collect()}
    final = corpus_pipeline.run(spark, small_dir).collect()
    assert {r["doc_id"] for r in final} < ids and len(final) > 0.6 * len(ids)
    assert len({r["doc_id"] for r in final}) == len(final)


def test_pipeline_stages_take_odd_rows(spark, tmp_path):
    import corpus_pipeline

    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    rows = [(1, "Some plain words that make a text.", "en", "a", 34), (None, None, None, None, None), (None, "Other plain words here.", None, None, None)]
    for table in (spark.createDataFrame(rows + rows, schema), spark.createDataFrame([], schema)):
        docs = table
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, str(tmp_path))
            assert docs.columns == table.columns
        assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == docs.count()


def test_duplicates_are_dropped_by_text_and_not_by_id(spark, tmp_path):
    import corpus_pipeline

    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in ("red", "green", "blue")]
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[0]), (3, texts[1])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == sorted([(texts[0], 1), (texts[1], 1), (texts[2], None)])


def test_final_documents_keep_the_mixture_over_several_files(spark, tmp_path):
    import corpus_pipeline

    # Made-up texts; some are longer, so that the files differ in size.
    rows = [(i, "word " * (20_000 if i < 80 else 30_000), "en", "ab"[i % 4 == 0], 0) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    places = {r["doc_id"]: r["mix_slot"] for r in corpus_pipeline.with_mixture(docs).collect()}
    mixed = corpus_pipeline.mix_by_source(spark, docs, str(tmp_path))
    mixed.repartition(5).write.parquet(str(tmp_path / "mixed"))
    final = corpus_pipeline.encode_texts(spark, spark.read.parquet(str(tmp_path / "mixed")), str(tmp_path)).orderBy("mix_slot").collect()
    assert {r["doc_id"]: r["mix_slot"] for r in final} == places
    sources = [r["source"] for r in final]
    assert len(set(places.values())) > 5 and sources != sorted(sources) and sources != sorted(sources, reverse=True)


def test_input_columns_of_any_name_keep_their_values(spark):
    names = ["_source", "_size", "_order", "_turn", "_slot", "_bucket", "_row", "_judged", "judged", "row", "a.b"]
    rows = [(i, f"http://a.org/{i}", "s", *names) for i in range(5)]
    table = spark.createDataFrame(rows, "doc_id bigint, url string, source string, " + ", ".join(f"`{n}` string" for n in names))
    mixed = mixing.mix_sources(table, "source", F.lit(1), F.xxhash64("doc_id"))
    judged = url_filter.filter_urls(table, "url", [("a.org", "/1", "block")])
    assert mixed.columns == [*table.columns, "mix_block", "mix_slot"]
    assert judged.columns == [*table.columns, "host", "path", "rule", "verdict"]
    for made in (mixed, judged):
        assert sorted(tuple(r)[: len(table.columns)] for r in made.collect()) == rows
