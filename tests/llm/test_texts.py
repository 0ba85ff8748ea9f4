"""Near-duplicates, quality, secrets and token ids on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pyarrow as pa
import pytest
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import functions as F

from tillroll.llm import quality, secret_scan, sentencepiece_codec
from tillroll.llm.near_duplicates import Shingler, _alike, components, near_duplicates, signature

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _words(seed: int, n: int) -> list[str]:
    numbers = random.Random(seed)
    return ["".join(numbers.choices("abcdefgh", k=numbers.randint(2, 7))) for _ in range(n)]


def _set(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(spark):
    texts = []
    shared = _words(99, 40)
    for group in range(12):
        words = _words(group, 120)
        for copy in range(5):
            changed = list(words)
            for k in range(copy * 2):
                changed[(k * 31 + copy) % 120] = "changed"
            texts.append(" ".join(changed + (shared if group % 3 == 0 else [])))
    texts += ["", None, "two words", "Two words", "TWO words", " \t\n", "x" * 50_000, texts[0], texts[0].upper()]
    rows = list(enumerate(texts)) + [(0, texts[0]), (None, texts[3])]
    sets = {i: _set(t) for i, t in rows if i is not None}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), "doc_id", "text").collect()
    assert len(found) == len(rows)
    for r in found:
        if r["doc_id"] is None:
            assert r["component_id"] is None and r["kept"]
        else:
            want = (len(sets[r["doc_id"]]), root[r["doc_id"]], root[r["doc_id"]] == r["doc_id"])
            assert (r["n_shingles"], r["component_id"], r["kept"]) == want


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sets_too_long_to_carry_stay_for_confirmation(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        table = spark.createDataFrame([([1, 2], None), (None, [1]), (None, None), ([1], [2])], "a array<bigint>, b array<bigint>")
        assert [r[0] for r in table.select(_alike(F.col("a"), F.col("b"), 75)).collect()] == [True, True, True, False]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_short_texts_without_a_common_band_are_linked(spark):
    shingler = Shingler()
    for seed in range(100_000):
        words = _words(seed, 8)
        long, short = " ".join(words), " ".join(words[:7])
        bands = [set(signature(shingler.shingles(t))[0].tolist()) for t in (long, short)]
        if not bands[0] & bands[1]:
            break
    assert not bands[0] & bands[1]
    found = near_duplicates(spark.createDataFrame([(1, long), (2, short)], "doc_id bigint, text string"), "doc_id", "text")
    assert {r["component_id"] for r in found.collect()} == {1}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)]
    found = components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    roots = {r["id"]: r["root"] for r in found}
    assert len({roots[i] for i in range(61)}) == 1 and len({roots[i] for i in range(100, 140)}) == 1
    assert roots[0] != roots[100]


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string"), "doc_id", "text").count() == 0


def test_quality_keeps_prose_and_rejects_noise(spark):
    prose = [(i, " ".join(_words(i, 80)).capitalize() + ".") for i in range(200)]
    noise = [(1000 + i, " ".join(w + "$$$" for w in _words(i, 80))) for i in range(20)]
    noise += [(2000 + i, " ".join(w.upper() + "!!" for w in _words(i, 80))) for i in range(20)]
    odd = [(3000, None), (3001, ""), (3002, " \n")]
    table = spark.createDataFrame(prose + noise + odd, "doc_id bigint, text string").withColumn("kept", F.lit("clash"))
    kept = {r["doc_id"]: r["kept"] for r in quality.judge_quality(table, "text").collect()}
    assert all(kept[i] for i, _ in prose) and not any(kept[i] for i, _ in noise + odd)


def test_quality_on_labelled_documents(spark, medium_dir):
    docs, labels = (spark.read.parquet(f"{medium_dir}/{t}.parquet") for t in ("documents", "labels"))
    judged = quality.judge_quality(docs, "text").select("doc_id", "kept").join(labels.select("doc_id", F.col("quality").alias("good")), "doc_id")
    right = judged.agg(F.avg((F.col("kept") == (F.col("good") == 1)).cast("double"))).first()[0]
    assert right > 0.95


def test_quality_of_an_empty_table(spark):
    assert quality.judge_quality(spark.createDataFrame([], "text string"), "text").count() == 0


def _spans(text: str) -> list[tuple[int, int, str]]:
    found = []
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for rank, (kind, pattern, group, least) in enumerate([("assign", assign, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]):
        found += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(found)


# The credentials below are made up for the tests.
SECRETS = [
    "token=token:abcdef1 then API_KEY : 'abcdefgh'",
    "😀é password=hunter22 " + "ab12" * 10,
    "AKIA" + "ABCD1234" * 2 + " AKIAshort secret=abc",
    "0123456789abcdef01234567",
    "nothing here",
    "",
    None,
]


def test_base_spans_equal_a_plain_scan(spark):
    rows = [(i, t, "s", 1) for i, t in enumerate([*SECRETS, "token=abcdefg " * 300])]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string, spans int")
    for r in secret_scan.scan_report(table, "doc_id", "text", "source").collect():
        want = _spans(rows[r["doc_id"]][1] or "")
        joined = ",".join(s for _, _, s in want)
        assert r["spans"] == joined
        assert r["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(k == rank for _, k, _ in want) for rank in range(3)]


def test_a_text_of_very_many_checksums(spark):
    # Made-up checksums, as a release's list of files has them.
    sums = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(100_000)]
    text = "é\n" + "\n".join(sums) + "\nend"
    table = spark.createDataFrame([(1, text, "s"), (2, "none", "s")], "doc_id bigint, text string, source string")
    report = {r["doc_id"]: r for r in secret_scan.scan_report(table, "doc_id", "text", "source").collect()}
    assert report[1]["spans"] == ",".join(f"hex:{2 + 65 * i}:{66 + 65 * i}" for i in range(len(sums)))
    assert report[2]["spans"] == "" and set(report[1]["owners"]) == {1}
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact(table, "text", "doc_id", "source").collect()}
    assert clean == {1: "é\n" + "[secret]\n" * len(sums) + "end", 2: "none"}


def test_redaction_keeps_columns_of_any_name(spark):
    names = ["base_spans", "further_spans", "spans", "row", "seen", "key", "holders", "_seen", "_key", "a.b"]
    rows = [(1, "password=hunter22 x", "s", *names), (2, None, None, *names)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string, " + ", ".join(f"`{n}` string" for n in names))
    found = secret_scan.redact(table, "text", "doc_id", "source")
    assert found.columns == table.columns
    assert sorted(map(tuple, found.collect())) == [(1, "[secret] x", "s", *names), rows[1]]


def test_widely_copied_candidates_are_not_reported(spark):
    copied, own = "sk-" + "Example0" * 3, "sk-" + "Private9" * 3
    rows = [(i, f"use {copied} here", f"owner{i}") for i in range(6)] + [(10, f"{copied} {own}", "owner9"), (11, None, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    spans = {r["doc_id"]: r["spans"] for r in secret_scan.scan_report(table, "doc_id", "text", "source").collect()}
    assert all(spans[i] == "" for i in range(6)) and spans[11] == ""
    assert f"provider:{len(copied) + 1}:{len(copied) + 1 + len(own)}" in spans[10]
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact(table, "text", "doc_id", "source").collect()}
    assert clean == {**{i: t for i, t, _ in rows}, 10: f"{copied} [secret]"}


def test_copied_strings_of_every_kind_are_told_from_live_ones(spark):
    # Made-up credentials: one that six owners hold, one that a single owner repeats very often, one held once.
    shared, repeated, own = "0123456789abcdef" * 2, "password=changeme1", "password=hunter22"
    rows = [(i, f"{shared} x", f"owner{i}") for i in range(6)] + [(10 + i, repeated, "owner0") for i in range(101)]
    rows += [(200, f"{shared} {own}", "owner1"), (200, f"{shared} {own}", "owner1")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = {r["doc_id"]: r for r in secret_scan.scan_report(table, "doc_id", "text", "source").collect()}
    assert found[200]["spans"] == "hex:0:32,assign:33:50" and found[200]["verdicts"] == ["copied", "live"]
    assert (found[200]["owners"], found[200]["repositories"]) == ([6, 1], [7, 1])
    assert (found[10]["verdicts"], found[10]["owners"], found[10]["repositories"]) == (["copied"], [1], [101])
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact(table, "text", "doc_id", "source").collect()}
    assert clean == {**{i: t for i, t, _ in rows}, 200: f"{shared} [secret]"}


def test_token_ids_equal_the_library_and_decode_back(spark):
    texts = ["Hello  world \n x\ty é€😀", "  a  b ", "", "x" * 5000, "日本語テキスト" * 50, " ".join(_words(4, 500)), "http://a.b/" + "ab" * 400]
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = [*enumerate(texts), (50, None), (51, "a▁b")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("ids", F.lit("clash"))
    encoded = sentencepiece_codec.encode(table, "text", MODEL)
    found = {r["doc_id"]: r for r in encoded.collect()}
    for i, text in enumerate(texts):
        assert found[i]["ids"] == model.encode(text) and found[i]["lossless"]
    assert found[50]["ids"] == [] and found[50]["n_ids"] == 0 and not found[51]["lossless"]
    decoded = {r["doc_id"]: r["text"] for r in sentencepiece_codec.decode(encoded, "ids", MODEL).collect()}
    assert [decoded[i] for i in range(len(texts))] == texts
    assert sentencepiece_codec.encode(table.limit(0), "text", MODEL).count() == 0


def test_a_word_needs_few_pair_tests():
    codec = sentencepiece_codec.Codec(MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    words = ["internationalisation", "thhthentinges", "characterisations", "ererwhshonouwh"]
    for word in words:
        assert codec.encode(word) == library.encode(word)
    assert len(codec.apart) <= sum(map(len, words))


def test_workers_forget_words_after_a_task(spark):
    rows = spark.range(0, 500, 1, 1).selectExpr("id", "concat('word', id) AS text")
    assert sentencepiece_codec.encode(rows, "text", MODEL).where("lossless").count() == 500
    name = os.path.basename(MODEL)

    def remembered(batches):
        codec = sentencepiece_codec.codec_of(SparkFiles.get(name))
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(codec.words)] * batch.num_rows})

    assert {r["n"] for r in rows.mapInArrow(remembered, "n long").collect()} == {0}


def test_new_words_are_searched_together(monkeypatch):
    codec = sentencepiece_codec.Codec(MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    alone = []
    monkeypatch.setattr(codec, "_word_ids", lambda word, f=codec._word_ids: alone.append(word) or f(word))
    texts = [" ".join(_words(seed, 300)).title() for seed in range(20)]
    texts += ["", "a   b" + " " * 9 + "c", "aaaa" * 7, "ab" * 15 + " é€ Übergrößen\n\n--- ===", "😀 next", "a▁b"]
    ids, same = codec.encode_all(texts)
    assert ids.to_pylist() == [library.encode(t) for t in texts]
    assert same == [True] * (len(texts) - 1) + [False]
    assert alone == ["\n\n"]


def test_texts_are_let_go_before_their_results_are_handed_on():
    before = pa.total_allocated_bytes()
    judged = quality._by_text((pa.array(["word " * 1_000_000]) for _ in range(2)), len, pa.int64())
    for found in judged:
        assert found.to_pylist() == [5_000_000]
        assert pa.total_allocated_bytes() - before < 1_000_000
