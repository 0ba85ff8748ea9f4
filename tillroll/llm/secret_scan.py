r"""Credentials in texts, judged by who else holds the same string.

Patterns of three kinds are always listed: an assignment to a password or key
name, a cloud access key, and a long hexadecimal string.  Further candidates
(provider tokens, long mixed random strings) are too common in documentation
to list on sight.  For all of them the corpus decides what they are: each
string's hash is counted over distinct repositories and distinct owners.  A
string that many owners or very many repositories hold is a copied example;
one that stays with a few looks live.

Only DataFrame functions are used.  A span is (kind, start, end) in code
points, end exclusive; spans of one kind do not overlap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import column, stored

#: kind: (pattern, group whose length counts, least length)
BASE_KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
#: Candidates that are listed only while they look live.
OWNED_KINDS = {
    "provider": (r"(?:gh[pousr]_|xox[abprs]-|sk-|AIza|glpat-)[A-Za-z0-9_-]{16,}", 0, 20),
    "mixed": (
        r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]{0,64}[0-9])(?=[a-z0-9+/_-]{0,64}[A-Z])(?=[A-Z0-9+/_-]{0,64}[a-z])[A-Za-z0-9+/_-]{24,}",
        0,
        24,
    ),
}
KINDS = [*BASE_KINDS, *OWNED_KINDS]
#: A quick test with the same outcome for texts without any match of the kind.
_HINTS = {"hex": r"[0-9a-f]{24}", "access": r"AKIA[A-Z0-9]{16}"}

#: A string is a copied example if more owners, or more repositories, hold it.
MOST_OWNERS, MOST_REPOSITORIES = 2, 100

SPAN = "struct<digest: bigint, start: bigint, rank: int, stop: bigint>"
JUDGED = "struct<start: bigint, rank: int, stop: bigint, owners: bigint, repositories: bigint, copied: boolean>"
#: Running totals are made in blocks of this many values, and texts are cut in cells of this many characters.
_BLOCK, _CELL = 64, 1024


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out only once a row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """What the values up to and with each one add up to.

    ``aggregate`` copies its state at every step, so no array is built up in
    it: sums of short blocks keep long arrays fast.
    """
    total = lambda part: F.aggregate(part, F.lit(0).cast("bigint"), add)

    def within(block: Column, before: Column) -> Column:
        return F.transform(block, lambda _, i: add(before, total(F.slice(block, 1, i + 1))))

    def joined(blocks: Column) -> Column:
        over = lambda sums: F.flatten(F.transform(blocks, lambda b, j: _let(total(F.slice(sums, 1, j)), lambda before: within(b, before))))
        return _let(F.transform(blocks, total), over)

    cut = lambda v: F.transform(F.sequence(F.lit(0), F.greatest(F.size(v) - 1, F.lit(0)), F.lit(_BLOCK)), lambda at: F.slice(v, at + 1, _BLOCK))
    return _let(values, lambda v: _let(cut(v), joined))


def _matches(text: Column, kind: str) -> Column:
    """Spans of one kind: the texts between matches give the positions."""
    pattern, group, least = (BASE_KINDS | OWNED_KINDS)[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    tokens = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit"), tokens.alias("token"))
    width = lambda p: (F.length(p["gap"]) + F.coalesce(F.length(p["hit"]), F.lit(0))).cast("bigint")

    def span(piece: Column, stop: Column) -> Column:
        fields = {"digest": F.xxhash64(piece["token"]), "start": stop - F.length(piece["hit"]), "rank": F.lit(KINDS.index(kind)), "stop": stop}
        return F.when(F.length(piece["token"]) >= least, F.struct(*[c.alias(name) for name, c in fields.items()]))

    spans = _let(pieces, lambda p: F.filter(F.zip_with(p, _running(F.transform(p, width), lambda a, b: a + b), span), lambda s: s.isNotNull()))
    return F.when(text.rlike(_HINTS.get(kind, pattern)), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", F.element_at(names, s["rank"] + 1), s["start"].cast("string"), s["stop"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def _holders(some: DataFrame) -> DataFrame:
    """(set, holders): for each set of digests, how many owners and repositories hold each, in the set's order."""
    # Distinct counts are folded in steps, so a widely copied string never meets in one task.
    counted = (
        some.select(F.explode("key").alias("digest"), "repository", "owner")
        .groupBy("digest")
        .agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    )
    sets = some.select("set", "key").dropDuplicates(["set"]).select("set", F.explode("key").alias("digest"))
    held = F.sort_array(F.collect_list(F.struct("digest", "owners", "repositories")))
    return stored(sets.join(counted, "digest").groupBy("set").agg(held.alias("holders")), "secret-holders")


def _judged(df: DataFrame, row: Column, text: str, repository: str, owner: str, most_owners: int, most_repositories: int) -> DataFrame:
    """(row, spans): ``row`` of every row of ``df``, with its judged spans by start, then kind."""
    named = lambda c: F.coalesce(column(c).cast("string"), F.lit(""))
    value = F.coalesce(column(text), F.lit(""))
    seen = F.sort_array(F.concat(*[_matches(value, k) for k in KINDS]))
    rows = stored(df.select(row.alias("row"), seen.alias("seen"), named(repository).alias("repository"), named(owner).alias("owner")), "secret-candidates")
    some = rows.where(F.size("seen") > 0).withColumn("key", F.sort_array(F.array_distinct(F.col("seen.digest"))))
    # A set may be long, so 128 bits stand for it.
    some = some.withColumn("set", F.struct(F.xxhash64("key").alias("one"), F.xxhash64(F.lit(1), "key").alias("other")))

    def judged(span: Column, place: Column) -> Column:
        held = F.element_at(F.col("holders"), place.cast("int"))
        many = (held["owners"] > most_owners) & (held["repositories"] > 1) | (held["repositories"] > most_repositories)
        fields = {**{c: span[c] for c in ("start", "rank", "stop")}, "owners": held["owners"], "repositories": held["repositories"], "copied": many}
        return F.struct(*[c.alias(name) for name, c in fields.items()])

    # Spans come in the order of their digests, as the holders do: each new digest is one place further.
    first = lambda s, i: F.when(i == 0, 1).when(s["digest"] != F.element_at("seen", i)["digest"], 1).otherwise(0).cast("bigint")
    places = _running(F.transform("seen", first), lambda a, b: a + b)
    spans = F.sort_array(F.zip_with("seen", places, judged))
    # Rows without candidates stay where they are.
    none = rows.where(F.size("seen") == 0).select("row", F.array().cast(f"array<{JUDGED}>").alias("spans"))
    return some.join(_holders(some), "set").select("row", spans.alias("spans")).union(none)


def find_spans(
    df: DataFrame, text: str, repository: str, owner: str, most_owners: int = MOST_OWNERS, most_repositories: int = MOST_REPOSITORIES
) -> DataFrame:
    """``df`` with ``base_spans`` and ``further_spans``, arrays of judged spans.

    A judged span also has its string's numbers of distinct ``owners`` and
    ``repositories``, and ``copied``: whether several repositories and more
    than ``most_owners`` owners, or more than ``most_repositories``
    repositories, hold the string.  A null text has no spans; a null owner or
    repository counts as one of its own.  Repeated rows get the same spans.
    Existing columns of the two names are replaced.
    """
    found = _judged(df, F.struct(*map(column, df.columns)), text, repository, owner, most_owners, most_repositories)
    base = lambda s: s["rank"] < len(BASE_KINDS)
    kept = [F.col("row").getField(c).alias(c) for c in df.columns if c not in ("base_spans", "further_spans")]
    return found.select(*kept, F.filter("spans", base).alias("base_spans"), F.filter("spans", lambda s: ~base(s)).alias("further_spans"))


def scan_report(
    df: DataFrame, key: str, text: str, owner: str, most_owners: int = MOST_OWNERS, most_repositories: int = MOST_REPOSITORIES
) -> DataFrame:
    """Per row: spans by kind, a digest of the base spans, all spans and their verdicts.

    Spans are written ``kind:start:end`` by start, then kind, comma-joined:
    all base spans, and the further candidates that look live.  In the same
    order, ``verdicts`` says ``copied`` or ``live``, and ``owners`` and
    ``repositories`` how many distinct ones hold the string.
    """
    found = _judged(df, column(key), text, key, owner, most_owners, most_repositories)
    base = lambda s: s["rank"] < len(BASE_KINDS)
    number = lambda kind: F.size(F.filter("spans", lambda s: s["rank"] == KINDS.index(kind))).cast("long")
    found = found.withColumn("listed", F.filter("spans", lambda s: base(s) | ~s["copied"]))
    return found.select(
        F.col("row").alias(key),
        *[number(k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(_joined(F.filter("spans", base)).cast("binary"), 256).alias("base_sha256"),
        _joined(F.col("listed")).alias("spans"),
        F.transform("listed", lambda s: F.when(s["copied"], "copied").otherwise("live")).alias("verdicts"),
        F.col("listed.owners").alias("owners"),
        F.col("listed.repositories").alias("repositories"),
    )


def redact(df: DataFrame, text: str, repository: str, owner: str, most_owners: int = MOST_OWNERS, mark: str = "[secret]") -> DataFrame:
    """``df`` with every span of ``text`` that looks live replaced by ``mark``.

    Overlapping spans are replaced together.  Copied examples of every kind
    stay, and so does a text without spans, null included.
    """
    found = _judged(df, F.struct(*map(column, df.columns)), text, repository, owner, most_owners, MOST_REPOSITORIES)
    value = F.col("row").getField(text)

    live = F.filter("spans", lambda s: ~s["copied"])

    def marked(cells: Column, spans: Column, upto: Column) -> Column:
        def part(start: Column, stop: Column) -> Column:
            # Finding a place takes as long as the text before it, so only the cells around it are read.
            cell = F.floor(start / _CELL).cast("int")
            near = F.array_join(F.slice(cells, cell + 1, F.floor(stop / _CELL).cast("int") - cell + 1), "")
            return F.substring(near, (start - cell * _CELL + 1).cast("int"), (stop - start).cast("int"))

        def one(span: Column, i: Column) -> Column:
            before = F.when(i == 0, F.lit(0).cast("bigint")).otherwise(F.element_at(upto, i))
            return _let(before, lambda at: F.when(span["start"] >= at, F.concat(part(at, span["start"]), F.lit(mark))).otherwise(""))

        return F.concat(F.array_join(F.transform(spans, one), ""), part(F.element_at(upto, -1), F.length(value).cast("bigint")))

    cells = F.regexp_extract_all(value, F.lit(f"(?s).{{1,{_CELL}}}"), F.lit(0))
    ends = lambda spans: _running(F.transform(spans, lambda s: s["stop"]), lambda a, b: F.greatest(a, b))
    cut = _let(cells, lambda c: _let(live, lambda spans: _let(ends(spans), lambda upto: marked(c, spans, upto))))
    clean = F.when(F.size(live) > 0, cut).otherwise(value)
    return found.select(*[(clean if c == text else F.col("row").getField(c)).alias(c) for c in df.columns])
