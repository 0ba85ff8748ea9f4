"""URL rules looked up in a memory-mapped, sorted array of digests.

A rule is a host with a path prefix and a verdict; it fits that host and all
its subdomains.  The rules' strings are hashed to 64 bits and sorted.  The
file is shipped to every executor once and memory-mapped by its workers.  For
a batch of URLs, every host suffix with every path length that some rule has
is hashed and probed by one vectorised binary search; each hit is confirmed
on the full string, so that a hash collision never decides.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import column

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
Rule = tuple[str, str, str]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://`` or url."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def write_rules(rules: Iterable[Rule], path: str) -> None:
    """Write (host, path prefix, verdict) rules as one sorted digest file.

    Layout: rule count, digests, string ends (64 bits each), then the strings.
     A string is host, path and verdict, the verdict after
    a zero byte.  Repeated rules count once, the last verdict wins.
    """
    unique = {(h.translate(str.maketrans(UPPER, LOWER)), p): v for h, p, v in rules}
    rows = sorted((xxhash.xxh64_intdigest(f"{h}\0{p}"), h, p, v) for (h, p), v in unique.items())
    texts = [f"{h}\0{p}\0{v}".encode() for _, h, p, v in rows]
    with open(path, "wb") as out:
        np.array([len(rows)], np.uint64).tofile(out)
        np.array([r[0] for r in rows], np.uint64).tofile(out)
        np.cumsum([0, *map(len, texts)]).astype(np.uint64).tofile(out)
        out.write(b"".join(texts))


class RuleFile:
    """Read access to a rule file through the page cache."""

    def __init__(self, path: str, path_lengths: tuple[int, ...]):
        n = int(np.fromfile(path, np.uint64, 1)[0])
        self.keys = np.memmap(path, np.uint64, "r", 8, (n,)) if n else np.empty(0, np.uint64)
        self.ends = np.memmap(path, np.uint64, "r", 8 * (n + 1), (n + 1,))
        self.base = 8 * (2 * n + 2)
        self.blob = np.memmap(path, np.uint8, "r")
        self.lengths = path_lengths

    def text(self, i: int) -> tuple[str, str, str]:
        a, b = self.base + int(self.ends[i]), self.base + int(self.ends[i + 1])
        host, path, verdict = self.blob[a:b].tobytes().decode().split("\0")
        return host, path, verdict

    def judge(self, hosts: Iterable[str], paths: Iterable[str]) -> Iterator[tuple[str | None, str | None]]:
        """(rule, verdict) per URL; the longest fitting rule, then the longest host, wins."""
        tried: list[tuple[str, str]] = []
        ends = [0]
        for host, path in zip(hosts, paths, strict=True):
            suffixes = [host, *(host[m.end() :] for m in re.finditer(r"\.", host))]
            tried += [(s, path[:n]) for s in suffixes for n in self.lengths if n <= len(path)]
            ends.append(len(tried))
        probes = np.fromiter((xxhash.xxh64_intdigest(f"{h}\0{p}") for h, p in tried), np.uint64, len(tried))
        left = np.searchsorted(self.keys, probes, "left")
        right = np.searchsorted(self.keys, probes, "right")
        best: dict[int, tuple[int, int, str, str]] = {}
        for k in np.flatnonzero(right > left):
            url = int(np.searchsorted(ends, k, "right")) - 1
            for i in range(left[k], right[k]):
                host, path, verdict = self.text(i)
                if (host, path) == tried[k]:
                    best[url] = max(best.get(url, (-1, -1, "", "")), (len(host + path), len(host), host + path, verdict))
        for url in range(len(ends) - 1):
            yield best[url][2:] if url in best else (None, None)


def filter_urls(df: DataFrame, url: str, rules: Iterable[Rule], default: str = "allow") -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule`` and ``verdict``.

    A URL that no rule fits gets a null rule and the ``default`` verdict: the
    rules are the list, and what is not on it is not listed.  Null or broken
    URLs have an empty host and path.  Existing columns of these names are
    replaced.  The rule file is written by the driver and its size is that of
    the rules given, which is independent of the table.
    """
    name, rules = f"url-rules-{uuid.uuid4().hex}", list(rules)
    lengths = tuple(sorted({len(p) for _, p, _ in rules}))
    local = os.path.join(tempfile.mkdtemp(prefix="url-rules-"), name)
    write_rules(rules, local)
    df.sparkSession.sparkContext.addFile(local)

    @F.pandas_udf("rule string, verdict string")
    def judged(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        found = RuleFile(SparkFiles.get(name), lengths)
        for hosts, paths in parts:
            yield pd.DataFrame(list(found.judge(hosts, paths)), columns=["rule", "verdict"], dtype=object)

    host, path = url_parts(column(url))
    rows = df.select(F.struct(*map(column, df.columns)).alias("row"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("judged", judged("host", "path"))
    kept = [F.col("row").getField(c).alias(c) for c in df.columns if c not in ("host", "path", "rule", "verdict")]
    return rows.select(*kept, "host", "path", "judged.rule", F.coalesce("judged.verdict", F.lit(default)).alias("verdict"))
