"""Text quality from overlapping heuristics, without hand-made labels.

Simple labellers vote clean, junk or nothing on every text.  Expectation
maximisation over the vote patterns of the whole corpus estimates how often
each labeller is right in either class, and from that the probability that a
pattern is clean.  These probabilities train a linear scorer on hashed word
shapes, which also judges texts where the labellers say little.

There are at most ``3 ** len(LABELLERS)`` patterns, so the corpus is reduced
to a small table of counts before anything reaches the driver.  The scorer is
fitted on a sample of at most ``TRAINING_ROWS`` texts, chosen by hash.  Tasks
turn one text at a time into Python objects, so their memory does not grow with
the texts of a batch.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import hand_back

#: name: (clean below, junk from); between them the labeller abstains.
LABELLERS = {
    "symbols_a_word": (0.05, 0.2),
    "capital_runs": (0.05, 0.25),
    "repeated_words": (0.05, 0.15),
    "exclamations_a_word": (0.03, 0.1),
    "letters_missing": (0.2, 0.5),
    "repeated_lines": (0.3, 0.5),
}
#: Labellers are set to be precise: at most this share of clean texts gets a junk vote from one.
FALSE_ALARMS = 0.001
TRAINING_ROWS = 20_000
BUCKETS = 512

#: Character classes by byte; bytes of other alphabets count as small letters.
_SPACE, _LINE, _SMALL, _CAPITAL, _DIGIT, _STOP, _SHOUT, _MARK, _SYMBOL = range(9)
_CLASSES = bytes(
    _LINE if c in "\r\n" else _SPACE if c.isspace() else _SMALL if ord(c) > 127 or c.islower() else _CAPITAL if c.isupper()
    else _DIGIT if c.isdigit() else _STOP if c in ".,;:?" else _SHOUT if c == "!" else _MARK if c in "'\"()-/" else _SYMBOL
    for c in map(chr, range(256))
)


class Measured:
    """What the labellers and the scorer look at, from the whole text."""

    def __init__(self, text: str | None):
        raw = (text or "").encode("utf-8", "replace")
        self.words = raw.split()
        self.lines = raw.split(b"\n")
        self.classes = np.frombuffer(raw.translate(_CLASSES), np.uint8)

    def signals(self) -> tuple[float, ...]:
        """The labellers' measures, in their order."""
        words, found = self.words, np.bincount(self.classes, minlength=9)
        n, letters = len(words), found[_SMALL] + found[_CAPITAL]
        return (
            found[_SYMBOL] / n,
            np.count_nonzero((self.classes[1:] == _CAPITAL) & (self.classes[:-1] == _CAPITAL)) / max(letters, 1),
            sum(map(operator.eq, words, islice(words, 1, None))) / n,
            found[_SHOUT] / n,
            1 - letters / (len(self.classes) - found[_SPACE] - found[_LINE]),
            1 - len(set(self.lines)) / len(self.lines),
        )

    def votes(self) -> int:
        """Votes as base-3 digits: 0 nothing, 1 clean, 2 junk; 0 without words."""
        code = 0
        for value, (clean, junk) in zip(self.signals() if self.words else (), LABELLERS.values(), strict=False):
            code = code * 3 + (2 if value >= junk else int(value < clean))
        return code

    def features(self) -> np.ndarray:
        """Hashed shares of word shapes (runs of classes), then the measures."""
        runs = self.classes[np.flatnonzero(np.diff(self.classes, prepend=255))].astype(np.uint32)
        if len(runs) > 2:
            shapes = (runs[:-2] * 81 + runs[1:-1] * 9 + runs[2:]) * np.uint32(2654435761) >> np.uint32(16)
        else:
            shapes = runs
        out = np.bincount(shapes % (BUCKETS - len(LABELLERS)), minlength=BUCKETS) / max(len(shapes), 1)
        out[-len(LABELLERS) :] = np.minimum(self.signals(), 1.0)
        return np.sqrt(np.maximum(out, 0)).astype(np.float32)


def _votes(codes: np.ndarray) -> np.ndarray:
    """Base-3 digits of each code, one row a code."""
    return codes[:, None] // 3 ** np.arange(len(LABELLERS))[::-1] % 3


def estimate_accuracies(codes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Vote probabilities per class and labeller, and each pattern's P(clean).

    Starts from the belief that a text with any junk vote is junk.  Returns
    an array [class, labeller, vote] (class 1 is clean) and the posteriors.
    """
    votes = np.eye(3)[_votes(codes)]
    clean = np.where((votes[:, :, 2] > 0).any(1), 0.1, 0.9)
    weight = counts / max(counts.sum(), 1)
    for _ in range(rounds):
        belief = np.stack([1 - clean, clean], 1) * weight[:, None]
        share = belief.sum(0) + 1e-6
        tables = (np.einsum("pc,plv->clv", belief, votes) + 1e-6) / (share[:, None, None] + 3e-6)
        tables[1, :, 2] = np.minimum(tables[1, :, 2], FALSE_ALARMS)
        # A vote of nothing says nothing about the class.
        logs = np.log(share) + np.einsum("plv,clv->pc", votes[:, :, 1:], np.log(tables[:, :, 1:]))
        new = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -50, 50)))
        if np.abs(new - clean).max() < 1e-6:
            break
        clean = new
    return tables, clean


@dataclass(frozen=True)
class QualityModel:
    """Weights of the scorer, with what was learned about the labellers."""

    weights: np.ndarray
    bias: float
    accuracies: np.ndarray

    def score(self, text: str | None) -> float:
        """P(clean); 0 for a text without words."""
        measured = Measured(text)
        if not measured.words:
            return 0.0
        total = float(measured.features() @ self.weights) + self.bias
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def _fit(rows: np.ndarray, target: np.ndarray, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities, by gradient steps with momentum."""
    weights, bias, speed = np.zeros(rows.shape[1], rows.dtype), 0.0, np.zeros(rows.shape[1] + 1, rows.dtype)
    target = target.astype(rows.dtype)
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(rows @ weights + np.float32(bias), -50, 50))) - target
        slope = np.append(error @ rows / len(rows) + 1e-5 * weights, error.mean()).astype(rows.dtype)
        speed = 0.9 * speed - 0.8 * slope
        weights, bias = weights + speed[:-1], bias + float(speed[-1])
    return weights, bias


def _by_text(batches: Iterator[pa.Array], made: Callable[[str | None], object], kind: pa.DataType) -> Iterator[pa.Array]:
    """``made`` of every text, one at a time, as its words take several times its size."""
    for texts in batches:
        out = pa.array((made(x.as_py()) for x in texts), kind)
        del texts
        yield out
    hand_back()


def train_quality_model(df: DataFrame, text: str, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from the votes on every row of ``df``; see the module text.

    Texts without words have no say.  Without any other text the model keeps
    every text that has words.
    """

    @F.arrow_udf("int")
    def voted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _by_text(batches, lambda x: Measured(x).votes(), pa.int32())

    value = F.col(f"`{text}`")
    counted = df.select(voted(value).alias("code")).groupBy("code").count().where("code > 0").toPandas()
    if counted.empty:
        return QualityModel(np.zeros(BUCKETS, np.float32), 1.0, np.empty((2, len(LABELLERS), 3)))
    tables, clean = estimate_accuracies(counted["code"].to_numpy(), counted["count"].to_numpy())
    belief = dict(zip(counted["code"], clean, strict=True))

    # Keep about 0.9 of the bound by hash, so that the bound itself cuts nothing systematically.
    share = min(1.0, 0.9 * training_rows / counted["count"].sum())
    chosen = F.pmod(F.xxhash64(value), F.lit(1_000_003)) < share * 1_000_003

    @F.arrow_udf("code int, features binary")
    def described(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def row(text: str | None) -> dict[str, int | bytes]:
            measured = Measured(text)
            return {"code": measured.votes(), "features": measured.features().tobytes() if measured.words else b""}

        return _by_text(batches, row, pa.struct({"code": pa.int32(), "features": pa.binary()}))

    sample = df.where(value.isNotNull() & chosen).limit(training_rows).select(described(value).alias("x")).select("x.*")
    sample = sample.toPandas()
    sample = sample[sample["code"] > 0]
    if sample.empty:
        return QualityModel(np.zeros(BUCKETS, np.float32), 1.0, tables)
    rows = np.frombuffer(b"".join(sample["features"]), np.float32).reshape(-1, BUCKETS)
    weights, bias = _fit(rows, sample["code"].map(belief).fillna(0.5).to_numpy())
    return QualityModel(weights, bias, tables)


def quality_score(text: Column, model: QualityModel) -> Column:
    """P(clean) of a text column; 0 for null and wordless texts."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _by_text(batches, model.score, pa.float64())

    return scored(text)


def judge_quality(df: DataFrame, text: str, least: float = 0.5) -> DataFrame:
    """``df`` with ``quality`` and ``kept``, by a model trained on its texts."""
    model = train_quality_model(df, text)
    rows = df.drop("quality", "kept")
    return rows.withColumn("quality", quality_score(F.col(f"`{text}`"), model)).withColumn("kept", F.col("quality") >= least)
