"""SentencePiece encoding and decoding as a streaming Viterbi search.

The lattice of a text has an edge for every vocabulary piece that matches at
a position.  For a merge-based (BPE) model an edge survives only if the piece
before it and the piece itself stay apart when the model merges them; every
prefix then has exactly one surviving path, and that path is the model's own
segmentation.  For a unigram model the best sum of scores survives.

The search keeps a window of back pointers no longer than the longest piece.
Whenever the paths of all live positions pass one boundary, the ids up to it
are committed and forgotten, so memory does not grow with the text.  No piece
holds a word end followed by a space mark, so paths always meet there.  Every
different word of some texts is therefore searched once, all words together
(:mod:`tillroll.llm.word_lattice`); long words and those with characters
outside the vocabulary are searched one by one, and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from tillroll.llm.common import hand_back
from tillroll.llm.word_lattice import WordLattice

SPACE = "▁"
#: Words of a task, and pairs of pieces, that a worker remembers; the older half goes when it is full.
REMEMBERED = 200_000
#: Texts handed on at once, in characters.
BATCH_CHARS = 2_000_000


class Memory(dict):
    """A dictionary of bounded size that keeps what was used lately."""

    def __init__(self) -> None:
        self.older: dict = {}

    def __missing__(self, key: object) -> object:
        found = self.older.get(key)
        if found is not None:
            self.keep(key, found)
        return found

    def keep(self, key: object, value: object) -> None:
        if len(self) >= REMEMBERED // 2:
            self.older = dict(self)
            self.clear()
        self[key] = value


class Codec:
    """Encoder and decoder for one SentencePiece model file."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
        special = {i for i in range(len(self.pieces)) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special}
        self.scores = [model.get_score(i) for i in range(len(self.pieces))]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in special if model.is_byte(i)}
        self.byte_of = {i: bytes([b]) for b, i in self.bytes.items()}
        self.unknown = model.unk_id()
        self.hidden = {i for i in special if model.is_control(i)}
        self.longest = max(map(len, self.ids), default=1)
        #: Strings that longer pieces begin with.
        self.opens = {p[:n] for p in self.ids for n in range(1, len(p))}
        #: For every piece and string that pieces begin with: the pieces at its start, longest first, then its first character.
        self.inside: dict[str, tuple[str, ...]] = {}
        for p in sorted(self.opens | self.ids.keys(), key=len):
            shorter = self.inside.get(p[:-1], ())
            self.inside[p] = (p, *shorter) if p in self.ids or len(p) == 1 else shorter
        self.least = min((self.scores[i] for i in self.ids.values()), default=0.0) - 10
        self.merges = self._is_merge_model()
        self.prefixed = model.encode("a") != [] and model.id_to_piece(model.encode("a")[0]).startswith(SPACE)
        meet = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids)
        # Nothing merges across a line end either, unless a piece holds one.
        line = "" if any("\n" in p for p in self.ids) else "\n"
        self.chunks = re.compile(f"{SPACE}*[^{SPACE}{line}]+|{SPACE}+|\n+" if meet else "(?s).+").findall
        self.words = Memory()
        self.apart = Memory()
        #: What each id stands for in a text.
        self.shown = pa.array(
            [self.byte_of.get(i, b"" if i in self.hidden else p.replace(SPACE, " ").encode()) for i, p in enumerate(self.pieces)], pa.binary()
        )

    @cached_property
    def lattice(self) -> WordLattice | None:
        """Searches many words of a merge model at once."""
        return WordLattice(self.ids, self.scores, self._merged) if self.merges else None

    def _is_merge_model(self) -> bool:
        """Merge models score pieces by rank, in whole numbers."""
        return all(self.scores[i].is_integer() for i in self.ids.values())

    def _merged(self, text: str, least: int = 1) -> list[str]:
        """Segmentation of a short string by merging the best pair first, down to ``least`` parts."""
        parts = list(text)
        while len(parts) > least:
            pairs = [(self.scores[i], -k) for k in range(len(parts) - 1) if (i := self.ids.get(parts[k] + parts[k + 1])) is not None]
            if not pairs:
                break
            k = -max(pairs)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _stay_apart(self, left: str, right: str) -> bool:
        known = self.apart[left, right]
        if known is None:
            known = self._merged(left + right) == [p for p in (left, right) if p]
            self.apart.keep((left, right), known)
        return known

    def _piece_ids(self, piece: str) -> Iterator[int]:
        if self.bytes:
            yield from (self.bytes[b] for b in piece.encode("utf-8", "surrogatepass"))
        else:
            yield self.unknown

    def search(self, text: str) -> Iterator[int]:
        """Ids of one chunk, committed as soon as all live paths agree."""
        size, start, total, done, check = len(text), {0: 0}, {0: 0.0}, 0, 2 * self.longest
        for begin in range(size):
            if begin == check:
                done_now = self._agreed(start, begin)
                if done_now > done:
                    yield from self._path(text, start, done, done_now)
                    start = {p: b for p, b in start.items() if p >= done_now}
                    total = {p: v for p, v in total.items() if p >= done_now}
                    done = done_now
                check = begin + self.longest
            if self.merges:
                self._extend_merged(text, begin, size, start)
            else:
                self._extend_scored(text, begin, size, start, total)
        yield from self._path(text, start, done, size)

    def _matches(self, text: str, begin: int) -> tuple[str, ...]:
        """Pieces that match at ``begin``, longest first, with the character itself last."""
        inside, end = self.inside.get, begin + 3
        found = inside(text[begin:end])
        if found is None:
            return inside(text[begin : begin + 2]) or inside(text[begin]) or (text[begin],)
        while end < len(text):
            end += 1
            longer = inside(text[begin:end])
            if longer is None:
                break
            found = longer
        return found

    def _search_word(self, text: str) -> list[int]:
        """Ids of a chunk within one window of a merge model.

        One surviving path at most leads to any position.  So the lattice is
        opened only along that path: the longest piece comes first, and a
        shorter one when the path ends before the chunk does.
        """
        apart, size, path, left, begin = self.apart, len(text), [], "", 0
        while begin < size:
            options = iter(self._matches(text, begin))
            while True:
                for piece in options:
                    fits = apart[left, piece]
                    if self._stay_apart(left, piece) if fits is None else fits:
                        break
                else:
                    piece, options = path.pop()
                    begin -= len(piece)
                    left = path[-1][0] if path else ""
                    continue
                break
            path.append((piece, options))
            left, begin = piece, begin + len(piece)
        out: list[int] = []
        for piece, _ in path:
            known = self.ids.get(piece)
            if known is None:
                out += self._piece_ids(piece)
            else:
                out.append(known)
        return out

    def _extend_merged(self, text: str, begin: int, size: int, start: dict[int, int]) -> None:
        """Add the pieces at ``begin`` that stay apart from the one before."""
        ids, opens, apart = self.ids, self.opens, self.apart
        left, end = text[start[begin] : begin], begin + 1
        while end <= size:
            piece = text[begin:end]
            if end not in start and (piece in ids or end == begin + 1):
                fits = apart[left, piece]
                if self._stay_apart(left, piece) if fits is None else fits:
                    start[end] = begin
            if piece not in opens:
                break
            end += 1

    def _extend_scored(self, text: str, begin: int, size: int, start: dict[int, int], total: dict[int, float]) -> None:
        """Add the pieces at ``begin`` that raise the best sum of scores."""
        end = begin + 1
        while end <= size:
            piece = text[begin:end]
            known = self.ids.get(piece)
            if known is not None or end == begin + 1:
                score = total[begin] + (self.scores[known] if known is not None else self.least)
                if end not in total or score > total[end]:
                    total[end], start[end] = score, begin
            if piece not in self.opens:
                break
            end += 1

    @staticmethod
    def _agreed(start: dict[int, int], begin: int) -> int:
        """The last boundary that the paths of all live positions pass."""
        live = {p for p in start if p >= begin}
        while len(live) > 1:
            top = max(live)
            live = (live - {top}) | {start[top]}
        return live.pop()

    def _path(self, text: str, start: dict[int, int] | list[int], low: int, high: int) -> list[int]:
        cuts = [high]
        while cuts[-1] > low:
            cuts.append(start[cuts[-1]])
        cuts.reverse()
        out: list[int] = []
        for a, b in zip(cuts, cuts[1:], strict=False):
            known = self.ids.get(text[a:b])
            if known is None:
                out += self._piece_ids(text[a:b])
            else:
                out.append(known)
        return out

    def _words_of(self, text: str) -> list[str]:
        marked = text.replace(" ", SPACE)
        return self.chunks(SPACE + marked if self.prefixed else marked) if text else []

    def _word_ids(self, word: str) -> list[int]:
        found = self.words[word]
        if found is None:
            short = self.merges and len(word) <= 2 * self.longest
            found = self._search_word(word) if short else list(self.search(word))
            if len(word) <= 64:
                self.words.keep(word, found)
        return found

    def encode(self, text: str) -> list[int]:
        return [i for word in self._words_of(text) for i in self._word_ids(word)]

    def encode_all(self, texts: list[str]) -> tuple[pa.ListArray, list[bool]]:
        """Ids of every text, and whether decoding them gives the text back."""
        words, ends = [], [0]
        for text in texts:
            words += self._words_of(text)
            ends.append(len(words))
        coded = pa.array(words, pa.string()).dictionary_encode()
        del words
        found = self._ids_of_words(coded.dictionary).take(coded.indices)
        ids, offsets = found.values, found.offsets.to_numpy()[ends]
        # The bytes of all texts stand one after another, as their ids do.
        decoded = self.shown.take(ids)
        cuts = np.frombuffer(decoded.buffers()[1], np.int32)[offsets] if len(ids) else offsets
        data = memoryview(decoded.buffers()[2] or b"").cast("B")
        same = []
        for text, low, high in zip(texts, cuts.tolist(), cuts[1:].tolist(), strict=False):
            gap = int(self.prefixed and data[low:high][:1] == b" ")
            same.append(data[low + gap : high] == text.encode() and SPACE not in text)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids), same

    def _ids_of_words(self, words: pa.StringArray) -> pa.ListArray:
        """Ids of different words: most of them at once, the others one by one."""
        lengths = pc.utf8_length(words).to_numpy()
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), "")[0].as_py()
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        together = np.zeros(len(words), bool)
        if self.lattice and len(words):
            strange = np.add.reduceat(self.lattice.first[chars] < 0, np.cumsum(lengths) - lengths)
            together = (strange == 0) & (lengths <= 2 * self.longest)
            chars = chars[np.repeat(together, lengths)]
        offsets = np.concatenate([[0], np.cumsum(lengths[together])])
        pieces = self.lattice.search(chars, offsets) if together.any() else np.empty(0, np.int32)
        counts = np.concatenate([[0], np.cumsum(pieces >= 0)])[offsets]
        alone = [self._word_ids(w) for w in words.filter(pa.array(~together)).to_pylist()]
        found = pa.concat_arrays(
            [pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.array(pieces[pieces >= 0])), pa.array(alone, pa.list_(pa.int32()))]
        )
        # Back into the order of the words.
        place = np.empty(len(words), np.int64)
        place[np.argsort(~together, kind="stable")] = np.arange(len(words))
        return found.take(pa.array(place))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``; control ids give nothing."""
        parts, raw = [], b""
        for i in ids:
            if i in self.byte_of:
                raw += self.byte_of[i]
                continue
            if raw:
                parts.append(raw.decode("utf-8", "replace"))
                raw = b""
            if i not in self.hidden:
                parts.append(self.pieces[i])
        text = "".join([*parts, raw.decode("utf-8", "replace")]).replace(SPACE, " ")
        return text[1:] if self.prefixed and text[:1] == " " else text


@lru_cache(2)
def codec_of(model_file: str) -> Codec:
    """The codec of a worker, kept between tasks with the pairs it knows."""
    return Codec(model_file)


def _codec_file(df: DataFrame, model_file: str) -> str:
    df.sparkSession.sparkContext.addFile(model_file)
    return model_file.rstrip("/").rpartition("/")[2]


def encode(df: DataFrame, text: str, model_file: str) -> DataFrame:
    """``df``, its text replaced by ``ids``, ``n_ids`` and ``lossless``.

    ``lossless`` says that decoding the ids gives the text back.  It is false
    only for texts that hold the model's own space mark.  Null and empty texts
    have no ids.  Columns with the new names are replaced.
    """
    name = _codec_file(df, model_file)
    kept = [c for c in df.columns if c not in (text, "ids", "n_ids", "lossless")]
    rows = df.select(*[f"`{c}`" for c in kept], f"`{text}`")
    kept_schema = df.select(*[f"`{c}`" for c in kept]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(SparkFiles.get(name))
        for batch in batches:
            texts, at = batch.column(len(kept)), 0
            while at < batch.num_rows:
                some, chars = [], 0
                while at + len(some) < batch.num_rows and chars < BATCH_CHARS:
                    some.append(texts[at + len(some)].as_py() or "")
                    chars += len(some[-1])
                ids, same = codec.encode_all(some)
                rest = batch.slice(at, len(some)).columns[: len(kept)]
                counts = pc.list_value_length(ids)
                yield pa.RecordBatch.from_arrays([*rest, ids, counts, pa.array(same)], [*kept, "ids", "n_ids", "lossless"])
                at += len(some)
                del some, ids, same, rest, counts
            del batch, texts
        # The worker lives on and may do other work next, which needs the memory.
        codec.words = Memory()
        hand_back()

    return rows.mapInArrow(run, kept_schema.add("ids", ArrayType(IntegerType())).add("n_ids", IntegerType()).add("lossless", BooleanType()))


def decode(df: DataFrame, ids: str, model_file: str, text: str = "text") -> DataFrame:
    """``df`` with the text of the id column; null ids give a null text."""
    name = _codec_file(df, model_file)
    kept = [c for c in df.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(SparkFiles.get(name))
        for batch in batches:
            values = batch.column(kept.index(ids)).to_pylist()
            texts = pa.array([None if v is None else codec.decode(v) for v in values], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*kept, text])

    rows = df.select(*[f"`{c}`" for c in kept])
    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField(text, StringType())]))
