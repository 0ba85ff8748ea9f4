"""The surviving paths of many words at once through the lattice of a merge model.

Every word holds a place in its path.  A step tries one piece for each of them:
the longest that matches there, then shorter ones; a word whose pieces all fail
goes back by one.  Each step is a few array operations over all words, so a word
seen for the first time costs little more than a known one.

Two pieces stay apart if no merge across their border comes before the merges
that make them.  That is found by undoing these merges, latest first.  The few
pieces whose parts do not come before them are merged again instead.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np

#: Pairs of pieces that are remembered, a power of two; a new pair takes the place of an older one.
PAIRS = 1 << 18
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _places(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys.astype(np.uint64) * _SPREAD >> np.uint64(64 - bits)).astype(np.int64)


class NumberMap:
    """A fixed map between whole numbers from 0, for arrays of keys; -1 where there is no value."""

    def __init__(self, found: Mapping[int, int]):
        keys = np.fromiter(found.keys(), np.int64, len(found))
        values = np.fromiter(found.values(), np.int32, len(found))
        self.bits = max(4, (4 * len(found)).bit_length())
        self.keys = np.full(1 << self.bits, -1)
        self.values = np.full(1 << self.bits, -1, np.int32)
        at = _places(keys, self.bits)
        while keys.size:
            free = self.keys[at] == -1
            self.keys[at[free]] = keys[free]
            put = self.keys[at] == keys
            self.values[at[put]] = values[put]
            keys, values, at = keys[~put], values[~put], (at[~put] + 1) % len(self.keys)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        at = _places(keys, self.bits)
        out, there = self.values[at], self.keys[at]
        rest = np.flatnonzero((there != keys) & (there != -1))
        while rest.size:
            at[rest] = (at[rest] + 1) % len(self.keys)
            out[rest], there = self.values[at[rest]], self.keys[at[rest]]
            rest = rest[(there != keys[rest]) & (there != -1)]
        return np.where(self.keys[at] == keys, out, -1)


class WordLattice:
    """Searches words for the pieces ``ids`` of a merge model with these ``scores``.

    ``merged`` gives the segmentation of a short string by merging, down to so
    many parts.
    """

    def __init__(self, ids: Mapping[str, int], scores: list[float], merged: Callable[[str, int], list[str]]):
        self.size, self.merged, self.text = len(scores), merged, {i: p for p, i in ids.items()}
        nodes = dict(ids)
        for p in ids:
            for n in range(1, len(p)):
                nodes.setdefault(p[:n], self.size + len(nodes))
        count = max(nodes.values(), default=0) + 1
        #: By node, which is a piece or the start of one: the longest piece at its start, itself left out.
        self.shorter = np.full(count, -1, np.int32)
        self.length = np.zeros(count, np.int32)
        follow, pairs = {}, {}
        for p in sorted(nodes, key=len):
            node = nodes[p]
            self.length[node] = len(p)
            if len(p) > 1:
                before = nodes[p[:-1]]
                self.shorter[node] = before if p[:-1] in ids else self.shorter[before]
                follow[before << 21 | ord(p[-1])] = node
        self.follow = NumberMap(follow)
        self.first = np.full(0x110000, -1, np.int32)
        #: Order of the merges, 0 for single characters; and the two parts that make a piece.
        order = np.unique(-np.array(scores), return_inverse=True)[1] + 1
        self.order = np.zeros(self.size, np.int64)
        self.parts = np.full((2, self.size), -1, np.int32)
        self.whole = np.zeros(self.size, bool)
        #: Pieces whose merges all follow the order.
        self.regular = np.zeros(self.size, bool)
        for p, i in sorted(ids.items(), key=lambda x: len(x[0])):
            if len(p) == 1:
                self.first[ord(p)], self.whole[i], self.regular[i] = i, True, True
                continue
            self.order[i] = order[i]
            for n in range(1, len(p)):
                if (a := ids.get(p[:n])) is not None and (b := ids.get(p[n:])) is not None:
                    pairs[a * self.size + b] = i
            halves = merged(p, 2)
            if len(halves) == 2 and all(h in ids for h in halves):
                made_of = [ids[h] for h in halves]
                self.parts[:, i], self.whole[i] = made_of, True
                self.regular[i] = all(self.regular[h] and self.order[h] < order[i] for h in made_of)
        self.pairs = NumberMap(pairs)
        self.known = np.full(PAIRS, -1)

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        out, regular = self.whole[right], self.regular[left] & self.regular[right]
        for k in np.flatnonzero(out & ~regular):
            both = [self.text[left[k]], self.text[right[k]]]
            out[k] = self.merged("".join(both), 1) == both
        rows = np.flatnonzero(regular)
        left, right, limit = left[rows], right[rows], np.full(len(rows), np.iinfo(np.int64).max)
        while rows.size:
            across = self.pairs[left * self.size + right]
            joined = (across >= 0) & (2 * self.order[across] < limit)
            out[rows[joined]] = False
            a, b = self.order[left], self.order[right]
            # Of equal merges the left one comes first, so the right one is undone first.
            limit = np.where(a > b, 2 * a, 2 * b + 1)
            left, right = np.where(a > b, self.parts[1, left], left), np.where(a > b, right, self.parts[0, right])
            on = ~joined & (np.maximum(a, b) > 0)
            rows, left, right, limit = rows[on], left[on].astype(np.int64), right[on], limit[on]
        return out

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the model leaves each pair of pieces as it is."""
        pair = left.astype(np.int64) * self.size + right
        at = _places(pair, PAIRS.bit_length() - 1)
        found = self.known[at]
        new = np.flatnonzero(found >> 1 != pair)
        if new.size:
            found[new] = pair[new] << 1 | self._apart(left[new].astype(np.int64), right[new])
            self.known[at[new]] = found[new]
        return (found & 1).astype(bool)

    def _longest(self, chars: np.ndarray, at: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The longest piece at each place."""
        node, rows, at = self.first[chars[at]], np.arange(len(at)), at + 1
        while (on := at < ends).any():
            rows, at, ends = rows[on], at[on], ends[on]
            found = self.follow[node[rows].astype(np.int64) << 21 | chars[at]]
            on = found >= 0
            rows, at, ends = rows[on], at[on] + 1, ends[on]
            node[rows] = found[on]
        return np.where(node < self.size, node, self.shorter[node])

    def search(self, chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The id of the piece that begins at each character, -1 within pieces.

        ``chars`` are the code points of all words, which start at ``offsets``;
        each must be a piece of its own.
        """
        at, ends = offsets[:-1].astype(np.int64), offsets[1:].astype(np.int64)
        chosen, before = np.full(len(chars), -1, np.int32), np.full(len(chars), -1, np.int64)
        on = at < ends
        at, ends = at[on], ends[on]
        last, piece = np.full(len(at), -1), self._longest(chars, at, ends)
        while at.size:
            fits = piece >= 0
            asked = np.flatnonzero(fits & (last >= 0))
            fits[asked] = self.stay_apart(chosen[last[asked]], piece[asked])
            opening = np.flatnonzero(fits & (last < 0))
            fits[opening] = self.whole[piece[opening]]
            stuck = np.flatnonzero(piece < 0)
            shorter = self.shorter[piece]
            # On to the next place with those that fit, ...
            go = np.flatnonzero(fits)
            chosen[at[go]], before[at[go]], last[go] = piece[go], last[go], at[go]
            at[go] += self.length[piece[go]]
            # ... and back by one with those that have no piece left.
            at[stuck] = last[stuck]
            shorter[stuck] = self.shorter[chosen[at[stuck]]]
            last[stuck], chosen[at[stuck]] = before[at[stuck]], -1
            piece = shorter
            go = go[at[go] < ends[go]]
            piece[go] = self._longest(chars, at[go], ends[go])
            on = at < ends
            at, ends, last, piece = at[on], ends[on], last[on], piece[on]
        return chosen
