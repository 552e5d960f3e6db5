"""Finding repeated strings in a text that need not fit in memory, by induced suffix sorting.

Suffixes are sorted by what is known about others: once those that begin a valley of the
text are in order, each further suffix follows from the one behind it, in one sweep from the
smallest symbol up and one from the largest down.  The suffixes found on the way wait in
queues by their first symbol.  Each travels with the number of symbols that it has in common
with its neighbour, which grows by one with every step.  The queues lie on disk.

The order of the valleys comes from the same two sweeps, which sort what lies between one
valley and the next.  Numbered in that order, the stretches form a shorter text, whose
suffixes are sorted by doubling the number of stretches compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from tempfile import TemporaryFile

import numpy as np

TUPLE = np.dtype([("at", np.int64), ("common", np.int16)])
# Tuples worked on at a time, and those that wait in memory before they go to disk.
CHUNK, HELD = 1 << 18, 1 << 21
# Numbers of stretches for which it is remembered which of them are equal.
KEPT = (4, 32)


class DiskQueue:
    """A priority queue of tuples: by first symbol, and in order of arrival within one.

    What was taken stays readable, as the next sweep goes through it in the other direction.
    """

    def __init__(self) -> None:
        self.parts: list[list] = [[] for _ in range(256)]
        self.file, self.end, self.held = TemporaryFile(), 0, 0

    def push(self, symbol: int, tuples: np.ndarray) -> None:
        self.parts[symbol].append(tuples)
        self.held += len(tuples)
        if self.held > HELD:
            self._store()

    def _store(self) -> None:
        self.file.seek(self.end)
        for parts in self.parts:
            for i, part in enumerate(parts):
                if isinstance(part, np.ndarray):
                    self.file.write(part.tobytes())
                    parts[i] = (self.end, len(part))
                    self.end += part.nbytes
        self.held = 0

    def next(self, symbol: int, part: int) -> np.ndarray:
        """What has arrived from ``part`` on, up to a chunk; it becomes one part."""
        parts, end, size = self.parts[symbol], part, 0
        while end < len(parts) and (end == part or size < CHUNK):
            found = parts[end]
            size += len(found) if isinstance(found, np.ndarray) else found[1]
            end += 1
        if end > part + 1:
            arrived = [self.read(symbol, i) for i in range(part, end)]
            self.held += sum(found[1] for found in parts[part:end] if isinstance(found, tuple))
            parts[part:end] = [np.concatenate(arrived)]
        return self.read(symbol, part)

    def read(self, symbol: int, part: int) -> np.ndarray:
        found = self.parts[symbol][part]
        if isinstance(found, np.ndarray):
            return found
        self.file.seek(found[0])
        return np.frombuffer(self.file.read(found[1] * TUPLE.itemsize), TUPLE)


class Sweep:
    """One sweep: takes suffixes in order and queues those that begin one symbol earlier."""

    def __init__(self, text: np.ndarray, most: int) -> None:
        self.text, self.most, self.queue = text, most, DiskQueue()
        # By symbol: the smallest common prefix since the last suffix queued under it.
        self.low = np.full(256, -1, np.int16)

    def take(self, tuples: np.ndarray, fits) -> None:
        """Queue the predecessors of ``tuples`` whose first symbol ``fits``."""
        at, common = tuples["at"], tuples["common"]
        symbols = self.text[np.maximum(at - 1, 0)]
        chosen = np.flatnonzero((at > 0) & fits(symbols))
        symbols = symbols[chosen]
        order = np.argsort(symbols, kind="stable")
        chosen, symbols = chosen[order], symbols[order]
        smallest = common.min()
        if not len(chosen):
            self.low = np.minimum(self.low, smallest)
            return
        first = np.flatnonzero(np.diff(symbols, prepend=symbols[0].astype(np.int16) - 1))
        after = np.concatenate([[0], chosen[:-1] + 1])
        after[first] = 0
        shared = _range_minima(common, after, chosen)
        own = symbols[first]
        shared[first] = np.minimum(shared[first], self.low[own])
        new = np.empty(len(chosen), TUPLE)
        new["at"], new["common"] = at[chosen] - 1, np.minimum(shared + 1, self.most)
        ends = np.append(first[1:], len(chosen))
        rest = np.append(np.minimum.accumulate(common[::-1])[::-1], np.int16(self.most))
        self.low = np.minimum(self.low, smallest)
        self.low[own] = rest[chosen[ends - 1] + 1]
        for symbol, a, b in zip(own.tolist(), first.tolist(), ends.tolist(), strict=True):
            self.queue.push(symbol, new[a:b])


def _range_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest of ``values[first[i] .. last[i]]`` for every ``i``, ends included."""
    level = np.frexp(last - first + 1)[1] - 1
    found, table = np.empty(len(first), values.dtype), values
    for step in range(int(level.max()) + 1):
        own = np.flatnonzero(level == step)
        found[own] = np.minimum(table[first[own]], table[last[own] - (1 << step) + 1])
        table = np.minimum(table[: -(1 << step) or None], table[1 << step :])
    return found


def _chunks(tuples: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(tuples), CHUNK):
        yield tuples[start : start + CHUNK]


class SortedSuffixes:
    """The suffixes of ``text`` in order, as far as their first ``most`` symbols tell.

    ``text`` holds bytes, for example a memory-mapped file.
    """

    def __init__(self, text: np.ndarray, most: int) -> None:
        self.text, self.most = text, most
        valleys = self._valleys()
        self.is_valley = np.zeros(len(text), bool)
        self.is_valley[valleys] = True
        common = np.zeros(0, np.int16)
        if len(valleys) > 1:
            order, ranks = self._in_order(valleys)
            common = self._common_in_order(valleys, order, ranks)
            valleys = valleys[order]
            del order, ranks
        self._sort(valleys, common)

    def _valleys(self) -> np.ndarray:
        """Where the suffixes stop getting smaller and begin to get larger."""
        found, rises_next = [np.zeros(0, np.int64)], False
        for end in range(len(self.text), 0, -CHUNK):
            start = max(0, end - CHUNK)
            step = np.diff(self.text[start : end + 1].astype(np.int16))
            if end == len(self.text):
                step = np.append(step, -1)
            # Equal symbols go the way of the next different one.
            ahead = np.where(step != 0, np.arange(len(step)), len(step))
            ahead = np.minimum.accumulate(ahead[::-1])[::-1]
            rises = np.append(np.append(step > 0, rises_next)[ahead], rises_next)
            found.append(np.flatnonzero(~rises[:-1] & rises[1:]) + start + 1)
            rises_next = bool(rises[0])
        return np.sort(np.concatenate(found))

    def _common(self, one: np.ndarray, two: np.ndarray, most: np.ndarray | None = None) -> np.ndarray:
        """How many symbols the suffixes at ``one`` and ``two`` have in common."""
        most = np.full(len(one), self.most) if most is None else np.minimum(most, self.most)
        common, size = np.zeros(len(one), np.int64), len(self.text)
        # Eight symbols at a time as long as they are equal, then one by one.
        live = np.flatnonzero((most >= 8) & (np.maximum(one, two) + 8 <= size))
        eight = np.ndarray(max(0, size - 7), "<u8", self.text, strides=(1,)) if len(live) else None
        while len(live):
            live = live[eight[one[live] + common[live]] == eight[two[live] + common[live]]]
            common[live] += 8
            ends = np.maximum(one[live], two[live]) + common[live] + 8
            live = live[(common[live] + 8 <= most[live]) & (ends <= size)]
        live = np.flatnonzero(common < most)
        while len(live):
            a, b = one[live] + common[live], two[live] + common[live]
            inside = np.maximum(a, b) < size
            same = inside & (self.text[np.minimum(a, size - 1)] == self.text[np.minimum(b, size - 1)])
            live = live[same]
            common[live] += 1
            live = live[common[live] < most[live]]
        return common

    def _in_order(self, valleys: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """The order of the valleys, and by number of stretches compared, which of them are equal."""
        self._sort(valleys[np.argsort(self.text[valleys], kind="stable")], None)
        found = [tuples["at"][self.is_valley[tuples["at"]]] for tuples in self._rising()]
        ordered = np.concatenate(found)
        # Equal stretches, up to and including the next valley's symbol, get one number.
        place = np.searchsorted(valleys, ordered)
        length = np.append(np.diff(valleys), len(self.text) - valleys[-1])[place] + 1
        same = (length[1:] == length[:-1]) & (
            self._common(ordered[:-1], ordered[1:], length[1:]) >= np.minimum(length[1:], self.most)
        )
        rank = np.empty(len(valleys), np.int64)
        rank[place] = np.cumsum(np.append(0, ~same))
        del found, ordered, place, length, same
        # A stretch has two symbols at least, so this many tell the first ``most`` apart.
        compared, ranks = 1, {}
        while compared * 2 <= self.most + 1 and rank.max() + 1 < len(rank):
            behind = np.append(rank[compared:] + 1, np.zeros(min(compared, len(rank)), np.int64))
            rank = np.unique(rank * (len(rank) + 1) + behind, return_inverse=True)[1]
            compared *= 2
            if compared in KEPT:
                ranks[compared] = rank.astype(np.int32)
        return np.argsort(rank, kind="stable"), ranks

    def _common_in_order(self, valleys: np.ndarray, order: np.ndarray, ranks: dict[int, np.ndarray]) -> np.ndarray:
        """How many symbols each valley's suffix has in common with the one before it in order."""
        ends = np.append(valleys, len(self.text))
        found = np.empty(len(order) - 1, np.int16)
        for start in range(0, len(found), CHUNK):
            one, two = order[:-1][start : start + CHUNK].copy(), order[1:][start : start + CHUNK].copy()
            first = valleys[two]
            # They go on together while the next stretches have one number, then by symbols.
            for stretches, numbers in reversed(ranks.items()):
                live = np.arange(len(one))
                while len(live):
                    inside = np.maximum(one[live], two[live]) < len(valleys)
                    live = live[inside & (ends[two[live]] - first[live] < self.most)]
                    live = live[numbers[one[live]] == numbers[two[live]]]
                    one[live] += stretches
                    two[live] += stretches
            common = np.minimum(ends[two] - first, self.most)
            found[start : start + CHUNK] = common + self._common(ends[one], ends[two], self.most - common)
        return found

    def _rising(self) -> Iterator[np.ndarray]:
        """The suffixes that are smaller than the next one, in ascending order."""
        for symbol in range(256):
            for part in reversed(range(len(self.up.parts[symbol]))):
                yield self.up.read(symbol, part)[::-1]

    def _sort(self, valleys: np.ndarray, common: np.ndarray | None) -> None:
        seeds = np.zeros(len(valleys), TUPLE)
        seeds["at"] = valleys
        if common is not None:
            seeds["common"][1:] = common
        edges = np.searchsorted(self.text[valleys], np.arange(257))
        size, down = len(self.text), Sweep(self.text, self.most)
        if size:
            down.queue.push(int(self.text[-1]), np.array([(size - 1, 0)], TUPLE))
            down.low[self.text[-1]] = self.most
        for symbol in range(256):
            last, part = None, 0
            while part < len(down.queue.parts[symbol]):
                tuples = down.queue.next(symbol, part)
                for chunk in _chunks(tuples):
                    down.take(chunk, lambda s: s >= symbol)
                last, part = tuples["at"][-1:], part + 1
            own = seeds[edges[symbol] : edges[symbol + 1]]
            if len(own):
                own["common"][0] = self._common(last, own["at"][:1])[0] if last is not None else 0
                for chunk in _chunks(own):
                    down.take(chunk, lambda s: s > symbol)
        up = Sweep(self.text, self.most)
        for symbol in reversed(range(256)):
            last, part = None, 0
            while part < len(up.queue.parts[symbol]):
                tuples = up.queue.next(symbol, part)
                for chunk in _chunks(tuples):
                    up.take(chunk, lambda s: s <= symbol)
                last, part = tuples["at"][-1:], part + 1
            for part in reversed(range(len(down.queue.parts[symbol]))):
                tuples = down.queue.read(symbol, part)[::-1].copy()
                carried = tuples["common"][-1]
                tuples["common"][1:] = tuples["common"][:-1].copy()
                if last is None:
                    tuples["common"][0] = 0
                elif part == len(down.queue.parts[symbol]) - 1:
                    tuples["common"][0] = self._common(last, tuples["at"][:1])[0]
                else:
                    tuples["common"][0] = behind
                last, behind = tuples["at"][-1:], carried
                for chunk in _chunks(tuples):
                    up.take(chunk, lambda s: s < symbol)
        self.down, self.up = down.queue, up.queue

    def repeated(self) -> np.ndarray:
        """For every position, whether the ``most`` symbols there also begin elsewhere."""
        found = np.zeros(len(self.text), bool)
        for symbol in range(256):
            ends = []
            for queue in (self.down, self.up):
                last = np.zeros(0, np.int64)
                for part in range(len(queue.parts[symbol])):
                    tuples = queue.read(symbol, part)
                    at = np.append(last, tuples["at"])
                    same = np.flatnonzero(tuples["common"][1 - len(last) :] >= self.most)
                    found[at[same]] = found[at[same + 1]] = True
                    last = at[-1:]
                ends.append(last)
            # The largest suffix of one kind and the smallest of the other are neighbours.
            if len(ends[0]) and len(ends[1]) and self._common(*ends)[0] >= self.most:
                found[np.concatenate(ends)] = True
        return found
