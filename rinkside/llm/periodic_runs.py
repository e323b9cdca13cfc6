"""Find stretches of a text that repeat one and the same passage over and over.

A run is a stretch of words that has a period: words that far apart are equal.
It is found with a suffix automaton to which the words are appended one by one.
The suffixes of what was read so far form a path in the automaton's tree of
suffix links. The tree is kept as a link-cut tree whose paths each carry the
position where their strings ended last. Appending a word recolours the path of
the new suffixes; each piece of one colour that it passes tells how long a
string ended both here and at that last position. If it is at least as long as
the two ends are apart, the string follows itself directly, and the repetition
is extended to its full run.

Only the neighbourhoods of words that repeat earlier ones of their text pass
through the automaton; a run can't lie anywhere else.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkside.llm.arrays import SpanHash, words
from rinkside.llm.texts import map_texts

MIN_WORDS = 24
MIN_PERIODS = 3
PROBE_WORDS = 8
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


class LastEnds:
    """Suffix automaton of a growing word sequence whose link tree knows where each string ended last.

    ``left``, ``right`` and ``up`` are the splay trees of the link-cut tree,
    one for each path of a single colour; ``ended`` is the colour, valid at the
    top of a splay tree. State 0 is the empty string and belongs to no path.
    """

    def __init__(self) -> None:
        self.size, self.link, self.follow = [0], [0], [{}]
        self.left, self.right, self.up, self.ended = [0], [0], [0], [0]
        self.last = 0

    def _state(self, size: int, link: int, follow: dict[int, int]) -> int:
        for column, value in zip(
            (self.size, self.link, self.follow, self.left, self.right, self.up, self.ended), (size, link, follow, 0, 0, link, 0), strict=True
        ):
            column.append(value)
        return len(self.size) - 1

    def _extend(self, word: int) -> int:
        """Append ``word`` to the automaton; returns the state of the whole sequence."""
        follow, link, size = self.follow, self.link, self.size
        at = self.last
        new = self._state(size[at] + 1, 0, {})
        while word not in follow[at]:
            follow[at][word] = new
            if not at:
                return new
            at = link[at]
        found = follow[at][word]
        if size[found] != size[at] + 1:
            longer = found
            found = self._state(size[at] + 1, link[longer], dict(follow[longer]))
            self._splay(longer)
            # the new state stands directly above the longer one, on the same path
            above = self.left[longer]
            self.left[found], self.left[longer] = above, found
            self.up[found] = longer
            if above:
                self.up[above] = found
            link[longer] = found
            while follow[at].get(word) == longer:
                follow[at][word] = found
                if not at:
                    break
                at = link[at]
        link[new] = self.up[new] = found
        return new

    def _splay(self, node: int) -> None:
        """Bring ``node`` to the top of the splay tree of its path."""
        left, right, up = self.left, self.right, self.up
        while True:
            parent = up[node]
            if not parent or (left[parent] != node and right[parent] != node):
                return
            over = up[parent]
            nested = over and (left[over] == parent or right[over] == parent)
            if not nested:
                self.ended[node] = self.ended[parent]
                turns = (node,)
            else:
                turns = (parent, node) if (left[over] == parent) == (left[parent] == node) else (node, node)
                beyond = up[over]
                if not beyond or (left[beyond] != over and right[beyond] != over):
                    self.ended[node] = self.ended[over]
            for turned in turns:
                parent = up[turned]
                over = up[parent]
                if left[parent] == turned:
                    inner = left[parent] = right[turned]
                    right[turned] = parent
                else:
                    inner = right[parent] = left[turned]
                    left[turned] = parent
                if inner:
                    up[inner] = parent
                if over:
                    if left[over] == parent:
                        left[over] = turned
                    elif right[over] == parent:
                        right[over] = turned
                up[parent], up[turned] = turned, over

    def append(self, word: int, position: int) -> list[tuple[int, int]]:
        """Append ``word``; for each colour on the path: (last end, length of the longest string that ended there)."""
        lower = self.last = self._extend(word)
        ended, right, up = self.ended, self.right, self.up
        seen = []
        at = up[lower]
        while at:
            self._splay(at)
            seen.append((ended[at], self.size[at]))
            if right[at]:
                ended[right[at]] = ended[at]
            right[at] = lower
            lower, at = at, up[at]
        ended[lower] = position
        return seen


def find_runs(sequence: list[int], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of ``sequence``, by start and period.

    A run is a stretch of smallest period p, at least ``min_words`` and
    ``min_periods`` * p long, that neither neighbouring word extends.
    """
    ends = LastEnds()
    known_until: dict[int, int] = {}
    runs = []
    for position, word in enumerate(sequence):
        for last, length in ends.append(word, position):
            period = position - last
            if period > length or known_until.get(period, -1) >= position:
                continue
            end = position + 1
            while end < len(sequence) and sequence[end] == sequence[end - period]:
                end += 1
            known_until[period] = end - 1
            start = last - length + 1
            if end - start >= max(min_words, min_periods * period):
                runs.append((start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _repetitive_parts(again: np.ndarray, min_words: int, min_periods: int, probe: int) -> list[tuple[int, int]]:
    """Parts of a text that hold whole runs, given at which words a ``probe`` of words repeats an earlier one.

    Every probe that lies in a run behind its first period repeats an earlier one.
    So a run leaves a stretch of them, whose length bounds the period before it.
    """
    edges = np.flatnonzero(np.diff(np.concatenate([[0], again.astype(np.int8), [0]])))
    start, end = edges[::2], edges[1::2]
    long_enough = end - start >= min_words - min_words // min_periods - probe + 1
    start, end = start[long_enough], end[long_enough] + probe
    start = np.maximum(start - (end - start) // (min_periods - 1) - 1, 0)
    parts: list[tuple[int, int]] = []
    for at, to in zip(start.tolist(), end.tolist(), strict=True):
        while parts and at <= parts[-1][1]:
            at = min(at, parts.pop()[0])
        parts.append((at, min(to, len(again) + probe - 1)))
    return parts


def _search(min_words: int, min_periods: int):
    probe = min(PROBE_WORDS, min_words - min_words // min_periods)

    def search(raw: np.ndarray, offsets: np.ndarray) -> dict:
        starts, ends, first = words(raw, offsets)
        codes = SpanHash(raw).spans(starts, ends)
        probes = SpanHash(codes).windows(probe)
        data = raw.tobytes()
        order = np.argsort(probes, kind="stable")
        repeats = np.flatnonzero(probes[order[1:]] == probes[order[:-1]]) + 1
        text_of = np.searchsorted(first, np.arange(len(probes)), side="right")
        repeats = repeats[text_of[order[repeats]] == text_of[order[repeats - 1]]]
        again = np.zeros(len(starts), bool)
        again[order[repeats]] = True
        runs, collapsed = [], []
        for low, high in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            found, dropped = [], np.zeros(high - low, bool)
            for at, to in _repetitive_parts(again[low : max(low, high - probe + 1)], min_words, min_periods, probe):
                numbers: dict[bytes, int] = {}
                spans = zip(starts[low + at : low + to].tolist(), ends[low + at : low + to].tolist(), strict=True)
                sequence = [numbers.setdefault(data[i:j], len(numbers)) for i, j in spans]
                found += [(start + at, length, period) for start, length, period in find_runs(sequence, min_words, min_periods)]
            for start, length, period in found:
                dropped[start + period : start + length] = True
            kept = np.flatnonzero(~dropped) + low
            runs.append([{"start": start, "length": length, "period": period} for start, length, period in found])
            collapsed.append(b" ".join([data[i:j] for i, j in zip(starts[kept].tolist(), ends[kept].tolist(), strict=True)]).decode())
        return {"n_words": np.diff(first), "runs": runs, "collapsed_text": collapsed}

    return search


def periodic_runs(documents: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Add to every document its runs, and its text with each run cut back to one period.

    Replaces ``text`` by ``n_words``, ``runs`` (start, length and period in
    words, by start, then period) and ``collapsed_text``, the kept words joined by
    single spaces. Each row is judged by itself, so missing and shared ids don't
    matter. Null and empty texts have no words and no runs. Words are compared
    exactly. A column that has the name of a new one is left out.
    """
    made = ("n_words", "runs", "collapsed_text")
    rows = documents.select(*[c for c in documents.columns if c not in made])
    return map_texts(rows, f"n_words bigint, runs {RUNS}, collapsed_text string", _search(min_words, min_periods))


def _hex_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def run_summary(found: DataFrame) -> DataFrame:
    """One line per document of :func:`periodic_runs`: the run repeated most often, and digests of all runs and of the kept text.

    Of runs repeated equally often the first counts, then the one of smaller period.
    """

    def more_often(best: Column, run: Column) -> Column:
        # lengths and periods stay far below 2**31, so the products are exact
        wins = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(wins, run).otherwise(best)

    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    best = F.col("best")
    return found.withColumn("best", F.aggregate("runs", none, more_often)).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"),
        best["start"].alias("start"), best["length"].alias("length"), best["period"].alias("period"),
        F.floor(best["length"] * 1000 / best["period"]).alias("exponent_milli"),
        _hex_digest(F.array_join(lines, "")).alias("runs_sha256"), _hex_digest(F.col("collapsed_text")).alias("collapsed_sha256"),
    )
