"""Stretches of a text that repeat themselves, such as a phrase generated over and over."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schoolscope.llm.batches import append_columns
from schoolscope.llm.words import Words, find_words, mix

#: Fewest words of a run.
LEAST_WORDS = 12
#: Any two places have a common distance to places whose remainders are in the cover.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
#: Grid points that are looked at together.
BLOCK_POINTS = 2_000_000

_RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])
_RUNS = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(_RUN)),
                      T.StructField("collapsed", T.StringType())])

_IN_COVER = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
#: Steps from two remainders until both are in the cover.
_STEPS = np.array([[next(d for d in range(PERIOD) if _IN_COVER[a + d] and _IN_COVER[b + d])
                    for b in range(PERIOD)] for a in range(PERIOD)])


class CommonPrefixes:
    """Lengths of common prefixes of any two suffixes of a sequence of numbers.

    Only suffixes at places of the difference cover are sorted, by blocks of
    ``PERIOD`` numbers and then by twice as many each time.  A query compares a
    few numbers until both places are in the cover; the smallest common prefix
    between their ranks gives whole blocks, and a few more numbers the rest.
    The sequence must end with a number that occurs nowhere else.
    """

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.values = np.concatenate([values, np.arange(-1, -2 * PERIOD - 1, -1)])
        places = np.flatnonzero(_IN_COVER[np.arange(n) % PERIOD])
        self.slot = np.full(n + PERIOD, len(places), np.int64)
        self.slot[places] = np.arange(len(places))
        blocks = np.zeros(len(places), np.uint64)
        for k in range(PERIOD):
            blocks = mix(blocks + self.values[places + k].astype(np.uint64))
        levels, step = [np.append(np.unique(blocks, return_inverse=True)[1], -1)], PERIOD
        nexts = []
        while len(places) and levels[-1].max() < len(places) - 1:
            after = places + step
            nexts.append(np.append(np.where(after < n, self.slot[np.minimum(after, n)], len(places)), len(places)))
            pairs = (levels[-1][:-1] << 32) + levels[-1][nexts[-1][:-1]] + 1
            levels.append(np.append(np.unique(pairs, return_inverse=True)[1], -1))
            step *= 2
        self.rank = levels[-1]
        order = np.argsort(self.rank[:-1])
        a, b = order[:-1], order[1:]
        shared = np.zeros(len(a), np.int64)
        for k in range(len(nexts) - 1, -1, -1):
            same = (levels[k][a] == levels[k][b]) & (a < len(places))
            shared[same] += 1 << k
            a, b = np.where(same, nexts[k][a], a), np.where(same, nexts[k][b], b)
        self.table = [shared]
        while len(self.table[-1]) > 1 << len(self.table) - 1:
            half = 1 << len(self.table) - 1
            self.table.append(np.minimum(self.table[-1][:-half], self.table[-1][half:]))

    def _extend(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal numbers from places a and b on, compared one by one, up to ``most``."""
        found, going, k = np.zeros(len(a), np.int64), np.flatnonzero(most > 0), 0
        while len(going):
            going = going[self.values[a[going] + k] == self.values[b[going] + k]]
            k += 1
            found[going] = k
            going = going[most[going] > k]
        return found

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The common prefix of the suffixes at ``a`` and at ``b`` (different places)."""
        steps = _STEPS[a % PERIOD, b % PERIOD]
        found = self._extend(a, b, steps)
        on = np.flatnonzero(found == steps)
        c, d = a[on] + steps[on], b[on] + steps[on]
        low, high = self.rank[self.slot[c]], self.rank[self.slot[d]]
        low, high = np.minimum(low, high), np.maximum(low, high)
        blocks, level = np.zeros(len(on), np.int64), np.frexp(high - low)[1] - 1
        for k in np.unique(level[low >= 0]).tolist():
            own = np.flatnonzero((level == k) & (low >= 0))
            blocks[own] = np.minimum(self.table[k][low[own]], self.table[k][high[own] - (1 << k)])
        c, d = c + blocks * PERIOD, d + blocks * PERIOD
        found[on] += blocks * PERIOD + self._extend(c, d, np.full(len(on), PERIOD))
        return found


def _grid(first: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every text and period the places 0, p, 2p and so on, in blocks of (place, period)."""
    periods = sizes // 2
    begin = np.cumsum(periods) - periods
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - begin[text] + 1
    counts = (sizes[text] - 1) // period
    total = np.cumsum(counts)
    cuts = np.searchsorted(total, np.arange(0, (total[-1] if len(total) else 0) + BLOCK_POINTS, BLOCK_POINTS))
    for i, j in zip(cuts, np.append(cuts[1:], len(text))):
        p = np.repeat(period[i:j], counts[i:j])
        step = np.arange(len(p)) - np.repeat(total[i:j] - counts[i:j] - (total[i - 1] if i else 0), counts[i:j])
        yield np.repeat(first[text[i:j]], counts[i:j]) + step * p, p


def find_runs(hashes: np.ndarray, first: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs in a batch of texts, as rows of text, start, length and period.

    A run of period p and at least twice its length holds two neighbouring
    points of the grid of p.  Equal words there are extended to both sides as
    far as words p apart are equal.  Of several periods for one stretch the
    smallest counts.
    """
    sizes = np.diff(first)
    words = np.unique(hashes, return_inverse=True)[1]
    places = np.arange(len(words)) + np.repeat(np.arange(1, len(sizes) + 1), sizes)
    values = np.arange(len(words), 2 * len(words) + len(sizes) + 1)
    values[places] = words
    begins = first[:-1] + np.arange(1, len(sizes) + 1)
    forward = backward = None
    found = [np.zeros((0, 3), np.int64)]
    for place, period in _grid(begins, sizes):
        same = np.flatnonzero(values[place] == values[place + period])
        place, period = place[same], period[same]
        if not len(place):
            continue
        if forward is None:
            forward, backward = CommonPrefixes(values), CommonPrefixes(values[::-1])
        after = forward.lengths(place, place + period)
        before = backward.lengths(len(values) - place, len(values) - place - period)
        good = (after + before >= period) & (after + before + period >= least)
        found.append(np.stack([place - before, after + before + period, period], 1)[good])
    found = np.concatenate(found)
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    found = found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(1))[:len(found)]]
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    text = np.searchsorted(begins, found[:, 0], side="right") - 1
    return np.column_stack([text, found[:, 0] - begins[text], found[:, 1:]])


def collapse_repeats(docs: DataFrame, text_col: str = "text", least: int = LEAST_WORDS,
                     keep: list[str] | None = None) -> DataFrame:
    """Append each text's words without their repetitions, and the runs that these form.

    A run is a stretch of at least ``least`` words that repeats its first
    ``period`` words at least once in full and that no neighbouring word
    continues.  ``runs`` lists start (word number), length and period by start,
    then period; ``n_words`` counts the words.  ``collapsed`` joins by single
    spaces all words that no run holds after its first period.  NULL and empty
    texts have no runs and an empty ``collapsed``.
    """
    def compute(texts: pa.Array) -> Iterable[pa.Array | list]:
        words = find_words(texts, lower=False)
        runs = find_runs(words.hashes, words.first, least)
        change = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(change, words.first[runs[:, 0]] + runs[:, 1] + runs[:, 3], 1)
        np.add.at(change, words.first[runs[:, 0]] + runs[:, 1] + runs[:, 2], -1)
        kept = np.cumsum(change[:-1]) == 0
        offsets = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
        found = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], _RUN.fieldNames())
        return (pa.array(np.diff(words.first)), pa.ListArray.from_arrays(pa.array(offsets), found),
                _joined(words, kept))

    return append_columns(docs, text_col, _RUNS, compute, keep)


def _joined(words: Words, kept: np.ndarray) -> list[str]:
    """The kept words of every text, joined by single spaces."""
    data, made = words.data.tobytes(), []
    starts, ends = words.starts.tolist(), words.ends.tolist()
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        own = data[starts[a]:ends[b - 1]].split() if a < b else []
        made.append(b" ".join(own if kept[a:b].all() else compress(own, kept[a:b])).decode())
    return made


def repeat_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its number of runs, the longest one, and digests of all runs and of the collapsed text.

    The longest run is the one with the greatest length, then the smallest
    start, then the smallest period; texts without runs have NULLs there.
    """
    found = collapse_repeats(docs.select(id_col, text_col), text_col, keep=[id_col])
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("longest", longest)
            .select(id_col, F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                    F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
