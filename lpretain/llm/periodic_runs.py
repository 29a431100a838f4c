"""Stretches of a text that repeat the same words over and over, and texts without the repeats.

A run is a stretch of words with smallest period q that is at least 4 q long and
that no neighbouring word extends.  If words i and i + q lie in a run, all words
from i on equal those q places later up to its end.  How far two places of a text
agree is therefore the only question asked, and it is asked on a grid: for each
period p, at every 2 p-th word, so n words take about n log n questions.

To answer one, only the suffixes at places of a difference cover are sorted.
Any two places are fewer than WIDTH words before two such places; those few words
are compared one by one, and the rest follows from the least common prefix between
the two suffixes in sorted order, which a sparse table gives at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lpretain.llm.textwords import Texts, arrow_column, range_hashes, split_words, text_slices, word_hashes

_U = np.uint64
#: Every difference modulo WIDTH is one between two members of COVER.
WIDTH, COVER = 13, np.array([0, 1, 3, 9])
#: Grid places looked at together.
GRID = 1 << 20

_in_cover = np.isin(np.arange(WIDTH), COVER)
# Steps from residues a and b to the next places that both lie in the cover.
_STEPS = np.array([[next(s for s in range(WIDTH) if _in_cover[(a + s) % WIDTH] and _in_cover[(b + s) % WIDTH])
                    for b in range(WIDTH)] for a in range(WIDTH)])


class CommonPrefixes:
    """Tells how many items agree from any two places of a sequence on."""

    def __init__(self, items: np.ndarray):
        """items: 64-bit codes."""
        # Past the end stand items that occur nowhere else, so that no comparison needs a limit.
        tail = np.arange(1, 3 * WIDTH, dtype=_U)
        self.items = np.concatenate([items, ~tail])
        n = len(items)
        sampled = np.flatnonzero(_in_cover[np.arange(n + WIDTH) % WIDTH])
        self.slot = np.zeros(n + 2 * WIDTH, np.int64)
        self.slot[sampled] = np.arange(len(sampled))
        # Rank the suffixes by their first WIDTH items, then by twice as many, until all differ.
        _, rank = np.unique(range_hashes(self.items, sampled, sampled + WIDTH), return_inverse=True)
        ranks, reach = [rank], len(COVER)  # so many sampled places lie WIDTH items on
        while rank.max(initial=0) + 1 < len(rank):
            later = np.zeros(len(rank), np.int64)
            later[: -reach] = rank[reach:] + 1
            _, rank = np.unique(rank * (len(rank) + 1) + later, return_inverse=True)
            ranks.append(rank)
            reach *= 2
        self.rank = rank
        order = np.argsort(rank)
        # Common prefixes of neighbours in sorted order, in blocks of WIDTH items.
        a, b, common = order[:-1].copy(), order[1:].copy(), np.zeros(max(len(order) - 1, 0), np.int64)
        for level in reversed(range(len(ranks))):
            padded = np.append(ranks[level], [-1, -2])
            same = padded[np.minimum(a, len(order))] == padded[np.where(b < len(order), b, len(order) + 1)]
            common[same] += 1 << level
            a[same] += len(COVER) << level
            b[same] += len(COVER) << level
        self.least = [common]
        width = 1
        while 2 * width <= len(common):
            last = self.least[-1]
            self.least.append(np.minimum(last[:-width], last[width:]))
            width *= 2
        self.table = np.zeros((len(self.least), max(len(common), 1)), np.int64)
        for level, row in enumerate(self.least):
            self.table[level, : len(row)] = row

    def _agreeing(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many of the next WIDTH items agree."""
        ahead = np.arange(WIDTH)
        differ = self.items[a[:, None] + ahead] != self.items[b[:, None] + ahead]
        return np.where(differ.any(axis=1), differ.argmax(axis=1), WIDTH)

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of items that agree from places a and b on; a < b."""
        near = self._agreeing(a, b)
        steps = _STEPS[a % WIDTH, b % WIDTH]
        far = np.flatnonzero(near >= steps)
        a, b = a[far] + steps[far], b[far] + steps[far]
        first, last = np.sort([self.rank[self.slot[a]], self.rank[self.slot[b]]], axis=0)
        level = np.log2(last - first).astype(np.int64)
        blocks = np.minimum(self.table[level, first], self.table[level, last - (1 << level)])
        near[far] = steps[far] + WIDTH * blocks + self._agreeing(a + WIDTH * blocks, b + WIDTH * blocks)
        return near


def _grid(n: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to look at: for each period p up to `longest`, every 2 p-th of n places."""
    period = 1
    while period <= longest:
        sizes = -(-n // (2 * np.arange(period, min(longest, period + max(GRID * period // n, 1)) + 1)))
        periods = np.repeat(np.arange(period, period + len(sizes)), sizes)
        yield (np.arange(len(periods)) - np.repeat(np.cumsum(sizes) - sizes, sizes)) * 2 * periods, periods
        period += len(sizes)


def find_runs(items: np.ndarray, bounds: np.ndarray, repeats: int = 4, shortest: int = 6) -> np.ndarray:
    """All runs in sequences of 64-bit codes: rows of start, end and smallest period, by start and then period.

    Sequence i is items[bounds[i]:bounds[i + 1]], and no run crosses from one into
    the next.  A run has at least `repeats` (3 or more) periods and `shortest` items.
    """
    # An item of its own follows each sequence.
    ends = bounds[1:] + np.arange(1, len(bounds))
    apart = np.zeros(len(items) + len(ends), bool)
    apart[ends - 1] = True
    joined = np.empty(len(apart), _U)
    joined[~apart], joined[apart] = items, np.arange(len(ends), dtype=_U)
    prefixes = CommonPrefixes(joined)
    found = []
    for place, period in _grid(len(joined), int(np.diff(bounds).max(initial=0)) // repeats):
        # In a run, at least `needed` places equal those a period later, and the grid meets one of the first 2 periods.
        near = np.flatnonzero(place + period < len(joined))
        near = near[joined[place[near]] == joined[place[near] + period[near]]]
        place, period = place[near], period[near]
        needed = np.maximum(repeats * period, shortest) - period
        length = prefixes.lengths(place, place + period)
        some = length > needed - 2 * period
        place, period, needed, stop = place[some], period[some], needed[some], (place + length)[some]
        # Walk back by halving: if a place agrees up to `stop`, so do all between.
        first, last = np.searchsorted(ends, place, "right"), place
        low = np.where(first > 0, ends[first - 1], 0)
        while (open_ := np.flatnonzero(low < last)).size:
            middle = (low[open_] + last[open_]) // 2
            agrees = middle + prefixes.lengths(middle, middle + period[open_]) >= stop[open_]
            last = last.copy()
            last[open_[agrees]] = middle[agrees]
            low[open_[~agrees]] = middle[~agrees] + 1
        whole = stop - last >= needed
        found.append(np.stack([last, stop + period, period], 1)[whole])
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    # A multiple of the smallest period finds the same stretch again.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[fresh]
    runs[:, :2] -= np.searchsorted(ends, runs[:, :1], "right")  # without the items in between
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of(texts: Texts, repeats: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of all texts, with starts and ends counted from each text's first word, and each text's first run."""
    words = split_words(texts)
    runs = find_runs(word_hashes(texts, words), words.bounds, repeats, shortest)
    owner = np.searchsorted(words.bounds, runs[:, 0], "right") - 1
    runs[:, :2] -= words.bounds[owner, None]
    return runs, np.searchsorted(owner, np.arange(len(texts) + 1))


def _without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run holds after its first period."""
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edge)[:-1] == 0).tolist()]


def collapse_runs(docs: DataFrame, repeats: int = 4, shortest: int = 6) -> DataFrame:
    """Find the runs of docs (doc_id, text) and keep only the first period of each.

    Words are separated by ASCII white space and compared as they are.  Returns
    one row per row: doc_id, runs (start and length in words, and period; by
    start, then period) and text, the words left over joined by single spaces.
    A run has at least `repeats` periods (3 or more) and `shortest` words.  Null,
    empty and blank texts have no runs and an empty text.  Repeated rows and rows
    without doc_id are treated like any other, an empty table gives an empty
    result, and other columns are not read.
    """
    if repeats < 3:
        raise ValueError("the grid finds runs of at least 3 periods")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(arrow_column(batch, "text")):
                runs, firsts = _runs_of(texts, repeats, shortest)
                raw, left = texts.data.tobytes(), []
                for i, (a, b) in enumerate(zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())):
                    words = raw[a:b].split()
                    own = runs[firsts[i] : firsts[i + 1]]
                    left.append(b" ".join(_without_repeats(words, own) if len(own) else words))
                columns = [pa.array(c) for c in (runs[:, 0], runs[:, 1] - runs[:, 0], runs[:, 2])]
                cells = pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
                yield pa.record_batch([arrow_column(batch, "doc_id").slice(texts.first, len(texts)), cells, pa.array(left, pa.binary()).cast(pa.string())],
                                      ["doc_id", "runs", "text"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(collapse, "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of docs: its number of runs, its longest one, and digests of all runs and of the text without repeats.

    Of equally long runs the one with the smallest start, then period, counts.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    length, start, period = F.col("longest.length"), -F.col("longest.start"), -F.col("longest.period")
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"), length.alias("length"), period.alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))
