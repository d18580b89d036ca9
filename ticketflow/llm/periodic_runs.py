"""Finding stretches of text that repeat with a fixed period, exact to the word.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are
equal) that no neighbouring word extends, at least ``REPEATS`` periods and
``MIN_WORDS`` words long. In such a run ``(REPEATS - 1) * q`` words in a row equal
the word ``q`` further on, so a grid with that spacing hits each run; for every
period all grid points of a text are tried, about ``n log n`` of them for ``n`` words.

How far a match reaches from a grid point, forwards and backwards, is a longest
common extension. Only suffixes at the places of a difference cover are sorted:
for any two places a few words lead to a pair of sampled ones, at the same
distance, and from there the answer is the least value between the two in the
table of common prefixes of neighbouring suffixes.

Each text is handled whole and on its own. NULL, empty and blank texts have no
words and no runs. Ids may be NULL or repeated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.batches import map_batches
from ticketflow.llm.words import Words, slices, spans, split_words

REPEATS = 4
MIN_WORDS = 6

# Every distance modulo 13 is the difference of two of these.
COVER = 13
COVER_PLACES = (0, 1, 3, 9)

# Grid points tried at once.
TRIED_AT_ONCE = 2_000_000


def _steps_to_cover() -> np.ndarray:
    """For two places modulo ``COVER``, the fewest steps after which both are in the cover."""
    inside = np.isin(np.arange(COVER), COVER_PLACES)
    first, second, step = np.ogrid[:COVER, :COVER, :COVER]
    return (inside[(first + step) % COVER] & inside[(second + step) % COVER]).argmax(axis=2)


STEPS = _steps_to_cover()


class CommonExtensions:
    """How many codes two places of a sequence have in common from there on.

    The last code must occur nowhere else, so that all suffixes differ.
    """

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = np.concatenate([codes, np.full(COVER, -1)])
        sampled = np.isin(np.arange(len(codes)) % COVER, COVER_PLACES)
        self.places = np.flatnonzero(sampled)
        number = np.full(len(codes), -1)
        number[self.places] = np.arange(len(self.places))
        ranks = self._ranks(number)
        order = np.argsort(ranks[-1], kind="stable")
        self.rank = np.full(len(codes), -1)
        self.rank[self.places] = ranks[-1]
        self.least = self._range_minima(self._neighbours(order, ranks, number))

    def _ranks(self, number: np.ndarray) -> list[np.ndarray]:
        """The order of the sampled suffixes by their first 13 codes, by twice as many, and so on until all differ."""
        bits = int(self.codes.max() + 2).bit_length()
        fit, keys = 63 // bits, []
        for start in range(0, COVER, fit):
            key = np.zeros(len(self.places), np.int64)
            for step in range(start, min(start + fit, COVER)):
                key = key << bits | self.codes[self.places + step] + 1
            keys.append(key)
        ranks, width = [_dense(*keys)], COVER
        while len(ranks[-1]) and ranks[-1].max() + 1 < len(ranks[-1]):
            after = self.places + width
            follow = np.where(after < len(number), ranks[-1][number[np.minimum(after, len(number) - 1)]], -1)
            ranks.append(_dense(ranks[-1], follow))
            width *= 2
        return ranks

    def _neighbours(self, order: np.ndarray, ranks: list[np.ndarray], number: np.ndarray) -> np.ndarray:
        """The common prefix of each sampled suffix with the next one in order."""
        first, second = self.places[order[:-1]], self.places[order[1:]]
        length = np.zeros(len(first), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            a, b = first + length, second + length
            inside = np.maximum(a, b) < len(number)
            a, b = np.where(inside, a, 0), np.where(inside, b, 0)
            length += (COVER << level) * (inside & (ranks[level][number[a]] == ranks[level][number[b]]))
        return length + self._compare(first + length, second + length, np.full(len(first), COVER))

    def _compare(self, first: np.ndarray, second: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Equal codes from two places on, word by word, up to ``limit``."""
        length, active = np.zeros(len(first), np.int64), np.flatnonzero(limit > 0)
        for step in range(int(limit.max(initial=0))):
            active = active[self.codes[first[active] + step] == self.codes[second[active] + step]]
            length[active] += 1
            active = active[limit[active] > step + 1]
        return length

    @staticmethod
    def _range_minima(values: np.ndarray) -> list[np.ndarray]:
        """The least of every 1, 2, 4, ... values in a row."""
        levels, width = [values], 1
        while 2 * width <= len(values):
            levels.append(np.minimum(levels[-1][:-width], levels[-1][width:]))
            width *= 2
        return levels

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The number of equal codes from ``first`` and ``second`` on; the two differ everywhere."""
        steps = STEPS[first % COVER, second % COVER]
        out = self._compare(first, second, steps)
        reached = np.flatnonzero(out == steps)
        a, b = self.rank[first[reached] + steps[reached]], self.rank[second[reached] + steps[reached]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        for own in np.unique(level):
            at, least = level == own, self.least[own]
            out[reached[at]] += np.minimum(least[low[at]], least[high[at] - (1 << own)])
        return out


def _dense(*keys: np.ndarray) -> np.ndarray:
    """Ranks from 0 of rows compared by the first key, then the second, and so on; equal rows share one."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def _grid(counts: np.ndarray, firsts: np.ndarray):
    """Every grid point with its period, for texts of ``counts`` words that start at ``firsts``, in bounded pieces."""
    periods = counts // REPEATS
    text = np.repeat(np.arange(len(counts)), periods)
    period = spans(np.ones(len(counts), np.int64), periods)
    points = (counts[text] - period - 1) // ((REPEATS - 1) * period) + 1
    piece = np.cumsum(points) // TRIED_AT_ONCE
    for start, end in zip(*(lambda cut: (cut[:-1], cut[1:]))([0, *np.flatnonzero(np.diff(piece)) + 1, len(piece)])):
        own = slice(start, end)
        step = np.repeat((REPEATS - 1) * period[own], points[own])
        yield (np.repeat(firsts[text[own]], points[own]) + spans(np.zeros(end - start, np.int64), points[own]) * step,
               np.repeat(period[own], points[own]))


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, start (in its text), length and period of each run, in this order."""
    # A code that occurs once stands before each text and after the last, so that no match leaves its text.
    coded = words.values.dictionary_encode()
    texts, total = len(words.counts), len(words.values) + len(words.counts) + 1
    codes = np.full(total, -1)
    codes[np.arange(len(words.values)) + words.rows + 1] = coded.indices.to_numpy()
    codes[codes < 0] = len(coded.dictionary) + np.arange(texts + 1)
    firsts = words.firsts[:-1] + np.arange(texts) + 1
    found = [np.zeros((2, 0), np.int64)]
    for place, period in _grid(words.counts, firsts):
        same = codes[place] == codes[place + period]
        # A run's match is longer than one word, so a neighbour matches too.
        same &= (codes[place + 1] == codes[np.minimum(place + period + 1, total - 1)]) | (codes[place - 1] == codes[place + period - 1])
        found.append(np.stack([place[same], period[same]]))
    place, period = np.concatenate(found, axis=1)
    if not len(place):
        return (np.zeros(0, np.int64),) * 4
    # Only texts with such points need sorting.
    row = np.searchsorted(firsts, place, "right") - 1
    used = np.zeros(texts, bool)
    used[row] = True
    kept = np.concatenate([np.repeat(used, words.counts + 1), [True]])
    moved = np.cumsum(kept) - 1
    codes, place = codes[kept], moved[place]
    forward = CommonExtensions(codes)(place, place + period)
    backward = CommonExtensions(codes[::-1])(len(codes) - place, len(codes) - place - period)
    start, length = place - backward, forward + backward + period
    long = length >= np.maximum(MIN_WORDS, REPEATS * period)
    row, start, length, period = (own[long] for own in (row, start - moved[firsts[row]], length, period))
    # The same stretch is also found with multiples of its smallest period, and from several grid points.
    order = np.lexsort((period, length, start, row))
    row, start, length, period = (own[order] for own in (row, start, length, period))
    new = np.ones(len(row), bool)
    new[1:] = (np.diff(row) != 0) | (np.diff(start) != 0) | (np.diff(length) != 0)
    row, start, length, period = (own[new] for own in (row, start, length, period))
    order = np.lexsort((period, start, row))
    return tuple(own[order] for own in (row, start, length, period))


def _collapsed(words: Words, row: np.ndarray, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> pa.Array:
    """The texts with only the first period of each run, their words joined by single spaces."""
    change = np.zeros(len(words.values) + 1, np.int64)
    begin = words.firsts[row] + start
    np.add.at(change, begin + period, 1)
    np.add.at(change, begin + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    ends = np.concatenate([[0], np.cumsum(np.bincount(words.rows[kept], minlength=len(words.counts)))])
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.values.filter(pa.array(kept))), " ")


def find_periodic_runs(documents: DataFrame) -> DataFrame:
    """Every document's runs, and its text with each run cut down to its first period.

    Returns ``doc_id``, ``runs`` (``start``, ``length`` and ``period`` in words, by
    start and then period) and ``collapsed`` (the kept words joined by single spaces).
    """

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                row, *places = find_runs(words)
                runs = pa.StructArray.from_arrays([pa.array(own) for own in places], ["start", "length", "period"])
                ends = np.searchsorted(row, np.arange(part.num_rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs),
                     _collapsed(words, row, *places)], ["doc_id", "runs", "collapsed"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), run,
                       f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def summarise_runs(found: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the one repeated most often, and digests of all runs and of the rest.

    Of runs repeated equally often the one that starts first is taken, then the
    one with the smaller period; without runs ``start, length, period`` and
    ``exponent_milli`` (length over period, in thousandths) are NULL.
    """
    most = F.array_min(F.transform("runs", lambda run: F.struct(
        (-run["length"] / run["period"]).alias("less"), run["start"].alias("start"), run["period"].alias("period"),
        run["length"].alias("length"))))
    listed = F.array_join(F.transform("runs", lambda run: F.concat_ws(
        ",", *(run[name].cast("string") for name in ("start", "length", "period")))), "\n")
    return found.select("doc_id", "runs", "collapsed", most.alias("most")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
