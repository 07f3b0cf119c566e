"""Packing tokenized documents into training sequences by bin completion."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, combinations
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdmatch.sources.scratch import stored

CACHED_WORDS = 150_000
# Byte-level models write each byte as one visible character; these bytes have none of their own.
_VISIBLE = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}


class WordIds(dict):
    """Little-endian 32-bit token ids of each word met lately.

    Only for byte-level vocabularies that never join across ASCII white space, ignore case and take letters and
    marks apart. Words not met again while ``CACHED_WORDS`` others were new are forgotten.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.before: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self.before.get(word)
        if ids is None:
            ids = self._encoded(word)
        self[word] = ids
        return ids

    def _encoded(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        letters = text.rstrip(".,%&$#*|<>!?:;")
        if letters.isalpha() and letters == letters.lower() and is_normalized("NFC", text):
            # Letters in lower case are one unit for the model, and so are the marks after them.
            marks = text[len(letters):].encode()
            return self._unit(letters.encode()) + (self[marks] if marks else b"")
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _unit(self, unit: bytes) -> bytes:
        visible = unit.decode("latin-1").translate(_VISIBLE)
        return b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(visible)])

    def text(self, body: bytes) -> bytes:
        """Ids of a whole text. Special strings, which begin with ``<|``, are read as the tokenizer reads them."""
        if len(self) > CACHED_WORDS:
            self.before = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, (body if b"<|" in body else body.lower()).split()))


@lru_cache(maxsize=1)
def word_ids(vocabulary: str) -> WordIds:
    """One store of words for all tasks of a Python worker."""
    return WordIds(vocabulary)


def token_pieces(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
                 capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """``doc_id, piece, start, length, ids`` for each piece of at most ``capacity`` tokens.

    ``vocabulary`` is the path of a tokenizer file on the calling machine. A document is its ids and then
    ``end_id``; only longer ones are cut. ``ids`` are little-endian 32-bit. A null text counts as empty.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(Path(vocabulary).read_text(encoding="utf-8"))

    @F.pandas_udf("array<struct<piece:int,start:long,length:long,ids:binary>>")
    def pieces(bodies: pd.Series) -> pd.Series:
        words, out = word_ids(content.value), []
        for body in bodies:
            ids = words.text(body or b"") + end_id.to_bytes(4, "little")
            cuts = [ids[at: at + 4 * capacity] for at in range(0, len(ids), 4 * capacity)]
            out.append([(i, i * capacity, len(c) // 4, c) for i, c in enumerate(cuts)])
        return pd.Series(out)

    return docs.select(F.col(doc_id).alias("doc_id"), F.inline(pieces(F.col(text).cast("binary"))))


def _filling(live: list[int], left: dict[int, int], room: int, search: int) -> list[int]:
    """Lengths that fill ``room`` best, found depth first from the longest that fits in ``search`` partial fillings.

    One length that fits exactly dominates all fillings of several. A branch ends when the room that it must
    leave reaches the best waste so far.
    """
    best, least, looked = [], room, 0
    stack = [(room, len(live), [])]
    while stack and least and looked < search:
        space, upto, chosen = stack.pop()
        looked += 1
        if space < least:
            best, least = chosen, space
        at = bisect_right(live, space, 0, upto) - 1
        if at < 0 or not least:
            continue
        unused = chosen.count(live[at]) < left[live[at]]
        if at and not (unused and space == live[at]):
            stack.append((space, at, chosen))  # the same room without this length
        if unused:
            stack.append((space - live[at], at + 1, [*chosen, live[at]]))
    return best


def completed_bins(lengths: np.ndarray, capacity: int, search: int = 400) -> np.ndarray:
    """Bin number of each length, by completing one bin after the other around the longest length left.

    Equal lengths are alike, so a filling is used as often as its lengths last.
    """
    order = np.argsort(lengths, kind="stable")
    sizes, begins, counts = np.unique(lengths[order], return_index=True, return_counts=True)
    live, left = sizes.tolist(), dict(zip(sizes.tolist(), counts.tolist()))
    following = dict(zip(live, begins.tolist()))
    bins, used = np.empty(len(lengths), np.int64), 0
    while live:
        longest = live[-1]
        left[longest] -= 1
        filling = [longest, *_filling(live if left[longest] else live[:-1], left, capacity - longest, search)]
        left[longest] += 1
        times = min(left[x] // filling.count(x) for x in set(filling))
        for x in filling:
            bins[order[following[x]: following[x] + times]] = used + np.arange(times)
            following[x] += times
            left[x] -= times
        used += times
        for x in {x for x in filling if not left[x]}:
            live.remove(x)
    return bins


def best_fit_bins(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin number of each length, longest first into the fullest bin that has room."""
    bins = np.empty(len(lengths), np.int64)
    rooms: list[int] = []
    open_bins: dict[int, list[int]] = {}
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                del open_bins[room], rooms[at]
        else:
            room, chosen, used = capacity, used, used + 1
        bins[i] = chosen
        if room := room - size:
            if room not in open_bins:
                rooms.insert(bisect_right(rooms, room), room)
            open_bins.setdefault(room, []).append(chosen)
    return bins


def _dominated(filling: tuple[int, ...], room: int, spare: list[int]) -> bool:
    """Whether an unused length could take the place of none, one or two of the filling's and waste no more.

    The longest length stays. ``spare`` are the unused lengths, ascending.
    """
    others = filling[1:]
    swaps = [(1, room), *((x + 1, x + room) for x in others), *((x + y, x + y + room) for x, y in combinations(others, 2))]
    return any(bisect_left(spare, low) < bisect_right(spare, high) for low, high in swaps)


def _completions(left: Counter, capacity: int, waste: int) -> Iterator[tuple[int, ...] | None]:
    """Undominated fillings around the longest length left that waste at most ``waste``; None for each step between."""
    sizes = sorted((x for x in left if left[x]), reverse=True)
    after = [*accumulate((x * left[x] for x in reversed(sizes)), initial=0)][::-1]  # all that is left from each place on
    left = Counter({x: left[x] for x in sizes})
    stack = [(capacity - sizes[0], 0, (sizes[0],))]
    while stack:
        room, at, chosen = stack.pop()
        while at < len(sizes) and (sizes[at] > room or chosen.count(sizes[at]) == left[sizes[at]]):
            at += 1
        if at < len(sizes):
            if room - after[at] <= waste:
                stack += [(room, at + 1, chosen), (room - sizes[at], at, (*chosen, sizes[at]))]
            yield None
        else:
            fits = room <= waste and not _dominated(chosen, room, sorted((left - Counter(chosen))))
            yield chosen if fits else None


def exact_bins(lengths: list[int], capacity: int, most: int, steps: int) -> list[tuple[int, ...]] | None:
    """Fillings that hold all ``lengths`` in at most ``most`` bins; None if there are none or ``steps`` do not find them.

    Goes back over earlier bins wherever the waste that ``most`` bins allow is used up.
    """
    left, waste = Counter(lengths), most * capacity - sum(lengths)
    if waste < 0 or len(lengths) > steps:
        return None
    path: list[tuple[int, ...]] = []
    open_bins = [_completions(left, capacity, waste)]
    for _ in range(steps):
        filling = next(open_bins[-1], ())
        if filling:
            path.append(filling)
            left.subtract(filling)
            waste -= capacity - sum(filling)
            if not any(left.values()):
                return path
            open_bins.append(_completions(left, capacity, waste))
        elif filling == ():  # no filling is left here: take back the bin before
            open_bins.pop()
            if not path:
                return None
            left.update(path[-1])
            waste += capacity - sum(path.pop())
    return None


def fewest_bins(lengths: np.ndarray, capacity: int, search: int = 400, steps: int = 20_000) -> np.ndarray:
    """Bin number of each length in as few bins as a branch and bound finds.

    Best fit gives the first solution, bin completion the next. Then the last 2, 4, 8 and more bins, in the end all, are
    filled anew with one bin less. It ends at once when no solution can be better. ``search`` bounds the partial
    fillings looked at for one bin, ``steps`` those of each attempt to save a bin; within them the result is optimal.
    """
    least = max(-(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum()))
    bins = best_fit_bins(lengths, capacity)
    if bins.max() >= least:
        bins = min(bins, completed_bins(lengths, capacity, search), key=np.max)
    reach = 2
    while (count := int(bins.max()) + 1) > least:
        first = max(0, count - reach)
        last = np.flatnonzero(bins >= first)
        better = exact_bins(lengths[last].tolist(), capacity, count - first - 1, steps)
        if better is not None:
            places: dict[int, list[int]] = {}
            for i in last.tolist():
                places.setdefault(int(lengths[i]), []).append(i)
            for number, filling in enumerate(better, first):
                for x in filling:
                    bins[places[x].pop()] = number
        elif first and len(last) <= steps:
            reach *= 2
        else:
            break
    return bins


def offsets_in(bins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where each length begins in its bin when a bin's lengths follow each other without gaps."""
    order = np.argsort(bins, kind="stable")
    ends, sorted_bins = lengths[order].cumsum(), bins[order]
    begins = ends - lengths[order]
    offsets = np.empty(len(bins), np.int64)
    offsets[order] = begins - begins[np.searchsorted(sorted_bins, sorted_bins)]
    return offsets


def pack(pieces: DataFrame, capacity: int = 4096, share: int = 50_000, search: int = 400, steps: int = 20_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: as few sequences of ``capacity`` tokens as it finds.

    Pieces have a ``length`` from 1 to ``capacity``. Even shares of about ``share`` pieces are packed apart, so each wastes
    less than one sequence at its end; see :func:`fewest_bins` for ``search`` and ``steps``.
    """
    pieces = stored(pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()))
    shares = -(-pieces.count() // share) or 1

    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        bins = fewest_bins(lengths, capacity, search, steps)
        return pd.DataFrame({"_row": rows["_row"], "sequence_id": (int(key[0]) << 32) + bins, "offset": offsets_in(bins, lengths)})

    # Only lengths go through the search; the pieces themselves join their places afterwards.
    places = (pieces.select("_row", "length", F.pmod(F.xxhash64("_row"), F.lit(shares)).alias("_share"))
              .groupBy("_share").applyInPandas(packed, "_row long, sequence_id long, offset long"))
    return pieces.join(places, "_row").drop("_row")
