"""Three-class gradient-boosted trees for feature vectors.

Spark ML's boosted trees know two classes only. Here Spark draws a bounded sample of the training rows, one task
fits histogram trees to it, and a vectorised function scores any number of rows with them.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

N_CLASSES = 3
MAX_LOOKUP_DEPTH = 5  # one bit for each of up to 32 leaves


@dataclass
class BoostParams:
    """Training settings; defaults are the suitability model's.

    ``max_rows`` bounds the rows that the trees are fitted to: those with the smallest hash of their key.
    """

    rounds: int = 300
    depth: int = 5
    rate: float = 0.05
    subsample: float = 0.8
    colsample: float = 0.8
    seed: int = 42
    reg_lambda: float = 1.0
    min_child_weight: float = 1.0
    max_bins: int = 64
    max_rows: int = 10_000


@dataclass
class BoostedModel:
    """Trees per class: ``feature``, ``threshold`` and ``value`` of shape (rounds, slots)."""

    depth: int
    feature: np.ndarray          # (classes, rounds, slots) int32; -1 marks a leaf
    threshold: np.ndarray        # (classes, rounds, slots) float64
    value: np.ndarray            # (classes, rounds, slots) float64
    loss_curve: list = field(default_factory=list)

    @property
    def rounds(self) -> int:
        return self.feature.shape[1]

    @cached_property
    def _lookup(self) -> "_Lookup":
        return _Lookup(self)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_lookup"}

    def margins(self, x: np.ndarray, repeating: Sequence[list[int]] = ()) -> np.ndarray:
        """Raw class scores (n, classes) of feature rows ``x`` (n, width).

        ``repeating`` may name groups of columns whose values recur together in many rows, as those of one region
        or one breed do; each combination is then compared with the trees once. Scores are the same without.
        """
        n = x.shape[0]
        if n == 0 or self.rounds == 0:
            return np.zeros((n, self.feature.shape[0]))
        return self._lookup.margins(x, repeating) if self.depth <= MAX_LOOKUP_DEPTH else self._walked(x)

    def _walked(self, x: np.ndarray) -> np.ndarray:
        """Scores of trees too deep for :class:`_Lookup`, level by level."""
        out, rows, trees = np.zeros((len(x), self.feature.shape[0])), np.arange(len(x))[:, None], np.arange(self.rounds)[None, :]
        for k in range(self.feature.shape[0]):
            idx = np.zeros((len(x), self.rounds), dtype=np.int64)
            for _ in range(self.depth):
                f = self.feature[k][trees, idx]
                right = x[rows, np.maximum(f, 0)] >= self.threshold[k][trees, idx]
                idx = np.where(f >= 0, 2 * idx + 1 + right, idx)
            out[:, k] = self.value[k][trees, idx].sum(axis=1)
        return out

    def probabilities(self, x: np.ndarray, repeating: Sequence[list[int]] = ()) -> np.ndarray:
        return softmax(self.margins(x, repeating))

    # Storage as a Spark table of tree slots ---------------------------------

    def to_frame(self, spark: SparkSession) -> DataFrame:
        k, r, s = np.meshgrid(np.arange(self.feature.shape[0]), np.arange(self.rounds),
                              np.arange(self.feature.shape[2]), indexing="ij")
        pdf = pd.DataFrame({"class": k.ravel().astype("int32"), "round": r.ravel().astype("int32"),
                            "slot": s.ravel().astype("int32"),
                            "feature": self.feature.ravel().astype("int32"),
                            "threshold": self.threshold.ravel(), "value": self.value.ravel()})
        return spark.createDataFrame(pdf).withColumn("depth", F.lit(self.depth))

    @classmethod
    def from_frame(cls, df: DataFrame) -> "BoostedModel":
        pdf = df.toPandas().sort_values(["class", "round", "slot"])
        depth = int(pdf["depth"].iloc[0])
        shape = (int(pdf["class"].max()) + 1, int(pdf["round"].max()) + 1, 2 ** (depth + 1) - 1)
        return cls(depth, pdf["feature"].to_numpy().astype(np.int32).reshape(shape),
                   pdf["threshold"].to_numpy().reshape(shape), pdf["value"].to_numpy().reshape(shape))


class _Lookup:
    """All trees of a model at once: for each value range of a feature, the leaves that it leaves open, as bits.

    The leaf that a row reaches is the first one that all of its features leave open.
    """

    def __init__(self, model: BoostedModel):
        classes, rounds, slots = model.feature.shape
        feature, threshold = model.feature.reshape(-1, slots), model.threshold.reshape(-1, slots)
        self.shape, n_leaves, trees = (classes, rounds), 2 ** model.depth, np.arange(classes * rounds)
        ends = np.zeros((len(trees), n_leaves), np.int64)  # slot in which each place of the lowest level ends
        live = np.zeros(feature.shape, bool)
        left, right = np.zeros(slots, np.uint32), np.zeros(slots, np.uint32)
        for level in range(model.depth):
            ends_on = feature[trees[:, None], ends] >= 0
            live[np.broadcast_to(trees[:, None], ends.shape)[ends_on], ends[ends_on]] = True
            turn = (np.arange(n_leaves) >> (model.depth - 1 - level)) & 1
            for leaf in range(n_leaves):
                slot = 2 ** level - 1 + (leaf >> (model.depth - level))
                (right if turn[leaf] else left)[slot] |= np.uint32(1 << leaf)
            ends = np.where(ends_on, 2 * ends + 1 + turn, ends)
        self.values = np.take_along_axis(model.value.reshape(-1, slots), ends, axis=1).ravel()
        self.first = (trees * n_leaves - 127).astype(np.int32)  # 127 is the exponent of 1.0 as a float32
        self.cuts, self.open = {}, {}
        for f in np.unique(feature[live]):
            tree, slot = np.nonzero(live & (feature == f))
            cuts, at = np.unique(threshold[tree, slot], return_inverse=True)
            above, below = (np.full((len(cuts) + 1, len(trees)), 0xFFFFFFFF, np.uint32) for _ in range(2))
            np.bitwise_and.at(above, (at + 1, tree), ~left[slot])
            np.bitwise_and.at(below, (at, tree), ~right[slot])
            self.cuts[int(f)] = cuts
            self.open[int(f)] = np.bitwise_and.accumulate(above) & np.bitwise_and.accumulate(below[::-1])[::-1]

    def _left_open(self, ranges: np.ndarray, columns: list[int]) -> np.ndarray:
        found = np.full((len(ranges), len(self.first)), 0xFFFFFFFF, np.uint32)
        for i, column in enumerate(columns):
            found &= self.open[column][ranges[:, i]]
        return found

    def margins(self, x: np.ndarray, repeating: Sequence[list[int]]) -> np.ndarray:
        known = {c for group in repeating for c in group}
        groups = [[c for c in group if c in self.cuts] for group in (*repeating, [c for c in self.cuts if c not in known])]
        out = np.empty((len(x), self.shape[0]))
        combined = []
        for columns in filter(None, groups):
            ranges = np.stack([np.where(np.isnan(x[:, c]), 0, np.searchsorted(self.cuts[c], x[:, c], side="right"))
                               for c in columns], axis=1).astype(np.uint16)
            _, first, place = np.unique(ranges.view(f"V{2 * len(columns)}").ravel(), return_index=True, return_inverse=True)
            combined.append((columns, ranges[first], place))
        step = 4096  # different combinations held at once; bounds the memory
        if any(len(ranges) > step for _, ranges, _ in combined):
            half = len(x) // 2
            return np.concatenate([self.margins(x[:half], repeating), self.margins(x[half:], repeating)])
        tables = [(self._left_open(ranges, columns), place) for columns, ranges, place in combined]
        for at in range(0, len(x), 32):  # few rows at once, so that what they need stays in the processor's cache
            part = slice(at, at + 32)
            leaves = np.full((len(x[part]), len(self.first)), 0xFFFFFFFF, np.uint32)
            for table, place in tables:
                leaves &= table[place[part]]
            lowest = (leaves & (~leaves + np.uint32(1))).astype(np.float32).view(np.int32) >> 23
            lowest += self.first
            # Each place exists; "clip" only saves the copy that numpy makes to be able to refuse one.
            out[part] = self.values.take(lowest, mode="clip").reshape(-1, *self.shape).sum(axis=2)
        return out


def softmax(m: np.ndarray) -> np.ndarray:
    z = np.exp(m - m.max(axis=1, keepdims=True))
    return z / z.sum(axis=1, keepdims=True)


def _tree(bins: np.ndarray, g: np.ndarray, h: np.ndarray, rows: np.ndarray, cols: np.ndarray,
          params: BoostParams) -> tuple[np.ndarray, ...]:
    """One tree by slot (feature, cut, value), and the slot where each row of ``bins`` ends.

    ``g`` and ``h`` are the loss's first and second derivatives; splits are chosen on ``rows`` and ``cols``.
    """
    slots, n_bins = 2 ** (params.depth + 1) - 1, params.max_bins
    feature, cut, value = np.full(slots, -1), np.zeros(slots, np.int64), np.zeros(slots)
    place = np.zeros(len(bins), np.int64)
    sampled = bins[np.ix_(rows, cols)] + np.arange(len(cols)) * n_bins
    for level in range(params.depth + 1):
        first, width = 2 ** level - 1, 2 ** level
        live = place[rows] >= first
        node, g_live, h_live = place[rows[live]] - first, g[rows[live]], h[rows[live]]
        g_all, h_all = (np.bincount(node, w, width) for w in (g_live, h_live))
        value[first:first + width] = -params.rate * g_all / (h_all + params.reg_lambda)
        if level == params.depth or not live.any():
            break
        at = ((sampled if live.all() else sampled[live]) + (node * len(cols) * n_bins)[:, None]).ravel()
        g_left, h_left = (np.bincount(at, np.repeat(w, len(cols)), width * len(cols) * n_bins)
                          .reshape(width, len(cols), n_bins).cumsum(axis=2)[:, :, :-1] for w in (g_live, h_live))
        g_right, h_right = g_all[:, None, None] - g_left, h_all[:, None, None] - h_left
        gain = (g_left ** 2 / (h_left + params.reg_lambda) + g_right ** 2 / (h_right + params.reg_lambda)
                - (g_all ** 2 / (h_all + params.reg_lambda))[:, None, None])
        gain[(h_left < params.min_child_weight) | (h_right < params.min_child_weight)] = -np.inf
        gain = gain.reshape(width, -1)
        best = gain.argmax(axis=1)
        column, at_bin = np.divmod(best, n_bins - 1)
        feature[first:first + width] = np.where(gain[np.arange(width), best] > 1e-12, cols[column], -1)
        cut[first:first + width] = at_bin
        moving = np.flatnonzero((place >= first) & (feature[place] >= 0))
        slot = place[moving]
        place[moving] = 2 * slot + 1 + (bins[moving, feature[slot]] > cut[slot])
    return feature, cut, value, place


def train(x: np.ndarray, y: np.ndarray, params: BoostParams) -> BoostedModel:
    """Boosts one tree per class and round on rows ``x`` (n, width) with labels ``y``."""
    quantiles = np.arange(1, params.max_bins) / params.max_bins
    edges = [np.unique(np.quantile(column, quantiles, method="higher")) for column in x.T]
    bins = np.stack([np.searchsorted(cuts, column, side="right") for cuts, column in zip(edges, x.T)], axis=1)
    shape = (N_CLASSES, params.rounds, 2 ** (params.depth + 1) - 1)
    model = BoostedModel(params.depth, np.full(shape, -1, np.int32), np.zeros(shape), np.zeros(shape))
    rng = np.random.default_rng(params.seed)
    margins, truth = np.zeros((len(y), N_CLASSES)), np.eye(N_CLASSES)[y]
    n_cols = max(1, round(params.colsample * x.shape[1]))
    for rnd in range(params.rounds):
        p = softmax(margins)
        rows = np.flatnonzero(rng.random(len(y)) < params.subsample)
        for k in range(N_CLASSES):
            cols = np.sort(rng.choice(x.shape[1], n_cols, replace=False))
            feature, cut, value, place = _tree(bins, p[:, k] - truth[:, k], 2 * p[:, k] * (1 - p[:, k]), rows, cols, params)
            model.feature[k, rnd], model.value[k, rnd] = feature, value
            model.threshold[k, rnd] = [edges[f][c] if f >= 0 else 0.0 for f, c in zip(feature, cut)]
            margins[:, k] += value[place]
        model.loss_curve.append(float(-np.log(np.maximum(softmax(margins)[truth == 1], 1e-300)).mean()))
    return model


def fit(rows: DataFrame, params: BoostParams = BoostParams(), n_rows: int | None = None) -> BoostedModel:
    """Trains on ``rows`` with columns ``row_key`` bigint, ``label`` int, ``features`` array<double>.

    Spark picks the at most ``params.max_rows`` rows, whatever the input's size; one task fits the trees to them.
    With ``n_rows``, the number of rows, most of the others leave before the choice, which stays the same.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat(batches)
        if len(sample) >= least:
            sample = sample.sort_values(["row_key", "label"])
            model = train(np.stack(sample["features"].to_numpy()), sample["label"].to_numpy(), params)
            yield pd.DataFrame({"model": [pickle.dumps(model)]})

    order = F.xxhash64("row_key", F.lit(params.seed))
    share = 2 * params.max_rows / n_rows if n_rows else 1.0
    # Hashes are spread evenly, so the smallest ones very nearly always suffice; if not, all rows are taken.
    for kept, least in ([(rows.where(order < int((share - 0.5) * 2.0 ** 64)), params.max_rows)] if share < 1 else []) + [(rows, 1)]:
        chosen = kept.select("row_key", "label", "features").orderBy(order, "row_key").limit(params.max_rows).coalesce(1)
        found = chosen.mapInPandas(run, "model binary").first()
        if found is not None:
            return pickle.loads(found[0])
    raise ValueError("the model needs training rows")


def probability_column(model: BoostedModel, features: Column, repeating: Sequence[list[int]] = ()) -> Column:
    """``array<double>`` of class probabilities for an ``array<double>`` feature column.

    ``repeating`` is that of :meth:`BoostedModel.margins`.
    """
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def score(vectors: pd.Series) -> pd.Series:
        if len(vectors) == 0:
            return pd.Series([], dtype=object)
        x = np.stack(vectors.to_numpy()).astype(np.float64)
        return pd.Series(list(model.probabilities(x, repeating)))
    return score(features)
