"""Content-defined runs of windows: the unit in which repeated passages are searched.

To find every window of ``width`` tokens that occurs elsewhere it is enough to
compare windows that share their anchor, the short gram inside the window with
the smallest hash. Neighbouring windows mostly share one anchor, so a text of n
tokens becomes about ``2 n / width`` runs instead of n windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

# Tokens hashed at once; bounds the memory of one task whatever a text's length.
CHUNK = 1 << 18
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_LOW = np.uint64(0xFFFFFFFF)


def _gram_hashes(tokens: np.ndarray, gram: int) -> np.ndarray:
    """64-bit hash of the ``gram`` (a power of two) tokens that start at each position."""
    hashes, span = tokens * _A, 1
    while span < gram:
        hashes = hashes[:-span] * _A + (hashes[span:] ^ (hashes[span:] >> np.uint64(29))) * _B
        span *= 2
    return hashes ^ (hashes >> np.uint64(32))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (width - size)], values[width - size:]) if size < width else values


def runs(tokens: np.ndarray, text_of: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows with one anchor: first window, number of windows, anchor, its hash.

    ``text_of`` numbers the text of each token; no window spans two texts.
    """
    if len(tokens) < width:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64))
    hashes = _gram_hashes(tokens, gram)
    ranked = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
    anchor = (_sliding_min(ranked, width - gram + 1) & _LOW).astype(np.int64)
    starts = np.flatnonzero(text_of[: len(anchor)] == text_of[width - 1:])
    anchor = anchor[starts]
    fresh = np.flatnonzero(np.r_[True, (np.diff(anchor) != 0) | (np.diff(starts) != 1)][: len(starts)])
    return starts[fresh], np.diff(np.r_[fresh, len(starts)]), anchor[fresh], hashes[anchor[fresh]]


def chunked(texts: Iterable[tuple[int, np.ndarray]], width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Joins (id, tokens) pairs into chunks: tokens, number of the piece of each token, ids and offsets of pieces.

    Texts beyond ``CHUNK`` tokens are cut into pieces that overlap by ``width - 1``, so no window is lost.
    """
    held, size = [], 0
    for key, tokens in texts:
        for at in range(0, len(tokens) - width + 1, CHUNK):
            piece = tokens[at: at + CHUNK + width - 1]
            held.append((key, at, piece))
            size += len(piece)
            if size >= CHUNK:
                yield _joined(held)
                held, size = [], 0
    if held:
        yield _joined(held)


def _joined(held: list) -> tuple[np.ndarray, ...]:
    lengths = np.array([len(p) for _, _, p in held])
    begins = np.cumsum(lengths) - lengths
    return (np.concatenate([p for _, _, p in held]), np.repeat(np.arange(len(held)), lengths),
            np.array([k for k, _, _ in held]), np.array([at for _, at, _ in held]) - begins)


def digests(tokens: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each slice ``tokens[begin:end]``."""
    raw, size, digest = tokens.tobytes(), tokens.itemsize, xxhash.xxh3_64_intdigest
    return np.fromiter((digest(raw[a:b]) for a, b in zip((begins * size).tolist(), (ends * size).tolist())),
                       np.uint64, len(begins))
