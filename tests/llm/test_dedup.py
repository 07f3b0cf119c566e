"""Passage removal, near duplicates and vector links against brute force, on small rows made here."""

import random

import numpy as np
import pytest
import xxhash

from herdmatch.llm.embeddings import linked_vectors
from herdmatch.llm.packing import best_fit_bins, completed_bins, fewest_bins, offsets_in
from herdmatch.llm.simhash import fingerprint, near_duplicates, trie_links
from herdmatch.llm.substring_dedup import remove_repeated_passages
from herdmatch.llm.suffix_dedup import remove_repeated_bytes

SCHEMA = "doc_id long, text string, kept int, start string, anchor double"


def odd_texts():
    """Made-up texts: shared passages, copies, repeats inside a text, empty, null and one character only."""
    draw = random.Random(5)
    words = ["ab", "cde", "é", "fgh,", "I", "jk\t", "lmnop"]
    passage = " ".join(draw.choices(words, k=90))
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(12)]
    texts += [f"{texts[i]} {passage[draw.randint(0, 40):]} {texts[i + 1]}" for i in range(6)]
    return [*texts, texts[13], passage, passage + passage, "x" * 400, "x" * 300 + "y", "", None, " \n ", "one"]


def rows_of(texts):
    return [(i, t, 1, "s", 0.5) for i, t in enumerate(texts)]


def without_earlier(texts, width, split, join, within):
    """Brute force: looks every window up among all earlier ones."""
    seen, out = set(), {}
    for i, text in enumerate(texts):
        tokens = split((text or "").encode())
        gone, own = [False] * len(tokens), []
        for at in range(len(tokens) - width + 1):
            window = tuple(tokens[at: at + width])
            if window in seen:
                gone[at: at + width] = [True] * width
            elif within:
                seen.add(window)
            else:
                own.append(window)
        seen.update(own)
        out[i] = (join([t for t, g in zip(tokens, gone) if not g]), sum(gone))
    return out


@pytest.mark.parametrize("operator, split, join, within, widths", [
    (remove_repeated_bytes, list, bytes, True, (100, 20)),
    (remove_repeated_passages, bytes.split, b" ".join, False, (50, 5)),
])
def test_passages_go_as_in_brute_force(spark, operator, split, join, within, widths):
    texts = odd_texts()
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    for width in widths:
        found = operator(docs, width=width)
        assert found.columns[:3] == ["doc_id", "start", "anchor"]
        got = {r.doc_id: (bytes(r.kept), r.n_removed) for r in found.collect()}
        assert got == without_earlier(texts, width, split, join, within)


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages])
def test_passages_of_repeated_and_nameless_rows(spark, operator):
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed > 0) for r in operator(docs).collect())
    assert got == [(0, False), (1, False), (1, False), (2, True)]
    assert operator(docs.limit(0)).count() == 0


def test_fingerprints_are_majorities_of_shingle_hashes():
    words = "Ä The cat\u00a0sat ON the the the the mat".encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i: i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint("Ä The cat\u00a0sat ON the the the the mat".encode(), 3) % (1 << 64) == expected
    assert fingerprint(b"Two words", 3) % (1 << 64) == xxhash.xxh64_intdigest(b"two words", 42)
    assert fingerprint(None, 3) == fingerprint(b" \t", 3) == 0


def test_trie_join_finds_the_components_of_all_close_pairs():
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 2**64, 6, dtype=np.uint64)
    prints = np.unique([c ^ np.uint64(1 << int(a)) ^ np.uint64(1 << int(b))
                        for c in centres for a, b in draw.integers(0, 64, (60, 2))])
    labels = trie_links(np.zeros(len(prints)), prints, 3)
    close = np.bitwise_count(prints[:, None] ^ prints) <= 3
    reach = close
    for _ in range(8):
        reach = (reach.astype(float) @ reach.astype(float)) > 0
    assert ((labels[:, None] == labels) == reach).all()


def test_near_duplicate_groups(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base), (3, base.replace("word7 ", "other ")), (9, base), (1, "quite another text here"), (8, None),
            (7, ""), (None, base)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.component_id) for r in found.collect()) == [
        (0, 3), (1, 1), (3, 3), (5, 3), (7, 7), (8, 7), (9, 3)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vector_links_match_all_pairs(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(8, 16))
    vectors = [(c + 0.25 * draw.normal(size=16)).tolist() for c in centres for _ in range(12)]
    vectors += [vectors[0], (2 * np.array(vectors[1])).tolist()]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15]
    rows = [(i + 10, v, "x") for i, v in enumerate([*vectors, *odd])]
    found = {r.vec_id: r for r in linked_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, links string")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    assert [found[i + 10].n_links for i in range(len(vectors))] == (close.sum(1) - 1).tolist()
    reach = close
    for _ in range(8):
        reach = (reach.astype(float) @ reach.astype(float)) > 0
    assert [found[i + 10].component_id for i in range(len(vectors))] == (reach.argmax(1) + 10).tolist()
    assert all(r.n_links == 0 and r.kept for i, r in found.items() if i >= len(vectors) + 10)
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("pack", [best_fit_bins, completed_bins, fewest_bins])
def test_bins_hold_their_lengths_without_gaps(pack):
    lengths = np.r_[np.random.default_rng(2).integers(1, 101, 500), [100, 100, 1, 1]]
    bins = pack(lengths, 100)
    offsets = offsets_in(bins, lengths)
    for b in range(bins.max() + 1):
        inside = np.flatnonzero(bins == b)
        inside = inside[np.argsort(offsets[inside])]
        assert offsets[inside].tolist() == (np.cumsum(lengths[inside]) - lengths[inside]).tolist()
        assert 0 < lengths[inside].sum() <= 100
    assert bins.max() + 1 <= 1.03 * lengths.sum() / 100 + 1


def fewest_by_trying_all(lengths, capacity):
    """The smallest number of bins, by placing each length in every bin that has room and in a new one."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for at in {room: at for at, room in enumerate(rooms) if room >= lengths[i]}.values():
            place(i + 1, [*rooms[:at], rooms[at] - lengths[i], *rooms[at + 1:]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_no_packing_needs_fewer_bins():
    assert fewest_bins(np.array([27, 33, 28, 46, 44, 17]), 100).max() == 1
    draw = np.random.default_rng(4)
    for case in range(400):
        capacity = int(draw.integers(10, 60))
        lengths = draw.integers(1, capacity // (1 + (case % 3 > 0)) + 1, draw.integers(1, 11))
        bins = fewest_bins(lengths, capacity)
        assert np.bincount(bins, lengths).max() <= capacity
        assert bins.max() + 1 == fewest_by_trying_all(sorted(lengths.tolist(), reverse=True), capacity)


def test_a_used_up_length_leaves_room_for_shorter_ones():
    assert completed_bins(np.array([60, 20, 10, 10]), 100).max() == 0
