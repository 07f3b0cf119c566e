"""Shared lines, conversation prefixes and source differences against plain Python on small rows made here."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from herdmatch.llm.divergence import source_divergence
from herdmatch.llm.perfect_hash import PerfectHash, hashes
from herdmatch.llm.prefix_trie import prefix_trie
from herdmatch.llm.shared_lines import drop_shared_lines

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TO_LOWER = str.maketrans(UPPER, LOWER)
NO_ID = -2 ** 63


def without_shared_lines(rows, min_chars=20, min_docs=3):
    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate(TO_LOWER)

    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(doc)
    owner = {k: max(docs) for k, docs in holders.items() if len(docs) >= min_docs}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if owner.get(key(line), doc) == doc]
        yield doc, len(lines), len(lines) - len(kept), "\n".join(kept)


def test_shared_lines_stay_in_the_last_document(spark):
    draw = random.Random(5)
    pool = [f"line number {i} of this site's footer" for i in range(12)] + ["Ünïcode É line of some length", "short", "", "  "]
    common = "Subscribe to our newsletter today"
    rows = [(i, "\n".join([*draw.choices(pool, k=draw.randrange(9)), common, f"a line of document {i} alone"])) for i in range(90)]
    rows += [(200, None), (201, ""), (202, f"\t{common.upper()} \n\n{common}\n"), (203, "\n".join(pool * 300)), (204, "x\r\n" * 3)]
    docs = spark.createDataFrame([(*r, "own", 7) for r in rows], "doc_id long, text string, kept string, a long")
    found = drop_shared_lines(docs, batches=5)
    assert found.columns == ["doc_id", "text", "a", "n_lines", "n_dropped", "kept"]
    got = sorted((r.doc_id, r.n_lines, r.n_dropped, r.kept) for r in found.collect())
    assert got == sorted(without_shared_lines(rows))
    assert drop_shared_lines(docs.limit(0)).count() == 0


def test_rows_with_one_id_are_one_document(spark):
    line = "this line stands in several rows"
    rows = [(1, line), (1, line), (1, f"{line}\nmore"), (2, line), (None, line)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    two = drop_shared_lines(docs.where("doc_id IS NOT NULL"))
    assert two.agg({"n_dropped": "sum"}).first()[0] == 0
    kept = sorted((r.doc_id or 0, r.kept) for r in drop_shared_lines(docs).collect())
    assert kept == [(0, ""), (1, ""), (1, ""), (1, "more"), (2, line)]


def trie_of(conversations):
    members, children, totals = defaultdict(list), defaultdict(list), {}
    for conv, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv, len(turns)))
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        saved = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        totals[node] = (sum(totals[n][0] for n in below) or 1, saved + sum(totals[n][1] for n in below))
        ends = ",".join(str(c) for c, n in sorted(members[node]) if n == len(node))
        yield (min(members[node])[0], len(node), min(members[node[:-1]])[0] if node else None, len(members[node]), len(below),
               *totals[node], hashlib.sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("width", [2, 8])
def test_every_shared_opening_is_a_node(spark, width):
    draw = random.Random(1)
    # Made-up turns; some conversations are copies, one has no turns, and some share more turns than a block has.
    chats = [(i, [(draw.choice("ua"), draw.choice(["", "é", "yes"])) for _ in range(draw.randrange(6))]) for i in range(150)]
    chats += [(1000 + i, [("u", str(t)) for t in range(12 + i // 3)]) for i in range(7)]
    chats += [(2000, [("x", str(t)) for t in range(40)]), (3000, []), (NO_ID, [("u", "")]), (70_000, [("u", "")])]
    rows = [(None if c == NO_ID else c, [(None if r == "" else r, None if t == "" else t) for r, t in turns]) for c, turns in chats]
    made = spark.createDataFrame(rows, "conv_id long, turns array<struct<role string, text string>>")
    assert sorted(map(tuple, prefix_trie(made, width).collect()), key=str) == sorted(trie_of(chats), key=str)


def test_no_conversations_give_no_nodes(spark):
    empty = spark.createDataFrame([], "conv_id long, turns array<struct<role string, text string>>")
    assert prefix_trie(empty).count() == 0


def test_perfect_hash_fills_every_slot_and_knows_strangers():
    keys = [f"key{i}".encode() for i in range(5000)]
    found = PerfectHash(keys)
    assert len(found) == 5000 and sorted(found.find(keys, *hashes(keys))) == list(range(5000))
    strangers = [f"other{i}".encode() for i in range(5000)]
    assert (found.find(strangers, *hashes(strangers)) == -1).all()


def differences(rows, min_docs, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = [w.translate(TO_LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    for lang, found in docs.items():
        terms = [t for t, n in found.items() if n >= min_docs]
        own = {s: c for (g, s), c in counts.items() if g == lang}

        def shares(count):
            total = sum(count[t] for t in terms)
            return {t: 1 + 10 ** 9 * (count[t] + 5) // (total + 5 * len(terms)) for t in terms}

        usual, p = shares(sum(own.values(), Counter())), {s: shares(c) for s, c in own.items()}
        for s in own:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in terms), o.encode()) for o in own if o != s]
            best = [(usual[t] - p[s][t], t.encode()) for t in terms if own[s][t] and p[s][t] > usual[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(best)[:top])):
                yield from ((lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(items, 1))


@pytest.mark.parametrize("sizes", [{}, {"shard_terms": 10, "broadcast_terms": 25}])
def test_sources_differ_in_their_words(spark, sizes):
    draw = random.Random(3)
    words = [f"{a}{b}" for a in "aBcÉ" for b in "xyzß "] + ["it's", "42", "e_mail"]
    rows = [(draw.choice(["en", "de"]), draw.choice(["s1", "s2", "s3"]), " ".join(draw.choices(words[:draw.randrange(3, 23)], k=30)))
            for _ in range(150)]
    rows += [("en", "silent", None), ("en", None, "ax " * 5000), (None, "s1", "ax"), (None, None, ""), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    found = source_divergence(docs, min_docs=20, top=5, **sizes)
    assert sorted(map(tuple, found.collect())) == sorted(differences(rows, 20, 5))
    assert source_divergence(docs.limit(0)).count() == 0
