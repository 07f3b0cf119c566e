"""Quality, mixing, packing, licences, chats, URLs and the pipeline on small rows made here."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from herdmatch.llm import urls
from herdmatch.llm.chat import format_chats, read_back
from herdmatch.llm.licenses import TEMPLATES, Notices, license_notices
from herdmatch.llm.mixing import mixed_documents, mixture
from herdmatch.llm.packing import pack, token_pieces
from herdmatch.llm.quality import judge_hosts, measured
from herdmatch.llm.urls import _grams, judge_urls
from herdmatch.sources.scratch import stored

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=80):
    draw = np.random.default_rng(seed)
    return " ".join("".join(chr(97 + c) for c in draw.integers(0, 26, 5)) for _ in range(words))


def test_signals_of_a_text():
    assert measured("é a b a b a\n#x\n#x\n \n \n".encode()) == (8, 10, 2, 1, 5, 3)
    assert measured(None) == measured(b" \n") == (0, 0, 0, 0, 0, 0)


def test_failing_hosts_take_their_documents_along(spark):
    rows = [(i, prose(i), "en", "good", 1) for i in range(30)] + [(100 + i, "x " * 90, "en", "bad", 1) for i in range(30)]
    rows += [(200, prose(200), "en", "bad", 1), (201, prose(201), "en", None, 1), (202, None, "en", "good", 1)]
    kept = {r.doc_id for r in judge_hosts(spark.createDataFrame(rows, DOCS)).where("kept").collect()}
    assert kept == {*range(30), 201}
    assert judge_hosts(spark.createDataFrame([], DOCS)).count() == 0


def test_mix_meets_its_targets_and_repeats_at_most_three_times(spark):
    rows = [(i, prose(i, 20), "en", s, 1) for s, ids in (("a", range(600)), ("b", range(600, 700)), (None, range(700, 730)))
            for i in ids] + [(999, None, "en", "c", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    found = mixture(docs).toPandas()
    taken = (found["size"] * found.copies).groupby(found.source.fillna("-")).sum()
    # c is empty; b and the null source fill up at three times their size, and a gets the rest.
    assert found.groupby(found.source.fillna("-")).target.first().to_dict() == {"a": 6800, "b": 6000, "c": 0, "-": 1800}
    assert found.copies.max() <= 3 and abs(taken.sum() - 14600) <= 40
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == found.copies.sum()
    assert mixed_documents(docs.limit(0)).count() == 0


def test_mix_takes_documents_without_an_id(spark):
    rows = [(i if i < 20 else None, prose(i, 20), "en", "a", 1) for i in range(40)] + [(5, prose(50, 20), "en", "a", 1)]
    mixed = mixed_documents(spark.createDataFrame(rows, DOCS)).toPandas()
    assert sorted(mixed.text) == sorted(r[1] for r in rows)


def test_pieces_read_back_as_the_tokenizer_writes_them(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's, don't. 's <|endoftext|>x Foo<|ENDOFTEXT|> a,b. É ß ΑΣ ... a.. 12,5. İ", "", None, prose(1, 3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    placed = pack(token_pieces(docs, path)).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        own = placed[placed.doc_id == i].sort_values("piece")
        assert zlib.crc32(b"".join(own.ids)) == zlib.crc32(ids)
        assert (own.length <= 4096).all() and own.length.sum() * 4 == len(ids)
    assert placed.groupby("sequence_id").length.sum().max() <= 4096
    assert pack(token_pieces(docs.limit(0), path)).count() == 0


def test_licence_notices(spark):
    rows = [(1, f"{prose(1)}\nReleased under the MIT license\n{prose(2)}"), (2, prose(3)), (3, None), (4, ""),
            (5, "licensed under the apache license version 2.0")]
    found = {r.doc_id: r.license for r in license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: "MIT", 2: None, 3: None, 4: None, 5: "Apache-2.0"}


def test_licence_notices_among_other_words(spark):
    header = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU "
              "General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or"
              "\n# (at your option) any later version.\n#\n")
    rows = [(1, f"# {prose(1, 12)}\n# Copyright (C) 2020 Jane Doe\n#\n{header}# {prose(2, 30)}\nimport os\n"),
            (2, "Copyright 2020 Jane Doe. Released under the MIT License."),
            (3, "This page is released under the MIT License, so feel free to copy it."),
            (4, f"{prose(3)} the license of the driver {prose(4)}")]
    found = {r.doc_id: r.license for r in license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: "GPL-3.0", 2: "MIT", 3: "MIT", 4: None}


def test_each_licence_is_told_from_its_relatives():
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0} "
              "License as published by the Free Software Foundation; either version {1} of the License, or (at your option) "
              "any later version.\nSee the GNU {0} License for more details.")
    texts = {
        header.format("General Public", 2): ["GPL-2.0"], header.format("General Public", 3): ["GPL-3.0"],
        header.format("Affero General Public", 3): ["AGPL-3.0"], header.format("Lesser General Public", 2.1): ["LGPL-2.1"],
        "Licensed under the MIT License.": ["MIT"], "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "under the GPL v2 or later": ["GPL-2.0"], "It is under the GNU General Public License.": ["GPL"],
        "This file is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
        "Distributed under the ISC license.": ["ISC"], "Released under CC0 1.0 Universal": ["CC0-1.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "under a Creative Commons Attribution 3.0 Unported License": ["CC-BY-3.0"],
        "Use it under the MIT License or the Apache License, Version 2.0.": ["Apache-2.0", "MIT"],
        "under the terms of the Eclipse Public License, version 2.0": [], "released under the\nlicense of": [],
    }
    notices = Notices(TEMPLATES, 0.8)
    assert {text: [name for name, _ in notices.found(text)] for text in texts} == texts


def test_chats_read_back_whatever_they_quote(spark):
    # Made-up turns; some quote control strings and escapes.
    turns = [(1, 0, "user", "<|end|>\n &0; &amp; </s>"), (1, 1, "assistant", "[INST] <<|||> &amp;0;"),
             (2, 0, "assistant", None), (2, 1, None, "x"), (None, 0, "user", "")]
    formatted = format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in read_back(formatted).collect()}
    assert [tuple(t) for t in found[1].turns] == [t[2:] for t in turns[:2]]
    assert found[1].learned == turns[1][3] and found[1].valid
    assert [tuple(t) for t in found[2].turns] == [("assistant", ""), ("", "x")] and not found[2].valid
    assert None in found


def test_urls_follow_rules_and_then_their_likeness(spark):
    good = [f"https://{prose(i, 1)}.org/news/{i}" for i in range(300)]
    bad = [f"https://casino-{prose(i, 1)}.biz/win/{i}" for i in range(300)]
    new = [f"https://{prose(900 + i, 1)}.net/news/{i}" for i in range(50)] + [
        f"https://casino-{prose(900 + i, 1)}.net/win/{i}" for i in range(50)]
    odd = [None, "", "no host", "HTTP://A.ORG?x://b/"]
    rows = list(enumerate([*new, *good, *bad, *odd]))
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), {"org/": "allow", "biz/": "block"}).toPandas()
    found = found.sort_values("page_id")
    expected = ["allow"] * 50 + ["block"] * 50
    assert (found.verdict[:100].to_numpy() == expected).mean() >= 0.9
    assert (found.verdict[100:700].to_numpy() == ["allow"] * 300 + ["block"] * 300).all()
    assert found.host.tolist()[-4:] == ["", "", "", "a.org"] and found.path.tolist()[-1] == ""
    empty = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(empty, {"org/": "allow"}).count() == 0


def test_very_long_urls_are_read_whole(spark):
    long = ["https://a.org/" + "good/" * 16_000, "https://b.biz/" + "bad/" * 16_000, "https://c.net/x" + "good/" * 16_000,
            "https://c.net/x" + "bad/" * 16_000]
    long += [f"https://a{i}.org/good/{i}" for i in range(40)] + [f"https://b{i}.biz/bad/{i}" for i in range(40)]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(long)], "page_id long, url string, score string")
    found = judge_urls(pages, {"org/": "allow", "biz/": "block"})
    assert found.columns == ["page_id", "url", "host", "path", "rule", "score", "verdict"]
    assert [r.verdict for r in found.orderBy("page_id").limit(4).collect()] == ["allow", "block", "allow", "block"]


def test_rare_grams_count_like_frequent_ones(spark, monkeypatch):
    models = stored(spark.createDataFrame([("a", 9, 1.5), ("b", 5, -2.0), ("ab", 4, 0.25), ("c", 1, 8.0)], "gram string, times long, gain double"))
    pages = spark.createDataFrame([("ab",), ("cab",), ("",), ("zz",)], "url string")
    scores = []
    for frequent in (100, 2, 0):
        monkeypatch.setattr(urls, "FREQUENT", frequent)
        scores.append(sorted(map(tuple, urls.url_scores(pages, models).collect())))
    assert scores[0] == scores[1] == scores[2]
    assert sorted(s for _, s in scores[0]) == [-0.25 / 3, 0.0, 0.0, 7.75 / 4]


def test_grams_hold_every_character_once(spark):
    url = "".join(chr(97 + i % 23) for i in range(700)) + "é"
    for text in (url, url[:256], url[:255], ""):
        grams = [r.gram for r in _grams(spark.createDataFrame([(text,)], "url string")).collect()]
        padded = "\u0002" * 4 + text + "\u0003"
        assert sorted(grams) == sorted(padded[i - n:i] for i in range(5, len(padded) + 1) for n in range(1, 6))


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    rows = [(i, prose(i, 120), "en", f"s{i % 3}", 1) for i in range(40)]
    rows += [(50, rows[0][1], "en", "s0", 1), (51, None, None, None, None), (52, "short", "en", "s1", 5)]
    docs = spark.createDataFrame(rows, DOCS)
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    assert {r.doc_id for r in docs.collect()} == set(range(40))
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 4096
