"""Licence notices in texts, by Dice coefficient over word bigrams."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GNU = {"GPL": ("General", ["1", "2", "3"]), "LGPL": ("Lesser General", ["2.1", "3"]),
        "LGPL-": ("Library General", ["2"]), "AGPL": ("Affero General", ["3"])}
_CREATIVE_COMMONS = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"],
    "BY-NC": ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-Non-Commercial-Share Alike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs",
                 "Attribution-Non-Commercial-No Derivative Works"],
}


def _named(*names: str) -> list[str]:
    """Short notices that only name a licence."""
    wordings = ("under the {} License", "under {} License", "under a {} License", "under an {} License",
                "terms of the {} License", "licensed under {}", "released under {}", "distributed under {}",
                "License-Identifier: {}")
    return [w.format(name) for name in names for w in wordings]


def _templates() -> dict[str, list[str]]:
    """Notices as their licences word them, and the short forms in common use."""
    found = {
        "MIT": [
            *_named("MIT", "Expat"),
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions: The above copyright notice and this permission notice shall be included in all "
            "copies or substantial portions of the Software.",
        ],
        "BSD": [
            *_named("BSD", "BSD 2-Clause", "BSD 3-Clause", "2-Clause BSD", "3-Clause BSD", "New BSD", "Modified BSD",
                    "Simplified BSD", "Revised BSD"),
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:",
        ],
        "ISC": [
            *_named("ISC"),
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ],
        "0BSD": [
            *_named("0BSD", "Zero-Clause BSD"),
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted.",
        ],
        "Unlicense": [
            *_named("Unlicense"), "under the Unlicense",
            "This is free and unencumbered software released into the public domain.",
        ],
        "CC0-1.0": [
            *_named("CC0"), "under the CC0", "CC0 1.0 Universal", "Creative Commons Zero",
            "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
            "to this work.",
            "The person who associated a work with this deed has dedicated the work to the public domain by waiving all "
            "of his or her rights to the work worldwide under copyright law",
        ],
        "Apache": _named("Apache", "Apache Software"),
        "MPL": [*_named("Mozilla Public", "MPL"), "under the MPL"],
    }
    for name, title, host in (("Apache-2.0", "Apache", "www.apache.org/licenses/LICENSE-2.0"),
                              ("ECL-2.0", "Educational Community", "www.osedu.org/licenses/ECL-2.0")):
        found[name] = [
            *_named(f"{title} 2.0"), f"{title} License, Version 2.0", f"{title} License 2.0", f"{title} License v2.0",
            f"Licensed under the {title} License, Version 2.0 (the \"License\"); you may not use this file except in "
            f"compliance with the License. You may obtain a copy of the License at http://{host}"]
    for version in ("1.1", "2.0"):
        found[f"MPL-{version}"] = [
            f"Mozilla Public License, v. {version}", f"Mozilla Public License Version {version}",
            f"Mozilla Public License {version}", f"Mozilla Public License v{version}", f"MPL {version}"]
    found["MPL-2.0"].append(
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.")
    for key, (title, versions) in _GNU.items():
        short, full = key.strip("-"), f"GNU {title} Public License"
        found.setdefault(short, []).extend([
            f"under the {full}", f"terms of the {full}", f"under the {short}", f"the GNU {short}", *_named(short)])
        for v in versions:
            found[f"{short}-{v if '.' in v else v + '.0'}"] = [
                f"This program is free software: you can redistribute it and/or modify it under the terms of the {full} "
                f"as published by the Free Software Foundation, either version {v} of the License, or (at your option) "
                "any later version.",
                f"This program is free software; you can redistribute it and/or modify it under the terms of the {full} "
                f"version {v} as published by the Free Software Foundation.",
                f"{full} version {v}", f"{full} v{v}", f"{full} {v}", f"version {v} of the {full}",
                f"{short} version {v}", f"{short} v{v}", f"{short} {v}", f"under {short}v{v}", f"the {short}v{v}"]
    for short, titles in _CREATIVE_COMMONS.items():
        found[f"CC-{short}"] = [f"Creative Commons {title} License" for title in titles] + _named(f"CC {short}")
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            found[f"CC-{short}-{v}"] = [
                f"CC {short} {v}", *[f"Creative Commons {title} {x}{v}" for title in titles for x in ("", "License ")]]
    return found


TEMPLATES = _templates()
# Notices of fewer bigrams say little but the licence's name.
SHORT = 10
_WORD = re.compile(r"[^\W_]+")


def bigrams(text: str) -> list[tuple[str, str]]:
    """Pairs of neighbouring words, without case and punctuation."""
    words = _WORD.findall(text.lower())
    return list(zip(words, words[1:]))


def _parts(text: str) -> set[tuple[int, int]]:
    """Where the bigrams of each line, of each block between blank lines and of the whole text begin and end."""
    parts, block, at = set(), 0, 0
    for line in text.lower().split("\n"):
        words = len(_WORD.findall(line))
        parts.add((at, at + words - 1))
        if not line.strip():
            parts.add((block, at - 1))
            block = at
        at += words
    return parts | {(block, at - 1), (0, at - 1)}


class Notices:
    """Looks for the notices of ``templates`` whose coefficient is at least ``least``."""

    def __init__(self, templates: dict[str, list[str]], least: float):
        self.least = least
        # Licence, bigrams in a row, the different ones among them, and the words that tell it from other licences:
        # the numbers, and in short notices all.
        self.templates = [(name, len(b), set(b), {w for pair in b for w in pair if len(b) < SHORT or w.isdigit()})
                          for name, texts in templates.items() for b in map(bigrams, texts)]
        # What is compared has all shared bigrams itself, so fewer than these cannot reach the coefficient.
        self.fewest = [len(t) * least / (2 - least) for _, _, t, _ in self.templates]
        self.bearers = defaultdict(list)
        for i, (_, _, template, _) in enumerate(self.templates):
            for pair in template:
                self.bearers[pair].append(i)

    def found(self, text: str) -> list[tuple[str, float]]:
        """Best coefficient per licence among the text's parts and all windows as long as a template.

        Where several licences fit the same words, the one that shares most with them counts, and one with a version
        before one without.
        """
        pairs = bigrams(text)
        known = [i for i, pair in enumerate(pairs) if pair in self.bearers]
        counts = Counter(t for pair in {pairs[i] for i in known} for t in self.bearers[pair])
        likely = [t for t, n in counts.items() if n >= self.fewest[t]]
        parts = _parts(text) if likely else set()
        matches = []
        for name, length, template, telling, fewest in [(*self.templates[t], self.fewest[t]) for t in likely]:
            places = [i for i in known if pairs[i] in template]
            # A window that begins with another bigram shares no more than the next one that begins with these.
            starts = {max(min(i, len(pairs) - length), 0) for i in places}
            for begin, end in parts | {(i, i + length) for i in starts}:
                within = places[bisect_left(places, begin):bisect_left(places, end)]
                if len(within) < fewest:
                    continue
                part = set(pairs[begin:end])
                shared = part & template
                score = 2 * len(shared) / (len(part) + len(template))
                if score >= self.least and telling <= {w for pair in shared for w in pair}:
                    versioned = any(w[-1].isdigit() for w in telling)
                    matches.append((not versioned, -len(shared), -score, name, within))
        best: dict[str, float] = {}
        owner: dict[int, str] = {}
        for *_, score, name, within in sorted(matches):
            words = {i + n for i in within for n in (0, 1)}
            others = [owner[i] for i in words if owner.get(i, name) != name]
            if 2 * len(others) <= len(words) and not any(o.startswith(f"{name}-") for o in others):
                best[name] = max(-score, best.get(name, 0))
                for i in words:
                    owner.setdefault(i, name)
        return sorted(best.items(), key=lambda x: (-x[1], x[0]))


def license_notices(docs: DataFrame, text: str = "text", least: float = 0.8,
                    templates: dict[str, list[str]] | None = None) -> DataFrame:
    """``docs`` with ``license`` (best match or null), ``license_score`` and ``licenses`` (all, best first).

    These replace columns of the same names. Each template is compared with every line, every block, the whole
    text and every run of as many words as it has itself, so a notice may stand among other words. Of licences that
    fit the same words only the best is named. Templates of fewer than ``SHORT`` bigrams must occur with all their
    words, longer ones with their numbers. Null and empty texts have no licence.
    """
    notices = Notices(templates or TEMPLATES, least)

    @F.pandas_udf("array<struct<license:string,score:double>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([notices.found(t or "") for t in texts])

    best = F.get("licenses", F.lit(0))
    return (docs.withColumn("licenses", scan(F.col(text)))
            .withColumn("license", best.getField("license")).withColumn("license_score", best.getField("score")))
