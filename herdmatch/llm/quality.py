"""Quality rules for whole hosts, so that a site of junk goes as one."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdmatch.sources.scratch import stored

SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MIN_WORDS, MAX_REPEATED, MAX_SYMBOLS, MAX_DUP_LINES = 50, 0.5, 0.2, 0.5
SYMBOLS = b"#*$%&|<>"


def repeated_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur twice or more."""
    if len(words) < 4:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = (ids[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ ids[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) ^ ids[2:]
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    twice = np.zeros(len(words), bool)
    for shift in range(3):
        twice[order[1:][same] + shift] = True
        twice[order[:-1][same] + shift] = True
    return int(twice.sum())


def measured(body: bytes | None) -> tuple[int, int, int, int, int, int]:
    """The ``SIGNALS`` of one text, and its number of lines with a word."""
    words = (body or b"").split()
    joined = b"".join(words)
    chars = len(joined.decode("utf-8", "replace"))
    lines = [line for line in (body or b"").split(b"\n") if line and not line.isspace()]
    return (len(words), chars, len(joined) - len(joined.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(lines))


def judge_hosts(docs: DataFrame, host: str = "source", text: str = "text", max_failing: float = 0.5) -> DataFrame:
    """``docs`` with its signals, ``base_failed``, ``host_failing`` and ``kept``, which replace columns so named.

    A document fails when it has under ``MIN_WORDS`` words or repeats itself (``base_failed``), or consists of
    symbols or repeated lines. Failures are counted by host, and each host's rate is shrunk towards the rate of
    all hosts by a beta prior fitted to them (method of moments), so small hosts need more evidence. Documents
    of hosts whose shrunk rate exceeds ``max_failing`` go; elsewhere only base failures go. A null host is a
    host of its own; a null text has no words and fails.
    """
    @F.pandas_udf(", ".join(f"{s} long" for s in [*SIGNALS, "n_lines"]))
    def signals(bodies: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measured(b) for b in bodies], columns=[*SIGNALS, "n_lines"])

    s = {c: F.col("_signals").getField(c) for c in [*SIGNALS, "n_lines"]}
    base = (s["n_words"] < MIN_WORDS) | (s["n_repeat_words"] > MAX_REPEATED * s["n_words"])
    failed = (base | (s["n_symbols"] > MAX_SYMBOLS * s["word_chars"])
              | (s["n_dup_lines"] > MAX_DUP_LINES * s["n_lines"]))
    scored = docs.withColumn("_signals", signals(F.col(text).cast("binary")))
    hosts = scored.groupBy(F.col(host).alias("_host")).agg(
        F.count("*").alias("_docs"), F.sum(failed.cast("long")).alias("_failed"))
    rate = F.col("_failed") / F.col("_docs")
    mean = F.sum("_failed") / F.sum("_docs")
    spread = F.sum(F.col("_docs") * rate * rate) / F.sum("_docs") - mean * mean
    # Beta prior with this mean and spread: mean * (1 - mean) / spread - 1 documents of evidence.
    prior = hosts.agg(F.struct(mean.alias("mean"), F.when(spread > 0, F.greatest(
        mean * (1 - mean) / spread - 1, F.lit(0.0))).otherwise(F.lit(1e9)).alias("weight"))).scalar()
    # As a table its size is known before the join, so a short list of hosts does not make the texts move.
    verdicts = stored(hosts.withColumn("_prior", prior).select("_host", (
        (F.col("_failed") + F.col("_prior.mean") * F.col("_prior.weight"))
        / (F.col("_docs") + F.col("_prior.weight"))).alias("_rate")))
    joined = scored.join(verdicts, F.col(host).eqNullSafe(F.col("_host")), "left")
    new = [*SIGNALS, "base_failed", "host_failing", "kept"]
    return joined.select(*[c for c in docs.columns if c not in new], *[s[c].alias(c) for c in SIGNALS],
                         base.alias("base_failed"), F.col("_rate").alias("host_failing"),
                         (~base & (F.col("_rate") <= max_failing)).alias("kept"))
