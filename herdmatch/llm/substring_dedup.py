"""Removal of word passages that stand in an earlier document, by relative Lempel-Ziv factors.

The corpus itself is the reference: its blocks are index partitions that hold every document's runs of
windows by content. Each document is factored against all of them: consecutive runs found whole in earlier
documents make long factors, and at factor boundaries, where a run matches only in part, its windows are
looked up one by one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdmatch.llm.covered import covered
from herdmatch.llm.repeats import Tokens, with_repeated_runs

WIDTH = 50


def _words(body: bytes) -> np.ndarray:
    """One hash per word; bytes.split() parts at exactly space and tab to carriage return."""
    words = body.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _same(tokens: np.ndarray) -> np.ndarray:
    return tokens


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             width: int = WIDTH) -> DataFrame:
    """Cuts every word covered by ``width`` consecutive words that also stand in a document with a smaller id.

    Passages are judged on the texts as given. Returns the columns of ``docs`` without ``text``, and ``kept``
    (binary, the words left joined by one space), ``n_words`` and ``n_removed``, which replace columns of
    these names. A null text has no words. Rows without an id lose nothing; rows that share an id are one
    document.
    """
    @F.pandas_udf("kept binary, n_words long, n_removed long")
    def cut(bodies: pd.Series, runs: pd.Series) -> pd.DataFrame:
        out = []
        for body, found in zip(bodies, runs):
            words = body.split()
            gone = covered(found, len(words), width)
            out.append((b" ".join([w for w, g in zip(words, gone.tolist()) if not g]), len(words), int(gone.sum())))
        return pd.DataFrame(out, columns=["kept", "n_words", "n_removed"])

    how = Tokens(_words, _same, width, gram=8 if width >= 16 else 2, cuts=(1,), within=False)
    found = with_repeated_runs(docs, doc_id, text, how).withColumn("_cut", cut("_body", "_runs"))
    new = ["kept", "n_words", "n_removed"]
    rest = [F.col("_row").getField(c).alias(c) for c in docs.columns if c not in (text, *new)]
    return found.select(*rest, *[F.col("_cut").getField(c).alias(c) for c in new])
