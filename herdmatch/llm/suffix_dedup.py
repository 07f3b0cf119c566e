"""Removal of byte strings that stand earlier in the corpus, by a sparse suffix array.

The suffixes that start at anchors are range-partitioned by sampled splitters on their leading bytes,
sorted in each partition and compared with their neighbours and across partition boundaries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdmatch.llm.covered import covered
from herdmatch.llm.repeats import Tokens, with_repeated_runs

WIDTH = 100
_SPREAD = np.random.default_rng(11).integers(0, 2**64, 256, dtype=np.uint64)


def _bytes(body: bytes) -> np.ndarray:
    return np.frombuffer(body, np.uint8)


def _spread(tokens: np.ndarray) -> np.ndarray:
    return _SPREAD[tokens]


def remove_repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          width: int = WIDTH) -> DataFrame:
    """Cuts every byte covered by a ``width``-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or further left in the same one. Strings are judged on
    the texts as given. Returns the columns of ``docs`` without ``text``, and ``kept`` (binary), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal removed runs), which replace columns of these names.
    A null text counts as empty. Rows without an id stay whole; rows that share an id are one document.
    """
    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(bodies: pd.Series, runs: pd.Series) -> pd.DataFrame:
        out = []
        for body, found in zip(bodies, runs):
            if found is None:
                out.append((body, len(body), 0, 0))
                continue
            gone = covered(found, len(body), width)
            spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])) if len(gone) else 0
            out.append((_bytes(body)[~gone].tobytes(), len(body), int(gone.sum()), spans))
        return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    how = Tokens(_bytes, _spread, width, gram=32 if width >= 64 else 4, cuts=(8, 1) if width >= 64 else (1,),
                 within=True)
    found = with_repeated_runs(docs, doc_id, text, how).withColumn("_cut", cut("_body", "_runs"))
    new = ["kept", "n_bytes", "n_removed", "n_spans"]
    rest = [F.col("_row").getField(c).alias(c) for c in docs.columns if c not in (text, *new)]
    return found.select(*rest, *[F.col("_cut").getField(c).alias(c) for c in new])
