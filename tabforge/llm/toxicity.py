"""Toxicity scores from hashed word n-grams and skip-grams.

Abuse is a matter of a few words, however long the text around them is, so a feature counts once
per text. The features are words, their first letters (insults are inflected), neighbouring pairs
and pairs with one word between. The L1 penalty leaves weights for few of them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from tabforge.llm import ftrl
from tabforge.llm.hashing import LOWER, span_hash, split_runs, window_hash

SETTINGS = ftrl.Settings(bits=20, presence=True, alpha=1.0, l1=5.0)
THRESHOLD = 0.7
STEM_BYTES = 5
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("0"), ord("9") + 1), *range(0x80, 0x100)]] = True


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word, stem, pair and skip-pair hashes; punctuation and case make no difference."""
    data = LOWER[data]
    doc, start, end = split_runs(_LETTER[data].view(np.uint8), offsets)
    word = span_hash(data, start, end)
    stem = span_hash(data, start, np.minimum(end, start + STEM_BYTES)) ^ np.uint64(0x5)
    docs, hashes = [doc, doc], [word, stem]
    for gap in (1, 2):
        same = doc[gap:] == doc[:-gap]
        docs.append(doc[gap:][same])
        hashes.append(window_hash([word[:-gap][same], word[gap:][same]]) ^ np.uint64(gap))
    return np.concatenate(docs), np.concatenate(hashes)


def fit(docs: DataFrame, labels: DataFrame, settings: ftrl.Settings = SETTINGS) -> np.ndarray:
    """Weights learnt from ``labels`` (doc_id, toxic) for texts of ``docs``."""
    return ftrl.fit(docs, labels.select("doc_id", F.col("toxic").alias("label")), features, settings)


def score(docs: DataFrame, weights: np.ndarray, settings: ftrl.Settings = SETTINGS) -> DataFrame:
    """``docs`` with ``score``, the probability that the text is toxic.

    Null and empty texts get the intercept's probability. Rows are scored one by one: repeated rows
    get equal scores, and other columns pass through, except an existing ``score``.
    """
    return ftrl.score(docs, weights, features, settings)
