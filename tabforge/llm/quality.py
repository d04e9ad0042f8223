"""Text quality scores from hashed word n-grams.

Words and runs of symbols are tokens of their own. A word that repeats the one before it, and a word
in capitals, also leave a mark as a token, so that stuttering and shouting are seen in words that
were never learnt. Features count by their share of the text: one odd line does not sink a long page.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from tabforge.llm import ftrl
from tabforge.llm.hashing import LOWER, SPACE, span_hash, split_runs, window_hash

SETTINGS = ftrl.Settings(bits=18, presence=False)
THRESHOLD = 0.3
_KIND = np.full(256, 2, np.uint8)
_KIND[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("0"), ord("9") + 1), *range(0x80, 0x100)]] = 1
_KIND[SPACE] = 0
_CAPITAL = np.zeros(256, np.int32)
_CAPITAL[ord("A"):ord("Z") + 1] = 1
_SMALL = np.zeros(256, np.int32)
_SMALL[ord("a"):ord("z") + 1] = 1
_REPEATED, _SHOUTED = np.uint64(11), np.uint64(13)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token and token-pair hashes, plus marks for repeated and capitalised words."""
    doc, start, end = split_runs(_KIND[data], offsets)
    token = span_hash(LOWER[data], start, end)
    capitals, small = (np.r_[0, np.cumsum(table[data])] for table in (_CAPITAL, _SMALL))
    shouted = (capitals[end] - capitals[start] >= 2) & (small[end] == small[start])
    same = doc[1:] == doc[:-1]
    repeated = same & (token[1:] == token[:-1])
    pairs = window_hash([token[:-1][same], token[1:][same]])
    return (np.concatenate([doc, doc[1:][same], doc[1:][repeated], doc[shouted]]),
            np.concatenate([token, pairs, np.full(repeated.sum(), _REPEATED), np.full(shouted.sum(), _SHOUTED)]))


def fit(docs: DataFrame, labels: DataFrame, settings: ftrl.Settings = SETTINGS) -> np.ndarray:
    """Weights learnt from ``labels`` (doc_id, quality) for texts of ``docs``."""
    return ftrl.fit(docs, labels.select("doc_id", F.col("quality").alias("label")), features, settings)


def score(docs: DataFrame, weights: np.ndarray, settings: ftrl.Settings = SETTINGS) -> DataFrame:
    """``docs`` with ``score``, the probability that the text is of good quality.

    Null and empty texts get the intercept's probability. Rows are scored one by one: repeated rows
    get equal scores, and other columns pass through, except an existing ``score``.
    """
    return ftrl.score(docs, weights, features, settings)
