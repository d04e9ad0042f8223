"""Licence notices in texts, found by their rarest words and the places these take in each notice.

A notice has a key phrase that every copy must hold. Of the phrase's words, those that the fewest
texts of the corpus hold are looked up: only texts that have them are looked at any further. Each
place of such a word says where the phrase would start; the starts on which all looked-up words agree
are kept where the whole phrase stands. How much of the notice stands around it gives a score.

All of it is column expressions over one row, so a text costs what it holds and nothing is shuffled
but the counts of the notices' words.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_PLACES = "array<struct<label:string,start:int,share:double>>"


@dataclass(frozen=True)
class Notice:
    label: str
    text: str
    phrase: str


# Licence notices and grants in the words of the licences, each with the phrase that it must hold.
NOTICES = (
    Notice("cc-by", "cc by", "cc by"),
    Notice("gpl", "general public license", "general public license"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
    Notice("agpl", "gnu affero general public license", "affero general public license"),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("artistic", "licensed under the artistic license", "artistic license"),
    Notice("boost", "distributed under the boost software license version 1 0", "boost software license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
           "redistribution and use in source and binary forms"),
    Notice("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Notice("cc-by-nd", "licensed under cc by nd", "cc by nd"),
    Notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Notice("cc0", "cc0 1 0 universal", "cc0"),
    Notice("epl", "made available under the terms of the eclipse public license", "eclipse public license"),
    Notice("gpl-2", "gnu general public license version 2", "general public license version 2"),
    Notice("gpl-3", "this work is licensed under the gnu general public license version 3", "general public license version 3"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
           "permission to use copy modify and or distribute this software"),
    Notice("lgpl", "gnu lesser general public license", "lesser general public license"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
           "permission is hereby granted free of charge"),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("public-domain", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)


def words(text: Column) -> Column:
    """The words of a text in order: runs of letters, digits and characters beyond ASCII, A-Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def _rarity(docs: DataFrame, notices: tuple[Notice, ...]) -> dict[str, int]:
    """How many texts hold each word of the key phrases; the table has no more rows than these words."""
    vocabulary = sorted({w for n in notices for w in n.phrase.split()})
    held = F.array_intersect(words(F.col("text")), F.array(*map(F.lit, vocabulary)))
    counts = docs.select(F.explode(held).alias("word")).groupBy("word").count().toArrow().to_pylist()
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in counts}


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, lookups: int = 2) -> DataFrame:
    """Add ``n_words`` and ``places`` to documents: label, first word and share of each notice found.

    A place is where all words of a notice's key phrase stand one after the other, whatever stands
    between the words; ``start`` counts words from 0. ``share`` is the part of the notice's words that
    stand where they should around the phrase. ``lookups`` of the phrase's rarest words are looked up.
    Overlapping places all count. A null text has no words; columns of the same names are replaced, and
    equal rows each keep theirs.
    """
    held_by = _rarity(docs, notices)
    index, keys, rarest = [], set(), set()
    for n in notices:
        text, phrase = n.text.split(), n.phrase.split()
        offset = next(i for i in range(len(text)) if text[i:i + len(phrase)] == phrase)
        rare = sorted(set(phrase), key=lambda w: (held_by[w], w))[:lookups]
        keys |= set(rare)
        rarest.add(rare[0])
        index.append(F.struct(F.lit(n.label).alias("label"), _strings(text).alias("text"), _strings(phrase).alias("phrase"), F.lit(offset).alias("offset"),
                              F.array(*[F.struct(F.lit(w).alias("word"), F.lit(phrase.index(w)).alias("position")) for w in rare]).alias("rare")))
    own = F.col("_words")

    hits = F.filter(F.transform(own, lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda h: h["word"].isin(sorted(keys)))
    starts = lambda rare: F.transform(F.filter("_hits", lambda h: h["word"] == rare["word"]), lambda h: h["at"] - rare["position"])
    agreed = lambda n: F.aggregate(F.slice(n["rare"], 2, lookups), starts(n["rare"][0]), lambda so_far, rare: F.array_intersect(so_far, starts(rare)))
    stands = lambda n, start: (start >= 0) & (F.slice(own, F.greatest(start, F.lit(0)) + 1, F.size(n["phrase"])) == n["phrase"])
    share = lambda n, start: F.aggregate(F.transform(n["text"], lambda w, i: (F.get(own, start - n["offset"] + i) == w)), F.lit(0.0),
                                         lambda total, same: total + F.when(same, 1.0).otherwise(0.0)) / F.size(n["text"])
    places = F.flatten(F.transform(F.array(*index), lambda n: F.transform(
        F.filter(agreed(n), lambda start: stands(n, start)),
        lambda start: F.struct(n["label"].alias("label"), start.alias("start"), share(n, start).alias("share")))))
    kept = [c for c in docs.columns if c not in ("n_words", "places")]
    return (docs.select(*kept, words(F.col("text")).alias("_words"))
            .select(*kept, "_words", F.when(F.exists("_words", lambda w: w.isin(sorted(rarest))), hits).alias("_hits"))
            .select(*kept, F.size("_words").cast("long").alias("n_words"),
                    F.when(F.col("_hits").isNull(), F.array().cast(_PLACES)).otherwise(places.cast(_PLACES)).alias("places")))
