"""Ranked search, licence notices and Merkle manifests against plain Python versions, on made-up rows."""

import hashlib
import math
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforge.llm import impact_search, licences, merkle, queries

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ODD = [None, "", "  \n\t ", "one", "Kelvin K-unit", "naïve Σίσυφος ΟΔΟΣ 東京 \U0001f600", "x" * 5000, "!?", "same text", "same text"]
LETTERS = [a + b for a in "bdfklmnprst" for b in ("a", "e", "io")]


def prose(seed: int, n: int) -> str:
    """Words of which some are far more common than others."""
    rng = random.Random(seed)
    return " ".join(LETTERS[int(len(LETTERS) * rng.random() ** 3)].title() for _ in range(n))


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def plain_search(docs, items, k):
    term = re.compile(r"[0-9a-z\u0080-\U0010ffff]+")
    bags = [(i, Counter(term.findall((t or "").translate(LOWER)))) for i, t in docs]
    bags = [(i, c, sum(c.values())) for i, c in bags if c]
    count, total, df = len(bags), sum(n for *_, n in bags), Counter(t for _, c, _ in bags for t in c)
    for item, text in items:
        asked = Counter(term.findall((text or "").translate(LOWER)))
        scores = [(sum(r * math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * (75 + 25 * n * count // total)))
                       for t, r in asked.items() if t in c), i) for i, c, n in bags]
        for rank, (score, i) in enumerate(sorted((s for s in scores if s[0] > 0), key=lambda s: (-s[0], s[1]))[:k], 1):
            yield item, rank, i, score


@pytest.mark.parametrize("block", [300, 1_000_000])
def test_ranked_search_matches_scoring_every_document(spark, tmp_path, block):
    docs = list(enumerate([*ODD, *(prose(i, 5 + i % 60) for i in range(400)), *[prose(7, 40)] * 30]))
    items = list(enumerate([None, "", "unheard", "same same", *(prose(i, 12) for i in range(1000, 1010))]))
    tables = [spark.createDataFrame([(*r, 5, "own") for r in t], f"{n}_id long, text string, n long, terms string") for t, n in ((docs, "doc"), (items, "item"))]
    found = [tuple(r) for r in impact_search.search(*tables, 20, block).collect()]
    assert sorted(found) == sorted(plain_search(docs, items, 20))
    assert impact_search.search(tables[0].limit(0), tables[1]).count() == impact_search.search(tables[0], tables[1].limit(0)).count() == 0


def test_long_texts_are_counted_whole(spark):
    """A text of several pieces gives the counts of its words."""
    text = " ".join(["Alpha", "beta", "beta"] * 300_000)
    row = impact_search.count_terms(spark.createDataFrame([(1, "x"), (2, text), (3, "y y")], "id long, text string")).collect()
    assert [r["n"] for r in row] == [1, 900_000, 2] and [sorted(r["counts"]) for r in row] == [[1], [300_000, 600_000], [2]]


def test_reading_ends_before_the_lists_do():
    """One rare and one common term: the common term's list need not be read to its end."""
    rng = np.random.default_rng(1)
    rows = 20_000
    rare = np.zeros(rows, bool)
    rare[:40] = True
    lengths = np.where(rare, 2, 1)
    terms = np.concatenate([[1, 2] if r else [2] for r in rare])
    counts = rng.integers(1, 9, len(terms))
    docs, scores, read = impact_search.Block(np.full(rows, 50), lengths, terms, counts, rows, 50 * rows).best(np.array([1, 2]), np.array([9000, 300]), 20)
    assert len(docs) == 20 and (docs < 40).all() and (np.diff(scores) <= 0).all() and read < rows / 10


def test_notices_match_a_plain_search(spark, tmp_path):
    texts = [*ODD, "CC-BY cc by", "All rights\nreserved. ALL RIGHTS RESERVED", "rights reserved all", "GNU Lesser General Public License", "Released under the MIT License.",
             "Permission is hereby granted, free of charge, to any person", "Licensed under the Apache License, Version 2.0.", "cc", "by cc", prose(3, 300) + " cc by nc"]
    save(spark, tmp_path, "documents", [(i, t, "own", 1) for i, t in enumerate(texts)], "doc_id long, text string, places string, n_words int")
    got = {r["doc_id"]: r for r in queries.licensed_documents(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        own = re.findall(r"[0-9a-z\u0080-\U0010ffff]+", (text or "").translate(LOWER))
        places = [(j, label) for phrase, label in (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))
                  for j in range(len(own)) if own[j:j + phrase.count(" ") + 1] == phrase.split()]
        r = got[i]
        assert (r["n_words"], r["n_base"]) == (len(own), len(places))
        assert (r["first_word"], r["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1
    assert got[len(ODD) + 3]["labels"] == "gpl,lgpl" and got[len(ODD) + 4]["labels"] == "mit" and 0 < got[len(ODD) + 5]["score"] < 1
    assert licences.find_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i:i + 8]) for i in range(0, len(out[-1]), 8)])
    return out


def test_proofs_fold_to_the_root_only_for_intact_rows(spark, tmp_path):
    """Trees of 1, 8, 9 and 70 leaves, one of them of rows without language."""
    langs = [None] * 9 + ["de"] + ["en"] * 70 + ["é"] * 8
    rows = [(i, ODD[i % len(ODD)] if i % 4 else "Capitals", lang, None if i % 5 else "s", i) for i, lang in enumerate(langs)]
    save(spark, tmp_path, "documents", random.Random(2).sample(rows, len(rows)), "doc_id long, text string, lang string, source string, n_chars long")
    got = {r["doc_id"]: r for r in queries.verified_documents(spark, str(tmp_path)).collect()}
    leaf = {i: digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n, text)]) for i, text, lang, source, n in rows}
    trees = [levels([leaf[r[0]] for r in rows if r[2] == lang]) for lang in (None, "de", "en", "é")]
    top = levels([t[-1][0] for t in trees])
    assert len(got) == len(rows) and {r["root"] for r in got.values()} == {top[-1][0]}
    for number, tree in enumerate(trees):
        for at, own in enumerate(tree[0]):
            siblings = ""
            for path, place in ((tree, at), (top, number)):
                for level in path[:-1]:
                    run = place // 8 * 8
                    siblings += "".join(d for j, d in enumerate(level[run:run + 8], run) if j != place)
                    place //= 8
            r = got[next(i for i, d in leaf.items() if d == own)]
            assert (r["leaf"], r["subroot"], r["proof_sha256"]) == (own, tree[-1][0], digest(siblings))
            text = rows[r["doc_id"]][1]
            changed = zlib.crc32(str(r["doc_id"]).encode()) % 3 == 0 and text is not None and text != text.translate(LOWER)
            assert r["verified"] == (r["folded_root"] == r["root"]) == (not changed)
    assert 0 < sum(not r["verified"] for r in got.values()) < len(rows) / 2


@pytest.mark.parametrize("rows", [[], [(1, None, "x")], [(1, "a", "x")] * 20])
def test_manifests_of_few_or_equal_rows(spark, rows):
    docs = spark.createDataFrame(rows, "id long, lang string, text string").withColumn("leaf", merkle.row_digest(F.col("id"), F.col("text")))
    manifest = merkle.build(docs, "lang", "leaf", ["id"])
    proved = merkle.prove(manifest, manifest.leaves).withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()
    assert len(proved) == len(rows) and all(r["folded"] == manifest.root for r in proved)


def test_single_rows_can_be_proved_alone(spark):
    docs = spark.range(100).select("id", F.lit("a").alias("lang"), F.col("id").cast("string").alias("leaf"))
    manifest = merkle.build(docs, "lang", "leaf", ["id"])
    some = merkle.prove(manifest, manifest.leaves.where("id in (0, 63, 99)")).withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof")))
    assert [r["folded"] for r in some.collect()] == [manifest.root] * 3
