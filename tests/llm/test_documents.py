"""Document operators against plain Python versions, on small made-up tables with odd rows."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tabforge.llm import byte_pairs, line_chunks, masked_model, packing, quality, queries, sharding, shingle_join, toxicity
from tabforge.llm.vocabularies import byte_vocabulary, word_vocabulary

SCHEMA = "doc_id long, text string, ids string, score string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "vo", "ze") for b in ("n", "r", "sta", "ld", "p", "mm")]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def table(spark, rows):
    """Made-up documents; the last two columns clash with names that operators add."""
    return spark.createDataFrame([(i, t, "own", "own") for i, t in rows], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


ODD = [None, "", "  \n\t ", "one", "One two\x0bthree", "naïve Σίσυφος ΟΔΟΣ 東京 \U0001f600", "a\x1cb \x1f", "<|endoftext|> x", "'re we're  \n\n y", "w" * 5000, "  " * 400 + "x"]


def test_byte_pairs_match_the_library_and_decode(spark):
    texts = [*ODD, *(" ".join(prose(i, 400)) for i in range(8)), "same", "same"]
    docs = table(spark, enumerate(texts))
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    encoding = byte_vocabulary(open(ranks, "rb").read()).encoding
    for sizes in ({}, {"size": 300, "overlap": 60, "spread": 700}):
        out = byte_pairs.decode(byte_pairs.encode(docs, ranks, **sizes), ranks).toArrow().to_pylist()
        assert len(out) == len(texts)
        for row in out:
            text = texts[row["doc_id"]] or ""
            assert np.frombuffer(row["ids"], "<u4").tolist() == encoding.encode_ordinary(text)
            assert row["bytes"] == text.encode() and row["score"] == "own"
    assert byte_pairs.encode(docs.limit(0), ranks).count() == 0


def test_word_ids_match_the_tokenizer():
    vocabulary = word_vocabulary(open(tokenizer("word_bpe_49k.json"), "rb").read())
    for text in [t for t in ODD if t] + [" ".join(prose(1, 50)).title() + "."]:
        assert np.frombuffer(vocabulary.encode(text), "<u4").tolist() == vocabulary.tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token_once_with_little_padding(spark):
    texts = [*ODD, *(". ".join(" ".join(prose(i * 50 + j, 9)) for j in range(i % 40)) for i in range(300))]
    file = tokenizer("word_bpe_49k.json")
    vocabulary = word_vocabulary(open(file, "rb").read())
    rows = packing.pack(table(spark, enumerate(texts)).coalesce(2), file, window=512).toArrow().to_pylist()
    documents, windows = {}, {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == windows.get(r["sequence_id"], 0) and len(r["ids"]) == 4 * r["length"] > 0
        windows[r["sequence_id"]] = r["offset"] + r["length"]
        documents.setdefault(r["doc_id"], []).append(r)
    for i, text in enumerate(texts):
        own = sorted(documents[i], key=lambda r: r["start"])
        ids = b"".join(r["ids"] for r in own)
        assert ids == vocabulary.encode(text or "") + b"\2\0\0\0"
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
        assert {r["doc_tokens"] for r in own} == {len(ids) // 4}
    padding = sum(512 - n for n in windows.values() if n & (n - 1))
    assert max(windows.values()) <= 512 and padding < 0.03 * sum(windows.values())


def test_window_cuts_are_the_cheapest():
    rng = random.Random(4)
    for _ in range(50):
        total = rng.randint(20, 60)
        places = sorted({0, *rng.sample(range(1, total), 12), total, *range(0, total, 8)})
        penalty = {p: rng.choice([0, 4, 9]) for p in places} | {total: 0}
        best = {0: 0}
        for p in places[1:]:
            best[p] = min(best[q] + 16 - (p - q) + penalty[p] for q in places if q < p and p - q <= 16)
        ends = packing.cut(places, [penalty[p] for p in places], total, 16, True)
        cost = sum((0 if (b - a).bit_count() == 1 else 16 - (b - a)) + penalty.get(b, packing.HARD_CUT) for a, b in zip([0, *ends], ends))
        assert ends[-1] == total and cost <= best[total]


def brute_groups(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {(i, len(sets[i]), group[i]) for i in sets}


def near_copies(count: int):
    rows = list(enumerate([*ODD[:5], "one", "ONE", "a b", "a b a b"]))
    for family in range(count):
        base = prose(family, 150)
        for k in range(6):
            words = list(base)
            for j in range(k):
                words[(37 * j + 11 * k) % 150] = f"edit{family}{j}{k}"
            rows.append((len(rows), " ".join(words[k:])))
    return rows + [(len(rows) + i, " ".join(prose(99, 60) + prose(200 + i, 60))) for i in range(6)]


def test_shingle_join_matches_all_pairs(spark):
    rows = near_copies(8)
    out = shingle_join.join_similar(table(spark, rows)).toArrow().to_pylist()
    assert {tuple(r.values()) for r in out} == brute_groups(rows)
    repeated = shingle_join.join_similar(table(spark, [rows[12], rows[12], (None, rows[12][1])])).toArrow().to_pylist()
    assert sorted((r["component_id"] is None) for r in repeated) == [False, False, True]
    assert shingle_join.join_similar(table(spark, rows).limit(0)).count() == 0


def test_families_in_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 3)
    rows = near_copies(3)
    assert {tuple(r.values()) for r in shingle_join.join_similar(table(spark, rows)).toArrow().to_pylist()} == brute_groups(rows)


def test_repeated_passages_go_and_the_first_stays(spark):
    passage = " ".join(prose(5, 60))
    short = "All rights reserved."
    rows = [(i, f"{' '.join(prose(100 + i, 30))}\n{passage}\n{short}") for i in range(5)] + [(9, None), (10, ""), (None, passage), (11, passage)]
    out = {r["doc_id"]: r for r in line_chunks.remove_repeats(table(spark, rows)).toArrow().to_pylist()}
    assert len(out) == len(rows)
    assert [passage in out[i]["text"] for i in range(5)] == [True] + [False] * 4
    assert all(short in out[i]["text"] and " ".join(prose(100 + i, 30)) in out[i]["text"] for i in range(5))
    assert out[9]["text"] is None and out[10]["text"] == out[11]["text"] == "" and out[None]["text"] == passage
    assert out[11]["removed_chars"] == len(passage) and out[0]["score"] == "own"


def test_passages_of_short_lines_go_whole(spark):
    passage = "\n".join(" ".join(prose(i, 10)) for i in range(6))
    around = [["\n".join(" ".join(prose(1000 + 50 * i + 10 * side + k, 7)) for k in range(4)) for side in (0, 1)] for i in range(40)]
    rows = [(i, f"{before}\n{passage}\n{after}") for i, (before, after) in enumerate(around)]
    rows += [(50, "\n".join(["la la la la"] * 40)), (51, f"é\r\n\n {passage} \n\nü")]
    article = "\n".join([" ".join(prose(70, 40)), "A heading", " ".join(prose(71, 40))])
    rows += [(60, article), (61, f"own\n{article}\nown")]
    out = {r["doc_id"]: r["text"] for r in line_chunks.remove_repeats(table(spark, rows)).toArrow().to_pylist()}
    assert out[0] == rows[0][1] and out[60] == article and out[61] == "own\nown"
    assert [out[i] for i in range(1, 40)] == [f"{before}\n{after}" for before, after in around[1:]]
    assert out[50] == "\n".join(["la la la la"] * 5) + "\n" and out[51] == "é\r\n\n\nü"


def test_chunks_survive_a_shift():
    def chunks(lines):
        data = "\n".join(lines).encode()
        _, start, end = line_chunks.chunks(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
        return [data[a:b].decode() for a, b in zip(start, end)]

    lines = [" ".join(prose(i, 8)) for i in range(200)]
    before, after = chunks(lines), chunks(["new line", *lines])
    assert {line for c in before for line in c.split("\n")} == set(lines) and not set(before) - set(after)


def test_shards_fit_and_partition_the_rows(spark):
    rows = [(i, "x" * (i % 97)) for i in range(3000)] + [(5000, "y" * 4000), (None, None), (7, "x" * 7)]
    out = sharding.assign_shards(table(spark, rows), 2000).toArrow().to_pylist()
    size = Counter()
    for r in out:
        size[r["shard"]] += len(r["text"] or "")
    assert Counter((r["doc_id"], r["text"]) for r in out) == Counter(rows)
    assert all(r["shard_bytes"] == size[r["shard"]] for r in out)
    assert [n for n in size.values() if n > 2000] == [4000]
    names = sorted(size)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))  # no shard lies within another
    assert all(size[n] + sum(v for k, v in size.items() if k.startswith(n[:-1]) and k != n) > 2000 for n in names)
    assert {r["shard"] for r in sharding.assign_shards(table(spark, rows[:5]), 2000).collect()} == {""}


def test_written_shards_hold_every_row(spark, tmp_path):
    rows = table(spark, [(i, "x" * (i % 97)) for i in range(3000)] + [(5000, "y" * 4000), (None, None), (7, "x" * 7)])
    for limit in (2000, 1 << 20):
        path = str(tmp_path / str(limit))
        sharding.write_shards(rows, path, limit)
        out = sharding.read_shards(spark, path, rows.schema)
        assert Counter(out.collect()) == Counter(sharding.assign_shards(rows, limit).collect())


def test_document_shards_are_written(spark, tmp_path):
    table(spark, [(i, "x" * 40_000) for i in range(900)]).write.parquet(str(tmp_path / "documents.parquet"))
    out = queries.document_shards(spark, str(tmp_path))
    assert out.columns == ["doc_id", "shard", "shard_bytes"] and out.count() == 900
    folders = {os.path.basename(os.path.dirname(f)) for f in out.inputFiles()}
    assert folders == {f"shard={r['shard']}" for r in out.collect()} and len(folders) > 2


@pytest.mark.parametrize("model, column, mark", [(toxicity, "toxic", "dolt"), (quality, "quality", "*** ### ***")])
def test_classifiers_tell_held_out_texts_apart(spark, model, column, mark):
    def text(i):
        words = prose(i, 80)
        return " ".join(words[:40] + [mark] * (1 if model is toxicity else 9) + words[40:]) if i % 3 == 0 else " ".join(words)

    marked = 1 if model is toxicity else 0
    docs = table(spark, [*((i, text(i)) for i in range(900)), (2000, None), (2001, "")])
    labels = spark.createDataFrame([(i, marked if i % 3 == 0 else 1 - marked) for i in range(600)] + [(3000, None)], f"doc_id long, {column} int")
    out = {r["doc_id"]: r["score"] for r in model.score(docs, model.fit(docs, labels)).collect()}
    right = [(out[i] >= model.THRESHOLD) == ((i % 3 == 0) == bool(marked)) for i in range(600, 900)]
    assert len(out) == 902 and np.mean(right) > 0.95 and 0 <= out[2000] == out[2001] <= 1
    assert {r["score"] for r in model.score(docs, model.fit(docs, labels.limit(0))).collect()} == {0.5}


def test_masked_model_is_a_distribution_and_learns_order(spark):
    s = masked_model.Settings(groups=8, shared=16, hidden=16, mask_every=2, rounds=3, batch=64)
    cycle = " ".join(WORDS[:12])
    docs = table(spark, [*((i, " ".join([cycle] * 30)) for i in range(60)), (100, None), (101, "unknown")])
    frequent, flat = masked_model.fit(docs, s)
    model = masked_model.Model(s, flat)
    around = np.array([[1, 2, 3, 64]] * 64)
    assert np.exp(model.log_probability(around, np.arange(64))).sum() == pytest.approx(1, abs=1e-4)
    shuffled = " ".join(random.Random(1).sample(cycle.split() * 30, 360))
    out = {r["doc_id"]: r for r in masked_model.score(table(spark, [(1, " ".join([cycle] * 30)), (2, shuffled), (3, None)]), frequent, flat, s).collect()}
    assert out[1]["per_word"] > out[2]["per_word"] + 0.5
    assert out[1]["log_likelihood"] == pytest.approx(360 * out[1]["per_word"]) and (out[3]["n_words"], out[3]["per_word"]) == (0, None)


@pytest.mark.parametrize("held", [0, 70, 1 << 20])
def test_rare_words_that_share_an_id_are_told_apart_by_their_counts(spark, held):
    s = masked_model.Settings(groups=8, shared=1, hidden=8, rounds=1, batch=64, held=held)
    common = [f"common{i}" for i in range(63)]
    rare = {f"rare{i}": 2 + i for i in range(20)} | {"single": 1}
    docs = table(spark, [*((i, " ".join(common)) for i in range(60)), *((100 + i, " ".join([w] * n)) for i, (w, n) in enumerate(rare.items()))])
    vocabulary, flat = masked_model.fit(docs, s)
    asked = [*rare, "unseen"]
    texts = [(i, f"common1 common2 {w} common3 common4") for i, w in enumerate(asked)]
    out = {r["doc_id"]: r for r in masked_model.score(table(spark, texts + texts[:3] + [(99, None)]), vocabulary, flat, s).collect()}
    for i, word in enumerate(asked):
        assert out[i]["log_likelihood"] - out[20]["log_likelihood"] == pytest.approx(np.log(rare.get(word, 1)), abs=1e-3)
        assert out[i]["per_word"] == pytest.approx(out[i]["log_likelihood"] / 5)
    assert (out[99]["n_words"], out[99]["log_likelihood"], out[99]["per_word"]) == (0, 0, None)
