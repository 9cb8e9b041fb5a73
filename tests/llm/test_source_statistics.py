"""Source divergence, target-like samples and token files against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from array import array
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorlake.llm import importance_resampling, queries, source_divergence, texts, token_files

WORDS = "the a of river stone cloud walks Éte über naïve 漢字 😀 blue green fast slow x2 7 don't re-use".split()
# columns whose names the operators use themselves
SCHEMA = ("doc_id long, text string, lang string, source string, id long, n long, size long, part string, rank int, "
          "position long, block int, weight long, term string")


def made_up_rows(seed: int = 3) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(160):
        source = rng.choice(["a", "a", "a", "b", "c", None, "é"])
        words = WORDS[: 6 + 4 * "abcé".find(source or "é")]
        text = rng.choice([" ", "\n"]).join(rng.choices(words, k=rng.choice([0, 1, 2, 25, 60, 300])))
        rows.append((2 * i, text, rng.choice(["en", "en", None]), source))
    rows += [(1, None, "en", "silent"), (3, "once only", "xx", "alone"), (5, "", "yy", "p"), (7, "\t", "yy", "q"),
             (9, "Stone " * 40_000, "en", "b"), (11, "w" * 70_000, "en", "b"), (13, " ".join(WORDS).upper(), "en", "c")]
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(*r, 1, 2, 3, "p", 4, 5, 6, 7, "t") for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_divergence(rows, listed: int) -> set[tuple]:
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang, source in counts:
        kept = [t for t, n in docs[lang].items() if n >= 3]

        def shares(groups):
            total = sum((counts[g] for g in groups), Counter())
            size = sum(total[t] for t in kept)
            return {t: 1 + 10**9 * (total[t] + 1) // (size + len(kept)) for t in kept}

        def ranked(part, values):
            order = sorted(values, key=lambda v: (-v[1], v[0].encode()))
            return {(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(order)}

        p, q = shares([(lang, source)]), shares([g for g in counts if g[0] == lang])
        pairs = []
        for other in (g for g in counts if g[0] == lang and g[1] != source):
            r = shares([other])
            pairs.append((other[1], sum((p[t] - r[t]) ** 2 // r[t] for t in kept)))
        out |= ranked("pair", pairs)
        out |= {x for x in ranked("term", [(t, (p[t] - q[t]) ** 2 // q[t]) for t in kept
                                           if counts[lang, source][t] and p[t] > q[t]]) if x[5] <= listed}
    return out


@pytest.mark.parametrize("listed", [200, 3])
def test_source_divergence(documents, rows, empty, listed):
    got = [tuple(r) for r in source_divergence.source_divergence(documents, listed=listed).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_divergence(rows, listed)
    assert source_divergence.source_divergence(empty).count() == 0


def test_ties_of_many_terms_follow_their_bytes(spark):
    word = lambda i: "".join("éabcdefghi"[int(c)] for c in f"{i:03}")
    rows = [(i, " ".join(map(word, range(500))), "en", "ab"[i % 2]) for i in range(4)]
    rows += [(9, " ".join(map(word, range(400))), "en", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {tuple(r) for r in source_divergence.source_divergence(docs, listed=7).collect()}
    assert got == plain_divergence(rows, 7)


def test_shares_of_huge_counts_are_exact(spark):
    counts = [(0, 0, 0), (8_999_999_999, 10**10, 77), (9_000_000_000, 10**10, 77), (10**15, 10**16 + 7, 10**9)]
    got = spark.createDataFrame(counts, "n long, size long, terms long").select(
        source_divergence.share(F.col("n"), F.col("size"), F.col("terms"))).collect()
    assert [r[0] for r in got] == [1 + 10**9 * (n + 1) // max(1, size + terms) for n, size, terms in counts]


def plain_runs(text: str | None) -> tuple[int, list[int]]:
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [zlib.crc32(" ".join(words[i:i + k]).encode()) % 10_000
                        for k in (1, 2, 3) for i in range(len(words) - k + 1)]


@pytest.mark.parametrize("group_words", [importance_resampling.GROUP_WORDS, 5])
def test_runs_are_hashed_as_one_by_one(rows, monkeypatch, group_words):
    monkeypatch.setattr(importance_resampling, "GROUP_WORDS", group_words)
    some = [r[1] for r in rows if len(r[1] or "") < 400] + ["z" * 70 + " a", "", None]
    found = [Counter() for _ in some]
    for of, bucket, _ in importance_resampling.hashed_runs([(t or "").encode() for t in some]):
        for i, b in zip(of.tolist(), bucket.tolist()):
            found[i][b] += 1
    assert found == [Counter(plain_runs(t)[1]) for t in some]


def test_importance_sample(spark, documents, rows, empty):
    target = spark.createDataFrame([(1, "river stone blue"), (2, None), (3, "the river")], "item_id long, text string")
    s, t = Counter(), Counter()
    for _, text, *_ in rows:
        s.update(plain_runs(text)[1])
    for text in ("river stone blue", "the river"):
        t.update(plain_runs(text)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    want, able = {}, []
    for i, text, *_ in rows:
        n_words, runs = plain_runs(text)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in runs)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want[i] = (len(runs), weight, score)
        able += [(-score, i)] if n_words >= 20 else []
    drawn = {i: place for place, (_, i) in enumerate(sorted(able)[:30 * len(able) // 100], start=1)}
    got = {r["doc_id"]: tuple(r)[1:] for r in importance_resampling.importance_sample(documents, target, percent=30).collect()}
    assert len(drawn) > 5 and got == {i: (*x, drawn.get(i)) for i, x in want.items()}
    assert importance_resampling.importance_sample(empty, target).count() == 0
    assert importance_resampling.importance_sample(documents, empty).count() == len(rows)


def test_positions_follow_the_order_over_all_partitions(spark):
    frame = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v"), F.lit("x").alias("before"))
    got = texts.in_order(frame.drop("before"), F.desc("v")).collect()
    assert {r["v"]: r["position"] for r in got} == {v: 4999 - v for v in range(5000)}


@pytest.mark.parametrize("values", [[], [0], [5], [1, 1, 1, 9], [10**12], list(range(500)), [0] * 200 + [10**6]])
def test_elias_fano_gives_back_every_number(values):
    coded = token_files.EliasFano.encode(np.array(values, np.int64))
    assert coded.decode(len(values)).tolist() == values == [coded.select(i) for i in range(len(values))]


def test_elias_fano_is_small():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 3000, 5000))
    coded = token_files.EliasFano.encode(ends)
    assert [coded.select(i) for i in range(5000)] == ends.tolist()
    assert 8 * (len(coded.low) + len(coded.high) + len(coded.places)) < 14 * 5000


@pytest.mark.parametrize("block_tokens", [token_files.BLOCK_TOKENS, 50])
def test_token_files_hold_every_document(spark, documents, rows, empty, tmp_path, block_tokens):
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    lines = queries.rank_lines("byte_bpe_50k")
    blocks = token_files.token_blocks(documents, lines, 0, block_tokens=block_tokens)
    blocks.write.parquet(str(tmp_path / "tokens"))
    got = {r["doc_id"]: tuple(r)[1:] for r in token_files.stored_documents(spark.read.parquet(str(tmp_path / "tokens"))).collect()}
    start, want = 0, {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        want[i] = (start, len(ids), zlib.crc32(array("I", ids).tobytes()))
        start += len(ids)
    assert got == want
    none = token_files.token_blocks(empty, lines, 0)
    assert none.count() == 0 == token_files.stored_documents(none).count()


def test_token_files_take_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "b"), (4, "a"), (4, "a"), (4, "b c"), (None, None)], "doc_id long, text string")
    blocks = token_files.token_blocks(docs, queries.rank_lines("byte_bpe_50k"), 0)
    got = sorted((r["start"], r["doc_id"], r["n_tokens"]) for r in token_files.stored_documents(texts.written(blocks, "test")).collect())
    assert [x[1] for x in got] == [None, None, 4, 4, 4] and [x[0] for x in got] == [sum(y[2] for y in got[:i]) for i in range(5)]
