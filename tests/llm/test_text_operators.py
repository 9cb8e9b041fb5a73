"""Text operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import time
from array import array
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorlake.llm import (
    byte_bpe, chunk_dedup, class_ngrams, exact_dedup, hamming_trie, packing, personal_data, queries, ring_sharding,
    simhash_dedup, toxicity, winnowing,
)
from sensorlake.llm import texts as texts_module
from sensorlake.settings import shared_root

WORDS = "the a of river stone cloud walks Éte über naïve 漢字 😀 blue green fast slow".split()
# columns whose names operators could use themselves
SCHEMA = "doc_id long, text string, id long, row string, kept string, rest int, size int, kind string, start int"


def made_up_texts() -> list[str | None]:
    rng = random.Random(7)
    base = [" ".join(rng.choices(WORDS, k=rng.choice([1, 3, 12, 60, 300]))) for _ in range(40)]
    long = " ".join(rng.choices(WORDS, k=9000))
    return [None, "", " ", "\n\t", *base, *base[:10], base[0].upper(), base[0], long, long[:-1], long, "x" * 30_000,
            "Same", "same", "SAME", "É", "é", base[5] + " end", base[5].replace("a", "o", 1)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(made_up_texts(), start=3))


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, 1, "r", None, 2, 3, None, 4) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame) -> dict:
    return {r["doc_id"]: r for r in frame.collect()}


def test_exact_duplicates(documents, texts, empty):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[(t or "").encode().lower()].append(i)
    got = by_id(exact_dedup.exact_duplicates(documents))
    assert len(got) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            r = got[i]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (max(ids), len(ids), i == max(ids))
            assert r["text_sha256"] == hashlib.sha256(text).hexdigest()
    kept = exact_dedup.drop_exact_duplicates(documents)
    assert kept.columns == documents.columns and {r["doc_id"] for r in kept.collect()} == {max(x) for x in groups.values()}
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_exact_duplicates_keep_one_of_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "A"), (None, "b"), (None, "b")], "doc_id long, text string")
    got = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((r["keep_id"] or 0, r["group_size"]) for r in got if r["kept"]) == [(0, 2), (1, 3)]
    assert exact_dedup.drop_exact_duplicates(docs).where("doc_id IS NULL").count() == 3


def test_trie_join_finds_the_links_of_all_pairs():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 40).astype(np.uint64)
    near = centres[rng.integers(0, 40, 600)]
    for _ in range(3):
        near = near ^ (np.uint64(1) << rng.integers(0, 64, 600).astype(np.uint64))
    values = np.unique(np.concatenate((centres, near)))
    root = hamming_trie.spanning_roots(values, np.zeros(len(values), int), 4)
    label = np.arange(len(values))
    linked = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    while not np.array_equal(new := np.array([label[x].min() for x in linked]), label):
        label = new
    assert np.array_equal(label, root)


def test_near_duplicates(documents, texts, empty):
    got = by_id(simhash_dedup.near_duplicates(documents))
    prints = {i: simhash_dedup.simhash(t, 4) for i, t in texts.items()}
    component = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            component[i] = min(component[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 4)
    assert {i: (int(r["fingerprint"], 16), r["component_id"]) for i, r in got.items()} == {
        i: (prints[i], component[i]) for i in texts}
    assert prints[3] == 0
    kept = {r["doc_id"] for r in simhash_dedup.drop_near_duplicates(documents).collect()}
    assert kept == set(component.values())
    assert simhash_dedup.near_duplicates(empty).count() == 0


def test_severity_on_held_out_documents(spark, empty):
    rng = random.Random(1)
    insults = ["grumblenose", "mudbrain", "sockhead"]  # made up for the test
    rows, labels = [], []
    for i in range(600):
        words = rng.choices(WORDS, k=40)
        toxic = i % 5 == 0
        if toxic:
            words[:rng.randint(1, 9)] = rng.choices(insults, k=3)
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    known = spark.createDataFrame([x for x in labels if x[0] < 400] + [(5000, 1), (7, None)], "doc_id long, toxic int")
    model = toxicity.fit_severity(docs, known)
    assert list(model.thresholds) == sorted(model.thresholds)
    got = by_id(toxicity.score_severity(docs, model))
    assert all(got[i]["toxic"] == bool(t) for i, t in labels if i >= 400) and not got[1000]["toxic"]
    assert {r["doc_id"] for r in toxicity.drop_toxic(docs, model).collect()} == {i for i, r in got.items() if not r["toxic"]}
    assert toxicity.fit_severity(docs, known.where("toxic = 0")) is None
    assert toxicity.score_severity(empty, model).count() == 0 == toxicity.drop_toxic(empty, None).count()


def test_severity_of_inflected_insults(spark):
    rng = random.Random(11)
    rows = []
    for i in range(300):
        words = rng.choices(WORDS, k=40)
        if i % 5 == 0:
            words[:4] = [f"mudbrain{''.join(rng.choices('aeioumnrst', k=5))}" for _ in range(4)]  # made up for the test; no form occurs twice
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    for known in (200, 30):
        got = by_id(toxicity.score_severity(docs, toxicity.fit_severity(docs, docs.where(F.col("doc_id") < known))))
        assert all(got[i]["toxic"] == bool(t) for i, _, t in rows if i >= 200)


def test_ordinal_fit_equals_search():
    """The fit reaches the weights and thresholds that a plain search of the penalised likelihood finds."""
    rng = np.random.default_rng(5)
    values = rng.normal(size=(120, 2))
    grades = np.digitize(values @ [1.5, -0.7] + rng.logistic(size=120), [-0.5, 0.8, 2.0])

    def loss(point: np.ndarray) -> float:
        cuts = np.concatenate(([-np.inf], point[2:], [np.inf]))
        if (np.diff(cuts) <= 0).any():
            return np.inf
        below = [1 / (1 + np.exp(values @ point[:2] - cut)) for cut in cuts]
        chance = [below[g + 1][i] - below[g][i] for i, g in enumerate(grades)]
        return -np.log(chance).sum() + 0.05 * (point[:2] ** 2).sum()

    best, size = np.array([0.0, 0.0, -1.0, 0.0, 1.0]), 0.5
    while size > 1e-4:
        near = [best + size * sign * axis for axis in np.eye(5) for sign in (-1, 1)]
        next_ = min(near, key=loss)
        if loss(next_) < loss(best):
            best = next_
        else:
            size /= 2
    rows, columns = np.divmod(np.arange(240), 2)
    weights, cuts = toxicity.fit_ordinal(rows, columns, values.ravel(), grades, 2)
    assert np.allclose(np.concatenate((weights, cuts)), best, atol=0.02)


def test_severity_learns_the_grades_of_labels(spark):
    """Labels of 0, 1 and 4: on held-out texts, the severity tells mild from bad ones in the labels' own scale."""
    rng = random.Random(8)
    marks = {0: [], 1: ["grumblenose"] * 3, 4: ["mudbrain", "sockhead"] * 3}  # made up for the test
    rows = [(i, " ".join(rng.sample(rng.choices(WORDS, k=40) + marks[g], 40 + len(marks[g]))), g, "kept")
            for i, g in enumerate(rng.choices([0, 0, 1, 4], k=600))]
    rows += [(1000, "mudbrain sockhead " * 50_000, 4, "very long"), (1001, None, 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, grade string")
    model = toxicity.fit_severity(docs, docs.where("doc_id < 400"))
    assert model.grades == (0, 1, 4) and model.thresholds[0] < model.thresholds[1]
    got = by_id(toxicity.score_severity(docs, model))
    for grade in marks:
        scores = [got[i]["expected_severity"] for i, _, g, _ in rows if g == grade and 400 <= i < 1000]
        assert abs(sum(scores) / len(scores) - grade) < 0.5
    assert got[1000]["toxic"] and not got[1001]["toxic"]
    assert toxicity.drop_toxic(docs, model).columns == docs.columns


def test_shards_are_even_and_gapless(documents, empty):
    shards = defaultdict(list)
    for r in ring_sharding.ring_shards(documents, shards=5).collect():
        shards[r["shard"]].append(r["slot"])
    sizes = [len(s) for s in shards.values()]
    assert sum(sizes) == documents.count() and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert ring_sharding.ring_shards(empty).count() == 0


def test_a_new_shard_moves_few_documents(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    old, new = (by_id(ring_sharding.ring_shards(docs, n, slack=0.25)) for n in (16, 17))
    assert sum(old[i]["shard"] != new[i]["shard"] for i in old) < 0.12 * len(old)
    assert max(Counter(r["shard"] for r in new.values()).values()) <= math.ceil(1.25 * 20_000 / 17)


def test_byte_bpe_equals_tiktoken(documents, texts, empty):
    lines = queries.rank_lines("byte_bpe_multi_50k")
    ranks = {base64.b64decode(t): int(i) for t, i in map(str.split, lines)}
    other = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    bpe, rng = byte_bpe.ByteBpe(ranks), random.Random(2)
    encode = packing.text_encoder(lines)
    for _ in range(2000):
        text = "".join(rng.choices("aabbethrn étñ\n \t's.,01\xa0\x1c😀漢  ", k=rng.randint(0, 40)))
        ids = other.encode_ordinary(text)
        assert bpe.encode(text) == ids == list(array("I", next(encode([text]))))
    got = by_id(byte_bpe.encoded_documents(documents, lines))
    for i, t in texts.items():
        assert list(array("I", got[i]["ids"])) == other.encode_ordinary(t or "")
        assert bytes(got[i]["decoded"]) == (t or "").encode()
    assert byte_bpe.encoding_digests(empty, lines).count() == 0


def test_packing_places_every_token_once(documents, texts, empty):
    lines = queries.rank_lines("byte_bpe_50k")
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in packing.pack(packing.token_pieces(documents, lines, 2)).collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["id"]].append((r["start"], r["piece"], list(array("I", r["ids"]))))
    for i, t in texts.items():
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
        found = sorted(pieces[i])
        assert sum((p[2] for p in found), []) == ids and [p[1] for p in found] == list(range(-(-len(ids) // 1024)))
    for places in sequences.values():
        places.sort()
        assert [p[0] for p in places] == [sum(x[1] for x in places[:k]) for k in range(len(places))]
        assert sum(p[1] for p in places) <= 1024
    assert packing.packed_documents(empty, lines, 2).count() == 0


def test_packing_wastes_little():
    lengths = np.random.default_rng(5).integers(1, 1025, 20_000)
    assert packing.sum_of_squares(lengths, 1024)[0].max() + 1 < 1.01 * lengths.sum() / 1024


def test_shared_passages_resist_shifts(spark, empty):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghiklmnoprstuvé", k=rng.randint(2, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage = text(60)
    rows = [(i, f"{text(rng.randint(0, 90))} {passage} {text(50)}") for i in range(20)] + [(i, text(200)) for i in range(50, 90)]
    docs = spark.createDataFrame([*rows, (90, None), (91, ""), (None, passage)], "doc_id long, text string")
    got = chunk_dedup.shared_passages(docs).collect()
    assert {r["doc_id"] for r in got} == set(range(20))
    assert all(dict(rows)[r["doc_id"]][r["start"]:r["end"]] in f" {passage} " for r in got)
    assert {r["doc_id"] for r in got if not r["duplicate"]} == {0}
    assert chunk_dedup.shared_passages(empty).count() == 0


def test_every_shared_passage_of_51_words_is_found(spark):
    rng = random.Random(13)
    text = lambda n: " ".join("".join(rng.choices("abcdefghiklmnoprstuv", k=rng.randint(3, 6))) for _ in range(n))
    rows = []
    for i in range(0, 400, 2):
        passage = text(51)
        rows += [(i + k, f"{text(60)} {passage} {text(60)}") for k in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"] for r in chunk_dedup.shared_passages(docs).collect()} == set(range(400))


def test_first_occurrences_are_never_duplicates(spark):
    rng = random.Random(12)
    a, q = (" ".join("".join(rng.choices("abcdefghiklmnoprstuv", k=6)) for _ in range(80)) for _ in range(2))
    docs = spark.createDataFrame([(3, a), (5, f"{a} {q}"), (9, f"{a} {q}")], "doc_id long, text string")
    got = chunk_dedup.shared_passages(docs).collect()
    marked = {i: [(r["start"], r["end"]) for r in got if r["doc_id"] == i and r["duplicate"]] for i in (3, 5, 9)}
    assert not marked[3] and marked[9] == [(0, len(a) + 1 + len(q))]
    assert len(marked[5]) == 1 and marked[5][0][1] <= len(a)
    assert any(r["doc_id"] == 5 and r["end"] == len(a) + 1 + len(q) and not r["duplicate"] for r in got)


def test_winnowing_keeps_the_rightmost_minimum(spark):
    text = "b a a a c d a a a e f g h a a a"
    kept = spark.createDataFrame([(text,)], "text string").select(winnowing.selected(F.col("text"), 1, 4).alias("k"),
                                                                  F.transform(F.split("text", " "), lambda w: F.xxhash64(w)).alias("h")).first()
    hashes = [h & (2**32 - 1) for h in kept["h"]]
    want = {min(range(i, i + 4), key=lambda j: (hashes[j], -j)) for i in range(len(hashes) - 3)}
    assert [2**31 - 1 - (v & (2**31 - 1)) for v in kept["k"]] == sorted(want)


def test_edit_robustness(documents, texts, empty, monkeypatch):
    got = by_id(winnowing.edit_robustness(documents))
    order = sorted(texts, reverse=True)
    same = defaultdict(set)
    for i, after in zip(order, [*order[1:], order[0]]):
        text, other = texts[i] or "", texts[after] or ""
        cut = len(text) // 3
        edited = text[:len(text) - cut] + other[:cut]
        assert (got[i]["n_chars"], got[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (got[i]["near_next"] == 1) == (got[i]["fingerprint"] == got[after]["fingerprint"]) or text.split() != other.split()
        same[text].add(got[i]["fingerprint"])
    assert all(len(x) == 1 for x in same.values())
    assert winnowing.edit_robustness(empty).count() == 0


def test_a_far_off_id_leaves_blocks_even(spark):
    docs = spark.range(20_000).union(spark.createDataFrame([(10**15,), (None,)], "id long")).toDF("doc_id")
    bounds = winnowing._bounds(docs, "doc_id")
    blocks = docs.groupBy(winnowing._block_of(F.col("doc_id"), bounds).alias("b")).count().collect()
    assert {r["b"] for r in blocks} == {-1, *range(10)} and max(r["count"] for r in blocks) < 2200


def test_chinese_passages_share_hashes_at_any_offset(spark):
    rng = random.Random(3)
    text = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(n))
    passage = text(30)
    rows = [(i, text(i) + passage + text(5)) for i in range(12)]
    kept = spark.createDataFrame(rows, "i int, text string").select(winnowing.hashes_of(winnowing.selected(F.col("text")))).collect()
    assert set.intersection(*(set(r[0]) for r in kept))


def test_next_document_across_blocks(spark):
    docs = spark.range(0, 9000, 3).select(F.col("id").alias("doc_id"))
    got = by_id(winnowing.with_next(docs.union(docs.select(F.col("doc_id") + 10**9)), {"next": F.col("doc_id")}))
    ids = sorted(got, reverse=True)
    assert [got[i]["next"] for i in ids] == [*ids[1:], ids[0]]


def kind_rows() -> list[tuple]:
    """Texts whose words follow each other by kind; most words are rare."""
    rng = random.Random(6)
    kinds = [[f"{k}{i}" for i in range(30)] for k in "abc"]
    weights = [1 / (i + 1) for i in range(30)]
    rows = [(i, " ".join(rng.choices(kinds[j % 3], weights)[0] for j in range(60)).upper()) for i in range(300)]
    return rows + [(1000, None), (1001, "never seen a1 a1"), (None, "a1"), (1003, ""), (1004, "b1 " * 3000)]


def test_class_model_beats_its_base(spark, empty):
    rows = kind_rows()
    docs = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], "doc_id long, text string, row int, n int, codes int")
    got = class_ngrams.class_scores(docs, F.col("doc_id") % 7 == 2, head=40, core=20, n_classes=8).collect()
    counts = Counter()
    for i, t in rows:
        if i is None or i % 7 != 2:
            counts.update([*(t or "").lower().split(), None])
    total, size = sum(counts.values()), len(counts)
    assert len(got) == len(rows)
    for r in got:
        tokens = [*(dict(rows)[r["doc_id"]] or "").lower().split(), None]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(t in counts for t in tokens), total)
        assert math.isclose(r["base_score"], sum(math.log10((counts[t] + 1) / (total + size + 1)) for t in tokens))
    held = [r for r in got if r["held_out"] and r["n_tokens"] > 9]
    assert sum(r["score"] for r in held) > 0.8 * sum(r["base_score"] for r in held)
    assert class_ngrams.class_scores(empty, F.lit(False)).count() == 0
    untrained = class_ngrams.class_scores(docs, F.lit(True)).collect()
    assert all(r["n_known"] == 0 and math.isfinite(r["score"]) for r in untrained)


@pytest.mark.parametrize("head,group", [(5, 1 << 20), (1000, 7)])
def test_scores_equal_a_plain_model(spark, monkeypatch, head, group):
    """With one class for all words, the model is that of word counts and of where texts end."""
    monkeypatch.setattr(class_ngrams, "GROUP_TOKENS", group)
    rows = kind_rows()[::9] + kind_rows()[-5:]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held_out = F.coalesce(F.col("doc_id") % 7 == 2, F.lit(False))
    texts = {i: (t or "").lower().split() for i, t in rows}
    training = [t for i, t in texts.items() if i is None or i % 7 != 2]
    counts = Counter(w for t in training for w in t)
    discount = class_ngrams.discount_for(*(sum(n == k for n in counts.values()) for k in (1, 2)))
    steps = Counter((a, b) for t in training for a, b in zip([1, *[2] * len(t)], [*[2] * len(t), 1]))
    steps |= {(0, 1): len(training), (0, 2): counts.total()}
    share = {(a, b): (steps[a, b] + 0.1) / (steps[a, 1] + steps[a, 2] + 0.2) for a in (0, 1, 2) for b in (1, 2)}
    for r in class_ngrams.class_scores(docs, held_out, head=head, core=3, n_classes=3).collect():
        want, before = 0.0, 1
        for word in texts[r["doc_id"]]:
            n = counts[word]
            want += math.log10(share[before, 2] * ((n - discount if n else discount * len(counts)) / counts.total()))
            before = 2 if n else 0
        assert math.isclose(r["score"], want + math.log10(share[before, 1]), rel_tol=1e-9)


def test_rare_words_join_the_class_of_their_kind(spark):
    docs = spark.createDataFrame(kind_rows()[:300], "id long, text string").withColumn("held_out", F.lit(False))
    counts = Counter(w for _, t in kind_rows()[:300] for w in t.lower().encode().split())
    head = [w for w, _ in counts.most_common(45)]
    codes = class_ngrams.numbered(docs, head).cache()
    model = class_ngrams.exchange(codes, np.array([float(counts[w]) for w in head]), counts.total(), 5, 24)
    rows = class_ngrams.choose_classes(codes, head, *model, core=26).collect()
    assert {bytes(r["word"]): r["n"] for r in rows} == {w: counts[w] for w in counts if w not in head[:24]}
    by_kind = defaultdict(Counter)
    for r in rows:
        by_kind[r["word"][:1]][r["class"]] += r["n"]
    assert len({c.most_common(1)[0][0] for c in by_kind.values()}) == 3
    assert all(c.most_common(1)[0][1] > 0.9 * c.total() for c in by_kind.values())


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def base_spans(text: str) -> str:
    def valid(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        if kind == "card":
            luhn = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))
            return 12 <= len(digits) <= 19 and luhn % 10 == 0
        return all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else kind == "email" or 9 <= len(digits) <= 15

    found = sorted((m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(PLAIN.items())
                   for m in re.finditer(p, text) if valid(kind, m.group()))
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in found)


def test_personal_data_equals_plain_patterns(spark, empty):
    # made-up identifiers
    texts = [None, "", "a@b.com_x@c.d", "x@y@z.com", "1.2.3.4.5.6.7.8", "256.1.1.1 001.02.3.4", "4111 1111-1111 1111",
             "+1 (017) 555-7713 +", "+12345678901234567890", "é a.b@c-d.e.f. 😀 q@w.e", "9" * 30_000, "a" * 30_000 + "@x",
             "4111  1111 1111 1111 1111111 4111111111111111", "1 " * 9000, "+1" + " " * 5000]
    rng = random.Random(8)
    texts += ["".join(rng.choices("01.@+- a(é4", k=40)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in personal_data.personal_data(docs).collect():
        base = base_spans(texts[r["doc_id"]] or "")
        assert r["base_sha256"] == hashlib.sha256(base.encode()).hexdigest(), texts[r["doc_id"]]
    assert personal_data.personal_data(empty).count() == 0 == personal_data.redact_personal_data(empty).count()


def test_many_spans_take_linear_time(spark):
    # made-up identifiers in one long text
    words = [f"é{i} 10.0.{i % 250}.7" for i in range(40_000)]
    docs = spark.createDataFrame([(1, " ".join(words), 2, "h", "s")], "doc_id long, text string, _id int, _hash string, _spans string")
    start = time.monotonic()
    redacted = personal_data.redact_personal_data(docs)
    assert redacted.columns == docs.columns
    assert redacted.first()["text"] == " ".join(f"é{i} <IP>" for i in range(40_000))
    assert time.monotonic() - start < 120


def test_running_values(spark):
    values = [random.Random(1).randrange(9) for _ in range(70 * 64 + 3)]
    frame = spark.createDataFrame([(values[:n],) for n in (0, 1, 64, 65, len(values))], "v array<int>")
    for combine, start in ((lambda a, b: a + b, 0), (F.greatest, -1)):
        for levels in (0, 1, 3):
            for v, got in frame.select("v", texts_module.running(F.col("v"), combine, F.lit(start), levels)).collect():
                plain = [sum(v[:i]) if start == 0 else max([-1, *v[:i]]) for i in range(len(v))] if len(v) < 99 else None
                assert got == plain or plain is None and got[-1] == (sum(v[:-1]) if start == 0 else max(v[:-1]))


def test_contexts_find_unseen_identifiers(spark):
    # made-up addresses: twelve plain ones teach the context, one is written in another way
    rows = [(i, f"Please write to user{i}@mail.example today") for i in range(12)]
    rows += [(20, "please write to anna.77(at)mail today"), (21, "version 2 of 3 parts"), (22, None)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, spans int")
    got = by_id(personal_data.personal_data(docs))
    assert got[20]["found"] == 1 and got[20]["spans"].startswith("email:16:") and got[21]["spans"] == ""
    redacted = by_id(personal_data.redact_personal_data(docs))
    assert redacted[3]["text"] == "Please write to <EMAIL> today" and redacted[21]["text"] == rows[-2][1]
    assert redacted[22]["text"] is None and redacted[3]["spans"] == 1


def test_pipeline_stages(spark, documents):
    import corpus_pipeline

    docs = documents
    labels = documents.sparkSession.createDataFrame([(3, 0)], "doc_id long, toxic int")
    assert toxicity.drop_toxic(docs, toxicity.fit_severity(docs, labels)).count() == docs.count()
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == documents.columns
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_pipeline_run_leaves_only_its_stages(spark, documents, empty, tmp_path):
    import corpus_pipeline

    labels = spark.createDataFrame([(3, 0), (4, 1)], "doc_id long, toxic int")
    folder = Path(shared_root(spark)) / "sensorlake" / "text"
    for name, docs, rows in (("some", documents, True), ("none", empty, False)):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        before = set(folder.glob("*"))
        packed = corpus_pipeline.run(spark, f"{tmp_path}/{name}")
        assert (packed.count() > 0) == rows
        made = {p.name.rsplit("-", 1)[0] for p in set(folder.glob("*")) - before}
        assert made == {f"pipeline-{stage}" for stage, _ in corpus_pipeline.STAGES}
