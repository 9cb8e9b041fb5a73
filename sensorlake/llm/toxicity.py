"""Toxicity severity by cumulative-link ordinal regression on sparse word features.

The model gives P(grade > k) = sigmoid(score - threshold_k).  All thresholds
share one weight per feature, and the expected severity is the mean grade under
these probabilities.  Where labels only tell toxic from not, there is a single
threshold, and the severity says no more than the probability of being toxic.  Features are words and their beginnings, so that inflected
forms, each of them rare, count together.  They are chosen and the model is
fitted on a bounded sample of labelled documents; every document is scored over
its whole text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.texts import written

WORD = re.compile(r"[^\W\d_]+")
MAX_TRAINING_ROWS = 20_000
VOCABULARY, DOCUMENTS_PER_FEATURE = 2_048, 4  # features: this many, or more where there are more documents to learn from
STEM, LONGEST_STEM = 4, 12  # lengths of the word beginnings that are features besides the words
FOLDS = 4
SLICE = 64  # documents whose words a task holds at once


@dataclass(frozen=True)
class SeverityModel:
    """Weights of the features, and a threshold between each two neighbours of ``grades``, the first of which is 0."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]
    grades: tuple[int, ...]

    @cached_property
    def stems(self) -> frozenset[str]:
        return frozenset(w[:STEM] for w in self.weights)

    def above(self, counts: dict[str, int]) -> np.ndarray:
        """P(grade > g) for each grade g but the highest, given word counts."""
        held = feature_counts({w: n for w, n in counts.items() if w[:STEM] in self.stems})
        score = sum(self.weights[f] * np.log1p(held[f]) for f in self.weights.keys() & held.keys())
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - score, -500, 500)))


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of at most SLICE rows."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            yield batch.slice(at, SLICE)


def word_counts(text: str | None) -> Counter:
    return Counter(WORD.findall((text or "").lower()))


def feature_counts(words: dict[str, int]) -> dict[str, int]:
    """Counts of the words and of their beginnings."""
    held = dict(words)
    for word, n in words.items():
        for end in range(STEM, min(len(word), LONGEST_STEM + 1)):
            held[word[:end]] = held.get(word[:end], 0) + n
    return held


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, width: int,
                l2: float = 0.1, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and increasing thresholds of the cumulative-link model, by full-batch Adam.

    Entry i of the sparse matrix is ``values[i]`` at (``rows[i]``, ``columns[i]``).
    Grades are 0, 1, ... and each must occur.
    """
    n, cuts = len(grades), int(grades.max())
    share = np.array([np.mean(grades <= k) for k in range(cuts)])
    start = np.log(share / (1 - share))
    # thresholds are the first one and the logarithms of the gaps, which keeps them in order
    theta = np.concatenate((np.zeros(width), start[:1], np.log(np.maximum(np.diff(start), 1e-3))))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    is_grade = np.arange(-1, cuts + 1)  # bounds of grade g: cut g-1 and cut g, with infinite outer cuts
    for step in range(1, steps + 1):
        w, gaps = theta[:width], np.exp(theta[width + 1:])
        cut = theta[width] + np.concatenate(([0.0], np.cumsum(gaps)))
        score = np.bincount(rows, weights=w[columns] * values, minlength=n)
        below = 1 / (1 + np.exp(np.clip(score[:, None] - cut, -500, 500)))  # P(grade <= k)
        padded = np.hstack((np.zeros((n, 1)), below, np.ones((n, 1))))
        slope = padded * (1 - padded)
        at = np.arange(n)
        mass = np.maximum(padded[at, grades + 1] - padded[at, grades], 1e-12)
        d_cut = np.zeros((n, len(is_grade)))
        d_cut[at, grades + 1] -= slope[at, grades + 1] / mass
        d_cut[at, grades] += slope[at, grades] / mass
        d_score = -d_cut.sum(axis=1)
        d_cuts = d_cut[:, 1:-1].sum(axis=0)
        gradient = np.concatenate((
            np.bincount(columns, weights=values * d_score[rows], minlength=width) + l2 * w,
            [d_cuts.sum()], gaps * np.cumsum(d_cuts[::-1])[::-1][1:])) / n
        first += 0.1 * (gradient - first)
        second += 0.001 * (gradient**2 - second)
        theta -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
    return theta[:width], theta[width] + np.concatenate(([0.0], np.cumsum(np.exp(theta[width + 1:]))))


def fit_severity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 grade_col: str = "toxic", max_rows: int = MAX_TRAINING_ROWS) -> SeverityModel | None:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their id; equal
    texts count once, with their highest grade.

    Labels are whole numbers, higher for worse; 0 or less means clean.  Grades
    may leave out numbers.  NULL labels and labels without a document are
    ignored.  Repeated ids count as further labels.  Returns None when no
    document is clean or none is toxic, as with empty tables.

    One ordinal fit over all grades learns the weights and thresholds.  Each
    document is also scored by such a fit on other documents, since a fit
    overrates its own.  An ordinal fit of the grades to these scores then sets
    the scale of the weights and the thresholds.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(grade_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.greatest(F.col(grade_col).cast("int"), F.lit(0)).alias("grade"))
              .orderBy(F.xxhash64("id"), "id", "grade").limit(max_rows))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = [feature_counts(word_counts(t.as_py())) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([list(c) for c in counts], pa.list_(pa.string())),
                 pa.array([list(c.values()) for c in counts], pa.list_(pa.int32()))], ["grade", "fold", "words", "counts"])

    # at most max_rows small rows, so the broadcast is bounded
    sample = written(documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
                     .join(F.broadcast(chosen), "id").groupBy("text").agg(F.max("grade").alias("grade")).select("grade", "text")
                     .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int"))
                     .mapInArrow(count, "grade int, fold int, words array<string>, counts array<int>"), "severity")
    totals = {r["fold"]: (r["n"], r["toxic"]) for r in sample.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("grade") > 0).alias("toxic")).collect()}
    n, n_toxic = (sum(t[i] for t in totals.values()) for i in (0, 1))
    if not 0 < n_toxic < n:
        return None

    # The features whose share of toxic documents differs most from the overall share, by log-likelihood ratio: once
    # over all documents (fold -1) and once without each fold.
    sets = {-1: (n, n_toxic)} | {k: (n - a, n_toxic - b) for k, (a, b) in totals.items() if 0 < n_toxic - b < n - a}
    words = written(sample.select((F.col("grade") > 0).alias("toxic"), "fold", F.explode("words").alias("word")).groupBy("word").agg(
        *[c for k in sets for c in (F.count_if(F.col("fold") != k).alias(f"n{k}"),
                                    F.count_if((F.col("fold") != k) & F.col("toxic")).alias(f"toxic{k}"))]), "severity-words")

    def telling(k: int) -> dict[str, int]:
        held, toxic_, rate = F.col(f"n{k}"), F.col(f"toxic{k}"), sets[k][1] / sets[k][0]

        def surprise(count_: Column, share: float) -> Column:
            return F.when(count_ > 0, count_ * F.log(count_ / (held * share))).otherwise(0.0)

        evidence = surprise(toxic_, rate) + surprise(held - toxic_, 1 - rate)
        best = words.where(held > 0).select("word", evidence.alias("evidence")).orderBy(F.desc("evidence"), "word")
        return {r["word"]: i for i, r in enumerate(best.limit(max(VOCABULARY, n // DOCUMENTS_PER_FEATURE)).collect())}

    vocabularies = {k: telling(k) for k in sets}
    wanted = sorted(set().union(*vocabularies.values()))
    kept = F.filter(F.arrays_zip("words", "counts"), lambda x: x["words"].isin(wanted))
    sampled = sample.select("grade", "fold", kept["words"].alias("words"), kept["counts"].alias("counts")).toArrow()
    grades, grade = np.unique(sampled.column("grade").to_numpy(), return_inverse=True)
    fold = sampled.column("fold").to_numpy()
    number = {w: i for i, w in enumerate(wanted)}
    rows = np.repeat(np.arange(n), pc.list_value_length(sampled.column("words")).to_numpy())
    features = np.array([number[w] for w in pc.list_flatten(sampled.column("words")).to_pylist()], np.int64)
    counts = pc.list_flatten(sampled.column("counts")).to_numpy().astype(float)

    def fitted(k: int) -> tuple[np.ndarray, np.ndarray]:
        """Weights of all wanted features, and the thresholds, from the documents outside fold k."""
        column = np.array([vocabularies[k].get(w, -1) for w in wanted], np.int64)
        used = fold != k
        inside = (column[features] >= 0) & used[rows]
        weights_, cut = fit_ordinal((np.cumsum(used) - 1)[rows[inside]], column[features[inside]], np.log1p(counts[inside]),
                                    np.unique(grade[used], return_inverse=True)[1], len(vocabularies[k]))
        return np.where(column >= 0, np.append(weights_, 0.0)[column], 0.0), cut

    weights, thresholds = fitted(-1)
    unseen = np.zeros(n)
    for k in sets.keys() - {-1}:
        unseen += (fold == k) * np.bincount(rows, weights=fitted(k)[0][features] * np.log1p(counts), minlength=n)
    scale, cuts = fit_ordinal(np.arange(n), np.zeros(n, np.int64), unseen, grade, 1)
    if scale[0] > 0:  # otherwise there are too few documents to tell
        weights, thresholds = weights * scale[0], cuts
    return SeverityModel({w: float(weights[number[w]]) for w in vocabularies[-1]}, tuple(map(float, thresholds)),
                         tuple(map(int, grades)))


def score_severity(documents: DataFrame, model: SeverityModel | None, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(id, ``toxic_probability``, ``expected_severity``, ``toxic``) of every document.

    ``toxic_probability`` is that of any grade above 0, and ``toxic`` says that
    it exceeds one half.  NULL texts are scored as empty, and repeated ids give
    a row each.  Without a model every document scores 0.
    """
    steps = np.diff(model.grades) if model else np.zeros(1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = np.array([model.above(word_counts(t.as_py())) if model else np.zeros(1) for t in batch.column(1)])
            above = above.reshape(batch.num_rows, len(steps))
            any_grade = above[:, 0] if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(any_grade), pa.array(above @ steps), pa.array(any_grade > 0.5)],
                ["id", "toxic_probability", "expected_severity", "toxic"])

    return (documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string"))
            .mapInArrow(score, "id long, toxic_probability double, expected_severity double, toxic boolean")
            .withColumnRenamed("id", id_col))


def drop_toxic(documents: DataFrame, model: SeverityModel | None, text_col: str = "text") -> DataFrame:
    """The documents, all columns unchanged, without those the model finds toxic."""
    schema = documents.schema
    at = schema.fieldNames().index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array([model is None or bool(model.above(word_counts(t.as_py()))[0] <= 0.5)
                                         for t in batch.column(at)], pa.bool_()))

    return documents.mapInArrow(keep, schema)
