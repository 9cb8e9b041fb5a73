"""Language-model scores from Brown word classes.

A text's probability is the product of P(class | previous class) and
P(word | class) over its tokens.  Exchange clustering puts words into classes:
passes over the corpus move each of the CORE most frequent words to the class
that best explains the classes seen before and after it.  Then every other word
of the corpus chooses its class in the same way, once.

Words are numbered by frequency.  Every task knows the HEAD most frequent ones.
The rarer words, their counts and their classes stay in Spark tables, and only
their occurrences are joined to them.  The number of classes grows with the
corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.texts import text_or_empty, word_lists, word_table, written

HEAD = 1 << 18
CORE = 1 << 14
PASSES = 4
OTHER, END = 0, 1  # numbers of words beyond the head and of the end of a text; the head starts at 2
FLUSH = 400_000
GROUP_TOKENS = 1 << 20  # tokens that a task works on at a time
WORDS = word_table("".join(c for c in map(chr, range(128)) if c not in " \t\n\v\f\r"))


def classes_for(tokens: int) -> int:
    """Number of classes for a corpus: 40 for a hundred million tokens, 250 for a million million."""
    return max(8, round(tokens ** 0.2))


def discount_for(once: int, twice: int) -> float:
    """What each word's count gives up for words never seen, from how many words occur once and twice."""
    return min(0.9, max(0.1, once / max(1, once + 2 * twice)))


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, n) over the column ``text``; each task adds up its own words first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())],
                                              ["word", "n"])

        held: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                for words in word_lists(text.as_py(), WORDS):
                    held.update(words)
                    if len(held) > FLUSH:
                        yield out()
                        held.clear()
        if held:
            yield out()

    return (documents.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def numbered(documents: DataFrame, head: list[bytes]) -> DataFrame:
    """(row, id, held_out, ``codes`` of all tokens with the end, ``others``: the words beyond the head)."""
    known = documents.sparkSession.sparkContext.broadcast(head)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {w: i + 2 for i, w in enumerate(known.value)}
        end = np.array([END], np.int32)
        for batch in batches:
            first, codes, others, code_ends, other_ends, size = 0, [], [], [0], [0], 0
            for i, text in enumerate(batch.column(2), start=1):
                for words in word_lists(text.as_py(), WORDS):
                    code = np.fromiter(map(number.get, words, repeat(OTHER)), np.int32, len(words))
                    codes.append(code)
                    others += [words[j] for j in np.flatnonzero(code == OTHER)]
                    size += len(code)
                codes.append(end)
                size += 1
                code_ends.append(size)
                other_ends.append(len(others))
                if size > GROUP_TOKENS or i == batch.num_rows:
                    lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values) for ends, values in (
                        (code_ends, pa.array(np.concatenate(codes))), (other_ends, pa.array(others, pa.binary())))]
                    yield pa.RecordBatch.from_arrays([c.slice(first, i - first) for c in batch.columns[:2]] + lists,
                                                     ["id", "held_out", "codes", "others"])
                    first, codes, others, code_ends, other_ends, size = i, [], [], [0], [0], 0

    return documents.select("id", "held_out", F.col("text").cast("binary")).mapInArrow(
        encode, "id long, held_out boolean, codes array<int>, others array<binary>").withColumn(
        "row", F.monotonically_increasing_id())


def token_pairs(codes: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(place of the first, tokens before, tokens) over all texts of a batch, a bounded number at a time.

    Every text ends with END, which also stands before the first word of the next one.
    """
    word = codes.flatten().to_numpy()
    for a in range(0, len(word), GROUP_TOKENS):
        here = word[a:a + GROUP_TOKENS]
        yield a, np.concatenate((word[a - 1:a] if a else np.array([END], word.dtype), here[:-1])), here


def _added(frame: DataFrame, count, size: int) -> np.ndarray:
    """The sums of the arrays of ``size`` numbers that ``count`` gives for batches of ``frame``; ``size`` is fixed."""
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for part in count(batch):
                total += part
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], ["cell", "n"])

    found = frame.mapInArrow(cells, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size)
    out[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return out


def neighbour_counts(codes: DataFrame, classes: np.ndarray, n_classes: int, core: int) -> np.ndarray:
    """counts[side, word, class]: how often a class comes before (0) and after (1) each core word."""
    shared, size = codes.sparkSession.sparkContext.broadcast(classes), core * n_classes

    def count(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        of = shared.value
        for _, before, word in token_pairs(batch.column(0)):
            for side, (this, other) in enumerate(((word, before), (before, word))):
                near = this < core
                yield np.bincount(side * size + this[near].astype(np.int64) * n_classes + of[other[near]], minlength=2 * size)

    return _added(codes.select("codes"), count, 2 * size).reshape(2, core, n_classes)


def _preferences(near: np.ndarray, follow: np.ndarray, size: np.ndarray) -> np.ndarray:
    """What each word gains in each class, from the classes before (near[0]) and after it (near[1])."""
    gain = near[0] @ follow + near[1] @ follow.T - near[0].sum(axis=1)[:, None] * size
    gain[:, :2] = -np.inf
    return gain


def exchange(codes: DataFrame, head_counts: np.ndarray, n_words: float, n_classes: int, core: int = CORE,
             passes: int = PASSES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(class of each number, log class transitions, log class sizes) after clustering the core words.

    Each pass moves half of them to their best class, given the classes of
    their neighbours.  Moving all at once could swap words back and forth.
    Classes 0 and 1 are those of all other words and of END.  ``n_words``
    counts all words of the corpus.
    """
    total = len(head_counts) + 2
    core = min(core + 2, total)
    classes = np.zeros(total, np.int64)
    classes[END] = END
    words = np.arange(2, core)
    classes[words] = 2 + words % (n_classes - 2)
    weight = np.concatenate(([0, 0], head_counts))[:core]
    for step in range(passes + 1):
        near = neighbour_counts(codes, classes, n_classes, core)
        before, after = np.zeros((2, n_classes, n_classes))
        np.add.at(before, classes[:core], near[0])  # [class of a word, class before it]
        np.add.at(after, classes[:core], near[1])
        moves = np.maximum(before.T, after)  # [class, next class]; each side misses words outside the core
        moves[OTHER, OTHER] = max(0, n_words - weight.sum() - moves[OTHER, 1:].sum())  # something follows every word
        smooth = moves + 0.1
        follow = np.log(smooth / smooth.sum(axis=1, keepdims=True))
        size = np.log(np.bincount(classes[:core], weights=weight, minlength=n_classes) + 1.0)
        if step == passes:
            break
        turn = words[words // (n_classes - 2) % 2 == step % 2]
        classes[turn] = _preferences(near, follow, size)[turn].argmax(axis=1)
    return classes, follow, size


def choose_classes(codes: DataFrame, head: list[bytes], classes: np.ndarray, follow: np.ndarray, size: np.ndarray,
                   core: int) -> DataFrame:
    """(word, code, n, class) of every word outside the core, each in the class that suits its neighbours best."""
    n_classes = len(size)
    shared = codes.sparkSession.sparkContext.broadcast((head, classes, follow, size))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, of = shared.value[:2]
        first = len(of)
        words = pa.array([b"", b"", *words], pa.binary())
        for batch in batches:
            rare = batch.column(1).flatten().dictionary_encode()
            names, rare, seen = pa.concat_arrays([words, rare.dictionary]), rare.indices.to_numpy(), 0
            last = END
            for _, before, word in token_pairs(batch.column(0)):
                other = word == OTHER
                here = word.astype(np.int64)
                here[other] = first + rare[seen:seen + other.sum()]
                seen += int(other.sum())
                there = np.concatenate(([last], here[:-1]))
                last = here[-1]
                cells = np.concatenate([name[name >= core] * (2 * n_classes) + cell[name >= core] for name, cell in (
                    (here, of[before]), (there, n_classes + of[word]))])
                cells, n = np.unique(cells, return_counts=True)
                name, start = np.unique(cells // (2 * n_classes), return_index=True)
                ends = pa.array(np.append(start, len(cells)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(name)), pa.array(np.where(name < first, name, OTHER), pa.int32()),
                     pa.ListArray.from_arrays(ends, pa.array(cells % (2 * n_classes), pa.int32())),
                     pa.ListArray.from_arrays(ends, pa.array(n, pa.int32()))], ["word", "code", "cells", "ns"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        follow_, size_ = shared.value[2:]
        for batch in batches:
            for a in range(0, batch.num_rows, 4096):
                part = batch.slice(a, 4096)
                of = np.repeat(np.arange(part.num_rows), part.column(2).value_lengths().to_numpy())
                near = np.bincount(of * (2 * n_classes) + part.column(2).flatten().to_numpy(),
                                   part.column(3).flatten().to_numpy(), part.num_rows * 2 * n_classes)
                near = near.reshape(-1, 2, n_classes).transpose(1, 0, 2)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:2], pa.array(near[0].sum(axis=1).astype(np.int64)),
                     pa.array(_preferences(near, follow_, size_).argmax(axis=1), pa.int32())], ["word", "code", "n", "class"])

    lists = (codes.select("codes", "others")
             .mapInArrow(neighbours, "word binary, code int, cells array<int>, ns array<int>").groupBy("word").agg(
                 F.max("code").alias("code"), F.flatten(F.collect_list("cells")).alias("cells"),
                 F.flatten(F.collect_list("ns")).alias("ns")))
    return lists.mapInArrow(choose, "word binary, code int, n long, class int")


@dataclass(frozen=True)
class ClassModel:
    """Class probabilities, as log10.  Class 0 stands for words never seen in training.

    ``follow`` is [class, next class], ``unseen`` the probability of any such
    word after each class.  A seen word's probability in its class is its count
    less ``discount``, over ``size``.
    """

    follow: np.ndarray
    unseen: np.ndarray
    size: np.ndarray
    discount: float

    @classmethod
    def estimate(cls, moves: np.ndarray, size: np.ndarray, words: np.ndarray, discount: float) -> ClassModel:
        """From class transitions and, for each class, its tokens and distinct words."""
        moves = moves + 0.1
        moves[:, 0] = 0  # unseen words take their share of the classes' own probability
        moves[0] = np.where(np.arange(len(size)) > 0, size + 0.1, 0)
        share = moves / moves.sum(axis=1, keepdims=True)
        left = np.where(size > 0, discount * words / np.maximum(size, 1), 1.0)
        left[END] = 0.0
        with np.errstate(divide="ignore"):
            return cls(np.log10(share), np.log10(share @ left), size, discount)

    def in_class(self, group: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Log probability of seen words within their class, from their counts; an end is all that its class holds."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(group == END, 0.0, np.log10((n - self.discount) / self.size[group]))


def rare_tokens(codes: DataFrame, classes: np.ndarray, rare_words: DataFrame) -> DataFrame:
    """Occurrences of words beyond the head: row, held_out, classes ``before``, ``class`` and ``after``, count ``n``.

    ``after`` is -1 where another such word follows, which then accounts for the step between them.
    """
    shared = codes.sparkSession.sparkContext.broadcast(classes)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = np.concatenate(([-1], shared.value[1:]))
        for batch in batches:
            word = batch.column(2).flatten().to_numpy()
            ends = np.cumsum(batch.column(2).value_lengths().to_numpy())
            place = np.flatnonzero(word == OTHER)
            row = pa.array(np.searchsorted(ends, place, "right"))
            before = np.where(place > 0, of[word[place - 1]], END)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), batch.column(1).take(row), pa.array(place), pa.array(before, pa.int32()),
                 pa.array(of[word[place + 1]], pa.int32()), batch.column(3).flatten()],
                ["row", "held_out", "place", "before", "after", "word"])

    found = codes.select("row", "held_out", "codes", "others").mapInArrow(
        find, "row long, held_out boolean, place long, before int, after int, word binary")
    known = found.join(rare_words.select("word", "n", "class"), "word", "left").withColumns(
        {"n": F.coalesce("n", F.lit(0)), "class": F.coalesce("class", F.lit(OTHER))})
    # where the word before is rare too, it is the one before in this table
    in_text = Window.partitionBy("row").orderBy("place")
    return known.withColumn("before", F.when(F.col("before") < 0, F.lag("class").over(in_text)).otherwise(F.col("before"))
                            ).select("row", "held_out", "before", "class", "after", "n")


def class_scores(documents: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                 head: int = HEAD, core: int = CORE, n_classes: int | None = None) -> DataFrame:
    """One row per document: id, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    Tokens are the words and one end of text; all counts come from the
    documents that are not held out.  ``base_score`` is the log10 probability
    under a unigram model with one added to each count, ``score`` that under
    the class model.  NULL texts have only their end.  A NULL ``held_out`` is
    false, ids may repeat or be NULL, and an empty table gives no rows.  Without
    training documents, all words count as never seen.
    """
    source = documents.select(F.col(id_col).cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                              text_or_empty(text_col).alias("text"))
    counts = written(word_counts(source.where("NOT held_out")), "word-counts")
    ends = source.where("NOT held_out").count()
    once = lambda k: F.count(F.when(F.col("n") == k, 1)).alias(f"n{k}")
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("words"), once(1), once(2)).first()
    n, vocabulary = sums["n"] + ends, sums["words"] + (ends > 0)
    top = counts.orderBy(F.desc("n"), "word").limit(head).toArrow()
    words, head_counts = top.column("word").to_pylist(), top.column("n").to_numpy().astype(float)
    codes = written(numbered(source, words), "word-codes")

    training, n_classes = codes.where("NOT held_out"), n_classes or classes_for(n)
    classes, follow, size = exchange(training, head_counts, sums["n"], n_classes, core)
    tail = written(choose_classes(training, words, classes, follow, size, min(core + 2, len(classes))), "word-classes")
    chosen = tail.where(F.col("code") > OTHER).select("code", "class").toArrow()  # at most ``head`` rows
    classes[chosen.column("code").to_numpy()] = chosen.column("class").to_numpy()
    rare_words = tail.where(F.col("code") == OTHER)
    rare = written(rare_tokens(codes, classes, rare_words), "rare-words")

    number_counts = np.concatenate(([0, ends], head_counts))
    model = ClassModel.estimate(*_class_counts(training, rare.where("NOT held_out"), rare_words, classes, number_counts, n_classes),
                                discount_for(sums["n1"], sums["n2"]))
    return _scored(codes, rare, model, classes, number_counts).select(
        F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(n + vocabulary + 1))).alias("base_score"),
        F.col("model").alias("score"))


def _class_counts(training: DataFrame, rare: DataFrame, rare_words: DataFrame, classes: np.ndarray,
                  number_counts: np.ndarray, n_classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Transitions between classes, and the tokens and distinct words of each class."""
    shared = training.sparkSession.sparkContext.broadcast(classes)

    def count(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, before, word in token_pairs(batch.column(0)):
            both = (before != OTHER) & (word != OTHER)
            yield np.bincount(shared.value[before[both]] * n_classes + shared.value[word[both]], minlength=n_classes ** 2)

    moves = _added(training.select("codes"), count, n_classes ** 2).reshape(n_classes, n_classes)
    steps = rare.select(F.inline(F.array(F.struct(F.col("before").alias("a"), F.col("class").alias("b")),
                                         F.struct(F.col("class").alias("a"), F.col("after").alias("b")))))
    for a, b, n in steps.where("b >= 0").groupBy("a", "b").count().collect():  # one row for each pair of classes
        moves[a, b] += n
    size = np.bincount(classes, weights=number_counts, minlength=n_classes)
    words = np.bincount(classes[2:], minlength=n_classes).astype(float)
    for group, n, different in rare_words.groupBy("class").agg(F.sum("n"), F.count(F.lit(1))).collect():
        size[group] += n
        words[group] += different
    return moves, size, words


def _scored(codes: DataFrame, rare: DataFrame, model: ClassModel, classes: np.ndarray, number_counts: np.ndarray) -> DataFrame:
    """(id, held_out, n_tokens, n_known, base, model) of every text."""
    shared = codes.sparkSession.sparkContext.broadcast((model, classes, number_counts))

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model_, of, counts = shared.value
        for batch in batches:
            lengths = batch.column(3).value_lengths().to_numpy()
            text_ends, sums = np.cumsum(lengths), np.zeros((3, len(lengths)))
            for first, before, word in token_pairs(batch.column(3)):
                text = np.searchsorted(text_ends, np.arange(first, first + len(word)), "right")
                group, n = of[word], counts[word]
                # the step from a rare word is counted with that word
                step = np.where(before == OTHER, 0.0, model_.follow[of[before], group])
                value = np.where(word == OTHER, 0.0, step + model_.in_class(group, n))
                for i, x in enumerate((value, np.log10(n + 1), n > 0)):
                    sums[i] += np.bincount(text, x, len(lengths))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(lengths, pa.int64()), *map(pa.array, sums)],
                ["row", "id", "held_out", "n_tokens", "model", "base", "known"])

    def uncommon(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model_ = shared.value[0]
        for batch in batches:
            before, group, after, n = (c.to_numpy() for c in batch.columns[1:])
            value = np.where(group == OTHER, model_.unseen[before], model_.follow[before, group] + model_.in_class(group, n))
            value += np.where(after >= 0, model_.follow[group, after], 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(value), pa.array(np.log10(n + 1.0)),
                                              pa.array((n > 0).astype(float))], ["row", "model", "base", "known"])

    texts = codes.select("row", "id", "held_out", "codes").mapInArrow(
        common, "row long, id long, held_out boolean, n_tokens long, model double, base double, known double")
    values = ("model", "base", "known")
    extra = (rare.select("row", "before", "class", "after", "n").mapInArrow(
        uncommon, "row long, model double, base double, known double")
        .groupBy("row").agg(*(F.sum(v).alias(f"rare_{v}") for v in values)))
    total = {v: F.col(v) + F.coalesce(f"rare_{v}", F.lit(0.0)) for v in values}
    return texts.join(extra, "row", "left").select(
        "id", "held_out", "n_tokens", total["known"].cast("long").alias("n_known"), total["base"].alias("base"),
        total["model"].alias("model"))
