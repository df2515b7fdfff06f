"""Toxicity of documents and of their sentences, learned from document labels alone.

A document is toxic when at least one of its sentences is. A sentence's score is
a logistic function of its marks: words and beginnings of words. The scores of
all sentences join by noisy-or, 1 - product(1 - score), and the weights are fitted
so that this agrees with the labels of documents. The fitted model then also says
which sentences are to blame.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_analytics.llm.staging import staged
from campaign_analytics.llm.text import Words, blocks, column_bytes, mix, span_hashes
from campaign_analytics.operators.broadcast import broadcast_small

#: Bytes that separate words: all of ASCII but letters and digits.
NOT_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

SENTENCE_END = np.zeros(256, bool)
SENTENCE_END[[ord(c) for c in ".!?\n"]] = True

#: Lengths in bytes of the word beginnings that are marks beside whole words.
BEGINNINGS = (4, 5, 6, 7, 8)


@dataclass(frozen=True)
class Model:
    marks: np.ndarray  # hashes, sorted
    weights: np.ndarray
    bias: float


def marks_of(column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' words, and for every mark its hash, its word and its sentence.

    Sentences are numbered over the whole column; one never spans two texts.
    """
    words = Words(column, lower=True, between=NOT_WORD)
    new = np.zeros(len(words.data) + 1, np.int64)
    new[1:] = SENTENCE_END[words.data]
    new[words.offsets] = 1
    sentence = np.cumsum(new)[words.start]
    value, word = [words.hashes()], [np.arange(len(words.start))]
    for n in BEGINNINGS:
        longer = np.flatnonzero(words.end - words.start > n)
        value.append(mix(span_hashes(words.data, words.start[longer], words.start[longer] + n) + np.uint64(n)))
        word.append(longer)
    word = np.concatenate(word)
    return words, np.concatenate(value), word, sentence[word]


def found_marks(marks: np.ndarray, value: np.ndarray, sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``marks`` (sorted) each sentence has, as pairs of sentence and place in ``marks``, sorted and without repeats."""
    if not len(marks):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    likely = np.zeros(1 << 16, bool)
    likely[(marks >> np.uint64(48)).astype(np.int64)] = True
    maybe = np.flatnonzero(likely[(value >> np.uint64(48)).astype(np.int64)])
    at = np.minimum(np.searchsorted(marks, value[maybe]), len(marks) - 1)
    known = marks[at] == value[maybe]
    return np.divmod(np.unique(sentence[maybe[known]] * len(marks) + at[known]), len(marks))


def fit(marks: np.ndarray, examples: pa.Table, penalty: float = 0.001, steps: int = 500) -> Model:
    """Noisy-or model of sentences from labels of documents, given as ``sentence_kinds`` returns them."""
    toxic, plain = examples["toxic"].to_numpy() == 1, examples["plain"].to_numpy()
    times, sizes, col = (examples[c].combine_chunks().flatten().to_numpy() for c in ("times", "sizes", "marks"))
    doc = np.repeat(np.arange(len(toxic)), pc.list_value_length(examples["times"]).to_numpy())
    row = np.repeat(np.arange(len(sizes)), sizes)

    x = np.zeros(len(marks) + 1)
    x[-1] = -6.0
    m, v = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        z = np.bincount(row, weights=x[col], minlength=len(sizes)) + x[-1]
        p, p0 = 1 / (1 + np.exp(-z)), 1 / (1 + np.exp(-x[-1]))
        clean = np.bincount(doc, weights=times * np.logaddexp(0, z), minlength=len(toxic)) + plain * np.logaddexp(0, x[-1])
        pull = np.where(toxic, 1 / np.expm1(np.maximum(clean, 1e-9)), -1.0)
        g = times * p * pull[doc]
        gradient = np.append(np.bincount(col, weights=g[row], minlength=len(marks)), g.sum() + p0 * (plain * pull).sum()) / len(toxic)
        gradient[:-1] -= penalty * x[:-1] / 10
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient ** 2
        x += 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return Model(marks, x[:-1], float(x[-1]))


def sentence_scores(model: Model, column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' words; per sentence its text's row, first and last word, and score."""
    words, value, word, sentence = marks_of(column)
    numbers, first = np.unique(sentence[:len(words.start)], return_index=True)
    last = np.append(first[1:], len(words.start)) - 1 if len(first) else first
    row, col = found_marks(model.marks, value, sentence)
    z = np.bincount(np.searchsorted(numbers, row), weights=model.weights[col], minlength=len(numbers)) + model.bias
    return words, words.row[first], first, last, 1 / (1 + np.exp(-z))


def telling_marks(texts: DataFrame, n_marks: int, min_docs: int) -> np.ndarray:
    """The ``n_marks`` marks most tied to toxic texts, of those in ``min_docs`` or more, sorted."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                words, value, word, _ = marks_of(block.column("text"))
                names, which = np.unique(value, return_inverse=True)
                mark, row = np.divmod(np.unique(which * block.num_rows + words.row[word]), block.num_rows)
                toxic = block.column("toxic").to_numpy() == 1
                seen, bad = np.bincount(mark, minlength=len(names)), np.bincount(mark, toxic[row], len(names))
                yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(seen), pa.array(bad)], ["mark", "seen", "bad"])

    rate = texts.agg(F.avg("toxic")).first()[0]
    expected = F.col("seen") * rate
    tie = (F.col("bad") - expected) / F.sqrt(expected * (1 - rate) + 1)
    found = (
        texts.mapInArrow(count, "mark long, seen long, bad double")
        .groupBy("mark").agg(F.sum("seen").alias("seen"), F.sum("bad").alias("bad"))
        .where((F.col("seen") >= min_docs) & (tie > 2)).orderBy(tie.desc(), "mark").limit(n_marks).select("mark").collect()
    )
    return np.sort(np.array([r.mark for r in found], np.int64).view(np.uint64))


def sentence_kinds(texts: DataFrame, marks: np.ndarray, max_marks: int) -> DataFrame:
    """Per text the sentences without marks (``plain``) and the kinds of others: sentences with the same marks.

    ``times`` and ``sizes`` hold a number for each kind, the sentences of it and its
    marks; ``marks`` holds the places of those marks. Kinds with more than
    ``max_marks`` marks in all are picked by a hash, and the text's others left out.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                words, value, word, sentence = marks_of(block.column("text"))
                numbers, first = np.unique(sentence[:len(words.start)], return_index=True)
                at, mark = found_marks(marks, value, sentence)
                marked, start, size = np.unique(at, return_index=True, return_counts=True)
                owner = words.row[first]
                plain = np.bincount(owner, minlength=block.num_rows)
                owner = owner[np.searchsorted(numbers, marked)]
                plain -= np.bincount(owner, minlength=block.num_rows)
                kind = np.add.reduceat(mix(marks[mark]), start) if len(start) else np.zeros(0, np.uint64)
                order = np.lexsort((kind, owner))
                new = np.ones(len(order), bool)
                new[1:] = (np.diff(owner[order]) != 0) | (kind[order][1:] != kind[order][:-1])
                one, times = order[new], np.diff(np.append(np.flatnonzero(new), len(order)))
                edges = np.searchsorted(owner[one], np.arange(block.num_rows + 1))
                rows = []
                for a, b in zip(edges, edges[1:]):
                    b = a + np.searchsorted(np.cumsum(size[one[a:b]]), max_marks, "right")
                    held = [mark[start[i]:start[i] + size[i]] for i in one[a:b]]
                    rows.append((times[a:b], size[one[a:b]], np.concatenate([np.zeros(0, np.int64), *held])))
                lists = [pa.array(c, pa.list_(pa.int64())) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([block.column("toxic"), pa.array(plain), *lists], ["toxic", "plain", "times", "sizes", "marks"])

    return texts.mapInArrow(extract, "toxic int, plain long, times array<long>, sizes array<long>, marks array<long>")


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 4_000, n_marks: int = 500, min_docs: int = 5,
          max_marks: int = 1_000) -> Model:
    """The model fitted to at most ``max_documents`` labelled documents, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Marks are counted and chosen by
    Spark. The driver gets at most ``n_marks`` of them and, for each document, at most
    ``max_marks`` places of marks (see ``sentence_kinds``), however long the texts are.
    """
    sample = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()) \
        .select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    texts = staged(docs.select("doc_id", "text").join(broadcast_small(sample), "doc_id").select("toxic", "text"), "labelled_texts")
    least, most = texts.agg(F.min("toxic"), F.max("toxic")).first()
    if least == most:
        return Model(np.zeros(0, np.uint64), np.zeros(0), 20.0 if least == 1 else -20.0)
    marks = telling_marks(texts, n_marks, min_docs)
    return fit(marks, sentence_kinds(texts, marks, max_marks).toArrow())


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Per document its toxicity (0 to 1) and the sentence that speaks most for it.

    Returns ``doc_id``, ``score``, ``worst_sentence`` and ``worst_score``. A text
    without words, or null, scores 0 and has no sentence. Repeated rows are scored
    each; other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                words, row, first, last, p = sentence_scores(model, block.column("text"))
                clean = np.bincount(row, weights=np.log1p(-np.minimum(p, 1 - 1e-12)), minlength=block.num_rows)
                order = np.lexsort((-first, p, row))
                worst = order[np.append(np.diff(row[order]) > 0, True)] if len(order) else order
                sentence, top = [None] * block.num_rows, [None] * block.num_rows
                texts, _ = column_bytes(block.column("text"))
                for i in worst:
                    sentence[row[i]] = texts[words.start[first[i]]:words.end[last[i]]].tobytes().decode()
                    top[row[i]] = p[i]
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(-np.expm1(clean)), pa.array(sentence, pa.string()), pa.array(top, pa.float64())],
                    ["doc_id", "score", "worst_sentence", "worst_score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, score double, worst_sentence string, worst_score double")
