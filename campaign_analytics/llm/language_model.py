"""Log-probabilities of texts under a log-bilinear neural language model.

The model predicts the class of the next token from the classes of the two before
it, and then the word within its class from the token before. A frequent word is a
class of its own. Every other word of the training text has a vector, fitted to the
tokens that it follows anywhere in that text; words with like vectors share a class.
So the vocabulary grows with the text, and every word, also one never seen, has a
normalised probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_analytics.llm.staging import staged
from campaign_analytics.llm.text import Words, blocks, sums_by_row

#: What a word's vector is fitted to: the token before it, which is the end of a text
#: (also what stands before a text), any other word, or one of the frequent words.
ANCHORS = 128
END, OTHER = 0, 1

#: The anchors, with OTHER for words that are not looked up in memory, and the classes of like words.
CLASSES = 192

#: Length of a word's vector, and the occurrences that its prior counts for.
WIDTH = 8
PRIOR = 2.0
VECTOR = [f"v{i}" for i in range(WIDTH)]

#: Words with at least this share of the training tokens are looked up in memory;
#: there can be no more of them than 1 / share. The others are looked up by a join.
LOOKUP_SHARE = 1e-6

#: Distinct values that a task gathers before it merges them.
MERGE_AT = 2_000_000


def counted(values: Callable[[pa.RecordBatch], np.ndarray], name: str):
    """A batch function that yields each distinct value of a task with its count."""
    def merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return keys, np.bincount(at, weights=np.concatenate([n for _, n in parts])).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for block in blocks(batch):
                parts.append(np.unique(values(block), return_counts=True))
                if sum(len(k) for k, _ in parts) > MERGE_AT:
                    parts = [merge(parts)]
                    if len(parts[0][0]) > MERGE_AT // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in parts.pop()], [name, "n"])
        if parts:
            keys, n = merge(parts)
            for i in range(0, len(keys), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(keys[i:i + 100_000]), pa.array(n[i:i + 100_000])], [name, "n"])

    return run


def lookup(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each value's place in the sorted ``table``, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


def token_classes(words: Words, hashes: np.ndarray, known: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Class of every token, a text's end included, of the two before it, and the token's text.

    ``known`` holds hashes of words, sorted, and ``classes`` their classes.
    """
    own = lookup(known, hashes)
    n = len(words.count)
    kind = np.full(len(hashes) + n, END)
    kind[np.arange(len(hashes)) + words.row] = np.where(own < 0, OTHER, classes[own]) if len(known) else OTHER
    row = np.repeat(np.arange(n), words.count + 1)
    padded = np.concatenate([[END, END], kind])
    start = np.cumsum(words.count + 1) - words.count - 1
    before, last = padded[:-2].copy(), padded[1:-1].copy()
    before[start] = last[start] = END
    second = start[words.count > 0] + 1
    before[second] = END
    return kind, before, last, row


@dataclass(frozen=True)
class Anchors:
    """Vectors of the anchors, and how often each stands before a token."""

    vectors: np.ndarray
    share: np.ndarray

    @classmethod
    def of(cls, pairs: np.ndarray) -> Anchors:
        """From the counts of (anchor, next anchor), by the main directions in which they differ from chance."""
        n = pairs.sum() + ANCHORS
        share, after = (pairs.sum(axis=1) + 1) / n, (pairs.sum(axis=0) + 1) / n
        lift = np.log((pairs + 1) / (np.outer(share, after) * n + 1))
        vectors = np.linalg.svd(np.sqrt(share)[:, None] * lift * np.sqrt(after))[0][:, :WIDTH] / np.sqrt(share)[:, None]
        vectors -= share @ vectors
        vectors /= np.maximum(1, np.linalg.norm(vectors, axis=1, keepdims=True) / 3)
        return cls(vectors.astype(np.float32), (share / share.sum()).astype(np.float32))

    def lifts(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """exp(word . anchor) for all pairs, and its mean over the anchors."""
        lift = np.exp(words @ self.vectors.T)
        return lift, lift @ self.share

    def fit(self, n: np.ndarray, total: np.ndarray, steps: int = 4) -> np.ndarray:
        """Each word's vector, the likeliest one by Newton's method.

        The anchor before a word has the probability share * exp(word . anchor), normalised.
        ``n`` counts the word and ``total`` sums the anchors before it, which is all that the fit needs.
        """
        squares = np.einsum("gi,gj->gij", self.vectors, self.vectors).reshape(ANCHORS, -1)
        words = np.zeros((len(n), WIDTH), np.float32)
        n = n.astype(np.float32)[:, None]
        for _ in range(steps):
            lift, mean = self.lifts(words)
            chance = lift * (self.share / mean[:, None])
            expected = chance @ self.vectors
            bend = n[:, :, None] * ((chance @ squares).reshape(-1, WIDTH, WIDTH) - expected[:, :, None] * expected[:, None, :])
            step = np.linalg.solve(bend + PRIOR * np.eye(WIDTH, dtype=np.float32), (total - n * expected - PRIOR * words)[:, :, None])[:, :, 0]
            words += step / np.maximum(1, np.linalg.norm(step, axis=1, keepdims=True))
        return words

    def weights(self, n: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Each word's weight within its class after every anchor."""
        lift, mean = self.lifts(words)
        return lift * ((n + 0.5) / mean)[:, None]


def like_words(vectors: np.ndarray, n: np.ndarray, groups: int, rounds: int = 10, seed: int = 5) -> np.ndarray:
    """A group for each word by k-means, a word counting as often as it occurs."""
    if len(n) <= groups:
        return np.arange(len(n))
    centre = vectors[np.random.default_rng(seed).choice(len(n), groups, replace=False, p=n / n.sum())]
    for _ in range(rounds):
        group = np.concatenate([np.argmax(vectors[i:i + 100_000] @ centre.T - (centre ** 2).sum(axis=1) / 2, axis=1)
                                for i in range(0, len(n), 100_000)])
        held = np.maximum(np.bincount(group, weights=n, minlength=groups), 1e-9)
        mean = np.stack([np.bincount(group, weights=n * v, minlength=groups) / held for v in vectors.T], axis=1)
        centre = np.where((held >= 1)[:, None], mean, centre).astype(np.float32)
    return group


def word_vectors(training: DataFrame, frequent: np.ndarray) -> tuple[Anchors, DataFrame]:
    """The anchors, and ``word``, ``n``, its vector and ``mean`` (the log of its mean lift) for every word of the text."""
    own = np.arange(len(frequent)) + 2

    def pairs(block: pa.RecordBatch) -> np.ndarray:
        words = Words(block.column("text"), lower=True)
        kind, _, last, _ = token_classes(words, words.hashes(), frequent, own)
        return last * ANCHORS + kind

    seen = training.mapInArrow(counted(pairs, "pair"), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(ANCHORS ** 2)
    matrix[seen["pair"].to_numpy()] = seen["n"].to_numpy()
    anchors = Anchors.of(matrix.reshape(ANCHORS, ANCHORS))

    def merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        sums = np.concatenate([x for _, x in parts])
        return keys, np.stack([np.bincount(at, weights=x, minlength=len(keys)) for x in sums.T], axis=1)

    def rows(keys: np.ndarray, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(keys), 50_000):
            part = sums[i:i + 50_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[i:i + 50_000].view(np.int64)), pa.array(part[:, 0].astype(np.int64)), *[pa.array(x.astype(np.float32)) for x in part[:, 1:].T]],
                ["word", "n", *VECTOR])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one_and_vector = np.concatenate([np.ones((ANCHORS, 1)), anchors.vectors], axis=1)
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for block in blocks(batch):
                words = Words(block.column("text"), lower=True)
                hashes = words.hashes()
                _, _, last, _ = token_classes(words, hashes, frequent, own)
                parts.append(merge([(hashes, one_and_vector[last[np.arange(len(hashes)) + words.row]])]))
                if sum(len(k) for k, _ in parts) > MERGE_AT // 4:
                    parts = [merge(parts)]
                    if len(parts[0][0]) > MERGE_AT // 8:
                        yield from rows(*parts.pop())
        if parts:
            yield from rows(*merge(parts))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.stack([batch.column(c).to_numpy() for c in VECTOR], axis=1).astype(np.float32)
            vectors = anchors.fit(batch.column("n").to_numpy(), total)
            mean = np.log(anchors.lifts(vectors)[1])
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), *map(pa.array, vectors.T.copy()), pa.array(mean)],
                                             ["word", "n", *VECTOR, "mean"])

    columns = "word long, n long, " + ", ".join(f"{c} float" for c in VECTOR)
    sums = training.mapInArrow(gather, columns).groupBy("word").agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in VECTOR])
    return anchors, staged(sums.mapInArrow(fit, columns + ", mean float"), "word_vectors")


@dataclass(frozen=True)
class Network:
    """Context vectors ``first`` and ``second`` by class, output vectors and biases."""

    first: np.ndarray
    second: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def log_probabilities(self) -> np.ndarray:
        """Natural log-probability of every class after every context."""
        context = (self.first[:, None, :] + self.second[None, :, :]).reshape(CLASSES * CLASSES, -1)
        score = context @ self.out.T + self.bias
        score -= score.max(axis=1, keepdims=True)
        return score - np.log(np.exp(score).sum(axis=1, keepdims=True))


def train_network(counts: np.ndarray, width: int = 16, noise: float = 10.0, steps: int = 150, rate: float = 0.05, seed: int = 5) -> Network:
    """Noise-contrastive estimation on ``counts`` of (context, class).

    Each observed token is told apart from ``noise`` tokens drawn from the classes'
    overall shares. As all pairs of context and class are known, the noise enters by
    its expectation, and each step is a few matrix products over all contexts.
    """
    random = np.random.default_rng(seed)
    share = (counts.sum(axis=0) + 1) / (counts.sum() + CLASSES)
    x = [random.normal(0, 0.1, (CLASSES, width)).astype(np.float32) for _ in range(3)] + [np.log(share).astype(np.float32)]
    m, v = [np.zeros_like(p) for p in x], [np.zeros_like(p) for p in x]
    seen = np.flatnonzero(counts.sum(axis=1))
    if not len(seen):
        return Network(*x)
    weight = (counts[seen] / counts.sum()).astype(np.float32)
    drawn = (weight.sum(axis=1, keepdims=True) * noise * share).astype(np.float32)
    a, b = np.divmod(seen, CLASSES)
    usual = np.log(noise * share).astype(np.float32)
    for step in range(1, steps + 1):
        context = x[0][a] + x[1][b]
        real = 1 / (1 + np.exp(usual - (context @ x[2].T + x[3])))
        pull = weight * (1 - real) - drawn * real
        back = pull @ x[2]
        gradients = [np.zeros_like(x[0]), np.zeros_like(x[1]), pull.T @ context, pull.sum(axis=0)]
        np.add.at(gradients[0], a, back)
        np.add.at(gradients[1], b, back)
        for i, g in enumerate(gradients):
            m[i] = 0.9 * m[i] + 0.1 * g
            v[i] = 0.99 * v[i] + 0.01 * g * g
            x[i] = x[i] + rate * (m[i] / (1 - 0.9 ** step)) / (np.sqrt(v[i] / (1 - 0.99 ** step)) + 1e-9)
    return Network(*x)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log-probabilities (base 10) of every text, under word shares and under the network.

    Tokens are a text's words, A-Z lower-cased, and one end. ``training`` is the
    text to learn from. ``base_score`` sums log10((c + 0.5) / (N + 0.5 * (V + 1)))
    over the tokens, with c the token's count, N all and V the distinct tokens of
    the training text. ``score`` is the network's.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens with c > 0),
    ``train_tokens`` (N), ``base_score`` and ``score``. A null text is an end alone.
    Rows that repeat a ``doc_id`` must repeat its text. Other columns are ignored.
    """
    def hashes_of(block: pa.RecordBatch) -> np.ndarray:
        return Words(block.column("text"), lower=True).hashes().view(np.int64)

    training = training.select("text")
    counts = staged(training.mapInArrow(counted(hashes_of, "word"), "word long, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    n_words, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    n_ends = training.count()
    top = counts.orderBy(F.desc("n"), "word").limit(ANCHORS - 2).toArrow()["word"].to_numpy().view(np.uint64)
    frequent = np.sort(top)
    anchors, vectors = word_vectors(training, frequent)

    # Words seen once stay with the unseen ones, so that their class has the probability of a new word.
    in_memory = (F.col("n") >= n_words * LOOKUP_SHARE) & (F.col("n") > 1)
    held = vectors.where(in_memory).toArrow()
    known = held["word"].to_numpy().view(np.uint64)
    order = np.argsort(known)
    known, known_n = known[order], held["n"].to_numpy()[order]
    known_vectors = np.stack([held[c].to_numpy()[order] for c in VECTOR], axis=1)
    known_mean = held["mean"].to_numpy()[order]
    own = lookup(frequent, known)
    classes = own + 2
    classes[own < 0] = ANCHORS + like_words(known_vectors[own < 0], known_n[own < 0], CLASSES - ANCHORS)

    def triples(block: pa.RecordBatch) -> np.ndarray:
        words = Words(block.column("text"), lower=True)
        kind, before, last, _ = token_classes(words, words.hashes(), known, classes)
        return (before * CLASSES + last) * CLASSES + kind

    seen = training.mapInArrow(counted(triples, "triple"), "triple long, n long") \
        .groupBy("triple").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(CLASSES ** 3, np.float32)
    matrix[seen["triple"].to_numpy()] = seen["n"].to_numpy()
    network = train_network(matrix.reshape(-1, CLASSES))

    def class_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.zeros(ANCHORS)
        for batch in batches:
            weight += anchors.weights(batch.column("n").to_numpy(), np.stack([batch.column(c).to_numpy() for c in VECTOR], axis=1)).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(ANCHORS)), pa.array(weight)], ["anchor", "weight"])

    in_class = np.zeros((CLASSES, ANCHORS))
    for i in range(0, len(known), 50_000):
        np.add.at(in_class, classes[i:i + 50_000], anchors.weights(known_n[i:i + 50_000], known_vectors[i:i + 50_000]))
    others = vectors.where(~in_memory).mapInArrow(class_weights, "anchor long, weight double").groupBy("anchor").agg(F.sum("weight").alias("weight")).toArrow()
    in_class[OTHER, others["anchor"].to_numpy()] += others["weight"].to_numpy()
    in_class[OTHER] += 0.5
    per_class = np.log10(np.maximum(in_class, 1e-300))

    total, distinct = n_words + n_ends, n_distinct + (n_ends > 0)
    per_token = np.log10(total + 0.5 * (distinct + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_context = network.log_probabilities() / np.log(10)
        weight = np.log10(known_n + 0.5)
        for batch in batches:
            for block in blocks(batch):
                words, n = Words(block.column("text"), lower=True), block.num_rows
                hashes = words.hashes()
                kind, before, last, row = token_classes(words, hashes, known, classes)
                place = np.arange(len(hashes)) + words.row
                anchor = np.where(last[place] < ANCHORS, last[place], OTHER)
                found = lookup(known, hashes)
                there = np.flatnonzero(found >= 0)
                at = found[there]
                share, lift = np.zeros(len(hashes)), np.zeros(len(hashes))
                share[there] = weight[at]
                lift[there] = (np.einsum("ij,ij->i", known_vectors[at], anchors.vectors[anchor[there]]) - known_mean[at]) / np.log(10)
                yield pa.RecordBatch.from_arrays([
                    block.column("doc_id"),
                    pa.array(words.count + 1), pa.array(np.bincount(words.row[there], minlength=n) + (n_ends > 0)),
                    pa.array(sums_by_row(share, words.row, n) + np.log10(n_ends + 0.5) - (words.count + 1) * per_token),
                    pa.array(sums_by_row(by_context[before * CLASSES + last, kind], row, n)
                             + sums_by_row(share + lift - per_class[kind[place], anchor], words.row, n)),
                ], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                words = Words(block.column("text"), lower=True)
                hashes = words.hashes()
                _, _, last, _ = token_classes(words, hashes, known, classes)
                left = np.flatnonzero(lookup(known, hashes) < 0)
                anchor = last[left + words.row[left]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[left].view(np.int64)), block.column("doc_id").take(pa.array(words.row[left])),
                     pa.array(np.where(anchor < ANCHORS, anchor, OTHER).astype(np.int32))], ["word", "doc_id", "anchor"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    scored = texts.mapInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    product = sum(F.col(c) * F.get(F.lit(anchors.vectors[:, i].tolist()), F.col("anchor")) for i, c in enumerate(VECTOR))
    others = (
        texts.mapInArrow(rare, "word long, doc_id long, anchor int")
        .join(vectors.where(~in_memory), "word", "left")
        .groupBy("doc_id").agg(
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_score"),
            F.sum(F.coalesce((product - F.col("mean")) / float(np.log(10)), F.lit(0.0))).alias("rare_lift"),
            F.count("n").alias("rare_known"))
    )
    copies = scored.groupBy("doc_id").agg(F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in scored.columns[1:]])
    more = F.coalesce(F.col("rare_score") / F.col("copies"), F.lit(0.0))
    lift = F.coalesce(F.col("rare_lift") / F.col("copies"), F.lit(0.0))
    return (
        copies.join(others, "doc_id", "left")
        .select("doc_id", "n_tokens",
                (F.col("n_known") + F.coalesce(F.col("rare_known") / F.col("copies"), F.lit(0))).cast("long").alias("n_known"),
                F.lit(total).cast("long").alias("train_tokens"),
                (F.col("base_score") + more).alias("base_score"), (F.col("score") + more + lift).alias("score"), "copies")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copies", "copy")
    )
