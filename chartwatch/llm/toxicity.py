"""Toxicity scores from a small convolutional text classifier.

Words are known by their hashes, and each common one has a row of an embedding table. Filters
of several widths slide over a text's words; each filter's largest response anywhere in the
text goes into a logistic output. The network is trained in numpy on a bounded sample of
labelled texts, with Adam, and ships to the tasks as its tables (a few megabytes at most).

A filter over several words is a sum of one term per word, and a term depends only on the
word's row. Scoring therefore looks terms up and adds them, with no multiplication per word.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartwatch.llm.storage import labelled_sample, sample_order
from chartwatch.llm.words import WordHasher, cut, slices, text_bytes

#: Most labelled texts that the network is trained on, chosen by a hash of their ids.
TRAINING_TEXTS = 8_000
#: Words with rows of their own: those in at least this many training texts, the most frequent first. Others share row 0.
ROWS, LEAST_TEXTS = 1 << 15, 4
DIMENSIONS, WIDTHS, FILTERS = 8, (1, 2, 3), 8
#: Bytes of text that are scored or read for training at once.
SLICE = 1 << 19
#: Share of a language's clean labelled texts that its threshold may reject.
CLEAN_REJECTED = 0.002


@dataclass
class Network:
    """Weights of the classifier, and the score from which a text of each language is rejected."""

    words: np.ndarray
    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fresh(cls, words: np.ndarray, leaning: np.ndarray, seed: int = 0) -> Network:
        """A network to train. `words` are sorted hashes; `leaning` says how much oftener than by chance each is in toxic texts.

        The first number of a word's embedding starts as its leaning, and the first filter of each
        width looks for it, so training starts from single telling words.
        """
        rng = np.random.default_rng(seed)
        n = FILTERS * len(WIDTHS)
        embedding = rng.normal(0, 0.05, (len(words) + 1, DIMENSIONS))
        embedding[:, 0] = np.append(0, leaning)
        filters = [rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)) for w in WIDTHS]
        for f in filters:
            f[:, 0, 0] = 1
        bias, out = np.zeros(n), rng.normal(0, 0.1, n + 1)
        bias[::FILTERS], out[:n:FILTERS], out[n] = -1, 1, -3
        return cls(words, *(x.astype(np.float32) if isinstance(x, np.ndarray) else [f.astype(np.float32) for f in x] for x in (embedding, filters, bias, out)))

    def rows(self, data: np.ndarray, offsets: np.ndarray, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
        """The embedding row of every word of the texts, and each text's first word."""
        words, first = hasher(data, offsets)
        if not len(self.words):
            return np.zeros(len(words), np.int64), first
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at + 1, 0), first

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, self.bias, self.out]

    def terms(self) -> list[np.ndarray]:
        """For each filter width, every word row's term at each place of the filter."""
        return [np.stack([self.embedding @ place for place in f]) for f in self.filters]

    def responses(self, rows: np.ndarray, first: np.ndarray, terms: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's largest response of each filter, and the word at which it begins (-1: no response above zero).

        `rows` are the word rows of all texts end to end; text i has those from `first[i]` to `first[i + 1]`.
        """
        n = len(first) - 1
        best, at = np.zeros((n, FILTERS * len(WIDTHS)), np.float32), np.full((n, FILTERS * len(WIDTHS)), -1)
        for k, (width, table) in enumerate(zip(WIDTHS, terms)):
            columns = slice(k * FILTERS, (k + 1) * FILTERS)
            texts = np.flatnonzero(np.diff(first) >= width)
            if not len(texts):
                continue
            count = len(rows) - width + 1
            sums = table[0][rows[:count]]
            for place in range(1, width):
                sums += table[place][rows[place : place + count]]
            for place in range(1, width):  # runs that reach into the next text do not count
                ends = first[1:-1] - place
                sums[ends[(ends >= 0) & (ends < count)]] = -np.inf
            top = np.maximum.reduceat(sums, first[texts], 0) + self.bias[columns]
            best[texts, columns] = np.maximum(top, 0)
            if self.tracing:
                for i, t in enumerate(texts.tolist()):
                    at[t, columns] = np.where(top[i] > 0, first[t] + sums[first[t] : min(first[t + 1], count)].argmax(0), -1)
        return best, at

    tracing = False

    def score(self, rows: np.ndarray, first: np.ndarray, terms: list[np.ndarray]) -> np.ndarray:
        best, _ = self.responses(rows, first, terms)
        return 1 / (1 + np.exp(-(best.astype(np.float64) @ self.out[:-1] + self.out[-1])))


def _gradients(net: Network, rows: np.ndarray, first: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    best, at = net.responses(rows, first, net.terms())
    error = (1 / (1 + np.exp(-(best @ net.out[:-1] + net.out[-1]))) - labels) / len(labels)
    grads = [np.zeros_like(p) for p in net.parameters()]
    grads[-1][:-1], grads[-1][-1] = error @ best, error.sum()
    back = np.where(at >= 0, error[:, None] * net.out[:-1], 0).astype(np.float32)
    grads[-2][:] = back.sum(0)
    for k, width in enumerate(WIDTHS):
        columns = slice(k * FILTERS, (k + 1) * FILTERS)
        text, column = np.nonzero(at[:, columns] >= 0)
        strength = back[:, columns][text, column]
        for place in range(width):
            words = rows[at[:, columns][text, column] + place]
            weights = net.filters[k][place][:, column].T
            np.add.at(grads[0], words, strength[:, None] * weights)
            np.add.at(grads[1 + k][place].T, column, strength[:, None] * net.embedding[words])
    return grads


def _word_counts(texts: pa.Array, labels: np.ndarray, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted hashes of all words, and in how many texts and how many toxic texts each is.

    Counts are added up slice by slice, so memory follows the distinct words and not the length of the texts.
    """
    words, counts = np.zeros(0, np.uint64), np.zeros((2, 0), np.int64)
    for row, data, offsets in cut(*text_bytes(texts), SLICE):
        hashes, first = hasher(data, offsets)
        distinct = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
        toxic = np.repeat(labels[row : row + len(distinct)] > 0, [len(d) for d in distinct])
        found, which = np.unique(np.concatenate(distinct), return_inverse=True)
        merged = np.union1d(words, found)
        total = np.zeros((2, len(merged)), np.int64)
        total[:, np.searchsorted(merged, words)] = counts
        total[:, np.searchsorted(merged, found)] += [np.bincount(which, minlength=len(found)), np.bincount(which[toxic], minlength=len(found))]
        words, counts = merged, total
    return words, *counts


def train(texts: pa.Array, labels: np.ndarray, epochs: int = 4, batch: int = 64, rate: float = 0.005, seed: int = 0) -> Network:
    """Fit the network to texts and their 0/1 labels; the same input gives the same network."""
    hasher, rng = WordHasher(), np.random.default_rng(seed)
    words, seen, toxic = _word_counts(texts, labels, hasher)
    common = np.sort(np.argsort(-seen, kind="stable")[: ROWS - 1])
    common = common[seen[common] >= LEAST_TEXTS]
    share = labels.mean()
    surplus = (toxic - seen * share) / np.sqrt(seen * share * (1 - share))
    net = Network.fresh(words[common], np.clip(surplus[common] / 5, -1, 4), seed)
    net.tracing = True
    # texts are hashed a second time, so that only the small row numbers of all their words are kept
    read = []
    for _, data, offsets in cut(*text_bytes(texts), SLICE):
        rows, first = net.rows(data, offsets, hasher)
        rows = rows.astype(np.int32)
        read += [rows[a:b] for a, b in zip(first[:-1], first[1:])]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()]
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(read))
        for k in range(0, len(order), batch):
            chosen, step = order[k : k + batch], step + 1
            first = np.cumsum([0, *(len(read[i]) for i in chosen)])
            grads = _gradients(net, np.concatenate([read[i] for i in chosen]), first, labels[chosen])
            for p, g, (m, v) in zip(net.parameters(), grads, moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    net.tracing = False
    return net


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", language: str = "lang", key: str = "doc_id") -> Network:
    """Train on documents with a label and calibrate a threshold for each language.

    At most `TRAINING_TEXTS` labels are trained on, those with the smallest hashes of their keys; thresholds
    rest on all labels. Null labels and texts are left out. A language's threshold is the score that all but
    `CLEAN_REJECTED` of its clean texts stay below, and 0.5 at least; it never changes a score. Without both
    labels the network scores every text the same.
    """
    labels = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias("_label"))
    rows = labelled_sample(docs.select(key, text), labels, TRAINING_TEXTS, key).where(F.col(text).isNotNull())
    rows = rows.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"), F.col("_label").alias("label"))
    # the sample is bounded, so one task trains on it, and the driver receives only the network
    trained = rows.orderBy("key", "text", "label").limit(TRAINING_TEXTS).groupBy().applyInArrow(_fitted, "network BINARY").collect()
    net = pickle.loads(trained[0]["network"]) if trained else _undecided(-4)
    net.thresholds = _thresholds(docs.select(key, text, F.coalesce(F.col(language).cast("string"), F.lit("")).alias("_language")), labels, net, text, key)
    return net


def _thresholds(docs: DataFrame, labels: DataFrame, net: Network, text: str, key: str) -> dict[str, float]:
    """Each language's threshold, from the scores of all its clean labelled texts.

    Texts that the network was trained on score lower than others, so they count only in languages
    with too few others for one of them to be rejected.
    """
    order = labels.where(F.col(key).isNotNull()).select(sample_order(key).alias("_order")).orderBy("_order").limit(TRAINING_TEXTS)
    last = order.agg(F.max("_order")).first()[0]
    # texts are scored where they are read, and only their scores meet the labels: no text moves
    scores = score(docs.where(F.col(text).isNotNull()), net, text, "_score").drop(text)
    scores = scores.join(labels.where(F.col("_label") == 0).select(key), key)
    unseen = F.when(sample_order(key) > F.lit(last), F.col("_score"))
    level = lambda column: F.percentile_approx(column, 1 - CLEAN_REJECTED, 100_000)
    found = scores.groupBy("_language").agg(F.when(F.count(unseen) * CLEAN_REJECTED >= 1, level(unseen)).otherwise(level(F.col("_score"))).alias("level"))
    # a text is rejected from the threshold on, so the threshold lies just above the last clean score that stays
    return {r["_language"]: float(max(0.5, np.nextafter(r["level"], 2))) for r in found.collect()}


def _undecided(level: float) -> Network:
    """A network that scores all texts alike."""
    net = Network.fresh(np.zeros(0, np.uint64), np.zeros(0))
    net.out[:-1], net.out[-1] = 0, level
    return net


def _fitted(table: pa.Table) -> pa.Table:
    """Train on a table of `key`, `text` and `label`; the network is pickled."""
    table = table.sort_by([("key", "ascending"), ("text", "ascending"), ("label", "ascending")])
    labels = table.column("label").to_numpy().astype(np.float32)
    if not 0 < labels.sum() < len(labels):
        return pa.table({"network": [pickle.dumps(_undecided(4 if labels.sum() else -4))]})
    return pa.table({"network": [pickle.dumps(train(table.column("text").combine_chunks(), labels))]})


def score(docs: DataFrame, net: Network, text: str = "text", column: str = "score") -> DataFrame:
    """Add each whole text's score between 0 and 1; a higher score is more likely toxic.

    The score depends on the text alone. A null or empty text gets the score of no words. A
    column already called `column` is replaced; others stay.
    """
    tables = net.terms()

    # only the texts go through Python, and only numbers come back
    @F.arrow_udf(T.DoubleType())
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for batch in texts:
            found = [net.score(*net.rows(data, offsets, hasher), tables) for _, data, offsets in slices(batch, SLICE)]
            yield pa.array(np.concatenate([np.zeros(0), *found]))

    return docs.select(*(docs[c] for c in docs.columns if c.lower() != column.lower()), run(docs[text]).alias(column))


def threshold(net: Network, language: str = "lang"):
    """The score from which a text of the row's language is rejected; 0.5 for languages without clean labelled texts."""
    found = F.lit(0.5)
    for name, value in net.thresholds.items():
        found = F.when(F.coalesce(F.col(language).cast("string"), F.lit("")) == name, value).otherwise(found)
    return found


def drop_toxic(docs: DataFrame, net: Network, text: str = "text", language: str = "lang") -> DataFrame:
    """The documents below their language's threshold, with all their columns."""
    return score(docs, net, text, "_score").where(F.col("_score") < threshold(net, language)).drop("_score")
