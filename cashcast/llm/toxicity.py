"""Toxicity scores from a small convolutional text classifier.

A word's embedding is the sum of hashed rows: one for the word and one for each of
its leading letter groups, so that unseen inflections of a known insult are near it.
Filters over one, two and three words slide over the text, each keeps its largest
response, and a logistic layer turns those maxima into a logit.  Training is plain
numpy on a bounded sample of labelled texts.  The decision threshold is calibrated for
each language, where the language is the one whose function words are most frequent
in the text itself; scores are shifted so that each threshold lies at 0.5.

Null and empty texts have no words and get the score of zero responses; texts of any
length are read whole.  Rows with a null id or label do not train.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.llm.common import FUNCTION_WORDS, blocks, read_table

WORD = re.compile(r"\w+")
PREFIXES = (4, 5, 7)
WIDTHS = (1, 2, 3)
LANGUAGES = tuple(FUNCTION_WORDS)
_MEMBER = {w: [int(w in FUNCTION_WORDS[k].split()) for k in LANGUAGES]
           for k in LANGUAGES for w in FUNCTION_WORDS[k].split()}


@dataclass
class TextCnn:
    """Parameters of the classifier; ``thresholds`` has one logit per language and a last one for the rest."""

    bits: int = 17
    dim: int = 12
    filters: int = 8
    seed: int = 7
    embedding: np.ndarray = field(init=False)
    weights: np.ndarray = field(init=False)  # (offset of a width, dim, filters)
    bias: np.ndarray = field(init=False)
    out: np.ndarray = field(init=False)
    out_bias: float = 0.0
    thresholds: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        rng = np.random.default_rng(self.seed)
        self.embedding = rng.normal(0, 0.05, (1 << self.bits, self.dim)).astype(np.float32)
        self.weights = rng.normal(0, 0.4, (sum(WIDTHS), self.dim, self.filters)).astype(np.float32)
        self.bias = np.zeros(len(WIDTHS) * self.filters, np.float32)
        self.out = np.abs(rng.normal(0.5, 0.1, len(WIDTHS) * self.filters)).astype(np.float32)
        self.thresholds = np.zeros(len(LANGUAGES) + 1)

    def rows(self, word: str) -> list[int]:
        """Embedding rows of a word: its own, then one per prefix length (its own again if it is shorter)."""
        keys = [word, *(f"{word[:n]}-{n}" if len(word) > n else word for n in PREFIXES)]
        return [xxhash.xxh64_intdigest(k) & ((1 << self.bits) - 1) for k in keys]


class Vocabulary(dict):
    """Numbers the words seen so far; each one's embedding rows, language marks and, once the
    model is trained, its projection on every filter offset are kept beside it."""

    def __init__(self, model: TextCnn, most: int = 100_000):
        super().__init__()
        self.model, self.most = model, most
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.rows = np.zeros((0, 1 + len(PREFIXES)), np.int32)
        self.marks = np.zeros((0, len(LANGUAGES)), np.uint8)
        self.projected = _project(self.model, self.rows)

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = len(self)
        return len(self) - 1

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        if len(self) > self.most:
            self.forget()
        words = [WORD.findall(text.lower()) if text else [] for text in texts]
        out = [np.fromiter(map(self.__getitem__, w), np.int32, len(w)) for w in words]
        if self.new:
            none = [0] * len(LANGUAGES)
            self.rows = np.concatenate([self.rows, np.array([self.model.rows(w) for w in self.new], np.int32)])
            self.marks = np.concatenate([self.marks, np.array([_MEMBER.get(w, none) for w in self.new], np.uint8)])
            self.new = []
        return out

    def project(self) -> np.ndarray:
        new = self.rows[self.projected.shape[1] - 1:]
        if len(new):
            self.projected = np.concatenate([self.projected[:, :-1], _project(self.model, new)], 1)
        return self.projected


def _pieces(docs: list[np.ndarray], longest: int = 100_000) -> tuple[list[np.ndarray], np.ndarray]:
    """Long texts as overlapping pieces, so that memory stays bounded; the maximum over pieces is the text's."""
    parts, owner = [], []
    for i, d in enumerate(docs):
        for a in range(0, max(1, len(d)), longest):
            parts.append(d[a:a + longest + max(WIDTHS) - 1])
            owner.append(i)
    return parts, np.array(owner)


def _responses(projected: np.ndarray, docs: list[np.ndarray], model: TextCnn) -> np.ndarray:
    """Largest response of each filter in each text, given each word's projection on every filter offset."""
    pad = max(WIDTHS) - 1
    blank = projected.shape[1] - 1
    tokens = np.concatenate([x for d in docs for x in (d, np.full(pad + 1, blank, np.int32))])
    starts = np.concatenate([[0], np.cumsum([len(d) + pad + 1 for d in docs])[:-1]])
    out, at, n = [], 0, len(tokens) - pad
    for width in WIDTHS:
        total = sum(projected[at + j].take(tokens[j:n + j], 0) for j in range(width))
        out.append(np.maximum.reduceat(total, starts, axis=0))
        at += width
    return np.maximum(np.concatenate(out, 1) + model.bias, 0)


def _project(model: TextCnn, rows: np.ndarray) -> np.ndarray:
    """Projection of each word on each filter offset, with a last row of zeros for the space between texts."""
    e = model.embedding[rows].sum(1)
    return np.concatenate([e @ model.weights, np.zeros((len(model.weights), 1, model.filters), np.float32)], 1)


def logits(model: TextCnn, projected: np.ndarray, docs: list[np.ndarray]) -> np.ndarray:
    parts, owner = _pieces(docs)
    pooled = np.zeros((len(docs), len(model.bias)), np.float32)
    np.maximum.at(pooled, owner, _responses(projected, parts, model))
    return pooled @ model.out + model.out_bias


def _sample_logits(model: TextCnn, rows: np.ndarray, docs: list[np.ndarray]) -> np.ndarray:
    """``logits`` with only the projections that a few texts need."""
    known, at = np.unique(np.concatenate(docs), return_inverse=True)
    own = np.split(at.astype(np.int32), np.cumsum([len(d) for d in docs])[:-1])
    return logits(model, _project(model, rows[known]), own)


def language_of(marks: np.ndarray, docs: list[np.ndarray]) -> np.ndarray:
    """Index in LANGUAGES of the language with most function words in each text; the last index if there are none."""
    counts = np.array([marks.take(d, 0).sum(0) for d in docs]).reshape(-1, len(LANGUAGES))
    return np.where(counts.max(1) > 0, counts.argmax(1), len(LANGUAGES))


def _cut(logit: np.ndarray, y: np.ndarray) -> float:
    """The threshold with the best F1, in the middle of the gap between its neighbours."""
    order = np.argsort(-logit, kind="stable")
    hits = np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(y) + 1) + y.sum())
    k = int(f1.argmax())
    return float((logit[order[k]] + (logit[order[k + 1]] if k + 1 < len(y) else logit[order[k]])) / 2)


def train(texts: list[str | None] | pa.ChunkedArray, labels: list[int], epochs: int = 5, batch: int = 64, rate: float = 0.08,
          least: int = 20, seed: int = 7) -> TextCnn:
    """Fit the classifier with Adagrad; every fifth text is held back to calibrate the thresholds.

    A language with fewer than ``least`` held-back texts of either label uses the common threshold.
    """
    model = TextCnn(seed=seed)
    if not len(set(labels)) == 2:
        model.out_bias = 3.0 if 1 in labels else -3.0
        model.out[:] = 0
        return model
    # Every 200 texts have their own numbers for words, so few words are kept as strings at a time.
    words, docs, all_rows, all_marks, n = Vocabulary(model), [], [], [], 0
    for a in range(0, len(texts), 200):
        words.forget()
        part = texts[a:a + 200]
        docs += [d + n for d in words.encode(part if isinstance(part, list) else part.to_pylist())]
        all_rows.append(words.rows)
        all_marks.append(words.marks)
        n += len(words.rows)
    blank = n  # the last row stands for the space between texts
    rows, marks = np.concatenate([*all_rows, np.zeros((1, 1 + len(PREFIXES)), np.int32)]), np.concatenate(all_marks)
    del all_rows, all_marks
    y = np.array(labels, np.float32)
    held = np.arange(len(docs)) % 5 == 4
    fit = np.flatnonzero(~held)
    weight = np.where(y == 1, 0.5 / max(y[fit].mean(), 1e-6), 0.5 / max(1 - y[fit].mean(), 1e-6))
    squares = {k: np.full_like(getattr(model, k), 1e-3) for k in ("embedding", "weights", "bias", "out")}
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        order = rng.permutation(fit)
        for a in range(0, len(order), batch):
            _step(model, squares, [docs[i] for i in order[a:a + batch]], y[order[a:a + batch]],
                  weight[order[a:a + batch]], rows, blank, rate)
    held_docs, held_y = [d for d, h in zip(docs, held) if h], y[held]
    score = np.concatenate([_sample_logits(model, rows, held_docs[a:a + 100]) for a in range(0, len(held_docs), 100)])
    lang = language_of(marks, held_docs)
    common = _cut(score, held_y) if held_y.any() else 0.0
    model.thresholds[:] = common
    for k in range(len(LANGUAGES)):
        own = lang == k
        if min(held_y[own].sum(), (1 - held_y[own]).sum()) >= least:
            model.thresholds[k] = _cut(score[own], held_y[own])
    return model


def _step(model: TextCnn, squares: dict, docs: list[np.ndarray], y: np.ndarray, weight: np.ndarray,
          rows: np.ndarray, blank: int, rate: float) -> None:
    """One Adagrad step; only the words that gave a maximum receive a gradient."""
    pad, f = max(WIDTHS) - 1, model.filters
    tokens = np.concatenate([x for d in docs for x in (d, np.full(pad + 1, blank, np.int32))])
    ends = np.cumsum([len(d) + pad + 1 for d in docs])
    known, at = np.unique(tokens, return_inverse=True)
    e = model.embedding[rows[known]].sum(1) * (known != blank)[:, None]
    p = e @ model.weights
    n, where, pooled, o = len(tokens) - pad, [], [], 0
    for width in WIDTHS:
        total = sum(p[o + j].take(at[j:n + j], 0) for j in range(width))
        best = np.array([a + total[a:min(b, n)].argmax(0) for a, b in zip([0, *ends[:-1]], ends)])
        where.append(best)
        pooled.append(np.take_along_axis(total, best, 0))
        o += width
    h = np.concatenate(pooled, 1) + model.bias
    act = np.maximum(h, 0)
    prob = 1 / (1 + np.exp(-np.clip(act @ model.out + model.out_bias, -30, 30)))
    g = ((prob - y) * weight / len(y)).astype(np.float32)
    back = g[:, None] * model.out * (h > 0)
    grads = {"out": act.T @ g, "bias": back.sum(0), "weights": np.zeros_like(model.weights)}
    touched, changes, o = [], [], 0
    for k, width in enumerate(WIDTHS):
        b = back[:, k * f:(k + 1) * f]
        for j in range(width):
            word = at[where[k] + j]
            grads["weights"][o + j] = np.einsum("bf,bfd->df", b, e[word])
            touched.append(word.ravel())
            changes.append((b[:, :, None] * model.weights[o + j].T).reshape(-1, model.dim))
        o += width
    word, change = np.concatenate(touched), np.concatenate(changes)
    keep = (known[word] != blank) & (change != 0).any(1)
    row, back_to = np.unique(rows[known[word[keep]]].ravel(), return_inverse=True)
    grad = np.zeros((len(row), model.dim), np.float32)
    np.add.at(grad, back_to, np.repeat(change[keep], rows.shape[1], 0))
    squares["embedding"][row] += grad ** 2
    model.embedding[row] -= rate * grad / np.sqrt(squares["embedding"][row])
    for name, value in grads.items():
        squares[name] += value ** 2
        getattr(model, name)[...] -= rate * value / np.sqrt(squares[name])
    model.out_bias -= rate * float(g.sum())


def scores(model: TextCnn, texts: list[str | None], words: Vocabulary) -> np.ndarray:
    """Calibrated scores from 0 to 1; 0.5 is the threshold of the text's language."""
    docs = words.encode(texts)
    shift = model.thresholds[language_of(words.marks, docs)]
    return 1 / (1 + np.exp(-np.clip(logits(model, words.project(), docs) - shift, -30, 30)))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> pa.Table:
    """``text`` and ``toxic`` of at most ``per_label`` documents of either label, chosen by a hash of the id."""
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).withColumn("at", F.xxhash64("doc_id")))
    picked = [known.where(F.col("toxic") == k).orderBy("at", "doc_id").limit(per_label) for k in (0, 1)]
    chosen = F.broadcast(picked[0].union(picked[1]))  # 2 * per_label rows at most
    return docs.select("doc_id", "text").join(chosen, "doc_id").orderBy("at", "doc_id", "text").select("text", "toxic").toArrow()


def score_texts(docs: DataFrame, model: TextCnn) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``; other columns are neither read nor returned."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Vocabulary(shared.value)
        for b in blocks(batches, "text", 1_000_000):
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(scores(shared.value, b.column("text").to_pylist(), words), pa.float64())],
                ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double")


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """True for the ids whose CRC-32 leaves ``part`` when divided by ``parts``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts == part


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 8000) -> TextCnn:
    """A classifier trained on at most ``per_label`` labelled texts of either label."""
    sample = labelled_sample(docs, labels, per_label)
    return train(sample["text"], sample["toxic"].to_pylist())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.5).

    A fifth of the documents, those with ``held_out`` true, never train the model.
    """
    docs = read_table(spark, data_dir, "documents")
    out = F.coalesce(held_out(F.col("doc_id"), 5, 0), F.lit(False))
    model = fit(docs, read_table(spark, data_dir, "labels").where(~out))
    return score_texts(docs, model).select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The rows of ``docs`` whose text scores below 0.5, with all their columns."""
    model = fit(docs, read_table(spark, data_dir, "labels"))
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Vocabulary(shared.value)
        for b in blocks(batches, "text", 1_000_000):
            yield b.filter(pa.array(scores(shared.value, b.column("text").to_pylist(), words) < 0.5))

    return docs.mapInArrow(run, docs.schema)
