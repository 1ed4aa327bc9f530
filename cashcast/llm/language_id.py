"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A three-letter sequence is the product of
its letters' vectors, each permuted by its place, so that order counts; a text is the sum
of its sequences' vectors, and a language the sum of its texts' unit vectors.  A text gets
the language whose profile has the largest cosine with it; ties go to the first in
alphabetical order.

Case is ignored and runs of other characters count as one space.  Null texts and texts
without a letter get ``und`` and a score of 0.  Texts of any length are read whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.llm.common import blocks, read_table, segment_sums
from cashcast.llm.toxicity import held_out

DIMENSIONS = 512
# Letters share this many vectors: a to z have their own, others one by their code point.
ALPHABET = 128
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Number of each code point's letter vector; 0 for what is not a letter."""
    table = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    code = np.arange(0x110000)
    number = np.where((code >= 97) & (code <= 122), code - 96, 27 + code % (ALPHABET - 27))
    return np.where(table, number, 0).astype(np.int32)


@cache
def _vectors() -> np.ndarray:
    """The letters' vectors (one per letter, the space included), permuted for each of three places."""
    base = np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (ALPHABET, DIMENSIONS))
    return np.stack([np.roll(base, place, axis=1) for place in range(3)])


def _sequences(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all three-letter sequences, the text each is from, and each text's number of letters."""
    points = [np.frombuffer((" " + t.lower() + " ").encode("utf-32-le", "replace"), np.uint32) if t
              else np.zeros(1, np.uint32) for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in points])])
    letter = _letters()[np.concatenate(points)]
    n_letters = segment_sums(letter > 0, offsets)
    keep = (letter > 0) | np.concatenate([[True], letter[:-1] > 0])  # one space for a run of other characters
    letter, owner = letter[keep], np.repeat(np.arange(len(texts)), np.diff(offsets))[keep]
    code = (letter[:-2] * ALPHABET + letter[1:-1]) * ALPHABET + letter[2:]
    inside = (owner[:-2] == owner[2:]) & (letter[1:-1] > 0)  # the middle of each is a letter
    return code[inside], owner[:-2][inside], n_letters


_PLACE = np.zeros(ALPHABET ** 3, np.int32)


def text_vectors(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Unit vector of each text (zeros if it has no letter) and its number of letters."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    code, owner, n_letters = _sequences(texts)
    if len(code):
        known = np.unique(code)
        _PLACE[known] = np.arange(len(known))
        counts = np.bincount(owner * len(known) + _PLACE[code], minlength=len(texts) * len(known))
        a, b, c = _vectors()
        vectors = a[known // ALPHABET ** 2] * b[known // ALPHABET % ALPHABET] * c[known % ALPHABET]
        out = counts.reshape(len(texts), -1).astype(np.float32) @ vectors.astype(np.float32)
    norm = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.where(norm > 0, norm, 1), n_letters


def language_profiles(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, list[float]]:
    """The profile of every language in ``docs``: the sum of its texts' unit vectors.

    Rows without a language or a text are left out.  Only one row per language, with
    ``DIMENSIONS`` numbers, reaches the caller.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for b in blocks(batches, "text", 400_000):
            langs = np.array(b.column("lang").to_pylist(), object)
            vectors, _ = text_vectors(b.column("text").to_pylist())
            for k in set(langs):
                total[k] = total.get(k, 0) + vectors[langs == k].sum(0, dtype=np.float64)
        if total:
            # Whole numbers add up alike in any order.
            parts = [np.rint(v * 1e6).astype(np.int64).tolist() for v in total.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(total)), pa.array(parts)], ["lang", "vector"])

    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sums = (known.mapInArrow(run, "lang string, vector array<long>")
            .select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("x"))
            .groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "x"))), lambda s: s["x"])
                                 .alias("vector")))
    return {r.lang: r.vector for r in sums.orderBy("lang").collect()}


def identify(docs: DataFrame, profiles: dict[str, list[float]]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the cosine, from 0 to 1) of every row of ``docs``."""
    names = sorted(profiles)
    matrix = np.array([profiles[k] for k in names], np.float64).reshape(len(names), DIMENSIONS)
    matrix = (matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)).astype(np.float32)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, "text", 400_000):
            vectors, n_letters = text_vectors(b.column("text").to_pylist())
            pred, score = [UNKNOWN] * len(vectors), np.zeros(len(vectors))
            if names:
                cosine = vectors @ matrix.T
                best = cosine.argmax(1)
                pred = [names[k] if n else UNKNOWN for k, n in zip(best, n_letters)]
                score = np.where(n_letters > 0, np.clip(cosine[np.arange(len(best)), best], 0, 1), 0).astype(float)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(pred, pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred and score.

    A third of the documents, those with ``held_out`` true, are not part of the profiles.
    """
    docs = read_table(spark, data_dir, "documents")
    out = F.coalesce(held_out(F.col("doc_id"), 3, 1), F.lit(False))
    return identify(docs, language_profiles(docs.where(~out))).select(
        "doc_id", out.alias("held_out"), "lang_pred", "score")
