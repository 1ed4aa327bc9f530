"""Quality rules: counts of each text, and its divergence from a language's usual histograms.

Two histograms describe a text: its characters by class, and its words by common function
word (all others count as one).  A language's reference is the sum of the histograms of
its documents that pass the count rules.  A text is kept if, for some language, the
Jensen-Shannon distance (base 2, so 0 to 1) of either histogram stays below its limit.
Short texts have unstable histograms: characters are judged from ``LEAST_WORDS_FOR_CHARACTERS``
words on and words from ``LEAST_WORDS_FOR_WORDS`` on; below, only the count rules judge.

Words are runs of anything but ASCII white space.  A null text has no words and fails.
Where no document has a language, only the count rules judge.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.llm.common import FUNCTION_WORDS, blocks, read_table, segment_sums, stored

COMMON = {w: i for i, w in enumerate(sorted({w for words in FUNCTION_WORDS.values() for w in words.split()}))}
# Character classes: white space, lower case, upper case, other letters, digits, sentence marks, other.
CLASSES = 7
SYMBOLS = b"#*$%&|<>"
WINDOW = 8
LEAST_WORDS_FOR_CHARACTERS = 50
LEAST_WORDS_FOR_WORDS = 100
MOST_CHARACTER_DISTANCE = 0.25
MOST_WORD_DISTANCE = 0.28

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _class_of() -> np.ndarray:
    table = np.full(0x110000, 6, np.uint8)
    for c in range(0x110000):
        ch = chr(c)
        if ch.isalpha():
            table[c] = 1 if ch.islower() else 2 if ch.isupper() else 3
        elif ch.isdigit():
            table[c] = 4
        elif ch.isspace():
            table[c] = 0
    table[[ord(c) for c in ".,;:!?'\"()-"]] = 5
    return table


class WordHashes(dict):
    """64-bit hash of each word, and the place of common words; forgets when it has grown too large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_KNOWN = np.array(sorted((xxhash.xxh3_64_intdigest(w.encode()), i) for w, i in COMMON.items()), np.uint64)


def _repeated(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of words per text that lie in a window of WINDOW words found twice or more in that text."""
    n = len(hashes)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    if n < WINDOW:
        return np.zeros(len(offsets) - 1, np.int64)
    m = n - WINDOW + 1
    key = np.zeros(m, np.uint64)
    for j in range(WINDOW):
        key = (key ^ hashes[j:j + m]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    inside = owner[:m] == owner[WINDOW - 1:]
    key = (key ^ owner[:m].astype(np.uint64)) * np.uint64(0xC2B2AE3D27D4EB4F)
    at = np.flatnonzero(inside)
    order = at[np.argsort(key[at])]
    same = key[order[1:]] == key[order[:-1]]
    twice = np.zeros(len(order), bool)
    twice[1:] |= same
    twice[:-1] |= same
    cover = np.zeros(n + 1, np.int64)
    np.add.at(cover, order[twice], 1)
    np.add.at(cover, order[twice] + WINDOW, -1)
    return segment_sums(np.cumsum(cover[:-1]) > 0, offsets)


def _duplicate_lines(text: bytes) -> int:
    seen, n = set(), 0
    for line in text.split(b"\n"):
        if line.strip(b" \t\r\x0b\x0c"):
            n += line in seen
            seen.add(line)
    return n


def text_counts(texts: list[bytes | None], memo: WordHashes, classes: np.ndarray) -> dict[str, np.ndarray | list]:
    """The counts and histograms of each text, given as UTF-8."""
    texts = [t or b"" for t in texts]
    words = [t.split() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
    hashes = np.fromiter(map(memo.__getitem__, chain.from_iterable(words)), np.uint64, offsets[-1])
    ends = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    raw = np.frombuffer(b"".join(texts), np.uint8)
    first = (raw & 0xC0) != 0x80  # the first byte of each character
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    points = np.frombuffer(b"".join(texts).decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    n_chars = segment_sums(first, ends)
    character = classes[points]
    starts = np.concatenate([[0], np.cumsum(n_chars)]).astype(np.int64)
    if starts[-1] != len(points):  # text that is not valid UTF-8: count each on its own
        decoded = [t.decode("utf-8", "replace") for t in texts]
        starts = np.concatenate([[0], np.cumsum([len(t) for t in decoded])]).astype(np.int64)
        character = classes[np.frombuffer("".join(decoded).encode("utf-32-le", "replace"), np.uint32)]
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    chars = np.bincount(owner * CLASSES + character, minlength=len(texts) * CLASSES).reshape(-1, CLASSES)
    place = np.minimum(np.searchsorted(_KNOWN[:, 0], hashes), len(_KNOWN) - 1)
    common = np.where(_KNOWN[place, 0] == hashes, _KNOWN[place, 1], len(COMMON)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    width = len(COMMON) + 1
    usual = np.bincount(owner * width + common, minlength=len(texts) * width).reshape(-1, width)
    return {"n_words": np.diff(offsets), "word_chars": segment_sums(first & ~space, ends),
            "n_symbols": segment_sums(symbol[raw], ends), "n_dup_lines": np.array([_duplicate_lines(t) for t in texts]),
            "n_repeat_words": _repeated(hashes, offsets), "chars": chars, "common": usual}


def measure(docs: DataFrame) -> DataFrame:
    """Counts and both histograms of every row of ``docs``, with its ``doc_id`` and ``lang``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, classes = WordHashes(), _class_of()
        for b in blocks(batches, "text", 2_000_000):
            c = text_counts(b.column("text").to_pylist(), memo, classes)
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("lang"), *(pa.array(c[k], pa.int64()) for k in _COUNTS),
                 pa.array(c["chars"].tolist(), pa.list_(pa.int64())), pa.array(c["common"].tolist(), pa.list_(pa.int64()))],
                ["doc_id", "lang", *_COUNTS, "chars", "common"])

    return docs.select("doc_id", "lang", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {id_type}, lang string, " + ", ".join(f"{k} long" for k in _COUNTS)
        + ", chars array<long>, common array<long>").withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))


def references(measured: DataFrame) -> dict[str, dict[str, list[int]]]:
    """Per histogram, the summed counts of each language over its documents that pass the count rules."""
    good = measured.where(~F.col("base_failed") & F.col("lang").isNotNull())
    out: dict[str, dict[str, list[int]]] = {}
    for name, width in (("chars", CLASSES), ("common", len(COMMON) + 1)):
        sums = good.groupBy("lang").agg(*(F.sum(F.col(name)[i]).alias(str(i)) for i in range(width)))
        out[name] = {r["lang"]: list(r)[1:] for r in sums.collect()}  # one row per language
    return out


def js_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of ``counts`` from ``reference``, in base 2."""
    p = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    q = reference / max(reference.sum(), 1)
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        d = np.where(p > 0, p * np.log2(p / m), 0).sum(1) + np.where(q > 0, q * np.log2(q / m), 0).sum(1)
    return np.sqrt(np.maximum(d / 2, 0))


def judge(measured: DataFrame, reference: dict[str, dict[str, list[int]]]) -> DataFrame:
    """``measured`` with its distances from the nearest language and the verdict ``kept``."""
    langs = sorted(reference["chars"])
    tables = {k: np.array([v[x] for x in langs], float) for k, v in reference.items()}
    fields = [f for f in measured.schema if f.name not in ("chars", "common", "lang")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            far = [np.zeros(b.num_rows), np.zeros(b.num_rows)]
            if langs:
                each = {k: np.array([js_distance(np.array(b.column(k).to_pylist(), float), r) for r in t])
                        for k, t in tables.items()}
                excess = np.maximum(each["chars"] / MOST_CHARACTER_DISTANCE, each["common"] / MOST_WORD_DISTANCE)
                near = excess.argmin(0), np.arange(b.num_rows)
                far = [each["chars"][near], each["common"][near]]
            n = b.column("n_words").to_numpy()
            usual = (((n < LEAST_WORDS_FOR_CHARACTERS) | (far[0] <= MOST_CHARACTER_DISTANCE))
                     & ((n < LEAST_WORDS_FOR_WORDS) | (far[1] <= MOST_WORD_DISTANCE)))
            kept = usual & ~np.array(b.column("base_failed").to_pylist(), bool)
            yield pa.RecordBatch.from_arrays(
                [*(b.column(f.name) for f in fields), pa.array(kept), pa.array(far[0]), pa.array(far[1])],
                [*(f.name for f in fields), "kept", "character_distance", "word_distance"])

    return measured.mapInArrow(run, schema + ", kept boolean, character_distance double, word_distance double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, the count rules' verdict, the distances and the final verdict of every document."""
    measured = stored(measure(read_table(spark, data_dir, "documents")), "quality-counts")
    return judge(measured, references(measured))
