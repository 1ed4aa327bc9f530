"""The text operators against brute force, exact round trips and held-out labels.

All texts, labels and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest

from cashcast.llm import (components, decontamination, html_text, language_id, licenses, quality_rules,
                          repeated_passages, sentencepiece_codec, simhash, toxicity, warc)

SCHEMA = "doc_id long, text string, lang string, start string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefg", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Plain, copied, repeated, empty, null and long texts, with a column whose name operators use too."""
    rng = random.Random(3)
    base = [words(rng, 60) for _ in range(12)]
    texts = base + [base[0], base[1] + " end", base[2][:150] + " x " + base[3][40:260], base[4] * 3, "", None, "é" * 120, "aa " * 4000]
    return spark.createDataFrame([(i * 7, t, "xx", "clash") for i, t in enumerate(texts)], SCHEMA).repartition(5)


def brute_cut(rows: list, length: int) -> dict:
    seen, out = set(), {}
    for r in sorted(rows, key=lambda r: r.doc_id):
        data = (r.text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(data[i:i + length])
        runs = sum(1 for k, _ in itertools.groupby(gone) if k)
        out[r.doc_id] = (bytes(b for b, g in zip(data, gone) if not g), sum(gone), runs)
    return out


@pytest.mark.parametrize("length,crowd", [(100, 2000), (40, 2000), (40, 1)])
def test_repeated_passages_equal_brute_force(docs, length, crowd):
    got = {r.row.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in repeated_passages.cut_texts(docs, length, crowd).collect()}
    assert got == brute_cut(docs.collect(), length)


def test_texts_that_share_an_id_stay_whole(spark):
    rng = random.Random(12)
    a, b, c = (words(rng, 50) for _ in range(3))
    rows = [(1, a, 5), (2, a + b, 6), (2, c, 7), (3, b, 8), (4, a, 9), (4, a, 9), (5, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = sorted((r.doc_id, r.text) for r in repeated_passages.drop_repeated_passages(spark, docs, "").collect())
    assert got == sorted([(1, a), (2, a + b), (2, c), (3, b), (4, ""), (4, ""), (5, "")])


def test_long_texts_are_cut_in_pieces(spark, monkeypatch):
    rng = random.Random(5)
    text = words(rng, 900)
    rows = spark.createDataFrame([(1, text + text[:2000]), (2, text[500:3000])], "doc_id long, text string").collect()
    monkeypatch.setattr(repeated_passages, "BLOCK", 700)
    blocks = [[(r.doc_id, a, r.text.encode()[a:a + 700 + 99], None)] for r in rows for a in range(0, len(r.text) - 99, 700)]
    total = sum(repeated_passages.Block([p for _, _, p, _ in b]).segments(100)[4].sum() for b in blocks)
    assert total == sum(len(r.text) - 99 for r in rows)


def test_similar_fingerprints_are_grouped(spark):
    rng = np.random.default_rng(1)
    centre = rng.integers(0, 1 << 62, 40)
    values = {int(c) for c in centre}
    for c in centre:
        for _ in range(6):
            values.add(int(c) ^ sum(1 << int(b) for b in rng.choice(62, rng.integers(1, 8), replace=False)))
    values = sorted(values)
    nodes = spark.createDataFrame([(v,) for v in values], "fp long")
    label = {v: v for v in values}
    for _ in values:
        for a, b in itertools.combinations(values, 2):
            if (a ^ b).bit_count() <= 4:
                label[a] = label[b] = min(label[a], label[b])
        if all(label[a] == label[b] for a, b in itertools.combinations(values, 2) if (a ^ b).bit_count() <= 4):
            break
    for most in (20_000, 2):  # the second makes nearly every shared key a crowded one
        found = {r.node: r.component for r in components.connected(simhash.links(nodes, 4, most)).collect()}
        assert {v: found.get(v, v) for v in values} == label


def test_rows_without_an_id_and_repeated_rows(spark):
    a, b, c, d = (words(random.Random(i), 60) for i in range(4))
    rows = [(a, 1), (a, 2), (b, None), (c, 3), (c, 3), (d, 3)]
    kept = simhash.keep_one_per_group(spark, spark.createDataFrame(rows, "text string, doc_id long"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(a, 1), (b, None), (c, 3), (d, 3)], key=str)


def test_fingerprint_follows_its_definition():
    import xxhash

    text = "One two  THREE\tfour five"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("one two three four", "two three four five")]
    assert simhash.fingerprint(text.encode()) == hashes[0] & hashes[1]
    assert simhash.fingerprint(b"One Two") == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901)], "a long, b long").repartition(7)
    found = {r.node: r.component for r in components.connected(links).collect()}
    assert found == {i: 0 for i in range(301)} | {900: 900, 901: 900}


def test_leaks_are_found_whole_and_edited(spark):
    rng = random.Random(9)
    items = [words(rng, 40) for _ in range(6)] + ["two words", None]
    edited = items[1].split()
    edited[5:6], edited[20:22] = ["new"], ["other", "text", "here"]
    texts = [words(rng, 80) + " " + items[0].upper() + " " + words(rng, 80), " ".join(edited), words(rng, 300), None, ""]
    found = decontamination.leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                  spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 0), (1, 1)}


def test_edited_copies_are_found_beside_whole_ones(spark):
    items = [[f"{k}{i}" for i in range(40)] for k in "abc"]
    fifth, fourth = ([f"x{i}" if i % n == n - 1 else w for i, w in enumerate(item)] for n, item in zip((5, 4), items))
    texts = [" ".join(t) for t in (fifth, fourth, items[2][:20], *items)]
    found = decontamination.leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                  spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i % 3) for i in range(6)}


def test_recall_of_edited_copies_against_alignment_of_all_pairs(spark):
    """Copies with words replaced, inserted, left out or cut off, some so often that no three words stay together."""
    rng = random.Random(6)
    vocabulary = words(rng, 300).split() + "the of and to in is that it for was with as on are".split() * 10
    items = [rng.choices(vocabulary, k=rng.randint(8, 60)) for _ in range(40)]
    items += [[f"k{i}" for i in range(40)], [f"m{i}" for i in range(40)]]
    texts = []
    for item in items[:40] * 6:
        rate, copy = rng.choice([0.1, 0.2, 0.3, 0.4]), []
        for w in item:
            kind = rng.random() / rate
            copy += [rng.choice(vocabulary), w] if kind < 0.4 else [rng.choice(vocabulary)] if kind < 0.8 else [] if kind < 1 else [w]
        cut = copy[:int(len(copy) * rng.choice([0.6, 1, 1]))]
        texts.append(rng.choices(vocabulary, k=30) + cut + rng.choices(vocabulary, k=30))
    texts.append([x for i, w in enumerate(items[40]) for x in ([w, f"x{i}"] if i % 2 else [w])])
    texts.append([f"x{i}" if i % 3 == 2 else w for i, w in enumerate(items[41])])
    number = {w: i for i, w in enumerate({w for t in items + texts for w in t})}
    coded = [[np.array([number[w] for w in t]) for t in group] for group in (items, texts)]
    expected = set()
    for i, item in enumerate(coded[0]):
        score = decontamination.align([item] * len(texts), coded[1])
        expected |= {(d, i) for d in np.flatnonzero(score >= 0.5).tolist()}
    found = decontamination.leaks(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"),
                                  spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"))
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    assert {(240, 40), (241, 41)} <= got <= expected
    assert len(got) >= 0.98 * len(expected) > 100


def test_the_end_of_a_long_item_is_no_leak(spark):
    item, other = ([f"{k}{i}" for i in range(decontamination.PART + 3)] for k in "ab")
    texts = [" ".join(t) for t in (other + item[-3:], other[:50] + item)]
    found = decontamination.leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                  spark.createDataFrame([(0, " ".join(item))], "item_id long, text string"))
    assert [r.doc_id for r in found.collect()] == [1]


def test_alignment_equals_plain_dynamic_programming():
    rng = np.random.default_rng(2)
    pairs = [(rng.integers(1, 5, rng.integers(3, 12)), rng.integers(1, 5, rng.integers(3, 20))) for _ in range(30)]
    got = decontamination.align([a for a, _ in pairs], [b for _, b in pairs])
    for (a, b), score in zip(pairs, got):
        h = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, j in itertools.product(range(1, len(a) + 1), range(1, len(b) + 1)):
            h[i, j] = max(0, h[i - 1, j - 1] + (2 if a[i - 1] == b[j - 1] else -1), h[i - 1, j] - 1, h[i, j - 1] - 1)
        assert score == h.max() / (2 * len(a))


def tiny_pieces(unigram: bool) -> sentencepiece_codec.Pieces:
    text = ["▁", "a", "b", "c", "ab", "bc", "▁a", "abc", "aa", "cab"]
    return sentencepiece_codec.Pieces(text, -np.array([5, 4, 4.5, 4.2, 3, 2.9, 3.5, 6.6, 2.5, 5.1]), np.arange(10, dtype=np.int32),
                                      np.arange(10, 266, dtype=np.int32), unigram)


def test_best_path_equals_brute_force():
    pieces = tiny_pieces(True)
    score = {t: s for t, s in zip(["▁", "a", "b", "c", "ab", "bc", "▁a", "abc", "aa", "cab"],
                                  -np.array([5, 4, 4.5, 4.2, 3, 2.9, 3.5, 6.6, 2.5, 5.1]))}
    names = list(score)
    for word in map("".join, itertools.product("abc", repeat=5)):
        text = "▁" + word
        splits = ([text[i:j] for i, j in zip((0, *cut), (*cut, 6))] for n in range(6) for cut in itertools.combinations(range(1, 6), n))
        best = max(sum(score[p] for p in s) for s in splits if all(p in score for p in s))
        ids, _ = sentencepiece_codec.Encoder(pieces).encode([word])
        assert sum(score[names[i]] for i in ids) == pytest.approx(best)
        assert sentencepiece_codec.decode(ids, pieces) == word


def test_merged_pairs_equal_the_model_library():
    import os

    sentencepiece = pytest.importorskip("sentencepiece")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    pieces = sentencepiece_codec.load_pieces()
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["", None, " a  b ", "\n\n x\t", "日本語 ☃ é", "aaaaaaaaa" * 40, "the quick brown fox, thethethe", "x" * 3000]
    ids, at = sentencepiece_codec.Encoder(pieces).encode(texts)
    for t, a, z in zip(texts, at, at[1:]):
        assert ids[a:z].tolist() == model.encode(t or "")
        assert sentencepiece_codec.decode(ids[a:z], pieces) == (t or "")


def test_archives_round_trip(spark, scratch):
    page = "<p>" + "same " * 40
    rows = [(3, "http://a/ü", page), (1, None, page), (9, "http://b", "short"), (4, "x\ny", "short"), (5, "", None), (None, "n", "no id")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    first, second = (warc.write_archives(pages, f"{scratch}/{k}", rows=2, file_bytes=500) for k in "ab")
    assert sorted(first.collect()) == sorted(second.collect())
    got = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/a").collect()}
    assert len(got) == len(rows)
    for i, _, html in rows:
        data = (html or "").encode()
        revisit = i == 3
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 1) if revisit else ("response", None))
        assert revisit or bytes(got[i].payload) == data


def test_archives_of_pages_that_share_an_id_keep_every_payload(spark, scratch):
    same, other = "<p>" + "same " * 40, "<p>" + "other " * 40
    rows = [(1, "a", same), (5, "b", same), (5, "c", other), (5, "b", same), (7, "d", other), (None, "n", same), (None, "m", same)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/w")
    got = sorted(((r.page_id or 0, r.url, r.refers_to, r.payload and bytes(r.payload).decode()) for r in
                  warc.read_archives(spark, f"{scratch}/w").collect()), key=str)
    assert got == sorted([(1, "a", None, same), (5, "b", 1, None), (5, "b", 1, None), (5, "c", None, other), (7, "d", 5, None),
                          (0, "n", None, same), (0, "m", None, same)], key=str)


@pytest.mark.parametrize("per_range", [1000, 7])
def test_shards_keep_their_size(spark, monkeypatch, per_range):
    """Dense and far apart ids, and some without."""
    monkeypatch.setattr(warc, "SHARDS_PER_RANGE", per_range)
    ids = [i if i % 3 else i * 10**12 for i in range(6000)] + [None] * 300
    pages = spark.createDataFrame([(i, bytes(str(k), "ascii")) for k, i in enumerate(ids)], "page_id long, payload binary")
    dealt, shards = warc.with_shard(pages, pages, 100)
    rows = dealt.select("shard", "page_id").collect()
    sizes = np.bincount([r.shard for r in rows], minlength=shards)
    assert len(rows) == len(ids) and 40 <= shards <= 90 and sizes.max() <= 250
    named = sorted((r.page_id, r.shard) for r in rows if r.page_id is not None)
    assert [s for _, s in named] == sorted(s for _, s in named)


def test_page_text_without_the_rest_of_the_page():
    body = "It was the best of the days for all of us, and that is what we have to say about it on this page."
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header>Top</header><nav><a href=x>Home</a></nav>
      <div class="cookie-notice">{body}</div><h1>Title &amp; more</h1><p>{body}<br>{body}</p><p>Short.</p><p>{body} <b>b</b>old</p>
      <script>var a = "</p>";</script><div id="comments"><p>{body}</p></div><form>{body}</form><footer>&copy; us</footer></body></html>"""
    assert html_text.main_text(page) == f"Title & more {body} {body} Short. {body} bold"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p") == ""


def test_license_notices(spark):
    filler = "word " * 30
    texts = [filler + "Released under the MIT license. " + filler, filler + licenses.TEMPLATES[1][1].replace("free", "gratis") + filler, filler, None, ""]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), licenses.license_templates(spark))
    assert sorted((r.doc_id, r.license) for r in found.collect()) == [(0, "MIT"), (1, "MIT")]


def test_notices_shorter_than_a_shingle(spark):
    texts = ["word " * 30 + "\nAll rights reserved.", "ALL RIGHTS RESERVED", "all rights are reserved " * 5, "all rights", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.find_licenses(table, licenses.license_templates(spark)).collect()
    assert sorted((r.doc_id, r.license, r.containment, r.first_word) for r in found) == [
        (0, "All-Rights-Reserved", 1.0, 30), (1, "All-Rights-Reserved", 1.0, 0)]


def test_languages_toxicity_and_quality_run_on_odd_rows(spark, docs):
    rng = random.Random(4)
    sample = [("the cat and the dog " + words(rng, 20), "en") for _ in range(30)] + [("der hund und die katze " + words(rng, 20), "de") for _ in range(30)]
    known = spark.createDataFrame([(i, t, k) for i, (t, k) in enumerate(sample)], "doc_id long, text string, lang string")
    profiles = language_id.language_profiles(known)
    got = {r.doc_id: r for r in language_id.identify(known, profiles).collect()}
    assert sum(got[i].lang_pred == k for i, (_, k) in enumerate(sample)) >= 58
    empty = spark.createDataFrame([(1, None), (2, "12 ..")], "doc_id long, text string")
    assert {r.lang_pred for r in language_id.identify(empty, profiles).collect()} == {"und"}
    assert language_id.identify(known, {}).count() == 60

    texts = [words(rng, 40) + (" nastyword" if i % 2 else "") for i in range(400)]
    model = toxicity.train(texts, [i % 2 for i in range(400)])
    fresh = [words(rng, 40) + (" nastyword" if i % 2 else "") for i in range(100)]
    right = (toxicity.scores(model, fresh, toxicity.Vocabulary(model)) >= 0.5) == (np.arange(100) % 2 == 1)
    assert right.mean() >= 0.95
    assert toxicity.score_texts(docs, model).count() == docs.count()

    measured = quality_rules.measure(docs).persist()
    verdict = {r.doc_id: r for r in quality_rules.judge(measured, quality_rules.references(measured)).collect()}
    assert len(verdict) == docs.count()
    assert verdict[15 * 7].base_failed and not verdict[17 * 7].kept


def test_word_counts_follow_their_definition():
    text = "a b c d e f g h\nx # é\na b c d e f g h\n \nx # é\nx"
    c = quality_rules.text_counts([text.encode(), None], quality_rules.WordHashes(), quality_rules._class_of())
    assert [c[k].tolist() for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [
        [23, 0], [23, 0], [2, 0], [2, 0], [22, 0]]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repeated_passages.cut_texts(none).count() == simhash.groups(none).count() == 0
    assert decontamination.leaks(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert licenses.find_licenses(none, licenses.license_templates(spark)).count() == 0
