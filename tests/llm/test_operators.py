"""Operators for training data against plain versions of themselves, on small rows made up for the tests."""

from __future__ import annotations

import base64
import collections
import hashlib
import itertools
import random
import re
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from encore.llm import bpe, decontaminate, jaccard_join, shards, token_files, toxicity, url_rules, vector_dedup, warc
from encore.session import cut
from encore.llm.links import components

DOCS = "doc_id long, text string, lang string, id string, n int, node long"  # with names that the operators use themselves
VOCABULARY = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "io", "on")]


def prose(draw: random.Random, n: int) -> list[str]:
    return [draw.choice(VOCABULARY) + draw.choice(VOCABULARY) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(1)
    shared, out = prose(draw, 60), [None, "", " \n\t", "one", "ONE", "one two  three", "\x1c", "<|endoftext|> it's", "日本語 ÉTÉ é ²½ Σ"]
    for i in range(30):
        words = prose(draw, draw.choice([8, 60, 200]))
        if i % 3 == 0:
            words[5:5] = shared
        out.append(" ".join(words))
        for _ in range(i % 4):
            near = list(words)
            near[draw.randrange(len(near))] = "other"
            out.append(" ".join(near))
    return [*out, out[-1], out[-1], " ".join(prose(draw, 30_000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "x", 1, 2) for i, t in enumerate(texts)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def library():
    found = Tokenizer.from_file(bpe.default_path())
    found.no_truncation()
    found.no_padding()
    return found


def test_encoding_equals_the_library(docs, texts, library):
    got = {r.doc_id: r for r in bpe.encode_documents(docs).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_encoding_of_random_words(library):
    draw = random.Random(2)
    words = ["".join(draw.choice("aeinothrsé'1!\x01\x7f") for _ in range(draw.randrange(25))) for _ in range(20_000)]
    coder = bpe.encoder(bpe.default_path())
    got = [np.frombuffer(ids, "<u4").tolist() for ids, _ in coder.encode(words, decode=False)]
    assert got == [e.ids for e in library.encode_batch(words, add_special_tokens=False)]


def test_encoding_of_letters_that_change_alphabet_in_lower_case(library):
    words = ["aȺb", "Ⱦ'S", "xİy'll", "It's ''Tis we'Really ÉTÉ²½ß"]
    got = [np.frombuffer(ids, "<u4").tolist() for ids, _ in bpe.WordEncoder(bpe.default_path()).encode(words)]
    assert got == [e.ids for e in library.encode_batch(words, add_special_tokens=False)]


def test_a_word_is_looked_up_once_however_often_it_stands_in_texts():
    class Counted(dict):
        reads = 0

        def __getitem__(self, key):
            self.reads += 1
            return super().__getitem__(key)

    coder = bpe.WordEncoder(bpe.default_path())
    coder.cache = Counted()
    assert len({ids for ids, _ in coder.encode(["one and one is two"] * 500, decode=False)}) == 1
    assert coder.cache.reads <= 10


def test_the_encoder_takes_little_memory_to_load():
    tracemalloc.start()
    try:
        coder = bpe.WordEncoder(bpe.default_path())
        assert coder.names and tracemalloc.get_traced_memory()[1] < 25e6
    finally:
        tracemalloc.stop()


def test_blocks_of_ids_round_trip():
    draw = np.random.default_rng(3)
    for high in (1, 2, 300, 49_408, 2**32):
        ids = draw.integers(0, high, 5000, dtype=np.uint64).astype(np.uint32)
        ids[::97] = 2**32 - 1
        assert (token_files.unpack(token_files.pack(ids))[:5000] == ids).all()


def test_token_files_hold_every_document_in_order(docs, texts, library):
    got = {r.doc_id: r for r in token_files.token_file_report(docs).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, token_files.END_OF_TEXT], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_near_copies_equal_brute_force(docs, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.group_near_copies(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_near_copies_in_pairs_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 300)
    words = prose(random.Random(5), 100)
    rows = [(i, " ".join([*words[:i], f"w{i}", *words[i + 1 :]]), None, None, None, None) for i in range(20)]
    got = jaccard_join.group_near_copies(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.component_id for r in got} == {0} and len(got) == 20


def test_components(spark):
    draw = random.Random(6)
    pairs = [(i, i + 1) for i in range(0, 60) if i % 20 != 19] + [(draw.randrange(100, 200), draw.randrange(100, 200)) for _ in range(60)]
    group = {x: x for p in pairs for x in p}
    for _ in group:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    got = {r.node: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {x: g for x, g in group.items() if any(x in p and p[0] != p[1] for p in pairs)}


def test_leaks_are_found_despite_altered_words(spark, texts):
    draw = random.Random(7)
    items = {i: prose(draw, n) for i, n in enumerate([16, 40, 59, 20])}
    rows, expected = [(100 + i, t, None, None, None, None) for i, t in enumerate(texts)], set()
    for i, words in items.items():
        for k, altered in enumerate((0, 2, len(words) // 2)):
            own = list(words)
            for at in draw.sample(range(len(own)), altered):
                own[at] = "zz"
            rows.append((10 * i + k, " ".join(prose(draw, 30)) + " " + "%% ".join(own).upper() + ". " + " ".join(prose(draw, 9)), None, None, None, None))
            if k < 2:
                expected.add((10 * i + k, i))
    bench = spark.createDataFrame([*((i, " ".join(w)) for i, w in items.items()), (8, None), (9, "too short"), (0, " ".join(items[0]))], "item_id long, text string")
    got = decontaminate.find_leaks(spark.createDataFrame(rows, DOCS), bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected and len(got) == len(expected)
    assert {r.start for r in got} == {30}


def test_leaks_of_long_passages_and_with_added_or_dropped_words(spark):
    draw = random.Random(11)
    items = [prose(draw, 59), prose(draw, 40), prose(draw, 40), prose(draw, 59), prose(draw, 16)]
    held = [items[0][7:52], [*items[1][:20], "added", *items[1][20:]], [*items[2][:20], *items[2][21:]], items[3][:15], [*items[4][:8], "added", *items[4][8:]]]
    rows = [(i, " ".join([*prose(draw, 50), *words, *prose(draw, 50)]), None, None, None, None) for i, words in enumerate(held)]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.start, r.n_words, r.n_equal) for r in decontaminate.find_leaks(spark.createDataFrame(rows, DOCS), bench).collect()}
    assert got == {(0, 0): (43, 59, 45), (1, 1): (50, 40, 40), (2, 2): (50, 40, 39), (4, 4): (50, 16, 16)}


def test_leaks_of_short_items(spark):
    draw = random.Random(13)
    items = {n: prose(draw, n) for n in (1, 3, 4, 5, 6, 9, 10, 14)}
    rows, expected = [], set()
    for n, words in items.items():
        for altered in itertools.combinations(range(n), n // 5):
            own = " ".join("zz" if k in altered else w for k, w in enumerate(words))
            if n < 5:
                rows.append(own)
                expected.add((len(rows) - 1, n))
            rows.append(f"{' '.join(prose(draw, 9))} {own} {' '.join(prose(draw, 9))}")
            if n >= 5:
                expected.add((len(rows) - 1, n))
    docs = spark.createDataFrame([(i, t, None, None, None, None) for i, t in enumerate(rows)], DOCS)
    bench = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, bench).collect()} == expected


def test_pipeline_stages_judge_rows_with_repeated_or_missing_ids(spark, tmp_path):
    draw = random.Random(12)
    a, b, c, d, item = (" ".join(prose(draw, 40)) for _ in range(5))
    rows = [(5, a), (5, a), (5, b), (7, a), (None, b), (None, c), (None, c), (8, d), (8, item), (None, item), (None, d + " " + item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).selectExpr("*", "'own' AS row_key", "2 AS _score", "3 AS place")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    in_order = lambda rows: sorted(rows, key=str)
    kept = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path))
    assert in_order(tuple(r)[:2] for r in kept.collect()) == in_order([(5, a), (5, b), (None, c), (8, d), (8, item), (None, d + " " + item)])
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert in_order(tuple(r)[:2] for r in clean.collect()) == in_order(r for r in rows if item not in r[1])
    assert kept.columns == clean.columns == docs.columns and {tuple(r)[2:] for r in kept.collect()} == {("own", 2, 3)}


def test_dropping_a_few_rows_shuffles_no_texts(spark, tmp_path):
    item = " ".join(prose(random.Random(12), 40))
    docs = spark.createDataFrame([(i, f"{item} {i}" if i < 2 else f"text {i}") for i in range(9)], "doc_id long, text string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for stage, left in ((corpus_pipeline.drop_near_copies, 8), (corpus_pipeline.drop_benchmark_leaks, 7)):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.count() == left
        assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()


def test_texts_are_not_written_again_to_drop_rows_that_ids_tell_apart(spark, tmp_path, monkeypatch):
    written = []
    monkeypatch.setattr(corpus_pipeline, "cut", lambda df, label: written.append(df.columns) or cut(df, label))
    item = " ".join(prose(random.Random(12), 40))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame([(3, item), (4, "text")], "doc_id long, text string"), str(tmp_path))
    assert [tuple(r) for r in kept.collect()] == [(4, "text")]
    assert written and all("text" not in columns for columns in written)


def test_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(8)
    base = draw.normal(size=(40, 24))
    x = np.concatenate([base, base[:10] + 0.1 * draw.normal(size=(10, 24)), base[:1] + 0.05 * draw.normal(size=(50, 24)), base[3:4] * 1e-200])
    rows = [(i, v.tolist(), i % 2 if 40 <= i < 50 else 0) for i, v in enumerate(x)]
    odd = [(900, None, 0), (901, [0.0] * 24, 0), (902, [float("nan")] * 24, 0), (903, x[0].tolist(), None), (904, [1.0, None], 0), (905, [], 0)]
    got = {r.vec_id: r for r in vector_dedup.group_near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.abs(x).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    links = (unit @ unit.T >= vector_dedup.COSINE) & (label[:, None] == label)
    assert [got[i].n_links for i in range(len(x))] == (links.sum(1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(900, 906))


def test_url_rules_equal_brute_force(spark):
    urls = ["http://Example.ORG/es/1", "https://a.b.example.org/en/12?x", "http://example.org", "http://notexample.org/es/", "x.com/fr/", None, "",
            "http://m.a.com/de/#x", "http://com/fr/1", "://", "http://a.com:80/fr/", "http://org/", "http://a..org/q"] * 20
    got = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), url_rules.standard_rules(spark)).collect()
    assert len(got) == len(urls)
    for r in got:
        m = re.search(r"://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), v, h + p) for v, h, p in url_rules.STANDARD_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (r.host, r.path, r.verdict, r.rule) == (host, path, *(max(fits)[1:] if fits else ("allow", None)))


def test_shards_are_complete_and_grow_by_the_new_one_only(docs, texts):
    got = shards.shard_report(docs).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    slots = collections.defaultdict(list)
    for r in got:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 8, zlib.crc32(data)) and r.grown_shard in (r.shard, shards.SHARDS)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def find_node(df, name: str):
    """The first operator of a kind in a plan, from its result down the first inputs."""
    node = df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != name:
        node = node.children().apply(0)
    return node


def test_places_in_shards_are_joined_without_texts(spark):
    report = shards.shard_report(spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string"))
    assert "text#" not in find_node(report, "Join").output().toString()


def test_only_pages_that_may_be_repeated_are_joined(spark, tmp_path, monkeypatch):
    written = {}
    monkeypatch.setattr(warc, "cut", lambda df, label: written.setdefault(label, df) and cut(df, label))
    pages = [(1, "a"), (2, "b"), (3, "a"), (None, "a"), (None, "c"), (4, None), (5, "")]
    pages = spark.createDataFrame([(i, "http://x", p) for i, p in pages], "page_id long, url string, html string")
    got = warc.read_warc(warc.write_warc(pages, str(tmp_path)), str(tmp_path)).collect()
    assert sorted(((r.id, r.refers_to) for r in got), key=str) == sorted(
        [("1", "3"), ("2", None), ("3", None), (None, None), (None, None), ("4", "5"), ("5", None)], key=str
    )
    alone = find_node(written["archives"], "Union").children().apply(0).toString()
    assert "Join" not in alone


def test_archives_reject_records_inside_pages(spark, monkeypatch):
    monkeypatch.setattr(warc, "SPLIT_BYTES", 700)
    fake = warc._record(77, "http://fake", b"x" * 900, b"", 77, "2020-01-01T00:00:00Z").decode()
    pages = [None, "", "a", "a", "é" * 500, fake, fake * 3, "WARC/1.1\r\n", "a", "b" * 2000]
    got = {r.page_id: r for r in warc.archive_report(spark.createDataFrame([(i, f"http://x/{i}\n", p) for i, p in enumerate(pages)], "page_id long, url string, html string").coalesce(1)).collect()}
    last = {(p or ""): i for i, p in enumerate(pages)}
    assert set(got) == set(range(len(pages)))
    for i, page in enumerate(pages):
        data, r, keep = (page or "").encode(), got[i], last[page or ""]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if keep == i else ("revisit", keep))


@pytest.mark.parametrize("field", ["Content-Length", "WARC-Payload-Length"])
@pytest.mark.parametrize("length", ["1000000000000", "9" * 30, "9" * 5000])
def test_archives_hold_pages_with_false_headers_of_any_length(spark, field, length):
    # made up: text that looks like the start of a record
    head = f"a\r\n\r\nWARC/1.1\r\nWARC-Record-ID: <urn:page:5>\r\nWARC-Type: revisit\r\n{field}: {length}\r\n"
    pages = [head + "\r\n", head + "Content-Length: 3\r\n\r\nabc\r\n\r\n", head, "plain"]
    got = warc.archive_report(spark.createDataFrame([(i, "http://x", p) for i, p in enumerate(pages)], "page_id long, url string, html string").coalesce(1)).collect()
    assert sorted((r.page_id, r.payload_bytes, r.record_type) for r in got) == [(i, len(p), "response") for i, p in enumerate(pages)]


def test_archives_hold_long_urls_in_full(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(warc, "SPLIT_BYTES", 50_000)
    urls = [f"http://x/{'a' * n}{n}" for n in (10, 9_000, 200_000, 200_001, 20)]
    pages = spark.createDataFrame([(i, url, f"page {i}") for i, url in enumerate(urls)], "page_id long, url string, html string").coalesce(1)
    archives = warc.write_warc(pages, str(tmp_path))
    data = b"".join((tmp_path / r.file.rsplit("/", 1)[-1]).read_bytes() for r in archives.collect())
    assert sorted(re.findall(rb"WARC-Target-URI: (.*)\r\n", data)) == sorted(u.encode() for u in urls)
    got = warc.read_warc(archives, str(tmp_path)).collect()
    assert sorted((r.id, r.length) for r in got) == [(str(i), 6) for i in range(len(urls))]


@pytest.mark.parametrize("width", [3, 64, 384, 1536])
def test_near_vectors_share_a_bucket_in_any_dimension(width):
    draw, cosine = np.random.default_rng(width), vector_dedup.COSINE
    a, b = draw.normal(size=(2, 200, width))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = cosine * a + np.sqrt(1 - cosine**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    shared = [len(np.intersect1d(x, y)) > 0 for x, y in zip(vector_dedup.buckets(a), vector_dedup.buckets(b))]
    assert np.mean(shared) >= 0.97


def test_toxicity_on_held_out_texts_with_altered_insults():
    draw = random.Random(9)

    def text(toxic: bool, alter: bool) -> str:
        words = prose(draw, draw.choice([30, 90]))
        if toxic:
            word = draw.choice(["wugzyx", "quvjap"])  # stand for insults
            at = draw.randrange(1, len(word))
            words[draw.randrange(len(words))] = draw.choice([word[:at] + "e" + word[at:], " ".join(word), "-".join(word)]) if alter else word
        return " ".join(words)

    labels = np.array([i % 4 == 0 for i in range(400)], int)
    model = toxicity.fit([text(bool(t), False) for t in labels], labels)
    scores = model.score([text(bool(t), True) for t in labels])
    assert ((scores >= toxicity.THRESHOLD) == labels).mean() > 0.95
    assert len(model.score(["", "\n", "!!"])) == 3
    assert toxicity.fit([], np.array([], int)).score([""])[0] < 0.5
