"""Quality rules, resampling and the Merkle tree against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import pytest

from encore.llm import merkle, quality_rules, resampling

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, place long, rank long, n_words long, row int"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    words = ["The", "sea", "über", "naïve", "x1", "of", "and", "日本", "a.b", "#tag", "%%"]
    texts = [None, "", " \n\t ", "one", "a b", "a b c a b c a b", "x\nx\n x\n\nx", "A\x0bB\x1cC D", "#$%&|<>*"]
    texts += ["".join(draw.choice(words) + draw.choice(" \n\t,;") for _ in range(draw.choice([5, 30, 60, 200]))) for _ in range(400)]
    texts += ["word " * 300_000, "y" * 1_500_000, "Z " + "é" * 700_000 + " z"]
    sources = [None, "", "b", "é", "a", *["hot"] * 9]
    return [(i * 3, t, draw.choice([None, "en", "de"]), draw.choice(sources), draw.choice([None, i]), 1, 2, 3, 4) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def base_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    counts, covered = collections.Counter(windows), set()
    for i, w in enumerate(windows):
        if counts[w] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_equal_a_plain_count(docs, rows):
    got = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        r, want = got[doc_id], base_measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text and text[:80]
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)


def test_limits_follow_each_source(spark):
    draw = random.Random(6)

    def text(letters, n=80):
        return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.choice(letters))) for _ in range(n))

    plain = [(i, text([4, 5, 6]), "en", "news") for i in range(300)]
    long_words = [(1000 + i, text([14, 15, 16]), "en", "code") for i in range(300)]
    few = [(2000, text([4, 5]), None, "new source"), (2001, text([4, 5]), "en", None)]
    odd = [(3000, text([14, 15, 16]), "en", "news"), (3001, text([4, 5]), "en", "code"), (3002, text([5]).replace(" ", "### "), "en", "news")]
    docs = spark.createDataFrame([*plain, *long_words, *few, *odd], "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in quality_rules.judge_documents(docs).collect()}
    assert sorted(d for d, k in kept.items() if not k) == [3000, 3001, 3002]


def test_sketched_quantiles_are_close(spark):
    measured = spark.range(1, 2001).selectExpr(
        "'g' AS g", "id * 10 AS word_chars", "10L AS n_words", "0L AS n_symbols", "1L AS n_lines", "0L AS n_dup_lines", "0L AS n_repeat_words"
    )
    found = quality_rules.limits(quality_rules.sketch(measured, ["g"]), ["g"]).first()
    low, mid, high = 200, 1000, 1800
    assert found.texts == 2000
    assert found.limits["word_length"]["most"] == pytest.approx(mid + 5 * (mid - low), rel=0.03)
    assert found.limits["word_length"]["least"] == pytest.approx(mid - 5 * (high - mid), rel=0.03)


def features(text, longest):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_resampling_equals_a_plain_draw(spark, docs, rows, longest, monkeypatch):
    monkeypatch.setattr(resampling, "HEAD", 8)  # most features are in the tail
    target = spark.createDataFrame([("The sea, the über sea",), (None,), ("x1 " * 40,)], "text string")
    got = {r.doc_id: r for r in resampling.resample(docs, target, percent=20, longest=longest, buckets=50).collect()}
    bucket = lambda f: zlib.crc32(f.encode()) % 50
    own = {r[0]: features(r[1], longest) for r in rows}
    s = collections.Counter(bucket(f) for _, fs in own.values() for f in fs)
    t = collections.Counter(bucket(f) for r in target.collect() for f in features(r.text, longest)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    want = {}
    for doc_id, (_, fs) in own.items():
        weight = sum(gain[bucket(f)] for f in fs) // len(fs) if fs else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        want[doc_id] = (len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    assert {d: (r.n_features, r.weight, r.score) for d, r in got.items()} == want
    fit = sorted((d for d in own if own[d][0] >= 20), key=lambda d: (-want[d][2], d))
    drawn = fit[: len(fit) * 20 // 100]
    assert {d: r["rank"] for d, r in got.items() if r["rank"]} == {d: i for i, d in enumerate(drawn, 1)}


def test_nothing_to_draw(spark, docs):
    target = spark.createDataFrame([], "text string")
    assert resampling.resample(docs.limit(0), target).count() == 0
    assert {r["rank"] for r in resampling.resample(docs.where("doc_id < 9"), target).collect()} == {None}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves, fan):
    """The root over some leaves, and for each leaf the text of its siblings from the bottom up."""
    at, proofs = list(range(len(leaves))), [""] * len(leaves)
    while len(leaves) > 1:
        for k, i in enumerate(at):
            first = i - i % fan
            proofs[k] += "".join(leaves[first:i] + leaves[i + 1 : first + fan])
        leaves = [digest("".join(leaves[i : i + fan])) for i in range(0, len(leaves), fan)]
        at = [i // fan for i in at]
    return leaves[0], proofs


def check_tree(docs, rows):
    changed = {r[0] for r in rows if r[0] % 7 == 0}
    back = docs.selectExpr("*", "CASE WHEN doc_id % 7 = 0 THEN lower(text) ELSE text END AS back")
    got = {r.doc_id: r for r in merkle.audit(back, {"text": "back"}).collect()}
    assert len(got) == len(rows)
    hashed = collections.defaultdict(list)
    for doc_id, text, lang, source, n_chars, *_ in rows:
        values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
        hashed[source].append((doc_id, digest("".join(values))))
    sources = sorted(hashed, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([h for _, h in sorted(hashed[s])], 16) for s in sources}
    root, proofs = plain_tree([trees[s][0] for s in sources], 16)
    texts = {r[0]: r[1] for r in rows}
    for source, above in zip(sources, proofs):
        for (doc_id, own), proof in zip(sorted(hashed[source]), trees[source][1]):
            r = got[doc_id]
            assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (own, trees[source][0], root, digest(proof + above))
            same = doc_id not in changed or texts[doc_id] is None or texts[doc_id].lower() == texts[doc_id]
            assert r.verified == same == (r.folded_root == root)


def test_tree_equals_a_plain_one(docs, rows):
    check_tree(docs, rows)


def test_tree_of_many_blocks_and_sources(spark):
    """More leaves than a block holds, and more sources than a run of siblings."""
    rows = [(i, f"Text {i}", "en", "hot" if i % 3 else f"s{i % 120}", i, 1, 2, 3, 4) for i in range(9000)]
    check_tree(spark.createDataFrame(rows, SCHEMA), rows)


def test_nodes_fill_the_addresses_once():
    found = sorted(a for level in merkle._addresses(3) for a in level.tolist())
    assert found == list(range(1 + 16 + 256 + 4096))


def test_repeated_rows_and_no_rows(spark, docs):
    one = docs.where("doc_id = 9")
    many = one.union(one).union(one).union(docs.where("doc_id = 12"))
    got = merkle.audit(many).collect()
    assert len(got) == 4 and all(r.verified for r in got)
    assert merkle.audit(one.limit(0)).count() == 0
