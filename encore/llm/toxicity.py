"""Toxicity scores from a support vector machine on a subsequence string kernel.

The kernel compares words by the letters they have in the same order, nearby but not
always side by side, so it knows an insult again with letters put in or left out.  Labels
are given for whole texts, though only a few words of a toxic text are insults.  So the
machine is trained in turns: the words of each toxic text that it likes best are its
examples for the next turn.  Landmark words (Nyström's method) keep it small.

A machine on landmarks is a weighted sum of kernels, and each kernel a sum over
subsequences, so the trained machine becomes one table of weights of subsequences, which
scores any text in one pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts that are learned from, at most, of each label.
TRAINING_ROWS = 3000
THRESHOLD = 0.7
CODES = 64
SKIP = 255
#: Letters of a subsequence lie so far apart; each letter left out in between costs DECAY.
STEPS = ((1, 1), (1, 2), (2, 1), (2, 2), (1, 3), (3, 1))
DECAY = 0.8
LANDMARKS = 256
TURNS = 4
#: A word can be an insult if clean texts hold it less than this share as often as toxic ones.
MOSTLY = 0.1
WITNESSES = 3
CHUNK = 1_000_000


def _letter_codes() -> np.ndarray:
    """Code of every character: 0 for white space, 1 to 26 for a to z, the rest for other letters; others are skipped."""
    codes = np.full(0x110000, SKIP, np.uint8)
    codes[0x80:] = 27 + np.arange(0x80, 0x110000) % (CODES - 27)
    for c in range(0x250):
        low = chr(c).lower()[0]
        if chr(c).isspace():
            codes[c] = 0
        elif not chr(c).isalpha():
            codes[c] = SKIP
        else:
            codes[c] = ord(low) - 96 if "a" <= low <= "z" else 27 + ord(low) % (CODES - 27)
    codes[0x2000:0x2070] = SKIP  # punctuation and invisible marks
    return codes


LETTER_CODES = _letter_codes()


def runs(texts: Iterable[str]) -> Iterator[list[str]]:
    """Texts in runs of about CHUNK characters."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size > CHUNK:
            yield run
            run, size = [], 0
    if run:
        yield run


def code_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all texts with a 0 before each word, where each word's 0 is, and the text of each word.

    Letters that stand alone next to each other count as one word.
    """
    joined = "\n" + "\n\n".join(texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    ends = np.cumsum([len(t) + 2 for t in texts])
    codes = LETTER_CODES[points]
    used = codes != SKIP
    owner_at = np.searchsorted(ends, np.flatnonzero(used), side="right")
    codes = codes[used]
    gap = codes == 0
    keep = ~gap | np.concatenate([[True], ~gap[:-1]]) | np.concatenate([[True], owner_at[1:] != owner_at[:-1]])
    codes, owner_at = codes[keep], owner_at[keep]
    gaps = np.flatnonzero(codes == 0)
    size = np.diff(np.concatenate([gaps, [len(codes)]])) - 1
    inner = np.flatnonzero((size[1:] == 1) & (size[:-1] == 1) & (owner_at[gaps[1:]] == owner_at[gaps[:-1]])) + 1
    codes = np.delete(codes, gaps[inner])
    owner_at = np.delete(owner_at, gaps[inner])
    starts = np.flatnonzero(codes == 0)
    return codes, starts, np.minimum(owner_at[starts], len(texts) - 1)


def subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each way to step, where subsequences of three begin, which they are, and their weight.

    The 0 before a word may be the first of the three, so that word beginnings count; none crosses into another word.
    """
    wide = codes.astype(np.int32)
    gap = codes == 0
    for a, b in STEPS:
        n = len(codes) - a - b
        if n <= 0:
            continue
        inside = ~gap[1 : n + 1]
        for k in range(2, a + b + 1):
            inside &= ~gap[k : n + k]
        at = np.flatnonzero(inside)
        yield at, (wide[at] * CODES + wide[at + a]) * CODES + wide[at + a + b], DECAY ** (a + b - 2)


def _per_word(codes: np.ndarray, starts: np.ndarray, table: np.ndarray) -> np.ndarray:
    total = np.zeros(len(codes), np.float32)
    for at, which, weight in subsequences(codes):
        total[at] += weight * table[which]
    size = np.diff(np.concatenate([starts, [len(codes)]]))
    return np.add.reduceat(total, starts) / np.sqrt(size) if len(starts) else np.zeros(0, np.float32)


@dataclass
class Model:
    """Weights of subsequences, the border between words, and how word scores make the score of a text."""

    table: np.ndarray
    bias: float
    pool: np.ndarray

    def describe(self, texts: list[str]) -> np.ndarray:
        """For each text: its best word, its words past the border, and its length (both as logarithms)."""
        codes, starts, owner = code_words(texts)
        scores = _per_word(codes, starts, self.table) + self.bias
        best = np.full(len(texts), -2.0)
        np.maximum.at(best, owner, scores)
        past = np.bincount(owner, np.clip(scores + 0.5, 0, 1), len(texts))
        return np.stack([np.clip(best, -2, 2), np.log1p(past), np.log1p(np.bincount(owner, minlength=len(texts))), np.ones(len(texts))], 1)

    def score(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.describe(texts) @ self.pool))


def _fit_margin(x: np.ndarray, y: np.ndarray, weight: np.ndarray, cost: float = 20.0) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton steps; y is 1 or -1."""
    weight = weight / np.where(y > 0, weight[y > 0].sum(), weight[y < 0].sum()) * len(y) / 2
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3  # the last column is constant
    for _ in range(15):
        inside = y * (x @ w) < 1
        xi, ci = x[inside], cost * weight[inside]
        new = np.linalg.solve(ridge + (xi.T * ci) @ xi, (xi.T * ci) @ y[inside])
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


def _fit_chance(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression; y is 1 or 0."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - 0.01 * w
        w += np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + 0.01 * np.eye(len(w)), slope)
    return w


class _Words:
    """Distinct words of the training texts, with their subsequences."""

    def __init__(self, texts: list[str]):
        number: dict[bytes, int] = {}
        pairs, first = [np.zeros((0, 2), np.int64)], 0
        for run in runs(texts):
            codes, starts, owner = code_words(run)
            raw, ends = codes.tobytes(), [*starts[1:].tolist(), len(codes)]
            ids = np.array([number.setdefault(raw[a:b], len(number)) for a, b in zip(starts.tolist(), ends)], np.int64)
            pairs.append(np.unique(np.stack([first + owner, ids], 1), axis=0))
            first += len(run)
        self.text, self.word = np.concatenate(pairs).T
        self.coded = _CodedWords(list(number))


class _CodedWords:
    """Words one after another, each with the 0 before it."""

    def __init__(self, words: list[bytes]):
        self.words = words
        self.codes = np.frombuffer(b"".join(words), np.uint8)
        self.sizes = np.array([len(w) for w in words], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def altered(self, wanted: np.ndarray, random: np.random.Generator) -> _CodedWords:
        """Copies with a letter put in."""
        out = []
        for w in wanted.tolist():
            word = self.words[w]
            at = int(random.integers(2, max(3, len(word))))
            out.append(word[:at] + bytes([int(random.integers(1, 27))]) + word[at:])
        return _CodedWords(out)

    def features(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word (by place in ``wanted``), subsequence and value."""
        place = np.full(len(self.starts), -1)
        place[wanted] = np.arange(len(wanted))
        owner = np.repeat(place, self.sizes)
        rows, which, values = [], [], []
        for at, sub, weight in subsequences(self.codes):
            held = owner[at] >= 0
            rows.append(owner[at[held]])
            which.append(sub[held])
            values.append(np.full(len(rows[-1]), weight))
        rows = np.concatenate(rows)
        return rows, np.concatenate(which), np.concatenate(values) / np.sqrt(self.sizes[wanted])[rows]


def _kernel(words: _CodedWords, wanted: np.ndarray, known: np.ndarray, landmark: np.ndarray) -> np.ndarray:
    """Kernel of words with landmarks, whose subsequences are ``known``."""
    out = [np.zeros((0, len(landmark)))]
    for a in range(0, len(wanted), 2000):
        some = wanted[a : a + 2000]
        rows, which, values = words.features(some)
        column = np.minimum(np.searchsorted(known, which), len(known) - 1)
        held = known[column] == which
        own = np.zeros((len(some), len(known)))
        np.add.at(own, (rows[held], column[held]), values[held])
        out.append(own @ landmark.T)
    return np.concatenate(out)


def fit(texts: list[str], toxic: np.ndarray, seed: int = 11) -> Model:
    """Train on whole texts and their labels.  Without texts of both labels, every text scores by the share of toxic ones."""
    empty = Model(np.zeros(CODES**3, np.float32), 0.0, np.zeros(4))
    share = (toxic.sum() + 0.5) / (len(toxic) + 1) if len(toxic) else 0.0
    empty.pool[-1] = np.log(max(share, 1e-6) / max(1 - share, 1e-6))
    if len(set(toxic.tolist())) < 2:
        return empty
    words, random = _Words(texts), np.random.default_rng(seed)
    coded, is_toxic = words.coded, toxic[words.text] == 1
    held = [np.bincount(words.word[is_toxic == k], minlength=len(coded.starts)) for k in (False, True)]
    due = held[0] * toxic.sum() / (toxic == 0).sum()
    # to begin with, a word is as suspect as toxic texts hold it more often than clean ones
    score = (held[1] - due) / np.sqrt(due + 1)
    suspect = due <= MOSTLY * held[1]
    clean = np.flatnonzero(~suspect)
    table, bias = empty.table, 0.0
    for _ in range(TURNS):
        value = np.where(suspect, score, -np.inf)[words.word]
        rank = np.lexsort((-value, words.text))
        place = np.arange(len(rank)) - np.searchsorted(words.text[rank], words.text[rank])
        top = np.full(len(texts), -np.inf)
        np.maximum.at(top, words.text, value)
        near = value >= np.where(top > 0, top / 2, top)[words.text]
        best = rank[(place < WITNESSES) & is_toxic[rank] & np.isfinite(value[rank]) & near[rank]]
        good, chosen_by = np.unique(words.word[best], return_counts=True)
        hard = clean[np.argsort(-score[clean])[: 2 * len(good)]]
        bad = np.union1d(hard, random.choice(clean, min(len(clean), 4 * len(good) + 500), replace=False))
        if not len(good) or not len(bad):
            return empty
        usual = good[np.argsort(-chosen_by, kind="stable")[: LANDMARKS // 2]]
        marks = np.concatenate([usual, random.choice(bad, min(len(bad), LANDMARKS // 2), replace=False)])
        rows, which, values = coded.features(marks)
        known, column = np.unique(which, return_inverse=True)
        landmark = np.zeros((len(marks), len(known)))
        np.add.at(landmark, (rows, column), values)
        # insults count with a letter put in, too
        kernel = np.concatenate(
            [_kernel(w, which, known, landmark) for w, which in ((coded, good), (coded.altered(good, random), np.arange(len(good))), (coded, bad))]
        )
        among, axes = np.linalg.eigh(landmark @ landmark.T)
        root = axes[:, among > 1e-6 * among.max()] / np.sqrt(among[among > 1e-6 * among.max()])
        x = np.concatenate([kernel @ root, np.ones((len(kernel), 1))], 1)
        w = _fit_margin(x, np.repeat([1.0, -1.0], [2 * len(good), len(bad)]), np.concatenate([chosen_by, chosen_by, np.ones(len(bad))]))
        table = np.zeros(CODES**3, np.float32)
        table[known] = (root @ w[:-1]) @ landmark
        bias = float(w[-1])
        score = _per_word(coded.codes, coded.starts, table) + bias
    model = Model(table, bias, np.zeros(4))
    model.pool = _fit_chance(np.concatenate([model.describe(run) for run in runs(texts)]), toxic.astype(float))
    return model


def held_out(id_col: Column) -> Column:
    """Whether a document is set aside for measuring: a third of them, by the checksum of the id."""
    return F.coalesce(F.crc32(F.encode(id_col.cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, rows_of_each: int = TRAINING_ROWS) -> Model:
    """Fit on at most ``rows_of_each`` toxic and as many clean labelled documents that aren't set aside.

    Rows with a null id, text or label aren't learned from.
    """
    known = labels.select("doc_id", "toxic").where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).dropDuplicates(["doc_id"])
    some = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_of_each) for k in (0, 1)]
    rows = docs.select("doc_id", "text").join(some[0].union(some[1]), "doc_id").where("text is not null").toPandas()
    rows = rows.sort_values(["doc_id", "text"])
    return fit(rows["text"].tolist(), rows["toxic"].to_numpy())


def score_texts(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "_score") -> DataFrame:
    """``docs`` with the toxicity (0 to 1) of each whole text as ``score_col``; null counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = pd.Series(np.concatenate([np.zeros(0), *(sent.value.score(run) for run in runs(texts.fillna("")))]))
        pa.default_memory_pool().release_unused()  # workers wait for the next task with what they hold
        return found

    return docs.withColumn(score_col, score(text_col))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score of every document, with whether it was set aside and whether it is judged toxic."""
    scored = score_texts(docs.select("doc_id", "text"), train(docs, labels))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("_score").alias("score"), (F.col("_score") >= THRESHOLD).cast("int").alias("predicted")
    )
