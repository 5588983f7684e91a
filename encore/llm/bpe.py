"""Byte-pair encoding and decoding of whole texts.

Merges never cross the border of a word, and words repeat.  So the words of many texts are
found at once, each different one is merged once by the tokenizers library's own model, and
its ids are copied to wherever it stands.  Each Python worker keeps a bounded table of encoded words.
"""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm.storage import lean

SPLIT_BY_LIBRARY = ""
CACHED_WORDS = 150_000
#: Up to here every character is its own composed form, and all Unicode versions agree on its class.
PLAIN_LIMIT = 0x250
SPACE, LETTER, DIGIT, OTHER, FOREIGN = range(5)
#: Endings that the vocabulary takes as words of their own, by their first letter.
SHORT_FORMS = {"s": "s", "t": "t", "r": "re", "v": "ve", "m": "m", "l": "ll", "d": "d"}


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Kind and lower-case form of each plain character; the last entry stands for all others."""
    kinds, lower = np.full(PLAIN_LIMIT + 1, OTHER, np.uint8), np.arange(PLAIN_LIMIT + 1, dtype="<u2")
    for i, c in enumerate(map(chr, range(PLAIN_LIMIT))):
        kinds[i] = {"L": LETTER, "N": DIGIT}.get(unicodedata.category(c)[0], OTHER)
        if len(c.lower()) == 1:
            lower[i] = ord(c.lower())
        else:
            kinds[i] = FOREIGN
    kinds[[*range(9, 14), 0x20, 0x85, 0xA0]] = SPACE
    kinds[PLAIN_LIMIT] = FOREIGN
    return kinds, lower


class WordEncoder:
    """Token ids of texts, equal to those of the tokenizers library for the same file."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.special = {t.content: i for i, t in self.library.get_added_tokens_decoder().items()}
        self.special_re = re.compile("(" + "|".join(re.escape(t) for t in self.special) + ")") if self.special else None
        self.names = {i: t for t, i in self.library.get_vocab().items()}
        self.bytes = _byte_characters()
        self.kinds, self.lower = _character_tables()
        #: Two generations of encoded words: those of the older one come back when they are met again.
        self.cache: dict[str, bytes] = {}
        self.decoded: dict[str, str] = {}
        self.older: tuple[dict[str, bytes], dict[str, str]] = ({}, {})

    def merge(self, word: str) -> bytes:
        """Ids of a word, merged by the library's model, which adds the end mark itself."""
        if not (word.isascii() and word.isprintable()):  # others stand for themselves
            word = word[1:] if word[0] == SPLIT_BY_LIBRARY else "".join(map(self.bytes.__getitem__, word.encode()))
        return array("I", [t.id for t in self.library.model.tokenize(word)]).tobytes()

    def split(self, texts: list[str]) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
        """The words of plain texts, each text's first word (and at last their number), and which texts aren't plain.

        A text that isn't plain has characters beyond PLAIN_LIMIT, and no words here.
        """
        ends = np.cumsum([len(t) + 1 for t in texts])
        codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
        codes = np.minimum(codes, PLAIN_LIMIT).astype(np.uint16)
        kinds = self.kinds[codes]
        foreign = np.unique(np.searchsorted(ends, np.flatnonzero(kinds == FOREIGN), side="right"))
        for i in foreign.tolist():
            kinds[ends[i] - len(texts[i]) - 1 : ends[i]] = SPACE
        lower = self.lower[codes]
        first = kinds == DIGIT
        first[0] = True
        first[1:] |= kinds[1:] != kinds[:-1]
        marks = np.flatnonzero((codes == ord("'")) & first)
        for letter, ending in SHORT_FORMS.items():  # a text's last character is a line break, so there is a next one
            found = marks[lower[marks + 1] == ord(letter)]
            if len(ending) == 2:
                found = found[lower[found + 2] == ord(ending[1])]
            found = found[kinds[found] != SPACE]
            first[found + 1] = False
            first[found + 1 + len(ending)] = True
        inside = np.flatnonzero(kinds != SPACE)
        letters, first = lower[inside], first[inside]
        data, at = letters.tobytes().decode("utf-16-le").encode(), np.flatnonzero(first)
        starts = np.append(at, len(letters))
        if len(data) > len(letters):
            starts = np.concatenate([[0], np.cumsum(1 + (letters >= 0x80) + (letters >= 0x800))])[starts]
        words = pa.StringArray.from_buffers(len(at), pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data))
        return words, np.searchsorted(inside[at], np.concatenate([[0], ends])), foreign

    def split_by_library(self, text: str) -> list[str]:
        """The words of any text, with its special tokens."""
        words = []
        for piece in self.special_re.split(text) if self.special_re else [text]:
            if piece in self.special:
                self.cache[piece], self.decoded[piece] = array("I", [self.special[piece]]).tobytes(), piece
                words.append(piece)
            elif piece:
                norm = self.library.normalizer.normalize_str(piece)
                words += [SPLIT_BY_LIBRARY + w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(norm)]
        return words

    def know(self, words: list[str], decode: bool) -> None:
        """See that the table has all these distinct words."""
        cache, (ids_before, decoded_before) = self.cache, self.older
        for w in words:
            if w not in cache:
                cache[w] = ids_before.get(w) or self.merge(w)
        if decode:
            name = self.names.__getitem__
            for w in words:
                if w not in self.decoded:
                    self.decoded[w] = decoded_before.get(w) or " ".join(map(name, array("I", cache[w])))

    def encode(self, texts: list[str], decode: bool = True) -> Iterator[tuple[bytes, str | None]]:
        """For each text, its ids as little-endian unsigned 32-bit integers and, if asked for, its decoded text.

        Each different word of the texts is looked up once, however often it stands in them.
        """
        if len(self.cache) > CACHED_WORDS:
            self.older, self.cache = (self.cache, self.decoded), {}
            self.decoded = {}
        marked = {i for i, t in enumerate(texts) if "<|" in t} if self.special else set()
        words, bounds, foreign = self.split(["" if i in marked else t for i, t in enumerate(texts)])
        listed = words.dictionary_encode()
        different, which = listed.dictionary.to_numpy(zero_copy_only=False).tolist(), listed.indices.to_numpy()
        self.know(different, decode)
        pieces = [self.cache[w] for w in different]
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        before = np.cumsum(sizes) - sizes
        length = sizes[which]
        ends = np.concatenate([[0], np.cumsum(length)])
        ids = np.frombuffer(b"".join(pieces), "<u4")[np.repeat(before[which] - ends[:-1], length) + np.arange(ends[-1])]
        shown = [self.decoded[w] for w in different] if decode else []
        marked.update(foreign.tolist())
        edges = ends[bounds].tolist()
        for i, text in enumerate(texts):
            if i in marked:
                part = self.split_by_library(text)
                self.know(list(dict.fromkeys(part)), decode)
                yield b"".join([self.cache[w] for w in part]), " ".join([self.decoded[w] for w in part]) if decode else None
            else:
                own = which[bounds[i] : bounds[i + 1]].tolist() if decode else []
                yield ids[edges[i] : edges[i + 1]].tobytes(), " ".join([shown[k] for k in own]) if decode else None

    def decode(self, ids: list[int]) -> str:
        """Tokens by id, joined by spaces, as the vocabulary has no decoder of its own."""
        return " ".join(self.names[i] for i in ids if i in self.names)


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def text_chunks(texts: pa.Array, characters: int = 1_000_000) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about so many characters, with the row each run starts at; null counts as empty."""
    start, run, size = 0, [], 0
    for text in texts:
        run.append(text.as_py() or "")
        size += len(run[-1])
        if size >= characters:
            yield start, run
            start, run, size = start + len(run), [], 0
    if run:
        yield start, run


def encode_documents(
    docs: DataFrame, path: str | None = None, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = (), decode: bool = True
) -> DataFrame:
    """Token ids and, if asked for, decoded text of every whole text.

    Returns the id, the columns of ``keep``, ``ids`` (little-endian unsigned 32-bit integers) and
    ``decoded``.  A null text counts as empty and has no ids; repeated rows are encoded each.
    """
    path = path or default_path()
    made = {"ids": pa.binary(), "decoded": pa.string()} if decode else {"ids": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(path)
        for batch in batches:
            for start, texts in text_chunks(batch.column("_text")):
                rows = batch.slice(start, len(texts))
                columns = zip(*coder.encode(texts, decode))
                fixed = [rows.column(i) for i in range(rows.num_columns - 1)]
                coded = [pa.array(values, kind) for values, kind in zip(columns, made.values())]
                yield pa.RecordBatch.from_arrays([*fixed, *coded], names=[*rows.schema.names[:-1], *made])

    rows = docs.select(id_col, *keep, F.col(text_col).alias("_text"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]]
    return rows.mapInArrow(lean(run), ", ".join([*fields, *[f"{name} {kind}" for name, kind in made.items()]]))


def encoding_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per document: number of tokens and SHA-256 of its ids and of its decoded text."""
    coded = encode_documents(docs, path)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
