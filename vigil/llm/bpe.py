"""Byte-pair encoding and decoding with segment trees over adjacent pair ranks.

A word starts as single symbols. Each leaf of its tree holds the merge rank of a symbol
and its right neighbour, each node the smaller of its children, so the root yields the
leftmost pair of lowest rank. A merge changes up to three leaves, each in logarithmic
time, until no mergeable pair is left. The trees of many words are arrays that take
their next merges together; a word has its own path up the tree at every step. A long
word has a tree to itself, where a change climbs only as far as it alters a node.

Normalisation, splitting and vocabulary come from a tokenizer file; results equal those
of the tokenizers library with truncation and padding off. Words repeat, so their ids
are remembered, up to a fixed number of words, and texts are put together from them.

Null texts count as empty: no tokens, and the hashes of an empty string. Repeated rows
give repeated results, an empty table an empty one. Columns other than the id and text
are ignored.
"""

from __future__ import annotations

import gc
import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vigil.llm.words import WordMemory, text_runs

NO_PAIR = int(np.iinfo(np.int64).max)
LONG_WORD = 512


class PairRanks:
    """Merge ranks and results of adjacent symbol ids."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        self.merges = {(a, b): (rank, merged) for rank, (a, b, merged) in enumerate(merges)}
        left, right, self.result = np.array(merges, dtype=np.int64).T.reshape(3, -1)
        keys = left << 32 | right
        self.order = np.argsort(keys)
        self.keys = np.append(keys[self.order], NO_PAIR)
        self.order = np.append(self.order, 0)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.order[at], NO_PAIR)


def merge_words(words: list[list[int]], ranks: PairRanks) -> list[list[int]]:
    """Symbol ids of ``words`` after all merges: lowest rank first, leftmost within a rank."""
    sizes = np.array([len(w) for w in words])
    row = int(sizes.max()) + 1  # each word lies in a row of one array, with -1 behind it
    width = 1 << (row - 1).bit_length()
    symbols = np.full(len(words) * row, -1, dtype=np.int64)
    symbols[np.flatnonzero(np.arange(row) < sizes[:, None])] = np.concatenate(words)
    after, before = np.arange(1, symbols.size + 1), np.arange(-1, symbols.size - 1)

    def leaf(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        rank = ranks(symbols[at], symbols[after[at]])
        return np.where(rank == NO_PAIR, NO_PAIR, rank * width + left)

    tree = np.full((len(words), 2 * width), NO_PAIR)
    inner = np.arange(row - 1)
    starts = np.arange(len(words))[:, None] * row
    tree[:, width:width + row - 1] = leaf((starts + inner).ravel(), np.tile(inner, len(words))).reshape(-1, row - 1)
    for node in range(width - 1, 0, -1):
        tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
    tree = tree.ravel()

    rows = np.arange(len(words))
    while True:
        root = tree[rows * 2 * width + 1]
        rows, root = rows[root != NO_PAIR], root[root != NO_PAIR]
        if not rows.size:
            break
        rank, start, top = root // width, rows * row, rows * 2 * width
        at = start + root % width
        right = after[at]
        following, previous = after[right], before[at]
        symbols[at], symbols[right] = ranks.result[rank], -1
        after[at] = following
        before[following] = at
        inside = previous >= start
        previous, first = previous[inside], start[inside]
        # the pairs that start at the merged symbol, at the one it took in and at the one before
        leaves = np.concatenate((at - start, right - start, previous - first)) + width
        tops = np.concatenate((top, top, top[inside]))
        tree[tops + leaves] = np.concatenate((
            leaf(at, at - start), np.full(len(at), NO_PAIR), leaf(previous, previous - first)))
        for _ in range(width.bit_length() - 1):
            leaves >>= 1
            child = tops + 2 * leaves
            tree[tops + leaves] = np.minimum(tree[child], tree[child + 1])
    left = symbols >= 0
    ends = np.cumsum(left.reshape(-1, row).sum(axis=1)).tolist()
    merged = symbols[left].tolist()
    return [merged[a:b] for a, b in zip([0, *ends], ends)]


def merge_long_word(symbols: list[int], ranks: PairRanks) -> list[int]:
    """The same for one word, whatever its length."""
    merges, size = ranks.merges, len(symbols)
    width = 1 << size.bit_length()
    symbols, after, before = [*symbols, -1], list(range(1, size + 2)), list(range(-1, size))

    def leaf(at: int) -> int:
        merge = merges.get((symbols[at], symbols[after[at]]))
        return NO_PAIR if merge is None else merge[0] * width + at

    tree = [NO_PAIR] * width + [leaf(at) for at in range(size)] + [NO_PAIR] * (width - size)
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def change(at: int, value: int) -> None:
        node = at + width
        tree[node] = value
        while node > 1:
            beside = tree[node ^ 1]
            node >>= 1
            value = beside if beside < value else value
            if tree[node] == value:
                break
            tree[node] = value

    while tree[1] != NO_PAIR:
        at = tree[1] % width
        right = after[at]
        symbols[at], symbols[right] = merges[symbols[at], symbols[right]][1], -1
        after[at] = after[right]
        before[after[right]] = at
        change(right, NO_PAIR)
        change(at, leaf(at))
        if before[at] >= 0:
            change(before[at], leaf(before[at]))
    return [symbol for symbol in symbols if symbol >= 0]


class WordEncoder(WordMemory):
    """Words between spaces -> (ids, tokens), each as text with a space before every item."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, added = spec["model"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        if spec["decoder"] or spec["post_processor"] or any(t["normalized"] for t in spec["added_tokens"]):
            raise ValueError("only tokenizer files without decoder and post-processor are covered")
        library = Tokenizer.from_file(path)
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = PairRanks([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
        self.inner = {token: i for token, i in vocab.items() if len(token) == 1}
        self.last = {token: vocab[token + suffix] for token in self.inner if token + suffix in vocab}
        self.tokens = {i: (f" {i}", f" {token}") for token, i in {**vocab, **added}.items()}
        self.added = {token: self.tokens[i] for token, i in added.items()}
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")")

    def parts(self, word: str) -> tuple[str, ...]:
        if word.isascii():  # what the library does to any word, for the usual kinds
            if word.isalpha():
                return (word.lower(),)
            if word[-1:] in (".", ",") and word[:-1].isalpha():
                return word[:-1].lower(), word[-1]
        return tuple([part for part, _ in self.split(self.normalize(word))])

    def compute(self, words: list[str]) -> Iterator[tuple[str, tuple[str, str]]]:
        parts = [self.parts(word) for word in words]
        by_width: dict[int, list[str]] = {}
        for part in set().union(*parts):
            by_width.setdefault(len(part).bit_length(), []).append(part)
        made = {}
        for width, alike in by_width.items():
            symbols = [[*map(self.inner.__getitem__, p[:-1]), self.last[p[-1]]] for p in alike]
            merged = (merge_words(symbols, self.ranks) if width < LONG_WORD.bit_length()
                      else [merge_long_word(s, self.ranks) for s in symbols])
            made.update(zip(alike, map(self.written, merged)))
        for word, own in zip(words, parts):
            if len(own) == 1:
                yield word, made[own[0]]
            else:
                yield word, ("".join([made[p][0] for p in own]), "".join([made[p][1] for p in own]))

    def written(self, ids: list[int]) -> tuple[str, str]:
        """``ids``, and the same decoded: without a decoder, tokens are joined by spaces."""
        found = [self.tokens[i] for i in ids]
        return "".join([f[0] for f in found]), "".join([f[1] for f in found])

    def encode(self, texts: Iterable[str | None]) -> Iterator[tuple[str, str]]:
        """(ids, decoded text) of each text. No token reaches across a space."""
        for run in text_runs(texts):
            split = [self.special.split(t) if any(s in t for s in self.added) else [t] for t in run]
            words = [[p.split(" ") for p in parts[::2]] for parts in split]
            self.learn(w for text in words for part in text for w in part)
            for parts, between in zip(split, words):
                found = []
                for i, part in enumerate(between):
                    found += [self.added[s] for s in parts[2 * i - 1:2 * i]]
                    found += map(self.__getitem__, part)
                yield "".join([f[0] for f in found])[1:], "".join([f[1] for f in found])[1:]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


@contextmanager
def no_cycle_search() -> Iterator[None]:
    """Looking for cycles among millions of remembered strings takes a third of the time."""
    enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if enabled:
            gc.enable()


def encoded_documents(docs: DataFrame, tokenizer_path: str | None = None, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """(doc_id, ids, decoded): every whole text as ids joined by spaces, and decoded again."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    @F.pandas_udf("ids string, decoded string")
    def encode(texts: pd.Series) -> pd.DataFrame:
        with no_cycle_search():
            return pd.DataFrame(list(word_encoder(path).encode(texts)), columns=["ids", "decoded"])

    return docs.select(F.col(doc_id).alias("doc_id"), encode(text).alias("e")).select("doc_id", "e.*")


def encoding_digests(docs: DataFrame, tokenizer_path: str | None = None, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): what a comparison of two encoders
    needs, hashed where the ids are made instead of moving several times the input."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        with no_cycle_search():
            return pd.DataFrame([(ids.count(" ") + bool(ids), sha256(ids), sha256(decoded))
                                 for ids, decoded in word_encoder(path).encode(texts)],
                                columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(doc_id).alias("doc_id"), digest(text).alias("d")).select("doc_id", "d.*")
