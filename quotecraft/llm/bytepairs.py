"""Byte-level BPE encoding and decoding with a segment tree over adjacent pairs.

A text is cut at special tokens and then into words by the vocabulary's pattern.  A
word's bytes are merged pair by pair: a segment tree holds the merge rank of every
adjacent pair, so its root names the leftmost pair of the lowest rank.  A merge changes
at most three leaves and the paths above them; merging ends when the root is empty.  A
word of n bytes thus takes n log n steps, however long it is.

Ids are those that the ``tokenizers`` library gives for the same vocabulary file.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, pre_tokenizers

from quotecraft.llm.tables import python_ready

# The split that the vocabulary was made with: contractions, letters, numbers, signs, white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Words remembered with their ids; beyond that number, those not met again since the last time are forgotten.
_KNOWN_WORDS = 200_000
# Words of up to 2 ** _SHORT_BITS bytes are merged together, longer ones alone and not remembered.
_SHORT_BITS = 6
# Characters of text handed back together.
_CHARS = 1 << 20
_NO_PAIR = 1 << 62
_NONE = 1 << 30


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The content of a vocabulary file in ``folder`` (by default the one that TOKENIZER_DIR names)."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text()


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: printable ones for themselves, others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def newer_letters() -> frozenset[str]:
    """Letters and digits that Unicode got after the tables of ``tokenizers``, which takes them for signs."""
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    known = pre_tokenizers.Split(Regex(r"[^\p{L}\p{N}]+"), "removed").pre_tokenize_str(every)
    return frozenset(regex.findall(r"[\p{L}\p{N}]", every)).difference(*(letters for letters, _ in known))


class BytePairCodec:
    """Encodes and decodes texts with the vocabulary in ``content``, a ``tokenizers`` JSON file.

    Only plain byte-level BPE is known: no normaliser, and special tokens that match as they stand.
    """

    def __init__(self, content: str):
        spec = json.loads(content)
        added, model = spec["added_tokens"], spec["model"]
        if model["type"] != "BPE" or spec["normalizer"] or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" \
                or spec["pre_tokenizer"]["add_prefix_space"] or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("not a plain byte-level BPE vocabulary")
        vocab, letters = model["vocab"], byte_letters()
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in added}
        ordered = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, ordered)) + ")") if ordered else None
        self.pattern, self.newer = regex.compile(WORDS), newer_letters()
        self.as_sign = {ord(c): "!" for c in self.newer}
        self.of_byte = np.array([vocab[c] for c in letters])
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        # Leaves hold the rank in the high bits, so that the lower of two is the lower rank and then the place further left.
        self.rank = {(vocab[a], vocab[b]): i << 32 for i, (a, b) in enumerate(merges)}
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        byte_of = {c: b for b, c in enumerate(letters)}
        self.bytes_of = {i: bytes(byte_of[c] for c in t) for t, i in vocab.items()} | {t["id"]: t["content"].encode() for t in added}
        keys = np.array([a * len(self.bytes_of) + b for a, b in self.rank])
        self.pair_order = np.argsort(keys).astype(np.int32)
        self.pair_keys = keys[self.pair_order]
        # Ids are kept packed, as they are returned.
        self.known, self.earlier = dict(self.special), {}

    def pair_leaves(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Leaves of short words' trees: the pair's rank and then its place, or _NONE."""
        key = left.astype(np.int64) * len(self.bytes_of) + right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == key) & (left >= 0), (self.pair_order[at] << _SHORT_BITS) + place, _NONE)

    def merge_together(self, words: list[bytes], size: int) -> list[bytes]:
        """The ids of words of at most ``size`` bytes, a power of two: one tree a row, all walked at the same time."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ids = np.full((len(words), size + 1), -1, np.int32)
        ids[np.arange(size + 1) < lengths[:, None]] = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        # Place ``size`` lies beyond both ends of every word.
        places = np.arange(size + 1, dtype=np.int32)
        after = np.tile(np.append(places[1:], places[-1]), (len(words), 1))
        before = np.tile(np.append(places[-1], places[:-1]), (len(words), 1))
        tree = np.full((len(words), 2 * size), _NONE, np.int32)
        tree[:, size:] = self.pair_leaves(ids[:, :-1], ids[:, 1:], places[:-1])
        half = size // 2
        while half:
            tree[:, half:2 * half] = np.minimum(tree[:, 2 * half:4 * half:2], tree[:, 2 * half + 1:4 * half:2])
            half //= 2
        row = np.flatnonzero(tree[:, 1] < _NONE)
        while len(row):
            at, rank = tree[row, 1] & ((1 << _SHORT_BITS) - 1), tree[row, 1] >> _SHORT_BITS
            gone = after[row, at]
            ids[row, at], ids[row, gone] = self.merged[rank], -1
            after[row, at] = after[row, gone]
            before[row, after[row, at]] = at
            left = before[row, at]
            leaf = np.stack([gone, at, np.where(left == size, at, left)])
            tree[row, size + leaf] = self.pair_leaves(ids[row, leaf], ids[row, after[row, leaf]], leaf)
            node = (size + leaf) >> 1
            while node[0, 0]:
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
                node = node >> 1
            row = row[tree[row, 1] < _NONE]
        left = ids >= 0
        ends = (4 * np.cumsum(left.sum(axis=1))).tolist()
        packed = ids[left].astype("<u4").tobytes()
        return [packed[i:j] for i, j in pairwise([0, *ends])]

    def merge_long(self, word: bytes) -> bytes:
        """The ids of one word of any length, by the same tree in plain lists."""
        ids, rank, size = self.of_byte[np.frombuffer(word, np.uint8)].tolist(), self.rank, 1 << (len(word) - 1).bit_length()
        tree = [_NO_PAIR] * size + [rank.get(p, _NO_PAIR) + i for i, p in enumerate(pairwise(ids))]
        tree += [_NO_PAIR] * (2 * size - len(tree))
        for i in range(size - 1, 0, -1):
            tree[i] = min(tree[2 * i], tree[2 * i + 1])
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        while size > 1 and tree[1] < _NO_PAIR:
            at = tree[1] & 0xFFFFFFFF
            ids[at], gone = int(self.merged[tree[1] >> 32]), after[at]
            ids[gone], after[at] = -1, after[gone]
            if after[at] < len(ids):
                before[after[at]] = at
            for leaf in (gone, at, before[at]):
                if leaf < 0:
                    continue
                pair = (ids[leaf], ids[after[leaf]]) if after[leaf] < len(ids) else None
                i, value = size + leaf, rank.get(pair, _NO_PAIR) + leaf
                while i and tree[i] != value:
                    tree[i] = value
                    value, i = min(value, tree[i ^ 1]), i >> 1
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Merge ``words`` and remember their ids."""
        by_size = defaultdict(list)
        for word in words:
            content = word.encode()
            by_size[max(1, (len(content) - 1).bit_length())].append((word, content))
        for bits, some in by_size.items():
            names, contents = zip(*some, strict=True)
            ids = map(self.merge_long, contents) if bits > _SHORT_BITS else self.merge_together(contents, 1 << bits)
            self.known |= zip(names, ids, strict=True)

    def words(self, text: str) -> list[str]:
        """``text`` cut into the words that are merged on their own."""
        if text.isascii() or self.newer.isdisjoint(text):
            return self.pattern.findall(text)
        return [text[slice(*m.span())] for m in self.pattern.finditer(text.translate(self.as_sign))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of whole texts; special tokens in them get their own."""
        cut = []
        for text in texts:
            parts = self.special_pattern.split(text) if self.special_pattern else [text]
            cut.append([w for part in parts for w in ([part] if part in self.special else self.words(part))])
        if len(self.known) > _KNOWN_WORDS:
            self.earlier, self.known = self.known, dict(self.special)
        fresh = set().union(*cut).difference(self.known)
        again = fresh.intersection(self.earlier)
        self.known |= {w: self.earlier[w] for w in again}
        self.learn(fresh - again)
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4") for words in cut]
        for word in fresh:
            if len(word) > 1 << _SHORT_BITS:
                del self.known[word]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, special tokens included; broken characters become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode(errors="replace")


def encode_byte_pairs(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` without ``text``, with ``token_ids``, ``n_tokens`` and ``decoded``.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers, the form in which
    training data is written; ``decoded`` is the text read back from them.  A null text
    counts as empty and has no ids.  Every row stays, repeated ones too; columns of ``docs``
    with one of the new names are replaced.  ``vocabulary`` is the file's content, about two
    megabytes, and travels with the tasks.
    """
    new = ("token_ids", "n_tokens", "decoded")
    kept = [c for c in docs.columns if c not in ("text", *new)]
    codecs: list[BytePairCodec] = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not codecs:
            codecs.append(BytePairCodec(vocabulary))
        for batch in batches:
            sizes = np.cumsum(np.array([len(t) if t else 0 for t in batch.column("text").to_pylist()], np.int64))
            cuts = np.flatnonzero(np.diff(sizes // _CHARS, prepend=0)) if len(sizes) else []
            for i, j in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                if j > i:
                    yield encoded(batch.slice(i, j - i))

    def encoded(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = codecs[0].encode([t or "" for t in batch.column("text").to_pylist()])
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in kept), pa.array([x.tobytes() for x in ids], pa.binary()),
             pa.array(map(len, ids), pa.int64()), pa.array(map(codecs[0].decode, ids), pa.string())], [*kept, *new])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept]
    return python_ready(docs).select(*kept, "text").mapInArrow(
        run, ", ".join([*fields, "token_ids binary", "n_tokens long", "decoded string"]))
