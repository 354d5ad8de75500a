"""SentencePiece BPE encoding with seeded merge-dropout, and lossless decoding.

A word starts as single characters.  Its agenda holds every pair of neighbours
that forms a piece of the vocabulary; the best-scored pair is merged, leftmost
first, until none is left.  With dropout, a candidate is skipped when a hash of the
seed, the document's key, the word and its place, and the pair and its place falls
under the rate.  So each occurrence of a word draws its own merges, but no random
state is kept, and a retried task gives the same pieces.

Pieces never run on from a letter into a space, so words (with the spaces before
them) are encoded on their own.  Each distinct word is encoded once without dropout.
Occurrences that skip none of the merges made there have the same pieces; only the
others are merged anew.

Characters without a piece are written as their UTF-8 bytes, so decoding restores
every text exactly, also texts that hold the space marker itself.
"""

from __future__ import annotations

import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from quotecraft.llm.tables import python_ready

MODEL_FILE = "piece_bpe_32k.model"
_MARK = "▁"
# Rank of a pair that can't merge, and the symbol of a place that was merged into the one before it.
_NONE, _GONE = np.int64(1) << 62, np.int64(-1) << 40
_WORDS = re.compile(r" *[^ ]+| +")
# Longer words are merged one by one on a heap; all others advance together.
_LONG = 64
# Characters encoded at a time; bounds memory whatever the batch holds.
_CHARS = 4_000_000
# Words of similar length merged together; few enough for their arrays to stay in the processor's cache.
_TOGETHER = 4096


@dataclass(frozen=True)
class PieceSettings:
    """``dropout`` is the share of candidate merges skipped; 0 gives the library's own encoding."""

    dropout: float = 0.1
    seed: int = 11


def read_model(path: str | None = None) -> bytes:
    """The model file's content; by default the 32k BPE model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


class PieceCodec:
    """Encoder and decoder of one model; ``settings`` fix the dropout."""

    def __init__(self, model: bytes, settings: PieceSettings | None = None) -> None:
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.settings = settings or PieceSettings()
        self.size = sp.vocab_size()
        ids = {}
        self.bytes: list[bytes] = []
        for i in range(self.size):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.bytes.append(bytes([int(piece[3:5], 16)]))
                self.first_byte = i - int(piece[3:5], 16)
            else:
                self.bytes.append(b"" if sp.is_control(i) or sp.is_unknown(i) else piece.replace(_MARK, " ").encode())
                if self.bytes[-1]:
                    ids[piece] = i
        self.chars = np.full(0x110000, -1, np.int64)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.chars[ord(" " if piece == _MARK else piece)] = i
        # Every way to put a piece together from two others: key, rank (0 is best), piece.
        order = {s: r for r, s in enumerate(sorted({-sp.get_score(i) for i in ids.values()}))}
        joins = sorted((ids[p[:k]] * self.size + ids[p[k:]], order[-sp.get_score(i)], i)
                       for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids)
        self.keys, self.ranks, self.joined = (np.array(x, np.int64) for x in zip(*joins, strict=True))

    def _skipped(self, key: np.ndarray, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Whether dropout skips the pair ``key`` at ``place`` of an occurrence with the hash ``word``."""
        x = (word ^ (place.astype(np.uint64) << np.uint64(40))) + key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
        return (x >> np.uint64(11)) * 2.0 ** -53 < self.settings.dropout

    def _candidates(self, left: np.ndarray, right: np.ndarray, word: np.ndarray | None, place: np.ndarray) -> np.ndarray:
        """Index into the joins for each pair of symbols, or -1 if there is none or it is skipped."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = (self.keys[at] == key) & (left >= 0) & (right >= 0)
        if word is not None and self.settings.dropout > 0:
            found &= ~self._skipped(key, word, place)
        return np.where(found, at, -1)

    def _merge_together(self, symbols: np.ndarray, keys: np.ndarray | None) -> list[tuple[np.ndarray, ...]]:
        """Advance the agendas of all words by one merge a round, in place; returns the row, place and pair of each merge.

        Each row is a word, followed by at least one ``_GONE``; merged symbols leave ``_GONE`` behind.
        """
        end = symbols.shape[1] - 1
        after = np.tile(np.minimum(np.arange(end + 1) + 1, end), (len(symbols), 1))
        before = np.tile(np.arange(end + 1) - 1, (len(symbols), 1))
        join = np.full(symbols.shape, -1)
        join[:, :-1] = self._candidates(symbols[:, :-1], symbols[:, 1:], None if keys is None else keys[:, None], np.arange(end))
        rank = np.where(join >= 0, self.ranks[join], _NONE)
        live, merges = np.arange(len(symbols)), []
        while len(live):
            at = rank[live].argmin(axis=1)
            able = rank[live, at] < _NONE
            live, at = live[able], at[able]
            gone = after[live, at]
            merges.append((live, at, self.keys[join[live, at]]))
            symbols[live, at] = self.joined[join[live, at]]
            symbols[live, gone], rank[live, gone] = _GONE, _NONE
            after[live, at] = after[live, gone]
            before[live, after[live, at]] = at
            # Before the first symbol comes place -1, the _GONE at the row's end, which joins nothing.
            for left in (at, before[live, at]):
                pair = self._candidates(symbols[live, left], symbols[live, after[live, left]],
                                        None if keys is None else keys[live], left)
                join[live, left], rank[live, left] = pair, np.where(pair >= 0, self.ranks[pair], _NONE)
        return merges

    def merge_on_heap(self, symbols: np.ndarray, key: np.uint64 | None) -> tuple[np.ndarray, np.ndarray]:
        """The same agenda for one word of any length, as a heap; returns places and symbols."""
        n = len(symbols)
        symbols, after, before = symbols.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(lefts: list[int]) -> None:
            lefts = [i for i in lefts if i >= 0 and after[i] < n]
            s = np.array([[symbols[i], symbols[after[i]]] for i in lefts], np.int64).reshape(-1, 2)
            for i, j in zip(lefts, self._candidates(s[:, 0], s[:, 1], key, np.array(lefts, np.int64)), strict=True):
                if j >= 0:
                    heapq.heappush(heap, (int(self.ranks[j]), i, symbols[i], symbols[after[i]], int(self.joined[j])))

        offer(list(range(n - 1)))
        while heap:
            _, i, left, right, piece = heapq.heappop(heap)
            if symbols[i] != left or after[i] >= n or symbols[after[i]] != right:
                continue
            gone = after[i]
            symbols[i], symbols[gone], after[i] = piece, None, after[gone]
            if after[i] < n:
                before[after[i]] = i
            offer([before[i], i])
        places = [i for i in range(n) if symbols[i] is not None]
        return np.array(places), np.array([symbols[i] for i in places], np.int64)

    def _word_keys(self, words: list[str]) -> np.ndarray:
        return np.fromiter((crc32(w.encode(), self.settings.seed) for w in words), np.uint64, len(words)) * np.uint64(0xC2B2AE3D27D4EB4F)

    def draws(self, key: object, n: int) -> np.ndarray:
        """A number for each of the ``n`` words of the document ``key``."""
        start = np.frombuffer(blake2b(str(key).encode(), digest_size=8).digest(), np.uint64)
        x = start + np.arange(n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)

    def encode_words(self, words: list[str], draws: np.ndarray | None, merges: list[tuple[np.ndarray, ...]] | None = None
                     ) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words in a row, and the end of each word's ids.

        Each word skips merges by its number in ``draws``, or none without them.  The merges
        made in words of up to ``_LONG`` characters are added to ``merges``: word, place and pair.
        """
        text = "".join(words)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        symbols = self.chars[codes]
        symbols = np.where(symbols < 0, -1 - codes, symbols)
        keys = None if draws is None else self._word_keys(words) + draws.astype(np.uint64) * np.uint64(0x165667B19E3779F9)
        by_length = np.argsort(lengths, kind="stable")[:np.count_nonzero(lengths <= _LONG)]
        merged = np.full(len(symbols), _GONE)
        for i in range(0, len(by_length), _TOGETHER):
            some = by_length[i:i + _TOGETHER]
            place = np.arange(lengths[some[-1]] + 1)
            at = np.minimum(starts[some, None] + place, len(symbols) - 1)
            rows = np.where(place < lengths[some, None], symbols[at], _GONE)
            made = self._merge_together(rows, None if keys is None else keys[some])
            if merges is not None:
                merges += [(some[row], at_place, pair) for row, at_place, pair in made]
            left = rows != _GONE
            merged[at[left]] = rows[left]
        for i in np.flatnonzero(lengths > _LONG):
            at, pieces = self.merge_on_heap(symbols[starts[i]:starts[i] + lengths[i]], None if keys is None else keys[i])
            merged[starts[i] + at] = pieces
        left = merged != _GONE
        owner, symbols = np.repeat(np.arange(len(words)), lengths)[left], merged[left]
        # Characters without a piece become their UTF-8 bytes.
        code = -1 - symbols
        width = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
        again = np.repeat(np.arange(len(symbols)), width)
        nth = np.arange(len(again)) - np.repeat(np.cumsum(width) - width, width)
        symbols, code, width = symbols[again], code[again], width[again]
        bits = np.maximum(code, 0) >> (6 * (width - 1 - nth))
        byte = np.where(nth > 0, 0x80 | (bits & 0x3F), np.array([0, 0, 0xC0, 0xE0, 0xF0])[width] | bits)
        ids = np.where(symbols >= 0, symbols, self.first_byte + byte).astype(np.int32)
        return ids, np.cumsum(np.bincount(owner[again], minlength=len(words)))

    def _differing(self, names: list[str], merges: list[tuple[np.ndarray, ...]], at: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Which occurrences (words ``at`` in ``names``) skip one of their word's ``merges``; long words always count."""
        differs = np.fromiter((len(n) > _LONG for n in names), bool, len(names))[at]
        if merges:
            word, place, pair = (np.concatenate(x) for x in zip(*merges, strict=True))
            order = np.argsort(word, kind="stable")
            place, pair = place[order], pair[order]
            counts = np.bincount(word, minlength=len(names))
            first, keys = np.cumsum(counts) - counts, self._word_keys(names)
            for i in range(0, len(at), 1 << 16):
                some = at[i:i + (1 << 16)]
                of = counts[some]
                owner = np.repeat(np.arange(len(some)), of)
                nth = np.arange(len(owner)) + np.repeat(first[some] - np.cumsum(of) + of, of)
                key = keys[some] + draws[i:i + len(some)] * np.uint64(0x165667B19E3779F9)
                differs[i + owner[self._skipped(pair[nth], key[owner], place[nth])]] = True
        return differs

    def encode(self, texts: list[str | None], keys: list[object]) -> list[np.ndarray | None]:
        """Piece ids of each text; ``keys`` (the documents' ids) and places choose the merges that each word skips."""
        known: defaultdict[str, int] = defaultdict(count().__next__)
        used, draws = [], []
        for text, key in zip(texts, keys, strict=True):
            words = _WORDS.findall(" " + text) if text else []
            used.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
            draws.append(self.draws(key, len(words)))
        at = np.concatenate(used) if used else np.zeros(0, np.int64)
        if not len(at):
            return [None if t is None else np.zeros(0, np.int32) for t in texts]
        names, merges = list(known), []
        ids, ends = self.encode_words(names, None, merges)
        if self.settings.dropout > 0:
            draws = np.concatenate(draws)
            own = np.flatnonzero(self._differing(names, merges, at, draws))
            if len(own):
                more, more_ends = self.encode_words([names[i] for i in at[own]], draws[own])
                at[own] = len(names) + np.arange(len(own))
                ids, ends = np.concatenate([ids, more]), np.concatenate([ends, more_ends + len(ids)])
        sizes = np.diff(ends, prepend=0)
        of = sizes[at]
        last = np.cumsum(of)
        pieces = ids[np.repeat(ends[at] - last, of) + np.arange(last[-1])]
        cuts = np.append(0, last)[np.cumsum([0] + [len(u) for u in used])]
        return [None if t is None else pieces[i:j] for t, i, j in zip(texts, cuts[:-1], cuts[1:], strict=True)]

    def decode(self, ids: np.ndarray | None) -> str | None:
        """The text that ``ids`` were made from."""
        return None if ids is None else b"".join(map(self.bytes.__getitem__, ids.tolist())).decode()[1:]


def encode_pieces(docs: DataFrame, model: bytes, settings: PieceSettings | None = None,
                  keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``docs`` without ``text``, with ``piece_ids``, ``n_pieces`` and ``restored``.

    ``restored`` tells whether decoding the ids gave the text back, which is checked for
    every row.  A null text has null ids, an empty one none.  Rows with the same ``keys`` and
    text get the same ids, so copies of a document need a key of their own to vary.  ``model`` is the vocabulary file's content, half a megabyte,
    and travels with the tasks.
    """
    kept = [c for c in docs.columns if c not in ("text", "piece_ids", "n_pieces", "restored")]
    codecs: list[PieceCodec] = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not codecs:
            codecs.append(PieceCodec(model, settings))
        for batch in batches:
            sizes = np.cumsum([len(t) if t else 0 for t in batch.column("text").to_pylist()])
            cuts = np.flatnonzero(np.diff(sizes // _CHARS, prepend=0)) if len(sizes) else []
            for i, j in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                if j > i:
                    yield encoded(batch.slice(i, j - i))

    def encoded(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec, texts = codecs[0], batch.column("text").to_pylist()
        ids = codec.encode(texts, list(zip(*(batch.column(k).to_pylist() for k in keys), strict=True)))
        lengths = [0 if x is None else len(x) for x in ids]
        ends = pa.array(np.cumsum([0, *lengths]), pa.int32(), mask=np.append([x is None for x in ids], False))
        flat = np.concatenate([x for x in ids if x is not None] or [np.zeros(0, np.int32)])
        restored = [codec.decode(x) == t for x, t in zip(ids, texts, strict=True)]
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in kept), pa.ListArray.from_arrays(ends, pa.array(flat, pa.int32())),
             pa.array(lengths, pa.int64()), pa.array(restored)], [*kept, "piece_ids", "n_pieces", "restored"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept]
    return python_ready(docs).select(*kept, "text").mapInArrow(
        run, ", ".join([*fields, "piece_ids array<int>", "n_pieces long", "restored boolean"]))
