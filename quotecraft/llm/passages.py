"""Passages that repeat across documents, by MinHash banding of paragraphs.

Texts are cut in two ways.  Paragraphs are lines, short lines in a row taken together;
they are long enough to be similar when a word was replaced.  Fragments end at places
that the words themselves choose: where the hash of a word pair is the lowest around.
A passage copied into the middle of another text, or broken into other lines, is
therefore cut into the same fragments as its original.

Each paragraph gets MinHash values over its five-word shingles, joined in bands of
two, so that pairs with a Jaccard similarity of 0.8 share a band in 98 of 100 cases.
Colliding paragraphs are verified by their exact Jaccard similarity and grouped by
connected components.  Equal paragraphs need no comparison: they share an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotecraft.llm.buckets import compare_cells, link_labels, shared_buckets
from quotecraft.llm.components import connected_components
from quotecraft.llm.tables import python_ready, stored


# Texts hashed together; more save little time.
_TEXTS = 256


@dataclass(frozen=True)
class PassageSettings:
    """``around`` words on either side decide a cut, so fragments have about twice as many words.

    Pieces of fewer than ``least_words`` reach into the next one until they have as many.
    Lines of fewer than ``passage_words`` make one paragraph with the short lines next to them.
    Passages, that is repeated pieces in a row, of fewer than ``passage_words`` are left out.
    """

    similarity: float = 0.8
    shingle: int = 5
    bands: int = 4
    rows: int = 2
    around: int = 6
    least_words: int = 8
    passage_words: int = 20
    seed: int = 31


def _mixed(x: np.ndarray, by: int) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(by | 1)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)


def _word_hashes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of a text, and the number of words in each line."""
    lines = [line.split() for line in (text or "").lower().encode("utf-8", "replace").splitlines()]
    words = [w for line in lines for w in line]
    return np.fromiter(map(crc32, words), np.uint64, len(words)), np.fromiter(map(len, lines), np.int64, len(lines))


def _paragraph_starts(sizes: np.ndarray, short: int) -> np.ndarray:
    """Words before each paragraph, which start at blank lines and before and after lines of ``short`` words or more."""
    long = (sizes >= short) | (sizes == 0)
    return (np.cumsum(sizes) - sizes)[long | np.append(True, long[:-1])[:len(long)]]


def _shingles(words: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(out)] + np.uint64(1)
    return _mixed(out, 0xC2B2AE3D27D4EB4F)


def _between(cuts: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Text number, start and length of the pieces between ``cuts`` in texts from ``starts`` to ``ends``.

    A short piece goes on into the words after it, or at a text's end into those before,
    so that no words are left out unless the whole text is short.
    """
    cuts = np.unique(np.concatenate([starts, cuts]))
    text = np.searchsorted(starts, cuts, side="right") - 1
    stops = np.minimum(np.maximum(np.append(cuts[1:], ends[-1]), cuts + least), ends[text])
    cuts = np.where(cuts < ends[text], np.maximum(np.minimum(cuts, stops - least), starts[text]), stops)
    kept = stops - cuts >= least
    return text[kept], cuts[kept], (stops - cuts)[kept]


def describe(texts: list[str | None], s: PassageSettings) -> tuple[np.ndarray, ...]:
    """The pieces of whole texts: text number, start and length in words, id, and band keys (a column each).

    Paragraphs come first, then fragments.  Ids and keys differ between the two, so that a
    paragraph isn't grouped with a fragment of itself.

    The words of all texts lie in one array, parted by gaps wider than what decides a
    cut, so that a text's fragments don't depend on its neighbours in the array.
    """
    gap = 2 * s.around
    words, lines, starts, at = [np.zeros(gap, np.uint64)], [], [], gap
    for text in texts:
        found, sizes = _word_hashes(text)
        starts.append(at)
        lines.append(_paragraph_starts(sizes, s.passage_words) + at)
        words += [found, np.zeros(gap, np.uint64)]
        at += len(found) + gap
    starts = np.array(starts, np.int64)
    ends = np.append(starts[1:], at) - gap
    words = np.concatenate(words)

    pairs = _mixed(words[:-1] * np.uint64(31) + words[1:], s.seed)
    outside = np.repeat(ends, gap + 1) + np.tile(np.arange(gap + 1), len(ends)) - 1
    pairs[outside[outside < len(pairs)]] = 2 ** 64 - 1
    pairs[:gap] = 2 ** 64 - 1
    n = len(pairs) - 2 * s.around
    middle, low = pairs[s.around:s.around + n], np.ones(n, bool)
    for k in range(1, s.around + 1):
        low &= (middle < pairs[s.around - k:][:n]) & (middle <= pairs[s.around + k:][:n])
    least = max(s.least_words, s.shingle)
    pieces = [_between(x, starts, ends, least) for x in (np.concatenate(lines), np.flatnonzero(low) + s.around)]
    text, cuts, sizes = (np.concatenate(x) for x in zip(*pieces, strict=True))
    kind = np.repeat(np.arange(2, dtype=np.uint64), [len(x[0]) for x in pieces])
    keys = np.tile(kind[:, None], s.bands)
    if not len(cuts):
        return text, cuts, sizes, np.zeros(0, np.int64), keys.astype(np.int32)

    # Shingles lie within a piece: [start, start + words - shingle + 1).
    grams = _shingles(words, s.shingle)
    edges = np.stack([cuts, cuts + sizes - s.shingle + 1], axis=1).ravel()
    for band in range(s.bands):
        for row in range(s.rows):
            # Shingle hashes are well mixed, so a product with an odd number orders them anew.
            factor = np.uint64((0x9E3779B97F4A7C15 * (2 * (s.seed + band * s.rows + row) + 1)) % 2 ** 64)
            keys[:, band] = _mixed(keys[:, band] + np.minimum.reduceat(grams * factor, edges)[::2], 0x165667B19E3779F9)
    ids = _mixed(np.add.reduceat(_mixed(grams, 77), edges)[::2] + sizes.astype(np.uint64) + (kind << np.uint64(32)), 0xA0761D6478BD642F)
    return text, cuts - starts[text], sizes, ids.view(np.int64), (keys >> np.uint64(32)).astype(np.uint32).view(np.int32)


def repeated_paragraphs(docs: DataFrame, settings: PassageSettings | None = None) -> DataFrame:
    """doc_id, start and words (both in words), passage_id and kept for each piece of a passage
    that two or more documents share.

    Pieces are paragraphs and fragments, so the same words can be in two rows.  ``passage_id``
    names the group of equal and similar pieces, and ``kept`` its first occurrence by doc_id
    and place; removing the others leaves each passage once.  Null and
    empty texts have no paragraphs, nor have rows without a doc_id.  Repeated rows of one
    document don't make a passage repeat.
    """
    s = settings or PassageSettings()
    bands = [f"band{i}" for i in range(s.bands)]

    def describe_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), _TEXTS):
                part = batch.iloc[i:i + _TEXTS]
                text, at, sizes, ids, keys = describe(part["text"].to_list(), s)
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy()[text], "start": at, "words": sizes, "paragraph": ids,
                                    **{b: keys[:, i] for i, b in enumerate(bands)}})

    texts = python_ready(docs).where("doc_id is not null and text <> ''").select("doc_id", "text")
    found = stored(texts.mapInPandas(describe_all, "doc_id long, start int, words int, paragraph long, "
                                     + ", ".join(f"{b} int" for b in bands)), "paragraphs")
    groups = connected_components(_similar(texts, found, bands, s)).withColumnRenamed("node", "paragraph")
    # Only paragraphs found in several documents, alone or through their group, go on.
    spread = found.groupBy("paragraph").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    grouped = spread.join(groups, "paragraph", "left").where("least < most or component is not null").withColumn(
        "passage_id", F.coalesce("component", "paragraph"))
    alone = spread.join(groups.select(F.col("component").alias("paragraph")).distinct(), "paragraph", "left_semi")
    members = grouped.select("paragraph", "passage_id", "least", "most").unionByName(
        alone.where("least = most").select("paragraph", F.col("paragraph").alias("passage_id"), "least", "most"))
    across = members.groupBy("passage_id").agg(F.min("least").alias("first"), F.max("most").alias("last")).where("first < last")
    named = members.select("paragraph", "passage_id").join(across.select("passage_id"), "passage_id")
    repeated = found.select("doc_id", "start", "words", "paragraph").join(named, "paragraph").distinct()
    return _in_long_runs(repeated, s).select("doc_id", "start", "words", "passage_id", "kept")


def _similar(texts: DataFrame, found: DataFrame, bands: list[str], s: PassageSettings) -> DataFrame:
    """Links between different paragraphs that share a band and are similar enough."""
    keys = F.array(*[F.col(b).cast("long") + (i << 32) for i, b in enumerate(bands)])
    keyed = found.select("paragraph", F.explode(keys).alias("bucket"))
    mixed = keyed.groupBy("bucket").agg(F.min("paragraph").alias("least"), F.max("paragraph").alias("most"))
    # Few bands hold different paragraphs.  Once these are known, all other rows are left out before the next
    # shuffle, and a paragraph that very many documents hold is reduced to one row by each task.
    several = stored(mixed.where("least < most").select("bucket"), "paragraphs")
    members = keyed.join(several, "bucket").distinct()
    cells = stored(shared_buckets(members, "paragraph").select("paragraph", "cell"), "paragraphs")
    # One occurrence of each paragraph gives its shingles.
    wanted = (found.join(cells.select("paragraph").distinct(), "paragraph", "left_semi")
              .groupBy("paragraph").agg(F.min(F.struct("doc_id", "start", "words")).alias("at"))
              .groupBy("at.doc_id").agg(F.collect_list(F.struct("paragraph", "at.start", "at.words")).alias("wanted")))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, places in zip(batch["text"], batch["wanted"], strict=True):
                grams = _shingles(_word_hashes(text)[0], s.shingle).view(np.int64)
                rows += [(p["paragraph"], grams[p["start"]:p["start"] + p["words"] - s.shingle + 1]) for p in places]
            yield pd.DataFrame(rows, columns=["paragraph", "shingles"])

    shingles = texts.join(wanted, "doc_id").select("text", "wanted").mapInPandas(read, "paragraph long, shingles array<long>")
    shingles = shingles.groupBy("paragraph").agg(F.max("shingles").alias("shingles"))

    def compare(cell: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        cell = cell.sort_values("paragraph")
        sizes = cell["shingles"].map(len).to_numpy()
        _, column = np.unique(np.concatenate(cell["shingles"].to_list()), return_inverse=True)
        held = np.zeros((len(cell), column.max() + 1), np.float32)
        held[np.repeat(np.arange(len(cell)), sizes), column] = 1  # a shingle counts once, however often it occurs
        both, sizes = held @ held.T, held.sum(axis=1)
        low = link_labels(both >= s.similarity * (sizes[:, None] + sizes[None, :] - both) - 1e-6)
        ids, tied = cell["paragraph"].to_numpy(), low != np.arange(len(cell))
        return ids[tied], ids[low[tied]]

    return compare_cells(cells.join(shingles, "paragraph"), compare, "a long, b long")


def _in_long_runs(repeated: DataFrame, s: PassageSettings) -> DataFrame:
    """Only paragraphs in a row of repeated ones with enough words; marks the first of each passage."""
    by_place = Window.partitionBy("doc_id").orderBy("start", "words")
    end = F.col("start") + F.col("words")
    reached = F.max(end).over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    new_run = F.coalesce(reached < F.col("start"), F.lit(False))
    runs = repeated.withColumn("new_run", new_run.cast("int")).withColumn("run", F.sum("new_run").over(by_place))
    whole = Window.partitionBy("doc_id", "run")
    long = runs.withColumn("run_words", F.max(end).over(whole) - F.min("start").over(whole)).where(
        F.col("run_words") >= s.passage_words)
    first = long.groupBy("passage_id").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    return long.join(first, "passage_id").withColumn("kept", F.struct("doc_id", "start") == F.col("first"))
