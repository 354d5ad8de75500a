"""Near-duplicate documents by SimHash fingerprints within a given number of bits.

Fingerprints within the radius are found by covering locality-sensitive hashing.
Every bit position carries a vector over GF(2) of radius + 1 coordinates, and
every non-zero vector v makes a mask of the positions whose vector has an odd
product with v.  The vectors of up to ``radius`` differing positions can't span the
whole space, so some v is orthogonal to all of them: under its mask the two
fingerprints are equal.  No pair within the radius is missed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecraft.llm.buckets import compare_cells, link_labels, shared_buckets
from quotecraft.llm.components import connected_components
from quotecraft.llm.tables import python_ready, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
# Shingle hashes counted at a time, so that a very long text needs no more memory.
_CHUNK = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a whole text over the XXH64 hashes of its word shingles.

    Only A-Z are lower-cased and only ASCII white space parts words.  Fewer words
    than a shingle's make one shingle; none (an empty or null text) give zero.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    n = max(1, len(found) - words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _CHUNK):
        part = found[at:min(n, at + _CHUNK) + words - 1]
        grams = zip(*(part[i:] for i in range(words)), strict=False) if len(found) >= words else [part]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), 42) for g in grams), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints as signed longs, the bits unchanged."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def covering_masks(radius: int, bits: int = 64) -> list[int]:
    """2^(radius + 1) - 1 bit masks; any two values within ``radius`` bits are equal under one of them.

    Positions take the non-zero vectors in turn, so masks differ little in size.
    """
    vectors = [1 + i % (2 ** (radius + 1) - 1) for i in range(bits)]
    return [sum(1 << i for i, v in enumerate(vectors) if (v & mask).bit_count() % 2)
            for mask in range(1, 2 ** (radius + 1))]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join all distinct values of ``fingerprint`` within ``max_bits`` bits.

    Values in one bucket that reach each other are tied to the smallest of them
    instead of pairwise, so the links grow with the values and not with their pairs.
    """
    masks = F.array(*[F.lit(m if m < 1 << 63 else m - (1 << 64)) for m in covering_masks(max_bits)])
    members = prints.select("fingerprint", F.posexplode(masks).alias("table", "mask")).select(
        "fingerprint", F.xxhash64("table", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("bucket"))

    def compare(cell: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        x = np.unique(cell["fingerprint"].to_numpy())
        u = x.view(np.uint64)
        low = link_labels(np.bitwise_count(u[:, None] ^ u[None, :]) <= max_bits)
        tied = low != np.arange(len(x))
        return x[tied], x[low[tied]]

    return compare_cells(shared_buckets(members, "fingerprint"), compare, "a long, b long")


def _grouped(docs: DataFrame, words: int, max_bits: int) -> DataFrame:
    """doc_id, text_key, fingerprint, its group's smallest fingerprint and smallest doc_id, for every row."""
    hashed = stored(python_ready(docs).select("doc_id", F.xxhash64("doc_id", "text").alias("text_key"),
                                              fingerprints(F.col("text"), words).alias("fingerprint")), "simhash")
    distinct = stored(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash")
    roots = connected_components(fingerprint_links(distinct, max_bits))
    rooted = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    firsts = rooted.groupBy("component").agg(F.min("first").alias("component_id"))
    named = rooted.join(firsts, "component").select("fingerprint", "component", "component_id")
    return hashed.join(named, "fingerprint")


def simhash_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reached over links of ``max_bits`` bits or
    fewer.  Documents without words share fingerprint zero and link like any other.
    Rows with a null doc_id are kept; a group of such rows only has a null component_id.
    """
    return _grouped(docs, words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the one with the smallest doc_id stays.

    A row repeated with the same doc_id and text stays once.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    kept = _grouped(docs, words, max_bits).groupBy("component").agg(F.min_by("text_key", order).alias("text_key"))
    # The whole row travels as one value, so that its columns can have any name.
    rows = docs.select(F.xxhash64("doc_id", "text").alias("text_key"), F.struct(*docs.columns).alias("row"))
    nth = F.row_number().over(Window.partitionBy("text_key").orderBy("text_key"))
    return rows.join(kept.select("text_key"), "text_key").withColumn("nth", nth).where("nth = 1").select(
        *[F.col("row")[c].alias(c) for c in docs.columns])
