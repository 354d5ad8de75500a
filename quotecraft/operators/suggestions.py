"""Known part numbers that differ from an unknown one by a single typing error.

Two texts one error apart become equal when at most one character is taken from
each.  Joining on the texts with one character left out finds all such pairs without
comparing every part with every other; an exact check follows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened(text: Column) -> Column:
    """``text`` and every text made by leaving out one of its characters."""
    less = F.transform(F.sequence(F.lit(1), F.length(text)),
                       lambda i: F.concat(F.left(text, i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.array_append(less, text))


def _swapped(a: Column, b: Column) -> Column:
    """Whether swapping two neighbouring characters of ``a`` gives ``b``, which has the same length."""
    return F.exists(F.sequence(F.lit(1), F.length(a)), lambda i: F.concat(
        F.left(a, i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
        F.substring(a, i + 2, F.length(a))) == b)


def one_error_apart(a: Column, b: Column) -> Column:
    """Whether one character inserted, removed or replaced, or two neighbouring ones swapped, make ``a`` into ``b``."""
    return (F.levenshtein(a, b) == 1) | ((a != b) & (F.length(a) == F.length(b)) & _swapped(a, b))


def part_suggestions(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """part_number (of ``unknown``), suggested_part (of ``known``) and edits (0 or 1).

    Both hold distinct upper-cased part numbers.  Only letters and digits are compared.
    """
    def keyed(parts: DataFrame, name: str, text: str) -> DataFrame:
        plain = parts.select(F.col("part_number").alias(name), F.regexp_replace("part_number", "[^A-Z0-9]", "").alias(text))
        return plain.where(F.col(text) != "").select(name, text, F.explode(shortened(F.col(text))).alias("shortened"))

    pairs = keyed(unknown, "part_number", "a").join(keyed(known, "suggested_part", "b"), "shortened").select(
        "part_number", "suggested_part", "a", "b").distinct()
    a, b = F.col("a"), F.col("b")
    edits = F.when(a == b, 0).when(one_error_apart(a, b), 1)
    return pairs.select("part_number", "suggested_part", edits.alias("edits")).where("edits is not null")
