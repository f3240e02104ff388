"""Finding names that differ by at most one edit.

Two names are equal or one edit apart only if they, or what is left of them
without one character, are the same somewhere: so each name is listed under
itself and under each of its forms with one character left out, and only names
that share an entry are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _entries(names: DataFrame) -> DataFrame:
    """(name, entry): hashes of the name and of its forms with one left out."""
    size = F.length("name")
    shorter = F.transform(F.sequence(F.lit(1), size), lambda i: F.xxhash64(F.concat(
        F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, size))))
    every = F.when(size == 0, F.array(F.xxhash64("name"))).otherwise(F.concat(F.array(F.xxhash64("name")), shorter))
    return names.select("name", F.explode(F.array_distinct(every)).alias("entry"))


def similar_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of distinct names (a, b) at most one edit apart, with ``edits``.

    Both sides have a column ``name``.  An edit adds, removes or replaces one
    code point.
    """
    wanted = _entries(left.select("name").where("name IS NOT NULL").distinct()).withColumnRenamed("name", "a")
    listed = _entries(right.select("name").where("name IS NOT NULL").distinct()).withColumnRenamed("name", "b")
    # A name has many entries, so small tables of names still need a shuffle.
    found = wanted.join(listed.hint("merge"), "entry").select("a", "b", F.levenshtein("a", "b").alias("edits"))
    return found.where("edits <= 1").distinct()
