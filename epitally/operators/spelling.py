"""Finding names that differ by a few typing errors.

Two texts at most two edits apart become equal when up to two characters are
deleted from each, and that already holds for their beginnings. An index of the
registry names' beginnings with every such deletion therefore finds all
candidates by equality; only these are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Edits allowed, and leading characters that are indexed: at most 79 keys a name.
MOST_EDITS = 2
INDEXED_CHARACTERS = 12


def _one_less(text: Column) -> Column:
    """``text`` without each one of its characters."""
    cuts = F.when(text == "", F.array().cast("array<int>")).otherwise(F.sequence(F.lit(1), F.length(text)))
    return F.transform(cuts, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def deletion_keys(name: Column) -> Column:
    """The beginning of ``name`` and what is left of it after up to two deletions."""
    beginning = F.substring(name, 1, INDEXED_CHARACTERS)
    once = F.array_distinct(_one_less(beginning))
    return F.array_distinct(F.concat(F.array(beginning), once, F.flatten(F.transform(once, _one_less))))


def similar_names(names: DataFrame, registry: DataFrame) -> DataFrame:
    """All pairs of a ``location`` in ``names`` and a ``registry_location`` that are 1 or 2 edits apart.

    Both tables have one row per name; their other columns are kept. An edit
    adds, drops or replaces one character. Letter case, spaces and Unicode form
    count. Equal names give no pair.
    """
    keyed = names.select("location", F.explode(deletion_keys(F.col("location"))).alias("key"))
    index = registry.select("registry_location", F.explode(deletion_keys(F.col("registry_location"))).alias("key"))
    pairs = keyed.join(index, "key").select("location", "registry_location").distinct()
    distance = F.levenshtein("location", "registry_location")
    near = pairs.withColumn("distance", distance).where(F.col("distance").between(1, MOST_EDITS))
    return near.join(names, "location").join(registry, "registry_location")
