"""Resolve place names to codes against a gazetteer of (alias, code) pairs.

Each distinct name is tried in order: a manual override, an exact alias, an alias equal
up to case and accents (Spark's UNICODE_CI_AI collation), then the closest alias by edit
distance, where two swapped letters count as one edit.  The fuzzy step never compares a name with
the whole gazetteer: it joins on keys that two names within the allowed distance must share.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FUZZY_SHARE = 0.2
BLOCK = 8  # places of a long name that share a key
INSENSITIVE = "UNICODE_CI_AI"


def _without_one_letter(name: Column) -> Column:
    """The name itself and all forms of it that lack one letter."""
    places = F.sequence(F.lit(0), F.length(name))
    return F.transform(places, lambda i: F.when(i == 0, name).otherwise(
        F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))))


def _name_keys(col: str, share: float, indexed: bool) -> Column:
    """Keys of a name for the fuzzy join; the gazetteer's side is ``indexed``.

    One allowed edit, a swap included: both names without one letter have a form in common.  Two
    edits: the same without two letters.  More are allowed between long names only: with k edits, one
    of k + 1 equal stretches of the alias stands unchanged in the name, moved by k places at most.
    """
    name, size = F.lower(F.col(col)), F.length(col)
    two, three = math.ceil(2 / share), math.ceil(3 / share)  # lengths from which so many edits are allowed
    one_less = _without_one_letter(name)
    two_less = F.flatten(F.transform(one_less, _without_one_letter))
    none = F.array().cast("array<string>")

    def marked(kind: str, keys: Column) -> Column:
        return F.transform(F.array_distinct(keys), lambda k: F.concat(F.lit(kind), k))

    def edits(length: Column) -> Column:  # the most that any name near one so long allows
        return F.floor(length * share / (1 - share)).cast("int")

    def step(length: Column) -> Column:
        return F.floor(length / (edits(length) + 1)).cast("int")

    def key(place: Column, at: Column, letters: Column) -> Column:
        return F.concat(F.floor(place / BLOCK).cast("string"), F.lit(":"), F.substring(name, at + 1, letters))

    if indexed:
        long = F.transform(F.sequence(F.lit(0), edits(size)), lambda i: key(i * step(size), i * step(size), step(size)))
    else:
        near = F.sequence(F.ceil(size * (1 - share)).cast("int"), F.floor(size / (1 - share)).cast("int"))
        moves = F.sequence(-edits(size) - BLOCK, edits(size) + BLOCK, F.lit(BLOCK))
        long = F.flatten(F.transform(F.array_distinct(F.transform(near, step)), lambda letters: F.flatten(
            F.transform(F.sequence(F.lit(0), size), lambda at: F.transform(
                moves, lambda move: key(at + move, at, letters))))))
    return F.concat(F.when(size < two, marked("1", one_less)).otherwise(none),
                    F.when(size.between(two - 2, three - 1), marked("2", two_less)).otherwise(none),
                    F.when(size >= three * (1 - share), marked("3", long)).otherwise(none))


def _edits(a: str, b: str) -> Column:
    """Edit distance of two names up to case; a swap of two letters is one edit."""
    one, two = F.lower(a), F.lower(b)
    distance = F.levenshtein(one, two)
    same_letters = F.array_sort(F.split(one, "")) == F.array_sort(F.split(two, ""))
    return F.when((distance == 2) & same_letters, F.lit(1)).otherwise(distance)


def resolve_names(names: DataFrame, gazetteer: DataFrame, overrides: DataFrame | None = None,
                  name: str = "name", fuzzy_share: float = FUZZY_SHARE) -> DataFrame:
    """(name, resolved_code, match_kind, distance) per distinct name.

    ``gazetteer`` has (alias, code); ``overrides`` has (name, code).  match_kind is
    'override', 'exact', 'case_accent', 'fuzzy' or NULL when nothing matches; a fuzzy
    match needs an edit distance of at most ``fuzzy_share`` of the longer name (at least
    1).  Ties go to the smaller alias, then code.
    """
    distinct = names.select(F.col(name).alias("name")).filter(F.col("name").isNotNull()).distinct()
    gz = gazetteer.select("alias", "code")
    steps = []
    if overrides is not None:
        steps.append(distinct.join(overrides.select("name", "code"), "name").select(
            "name", "code", F.lit("override").alias("kind"), F.lit(0).alias("dist"),
            F.lit(0).alias("_rank"), F.col("name").alias("_alias")))
    steps.append(distinct.join(gz.withColumn("name", F.col("alias")), "name").select(
        "name", "code", F.lit("exact").alias("kind"), F.lit(0).alias("dist"),
        F.lit(1).alias("_rank"), F.col("alias").alias("_alias")))
    ci = distinct.select("name", F.collate("name", INSENSITIVE).alias("_k"))
    gi = gz.select("alias", "code", F.collate("alias", INSENSITIVE).alias("_k"))
    steps.append(ci.join(gi, "_k").select(
        "name", "code", F.lit("case_accent").alias("kind"), F.lit(0).alias("dist"),
        F.lit(2).alias("_rank"), F.col("alias").alias("_alias")))
    nw = distinct.select("name", F.explode(_name_keys("name", fuzzy_share, False)).alias("_w"))
    gw = gz.select("alias", "code", F.explode(_name_keys("alias", fuzzy_share, True)).alias("_w"))
    limit = F.greatest(F.lit(1), F.floor(F.greatest(F.length("name"), F.length("alias"))
                                         * F.lit(fuzzy_share)))
    close = F.abs(F.length("name") - F.length("alias")) <= limit
    pairs = nw.join(gw, "_w").filter(close).select("name", "alias", "code").distinct()
    fuzzy = pairs.select("name", "code", "alias", _edits("name", "alias").alias("dist"), limit.alias("_lim")).filter(
        F.col("dist") <= F.col("_lim"))
    steps.append(fuzzy.select("name", "code", F.lit("fuzzy").alias("kind"), "dist",
                              F.lit(3).alias("_rank"), F.col("alias").alias("_alias")))
    allm = steps[0]
    for s in steps[1:]:
        allm = allm.unionByName(s)
    best = allm.groupBy("name").agg(F.min(F.struct("_rank", "dist", "_alias", "code", "kind"))
                                    .alias("_b"))
    return distinct.join(best, "name", "left").select(
        "name", F.col("_b.code").alias("resolved_code"), F.col("_b.kind").alias("match_kind"),
        F.col("_b.dist").cast("int").alias("distance"))


def flag_collisions(resolved: DataFrame, key: str = "feature_id",
                    code: str = "resolved_code") -> DataFrame:
    """Adds ``collision``: the resolved code is shared by two or more distinct keys."""
    counts = (resolved.filter(F.col(code).isNotNull()).groupBy(code)
              .agg(F.countDistinct(key).alias("_n")))
    return resolved.join(counts, code, "left").withColumn(
        "collision", F.coalesce(F.col("_n") >= 2, F.lit(False))).drop("_n")
