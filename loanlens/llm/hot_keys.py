"""Joins in which a few keys may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it holds this share of all rows, so there are at most 1 / SHARE such keys.
SHARE = 0.001


def with_group_values(rows: DataFrame, groups: DataFrame, key: str, members: str) -> DataFrame:
    """``rows`` with the columns of their group; nulls in ``key`` are one group.

    ``groups`` has one row for each ``key`` with its number of rows in ``members``, which
    is left out of the result.  Frequent groups are broadcast; only the rows of all
    others are shuffled by their key.
    """
    total = groups.agg(F.sum(members)).first()[0] or 0
    frequent = F.col(members) >= SHARE * total
    values = [c for c in groups.columns if c not in (key, members)]
    named = groups.withColumnRenamed(key, "_group")
    same = lambda side: rows[key].eqNullSafe(side["_group"])
    few = F.broadcast(named.where(frequent).drop(members))
    many = named.where(~frequent).drop(members)
    rest = rows.join(few, same(few), "left_anti")
    return rows.join(few, same(few)).select(*rows.columns, *values).unionAll(rest.join(many, rest[key].eqNullSafe(many["_group"])).select(*rows.columns, *values))
