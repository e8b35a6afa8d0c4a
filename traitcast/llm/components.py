"""Connected components of a link table, stored intermediate tables and bounded samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitcast.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that lost executors cost no earlier work."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def hash_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most `rows` rows, picked by a hash of `key`; all of them if there are no more. Stored.

    A threshold on the hash, set by a count, comes first, so that no task sends more than its share."""
    total = df.count()
    at = F.xxhash64(key)
    if total > rows:
        # half a percent of all hashes more than needed, or a few standard deviations of a small sample
        share = rows / total * (1 + max(0.005, 5 / rows ** 0.5))
        df = df.where(F.pmod(at, F.lit(1 << 40)) < int(share * (1 << 40)))
    return stored(df.orderBy(F.pmod(at, F.lit(1 << 40)), key).limit(rows), "sample")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest member of the component of every node in `links` (a long, b long), as (node, component).

    Alternates two steps until nothing changes: every node links its larger neighbours to its smallest one,
    then its smaller neighbours too. Only per-node minima are grouped, so a node with very many links costs
    no task more than its share."""
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        wide = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = wide.groupBy("a").agg(F.min("b").alias("low"))
        near = (wide.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                .union(low.select("a", "low")).distinct())
        after = stored(near, "links")
        # every node linked to its component's smallest member only, and no such member linked itself
        if after.join(after.select(F.col("a").alias("b")).distinct(), "b", "left_semi").isEmpty() and after.count() == after.select("a").distinct().count():
            return after.select(F.col("a").alias("node"), F.col("b").alias("component"))
        links = after
