"""Many-to-one joins for large fact tables with skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.sampling import (
    HOT_KEY_SAMPLE_THRESHOLD,
    SAMPLES_PER_SLICE,
    sample_for_slicing,
)
from skyledger.operators.snapshots import Snapshot, snapshot
from skyledger.schemas import ROUTE_KEY


def lookup_join(
    facts_df: DataFrame,
    lookup: DataFrame | Snapshot,
    on: Sequence[str],
    how: str = "left",
    *,
    like: DataFrame | Snapshot | None = None,
) -> DataFrame:
    """Join ``facts_df`` to a ``lookup`` table that has few rows per join key.

    The lookup is measured first. If it fits in ``spark.skyledger.broadcastBytes``, it is broadcast and the facts are
    not shuffled. Otherwise a shuffle join is used, with hot keys salted. Hot keys are detected by sampling ``like``,
    which defaults to the facts. If those are expensive to compute, pass any cheap input with a similar key distribution.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup join cannot be of type {how!r}")
    if not isinstance(lookup, Snapshot):
        lookup = snapshot(lookup)
    if lookup.fits_broadcast:
        return facts_df.join(F.broadcast(lookup.rows), list(on), how)
    salter = _KeySalter(facts_df if like is None else like, on)
    return salter.join(salter.spread(facts_df), lookup.rows, how)


@contextmanager
def repeated_lookups(
    facts: Snapshot, on: Sequence[str]
) -> Iterator[Callable[[Snapshot], DataFrame]]:
    """Yield a function that runs an inner ``lookup_join``, for loops in which only the lookup changes.

    The facts are salted, shuffled and sorted once, the first time a lookup is too large to broadcast, and stay cached
    until the context exits.
    """
    cleanup = ExitStack()

    @cache
    def prepare_salted_facts() -> tuple[_KeySalter, DataFrame]:
        salter = _KeySalter(facts, on)
        salted_df = (
            salter.spread(facts.rows)
            .repartition(*salter.keys)
            .sortWithinPartitions(*salter.keys)
            .persist()
        )
        cleanup.callback(salted_df.unpersist)
        # Materialize the cache: Spark does not know a cached table's partitioning until then.
        salted_df.count()
        return salter, salted_df

    def join(lookup: Snapshot) -> DataFrame:
        if lookup.fits_broadcast:
            return lookup_join(facts.rows, lookup, on, "inner")
        salter, salted_df = prepare_salted_facts()
        return salter.join(salted_df, lookup.rows, "inner")

    with cleanup:
        yield join


def join_origin_and_dest(
    routes_df: DataFrame,
    locations: DataFrame | Snapshot,
    key: str = "iata",
    *,
    like: DataFrame | Snapshot | None = None,
) -> DataFrame:
    """Join ``origin`` and ``dest`` to ``locations`` on its ``key``, adding its other columns with those prefixes."""
    if not isinstance(locations, Snapshot):
        locations = snapshot(locations)
    for endpoint in ROUTE_KEY:
        renames = {name: f"{endpoint}_{name}" for name in locations.rows.columns} | {
            key: endpoint
        }
        routes_df = lookup_join(
            routes_df, locations.renamed(**renames), [endpoint], like=like
        )
    return routes_df


def anti_join_aggregated(
    aggregated_df: DataFrame, other_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the aggregated rows that have no match in ``other_df``, using a left join and a null filter.

    Spark would push a native anti join below the aggregation, where it would process every raw row and hot key.
    """
    keys_df = other_df.select(*on).distinct().withColumn("_matched", F.lit(True))
    return (
        aggregated_df.join(keys_df, list(on), "left")
        .filter("_matched IS NULL")
        .drop("_matched")
    )


class _KeySalter:
    """Assigns each hot key one salt per slice of its estimated size. Only lookup rows for hot keys are replicated."""

    def __init__(self, like: DataFrame | Snapshot, on: Sequence[str]):
        self.keys = [*on, "_salt"]
        self._key_hash = F.xxhash64(*on).alias("_key")
        hot_keys_df = (
            sample_for_slicing(like, on)
            .groupBy(self._key_hash)
            .count()
            .filter(F.col("count") >= HOT_KEY_SAMPLE_THRESHOLD)
        )
        self._hot = snapshot(
            hot_keys_df.selectExpr(
                "_key", f"INT(count / {SAMPLES_PER_SLICE}) AS _salts"
            )
        ).rows

    def spread(self, facts_df: DataFrame) -> DataFrame:
        """Salt the facts by row hash, so that a retried task sends each row to the same partition."""
        return self._salted(facts_df, F.pmod(F.hash(*facts_df.columns), "_salts"))

    def join(self, salted_df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        """Sort-merge join salted facts to a lookup table, regardless of Spark's estimate of its size."""
        replicated_df = self._salted(
            lookup_df, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        )
        return salted_df.join(replicated_df.hint("merge"), self.keys, how).drop("_salt")

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        # The bounded sample can hold only a few thousand hot keys, so they are safe to broadcast.
        with_salt_counts_df = (
            df.select("*", self._key_hash)
            .join(F.broadcast(self._hot), "_key", "left")
            .fillna({"_salts": 1})
        )
        return with_salt_counts_df.withColumn("_salt", salt).drop("_key", "_salts")
