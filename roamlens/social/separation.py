"""Degrees of separation between given user pairs, up to four hops.

The search proceeds one depth at a time and excludes resolved pairs from later depths. Three and
four hops use bidirectional search, at a cost roughly quadratic in a user's degree. Paths through a
hub are found by edge lookups, which avoids expanding the hub's contacts for each of its neighbours.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, isnull, lit, when

from roamlens.operators.skew import Lookup, block_join
from roamlens.scratch import materialize, materialize_with_metric
from roamlens.social.relations import PAIR_KEYS, canonical_pair, symmetrize_pairs

HUB_CONTACTS = 1_000

_ENDPOINT_KEYS = ["user_id", "other"]


def with_hops(pairs: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add `hops`, each pair's shortest path length in the contact graph, or null beyond four."""
    graph, resolved_dfs = _ContactGraph(contacts), []
    unresolved = materialize(pairs, "pairs")
    searches = (graph.one_apart, graph.two_apart, graph.three_apart, graph.four_apart)
    for hops, search in enumerate(searches, start=1):
        matches = (
            search(unresolved.select(*PAIR_KEYS))
            .select(*canonical_pair(*_ENDPOINT_KEYS))
            .distinct()
        )
        results = unresolved.join(
            matches.withColumn("hops", lit(hops)), PAIR_KEYS, "left"
        )
        results, unresolved_count = materialize_with_metric(
            results, "hops", count_if(isnull("hops"))
        )
        if not unresolved_count or hops == len(searches):
            break
        resolved_dfs.append(results.filter("hops is not null"))
        unresolved = results.filter("hops is null").drop("hops")
    return reduce(DataFrame.union, resolved_dfs, results)


class _ContactGraph:
    """Fixed-length path searches, each returning `user_id` and `other` for pairs with such a path."""

    def __init__(self, contacts: DataFrame):
        self.links = materialize(contacts.select("user_id", "contact"), "contacts")
        self.degrees = Lookup(self.links.groupBy("user_id").count(), "user_id")

    def one_apart(self, pairs: DataFrame) -> DataFrame:
        return self._linked(pairs.toDF(*_ENDPOINT_KEYS), *_ENDPOINT_KEYS)

    def two_apart(self, pairs: DataFrame) -> DataFrame:
        return self._linked(
            self._step(self._lesser_first(pairs), "user_id", "via"), "via", "other"
        )

    def three_apart(self, pairs: DataFrame) -> DataFrame:
        midpoints, hubs = self._two_steps(self._lesser_first(pairs))
        matches = self._linked(midpoints, "middle", "other").select(*_ENDPOINT_KEYS)
        if hubs is None:
            return matches
        hub_matches = self._linked(self._step(hubs, "other", "middle"), "via", "middle")
        return matches.union(hub_matches.select(*_ENDPOINT_KEYS))

    def four_apart(self, pairs: DataFrame) -> DataFrame:
        midpoints, hubs = self._two_steps(
            symmetrize_pairs(self._lesser_first(pairs).toDF(*PAIR_KEYS), "other")
        )
        reverse_midpoints = midpoints.toDF("other", "user_id", "middle")
        match_dfs = [
            midpoints.filter("user_id < other").join(
                reverse_midpoints, midpoints.columns, "semi"
            )
        ]
        if hubs is not None:
            match_dfs.append(
                self._linked(
                    block_join(hubs, reverse_midpoints, _ENDPOINT_KEYS), "via", "middle"
                )
            )
            hub_pairs = block_join(
                hubs, hubs.toDF("other", "user_id", "far_via"), _ENDPOINT_KEYS
            )
            hub_pairs = materialize(
                hub_pairs.select(*_ENDPOINT_KEYS, *canonical_pair("via", "far_via")),
                "hub-pairs",
            )
            connected_hubs = self.two_apart(
                hub_pairs.select(*PAIR_KEYS).distinct()
            ).select(*canonical_pair(*_ENDPOINT_KEYS))
            match_dfs.append(
                Lookup(connected_hubs.distinct(), *PAIR_KEYS).join(hub_pairs, "semi")
            )
        return reduce(DataFrame.union, (df.select(*_ENDPOINT_KEYS) for df in match_dfs))

    def _lesser_first(self, pairs: DataFrame) -> DataFrame:
        """Return pairs where both users have contacts, with the lower-degree user as `user_id`."""
        with_degrees = self.degrees.join(pairs, user_id="user_left", count="left")
        with_degrees = self.degrees.join(
            with_degrees, user_id="user_right", count="right"
        )
        endpoints = when(col("left") <= col("right"), array(PAIR_KEYS)).otherwise(
            array(PAIR_KEYS[::-1])
        )
        return with_degrees.select(endpoints[0], endpoints[1]).toDF(*_ENDPOINT_KEYS)

    def _two_steps(self, endpoints: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Expand two hops from `user_id` through non-hub contacts.

        Return the nodes reached (`middle`) and the unexpanded hubs (`via`). The second result is
        None if there are no hubs.
        """
        first_hop = self.degrees.join(
            self._step(endpoints, "user_id", "via"), user_id="via"
        )
        is_hub = col("count") > HUB_CONTACTS
        first_hop, hub_count = materialize_with_metric(
            first_hop, "first-steps", count_if(is_hub)
        )
        midpoints = self._step(first_hop.filter(~is_hub), "via", "middle").select(
            *_ENDPOINT_KEYS, "middle"
        )
        return midpoints.distinct(), (
            first_hop.filter(is_hub).select(*_ENDPOINT_KEYS, "via")
            if hub_count
            else None
        )

    def _step(self, df: DataFrame, start: str, neighbour: str) -> DataFrame:
        return block_join(df, self.links.toDF(start, neighbour), [start])

    def _linked(self, df: DataFrame, one: str, other: str) -> DataFrame:
        return df.join(self.links.toDF(one, other), [one, other], "semi")
