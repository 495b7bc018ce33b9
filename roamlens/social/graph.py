"""Iterative algorithms on the contact and message graphs.

Edges are materialized and their hot keys detected once. Each iteration then joins the edges to a
table with one row per user, salting the hot keys. Lineage is truncated every few iterations.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from roamlens.operators.pagerank import pagerank
from roamlens.operators.ranking import first_per_group
from roamlens.operators.skew import Lookup, SkewedTable
from roamlens.scratch import new_scratch_path, materialize
from roamlens.sources.sinks import publish

_STEPS_PER_JOB = 4


def influence(message_counts: DataFrame) -> DataFrame:
    """Compute each user's PageRank in the message graph and their number of distinct `senders`."""
    edges = materialize(message_counts.toDF("node", "target", "weight"), "messages")
    sender_counts = edges.groupBy(col("target").alias("node")).agg(
        F.count("*").alias("senders")
    )
    scores = pagerank(edges).join(sender_counts, "node", "left").fillna(0, ["senders"])
    return scores.toDF("user_id", "influence", "senders")


def detect_communities(contacts: DataFrame, iterations: int = 10) -> DataFrame:
    """Detect communities using synchronous label propagation.

    In each iteration, every user adopts the most frequent label among themselves and their
    contacts. Ties are broken by the lowest label.
    """
    self_loops = contacts.select("user_id", col("user_id").alias("contact")).distinct()
    edges = SkewedTable(contacts.union(self_loops), "contact")
    labels = edges.rows.filter("user_id = contact").toDF("contact", "label")
    for iteration in range(1, iterations + 1):
        label_counts = edges.join(labels).groupBy("user_id", "label").count()
        top_labels = first_per_group(
            label_counts, ["user_id"], [desc("count"), "label"]
        )
        labels = top_labels.select("user_id", "label").toDF("contact", "label")
        if iteration % _STEPS_PER_JOB == 0 or iteration == iterations:
            labels = materialize(labels, "labels")
    contacts_by_label = (
        edges.join(labels).filter("user_id != contact").groupBy("user_id", "label")
    )
    contact_counts = contacts_by_label.agg(F.count("*").alias("inside_contacts"))
    community_sizes = Lookup(
        labels.groupBy("label").agg(F.count("*").alias("community_size")), "label"
    )
    return (
        community_sizes.join(labels.withColumnRenamed("contact", "user_id"))
        .join(contact_counts, ["user_id", "label"], "left")
        .fillna(0)
        .withColumnRenamed("label", "community_id")
    )


def propagate_home_cities(homes: DataFrame, contacts: DataFrame) -> DataFrame:
    """Infer missing home cities breadth-first, using the most common one among a user's contacts.

    `round_no` is the round in which a user was reached, or 0 if their home was already known.
    A newly reached user's visited contacts are all in the current frontier, so each round only
    needs the last two frontiers.
    """
    spark = homes.sparkSession
    edges = SkewedTable(contacts, "contact")
    rounds_path = new_scratch_path(spark, "home-waves")
    frontier = previous_frontier = publish(homes, f"{rounds_path}/round_no=0")
    for round_no in count(1):
        if frontier.isEmpty():
            break
        city_counts = (
            edges.join(frontier.withColumnRenamed("user_id", "contact"))
            .groupBy("user_id", "home_city")
            .count()
            .join(frontier.union(previous_frontier), "user_id", "anti")
        )
        top_cities = first_per_group(
            city_counts, ["user_id"], [desc("count"), "home_city"]
        )
        previous_frontier = frontier
        frontier = publish(
            top_cities.drop("count"), f"{rounds_path}/round_no={round_no}"
        )
    return spark.read.schema("user_id bigint, home_city string, round_no int").parquet(
        rounds_path
    )
