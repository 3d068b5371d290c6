"""Contact identity: numbers that belong to one person.

Numbers saved under the same name (trimmed, lower-cased) are linked, and the
links are closed transitively: connected components of the bipartite graph
of numbers and name keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.operators.components import connected_components
from inboxlens.operators.inbox import conversation_stats

# White space removed around names before comparing them.
NAME_TRIM_PATTERN = r"^[ \t\n\r\f\x{0B}]+|[ \t\n\r\f\x{0B}]+\z"
# Sorts names after all numbers, so that a cluster's smallest node is a number.
NAME_MARK = "\U0010FFFF"


def name_key(name: F.Column) -> F.Column:
    """The comparison key of a contact name: trimmed and lower-cased."""
    return F.lower(F.regexp_replace(name, NAME_TRIM_PATTERN, ""))


def contact_identity_clusters(contacts: DataFrame) -> DataFrame:
    """One row per number of a named contact row, with its cluster.

    ``cluster_id`` is the smallest number of the cluster in code point order,
    ``cluster_size`` the number of distinct numbers in it.
    """
    named = (contacts.select("phone_number", name_key(F.col("name")).alias("key"))
             .where(F.col("key") != ""))
    groups = connected_components(
        named.select("phone_number", F.concat(F.lit(NAME_MARK), "key").alias("key")), "phone_number", "key")
    labels = (named.select("phone_number").distinct()
              .join(groups.withColumnRenamed("node", "phone_number"), "phone_number", "left")
              .select("phone_number", F.coalesce("component", "phone_number").alias("cluster_id")))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("phone_number", "cluster_id", "cluster_size")


def person_conversation_stats(messages: DataFrame, contacts: DataFrame) -> DataFrame:
    """Unread and truly new counts per person (contact cluster).

    Horizons stay per exact number; only the counts are summed. A number in
    no cluster is its own person; the null number is left out.
    """
    clusters = contact_identity_clusters(contacts).select("phone_number", "cluster_id")
    stats = conversation_stats(messages).where(F.col("phone_number").isNotNull())
    return (stats.join(clusters, "phone_number", "left")
            .withColumn("cluster_id", F.coalesce(F.col("cluster_id"), F.col("phone_number")))
            .groupBy("cluster_id")
            .agg(F.count(F.lit(1)).alias("numbers"),
                 F.max("last_activity").alias("last_activity"),
                 F.sum("unread_count").cast("long").alias("unread_count"),
                 F.sum("truly_new_count").cast("long").alias("truly_new_count")))
