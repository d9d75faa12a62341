"""Groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.llm.tables import saved


def linked_groups(links: DataFrame) -> DataFrame:
    """Number the groups that links (``a``, ``b``: long) connect, by their smallest member.

    Every round a node takes the smallest label among its neighbours and then its label's own
    label, so long chains end after about log(length) rounds. Returns ``node, group`` for all nodes
    that have a link. Each round works on one row per node and link.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("group")), "links")
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node"))
                .agg(F.min("group").alias("near")))
        step = labels.join(near, "node").select("node", F.least("group", "near").alias("group"), F.col("group").alias("old"))
        up = labels.select(F.col("node").alias("group"), F.col("group").alias("up"))
        new = saved(step.join(up, "group").select("node", F.least("group", "up").alias("group"), "old"), "links")
        labels = new.select("node", "group")
        if new.where("group <> old").isEmpty():
            return labels
