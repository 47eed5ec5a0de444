"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadledger.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id that each id of ``edges`` (columns ``a`` and ``b``) can
    reach, as ``id`` and ``class_id``.

    Every pass gives an id the smallest label among its neighbours and then
    follows that label's own label, so the distance to the smallest id at least
    halves on chains and stars end after two passes. Labels live in stored
    tables; the driver sees only how many changed.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "links")
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near")).select("id", F.least("id", "near").alias("class_id"))
    labels = stored(labels, "labels")
    while True:
        offered = both.join(labels.select(F.col("id").alias("b"), "class_id"), "b").groupBy(F.col("a").alias("id")).agg(F.min("class_id").alias("offer"))
        lowered = labels.join(offered, "id").select("id", F.col("class_id").alias("old"), F.least("class_id", "offer").alias("via"))
        further = labels.select(F.col("id").alias("via"), F.col("class_id").alias("class_id"))
        following = stored(lowered.join(further, "via").select("id", "old", F.least("via", "class_id").alias("class_id")), "labels")
        changed = following.where("class_id < old").limit(1).count()
        labels = following.select("id", "class_id")
        if not changed:
            return labels
