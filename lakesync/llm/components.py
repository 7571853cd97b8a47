"""Connected components of a link table, without bringing links or components together in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.llm.storage import saved


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link each ``b`` to the smallest of ``a`` and a's neighbours; a hot ``a`` is aggregated before the shuffle."""
    smallest = links.groupBy("a").agg(F.min("b").alias("smallest")).select("a", F.least("a", "smallest").alias("smallest"))
    return links.join(smallest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for every node of the links (``a``, ``b``).

    Larger neighbours and smaller neighbours are linked to the smallest one in turn until nothing
    changes; every component is then a star.  Links to itself and repeated links do no harm; null
    ends are left out.  Nodes without links are not listed.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a > b").distinct(), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("smallest").alias("b")).distinct()
        joined = _to_smallest(larger)
        links = saved(joined.select(F.col("a"), F.col("smallest").alias("b"))
                      .union(joined.select(F.col("b").alias("a"), F.col("smallest").alias("b")))
                      .where("a > b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = links.select("b").distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")) \
                .union(roots.select(F.col("b").alias("node"), F.col("b").alias("root")))
        state = now
