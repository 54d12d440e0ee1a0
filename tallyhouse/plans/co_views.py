"""Products that customers also view: the ten best partners of each product.

Two products are viewed together in a session that has a view of each. Sessions
are cut into tiles of a few hundred products, and tiles meet in pairs, so a
session with very many products (a crawler, say) is dealt to many tasks while an
ordinary one stays whole. Counts are combined before they move, and each product
keeps only its best partners on the way to the ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.plans import staging
from tallyhouse.sources.tables import load_inputs

#: Partners listed for a product, and products of a session that meet others in one group.
BEST, TILE = 10, 256


def also_viewed_products(events_clean: DataFrame, best: int = BEST, tile: int = TILE) -> DataFrame:
    """For each product, the ``best`` others most often viewed in the same session.

    ``events_clean`` are staged click events; views without a session or a
    product don't count, and a session counts once for a pair. Returns
    ``product_id``, ``position`` (from 1), ``other_product_id`` and
    ``sessions``; ties go to the smaller id. A product without partners has no row.
    """
    views = events_clean.where((F.col("event_type") == "page_view") & F.col("session_id").isNotNull()
                               & F.col("product_id").isNotNull()).select("session_id", "product_id").distinct()
    sizes = views.groupBy("session_id").count().where("count > 1").select(
        "session_id", F.ceil(F.col("count") / tile).cast("int").alias("tiles"))
    placed = views.join(sizes, "session_id").withColumn("tile", F.pmod(F.xxhash64("product_id"), F.col("tiles")).cast("int"))
    # Every pair of tiles (i <= j) of a session is a group of its own.
    left = placed.select("session_id", F.col("tile").alias("i"), F.explode(F.sequence("tile", F.col("tiles") - 1)).alias("j"),
                         F.col("product_id").alias("a"))
    right = placed.select("session_id", F.explode(F.sequence(F.lit(0), F.col("tile"))).alias("i"), F.col("tile").alias("j"),
                          F.col("product_id").alias("b"))
    met = left.join(right, ["session_id", "i", "j"]).where("i < j or a < b")
    counts = met.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count("*").alias("sessions"))
    both_ways = counts.select(F.explode(F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id"), "sessions"),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id"), "sessions"))).alias("pair")).select("pair.*")
    ranked = Window.partitionBy("product_id").orderBy(F.desc("sessions"), "other_product_id")
    return both_ways.withColumn("position", F.row_number().over(ranked)).where(F.col("position") <= best).select(
        "product_id", "position", "other_product_id", "sessions")


def also_viewed_products_at(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products most often viewed together with each one, from the click events of ``folder``."""
    return also_viewed_products(staging.clean_web_events(load_inputs(spark, folder).raw_web_events))
