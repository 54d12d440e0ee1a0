"""Clusters of vectors around moving centroids, in integer arithmetic.

Vectors are quantised to integers, so distances, sums and the centroids that
follow from them are exact and the same in every run. The centroids stand in
the query as literal arrays. For each vector, ``zip_with`` and ``aggregate``
add up the squared differences to every centroid, ``array_min`` over (distance,
number) structs picks the nearest, and column sums for each cluster give the
next centroids. All of this runs inside the JVM; only the centroids, one row
for each cluster, pass through the driver between rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common import stored, table

#: Steps for each unit of a component, components of a vector, clusters, rounds of moving the centroids.
SCALE, WIDTH, CLUSTERS, ROUNDS = 256, 64, 40, 5
#: Put before an id in the hash that draws the first centroids.
DRAW = "2:"

Centroids = list[list[int]]


def quantised(vectors: DataFrame, scale: int = SCALE, width: int = WIDTH) -> DataFrame:
    """The rows of ``vectors`` that can be clustered, with ``codes``, the components as floor(scale * x).

    Vectors that are NULL, have another number of components than ``width``,
    or hold a NULL or non-finite component are left out.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.coalesce((F.size("embedding") == width) & finite, F.lit(False))
    return vectors.where(whole).withColumn("codes", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)))


def nearest(centroids: Centroids) -> Column:
    """Distance and number of the centroid nearest to ``codes``; of equally near ones, the smaller number.

    The squared distance |x - c|^2 is |x|^2 + (|c|^2 - x * 2c): the part in
    brackets is added up for every centroid, |x|^2 once for the nearest.
    """
    literal = ", ".join("named_struct('square', {}L, 'twice', array({}))".format(
        sum(x * x for x in c), ", ".join(f"{2 * x}L" for x in c)) for c in centroids)
    best = f"""array_min(transform(array({literal}), (c, i) -> named_struct(
        'distance', aggregate(zip_with(codes, c.twice, (x, y) -> x * y), c.square, (total, product) -> total - product),
        'cluster', i)))"""
    square = "aggregate(codes, 0L, (total, x) -> total + x * x)"
    return F.expr(f"transform(array({best}), b -> named_struct('distance', b.distance + {square}, 'cluster', b.cluster))[0]")


def first_centroids(coded: DataFrame, clusters: int = CLUSTERS, draw: str = DRAW) -> Centroids:
    """The vectors whose ids have the smallest hashes; fewer if there are fewer vectors."""
    place = F.sha2(F.concat(F.lit(draw), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return [list(r.codes) for r in coded.select(place.alias("place"), "codes").orderBy("place", "codes").limit(clusters).collect()]


def moved(coded: DataFrame, centroids: Centroids) -> Centroids:
    """Each centroid at the rounded-down mean of the vectors nearest to it; one without vectors stays."""
    sums = ", ".join(f"sum(get(codes, {i}))" for i in range(len(centroids[0])))
    near = coded.select("codes", nearest(centroids)["cluster"].alias("cluster"))
    after = list(centroids)
    for cluster, n, *totals in coded.sparkSession.sql(f"select cluster, count(*), {sums} from {{near}} group by cluster", near=near).collect():
        after[cluster] = [total // n for total in totals]
    return after


def clustered(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE, width: int = WIDTH) -> DataFrame:
    """Every vector's cluster after ``rounds`` moves of the centroids.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, in quantised
    steps), ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all vectors) and ``centroid`` (the final one). Repeated
    rows count as often as they occur. Sums that don't fit 64 bits end the job
    in an error. An empty table gives an empty result.
    """
    coded = quantised(vectors.select("vec_id", "embedding"), scale, width).select("vec_id", "codes")
    centroids = first_centroids(coded, clusters)
    if not centroids:
        return coded.selectExpr("vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "codes centroid")
    for _ in range(rounds):
        centroids = moved(coded, centroids)
    placed = stored(coded.select("vec_id", nearest(centroids).alias("near")).select("vec_id", "near.*"), "clusters")
    inertia = {r.cluster: r.total for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = placed.sparkSession.createDataFrame(
        [(i, total, sum(inertia.values()), centroids[i]) for i, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def centroid_digest(centroid: Column) -> Column:
    return F.sha2(F.array_join(F.transform(centroid, lambda x: x.cast("string")), ","), 256)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters of the stored embeddings, with a digest of each vector's centroid."""
    found = clustered(table(spark, folder, "embeddings"))
    return found.withColumn("centroid_sha256", centroid_digest(F.col("centroid"))).drop("centroid")
