"""Association rule mining and clustering on the equipment types in each building."""

import math
from fractions import Fraction

from pyspark.ml.clustering import KMeans
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    from_json,
    lit,
    map_from_entries,
    map_keys,
    rint,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType

from emberbook.functions.text import is_not_blank
from emberbook.operators.ordering import SlicedRows
from emberbook.plans.register import Register
from emberbook.workspace import materialize, output_folder, store

VECTORS_PER_TASK = 100_000


def _count_equipment_by_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's total ``asset_count`` and a ``counts`` map keyed by type code."""
    return materialize(
        Register.in_folder(spark, data_dir)
        .assets.where(col("building_id").isNotNull() & is_not_blank("type_code"))
        .groupBy("building_id", "type_code")
        .count()
        .groupBy("building_id")
        .agg(
            F.sum("count").alias("asset_count"),
            map_from_entries(collect_list(struct("type_code", "count"))).alias(
                "counts"
            ),
        )
    )


def equipment_association_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.02,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules between the equipment types in a building, to spot missing entries.

    A rule must hold in at least two buildings and meet ``min_support``, a fraction of all buildings.
    """
    baskets = _count_equipment_by_building(spark, data_dir).select(
        map_keys("counts").alias("items")
    )
    num_baskets = max(baskets.count(), 1)
    min_count = max(2, math.ceil(Fraction(str(min_support)) * num_baskets))
    # Subtract 0.5 from the count so floating-point error cannot shift the threshold.
    fp_growth = FPGrowth(
        minSupport=min((min_count - 0.5) / num_baskets, 1.0),
        minConfidence=min_confidence,
    )
    return (
        fp_growth.fit(baskets)
        .associationRules.select(
            sort_array("antecedent").alias("given_types"),
            col("consequent")[0].alias("then_type"),
            rint(col("support") * num_baskets).cast("bigint").alias("basket_count"),
            "confidence",
            "lift",
        )
        .where(col("basket_count") >= min_count)
    )


def cluster_buildings_by_equipment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = 8,
    seed: int = 42,
) -> DataFrame:
    """Cluster buildings by each type's share of their assets, and write the cluster centroids.

    Cluster sizes are written to ``clusters/``, and mean shares per type to ``mean_mixes/``.
    """
    equipment = _count_equipment_by_building(spark, data_dir)
    output = output_folder(spark, output_dir)
    shares = equipment.select(
        "*", explode("counts").alias("type_code", "count")
    ).selectExpr(
        "building_id", "asset_count", "type_code", "count / asset_count AS share"
    )
    clustered = materialize(
        shares.join(_assign_clusters(shares, clusters, seed), "building_id")
    )

    building_count = count_distinct("building_id").alias("building_count")
    cluster_sizes = store(
        clustered.groupBy("cluster_no").agg(building_count), output / "clusters"
    )
    share_totals = clustered.groupBy("cluster_no", "type_code").agg(
        F.sum("share").alias("total")
    )
    centroids = share_totals.join(cluster_sizes, "cluster_no").selectExpr(
        "cluster_no", "type_code", "total / building_count AS mean"
    )
    centroids = store(centroids, output / "mean_mixes")
    # Absent types contribute the centroid's squared norm minus its terms for the types present.
    squared_norms = centroids.groupBy("cluster_no").agg(
        expr("sum(mean * mean) AS length")
    )
    squared_distance = expr(
        "greatest(sum(share * (share - 2 * mean)) + max(length), 0)"
    )
    return (
        clustered.join(centroids, ["cluster_no", "type_code"])
        .join(squared_norms, "cluster_no")
        .groupBy("building_id", "asset_count", "cluster_no")
        .agg(squared_distance.alias("squared_distance"))
    )


def _assign_clusters(shares: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Run k-means on sparse vectors, using a lookup table from type code to feature index."""
    codes = SlicedRows.of(shares.select("type_code").distinct(), [], ["type_code"])
    type_index = materialize(codes.scan(running={"axis": lit(1)}).rows)
    entries = sort_array(collect_list(struct("axis", "share"))).alias("mix")
    buildings = materialize(
        shares.join(type_index, "type_code").groupBy("building_id").agg(entries)
    )
    features = _sparse_vector(type_index.count() + 1, col("mix.axis"), col("mix.share"))

    # Deduplicate vectors into weighted points. Initialisation samples randomly per partition, so
    # partitioning and row order must depend only on the data, not on the Spark cluster's size.
    vector_counts = materialize(buildings.groupBy("mix").count())
    if not (num_partitions := math.ceil(vector_counts.count() / VECTORS_PER_TASK)):
        return buildings.select("building_id", lit(0).alias("cluster_no"))
    points = vector_counts.repartition(num_partitions, "mix").sortWithinPartitions(
        "mix"
    )
    # The block solver fails when there are fewer distinct vectors than clusters.
    kmeans = KMeans(
        k=num_clusters, seed=seed, solver="row", maxIter=15, tol=0.01, weightCol="count"
    )
    model = kmeans.setPredictionCol("cluster_no").fit(
        points.withColumn("features", features)
    )
    predictions = model.transform(buildings.withColumn("features", features))
    return predictions.select("building_id", "cluster_no")


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector from the JSON of its UDT struct, as Spark has no function for this."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    udt_struct = struct(*(column.alias(name) for name, column in fields.items()))
    return from_json(to_json(array(udt_struct)), ArrayType(VectorUDT()))[0]
