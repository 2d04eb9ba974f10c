"""Entity resolution: connected sites, duplicate contacts and similarly named buildings."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, length, lit, struct

from emberbook.functions.text import (
    normalise_for_search,
    is_not_blank,
    normalise,
    strip,
)
from emberbook.operators.graph import group_by_shared_key
from emberbook.operators.grouping import aggregate_by
from emberbook.operators.joins import join_without_broadcast
from emberbook.operators.similarity import (
    NGRAM_LENGTH,
    find_similar_texts,
    with_single_edit_keys,
)
from emberbook.sources.tables import read_table
from emberbook.workspace import materialize

UNKNOWN_PARCEL = "0 / 0 / 0"


def site_parcel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites that are connected through shared land parcels, to inspect them together."""
    sites = read_table(spark, data_dir, "site").select("site_id")
    parcel_ref = strip("cadastral_ref")
    site_parcels = (
        read_table(spark, data_dir, "building")
        .where(is_not_blank("municipality") & ~parcel_ref.isin("", UNKNOWN_PARCEL))
        .select(
            "site_id",
            struct(normalise_for_search("municipality"), parcel_ref).alias("key"),
        )
        .distinct()
        .join(sites, "site_id", "left_semi")
    )
    return group_by_shared_key(sites, site_parcels, "site_id")


def person_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate contacts, allowing for a typo in the last name.

    Two contacts match if tenant, company and first name are equal and their last names
    are within an edit distance of one, ignoring case and surrounding whitespace.
    """
    persons = read_table(spark, data_dir, "person")
    blocking_keys = ["tenant_id", "company_id", "first_name"]
    normalised_names = {name: normalise(name) for name in ("first_name", "last_name")}
    candidates = persons.withColumns(normalised_names).dropna(
        subset=[*blocking_keys, "last_name"]
    )
    match_keys = with_single_edit_keys(candidates, "last_name").select(
        "person_id", struct(*blocking_keys, "before", "after").alias("key")
    )
    return group_by_shared_key(persons.select("person_id"), match_keys, "person_id")


def similar_building_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.75
) -> DataFrame:
    """Find pairs of buildings on the same site with similar names.

    Similarity is the overlap of the names' trigram sets. Names are deduplicated before
    comparison, and the matches are then expanded to building pairs. The output is quadratic
    in the number of buildings sharing a name; ``building_duplicate_groups`` stays linear.
    """
    buildings = _normalised_names_by_site(read_table(spark, data_dir, "building"))
    other_buildings = buildings.withColumnsRenamed(
        {"text": "other_text", "one": "other"}
    )
    exact_matches = (
        buildings.groupBy("block", "text")
        .count()
        .where(col("count") > 1)
        .select("block", "text", "text", lit(1.0))
    )
    pairs = _find_similar_names(buildings, threshold).union(exact_matches)
    return (
        join_without_broadcast(
            join_without_broadcast(pairs, buildings, ["block", "text"]),
            other_buildings,
            ["block", "other_text"],
        )
        .where("text <> other_text OR one < other")
        .select(
            least("one", "other").alias("building_id"),
            greatest("one", "other").alias("other_building_id"),
            col("block").alias("site_id"),
            "similarity",
        )
    )


def building_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.75
) -> DataFrame:
    """Group each site's buildings into connected components by name similarity.

    Returns one row per building, with its group's minimum id and size. Each name has one
    representative building, so exact duplicates are never expanded into pairs.
    """
    buildings = read_table(spark, data_dir, "building")
    names = _normalised_names_by_site(buildings)
    name_keys = ["block", "text"]
    representatives = aggregate_by(names, name_keys, F.min("one").alias("one"))
    aliases = join_without_broadcast(
        _find_similar_names(names, threshold), representatives, name_keys
    ).select("block", col("other_text").alias("text"), "one")
    match_keys = names.unionByName(aliases).select(
        col("one").alias("building_id"), struct(name_keys).alias("key")
    )
    return group_by_shared_key(
        buildings.select("building_id"), materialize(match_keys), "building_id"
    )


def _normalised_names_by_site(buildings: DataFrame) -> DataFrame:
    return buildings.select(
        col("site_id").alias("block"),
        normalise("building_name").alias("text"),
        col("building_id").alias("one"),
    ).where(col("block").isNotNull() & (length("text") >= NGRAM_LENGTH))


def _find_similar_names(names: DataFrame, threshold: float) -> DataFrame:
    return find_similar_texts(names, Fraction(threshold).limit_denominator(1000))
