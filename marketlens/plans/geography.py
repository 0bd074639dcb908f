"""Zip-level geography: canonical city names and delivery hubs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import fold_accents, strip_whitespace
from marketlens.operators.kmeans import kmeans
from marketlens.plans.cleaning import zip_centroids
from marketlens.sources.tables import load_tables


def normalise_city(c) -> F.Column:
    """Accents dropped, lower case, whitespace runs collapsed, trimmed."""
    return strip_whitespace(F.lower(fold_accents(c)))


def zip_city_canonical(geolocation: DataFrame) -> DataFrame:
    """One normalised city per zip prefix, chosen by majority of samples.

    Samples are first counted per (prefix, raw city), so the normalisation
    (which needs Python for the Unicode decomposition) runs once per
    distinct spelling rather than once per sample. Ties go to the smallest
    normal form in binary order.
    """
    spellings = geolocation.groupBy("geolocation_zip_code_prefix", "geolocation_city").agg(
        F.count(F.lit(1)).alias("_n")
    )
    forms = (
        spellings.withColumn("_form", normalise_city(F.col("geolocation_city")))
        .groupBy("geolocation_zip_code_prefix", "_form")
        .agg(F.sum("_n").alias("_n"), F.count("geolocation_city").alias("_variants"))
    )
    return forms.groupBy("geolocation_zip_code_prefix").agg(
        F.min_by("_form", F.struct(-F.col("_n"), F.col("_form"))).alias("city"),
        F.sum("_variants").alias("city_variants"),
        F.sum("_n").alias("sample_count"),
    )


def delivery_hub_kmeans(geolocation: DataFrame, k: int = 8, max_rounds: int = 100) -> DataFrame:
    """Zip centroids grouped into ``k`` hubs by k-means in degree space.

    Points are centroids with both coordinates present and not NaN; seeds
    are the points with the ``k`` smallest prefixes.
    """
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    points = zip_centroids(geolocation).filter(
        lat.isNotNull() & lng.isNotNull() & ~F.isnan(lat) & ~F.isnan(lng)
    )
    result = kmeans(points, "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", k, max_rounds)
    return result.assignments.select(
        "geolocation_zip_code_prefix",
        "cluster",
        F.col("hub_x").alias("hub_lat"),
        F.col("hub_y").alias("hub_lng"),
    )


def run_zip_city_canonical(spark: SparkSession, base_dir: str) -> DataFrame:
    return zip_city_canonical(load_tables(spark, base_dir)["geolocation"])


def run_delivery_hub_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery_hub_kmeans(load_tables(spark, base_dir)["geolocation"])
