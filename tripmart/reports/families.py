"""Vendor families: connected components of vendors linked by acquisitions or shared names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.components import connected_components
from tripmart.operators.joins import join_lookup
from tripmart.sources.scratch import stage


def build_vendor_families(versions: DataFrame) -> DataFrame:
    """Return each vendor's current name, family id (the family's minimum vendor id) and family size.

    Vendors that have ever used the same name are linked to the minimum vendor id for that name
    instead of pairwise, so the edge count grows linearly with the number of vendors sharing a name.
    """
    versions = stage(
        versions.dropna(subset=["vendor_id"]).select(
            "vendor_id", "vendor_name", "is_current"
        )
    )
    vendor_names = versions.filter(F.col("vendor_name") != "").select(
        "vendor_name", F.col("vendor_id").alias("src")
    )
    min_id_per_name = vendor_names.groupBy("vendor_name").agg(F.min("src").alias("dst"))
    components = connected_components(
        join_lookup(vendor_names, min_id_per_name, ["vendor_name"], how="inner")
    )
    families = components.groupBy("component").agg(
        F.min("node").alias("smallest"), F.count("*").alias("members")
    )
    memberships = join_lookup(components, families, ["component"]).withColumnRenamed(
        "node", "vendor_id"
    )
    return (
        versions.filter(F.col("is_current") == 1)
        .join(memberships, "vendor_id", "left")
        .select(
            "vendor_id",
            F.col("vendor_name").alias("current_name"),
            F.coalesce("smallest", "vendor_id").alias("family_id"),
            F.coalesce("members", F.lit(1)).alias("family_size"),
        )
    )
