"""Build a job's upstream layers in scratch space from the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.jobs import export, gold, silver, validation
from tripmart.jobs.lakehouse import Lakehouse, StarSchema
from tripmart.parallel import run_parallel
from tripmart.plans.mart import Mart
from tripmart.sources.landing import land_lookup_files, land_trip_files
from tripmart.sources.scratch import new_scratch_path, stage


def build_silver_lakehouse(mart: Mart) -> Lakehouse:
    """Create a lakehouse with a silver layer built from the source tables."""
    lake = Lakehouse.in_scratch(mart.spark)
    silver.build_silver(lake, mart.raw_trips, mart.raw_lookups)
    return lake


def build_routed_lakehouse(mart: Mart) -> Lakehouse:
    """Create a lakehouse with a silver layer, and route its trips to the valid and quarantine tables."""
    lake, batch_ids = run_parallel(
        mart.spark, lambda: build_silver_lakehouse(mart), lambda: mart.batch_ids
    )
    validation.route_batches(lake, lake.silver_trips.read(), batch_ids)
    return lake


def prepare_dimensions_and_trips(
    mart: Mart, trips: DataFrame
) -> tuple[StarSchema, DataFrame]:
    """Return a new star schema with only the keyed dimensions, and ``trips`` staged by date for the fact load."""
    star = StarSchema(mart.spark, new_scratch_path(mart.spark, "star"))
    partitioned_df = star.facts.gathered(trips)
    staged_df, _ = run_parallel(
        mart.spark,
        lambda: stage(partitioned_df),
        lambda: gold.write_dimensions(star, mart.dimension),
    )
    return star, staged_df


def build_published_star(mart: Mart) -> StarSchema:
    """Write a new star schema whose facts and date dimension are built from valid trips only."""
    star, trips = prepare_dimensions_and_trips(mart, mart.lean_valid_trips)
    gold.write_facts(star, trips)
    return star


def build_star_export(mart: Mart) -> str:
    """Build and export the published star schema, and return the export folder."""
    folder = new_scratch_path(mart.spark, "export")
    export.export_gold(build_published_star(mart), folder)
    return folder


def restore_archived_files(mart: Mart) -> tuple[dict[str, str], str]:
    """Restore archived deliveries as CSV files; return the trip folders by batch id and the lookups folder."""
    landing_folder = new_scratch_path(mart.spark, "landing")
    trips_folders, _ = run_parallel(
        mart.spark,
        lambda: land_trip_files(
            mart.source("trip_file_lines"), f"{landing_folder}/trips"
        ),
        lambda: land_lookup_files(
            mart.spark, mart.raw_lookups, f"{landing_folder}/lookups"
        ),
    )
    return trips_folders, f"{landing_folder}/lookups"
