"""Write the star schema, as a full rebuild or an incremental refresh of the changed date partitions."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.bands import TIME_BLOCKS
from tripmart.functions.hashing import row_hash
from tripmart.jobs.lakehouse import Lakehouse, StarSchema
from tripmart.operators.columns import union_all
from tripmart.parallel import parallel_map, run_parallel
from tripmart.plans.dimensions import (
    KEYED_DIMENSIONS,
    DimensionProvider,
    build_dimension,
    dim_date,
)
from tripmart.plans.facts import daily_zone_summary, fact_trips
from tripmart.schemas import TEXT, build_schema
from tripmart.sources.records import from_records
from tripmart.sources.scratch import has_shuffle

# Dimension columns used in surrogate key lookups. Descriptive attributes can change without affecting fact keys.
_KEY_LOOKUP_COLUMNS = {
    "dim_vendor": ("vendor_sk", "vendor_id", "effective_date", "end_date"),
    "dim_taxi_zone": ("zone_sk", "location_id"),
    "dim_rate_code": ("rate_code_sk", "rate_code_id"),
    "dim_payment_type": ("payment_type_sk", "payment_type_id"),
    "dim_time_block": ("time_block_sk", "time_block"),
}


def build_gold(lake: Lakehouse, trips: DataFrame | None = None) -> None:
    """Build and release all eight gold tables, with facts from ``trips`` (default: all silver trips)."""
    with lake.gold.release() as folder:
        star = StarSchema(lake.spark, folder, lake.silver_trips.layout())
        star.origin.write({})
        write_dimensions(star, build_silver_dimensions(lake))
        write_facts(star, lake.silver_trips.read() if trips is None else trips)


def build_lookup_dimensions(lake: Lakehouse) -> DimensionProvider:
    """Return a provider for the dimensions that depend only on the silver lookups."""
    return partial(build_dimension, lookup=lambda name: lake.silver_lookup(name).read())


def build_silver_dimensions(lake: Lakehouse) -> DimensionProvider:
    """Return a provider for the dimensions built from the silver lookups and trips."""
    return partial(build_lookup_dimensions(lake), trips=_read_time_blocks(lake))


def write_dimensions(
    star: StarSchema,
    get_dimension: DimensionProvider,
    names: Collection[str] = KEYED_DIMENSIONS,
) -> None:
    """Overwrite the dimensions in ``names`` (default: all five used in surrogate key lookups)."""
    parallel_map(
        star.spark, lambda name: star.table(name).overwrite(get_dimension(name)), names
    )


def write_facts(star: StarSchema, trips: DataFrame) -> None:
    """Overwrite both fact tables and the date dimension from ``trips``, which is scanned several times."""
    run_parallel(
        star.spark,
        lambda: write_trip_fact(star, trips),
        lambda: _write_date_dimension(star, daily_zone_summary(trips)),
    )


def write_trip_fact(star: StarSchema, trips: DataFrame) -> None:
    """Overwrite only the trip fact table, looking up surrogate keys in the stored dimensions."""
    star.facts.overwrite(fact_trips(trips, star.read))


def refresh_facts(lake: Lakehouse, star: StarSchema) -> None:
    """Refresh the facts of the idle ``star`` from the valid trips. Its dimensions must already be written.

    Only partitions changed since the live release are recomputed, unless the dimension keys have changed.
    """
    checkpoint = {
        "keys": _key_checksum(star),
        "last_change": lake.changes.last_change(),
    }
    changed_periods = (
        _find_stale_periods(lake, lake.star(), checkpoint["keys"])
        if lake.gold.count()
        else None
    )
    stale_periods = _find_stale_periods(lake, star, checkpoint["keys"])
    star.origin.write({})
    if changed_periods is None:
        write_facts(star, lake.valid_trips.read_or_empty())
    else:
        _write_changed_facts(lake, star, changed_periods, stale_periods)
    star.origin.write(checkpoint)


def _write_changed_facts(
    lake: Lakehouse,
    star: StarSchema,
    changed_periods: set[date | None],
    stale_periods: set[date | None] | None,
) -> None:
    """Recompute facts for ``changed_periods``, and copy the remaining ``stale_periods`` from the live release."""
    live_star = lake.star()
    is_changed = star.periods.contain("trip_date", changed_periods)
    trips = lake.valid_trips.read_or_empty().filter(is_changed)
    is_unchanged = ~F.coalesce(is_changed, F.lit(False))

    def write_fact_partitions() -> None:
        changed_facts = fact_trips(
            trips, star.read, other_facts=live_star.facts.read().filter(is_unchanged)
        )
        facts = live_star.facts.read(stale_periods).filter(is_unchanged)
        facts = facts.unionByName(
            star.facts.gathered(changed_facts)
            if has_shuffle(changed_facts)
            else changed_facts
        )
        if stale_periods is None:
            star.facts.overwrite(facts)
        else:
            star.facts.replace_periods(facts, including=stale_periods)

    summary_df = (
        live_star.read("fact_daily_zone_summary")
        .filter(is_unchanged)
        .unionByName(daily_zone_summary(trips))
    )
    run_parallel(
        star.spark,
        write_fact_partitions,
        lambda: _write_date_dimension(star, summary_df),
    )


def _write_date_dimension(star: StarSchema, summary_df: DataFrame) -> None:
    star.table("fact_daily_zone_summary").overwrite(summary_df)
    star.table("dim_date").overwrite(dim_date(star.read("fact_daily_zone_summary")))


def _find_stale_periods(
    lake: Lakehouse, star: StarSchema, key_checksum: int
) -> set[date | None] | None:
    """Return the stale fact partitions in ``star``, or None if all are stale."""
    checkpoint = star.origin.read()
    return (
        lake.changes.since(checkpoint["last_change"])
        if checkpoint.get("keys") == key_checksum
        else None
    )


def _key_checksum(star: StarSchema) -> int:
    hashes_df = union_all(
        star.read(name).select(
            F.xxhash64(F.lit(name), row_hash(columns)).alias("member")
        )
        for name, columns in _KEY_LOOKUP_COLUMNS.items()
    )
    return hashes_df.agg(F.bit_xor("member")).first()[0] or 0


def _read_time_blocks(lake: Lakehouse) -> DataFrame:
    """Return rows covering silver's time blocks, skipping a full scan if the last changed partitions have every block."""
    if recent_periods := lake.changes.since(lake.changes.last_change() - 1):
        time_blocks = (
            lake.silver_trips.read(recent_periods)
            .select("time_block")
            .distinct()
            .collect()
        )
        if len(time_blocks) == len(TIME_BLOCKS):
            return from_records(lake.spark, time_blocks, build_schema(time_block=TEXT))
    return lake.silver_trips.read()
