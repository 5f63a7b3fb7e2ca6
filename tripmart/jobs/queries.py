"""Run each job on a folder of source tables, in a fresh lakehouse, and report what it wrote."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.times import utc_instant
from tripmart.jobs import bronze, export, gold, inventory, layers, silver, validation
from tripmart.jobs.batch import BatchJob
from tripmart.jobs.bootstrap import (
    prepare_dimensions_and_trips,
    build_star_export,
    build_routed_lakehouse,
    build_silver_lakehouse,
    build_published_star,
    restore_archived_files,
)
from tripmart.jobs.dashboard import refresh_dashboard
from tripmart.jobs.drill import process_with_restarts
from tripmart.jobs.lakehouse import Lakehouse, StarSchema
from tripmart.jobs.warehouse import Warehouse
from tripmart.operators.columns import conform_to_schema, union_all
from tripmart.operators.joins import join_one_to_one
from tripmart.parallel import parallel_map, run_parallel
from tripmart.plans.enrich import (
    with_payment_type,
    with_rate_code,
    with_vendor,
    with_zone,
)
from tripmart.plans.facts import with_dimension_keys
from tripmart.plans.mart import Mart
from tripmart.plans.queries import silver_trips_from_csv
from tripmart.plans.rules import STANDARD_RULES
from tripmart.quality.deliveries import STRING_TRIP_SCHEMA
from tripmart.quality.suite import STANDARD_SUITE, CheckedTables
from tripmart.schemas import (
    BIGINT,
    DQ_LOG_SCHEMA,
    DRIVER_NOTE,
    GOLD_SCHEMAS,
    RAW_LOOKUP_SCHEMAS,
    TEXT,
    TRIP_KEY,
    TIMESTAMP_NTZ,
    select_fields,
    build_schema,
)
from tripmart.sources.landing import land_lookup_files, land_trip_files
from tripmart.sources.records import from_records
from tripmart.sources.scratch import new_scratch_path, stage


def bronze_ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived CSV files, ingest every batch, and return the unparsed bronze rows."""
    lake = Lakehouse.in_scratch(spark)
    bronze.ingest_trips(
        lake,
        land_trip_files(
            Mart(spark, data_dir).source("trip_file_lines"), f"{lake.root}/landing"
        ),
    )
    output_schema = build_schema(
        STRING_TRIP_SCHEMA, batch_id=TEXT, source_file=TEXT, loaded_at=TIMESTAMP_NTZ
    )
    return conform_to_schema(lake.bronze_trips.read_merged(), output_schema).withColumn(
        "loaded_at", utc_instant("loaded_at")
    )


def bronze_ingest_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the lookups as CSV, ingest them twice, and return row, null and distinct counts per column."""
    lake = Lakehouse.in_scratch(spark)
    land_lookup_files(spark, Mart(spark, data_dir).raw_lookups, f"{lake.root}/landing")
    for run_id in ("first_run", "second_run"):
        bronze.ingest_lookups(lake, run_id, f"{lake.root}/landing")
    lookups = {
        name: lake.bronze_lookup(name).read().to(schema)
        for name, schema in RAW_LOOKUP_SCHEMAS.items()
    }
    null_count = (F.col("row_count") - F.col("non_null_count")).alias("null_count")
    column_stats = inventory.describe_columns(lookups, count_distinct=True)
    return column_stats.select(
        "table_name", "column_name", "row_count", null_count, "distinct_count"
    )


def silver_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six silver tables and return the input and output row counts of each."""
    mart = Mart(spark, data_dir)
    lake = build_silver_lakehouse(mart)
    rows_in = inventory.count_rows(mart.bronze_tables)
    rows_out = inventory.count_rows(lake.silver_tables())
    return rows_in.select("table_name", F.col("row_count").alias("rows_in")).join(
        rows_out.select("table_name", F.col("row_count").alias("rows_out")),
        "table_name",
    )


def gold_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, then the eight gold tables, and return their total and incomplete row counts."""
    lake = build_silver_lakehouse(Mart(spark, data_dir))
    gold.build_gold(lake)
    return inventory.count_rows(lake.star().tables())


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, and count the rows of every table in all three layers in one action."""
    mart = Mart(spark, data_dir)
    lake = build_silver_lakehouse(mart)
    gold.build_gold(lake)
    tables_by_layer = {
        "bronze": mart.bronze_tables,
        "silver": lake.silver_tables(),
        "gold": lake.star().tables(),
    }
    return union_all(
        inventory.count_rows(tables).select(
            F.lit(layer).alias("layer"), "table_name", "row_count"
        )
        for layer, tables in tables_by_layer.items()
    )


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips that pass every row rule, partitioned by batch, and read them back."""
    mart = Mart(spark, data_dir)
    lake = Lakehouse.in_scratch(spark)
    validation.write_valid_trips(lake, mart.silver_trips, mart.batch_ids)
    return lake.valid_trips.read_or_empty()


def quarantine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid trips with the row rules they failed, partitioned by batch, and read them back."""
    mart = Mart(spark, data_dir)
    lake = Lakehouse.in_scratch(spark)
    validation.write_quarantine(lake, mart.silver_trips, mart.batch_ids)
    return lake.quarantine.read_or_empty()


def rebuild_clean_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table from all trips, then overwrite it with only valid trips, keeping the same keys."""
    mart = Mart(spark, data_dir)
    star, trips = prepare_dimensions_and_trips(mart, mart.lean_silver_trips)
    gold.write_trip_fact(star, trips)
    gold.write_trip_fact(star, STANDARD_RULES.passing(trips))
    return star.read("fact_trips")


def dq_validate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, log and route every batch, rebuild the fact table from valid trips, and return the verdicts."""
    mart = Mart(spark, data_dir)
    lake = build_silver_lakehouse(mart)
    star = StarSchema(spark, f"{lake.root}/star")
    gold.write_dimensions(star, gold.build_silver_dimensions(lake))
    verdicts = validation.validate_batches(lake, star, mart.batch_ids)
    if any(verdict.decision == validation.GO for verdict in verdicts):
        gold.write_trip_fact(star, lake.valid_trips.read())
    return from_records(spark, verdicts, validation.VERDICT_SCHEMA)


def dq_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log one run per batch, timestamped with its latest load time, and return the log newest first.

    Runs after the first also log ``rows_checked``, a column missing from the first run's schema.
    """
    mart = Mart(spark, data_dir)
    lake = Lakehouse.in_scratch(spark)
    trips, last_loaded_at = run_parallel(
        spark,
        lambda: stage(mart.silver_trips),
        lambda: dict(
            mart.raw_trips.groupBy("batch_id").agg(F.max("loaded_at")).collect()
        ),
    )
    tables = CheckedTables(
        trips, with_dimension_keys(trips, mart.dimension), mart.vendor_versions
    )
    results_by_batch, row_counts = run_parallel(
        spark,
        lambda: STANDARD_SUITE.run(tables, sorted(last_loaded_at)),
        lambda: dict(trips.groupBy("batch_id").count().collect()),
    )
    for run_index, (batch_id, results) in enumerate(results_by_batch.items()):
        extra_columns = (
            {"rows_checked": F.lit(row_counts.get(batch_id, 0)).cast("bigint")}
            if run_index
            else {}
        )
        validation.log_results(
            lake, {batch_id: results}, last_loaded_at[batch_id], **extra_columns
        )
    return validation.read_history(lake).to(
        build_schema(DQ_LOG_SCHEMA, rows_checked=BIGINT)
    )


def gold_parquet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the published star schema and return each table's size and its row, column and file counts."""
    return export.summarize_export(spark, build_star_export(Mart(spark, data_dir)))


def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the published star schema and list every file with its table, path and size in bytes."""
    return export.list_exported_files(spark, build_star_export(Mart(spark, data_dir)))


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create serving tables from an export alone, expose them as views, and describe each view's columns."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.create(build_star_export(Mart(spark, data_dir)))
    warehouse.expose_views()
    views = {name: spark.sql(f"SELECT * FROM {name}") for name in GOLD_SCHEMAS}
    return inventory.describe_columns(views).withColumnRenamed(
        "table_name", "view_name"
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all nine panels from one published star schema and return each panel's row and trip counts."""
    for name, df in build_published_star(Mart(spark, data_dir)).tables().items():
        df.createOrReplaceTempView(name)

    def summarize_panel(panel: str, panel_df: DataFrame) -> DataFrame:
        count_columns = (
            F.col(name)
            for name in ("total_trips", "trip_count", "cnt")
            if name in panel_df.columns
        )
        trip_count = F.sum(next(count_columns, F.lit(None).cast("bigint")))
        return panel_df.agg(
            F.lit(panel).alias("panel"),
            F.count("*").alias("row_count"),
            trip_count.alias("trips_counted"),
        )

    panels = refresh_dashboard(spark, new_scratch_path(spark, "dashboard"))
    return union_all(
        summarize_panel(panel, panel_df) for panel, panel_df in panels.items()
    )


def process_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each archived batch in order, from CSV to the warehouse, and return the serving fact table."""
    job = BatchJob.beside(Lakehouse.in_scratch(spark))
    job.catch_up(*restore_archived_files(Mart(spark, data_dir)))
    return _read_warehouse_facts(job)


def process_batch_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every archived batch, forcing restarts on the last publishable one, and count rows per layer."""
    job = BatchJob.beside(Lakehouse.in_scratch(spark))
    (folders, lookups), restart_batch = run_parallel(
        spark,
        lambda: restore_archived_files(Mart(spark, data_dir)),
        lambda: STANDARD_RULES.passing(silver_trips_from_csv(spark, data_dir))
        .agg(F.max("batch_id"))
        .first()[0],
    )
    if restart_batch is None:
        job.catch_up(folders, lookups)
    else:
        prior_runs = job.catch_up(
            {
                batch: folder
                for batch, folder in folders.items()
                if batch < restart_batch
            },
            lookups,
        )
        process_with_restarts(
            job, restart_batch, folders[restart_batch], None if prior_runs else lookups
        )
        job.catch_up(
            {
                batch: folder
                for batch, folder in folders.items()
                if batch > restart_batch
            }
        )
    served_rows = _read_warehouse_facts(job).agg(F.count("*")).scalar()
    return (
        inventory.count_batches(job.lake, list(folders))
        .drop("log_rows")
        .withColumn("served_rows", served_rows)
    )


def process_batch_out_of_order(
    spark: SparkSession, data_dir: str, late_batch: str = "batch_04"
) -> DataFrame:
    """Process ``late_batch`` last and return each trip's batch and destination before and after it arrives."""
    job = replace(BatchJob.beside(Lakehouse.in_scratch(spark)), backdate=True)
    folders, lookups = restore_archived_files(Mart(spark, data_dir))
    columns = ("batch_id", "total_amount", "destination")

    job.catch_up(
        {batch: folder for batch, folder in folders.items() if batch != late_batch},
        lookups,
    )
    before_df = stage(
        _read_routed_trips(job.lake).select(
            *TRIP_KEY, *(F.col(name).alias(f"old_{name}") for name in columns)
        )
    )
    served_counts = {
        "served_before": F.lit(_read_warehouse_facts(job).count()).cast("bigint")
    }
    job.catch_up(
        {batch: folder for batch, folder in folders.items() if batch == late_batch},
        lookups,
    )
    served_counts["served_after"] = F.lit(_read_warehouse_facts(job).count()).cast(
        "bigint"
    )
    return join_one_to_one(
        _read_routed_trips(job.lake).select(*TRIP_KEY, *columns), before_df, TRIP_KEY
    ).withColumns(served_counts)


def lookup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold, load the next version of the lookups, and return each fact with its new keys and names."""
    mart = Mart(spark, data_dir)
    landing_dir = new_scratch_path(spark, "landing")
    lake, _ = run_parallel(
        spark,
        lambda: build_routed_lakehouse(mart),
        lambda: land_lookup_files(spark, mart.next_lookups, landing_dir),
    )
    job = BatchJob.beside(lake)
    job.republish()
    foreign_keys = [
        name
        for name in GOLD_SCHEMAS["fact_trips"].names[1:]
        if name.endswith(("_key", "_sk"))
    ]
    old_keys = job.warehouse.read("fact_trips").select(
        "trip_fact_sk", F.struct(*foreign_keys).alias("old")
    )
    job.refresh_lookups(landing_dir)

    serving_tables = job.warehouse.tables()
    changed_keys_sql = " + ".join(
        f"int(NOT old.{name} <=> {name})" for name in foreign_keys
    )
    name_columns = ("vendor_name", "pickup_zone", "rate_code_name", "payment_type_name")
    return (
        serving_tables["fact_trips"]
        .join(old_keys, "trip_fact_sk")
        .transform(with_vendor, serving_tables["dim_vendor"], "vendor_name")
        .transform(with_zone, serving_tables["dim_taxi_zone"], "pickup")
        .transform(with_rate_code, serving_tables["dim_rate_code"])
        .transform(with_payment_type, serving_tables["dim_payment_type"])
        .selectExpr(
            *GOLD_SCHEMAS["fact_trips"].names,
            *name_columns,
            f"{changed_keys_sql} AS changed_keys",
        )
    )


def feed_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, clean and route each archived batch, and return all trips with the note column some files add."""
    lake = Lakehouse.in_scratch(spark)
    folders = land_trip_files(
        Mart(spark, data_dir).source("trip_file_lines"), f"{lake.root}/landing"
    )
    for batch_id, folder in sorted(folders.items()):
        bronze.ingest_trips(lake, {batch_id: folder})
        watermark = lake.changes.last_change()
        silver.refresh_batch(lake, batch_id, is_new=True)
        validation.route_batches(
            lake, lake.silver_trips.read(lake.changes.since(watermark)), [batch_id]
        )
    trips = _read_routed_trips(lake).fillna({"failed_rules": ""})
    columns = (
        *TRIP_KEY,
        "batch_id",
        "source_file",
        "total_amount",
        "failed_rules",
        "destination",
    )
    return conform_to_schema(
        trips, build_schema(select_fields(trips.schema, columns), **{DRIVER_NOTE: TEXT})
    )


def layer_sql_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three layers and trace each quarantined trip through them in SQL to find its valid duplicates."""
    mart = Mart(spark, data_dir)
    lake = build_routed_lakehouse(mart)
    run_parallel(
        spark,
        lambda: gold.build_gold(lake),
        lambda: lake.bronze_trips.overwrite(mart.raw_trips),
        lambda: parallel_map(
            spark,
            lambda name: lake.bronze_lookup(name).overwrite(mart.source(name)),
            RAW_LOOKUP_SCHEMAS,
        ),
    )
    return layers.run_sql(lake, layers.quarantine_trace_sql())


def _read_routed_trips(lake: Lakehouse) -> DataFrame:
    tables = {"GOOD": lake.valid_trips, "QUARANTINE": lake.quarantine}
    routed_dfs = (
        table.read_merged().withColumn("destination", F.lit(name))
        for name, table in tables.items()
    )
    return union_all(routed_dfs, fill_missing=True)


def _read_warehouse_facts(job: BatchJob) -> DataFrame:
    if job.warehouse.count() == 0:
        return from_records(job.lake.spark, [], GOLD_SCHEMAS["fact_trips"])
    return job.warehouse.read("fact_trips")
