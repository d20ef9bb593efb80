"""Create the layer tables and record table metadata in the manifest and the schema registry."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from mandicast.defaults import SCHEMA_VERSION
from mandicast.feeds import ALL_FEEDS
from mandicast.functions.text import lookup
from mandicast.operators.frames import union_batches
from mandicast.operators.quality import null_counts
from mandicast.plans.files import read_feeds
from mandicast.plans.registry import register_files
from mandicast.session import checkpointed, run_concurrently
from mandicast.sources import layers, tables
from mandicast.sources.glossary import COLUMN_DESCRIPTIONS
from mandicast.sources.publishing import publish_tables
from mandicast.sources.storage import TableSpec, Warehouse, new_run_id

DESCRIBED_INPUTS = (
    tables.PRICE_REPORTS,
    tables.TRADE_REPORTS,
    tables.FUTURES_QUOTES,
    tables.WEATHER_READINGS,
    tables.MARKETS,
)
LAYER_TABLES = tuple(spec for specs in layers.LAYERS.values() for spec in specs)

_COLUMN_METADATA_SCHEMA = """struct<column_no: int, data_type: string, is_nullable: boolean,
    column_default: string, description: string>"""


def create_layer_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create any missing layer tables, load new rows, and return each table's row count.

    The market master is loaded from ``markets`` and the file registry from the landed files. The metadata tables
    describe all other tables. Each table is also registered as an external table in ``database`` for SQL access.
    """
    warehouse = Warehouse(spark, output_dir)
    layer_tables = [warehouse.table(spec) for spec in LAYER_TABLES]
    for table in layer_tables:
        table.create()
    markets = tables.read_table(spark, data_dir, tables.MARKETS)
    run_concurrently(
        spark,
        lambda: warehouse.table(layers.MARKET_MASTER).append_new(markets),
        lambda: register_files(
            warehouse, read_feeds(spark, data_dir, ALL_FEEDS), new_run_id()
        ),
    )
    data_tables = (
        table for table in layer_tables if table.spec not in layers.LAYERS["metadata"]
    )
    update_table_metadata(
        warehouse, [(table.spec, table.read()) for table in data_tables]
    )

    publish_tables(warehouse, layer_tables, database)
    layer_by_table = {
        spec.name: layer for layer, specs in layers.LAYERS.items() for spec in specs
    }
    row_counts = count_table_rows(warehouse, LAYER_TABLES)
    return row_counts.select(lookup(layer_by_table, "table_name").alias("layer"), "*")


def describe_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record the main input tables in the manifest and the schema registry, and return their column metadata."""
    inputs = [
        (spec, spark.read.parquet(tables.table_path(data_dir, spec)))
        for spec in DESCRIBED_INPUTS
    ]
    return update_table_metadata(Warehouse(spark, output_dir), inputs).select(
        "table_name",
        "column_name",
        "column_no",
        "data_type",
        "is_nullable",
        "row_count",
        "null_count",
        "description",
    )


def update_table_metadata(
    warehouse: Warehouse, datasets: Sequence[tuple[TableSpec, DataFrame]]
) -> DataFrame:
    """Count each table's rows and nulls, overwrite its metadata rows, and return its column profiles."""
    column_profiles = checkpointed(
        union_batches(_profile_table(spec, df) for spec, df in datasets)
    )
    manifest = column_profiles.filter(col("column_no") == 1)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(layers.SCHEMA_REGISTRY).replace_partitions(
            column_profiles
        ),
        lambda: warehouse.table(layers.TABLE_MANIFEST).replace_partitions(manifest),
    )
    return column_profiles


def count_table_rows(warehouse: Warehouse, specs: Iterable[TableSpec]) -> DataFrame:
    """Return the ``row_count`` of each stored table."""
    return union_batches(
        warehouse.table(spec)
        .read()
        .agg(lit(spec.name).alias("table_name"), count("*").alias("row_count"))
        for spec in specs
    )


def _profile_table(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Profile each column. Positions, types and counts come from the data; nullability comes from the spec."""
    required_columns = {column.name for column in spec.schema if not column.nullable}
    column_metadata = {
        column.name: {
            "column_no": position,
            "data_type": column.dataType.simpleString(),
            "is_nullable": column.name not in required_columns,
            "column_default": spec.defaults.get(column.name),
            "description": COLUMN_DESCRIPTIONS.get(column.name),
        }
        for position, column in enumerate(df.schema, start=1)
    }
    column_profiles = null_counts(df).withColumn(
        "facts", lookup(column_metadata, "column_name", _COLUMN_METADATA_SCHEMA)
    )
    return column_profiles.select(
        "column_name",
        "facts.*",
        "row_count",
        "null_count",
        lit(spec.name).alias("table_name"),
        lit(spec.purpose).alias("purpose"),
        lit(", ".join(spec.key)).alias("primary_keys"),
        lit(", ".join(spec.partition_by) or "none").alias("partitioning"),
        lit(SCHEMA_VERSION).alias("schema_version"),
    )


JOBS = (create_layer_tables, describe_tables)
