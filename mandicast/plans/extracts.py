"""Extract tables from portal pages and weather bulletins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, map_from_arrays, posexplode_outer, size

from mandicast.operators import bulletins, pages
from mandicast.session import checkpointed, repartition_if_small
from mandicast.sources.storage import Warehouse
from mandicast.sources.tables import BULLETIN_GRIDS, WEB_RESPONSES, read_table


def extract_option_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the commodity and district code tables from the portals' latest option lists."""
    options = pages.option_lists(read_table(spark, data_dir, WEB_RESPONSES))
    return Warehouse(spark, output_dir).export("option_lists", options)


def extract_block_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the list of forecast blocks, with absolute URLs and their query parameters."""
    links = pages.block_links(read_table(spark, data_dir, WEB_RESPONSES))
    return Warehouse(spark, output_dir).export("block_links", links)


def unpivot_station_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the stations' metric-by-date tables to long format and flag the weekly totals."""
    station_pages = pages.read_station_pages(
        repartition_if_small(read_table(spark, data_dir, WEB_RESPONSES))
    )
    return pages.extract_station_values(station_pages).drop("station_id")


def extract_station_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per station page and day, with a column per metric. Pages without data are reported."""
    responses = repartition_if_small(read_table(spark, data_dir, WEB_RESPONSES))
    station_pages = checkpointed(pages.read_station_pages(responses))
    pages_without_table = station_pages.filter(col("rows").isNull()).drop("rows")
    Warehouse(spark, output_dir).report(
        "station_pages_without_table", pages_without_table
    )
    return pages.pivot_station_values(pages.extract_station_values(station_pages))


def select_bulletin_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the weather grid on each bulletin's first page, and return its header and row count."""
    tables = bulletins.extract_weather_tables(
        read_table(spark, data_dir, BULLETIN_GRIDS)
    )
    return tables.withColumn("data_rows", size("body")).drop("body")


def map_bulletin_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header cell in the bulletins' weather grids to its standard column name."""
    tables = bulletins.extract_weather_tables(
        read_table(spark, data_dir, BULLETIN_GRIDS)
    )
    mapped_df = bulletins.with_column_names(tables)
    headers = mapped_df.select(
        "doc_id", posexplode_outer("headers").alias("index", "header")
    )
    column_no = (col("index") + 1).alias("column_no")
    return headers.dropna(subset="index").select("doc_id", column_no, "header.*")


def extract_bulletin_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each bulletin's forecast into typed daily rows. Bulletins without a grid are reported."""
    grids = read_table(spark, data_dir, BULLETIN_GRIDS)
    tables = checkpointed(bulletins.extract_weather_tables(grids))
    unusable_documents = bulletins.find_unusable_documents(grids, tables)
    Warehouse(spark, output_dir).report("bulletins_without_grid", unusable_documents)
    return bulletins.parse_forecast_rows(tables)


def grids_to_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_width: int = 6,
) -> DataFrame:
    """Export each row of every wide bulletin grid as a JSON object keyed by the grid's header."""
    records = bulletins.grid_records(
        read_table(spark, data_dir, BULLETIN_GRIDS), min_width
    )
    export_df = records.withColumn(
        "record", map_from_arrays("field_names", "field_values")
    )
    Warehouse(spark, output_dir).export(
        "grid_records", export_df.drop("field_names", "field_values")
    )
    return records


JOBS = (
    extract_option_lists,
    extract_block_links,
    unpivot_station_tables,
    extract_station_days,
    select_bulletin_tables,
    map_bulletin_headers,
    extract_bulletin_weather,
    grids_to_records,
)
