"""Register tables in the session catalog for SQL access. With a metastore, they persist across sessions."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable

from mandicast.sources.filesystem import qualify_path
from mandicast.sources.storage import Table, Warehouse


def publish_tables(
    warehouse: Warehouse, tables: Iterable[Table], database: str | None = None
) -> str:
    """Register external tables and their current partitions. Return the database, which defaults to the warehouse's."""
    spark = warehouse.spark
    database = database or _get_default_database(warehouse)
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :root",
        args={"database": database, "root": qualify_path(spark, warehouse.root)},
    )
    for table in tables:
        spec = table.spec
        sql_args = {"name": f"{database}.{spec.name}"}
        if _is_outdated(warehouse, table, database):
            spark.sql("DROP TABLE IDENTIFIER(:name)", args=sql_args)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.levels)})" if table.levels else ""
        )
        bucket_column_ddl = "".join(
            f", {level} int" for level in table.levels if level not in spec.partition_by
        )
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({spec.columns}{bucket_column_ddl})
            USING {spec.file_format} {partition_clause} COMMENT :purpose LOCATION :path""",
            args={
                **sql_args,
                "purpose": spec.purpose,
                "path": qualify_path(spark, table.path),
            },
        )
        if spec.partition_by:
            spark.catalog.recoverPartitions(sql_args["name"])
    return database


def republish_tables(
    warehouse: Warehouse, tables: Iterable[Table], database: str | None = None
) -> None:
    """Update tables already registered in the database to point to their latest generation."""
    database = database or _get_default_database(warehouse)
    if outdated_tables := [
        table for table in tables if _is_outdated(warehouse, table, database)
    ]:
        publish_tables(warehouse, outdated_tables, database)


def publish_view(
    warehouse: Warehouse, table: Table, columns: Iterable[str], name: str | None = None
) -> str:
    """Create a persistent view of the given columns, by default in the table's database, and return its name."""
    table.create()
    source_table = f"{publish_tables(warehouse, [table])}.{table.spec.name}"
    name = name or f"{source_table}_view"
    quoted_name = ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {quoted_name} AS SELECT {', '.join(columns)} FROM {source_table}"
    )
    return name


def _get_default_database(warehouse: Warehouse) -> str:
    return f"mandicast_{hashlib.sha256(warehouse.root.encode()).hexdigest()[:12]}"


def _is_outdated(warehouse: Warehouse, table: Table, database: str) -> bool:
    """Check if the catalog entry points to an older generation. It must be external, so dropping it keeps the files."""
    spark = warehouse.spark
    name = f"{database}.{table.spec.name}"
    if table.path == warehouse.path(table.spec.name) or not spark.catalog.tableExists(
        name
    ):
        return False
    metadata = json.loads(
        spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON", args={"name": name}
        ).first()[0]
    )
    catalog_path, current_path, root = (
        qualify_path(spark, path)
        for path in (metadata["location"], table.path, warehouse.root)
    )
    return (
        metadata["type"] == "EXTERNAL"
        and catalog_path.startswith(f"{root}/")
        and catalog_path != current_path
    )
