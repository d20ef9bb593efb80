"""Roll back already loaded bad files from every layer, and restore them.

A *recall* is a tombstone with a reason. The file's registry entry and stored records are retained but treated as if
they never landed: the versions they superseded become current again, and silver and gold are recomputed for the
affected intervals only. A recall is specific to the file's content, so a corrected file at the same path loads
normally, while the bad one stays excluded even if redelivered. After a failure, retry with the same run id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from mandicast.defaults import FEATURE_VERSION
from mandicast.feeds import PRICES
from mandicast.operators import quality
from mandicast.plans.current import from_bronze
from mandicast.plans.end_to_end import (
    GOLD_STAGE,
    counts_futures_archives,
    run_files_to_gold,
)
from mandicast.plans.gold_upkeep import price_changes, update_snapshot
from mandicast.plans.parsing import apply_tombstones
from mandicast.plans.registry import read_registry
from mandicast.plans.replacements import record_recalls, get_replaced_files
from mandicast.plans.silver_upkeep import update_silver
from mandicast.session import broadcast_if_small, checkpointed, measured
from mandicast.sources import layers
from mandicast.sources.storage import Warehouse, new_run_id

STAGE = "recall"
SUSPECT_REASON = "extreme_prices"


def recall_files(
    spark: SparkSession,
    run_dir: str,
    path: str,
    reason: str,
    run_id: str | None = None,
    feature_version: str = FEATURE_VERSION,
) -> DataFrame:
    """Recall the landed files at or under ``path`` from an output directory, and return the changed gold rows.

    The layers then match a full rebuild without these files. Other feature versions are updated on their next run.
    """
    if not reason:
        raise ValueError("a recall needs a reason")
    warehouse = Warehouse(spark, run_dir)
    return _apply_recalls(
        warehouse, _find_files_at_path(warehouse, path), reason, run_id, feature_version
    )


def restore_files(
    spark: SparkSession,
    run_dir: str,
    path: str,
    run_id: str | None = None,
    feature_version: str = FEATURE_VERSION,
) -> DataFrame:
    """Restore the recalled files at or under ``path``, and return the changed gold rows.

    Their records regain their original positions in the version history. A file replaced since then stays replaced.
    """
    warehouse = Warehouse(spark, run_dir)
    return _apply_recalls(
        warehouse, _find_files_at_path(warehouse, path), None, run_id, feature_version
    )


def recall_suspect_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    feature_version: str = FEATURE_VERSION,
    least_share: float = quality.SUSPECT_SHARE,
) -> DataFrame:
    """Recall price files with too many outliers, and return the changed gold rows.

    The files and their counts are written to the ``suspect_files`` report. Recalled files still contribute to the
    baseline prices, so a rerun flags the same files. If no gold run has finished, the pipeline is run to gold first.
    """
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.has_finished(GOLD_STAGE):
        run_files_to_gold(
            spark, data_dir, warehouse.root, feature_version=feature_version
        )
    replaced_files = broadcast_if_small(get_replaced_files(warehouse, [PRICES.name]))
    records = (
        warehouse.table(layers.BRONZE_PRICE_RECORDS)
        .read()
        .join(replaced_files, "file_id", "left_anti")
    )
    suspect_files = checkpointed(quality.suspect_files(records, least_share))
    warehouse.report("suspect_files", suspect_files)
    files = suspect_files.withColumn("feed", lit(PRICES.name))
    return _apply_recalls(warehouse, files, SUSPECT_REASON, run_id, feature_version)


def _find_files_at_path(warehouse: Warehouse, path: str) -> DataFrame:
    if not (normalized_path := path.rstrip("/")):
        raise ValueError("name a landed file or folder")
    matches_path = (col("file_path") == normalized_path) | col("file_path").startswith(
        f"{normalized_path}/"
    )
    entries = (
        read_registry(warehouse)
        .filter(matches_path)
        .select("feed", "file_path", "file_id")
    )
    entries, metrics = measured(entries, files=count("*"))
    if not metrics["files"]:
        raise FileNotFoundError(f"no file is registered at or below {path}")
    return entries


def _apply_recalls(
    warehouse: Warehouse,
    files: DataFrame,
    reason: str | None,
    run_id: str | None,
    feature_version: str,
) -> DataFrame:
    """Set or clear the files' recalls and propagate the change to existing layers, without ingesting other files."""
    run_id, tables = run_id or new_run_id(), []
    record_recalls(warehouse, files, reason, run_id)
    apply_tombstones(warehouse, run_id)
    if warehouse.has_finished(GOLD_STAGE):
        feeds = from_bronze(warehouse, counts_futures_archives(warehouse))
        tables += update_silver(
            warehouse, feeds, warehouse.table(layers.RUN_MARKETS).read()
        )
        tables.append(
            update_snapshot(warehouse, feature_version, run_id, log_changes=True)
        )
    warehouse.finish_stage(run_id, STAGE, tables)
    return price_changes(warehouse, feature_version, run_id)


JOBS = (recall_files, restore_files, recall_suspect_files)
