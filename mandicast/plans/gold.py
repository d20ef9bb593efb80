"""The gold layer: features and labels, stored as one snapshot per feature version."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from mandicast.defaults import CLEANING_VERSION, FEATURE_VERSION
from mandicast.operators import features
from mandicast.operators.frames import require_unique
from mandicast.operators.prices import CROP_DAY_KEY
from mandicast.plans.views import Views
from mandicast.session import checkpointed
from mandicast.sources.layers import GOLD_FEATURES
from mandicast.sources.storage import Warehouse, folder_name


def version_partitions(feature_version: str) -> list[str]:
    """Return the partition path that contains all months of a feature version."""
    return [f"feature_version={folder_name(feature_version)}"]


def lineage_columns(lineage: Mapping[str, object]) -> dict[str, Column]:
    """Return the lineage columns stored with each gold row."""
    return {
        "upstream_silver_version": lit(CLEANING_VERSION),
        "lineage_json": lit(json.dumps(lineage, default=str)),
    }


def store_snapshot(
    warehouse: Warehouse,
    gold_df: DataFrame,
    feature_version: str,
    lineage: Mapping[str, object],
) -> None:
    """Overwrite one feature version's gold rows, leaving others intact. ID and calendar features derive from the key.

    A duplicate (market, crop, day) key fails the write before anything is overwritten.
    """
    snapshot_df = require_unique(gold_df, CROP_DAY_KEY).withColumns(
        lineage_columns(lineage)
    )
    table = warehouse.table(replace(GOLD_FEATURES, derived=features.calendar_features))
    table.replace(snapshot_df, version_partitions(feature_version))


def read_snapshot(
    warehouse: Warehouse, feature_version: str = FEATURE_VERSION
) -> DataFrame:
    """Read a feature version's gold rows. The result is empty if that version was never built."""
    return (
        warehouse.table(GOLD_FEATURES)
        .read(version_partitions(feature_version))
        .select(*features.GOLD_COLUMNS)
    )


def market_weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged, rolling and dry-spell weather features per market, over calendar days."""
    return features.weather_features(Views(spark, data_dir).clean_weather)


def price_change_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrected daily modal price per crop and market, with its 7-day forward change."""
    return features.price_labels(Views(spark, data_dir).modal_prices)


def build_gold_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_version: str = FEATURE_VERSION,
) -> DataFrame:
    """Build the model-ready snapshot: prices from three sources, weather and calendar features, and the label."""
    warehouse = Warehouse(spark, output_dir)
    gold_df = Views(spark, data_dir, warehouse).gold(feature_version)
    store_snapshot(warehouse, gold_df, feature_version, {"input_tables": data_dir})
    return read_snapshot(warehouse, feature_version)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the gold rows chronologically into train, validation and test sets, and flag leakage-safe labels.

    The split depends only on prices and labels, so weather features are never computed.
    """
    labels = features.price_labels(Views(spark, data_dir).filled_prices)
    labelled_df = checkpointed(labels.select(*CROP_DAY_KEY, features.LABEL))
    return features.with_time_split(labelled_df).drop(features.LABEL)


JOBS = (market_weather_features, price_change_labels, build_gold_features, time_split)
