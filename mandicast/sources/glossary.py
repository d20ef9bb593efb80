"""Column descriptions. A column name has the same meaning in every table that contains it."""

_STATISTIC_LABELS = {"mean": "Mean", "max": "Highest", "min": "Lowest"}
_WEATHER_DESCRIPTIONS = {
    "temperature_2m": "air temperature at 2 m, in degrees Celsius",
    "wet_bulb_temperature_2m": "wet-bulb temperature at 2 m, in degrees Celsius",
    "relative_humidity_2m": "relative humidity at 2 m, in percent",
    "wind_speed_10m": "wind speed at 10 m, in km/h up to bronze and m/s from silver on",
    "cloud_cover": "cloud cover, in percent",
}

COLUMN_DESCRIPTIONS = {
    # Locations
    "market_id": "Stable id of a market in the master",
    "market_name": "Name of the wholesale market",
    "market_name_norm": "Join key of the market's name",
    "apmc": "Name of the regulated trading yard",
    "apmc_raw": "The yard named by the file's first record",
    "apmc_norm": "Join key of the yard's name",
    "country": "Country that the data is about",
    "country_code": "Country that the place search gave",
    "state_name": "State or union territory",
    "district_name": "District",
    "resolved_name": "Address that the place search gave",
    "place_name_raw": "Place in the weather file's name",
    "place_name_norm": "Join key of the weather file's place",
    "lat": "Latitude, in degrees north",
    "lon": "Longitude, in degrees east",
    "lat_tile": "Latitude to 3 decimals",
    "lon_tile": "Longitude to 3 decimals",
    "geo_type": "Whether the file is located by place_name or latlon, or is unknown",
    # Crops and prices
    "report_id": "Id of a price report, in fetch order",
    "trade_id": "Id of a trade report, in fetch order",
    "price_id": "Stable id of a silver price",
    "commodity": "Crop as the trade feed names it",
    "commodity_name": "Crop as reported",
    "commodity_group": "Family of the crop, such as cereals",
    "crop_name": "Crop as the exchange names it",
    "crop_id": "Join key of the crop's name",
    "variety": "Variety of the crop",
    "grade": "Quality grade of the lot",
    "arrivals": "Quantity brought to market, in quintals",
    "min_price": "Lowest price of the day, in INR per unit",
    "max_price": "Highest price of the day, in INR per unit",
    "modal_price": "Most common price of the day, in INR per unit",
    "commodity_arrivals": "Quantity brought to the yard",
    "commodity_traded": "Quantity sold in the yard",
    "commodity_uom": "Unit of a trade's prices and quantities",
    "trade_status": "Status code of the trade feed",
    "ticker_symbol": "Symbol under which the future or option trades",
    "contract_type": "FUT for a future, OPT for an option",
    "price_type": "modal, min, max or arrival",
    "price_value": "Price in INR per unit, or the quantity for arrivals",
    "price_unit": "Unit that the price is per",
    "n_trades": "Number of trades behind the price",
    # Weather
    **{
        f"{measure}_{statistic}": f"{label} {description}"
        for measure, description in _WEATHER_DESCRIPTIONS.items()
        for statistic, label in _STATISTIC_LABELS.items()
    },
    "reading_id": "Id of a weather reading",
    "weather_id": "Stable id of a silver weather row",
    "wind_direction_10m_dominant": "Prevailing wind direction at 10 m, in degrees",
    "rain_sum": "Rain, in mm",
    "precipitation_sum": "Rain, showers and snow, in mm",
    "precip_mm": "All precipitation, or rain where that is unknown, in mm",
    "precip_alt_mm": "Rain alone, in mm",
    "percent_imputed": "Share of the day's weather measures that were filled in, in percent",
    "imputed_by": "How missing measures were filled in",
    "quality_flag": "0 good, 1 imputed, 2 low coverage in its month",
    "is_outlier": "Whether a measure lies outside its plausible range",
    # Dates and timestamps
    "reported_date": "Market day",
    "reading_date": "Local day of the reading, as text",
    "trade_date": "Trading day",
    "expiry_date": "Day on which the future or option expires",
    "date_utc": "Calendar day as the source states it; never shifted",
    "year": "Year that the file or row covers",
    "month": "Month that the file or row covers",
    "day": "Day of the month",
    "year_month": "Month of the row's day, and its partition",
    "landed_at": "When the record reached the store",
    "modified_at": "When the file was last written",
    "created_at": "When the row was made; in trade reports, the trade day",
    "ingest_ts": "When the file was registered",
    "parsed_at": "When the file was parsed",
    "source_ts": "When the newest report behind the value landed",
    "superseded_at": "When the next version landed",
    "feature_generation_ts": "When the features were computed",
    "scored_at": "When the prediction was made",
    # Files and lineage
    "feed": "prices, trades, weather or futures",
    "source": "Feed that the value comes from",
    "data_source": "Feed that the values come from",
    "file_id": "SHA-256 of the file's path and content",
    "checksum": "Hash under which the file counts as already registered",
    "file_path": "Path of the source file",
    "file_name": "Last segment of the file's path",
    "size_bytes": "Stored size of the file",
    "data_format": "json, jsonl or csv",
    "payload_state": "ok, too_large or read_error",
    "raw_payload": "The file's text or one part of it, or a marker if it couldn't be read",
    "part_no": "Place of this part of the payload, from 0",
    "is_last_part": "Whether the payload ends with this part",
    "lines_before": "Lines in the earlier parts of the payload",
    "records_before": "Records in the earlier parts of the payload",
    "header_line": "Header of the CSV file that this later part belongs to",
    "run_no": "Place of the run that added the file among its feed's ingest runs, from 1",
    "record_days": "Days that the file has records for",
    "is_recovered": "Whether the file was too large for the registry, and was loaded from the volume instead",
    "fetch_id": "Id of the response that the record was landed from, if it says so",
    "row_count": "Number of lines or array elements in the file",
    "partition_path": "Suggested storage path for the file's rows",
    "partition_hint": "Suggested storage path for the row",
    "run_id": "Run that wrote the row",
    "parse_run_id": "Run that parsed the file",
    "parse_status": "PARSED, PARSED_WITH_WARNINGS or ERROR",
    "skip_reason": "Why the whole file gave nothing",
    "rows_inserted": "Records that became a version",
    "rows_updated": "Records that superseded an earlier version",
    "rows_skipped": "Records that repeated the latest version",
    "rows_rejected": "Records and lines that were set aside",
    "item_index": "Position of the line or record from 0, or -1 for the whole file",
    "reason": "Why the item was set aside",
    "raw_text": "The rejected line or record",
    "row_id": "Stable id of a bronze row",
    "source_row_number": "Position of the record in its file, from 1",
    "record_index": "Position of the record in its file, from 0",
    "raw_vars": "The record as it stood in the file",
    "row_checksum": "SHA-256 of the raw record",
    "parse_warnings": "Fields that had a value which couldn't be read",
    "has_nulls": "Whether a measure is present as null",
    "is_complete": "Whether all required fields are there",
    "null_field_count": "Number of missing required fields and null measures",
    "record_hash": "Hash of the typed measures",
    "version": "Number of this version of its key, from 1",
    "is_latest": "Whether this is its key's last version",
    "superseded_by": "Id of the next version",
    "upstream_files": "Files whose readings were merged",
    "cleaning_version": "Version of the cleaning rules",
    "upstream_silver_version": "Cleaning version of the silver data behind the features",
    "lineage_json": "What the snapshot was built from",
    # Features and predictions
    "feature_id": "Stable id of a gold row",
    "feature_version": "Name of the gold snapshot",
    "temp_lag_1": "Mean temperature 1 day earlier",
    "temp_lag_7": "Mean temperature 7 days earlier",
    "precip_cum_7": "Precipitation over the last 7 days, in mm",
    "temp_roll_30": "Mean temperature over the last 30 days",
    "temp_std_30": "Standard deviation of the temperature over the last 30 days",
    "days_since_rain": "Days since the last precipitation",
    "day_of_year": "Day of the year, from 1",
    "doy_sin": "Sine of the day's angle in the year",
    "doy_cos": "Cosine of the day's angle in the year",
    "price_t": "The day's price, in INR per quintal",
    "target_pct_change_7d": "Change of the price over the next 7 days, as a fraction",
    "target_date": "Day that the prediction is for",
    "predicted_change": "Predicted change of the price, as a fraction",
    "predicted_price": "Predicted price, in INR per quintal",
    "model_version": "Name of the saved model",
}
