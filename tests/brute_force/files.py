"""Sequential reference implementations of the jobs that process landed files."""

import calendar
import csv
import gzip
import io
import json
import re
import zipfile
import zlib
from collections import Counter, defaultdict
from datetime import date

from mandicast.feeds import PRICE_MEASURES, TRADE_MEASURES, WEATHER_MEASURES
from mandicast.functions.states import STATE_NAMES
from tests.brute_force import rules
from tests.brute_force.rules import INVALID, Number, field, pick, place_key, sha256
from tests.support import parse_utc, table_rows

MEASURES = {
    "prices": PRICE_MEASURES,
    "trades": TRADE_MEASURES,
    "weather": WEATHER_MEASURES,
}
REQUIRED_FIELDS = {
    "prices": "state_name district_name market_name commodity_name reported_date",
    "trades": "state apmc commodity created_at",
    "weather": "",
}
DATE_PARSERS = {
    "prices": ("reported_date", rules.price_date),
    "trades": ("created_at", rules.trade_date),
    "weather": ("date", rules.weather_date),
}
PRICE_NAME_FIELDS = (
    "state_name",
    "district_name",
    "market_name",
    "commodity_name",
    "variety",
    "grade",
)
FIRST_RUN_CUTOFF = parse_utc("2025-07-01")


def landed(folder, path_prefix="/"):
    files = (
        file
        for file in table_rows(folder, "landed_files")
        if file["file_path"].startswith(path_prefix)
    )
    return [
        {**file, "file_id": sha256(file["file_path"], "\0", file["file_bytes"])}
        for file in sorted(files, key=lambda file: file["file_path"])
    ]


def decode_utf8(content):
    try:
        return content.decode()
    except UnicodeDecodeError:
        return None


def list_files(folder):
    for file in landed(folder, "/landing/"):
        *folders, name = file["file_path"].split("/")[2:]
        if not (folders and name.endswith((".json", ".jsonl", ".jsonl.gz", ".csv"))):
            continue
        year = file["modified_at"].year
        month = file["modified_at"].month
        for segment in folders:
            year = int(segment) if re.fullmatch("[0-9]{4}", segment) else year
            for month_no in range(1, 13):
                if segment.title() in (
                    calendar.month_name[month_no],
                    calendar.month_abbr[month_no],
                    f"{month_no:02}",
                ):
                    month = month_no
        date_match = re.search("([0-9]{4})[-_]?([01][0-9])[-_]?([0-3][0-9])", name)
        day = date_match and rules.parse_iso_date("-".join(date_match.groups()))
        size = len(file["file_bytes"])
        yield dict(
            file,
            feed=folders[0],
            file_name=name,
            size_bytes=size,
            year=year,
            month=month,
            name_date=day,
        )


def read_file_payloads(folder):
    for file in list_files(folder):
        name = file["file_name"]
        content = file["file_bytes"]
        if file["feed"] not in MEASURES or name.endswith(".csv"):
            continue
        try:
            content = gzip.decompress(content) if name.endswith(".gz") else content
        except (EOFError, OSError, zlib.error):
            content = b"\xff"
        text = decode_utf8(content)
        if name.endswith(".json"):
            value, malformed_indices = rules.loads(text), []
            row_count = len(value) if isinstance(value, list) else 1
            records = (
                value
                if isinstance(value, list)
                else [] if value is INVALID else [value]
            )
        else:
            row_count = len(io.BytesIO(content).readlines())
            lines = [(line, rules.loads(line)) for line in (text or "").split("\n")]
            records = [value for _, value in lines if value is not INVALID]
            malformed_indices = [
                i
                for i, (line, value) in enumerate(lines)
                if value is INVALID and line.strip()
            ]
        file |= {
            "data_format": "json" if name.endswith(".json") else "jsonl",
            "payload_state": "read_error" if text is None else "ok",
            "payload_bytes": None if text is None else len(content),
            "row_count": row_count,
            "records": records,
            "broken": malformed_indices,
            "run_no": 1 if file["modified_at"] < FIRST_RUN_CUTOFF else 2,
            "reported_date": file["name_date"],
        }
        yield file | described(file)


def parse_geography(name):
    stem = name.removesuffix(".gz").rsplit(".", 1)[0]
    tokens = stem.split("_")
    ngrams = (
        (start + size, tokens[start : start + size])
        for start in range(1, len(tokens))
        for size in (3, 2, 1)
    )
    matches = (
        (min(end, len(tokens)), state)
        for end, ngram in ngrams
        for state in STATE_NAMES
        if [token.lower() for token in ngram] == state.lower().split()
    )
    end, state = next(matches, (1, None))
    district, place = [*tokens[end:], None, None][:2]
    coordinates = re.findall(r"-?[0-9]+\.[0-9]+", stem)
    lat, lon = map(float, coordinates[:2]) if len(coordinates) > 1 else (None, None)
    return {
        **dict(
            country=tokens[0],
            state_name=state,
            district_name=district,
            place_name_raw=place,
        ),
        **dict(lat=lat, lon=lon, lat_tile=rules.tile(lat), lon_tile=rules.tile(lon)),
        "place_name_norm": place_key(place or district or stem),
    }


def described(file):
    period = f"year={file['year']}/month={file['month']:02}"
    if file["feed"] == "prices":
        return {"partition_path": period}
    if file["feed"] == "trades":
        first_record = next(
            (record for record in file["records"] if isinstance(record, dict)), None
        )
        yard, state = (field(first_record, name) for name in ("apmc", "state"))
        partition_values = (
            place_key(yard) if yard else "unknown_apmc",
            place_key(state) if state else "unknown_state",
        )
        return {
            **dict(state_name=state, apmc_raw=yard, apmc_norm=place_key(yard)),
            **dict(
                commodity_name=field(first_record, "commodity"),
                trade_status=field(first_record, "status"),
            ),
            "commodity_uom": field(first_record, "Commodity_Uom"),
            "partition_path": "apmc={}/state={}/{}".format(*partition_values, period),
        }
    geography = parse_geography(file["file_name"])
    geo_type, prefix = "unknown", "unknown_place"
    if geography["place_name_norm"]:
        geo_type = "place_name"
        prefix = f"place_name_norm={geography['place_name_norm']}"
    elif geography["lat"] is not None:
        geo_type = "latlon"
        prefix = f"lat_tile={geography['lat_tile']}/lon_tile={geography['lon_tile']}"
    return {**geography, "geo_type": geo_type, "partition_path": f"{prefix}/{period}"}


def get_rejection_reason(feed, record):
    date_field, date_parser = DATE_PARSERS[feed]
    if not isinstance(record, dict):
        return "not_object"
    if record.get(date_field) in (None, ""):
        return "missing_date"
    if not date_parser(field(record, date_field)):
        return "bad_date"
    if feed == "prices" and not all(
        rules.trim_to_none(field(record, n)) for n in ("market_name", "commodity_name")
    ):
        return "missing_name"
    return None


def get_quality_flags(feed, record):
    missing_count = sum(
        record.get(name) in (None, "") for name in REQUIRED_FIELDS[feed].split()
    )
    missing_count += (
        sum(name not in record for name in WEATHER_MEASURES) if feed == "weather" else 0
    )
    null_count = sum(record.get(name, "") is None for name in MEASURES[feed])
    return {
        "has_nulls": null_count > 0,
        "is_complete": missing_count == 0,
        "null_field_count": missing_count + null_count,
    }


def enumerate_records(folder):
    for file in read_file_payloads(folder):
        for row_no, record in enumerate(file["records"], 1):
            yield file, record, {
                **pick(file, "file_path feed"),
                "source_row_number": row_no,
            }


def to_canonical_json(value):
    """Serialize to JSON with sorted keys, so equal values produce identical text."""
    return json.dumps(value, sort_keys=True)


def typed(file, record):
    """Parse a record into its typed row, natural key and row ID components."""
    date_field, date_parser = DATE_PARSERS[file["feed"]]
    day = date_parser(field(record, date_field))
    if file["feed"] == "prices":
        dimensions = {
            name: rules.trim_to_none(field(record, name)) for name in PRICE_NAME_FIELDS
        }
        row = {name: rules.price_number(field(record, name)) for name in PRICE_MEASURES}
        row |= dict(
            dimensions,
            reported_date=day,
            market_name_norm=place_key(dimensions["market_name"]),
        )
        row["commodity_group"] = rules.trim_to_none(field(record, "group"))
        return row, (*dimensions.values(), day), (*list(dimensions.values())[2:], day)
    if file["feed"] == "trades":
        state, yard, commodity = (
            field(record, name) for name in ("state", "apmc", "commodity")
        )
        row = {
            n: rules.price_number(field(record, n)) if n in record else 0.0
            for n in TRADE_MEASURES
        }
        row |= dict(
            state_name=state,
            apmc=yard,
            apmc_norm=place_key(yard),
            commodity=commodity,
            reported_date=day,
        )
        row["commodity_uom"] = field(record, "Commodity_Uom")
        return row, (state, yard, commodity, day), (yard, commodity, day)
    row = {
        n: (
            rules.finite_or_none(float(record[n]))
            if type(record.get(n)) is Number
            else None
        )
        for n in WEATHER_MEASURES
    }
    row |= dict(pick(file, "place_name_norm lat lon"), date_utc=day)
    natural_key = object() if file["lat"] is None else (file["lat"], file["lon"], day)
    return (
        row,
        natural_key,
        (
            day,
            rules.format_coordinate(file["lat"]),
            rules.format_coordinate(file["lon"]),
        ),
    )


def versions(files, feed):
    def sort_key(file):
        is_forecast = feed == "weather" and file["file_path"].endswith("_forecast.json")
        return file["modified_at"], not is_forecast, file["file_path"]

    latest_by_key, rows, id_counts = {}, [], Counter()
    for file in sorted((file for file in files if file["feed"] == feed), key=sort_key):
        for row_no, record in enumerate(file["records"], 1):
            if get_rejection_reason(feed, record):
                continue
            row, natural_key, id_parts = typed(file, record)
            previous = latest_by_key.get(natural_key)
            if previous and all(previous[name] == row[name] for name in MEASURES[feed]):
                continue
            hash_input = "|".join(
                [file["file_id"], *(str(part or "") for part in id_parts)]
            )
            id_counts[hash_input] += 1
            row_id = sha256(
                hash_input
                if id_counts[hash_input] == 1
                else f"{hash_input}|{id_counts[hash_input]}"
            )[:32]
            row |= dict(
                pick(file, "file_path file_id"), source_row_number=row_no, row_id=row_id
            )
            row |= dict(
                get_quality_flags(feed, record),
                version=1,
                is_latest=True,
                superseded_by=None,
            )
            if previous:
                previous.update(is_latest=False, superseded_by=row_id)
                row["version"] += previous["version"]
            latest_by_key[natural_key] = row
            rows.append(row)
    return rows


def file_rejections(file):
    if file["payload_state"] != "ok" or not file["records"]:
        yield -1, "no_records" if file["payload_state"] == "ok" else "payload_error"
    yield from ((index, "broken_line") for index in file["broken"])
    reasons = (get_rejection_reason(file["feed"], record) for record in file["records"])
    yield from ((index, reason) for index, reason in enumerate(reasons) if reason)


def parse_futures_report(content):
    header, *lines = (
        line.removesuffix("\r") for line in (decode_utf8(content) or "").split("\n")
    )
    columns = next(csv.reader([header]))
    for index, line in enumerate(filter(None, lines)):
        cells = [rules.trim_to_none(cell) for cell in next(csv.reader([line]))] + [
            None
        ] * len(columns)
        record = defaultdict(lambda: None, reversed(list(zip(columns, cells))))
        yield {
            **dict(
                record_index=index,
                ticker_symbol=record["TckrSymb"],
                crop_name=record["Crop"],
            ),
            **dict(
                contract_type=record["Contract"],
                price_value=rules.price_number(record["Close"]),
            ),
            **dict(
                price_unit=record["Unit"], date_utc=rules.trade_date(record["TradeDay"])
            ),
        }


def scan_landing_files(folder):
    return [
        pick(f, "file_path feed file_name size_bytes modified_at year month name_date")
        for f in list_files(folder)
    ]


def fingerprint_files(folder):
    first_path_by_content = {}
    return [
        {
            **pick(file, "file_path file_id"),
            "content_hash": sha256(file["file_bytes"]),
            "metadata_hash": sha256(
                f"{file['file_path']}\0{len(file['file_bytes'])}\0"
            ),
            "first_copy": first_path_by_content.setdefault(
                file["file_bytes"], file["file_path"]
            ),
        }
        for file in landed(folder)
    ]


def capture_payloads(folder):
    return [
        pick(f, "file_path feed data_format payload_state payload_bytes row_count")
        for f in read_file_payloads(folder)
    ]


def explode_payloads(folder):
    return [
        dict(
            row,
            field_count=len(record) if isinstance(record, dict) else None,
            record_json=to_canonical_json(record),
        )
        for _, record, row in enumerate_records(folder)
    ]


def flag_row_quality(folder):
    return [
        row | get_quality_flags(row["feed"], record)
        for _, record, row in enumerate_records(folder)
        if isinstance(record, dict)
    ]


def quarantine_records(folder):
    return [
        dict(pick(file, "file_path feed"), item_index=index, reason=reason)
        for file in read_file_payloads(folder)
        for index, reason in file_rejections(file)
    ]


def attach_row_lineage(folder):
    def is_invalid_measure(feed, value):
        is_parseable = (
            feed != "weather"
            and isinstance(value, str)
            and rules.price_number(value) is not None
        )
        return not (value is None or isinstance(value, Number) or is_parseable)

    return [
        {
            **pick(file, "file_path feed file_id"),
            "record_index": row["source_row_number"] - 1,
            "partition_hint": file["partition_path"],
            "parse_warnings": sorted(
                n
                for n in MEASURES[file["feed"]]
                if is_invalid_measure(file["feed"], record.get(n))
            ),
            "raw_vars": to_canonical_json(record),
        }
        for file, record, row in enumerate_records(folder)
        if not get_rejection_reason(file["feed"], record)
    ]


def build_registry(folder, feed, columns):
    common_columns = "file_path file_id run_no year month row_count partition_path"
    return [
        pick(file, f"{common_columns} {columns}")
        for file in read_file_payloads(folder)
        if file["feed"] == feed
    ]


def register_price_files(folder):
    return build_registry(
        folder, "prices", "file_name size_bytes reported_date data_format payload_state"
    )


def register_trade_files(folder):
    columns = "data_format state_name apmc_raw apmc_norm commodity_name trade_status commodity_uom"
    return build_registry(folder, "trades", columns)


def register_weather_files(folder):
    return build_registry(
        folder, "weather", " ".join([*parse_geography("a.json"), "geo_type"])
    )


def parse_price_files(folder):
    return versions(read_file_payloads(folder), "prices")


def parse_trade_files(folder):
    return versions(read_file_payloads(folder), "trades")


def parse_weather_files(folder):
    return versions(read_file_payloads(folder), "weather")


def ingest_manifest(folder):
    files = list(read_file_payloads(folder))
    seen = set()
    totals = defaultdict(Counter)
    for run_no in (1, 2):
        for file in (file for file in files if file["run_no"] <= run_no):
            for rule, checksum in (
                ("path", file["file_id"]),
                ("content", sha256(file["file_bytes"])),
            ):
                is_new = int((file["feed"], checksum) not in seen)
                seen.add((file["feed"], checksum))
                totals[file["feed"], rule, run_no].update(
                    files_scanned=1,
                    files_ingested=is_new,
                    files_skipped=1 - is_new,
                    files_unreadable=is_new * (file["payload_state"] != "ok"),
                    rows_ingested=is_new * file["row_count"],
                )
    return [
        dict(zip(("feed", "identity_rule", "run_no"), key), **counts)
        for key, counts in totals.items()
    ]


def parse_manifest(folder):
    files = list(read_file_payloads(folder))
    parsed_files = [
        file for file in files if file["modified_at"] < parse_utc("2025-10-25")
    ]
    versions_by_path = defaultdict(list)
    for row in (row for feed in MEASURES for row in versions(parsed_files, feed)):
        versions_by_path[row["file_path"]].append(row["version"])

    def build_manifest_row(file):
        is_parsed = file in parsed_files
        row_versions = versions_by_path[file["file_path"]]
        rejections = list(file_rejections(file)) if is_parsed else []
        rejected_count = sum(index >= 0 for index, _ in rejections)
        accepted_count = sum(
            is_parsed and not get_rejection_reason(file["feed"], record)
            for record in file["records"]
        )
        status = (
            "ERROR"
            if not accepted_count
            else "PARSED_WITH_WARNINGS" if rejected_count else "PARSED"
        )
        return {
            **pick(file, "file_path feed"),
            **dict(
                parse_status=status if is_parsed else "PENDING",
                skip_reason=dict(rejections).get(-1),
            ),
            **dict(
                rows_inserted=len(row_versions),
                rows_updated=sum(version > 1 for version in row_versions),
            ),
            **dict(
                rows_skipped=accepted_count - len(row_versions),
                rows_rejected=rejected_count,
            ),
        }

    return [build_manifest_row(file) for file in files]


def read_date_range(folder):
    file_names = {f"2025-08-{day:02}.jsonl.gz" for day in range(1, 32)}
    return [
        {
            "file_day": file["name_date"],
            **{
                name: field(record, name)
                for name in (
                    "state_name",
                    "market_name",
                    "commodity_name",
                    "reported_date",
                )
            },
            **{
                name: rules.price_number(field(record, name))
                for name in ("arrivals", "modal_price")
            },
        }
        for file, record, _ in enumerate_records(folder)
        if file["feed"] == "prices"
        and file["file_name"] in file_names
        and isinstance(record, dict)
    ]


def convert_json_to_jsonl(folder):
    def extract_records(document):
        nested_values = (
            [document.get(name) for name in ("records", "data")]
            if isinstance(document, dict)
            else []
        )
        arrays = [
            value for value in (document, *nested_values) if isinstance(value, list)
        ]
        return arrays[0] if arrays else [] if document is INVALID else [document]

    return [
        {
            **dict(
                file_path=file["file_path"],
                record_no=record_no,
                record_json=to_canonical_json(record),
            ),
            "field_count": len(record) if isinstance(record, dict) else None,
        }
        for file in landed(folder, "/landing/exports/")
        if file["file_path"].endswith(".json")
        for record_no, record in enumerate(
            extract_records(rules.loads(decode_utf8(file["file_bytes"]))), 1
        )
    ]


def load_futures_files(folder):
    reports = (
        file
        for file in landed(folder, "/landing/futures/")
        if file["file_path"].endswith(".csv")
    )
    return [
        pick(file, "file_path file_id") | row
        for file in reports
        for row in parse_futures_report(file["file_bytes"])
    ]


def unpack_futures_archives(folder):
    rows = []
    for file in landed(folder, "/landing/futures/"):
        content = io.BytesIO(file["file_bytes"])
        if file["file_path"].lower().endswith(".zip") and zipfile.is_zipfile(content):
            archive = zipfile.ZipFile(content)
            for name in [
                name
                for name in archive.namelist()
                if re.fullmatch(r"BhavCopy.*\.csv", name)
            ][:1]:
                metadata = {"file_path": file["file_path"], "member_name": name}
                rows += [
                    metadata | row for row in parse_futures_report(archive.read(name))
                ]
    return rows


def merge_landing_trees(folder):
    source, destination = (
        {
            file["file_path"].removeprefix(root): len(file["file_bytes"])
            for file in landed(folder, root)
        }
        for root in ("/mirror/", "/landing/")
    )
    rows = []
    for mode in ("skip", "overwrite", "keeplarger", "rename", "backup"):
        tree, renamed = {
            path: ("destination", size, "untouched")
            for path, size in destination.items()
        }, {}
        for path, size in source.items():
            dest_size = destination.get(path)
            if dest_size is None:
                tree[path] = ("source", size, "copied")
            elif mode == "rename":
                ext_index = (
                    path.rindex(".") if "." in path.split("/")[-1] else len(path)
                )
                renamed[f"{path[:ext_index]}_20251031_120000{path[ext_index:]}"] = (
                    "source",
                    size,
                    "renamed",
                )
            elif mode == "skip" or (mode == "keeplarger" and size <= dest_size):
                tree[path] = (
                    "destination",
                    dest_size,
                    "skipped" if mode == "skip" or size == dest_size else "larger_kept",
                )
            else:
                tree[path] = ("source", size, "overwritten")
                renamed |= (
                    {f"{path}.bak": ("destination", dest_size, "backed_up")}
                    if mode == "backup"
                    else {}
                )
        columns = ("merge_mode", "rel_path", "origin", "size_bytes", "action")
        rows += [
            dict(zip(columns, (mode, path, *file)))
            for path, file in (tree | renamed).items()
        ]
    return rows


def plan_feed_backfill(folder):
    extensions = {"trades": (".jsonl.gz", ".jsonl"), "futures": (".zip", ".csv")}
    files = landed(folder, "/landing/")
    paths = [file["file_path"] for file in files if file["file_bytes"]]
    folders = {
        tuple(file["file_path"].split("/")[2:4])
        for file in files
        if file["file_path"].count("/") > 3
    }
    rows = []
    for feed, collector in (
        segments for segments in folders if segments[0] in extensions
    ):
        for day in (date(2025, 10, day_no) for day_no in range(1, 32)):
            stem = f"/landing/{feed}/{collector}/{day:%Y/%b}/{day}"
            if not any(
                path.startswith(stem) and path[len(stem) :].lower() in extensions[feed]
                for path in paths
            ):
                target_path = stem + extensions[feed][0]
                rows.append(
                    dict(
                        feed=feed,
                        collector_folder=collector,
                        file_day=day,
                        target_path=target_path,
                    )
                )
    return rows


def write_weather_shards(folder):
    readings = table_rows(folder, "weather_readings")
    geography_by_path = {
        path: parse_geography(path.split("/")[-1])
        for path in {row["file_path"] for row in readings}
    }
    return [
        {
            **pick(row, "reading_id file_path"),
            **pick(geography_by_path[row["file_path"]], "place_name_norm"),
            **{name: rules.finite_or_none(row[name]) for name in ("lat", "lon")},
            **{f"{name}_tile": rules.tile(row[name]) for name in ("lat", "lon")},
            **dict(date_utc=day, year=day.year, month=day.month),
        }
        for row in readings
        if (day := rules.weather_date(row["reading_date"]))
    ]
