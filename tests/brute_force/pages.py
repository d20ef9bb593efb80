"""Sequential reference implementations of the web page and API response jobs, using a real HTML parser."""

import re
from datetime import date, datetime
from html.parser import HTMLParser
from urllib.parse import parse_qsl, urlsplit
from xml.etree.ElementTree import Element, SubElement
from zoneinfo import ZoneInfo, available_timezones

from mandicast.feeds import TRADE_MEASURES, WEATHER_MEASURES
from tests.brute_force import rules
from tests.brute_force.rules import field, file_part, pick
from tests.support import table_rows

OCTOBER_DATES = [date(2025, 10, day) for day in range(1, 32)]
PRICE_COLUMNS = """state_name district_name market_name variety commodity_group arrivals min_price max_price
    modal_price reported_date grade""".split()
METRICS = {
    "Rainfall (mm)": "rainfall_mm",
    "Max Temp (°C)": "max_temp_c",
    "Min Temp (°C)": "min_temp_c",
    "Humidity (%)": "humidity_pct",
    "Wind (kmph)": "wind_kmph",
    "Sunshine (h)": "sunshine_h",
}


class Page(HTMLParser):
    def __init__(self, body):
        super().__init__()
        self.root = Element("root")
        self.open = [self.root]
        self.feed(body or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        self.open.append(
            SubElement(
                self.open[-1], tag, {name: value or "" for name, value in attrs[::-1]}
            )
        )

    def handle_endtag(self, tag):
        while tag in [element.tag for element in self.open]:
            self.open.pop()

    def handle_data(self, data):
        SubElement(self.open[-1], "#text").text = data

    def table_rows(self, name):
        tables = [
            table
            for table in self.root.iter("table")
            if name in table.get("class", "").split()
        ]
        return list(tables[0].iter("tr")) if tables else []

    def cells(self, name):
        rows = (
            [" ".join(text(cell).split()) or None for cell in row.iter("td")]
            for row in self.table_rows(name)
        )
        return [row for row in rows if row]


def text(element):
    return "".join(element.itertext()).strip()


def parameters(url):
    return dict(parse_qsl(urlsplit(url).query, keep_blank_values=True)[::-1])


def read_successful_responses(folder, *kinds):
    """Return (response, query parameters) pairs for HTTP 200 responses of the given page kinds, in fetch order."""
    rows = (
        r
        for r in table_rows(folder, "web_responses")
        if r["page_kind"] in kinds and r["http_status"] == 200
    )
    return [
        (row, parameters(row["url"]))
        for row in sorted(rows, key=lambda r: (r["fetched_at"], r["response_id"]))
    ]


def read_fetch_ledger(folder):
    return {
        (row["collector_id"], row["entry_text"].strip())
        for row in table_rows(folder, "fetch_ledger")
    }


def extract_data_array(response):
    body = rules.loads(response["body"])
    return (
        body["data"]
        if isinstance(body, dict) and isinstance(body.get("data"), list)
        else None
    )


def land_price_pages(folder):
    processed, rows = read_fetch_ledger(folder), []
    for page, params in read_successful_responses(folder, "price_page"):
        cells, day = Page(page["body"]).cells("tableagmark_new"), rules.parse_date(
            params.get("DateFrom"), "%d-%b-%Y"
        )
        if (
            (page["collector_id"], page["url"]) in processed
            or not day
            or {len(row) for row in cells} != {11}
        ):
            continue
        processed.add((page["collector_id"], page["url"]))
        commodity = params.get("Tx_CommodityHead")
        metadata = dict(
            pick(page, "response_id collector_id"),
            file_day=day,
            commodity_name=commodity and commodity.strip(),
        )
        rows += [
            dict(zip(PRICE_COLUMNS, row), row_no=row_no, **metadata)
            for row_no, row in enumerate(cells, 1)
        ]
    return [row for row in rows if row["commodity_group"] != "Total:-"]


def land_trade_days(folder):
    field_by_column = {
        name: name for name in ("apmc", "commodity", "created_at", *TRADE_MEASURES)
    }
    field_by_column |= {
        "state_name": "state",
        "trade_status": "status",
        "commodity_uom": "Commodity_Uom",
    }
    latest_responses = {
        (
            response["collector_id"],
            rules.parse_iso_date(params.get("fromDate")),
        ): response
        for response, params in read_successful_responses(folder, "trade_day")
        if extract_data_array(response)
    }
    return [
        dict(
            pick(response, "collector_id response_id"),
            file_day=day,
            record_no=record_no,
        )
        | {column: field(record, name) for column, name in field_by_column.items()}
        for (_, day), response in latest_responses.items()
        if day
        for record_no, record in enumerate(extract_data_array(response), 1)
    ]


def land_weather_months(folder):
    shards, time_zones = {}, available_timezones()
    for response in sorted(
        table_rows(folder, "weather_responses"),
        key=lambda r: (r["fetched_at"], r["request_id"]),
    ):
        time_range = [
            response[name] for name in ("time_start", "time_end", "interval_s")
        ]
        if (
            None in (*time_range, response["daily_values"])
            or time_range[2] <= 0
            or response["time_zone"] not in time_zones
        ):
            continue
        response_shards = {}
        for index, timestamp in enumerate(range(*time_range)):
            day = datetime.fromtimestamp(
                timestamp, ZoneInfo(response["time_zone"])
            ).date()
            if response["start_date"] <= day <= response["end_date"]:
                path = f"{day:%Y/%b}/{response['location_key']}{'_forecast' * (response['fetch_mode'] == 'forecast')}.json"
                row = dict(
                    pick(response, "location_key fetch_mode request_id"),
                    shard_path=path,
                    local_date=day,
                )
                for name, values in zip(
                    WEATHER_MEASURES, response["daily_values"] + [None] * 16
                ):
                    row[name] = (
                        rules.finite_or_none(values[index])
                        if index < len(values or [])
                        else None
                    )
                response_shards.setdefault(path, {}).setdefault(day, row)
        shards |= response_shards
    return [row for rows_by_day in shards.values() for row in rows_by_day.values()]


def bulletin(collector, state, district, day):
    file_name = f"{file_part(state)}_{file_part(district)}_{day}.pdf".lower()
    metadata = dict(collector_id=collector, state_name=state, district_name=district)
    return dict(
        metadata,
        bulletin_date=day,
        target_path=f"{day:%Y/%b}/{file_part(state)}/{file_name}",
    )


def land_bulletins(folder):
    latest_bulletins = {}
    for response, params in read_successful_responses(folder, "bulletin"):
        bulletin_key = (
            params.get("state"),
            params.get("district"),
            rules.parse_iso_date(params.get("date")),
        )
        if all(bulletin_key) and (response["body"] or "").startswith("%PDF-"):
            row = bulletin(response["collector_id"], *bulletin_key)
            row |= {
                "response_id": response["response_id"],
                "size_bytes": len(response["body"].encode()),
            }
            latest_bulletins[row["collector_id"], row["target_path"]] = row
    return list(latest_bulletins.values())


def extract_option_lists(folder):
    dropdown_specs = {
        "commodity_list": ("ddlCommodity", None),
        "district_list": ("seldist", "selstate"),
        "bulletin_districts": (None, "s"),
    }
    latest_pages = {
        (
            page["collector_id"],
            page["page_kind"],
            params.get(dropdown_specs[page["page_kind"]][1], ""),
        ): page
        for page, params in read_successful_responses(folder, *dropdown_specs)
    }
    rows = {}
    for (collector, kind, scope), page in latest_pages.items():
        root, select_id = Page(page["body"]).root, dropdown_specs[kind][0]
        containers = (
            [node for node in root.iter("select") if node.get("id") == select_id]
            if select_id
            else [root]
        )
        for option in containers[0].iter("option") if containers else ():
            code = option.get("value", "").strip()
            label = text(option)
            if code and (code != "0" if select_id else "select" not in label.lower()):
                metadata = pick(page, "collector_id page_kind response_id")
                rows[collector, kind, scope, code] = dict(
                    metadata, scope=scope, code=code, label=label
                )
    return list(rows.values())


def plan_price_backfill(folder):
    param_names = ("Tx_Commodity", "DateFrom", "DateTo")
    fetched = {
        (collector, *map(parameters(entry).get, param_names))
        for collector, entry in read_fetch_ledger(folder)
    }
    return [
        dict(
            collector_id=option["collector_id"],
            commodity_code=option["code"],
            commodity_name=option["label"],
        )
        | dict(file_day=day, target_path=f"{day:%Y/%b}/{day}.jsonl.gz")
        for option in extract_option_lists(folder)
        if option["page_kind"] == "commodity_list"
        for day in OCTOBER_DATES
        if (
            option["collector_id"],
            option["code"],
            f"{day:%d-%b-%Y}",
            f"{day:%d-%b-%Y}",
        )
        not in fetched
    ]


def plan_bulletin_backfill(folder):
    fetched = {
        (row["collector_id"], row["target_path"]) for row in land_bulletins(folder)
    }
    expected_bulletins = (
        bulletin(option["collector_id"], option["scope"], option["code"], day)
        for option in extract_option_lists(folder)
        if option["page_kind"] == "bulletin_districts"
        for day in OCTOBER_DATES
    )
    return [
        row
        for row in expected_bulletins
        if (row["collector_id"], row["target_path"]) not in fetched
    ]


def plan_weather_backfill(folder):
    windows = [
        ("2024", "archive", date(2024, 1, 1), date(2024, 12, 31)),
        ("2025", "archive", date(2025, 1, 1), date(2025, 10, 26)),
        ("2025-10-31", "forecast", date(2025, 10, 31), date(2025, 11, 15)),
    ]
    fetched, rows = {entry for _, entry in read_fetch_ledger(folder)}, []
    for market in table_rows(folder, "markets"):
        if not (
            rules.finite_or_none(market["lat"]) and rules.finite_or_none(market["lon"])
        ):
            continue
        names = [
            market[name] or "unknown"
            for name in ("state_name", "district_name", "market_name")
        ]
        coordinates = [
            rules.format_coordinate(rules.tile(market[name])) for name in ("lat", "lon")
        ]
        digest = rules.sha256(market["resolved_name"] or "", *coordinates)[:8]
        key = "_".join(
            [
                *map(rules.key_part, [market["country_code"] or "in", *names]),
                *coordinates,
                digest,
            ]
        )
        rows += [
            dict(
                market_id=market["market_id"],
                ledger_key=f"{key}.json:{period}:{mode}",
                location_key=key,
            )
            | dict(fetch_mode=mode, start_date=start, end_date=end)
            for period, mode, start, end in windows
        ]
    return [row for row in rows if row["ledger_key"] not in fetched]


def list_trading_yards(folder):
    def get_latest_responses(kind, key_columns):
        responses = (
            pair
            for pair in read_successful_responses(folder, kind)
            if extract_data_array(pair[0]) is not None
        )
        return {
            tuple(pick(response, key_columns).values()): (response, params)
            for response, params in responses
        }.values()

    state_names = {
        (response["collector_id"], field(state, "state_id")): field(state, "state_name")
        for response, _ in get_latest_responses("yard_states", "collector_id")
        for state in extract_data_array(response)[::-1]
    }
    return [
        dict(
            pick(response, "response_id collector_id"),
            yard_no=yard_no,
            state_id=key[1],
            state_name=state_names[key],
        )
        | {name: field(yard, name) for name in ("apmc_id", "apmc_name")}
        for response, params in get_latest_responses("yard_list", "collector_id url")
        if "state_id" in params
        and (key := (response["collector_id"], params["state_id"])) in state_names
        for yard_no, yard in enumerate(extract_data_array(response), 1)
    ]


def geocode_yards(folder, best_geocodes):
    geocodes = {row["query_text"]: row for row in best_geocodes}
    rows = []
    for yard in list_trading_yards(folder):
        name_query = " ".join(
            filter(None, (yard["apmc_name"], yard["state_name"]))
        ).strip()
        name_query += (
            " India" if name_query and "india" not in name_query.lower() else ""
        )
        fallback_query = (
            state := rules.trim_to_none(yard["state_name"])
        ) and f"{state} India"
        strategy, result = "name", geocodes.get(name_query, {})
        if not (result.get("latitude") and result.get("longitude")):
            strategy, result = (
                "district" if fallback_query in geocodes else None
            ), geocodes.get(fallback_query, {})
        rows.append(
            pick(yard, "response_id yard_no state_name apmc_name")
            | dict(
                name_query=name_query,
                district_query=fallback_query,
                resolution_strategy=strategy,
            )
            | {
                name: result.get(name)
                for name in ("resolved_name", "latitude", "longitude", "country_code")
            }
        )
    return rows


def resolve(base_url, href):
    """Resolve a link per RFC 3986. The base URL must have a host. Avoids urljoin, which deviates in edge cases."""
    pattern = r"([a-zA-Z]+:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"
    base, target = (list(re.match(pattern, url).groups("")) for url in (base_url, href))
    first_defined = next((index for index in range(4) if target[index]), 4)
    if first_defined == 2 and not target[2].startswith("/"):
        target[2] = f"{base[2].rpartition('/')[0]}/{target[2]}"
    target[:first_defined] = base[:first_defined]
    normalized, segments = [], target[2].split("/")[1:]
    for segment in segments:
        normalized = (
            normalized[:-1]
            if segment == ".."
            else normalized if segment == "." else [*normalized, segment]
        )
    target[2] = "".join(f"/{segment}" for segment in normalized) + "/" * (
        segments[-1:] in (["."], [".."])
    )
    return "".join(target)


def extract_block_links(folder):
    rows = []
    for page, _ in read_successful_responses(folder, "block_list"):
        for row_no, row in list(enumerate(Page(page["body"]).table_rows("viewtb")))[1:]:
            for link in list(row.iter("a"))[1:2]:
                href = resolve(page["url"], link.get("href", "").strip())
                unique_params = {}
                for name, value in parse_qsl(urlsplit(href).query):
                    unique_params.setdefault(name, f"{name}={value}")
                metadata = dict(
                    response_id=page["response_id"],
                    row_no=row_no,
                    block_name=text(link),
                )
                rows.append(
                    dict(metadata, href=href, params=list(unique_params.values()))
                )
    return rows


def unpivot_station_tables(folder):
    rows = []
    for page, _ in read_successful_responses(folder, "station_week"):
        header, *metrics = Page(page["body"]).cells("viewtb") or [[]]
        for metric_no, cells in enumerate(metrics, 1):
            date_value_pairs = (
                [(None, cells[-1]), *zip(header[1:-1], cells[1:-1])]
                if len(cells) > 1
                else []
            )
            rows += [
                dict(
                    response_id=page["response_id"],
                    metric_no=metric_no,
                    metric=cells[0],
                )
                | dict(
                    column_no=column_no,
                    is_total=column_no == 0,
                    station_date=rules.parse_date(day, "%d-%m-%Y"),
                )
                | dict(metric_value=rules.station_number(value))
                for column_no, (day, value) in enumerate(date_value_pairs)
            ]
    return rows


def extract_station_days(folder):
    station_ids = {
        page["response_id"]: params.get("si")
        for page, params in read_successful_responses(folder, "station_week")
    }
    daily_rows = {}
    for cell in unpivot_station_tables(folder):
        key_fields = dict(
            pick(cell, "response_id station_date"),
            station_id=station_ids[cell["response_id"]],
        )
        row = daily_rows.setdefault(
            tuple(key_fields.values()), key_fields | dict.fromkeys(METRICS.values())
        )
        if name := METRICS.get(cell["metric"]):
            row[name] = max(
                (v for v in (row[name], cell["metric_value"]) if v is not None),
                default=None,
            )
    return [row for row in daily_rows.values() if row["station_date"]]
