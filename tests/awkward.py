"""Generators for small input tables that cover many edge cases.

All data is synthetic, including the deliberately corrupted files and pages.
"""

import gzip
import io
import json
import zipfile
from datetime import date, timedelta
from random import Random

from mandicast.feeds import PRICE_MEASURES, TRADE_MEASURES, WEATHER_MEASURES
from tests.support import parse_utc, write_tables

NAN = float("nan")
INF = float("inf")
NBSP = "\N{NO-BREAK SPACE}"

MARKETS = [
    ("M01", "Rupa (F&V)", "Odisha", "Puri", 20.0, 85.0),
    ("M02", " RUPA  f v", "Orissa", "puri", 20.0, 85.0),
    ("M03", "Rupa (F&V)", "Odisha", "Khurda", 20.08, 85.0),
    ("M04", "Rupa F V", "Bihar", "Gaya", 20.16, 85.0),
    ("M05", "Rupa F V", "Bihar", "Patna", 20.26, 85.0),
    ("M06", "Sāo मंडी", "Jammu & Kashmir", "East Jammu", 32.5005, 74.5015),
    ("M07", "Nodistrict", "Goa", None, 15.0, 74.0),
    ("M08", "---", None, "", 0.0, 74.0),
    ("M09", "Dateline", "Goa", "Far", -16.5, 179.99),
    ("M10", "Dateline", "Goa", "Farther", -16.5, -179.97),
    ("M11", "Pole", "Goa", "North", 89.99, 10.0),
    ("M12", "Lost", "Goa", "North Goa", NAN, 73.0),
    ("M13", "Tiny", " ", "Zero", -0.0004, 0.0015),
    ("M14", "!!", "Goa", "Other", 15.0, 74.0),
]
PLACES = [
    ("Odisha", "Puri", "Rupa (F&V)"),
    (f" ORISSA{NBSP}", "puri\t", "rupa_f_v"),
    ("Jammu and  Kashmir", "East Jammu", "SĀO मंडी"),
    ("Goa", None, "Nodistrict"),
    ("Goa", " ", "Nodistrict"),
    (None, None, "--"),
    ("Goa", "North Goa", "Lost"),
    ("Daman&Diu", "Diu", " Sindiana "),
    ("Goa", "South Goa", "Newtown"),
    ("Goa", "South Goa", "NEWTOWN"),
    (" ", " ", " "),
    ("Goa", "x", None),
]
CROPS = ["Onion"] * 5 + [" ONION", "Peas & Beans", "Peas & Beans", "??", "", None]
NUMBERS = [
    "2,425",
    "2425.0",
    "2425",
    "2500",
    " 2600\t",
    "2.7e3",
    ".5",
    "5.",
    "+7",
    "0",
    "-0",
    "-5",
    None,
]
MALFORMED_NUMBERS = [
    "NA",
    "1d",
    "nan",
    "inf",
    "1e999",
    "10-12",
    "12.5 mm",
    "",
    "१२",
    "1 2",
    "-3.5 °C",
    "0x10",
]
MALFORMED_DATES = [
    "31 Feb 2025",
    "1 Sept 2025",
    "03/25/2025",
    "2025/7/1",
    "01-07-2025",
    "25-7-1",
    "0000-01-01",
    "",
    " ",
    None,
    "2025-07-01 10:00",
    "2025-07-001",
    " 2025-07-01T00",
    "2025-07-01\n",
    "T",
]
POINTS = [
    (20.01, 85.0),
    (19.99, 85.01),
    (20.0, 84.98),
    (20.0, 85.0),
    (32.5, 74.5),
    (15.1, 74.1),
    (-16.5, -179.999),
    (89.95, -170.0),
    (5.0, 60.0),
    (None, 85.0),
    (NAN, 85.0),
    (0.0, 0.0),
]


def write_edge_case_tables(folder, seed=1):
    random = Random(seed)
    return write_tables(
        folder,
        markets=_make_markets(),
        price_reports=_add_ids_and_timestamps(
            random, "report_id", [_make_price_report(random) for _ in range(2500)]
        ),
        trade_reports=_add_ids_and_timestamps(
            random, "trade_id", [_make_trade_report(random) for _ in range(900)]
        ),
        weather_readings=_add_ids_and_timestamps(
            random, "reading_id", [_make_weather_reading(random) for _ in range(900)]
        ),
        futures_quotes=[_make_futures_quote(random) for _ in range(300)],
        geocode_candidates=_make_geocode_candidates(random),
        landed_files=_make_landed_files(random),
        web_responses=_make_web_responses(random),
        bulletin_grids=_make_bulletin_grids(random),
        weather_responses=_make_weather_responses(random),
        fetch_ledger=_make_fetch_ledger(),
    )


def _make_markets():
    columns = ("market_id", "market_name", "state_name", "district_name", "lat", "lon")
    extra_fields = [
        {"resolved_name": "Rupa, India", "country_code": "IN"},
        {"country_code": ""},
        {},
    ]
    return [
        {**dict(zip(columns, row)), **extra_fields[i % 3]}
        for i, row in enumerate(MARKETS)
    ]


def _random_date(random):
    start = random.choice([date(2025, 6, 22), date(2025, 9, 21)])
    return start + timedelta(days=random.randrange(18))


def _random_timestamp(random):
    return parse_utc(
        random.choice(
            [
                "2025-06-25 23:30",
                "2025-07-01",
                "2025-09-24 01:00",
                "2025-10-01",
                "2025-10-26",
            ]
        )
    )


def _random_date_string(random, *formats):
    if random.random() < 0.1:
        return random.choice(MALFORMED_DATES)
    day = _random_date(random)
    return (day.replace(year=2205) if random.random() < 0.002 else day).strftime(
        random.choice(formats)
    )


def _random_measures(random, names):
    if random.random() < 0.4:
        return {name: random.choice(NUMBERS[:3]) for name in names}
    return {name: random.choice(NUMBERS * 3 + MALFORMED_NUMBERS) for name in names}


def _add_ids_and_timestamps(random, id_column, rows):
    return [
        {id_column: row_id, "landed_at": _random_timestamp(random), **row}
        for row_id, row in enumerate(rows, -3)
    ]


def _make_price_report(random):
    return {
        **dict(
            zip(("state_name", "district_name", "market_name"), random.choice(PLACES))
        ),
        "commodity_name": random.choice(CROPS),
        "commodity_group": random.choice([" Vegetables", "", None]),
        "variety": random.choice(["Red", "", None]),
        "grade": random.choice(["FAQ", "FAQ "]),
        "reported_date": _random_date_string(
            random, "%d %b %Y", "%-d-%^b-%Y", " %Y-%-m-%-d ", "%d/%m/%Y"
        ),
        **_random_measures(random, PRICE_MEASURES),
    }


def _make_trade_report(random):
    state, _, market_name = random.choice(PLACES)
    return {
        "state_name": state,
        "apmc": random.choice([market_name] * 9 + [""]),
        "commodity": random.choice(CROPS),
        "created_at": _random_date_string(random, "%Y-%m-%d", f"%Y-%-m-%-d{NBSP}"),
        "trade_status": "1",
        "commodity_uom": random.choice(
            ["quintal", " QUI\t", "Kg", "Tonne", "Nos", None]
        ),
        **_random_measures(random, TRADE_MEASURES),
    }


def _make_weather_measures(random, values):
    use_default = random.random() < 0.3
    return {
        name: 10.0 if use_default else random.choice(values)
        for name in WEATHER_MEASURES
    }


def _make_weather_reading(random):
    lat, lon = random.choice(POINTS)
    stem = random.choice(
        ["in_goa_north_goa_x_1.5_2.5", "in_nowhere_Rupa-Town", "solo", "in_tamil_nadu"]
    )
    return {
        "file_path": f"2025/Jul/{stem}{random.choice(['', '_forecast'])}.json",
        "lat": lat,
        "lon": lon,
        "reading_date": _random_date_string(
            random, "%Y-%m-%dT00:00:00.000", "%Y-%-m-%-d"
        ),
        **_make_weather_measures(
            random,
            [None, None, NAN, INF, 0.0, -0.0, 10.0, 12.5, 30.25, 359.5, -90.0, 140.0],
        ),
    }


def _make_futures_quote(random):
    return {
        "ticker_symbol": random.choice(
            ["ONION", " onion ", NBSP, "Émile", "zeta", None]
        ),
        "trade_date": random.choice([_random_date(random)] * 9 + [None]),
        "crop_name": random.choice(CROPS),
        "contract_type": random.choice(["FUT"] * 5 + ["OPT", "fut", None]),
        "price_value": random.choice(
            [25.0, 2500.0, 2600.0, 24000.0, 0.0, NAN, INF, None]
        ),
        "price_unit": random.choice(
            ["quintal", "quintal", " KG", "Tonne", "bale", None]
        ),
    }


def _make_geocode_candidates(random):
    queries = [
        "Rupa (F&V) Puri Odisha India",
        "Puri Odisha India",
        "North Goa Goa India",
        "Goa India",
        "",
        "Sindiana  Diu Daman&Diu",
        "South Goa Goa India",
        "Newtown South Goa Goa India",
        "GOA India",
        "MAPUSA GOA India",
    ]
    return [
        {
            "candidate_id": candidate_id,
            "query_text": random.choice(queries),
            "candidate_no": random.randrange(1, 3),
            "display_name": f"Place {candidate_id}",
            "lat": random.choice(
                ["15.5", "16.25", "1e1", " 17 ", "0", "", "NaN", None]
            ),
            "lon": random.choice(["74.5"] * 6 + ["1d"]),
            "importance": random.choice([0.4, 0.4, 0.0, -0.1, NAN, None]),
            "address": random.choice(
                [None, *({"country_code": c} for c in ("in", "IN", "us", None))]
            ),
        }
        for candidate_id in range(40)
    ]


def _make_feed_record(random, feed):
    if feed == "weather":
        record = {"date": _random_date_string(random, "%Y-%m-%dT00:00:00.000")}
        record |= _make_weather_measures(
            random, [None, 1, 1.0, 2.5, 1e22, "3", True, [1]]
        )
    else:
        field_mapping = {
            "commodity_group": "group",
            "trade_status": "status",
            "commodity_uom": "Commodity_Uom",
        }
        field_mapping |= {"state_name": "state"} if feed == "trades" else {}
        row = (
            _make_price_report(random)
            if feed == "prices"
            else _make_trade_report(random)
        )
        record = {field_mapping.get(name, name): value for name, value in row.items()}
        if random.random() < 0.5:
            record["modal_price"] = random.choice([2425, 2425.0, 1e-7, False, {"a": 1}])
    return {name: value for name, value in record.items() if random.random() < 0.95}


def _make_feed_files(random, feed, stems):
    edge_case_lines = [
        "",
        "  ",
        NBSP,
        "7",
        "null",
        '"text"',
        "[1, 2]",
        "{}",
        '{"a": 1} x',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"cut": "of',
        '{"a": "\t"}',
        "1,2",
        '{"a": "\N{LINE SEPARATOR}"}',
        '{"date": "x", "date": "2025-07-01", "created_at": "2025-07-01", "apmc": 1.50, "rain_sum": 1e999}',
    ]
    files = {}
    for index, stem in enumerate(stems):
        records = [_make_feed_record(random, feed) for _ in range(60)]
        lines = [
            json.dumps(record, ensure_ascii=index % 2)
            for record in records + records[:9]
        ]
        lines += edge_case_lines
        random.shuffle(lines)
        payload = random.choice(["\n", "\r\n"]).join(lines).encode()
        files[f"{stem}.jsonl"] = payload
        files[f"{stem}.jsonl.gz"] = gzip.compress(payload[:999]) + gzip.compress(
            payload[999:] + b"\n"
        )
        files[f"{stem}.json"] = json.dumps([3, None, *records[::-1]], indent=1).encode()
        files[f"{stem}_forecast.json"] = json.dumps(
            _make_feed_record(random, feed)
        ).encode()
    files |= {
        f"c1/empty{extension}": b"" for extension in (".json", ".jsonl", ".jsonl.gz")
    }
    files |= {
        "c1/2025-08-30.jsonl.gz": gzip.compress(payload)[:-9],
        "c1/2025-08-29.jsonl.gz": gzip.compress(payload) + b"junk",
        "c1/2025-08-28.jsonl.gz": gzip.compress(b'{"market_name": "\xff"}\n\xe2\n\n'),
        "c1/bad.jsonl": b"\xe2\n\xf0\n{}\xc3",
        "c1/bad.json": b'["\xff", 2]',
        "c1/none.json": b" [ ] ",
        "c1/trailing.json": b"[1, 2] [3]",
        "c1/quotes.json": b"['a', 'b']",
        "c1/marked.json": "\N{BYTE ORDER MARK}[1, 2]".encode(),
        "c1/only broken.jsonl": b"{\n\n}\n",
        "c1/copies/copy%20of.jsonl": payload,
        "c1/OLD.JSON": b"[]",
        "c1/table.csv": b"a,b\n1,2\n",
        "top.jsonl": b"{}",
    }
    return {f"/landing/{feed}/{path}": content for path, content in files.items()}


def _make_zip(**members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name.replace("_", "."), content)
    return buffer.getvalue()


def _make_futures_files():
    report = (
        b'Unit,"Close",Lots,Crop,Contract,TckrSymb,TradeDay,Close\r\n'
        b'quintal,"2,159",1, Onion ,FUT,"O""N",2025-06-30,1\r\n\r\n'
        b"kg,25,1,Onion,FUT,ON,2025-9-25,1,surplus\r\nkg,25,2,Onion,FUT,ON,2025-9-25\r\n"
        b' \r\n,,,5" pipe\r\ntonne,NA,1,"Peas, Beans"x,OPT,PB,NA\r\nquintal,"9,'
    )
    files = {
        "c1/2025/Oct/2025-10-01.csv": report,
        "c1/2025/Oct/2025-10-02.CSV": report,
        "c1/2025/Oct/2025-10-03.csv": b"",
        "c1/2025/oct/2025-10-04.csv": b"Crop, Close\nOnion,5\n",
        "c1/2025/Oct/2025-10-05.csv": b"Crop\n\xff\n",
        "c1/2025/Oct/2025-10-06.csv": b"\nCrop\nOnion",
        "c1/2025/Oct/2025-10-07.ZIP": _make_zip(
            Read_txt="", BhavCopyB_csv=report, BhavCopyA_csv="Crop\nx"
        ),
        "c1/2025/Oct/2025-10-08.zip": _make_zip(
            bhavcopy_csv=report, BhavCopy_CSV=report
        ),
        "c1/2025/Oct/2025-10-09.zip": b"<html>Not found</html>",
        "c1/2025/Sep/2025-10-10.zip": _make_zip(BhavCopy_csv=report)[:-30],
        "c.2/deep/2025/Oct/2025-10-11.zip": _make_zip(BhavCopy_csv=b"Crop\n\xff"),
        "c3/empty.zip": b"",
    }
    return {f"/landing/futures/{path}": content for path, content in files.items()}


def _make_landed_files(random):
    dated_stems = [
        "c1/2025/Aug/2025-08-01",
        "c2/1999/2025/13/Oct/2025-10-02",
        "c2/market/MAY/x_2025_0230 20250701",
    ]
    weather_stems = [
        "c1/2025/07/in_goa_north_goa_mapusa_20.01_85.0_ab",
        "c1/IN_zone_Tamil_Nadu_D_20.010_85.00",
        "c1/in_nowhere",
        "c1/in_goan_ladakh__-_-0.00004_15.0005",
        "c1/in_goa_x_-",
        "c1/goa_delhi_7.5",
    ]
    exports = [
        b'[1, {"a": null}, [2], null]',
        b'{"data": [1], "records": [{"a":\n 1.50}, 2]}',
        b"null",
        b"[]",
        b'{"records": 5, "data": [{"a": 1, "a": 2}]}',
        b'{"records": [], "data": [1]}',
        b'{"data": {}}',
        b'{"records": [',
        b'"\xff"',
        b"",
        '"a\\n\N{LINE SEPARATOR}"'.encode(),
    ]
    files = {
        **_make_feed_files(
            random, "prices", [*dated_stems, "c2/2025-08-31", "c2/2025-09-01"]
        ),
        **_make_feed_files(random, "trades", [*dated_stems, "c2/2025/Oct/2025-10-31"]),
        **_make_feed_files(random, "weather", weather_stems),
        **_make_futures_files(),
        **{
            f"/landing/exports/c1/{n}.json": content
            for n, content in enumerate(exports)
        },
        "/landing/loose.json": b"[]",
        "/elsewhere/prices/c1/a.json": b"[]",
    }
    name_collisions = {"a.tar.gz": b"12", "v1.0/README": b"123", ".hidden": b"1234"}
    files |= {
        f"/landing/notes/{name}": b"123" for name in (*name_collisions, "a.tar.gz.bak")
    }
    files |= {
        f"/mirror/notes/{name}": content for name, content in name_collisions.items()
    }
    files |= {
        "/mirror/notes/a.tar_20251031_120000.gz": b"1",
        "/mirror/notes/a.tar.gz.bak": b"",
    }
    return [
        {
            "file_path": path,
            "modified_at": _random_timestamp(random),
            "file_bytes": content,
        }
        for path, content in files.items()
    ]


def _table(rows, start_tag):
    body = "".join(
        "<TR>" + "".join(f"<td a='>'>{cell}</td\n>" for cell in row) + "</TR>\n"
        for row in rows
    )
    non_matching_tables = (
        '<!-- <table class="viewtb tableagmark_new"><tr><td>no</td></tr></table> -->'
        '<table class="viewtb2 x-tableagmark_new" data-class="viewtb" title="a class=viewtb b">'
        "<tr><td>no</td></tr></table>"
    )
    return f"{non_matching_tables}{start_tag}<tr><th>Head</th></tr>{body}</TABLE>{start_tag}<tr><td>late</td></tr></table>"


def _make_price_pages(random):
    cells = [
        "Goa",
        " <b>A</b>&nbsp;&amp;\n B ",
        "",
        "&lt;i&gt;",
        "&#x27;&#2350;&amp;lt;",
        "1 < 2 & 3",
        "&zzz;",
    ]
    for day in ("01-Oct-2025", "02-Oct-2025", "31-Sep-2025", "2025-10-01"):
        for commodity_query in (
            "&Tx_CommodityHead=+Peas+%26+100%&Tx_CommodityHead=x",
            "",
            "&Tx_CommodityHead=",
        ):
            for _ in range(4):
                widths = random.choice([[11, 11, 11], [11, 11], [11, 10], []])
                rows = [
                    random.choices([*cells, "Total:-", "Total:-"], k=width)
                    for width in widths
                ]
                start_tag = random.choice(
                    [
                        "<TABLE id=a CLASS='b tableagmark_new'>",
                        "<table class=tableagmark_new>",
                    ]
                )
                yield "price_page", f"https://p.example/s?DateFrom={day}{commodity_query}", _table(
                    rows, start_tag
                )


def _make_list_pages(random):
    options = [
        '<option value="0">--Select--</option>',
        "<option>None</option>",
        "<option value=' '>Blank</option>",
        "<option data-value=9 VALUE=5 selected> A&amp;B </option>",
        '<option value=" 5">Again</option>',
        '<option value="a&amp;b c+d">Preselected</option>',
        '<option value="North Goa"></option>',
    ]
    for query in ("?selstate=1&s=Jammu+%26+Kashmir", "?xs=1&s=Goa#s=2", "") * 5:
        dropdowns = "".join(
            f"<select name=seldist id={quote}{element_id}{quote}>{''.join(random.sample(options, 5))}</select>"
            for element_id, quote in (
                ("ddlCommodity2", ""),
                ("ddlCommodity", '"'),
                ("seldist", "'"),
            )
        )
        for page_kind in ("commodity_list", "district_list", "bulletin_districts"):
            yield page_kind, f"https://l.example/{query}", dropdowns


def _make_station_pages(random):
    links = [
        "view?a=1&amp;b=&amp;b=x+y&amp;a=2&amp;c&amp;=d",
        "../../../up/./x/..",
        "/root?n=%26%C3%A9",
        "?q=1",
        "#top",
        "",
        "//other.example/a/../b",
        " HTTP://x.example/./a?k=v=w#f?g=1 ",
        ".",
        "a//b?",
    ]
    rows = [
        ["<a href=#>1</a><abbr>x</abbr>", f"<A href='{link}'> <b>B</b>  &amp; C</A>"]
        for link in links
    ]
    rows += [["<a>1</a>", "none"], ["<a>1</a><a name=x></a><a href=y>3</a>"]]
    for url in (
        "https://s.example/blocks/list?seldist=4#here",
        "https://s.example",
    ) * 2:
        yield "block_list", url, _table(rows, '<table class="viewtb">')
    metrics = ["Rainfall&nbsp;(mm)", "Max Temp (&deg;C)", "Max Temp (°C)", "Other", ""]
    for url in ("https://s.example/week?si=7%200", "https://s.example/week") * 5:
        dates = random.choices(
            ["1-3-2025", "02-03-2025", "30-02-2025", ""], k=random.randrange(5)
        )
        values = [
            random.choices(
                ["1.5", "12 mm", "- - -", "10-12", ""], k=random.randrange(7)
            )
            for _ in range(6)
        ]
        rows = [["Date", *dates], *([random.choice(metrics), *row] for row in values)]
        yield "station_week", url, random.choice(
            [_table(rows, "<table class=viewtb>")] * 4 + ["<p>None</p>"]
        )


def _make_api_responses(random):
    unusable_bodies = [
        '{"data": []}',
        '{"data": {}}',
        '[{"data": [1]}]',
        '{"data": [{}]} x',
        '{"data": [{',
        "",
    ]
    trades = [
        '{"data": [{"state": " GOA", "min_price": 1.50, "status": null}, 7, {"apmc": "a", "apmc": ""}]}'
    ]
    states = [
        '{"data": [{"state_id": 1, "state_name": "GOA"}, {"state_id": "1"}, {"state_id": "2"}, {}]}'
    ]
    yards = [
        '{"data": [{"apmc_id": 10, "apmc_name": "MAPUSA"}, null, {"apmc_name": ""}, {"apmc_name": " "}]}'
    ]
    for _ in range(10):
        for day in ("2025-10-01", "2025-10-02", "2025-10-3", "2025-02-30"):
            yield "trade_day", f"https://t.example/?fromDate={day}", random.choice(
                unusable_bodies + trades * 3
            )
        yield "yard_states", "https://t.example/states", random.choice(
            unusable_bodies[1:] + states * 5
        )
        for query in ("state_id=1", "state%5fid=2", "state_id=3", "id=1"):
            yield "yard_list", f"https://t.example/yards?{query}", random.choice(
                unusable_bodies + yards * 6
            )
        for location_query in (
            "state=Goa&district=North+Goa",
            "state=Goa&district=north%20goa",
            "state=%26&district=+",
        ):
            body = random.choice(["%PDF-1.4 é", "%PDF-1.7", " %PDF-", "<html>"])
            yield "bulletin", f"https://b.example/?{location_query}&date=2025-10-0{random.randrange(3)}", body
        yield "bulletin", "https://b.example/?state=&state=Goa&district=x&date=2025-10-01", "%PDF-"


def _make_web_responses(random):
    factories = (
        _make_price_pages,
        _make_list_pages,
        _make_station_pages,
        _make_api_responses,
    )
    return [
        {
            "response_id": response_id,
            "collector_id": random.randrange(2),
            "page_kind": page_kind,
            "url": url,
            "fetched_at": _random_timestamp(random),
            "http_status": random.choice([200] * 12 + [500, None]),
            "body": random.choice([body] * 20 + [None]),
        }
        for response_id, (page_kind, url, body) in enumerate(
            page for factory in factories for page in factory(random)
        )
    ]


def _make_bulletin_grids(random):
    headers = [
        "Date",
        "DATE of issue",
        "Dt.",
        "Rainfall\n(mm)",
        "RF",
        "T.Max",
        "Temp max (° C)",
        "Min. temp",
        "RH-I",
        "RH II (%)",
        "Wind (kmph)",
        "Direction of wind",
        "Clouds",
        "Remarks",
        "Soil_moisture",
        "मंडी",
        "",
        None,
    ]
    values = [
        "1-7-2025",
        "07 Aug 2025",
        "10-12",
        "-3.5 °  C",
        "Nil",
        " a\n b ",
        "",
        NBSP,
        None,
    ]
    grids = []
    for doc_id in range(40):
        for page_no, table_no in random.sample(
            [(1, 1), (1, 2), (1, 3), (2, 1)], random.randrange(1, 4)
        ):
            rows = [
                random.choices(values, k=random.choice([0, 1, 5, 9, 14]))
                for _ in range(4)
            ]
            cells = [random.choices(headers, k=random.choice([3, 6, 12])), None, *rows]
            cells = random.choice(
                [cells] * 4 + [[], [[" ", None]], [None, *cells], [[""] * 6, *cells]]
            )
            grids.append(
                {
                    "doc_id": doc_id,
                    "page_no": page_no,
                    "table_no": table_no,
                    "cells": cells,
                }
            )
    return grids


def _make_weather_responses(random):
    responses = []
    for request_id in range(120):
        start = int(parse_utc("2025-03-27").timestamp()) + random.choice(
            [-19800, 0, 82800]
        )
        daily_values = [
            random.choices([1.5, 2.5, NAN, None], k=random.choice([3, 60]))
            for _ in range(15)
        ]
        responses.append(
            {
                "request_id": request_id,
                "fetched_at": _random_timestamp(random),
                "location_key": random.choice(
                    [*"abcdefghijkl", "A", "", "a/b=मंडी", "x" * 400]
                ),
                "fetch_mode": random.choice(["archive", "forecast", "other"]),
                "time_zone": random.choice(
                    ["Asia/Kolkata", "UTC", "Europe/Berlin", "Asia/Beirut", "Mars/Base"]
                ),
                "start_date": random.choice(
                    [date(2025, 3, 29), date(1, 1, 1), date(2025, 4, 3)]
                ),
                "end_date": random.choice(
                    [date(2025, 3, 31), date(9999, 12, 31), date(2025, 4, 2)]
                ),
                "time_start": random.choice([start] * 15 + [None]),
                "time_end": start
                + random.choice([8 * 86400, 8 * 86400 + 1, 200_000, 0]),
                "interval_s": random.choice(
                    [86400, 86400, 86400, 10800, 200_000, 0, -1, None]
                ),
                "daily_values": random.choice(
                    [daily_values] * 6 + [[None, *daily_values], [], None]
                ),
            }
        )
    return responses


def _make_fetch_ledger():
    entries = [
        f" https://p.example/s?DateFrom=01-Oct-2025{NBSP}",
        "https://p.example/s?DateTo=03-Oct-2025&Tx_Commodity=5&DateFrom=03-Oct-2025 ",
        "https://p.example/s?DateTo=05-Oct-2025&Tx_Commodity=5&DateFrom=04-Oct-2025",
        "https://p.example/s?DateTo=6-Oct-2025&Tx_Commodity=5&DateFrom=6-Oct-2025",
        "https://p.example/s?Tx_Commodity=a%26b+c%2Bd&DateTo=07-Oct-2025&DateFrom=07%2DOct-2025",
        "",
    ]
    return [{"collector_id": 0, "entry_text": entry} for entry in entries * 2]
