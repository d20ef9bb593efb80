"""Sequential reference implementations of the jobs that process bulletin grids."""

from collections import defaultdict
from string import ascii_lowercase, digits

from mandicast.operators.bulletins import BULLETIN_MEASURES, HEADER_ABBREVIATIONS
from tests.brute_force import rules
from tests.brute_force.rules import pick
from tests.support import table_rows

# A header maps to the column name of the first rule whose keywords all match; ^ anchors to the start of the header.
HEADER_KEYWORD_RULES = [
    ("rainfall", "rain"),
    ("tmax", "tmax"),
    ("tmax", "max temp"),
    ("tmin", "tmin"),
    ("tmin", "min temp"),
    ("forecast_date", "^date"),
    ("wind_speed", "wind speed"),
    ("wind_direction", "wind dir"),
    ("wind_direction", "wind degree"),
    ("cloud_cover", "cloud"),
    *(("warnings", keyword) for keyword in ("warn", "remark", "note")),
]


def select_table_per_document(folder):
    grids_by_doc = defaultdict(list)
    for grid in table_rows(folder, "bulletin_grids"):
        rows = (
            [" ".join((cell or "").split()).replace("° C", "°C") for cell in row or []]
            for row in grid["cells"]
        )
        header, *body = [row for row in rows if any(row)] or [[]]
        header_text = "".join(f"\n{cell.lower()}" for cell in header)
        is_weather = (
            "\ndate" in header_text
            and "rain" in header_text
            and any(w in header_text for w in ("tmax", "tmin", "temp"))
        )
        if grid["page_no"] == 1:
            grids_by_doc[grid["doc_id"]].append(
                dict(grid, is_weather=is_weather, header_cells=header, body=body)
            )
    return [
        min(grids, key=lambda g: (not g["is_weather"], g["table_no"]))
        for grids in grids_by_doc.values()
    ]


def column(header):
    allowed_chars = ascii_lowercase + digits + "%°()-"
    normalized = " ".join(
        "".join(
            char if char in allowed_chars else " " for char in header.lower()
        ).split()
    )
    matches = [
        name for name, aliases in HEADER_ABBREVIATIONS.items() if normalized in aliases
    ]
    matches += [
        name
        for name, keywords in HEADER_KEYWORD_RULES
        if all(word in f"^{normalized}" for word in keywords.split())
    ]
    return {
        "header_text": header,
        "column_name": (*matches, normalized or "col")[0],
        "is_standard": bool(matches),
    }


def select_bulletin_tables(folder):
    return [
        dict(
            pick(table, "doc_id table_no is_weather header_cells"),
            data_rows=len(table["body"]),
        )
        for table in select_table_per_document(folder)
    ]


def map_bulletin_headers(folder):
    return [
        dict(column(header), doc_id=table["doc_id"], column_no=column_no)
        for table in select_table_per_document(folder)
        for column_no, header in enumerate(table["header_cells"], 1)
    ]


def extract_bulletin_weather(folder):
    rows = []
    for table in select_table_per_document(folder):
        columns = [column(header) for header in table["header_cells"]]
        for row_no, cells in enumerate(table["body"], 1):
            fields = [
                (c["column_name"], c["is_standard"], v)
                for c, v in zip(columns, cells + [""] * len(columns))
            ]
            standard_fields = {
                name: cell for name, is_standard, cell in fields[::-1] if is_standard
            }
            raw_date = standard_fields.get("forecast_date")
            row = {
                name: rules.bulletin_number(standard_fields.get(name))
                for name in BULLETIN_MEASURES
            }
            row["forecast_date"] = rules.parse_date(
                raw_date, "%d-%m-%Y"
            ) or rules.price_date(raw_date)
            row["warnings"] = standard_fields.get("warnings") or None
            extras = [
                f"{name}={cell}"
                for name, is_standard, cell in fields
                if cell and not is_standard
            ]
            if extras or any(value is not None for value in row.values()):
                rows.append(
                    dict(row, doc_id=table["doc_id"], row_no=row_no, extras=extras)
                )
    return rows


def grids_to_records(folder):
    rows = []
    for grid in table_rows(folder, "bulletin_grids"):
        header, *body = [row or [] for row in grid["cells"]] or [[]]
        for row_no, cells in enumerate(body if len(header) >= 6 else [], 1):
            record = {}
            for name, cell in zip(header, cells + [None] * len(header)):
                record.setdefault(name or "", cell)
            fields = {
                "field_names": list(record),
                "field_values": list(record.values()),
            }
            rows.append(
                dict(pick(grid, "doc_id page_no table_no"), row_no=row_no, **fields)
            )
    return rows
