"""Upload ingest against a plain-Python reading of the same files with the csv module."""

from __future__ import annotations

import csv
import re

import pyarrow.parquet as pq

from yearwise.config import PUBLISHED_HEADER

NAMES = [n for n, _ in PUBLISHED_HEADER]
COLUMNS = [c for _, c in PUBLISHED_HEADER]


def _name(cell: str) -> str:
    name = cell.replace("\ufeff", "").replace("\r", "").strip().strip('"').strip()
    return "Сider" if name == "Cider" else name


def _cell(cell: str):
    text = cell.strip()
    return None if text in ("", "n/a", "N/A") else text


def _decimal(text, decimal_comma=True):
    if text is None:
        return None
    if decimal_comma and re.fullmatch(r"[+-]?\d+,\d+", text):
        text = text.replace(",", ".")
    return float(text) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", text) else None


def _integer(text):
    return int(text) if text is not None and re.fullmatch(r"[+-]?\d+", text) else None


def brute_force(path: str, decimal_comma: bool = True, check_keys: bool = True):
    table = pq.read_table(path).to_pylist()
    files = {}
    for r in table:
        files.setdefault(r["upload_id"], []).append((r["line_no"], r["line"]))
    rows, quarantine = {}, {}
    for uid, lines in files.items():
        lines.sort()
        header = [_name(c) for c in next(csv.reader([lines[0][1].lstrip("\ufeff").rstrip("\r")]))]
        if any(n not in header for n in NAMES):
            continue
        pos = {c: header.index(n) for n, c in PUBLISHED_HEADER}
        for no, raw in lines[1:]:
            text = raw.lstrip("\ufeff").rstrip("\r")
            if text.strip() == "" or text.startswith("#"):
                continue
            fields = next(csv.reader([text]))
            if [_name(f) for f in fields] == header:
                continue
            if len(fields) != len(NAMES):
                quarantine[(uid, no)] = "field_count"
                continue
            cells = {c: _cell(fields[pos[c]]) for c in COLUMNS}
            unit, year = _integer(cells["unit_id"]), _integer(cells["year"])
            if check_keys and (unit is None or year is None):
                quarantine[(uid, no)] = "bad_unit" if unit is None else "bad_year"
                continue
            out = {"unit_id": unit, "year": year, "region": cells["region"]}
            for c in COLUMNS[3:]:
                out[c] = _decimal(cells[c], decimal_comma)
            rows[(uid, no)] = out
    return rows, quarantine


def _try(cast, text):
    try:
        return cast(text)
    except (TypeError, ValueError):
        return None


def test_region_matching_equals_a_plain_python_pass(spark, sf001):
    import unicodedata

    from yearwise.plans.territory import territory_name_match

    def form(name):
        text = unicodedata.normalize("NFKC", name).translate(
            str.maketrans("аеосрхСОКТ", "aeocpxCOKT")).replace(",", "")
        return " ".join(text.split()).casefold()

    territories = pq.read_table(f"{sf001}/territories.parquet").to_pylist()
    by_form = {form(t["name"]): t for t in territories}
    panel = pq.read_table(f"{sf001}/annual_panel.parquet").column("region").to_pylist()
    counts = {}
    for region in panel:
        if region is not None:
            counts[region] = counts.get(region, 0) + 1
    got = {r["region_raw"]: r for r in territory_name_match(spark, sf001).collect()}
    assert set(got) == set(counts)
    for raw, n in counts.items():
        t = by_form.get(form(raw))
        assert got[raw]["n_rows"] == n
        assert got[raw]["territory_id"] == (t["territory_id"] if t else None)
        assert got[raw]["exact"] == (t is not None and raw == t["name"])
