"""Naive pure-Python reference implementations for logic that cannot be expressed in SQL."""

import io
import math
import re
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from fnmatch import fnmatchcase
from itertools import zip_longest
from typing import NamedTuple
from xml.dom import minidom

import pyarrow.parquet as pq

from deskflow.schema import ASSET_CLASSES, INSTRUMENT, REQUIRED_FIELDS, SIDES

# Exclude the four separator control characters that Python treats as whitespace but Unicode does not.
_WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def strip(text: str | None) -> str | None:
    return text and text.strip(_WHITESPACE)


def number(text: str | None) -> float | None:
    stripped = strip(text) or ""
    try:
        value = float(stripped)
    except ValueError:
        return None
    if math.isinf(value):
        return value if stripped.lstrip("+-").isalpha() else None
    return value if set(stripped) <= set("0123456789+-.eE") else None


def parse_exact_bigint(text: str | None) -> int | None:
    if number(text) is None:
        return None
    value = Decimal(strip(text))
    return int(value) if abs(value) < 2**63 and value == int(value) else None


def day(text: str | None) -> date | None:
    match = re.fullmatch(
        r"(\d{4})-(\d\d?)-(\d\d?)(?: 00:00:00)?", strip(text) or "", re.ASCII
    )
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


class ParsedFile(NamedTuple):
    """Parse result holding either an error reason or the file's header and rows."""

    problem: str | None
    header: list[str] | None = None
    lines: Sequence[dict] = ()


def _build_parsed_file(header: list[str], rows: Iterable[list[str]]) -> ParsedFile:
    cells = (
        list(zip_longest(header, row[: len(header)], fillvalue="")) for row in rows
    )
    return ParsedFile(None, header, [dict(reversed(pairs)) for pairs in cells])


def parse_csv(content: str) -> ParsedFile:
    """Parse CSV text with a character-by-character state machine."""
    text = content.removeprefix("\N{BYTE ORDER MARK}")
    records = []
    fields = [""]
    record_start = 0
    state = "start"
    for offset, char in enumerate([*text, None]):
        if state == "quoted":
            if char is None:
                return ParsedFile("open_quote")
            state = "closed" if char == '"' else state
            fields[-1] += char * (char != '"')
        elif char == '"' and state != "plain":
            fields[-1] += char * (state == "closed")
            state = "quoted"
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char in ("\n", None):
            if not re.fullmatch(r"[ \t]*(\r?\n)?", text[record_start : offset + 1]):
                records.append(fields)
            fields = [""]
            record_start = offset + 1
            state = "start"
        elif text[offset : offset + 2] != "\r\n":
            fields[-1] += char
            state = "plain"
    if not records:
        return ParsedFile("no_header")
    if max(map(len, records)) > len(records[0]):
        return ParsedFile("long_line")
    return _build_parsed_file(records[0], records[1:])


def parse_workbook(content: bytes, sheet_name: str | None = None) -> ParsedFile:
    """Parse the named sheet, or the first by default. Assumes standard XLSX part names."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return ParsedFile("not_a_workbook")
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        if f"xl/{part}" not in archive.namelist():
            return []
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(node, tag: str) -> str:
        return "".join(
            t.data for item in node.getElementsByTagName(tag) for t in item.childNodes
        )

    def get_attribute_map(part: str, tag: str, key: str, value: str) -> dict[str, str]:
        return {
            node.getAttribute(key): node.getAttribute(value)
            for node in find_elements(part, tag)
        }

    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    format_codes = {"14": "yy", "22": "yy"} | get_attribute_map(
        "styles.xml", "numFmt", "numFmtId", "formatCode"
    )
    styles = [
        xf
        for xfs in find_elements("styles.xml", "cellXfs")
        for xf in xfs.getElementsByTagName("xf")
    ]

    def get_cell_text(cell) -> str:
        cell_type = cell.getAttribute("t")
        value = get_text(cell, "v")
        if cell_type == "s":
            return shared_strings[int(value)]
        if not value or cell_type == "str":
            return value or get_text(cell, "t")
        format_id = styles[int(cell.getAttribute("s") or 0)].getAttribute("numFmtId")
        if "yy" in format_codes.get(format_id, ""):
            return str(datetime(1899, 12, 30) + timedelta(float(value)))
        return f"{Decimal(repr(float(value))).normalize():f}"

    sheet_rel_ids = get_attribute_map("workbook.xml", "sheet", "name", "r:id")
    rel_id = sheet_rel_ids.get(sheet_name or next(iter(sheet_rel_ids)))
    if not rel_id:
        return ParsedFile("missing_sheet")
    sheet_path = get_attribute_map(
        "_rels/workbook.xml.rels", "Relationship", "Id", "Target"
    )[rel_id]
    cells = {
        c.getAttribute("r"): get_cell_text(c)
        for c in find_elements(sheet_path.removeprefix("/xl/"), "c")
    }
    row_count = max(
        (int(address[1:]) for address, text in cells.items() if text), default=1
    )
    rows = [
        [cells.get(f"{chr(65 + x)}{y + 1}", "") for x in range(26)]
        for y in range(row_count)
    ]
    return _build_parsed_file(rows[0], rows[1:])


def csv_files(data_dir: str, pattern: str = "*") -> dict[str, ParsedFile]:
    """Return the parsed CSV files matching the glob ``pattern``, sorted by file name."""
    contents = {
        row["file_name"]: row["content"] for row in table(data_dir, "csv_files")
    }
    return {
        n: parse_csv(contents[n]) for n in sorted(contents) if fnmatchcase(n, pattern)
    }


def read_workbooks(
    data_dir: str, sheet_name: str | None = None
) -> dict[str, ParsedFile]:
    """Return the parsed .xlsx files, sorted by file name."""
    contents = {
        row["file_name"]: row["content"] for row in table(data_dir, "workbook_files")
    }
    return {
        n: parse_workbook(contents[n], sheet_name)
        for n in sorted(contents)
        if n.endswith(".xlsx")
    }


def bronze_rows(
    files: Mapping[str, ParsedFile], columns: Sequence[str]
) -> Iterator[tuple]:
    for name, file in files.items():
        for line_no, line in enumerate(file.lines, 1):
            yield name, line_no, *map(line.get, columns)


def get_line_issues(
    line: Mapping[str, str | None], missing_columns: Sequence[str] = ()
) -> Iterator[str]:
    """Yield an issue tag for each row-level validation rule that the line fails."""
    for field in REQUIRED_FIELDS:
        if field in missing_columns:
            yield f"missing_column_{field}"
        elif strip(line.get(field)) == "":
            yield f"missing_{field}"
    if "side" not in missing_columns and strip(line.get("side")) not in ("", *SIDES):
        yield "invalid_side"
    for field in ("quantity", "price"):
        if (
            field not in missing_columns
            and strip(line.get(field)) != ""
            and number(line.get(field)) is None
        ):
            yield f"non_numeric_{field}"
    quantity = number(line.get("quantity"))
    trade_date = day(line.get("trade_date"))
    settlement_date = day(line.get("settlement_date"))
    if quantity is not None and quantity <= 0:
        yield "non_positive_quantity"
    if trade_date and settlement_date and settlement_date < trade_date:
        yield "settlement_before_trade_date"
    if (
        quantity is not None
        and quantity > 0
        and parse_exact_bigint(line["quantity"]) is None
    ):
        yield "non_integral_quantity"


def get_batch_issues(
    lines: Sequence[dict], header: Sequence[str] = REQUIRED_FIELDS
) -> list[list[str]]:
    """Return the issue tags for each line in a batch, including duplicate checks."""
    missing_columns = [field for field in REQUIRED_FIELDS if field not in header]
    seen_by_id, result = {}, []
    for line in lines:
        same_id_lines = seen_by_id.setdefault(line.get("trade_id"), [])
        issues = ["exact_duplicate"] * (line in same_id_lines)
        issues += ["duplicate_trade_id"] * bool(same_id_lines and "trade_id" in header)
        result.append([*issues, *get_line_issues(line, missing_columns)])
        same_id_lines.append(line)
    return result


def valid(lines: Sequence[dict], header: Sequence[str] = REQUIRED_FIELDS) -> list[dict]:
    """Return the valid lines in a batch, with whitespace trimmed and notional added."""
    valid_lines = (
        line
        for line, issues in zip(lines, get_batch_issues(lines, header))
        if not issues
    )
    return [
        {name: strip(text) for name, text in line.items()}
        | {"notional": number(line["quantity"]) * number(line["price"])}
        for line in valid_lines
    ]


def has_warning(trade: Mapping) -> bool:
    is_incomplete = "" in (trade.get("broker"), trade.get("settlement_date"))
    return is_incomplete or trade.get("asset_class") not in ASSET_CLASSES


def group_by_keys(
    rows: Iterable[Mapping], keys: Sequence[str] = INSTRUMENT
) -> dict[tuple, list]:
    """Group rows by ``keys``, dropping rows with a null in any key column."""
    groups = {}
    for row in rows:
        if None not in (key := tuple(map(row.get, keys))):
            groups.setdefault(key, []).append(row)
    return groups


def side_totals(trades: Sequence[Mapping]) -> list[float]:
    """Return the total buy notional and total sell notional."""
    return [
        math.fsum(t["notional"] for t in trades if t["side"] == side) for side in SIDES
    ]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())
