"""Builders for small test inputs. All names, trades and figures are synthetic."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskflow import schema

TRADE = {
    "trade_id": "T1",
    "trade_date": "2026-01-05",
    "settlement_date": "2026-01-07",
    "trader": "Ines Valk",
    "counterparty": "Norland Bank",
    "asset_class": "Equity",
    "symbol": "QRX",
    "side": "Buy",
    "quantity": "100",
    "price": "2.5",
    "currency": "USD",
    "broker": "Tern Broking",
    "status": "Confirmed",
}
TYPED_TRADE = TRADE | {
    "trade_date": date(2026, 1, 5),
    "settlement_date": date(2026, 1, 7),
    "quantity": 100,
    "price": Decimal("2.5"),
}


def at(seconds: float = 0, days: int = 0) -> datetime:
    """Return a timestamp offset from 09:00 UTC on the default trade date."""
    return datetime(2026, 1, 5, 9, tzinfo=timezone.utc) + timedelta(days, seconds)


def trades(*changes: Mapping) -> list[dict]:
    """Build one raw trade per set of overrides in ``changes``, with sequential default trade IDs."""
    return [
        TRADE | {"trade_id": f"T{n}"} | overrides
        for n, overrides in enumerate(changes, 1)
    ]


def arrow_table(rows: Sequence[Mapping], schema_ddl: str) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema, filling missing fields with null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema_ddl)))


def _create_dataframe(
    spark: SparkSession, rows: Sequence[Mapping], schema_ddl: str
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema_ddl))


def lines(spark: SparkSession, *changes: Mapping) -> DataFrame:
    """Build raw trade lines, all from the same source file by default."""
    defaults = {"source_file": "a.csv", "received_at": at(), "notes": None}
    rows = [
        defaults | {"line_no": n} | trade for n, trade in enumerate(trades(*changes), 1)
    ]
    return _create_dataframe(spark, rows, schema.RAW_TRADES)


def _cast_price_to_decimal(row: dict) -> dict:
    return row | {"price": None if row["price"] is None else Decimal(str(row["price"]))}


def bookings(spark: SparkSession, *changes: Mapping) -> DataFrame:
    """Build bookings with IDs starting at 1 and booking times one second apart."""
    rows = [
        _cast_price_to_decimal(
            TYPED_TRADE
            | {"booking_id": n, "booked_at": at(n), "trade_id": f"T{n}"}
            | overrides
        )
        for n, overrides in enumerate(changes, 1)
    ]
    return _create_dataframe(spark, rows, schema.BOOKED_TRADES)


def corrections(spark: SparkSession, *changes: Mapping) -> DataFrame:
    """Build corrections that by default amend booking 1 at ``correction_id`` minutes after 09:00."""

    def build_correction(overrides: Mapping) -> dict:
        changed_at = at(60 * overrides["correction_id"])
        fields = (
            dict.fromkeys(TRADE)
            if overrides.get("change_kind") == "cancel"
            else TYPED_TRADE
        )
        defaults = {"booking_id": 1, "change_kind": "amend", "changed_at": changed_at}
        return _cast_price_to_decimal(
            fields | defaults | {"received_at": changed_at} | overrides
        )

    rows = [
        build_correction({"correction_id": n} | overrides)
        for n, overrides in enumerate(changes, 1)
    ]
    return _create_dataframe(spark, rows, schema.TRADE_CORRECTIONS)


def history(spark: SparkSession, *changes: Mapping) -> DataFrame:
    """Build run history records, by default successful runs of one file, one minute apart."""
    defaults = {
        "source_file": "/landing/trades_a.csv",
        "dry_run": False,
        "status": "success",
    }
    rows = [
        defaults
        | {"entry_id": n, "triggered_at": at(60 * n), "completed_at": at(60 * n + 5)}
        | overrides
        for n, overrides in enumerate(changes, 1)
    ]
    return _create_dataframe(spark, rows, schema.RUN_HISTORY)


def build_trade_rows(
    *changes: Mapping, header: Sequence[str] = schema.TRADE_FIELDS
) -> list[list]:
    """Build a header row and one trade row per set of overrides, leaving unknown columns empty."""
    return [
        list(header),
        *([row.get(name, "") for name in header] for row in trades(*changes)),
    ]


def csv_text(*changes: Mapping, header: Sequence[str] = schema.TRADE_FIELDS) -> str:
    """Build the contents of a trades CSV file. Values are written as is, without quoting."""
    return "".join(
        ",".join(row) + "\n" for row in build_trade_rows(*changes, header=header)
    )


def write_files(directory: Path, contents: Mapping[str, str | bytes]) -> str:
    """Write files to ``directory`` and return its path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_RELATIONSHIPS_NAMESPACE = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"


def workbook(sheets: Mapping[str, Sequence[Sequence]], inline: bool = False) -> bytes:
    """Build an .xlsx file whose sheet parts are numbered in reverse tab order.

    Each cell is a string, a number, a date, ``None`` to omit the cell, or raw XML as bytes.
    """
    shared_strings = []

    def render_cell(value, cell_ref: str) -> str:
        if value is None or isinstance(value, bytes):
            return (value or b"").decode()
        if isinstance(value, date):
            return f'<c r="{cell_ref}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
        if not isinstance(value, str):
            return f'<c r="{cell_ref}" s="2"><v>{value!r}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if inline:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(values: Sequence, row_number: int) -> str:
        cells = (
            render_cell(value, f"{chr(65 + index)}{row_number}")
            for index, value in enumerate(values)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>' if values else ""

    def render_part(root: str, body: str) -> str:
        return f'<{root} xmlns="{_OOXML_BASE_URI}/spreadsheetml/2006/main" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">{body}</{root}>'

    def render_relationships(*targets: tuple[str, str]) -> str:
        items = "".join(
            f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">{items}</Relationships>'

    sheet_paths = [f"worksheets/sheet{len(sheets) - n}.xml" for n in range(len(sheets))]
    parts = {}
    for path, rows in zip(sheet_paths, sheets.values()):
        body = "".join(
            render_row(values, row_number) for row_number, values in enumerate(rows, 1)
        )
        parts[f"xl/{path}"] = render_part("worksheet", f"<sheetData>{body}</sheetData>")
    sheets_xml = "".join(
        f'<sheet name="{title}" r:id="r{n}"/>' for n, title in enumerate(sheets)
    )
    parts |= {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": render_part("workbook", f"<sheets>{sheets_xml}</sheets>"),
        "xl/_rels/workbook.xml.rels": render_relationships(
            *(("worksheet", path) for path in sheet_paths),
            ("styles", "styles.xml"),
            ("sharedStrings", "/xl/sharedStrings.xml"),
        ),
        "xl/sharedStrings.xml": render_part("sst", "".join(shared_strings)),
        "xl/styles.xml": render_part(
            "styleSheet",
            '<numFmts><numFmt numFmtId="164" formatCode="0.00&quot; days&quot;"/></numFmts>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs>',
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, xml in parts.items():
            archive.writestr(path, xml)
    return buffer.getvalue()
