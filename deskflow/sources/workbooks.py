"""Parse one sheet from each .xlsx workbook into records of string cell values.

A workbook is a zip archive of XML parts and is not splittable, so each is parsed in a single task.
The format limits a sheet to 1,048,576 rows, which the task emits in chunks as it reads them.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import suppress
from datetime import datetime, timedelta
from itertools import count, islice
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), 45, 46, 47, *range(50, 59)}
_FORMAT_LITERALS = r'"[^"]*"|\[[^\]]*\]|[\\_*].'
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    RuntimeError,
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "segment": pa.int64(),
        "is_whole": pa.bool_(),
        "problem": pa.string(),
        "records": pa.list_(pa.list_(pa.string())),
    }
)


class _MissingSheetError(Exception):
    """Raised when a valid workbook does not contain the requested sheet."""


def _parse_string_item(item: Element) -> str:
    """Return the text of a plain or rich-text string, excluding phonetic annotations."""
    text_nodes = item.findall("{*}t") or item.findall("{*}r/{*}t")
    return "".join(node.text or "" for node in text_nodes)


def _column_index(cell_ref: str) -> int:
    index = 0
    for letter in cell_ref.rstrip("0123456789"):
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


class _Workbook:
    """Workbook reader that resolves cell values using shared strings, styles and the date system."""

    def __init__(self, content: bytes):
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        if self.archive.testzip():
            raise zipfile.BadZipFile("a part fails its checksum")
        workbook_part = self._related("")["officeDocument"]
        root = self._parse(workbook_part)
        self.parts = self._related(workbook_part)
        self.sheets = {
            sheet.get("name"): self.parts[rel_id]
            for sheet in root.iterfind("{*}sheets/{*}sheet")
            for key, rel_id in sheet.items()
            if key.endswith("}id")
        }
        self.from_1904 = any(child.get("date1904") in ("1", "true") for child in root)
        shared_strings = self._parse(self.parts.get("sharedStrings"))
        self.strings = [
            _parse_string_item(item) for item in shared_strings.iterfind("{*}si")
        ]
        self.date_styles = self._date_styles()

    def _parse(self, part: str | None) -> Element:
        return (
            ElementTree.fromstring(self.archive.read(part))
            if part
            else Element("absent")
        )

    def _related(self, part: str) -> dict[str, str]:
        """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        targets = {}
        for rel in self._parse(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            targets[rel.attrib["Id"]] = targets[
                posixpath.basename(rel.attrib["Type"])
            ] = target
        return targets

    def _date_styles(self) -> set[str]:
        styles = self._parse(self.parts.get("styles"))
        is_date = {str(format_id): True for format_id in _DATE_FORMAT_IDS}
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            format_code = re.sub(
                _FORMAT_LITERALS, "", custom_format.get("formatCode", "")
            )
            is_date[custom_format.get("numFmtId")] = bool(
                re.search("(?i)[dmyhs]", format_code)
            )
        cell_formats = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        return {
            str(index)
            for index, style in cell_formats
            if is_date.get(style.get("numFmtId"))
        }

    def _number_text(self, number: float, style_id: str) -> str:
        if style_id in self.date_styles:
            # Excel's 1900 date system incorrectly treats 1900 as a leap year.
            epoch = datetime(1904, 1, 1) if self.from_1904 else datetime(1899, 12, 30)
            days = number + (number < 60 and not self.from_1904)
            with suppress(OverflowError):
                return str(epoch + timedelta(seconds=round(days * 86_400)))
        return np.format_float_positional(number + 0.0, trim="-")

    def _cell_text(self, cell: Element) -> str:
        namespace = cell.tag[:-1]
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(_parse_string_item, cell.findall(f"{namespace}is")))
        value = cell.findtext(f"{namespace}v", "")
        if value and cell_type == "s":
            return self.strings[int(value)]
        if value and cell_type == "n":
            return self._number_text(float(value), cell.get("s", "0"))
        if value and cell_type == "d":
            return str(datetime.fromisoformat(value).replace(tzinfo=None))
        return str(value == "1") if value and cell_type == "b" else value

    def rows(self, sheet: str | int) -> Iterator[list[str]]:
        """Yield all rows up to the last non-empty one; an empty sheet yields an empty header row."""
        sheet_parts = (
            self.sheets
            if isinstance(sheet, str)
            else dict(enumerate(self.sheets.values()))
        )
        if sheet not in sheet_parts:
            raise _MissingSheetError
        row_number = last_emitted_row = 0
        for _, row in ElementTree.iterparse(self.archive.open(sheet_parts[sheet])):
            if not row.tag.endswith("}row"):
                continue
            row_number = int(row.get("r", row_number + 1))
            cells = []
            for cell in row.findall(f"{row.tag[:-3]}c"):
                cells += [""] * (_column_index(cell.get("r", "")) - len(cells))
                cells.append(self._cell_text(cell))
            row.clear()
            if any(cells):
                yield from [[]] * (row_number - last_emitted_row - 1)
                yield cells
                last_emitted_row = row_number
        if not last_emitted_row:
            yield []


def _segments(
    content: bytes | None, read_error: str | None, sheet: str | int, chunk_rows: int
) -> Iterator[dict]:
    segment, error = 0, read_error
    try:
        if content is not None:
            rows = _Workbook(content).rows(sheet)
            for segment in count():
                records = list(islice(rows, chunk_rows))
                is_last = len(records) < chunk_rows
                yield {
                    "segment": segment,
                    "is_whole": is_last and not segment,
                    "records": records,
                }
                if is_last:
                    return
    except _MissingSheetError:
        error = "missing_sheet"
    except (*_CORRUPT_WORKBOOK_ERRORS, LookupError, ValueError, OSError):
        error = "not_a_workbook"
    yield {"segment": segment, "is_whole": not segment, "problem": error, "records": []}


def parse_workbooks(
    files_df: DataFrame, sheet: str | int, chunk_rows: int
) -> DataFrame:
    """Parse one sheet, selected by name or tab index, from each workbook in the ``content`` column."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source_file, content, read_error in zip(*batch.columns):
                for segment in _segments(
                    content.as_py(), read_error.as_py(), sheet, chunk_rows
                ):
                    row = {"source_file": source_file.as_py(), **segment}
                    yield pa.RecordBatch.from_pylist([row], _SEGMENT_SCHEMA)

    segments_df = files_df.select("source_file", "content", "failure").mapInArrow(
        parse_batches, from_arrow_schema(_SEGMENT_SCHEMA)
    )
    # Cells beyond the last header column are annotations and do not make the file malformed.
    return segments_df.withColumn("widest", lit(0))
