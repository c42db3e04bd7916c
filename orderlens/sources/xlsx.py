"""Parse the cells of a single XLSX worksheet, for which Spark has no built-in data source.

This module is serialized with tasks and runs on executors, so it imports nothing else from the package.
"""

import io
import lzma
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from datetime import date, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

# Exceptions raised when decompressing or parsing a corrupt or invalid workbook.
_BAD_ARCHIVE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
)
_BAD_CONTENT = (ElementTree.ParseError, LookupError, ValueError)
# XLSX escape sequence for a control character, or for an underscore that would otherwise start an escape.
_ESCAPE = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")
# Epochs of Excel's 1900 and 1904 date systems.
_DAY_ZERO_1900 = date(1899, 12, 30)
_DAY_ZERO_1904 = date(1904, 1, 1)
_MAX_ROW_NUMBER = 2**31 - 1
_RECORDS_PER_BATCH = 10_000


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _iter_elements(archive: zipfile.ZipFile, part: str, name: str) -> Iterator[Element]:
    """Yield the XML elements with the given local name, clearing each after use to free memory."""
    tag_suffix = "}" + name
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(tag_suffix):
                yield element
                element.clear()


def _read_relationships(
    archive: zipfile.ZipFile, part: str, kind: str
) -> dict[str, str]:
    """Return the target paths of a part's relationships of type ``kind``, keyed by relationship ID."""
    folder, name = posixpath.split(part)
    return {
        rel.attrib["Id"]: posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        for rel in _iter_elements(
            archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
        )
        if rel.attrib["Type"].endswith(f"/{kind}")
    }


def _extract_text(item: Element) -> str:
    """Return the unescaped text of a string item, concatenating rich text runs and ignoring phonetic hints."""
    namespace = item.tag[: item.tag.index("}") + 1]
    text = "".join(
        run.findtext(namespace + "t", "")
        for run in (item, *item.findall(namespace + "r"))
    )
    return _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)


def _serial_to_date(serial: str, epoch: date) -> str | None:
    """Convert an Excel serial date to an ISO date string, or None if invalid or outside the years 1 to 9999."""
    try:
        return (epoch + timedelta(math.floor(float(serial)))).isoformat()
    except (OverflowError, ValueError):
        return None


def _cells(
    row: Element, strings: Sequence[str], date_column: int | None, epoch: date
) -> dict[int, str]:
    """Return a row's cell values as strings, keyed by column number, skipping empty and error cells."""
    namespace = row.tag.removesuffix("row")
    cells, column = {}, 0
    for cell in row:
        column = _column_number(cell.get("r", "").rstrip("0123456789")) or column + 1
        kind = cell.get("t", "n")
        value = cell.findtext(namespace + "v")
        if kind == "inlineStr":
            value = "".join(map(_extract_text, cell.findall(namespace + "is")))
        elif value and kind == "s":
            value = strings[int(value)]
        elif value and kind == "n" and column == date_column:
            value = _serial_to_date(value, epoch)
        if value and kind != "e":
            cells[column] = value
    return cells


def _parse_sheet(
    content: bytes, tab: int, fields: Sequence[str]
) -> tuple[list[str], list[dict]]:
    """Return the fields missing from the header (row 1) and a record for each data row with any field populated."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        (book,) = _read_relationships(archive, "", "officeDocument").values()
        uses_1904 = any(
            item.get("date1904") in ("1", "true")
            for item in _iter_elements(archive, book, "workbookPr")
        )
        sheet_parts = _read_relationships(archive, book, "worksheet")
        rel_ids = [
            value
            for item in _iter_elements(archive, book, "sheet")
            for key, value in item.items()
            if key.endswith("}id")
        ]
        sheet_part = [
            sheet_parts[rel_id] for rel_id in rel_ids if rel_id in sheet_parts
        ][tab]
        string_parts = _read_relationships(archive, book, "sharedStrings").values()
        strings = [
            _extract_text(item)
            for part in string_parts
            for item in _iter_elements(archive, part, "si")
        ]

        columns, records, row_number = {}, [], 0
        for row in _iter_elements(archive, sheet_part, "row"):
            prev_row_number, row_number = row_number, int(row.get("r", row_number + 1))
            if not prev_row_number < row_number <= _MAX_ROW_NUMBER:
                raise ValueError(f"row {row_number} is out of order")
            cells = _cells(
                row,
                strings,
                columns.get("order_date"),
                _DAY_ZERO_1904 if uses_1904 else _DAY_ZERO_1900,
            )
            if row_number == 1:
                columns = {
                    name: column
                    for column, name in sorted(cells.items(), reverse=True)
                    if name in fields
                }
            elif record := {
                name: cells[column]
                for name, column in columns.items()
                if column in cells
            }:
                records.append(record | {"sheet_row": row_number})
    return [name for name in fields if name not in columns], records


def decode(
    batches: Iterator[pa.RecordBatch],
    tab: int,
    fields: Sequence[str],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Decode each upload into its data records plus one file metadata record with a null ``sheet_row``."""
    buffer = []
    for batch in batches:
        for upload in batch.to_pylist():
            workbook_key = {"workbook_id": upload["workbook_id"]}
            try:
                missing_columns, records = _parse_sheet(
                    upload["content"] or b"", tab, fields
                )
                parse_status = {"missing_columns": ",".join(missing_columns)}
            except (*_BAD_ARCHIVE, *_BAD_CONTENT) as exc:
                records, parse_status = [], {"error": f"{type(exc).__name__}: {exc}"}
            buffer.append(
                workbook_key
                | parse_status
                | {"file_name": upload["file_name"], "row_count": len(records)}
            )
            buffer.extend(workbook_key | record for record in records)
            while len(buffer) >= _RECORDS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer[:_RECORDS_PER_BATCH], schema)
                del buffer[:_RECORDS_PER_BATCH]
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
