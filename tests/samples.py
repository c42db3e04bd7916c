"""Sample data and builders for the tests. All orders, names and files are synthetic."""

import io
import zipfile
from datetime import date, datetime, timedelta
from decimal import Decimal
from xml.sax.saxutils import escape

from orderlens.schema import ORDER_FIELDS
from orderlens.sources.tables import create_small_dataframe

ORDER_COLUMNS = (
    "order_id bigint, customer_id bigint, order_date date, product_category string, order_value decimal(10,2),"
    " payment_method string, delivered smallint"
)
SHEET_COLUMNS = ORDER_COLUMNS.replace(" date", " timestamp_ntz")
LANDING_COLUMNS = "row_id bigint, " + ", ".join(
    f"{name} string" for name in ORDER_FIELDS
)
CHANGE_COLUMNS = (
    f"change_id bigint, changed_at timestamp_ntz, change_type string, {ORDER_COLUMNS}"
)
UPLOAD_COLUMNS = "workbook_id bigint, file_name string, content binary"

EDGE_CASE_NAMES = (
    " Maps ",
    "maps",
    "a,b",
    'say "hi"',
    "back\\slash",
    "two\nlines",
    "Café",
    "Café",
    "地図🎈",
    "",
)


def order(
    order_id,
    customer=1,
    day="2024-01-01",
    category="Maps",
    value="10.00",
    method="Cheque",
    delivered=1,
):
    return (
        order_id,
        customer,
        date.fromisoformat(day),
        category,
        Decimal(value),
        method,
        delivered,
    )


def make_landing_row(row_id, order_id, **overrides):
    defaults = dict(
        zip(
            ORDER_FIELDS,
            (order_id, "1", "2024-01-01", "Maps", "10.00", "Cheque", "1"),
            strict=True,
        )
    )
    return row_id, *(defaults | overrides).values()


def make_change_row(change_id, hour, change_type, fields):
    padded = (fields, *[None] * 6) if isinstance(fields, int) else fields
    return change_id, datetime(2024, 6, 1) + timedelta(hours=hour), change_type, *padded


def orders(spark, rows):
    return create_small_dataframe(spark, rows, ORDER_COLUMNS)


def sheet(spark, rows):
    return create_small_dataframe(spark, rows, SHEET_COLUMNS)


def make_landing_df(spark, rows):
    return create_small_dataframe(spark, rows, LANDING_COLUMNS)


def changes(spark, rows):
    return create_small_dataframe(spark, rows, CHANGE_COLUMNS)


def uploads(spark, contents):
    rows = [
        (workbook_id, f"upload-{workbook_id}.xlsx", content)
        for workbook_id, content in contents.items()
    ]
    return create_small_dataframe(spark, rows, UPLOAD_COLUMNS)


# Covers month gaps, a zero-revenue month, a year boundary, a leap day, tied customers, half-cent rounding and an outlier.
NINE_ORDERS = [
    order(1, 1, "2023-01-01", "Maps", "10.00", "Cheque", 1),
    order(2, 1, "2023-01-31", "Maps", "20.00", "Cheque", 1),
    order(3, 2, "2023-01-31", "Rugs", "70.00", "Cheque", 1),
    order(4, 2, "2023-02-01", "Rugs", "0.00", "Invoice", 0),
    order(5, 1, "2023-04-15", "Maps", "40.00", "Cheque", 1),
    order(6, 3, "2023-04-16", "Maps", "30.00", "Cheque", 0),
    order(7, 4, "2023-12-31", "Maps", "200.00", "Invoice", 0),
    order(8, 4, "2024-01-01", "Rugs", "32.25", "Cheque", 1),
    order(9, 5, "2024-02-29", "Rugs", "5.00", "Token", 1),
]

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def text_cell(text):
    return f'<c t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'


def row_xml(row_number, cells):
    """Build worksheet row XML from strings, numbers, ``None`` (an empty cell) and raw ``<c>`` elements."""

    def cell_xml(cell):
        if isinstance(cell, str):
            return cell if cell.startswith("<c") else text_cell(cell)
        return "<c/>" if cell is None else f"<c><v>{cell}</v></c>"

    return f'<row r="{row_number}">{"".join(map(cell_xml, cells))}</row>'


def make_workbook(rows, header=ORDER_FIELDS, strings="", from_1904=False):
    """Build an XLSX file from ``{row number: cells}``. Its first tab is the second sheet in the archive."""

    def relationships_xml(*targets):
        body = "".join(
            f'<Relationship Id="{rel_id}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{path}"/>'
            for rel_id, rel_type, path in targets
        )
        return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{body}</Relationships>'

    def worksheet_xml(rows_by_number):
        body = "".join(
            row_xml(row_number, cells) for row_number, cells in rows_by_number.items()
        )
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": relationships_xml(("book", "officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": relationships_xml(
            ("drafts", "worksheet", "worksheets/sheet1.xml"),
            ("orders", "worksheet", "/xl/worksheets/sheet2.xml"),
            ("texts", "sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
            '<sheets><sheet name="B" sheetId="2" r:id="orders"/><sheet name="A" sheetId="1" r:id="drafts"/></sheets>'
            "</workbook>"
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{strings}</sst>',
        "xl/worksheets/sheet1.xml": worksheet_xml(
            {1: ORDER_FIELDS, 2: [999, 9, "2020-01-01", "Draft", 1, "Draft", 1]}
        ),
        "xl/worksheets/sheet2.xml": worksheet_xml(
            ({1: header} if header else {}) | rows
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def make_order_workbook(order_rows):
    """Build a workbook with the given orders as text cells, starting at row 2."""
    return make_workbook(
        {
            row_number: [str(cell) for cell in row]
            for row_number, row in enumerate(order_rows, start=2)
        }
    )
