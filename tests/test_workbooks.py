"""Tests for reading XLSX files. All workbooks, including the corrupt ones, are synthetic."""

import io
import zipfile
from orderlens.schema import ORDER_FIELDS
from orderlens.sources.tables import LANDING, table_path
from orderlens.sources.workbooks import (
    decode_workbooks,
    intake_log,
    read_workbook_folder,
    sheet_rows,
)
from tests import samples
from tests.compare import collect_column, collect_rows
from tests.samples import order, make_order_workbook, make_workbook


def read_rows(spark, *contents):
    decoded_df = decode_workbooks(samples.uploads(spark, dict(enumerate(contents))))
    return sheet_rows(decoded_df).orderBy("workbook_id", "sheet_row")


def truncate_archive_part(content: bytes, part_name: str) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as source, zipfile.ZipFile(
        buffer, "w"
    ) as target:
        for name in source.namelist():
            target.writestr(
                name, source.read(name)[: -30 if name == part_name else None]
            )
    return buffer.getvalue()


def test_text_round_trips_across_batches(spark):
    names = [name for name in samples.EDGE_CASE_NAMES if name]
    orders = [
        order(order_id, category=names[order_id % len(names)])
        for order_id in range(10_050)
    ]
    assert collect_rows(
        read_rows(spark, make_order_workbook(orders)), *ORDER_FIELDS
    ) == [tuple(map(str, row)) for row in orders]


def test_parses_all_cell_types(spark):
    shared_strings = "<si><r><rPr><b/></rPr><t>Rug</t></r><r><t>s</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    expected_by_cell = {
        '<c t="s"><v>0</v></c>': "Rugs",
        '<c t="s"><v>1</v></c>': None,
        '<c t="b"><v>0</v></c>': "0",
        '<c t="e"><v>#N/A</v></c>': None,
        '<c t="str"><f>A1</f><v>text</v></c>': "text",
        "<c><f>0.1+0.2</f><v>0.30000000000000004</v></c>": "0.30000000000000004",
        "<c/>": None,
        samples.text_cell("a_x000D_b_x005F_x000D_"): "a\rb_x000D_",
    }
    content = make_workbook(
        {row: [row, cell] for row, cell in enumerate(expected_by_cell, start=2)},
        strings=shared_strings,
    )
    assert collect_column(read_rows(spark, content), "customer_id") == list(
        expected_by_cell.values()
    )


def test_columns_resolve_to_leftmost_exact_header_match(spark):
    header = ["note", "delivered", "Order_Id", "order_id", "order_id"]
    rows = {
        2: ["x", 1, 5, 6, 7],
        3: ["only a note"],
        9: ['<c r="D9"><v>8</v></c>', '<c r="AB9"><v>9</v></c>'],
    }
    actual_rows = collect_rows(
        read_rows(spark, make_workbook(rows, header)),
        "sheet_row",
        "order_id",
        "delivered",
        "order_value",
    )
    assert actual_rows == [(2, "6", "1", None), (9, "8", None, None)]


def test_sheets_are_indexed_in_tab_order(spark):
    uploads_df = samples.uploads(spark, {1: make_order_workbook([order(1)])})
    categories = [
        collect_column(
            sheet_rows(decode_workbooks(uploads_df, sheet_index)), "product_category"
        )
        for sheet_index in range(3)
    ]
    assert categories == [["Maps"], ["Draft"], []]


def test_converts_excel_serial_dates(spark):
    expected_by_serial = {
        45351.99: "2024-02-29",
        0: "1899-12-30",
        -693593: "0001-01-01",
        2958465.5: "9999-12-31",
    }
    expected_by_serial |= {-693594: None, 2958466: None, 1e300: None, "45351": "45351"}
    rows = {
        row: [row, 1, serial] for row, serial in enumerate(expected_by_serial, start=2)
    } | {50: [None, None, 1e300]}
    actual_df = read_rows(
        spark, make_workbook(rows), make_workbook({2: [1, 1, 1]}, from_1904=True)
    )
    assert collect_column(actual_df, "order_date") == [
        *expected_by_serial.values(),
        "1904-01-02",
    ]


def test_corrupt_files_are_logged_and_produce_no_rows(spark):
    valid_workbook = make_order_workbook([order(order_id) for order_id in range(500)])
    unreadable = [
        None,
        b"",
        b"not a workbook",
        valid_workbook[:-40],
        truncate_archive_part(valid_workbook, "xl/worksheets/sheet2.xml"),
    ]
    readable = [
        valid_workbook,
        make_workbook({}),
        make_workbook({2: [1]}, header=ORDER_FIELDS[1:6]),
        make_workbook({2: [1]}, header=None),
    ]
    decoded_df = decode_workbooks(
        samples.uploads(spark, dict(enumerate(unreadable + readable)))
    )

    assert collect_rows(
        intake_log(decoded_df).orderBy("workbook_id"),
        "status",
        "missing_columns",
        "row_count",
    ) == [
        *[("unreadable", None, 0)] * len(unreadable),
        ("ok", "", 500),
        ("empty", "", 0),
        ("missing_columns", "order_id,delivered", 1),
        ("missing_columns", ",".join(ORDER_FIELDS), 0),
    ]
    assert sheet_rows(decoded_df).count() == 501


def test_workbook_folder_is_read_as_uploads_table(spark, tmp_path):
    (tmp_path / "march").mkdir()
    (tmp_path / "never finished.xlsx").touch()
    (tmp_path / "first 100% + more.xlsx").write_bytes(make_order_workbook([order(1)]))
    (tmp_path / "march" / "SECOND.XLSX").write_bytes(make_order_workbook([order(2)]))
    (tmp_path / "notes.txt").write_text("not a workbook")
    decoded_df = decode_workbooks(read_workbook_folder(spark, tmp_path))
    assert sorted(collect_column(sheet_rows(decoded_df), "order_id")) == ["1", "2"]
    assert sorted(
        dict(collect_rows(intake_log(decoded_df), "workbook_id", "status")).values()
    ) == ["ok", "ok", "unreadable"]
