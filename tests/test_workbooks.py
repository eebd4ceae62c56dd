"""Tests for XLSX parsing and the jobs that ingest workbooks."""

import zipfile
from datetime import datetime
from decimal import Decimal

import pytest

from tests.shops import generate_random_lines
from tests.spreadsheets import (
    SPREADSHEET_NS,
    RawCell,
    number_cell,
    make_upload_row,
    build_workbook,
    build_workbook_from_lines,
)
from tests.tables import (
    append_parquet_file,
    assert_same_rows,
    line,
    create_lines_df,
    to_sorted_rows,
    write_inputs,
)
from tillroll.cli import main
from tillroll.plans import workbooks as jobs
from tillroll.plans.streams import stream_workbook_ingest
from tillroll.schemas import LINE_COLUMNS, UPLOAD_SCHEMA
from tillroll.sources.tables import UPLOADS_TABLE
from tillroll.sources.workbook_profile import profile_columns
from tillroll.sources.workbooks import (
    HEADERS,
    parse_and_validate_rows,
    summarise_file_status,
    get_rejections,
    get_valid_lines,
)
from tillroll.sources.xlsx import FirstSheet

REJECTED = object()

CELL_CASES = [
    ("InvoiceNo", number_cell("1001.0"), "1001"),
    ("InvoiceNo", number_cell("5.01234567891E+12"), "5012345678910"),
    ("InvoiceNo", number_cell("1E+23"), "1" + "0" * 23),
    ("InvoiceNo", number_cell("-0.0"), "0"),
    ("StockCode", number_cell("2.5499999999999998"), "2.55"),
    ("StockCode", number_cell("1.5e-7"), "0.00000015"),
    ("StockCode", " 007 ", " 007 "),
    ("Description", "a <b> & 見本\n\t" * 2000, "a <b> & 見本\n\t" * 2000),
    (
        "Description",
        RawCell(
            ' t="inlineStr"><is><r><t>a </t></r><r><rPr/><t>b</t></r><rPh><t>c</t></rPh></is>'
        ),
        "a b",
    ),
    ("Description", RawCell(' t="str"><f>A1</f><v>cached</v>'), "cached"),
    ("Description", "line_x000D_end _x005F_x000D_", "line\rend _x000D_"),
    ("Description", RawCell(' t="b"><v>1</v>'), "TRUE"),
    ("Description", "", None),
    ("Description", RawCell(' s="1">'), None),
    ("Quantity", RawCell(' t="e"><v>#N/A</v>'), None),
    ("Quantity", "", None),
    ("Quantity", number_cell("0"), 0),
    ("Quantity", number_cell("-1.2E+1"), -12),
    ("Quantity", "12", REJECTED),
    ("Quantity", " ", REJECTED),
    ("Quantity", number_cell("1.5"), REJECTED),
    ("Quantity", RawCell(' t="b"><v>1</v>'), REJECTED),
    ("CustomerID", number_cell(str(2**63 - 1)), 2**63 - 1),
    ("CustomerID", number_cell(str(2**63)), REJECTED),
    ("CustomerID", number_cell("1E+300"), REJECTED),
    ("UnitPrice", number_cell("0.28999999999999998"), Decimal("0.29")),
    ("UnitPrice", number_cell("-0.00005"), Decimal("-0.0001")),
    ("UnitPrice", number_cell("1E-300"), 0),
    ("UnitPrice", number_cell("99999999.99994"), Decimal("99999999.9999")),
    ("UnitPrice", number_cell("99999999.99995"), REJECTED),
    ("UnitPrice", number_cell("NaN"), REJECTED),
    ("InvoiceDate", number_cell("61"), datetime(1900, 3, 1)),
    ("InvoiceDate", number_cell("2958465"), datetime(9999, 12, 31)),
    ("InvoiceDate", number_cell("44269.10416666666"), datetime(2021, 3, 14, 2, 30)),
    ("InvoiceDate", number_cell("44269.999999"), datetime(2021, 3, 15)),
    ("InvoiceDate", number_cell("60.9"), REJECTED),
    ("InvoiceDate", number_cell("2958466"), REJECTED),
    ("InvoiceDate", number_cell("1E+30"), REJECTED),
    ("InvoiceDate", "2021-03-14", REJECTED),
]


def validate_workbooks(spark, *contents: bytes):
    return parse_and_validate_rows(
        create_lines_df(
            spark,
            [
                make_upload_row(*id_and_content)
                for id_and_content in enumerate(contents)
            ],
            UPLOAD_SCHEMA,
        )
    )


@pytest.fixture(scope="module")
def checked_cells(spark) -> dict:
    rows = [
        [cell if name == header else None for name in HEADERS[:-1]] + ["Norland"]
        for header, cell, _ in CELL_CASES
    ]
    return {
        row["sheet_row"]: row
        for row in validate_workbooks(spark, build_workbook([HEADERS, *rows]))
        .toArrow()
        .to_pylist()
    }


@pytest.mark.parametrize("case", range(len(CELL_CASES)))
def test_cell_is_cast_to_column_type_or_row_is_rejected(checked_cells, case):
    header, _, expected = CELL_CASES[case]
    row = checked_cells[case + 2]
    if expected is REJECTED:
        assert (row["reason"], row["column_name"]) == ("bad_cell", header)
    else:
        assert (row["reason"], row[LINE_COLUMNS[HEADERS.index(header)]]) == (
            None,
            expected,
        )


@pytest.mark.parametrize("shared", [True, False])
def test_lines_round_trip_through_workbook(spark, shared):
    lines = [row for row in generate_random_lines(4, 5000, 50) if row["country"] != ""]
    expected = [(0, sheet_row, *row.values()) for sheet_row, row in enumerate(lines, 2)]
    assert_same_rows(
        get_valid_lines(
            validate_workbooks(spark, build_workbook_from_lines(lines, shared))
        ),
        expected,
    )


def test_columns_resolve_to_leftmost_header_and_blank_rows_are_skipped(spark):
    header = ["Note", *reversed(HEADERS), "Country"]
    invalid_row = [None, None, "bad id", None, None, "bad quantity"]
    parsed_df = validate_workbooks(
        spark,
        build_workbook(
            {
                1: header,
                2: ["only a note"],
                5: [None, "left", *[None] * 7, "right"],
                9: invalid_row,
            }
        ),
    )
    assert to_sorted_rows(
        get_valid_lines(parsed_df).select("sheet_row", "country")
    ) == [(5, "left")]
    assert to_sorted_rows(
        get_rejections(parsed_df).select("sheet_row", "column_name")
    ) == [(9, "Quantity")]


def test_row_and_cell_references_are_optional():
    sheet = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData><row/><row><c/><c><v>1</v></c><c r="AB2"><v>2</v></c></row>'
    rows = FirstSheet(
        build_workbook([], sheet=f"{sheet}</sheetData></worksheet>")
    ).rows()
    assert dict(rows) == {1: {}, 2: {2: "1", 28: "2"}}


def test_header_row_can_be_stored_after_data_rows(spark):
    parsed_df = validate_workbooks(
        spark, build_workbook({3: ["late"], 1: HEADERS, 2: ["early"]})
    )
    assert to_sorted_rows(
        get_valid_lines(parsed_df).select("sheet_row", "invoice_no")
    ) == [(2, "early"), (3, "late")]


def test_corrupt_byte_never_fails_load_or_alters_lines_for_any_compression(
    spark, tmp_path
):
    # All corruption in this test is synthetic.
    compression_methods = (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    )
    valid_files = [
        build_workbook([HEADERS, ["1001"]], compression=method)
        for method in compression_methods
    ]
    corrupt_files = [
        data[:i] + bytes([data[i] ^ 0x55]) + data[i + 1 :]
        for data in valid_files
        for i in range(0, len(data), 7)
    ]
    data_dir = write_inputs(
        tmp_path,
        uploads=[
            make_upload_row(*id_and_content)
            for id_and_content in enumerate(valid_files + corrupt_files)
        ],
    )
    statuses = dict(
        to_sorted_rows(
            stream_workbook_ingest(spark, data_dir).select("workbook_id", "status")
        )
    )
    assert list(statuses.values())[:4] == ["loaded"] * 4 and set(statuses.values()) == {
        "loaded",
        "unreadable",
    }
    expected = [
        (workbook_id, "1001")
        for workbook_id, status in statuses.items()
        if status == "loaded"
    ]
    assert (
        to_sorted_rows(
            jobs.workbook_ingest(spark, data_dir).select("workbook_id", "invoice_no")
        )
        == expected
    )


def test_large_file_with_corrupt_last_row_is_rejected_entirely(spark):
    content = build_workbook(
        [HEADERS, *[["1001"]] * 9000, [RawCell(' t="s"><v>999999</v>')]]
    )
    assert to_sorted_rows(
        validate_workbooks(spark, content).select("sheet_row", "reason")
    ) == [(0, "unreadable")]
    assert profile_columns(
        create_lines_df(spark, [make_upload_row(1, content)], UPLOAD_SCHEMA)
    ).isEmpty()


def test_profile_counts_cell_types_and_supports_both_date_systems(spark):
    def iso_date_cell(text: str) -> RawCell:
        return RawCell(f' t="d"><v>{text}</v>')

    mixed_type_rows = [
        ["InvoiceDate", 7, " Note"],
        [number_cell("44269.10416666666"), RawCell(' t="b"><v>1</v>')],
        [
            iso_date_cell("2021-11-07T01:29:59.5"),
            RawCell(' t="e"><v>#N/A</v>'),
            RawCell(' t="str"><f>A1</f><v>cached</v>'),
        ],
        [""],
        ["1999-01-01", None, None, None, 3],
        [number_cell("60.9"), iso_date_cell("2030-01-01")],
        [number_cell("1E+30")],
    ]
    files = [
        build_workbook(mixed_type_rows),
        build_workbook([["InvoiceDate"], [0], [number_cell("1.5")]], from_1904=True),
        b"",
        build_workbook([]),
    ]
    uploads_df = create_lines_df(
        spark,
        [make_upload_row(*id_and_content) for id_and_content in enumerate(files)],
        UPLOAD_SCHEMA,
    )
    assert to_sorted_rows(profile_columns(uploads_df)) == [
        (
            0,
            1,
            "InvoiceDate",
            0,
            3,
            1,
            0,
            1,
            1900,
            datetime(2021, 3, 14, 2, 30),
            datetime(2021, 11, 7, 1, 30),
        ),
        (0, 2, None, 3, 0, 0, 1, 1, 1900, None, None),
        (0, 3, " Note", 4, 0, 1, 0, 0, 1900, None, None),
        (0, 5, None, 4, 1, 0, 0, 0, 1900, None, None),
        (
            1,
            1,
            "InvoiceDate",
            0,
            2,
            0,
            0,
            0,
            1904,
            datetime(1904, 1, 1),
            datetime(1904, 1, 2, 12),
        ),
    ]


def test_invalid_files_yield_no_lines_and_do_not_fail_load(spark):
    # All corruption in this test is synthetic.
    valid_file = build_workbook_from_lines([line()])
    corrupt_offset = valid_file.index(b"xl/worksheets/sheet2.xml") + 60
    unreadable_files = [
        b"",
        b"not a workbook",
        valid_file[:-30],
        valid_file[:corrupt_offset] + b"\xff" * 8 + valid_file[corrupt_offset + 8 :],
        build_workbook([HEADERS], sheet=None),
        build_workbook(
            [HEADERS],
            sheet=f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData><row r="1"/>',
        ),
        build_workbook([HEADERS], strings=f'<sst xmlns="{SPREADSHEET_NS}"/>'),
    ]
    bad_header_file = build_workbook(
        [
            [
                name.replace("UnitPrice", "Price").replace("Country", "country")
                for name in HEADERS
            ],
            ["1"],
        ]
    )
    parsed_df = validate_workbooks(
        spark,
        valid_file,
        build_workbook([HEADERS]),
        bad_header_file,
        build_workbook({2: HEADERS}),
        *unreadable_files,
    )
    expected = [("loaded", 1), ("loaded", 0), ("bad_header", 0), ("bad_header", 0)] + [
        ("unreadable", 0)
    ] * 7
    assert [
        row[3:5] for row in to_sorted_rows(summarise_file_status(parsed_df))
    ] == expected
    assert to_sorted_rows(get_rejections(parsed_df).drop("file_name"))[:3] == [
        (2, 1, "bad_header", "UnitPrice"),
        (3, 1, "bad_header", "InvoiceNo"),
        (4, 0, "unreadable", None),
    ]


def test_rerun_overwrites_reports_and_applies_cancellations_across_files(
    spark, tmp_path
):
    data_dir = write_inputs(
        tmp_path / "in",
        uploads=[
            make_upload_row(1, build_workbook_from_lines([line(1, price="5"), line(2)]))
        ],
    )
    jobs.workbooks_to_revenue_reports(spark, data_dir, str(tmp_path / "out"))
    append_parquet_file(
        tmp_path / "in",
        UPLOADS_TABLE,
        [make_upload_row(2, build_workbook_from_lines([line(1, quantity=-1)]))],
    )
    reports_df = jobs.workbooks_to_revenue_reports(
        spark, data_dir, str(tmp_path / "out")
    )
    labels = [
        ("country", "Norland"),
        ("month", "January"),
        ("top_customer", "2"),
        ("weekday", "Monday"),
    ]
    assert to_sorted_rows(reports_df) == [
        (report, 1, label, 1) for report, label in labels
    ]


def test_segmentation_resumes_after_each_failure_without_rerunning_completed_stages(
    spark, tmp_path, writes
):
    data_dir = write_inputs(
        tmp_path / "in",
        uploads=[
            make_upload_row(
                1, build_workbook_from_lines(generate_random_lines(5, 400, 60))
            )
        ],
    )
    expected_rows = to_sorted_rows(
        jobs.workbooks_to_segments(spark, data_dir, str(tmp_path / "unbroken"))
    )
    expected_stages = list(writes.finished)
    writes.finished.clear()
    for stage in ("clean_lines", "customer_rfm", "segment_model", "labelled_customers"):
        with writes.stop_at(stage):
            jobs.workbooks_to_segments(spark, data_dir, str(tmp_path / "out"))
    assert (
        to_sorted_rows(
            jobs.workbooks_to_segments(spark, data_dir, str(tmp_path / "out"))
        )
        == expected_rows
    )
    assert writes.finished == expected_stages

    append_parquet_file(tmp_path / "in", UPLOADS_TABLE, [make_upload_row(2, b"")])
    with pytest.raises(ValueError, match="other uploads"):
        jobs.workbooks_to_segments(spark, data_dir, str(tmp_path / "out"))


def test_cli_ingests_workbook_folder_and_prints_report(spark, tmp_path, capsys):
    (tmp_path / "orders.xlsx").write_bytes(
        build_workbook_from_lines(
            [line(4711, price="8"), line(815, price="9"), line(3)]
        )
    )
    main(
        [
            "workbook_ingest",
            str(tmp_path),
            "--save",
            str(tmp_path / "data" / "invoice_lines.parquet"),
        ]
    )
    main(["top_customers", str(tmp_path / "data"), "--count", "1"])
    stdout = capsys.readouterr().out
    assert "815" in stdout and "4711" not in stdout
