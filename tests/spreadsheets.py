"""Helpers for building `.xlsx` test files."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

from tillroll.schemas import LINE_COLUMNS
from tillroll.sources.workbooks import HEADERS

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


class RawCell(str):
    """Raw cell XML, inserted verbatim between the cell reference attribute and the closing tag."""


def number_cell(text: str) -> RawCell:
    return RawCell(f"><v>{text}</v>")


def build_workbook(
    rows: Sequence[Sequence] | Mapping[int, Sequence],
    use_shared_strings: bool = True,
    compression: int = zipfile.ZIP_DEFLATED,
    from_1904: bool = False,
    **part_overrides: str | None,
) -> bytes:
    """Build a workbook with `rows` in its first sheet. The second sheet's file name sorts first in the archive.

    `part_overrides` replaces the `sheet` or `strings` part with the given text, or omits the part if set to None.
    """
    shared_strings = []

    def render_cell(value) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, datetime):
            value = (value - datetime(1899, 12, 30)) / timedelta(days=1)
        if not isinstance(value, str):
            return number_cell(str(value))
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not use_shared_strings:
            return f' t="inlineStr"><is>{text}</is>'
        shared_strings.append(f"<si>{text}</si>")
        return f' t="s"><v>{len(shared_strings) - 1}</v>'

    def render_sheet(rows_by_number: Mapping[int, Sequence]) -> str:
        body = ""
        for row_no, values in rows_by_number.items():
            cells = [
                f'<c r="{chr(65 + i)}{row_no}"{render_cell(v)}</c>'
                for i, v in enumerate(values)
                if v is not None
            ]
            body += f'<row r="{row_no}">{"".join(cells)}</row>'
        return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'

    def render_relationships(*targets: tuple[str, str]) -> str:
        entries = [
            f'<Relationship Id="rId{i}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets, 1)
        ]
        return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(entries)}</Relationships>'

    orders_sheet = render_sheet(
        rows if isinstance(rows, Mapping) else dict(enumerate(rows, 1))
    )
    draft_sheet = render_sheet({1: HEADERS, 2: ["draft"]})
    sheet_entries = '<sheet name="Orders" sheetId="2" r:id="rId2"/><sheet name="Draft" sheetId="1" r:id="rId1"/>'
    workbook_body = (
        f'<workbookPr date1904="{from_1904:d}"/><sheets>{sheet_entries}</sheets>'
    )
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}">{workbook_body}</workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": draft_sheet,
        "xl/worksheets/sheet2.xml": part_overrides.get("sheet", orders_sheet),
        "xl/sharedStrings.xml": part_overrides.get(
            "strings", f'<sst xmlns="{SPREADSHEET_NS}">{"".join(shared_strings)}</sst>'
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in parts.items():
            if text is not None:
                archive.writestr(name, text)
    return buffer.getvalue()


def build_workbook_from_lines(
    lines: Sequence[dict], use_shared_strings: bool = True
) -> bytes:
    return build_workbook(
        [HEADERS, *[[row[name] for name in LINE_COLUMNS] for row in lines]],
        use_shared_strings,
    )


def make_upload_row(
    workbook_id: int,
    content: bytes,
    file_name: str | None = None,
    uploaded_at: str = "2021-06-01",
) -> dict:
    return {
        "workbook_id": workbook_id,
        "file_name": file_name or f"orders_{workbook_id}.xlsx",
        "uploaded_at": datetime.fromisoformat(uploaded_at),
        "file_bytes": content,
    }
