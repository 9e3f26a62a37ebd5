"""A minimal xlsx writer and a reference reader independent of the library's implementation."""

import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from datetime import date, datetime, timedelta
from xml.dom import minidom
from xml.sax.saxutils import escape

from stridelake.sources.workbooks import HEADERS, SHEET_COLUMNS
from tests.support import Record

Cell = str | int | float | None

HR_HEADERS = list(HEADERS)[:-1]
SPORT_HEADERS = ["ID salarié", "Pratique d'un sport"]

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_xlsx_package(sheet_data: str, shared_strings_xml: str = "") -> bytes:
    """Build a workbook with ``sheet_data`` in its first sheet, which is deliberately stored as ``sheet2.xml``."""
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
        '<sheet name="Liste" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN_NS}">{shared_strings_xml}</sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_MAIN_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{sheet_data}</sheetData></worksheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_workbook(rows: Sequence[Sequence[Cell]], inline: bool = False) -> bytes:
    """Build a workbook with ``rows`` starting at row 1, using either inline or shared strings."""
    shared_strings: list[str] = []

    def render_cell(cell_ref: str, value: Cell) -> str:
        if not isinstance(value, str):
            return (
                f'<c r="{cell_ref}"/>'
                if value is None
                else f'<c r="{cell_ref}"><v>{value}</v></c>'
            )
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if inline:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    sheet_data = ""
    for row_number, row in enumerate(rows, start=1):
        cells = (
            render_cell(f"{chr(ord('A') + column)}{row_number}", value)
            for column, value in enumerate(row)
        )
        sheet_data += f'<row r="{row_number}">{"".join(cells)}</row>'
    return build_xlsx_package(sheet_data, "".join(shared_strings))


def read_rows(workbook: Record) -> Iterator[Record]:
    """Parse one record of the ``workbooks`` table and yield its typed sheet rows."""
    try:
        sheet = _read_cells(zipfile.ZipFile(io.BytesIO(workbook["file_bytes"])))
    except zipfile.BadZipFile:
        return
    columns = {
        letters: HEADERS.get(header) for letters, header in sheet.pop(1, {}).items()
    }
    for row_number, cells in sheet.items():
        raw_values = {
            columns[letters]: text
            for letters, text in cells.items()
            if columns.get(letters)
        }
        parsed = {
            column: _parse_cell(text, SHEET_COLUMNS[column])
            for column, text in raw_values.items()
        }
        metadata = {
            "source_file": workbook["source_file"],
            "kind": workbook["kind"],
            "sheet_row": row_number,
        }
        yield {**metadata, **parsed, "bad_cells": list(parsed.values()).count(None)}


def _read_cells(archive: zipfile.ZipFile) -> dict[int, dict[str, str]]:
    def find_elements(part: str, tag: str) -> list[minidom.Element]:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node: minidom.Element, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    first_sheet_rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute(
        "r:id"
    )
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    (target,) = (
        rel.getAttribute("Target")
        for rel in relationships
        if rel.getAttribute("Id") == first_sheet_rel_id
    )
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    sheet: dict[int, dict[str, str]] = {}
    for cell in find_elements(f"xl/{target}", "c"):
        letters, row_number = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        value = (
            shared_strings[int(get_text(cell, "v"))]
            if cell.getAttribute("t") == "s"
            else get_text(cell, "t") + get_text(cell, "v")
        )
        if value:
            sheet.setdefault(int(row_number), {})[letters] = value
    return sheet


def _parse_cell(text: str, data_type: str) -> str | int | date | None:
    if data_type == "string":
        return text
    if data_type != "date":
        is_valid = re.fullmatch(r"-?\d+", text) and abs(int(text)) < 2 ** (
            63 if data_type == "bigint" else 31
        )
        return int(text) if is_valid else None
    if text.isdigit():
        return date(1899, 12, 30) + timedelta(days=int(text))
    try:
        return (
            datetime.strptime(text, "%m/%d/%Y").date()
            if "/" in text
            else date.fromisoformat(text)
        )
    except ValueError:
        return None
