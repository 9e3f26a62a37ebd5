"""Read the first worksheet of an xlsx file as strings. Type casting is left to Spark."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element


def read_first_sheet(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield ``(row_number, cells)`` for each non-empty row, with its non-empty cells keyed by column number."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        rels = list(ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")))
        part_paths = {
            rel.get("Id"): posixpath.normpath(posixpath.join("/xl", rel.get("Target")))[
                1:
            ]
            for rel in rels
        }
        shared_strings = [
            _text(item)
            for rel in rels
            if rel.get("Type").endswith("/sharedStrings")
            for item in _iter_elements(archive, part_paths[rel.get("Id")], "si")
        ]
        sheet = ElementTree.fromstring(archive.read("xl/workbook.xml")).find(
            "{*}sheets/{*}sheet"
        )
        rel_id = next(value for name, value in sheet.items() if name.endswith("}id"))
        row_number = 0
        for row in _iter_elements(archive, part_paths[rel_id], "row"):
            row_number = int(row.get("r", row_number + 1))
            if cells := dict(_iter_non_empty_cells(row, shared_strings)):
                yield row_number, cells


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[Element]:
    with archive.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _iter_non_empty_cells(
    row: Element, shared_strings: list[str]
) -> Iterator[tuple[int, str]]:
    column = 0
    for cell in row.iterfind("{*}c"):
        column = _column_number(cell.get("r")) if cell.get("r") else column + 1
        inline_string = cell.find("{*}is")
        value = cell.findtext("{*}v")
        if inline_string is not None:
            value = _text(inline_string)
        elif value and cell.get("t") == "s":
            value = shared_strings[int(value)]
        elif value and cell.get("t") == "b":
            value = "TRUE" if value == "1" else "FALSE"
        if value:
            yield column, value


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _text(item: Element) -> str:
    """Extract plain text or concatenated rich text runs, decoding control character escapes such as ``_x000D_``."""
    text = "".join(
        node.text or "" for node in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )
    return re.sub(r"_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)
