"""Read cell values from the first sheet of an `.xlsx` file (ECMA-376). Styles and formulas are ignored."""

import io
import lzma
import posixpath
import re
import zipfile
import zlib
from array import array
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from decimal import Decimal
from functools import cache, lru_cache, reduce
from xml.etree.ElementTree import (
    Element,
    ParseError,
    TreeBuilder,
    XMLParser,
    fromstring,
)

import numpy as np

Row = tuple[int, dict[int, str]]

# Exceptions raised by a corrupt archive, malformed XML or a broken relationship between parts.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ParseError,
    LookupError,
    ValueError,
    ArithmeticError,
)

_CHUNK_BYTES = 2**16

# XLSX escapes control characters, and any underscore that would start an escape sequence, as `_xHHHH_`.
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")


class Number(str):
    """A numeric cell value in its shortest plain decimal form: 1001, not 1001.0 or 1.001E+3."""

    @classmethod
    def parse(cls, text: str) -> "Number":
        """Parse a number. Integers up to 64 bits stay exact; others become the shortest decimal for the same double."""
        number = Decimal(text)
        if number == number.to_integral_value() and abs(number) <= 2**64:
            return cls(int(number))
        return cls(format(Decimal(repr(float(text))).normalize(), "f"))


class Boolean(str):
    """A boolean cell value: TRUE or FALSE."""


class IsoDate(str):
    """A date cell value stored in ISO 8601 format rather than as a serial number."""


class UnreadableWorkbook(Exception):
    """Raised when a file is corrupt, truncated or not a workbook."""


class FirstSheet:
    """Streaming reader for the first sheet in tab order. Only shared strings are preloaded, into one UTF-8 buffer."""

    def __init__(self, content: bytes):
        with _translate_read_errors():
            self._archive = archive = zipfile.ZipFile(io.BytesIO(content))
            workbook_part = list(
                _get_related_parts(archive, "", "officeDocument").values()
            )[0]
            workbook_xml = fromstring(archive.read(workbook_part))
            uses_1904_dates = any(
                props.get("date1904") in ("1", "true")
                for props in workbook_xml.iterfind("{*}workbookPr")
            )
            self.date_system = 1904 if uses_1904_dates else 1900
            first_sheet = workbook_xml.findall("{*}sheets/{*}sheet")[0]
            rel_id = [
                value for name, value in first_sheet.items() if name.endswith("}id")
            ][0]
            self._part = _get_related_parts(archive, workbook_part, "worksheet")[rel_id]
            self._strings = bytearray()
            self._string_ends = array("q", [0])
            for part in _get_related_parts(
                archive, workbook_part, "sharedStrings"
            ).values():
                for item in _iter_child_elements(archive, part, "{*}sst"):
                    self._strings += _extract_text(item).encode()
                    self._string_ends.append(len(self._strings))

    def rows(self) -> Iterator[Row]:
        """Yield each row's number and cells by column number (both 1-based), skipping blank, empty-text and error cells.

        Corruption may only be detected at the end, so `UnreadableWorkbook` can be raised after rows have been yielded.
        """
        with _translate_read_errors():
            yield from _read_rows(
                _iter_child_elements(
                    self._archive, self._part, "{*}worksheet/{*}sheetData"
                ),
                self._string,
            )

    def _string(self, index: str) -> str:
        start, end = self._string_ends[int(index) : int(index) + 2]
        return self._strings[start:end].decode()


@contextmanager
def _translate_read_errors() -> Iterator[None]:
    try:
        yield
    except _CORRUPT_FILE_ERRORS as error:
        raise UnreadableWorkbook(str(error)) from error


def _get_related_parts(
    archive: zipfile.ZipFile, part: str, rel_type: str
) -> dict[str, str]:
    """Return the archive paths of the `rel_type` parts that `part` references, keyed by relationship ID."""
    folder, name = posixpath.split(part)
    relationships = fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.attrib["Id"]: posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        for rel in relationships
        if rel.attrib["Type"].endswith(f"/{rel_type}")
    }


def _iter_child_elements(
    archive: zipfile.ZipFile, part: str, parent_path: str
) -> Iterator[Element]:
    """Stream the children of one element of an XML part, releasing them chunk by chunk."""
    builder = TreeBuilder()
    # A synthetic root element gives access to the tree while it is still being parsed.
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    with archive.open(part) as xml:
        while chunk := xml.read(_CHUNK_BYTES):
            parser.feed(chunk)
            for parent in document.iterfind(parent_path):
                # The last child may continue in the next chunk.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    for parent in document.iterfind(parent_path):
        yield from parent


def _read_rows(
    rows: Iterator[Element], get_shared_string: Callable[[str], str]
) -> Iterator[Row]:
    """Parse rows, rejecting duplicate row numbers. A row or cell without a reference follows the previous one."""
    parsers_by_type = {
        "n": lru_cache(maxsize=4096)(Number.parse),
        "s": lru_cache(maxsize=1024)(get_shared_string),
        "b": lambda flag: Boolean("FALSE" if flag == "0" else "TRUE"),
        "d": IsoDate,
        "e": lambda error: "",
    }
    row_numbers = array("i")
    row_no = 0
    get_column_number = cache(_column_letters_to_number)
    for row in rows:
        row_no = int(row.get("r", row_no + 1))
        if not 0 < row_no < 2**31:
            raise ValueError(f"impossible row number {row_no}")
        row_numbers.append(row_no)
        namespace = row.tag.removesuffix("row")
        value_tag = f"{namespace}v"
        inline_tag = f"{namespace}is"
        cells, column_no = {}, 0
        for cell in row:
            column_no = (
                get_column_number(cell.get("r", "").rstrip("0123456789"))
                or column_no + 1
            )
            if value := cell.findtext(value_tag):
                value = parsers_by_type.get(cell.get("t", "n"), str)(value)
            elif (inline_string := cell.find(inline_tag)) is not None:
                value = _extract_text(inline_string)
            if value:
                cells[column_no] = value
        yield row_no, cells
    if not np.diff(np.sort(row_numbers)).all():
        raise ValueError("a row number occurs twice")


def _column_letters_to_number(letters: str) -> int:
    return reduce(lambda acc, letter: acc * 26 + ord(letter) - ord("A") + 1, letters, 0)


def _extract_text(item: Element) -> str:
    """Return a string item's plain text or concatenated rich text runs, excluding phonetic guides."""
    text = "".join(
        element.text or ""
        for child in item
        for element in (child if child.tag.endswith("}r") else [child])
        if element.tag.endswith("}t")
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
