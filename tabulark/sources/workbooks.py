"""Read cell values from the first sheet of xlsx workbooks. Styles and formulas are not interpreted."""

import datetime
import io
import lzma
import math
import posixpath
import string
import zipfile
import zlib
from collections.abc import Collection, Iterator, Mapping
from xml.etree import ElementTree

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tabulark.sources.uploads import UnreadableFile, parse_files

_EXCEL_EPOCH = datetime.date(1899, 12, 30)
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
)
_CORRUPT_CONTENT_ERRORS = (ElementTree.ParseError, LookupError, ValueError)

Cell = str | float


def parse_workbooks(
    files: DataFrame, headers: Mapping[str, str], dates: Collection[str] = ()
) -> DataFrame:
    """Parse uploaded workbooks into string columns, with one row per non-empty ``sheet_row`` below the header.

    ``headers`` maps each output column to its header in row 1; a missing header yields nulls. Numeric cells are
    formatted as plain decimals, or as ``yyyy-MM-dd`` in the ``dates`` columns, to match cells entered as text.
    A corrupt workbook is rejected entirely; see :func:`~tabulark.sources.uploads.parse_files`.
    """

    def parse(content: bytes) -> Iterator[tuple]:
        try:
            rows = dict(_iter_non_empty_rows(content))
        except _CORRUPT_ARCHIVE_ERRORS + _CORRUPT_CONTENT_ERRORS as error:
            raise UnreadableFile(
                "damaged workbook" if content else "empty file"
            ) from error
        col_by_header = {
            header: col_number
            for col_number, header in reversed(rows.pop(1, {}).items())
        }
        selected_cols = [
            (col_by_header.get(header), name in dates)
            for name, header in headers.items()
        ]
        for row_number, cells in rows.items():
            yield row_number, *[
                _format_cell(cells.get(col_number), is_date)
                for col_number, is_date in selected_cols
            ]

    fields = [
        StructField("sheet_row", IntegerType()),
        *[StructField(name, StringType()) for name in headers],
    ]
    return parse_files(files, parse, StructType(fields))


def _iter_non_empty_rows(content: bytes) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield ``(row number, {column number: value})`` for each non-empty row of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as workbook:
        sheet_path, shared_strings = _read_first_sheet_and_strings(workbook)
        row_number = 0
        for _, row in ElementTree.iterparse(workbook.open(sheet_path)):
            if not row.tag.endswith("}row"):
                continue
            namespace = row.tag.removesuffix("row")
            row_number, col_number, cells = int(row.get("r", row_number + 1)), 0, {}
            for cell in row.findall(namespace + "c"):
                col_number = _parse_column_number(cell.get("r", "")) or col_number + 1
                if (value := _parse_cell_value(cell, namespace, shared_strings)) != "":
                    cells[col_number] = value
            row.clear()
            if cells:
                yield row_number, cells


def _read_first_sheet_and_strings(workbook: zipfile.ZipFile) -> tuple[str, list[str]]:
    def resolve_part_path(rel: ElementTree.Element) -> str:
        return posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )

    rels = {
        rel.get("Id"): rel
        for rel in ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels"))
    }
    first_sheet = ElementTree.fromstring(workbook.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )[0]
    rel_id = [
        value for name, value in first_sheet.attrib.items() if name.endswith("}id")
    ][0]
    shared_strings = [
        _extract_rich_text(item)
        for rel in rels.values()
        if rel.attrib["Type"].endswith("/sharedStrings")
        for item in ElementTree.fromstring(
            workbook.read(resolve_part_path(rel))
        ).iterfind("{*}si")
    ]
    return resolve_part_path(rels[rel_id]), shared_strings


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip(string.digits):
        number = 26 * number + string.ascii_uppercase.index(letter) + 1
    return number


def _extract_rich_text(item: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    )


def _parse_cell_value(
    cell: ElementTree.Element, namespace: str, shared_strings: list[str]
) -> Cell:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext(namespace + "v", "")
    if cell_type == "inlineStr":
        return "".join(
            _extract_rich_text(item) for item in cell.findall(namespace + "is")
        )
    if not raw_value:
        return ""
    match cell_type:
        case "n":
            return float(raw_value)
        case "s":
            return shared_strings[int(raw_value)]
        case "b":
            return "FALSE" if raw_value == "0" else "TRUE"
        case "d":
            return raw_value.partition("T")[0]
    return raw_value


def _format_cell(value: Cell | None, is_date: bool) -> str | None:
    if not isinstance(value, float):
        return value
    if not is_date:
        return np.format_float_positional(value, trim="-")
    try:
        return (_EXCEL_EPOCH + datetime.timedelta(days=math.floor(value))).isoformat()
    except (OverflowError, ValueError):
        return None
