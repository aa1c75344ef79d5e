"""The cell texts of a workbook's first sheet. Runs inside tasks, one workbook at a time."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element


def _extract_text(item: Element) -> str:
    """Plain or formatted text, without phonetic hints and with _x000D_ escapes resolved."""
    pieces = item.findall("{*}t") + item.findall("{*}r/{*}t")
    joined = "".join(piece.text or "" for piece in pieces)
    return re.sub(
        r"_x([0-9A-Fa-f]{4})_", lambda escape: chr(int(escape[1], 16)), joined
    )


def _cell_value(cell: Element, shared_texts: list[str]) -> str | None:
    """A cell's text, number or stored formula result; None if it is empty or shows an error."""
    kind = cell.get("t")
    stored = cell.findtext("{*}v")
    if kind == "inlineStr":
        return "".join(map(_extract_text, cell.findall("{*}is"))) or None
    if not stored or kind == "e":
        return None
    return (shared_texts[int(stored)] or None) if kind == "s" else stored


def _column_index(address: str) -> int:
    """The zero-based column of an address such as 'AB12'."""
    letters = address.rstrip("0123456789")
    return (
        sum(
            (ord(letter) - 64) * 26**power for power, letter in enumerate(letters[::-1])
        )
        - 1
    )


def _locate_first_sheet(book: zipfile.ZipFile) -> tuple[str, list[str]]:
    """The archive member of the first sheet in tab order, and the workbook's shared texts."""
    first_tab = ElementTree.fromstring(book.read("xl/workbook.xml")).find(
        "{*}sheets/{*}sheet"
    )
    (tab_id,) = (value for name, value in first_tab.items() if name.endswith("}id"))
    members, shared_texts = {}, []
    for link in ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels")):
        member = posixpath.normpath(posixpath.join("/xl", link.get("Target"))).lstrip(
            "/"
        )
        members[link.get("Id")] = member
        if link.get("Type").endswith("/sharedStrings"):
            shared_texts = [
                _extract_text(item)
                for item in ElementTree.fromstring(book.read(member))
            ]
    return members[tab_id], shared_texts


def read_first_sheet_rows(workbook: bytes, width: int) -> Iterator[list[str | None]]:
    """The first `width` cells of every row that has any of them, the header row included."""
    with zipfile.ZipFile(io.BytesIO(workbook)) as book:
        member, shared_texts = _locate_first_sheet(book)
        for _, row in ElementTree.iterparse(book.open(member)):
            if not row.tag.endswith("}row"):
                continue
            values: list[str | None] = [None] * width
            column = -1
            for cell in row.iterfind("{*}c"):
                column = _column_index(cell.get("r")) if cell.get("r") else column + 1
                if column < width:
                    values[column] = _cell_value(cell, shared_texts)
            row.clear()
            if any(values):
                yield values
