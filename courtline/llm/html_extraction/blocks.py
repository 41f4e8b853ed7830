"""Parse HTML into leaf text blocks in a single pass, tolerating malformed or deeply nested markup.

Each element is described by a bitmask of *flags*: its tag, the page regions that its tag and
attribute values suggest (cues), and hash buckets for its remaining class tokens.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from html import unescape
from typing import NamedTuple

from courtline.llm.html_extraction import vocabulary

_NAME_BUCKETS = 16
FLAG_MASKS = {
    name: 1 << bit
    for bit, name in enumerate(
        [*vocabulary.BLOCK_TAGS, *[f"cue:{cue}" for cue in vocabulary.CUES]]
    )
}
FLAG_BITS = len(FLAG_MASKS) + _NAME_BUCKETS
ANY_CUE_MASK = sum(FLAG_MASKS[f"cue:{cue}"] for cue in vocabulary.CUES)

_CUE_MASKS = {
    word: FLAG_MASKS[f"cue:{cue}"]
    for cue, words in vocabulary.CUES.items()
    for word in words
}
_TAG_CACHE_SIZE = 50_000
_LINE_BREAK = "\N{LINE SEPARATOR}"

# Every alternative can match at end of input, so unclosed markup never causes backtracking.
_ATTRIBUTES = r"""[^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*"""
_MARKUP = re.compile(
    rf"""<(?:
        ({"|".join(vocabulary.RAW_TAGS)})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
        | (/?[a-z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)
        | !--.*?(?:-->|\Z)
        | [!?/][^>]*(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Block(NamedTuple):
    """A run of text between block-level tags.

    ``path`` holds the combined flags of all enclosing elements, ``leaf`` those of the innermost block
    element, and ``nearest`` the closest enclosing cues. ``depth`` is the number of open elements,
    and ``closed`` the number exited since the previous block.
    """

    text: str
    path: int
    leaf: int
    nearest: int
    depth: int
    closed: int
    link_share: float


class _Element(NamedTuple):
    tag: str
    path: int
    leaf: int
    nearest: int
    is_hidden: bool


def _classify_start_tag(tag: str, attributes: str) -> tuple[int, bool]:
    """Return a start tag's flags and whether its content is hidden."""
    attr_values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    is_hidden = (
        tag in vocabulary.SKIPPED_TAGS
        or "hidden" in attr_values
        or attr_values.get("aria-hidden") == "true"
        or bool(_HIDING_STYLE.search(attr_values.get("style", "")))
    ) and tag not in ("html", "body")
    flags = FLAG_MASKS.get(tag, 0)
    if flags and tag != "body":
        flags |= _CUE_MASKS.get(tag, 0)
        for name in " ".join(
            attr_values.get(attr, "") for attr in ("class", "id", "role", "itemprop")
        ).split():
            words = [word.lower() for word in _NAME_WORD.findall(name)]
            for word in words if vocabulary.QUALIFIERS.isdisjoint(words[:-1]) else ():
                flags |= (
                    _CUE_MASKS.get(word)
                    or 1 << len(FLAG_MASKS) + zlib.crc32(word.encode()) % _NAME_BUCKETS
                )
    return flags, is_hidden


class BlockParser:
    """Reusable HTML parser that caches start tag classifications, since sites repeat tags across pages."""

    def __init__(self):
        self._described: dict[tuple[str, str], tuple[int, bool]] = {}

    def blocks(self, page: str) -> list[Block]:
        """Return the visible blocks, with character references decoded and whitespace collapsed and trimmed."""
        if len(self._described) > _TAG_CACHE_SIZE:
            self._described.clear()
        self._open, self._open_tags = [_Element("", 0, 0, 0, False)], Counter()
        self._blocks, self._pieces, self._link_chars, self._lowest = [], [], 0, 1

        parts = ["", None, None, *_MARKUP.split(page)]
        for tag, attributes, text in zip(parts[1::4], parts[2::4], parts[3::4]):
            if tag and tag[0] == "/":
                self._end(tag[1:].lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text and not self._open[-1].is_hidden:
                self._pieces.append(text)
                if self._open_tags.get("a"):
                    self._link_chars += len(text)
        self._finish_block()
        return self._blocks

    def _start(self, tag: str, attributes: str) -> None:
        if (tag, attributes) not in self._described:
            self._described[tag, attributes] = _classify_start_tag(tag, attributes)
        flags, is_hidden = self._described[tag, attributes]
        if flags:
            self._finish_block()
            if (
                self._open_tags.get("p")
                and self._open[-1].tag not in vocabulary.SKIPPED_TAGS
            ):
                self._close("p")
            while self._open[-1].tag in vocabulary.CLOSED_BY.get(tag, ()):
                self._close(self._open[-1].tag)
        is_link = tag == "a" and "href" in attributes.lower()
        if tag == "br":
            self._break_line()
        elif tag not in vocabulary.VOID_TAGS and (
            flags or is_link or is_hidden or self._open[-1].is_hidden
        ):
            if flags or not attributes.endswith("/"):
                _, path, leaf, nearest, parent_hidden = self._open[-1]
                self._open.append(
                    _Element(
                        tag,
                        path | flags,
                        flags or leaf,
                        flags & ANY_CUE_MASK or nearest,
                        is_hidden or parent_hidden,
                    )
                )
                self._open_tags[tag] += 1

    def _break_line(self) -> None:
        """Treat one ``<br>`` as whitespace. Two in a row end the block, as some pages separate paragraphs that way."""
        last_pieces = self._pieces[-2:]
        if _LINE_BREAK in last_pieces and last_pieces[-1].isspace():
            self._finish_block()
        self._pieces.append(_LINE_BREAK)

    def _end(self, tag: str) -> None:
        if tag in FLAG_MASKS:
            self._finish_block()
        if self._open_tags.get(tag):
            self._close(tag)

    def _close(self, tag: str) -> None:
        """Close the innermost element with this tag, along with any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
        self._lowest = min(self._lowest, len(self._open))

    def _finish_block(self) -> None:
        if not self._pieces:
            return
        raw = "".join(self._pieces)
        decoded = unescape(_OVERLONG_REFERENCE.sub("�", raw)) if "&" in raw else raw
        if text := " ".join(decoded.split()):
            _, path, leaf, nearest, _ = self._open[-1]
            depth = len(self._open)
            num_closed = self._blocks[-1].depth - self._lowest if self._blocks else 0
            self._blocks.append(
                Block(
                    text,
                    path,
                    leaf,
                    nearest,
                    depth,
                    num_closed,
                    self._link_chars / len(raw),
                )
            )
            self._lowest = depth
        self._pieces, self._link_chars = [], 0
