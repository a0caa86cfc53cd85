"""Typed content parts of a chat turn, and a visitor that renders them as text and placeholders."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from xml.sax import saxutils

PARTS_TYPE = (
    "array<struct<type string, text string, uri string, "
    "width bigint, height bigint, seconds double, pages bigint>>"
)


def escape(text: str) -> str:
    """XML-escape text so that it cannot be mistaken for turn tags or placeholders."""
    return saxutils.escape(text)


def unescape(text: str) -> str:
    """Reverse `escape`."""
    return saxutils.unescape(text)


class PartVisitor(Protocol):
    """Visitor interface with one method per content part type."""

    def visit_text(self, part: "Text") -> None: ...

    def visit_image(self, part: "Image") -> None: ...

    def visit_audio(self, part: "Audio") -> None: ...

    def visit_document(self, part: "Document") -> None: ...


@dataclass(frozen=True)
class Text:
    text: str

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    uri: str | None
    width: int
    height: int

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    uri: str | None
    seconds: float

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    uri: str | None
    pages: int

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


def typed_part(stored: Mapping | None) -> Text | Image | Audio | Document:
    """Parse a part struct. Unknown types become `Document` if they have a uri, else `Text`."""
    stored = stored or {}
    kind, uri = stored.get("type"), stored.get("uri")
    if kind == "image":
        return Image(uri, stored.get("width") or 0, stored.get("height") or 0)
    if kind == "audio":
        return Audio(uri, stored.get("seconds") or 0.0)
    if kind == "document" or (uri and kind != "text"):
        return Document(uri, stored.get("pages") or 0)
    return Text(stored.get("text") or "")


@dataclass(frozen=True)
class TokenRates:
    """Token cost per unit of each attachment type. A missing or invalid size counts as one unit."""

    tile_pixels: int = 512
    per_tile: int = 256
    per_second: int = 25
    per_page: int = 768


@dataclass
class TurnRenderer:
    """Renders each turn as `<turn>role<body>content</turn>` followed by a newline.

    Attachments become sequentially numbered placeholders such as `<image:2>`. `loss_spans` holds
    the code point ranges that contribute to the training loss: the text parts of `trained_role`.
    """

    rates: TokenRates
    trained_role: str
    length: int = 0
    turns: int = 0
    loss_spans: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    _pieces: list[str] = field(default_factory=list)
    _is_trained: bool = False

    @property
    def text(self) -> str:
        """The text rendered so far."""
        return "".join(self._pieces)

    def between_attachments(self) -> list[str]:
        """Split `text` at attachment placeholders and return the segments to tokenize."""
        text = self.text
        starts = [0, *(attachment["end"] for attachment in self.attachments)]
        ends = [*(attachment["start"] for attachment in self.attachments), len(text)]
        return [text[start:end] for start, end in zip(starts, ends)]

    def add_turn(self, role: str, parts: list[Text | Image | Audio | Document]) -> None:
        """Render one turn and append it to the output."""
        self.turns += 1
        self._is_trained = role == self.trained_role
        self._write(f"<turn>{escape(role)}<body>")
        for part in parts:
            part.accept(self)
        self._write("</turn>\n")

    def visit_text(self, part: Text) -> None:
        span = self._write(escape(part.text))
        if self._is_trained and part.text:
            self.loss_spans.append(span)

    def visit_image(self, part: Image) -> None:
        tiles_x, tiles_y = (
            _to_unit_count(pixels / self.rates.tile_pixels)
            for pixels in (part.width, part.height)
        )
        self._attach("image", part.uri, tiles_x * tiles_y * self.rates.per_tile)

    def visit_audio(self, part: Audio) -> None:
        self._attach(
            "audio", part.uri, _to_unit_count(part.seconds) * self.rates.per_second
        )

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document", part.uri, _to_unit_count(part.pages) * self.rates.per_page
        )

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        span = self._write(f"<{kind}:{len(self.attachments) + 1}>")
        self.attachments.append(
            {"kind": kind, "uri": uri, "n_tokens": n_tokens, **span}
        )

    def _write(self, text: str) -> dict:
        self._pieces.append(text)
        self.length += len(text)
        return {"start": self.length - len(text), "end": self.length}


def _to_unit_count(amount: float) -> int:
    return math.ceil(amount) if 0 < amount < 2**24 else 1
