"""Finding credentials in documents, also where they are encoded.

A document is a first layer of text. Every layer is searched for credentials, then for
encoded parts: URL and Unicode escapes, base64, and compressed data inside either. What
they hold becomes a further layer, until nothing new comes up. Each layer knows which
characters of the document its own characters come from, so every finding is reported
as a span of the document.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zilex.llm.sizes import limit_batches

KINDS = ("assign", "access", "hex")

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
# Wherever a long enough hex run, access key or base64 value stands, so does this.
_LONG = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
# The next line of a base64 value that is broken into lines.
_NEXT_LINE = re.compile(r"[ \t]*\r?\n[ \t]*([A-Za-z0-9+/_-]++={0,2})")
# An escaped escape character, escaped again and again: all but its last layer go at once.
_URL = re.compile(r"(%25)(?:25)+|(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"(\\u005[cC])(?:u005[cC])+|(\\x5[cC])(?:x5[cC])+|\\u\{([0-9A-Fa-f]{1,6})\}|\\U([0-9A-Fa-f]{8})|\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")

Span = tuple[int, int]
Origin = Callable[[int, int], Span]


def find_plain(text: str, long_runs: list[re.Match]) -> Iterator[tuple[str, int, int]]:
    """Credentials written out in ``text``: kind, start, end."""
    folded = text.lower()
    if any(name in folded for name in _NAMES):
        for m in _ASSIGN.finditer(text):
            if m.end(1) - m.start(1) >= 12:
                yield "assign", *m.span()
    for run in long_runs:
        if "AKIA" in run[0]:
            for m in _ACCESS.finditer(text, *run.span()):
                if m.end() - m.start() >= 18:
                    yield "access", *m.span()
        for m in _HEX.finditer(text, *run.span()):
            yield "hex", *m.span()


def _unpack(data: bytes, unpacker: Callable) -> bytes:
    """All members of compressed data, up to the first that is damaged."""
    parts = []
    while data:
        member = unpacker()
        try:
            parts.append(member.decompress(data))
        except (zlib.error, OSError, lzma.LZMAError, EOFError):
            break
        data = member.unused_data.lstrip(b"\0")  # members may be padded
    return b"".join(parts)


def _is_text(text: str) -> bool:
    """Whether at most a tenth of the characters are controls or unassigned."""
    if text.isprintable():
        return text != ""
    odd = sum(c not in "\t\n\r" and unicodedata.category(c) in ("Cc", "Cn", "Co") for c in text)
    return 10 * odd <= len(text)


def _plain_text(data: bytes) -> str | None:
    """The text that bytes hold, unpacked as often as they are compressed; None if none."""
    seen = set()
    while data not in seen:
        seen.add(data)
        if data[:2] == b"\x1f\x8b":
            data = _unpack(data, lambda: zlib.decompressobj(31)) or data
        elif data[:1] == b"\x78" and len(data) > 2 and int.from_bytes(data[:2]) % 31 == 0:
            data = _unpack(data, zlib.decompressobj) or data
        elif data[:3] == b"BZh":
            data = _unpack(data, bz2.BZ2Decompressor) or data
        elif data[:6] == b"\xfd7zXZ\x00":
            data = _unpack(data, lzma.LZMADecompressor) or data
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return None
    return text if _is_text(text) else None


def _from_base64(layer: str, lines: list[Span]) -> tuple[str, Origin] | None:
    """What a base64 value on one or more lines holds. Plain ASCII is traced to its own
    characters."""
    value = "".join(layer[a:b] for a, b in lines)
    body = value.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        data = base64.b64decode(body + "=" * (-len(body) % 4))
    except binascii.Error:
        return None
    text = _plain_text(data)
    if text is None:
        return None
    if text.isascii() and len(text) == len(data):
        begins = list(accumulate((b - a for a, b in lines[:-1]), initial=0))

        def place(i: int) -> int:
            line = bisect_right(begins, i) - 1
            return lines[line][0] + i - begins[line]

        return text, lambda a, b: (place(a * 4 // 3), place(min(len(value), -(-b * 4 // 3)) - 1) + 1)
    return text, lambda a, b: (lines[0][0], lines[-1][1])


def _from_wrapped_base64(layer: str, long_runs: list[re.Match]) -> Iterator[tuple[str, Origin]]:
    """What base64 values hold that are broken into lines, all of one length but the
    first and the last. A word on the line before or after a value is not part of it."""
    done = 0
    for run in long_runs:
        if run.start() < done:
            continue
        lines = [run.span()]
        while layer[lines[-1][1] - 1] != "=" and (m := _NEXT_LINE.match(layer, lines[-1][1])):
            lines.append(m.span(1))
            (a, b), (c, d) = lines[-2:]
            if len(lines) > 2 and d - c != b - a:
                break
        if len(lines) == 1:
            continue
        done = lines[-1][0]
        for part in (lines, lines[:-1], lines[1:], lines[1:-1]):
            if len(part) > 1 and (found := _from_base64(layer, part)):
                done = part[-1][1]
                yield found
                break


def _url_bytes(m: re.Match) -> str:
    if m[1]:
        return m[1]
    data = bytes.fromhex(m[0].replace("%", ""))
    return _plain_text(data) or data.decode("utf-8", "replace")


def _unicode_character(m: re.Match) -> str:
    if m[1] or m[2]:
        return m[1] or m[2]
    code = int(next(filter(None, m.groups())), 16)
    return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else "�"


def _unescape(text: str, pattern: re.Pattern, decode: Callable[[re.Match], str]) -> tuple[str, Origin] | None:
    """``text`` with its escapes replaced; None without any."""
    parts, places = [], [(0, 0, 0)]  # place in the new text, source start, source end if escaped
    size = last = 0
    for m in pattern.finditer(text):
        value = decode(m)
        parts += [text[last : m.start()], value]
        size += m.start() - last
        places.append((size, m.start(), m.end()))
        size += len(value)
        last = m.end()
        places.append((size, last, 0))
    if last == 0:
        return None
    parts.append(text[last:])
    starts = [p[0] for p in places]

    def origin(a: int, b: int) -> Span:
        at, source, escaped = places[bisect_right(starts, a) - 1]
        start = source if escaped else source + a - at
        at, source, escaped = places[bisect_right(starts, b - 1) - 1]
        return start, escaped or source + b - at

    return "".join(parts), origin


def _traced(a: int, b: int, origins: tuple) -> Span:
    """Where a span of a layer stands in the text, through all layers between them."""
    while origins:
        origin, origins = origins
        a, b = origin(a, b)
    return a, b


def find_secrets(text: str) -> list[tuple[str, int, int, int]]:
    """Credentials in all layers of ``text`` as (kind, start, end, layer), by start and
    kind. Layer 0 is the text itself; a deeper finding with the span and kind of one
    found before is left out."""
    found: dict[tuple[str, int, int], int] = {}
    layers: list[tuple[str, int, tuple]] = [(text, 0, ())]
    seen = set()
    for layer, depth, origins in layers:  # grows while it is read
        key = layer, _traced(0, len(layer), origins) if layer else (0, 0)
        if key in seen:
            continue
        seen.add(key)
        long_runs = list(_LONG.finditer(layer))
        for kind, a, b in find_plain(layer, long_runs):
            found.setdefault((kind, *_traced(a, b, origins)), depth)
        # Each line may also be a value of its own.
        inner = [_from_base64(layer, [run.span()]) for run in long_runs]
        inner += _from_wrapped_base64(layer, long_runs)
        if "%" in layer:
            inner.append(_unescape(layer, _URL, _url_bytes))
        if "\\" in layer:
            inner.append(_unescape(layer, _UNICODE, _unicode_character))
        for part in filter(None, inner):
            layers.append((part[0], depth + 1, (part[1], origins)))
    return [
        (kind, start, end, depth)
        for (kind, start, end), depth in sorted(found.items(), key=lambda x: (x[0][1], KINDS.index(x[0][0]), x[0][2]))
    ]


_FINDING = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("layer", pa.int32())])


def _scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    names = [f.name for f in _FINDING]
    for batch in batches:
        rows = [[dict(zip(names, x)) for x in find_secrets(text.as_py() or "")] for text in batch]
        yield pa.array(rows, pa.list_(_FINDING))


def scan_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``secrets``: array of (kind, start, end, layer) for each whole text.

    start and end count characters (code points) of the text, end exclusive. kind is
    ``assign`` (a named password, secret, token or key with a value of 12 or more
    characters), ``access`` (an access key id) or ``hex`` (16 or more hex digits).
    layer is 0 for what stands in the text as it is, else how many encodings deep it
    was found. Null and empty texts give an empty array.
    """
    limit_batches(docs.sparkSession)
    scan = F.arrow_udf(_scan, "array<struct<kind:string,start:int,end:int,layer:int>>")
    return docs.withColumn("secrets", scan(text_col))
