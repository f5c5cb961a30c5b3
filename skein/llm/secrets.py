"""Secrets in texts, also where they are encoded.

Every text starts a worklist.  A layer is scanned for secrets; every encoded stretch in
it (percent escapes, ``\\uXXXX`` escapes, base64, also wrapped over lines, and gzip or
zlib data inside base64) is unwrapped and becomes a new layer, until nothing new appears.
A layer whose content was seen before at the same place is not scanned again, which ends
cycles.  Spans found in a layer are mapped back to the original text: exactly through
escapes, to the whole encoded stretch through base64.
"""

from __future__ import annotations

import base64
import io
import re
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_VALUE = 8

ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
# The last line may be short if nothing but padding follows it.
WRAPPED = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[ \t]*[A-Za-z0-9+/_-]{16,})*"
                     r"""(?:\r?\n[ \t]*[A-Za-z0-9+/_-]{1,15}(?==|[ \t]*(?:[\r\n"']|\Z)))?={0,2}""")
NOT_BASE64 = re.compile(r"[\s=]+")
# Compressed data is scanned in parts, so that a tiny text cannot fill the memory.  What
# two parts have in common keeps secrets whole that lie across a cut.
PART = 4 << 20
OVERLAP = 1 << 20

SPANS = "array<struct<kind:string,start:int,end:int,depth:int>>"


def scan(text: str) -> list[tuple[str, int, int]]:
    """Leftmost non-overlapping secrets of each kind as ``(kind, start, end)``."""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text)
             if m.end(2) - m.start(2) >= MIN_VALUE]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return found


class Origin:
    """Where the characters of a layer came from in the layer around it.

    Characters whose sources follow each other and are equally wide form one run, so a
    long text with few escapes takes little memory.
    """

    def __init__(self, outer: Origin | None):
        self.outer = outer  # the origin of the layer around; None: the text itself
        self.length = 0
        self.at, self.source, self.width, self.step = (array("q") for _ in range(4))

    def add(self, count: int, source: int, width: int, step: int | None = None) -> None:
        """The next ``count`` characters have sources of ``width`` characters, the first at
        ``source`` and each ``step`` (the width, if not given) after the one before."""
        if count:
            self.at.append(self.length)
            self.source.append(source)
            self.width.append(width)
            self.step.append(width if step is None else step)
            self.length += count

    def _of(self, place: int) -> tuple[int, int]:
        run = bisect_right(self.at, place) - 1
        start = self.source[run] + (place - self.at[run]) * self.step[run]
        return start, start + self.width[run]

    def span(self, start: int, end: int) -> tuple[int, int]:
        """The part of the text itself that holds the characters from ``start`` to ``end``."""
        layer: Origin | None = self
        while layer is not None:
            start, end = layer._of(start)[0], layer._of(end - 1)[1]
            layer = layer.outer
        return start, end


def _unescape(text: str, outer: Origin | None) -> tuple[str, Origin]:
    """The text with its escapes replaced, and where each character came from."""
    out, origin, end = io.StringIO(), Origin(outer), 0
    for m in ESCAPES.finditer(text):
        run = m.group()
        if run[0] == "%":
            raw = bytes.fromhex(run.replace("%", ""))
            decoded = raw.decode("utf-8", "surrogateescape")  # a bad byte: one character
            widths = (3 * len(c.encode("utf-8", "surrogateescape")) for c in decoded)
        else:
            raw = bytes.fromhex(run.replace("\\u", ""))
            decoded = raw.decode("utf-16-be", "surrogatepass")
            widths = (12 if ord(c) > 0xFFFF else 6 for c in decoded)
        out.write(text[end:m.start()])
        out.write(decoded)
        origin.add(m.start() - end, end, 1)
        source = m.start()
        for width, same in groupby(widths):
            count = sum(1 for _ in same)
            origin.add(count, source, width)
            source += count * width
        end = m.end()
    out.write(text[end:])
    origin.add(len(text) - end, end, 1)
    return out.getvalue(), origin


def _decode(run: str) -> bytes:
    """The bytes of a base64 stretch; a character too many at its end is left out."""
    body = NOT_BASE64.sub("", run).replace("-", "+").replace("_", "/")
    body = body[:len(body) - (len(body) % 4 == 1)]
    return base64.b64decode(body + "=" * (-len(body) % 4))


def _compressed(raw: bytes) -> bool:
    return raw[:2] == b"\x1f\x8b" or raw[:1] == b"\x78"


def _stretches(layer: str) -> Iterator[tuple[int, int, bytes]]:
    """``(start, end, bytes)`` of the base64 stretches.  Lines that follow each other are
    one stretch; a line that reads differently by itself is also one of its own."""
    for m in WRAPPED.finditer(layer):
        run = m.group()
        if run.isalpha() and (run.islower() or run.isupper() or run.istitle()):
            continue  # a long word of prose
        yield m.start(), m.end(), _decode(run)
        if "\n" in run:
            before = 0
            for line in BASE64.finditer(layer, m.start(), m.end()):
                raw = _decode(line.group())
                if before % 4 or (before and _compressed(raw)):
                    yield line.start(), line.end(), raw
                before += line.end() - line.start()


def _contents(raw: bytes) -> Iterator[str]:
    """The text that bytes hold, inflated if they are compressed, in overlapping parts.
    Bytes that are not text become replacement characters."""
    tail = b""
    while _compressed(raw):
        unpacker, rest = zlib.decompressobj(47), raw
        try:
            while part := unpacker.decompress(rest, PART):
                yield (tail + part).decode("utf-8", "replace")
                tail, rest = (tail + part)[-OVERLAP:], unpacker.unconsumed_tail
        except zlib.error:
            break  # text that only begins like compressed data, or damaged data
        raw = unpacker.unused_data
    if raw:
        yield (tail + raw).decode("utf-8", "replace")


def _inside(layer: str, origin: Origin | None) -> Iterator[tuple[str, Origin]]:
    """The layers encoded in a layer, with the origin of their characters."""
    for start, end, raw in _stretches(layer):
        for inner in _contents(raw):
            whole = Origin(origin)
            whole.add(len(inner), start, end - start, step=0)
            yield inner, whole
    if ("%" in layer or "\\u" in layer) and ESCAPES.search(layer):
        yield _unescape(layer, origin)


def find_secrets(text: str | None) -> list[tuple[str, int, int, int]]:
    """``(kind, start, end, depth)`` in code points of ``text``; depth 0 is the text
    itself.  A span found at several depths is reported at the smallest."""
    if not text:
        return []
    found = {span: 0 for span in scan(text)}
    work = [_inside(text, None)]  # the layers still to come at each depth
    seen = set()
    while work:
        layer, origin = next(work[-1], (None, None))
        if layer is None:
            work.pop()
            continue
        if not layer or (key := (hash(layer), *origin.span(0, len(layer)))) in seen:
            continue
        seen.add(key)
        for kind, start, end in scan(layer):
            span = kind, *origin.span(start, end)
            found[span] = min(found.get(span, len(work)), len(work))
        work.append(_inside(layer, origin))
    order = {k: i for i, k in enumerate(KINDS)}
    return sorted(((k, s, e, d) for (k, s, e), d in found.items()),
                  key=lambda x: (x[1], order[x[0]], x[2]))


_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32()), ("depth", pa.int32())]))


def secret_spans(text: Column) -> Column:
    """The secrets of a text column as an array of spans; NULL and empty texts have none."""
    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end", "depth"), s))
                          for s in find_secrets(t.as_py())] for t in texts], _ARROW_SPANS)
    return spans(text)


def redact(text: str | None, mark: str = "[SECRET]") -> str | None:
    """``text`` with every secret, encoded or not, replaced by ``mark``."""
    if not text:
        return text
    out, end = [], 0
    for _, start, stop, _ in find_secrets(text):
        if start >= end:
            out += [text[end:start], mark]
        end = max(end, stop)
    return "".join(out) + text[end:]


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the secrets in column ``text`` replaced; every row and column stays."""
    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([redact(t.as_py()) for t in texts], pa.string())
    return docs.withColumn(text, clean(F.col(text)))
