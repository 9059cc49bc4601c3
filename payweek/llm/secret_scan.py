"""Secret scans that also look inside encoded text.

Three detectors run over the whole text.  A worklist then unwraps what the
text encodes: URL escapes, Unicode escapes, base64 runs and the compressed
data in them.  Escapes are decoded in the whole text at once, as a key word and
its value may stand in different words.  Base64 may be wrapped in lines, follow
a path or hold unreadable bytes.  Each decoded layer is scanned with the
same detectors and unwrapped again, until nothing new appears; a layer met
before at the same place is left out, so a text that decodes to itself ends.
Every layer remembers the part of the original text it came from, which gives
the finds of all layers their place in the original.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, functions as F

KINDS = ("assign", "access", "hex")
WORDS = (b"password", b"passwd", b"secret", b"token", b"api_key", b"apikey")
ASSIGN = re.compile("(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{16,}")
ESCAPE_STARTS = re.compile(r"[%\\]")
ESCAPE = re.compile(r"%([0-9A-Fa-f]{2})|\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
DIGIT = "[A-Za-z0-9+/_-]"
LINE_BREAK = r"[ \t]*+(?:\r?\n|(?:\\r)?\\n)[ \t]*+"
BREAKS = re.compile(LINE_BREAK)
#: The shortest secret has 16 characters, 22 in base64.
SHORTEST, SHORTEST_RUN = 16, 22
#: Long words, and words that go on in the next line.
BASE64 = re.compile(f"(?<!{DIGIT})(?={DIGIT}{{{SHORTEST_RUN}}}|{DIGIT}++{LINE_BREAK}{DIGIT}){DIGIT}++(?:{LINE_BREAK}{DIGIT}++)*+")
READABLE = re.compile(rb"[\t-\r\x20-\x7e]{%d,}" % SHORTEST)
COMPRESSED = re.compile(rb"(\x1f\x8b\x08)|(\x78[\x01\x5e\x9c\xda])|(BZh[1-9])|\xfd7zXZ\x00")
UNPACKERS = {1: lambda: zlib.decompressobj(31), 2: zlib.decompressobj, 3: bz2.BZ2Decompressor, None: lzma.LZMADecompressor}
#: Compressed bytes unpacked at once.
STEP = 4096
#: Length that all unpacked layers of one text may reach together; guards workers against archive bombs.
MOST_BYTES = 1 << 28


def plain_finds(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the detectors find in this very text."""
    found = []
    low = text.encode("utf-8", "replace").lower()
    if any(word in low for word in WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


class Layer:
    """Text joined from pieces of another one.  Piece i begins at ``offsets[i]`` and
    stands for ``starts[i]`` to ``ends[i]`` there: either the same characters, or
    one character for a whole escape."""

    def __init__(self, text: str, offsets: list[int], starts: list[int], ends: list[int]):
        self.text, self.offsets, self.starts, self.ends = text, offsets, starts, ends

    def span(self, start: int, end: int) -> tuple[int, int]:
        first, last = bisect_right(self.offsets, start) - 1, bisect_left(self.offsets, end) - 1
        return self.starts[first] + start - self.offsets[first], self.ends[last] - (self.offsets[last + 1] - end)

    def pieces(self, start: int, end: int) -> tuple[int, int]:
        """Place of the whole pieces that hold these characters."""
        return self.starts[bisect_right(self.offsets, start) - 1], self.ends[bisect_left(self.offsets, end) - 1]


def as_it_is(text: str) -> Layer:
    return Layer(text, [0, len(text)], [0], [len(text)])


def unescaped(text: str) -> Layer:
    """The whole text with all escapes decoded, also those that only appear by decoding others.

    Read from the right, so that what follows an escape is decoded already and
    nested escapes take linear time.  The detectors know ASCII only; other
    characters become U+FFFD."""
    pieces, until = [], len(text)  # (character, or None for unchanged text; start; end), the leftmost last

    def following() -> str:
        found = ""
        for character, start, end in reversed(pieces):
            found += character or text[start:min(end, start + 5)]
            if len(found) >= 5:
                break
        return found[:5]

    def take(count: int) -> int:
        while True:
            character, start, end = pieces.pop()
            length = 1 if character else end - start
            if length > count:
                pieces.append((None, start + count, end))
                return start + count
            count -= length
            if not count:
                return end

    for at in [x.start() for x in ESCAPE_STARTS.finditer(text)][::-1]:
        if at + 1 < until:
            pieces.append((None, at + 1, until))
        character, end = text[at], at + 1
        while character in "%\\" and (escape := ESCAPE.match(character + following())):
            end = take(len(escape[0]) - 1)
            code = int(escape[1] or escape[2] or escape[3], 16)
            character = chr(code) if code < 128 else "\ufffd"
        pieces.append((character, at, end))
        until = at
    if until:
        pieces.append((None, 0, until))
    pieces.reverse()
    parts = [character or text[start:end] for character, start, end in pieces]
    return Layer("".join(parts), [0, *accumulate(map(len, parts))], [x[1] for x in pieces], [x[2] for x in pieces])


def unwrapped(text: str, start: int, end: int) -> Layer:
    """The lines of a base64 run joined."""
    breaks = [x.span() for x in BREAKS.finditer(text, start, end)]
    starts, ends = [start, *(x[1] for x in breaks)], [*(x[0] for x in breaks), end]
    parts = [text[x:y] for x, y in zip(starts, ends)]
    return Layer("".join(parts), [0, *accumulate(map(len, parts))], starts, ends)


def streams(data: bytes, room: int) -> Iterator[tuple[int, int, bytes]]:
    """(start, end, content) of all compressed data, wherever it begins; of cut-off data what is there."""
    at = 0
    while room > 0 and (magic := COMPRESSED.search(data, at)):
        unpacker, content, end = UNPACKERS[magic.lastindex](), [], magic.start()
        try:
            while end < len(data) and not unpacker.eof and room > 0:
                content.append(unpacker.decompress(data[end:end + STEP]))
                room -= len(content[-1])
                end = min(end + STEP, len(data))
        except (zlib.error, lzma.LZMAError, OSError, EOFError):
            pass
        end -= len(unpacker.unused_data)
        at = end if unpacker.eof else magic.start() + 1
        if any(content):
            yield magic.start(), end, b"".join(content)


def from_base64(run: Layer) -> Iterator[tuple[bytes, Callable]]:
    """The bytes of a run read from each of its first four characters, as a path
    or a word may stand before the encoded text, and a function from their
    positions to the place of the lines that hold them."""
    digits = run.text.replace("-", "+").replace("_", "/")
    for skip in range(4):
        length = len(digits) - skip
        data = base64.b64decode(digits[skip:len(digits) - (length % 4 == 1)] + "=" * (-length % 4 % 3))
        yield data, lambda start, end, skip=skip: run.pieces(skip + start * 4 // 3, skip - (-end * 4 // 3))


def escaped_finds(layer: Layer) -> Iterator[tuple[int, int, int]]:
    """Finds that hold a decoded escape; all others are finds of the text before.
    A key word with a short value may itself be the value of another: ``token: password: ...``."""
    found, at = [x for x in plain_finds(layer.text) if x[1]], 0
    while match := ASSIGN.search(layer.text, at):
        long = len(match[2]) >= 12
        found += [(match.start(), 0, match.end())] * long
        at = match.end() if long else match.start(2)
    for start, kind, end in found:
        first, last = layer.span(start, end)
        if last - first != end - start:
            yield first, kind, last


def find_secrets(text: str) -> list[dict]:
    """All finds by start, kind and end.  ``decoded`` marks those that only a decoded layer shows."""
    found = {x: False for x in plain_finds(text)}
    # Texts still to unwrap, each with a function from its positions to those of the original.
    work, seen, room = [(text, lambda start, end: (start, end))], set(), MOST_BYTES + 4 * len(text)

    def is_new(content: str | bytes, place: tuple[int, int]) -> bool:
        nonlocal room
        if room <= 0 or (place, content) in seen:
            return False
        seen.add((place, content))
        room -= len(content)
        return True

    def read(data: bytes, place: Callable) -> None:
        blobs = [(data, place)]
        while blobs:
            data, place = blobs.pop()
            for part in READABLE.finditer(data):
                inner, within = part[0].decode("ascii"), lambda start, end, place=place, at=part.start(): place(at + start, at + end)
                if is_new(inner, within(0, len(inner))):
                    work.append((inner, within))
                    for start, kind, end in plain_finds(inner):
                        start, end = within(start, end)
                        found.setdefault((start, kind, end), True)
            for start, end, content in streams(data, room):
                whole = place(start, end)
                if is_new(content, whole):
                    blobs.append((content, lambda start, end, whole=whole: whole))

    while work:
        text, place = work.pop()
        layers = [as_it_is(text)]
        if ESCAPE.search(text):
            layers.append(unescaped(text))
            for start, kind, end in escaped_finds(layers[1]):
                start, end = place(start, end)
                found.setdefault((start, kind, end), True)
        for layer in layers:
            for match in BASE64.finditer(layer.text):
                run = unwrapped(layer.text, *match.span())
                for data, lines in from_base64(run) if len(run.text) >= SHORTEST_RUN else ():
                    read(data, lambda start, end, layer=layer, lines=lines, place=place: place(*layer.span(*lines(start, end))))
    return [{"kind": KINDS[kind], "start": start, "end": end, "decoded": found[start, kind, end]}
            for start, kind, end in sorted(found)]


FINDS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("decoded", pa.bool_())]))


def secrets_of(texts: pa.Array) -> pa.Array:
    return pa.array([find_secrets(x.as_py() or "") for x in texts], FINDS)


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, end, decoded), in code points, end exclusive; empty for a null text."""
    return F.arrow_udf(secrets_of, "array<struct<kind: string, start: bigint, end: bigint, decoded: boolean>>")(text)


def redacted_texts(texts: pa.Array) -> pa.Array:
    def redacted(text: str) -> str:
        parts, at = [], 0
        for find in find_secrets(text):
            if find["start"] >= at:
                parts += [text[at:find["start"]], "[secret]"]
            at = max(at, find["end"])
        return "".join([*parts, text[at:]])
    return pa.array([None if x.as_py() is None else redacted(x.as_py()) for x in texts], pa.string())


def redact_secrets(text: Column) -> Column:
    """The text with every find replaced by ``[secret]``; null stays null."""
    return F.arrow_udf(redacted_texts, "string")(text)
