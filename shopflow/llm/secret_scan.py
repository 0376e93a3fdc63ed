"""Finding secrets in text.

Three patterns find assigned passwords and tokens, access keys and long hexadecimal strings.
Other strings are judged by how new they are: behind a word like "key" or "secret", a string
that zstandard can't shorten although it knows common identifiers and the text around is random
enough to be a secret. Names before a "=" and further copies of the string don't count. Lines of
a wrapped string, such as a private key, are judged together, and lines that follow on a string
are looked at too. Assigned values with marks such as "!" are judged in the same way; UUIDs, mail
addresses and paths of words are no secrets.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")

# These run on bytes in lower case, which have the same length.
_ASSIGN = re.compile(rb"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([a-z0-9+/_.=-]+)")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]{16,}")
MIN_ASSIGNED = 12
MIN_ACCESS = 18

_SENSITIVE = re.compile(rb"password|passwd|passphrase|secret|token|api.?key|credential|private.?key|bearer|authorization|signature|akia")
#: A "=" belongs to the string only as padding at its end. The n of an escaped line break doesn't.
_CANDIDATE = re.compile(rb"(?<!\\)[A-Za-z0-9+/_~-]{20,}(?:={1,2}(?![A-Za-z0-9+/_=~-]))?")
#: A string that fills the next line, but for quotes and marks; line breaks may be escaped.
_NEXT_LINE = re.compile(
    rb"[\x20\t\"'\\,+]*(?:\r?\n|(?:\\r)?\\n)[\x20\t\"'>#*]*([A-Za-z0-9+/_~-]++={0,2}+)(?=[\x20\t\"'`,;+]*(?:[\r\n\\]|\Z))"
)
MIN_CANDIDATE = 20
#: An assigned value that holds marks, as password generators make them, up to its closing quote or the next space.
_MARKED = re.compile(rb"[:=]\x20*([\"'`]?)(?=[A-Za-z0-9+/_~.-]*[!@#$%^&*?])([A-Za-z0-9+/_~.!@#$%^&*?-]{16,128})\1(?=[\s,;)}\]]|\Z)")
_PLAIN = re.compile(rb"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[a-z0-9_.+-]+@[a-z0-9-]+(?:\.[a-z0-9-]+)+", re.IGNORECASE)
#: In random strings, capitals, small letters and digits take turns at many places; in joined words at few.
_TURN = re.compile(rb"(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[a-z0-9]|(?<=[0-9])[A-Za-z]")
MIN_TURNS = 0.2
#: Bytes after a sensitive word in which a string is looked at.
REACH = 64
#: Bytes of text on both sides that the compressor knows.
AROUND = 256
#: Compressed bytes per byte that a string must add at least.
MIN_NOVELTY = 0.8

#: Parts of common identifiers in code and settings.
IDENTIFIERS = (
    "access account address admin api application array async auth authorization aws base64 bearer bool buffer build bytes cache callback "
    "certificate char class client cloud com config connection const content context cookie count create credentials data database date "
    "default delete description dev development document domain email enabled encoding endpoint env error event example export false field "
    "file format function get github google grant_type handler hash header host http https id image import index init int interface item json "
    "key language length level list local log login main manager map max message method min mode model module name namespace network new null "
    "number object option order org output package page parameter password path port prefix private process production project property "
    "protocol provider public query read redirect_uri refresh region register release remote request resource response result return role root "
    "scope secret security select server service session set settings signature size source ssh-rsa start state status storage string system "
    "table target temp test text time timeout timestamp title token true type undefined update url user username utf-8 value variable version "
    "view void web width window write www xml 0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ"
)


class Novelty:
    """Compressed bytes that a string adds to the text around it."""

    def __init__(self, identifiers: str = IDENTIFIERS):
        known = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._compressor = zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False, write_checksum=False)

    def of(self, string: bytes, around: bytes) -> float:
        return (len(self._compressor.compress(around + string)) - len(self._compressor.compress(around))) / len(string)


def _wrapped(text: bytes, start: int) -> list[tuple[int, int]]:
    """The string at ``start`` and the lines it goes on in: all equally long, but for a shorter last one."""
    lines = [_CANDIDATE.match(text, start).span()]
    width = lines[0][1] - start
    while lines[-1][1] - lines[-1][0] == width and (more := _NEXT_LINE.match(text, lines[-1][1])):
        if len(more[1]) > width or len(more[1]) < MIN_CANDIDATE and len(lines) == 1:
            break
        lines.append(more.span(1))
    return lines


def _around(text: bytes, lines: list[tuple[int, int]]) -> bytes:
    """The text on both sides of a string, without other copies of its lines."""
    start, end = lines[0][0], lines[-1][1]
    width = lines[0][1] - start
    # Copies may reach over the border of what is known.
    before, after = text[max(0, start - AROUND - width) : start], text[end : end + AROUND + width]
    for a, b in lines:
        if b - a >= MIN_CANDIDATE:
            copy = text[a:b].rstrip(b"=")
            before, after = (side.replace(copy, bytes(len(copy))) for side in (before, after))
    return (before[-AROUND:] + after[:AROUND]).replace(b"\0", b"")


def _beside(text: bytes, start: int, end: int) -> bytes:
    """The text on both sides of a value, without other copies of it."""
    width = end - start
    before, after = (side.replace(text[start:end], b"") for side in (text[max(0, start - AROUND - width) : start], text[end : end + AROUND + width]))
    return before[-AROUND:] + after[:AROUND]


def _mixed(string: bytes) -> bool:
    """Whether a string has letters and digits, and isn't a UUID, a mail address or a path of words."""
    if not re.search(rb"[0-9]", string) or not re.search(rb"[A-Za-z]", string) or _PLAIN.fullmatch(string):
        return False
    return string.count(b"/") < 2 or _takes_turns(string)


def _takes_turns(string: bytes) -> bool:
    return len(_TURN.findall(string)) >= MIN_TURNS * len(string)


def _novel(text: bytes, lines: list[tuple[int, int]], known: list[bool], novelty: Novelty, least: float) -> list[tuple[int, int]]:
    """Spans of a string's lines that are random enough: all that aren't known if they are on the whole, else single ones."""
    if all(known):
        return []
    around = _around(text, lines)
    new = [0.0 if k else novelty.of(text[a:b], around) * (b - a) for (a, b), k in zip(lines, known, strict=True)]
    size = sum(b - a for (a, b), k in zip(lines, known, strict=True) if not k)
    if sum(new) < least * size or not _mixed(text[lines[0][0] : lines[-1][1]]):
        return [(a, b) for (a, b), n in zip(lines, new, strict=True) if b - a >= MIN_CANDIDATE and n >= least * (b - a) and _mixed(text[a:b])]
    spans, joined = [], False
    for (a, b), k in zip(lines, known, strict=True):
        if not k:
            spans.append((spans.pop()[0] if joined else a, b))
        joined = not k
    return spans


def find_spans(text: bytes, novelty: Novelty, least: float = MIN_NOVELTY) -> list[tuple[int, int, int]]:
    """Start, kind and end of every secret in UTF-8 text, in bytes, sorted."""
    lower = text.lower()
    found = []
    if b"=" in text or b":" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(lower) if len(m[1]) >= MIN_ASSIGNED]
    if b"AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    found.sort()
    starts, ends = [a for a, _, _ in found], list(accumulate((b for _, _, b in found), max))
    reached = 0
    for word in _SENSITIVE.finditer(lower):
        reached, stop = max(word.start(), reached), word.end() + REACH
        while m := _CANDIDATE.search(text, reached, stop):
            lines = _wrapped(text, m.start())
            before = [bisect_left(starts, b) for _, b in lines]
            known = [k > 0 and ends[k - 1] > a for (a, _), k in zip(lines, before, strict=True)]
            found += [(a, 3, b) for a, b in _novel(text, lines, known, novelty, least)]
            reached = lines[-1][1]
            # What follows on a string is looked at however far the word is: its value or the next line.
            more = _CANDIDATE.match(text, reached + 1) if text[reached : reached + 1] == b"=" else _NEXT_LINE.match(text, reached)
            stop = max(stop, more.end() if more else 0)
    return sorted(found + _marked(text, lower, found, novelty, least))


def _marked(text: bytes, lower: bytes, found: list[tuple[int, int, int]], novelty: Novelty, least: float) -> list[tuple[int, int, int]]:
    """Random values with marks that are assigned shortly after a sensitive word and not found yet."""
    spans, reached = {}, 0
    for word in _SENSITIVE.finditer(lower):
        value = _MARKED.search(text, max(word.end(), reached), word.end() + REACH + 128)
        if value and value.start(2) <= word.end() + REACH:
            reached = value.end()
            spans[value.span(2)] = value[2]
    new = [(a, b) for (a, b), value in spans.items() if _mixed(value) and _takes_turns(value) and novelty.of(value, _beside(text, a, b)) >= least]
    return [(a, 3, b) for a, b in new if not any(start <= a and b <= end for start, _, end in found)]


def find_secrets(docs: DataFrame, least: float = MIN_NOVELTY) -> DataFrame:
    """Adds ``secrets`` to every document: the kind, start and end of each, in code points, the end exclusive.

    They are sorted by start, then in the order of ``KINDS``. NULL and empty texts have none. A
    column of ``docs`` with that name is replaced.
    """

    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        novelty = Novelty()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for column in columns:
            rows = []
            for value in column:
                text = value.as_buffer().to_pybytes() if value.is_valid else b""
                spans = find_spans(text, novelty, least)
                if spans:
                    points = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
                    spans = [{"kind": KINDS[k], "start": int(points[a]), "end": int(points[b])} for a, k, b in spans]
                rows.append(spans)
            yield pa.array(rows, kind)

    scan.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    found = F.arrow_udf(scan, "array<struct<kind: string, start: bigint, end: bigint>>").asNondeterministic()
    others = [name for name in docs.columns if name.lower() != "secrets"]
    return docs.select(*(docs[name] for name in others), found("text").alias("secrets"))
