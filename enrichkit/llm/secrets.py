"""Find credentials in text, linking the parts that make a weak candidate a secret.

Some credentials are plain by their form.  Others come in parts: a random string
means little alone, but beside an access identifier and an endpoint it is a working
login.  Weak parts are therefore joined by position: a candidate is reported only if a
part that complements it lies in the same scope, the lines around it.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from enrichkit.llm.texts import map_texts

# Reported wherever they occur.
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# Weak parts: a random-looking string, a named user or client, an address to log in to.
KEY = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{32,}+={0,2}+(?![A-Za-z0-9+/_=-])")
# Encoded files rather than keys: runs of more than 88 characters that fill several lines or follow "base64,".
LONG_KEY = 88
ENCODED = re.compile(r"(?:^[\x20\t]*+[A-Za-z0-9+/_=-]{89,}+[\x20\t\r]*+(?:\n|\Z)){4,}+|(?i:base64,)[A-Za-z0-9+/_=-]{89,}+", re.M)
IDENTITY = re.compile(r"""(?i:user(?:name)?|login|client_?id|account|access_?key_?id)["']?\x20*[:=]\x20*["']?"""
                      r"([A-Za-z0-9@+/_.-]{3,})", re.ASCII)
ENDPOINT = re.compile(r"(?:https?|ftp|ssh|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[A-Za-z0-9@:._-]+", re.ASCII)

KINDS = ["assign", "access", "hex", "key", "identity", "endpoint"]
SCOPE_CHARS = 300
SCOPE_LINES = 4


class Span(NamedTuple):
    """A finding: code points from start up to end."""

    start: int
    kind: int  # place in KINDS
    end: int


def plain_secrets(text: str) -> list[Span]:
    """Credentials told by their own form."""
    found = [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def looks_random(word: str) -> bool:
    """Upper case, lower case and digits mixed, as in generated keys."""
    return any(c.isdigit() for c in word) and any(c.islower() for c in word) and any(c.isupper() for c in word)


def merged(spans: Sequence[Span]) -> list[Span]:
    """Spans in text order, overlapping ones as one; it lies on one line, as they do."""
    out: list[Span] = []
    for span in spans:
        if out and span.start <= out[-1].end:
            out[-1] = out[-1]._replace(end=max(out[-1].end, span.end))
        else:
            out.append(span)
    return out


def linked_parts(text: str, plain: Sequence[Span]) -> list[Span]:
    """Weak candidates with a complementary part in their scope.

    A random string needs an access identifier or a named identity nearby.  An identity
    or an endpoint needs a secret: a linked random string or a plain secret.
    """
    covered = sorted(plain)
    ends = list(accumulate((span.end for span in covered), max))

    def free(start: int, end: int) -> bool:
        at = bisect_right(ends, start)
        return at == len(covered) or covered[at].start >= end

    keys = [Span(m.start(), 3, m.end()) for m in KEY.finditer(text) if looks_random(m[0]) and free(*m.span())]
    if any(span.end - span.start > LONG_KEY for span in keys):
        encoded = [m.span() for m in ENCODED.finditer(text)]
        starts = [start for start, _ in encoded]

        def in_file(span: Span) -> bool:
            at = bisect_right(starts, span.start) - 1
            return span.end - span.start > LONG_KEY and at >= 0 and span.end <= encoded[at][1]

        keys = [span for span in keys if not in_file(span)]
    if not keys and not plain:
        return []
    identities = [Span(m.start(), 4, m.end()) for m in IDENTITY.finditer(text) if free(*m.span())]
    endpoints = [Span(m.start(), 5, m.end()) for m in ENDPOINT.finditer(text) if free(*m.span())]
    breaks = [m.start() for m in re.finditer("\n", text)] if keys or identities or endpoints else []

    def joined(candidates: Sequence[Span], partners: Sequence[Span]) -> list[Span]:
        """Candidates whose scope meets a partner; both lists are in text order."""
        partners = merged(partners)
        starts = [span.start for span in partners]
        kept = []
        for span in candidates:
            at = bisect_left(starts, span.start)
            near = [partners[k] for k in (at - 1, at) if 0 <= k < len(partners)]
            if any(max(other.start - span.end, span.start - other.end) <= SCOPE_CHARS
                   and abs(bisect_left(breaks, other.start) - bisect_left(breaks, span.start)) <= SCOPE_LINES
                   for other in near):
                kept.append(span)
        return kept

    access = [span for span in covered if span.kind == 1]
    keys = joined(keys, sorted(access + identities))
    secret = sorted(keys + [span for span in covered if span.kind != 1])
    return keys + joined(identities, secret) + joined(endpoints, secret)


def find_secrets(docs: DataFrame, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``secrets``: each finding's kind, start and end (code points, end exclusive).

    Findings stand in text order; a null or empty text has none.
    """
    def compute(texts: list) -> list[list]:
        out = []
        for content in texts:
            plain = plain_secrets(content or "")
            spans = sorted(plain + linked_parts(content or "", plain))
            out.append([{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in spans])
        return [out]

    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    return map_texts(docs, text, compute, {"secrets": pa.list_(span)}, keep)
