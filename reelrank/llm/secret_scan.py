"""Secrets in texts: assigned passwords and tokens, cloud access keys, long hexadecimal strings.

Matches of these patterns are always reported.  Encoded strings are reported only if their structure confirms
them: base64 or hexadecimal text must decode to a key whose nested lengths add up (DER, OpenSSH), and a
signed token must carry a header that names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_right
from collections.abc import Callable
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.text import text_or_empty
from reelrank.session import ship_package

KINDS = ("assign", "access", "hex", "key", "signed")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
# Possessive, and only from where a token can begin: a run of such characters is read once.
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{30,}+")
# In either base64 alphabet, from where a DER sequence or OpenSSH's format name may begin.
BASE64_KEY = re.compile(r"(?<![A-Za-z0-9+/])(?=M[A-P]|b3Blbn)[A-Za-z0-9+/_-]{40,}+")
BASE64_LINES = re.compile(r"[A-Za-z0-9+/_-]++(?:\r?\n[A-Za-z0-9+/_-]++)*+")
BASE64_END = re.compile(r"(?![A-Za-z0-9+/])={0,2}")
URL_SAFE = str.maketrans("-_", "+/")


def _decoded(text: str) -> bytes:
    """Base64 (either alphabet, padding optional) or b'' if it isn't any."""
    text = text.rstrip("=").translate(URL_SAFE)
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def key_size(read: Callable[[int, int], bytes], available: int) -> int | None:
    """Bytes of the private key that begins some data, or None if none does.

    ``read(at, n)`` gives ``n`` bytes.  Only the lengths that the key states are read, not its contents: those
    of a DER sequence of a version number and key material must fill it exactly, and OpenSSH's format must have
    its first fields; what is missing at the end of ``available`` bytes is taken as cut off.
    """
    number = lambda at, n: int.from_bytes(read(at, n), "big")
    if read(0, 15) == b"openssh-key-v1\0":
        at = 15
        for _ in range(3):  # cipher, key derivation and its options
            at += 4 + number(at, 4)
            if at > available:
                return None
        left, at = number(at, 4) + 1, at + 4  # public keys and the private part
        while left and at < available:
            at, left = at + 4 + number(at, 4), left - 1
        return min(at, available)

    def field(at: int) -> tuple[int, int, int]:
        """Tag, start and end of the DER value at ``at``."""
        tag, length = read(at, 2)
        size = length & 0x7F if length & 0x80 else 0
        if size > 4 or length == 0x80:
            return tag, at, available + 1
        return tag, at + 2 + size, at + 2 + size + (number(at + 2, size) if size else length)

    tag, at, end = field(0)
    if tag != 0x30 or end > available:
        return None
    fields = []
    while at + 2 <= end:
        fields.append(field(at))
        at = fields[-1][2]
        if len(fields) == 1 and (fields[0][0] != 0x02 or at - fields[0][1] != 1):
            return None
    return end if at == end and len(fields) >= 3 and any(stop - start >= 16 for _, start, stop in fields[1:]) else None


def is_key(data: bytes) -> bool:
    """Whether ``data`` is a private key and nothing else."""
    return key_size(lambda at, n: data[at:at + n].ljust(n, b"\0"), len(data)) == len(data) > 0


class Base64Lines:
    """Consecutive lines of base64 in ``text`` from ``start`` on, read as one string of digits."""

    def __init__(self, text: str, start: int):
        lines = list(re.finditer(r"[^\r\n]+", BASE64_LINES.match(text, start)[0]))
        self.starts = [start + line.start() for line in lines]
        self.before = [0, *accumulate(len(line[0]) for line in lines)]  # digits before each line
        self.digits = "".join(line[0] for line in lines)
        self.end = start + lines[-1].end()

    def digit(self, place: int) -> int:
        """Number of digits before a place in the text."""
        line = bisect_right(self.starts, place) - 1
        return self.before[line] + place - self.starts[line]

    def place(self, digit: int) -> int:
        """Place in the text of a digit."""
        line = min(bisect_right(self.before, digit), len(self.starts)) - 1
        return self.starts[line] + digit - self.before[line]

    def read(self, first: int, at: int, n: int) -> bytes:
        """``n`` bytes from byte ``at`` of what is encoded from digit ``first`` on."""
        skip = at // 3
        return _decoded(self.digits[first + 4 * skip:first + 4 * ((at + n + 2) // 3)])[at - 3 * skip:at - 3 * skip + n].ljust(n, b"\0")


def base64_keys(text: str) -> list[tuple[int, int]]:
    """(start, end) of every key in base64.  Where it ends is told by its own length, as text may follow on the next line."""
    found, at, lines = [], 0, None
    while first := BASE64_KEY.search(text, at):
        at = first.end()
        if lines is None or first.start() >= lines.end:
            lines = Base64Lines(text, first.start())
        here = lines.digit(first.start())
        size = key_size(lambda at, n: lines.read(here, at, n), (len(lines.digits) - here) * 3 // 4)
        if size is None:
            continue
        end = BASE64_END.match(text, lines.place(here + (4 * size + 2) // 3 - 1) + 1)
        if end:
            found.append((first.start(), end.end()))
            at = end.end()
    return found


def is_signed_token(text: str) -> bool:
    """Whether the first part of a dotted token decodes to a header naming its algorithm."""
    try:
        header = json.loads(_decoded(text.split(".")[0]))
    except ValueError:
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret, in order; kinds are positions in ``KINDS``."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    for m in HEX.finditer(text):
        found.append((m.start(), 2, m.end()))
    for m in HEX_KEY.finditer(text):
        if len(m[0]) % 2 == 0 and is_key(bytes.fromhex(m[0])):
            found.append((m.start(), 3, m.end()))
    found += [(start, 3, end) for start, end in base64_keys(text)]
    if "eyJ" in text:
        found += [(m.start(), 4, m.end()) for m in SIGNED.finditer(text) if is_signed_token(m[0])]
    return sorted(found)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every document: doc_id, n_assign, n_access, n_hex, and the positions of all finds.

    ``base`` lists the finds of these three kinds and ``spans`` also the confirmed keys and signed tokens, as
    ``kind:start:end`` in code points (end exclusive), by start and kind.  Null and empty texts have none.
    Repeated rows are answered alike; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    listed = lambda finds: ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in finds)

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        finds = [find_secrets(t) for t in texts]
        return pd.DataFrame({
            **{f"n_{KINDS[k]}": [sum(kind == k for _, kind, _ in f) for f in finds] for k in range(3)},
            "base": [listed(x for x in f if x[1] < 3) for f in finds],
            "spans": [listed(f) for f in finds]})

    return docs.select("doc_id", scan(text_or_empty()).alias("found")).select("doc_id", "found.*")
