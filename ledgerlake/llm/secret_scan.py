"""Secrets in texts: known forms by pattern, others by how badly a tokenizer compresses them.

A vocabulary learned from ordinary text covers words with few tokens and random strings with many. Long strings with few
characters a token are therefore reported, also behind ordinary words, unless they are a number, a digest or a UUID.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from ledgerlake.llm.common import row_mark
from ledgerlake.llm.packing import load_encoding, ship_file

#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
#: Characters a token below which a string counts as random. Words have about 4, random letters and digits under 2.
MOST_EFFICIENCY = 2.2
#: The same for letters of one case, which may be a long or foreign word.
WORD_EFFICIENCY = 2.1
#: Characters in the shortest random string.
SHORTEST = 20

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_KEYWORDS = ("passw", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Every access key and hexadecimal string of those lengths lies within one such run.
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Lengths of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 in hexadecimal digits.
_DIGESTS = (32, 40, 56, 64, 96, 128)
_HEX_ONLY = re.compile(r"[0-9a-fA-F]+")
_UUID = re.compile(r"(?<![A-Za-z0-9])[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![A-Za-z0-9])")
_PART = re.compile(r"[A-Za-z0-9](?:[A-Za-z0-9+]*[A-Za-z0-9])?")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _excess(part: str, encoding: tiktoken.Encoding) -> float:
    """By how many characters ``part`` is shorter than ordinary text of as many tokens; 0 for numbers and digests."""
    if part.isdigit() or (len(part) in _DIGESTS and _HEX_ONLY.fullmatch(part)):
        return 0
    tokens = len(encoding.encode_ordinary(part))
    if _WORD.fullmatch(part):
        excess = WORD_EFFICIENCY * tokens - len(part)
        # Initials and short words are no sign of a secret.
        return min(excess, 0) if len(part) < 4 else excess
    return MOST_EFFICIENCY * tokens - len(part)


def _random_spans(text: str, start: int, end: int, encoding: tiktoken.Encoding) -> list[tuple[int, int, str]]:
    """Random strings in a stretch of letters, digits and signs: all of it, or those neighbouring parts that stand out."""
    if end - start < SHORTEST:
        return []
    parts = [(m.start(), m.end(), _excess(m[0], encoding)) for m in _PART.finditer(text, start, end)]
    mixed = any(not (text[a:b].isdigit() or _WORD.fullmatch(text, a, b)) and excess for a, b, excess in parts)
    if mixed and end - start < MOST_EFFICIENCY * len(encoding.encode_ordinary(text[start:end])):
        return [(start, end, "random")]
    spans, at = [], 0
    while at < len(parts):
        # From here, the parts with the largest sum before it falls to nothing.
        total = most = 0.0
        last = at
        for i in range(at, len(parts)):
            total += parts[i][2]
            if total <= 0:
                break
            if total > most:
                most, last = total, i
        if most and parts[last][1] - parts[at][0] >= SHORTEST:
            spans.append((parts[at][0], parts[last][1], "random"))
        at = last + 1
    return spans


def find_secrets(text: str, encoding: tiktoken.Encoding) -> list[tuple[int, int, str]]:
    """Spans ``(start, end, kind)`` in code points, by start and then in the order of ``KINDS``."""
    assigns, assigned = [], 0
    lower = text.lower()
    if any(word in lower for word in _KEYWORDS):
        # A match whose value is too short is dropped, yet the text it covers is not searched again.
        assigns = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans = assigns.copy()
    for run in _RUN.finditer(text):
        found = [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text, *run.span())]
        found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text, *run.span())]
        while assigned < len(assigns) and assigns[assigned][1] <= run.start():
            assigned += 1
        covered = [(start, end) for start, end, _ in found] + [m.span() for m in _UUID.finditer(text, *run.span())]
        ahead = assigned
        while ahead < len(assigns) and assigns[ahead][0] < run.end():
            covered.append(assigns[ahead][:2])
            ahead += 1
        at = run.start()
        for start, end in [*sorted(covered), (run.end(), run.end())]:
            found += _random_spans(text, at, start, encoding)
            at = max(at, end)
        spans += found
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def scan_secrets(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``, any others) with the secrets in its whole text.

    Returns ``doc_id``, ``row_mark`` and ``spans``, an array of ``(start, end, kind, value)``: code points, end exclusive,
    kinds as in ``KINDS``. It is empty for null and empty texts and where nothing is found.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    shipped = ship_file(docs.sparkSession, tokenizer_path)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("value", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(SparkFiles.get(shipped))
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                text = value.as_py() or ""
                rows.append([{"start": a, "end": b, "kind": kind, "value": text[a:b]} for a, b, kind in find_secrets(text, encoding)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_mark"), pa.array(rows, pa.list_(span))], ["doc_id", "row_mark", "spans"])

    schema = f"doc_id {id_type}, row_mark long, spans array<struct<start: long, end: long, kind: string, value: string>>"
    return docs.select("doc_id", row_mark().alias("row_mark"), "text").mapInArrow(run, schema)
