"""Secret scans: known formats by pattern, unknown ones by how little they compress.

Passwords, tokens and keys in known formats are found by patterns. Where a text
speaks of credentials, other strings nearby are compressed with a dictionary of
the surrounding text and common identifiers. Names and prose are mostly made of
parts that the dictionary has; a random string costs about a byte a sign, and
is reported as novel.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse.llm.common import ship_by_value, table

ship_by_value(__name__)

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Words that speak of credentials, and how many signs before a string they are looked for.
SENSITIVE = re.compile(r"passw(?:or)?d|pwd|secret|token|api.?key|bearer|credential|private.?key|authorization|signature", re.I | re.A)
REACH = 60
#: A string starts after an equals sign, as in NAME=value, and has such signs only as padding at its end.
CANDIDATE = re.compile(r"(?<![@A-Za-z0-9+/_.~-])[A-Za-z0-9+/_.~-]{16,}(?:=+(?![A-Za-z0-9+/_.~-]))?")
#: Compressed bytes a sign from which a string is novel, and signs on either side that the dictionary takes in.
NOVEL, SURROUNDINGS = 0.9, 2048
IDENTIFIERS = b" ".join(
    b"password username token secret api_key access_key client_id client_secret authorization bearer private_key public_key config "
    b"settings environment production development database connection localhost example http https www com org net index default "
    b"version release document section number value string integer response request session 0123456789 2020 2021 2022 2023 2024 2025".split())
SPANS = "array<struct<kind:string,start:int,end:int>>"


def novelty(candidate: str, surroundings: str) -> float:
    """Bytes a sign that ``candidate`` adds to text that is already known."""
    known = zstandard.ZstdCompressionDict(IDENTIFIERS + surroundings.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    pack = zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False, write_dict_id=False)
    return (len(pack.compress(candidate.encode())) - len(pack.compress(b""))) / len(candidate)


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in code points) of all secrets, by start, then kind.

    Matches of one kind don't overlap; a pattern's match that is too short is
    dropped as a whole. Novel strings lie outside all other spans. The time
    grows with the length of the text.
    """
    spans = [("hex", *m.span()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    low = text.lower()
    if any(word in low for word in ("passw", "secret", "token", "api")):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    known = sorted((start, end) for _, start, end in spans)
    starts, ends = [start for start, _ in known], list(accumulate((end for _, end in known), max))
    words = [word.end() for word in SENSITIVE.finditer(text)]
    for m in CANDIDATE.finditer(text) if words else ():
        start, end = m.span()
        before, word = bisect_left(starts, end), bisect_right(words, start)
        if before and ends[before - 1] > start or not word or start > words[word - 1] + REACH:
            continue  # known already, or no sensitive word close before it
        if any(c.isdigit() for c in m[0]) and any(c.isalpha() for c in m[0]):
            around = text[max(0, start - SURROUNDINGS) : start] + text[end : end + SURROUNDINGS]
            if novelty(m[0], around) >= NOVEL:
                spans.append(("novel", start, end))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def with_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` as the struct ``document`` with ``spans``, the secrets in the whole text; none in a NULL or empty one."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), span)) for span in find_spans(t or "")] for t in batch.column(0).to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, kind)], ["document", "spans"])

    rows = docs.select("text", F.struct("*").alias("document"))
    spans = docs.sparkSession.createDataFrame([], f"spans {SPANS}").schema["spans"]
    return rows.mapInArrow(scan, StructType([rows.schema["document"], StructField("spans", spans.dataType)]))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each known format every document holds, and where all of them lie."""
    found = with_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    known = F.filter("spans", lambda s: s["kind"] != "novel")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("document.doc_id", *map(number, KINDS[:3]), F.sha2(joined(known), 256).alias("base_sha256"), joined("spans").alias("spans"))
