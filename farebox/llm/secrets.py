"""Find secrets: known forms, and strings that nothing around them explains.

Three patterns find assignments to secret names, access keys and long
hexadecimal strings.  Other long tokens near a sensitive word are weighed by
compression: zstandard, primed with a dictionary of common identifiers, packs
the surrounding text with and without the token.  If the token adds nearly as
many bytes as it has characters, neither names nor context explain it, and it is
reported as `novel`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.batches import id_and_text, text_blocks, texts_of

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED = 6

#: Tokens to weigh, the words that make a place sensitive, and how far they reach.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
SENSITIVE = re.compile(
    r"auth|bearer|cert|credential|key|login|passphrase|passw|private|pwd|secret|sign|token", re.I
)
REACH = 48
SURROUNDING = 400
#: Added bytes for each character from which a token counts as unexplained;
#: random letters and digits add about 0.75.
MIN_NOVELTY = 0.65

#: Names that code and settings use; they prime the compressor.
IDENTIFIERS = """
access account action address admin api app application argument array async attribute auth
authorization backend base64 bearer boolean bucket buffer build cache callback certificate channel
class client cluster code column command commit config configuration connect connection const
container content context controller cookie count create credential current data database date
debug default delete description device dictionary directory document domain email enable encoding
endpoint environment error event exception export factory false field file filter float format
frontend function generate handler hash header height host http https identifier image import index
initialize input instance integer interface internal items json key label language length level
library limit list local location login manager master message metadata method model module name
namespace network node null number object offset operation option order output package parameter
parent password path pattern payload permission pipeline platform plugin pointer policy port prefix
private process production profile project property protocol provider proxy public query queue
random record reference region register release remote repository request resource response result
return role route schema scope secret select self sequence server service session setting signature
size source start state static status storage stream string struct subject subscription suffix
system table target task template test text thread time timeout timestamp title token transaction
true type undefined update upload url user username utils valid value variable version view void
width window worker workspace write
""".encode()


class Novelty:
    """Bytes that a string adds to its surroundings, for each of its characters."""

    def __init__(self, level: int = 9):
        import zstandard

        primed = zstandard.ZstdCompressionDict(IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=level, dict_data=primed)

    def __call__(self, token: str, around: str) -> float:
        known = around.replace(token, " ").encode()
        added = len(self.compressor.compress(known + token.encode()))
        return (added - len(self.compressor.compress(known))) / len(token)


def secret_spans(text: str, novelty: Novelty) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret in code points, by start, then kind."""
    spans = [
        (m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED
    ]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known, at, reached = sorted(spans), 0, 0
    for m in CANDIDATE.finditer(text):
        token, start, end = m[0], m.start(), m.end()
        while at < len(known) and known[at][0] < end:
            reached, at = max(reached, known[at][2]), at + 1
        if reached > start:
            continue  # part of it is known already
        if token.isalpha() and token[1:].islower():
            continue  # a word: unknown ones are as new to the compressor as random ones
        if SENSITIVE.search(text, max(0, start - REACH), start):
            around = text[max(0, start - SURROUNDING) : start] + text[end : end + SURROUNDING]
            if novelty(token, around) >= MIN_NOVELTY:
                spans.append((start, 3, end))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(spans)]


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and `spans`, an array of (kind, start, end), for every document.

    Reads doc_id and text.  A null or empty text has no spans; repeated rows are
    each searched; an empty table gives no rows.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty()
        for block in text_blocks(batches):
            found = [
                [dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t, novelty)]
                for t in texts_of(block)
            ]
            kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
            yield pa.record_batch(
                [block["doc_id"], pa.array(found, pa.list_(kind))], ["doc_id", "spans"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return id_and_text(docs).mapInArrow(
        run, f"doc_id {kind}, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined with commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets of every document, counted by kind and listed."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id",
        *(number(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(F.encode(span_list(base), "UTF-8"), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
        number("novel").alias("n_novel"),
    )


def redact(text: str, spans: list[tuple[str, int, int]], mark: str = "[secret]") -> str:
    """The text with each run of overlapping spans replaced by a mark."""
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: all documents, with secrets cut out of their texts and
    n_chars adjusted.  A null text stays null."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty()
        for block in text_blocks(batches):
            texts = [t and redact(t, secret_spans(t, novelty)) for t in block["text"].to_pylist()]
            place = block.schema.get_field_index("text")
            yield block.set_column(place, block.schema.field(place), pa.array(texts, pa.string()))

    clean = docs.mapInArrow(run, docs.schema)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
