"""Find secrets in code and prose, by form and by how new a string is where it stands.

Three kinds have a fixed form: values assigned to names such as `password` or `api_key`, access
key ids, and long runs of hexadecimal digits.  The fourth kind, `novel`, needs no form.  Its
candidates are strings that follow a sensitive word.  Each is compressed with a dictionary made
of common code identifiers and of the text around it, without the string's own copies; a name or
a word then costs few bytes, while a random credential costs about as many bits as it holds.
Candidates that cost `NOVEL_BITS` per character or more are reported wherever the text has them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from saleslake.llm.text import text_groups

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
SHORTEST_ASSIGNED, SHORTEST_ACCESS = 12, 18

#: Words near which a credential may stand, and the strings looked at in the `REACH` characters
#: after one: long, with both letters and digits.  A string begins after an equals sign, as in
#: NAME=value, or where the word is joined to it, as in token_value and /token/value.  An equals
#: sign with a long string after it ends the one before it.
SENSITIVE = re.compile(r"passw(?:or)?d|secret|token|api[_ -]?key|access[_ -]?key|private[_ -]?key|credential|auth|bearer|signature", re.IGNORECASE | re.ASCII)
JOINED = re.compile(r"[A-Za-z]*[_/-]")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-](?:[A-Za-z0-9+/_-]|=(?![A-Za-z0-9+/_-]{16})){15,}")
BEGIN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]")
LETTER, DIGIT = re.compile(r"[A-Za-z]"), re.compile(r"[0-9]")
REACH = 60
AROUND = 2000
NOVEL_BITS = 5.0
IDENTIFIERS = (
    "algorithm attention available background category component configuration customer dataset device embedding extension "
    "factory feature frontend gateway history language layer_norm max_length membership migration network notification "
    "payment performance permission production profile purchase quantity schedule security segment sequence snapshot "
    "storage subject tokenizer type_ids users workflow "
    "abstract access_key account address api_key application argument array assert async attribute auth authorization await "
    "base64 bearer boolean buffer callback certificate class client config connection const constructor content context "
    "continue controller cookie credential database default delete description dictionary directory document element "
    "encode encrypt endpoint environment error event exception export extends function generator getattribute handler "
    "header hostname identifier implements import index initialize instance integer interface iterator json lambda length "
    "library localhost logger manager message metadata method module namespace number object operator option override "
    "package parameter parser password path pattern placeholder private process properties protected provider public "
    "query random reference register repository request required resource response return schema secret secret_key "
    "select serialize server service session settings signature source standard statement static status string struct "
    "subscribe template timeout timestamp token transaction transform undefined update username utility validate value "
    "variable vector version virtual warning workspace your_api_key_here your_password_here xxxxxxxxxxxxxxxx "
    "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0000000000000000"
).encode()


def _size(compressor: zstandard.ZstdCompressor, text: str) -> int:
    return len(compressor.compress(text.encode()))


def novelty(text: str, start: int, end: int) -> float:
    """Bits per character that `text[start:end]` adds to what stands around it.

    Other copies of the string do not count as surroundings.  It is compressed after its left
    neighbour and that neighbour alone; the difference is its marginal cost.
    """
    own, reach = text[start:end], AROUND + end - start
    left, right = text[max(0, start - reach) : start].replace(own, " "), text[end : end + reach].replace(own, " ")
    if start > reach:
        left = left[len(own) :]  # may begin with the rest of a copy
    if end + reach < len(text):
        right = right[: -len(own)]
    primed = zstandard.ZstdCompressionDict(IDENTIFIERS + (left + right).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=19, dict_data=primed, write_content_size=False, write_dict_id=False)
    before = left[-24:]
    return 8 * (_size(compressor, before + own) - _size(compressor, before)) / len(own)


def _candidates(text: str) -> set[tuple[int, int]]:
    starts = set()
    for word in SENSITIVE.finditer(text):
        starts.update(m.start() for m in BEGIN.finditer(text, word.end(), word.end() + REACH + 1))
        if joined := JOINED.match(text, word.end(), word.end() + REACH):
            starts.add(joined.end())
    spans = {m.span() for m in (CANDIDATE.match(text, start) for start in starts) if m}
    return {(start, end) for start, end in spans if LETTER.search(text, start, end) and DIGIT.search(text, start, end)}


def _novel(text: str) -> list[tuple[int, int]]:
    """Every place of each candidate that is novel where it first follows a sensitive word."""
    first: dict[str, tuple[int, int]] = {}
    for start, end in sorted(_candidates(text)):
        first.setdefault(text[start:end], (start, end))
    strings = [string for string, place in first.items() if novelty(text, *place) >= NOVEL_BITS]
    return sorted((m.start(), m.end()) for string in strings for m in re.finditer(re.escape(string), text))


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """The (kind, start, end) of every secret, by start and then by kind; ends are exclusive.

    Positions count code points.  A `novel` span never overlaps one of the other kinds.
    """
    return [(kind, start, end) for kind, start, end, _ in find_matches(text)]


def find_matches(text: str | None) -> list[tuple[str, int, int, int]]:
    """Secrets as in `find_secrets`, each with the start of its match: an assigned value's begins with the name."""
    if not text:
        return []
    found = [("assign", *m.span(2), m.start()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= SHORTEST_ASSIGNED]
    found += [("access", *m.span(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= SHORTEST_ACCESS]
    found += [("hex", *m.span(), m.start()) for m in HEX.finditer(text)]
    formed, last = bytearray(len(text)), 0
    for _, start, end, _ in found:
        formed[start:end] = b"\1" * (end - start)
    for start, end in _novel(text):
        if formed.find(1, start, end) >= 0:
            continue
        if start < last:  # overlapping strings are one secret
            start = found.pop()[1]
        last = max(last, end)
        found.append(("novel", start, last, start))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def scan(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Add `secrets`, an array of (kind, start, end, match_start), to the documents.

    Null and empty texts have none.  Without `keep_text` the text is left out.  A column named
    `secrets` is replaced.
    """
    docs = docs.drop("secrets")
    columns = [c for c in docs.columns if keep_text or c != "text"]
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("match_start", pa.int64())])
    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(columns).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches):
            found = [[dict(zip(("kind", "start", "end", "match_start"), s)) for s in find_matches(t)] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in columns], pa.array(found, pa.list_(span))], [*columns, "secrets"])

    return docs.mapInArrow(run, f"{own}, secrets array<struct<kind: string, start: bigint, end: bigint, match_start: bigint>>")


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every secret replaced by `[secret]`; overlapping ones are replaced together."""
    out, last = [], 0
    for _, start, end in spans:
        if start >= last:
            out += [text[last:start], "[secret]"]
        last = max(last, end)
    return "".join([*out, text[last:]])


def redact(docs: DataFrame) -> DataFrame:
    """The documents with their secrets replaced; every document and column stays."""
    schema = docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches):
            at = batch.schema.get_field_index("text")
            texts = [redacted(t, find_secrets(t)) if t else t for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, "text", pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, schema)
