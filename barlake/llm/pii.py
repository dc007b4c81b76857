"""Personal data: fixed formats as seeds, and more identifiers from the contexts in which seeds stand.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their formats.  The two
words before each of them form a pattern.  Patterns and the identifiers they stand before make a
graph whose sides score each other in turns; patterns that mark one kind of identifier almost
only are then trusted with identifiers that no format covers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.llm.textarrays import release_memory
from barlake.session import materialize

KINDS = ("email", "ip", "card", "phone")
LOCAL = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBERS = re.compile(r"[0-9][ ().0-9+-]*")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Characters that a pattern looks back at most, and those of an identifier without a fixed format on either side of its digits.
REACH = 64
ROUNDS, SUPPORT, TRUST = 3, 5, 0.8
SPANS = "array<struct<kind:int,start:long,end:long>>"
MENTIONS = "array<struct<kind:int,start:long,end:long,pattern:string,value:string>>"


def luhn(digits: str) -> bool:
    """Whether a card number's check digit fits."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def fixed_formats(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """(kind, start, end) of everything in a known format, in order; and all number-like places."""
    found, places, done = [], [], 0
    at = text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            found.append((0, start, done))
        at = text.find("@", done)
    for numbers in NUMBERS.finditer(text):
        start, end = numbers.span()
        start -= text[start - 1 : start] == "+"
        places.append((start, end))
        if end - start < 7:  # "1.1.1.1" is the shortest match
            continue
        for m in ADDRESS.finditer(text, start, end):
            if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split(".")):
                found.append((1, *m.span()))
        for m in CARD.finditer(text, start, end):
            digits = re.sub("[ -]", "", m[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append((2, *m.span()))
        for m in PHONE.finditer(text, start, end):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((3, *m.span()))
    return sorted(found), places


def _others(text: str, found: list[tuple[int, int, int]], places: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Words with six digits or more that have no fixed format."""
    taken, k, last = sorted((s, e) for _, s, e in found), 0, 0
    for start, end in places:
        left = text[max(last, start - REACH) : start]
        right = text[end : end + REACH]
        if not text[end - 1].isspace() and right and not right[0].isspace():
            end += len(right.split(None, 1)[0])
        if left and not left[-1].isspace():
            start -= len(left.rsplit(None, 1)[-1])
        end = start + len(text[start:end].rstrip(" .,;:()\"'"))
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if start < last or k < len(taken) and taken[k][0] < end or sum(c.isdigit() for c in text[start:end]) < 6:
            continue
        last = end
        yield start, end


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
    mention = pa.struct([*span, ("pattern", pa.string()), ("value", pa.string())])
    for batch in batches:
        spans, mentions = [], []
        for value in batch.column(1):
            text = value.as_py() or ""
            found, places = fixed_formats(text)
            rows = [*found, *((None, s, e) for s, e in _others(text, found, places))]
            spans.append([{"kind": k, "start": s, "end": e} for k, s, e in found])
            mentions.append([
                {"kind": k, "start": s, "end": e, "pattern": " ".join(text[max(0, s - REACH) : s].lower().split()[-2:]), "value": text[s:e]}
                for k, s, e in rows
            ])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span)), pa.array(mentions, pa.list_(mention))], ["doc_id", "base", "mentions"])


def trusted_patterns(mentions: DataFrame) -> DataFrame:
    """(pattern, kind) of the patterns that stand before one kind of identifier almost only.

    mentions: pattern, value and kind (null: unknown).  A pattern's score for a kind is the mean score of the
    distinct identifiers it stands before, one neutral one added; an unknown identifier's score is that of its
    best pattern.  Patterns before fewer than `SUPPORT` identifiers are not scored.
    """
    edges = mentions.where("pattern <> ''").groupBy("pattern", "value").agg(F.max("kind").alias("seed"))
    sizes = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("size"), F.count("seed").alias("seeds")).where((F.col("size") >= SUPPORT) & (F.col("seeds") > 0))
    edges = materialize(edges.join(sizes.select("pattern", "size"), "pattern"), "pattern-graph")
    known = edges.where("seed is not null").select("pattern", "size", F.col("seed").alias("kind"), F.lit(1.0).alias("score"))
    unknown = edges.where("seed is null").select("pattern", "size", "value")
    scores = known
    for turn in range(ROUNDS):
        patterns = scores.groupBy("pattern", "kind").agg((F.sum("score") / (F.first("size") + 1)).alias("trust"))
        patterns = materialize(patterns, "pattern-scores")
        if turn < ROUNDS - 1:
            values = unknown.join(patterns, "pattern").groupBy("value", "kind").agg(F.max("trust").alias("score"))
            scores = known.unionByName(unknown.join(values, "value").select("pattern", "size", "kind", "score"))
    return patterns.where(F.col("trust") >= TRUST).groupBy("pattern").agg(F.max_by("kind", "trust").alias("kind"))


def _scanned(docs: DataFrame) -> DataFrame:
    """Every row's spans in fixed formats and mentions, with a number of its own, written once."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    scanned = docs.select("doc_id", "text").mapInArrow(_scan, f"doc_id {kind}, base {SPANS}, mentions {MENTIONS}")
    return materialize(scanned.withColumn("row", F.monotonically_increasing_id()), "personal-data")


def _added(scanned: DataFrame, key: str) -> DataFrame:
    """(key, added): the spans that trusted patterns add."""
    mentions = scanned.select(key, F.explode("mentions").alias("m")).select(key, "m.*")
    added = mentions.where("kind is null").drop("kind").join(trusted_patterns(mentions), "pattern")
    return added.groupBy(key).agg(F.collect_set(F.struct("kind", "start", "end")).alias("added"))


def _together(base: str, added: str) -> Column:
    return F.array_sort(F.concat(base, F.coalesce(added, F.expr(f"cast(array() as {SPANS})"))))


def personal_data(docs: DataFrame) -> DataFrame:
    """Per document the spans in fixed formats (`base`) and all spans (`spans`), in code points.

    Spans are (kind, start, end), kind an index into `KINDS`, sorted; `spans` has those of `base` and the ones that
    trusted patterns add.  Null and empty texts have none.  Rows that repeat a doc_id, or have none, each get their own spans.
    """
    scanned = _scanned(docs)
    return scanned.join(_added(scanned, "row"), "row", "left").select("doc_id", "base", _together("base", "added").alias("spans"))


def redacted(docs: DataFrame) -> DataFrame:
    """The documents with each identifier replaced by its kind in angle brackets; other columns stay.

    Each doc_id names one row.  Fixed formats are covered in the pass that finds them; only texts with other
    identifiers, which patterns may add, are shuffled.
    """
    added = _added(_scanned(docs), "doc_id")
    whole = docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    schema = T.StructType([*whole.schema, *T.StructType.fromDDL(f"base {SPANS}, unknown boolean")])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, whole.num_rows, 500)):
            for found in _scan([batch]):
                unknown = [any(m["kind"] is None for m in mentions) for mentions in found.column("mentions").to_pylist()]
                spans, texts = found.column("base"), batch.column(1).to_pylist()
                texts = [t if wait else _cover(t, own) for t, own, wait in zip(texts, spans.to_pylist(), unknown)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, batch.column(1).type), batch.column(2), spans, pa.array(unknown, pa.bool_())], schema.names)
        release_memory()

    rows = whole.mapInArrow(find, schema)
    # Dealt anew, so that no task needs two Python workers at once.
    open_rows = rows.where("unknown").repartition("doc_id").join(added, "doc_id", "left").withColumn("base", _together("base", "added")).drop("added")
    open_rows = open_rows.withColumn("text", F.udf(_cover, "string", useArrow=True)("text", "base"))
    rows = rows.where("not unknown").unionByName(open_rows)
    return rows.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def _cover(text: str | None, spans: list) -> str | None:
    """The text with every span replaced by its kind; spans are rows or dictionaries of kind, start and end."""
    if not spans:
        return text
    out, last = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= last:
            out += [text[last : span["start"]], f"<{KINDS[span['kind']].upper()}>"]
        last = max(last, span["end"])
    return "".join([*out, text[last:]])


def as_text(spans: str):
    """A span column as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
