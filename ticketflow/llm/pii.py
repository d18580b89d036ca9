"""Finding personal data: fixed formats first, then identifiers that stand in the same contexts.

Email and IP addresses, card numbers and phone numbers are found by their
format. They are the seeds of a bootstrap over the whole corpus: the two words
before an identifier-like word (one with a digit) form a lexical pattern, and
Spark scores the graph of patterns and the values they introduce in turns. A
single word between the line's start and the value, such as a label, is a
pattern too. Brackets and quotes around a value do not count. A
pattern is trusted when nearly all the different values it introduces are known
to be personal; a value is taken for personal when trusted patterns introduce
it. What trusted patterns introduce is reported as kind ``context``, unless it
overlaps a span found by format.

NULL texts hold nothing. Documents that share an id and a text share their
result; ids may be NULL.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.batches import map_batches
from ticketflow.llm.spans import Span, digest, listed
from ticketflow.llm.storage import materialize
from ticketflow.llm.words import slices

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "context")

# A pattern is trusted with this share of known values among at least this many different known ones.
TRUSTED_SHARE = 0.8
TRUSTED_VALUES = 5

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_VALUE = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SPACES = " \t\n\v\f\r"
_EDGES = ".,;:!?\"'()[]<>"
# Words before a value are looked for in so many characters first, and further back if need be.
CONTEXT_CHARACTERS = 80


def _emails(text: str) -> Iterator[Span]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            yield start, "email", match.end()
        done = match.end() if match else at + 1
        at = text.find("@", done)


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def find_formats(text: str) -> list[Span]:
    """Spans of the four fixed formats; each kind's finds do not overlap one another."""
    found = list(_emails(text))
    if not _DIGIT.search(text):
        return found
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((match.start(), "ip", match.end()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((match.start(), "card", match.end()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_DIGIT.findall(match[0])) <= 15:
            found.append((match.start(), "phone", match.end()))
    return found


def patterns_before(text: str, start: int) -> list[str]:
    """The patterns that introduce the value at ``start``: two words, and a word that stands alone before it on its line."""
    while start and text[start - 1] in _EDGES:
        start -= 1
    if start and text[start - 1] not in _SPACES:
        return []
    reach, words = CONTEXT_CHARACTERS, []
    while len(words) < 3:
        # The first of three words may be cut off; the two after it are whole.
        first = max(start - reach, 0)
        words = list(_WORD.finditer(text, first, start))
        if first == 0:
            break
        reach *= 2
    found = [" ".join(word[0] for word in words[-2:])] if len(words) > 1 else []
    if words and "\n" not in text[words[-1].end() : start] and (
            len(words) == 1 or "\n" in text[words[-2].end() : words[-1].start()]):
        found.append(words[-1][0])
    return [pattern.lower() for pattern in found if not _DIGIT.search(pattern)]


def _candidates(text: str, formats: list[Span]) -> Iterator[dict]:
    """Format spans, and other words with a digit, with each pattern that introduces them."""
    places = [(start, end, True) for start, _, end in formats]
    if _DIGIT.search(text):
        # Words and spans both come in order, so one walk along both finds the words that no span touches.
        ahead, taken = sorted(formats, reverse=True), 0
        for match in _VALUE.finditer(text):
            while ahead and ahead[-1][0] < match.end():
                taken = max(taken, ahead.pop()[2])
            value = match[0].strip(_EDGES)
            if value and taken <= match.start():
                start = match.start() + match[0].index(value)
                places.append((start, start + len(value), False))
    for start, end, known in places:
        for pattern in patterns_before(text, start):
            yield {"start": start, "end": end, "value": digest(text[start:end])[:24], "pattern": pattern, "known": known}


def scan_documents(documents: DataFrame) -> DataFrame:
    """Each document's format spans and the identifier-like words in it, with their patterns."""
    candidate = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("value", pa.string()),
                           ("pattern", pa.string()), ("known", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = [text or "" for text in part.column("text").to_pylist()]
                found = [find_formats(text) for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([digest(text)[:24] for text in texts], pa.string()),
                        *(pa.array([sum(s[1] == kind for s in own) for own in found], pa.int64()) for kind in BASE_KINDS),
                        pa.array([listed(own, KINDS) for own in found], pa.string()),
                        pa.array([list(_candidates(t, own)) for t, own in zip(texts, found)], pa.list_(candidate)),
                    ],
                    ["doc_id", "text_key", *(f"n_{kind}" for kind in BASE_KINDS), "base", "candidates"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{kind} long" for kind in BASE_KINDS)
    return map_batches(
        documents.select("doc_id", "text"), run,
        f"doc_id {kind}, text_key string, {counts}, base string, "
        "candidates array<struct<start: long, end: long, value: string, pattern: string, known: boolean>>")


def trusted_patterns(candidates: DataFrame) -> DataFrame:
    """Patterns that introduce personal data, found by scoring patterns and values in turns.

    Known values only ever grow, and trusted patterns with them, so the turns end
    when no pattern was added. Only their number reaches the driver.
    """
    edges = materialize(candidates.groupBy("pattern", "value").agg(F.max("known").alias("known")))
    scored, count = edges, 0
    while True:
        trusted = materialize(scored.groupBy("pattern").agg(
            F.avg(F.col("known").cast("int")).alias("share"), F.count_if("known").alias("values")
        ).where((F.col("share") >= TRUSTED_SHARE) & (F.col("values") >= TRUSTED_VALUES)).select("pattern"))
        before, count = count, trusted.count()
        if count == before:
            return trusted
        learned = edges.join(trusted, "pattern", "left_semi").select("value").distinct().withColumn("learned", F.lit(True))
        scored = edges.join(learned, "value", "left").select(
            "pattern", "value", (F.col("known") | F.coalesce("learned", F.lit(False))).alias("known"))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """One row per document: counts of the format kinds, a digest of their spans, and all spans.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``.
    """
    scanned = materialize(scan_documents(documents))
    words = scanned.select("doc_id", "text_key", F.inline("candidates"))
    added = (
        words.where("not known")
        .join(trusted_patterns(words), "pattern", "left_semi")
        .groupBy(F.col("doc_id").alias("added_id"), F.col("text_key").alias("added_key"))
        .agg(F.collect_set(F.struct("start", "end")).alias("added"))
    )
    # Spans are few per document; the base ones are read back from their listing to be merged in order.
    parts = F.transform(
        F.filter(F.split("base", ","), lambda span: span != ""),
        lambda span: F.struct(
            F.split(span, ":")[1].cast("long").alias("start"),
            F.array_position(F.array(*map(F.lit, KINDS)), F.split(span, ":")[0]).alias("kind"),
            span.alias("span")))
    more = F.transform(
        F.coalesce("added", F.array().cast("array<struct<start: long, end: long>>")),
        lambda span: F.struct(
            span["start"].alias("start"), F.lit(len(KINDS)).cast("long").alias("kind"),
            F.concat_ws(":", F.lit("context"), span["start"].cast("string"), span["end"].cast("string")).alias("span")))
    joined = scanned.drop("candidates").join(
        added, scanned["doc_id"].eqNullSafe(added["added_id"]) & (scanned["text_key"] == added["added_key"]), "left")
    return joined.select(
        "doc_id", *(f"n_{kind}" for kind in BASE_KINDS), F.sha2("base", 256).alias("base_sha256"),
        F.when(F.col("added").isNull(), F.col("base")).otherwise(
            F.array_join(F.transform(F.array_sort(F.concat(parts, more)), lambda s: s["span"]), ",")).alias("spans"))
