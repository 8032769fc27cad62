"""Personal data and secrets in texts: fixed patterns, and a trained character tagger that adds what they miss.

The fixed patterns need a digit or an at sign; a password or an address written out in words has neither.  So the
tagger reads whole texts, in overlapping windows; each character takes its label from the window in which it lies
most central.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.llm.tables import free_name, read_table
from gapwise.llm.tagger import Tagger, character_classes

LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = re.compile(rf"{LOCAL}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
FRESH_EMAIL = re.compile(rf"(?<!{LOCAL}){EMAIL.pattern}")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SECRET = re.compile(r"""\b(?i:password|passwd|secret|token|api_?key)\s{0,3}[=:]\s{0,3}["']?([^\s"']{8,200})""")
SIGN = re.compile("[0-9@]")
# Holds for each text with a span of these, and few others, in the regular expressions of Python and of Java.
LIKELY = "|".join([r"@[A-Za-z0-9-]+\.[A-Za-z0-9-]", r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", r"[0-9](?:[ -]?[0-9]){13}", r"\+[0-9][ ().0-9-]{8,}[0-9]", SECRET.pattern])

KINDS = ["email", "ip", "card", "phone", "secret"]
WINDOW, STRIDE = 64, 32
MARGIN = (WINDOW - STRIDE) // 2
WINDOWS_AT_ONCE = 512
LETTERS = str.maketrans("0123456789", "oizeasgtbq")


class Span(NamedTuple):
    """Code points ``start`` to ``end``, the end left out; ``kind`` counts in ``KINDS``."""

    start: int
    kind: int
    end: int


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


WRITTEN_EMAIL = re.compile(r"\S@\S|\S\s+(?i:at)\s+\S.*\s(?i:dot)\s+\S", re.DOTALL)
WRITTEN_ADDRESS = re.compile(r"[0-9]{1,3}(?:\s*(?:[.,]|(?i:dot))\s*[0-9]{1,3}){3}")
LOCAL_PHONE = re.compile(r"[+(]?[0-9]+(?:[ ()./-]+[0-9]+)+")
LEAST_TAGGED = 7


def fits_kind(kind: int, found: str) -> bool:
    """Whether a text that the tagger marks has the form of its kind; ordinary words and bare numbers have not."""
    digits = "".join(c for c in found if "0" <= c <= "9")
    match KINDS[kind]:
        case "email":
            return WRITTEN_EMAIL.search(found) is not None
        case "ip":
            return WRITTEN_ADDRESS.fullmatch(found.strip()) is not None
        case "card":
            return 14 <= len(digits) <= 19 and passes_luhn(digits)
        case "phone":
            return 9 <= len(digits) <= 15 and LOCAL_PHONE.fullmatch(found.strip()) is not None
    return len(found.split()) == 1


def emails(text: str) -> Iterator[re.Match]:
    """Leftmost matches.  A local part is tried from its first character only, or right behind the last match."""
    at = 0
    while found := (EMAIL.match(text, at) if at else None) or FRESH_EMAIL.search(text, at):
        yield found
        at = found.end()


def pattern_spans(text: str) -> list[Span]:
    """Spans of the four fixed patterns, by start and kind."""
    spans = []
    if "@" in text:
        spans += [Span(m.start(), 0, m.end()) for m in emails(text)]
    spans += [Span(m.start(), 1, m.end()) for m in ADDRESS.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x[-4:]) <= 255 for x in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(Span(m.start(), 2, m.end()))
    if "+" in text:
        spans += [Span(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(spans)


def window_count(text: str) -> int:
    return max(1, -(-len(text) // STRIDE) - 1)


def windows_of(text: str, first: int, last: int) -> np.ndarray:
    """Character classes of a text's windows ``first`` to ``last``, the last left out, padded with class 0."""
    classes = character_classes(text[first * STRIDE : (last + 1) * STRIDE])
    padded = np.zeros((last - first + 1) * STRIDE, np.int64)
    padded[: len(classes)] = classes
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


def character_labels(texts: list[str], tagger: Tagger) -> list[np.ndarray]:
    """The label of each character of each text; short texts are read together."""
    counts = [window_count(t) for t in texts]
    out = [np.zeros((n + 1) * STRIDE, np.uint8) for n in counts]
    waiting: list[tuple[int, int, int]] = []

    def read() -> None:
        labels, at = tagger.decode(np.concatenate([windows_of(texts[i], a, b) for i, a, b in waiting])), 0
        for i, first, last in waiting:
            own = labels[at : at + last - first]
            at += last - first
            out[i][first * STRIDE + MARGIN : last * STRIDE + MARGIN] = own[:, MARGIN : MARGIN + STRIDE].ravel()
            if first == 0:
                out[i][:MARGIN] = own[0, :MARGIN]
            if last == counts[i]:
                out[i][-MARGIN:] = own[-1, -MARGIN:]
        waiting.clear()

    room = WINDOWS_AT_ONCE
    for i, count in enumerate(counts):
        first = 0
        while first < count:
            last = min(count, first + room)
            waiting.append((i, first, last))
            room -= last - first
            first = last
            if not room:
                read()
                room = WINDOWS_AT_ONCE
    if waiting:
        read()
    return [labels[: len(t)] for labels, t in zip(out, texts, strict=True)]


def label_spans(labels: np.ndarray) -> list[Span]:
    """Runs of equal labels other than 0."""
    edges = np.flatnonzero(np.diff(labels, prepend=0, append=0)).tolist()
    return [Span(a, int(labels[a]) - 1, b) for a, b in zip(edges, edges[1:]) if labels[a]]


def training_spans(text: str) -> list[Span]:
    """Spans of the patterns, and named secrets that touch none of them."""
    spans = pattern_spans(text)
    named = [Span(m.start(1), len(KINDS) - 1, m.end(1)) for m in SECRET.finditer(text)]
    return sorted(spans + [n for n in named if all(n.end <= s.start or s.end <= n.start for s in spans)])


def written_out(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """The text with its e-mail addresses in words and its secrets without digits, and where the spans are then."""
    parts, moved, at, size = [], [], 0, 0
    for span in spans:
        if span.start < at:
            continue
        own = text[span.start : span.end]
        if KINDS[span.kind] == "email":
            own = own.replace("@", " at ").replace(".", " dot ")
        elif KINDS[span.kind] == "secret":
            own = own.translate(LETTERS)
        size += span.start - at
        moved.append(Span(size, span.kind, size + len(own)))
        parts += [text[at : span.start], own]
        size, at = size + len(own), span.end
    return "".join(parts) + text[at:], moved


def labelled_windows(texts: list[str], most: int, most_of_text: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Training windows: those with labels, as they are and written out, and for each another one of its text.

    At most ``most`` windows, and at most ``most_of_text`` of each version of a text, spread over it.
    """
    windows, labels, size = [np.zeros((0, WINDOW), np.int64)], [np.zeros((0, WINDOW), np.int64)], 0
    for text in texts:
        spans = training_spans(text)
        for version, own in ((text, spans), written_out(text, spans)) if spans else ():
            count = window_count(version)
            marks = np.zeros((count + 1) * STRIDE, np.int64)
            for span in own:
                marks[span.start : span.end] = span.kind + 1
            found = np.lib.stride_tricks.sliding_window_view(marks, WINDOW)[::STRIDE]
            held = found.any(axis=1)
            half = min(int(held.sum()), most_of_text // 2)
            chosen = np.concatenate([x[np.linspace(0, len(x) - 1, min(len(x), half)).astype(int)] for x in (np.flatnonzero(held), np.flatnonzero(~held))])
            windows.append(windows_of(version, 0, count)[chosen])
            labels.append(found[chosen])
            size += len(chosen)
        if size >= most:
            break
    return np.concatenate(windows)[:most], np.concatenate(labels)[:most]


def train(docs: DataFrame, most_docs: int = 2000, most_windows: int = 2000) -> Tagger | None:
    """A tagger learnt from labelled spans in at most ``most_docs`` different texts that hold some, the first by a hash.

    Reads the first million characters of each and stops at ``most_windows`` windows.  None if no text holds a
    labelled span.
    """
    near = F.substring("text", 1, 1 << 20)  # bounds a training text, not what is tagged
    texts = docs.select(near.alias("text"), F.xxhash64("text").alias("key"))
    likely = F.col("text").rlike(LIKELY)
    last = texts.filter(likely).select("key").distinct().orderBy("key").limit(most_docs).agg(F.max("key")).first()[0]
    if last is None:
        return None
    drawn = texts.filter(F.col("key") <= last).filter(likely).distinct()
    windows, labels = labelled_windows([r.text for r in drawn.orderBy("key").toLocalIterator()], most_windows)
    if not labels.any():
        return None
    tagger = Tagger(len(KINDS) + 1)
    tagger.fit(windows, labels)
    return tagger


def all_spans(texts: list[str], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text its pattern spans, and these with the tagger's spans that touch none of them.

    A tagged span counts from ``LEAST_TAGGED`` characters on, and if it has the form of its kind.
    """
    base = [pattern_spans(t) if SIGN.search(t) else [] for t in texts]
    if tagger is None:
        return [(b, b) for b in base]
    out = []
    for text, spans, labels in zip(texts, base, character_labels(texts, tagger), strict=True):
        tagged = [s for s in label_spans(labels) if s.end - s.start >= LEAST_TAGGED and fits_kind(s.kind, text[s.start : s.end])]
        added = [s for s in tagged if all(s.end <= b.start or b.end <= s.start for b in spans)]
        out.append((spans, sorted(spans + added)))
    return out


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def find_spans(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Personal data in each document (doc_id, text).

    Returns doc_id, ``base`` (spans of the fixed patterns) and ``spans`` (all), each as kind:start:end by start,
    joined by commas.  Null and empty texts have none; repeated rows give their rows again; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = all_spans([t.as_py() or "" for t in batch.column(1)], shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([written(b) for b, _ in found], pa.string()), pa.array([written(a) for _, a in found], pa.string())], names=["doc_id", "base", "spans"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, base string, spans string")


def mask(text: str, spans: list[Span]) -> str:
    """The text with each run of touching or overlapping spans replaced by its first kind in angle brackets."""
    out, at = [], 0
    for span in spans:
        if span.start >= at:
            out += [text[at : span.start], f"<{KINDS[span.kind]}>"]
        at = max(at, span.end)
    return "".join(out) + text[at:]


def mask_documents(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``docs`` with personal data masked in ``text`` and ``n_chars`` set anew where a text changed."""
    shared, place = docs.sparkSession.sparkContext.broadcast(tagger), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column(place)]
            found = all_spans([t or "" for t in texts], shared.value)
            masked = [t if t is None else mask(t, spans) for t, (_, spans) in zip(texts, found, strict=True)]
            yield batch.set_column(place, "text", pa.array(masked, batch.schema.field(place).type))

    before = free_name(docs, "text_before")
    known = docs.withColumn(before, F.xxhash64("text"))
    masked = known.mapInArrow(run, known.schema)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.xxhash64("text") != F.col(before), F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in the documents."""
    docs = read_table(spark, folder, "documents")
    found = find_spans(docs, train(docs))
    counts = [F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")
