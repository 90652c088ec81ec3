"""Personal data: what patterns find, and the terms that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern. Removing them is not enough when a rare name or nickname always stands
beside the same address: the term reveals the address. The corpus tells how
strongly. For every term near a protected entity, the pointwise mutual information
of the two is set against the information in the entity itself; at a share of
``disclosure`` or more the term all but names the entity, and it is generalised
wherever it occurs. How likely the entity is where the term stands is estimated as if
one more text had the term, with the entity no likelier there than anywhere: few
texts prove less than many, but a name that occurs once is judged too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lethe.llm.frames import keyed_text, pieces
from lethe.operators.sizing import broadcast_if_small, materialize

KINDS = ("email", "ip", "card", "phone", "term")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"\S+")
# Punctuation around a word is no part of it.
_MARKS = ".,;:!?\"'()[]{}<>*¡¿«»“”„‘’…"
_DIGITS = re.compile(r"[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each address reaches back from its @ as far as characters allow."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of everything the patterns find, in order."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = "".join(_DIGITS.findall(m[0]))
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_DIGITS.findall(m[0])) <= 15]
    return sorted(spans)


def _words(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, str]]:
    """``(start, end, word)`` of the words outside ``spans``."""
    taken = n = 0
    for m in _WORD.finditer(text):
        while n < len(spans) and spans[n][0] < m.end():
            taken, n = max(taken, spans[n][2]), n + 1
        word = m[0].strip(_MARKS)
        if word and taken <= m.start():
            start = m.start() + m[0].index(word)
            yield start, start + len(word), word


def distinct_words(text: str) -> set[str]:
    """The words of a text as :func:`_words` finds them, also those inside entities."""
    return {word.strip(_MARKS) for word in set(text.split())} - {""}


def _neighbours(text: str, spans: list[tuple[int, int, int]], reach: int) -> dict[str, set[str]]:
    """For each entity, the words within ``reach`` characters of it."""
    words, near = list(_words(text, spans)), {}
    for start, _, end in spans:
        own = near.setdefault(text[start:end], set())
        for n in range(bisect_left(words, (start - reach,)), len(words)):
            if words[n][1] > end + reach:
                break
            own.add(words[n][2])
    return near


_SPANS = "array<struct<start:int,kind:int,end:int>>"


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 60, disclosure: float = 0.8,
    certainty: float = 0.15,
) -> DataFrame:
    """Personal data in every whole text: ``id_col``, ``text_hash`` and ``spans``, an
    array of ``(start, kind, end)`` in code points, end exclusive; ``kind`` is the
    place in :data:`KINDS`.

    Terms within ``reach`` characters of an entity are judged. One reveals it that gives a
    share of ``disclosure`` of the information in it, and that stands in a text with it at
    least with the probability ``certainty``, however many texts there are. Such a term
    is marked at every place in every text, also where the entity is missing. One row
    for each input row, repeated rows included; NULL and empty texts have an empty array.
    """
    source = keyed_text(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))
    kind = source.schema["id"].dataType.simpleString()
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
    near_type = pa.struct([("entity", pa.string()), ("terms", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                texts = piece.column("text").to_pylist()
                found = [personal_spans(t) for t in texts]
                spans = [[dict(zip(("start", "kind", "end"), s, strict=True)) for s in own] for own in found]
                near = [
                    [{"entity": e, "terms": list(terms)} for e, terms in _neighbours(t, own, reach).items()] if own else []
                    for t, own in zip(texts, found, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id"), piece.column("text_hash"), pa.array(spans, pa.list_(span)), pa.array(near, pa.list_(near_type))],
                    ["id", "text_hash", "spans", "near"],
                )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                terms = pa.array([list(distinct_words(t)) for t in piece.column("text").to_pylist()], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([piece.column("id"), piece.column("text_hash"), terms], ["id", "text_hash", "terms"])

    found = materialize(source.mapInArrow(
        run, f"id {kind}, text_hash bigint, spans {_SPANS}, near array<struct<entity:string,terms:array<string>>>"
    ))
    # All counts are of texts, so that copies of a text weigh the same in each.
    near = found.select(F.explode("near").alias("n")).select("n.*")
    pairs = near.select("entity", F.explode("terms").alias("term")).groupBy("term", "entity").agg(F.count("*").alias("together"))
    pairs = materialize(pairs)
    alone = near.groupBy("entity").agg(F.count("*").alias("n_entity"))
    words = source.mapInArrow(split, f"id {kind}, text_hash bigint, terms array<string>").select(
        "id", "text_hash", F.explode("terms").alias("term")
    )
    # Counted before the join, which then meets each term once however many texts have it.
    terms = words.groupBy("term").agg(F.count("*").alias("n_term")).join(broadcast_if_small(pairs.select("term").distinct()), "term")
    usual = F.col("n_entity") / found.count()
    # Information that a term gives about an entity, as a share of what there is to give.
    likely = (F.col("together") + usual) / (F.col("n_term") + 1)
    gained = F.log(likely / usual)
    revealing = (
        pairs.join(broadcast_if_small(materialize(terms)), "term").join(broadcast_if_small(materialize(alone)), "entity")
        .where(gained >= -disclosure * F.log(usual)).where((gained > 0) & (likely >= certainty)).select("term").distinct()
    )
    holders = words.join(broadcast_if_small(materialize(revealing)), "term").groupBy("id", "text_hash").agg(
        F.collect_set("term").alias("terms")
    ).withColumnsRenamed({"id": "own_id", "text_hash": "own_hash"})

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                marks = []
                for text, terms in zip(piece.column("text").to_pylist(), map(set, piece.column("terms").to_pylist()), strict=True):
                    places = [(a, b) for a, b, word in _words(text, personal_spans(text)) if word in terms]
                    marks.append([{"start": a, "kind": len(KINDS) - 1, "end": b} for a, b in places])
                yield pa.RecordBatch.from_arrays(
                    [piece.column("own_id"), piece.column("own_hash"), pa.array(marks, pa.list_(span))], ["own_id", "own_hash", "terms"]
                )

    same = F.col("id").eqNullSafe(F.col("own_id")) & (F.col("text_hash") == F.col("own_hash"))
    held = source.join(broadcast_if_small(materialize(holders)), same).select("own_id", "own_hash", "text", "terms")
    marked = held.mapInArrow(mark, f"own_id {kind}, own_hash bigint, terms {_SPANS}").dropDuplicates(["own_id", "own_hash"])
    every = F.array_sort(F.concat("spans", F.coalesce("terms", F.array().cast(_SPANS))))
    return found.join(marked, same, "left").select(F.col("id").alias(id_col), "text_hash", every.alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by the name of its kind, such as ``[EMAIL]``.

    Spans that overlap are replaced together, under the name of the first.
    """

    @F.pandas_udf("string")
    def run(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for text, own in zip(texts, found, strict=True):
            if text is None or own is None or not len(own):
                out.append(text)
                continue
            parts, done = [], 0
            for span in sorted(own, key=lambda s: (s["start"], s["kind"])):
                if span["start"] >= done:
                    parts += [text[done : span["start"]], f"[{KINDS[span['kind']].upper()}]"]
                done = max(done, span["end"])
            out.append("".join(parts) + text[done:])
        return pd.Series(out, dtype=object)

    return run(text, spans)
