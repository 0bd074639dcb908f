"""Rebuild conversations from messages that quote what they answer.

Quoted lines start with one ``>`` for each level. A reply is linked to the
message it quotes by hashes of normalised text: first of its whole quotation,
which is the original with that message's own quotes one level down, and else
of the passages, lines and sentences it quotes, those quoted directly before
those from further back. Links from reply to original then order
each conversation, and the quotes are dropped.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.scratch import Scratch

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Ids that agree but for this many low bits lie in one range.
RANGE_BITS = 16

#: Shorter lines and sentences, such as greetings, are no sign of an author
#: unless they are a whole passage.
PIECE_CHARS = 12

#: Quotes of more levels count as this many.
MAX_LEVEL = 63

_SENTENCE_END = re.compile(r"(?<=[.!?]) |(?<=[。！？])")
_QUOTE = re.compile(r"^[ \t]*((?:>[ \t]?)+)")


def quote_level(line: str) -> tuple[int, str]:
    """How often a line is quoted, and the line without its marks."""
    m = _QUOTE.match(line)
    return (m[1].count(">"), line[m.end() :]) if m else (0, line)


def _normal(text: str) -> str:
    return " ".join(text.lower().split())


def _passages(lines: list[tuple[int, str]]) -> Iterator[tuple[int, str]]:
    """``(level, text)`` of every run of lines at one level; blank lines part them."""
    for (level, wanted), run in groupby(lines, key=lambda x: (x[0], bool(x[1].strip()))):
        if wanted:
            yield level, "\n".join(text for _, text in run)


def _pieces(passage: str) -> set[str]:
    """The normalised passage, and its lines and sentences that say enough to
    tell who wrote them."""
    whole = _normal(passage)
    parts = [_normal(line) for line in passage.split("\n")] + _SENTENCE_END.split(whole)
    return {whole} | {p for p in parts if len(p) >= PIECE_CHARS}


def parse_message(text: str) -> tuple[str, str, str, list[str], list[str], list[int]]:
    """``(own text, normalised whole, normalised quotation, own pieces, quoted
    pieces, their levels)``; the quotation is what this message quotes directly,
    with the quotes in it."""
    lines = [quote_level(line) for line in text.splitlines()]
    own = "\n".join(line for level, line in lines if not level).strip()
    marked = lambda shift: _normal("\n".join(">" * (n - shift) + " " + t for n, t in lines if n >= shift))
    pieces = [(level, p) for level, passage in _passages(lines) for p in sorted(_pieces(passage))]
    quoted = [(level, p) for level, p in pieces if level]
    return own, marked(0), marked(1), [p for level, p in pieces if not level], [p for _, p in quoted], [n for n, _ in quoted]


def _latest_before(asked: DataFrame, originals: DataFrame) -> DataFrame:
    """``asked`` with ``parent_id``, the latest earlier original of its key.

    Ids are cut into ranges, so a text that very many messages share is spread
    over tasks: a range looks back within itself and at the last original of
    the ranges before it.
    """
    both = originals.select("key", "message_id", F.lit(None).cast("long").alias("size")).distinct()
    both = both.unionByName(asked).withColumn("range", F.shiftright("message_id", RANGE_BITS))
    original = F.when(F.col("size").isNull(), F.col("message_id"))
    earlier = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = both.groupBy("key", "range").agg(F.max(original).alias("last"))
    ranges = ranges.select("key", "range", F.max("last").over(earlier).alias("before"))
    within = Window.partitionBy("key", "range").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    placed = both.withColumn("here", F.max(original).over(within)).filter("size is not null")
    placed = placed.join(ranges, ["key", "range"]).withColumn("parent_id", F.coalesce("here", "before"))
    return placed.filter("parent_id is not null").select("message_id", "size", "parent_id")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Conversations in reply order, without quotes.

    Reads ``message_id`` and ``text``; ids grow with time, and other columns
    are ignored. Returns one row for each input row: ``message_id``,
    ``parent_id`` (the message it answers, or null), ``conversation_id`` (the
    first message of its conversation), ``depth`` (replies since then) and
    ``text`` without quoted lines. Ordered by conversation, depth and id,
    messages follow what they answer.

    A message answers the latest earlier one whose whole text it quotes, or else
    the latest earlier one with the longest passage, line or sentence it quotes.
    Where the message quoted directly is missing, this holds for what that one
    quoted, and so on. Texts that quote nothing found start a conversation.
    Null texts are empty. A null id has no parent and no conversation; rows
    that repeat an id are linked alike. An empty table gives none.
    """
    scratch = Scratch(messages.sparkSession, "quotations")
    fields = ["message_id", "text", "whole", "quotation", "passages", "quoted", "levels"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            parsed = list(zip(*(parse_message(t.as_py() or "") for t in b.column(1)))) or [()] * 6
            kinds = [pa.string()] * 3 + [pa.list_(pa.string())] * 2 + [pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([b.column(0), *(pa.array(list(c), k) for c, k in zip(parsed, kinds))], fields)

    rows = messages.select(F.col("message_id").cast("long").alias("message_id"), "text").mapInArrow(
        run,
        "message_id long, text string, whole string, quotation string, passages array<string>, quoted array<string>, "
        "levels array<long>",
    )
    # A nearer level outweighs any length.
    size = lambda p, i: F.length(p) + (MAX_LEVEL - F.least(F.get("levels", i), F.lit(MAX_LEVEL))) * F.lit(2**32)
    quoted = F.transform("quoted", lambda p, i: F.struct(F.xxhash64(p).alias("key"), size(p, i).alias("size")))
    rows = scratch.save(
        rows.select(
            "message_id",
            "text",
            F.when(F.col("whole") != "", F.xxhash64("whole")).alias("whole"),
            F.when(F.col("quotation") != "", F.xxhash64("quotation")).alias("quotation"),
            F.transform("passages", lambda p: F.xxhash64(p)).alias("passages"),
            quoted.alias("quoted"),
        )
    )
    whole = rows.select("message_id", F.col("whole").alias("key")).filter("key is not null")
    quotation = rows.select("message_id", F.col("quotation").alias("key"), F.lit(2**62).alias("size"))
    own = rows.select("message_id", F.explode("passages").alias("key"))
    quoted = rows.select("message_id", F.explode("quoted").alias("p")).select("message_id", "p.key", "p.size")
    found = _latest_before(quotation.filter("key is not null"), whole).unionByName(_latest_before(quoted, own))
    best = F.max(F.struct("size", "parent_id"))
    parents = scratch.save(found.groupBy("message_id").agg(best["parent_id"].alias("parent_id")))

    # Each round doubles how far up a message sees.
    seen = parents.select("message_id", F.col("parent_id").alias("top"), F.lit(1).alias("depth"))
    seen = scratch.save(seen)
    while True:
        above = seen.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        further = seen.join(above, "top", "left")
        following = scratch.save(
            further.select(
                "message_id",
                F.coalesce("next", "top").alias("top"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                F.col("next").isNotNull().alias("moved"),
            )
        )
        scratch.drop(seen)
        seen = following
        if not seen.filter("moved").limit(1).count():
            break
    return (
        rows.select("message_id", "text")
        .join(parents, "message_id", "left")
        .join(seen.drop("moved"), "message_id", "left")
        .select(
            "message_id",
            "parent_id",
            F.coalesce("top", "message_id").alias("conversation_id"),
            F.coalesce("depth", F.lit(0)).alias("depth"),
            "text",
        )
    )
