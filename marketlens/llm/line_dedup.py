"""Remove fuzzy repeats of lines across documents.

Lines are compared by their sets of character shingles, one starting at every
character. MinHash signatures, cut into bands, propose lines that may be alike;
the exact Jaccard similarity of their sets decides; and a distributed union-find
over the decided pairs puts alike lines into one group, of which the first line
stays. Everything is DataFrame operations.
"""

from __future__ import annotations

import operator
import random
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.components import group_by_buckets
from marketlens.llm.scratch import Scratch

#: Each choice of ``BAND_HASHES`` hashes of a group is a band: lines at
#: similarity 0.8 share one with probability 0.999, at 0.3 with 0.5.
GROUPS = 3
GROUP_HASHES = 3
BAND_HASHES = 2

#: 64-bit words of a line's parity sketch.
SKETCH_WORDS = 16

#: A character's bytes in UTF-32, where any character is found by its place.
WIDTH = 4


def _seeds() -> list[int]:
    """A random order of the hashes for each place of a signature: the smallest
    of ``hash xor seed`` is the hash nearest to the seed in the binary tree."""
    rng = random.Random(23)
    return [rng.getrandbits(64) - 2**63 for _ in range(GROUPS * GROUP_HASHES)]


def _normal(line: Column) -> Column:
    blanks = " \t\r\v\f"
    # Trimming goes through every character, so only lines that need it are trimmed.
    outer = reduce(operator.or_, (F.startswith(line, F.lit(b)) | F.endswith(line, F.lit(b)) for b in blanks))
    return F.lower(F.when(outer, F.trim(line, F.lit(blanks))).otherwise(line))


def _starts(characters: Column, shingle_chars: int) -> Column:
    """Where the shingles of a line in UTF-32 start: at every character that has
    ``shingle_chars`` from there on. A shorter line is one shingle."""
    last = F.length(characters) - shingle_chars * WIDTH + 1
    return F.sequence(F.lit(1), F.greatest(F.lit(1), last), F.lit(WIDTH))


def _shingle(characters: Column, start: Column, shingle_chars: int) -> Column:
    return F.xxhash64(F.substring(characters, start, F.lit(shingle_chars * WIDTH)))


def _document_key() -> Column:
    """Tells documents apart that share an id or have none."""
    return F.xxhash64("doc_id", "text")


def _lines(documents: DataFrame) -> DataFrame:
    """``(doc_id, document, line, node, normal)`` of every line that isn't
    blank; ``line`` counts from 0 and ``node`` is the hash of the normal form."""
    # The outer form spares Spark a filter that splits every text twice.
    rows = documents.select("doc_id", _document_key().alias("document"), F.posexplode_outer(F.split("text", "\n")).alias("line", "words"))
    rows = rows.select("doc_id", "document", "line", _normal(F.col("words")).alias("normal")).filter("normal <> ''")
    return rows.withColumn("node", F.xxhash64("normal"))


def _signatures(lines: DataFrame, shingle_chars: int) -> DataFrame:
    """``(node, bands)`` of different lines, from all their shingles. Repeats
    of a line are combined before the shuffle, which moves no text."""
    characters = lines.select("node", F.encode("normal", "UTF-32").alias("characters"))
    starts = characters.select("*", F.explode(_starts(F.col("characters"), shingle_chars)).alias("start"))
    hashed = starts.select("node", _shingle(F.col("characters"), F.col("start"), shingle_chars).alias("h"))
    least = hashed.groupBy("node").agg(*(F.min(F.col("h").bitwiseXOR(F.lit(seed))).alias(f"m{i}") for i, seed in enumerate(_seeds())))
    groups = [range(g * GROUP_HASHES, (g + 1) * GROUP_HASHES) for g in range(GROUPS)]
    bands = [band for group in groups for band in combinations(group, BAND_HASHES)]
    return least.select("node", F.array(*(F.xxhash64(F.lit(b), *(f"m{i}" for i in band)) for b, band in enumerate(bands))).alias("bands"))


def _shingles(characters: Column, shingle_chars: int) -> Column:
    """The set of a line's shingles, as an array."""
    return F.array_distinct(F.transform(_starts(characters, shingle_chars), lambda start: _shingle(characters, start, shingle_chars)))


def _sketches(lines: DataFrame, shingle_chars: int) -> DataFrame:
    """``(node, size, s0, s1, ...)``: how many shingles a line's set has, and
    for each of the sketch's bits whether an odd number of them fall on it."""
    # An array of one element names a value, so that Spark computes it once.
    sets = F.transform(F.array(F.encode("about", "UTF-32")), lambda characters: _shingles(characters, shingle_chars))
    hashed = lines.select("node", F.explode(F.flatten(sets)).alias("h"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright("h", 8).bitwiseAND(F.lit(63)).cast("int"))
    hashed = hashed.select("node", F.col("h").bitwiseAND(F.lit(SKETCH_WORDS - 1)).alias("word"), bit.alias("bit"))
    words = (F.bit_xor(F.when(F.col("word") == i, F.col("bit")).otherwise(F.lit(0).cast("long"))).alias(f"s{i}") for i in range(SKETCH_WORDS))
    return hashed.groupBy("node").agg(F.count("*").alias("size"), *words)


def _alike(both: Column, sizes: Column, min_similarity: float) -> Column:
    return both >= min_similarity * (sizes - both)


def _possible(min_similarity: float):
    """Condition that every link meets: two sketches differ in no more bits
    than the sets do in shingles, which bounds what the sets share."""

    def possible(a: str, b: str) -> Column:
        sizes = F.col(f"{a}.size") + F.col(f"{b}.size")
        words = (F.bit_count(F.col(f"{a}.s{i}").bitwiseXOR(F.col(f"{b}.s{i}"))) for i in range(SKETCH_WORDS))
        return _alike((sizes - reduce(operator.add, words)) / 2, sizes, min_similarity)

    return possible


def _similar(min_similarity: float, shingle_chars: int):
    """Condition for a link: the exact Jaccard similarity of the shingle sets."""

    def linked(a: str, b: str) -> Column:
        texts = F.array(F.encode(f"{a}.about", "UTF-32"), F.encode(f"{b}.about", "UTF-32"))
        sets = F.transform(texts, lambda characters: _shingles(characters, shingle_chars))
        return F.exists(
            F.array(sets),
            lambda s: F.exists(
                F.array(F.size(F.array_intersect(s[0], s[1]))),
                lambda both: _alike(both, F.size(s[0]) + F.size(s[1]), min_similarity),
            ),
        )

    return linked


def repeated_lines(documents: DataFrame, min_similarity: float = 0.8, shingle_chars: int = 16) -> DataFrame:
    """Lines that repeat an earlier one.

    Reads ``doc_id`` and ``text``; other columns are ignored. Lines are
    compared without case and outer blanks, and blank lines repeat nothing.
    Lines are alike from ``min_similarity`` on, directly or through others. Of
    each group of alike lines the one with the smallest ``doc_id`` (null
    first), then document and line number stays; the others are returned:
    ``doc_id``, ``document`` (a hash of id and text), ``line`` (from 0) and
    ``kept_doc_id``, the document whose line stays. Rows that repeat id and
    text count as one document. Null and empty texts have no lines. No repeats
    give an empty result.
    """
    scratch = Scratch(documents.sparkSession, "lines", free_shuffles=True)
    places = scratch.save(_lines(documents).select("doc_id", "document", "line", "node"))

    signed = scratch.save(_signatures(_lines(documents), shingle_chars))
    buckets = signed.select("node", F.explode("bands").alias("bucket"))
    texts = []

    def describe(nodes: DataFrame) -> DataFrame:
        return texts[0].join(nodes.hint("merge"), "node", "left_semi")

    def outline(nodes: DataFrame) -> DataFrame:
        lines = _lines(documents).select("node", F.col("normal").alias("about")).join(nodes.hint("merge"), "node", "left_semi")
        texts.append(scratch.save(lines.dropDuplicates(["node"])))
        return _sketches(texts[0], shingle_chars)

    parts = group_by_buckets(
        buckets, describe, _similar(min_similarity, shingle_chars), scratch, outline, _possible(min_similarity)
    )

    grouped = places.join(parts, "node", "left").withColumn("group", F.coalesce("component", "node"))
    place = F.struct("doc_id", "document", "line")
    firsts = grouped.groupBy("group").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    firsts = firsts.filter("first <> last").select("group", "first")
    return grouped.join(firsts, "group").filter(~F.equal_null(place, F.col("first"))).select(
        "doc_id", "document", "line", F.col("first.doc_id").alias("kept_doc_id")
    )


def without_repeated_lines(documents: DataFrame, **options) -> DataFrame:
    """The documents without their repeated lines, in the same columns.

    Options are those of ``repeated_lines``. A document that consists of
    repeated lines alone goes; one that had no words before stays as it is.
    """
    dropped = repeated_lines(documents, **options).groupBy("document").agg(F.collect_set("line").alias("lines"))
    rows = documents.select(F.struct("*").alias("row"), _document_key().alias("document")).join(dropped, "document", "left")
    left = F.filter(F.split("row.text", "\n"), lambda line, at: ~F.array_contains("lines", at))
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n"))
    rows = rows.withColumn("text", text).filter("lines is null or trim(text) rlike '[^\\\\s]'")
    return rows.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns))


def run_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lines of the whole ``documents`` table, gathered by document:
    the numbers of its lines that repeat others and the documents that keep them."""
    found = repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.groupBy("doc_id", "document").agg(
        F.count("*").alias("n_repeated"),
        F.sort_array(F.collect_list("line")).alias("lines"),
        F.sort_array(F.collect_set("kept_doc_id")).alias("kept_doc_ids"),
    )
