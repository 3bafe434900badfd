"""Document fingerprints that add up: equal for equal paragraphs in any order, close for similar texts.

Each paragraph stands for itself and its word pairs. Every one of these is hashed to a vector of 64
lanes of +1 or -1; the fingerprint is their sum modulo 2^16. A paragraph is therefore added to or
taken from a document by adding or subtracting its own fingerprint, and the angle between two
fingerprints tells how much their documents share. Everything runs as built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paxcast.llm.tables import saved
from paxcast.sources.tables import read_table

LANES = 64
MODULUS = 1 << 16
NO_ID = -(1 << 63)  # stands for a null doc_id, which sorts first


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, lanes): the sum for each combination of ``keys`` of the column ``text``, an array of 64 integers.

    Paragraphs end at line breaks. An empty text is one empty paragraph.
    """
    words = texts.select(*keys, F.explode(F.split("text", "\n")).alias("paragraph")).withColumn("words", F.split("paragraph", " "))
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.xxhash64(a, b))
    parts = words.select(*keys, F.explode(F.concat(F.array(F.xxhash64("paragraph", F.lit(0))), pairs)).alias("part"))
    # Two lanes share a sum: one counts bits in the lower half, the other in the upper.
    half = LANES // 2
    both = (1 << 32) + 1
    sums = parts.groupBy(*keys).agg(F.count("*").alias("n"), *[
        F.sum(F.shiftrightunsigned("part", i).bitwiseAND(F.lit(both))).alias(f"s{i}") for i in range(half)])
    ones = [F.col(f"s{i}").bitwiseAND(F.lit((1 << 32) - 1)) for i in range(half)] + [F.shiftright(f"s{i}", 32) for i in range(half)]
    return sums.select(*keys, F.array(*[_wrapped(2 * x - F.col("n")) for x in ones]).alias("lanes"))


def _wrapped(value: Column) -> Column:
    """The value modulo 2^16, from -2^15 on."""
    return (F.pmod(value + MODULUS // 2, F.lit(MODULUS)) - MODULUS // 2).cast("int")


def as_text(lanes: str) -> Column:
    """A fingerprint as 256 hexadecimal digits."""
    return F.array_join(F.transform(lanes, lambda x: F.lpad(F.lower(F.hex(F.pmod(x, F.lit(MODULUS)))), 4, "0")), "")


def likeness(a: str, b: str) -> Column:
    """From 0, nothing in common, to 1, equal."""
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q), F.lit(0.0), lambda s, v: s + v)
    size = dot(a, a) + dot(b, b)
    return F.when(F.col(a) == F.col(b), 1.0).when(size == 0, 0.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), 2 * dot(a, b) / size)))


def _neighbours(keys: DataFrame) -> DataFrame:
    """Each (id, mark) with the ones before and after it in ascending order, the ends joined."""
    placed = saved(keys.repartitionByRange("id", "mark").withColumn("part", F.spark_partition_id()), "text-keys")
    own = F.struct("id", "mark", "half")
    ends = placed.groupBy("part").agg(F.min(own).alias("first"), F.max(own).alias("last"))
    every = Window.orderBy("part")  # a row per partition
    whole = every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = ends.select("part", F.coalesce(F.lag("last").over(every), F.last("last").over(whole)).alias("part_before"),
                       F.coalesce(F.lead("first").over(every), F.first("first").over(whole)).alias("part_after"))
    within = Window.partitionBy("part").orderBy("id", "mark")
    return (placed.withColumn("before", F.lag(own).over(within)).withColumn("after", F.lead(own).over(within)).join(ends, "part")
            .select("id", "mark", F.coalesce("before", "part_before").alias("before"), F.coalesce("after", "part_after").alias("after")))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited copy, and how alike they and the next document's are.

    The copy's last floor(n_chars / 2) characters are replaced by the first as many of the next
    document, by doc_id and then by a hash of the text; after the last comes the first. Null texts are
    empty. Rows without a doc_id come first. Repeated rows count as one document and give equal rows.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(text).alias("mark"), text.alias("text"))
    links = saved(_neighbours(docs.groupBy("id", "mark").agg(F.max(F.floor(F.length("text") / 2).cast("int")).alias("half"))), "neighbours")
    own = docs.groupBy("id", "mark").agg(F.first("text").alias("text"), F.count("*").alias("copies")).join(links, ["id", "mark"])
    # Both sides read the same columns of ``own``, copies too, so that Spark shuffles the texts once.
    heads = own.select(F.col("before.id").alias("id"), F.col("before.mark").alias("mark"), F.expr("if(copies > 0, substring(text, 1, before.half), '')").alias("head"))
    edited = F.expr("concat(substring(text, 1, length(text) - cast(floor(length(text) / 2) as int)), head)")
    both = (own.join(heads, ["id", "mark"]).withColumn("edited", edited)
            .select("id", "mark", "copies", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                    F.explode(F.array(F.struct(F.lit(False).alias("is_edited"), "text"), F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))).alias("version"))
            .select("id", "mark", "copies", "n_chars", "edited_sha256", "version.*"))
    sums = fingerprints(both, ["id", "mark", "copies", "n_chars", "edited_sha256", "is_edited"])
    rows = saved(sums.groupBy("id", "mark", "copies", "n_chars", "edited_sha256").agg(
        F.first(F.when(~F.col("is_edited"), F.col("lanes")), True).alias("lanes"),
        F.first(F.when(F.col("is_edited"), F.col("lanes")), True).alias("edited_lanes")), "fingerprints")
    following = (links.select("id", "mark", F.col("after.id").alias("next_id"), F.col("after.mark").alias("next_mark"))
                 .join(rows.select(F.col("id").alias("next_id"), F.col("mark").alias("next_mark"), F.col("lanes").alias("next_lanes")), ["next_id", "next_mark"])
                 .select("id", "mark", "next_lanes"))
    return (rows.join(following, ["id", "mark"]).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "n_chars", "edited_sha256", as_text("lanes").alias("fingerprint"),
                    as_text("edited_lanes").alias("edited_fingerprint"), likeness("lanes", "edited_lanes").alias("near_edited"),
                    likeness("lanes", "next_lanes").alias("near_next")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return compare_with_edits(read_table(spark, folder, "documents"))
