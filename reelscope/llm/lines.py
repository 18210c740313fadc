"""Drop lines that earlier documents already hold, by bitmaps of the lines to keep."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SPACE = " \t\n\x0b\x0c\r"
_HOT_KEYS = 200


def line_key(line: Column) -> Column:
    """What makes two lines the same: the line without ASCII white space around it, A-Z as a-z."""
    bare = F.btrim(line, F.lit(_SPACE))
    plain = F.octet_length(bare) == F.char_length(bare)
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, ascii_uppercase, ascii_lowercase))


def keep_bitmaps(documents: DataFrame, min_length: int = 10) -> DataFrame:
    """For every document with lines to drop, ``doc_id``, ``text_hash`` and ``keep``, its bitmap.

    A line is dropped if a document with a smaller ``doc_id`` has a line of the same key, and the key has
    at least ``min_length`` characters. ``keep`` lists words of 64 lines as ``(word, bits)``, in order; a
    line stays if its bit is set, and words of which every line stays are left out.

    Null and empty texts are one empty line. Rows without a ``doc_id`` neither lose lines nor cost others
    theirs. Rows that share a ``doc_id`` count as one document, and equal ones share a bitmap. Other
    columns play no part.

    Hashes of keys (128 bits) are dealt by range and sorted by document and position, so that each task
    meets the first occurrence of a line first. The keys with the most lines are found beforehand by a
    sketch; their first documents come from an aggregate, and their lines are spread over all tasks.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    lines = texts.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("position", "line"))
    lines = lines.withColumn("key", line_key(F.col("line"))).where(F.char_length("key") >= min_length).select(
        "doc_id", "text_hash", "position", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"))

    # Any choice of hot keys gives the same result.
    hot = [x["item"] for x in lines.agg(F.expr(f"approx_top_k(hash, {_HOT_KEYS}, {50 * _HOT_KEYS})").alias("top")).first()["top"]]
    firsts = lines.where(F.col("hash").isin(hot)).groupBy("hash", "check").agg(F.min("doc_id").alias("hot_first"))
    range_of_hash = F.expr(f"int(shiftright((shiftrightunsigned(hash, 32)) * {parts}L, 32))")
    dealt = lines.join(F.broadcast(firsts), ["hash", "check"], "left").withColumn(
        "range", F.when(F.col("hot_first").isNull(), range_of_hash).otherwise(F.expr(f"int(pmod(xxhash64(doc_id), {parts}))")))
    in_order = Window.partitionBy("range", "hash", "check").orderBy("doc_id", "position")
    first = F.coalesce("hot_first", F.first("doc_id").over(in_order))
    repeats = dealt.repartitionById(parts, "range").withColumn("first", first).where("doc_id > first")

    words = repeats.groupBy("doc_id", "text_hash", F.expr("position div 64").cast("int").alias("word")).agg(
        F.expr("~bit_or(shiftleft(1L, position % 64))").alias("bits"))
    return words.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def _kept(lines: Column, keep: Column) -> Column:
    """The lines whose bits are set, taken word by word, with the lines between two words as they are."""
    def after(word: Column) -> Column:
        return F.coalesce(word["word"] + 1, F.lit(0)) * 64 + 1

    def next_word(word: Column, i: Column) -> Column:
        start = after(F.get(keep, i - 1))
        own = F.slice(lines, word["word"] * 64 + 1, F.lit(64))
        return F.concat(F.slice(lines, start, word["word"] * 64 + 1 - start),
                        F.filter(own, lambda _, bit: F.getbit(word["bits"], bit) == 1))

    rest = F.slice(lines, after(F.get(keep, F.size(keep) - 1)), F.size(lines))
    return F.concat(F.flatten(F.transform(keep, next_word)), rest)


def without_repeated_lines(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """All documents with the lines that their bitmaps keep, and ``n_lines`` and ``n_dropped``.

    The line counts are those of the whole text and of the lines it lost. A null text becomes an empty
    one; all other columns stay as they are.
    """
    found = bitmaps.select(F.col("doc_id").alias("__of"), F.col("text_hash").alias("__hash"), F.col("keep").alias("__keep"))
    joined = documents.join(found, (F.col("doc_id") == F.col("__of")) & (F.xxhash64("text") == F.col("__hash")), "left")
    split = joined.withColumn("__lines", F.split(F.coalesce("text", F.lit("")), "\n"))
    lost = F.aggregate("__keep", F.lit(0), lambda n, word: n + F.bit_count(F.bitwise_not(word["bits"])))
    return split.withColumns({
        "text": F.when(F.col("__keep").isNull(), F.coalesce("text", F.lit(""))).otherwise(
            F.array_join(_kept(F.col("__lines"), F.col("__keep")), "\n")),
        "n_lines": F.size("__lines").cast("long"),
        "n_dropped": F.coalesce(lost, F.lit(0)).cast("long"),
    }).select(*documents.columns, "n_lines", "n_dropped")
