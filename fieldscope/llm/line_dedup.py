"""Removal of lines that many documents repeat, such as navigation and notices."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldscope.session import stage_table

WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """What two lines must share to count as the same: stripped of white space, A-Z lower-cased."""
    return F.translate(F.trim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """``docs`` with ``text`` cut to the lines that stay, plus ``n_lines`` and ``n_dropped``.

    Lines are what ``\\n`` separates. A line whose key has ``min_chars`` or more
    characters and lies in ``min_documents`` or more documents goes everywhere
    but in the largest ``doc_id`` holding it; the others stay in their order.

    A null or empty text is one empty line and comes back empty. Repeated rows
    of one id count as one document and are each cut alike; rows without an id
    count together as one more document, with the smallest id. Columns named
    ``n_lines`` or ``n_dropped`` are replaced; all others pass through.

    The common lines are stored before the texts are read again, so that a line
    in a large share of all documents can be joined by several tasks.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    lines = F.split("text", "\n", -1)
    key = [F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.xxhash64("text").alias("text_hash")]

    placed = (rows.select("doc_id", *key, F.posexplode(lines).alias("position", "line"))
              .where(F.char_length("line") >= min_chars)
              .withColumn("key", line_key(F.col("line"))).where(F.char_length("key") >= min_chars)
              .select("doc_id", "id", "text_hash", "position", F.xxhash64("key").alias("hash")))
    common = stage_table(placed.groupBy("hash").agg(F.count_distinct("id").alias("n"), F.max("doc_id").alias("keeper"))
                         .where(F.col("n") >= min_documents).select("hash", "keeper"), "common-lines")
    dropped = (placed.join(common, "hash").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
               .groupBy("id", "text_hash").agg(F.collect_set("position").alias("dropped")))

    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
    joined = F.transform(F.array(lines), lambda all_lines: F.array_join(F.transform(kept, lambda i: all_lines[i]), "\n"))[0]
    text = F.when(F.size("dropped") > 0, joined).otherwise(F.col("text")).alias("text")
    added = [F.size(lines).cast("long").alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped")]
    passed = [text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return rows.select("row", "text", *key).join(dropped, ["id", "text_hash"], "left").select(*passed, *added)
