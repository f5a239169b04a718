"""Lines that many documents share, dropped from all but one of them.

The search works on hashes of lines: a job orders them by hash, document and position,
finds the lines that too many documents hold, and returns a bitmap of the lines
to keep per document.  Texts are shuffled once, to meet their bitmaps.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketloom.llm.storage import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: A line that very many documents hold is dealt to so many groups.
SHARES = 64


def line_key(line: Column) -> Column:
    """What makes two lines equal: no ASCII white space at the ends, A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(bare) == F.length(bare)
    folded = F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(ascii_only, F.lower(bare)).otherwise(folded)


def lines_of(text: Column) -> Column:
    """The lines of a text; null and the empty text are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def keep_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Return ``(id, text_hash, keep)`` for the documents that lose lines.

    A line whose key has at least ``min_chars`` code points and is found in at
    least ``min_docs`` documents stays only in the document with the greatest
    id.  ``keep`` is an array of 64-bit words; bit ``p % 64`` of word ``p / 64``
    tells whether line ``p`` stays.  It ends with the last word that drops a
    line: all later lines stay, as do all lines of documents that are not
    returned.  Rows without an id neither count nor lose lines; rows that
    repeat an id are one document.

    Lines are compared by a 128-bit hash.
    """
    text = docs[text_col]
    rows = docs.where(docs[id_col].isNotNull()).select(
        docs[id_col].alias("id"), F.xxhash64(text).alias("text_hash"), F.posexplode(lines_of(text)).alias("at", "line")
    )
    keyed = rows.withColumn("key", line_key(F.col("line"))).where(F.length("key") >= min_chars)
    lines = stored(
        keyed.select(
            "id", "text_hash", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), F.col("key")).alias("h2")
        ),
        "line-hashes",
    ).withColumn("share", F.pmod(F.xxhash64("id"), F.lit(SHARES)))

    # Hashes in order, each one's documents and positions in order within its share.
    share = ["h1", "h2", "share"]
    in_order = Window.partitionBy(*share).orderBy("id", "at")
    ordered = lines.select("id", "at", *share).repartitionByRange(*share).withColumn("before", F.lag("id").over(in_order))
    firsts = ordered.where("before is null or before <> id")
    held = firsts.groupBy(*share).agg(F.count("*").alias("n_docs"), F.max("id").alias("keeper"))
    # A line has a row for each share that holds it, so one that is very common is joined in parts.
    whole_line = Window.partitionBy("h1", "h2")
    common = (
        held.select(*share, F.sum("n_docs").over(whole_line).alias("n_docs"), F.max("keeper").over(whole_line).alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
        .drop("n_docs")
    )

    dropped = lines.join(common, share).where("id <> keeper")
    words = dropped.groupBy("id", "text_hash", F.floor(F.col("at") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at") % 64)).alias("drops")
    )
    sparse = words.groupBy("id", "text_hash").agg(
        F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("drops")))).alias("kept"),
        F.max("word").alias("last"),
    )
    every_word = F.transform(F.sequence(F.lit(0), F.col("last")), lambda w: F.coalesce(F.col("kept")[w], F.lit(-1)))
    return sparse.select("id", "text_hash", every_word.cast("array<long>").alias("keep"))


def kept_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with two more columns: ``__lines`` and ``__kept``, the lines before and after."""
    same = (docs[id_col] == bitmaps["id"]) & (F.xxhash64(docs[text_col]) == bitmaps["text_hash"])
    joined = docs.join(bitmaps.select("id", "text_hash", F.col("keep").alias("__keep")), same, "left").select(
        *(docs[c] for c in docs.columns), "__keep", lines_of(docs[text_col]).alias("__lines")
    )

    def stays(_line: Column, at: Column) -> Column:
        word = F.get("__keep", F.floor(at / 64).cast("int"))
        return F.col("__keep").isNull() | word.isNull() | (F.getbit(word, at % 64) == 1)

    return joined.withColumn("__kept", F.filter("__lines", stays)).drop("__keep")


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with the lines that many documents share cut from ``text_col``.

    A text that loses no line stays as it is, null included; one that loses all
    becomes empty.  Options are those of :func:`keep_bitmaps`.
    """
    cut = kept_lines(docs, keep_bitmaps(docs, id_col, text_col, **options), id_col, text_col)
    shorter = F.when(F.size("__kept") < F.size("__lines"), F.array_join("__kept", "\n")).otherwise(cut[text_col])
    return cut.withColumn(text_col, shorter).select(*docs.columns)
