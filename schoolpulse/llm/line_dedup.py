"""Lines that many documents share, such as menus, notices and signatures, found without moving texts.

Every line is known by hashes of its key (the line without outer blanks, A-Z in
lower case). Lines are range-partitioned by hash, document and place, so that a
line that stands in a third of all documents spreads over many tasks, each of
which streams its sorted part and picks the first occurrence in each document.
What comes back are keep bitmaps: the runs of lines that stay, per document.

Documents are told apart by id and text: repeated rows count as one document
and lose the same lines; a null id is an id. A null or empty text is one empty
line. Blank lines are never shared lines.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse.session import storage_root
from schoolpulse.sources.sinks import run_folder

BLANKS = " \t\n\x0b\x0c\r"
KEY = ["_hash", "_check"]
DOCUMENT = ["_id", "_text"]


def _lines(text: str | Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _lower_ascii(text: Column) -> Column:
    """A-Z in lower case; other capitals stay."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, read from a table written in the shared storage folder."""
    path = run_folder(storage_root(rows.sparkSession), name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def keep_bitmaps(docs: DataFrame, least_docs: int = 10, keep_first: bool = False, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Which lines stay in every document that loses some: id, text_hash, n_lines, n_dropped, kept.

    A line goes where its key stands in `least_docs` documents or more; with
    `keep_first` it stays at its first place, in order of id. `kept` is a
    run-length bitmap: an array of (start, length) of the lines that stay, from
    0. Documents that lose nothing have no row.

    The hashes of all lines are stored first, so that texts are split once: the
    range partitioning reads its input twice. The shared lines are stored too;
    with their size known, the join that follows sends them to every task or,
    if they are many, splits a line that fills a partition.
    """
    split = docs.select(F.col(id).alias("_id"), F.xxhash64(text).alias("_text"), _lines(_lower_ascii(F.col(text))).alias("_lines"))
    placed = split.select(*DOCUMENT, F.size("_lines").alias("_of"), F.posexplode("_lines").alias("_at", "_line"))
    key = F.btrim("_line", F.lit(BLANKS))
    lines = _stored(placed.where(key != "").select(
        F.xxhash64(key).alias("_hash"), F.crc32(key.cast("binary")).alias("_check"), *DOCUMENT, "_at", "_of"), "lines")
    in_order = Window.partitionBy(*KEY, *DOCUMENT).orderBy("_at")
    firsts = lines.repartitionByRange(*KEY, *DOCUMENT).withColumn("_nth", F.row_number().over(in_order)).where("_nth = 1")
    counts = [F.count("*").alias("_docs")]
    if keep_first:
        counts.append(F.min(F.struct(*DOCUMENT, "_at")).alias("_first"))
    shared = _stored(firsts.groupBy(*KEY).agg(*counts).where(F.col("_docs") >= least_docs).drop("_docs"), "shared_lines")
    dropped = lines.join(shared, KEY)
    if keep_first:
        dropped = dropped.where(~F.struct(*DOCUMENT, "_at").eqNullSafe(F.col("_first")))
    places = dropped.groupBy(*DOCUMENT, "_of").agg(F.sort_array(F.collect_set("_at")).alias("_gone"))
    runs = F.zip_with(F.concat(F.array(F.lit(-1)), "_gone"), F.concat("_gone", F.array("_of")),
                      lambda before, after: F.struct((before + 1).alias("start"), (after - before - 1).alias("length")))
    return places.select(F.col("_id").alias("id"), F.col("_text").alias("text_hash"), F.col("_of").alias("n_lines"),
                         F.size("_gone").alias("n_dropped"), F.filter(runs, lambda run: run["length"] > 0).alias("kept"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with only the kept lines in `text`, and the new columns n_lines (before) and n_dropped.

    Columns of these names are replaced. Texts that lose nothing stay as they are.
    """
    names = [c for c in docs.columns if c not in (text, "n_lines", "n_dropped")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row"), F.col(id).alias("_id"), F.col(text).alias("_body"),
                       F.xxhash64(text).alias("_text"))
    maps = bitmaps.select(F.col("id").alias("_of_id"), F.col("text_hash").alias("_of_text"), F.col("n_dropped").alias("_dropped"), F.col("kept").alias("_kept"))
    joined = rows.join(maps, (F.col("_text") == F.col("_of_text")) & F.col("_id").eqNullSafe(F.col("_of_id")), "left")
    # The lines are the one element of an outer array, so that they are split once and not once for every run.
    left = F.transform(F.array(_lines("_body")), lambda lines: F.array_join(
        F.flatten(F.transform("_kept", lambda run: F.slice(lines, run["start"] + 1, run["length"]))), "\n"))[0]
    return joined.select(
        "_row.*", F.when(F.col("_kept").isNull(), F.col("_body")).otherwise(left).alias(text),
        F.size(_lines("_body")).cast("long").alias("n_lines"), F.coalesce("_dropped", F.lit(0)).cast("long").alias("n_dropped"))
