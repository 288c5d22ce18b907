"""Stage tables in their text layouts: writers, readers and the union of two stages.

The layouts (see ``heldout.functions.layouts``) let a run restart from any stage
and let other tools read the files. Writers run in parallel, one file per task;
only the final model export has to end up as one file (``write_model_text``).
"""

from __future__ import annotations

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heldout.functions.fields import parse_digits_long
from heldout.functions.layouts import (
    gram_pair_line,
    is_stats_key,
    model_line,
    parse_gram_key,
    parse_pair_value,
    parse_stats_key,
    split_key_value,
    stats_line,
)
from heldout.operators.estimation import checked_broadcast
from heldout.operators.ranking import model_order
from heldout.workspace import hadoop_fs, materialize

GRAM = ["w1", "w2", "w3"]

# A well-formed line of a stored counts file: three non-empty words, a tab, and two
# unsigned decimal numbers separated by one space.
STRICT_COUNTS_LINE = "\\A([^ \\t]+) ([^ \\t]+) ([^ \\t]+)\\t([0-9]+) ([0-9]+)\\z"


# ---------------------------------------------------------------- line builders


def counts_lines(counts: DataFrame) -> DataFrame:
    """Counts rows as ``w1 w2 w3<TAB>r0 r1`` lines."""
    return counts.select(gram_pair_line(*[F.col(w) for w in GRAM], F.col("r0"), F.col("r1")).alias("line"))


def stats_lines(stats: DataFrame) -> DataFrame:
    """Class-table rows as ``N_<fold>_<r><TAB>n_r t_r`` lines."""
    return stats.select(stats_line(F.col("fold"), F.col("r"), F.col("n_r"), F.col("t_r")).alias("line"))


def joined_lines(joined: DataFrame) -> DataFrame:
    """Joined rows as ``w1 w2 w3<TAB>n_r t_r`` lines."""
    return joined.select(gram_pair_line(*[F.col(w) for w in GRAM], F.col("n_r"), F.col("t_r")).alias("line"))


def pooled_lines(pooled: DataFrame) -> DataFrame:
    """Pooled rows as ``w1 w2 w3<TAB>n_sum t_sum`` lines."""
    return pooled.select(gram_pair_line(*[F.col(w) for w in GRAM], F.col("n_sum"), F.col("t_sum")).alias("line"))


def model_lines(model: DataFrame) -> DataFrame:
    """Model rows as ``w1 w2 w3<TAB>prob`` lines."""
    return model.select(model_line(*[F.col(w) for w in GRAM], F.col("prob")).alias("line"))


# ---------------------------------------------------------------- writers


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column table of lines as UTF-8 text files, one line feed after each."""
    lines.write.mode("errorifexists").text(path)


def write_counts_text(counts: DataFrame, path: str) -> None:
    """Save counts in their text layout."""
    write_lines(counts_lines(counts), path)


def write_stats_text(stats: DataFrame, path: str) -> None:
    """Save a class table in its text layout."""
    write_lines(stats_lines(stats), path)


def write_joined_text(joined: DataFrame, path: str) -> None:
    """Save a joined table in its text layout."""
    write_lines(joined_lines(joined), path)


def write_pooled_text(pooled: DataFrame, path: str) -> None:
    """Save pooled statistics in their text layout."""
    write_lines(pooled_lines(pooled), path)


def write_total_file(spark: SparkSession, n: int, path: str) -> None:
    """Write N in decimal as the single line of the file at ``path``."""
    fs, hpath = hadoop_fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(f"{int(n)}\n".encode("ascii")))
    finally:
        out.close()


def write_model_text(model: DataFrame, path: str, single_file: bool = True) -> None:
    """Export the model sorted as published: word pair ascending, best continuation first.

    The sort is a parallel range-partitioned sort whose part files, in name order,
    hold consecutive ranges. With ``single_file`` they are then joined into the one
    file ``path``: a metadata-only ``concat`` where the file system offers it (HDFS),
    otherwise a byte copy, after which the sorted parts stay in ``<path>.parts``
    for readers that want to read in parallel.
    """
    lines = model_lines(model.orderBy(*model_order()))
    if not single_file:
        write_lines(lines, path)
        return
    parts_dir = f"{path}.parts"
    write_lines(lines, parts_dir)
    concat_parts(lines.sparkSession, parts_dir, path)


def concat_parts(spark: SparkSession, parts_dir: str, target: str) -> None:
    """Join the ``part-*`` files of ``parts_dir``, in name order, into the file ``target``.

    The folder goes when its parts have become the file, and stays when they were copied.
    """
    jvm = spark.sparkContext._jvm
    fs, folder = hadoop_fs(spark, parts_dir)
    statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{parts_dir}/part-*"))
    parts = sorted((s.getPath() for s in statuses), key=lambda p: p.getName())
    _, target_path = hadoop_fs(spark, target)
    if parts and _joined_in_place(spark, fs, parts):
        if not fs.rename(parts[0], target_path):
            raise OSError(f"could not move {parts[0]} to {target}")
        fs.delete(folder, True)
        return
    out = fs.create(target_path, False)
    try:
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for p in parts:
            stream = fs.open(p)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, conf, False)
            finally:
                stream.close()
    finally:
        out.close()


def _joined_in_place(spark: SparkSession, fs, parts: list) -> bool:
    """Append all parts to the first without copying; False where the file system can't."""
    if len(parts) == 1:
        return True
    rest = spark.sparkContext._gateway.new_array(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, len(parts) - 1)
    for i, p in enumerate(parts[1:]):
        rest[i] = p
    try:
        fs.concat(parts[0], rest)
    except UnsupportedOperationException:
        return False
    return True


# ---------------------------------------------------------------- readers


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Text files as one ``line`` column, one row per line."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text(paths).withColumnRenamed("value", "line")


def parse_count_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stored counts lines into typed rows and malformed lines.

    Well formed: exactly one tab; before it three non-empty words separated by single
    spaces; after it two unsigned decimal numbers within 64 bits separated by one
    space. Returns ``(rows, malformed)``; ``rows`` keeps every other input column.
    """
    line = F.col("line")
    fields = [F.regexp_extract(line, STRICT_COUNTS_LINE, i) for i in range(1, 6)]
    parsed = raw.withColumns(
        {
            "_ok": line.rlike(STRICT_COUNTS_LINE),
            "w1": fields[0],
            "w2": fields[1],
            "w3": fields[2],
            "r0": parse_digits_long(fields[3]),
            "r1": parse_digits_long(fields[4]),
        }
    )
    good = F.col("_ok") & F.col("r0").isNotNull() & F.col("r1").isNotNull()
    rows = parsed.where(good).drop("_ok")
    malformed = parsed.where(~good).select(*raw.columns)
    return rows, malformed


def keyed_count_lines(raw: DataFrame) -> DataFrame:
    """Stored counts lines as (``_raw``, ``_row``, w1, w2, w3, r0, r1), before any merge.

    Well-formed lines (see ``parse_count_lines``) have null ``_raw`` and ``_row``;
    malformed ones carry their whole input row (``_raw``) and a row id (``_row``, from
    the scan position) with null words and zero counts. Summing per
    (``_raw``, ``_row``, trigram) merges the fragments and keeps every malformed line
    as a group of its own, so one scan yields both the merged counts and the
    quarantine.
    """
    line = F.col("line")
    fields = [F.regexp_extract(line, STRICT_COUNTS_LINE, i) for i in range(1, 6)]
    r0, r1 = parse_digits_long(fields[3]), parse_digits_long(fields[4])
    good = line.rlike(STRICT_COUNTS_LINE) & r0.isNotNull() & r1.isNotNull()
    zero = F.lit(0).cast("bigint")
    return raw.select(
        F.when(~good, F.struct(*[F.col(c) for c in raw.columns])).alias("_raw"),
        F.when(~good, F.monotonically_increasing_id()).alias("_row"),
        F.when(good, fields[0]).alias("w1"),
        F.when(good, fields[1]).alias("w2"),
        F.when(good, fields[2]).alias("w3"),
        F.when(good, r0).otherwise(zero).alias("r0"),
        F.when(good, r1).otherwise(zero).alias("r1"),
    )


def read_gram_pair_text(spark: SparkSession, path: str | list[str], a: str, b: str) -> DataFrame:
    """Read ``w1 w2 w3<TAB>a b`` lines (counts, joined or pooled layout); empty words allowed."""
    lines = read_lines(spark, path)
    key, value = split_key_value(F.col("line"))
    w = parse_gram_key(key)
    x, y = parse_pair_value(value)
    return lines.select(w[0].alias("w1"), w[1].alias("w2"), w[2].alias("w3"), x.alias(a), y.alias(b))


def read_counts_text(spark: SparkSession, path) -> DataFrame:
    """Read ``w1 w2 w3<TAB>r0 r1`` lines written by ``write_counts_text``."""
    return read_gram_pair_text(spark, path, "r0", "r1")


def read_joined_text(spark: SparkSession, path) -> DataFrame:
    """Read ``w1 w2 w3<TAB>n_r t_r`` lines written by ``write_joined_text``."""
    return read_gram_pair_text(spark, path, "n_r", "t_r")


def read_pooled_text(spark: SparkSession, path) -> DataFrame:
    """Read ``w1 w2 w3<TAB>n_sum t_sum`` lines written by ``write_pooled_text``."""
    return read_gram_pair_text(spark, path, "n_sum", "t_sum")


def parse_stats_lines(lines: DataFrame) -> DataFrame:
    """Typed (fold, r, n_r, t_r) from ``N_<fold>_<r><TAB>n_r t_r`` lines."""
    key, value = split_key_value(F.col("line"))
    fold, r = parse_stats_key(key)
    n_r, t_r = parse_pair_value(value)
    return lines.select(fold.alias("fold"), r.alias("r"), n_r.alias("n_r"), t_r.alias("t_r"))


def read_stats_text(spark: SparkSession, path) -> DataFrame:
    """Read ``N_<fold>_<r><TAB>n_r t_r`` lines into ``fold, r, n_r, t_r``."""
    return parse_stats_lines(read_lines(spark, path))


def read_total_file(spark: SparkSession, path: str) -> DataFrame:
    """One row ``n``: the decimal integer on the side file's single line."""
    return read_lines(spark, path).select(F.col("line").try_cast("bigint").alias("n"))


def read_model_text(spark: SparkSession, path) -> DataFrame:
    """Read ``w1 w2 w3<TAB>prob`` lines; an empty score reads as null."""
    lines = read_lines(spark, path)
    key, value = split_key_value(F.col("line"))
    w = parse_gram_key(key)
    return lines.select(
        w[0].alias("w1"), w[1].alias("w2"), w[2].alias("w3"), value.try_cast("double").alias("prob")
    )


def read_lines_numbered(spark: SparkSession, path, work: str) -> DataFrame:
    """Lines of text files with ``position``, their 1-based place in file and line order.

    Rows are ordered by file name, the start of their split within the file and
    their place within the split. Each split is read by one task, so a row's
    place within it is its ``monotonically_increasing_id`` minus the smallest id of
    the split; a table with one row per split gives each split its offset. That
    table is written under ``work`` and broadcast after its size is checked.
    """

    lines = read_lines(spark, path).select(
        "line",
        F.input_file_name().alias("_file"),
        F.input_file_block_start().alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
    )
    splits = lines.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("_rows"), F.min("_id").alias("_first"))
    offsets = materialize(splits, f"{work}/splits").select(
        "_file",
        "_start",
        "_first",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return lines.join(checked_broadcast(offsets), ["_file", "_start"]).select(
        (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("bigint").alias("position"), "line"
    )


def read_model_positions(spark: SparkSession, path, work: str) -> DataFrame:
    """Rows of a model file with ``position``, their line number from 1, to check that every line stands at its place."""
    numbered = read_lines_numbered(spark, path, work)
    key, value = split_key_value(F.col("line"))
    words = [w.alias(name) for w, name in zip(parse_gram_key(key), GRAM)]
    return numbered.select("position", *words, value.try_cast("double").alias("prob"))


def union_stage_tables(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Counts and statistics files read as one bag of lines, each labelled by its kind.

    ``kind`` is ``'stats'`` when the key (text before the first tab) is exactly
    ``N_<0 or 1>_<optional minus><digits>``, else ``'counts'``.
    """
    lines = read_lines(spark, paths)
    key, value = split_key_value(F.col("line"))
    return lines.select(
        F.when(is_stats_key(key), F.lit("stats")).otherwise(F.lit("counts")).alias("kind"),
        key.alias("rec_key"),
        value.alias("rec_value"),
    )


# ---------------------------------------------------------------- by stage name

STAGE_READERS = {
    "counts": read_counts_text,
    "stats": read_stats_text,
    "joined": read_joined_text,
    "pooled": read_pooled_text,
    "model": read_model_text,
    "total": read_total_file,
}

STAGE_LINES = {
    "counts": counts_lines,
    "stats": stats_lines,
    "joined": joined_lines,
    "pooled": pooled_lines,
    "model": model_lines,
}


def scan_stage_table(spark: SparkSession, path, table: str) -> DataFrame:
    """Read a saved stage (``counts``, ``stats``, ``joined``, ``pooled``, ``model`` or
    ``total``) from its text layout into typed columns."""
    if table not in STAGE_READERS:
        raise ValueError(f"unknown stage {table!r}; expected one of {sorted(STAGE_READERS)}")
    return STAGE_READERS[table](spark, path)


def write_stage_table(df: DataFrame, path: str, table: str, fmt: str = "text") -> None:
    """Save a stage table in its text layout (``fmt='text'``) or as Parquet (``fmt='parquet'``).

    Text lets a later run, or another tool, start from this stage; Parquet is the
    faster native form for Spark. The total is a number, see ``write_total_file``.
    """
    if fmt == "parquet":
        df.write.mode("errorifexists").parquet(path)
        return
    if table not in STAGE_LINES:
        raise ValueError(f"unknown stage {table!r}; expected one of {sorted(STAGE_LINES)}")
    write_lines(STAGE_LINES[table](df), path)
