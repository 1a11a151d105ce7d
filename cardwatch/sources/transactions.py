"""Transaction files: parsing, validation, quarantine and deduplicated loading.

A transaction file is ``transactions_DDMMYYYY.txt``: a header line, then ``;`` separated, unquoted
fields in the order id, time ``YYYY-MM-DD HH:MM:SS``, amount with a decimal comma, card, operation
type, result, terminal. Lines arrive as ``(file_path, line_no, line)`` rows, either from a table of
raw lines or from :func:`read_text_lines`, which numbers the lines of text files in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions import file_date_of, file_name_of, strip_ws
from cardwatch.sources.files import FILE_PATTERNS

FACT_COLUMNS = ("trans_id", "trans_date", "card_num", "amt", "oper_type", "oper_result", "terminal")
# Order of the fields in a file line.
LINE_FIELDS = ("trans_id", "trans_date", "amt", "card_num", "oper_type", "oper_result", "terminal")
# Longest value each text field may hold in the warehouse.
MAX_LENGTH = {"trans_id": 20, "card_num": 19, "oper_type": 15, "oper_result": 10, "terminal": 7}
TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
AMOUNT_PATTERN = r"^\d+(,\d{1,2})?$"


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Reads text files as ``(file_path, line_no, line)`` with 1-based line numbers per file.

    Each file split is read by its own task; lines are numbered within a split and then shifted by
    the line count of the file's earlier splits, so no file has to be read by a single task.
    """
    raw = (
        spark.read.text(paths)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("seq"),
            F.col("value").alias("line"),
        )
    )
    in_block = Window.partitionBy("file_path", "block_start").orderBy("seq")
    numbered = raw.withColumn("pos", F.row_number().over(in_block))
    blocks = numbered.groupBy("file_path", "block_start").agg(F.count(F.lit(1)).alias("n"))
    offsets = blocks.withColumn(
        "offset",
        F.coalesce(
            F.sum("n").over(
                Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("file_path", "block_start", "offset")
    return numbered.join(offsets, ["file_path", "block_start"]).select(
        "file_path", (F.col("offset") + F.col("pos")).cast("bigint").alias("line_no"), "line"
    )


def transaction_file_lines(lines: DataFrame) -> DataFrame:
    """The body lines of transaction files: exact file names only, header and blank lines skipped."""
    name = file_name_of(F.col("file_path"))
    return lines.where(
        name.rlike(FILE_PATTERNS["transactions"])
        & (F.col("line_no") > 1)
        & (strip_ws(F.coalesce(F.col("line"), F.lit(""))) != "")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Splits and types every body line; ``reason`` names the first failed check, NULL when valid."""
    body = transaction_file_lines(lines)
    parts = F.split(F.col("line"), ";", -1)
    fields = {name: strip_ws(F.get(parts, i)) for i, name in enumerate(LINE_FIELDS)}
    ts = fields["trans_date"]
    pieces = [F.substring(ts, pos, length).try_cast("int") for pos, length in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    trans_date = F.when(ts.rlike(TIME_PATTERN), F.try_make_timestamp_ntz(*pieces))
    amt_text = fields["amt"]
    amt = F.when(amt_text != "", F.translate(amt_text, ",", ".").try_cast("decimal(7,2)"))

    reason = (
        F.when(F.size(parts) != 7, F.lit("expected 7 fields"))
        .when(fields["trans_id"] == "", F.lit("empty trans_id"))
        .when(F.length(fields["trans_id"]) > MAX_LENGTH["trans_id"], F.lit("trans_id too long"))
        .when(trans_date.isNull(), F.lit("bad trans_date"))
        .when(~amt_text.rlike(AMOUNT_PATTERN), F.lit("bad amt"))
        .when(amt.isNull(), F.lit("amt out of range"))
    )
    for name in ("card_num", "oper_type", "oper_result", "terminal"):
        reason = reason.when(F.length(fields[name]) > MAX_LENGTH[name], F.lit(f"{name} too long"))

    def text(name: str) -> F.Column:
        return F.nullif(fields[name], F.lit(""))

    return body.select(
        "file_path",
        "line_no",
        "line",
        reason.alias("reason"),
        text("trans_id").alias("trans_id"),
        trans_date.alias("trans_date"),
        text("card_num").alias("card_num"),
        amt.alias("amt"),
        text("oper_type").alias("oper_type"),
        text("oper_result").alias("oper_result"),
        text("terminal").alias("terminal"),
    )


def scan_transactions(lines: DataFrame) -> DataFrame:
    """Valid lines, typed, repeats kept: ``file_path, line_no`` and the fact columns."""
    return parse_lines(lines).where(F.col("reason").isNull()).select("file_path", "line_no", *FACT_COLUMNS)


def quarantine(lines: DataFrame) -> DataFrame:
    """Invalid body lines with where they came from and why they failed."""
    return parse_lines(lines).where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")


def quarantine_summary(lines: DataFrame) -> DataFrame:
    """``file_path, reason, bad_lines, first_line_no, data_lines``: invalid lines per file and first bad field.

    ``reason`` is the field's name, or ``fields`` where their number is wrong; ``data_lines`` counts all
    body lines of the file, good or bad.
    """
    field = F.regexp_extract("reason", "|".join(("fields", *LINE_FIELDS)), 0)
    counted = parse_lines(lines).groupBy("file_path", field.alias("reason")).agg(
        F.count("*").alias("bad_lines"), F.min("line_no").alias("first_line_no")
    )
    whole = counted.withColumn("data_lines", F.sum("bad_lines").over(Window.partitionBy("file_path")))
    return whole.where(F.col("reason").isNotNull())


def new_transactions(lines: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Valid lines whose trans_id is neither stored nor on an earlier valid line.

    Earlier means by file date, then file path, then line number. The check against the stored fact
    is a semi-join of the stored ids with the (small) new ids, which keeps the large fact from
    being shuffled when the new ids fit a broadcast, followed by an anti-join of two small sides.
    """
    valid = scan_transactions(lines)
    valid = valid.withColumn("file_name", file_name_of(F.col("file_path"))).withColumn(
        "file_date", file_date_of(F.col("file_name"))
    )
    row = F.struct(*FACT_COLUMNS[1:], "file_name", "file_date")
    first = (
        valid.groupBy("trans_id")
        .agg(F.min_by(row, F.struct("file_date", "file_path", "line_no")).alias("r"))
        .select("trans_id", "r.*")
    )
    if stored is not None:
        new_ids = first.select("trans_id")
        seen = stored.select("trans_id").join(new_ids, "trans_id", "left_semi").distinct()
        first = first.join(seen, "trans_id", "left_anti")
    return first.select(*FACT_COLUMNS, "file_name", "file_date")


def first_of_each_id(rows: DataFrame, *order: Column) -> DataFrame:
    """The first row of every ``trans_id``.

    Copies of a trans_id are few, so no key is hot, and choosing among them before the shuffle would only sort all
    rows once more.
    """
    before = F.lag(F.lit(True)).over(Window.partitionBy("trans_id").orderBy(*order))
    return rows.withColumn("_copy", before).where("_copy is null").drop("_copy")


def unique_transactions(facts: DataFrame) -> DataFrame:
    """One row per trans_id: the row delivered in the earliest-dated file."""
    rows = facts.select(*FACT_COLUMNS, "file_name")
    return first_of_each_id(rows, file_date_of(F.col("file_name")), F.col("file_name"))


def unique_transactions_between(facts: DataFrame, lo: F.Column, hi: F.Column) -> DataFrame:
    """:func:`unique_transactions` restricted to ids whose chosen row has ``lo <= trans_date < hi``.

    Only rows inside the window travel whole; for every other row just ``trans_id`` and
    ``file_name`` are read, and only those of ids seen inside the window are kept (a semi-join the
    planner can broadcast). A copy outside the window that comes from an earlier file still wins,
    so the result is exactly the window's part of the full deduplication.
    """
    inside_cond = (F.col("trans_date") >= lo) & (F.col("trans_date") < hi)
    inside = facts.where(inside_cond)
    ids = inside.select("trans_id")
    outside = (
        facts.where(~inside_cond | F.col("trans_date").isNull())
        .select("trans_id", "file_name")
        .join(ids, "trans_id", "left_semi")
    )
    cols = [c for c in FACT_COLUMNS[1:]]
    payload = F.struct(*cols, "file_name", F.lit(True).alias("_inside"))
    rows = inside.select("trans_id", "file_name", payload.alias("_r")).unionByName(
        outside.select(
            "trans_id",
            "file_name",
            F.struct(
                *[F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in cols],
                F.col("file_name"),
                F.lit(False).alias("_inside"),
            ).alias("_r"),
        )
    )
    first = rows.groupBy("trans_id").agg(
        F.min_by("_r", F.struct(file_date_of(F.col("file_name")), F.col("file_name"))).alias("r")
    )
    return first.where(F.col("r._inside")).select("trans_id", *[F.col(f"r.{c}").alias(c) for c in cols], F.col("r.file_name"))
