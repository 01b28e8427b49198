"""The claims drop folder.

Claim files are CSV files with a header line naming some of the claim
fields in any order. The folder is given as a table of text lines
``(file_name, line_no, line, file_modified)``; :func:`lines_from_folder`
builds that table from a real folder. Parsing stays inside Spark: every line
is split by CSV rules with one regular expression, and each file's header (a
table with one row per file) is joined back to its lines to find each
field's position by name. No line, field or file count is limited.

A file is loaded when its name has no ``/`` (not in a subfolder), ends with
``.csv`` (case-sensitive) and its header has a field exactly ``PatientID``.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..constants import CLAIM_FIELDS, HOSPITAL_A, HOSPITAL_B
from ..runtime import materialize

log = logging.getLogger("medledger")

# One CSV field after a separating comma: a quoted field (doubled quotes
# inside) or a run of anything but commas. Lines get a leading comma so every
# field, the first included, follows one. Possessive quantifiers keep the
# regex engine from backtracking through long quoted notes.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'

# Hospital per file name: the first rule whose text the lower-cased name
# contains wins; no match gives null.
SOURCE_RULES = [("hospital_a", HOSPITAL_A), ("hospital_b", HOSPITAL_B)]


def source_from_filename(name, rules=SOURCE_RULES) -> Column:
    """Hospital of a claim file from its name, by ordered (pattern, source) rules."""
    n = F.lower(F.col(name) if isinstance(name, str) else name)
    out = F.lit(None).cast("string")
    for pattern, source in reversed(rules):
        out = F.when(F.instr(n, pattern) > 0, F.lit(source)).otherwise(out)
    return out


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return.

    A line that begins and ends with a printable ASCII character, as nearly all do, needs no pattern search.
    """
    bare = [F.substring(line, at, 1).between(" ", "~") for at in (1, -1)]
    return F.when(bare[0] & bare[1], line).otherwise(
        F.regexp_replace(F.regexp_replace(line, "^﻿", ""), "\r$", ""))


def csv_fields(line: Column) -> Column:
    """Split one CSV line into its fields (array of text), unquoting quoted fields."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)

    def unquote(t):
        quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
        inner = F.replace(F.substring(t, F.lit(2), F.length(t) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, inner).otherwise(t)

    # Most lines have no quote, and then every comma separates two fields.
    return F.when(F.instr(line, '"') == 0, F.split(line, ",")).otherwise(F.transform(raw, unquote))


def is_claim_file_name(name: Column) -> Column:
    return (F.instr(name, "/") == 0) & name.endswith(".csv")


def file_status() -> Column:
    """Load status of a file from its ``file_name`` and ``header`` fields."""
    return (F.when(~is_claim_file_name(F.col("file_name")), F.lit("ignored"))
            .when(F.coalesce(F.array_contains("header", "PatientID"), F.lit(False)), F.lit("loaded"))
            .otherwise(F.lit("skipped")))


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: name, landing time, header fields and load status.

    ``status`` is ``ignored`` (in a subfolder or not ``.csv``), ``skipped``
    (no ``PatientID`` header field) or ``loaded``.
    """
    files = lines.groupBy("file_name").agg(F.max("file_modified").alias("file_modified"))
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", csv_fields(clean_line(F.col("line"))).alias("header"))
    headers = headers.dropDuplicates(["file_name"])
    return files.join(headers, "file_name", "left").withColumn("status", file_status())


def parse_claim_lines(lines: DataFrame, keep_file_modified: bool = False, files: DataFrame | None = None) -> DataFrame:
    """Data lines of the loaded files, one row per line (repeats kept), fields by header name.

    Values stay text; empty fields and ``NA`` are null; nothing is trimmed.
    Missing trailing fields are null; header names other than the claim
    fields are ignored. ``files`` is the result of :func:`file_headers`, if it is known.
    """
    files = file_headers(lines) if files is None else files
    files = files.where(F.col("status") == "loaded").select(
        "file_name", "header", F.col("file_modified").alias("__ml_fm"))
    return claim_fields(lines.where(F.col("line_no") > 1).join(files, "file_name"), keep_file_modified)


def claim_fields(data: DataFrame, keep_file_modified: bool = False) -> DataFrame:
    """The claim fields of data lines that carry the ``header`` fields of their file."""
    # In steps, so that each is worked out once a line, although the next one refers to it several times. With the
    # search for all positions in one expression, the code that Spark generates is too long for Java to compile.
    data = data.withColumn("line", clean_line(F.col("line"))).withColumn("__ml_f", csv_fields(F.col("line")))
    data = data.withColumn("__ml_at", F.array(*[
        F.nullif(F.array_position("header", name).cast("int"), F.lit(0)) for name in CLAIM_FIELDS]))
    cols = [F.col("file_name"), F.col("line_no").cast("int").alias("line_no")]
    for i, name in enumerate(CLAIM_FIELDS):
        v = F.try_element_at("__ml_f", F.col("__ml_at")[i])
        cols.append(F.when(~v.isin("", "NA"), v).alias(name))
    cols.append(source_from_filename("file_name").alias("source"))
    if keep_file_modified:
        cols.append(F.col("__ml_fm").alias("file_modified"))
    return data.select(*cols)


def report_files(lines: DataFrame) -> DataFrame:
    """Per file: ``file_name, status, data_lines`` (lines after the header of loaded files)."""
    heads = file_headers(lines).select("file_name", "status")
    counts = lines.where(F.col("line_no") > 1).groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
    out = heads.join(counts, "file_name", "left")
    return out.select("file_name", "status",
                      F.when(F.col("status") == "loaded", F.coalesce("n", F.lit(0))).otherwise(F.lit(0))
                      .cast("long").alias("data_lines"))


def ingest(lines: DataFrame, keep_file_modified: bool = False, required: bool = True) -> DataFrame:
    """Load every claim file of the folder into one table.

    Skipped files are logged with the reason. If no file can be loaded, the job fails when claims are
    ``required``, and gives an empty table otherwise.

    The headers, one row per file, are stored first. Spark then knows their size and sends them to the
    lines while they are small, so the lines are not shuffled.
    """
    files = materialize(file_headers(lines), "claim-files")
    for r in files.where(F.col("status") != "loaded").select("file_name", "status", "header").toLocalIterator():
        if r["status"] == "skipped":
            log.warning("claims file %s skipped: header has no PatientID field (%s)", r["file_name"], r["header"])
        else:
            log.info("claims file %s ignored: not a .csv file at the top of the folder", r["file_name"])
    if required and files.where(F.col("status") == "loaded").isEmpty():
        raise ValueError("no claim file could be loaded from the claims folder")
    return parse_claim_lines(lines, keep_file_modified, files)


def lines_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The text lines of every file at the top of ``folder``:
    ``file_name, line_no, line, file_modified``.

    Files are listed (metadata only) and read whole, one task per file; each
    is split into lines, line breaks removed. Subfolders are listed as names
    with a ``/`` so the loader reports them as ignored.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    paths, dirs = [], []
    for st in fs.listStatus(root):
        if st.isDirectory():
            for sub in fs.listStatus(st.getPath()):
                if sub.isFile():
                    dirs.append((st.getPath().getName() + "/" + sub.getPath().getName(),
                                 sub.getModificationTime()))
        else:
            paths.append(st.getPath().toString())
    schema = "file_name string, line_no int, line string, file_modified timestamp_ntz"
    if paths:
        whole = spark.read.text(paths, wholetext=True).select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_modified"),
            F.regexp_replace("value", r"\n\z", "").alias("text"),
            F.col("value").alias("raw"))
        lines = whole.select(
            "file_name", "file_modified",
            F.posexplode(F.when(F.length("raw") > 0, F.split("text", "\n")).otherwise(F.array()))
            .alias("pos", "line"))
        out = lines.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line", "file_modified")
    else:
        out = spark.createDataFrame([], schema)
    if dirs:
        extra = spark.createDataFrame(
            [(n, 1, "", None) for n, _ in dirs], schema)
        out = out.unionByName(extra)
    return out
