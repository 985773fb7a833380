"""Parse uploaded CSV files that arrive as one table row per physical line.

A file is every line with one file_name, in line_no order; line 1 is its header and maps
fields to columns, so files may order their columns differently. All parsing is built-in
string and regex expressions (JVM-side); the only join matches lines to their file's
header, and the planner sizes the header table (one row per file).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.columns import FEED_COLUMNS, FEED_DOUBLE, FEED_INTEGER

# Stands for a comma that separates fields while a line is being split.
FIELD_SEPARATOR = "\x01,\x01"
INTEGER_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def split_fields(text: Column) -> Column:
    """Fields of one CSV line: split at commas outside double quotes, enclosing quotes removed.

    Quotes open and close from left to right; one that is never closed lasts to the line's end.
    Every second part between quotes lies outside them, so one pass finds the separating commas.
    """
    parts = F.transform(F.split(text, '"', -1),
                        lambda part, i: F.when(i % 2 == 0, F.replace(part, F.lit(","), F.lit(FIELD_SEPARATOR))).otherwise(part))
    raw = F.split(F.array_join(parts, '"'), FIELD_SEPARATOR, -1)
    quoted = lambda f: (F.length(f) > 1) & f.startswith('"') & f.endswith('"')
    return F.transform(raw, lambda f: F.when(quoted(f), f.substr(F.lit(2), F.length(f) - 2)).otherwise(f))


def strip_line_end(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def layouts(headers: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """(file_name, layout) of ``headers`` (file_name, header), worked out once per file: where each of
    ``columns`` stands among the fields (0: missing), and the number of fields."""
    named = headers.select("file_name", F.explode(F.array(split_fields(strip_line_end(F.col("header"))))).alias("names"))
    places = F.array(*[F.array_position("names", F.lit(c)).cast("int") for c in columns])
    return named.select("file_name", F.struct(places.alias("places"), F.size("names").alias("size")).alias("layout"))


def check_attached(body: DataFrame, columns: Sequence[str] = FEED_COLUMNS,
                   integer: Sequence[str] = FEED_INTEGER, decimal: Sequence[str] = FEED_DOUBLE,
                   label: str = "y") -> DataFrame:
    """Check data lines that carry their file's ``layout`` (see ``layouts``).

    Input columns: file_name, line_no, line, layout (NULL when the file has no header).
    Output: file_name, line_no, line, reason (NULL when the line is accepted) and the typed
    columns. Empty lines (after dropping a trailing carriage return) give nothing.
    """
    # The split sits inside a generator so it runs once per line, not once per column.
    split = F.struct(split_fields(strip_line_end(F.col("line"))).alias("_fields"))
    body = (body.filter(strip_line_end(F.col("line")) != "")
            .select("file_name", "line_no", "line", "layout", F.inline(F.array(split))))
    places = F.col("layout.places")
    raw = []
    for i in range(len(columns)):
        # A missing column has place 0; the index -1 gives no field.
        v = F.get(F.col("_fields"), F.get(places, F.lit(i)) - 1)
        raw.append(F.when(v != "", v).alias(f"_v{i}"))
    shape = F.struct((~F.array_contains(places, 0)).alias("_header_ok"), (F.size("_fields") == F.col("layout.size")).alias("_count_ok"),
                     F.col("layout").isNull().alias("_missing"), *raw)
    # A second generator fixes each field's text once; the checks and casts below read it.
    body = body.select("file_name", "line_no", "line", F.inline(F.array(shape)))
    values = {c: F.col(f"_v{i}") for i, c in enumerate(columns)}
    reasons = [F.when(F.col("_missing"), F.lit("no header")),
               F.when(~F.col("_header_ok"), F.lit("bad header")),
               F.when(~F.col("_count_ok"), F.lit("field count"))]
    for c in integer:
        bad = values[c].isNotNull() & (~values[c].rlike(INTEGER_TEXT) | values[c].try_cast("int").isNull())
        reasons.append(F.when(bad, F.lit(f"bad {c}")))
    for c in decimal:
        reasons.append(F.when(values[c].isNotNull() & ~values[c].rlike(DECIMAL_TEXT), F.lit(f"bad {c}")))
    label_value = values[label].try_cast("int")
    reasons.append(F.when(label_value.isNull() | ~label_value.isin(0, 1), F.lit("bad label")))
    typed = []
    for c in columns:
        if c in integer:
            typed.append(values[c].try_cast("int").alias(c))
        elif c in decimal:
            typed.append(values[c].try_cast("double").alias(c))
        else:
            typed.append(values[c].alias(c))
    return body.select("file_name", "line_no", "line", F.coalesce(*reasons).alias("reason"), *typed)


def split_checked(checked: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of a checked-lines table: typed accepted rows, and rejected lines."""
    rows = checked.filter(F.col("reason").isNull()).select("file_name", "line_no", *[f"`{c}`" for c in columns])
    rejects = checked.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return rows, rejects


def check_lines(lines: DataFrame) -> DataFrame:
    """Checked data lines of a table of (file_name, line_no, line); see ``check_attached``.

    Reasons, first found: 'no header', 'bad header', 'field count', 'bad <column>' for a
    number that does not parse, 'bad label' when the label is not 0 or 1.
    """
    headers = layouts(lines.filter(F.col("line_no") == 1).select("file_name", F.col("line").alias("header")))
    body = lines.filter(F.col("line_no") > 1).select("file_name", "line_no", "line").join(headers, "file_name", "left")
    return check_attached(body)


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects): typed accepted rows and quarantined lines with their reason."""
    return split_checked(check_lines(lines))


def reject_summary(checked: DataFrame) -> DataFrame:
    """Rejected lines per file and reason, with each file's share of lines quarantined.

    Input: a checked-lines table (file_name, reason, ...), ``reason`` NULL for accepted
    lines. Output: file_name, reason, rejected (lines with that reason), file_lines (the
    file's checked data lines), share (rejected / file_lines) and file_share (all of the
    file's rejected lines / file_lines); files without rejects give no row.

    One grouped pass with map-side partial counts; the per-file totals are a window over
    the aggregated table, which holds at most one row per file and outcome, so a file with
    a large share of all lines costs no more than its partial counts.
    """
    per_reason = checked.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("rejected"))
    per_file = Window.partitionBy("file_name")
    rejected = F.when(F.col("reason").isNotNull(), F.col("rejected")).otherwise(F.lit(0))
    return (per_reason.withColumn("file_lines", F.sum("rejected").over(per_file))
            .withColumn("file_rejected", F.sum(rejected).over(per_file))
            .filter(F.col("reason").isNotNull())
            .select("file_name", "reason", "rejected", "file_lines",
                    (F.col("rejected") / F.col("file_lines")).alias("share"),
                    (F.col("file_rejected") / F.col("file_lines")).alias("file_share")))
