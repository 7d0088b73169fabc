"""Console report: per window, a time header, a title and the ranked table.

The text is built with Spark's string functions, one window per group, so many windows are
formatted in parallel; only the finished lines reach the driver when printed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def report_lines(ranked: DataFrame, key_col: str, count_col: str, title: str, time_col: str = "window_end") -> DataFrame:
    """Printable report: per window, a time header, a title and the ranked table.

    Returns ``window_end, line_no, line``; built with Spark's string functions, one window
    per group, so the text of many windows is produced in parallel.
    """
    header = F.concat(F.lit("----------- "), F.date_format(time_col, "yyyy-MM-dd HH:mm:ss"), F.lit(" -----------"))
    body = ranked.select(
        time_col,
        (F.col("rank") + 3).cast("int").alias("line_no"),
        F.format_string("%3d  %-30s %8d", F.col("rank"), F.col(key_col), F.col(count_col)).alias("line"),
    )
    heads = ranked.select(time_col, header.alias("h")).distinct()
    fixed = heads.select(
        time_col,
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("line_no"), F.col("h").alias("line")),
                F.struct(F.lit(2).alias("line_no"), F.lit(f"*** {title} ***").alias("line")),
                F.struct(F.lit(3).alias("line_no"), F.format_string("%4s %-30s %8s", F.lit("rank"), F.lit(key_col), F.lit(count_col)).alias("line")),
            )
        ).alias("l"),
    ).select(time_col, "l.line_no", "l.line")
    return fixed.unionByName(body)


def print_report(lines: DataFrame, time_col: str = "window_end") -> None:
    """Print report lines in window and line order (only the report reaches the driver)."""
    for row in lines.orderBy(time_col, "line_no").toLocalIterator():
        print(row.line)
