"""Saved count lines `key <TAB> n`, as the counting jobs write them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from blotter.functions import parse_long

REASON_NO_TAB = "no_tab"
REASON_BAD_COUNT = "bad_count"


def parse_count_lines(lines: DataFrame, keep: tuple[str, ...] = ("source_file",)) -> tuple[DataFrame, DataFrame]:
    """(good rows: keep + key, n; rejects: keep + line, reason).

    Blank lines are skipped. The key is the text before the first tab, an
    empty key is NULL; the count is the rest and must be a base-10 integer
    within signed 64 bits, with no spaces and no sign but '-'. Repeated keys
    stay separate rows.
    """
    line = F.col("line")
    has_tab = F.instr(line, "\t") > 0
    key = F.nullif(F.substring_index(line, "\t", 1), F.lit(""))
    count_text = F.substring(line, F.instr(line, "\t") + 1, F.lit(1 << 30))
    n = parse_long(count_text)
    staged = lines.where(F.trim(line) != "").select(
        *keep, "line",
        F.when(~has_tab, F.lit(REASON_NO_TAB)).when(n.isNull(), F.lit(REASON_BAD_COUNT)).alias("reason"),
        F.when(has_tab, key).alias("key"),
        F.when(has_tab, n).alias("n"),
    )
    good = staged.where(F.col("reason").isNull()).select(*keep, "key", "n")
    rejects = staged.where(F.col("reason").isNotNull()).select(*keep, "line", "reason")
    return good, rejects
