"""Single-key equi-joins on exact text, in five modes.

Keys are compared as text with no trimming or numeric coercion ('486' is
not '0486', '01' is not '1'), and NULL and '' count as one key, as in the
text exports where a missing value is an empty cell. Every matching
pair is emitted, so a repeated lookup key multiplies the rows it joins.

Strategy. A side that is proven small (row and byte counts measured, see
`fits_broadcast`) is broadcast and the big side is never shuffled. Modes
that must keep the unmatched rows of the small side (right, full,
symmetric anti) are then assembled from a broadcast left join plus the
small side's unused rows, found by a semi join of the big side's keys
against the small side's keys, a set no larger than the small side. When
no side is small, every mode is built from inner, left outer and anti
joins (against de-duplicated keys), whose hot keys adaptive execution can
split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from blotter import storage
from blotter.functions import text_key

JOIN_MODES = ("inner", "left", "right", "full", "symmetric_anti")
_MODE_ALIASES = {
    "inner": "inner",
    "left": "left", "leftouter": "left", "left_outer": "left",
    "right": "right", "rightouter": "right", "right_outer": "right",
    "full": "full", "fullouter": "full", "full_outer": "full", "outer": "full",
    "anti": "symmetric_anti", "symmetric_anti": "symmetric_anti",
}

# A side is broadcast only when both bounds hold; beyond them the join
# shuffles. Lookups here have hundreds of rows.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# A side is measured only when its input files hold at most this many bytes
# on disk; a larger one is not proven small and is joined by shuffle.
DEFAULT_MAX_SCAN_BYTES = 1024 * 1024 * 1024

_size_cache: dict = {}


def normalize_mode(how: str) -> str:
    key = how.strip().lower().replace("-", "_")
    if key not in _MODE_ALIASES:
        raise ValueError(f"unknown join mode {how!r}; expected one of {JOIN_MODES}")
    return _MODE_ALIASES[key]


def measured_size(df: DataFrame, max_rows: int, max_scan_bytes: int = DEFAULT_MAX_SCAN_BYTES) -> tuple[int, int] | None:
    """(rows, text bytes) of `df`, or None when its input files hold more
    than `max_scan_bytes` on disk, in which case it is not measured.

    The byte figure sums the UTF-8 length of every column as text, an upper
    estimate of what a broadcast would ship. It is one distributed
    aggregate over the whole input, whose cost the file-size bound caps.
    Results are remembered per logical plan of the same unchanged input
    files, so repeated jobs over the same lookup check it once.
    """
    files = df.inputFiles()
    cache_key = (df.semanticHash(), storage.file_stamps(df.sparkSession, files), max_rows, max_scan_bytes)
    if cache_key in _size_cache:
        return _size_cache[cache_key]
    if files and storage.total_size(df.sparkSession, files, max_scan_bytes) > max_scan_bytes:
        result = None
    else:
        width = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns), F.lit(0))
        row = df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(width), F.lit(0)).alias("bytes")).first()
        result = (int(row["rows"]), int(row["bytes"]))
    if files:
        _size_cache[cache_key] = result
    return result


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                   max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when `df` is proven small enough to broadcast; a side too large
    on disk to measure cheaply counts as not small."""
    measured = measured_size(df, max_rows)
    return measured is not None and measured[0] <= max_rows and measured[1] <= max_bytes


def _null_columns(df: DataFrame) -> list[Column]:
    return [F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields]


def join_on_text_key(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner",
                     broadcast_right: bool | None = None) -> DataFrame:
    """Join `left` and `right` on exact-text keys in one of the five modes.

    Output columns are left's then right's; their names must not clash.
    `symmetric_anti` returns only the unmatched rows of both sides, each
    once, with the other side's columns NULL. `broadcast_right` forces or
    forbids broadcasting the right side; by default its size is checked.
    """
    mode = normalize_mode(how)
    clash = set(left.columns) & set(right.columns)
    if clash:
        raise ValueError(f"column names on both sides: {sorted(clash)}")
    if broadcast_right is None:
        broadcast_right = fits_broadcast(right)
    lk, rk = "__left_key", "__right_key"
    lkeyed = left.withColumn(lk, text_key(F.col(left_key)))
    rkeyed = right.withColumn(rk, text_key(F.col(right_key)))
    out_cols = left.columns + right.columns

    if mode in ("inner", "left"):
        r = F.broadcast(rkeyed) if broadcast_right else rkeyed
        return lkeyed.join(r, F.col(lk) == F.col(rk), mode).select(*out_cols)

    if broadcast_right:
        small = F.broadcast(rkeyed)
        # Keys of the small side that some big-side row uses: at most as
        # many as the small side has rows, so broadcasting them is safe.
        used = (lkeyed.select(F.col(lk).alias(rk))
                .join(F.broadcast(rkeyed.select(rk).distinct()), rk, "left_semi")
                .distinct())
        unused_right = rkeyed.join(F.broadcast(used), rk, "left_anti").select(*_null_columns(left), *right.columns)
        if mode == "right":
            matched = lkeyed.join(small, F.col(lk) == F.col(rk), "inner").select(*out_cols)
            return matched.unionByName(unused_right)
        marked = rkeyed.withColumn("__matched", F.lit(True))
        outer = lkeyed.join(F.broadcast(marked), F.col(lk) == F.col(rk), "left")
        if mode == "full":
            return outer.select(*out_cols).unionByName(unused_right)
        lonely_left = outer.where(F.col("__matched").isNull()).select(*out_cols)
        return lonely_left.unionByName(unused_right)

    # No side proven small: shuffle joins, each built from joins whose hot
    # keys adaptive execution can split (inner, left outer, left anti) and
    # anti joins against de-duplicated keys, so a key held by a third of
    # the rows never lands in one task. Right outer would only let the
    # right side be split, hence inner plus the right side's unmatched rows.
    lkeys = lkeyed.select(F.col(lk).alias(rk)).distinct()
    unmatched_right = rkeyed.join(lkeys, rk, "left_anti").select(*_null_columns(left), *right.columns)
    if mode == "right":
        inner = lkeyed.join(rkeyed, F.col(lk) == F.col(rk), "inner").select(*out_cols)
        return inner.unionByName(unmatched_right)
    if mode == "full":
        outer = lkeyed.join(rkeyed, F.col(lk) == F.col(rk), "left").select(*out_cols)
        return outer.unionByName(unmatched_right)
    rkeys = rkeyed.select(F.col(rk).alias(lk)).distinct()
    unmatched_left = lkeyed.join(rkeys, lk, "left_anti").select(*left.columns, *_null_columns(right))
    return unmatched_left.unionByName(unmatched_right)


def prefixed(df: DataFrame, names: list[str]) -> DataFrame:
    """Rename the columns of `df` positionally to `names`."""
    return df.select(*[F.col(c).alias(n) for c, n in zip(df.columns, names)])
