"""Text helpers: CSV fields inside a line, CSV quoting, report labels."""

from pyspark.sql import Column, functions as F

# One CSV field after its leading comma: runs of plain characters or quoted
# parts (a doubled quote is two adjacent quoted parts). Possessive
# quantifiers keep the JVM regex engine from backtracking or recursing per
# character on long descriptions.
_FIELD = r',((?:[^,"]++|"[^"]*+")*+)'
# Patterns that must match a whole value end in \z: the JVM's $ also
# matches before a final line break, which would let a trailing carriage
# return slip through.
_WHOLLY_QUOTED = r'(?s)^"(.*)"\z'
_PLAIN_INT = r"^-?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_count_is_odd(line) -> Column:
    """True when the text holds an odd number of double quotes."""
    line = _col(line)
    return ((F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2) == 1


def csv_split(line) -> Column:
    """Raw fields of one CSV record, split on commas outside quoted parts.

    A blank record has one (empty) field. Quotes are left in place; use
    csv_unquote on each field. Only meaningful when the quote count is even.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(_FIELD), 1)


def csv_unquote(raw) -> Column:
    """Field value: a wholly quoted field loses its quotes and doubled quotes
    become one; the empty field is NULL. Nothing is trimmed."""
    raw = _col(raw)
    inner = F.replace(F.regexp_extract(raw, _WHOLLY_QUOTED, 1), F.lit('""'), F.lit('"'))
    value = F.when(raw.rlike(_WHOLLY_QUOTED), inner).otherwise(raw)
    return F.nullif(value, F.lit(""))


def csv_field(fields, i: int) -> Column:
    """Value of field i of a csv_split array; NULL when the record is shorter."""
    return csv_unquote(F.get(_col(fields), i))


def csv_quote(value) -> Column:
    """One CSV field as written: quoted, inner quotes doubled, when it holds a
    comma, quote or line feed; NULL as the empty field; spaces kept."""
    value = _col(value)
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike('[,"\n]'), quoted).otherwise(F.coalesce(value, F.lit("")))


def csv_record(columns) -> Column:
    """A CSV record of the given columns (all cast to text)."""
    return F.concat_ws(",", *[csv_quote(_col(c).cast("string")) for c in columns])


def masked_label(value) -> Column:
    """The masked location label used by count files that keep one label per line.

    A value holding a comma or quote is wrapped in quotes, its quotes are
    doubled and its commas become pipes; other values, and NULL, pass as is.
    """
    value = _col(value)
    masked = F.concat(
        F.lit('"'),
        F.translate(F.replace(value, F.lit('"'), F.lit('""')), ",", "|"),
        F.lit('"'),
    )
    return F.when(value.rlike('[,"]'), masked).otherwise(value)


def parse_long(text) -> Column:
    """A base-10 integer within signed 64 bits (optional '-', digits only),
    else NULL."""
    text = _col(text)
    return F.when(text.rlike(_PLAIN_INT), text.try_cast("bigint"))


def text_key(value) -> Column:
    """Join key for exact-text matching where NULL and '' are one key."""
    return F.coalesce(_col(value), F.lit(""))


# Reference SQL (DuckDB dialect) for the masked location label, used by tests.
MASKED_LABEL_SQL = (
    "CASE WHEN regexp_matches({c}, '[,\"]') "
    "THEN '\"' || replace(replace({c}, '\"', '\"\"'), ',', '|') || '\"' ELSE {c} END"
)

# Reference SQL (DuckDB dialect) for CSV records, used by tests: the raw
# fields of record {c} as a list, one field's value ({f} a raw field), and
# the malformed reason of record {c} with fields {l}.
CSV_SPLIT_SQL = "regexp_extract_all(',' || {c}, ',((?:[^,\"]|\"[^\"]*\")*)', 1)"
CSV_FIELD_SQL = (
    "nullif(CASE WHEN regexp_full_match({f}, '(?s)\".*\"') "
    "THEN replace(regexp_extract({f}, '(?s)^\"(.*)\"$', 1), '\"\"', '\"') ELSE {f} END, '')"
)
MALFORMED_REASON_SQL = (
    "CASE WHEN (length({c}) - length(replace({c}, '\"', ''))) % 2 = 1 THEN 'unbalanced_quotes' "
    "WHEN len({l}) < 19 THEN 'too_few_fields' END"
)
PARSE_LONG_SQL = "CASE WHEN regexp_full_match({v}, '-?[0-9]+') THEN try_cast({v} AS BIGINT) END"
CSV_QUOTE_SQL = (
    "CASE WHEN regexp_matches({v}, '[,\"\n]') THEN '\"' || replace({v}, '\"', '\"\"') || '\"' "
    "ELSE coalesce({v}, '') END"
)
