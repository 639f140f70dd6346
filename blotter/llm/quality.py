"""Quality rules for documents, in Spark expressions only.

Rules run as a cascade: a document that one rule rejects is not looked at by
the next. The order comes from a sample: rules that reject most for the time
they take go first. The order changes how long a run takes, never its result.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, functions as F

SPACES = r"[ \t-\r]+"
VISIBLE = r"[^ \t-\r]"
SYMBOLS = "[#*$%&|<>]"
#: Texts that the rules are tried on, and files that these come from, at most.
SAMPLE_ROWS, SAMPLE_FILES = 500, 10


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text; null has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def word_chars(words: Column) -> Column:
    return F.length(F.array_join(words, "")).cast("bigint")


def symbols(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("bigint")


def lines_of(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(VISIBLE))


def repeated(items: Column) -> Column:
    """How many items equal an earlier one."""
    return (F.size(items) - F.size(F.array_distinct(items))).cast("bigint")


def repeated_words(words: Column, window: int = 3) -> Column:
    """How many words lie in a run of `window` words that the text has twice or more.

    Runs are compared by hash and place after sorting, so the time grows with
    the text's length and not with the square of it."""
    def runs(words: Column) -> Column:
        hashes = F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, window))))
        return F.slice(hashes, 1, F.greatest(F.size(words) - (window - 1), F.lit(0)))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        twice = _with(placed, lambda all_: F.transform(
            F.filter(F.transform(all_, lambda run, i: F.struct(
                run["at"].alias("at"),
                (F.get(all_, i - 1)["hash"].eqNullSafe(run["hash"]) | F.get(all_, i + 1)["hash"].eqNullSafe(run["hash"])).alias("again"))),
                lambda run: run["again"]),
            lambda run: run["at"]))
        start = F.struct(F.lit(0).alias("words"), F.lit(-window).alias("last"))
        return F.aggregate(F.sort_array(twice), start, lambda sum_, at: F.struct(
            (sum_["words"] + F.least(F.lit(window), at - sum_["last"])).alias("words"), at.alias("last")), lambda sum_: sum_["words"])

    return _with(runs(words), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))).cast("bigint")


@dataclass(frozen=True)
class Rule:
    """True for a text that it rejects, by what is counted in a part of it (its
    words, say). Counts that a table already holds are not made again."""

    part: Callable[[Column], Column] | None
    counts: dict[str, Callable[[Column], Column]]
    rejects: Callable[..., Column]

    def __call__(self, text: Column, known: dict[str, Column] | None = None) -> Column:
        if known and known.keys() >= self.counts.keys():
            return self.rejects(*(known[name] for name in self.counts))

        def judge(part: Column) -> Column:
            return self.rejects(*(count(part) for count in self.counts.values()))

        return _with(self.part(text), judge) if self.part else judge(text)


RULES: dict[str, Callable[..., Column]] = {
    "few_words": Rule(words_of, {"n_words": F.size}, lambda n: n < 50),
    "repeated_words": Rule(words_of, {"n_repeat_words": repeated_words, "n_words": F.size}, lambda again, n: 100 * again > 50 * n),
    "symbols": Rule(None, {"n_symbols": symbols, "n_words": lambda text: F.size(words_of(text))}, lambda found, n: 10 * found > n),
    "repeated_lines": Rule(lines_of, {"n_dup_lines": repeated, "n_lines": F.size}, lambda again, n: 2 * again > n),
    "capitals": Rule(None, {
        "n_capitals": lambda text: F.coalesce(F.regexp_count(text, F.lit(r"\p{Lu}")), F.lit(0)),
        "n_chars": lambda text: F.coalesce(F.length(text), F.lit(0))}, lambda found, n: 10 * found > 3 * n),
    "word_length": Rule(words_of, {"word_chars": word_chars, "n_words": F.size}, lambda chars, n: (chars < 2 * n) | (chars > 15 * n)),
}
#: What a report counts in every text.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def with_counts(rows: DataFrame) -> DataFrame:
    """`rows` with COUNTS of column `text`."""
    lines = _with(lines_of(F.col("text")), lambda all_: F.struct(F.size(all_).alias("n"), repeated(all_).alias("again")))
    split = rows.withColumns({"words": words_of(F.col("text")), "lines": lines})
    return split.select(
        *rows.columns, F.size("words").cast("bigint").alias("n_words"), word_chars(F.col("words")).alias("word_chars"),
        symbols(F.col("text")).alias("n_symbols"), F.col("lines.n").alias("n_lines"), F.col("lines.again").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )


def few_texts(documents: DataFrame, text: str = "text") -> DataFrame:
    """Up to SAMPLE_ROWS texts, the first of SAMPLE_FILES files, so that the
    others need not be read. Rows that don't come straight from files are
    taken as they come."""
    texts = documents.select(F.col(text).alias("text"))
    try:
        file = documents.metadataColumn("_metadata")["file_path"]
        paths = documents.select(file.alias("path")).distinct().orderBy(F.xxhash64("path")).limit(SAMPLE_FILES).collect()
    except AnalysisException:
        return texts.limit(SAMPLE_ROWS)
    firsts = [documents.where(file == row["path"]).select(F.col(text).alias("text")).limit(SAMPLE_ROWS // len(paths)) for row in paths]
    return reduce(DataFrame.union, firsts) if firsts else texts.limit(0)


def cascade_order(documents: DataFrame, text: str = "text", rules: dict[str, Callable[..., Column]] | None = None, counted: bool = False) -> list[str]:
    """The rules' names by rejected rows per second on a few texts. `counted`:
    the rules will find COUNTS beside the text."""
    rules, known = rules or RULES, {name: F.col(name) for name in COUNTS} if counted else {}
    sample = few_texts(documents, text).repartition(1)
    sample = (with_counts(sample) if counted else sample).persist()
    try:
        rows = sample.count()

        def seconds(column: Column) -> tuple[float, int]:
            query, took = sample.agg(F.count_if(column)), []
            for _ in range(2):  # the first run also compiles
                began = time.perf_counter()
                rejected = query.first()[0]
                took.append(time.perf_counter() - began)
            return min(took), rejected

        idle, _ = seconds(F.col("text").isNull())
        measured = {name: seconds(rule(F.col("text"), known) if counted else rule(F.col("text"))) for name, rule in rules.items()}
        gain = {name: rejected / max(took - idle, 1e-3) for name, (took, rejected) in measured.items()} if rows else dict.fromkeys(rules, 0)
    finally:
        sample.unpersist()
    return sorted(gain, key=lambda name: (-gain[name], name))


def rejected_by(text: Column, order: list[str], rules: dict[str, Callable[..., Column]] | None = None, known: dict[str, Column] | None = None) -> Column:
    """The name of the first rule, in this order, that rejects a text; null if none does."""
    rules = rules or RULES
    judged = {name: rules[name](text, known) if known else rules[name](text) for name in order}
    verdict = F.when(judged[order[0]], order[0])
    for name in order[1:]:
        verdict = verdict.when(judged[name], name)
    return verdict


def quality_report(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with what the rules count, and `kept`: whether no rule rejects it.

    base_failed marks texts under 50 words, or with over half of their words
    in repeated three-word runs; null and empty texts are among them. The
    cascade judges by the counts, and looks at a text again only where it
    reaches a rule that needs another one."""
    order = cascade_order(documents, text, counted=True)
    counted = with_counts(documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    known = {name: F.col(name) for name in COUNTS}
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = counted.withColumns({"base_failed": failed, "kept": rejected_by(F.col("text"), order, known=known).isNull()})
    return judged.drop("text")


def keep_good(documents: DataFrame, text: str = "text") -> DataFrame:
    """`documents` without those that a rule rejects; null and empty texts go."""
    return documents.where(rejected_by(F.col(text), cascade_order(documents, text)).isNull())
