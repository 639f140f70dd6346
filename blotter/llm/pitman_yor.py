"""A hierarchical Pitman-Yor language model.

Words sit in the restaurant of the word before them: every word of the training
texts has one for its followers. A word that opens a table there sends a customer
on to the parent of all these, where words sit without context. One that opens a table there is spelled, byte by byte, by a second
model: a restaurant for each context of up to three preceding bytes, which
sends customers on to that of the shorter context, so contexts that end alike
share a parent. Seatings are sampled by Gibbs sweeps, and predictive
probabilities are averaged over the samples.

Counting words, seating them and scoring texts are Spark jobs over all data, and
pairs of neighbouring words are joined, as they grow with the corpus.
The spelling model has CONTEXTS x SYMBOLS numbers at most, whatever the corpus,
so it can be sent to every task; its chains run as tasks side by side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from blotter.llm.columns import ROWS
from blotter.storage import run_folder

#: Preceding bytes count by their low five bits, which tell all letters apart.
CLASSES, LENGTH = 32, 3
CONTEXTS = CLASSES**LENGTH
#: All bytes, and the end of a word.
SYMBOLS = 257
CONCENTRATION, SPELLING_DISCOUNT = 1.0, 0.5
CHAINS, BURN_IN, SAMPLES = 4, 4, 4
#: At most so many words, and so many pairs of neighbours, are sent to every task to save joins: the most frequent ones. Others are joined.
FREQUENT, FREQUENT_PAIRS = 300_000, 1_000_000
#: Rows of counts that a counting task holds before it passes them on.
HELD = 1_000_000


def tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All texts' tokens in one row, and how many each text has: its words,
    ASCII letters lower-cased, and the end, written as no bytes. Null is the
    empty text."""
    bare = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    # A space after the last word leaves an empty word to split off: the end.
    ended = pc.if_else(pc.equal(bare, ""), "", pc.binary_join_element_wise(bare, "", " "))
    words = pc.ascii_split_whitespace(ended)
    return words.flatten().cast(pa.binary()), words.value_lengths().to_numpy().astype(np.int64)


def seat(customers: np.ndarray, base: np.ndarray, tables: np.ndarray, discount: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Tables that each dish's customers open when they come in one after the
    other, and the seating's weight (logarithm) for `accept`.

    base: the dish's probability one level up; tables: those that the
    restaurant has. After the sixteenth customer they come in groups that grow
    by a sixteenth, so a dish takes time with the logarithm of its customers."""
    opened, weight = np.ones(len(customers), np.int64), np.zeros(len(customers))
    open_ = (CONCENTRATION + discount * tables) * base
    live, seated = np.flatnonzero(customers > 1), 1
    while len(live):
        group = np.minimum(max(1, seated // 16), customers[live] - seated)
        total = np.maximum(seated - discount * opened[live], 1e-9) + open_[live]
        opened[live] += rng.binomial(group, np.minimum(open_[live] / total, 1))
        weight[live] += group * np.log(total)
        seated += max(1, seated // 16)
        live = live[customers[live] > seated]
    return opened, weight


def accept(new: tuple[np.ndarray, np.ndarray], old: tuple[np.ndarray, np.ndarray], rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """For each dish the new seating or the old one, so that the sweeps settle
    on the model's own distribution."""
    take = np.log(rng.random(len(new[0]))) < new[1] - old[1]
    return np.where(take, new[0], old[0]), np.where(take, new[1], old[1])


def sample_spelling(keys: np.ndarray, counts: np.ndarray, seed: int) -> np.ndarray:
    """One chain: the probability of each key's symbol in its context, averaged
    over the samples. keys: context x SYMBOLS + symbol, ascending.

    Context u's parent is u modulo the number of shorter contexts, and each
    table sends one customer there, so a parent has all its children's keys."""
    rng = np.random.default_rng(seed)
    levels = []  # longest contexts first: place of the context, number of contexts, place of the parent's key
    for length in range(LENGTH, -1, -1):
        contexts, context = np.unique(keys // SYMBOLS, return_inverse=True)
        keys, parent = np.unique(keys // SYMBOLS % CLASSES ** max(length - 1, 0) * SYMBOLS + keys % SYMBOLS, return_inverse=True)
        levels.append((context, len(contexts), parent))
    customers, tables = [], []
    for _, _, parent in levels:  # to begin with, each dish has one table
        customers.append(counts)
        tables.append(np.ones(len(counts), np.int64))
        counts = np.bincount(parent)

    def probabilities() -> list[np.ndarray]:
        found, above = [], None
        for (context, n, parent), c, t in reversed(list(zip(levels, customers, tables, strict=True))):
            base = 1 / SYMBOLS if above is None else above[parent]
            all_c, all_t = np.bincount(context, c, n)[context], np.bincount(context, t, n)[context]
            above = (c - SPELLING_DISCOUNT * t + (CONCENTRATION + SPELLING_DISCOUNT * all_t) * base) / (CONCENTRATION + all_c)
            found.append(above)
        return found[::-1]

    seatings: dict[int, tuple] = {}
    mean, p = np.zeros(len(customers[0])), probabilities()
    for sweep in range(BURN_IN + SAMPLES):
        for k, (context, n, parent) in enumerate(levels):
            base = p[k + 1][parent] if k < LENGTH else np.full(len(parent), 1 / SYMBOLS)
            new = seat(customers[k], base, np.bincount(context, tables[k], n)[context], SPELLING_DISCOUNT, rng)
            if k in seatings and np.array_equal(seatings[k][0], customers[k]):
                new = accept(new, seatings[k][1], rng)
            seatings[k], tables[k] = (customers[k], new), new[0]
            if k < LENGTH:
                customers[k + 1] = np.bincount(parent, tables[k]).astype(np.int64)
        p = probabilities()
        if sweep >= BURN_IN:
            mean += p[0] / SAMPLES
    return mean


def spell(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(context x SYMBOLS + symbol) for each byte and end of the words, and where each word begins."""
    sizes = np.array([len(w) + 1 for w in words])
    begins = np.cumsum(sizes) - sizes
    symbols = np.frombuffer(b"\0".join([*words, b""]), np.uint8).astype(np.int64)
    symbols[begins + sizes - 1] = SYMBOLS - 1
    place = np.arange(len(symbols)) - np.repeat(begins, sizes)
    context = np.zeros(len(symbols), np.int64)
    for k in range(1, LENGTH + 1):
        before = np.concatenate([np.zeros(k, np.int64), symbols[:-k]]) if len(symbols) > k else np.zeros(len(symbols), np.int64)
        context += np.where(place >= k, before & (CLASSES - 1), 0) * CLASSES ** (k - 1)
    return context * SYMBOLS + symbols, begins


def spelled(words: list[bytes], spelling: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The probability of each training word's spelling."""
    keys, begins = spell(words)
    known, logarithms = spelling
    return np.exp(np.add.reduceat(logarithms[np.searchsorted(known, keys)], begins))


@dataclass
class Seating:
    """What the restaurants hold in all: tables of the words' followers, which
    are the customers of their parent, and the parent's tables."""

    tables: float
    parent_tables: float
    discount: float
    parent_discount: float


def settle(customers: np.ndarray, base: np.ndarray, tables: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    old = seat(customers, base, tables, discount, rng)
    return accept(seat(customers, base, tables, discount, rng), old, rng)[0]


def seat_words(rows: pa.RecordBatch, base: np.ndarray, all_: Seating, seed: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Gibbs sweeps without end. Each gives the tables of every word in all
    restaurants of followers, and those in the parent.

    A word has one table where it came once, so only its other pairs are drawn.
    base: how likely each word is spelled. The draws depend on the words alone,
    so a task that runs again gives the same."""
    pairs, sizes = rows["again"].flatten(), rows["again"].value_lengths().to_numpy()
    counts, followers = (values.to_numpy() for values in pairs.flatten())
    first, last = rows["word"][0].as_py(), rows["word"][-1].as_py()
    rng = np.random.default_rng([seed, len(rows), *first[:8], *last[:8]])
    rooms, of = rows["rooms"].to_numpy(), np.repeat(np.arange(len(rows)), sizes)
    customers, own, parent_tables = rooms, np.ones(len(rows), np.int64), np.full(len(rows), all_.parent_tables)
    while True:
        p = customers - all_.parent_discount * own + (CONCENTRATION + all_.parent_discount * all_.parent_tables) * base
        tables = settle(counts, p[of] / (CONCENTRATION + all_.tables), followers, all_.discount, rng)
        customers = rooms + np.bincount(of, tables - 1, len(rows)).astype(np.int64)
        own = settle(customers, base, parent_tables, all_.parent_discount, rng)
        yield customers, own


@dataclass
class LanguageModel:
    """vocabulary: word, n (in training texts), p (its probability without
    context) and left (what its followers leave to words without context).
    pairs: room (the word before), word, n, share and gain.

    After word r, a word has the probability share + left of r * p, which is
    10^gain times as much as without the share. After a word that no training
    text has, it has p."""

    vocabulary: DataFrame
    pairs: DataFrame
    train_tokens: int
    distinct: int
    #: The probability, without context, that a word comes which no training text has.
    unknown: float


def _tally(texts: DataFrame, count: Callable[[pa.Array], pa.Table], schema: str) -> DataFrame:
    """What `count` finds in column `text`, added up within each task. Its last
    column is the count, n; rows that a task can't hold are passed on early."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def added() -> pa.Table:
            *keys, n = held[0].column_names
            sums = pa.concat_tables(held).group_by(keys, use_threads=False).aggregate([(n, "sum")])
            return sums.select([*keys, f"{n}_sum"]).rename_columns([*keys, n])

        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                held.append(count(batch["text"].slice(start, ROWS)))
                if sum(map(len, held)) > HELD:
                    held = [added()]
                    if len(held[0]) > HELD // 2:
                        yield from held.pop().to_batches()
        if held:
            yield from added().to_batches()

    return texts.select("text").mapInArrow(tally, schema)


def count_pairs(texts: DataFrame) -> DataFrame:
    """(room, word, n, customers, followers): how often each word comes after
    each other one, and the words and distinct words that come after that one.
    A text begins as if after another's end."""
    def count(part: pa.Array) -> pa.Table:
        coded = tokens(part)[0].dictionary_encode()
        which, distinct = coded.indices.to_numpy().astype(np.int64), len(coded.dictionary)
        pairs, n = np.unique(np.roll(which, 1) * distinct + which, return_counts=True)
        return pa.table({"room": coded.dictionary.take(pa.array(pairs // distinct)), "word": coded.dictionary.take(pa.array(pairs % distinct)), "n": n})

    pairs = _tally(texts, count, "room binary, word binary, n bigint").repartition("room").groupBy("room", "word").agg(F.sum("n").alias("n"))
    room = Window.partitionBy("room")
    return pairs.withColumns({"customers": F.sum("n").over(room), "followers": F.count("*").over(room)})


def _spelling_counts(vocabulary: DataFrame, spelling: Broadcast | None, all_: Seating, seed: int) -> tuple[np.ndarray, np.ndarray, Seating]:
    """How often each context and symbol is spelled, once for each table of a
    word in the parent, and the new seating. At most CONTEXTS x SYMBOLS rows,
    and two for the tables."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, held = np.zeros(CONTEXTS * SYMBOLS, np.int32), np.zeros(2, np.int64)
        for batch in batches:
            words = batch["word"].to_pylist()
            if not words:
                continue
            tables, opened = batch["rooms"].to_numpy(), np.ones(len(words), np.int64)
            if spelling is not None:
                tables, opened = next(seat_words(batch, spelled(words, spelling.value), all_, seed))
            keys, begins = spell(words)
            found, where = np.unique(keys, return_inverse=True)
            sums[found] += np.bincount(where, np.repeat(opened, np.diff(np.append(begins, len(keys))))).astype(np.int32)
            held += tables.sum(), opened.sum()
        found = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(found, [-2, -1])), pa.array(np.append(sums[found], held).astype(np.int64))], ["key", "n"])

    rows = vocabulary.mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    keys, counts = rows["key"].to_numpy(), rows["n"].to_numpy()
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    return keys[2:], counts[2:], replace(all_, tables=float(counts[0]), parent_tables=float(counts[1]))


def _sample_chains(spark: SparkSession, keys: np.ndarray, counts: np.ndarray, seed: int) -> Broadcast:
    """The spelling model: keys and the logarithms of their probabilities,
    averaged over chains that run as tasks."""
    shared = spark.sparkContext.broadcast((keys, counts))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch["id"].to_pylist():
                mean = sample_spelling(*shared.value, seed=seed * CHAINS + number)
                yield pa.RecordBatch.from_arrays([pa.array([mean.tobytes()], pa.binary())], ["p"])

    rows = spark.range(0, CHAINS, 1, CHAINS).mapInArrow(sample, "p binary").collect()
    return spark.sparkContext.broadcast((keys, np.log(np.mean([np.frombuffer(row["p"]) for row in rows], axis=0))))


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _shares(pairs: DataFrame, vocabulary: DataFrame, discount: float) -> DataFrame:
    """(room, word, n, share, gain, left) of each pair."""
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                n, p, followers = (np.tile(batch[name].to_numpy(), SAMPLES) for name in ("n", "p", "followers"))
                rng = np.random.default_rng([len(batch), *batch["word"][0].as_py()[:8], *batch["room"][0].as_py()[:8]])
                tables = settle(n, p, followers, discount, rng).reshape(SAMPLES, -1).mean(axis=0)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tables)], [*batch.schema.names, "tables"])

    met = [pairs.where(which).join(vocabulary.select("word", "p"), "word").select("room", "word", "n", "customers", "followers", "p") for which in ("n = 1", "n > 1")]
    drawn = met[1].mapInArrow(draw, "room binary, word binary, n bigint, customers bigint, followers bigint, p double, tables double")
    seated = met[0].withColumn("tables", F.lit(1.0)).unionByName(drawn)
    shared = seated.withColumn("share", (F.col("n") - discount * F.col("tables")) / (CONCENTRATION + F.col("customers")))
    left = shared.withColumn("left", 1 - F.sum("share").over(Window.partitionBy("room")))
    return left.select("room", "word", "n", "share", F.log10(1 + F.col("share") / (F.col("left") * F.col("p"))).alias("gain"), "left")


def train(texts: DataFrame, sweeps: int = 2) -> LanguageModel:
    """Learn from column `text`. Null and empty texts are one end token each.

    While words are seated, a restaurant counts with one table for each of its
    followers. What all known words leave of the probability is an unknown word's."""
    def discount(once: int, twice: int) -> float:
        return min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.05

    out = run_folder(texts.sparkSession, "language_model")
    pairs = _stored(count_pairs(texts), f"{out}/counts")
    again = F.collect_list(F.when(F.col("n") > 1, F.struct("n", "followers")))
    counted = _stored(pairs.groupBy("word").agg(F.sum("n").alias("n"), F.count("*").alias("rooms"), again.alias("again")), f"{out}/words")
    n, distinct, *few = counted.agg(F.sum("n"), F.count("*"), *(F.count_if(F.col("rooms") == k) for k in (1, 2))).first()
    if not n:
        nothing = {"p": F.lit(0.0), "left": F.lit(1.0)}
        return LanguageModel(counted.select("word", "n").withColumns(nothing), pairs.select("room", "word", "n", F.lit(0.0).alias("share"), F.lit(0.0).alias("gain")), 0, 0, 1.0)
    all_ = Seating(0.0, 0.0, discount(*pairs.agg(*(F.count_if(F.col("n") == k) for k in (1, 2))).first()), discount(*few))
    spelling = None
    for sweep in range(sweeps):
        keys, counts, all_ = _spelling_counts(counted, spelling, all_, sweep)
        spelling = _sample_chains(texts.sparkSession, keys, counts, sweep)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                base = spelled(batch["word"].to_pylist(), spelling.value)
                drawn = islice(seat_words(batch, base, all_, sweeps), 1, SAMPLES + 1)
                came, own = (np.mean(d, axis=0) for d in zip(*drawn, strict=True))
                yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(came), pa.array(came - all_.parent_discount * own), pa.array(base)], ["word", "n", "came", "own", "base"])

    weighed = _stored(counted.mapInArrow(weigh, "word binary, n bigint, came double, own double, base double"), f"{out}/weighed")
    came, own, base = weighed.agg(F.sum("came"), F.sum("own"), F.sum("base")).first()
    new_word = (CONCENTRATION + came - own) / (CONCENTRATION + came)
    vocabulary = weighed.select("word", "n", (F.col("own") / (CONCENTRATION + came) + new_word * F.col("base")).alias("p"))
    shares = _stored(_shares(pairs, vocabulary, all_.discount), f"{out}/pairs")
    left = shares.groupBy(F.col("room").alias("word")).agg(F.first("left").alias("left"))
    vocabulary = _stored(vocabulary.join(left, "word"), f"{out}/vocabulary")
    return LanguageModel(vocabulary, shares.drop("left"), n, distinct, max(new_word * (1 - base), 1 / (n + distinct + 1)))


def least_count(counted: DataFrame, most: int) -> float:
    """A count such that at most `most` rows reach it. Rows are tallied in steps
    of a sixteenth of a doubling, so a few hundred decide, however many there are."""
    steps = counted.groupBy(F.floor(16 * F.log2("n")).alias("step")).count().orderBy(F.desc("step")).collect()
    reached, least = 0, float("inf")
    for step in steps:
        reached += step["count"]
        if reached > most:
            break
        least = 2 ** (step["step"] / 16) * (1 - 1e-9)
    return least


def score(documents: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, base_score (tokens drawn
    alone, with one added to each count) and score, both log10 of the text's
    probability. Both take an unknown word as one event, `some other word`.
    Null and empty texts have their end token only.

    A token's score is the sum of three logarithms: its word's p, what the word
    before leaves, and the pair's gain. Frequent words and pairs are looked up
    where the text is; all others are joined, each under a key of its own."""
    spark = documents.sparkSession
    least = least_count(model.vocabulary, FREQUENT)
    rows = model.vocabulary.where(F.col("n") >= least).toArrow().combine_chunks()
    words = pa.array(rows["word"].to_pylist(), pa.binary())
    # A pair comes no more often than its words, so both have their places.
    often = model.pairs.where(F.col("n") >= max(least, least_count(model.pairs, FREQUENT_PAIRS))).select("room", "word", "gain").toArrow()
    room, word = (pc.index_in(often[name], value_set=words).to_numpy().astype(np.int64) for name in ("room", "word"))
    order = np.argsort(room * len(words) + word)
    all_ = model.train_tokens + model.distinct + 1
    frequent = spark.sparkContext.broadcast((
        words, np.log10((rows["n"].to_numpy() + 1) / all_), np.log10(rows["p"].to_numpy()), np.log10(rows["left"].to_numpy()),
        np.append((room * len(words) + word)[order], -1), np.append(often["gain"].to_numpy()[order], 0)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, base, p, left, pairs, gain = frequent.value
        place = {w: k for k, w in enumerate(words.to_pylist())}
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                seen, sizes = tokens(part["text"])
                coded = seen.dictionary_encode()
                at = np.array([place.get(w, -1) for w in coded.dictionary.to_pylist()], np.int64)[coded.indices.to_numpy()]
                # The last token is an end, as is the one before a text's first.
                before, room = seen.take(pa.array(np.roll(np.arange(len(at)), 1))), np.roll(at, 1)
                pair = np.where((at >= 0) & (room >= 0), room * len(words) + at, -2)
                found = np.searchsorted(pairs[:-1], pair)
                met, known, opened = pairs[found] == pair, at >= 0, room >= 0
                sums = np.zeros((3, len(at)))
                sums[0, known], sums[1, known], sums[2, known] = 1, base[at[known]], p[at[known]]
                sums[2, opened] += left[room[opened]]
                sums[2, met] += gain[found[met]]
                n_known, base_score, own = np.add.reduceat(sums, np.cumsum(sizes) - sizes, axis=1)
                rows = part["row"].to_numpy()
                # Words have no spaces. A document's own row begins with two, a room's key ends with two, and a pair's has one.
                numbers = pa.array([b"  %d" % row for row in rows.tolist()], pa.binary())
                yield pa.RecordBatch.from_arrays([part["row"], part["doc_id"], numbers, *map(pa.array, (sizes, n_known.astype(np.int64), base_score, own))], names)
                of = np.repeat(rows, sizes)
                keys = ((~known, seen), (~opened, pc.binary_join_element_wise(before, b"", b"  ")), (~met, pc.binary_join_element_wise(before, seen, b" ")))
                for missing, key in keys:
                    none = [pa.nulls(missing.sum(), kind) for kind in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]
                    yield pa.RecordBatch.from_arrays([pa.array(of[missing]), pa.nulls(missing.sum(), pa.int64()), key.filter(pa.array(missing)), *none], names)

    names = ["row", "doc_id", "key", "times", "known", "base", "own"]
    numbered = documents.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    found = numbered.mapInArrow(look_up, "row bigint, doc_id bigint, key binary, times bigint, known bigint, base double, own double")
    space = F.lit(b" ")
    rare = model.vocabulary.where(F.col("n") < least)
    values = rare.select(F.col("word").alias("key"), "n", F.log10("p").alias("value")).unionByName(
        rare.select(F.concat("word", space, space).alias("key"), F.lit(None).cast("bigint").alias("n"), F.log10("left").alias("value"))).unionByName(
        model.pairs.select(F.concat("room", space, "word").alias("key"), F.lit(None).cast("bigint").alias("n"), F.col("gain").alias("value")))
    met = found.join(values, "key", "left")
    is_word = F.col("times").isNull() & (F.instr(F.col("key").cast("string"), " ") == 0)
    sums = {
        "n_tokens": F.col("times"),
        "n_known": F.coalesce("known", F.when(F.col("n").isNotNull(), 1).otherwise(0)),
        "base_score": F.coalesce("base", F.when(is_word, F.log10((F.coalesce("n", F.lit(0)) + 1) / all_)).otherwise(0.0)),
        "score": F.coalesce("own", "value", F.when(is_word, F.log10(F.lit(model.unknown))).otherwise(0.0)),
    }
    return met.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *(F.sum(value).alias(name) for name, value in sums.items())).drop("row")
