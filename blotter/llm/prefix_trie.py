"""A trie of the turns that conversations begin with.

A conversation's fingerprint is a product of its turns. Products can be taken
apart and put together, so a conversation that goes on from another one's first
turns gets its fingerprints from the two products, and its text is never built.
Beginnings with one fingerprint are one node, once a look at the stored turns
has shown that their last turns are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from blotter import storage
from blotter.llm.columns import per_batch
from blotter.llm.spread import spread_join

#: Fingerprints are numbers below a prime. The next one is used if two beginnings share one.
PRIMES = (2**127 - 1, 2**107 - 1)
FACTOR = 0x9E3779B97F4A7C15F39CC0605CEDC835
#: Turns of a conversation that are joined as one, so that a long one is dealt out.
BLOCK = 1_000
NONE = bytes(16)


def store_turns(turns: DataFrame, prime: int) -> DataFrame:
    """Every turn with its place in its conversation (from 1) and the fingerprint
    of the conversation up to it, written as a table.

    Tasks take parts of one order of all turns, so a conversation may lie in
    several. Each multiplies its own part; the parts before it are put in front."""
    def make():
        now, place, product = object(), 0, 0

        def process(convs: pa.Array, digests: pa.Array) -> pa.Array:
            nonlocal now, place, product
            rows = []
            for conv, digest in zip(convs.to_pylist(), digests.to_pylist(), strict=True):
                if conv != now:
                    now, place, product = conv, 0, 0
                place += 1
                product = (product * FACTOR + int.from_bytes(digest, "little")) % prime
                rows.append((place, product.to_bytes(16, "little")))
            return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], ["place", "product"])

        return process

    spark = turns.sparkSession
    plain = turns.where("conv_id is not null").select(F.col("conv_id").cast("bigint"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    ordered = plain.repartitionByRange("conv_id", F.asc_nulls_first("turn"), "role").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    made = ordered.withColumn("made", per_batch(make, "struct<place: bigint, product: binary>", F.col("conv_id"), F.unhex(F.sha2(whole.cast("binary"), 256))))
    folder = storage.run_folder(spark, "conversation_turns")
    made.select(F.spark_partition_id().alias("part"), "conv_id", "role", "text", F.length("text").alias("chars"), "made.*").write.option("compression", "zstd").parquet(folder)
    stored = spark.read.parquet(folder)

    ends = stored.groupBy("part").agg(F.min("conv_id").alias("low"), F.max("conv_id").alias("high")).orderBy("part").collect()
    split = {a.high for a, b in zip(ends, ends[1:], strict=False) if a.high == b.low}
    if not split:
        return stored
    last = stored.where(F.col("conv_id").isin(*split)).groupBy("part", "conv_id").agg(F.max(F.struct("place", "product")).alias("last"))
    before, at = [], {}
    for row in last.orderBy("part").collect():
        length, product = at.get(row.conv_id, (0, 0))
        if length:
            before.append((row.part, row.conv_id, length, product.to_bytes(16, "little")))
        at[row.conv_id] = length + row.last.place, (product * pow(FACTOR, row.last.place, prime) + int.from_bytes(row.last.product, "little")) % prime
    ahead = spark.createDataFrame(before, "part int, conv_id bigint, ahead bigint, first binary")
    joined = stored.join(F.broadcast(ahead), ["part", "conv_id"], "left")
    alone = joined.where("ahead is null").select(stored.columns)
    moved = joined.where("ahead is not null").withColumn("product", appended(prime, F.col("first"), F.lit(NONE), F.col("product"), F.col("place"))).withColumn("place", F.col("place") + F.col("ahead"))
    return alone.union(moved.select(stored.columns)).checkpoint()


def appended(prime: int, head: Column, instead_of: Column, whole: Column, after: Column) -> Column:
    """The fingerprint of `head` and the last `after` turns of a conversation,
    whose fingerprints are `whole`, and `instead_of` without those turns."""
    def make():
        def number(value: bytes) -> int:
            return int.from_bytes(value, "little")

        def process(*columns: pa.Array) -> pa.Array:
            rows = zip(*(column.to_pylist() for column in columns), strict=True)
            return pa.array([(((number(a) - number(b)) * pow(FACTOR, k, prime) + number(c)) % prime).to_bytes(16, "little") for a, b, c, k in rows], pa.binary())

        return process

    return per_batch(make, "binary", head, instead_of, whole, after)


def _beginnings(stored: DataFrame, forks: DataFrame, prime: int) -> DataFrame:
    """One row for each beginning of each conversation, the empty one included:
    conv_id, depth (its turns), product, whether the conversation ends there, and
    its last turn: where it is stored (source, place) and its length (chars)."""
    turns = stored.select("conv_id", "place", "product", "chars", F.floor(F.col("place") / BLOCK).alias("block"))
    sizes = turns.groupBy("conv_id").agg(F.max("place").alias("own")).checkpoint()
    known = sizes.join(forks.groupBy("conv_id").agg(F.max(F.struct("base_id", "head")).alias("fork")), "conv_id", "left").select("conv_id", "own", "fork.*")
    bases = sizes.select(F.col("conv_id").alias("base_id"), F.col("own").alias("taken"))
    cut = spread_join(known, bases, ["base_id"], "left").withColumn("head", F.greatest(F.coalesce("head", F.lit(0)), F.lit(0)).cast("bigint"))
    cut = cut.withColumn("taken", F.least("head", F.coalesce("taken", F.lit(0)))).withColumn("length", F.col("taken") + F.greatest(F.col("own") - F.col("head"), F.lit(0)))
    heads = turns.select(F.col("conv_id").alias("base_id"), F.col("place").alias("taken"), F.col("product").alias("front"))
    replaced = turns.select("conv_id", F.col("place").alias("head"), F.col("product").alias("instead"))
    cut = spread_join(cut, heads, ["base_id", "taken"], "left").join(replaced, ["conv_id", "head"], "left").checkpoint()

    pieces = [F.struct(F.col("base_id").alias("source"), F.lit(1).cast("bigint").alias("first"), F.col("taken").alias("last"), F.lit(False).alias("tail")),
              F.struct(F.col("conv_id").alias("source"), (F.col("head") + 1).alias("first"), F.col("own").alias("last"), F.lit(True).alias("tail"))]
    parts = cut.withColumn("piece", F.explode(F.array(*pieces))).where("piece.first <= piece.last").select("*", "piece.*")
    parts = parts.withColumn("block", F.explode(F.sequence(F.floor(F.col("first") / BLOCK), F.floor(F.col("last") / BLOCK))))
    parts = parts.select(F.col("conv_id").alias("member"), "source", "block", "first", "last", "tail", "head", "taken", "length", "front", "instead")
    met = spread_join(parts, turns.withColumnRenamed("conv_id", "source"), ["source", "block"]).where("place between first and last")
    front, instead = (F.coalesce(c, F.lit(NONE)) for c in ("front", "instead"))
    depth = F.when(F.col("tail"), F.col("taken") + F.col("place") - F.col("head")).otherwise(F.col("place"))
    # Heads, and conversations that keep their own, have their fingerprints already.
    joint = F.col("tail") & (front != instead)
    columns = [F.col("member").alias("conv_id"), depth.alias("depth"), "product", (depth == F.col("length")).alias("ends"), "source", "place", "chars"]
    moved = met.where(joint).withColumn("product", appended(prime, front, instead, F.col("product"), F.col("place") - F.col("head")))
    empty = cut.select("conv_id", F.lit(0).alias("depth"), F.lit(NONE).alias("product"), (F.col("length") == 0).alias("ends"), F.lit(0).alias("source"), F.lit(0).alias("place"), F.lit(0).alias("chars"))
    return met.where(~joint).select(*columns).union(moved.select(*columns)).union(empty).withColumn("block", F.floor(F.col("depth") / BLOCK)).checkpoint()


def _collide(beginnings: DataFrame, nodes: DataFrame, stored: DataFrame) -> bool:
    """Whether beginnings with one fingerprint end in different turns. If none do,
    turn by turn, beginnings with one fingerprint are equal."""
    doubtful = nodes.where("several").select("depth", "product")
    refs = spread_join(beginnings.select("depth", "product", "source", "place").distinct(), doubtful, ["depth", "product"])
    texts = spread_join(refs, stored.select(F.col("conv_id").alias("source"), "place", "role", "text"), ["source", "place"])
    return not texts.groupBy("depth", "product", "role", "text").count().groupBy("depth", "product").count().where("count > 1").isEmpty()


def prefix_trie(turns: DataFrame, forks: DataFrame | None = None, primes: tuple[int, ...] = PRIMES) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations in `turns` (conv_id, turn, role, text).

    `forks` (conv_id, base_id, head) names conversations that go on from another:
    their first `head` turns are those of conversation `base_id`, or as many as it
    has, and their own turns count from there on. Others are as they stand.

    Returns the nodes and where conversations end. A node has conv_id (the smallest
    conversation that begins so) and depth (how many turns), which name it,
    parent_conv_id (null for the root), n_convs, n_children, n_leaves (childless
    nodes below or at it) and saved_chars (what sharing turns below or at it saves
    over writing each out). The second table has one row for each conversation:
    conv_id, and its last node (node_conv_id, depth).

    Turns go by turn (null first), then role and text; null roles and texts are
    empty. Rows without conv_id belong to no conversation. No conversations give
    no nodes. Of several forks of one conversation the greatest counts."""
    if forks is None:
        forks = turns.select("conv_id", F.lit(None).cast("bigint").alias("base_id"), F.lit(0).alias("head")).limit(0)
    for prime in primes:
        stored = store_turns(turns, prime)
        beginnings = _beginnings(stored, forks, prime)
        nodes = beginnings.groupBy("depth", "product").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("ends").alias("n_ends"), F.max("chars").alias("chars"),
            ((F.min("source") != F.max("source")) | (F.min("place") != F.max("place"))).alias("several")).checkpoint()
        if not _collide(beginnings, nodes, stored):
            return _summed(beginnings, nodes), spread_join(
                beginnings.where("ends").select("depth", "product", "conv_id"), nodes.select("depth", "product", F.col("conv_id").alias("node_conv_id")),
                ["depth", "product"]).select("conv_id", "node_conv_id", "depth")
    raise RuntimeError("different conversations have one fingerprint; pass other primes")


def _summed(beginnings: DataFrame, nodes: DataFrame) -> DataFrame:
    """The nodes with their parents and the sums over all nodes below.

    A node is named after the smallest conversation through it, so a conversation
    names the nodes from some depth on to its end. The sum below a node is that
    along the conversation it is named after, and for each other conversation
    through it, the sum over all nodes named after that one."""
    worth = {"n_leaves": F.col("n_convs") == F.col("n_ends"), "saved_chars": (F.col("n_convs") - 1) * F.col("chars")}
    named = nodes.withColumns({k: v.cast("bigint") for k, v in worth.items()}).withColumn("block", F.floor(F.col("depth") / BLOCK))
    blocks = named.groupBy("conv_id", "block").agg(F.min("depth").alias("top"), *(F.sum(k).alias(k) for k in worth)).checkpoint()
    later = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    below = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    after = blocks.select("conv_id", "block", *(F.coalesce(F.sum(k).over(later), F.lit(0)).alias(f"later_{k}") for k in worth))
    along = named.withColumns({k: F.sum(k).over(below) for k in worth}).join(after, ["conv_id", "block"])

    convs = blocks.groupBy("conv_id").agg(F.min("top").alias("top"), *(F.sum(k).alias(k) for k in worth)).where("top > 0")
    convs = convs.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("top") - 1) / BLOCK))))
    through = beginnings.select("conv_id", "block", "depth", "product").join(convs, ["conv_id", "block"]).where("depth < top").checkpoint()
    others = through.groupBy("depth", "product").agg(*(F.sum(k).alias(f"other_{k}") for k in worth))

    branches = through.where("depth = top - 1").select("depth", "product", F.col("conv_id").alias("child"))
    parents = spread_join(branches, nodes.select("depth", "product", F.col("conv_id").alias("parent")), ["depth", "product"])
    parents = parents.select(F.col("child").alias("conv_id"), (F.col("depth") + 1).alias("depth"), "parent")
    placed = along.join(others, ["depth", "product"], "left").join(parents, ["conv_id", "depth"], "left")
    placed = placed.withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id"))).checkpoint()
    children = placed.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    sums = {k: F.col(k) + F.col(f"later_{k}") + F.coalesce(f"other_{k}", F.lit(0)) for k in worth}
    return placed.join(children, ["conv_id", "depth"], "left").select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), *(v.alias(k) for k, v in sums.items()))


def trie_report(turns: DataFrame, forks: DataFrame | None = None, at_once: int = 10_000) -> DataFrame:
    """The nodes of `prefix_trie`, with a digest of the conversations that end at
    each: the SHA-256 of their ids in order, joined by commas.

    Ids are joined in pieces of up to `at_once`, so the task that adds up a node
    with very many has little to do for each."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for node, depth, ids in zip(*(batch[name].to_pylist() for name in ("node_conv_id", "depth", "ids")), strict=True):
                if (node, depth) == now:
                    digest.update(b",")
                else:
                    done += [(*now, digest.hexdigest())] if now else []
                    now, digest = (node, depth), hashlib.sha256()
                digest.update(ids.encode())
            yield rows_of(done)
        yield rows_of([(*now, digest.hexdigest())] if now else [])

    def rows_of(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(("conv_id", "depth", "ends_sha256"), row, strict=True)) for row in done],
                                          pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())]))

    nodes, ends = prefix_trie(turns, forks)
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = ends.groupBy("node_conv_id", F.col("depth").cast("bigint").alias("depth"), F.floor(F.col("conv_id") / at_once).alias("piece")).agg(ids.alias("ids"))
    ordered = pieces.repartition("node_conv_id", "depth").sortWithinPartitions("node_conv_id", "depth", "piece")
    found = ordered.mapInArrow(digests, "conv_id bigint, depth bigint, ends_sha256 string")
    return nodes.join(found, ["conv_id", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())))
