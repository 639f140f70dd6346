"""From raw documents to token ids: five stages, each over all that the one before kept.

    toxicity -> quality rules -> near-duplicates -> benchmark passages -> token ids

A stage takes (spark, docs, folder) and returns a DataFrame. `run` writes each
result as Parquet under the session's shared folder and hands it on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter.llm import byte_bpe, contamination, quality, simhash, toxicity
from blotter.llm.columns import free_name
from blotter.llm.queries import held_out, table
from blotter.storage import run_folder


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the lexicon doesn't score as toxic."""
    labels = table(spark, folder, "labels").where(~held_out(4))
    lexicon = toxicity.learn_lexicon(docs, labels)
    score = free_name(docs, "toxicity")
    return docs.withColumn(score, toxicity.toxicity(lexicon, F.col("text"))).where(F.col(score) < toxicity.TOXIC).drop(score)


def without_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.keep_good(docs)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't contaminated by benchmark passages."""
    found = free_name(docs, "passages")
    marked = contamination.find_passages(docs, table(spark, folder, "benchmark"), out=found)
    return marked.where(~contamination.is_contaminated(F.col(found))).drop(found)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's id, language, source and token ids, and the SHA-256 of the
    bytes that these decode to: that of the text, if none was lost."""
    ranks = byte_bpe.read_ranks()
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ["doc_id", "lang", "source"], ranks=ranks), ranks=ranks)
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", without_poor),
    ("near-duplicates", without_copies),
    ("benchmark passages", without_benchmark),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over `documents`."""
    docs = table(spark, folder, "documents")
    out = run_folder(spark, "corpus")
    for k, (name, stage) in enumerate(STAGES):
        path = f"{out}/{k}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
