"""The operators applied to whole tables. Each function takes (spark, folder),
where `<folder>/documents.parquet` and its neighbours are the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from blotter.llm import byte_bpe, contamination, jaccard, language, pitman_yor, quality, simhash, token_files, toxicity
from blotter.shipping import ship_package
from blotter.llm.token_counts import token_count

#: Tokens that fit a training sequence.
SEQUENCE = 2_048


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold_of(doc_id: Column, folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def held_out(folds: int) -> Column:
    """Fold 2 is kept for measuring; models learn from the others."""
    return fold_of(F.col("doc_id"), folds) == 2


def text_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a training sequence."""
    rows = table(spark, folder, "documents").select("doc_id", "text")
    counted = rows.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"), token_count(spark, F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the labelled training folds."""
    rows = table(spark, folder, "documents").select("doc_id", "text", "lang")
    profiles = language.learn_profiles(rows.where(~held_out(4)))
    judged = rows.select("doc_id", held_out(4).alias("held_out"), language.language(profiles, F.col("text")).alias("found"))
    return judged.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids, and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks()
    encoded = byte_bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), ["doc_id"], ranks=ranks)
    decoded = byte_bpe.decode(encoded, ranks=ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates it is in."""
    linked = simhash.near_duplicates(table(spark, folder, "documents"))
    return linked.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents that share at least 90% of their word sequences with one another."""
    return jaccard.similar_documents(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules count in each document, and their verdict."""
    return quality.quality_report(table(spark, folder, "documents"))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in the token files and a checksum of its ids,
    read back from the files."""
    stored = token_files.write_and_read(table(spark, folder, "documents"))
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark passages each document holds, and whether they make it unfit."""
    found = contamination.find_passages(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    items = F.array_join(F.array_sort(F.col("passages.items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "passages.n_words", "passages.n_hit", F.size("passages.items").cast("bigint").alias("n_items"),
        F.sha2(items.cast("binary"), 256).alias("items_sha256"), contamination.is_contaminated(F.col("passages")).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of each document under a model of the training folds."""
    rows = table(spark, folder, "documents").select("doc_id", "text")
    model = pitman_yor.train(rows.where(fold_of(F.col("doc_id"), 7) != 2))
    return pitman_yor.score(rows, model).select(
        "doc_id", held_out(7).alias("held_out"), "n_tokens", "n_known", F.lit(model.train_tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learned from the labelled training folds."""
    rows = table(spark, folder, "documents").select("doc_id", "text")
    lexicon = toxicity.learn_lexicon(rows, table(spark, folder, "labels").where(~held_out(4)))
    scored = rows.select("doc_id", held_out(4).alias("held_out"), toxicity.toxicity(lexicon, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC).cast("int"))
