"""The corpus jobs over stored tables: each takes the session and the folder with the tables.

Tokenizers come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import codes, contamination, exact, minhash, mixing, neighbours, quality, secrets, sharding, tokens, whitening
from ledgerline.llm.vectors import finite
from ledgerline.session import new_work_dir
from ledgerline.sources.tables import read_table, stored

SHARDS = 16


def _tokenizer(name: str) -> str:
    return tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    weights = quality.train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.score("text", weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it exceeds a context of 1024."""
    docs = read_table(spark, data_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", size.alias("n_bytes"), tokens.token_count("text", _tokenizer("byte_bpe_50k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def packed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as rows of 2048 token ids with positions and segment bounds, ready for training."""
    return tokens.pack_best_fit(read_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shuffled shards, and report where each one went and would go with one shard more."""
    path = new_work_dir(spark, "shards")
    sharding.write_shards(read_table(spark, data_dir, "documents").select("doc_id", "text"), path, shards=SHARDS)
    text = F.coalesce("text", F.lit(""))
    return spark.read.parquet(path).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        "slot",
        sharding.shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, with how many look live and how many are widely copied examples.

    A document's source stands for the owner, and the source's texts in one language for a repository.
    """
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"), F.col("source"), F.concat_ws("/", "source", "lang"))
    base = F.filter("found", lambda x: x.kind < 3)

    def count(kind: int) -> Column:
        return F.size(F.filter("found", lambda x: x.kind == kind)).cast("long").alias(f"n_{secrets.KINDS[kind][0]}")

    spans = [F.sha2(secrets.written(base), 256).alias("base_sha256"), secrets.written(F.col("found")).alias("spans")]
    return found.select("doc_id", *map(count, range(3)), *spans, "n_live", "n_examples", "most_repositories")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the same text but for white space, and which of them stays."""
    return exact.exact_duplicates(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each part of each document lies in near-equal sequences of at most 2048 tokens."""
    packed = tokens.pack_balanced(read_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return packed.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs, directly or through others."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"), width=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times the corpus with weighted sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", "taken")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in up to 32 uncorrelated directions of variance 1, with each direction's part of the variance.

    ``deviation`` is exact, and null where it exceeds 64 bits.
    """
    rows = read_table(spark, data_dir, "embeddings").where(finite(F.col("embedding")))
    rows = stored(rows.select("vec_id", whitening.fixed_point(F.col("embedding"), 64, 1_000_000).alias("x")), "fixed-point")
    found = whitening.fit(rows.select("x"))
    if found is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    n, sums = F.lit(found.rows).cast("long"), F.array(*(F.lit(int(s)).cast("long") for s in found.sums))
    distances = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(x, n), s))
    deviation = F.aggregate(distances, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    explained = F.array(*map(F.lit, (found.variances / found.total_variance).tolist()))
    error = F.lit(whitening.identity_error(rows.select("x"), found))
    rows = rows.select("vec_id", deviation.alias("deviation"), whitening.whitened(F.col("x"), found).alias("all"))
    rows = rows.select("vec_id", "deviation", F.posexplode("all").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), n.alias("n"), "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"), error.alias("identity_error"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as eight short codes, with the error that this makes, also summed by label."""
    rows = read_table(spark, data_dir, "embeddings").where(finite(F.col("embedding")))
    books = codes.fit(rows.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")))
    rows = rows.select("vec_id", "label", codes.encoded(F.col("embedding"), books).alias("found"))
    rows = stored(rows.select("vec_id", "label", F.lower(F.hex("found.code")).alias("code"), "found.error"), "codes")
    by_label = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    rows = rows.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return rows.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and in which items."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    found = contamination.contaminated_words(docs, items)
    hit = F.aggregate("runs", F.lit(0).cast("long"), lambda total, run: total + run.end - run.start)
    digest = F.sha2(F.array_join("items", ","), 256)
    found = found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"))
    return found.withColumn("contaminated", F.col("n_hit") > 0)
