"""The training-data jobs over the tables of a data folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.llm import bpe, languages, licenses, neighbours, packing, passages, phrases, piece_counts, search, simhash, toxicity, vector_duplicates


def vocabulary(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash: 3-word shingles, 2 bits apart."""
    return simhash.near_duplicates(documents(spark, root)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def word_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded with the word-level vocabulary, as digests."""
    return bpe.encoding_digests(documents(spark, root), vocabulary("word_bpe_49k.json"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out quarter."""
    labels = spark.read.parquet(f"{root}/labels.parquet").filter(~toxicity.held_out("doc_id"))
    return toxicity.score(documents(spark, root), labels).select(
        "doc_id", toxicity.held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"), "evidence")


def license_findings(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases, notices and texts in every document."""
    found = licenses.scan(documents(spark, root))
    joined = F.array_join(F.array_sort(F.array_union("phrase_labels", "template_labels")), ",")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"), F.array_join("phrase_labels", ",").alias("base_labels"), joined.alias("labels"), "score")


def piece_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Greedy word-piece token counts of every document."""
    return piece_counts.count_tokens(documents(spark, root), vocabulary("piece_bpe_32k.model"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack(documents(spark, root), vocabulary("byte_bpe_50k.json"), length=1024)


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without passages of 13 words or more that an earlier document has."""
    kept = passages.remove_repeats(documents(spark, root).select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\x09-\\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product, among all."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet")
    return neighbours.nearest(rows, F.col("vec_id") % 20 == 0, k=20)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all vectors with equal labels, at a cosine of 0.98."""
    return vector_duplicates.near_duplicates(spark.read.parquet(f"{root}/embeddings.parquet"), cosine=0.98)


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out fifth."""
    docs = documents(spark, root)
    filters = languages.learn(docs.filter(~languages.held_out("doc_id")))
    return languages.predict(docs.select("doc_id", languages.held_out("doc_id").alias("held_out"), "text"), filters).drop("text")


def collocated_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most above chance."""
    return phrases.collocations(documents(spark, root), top=2_000)


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark text best by its words."""
    return search.search(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"), k=20)
