"""Jobs that apply the corpus operators to a directory of Parquet tables.

documents       doc_id, text, source and any additional columns
labels          doc_id, quality (1 for good, 0 for bad)
embeddings      vec_id, embedding, label
conversations   conv_id, turn, role, text
captures        page_id, url, fetched_at
url_lists       list_name, pattern, action (block, allow or remove), dated_at
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.llm.grid_join import near_duplicate_vectors
from shelfscout.llm.jaccard_join import near_duplicate_groups
from shelfscout.llm.kneser_ney import LanguageModel
from shelfscout.llm.mixing import Mix, assign_round_robin_weights
from shelfscout.llm.neighbour_search import PolytopeIndex
from shelfscout.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_sequences,
)
from shelfscout.llm.perspectives import render_perspectives
from shelfscout.llm.quality import QUALITY_THRESHOLD, QualityModel
from shelfscout.llm.token_store import TokenStore
from shelfscout.llm.tokens import Vocabulary
from shelfscout.llm.url_lists import classify_captures, validity_intervals
from shelfscout.llm.words import word_count
from shelfscout.sources.tables import table_path
from shelfscout.workspace import materialize

SOURCE_WEIGHTS = (5, 2, 1)


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write the documents to a token store, read them back by key, and return their locations and checksums."""
    docs = read_table(spark, data_dir, "documents")
    store = TokenStore.write(docs, Vocabulary.load(spark, tokenizer), output_dir)
    fetched = TokenStore.open(spark, store.folder).fetch(docs)
    return fetched.select(
        "doc_id",
        "start",
        "n_tokens",
        F.crc32("ids").alias("ids_crc32"),
        "shard",
        "offset",
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the layout for packing the documents into sequences of 2,048 tokens."""
    return build_packing_layout(
        _on_all_cores(read_table(spark, data_dir, "documents")), tokenizer
    )


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None, end_id: int = 0
) -> DataFrame:
    """Pack the documents and return each sequence with its token ids and document boundaries."""
    docs = _on_all_cores(read_table(spark, data_dir, "documents"))
    return assemble_sequences(
        pack_sequences(
            tokenize_and_split(docs, Vocabulary.load(spark, tokenizer, end_id))
        )
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per role, with that role as the assistant."""
    return render_perspectives(read_table(spark, data_dir, "conversations"))


def language_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all documents with a trigram model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold(7) == 2
    model = LanguageModel.train(docs.where(~held_out), output_dir)
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(_on_all_cores(docs)).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.93."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def source_mix(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Report how many words each document contributes to a mix whose budget is the corpus size."""
    sizes = word_sizes(read_table(spark, data_dir, "documents"))
    mixed = Mix.plan(sizes, assign_round_robin_weights(sizes, weights)).with_copies(
        sizes
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each capture using the URL list entries that were active at fetch time."""
    intervals = validity_intervals(read_table(spark, data_dir, "url_lists"))
    return classify_captures(read_table(spark, data_dir, "captures"), intervals)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a classifier trained on four of five folds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold(5) == 0
    model = QualityModel.train(docs, quality_labels(spark, data_dir).where(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score_column(spark).alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each embedding whose id is divisible by ``every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % every == 0).selectExpr(
        "vec_id AS query_id", "embedding"
    )
    return PolytopeIndex.build(vectors).search(queries, k)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels as (doc_id, label), the schema the classifier expects."""
    return read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )


def word_sizes(docs: DataFrame) -> DataFrame:
    """Materialize (doc_id, source, size) for each document, where size is the word count."""
    return materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )


def build_packing_layout(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return the packed position of each document chunk. A checksum replaces the token ids to avoid shuffling them."""
    chunks = tokenize_and_split(docs, Vocabulary.load(docs.sparkSession, tokenizer))
    return pack_sequences(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _on_all_cores(df: DataFrame) -> DataFrame:
    """Repartition small inputs to use all cores. Tokenizing or scoring texts costs far more than shuffling them."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, "doc_id")
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def _fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
