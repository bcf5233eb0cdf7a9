"""Plans that run each operator over a full table with its production settings.

Each plan takes ``(spark, data_dir)``. The directory contains ``documents`` (``doc_id``, ``text``, ``source``),
``labels`` (``doc_id``, ``toxic``), ``embeddings`` (``vec_id``, ``embedding``) and ``pages`` (``page_id``, ``url``,
``html``), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.jaccard_join import SimilarityOptions, find_similarity_groups
from martwright.llm.language_model import score_corpus
from martwright.llm.mixing import cycling_weights, plan_mix, prose_quality
from martwright.llm.packing import pack_pieces, tokenize_and_split
from martwright.llm.permutation_index import PermutationIndex
from martwright.llm.pivot_search import PivotIndex, quantize_vectors
from martwright.llm.prefix_tokens import (
    max_prefix_length,
    text_token_count,
    with_prefix_tokens,
)
from martwright.llm.repeated_passages import remove_repeated_passages
from martwright.llm.site_templates import extract_main_text
from martwright.llm.toxicity import ToxicityModel
from martwright.llm.vectors import select_valid_vectors
from martwright.llm.words import sanitize_text, split_words

IS_QUERY = "vec_id % 100 = 0"
NUM_NEIGHBOURS = 10
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the one fold out of ``num_folds`` that is held out from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == 0


def exact_top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten other embeddings by quantized inner product for every hundredth embedding."""
    vectors = quantize_vectors(
        select_valid_vectors(table(spark, data_dir, "embeddings"))
    )
    return PivotIndex.build(vectors).search(vectors.filter(IS_QUERY), NUM_NEIGHBOURS)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours for every hundredth embedding, excluding zero vectors."""
    vectors = select_valid_vectors(table(spark, data_dir, "embeddings")).filter(
        F.exists("vector", lambda x: x != 0)
    )
    return PermutationIndex.build(vectors).search(
        vectors.filter(IS_QUERY), NUM_NEIGHBOURS
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, an over-limit flag, and how many characters fit the token limit."""
    return with_prefix_tokens(
        table(spark, data_dir, "documents"), COUNTING_TOKENIZER
    ).select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        text_token_count().alias("n_tokens"),
        (text_token_count() > TOKEN_LIMIT).alias("over_limit"),
        max_prefix_length(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents, and return word counts and a digest of the remaining words."""
    digest = F.sha2(F.array_join(split_words("text"), " "), 256).alias("kept_sha256")
    return remove_repeated_passages(
        table(spark, data_dir, "documents").select("doc_id", "text")
    ).select("doc_id", "n_words", "n_removed", digest)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and the labels in ``data_dir``, excluding the held-out fold."""
    return ToxicityModel.fit(
        docs,
        table(docs.sparkSession, data_dir, "labels").filter(~held_out(TOXICITY_FOLDS)),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, nearest training example and contributing terms."""
    docs = table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", train_toxicity_model(docs, data_dir).assess().alias("toxicity")
    ).select(
        "doc_id",
        held_out(TOXICITY_FOLDS).alias("held_out"),
        F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        F.get("toxicity.neighbours.doc_id", 0).alias("nearest_example"),
        F.array_join("toxicity.terms", " ").alias("terms"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.9 over three-word shingles."""
    return find_similarity_groups(
        table(spark, data_dir, "documents"),
        SimilarityOptions(shingle_words=3, threshold=0.9),
    )


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan a training mix that favours prose, with 1.5 times the corpus word count and at most two epochs."""
    return plan_mix(
        docs,
        cycling_weights(SOURCE_WEIGHTS),
        budget=1.5,
        max_epochs=2,
        quality=prose_quality(),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    return plan_training_mix(table(spark, data_dir, "documents")).selectExpr(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    return extract_main_text(table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model (90% training split) and a unigram baseline."""
    result = score_corpus(
        table(spark, data_dir, "documents"), ~held_out(LANGUAGE_MODEL_FOLDS), order=3
    )
    train_tokens = F.lit(result.size.tokens).cast("long").alias("train_tokens")
    return result.scores.select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the packed sequences, replacing its token ids with a checksum."""
    pieces = tokenize_and_split(docs, PACKING_TOKENIZER, END_OF_DOCUMENT)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of all documents packed into sequences of at most 2048 tokens."""
    return packing_layout(table(spark, data_dir, "documents"))
