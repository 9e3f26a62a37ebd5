"""Queries that run each corpus operator with its production settings on a directory of ``<table>.parquet`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stridelake.llm.context_mixing import train_predictors, with_code_length
from stridelake.llm.decontamination import find_contamination
from stridelake.llm.html_extraction import (
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from stridelake.llm.kneser_ney import (
    classify_by_perplexity,
    train_ngram_model,
    select_trusted_documents,
)
from stridelake.llm.language_id import identify_language, train_language_model
from stridelake.llm.packing import split_into_pieces, pack_pieces
from stridelake.llm.quality_rules import apply_quality_rules
from stridelake.llm.simhash import simhash_groups
from stridelake.llm.substring_dedup import remove_duplicate_spans
from stridelake.llm.tokenization import WordEncoder, tokenizer_path
from stridelake.llm.unigrams import score_unigrams
from stridelake.operators.documents import repartition_for_parsing
from stridelake.scratch import materialize


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parsing(read_table(spark, data_dir, "documents"))


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document is in the held-out fold. Documents with a null id are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity with a trigram model trained on trusted text, marking the worst 10% per language as not kept."""
    docs = read_documents(spark, data_dir)
    trusted_docs = select_trusted_documents(docs, read_table(spark, data_dir, "labels"))
    return classify_by_perplexity(docs, train_ngram_model(trusted_docs))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content with a model trained on the pages whose markup identifies it."""
    pages = repartition_for_parsing(read_table(spark, data_dir, "pages"))
    return extract_main_text(
        pages, train_extractor(materialize(label_by_markup(pages)))
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs of at least 20 words and passages of at least 50 that also occur in an earlier document."""
    return remove_duplicate_spans(read_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component (Hamming distance <= 4)."""
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return simhash_groups(read_documents(spark, data_dir)).select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the quality rules and the host filter."""
    return apply_quality_rules(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-mixing and unigram models trained on an 80% split."""
    docs = read_documents(spark, data_dir)
    is_held_out = _is_held_out(5, 1)
    train_docs = docs.filter(~is_held_out)
    scored_docs = with_code_length(
        docs.select("doc_id", "text"), train_predictors(train_docs)
    )
    return score_unigrams(
        scored_docs, train_docs, "doc_id", is_held_out.alias("held_out"), "coded"
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        F.col("coded.log10_probability").alias("score"),
        "coded.bits_per_byte",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, with a digest of the matching item ids."""
    report = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using centroids trained on a 75% split."""
    docs = read_documents(spark, data_dir)
    is_held_out = _is_held_out(4, 2)
    language = identify_language(
        "text", train_language_model(docs.filter(~is_held_out))
    )
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), language.alias("language")
    )
    return predictions.select("doc_id", "held_out", "language.*")


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each piece of ``docs`` a position in a 2048-token sequence, replacing its token ids with a checksum."""
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json", tokenizer_dir))
    pieces = split_into_pieces(docs, WordEncoder(tokenizer))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`packing_plan` for all documents."""
    return packing_plan(read_documents(spark, data_dir))
