"""Predefined corpus jobs. Each takes `(spark, data_dir)` and returns one row per input row.

They read `documents`, `pages`, `embeddings` and `labels` from Parquet tables in `data_dir`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, lower, lpad, sha2

from trefoil.llm import archive, bpe, language, quality, simhash, warc
from trefoil.llm.mixing import mix_rates
from trefoil.llm.repetition import measure_repetition
from trefoil.llm.rows import lookup_join
from trefoil.llm.substrings import remove_repeated_passages
from trefoil.llm.templates import extract_main_text
from trefoil.llm.vectors import near_duplicate_vectors
from trefoil.llm.words import normalize_whitespace
from trefoil.runtime.aggregates import aggregate
from trefoil.runtime.folders import new_scratch_dir
from trefoil.runtime.staging import materialize, stage

# Weights assigned round-robin to the sources, sorted by code point.
SOURCE_WEIGHTS = (1, 2, 3)

# Vocabulary file name, relative to $TOKENIZER_DIR.
TOKENIZER_FILE = "word_bpe_49k.json"


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's repetition metrics and whether it passes the quality rules."""
    return measure_repetition(load_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampled word count when mixing sources by `SOURCE_WEIGHTS`."""
    return mix_rates(load_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one of four folds `held_out` from training."""
    docs = load_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = language.fit_language_model(docs.where(~held_out))
    texts = docs.select("doc_id", held_out.eqNullSafe(True).alias("held_out"), "text")
    return language.identify_languages(texts, model, keep=["doc_id", "held_out"])


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(load_corpus_table(spark, data_dir, "pages"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's matches at cosine similarity >= 0.9 and its near-duplicate group."""
    return near_duplicate_vectors(load_corpus_table(spark, data_dir, "embeddings"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    docs = load_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, bpe.Vocabulary.load(TOKENIZER_FILE)).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        load_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that repeat an earlier passage and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        load_corpus_table(spark, data_dir, "documents")
    )
    checksum = sha2(normalize_whitespace(coalesce("text", lit(""))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", checksum.alias("kept_sha256")
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC to the new directory `output` and read back each record's metadata.

    If `output` is omitted, the archive goes to a scratch directory that lasts until Spark exits.
    """
    archive_dir = output or new_scratch_dir(spark, "archive")
    archive.archive_pages(load_corpus_table(spark, data_dir, "pages"), archive_dir)
    return archive.read_pages(spark, archive_dir).select(
        "page_id",
        length("payload").cast("bigint").alias("payload_bytes"),
        warc.sha1_base32("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with one of three folds `held_out` from training.

    Documents with conflicting labels are also excluded from training.
    """
    docs = load_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    features = materialize(quality.text_statistics(docs))
    raw_labels = load_corpus_table(spark, data_dir, "labels").where(~held_out)
    labels = stage(aggregate(raw_labels, ["doc_id"], label="avg(CAST(quality AS int))"))
    training_df = lookup_join(features.where(~held_out), labels, ["doc_id"], "inner")
    model = quality.fit_quality_model(training_df)
    scoring_df = features.withColumn("held_out", held_out.eqNullSafe(True))
    return quality.score_quality(scoring_df, model, keep=["doc_id", "held_out"])


def _in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to `fold`. Null ids are neither held out nor trained on."""
    return crc32(col("doc_id").cast("string")) % of == fold
