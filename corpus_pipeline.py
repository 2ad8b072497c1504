"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, mix and encode.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last preserve the input schema, including extra columns. Every column is
nullable, and empty input produces empty output. See the operator docstrings for each edge case.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from trefoil.llm import bpe
from trefoil.llm.jobs import SOURCE_WEIGHTS, TOKENIZER_FILE, load_corpus_table
from trefoil.llm.mixing import mix_sources
from trefoil.llm.repetition import drop_repetitive_documents
from trefoil.llm.rows import named, pack_columns, unpack_columns
from trefoil.llm.simhash import drop_near_duplicates
from trefoil.llm.substrings import remove_repeated_passages
from trefoil.runtime.folders import new_scratch_dir
from trefoil.runtime.staging import temporary_tables
from trefoil.sources.tables import save_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short or too repetitive."""
    return drop_repetitive_documents(docs)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages, recompute `n_chars` and drop documents that lose every word."""
    packed_df = docs.select(pack_columns(docs.columns), "doc_id", "text", "n_chars")
    deduped_df = remove_repeated_passages(packed_df, keep=["_kept", "n_chars"])
    filtered_df = deduped_df.where("n_removed = 0 OR n_removed < n_words")
    updated_df = filtered_df.withColumn(
        "n_chars", expr("IF(n_removed = 0, n_chars, length(text))")
    )
    return unpack_columns(updated_df, docs.columns, "text", "n_chars").select(
        *map(named, docs.columns)
    )


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row, including upsampled copies, as `(doc_id, lang, source, ids, n_tokens)`."""
    return bpe.encode(
        docs, bpe.Vocabulary.load(TOKENIZER_FILE), keep=["doc_id", "lang", "source"]
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_dedup", simhash_dedup),
    ("substring_dedup", substring_dedup),
    ("source_mix", source_mix),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply `STAGES` to the `documents` table in `sf_dir` and return the final stage's output.

    Each stage writes a new Parquet table at `<output>/<stage>`, which the next stage reads.
    Without `output`, the tables are stored in the shared checkpoint directory until Spark exits.
    """
    output_dir = output or new_scratch_dir(spark, "corpus")
    docs = load_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        with temporary_tables():
            docs = save_table(
                stage_fn(spark, docs, sf_dir), f"{output_dir}/{stage_name}"
            )
    return docs
