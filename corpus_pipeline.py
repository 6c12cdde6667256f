"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last preserves its input columns. See the operators in `spendtrace.llm` for how duplicate
rows, nulls and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, when

from spendtrace.llm.columns import unique_column_name
from spendtrace.llm.exact_dedup import drop_exact_duplicates
from spendtrace.llm.language import drop_unidentified, fit_language_model
from spendtrace.llm.packing import pack_documents
from spendtrace.llm.queries import PACKING_TOKENIZER
from spendtrace.llm.secret_scan import redact_secrets
from spendtrace.llm.simhash import drop_near_duplicates
from spendtrace.llm.tables import read_table, get_tokenizer_path
from spendtrace.storage.scratch import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on `lang` and drop documents with no letters or no identifiable language."""
    return drop_unidentified(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest id in each connected component."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a placeholder and update `n_chars` where the text length changes."""
    original_length_col = unique_column_name(docs, "length_before")
    redacted = redact_secrets(docs.withColumn(original_length_col, length("text")))
    new_length = when(length("text") != col(original_length_col), length("text"))
    return redacted.withColumn("n_chars", coalesce(new_length, "n_chars")).drop(
        original_length_col
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents. Return each chunk's position, token ids and their checksum."""
    packed = pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER))
    return packed.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


PIPELINE_STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
