"""Queries that apply the corpus operators to whole tables, given a session and a data directory.

Large output values, such as token ids, are reported as digests.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lower, lpad, sha2, size

from spendtrace.functions.frames import block_filter_pushdown
from spendtrace.llm import bpe, packing, personal_data, secret_scan
from spendtrace.llm.columns import in_fold
from spendtrace.llm.exact_dedup import find_exact_duplicates
from spendtrace.llm.language import fit_language_model, predict_language
from spendtrace.llm.neighbours import find_nearest_neighbours
from spendtrace.llm.quality import score_quality
from spendtrace.llm.simhash import find_near_duplicates
from spendtrace.llm.spans import count_spans_by_kind, format_spans
from spendtrace.llm.tables import read_table, get_tokenizer_path
from spendtrace.llm.vector_index import build_index

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"
QUALITY_THRESHOLD = 0.3
NUM_NEIGHBOURS = 20
QUERY_SPACING = 20


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in packed 2,048-token training sequences."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.tokenize_and_split(
        docs, get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    hashed_pieces = pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) ids_crc32", "doc_tokens"
    )
    return packing.pack_pieces(hashed_pieces, packing.estimate_group_count(docs))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and which document in it is retained."""
    duplicate_groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return duplicate_groups.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.from_file(
        get_tokenizer_path(BYTE_PAIR_RANKS, tokenizer_dir)
    )
    return bpe.encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    duplicate_groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return duplicate_groups.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the credentials detected in each document."""
    docs = read_table(spark, data_dir, "documents")
    return _summarize_findings(
        docs, secret_scan.find_secret_spans("text"), secret_scan.BASE_KINDS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", in_fold("doc_id", folds=4, fold=2))
    model = fit_language_model(docs.filter("NOT held_out"))
    return docs.withColumn("found", predict_language("text", model)).selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "found.ambiguous",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the documents' labels from training."""
    held_out = in_fold("doc_id", folds=5, fold=0)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, labels.selectExpr("doc_id", "quality AS label"))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII detected in each document."""
    docs = read_table(spark, data_dir, "documents")
    return _summarize_findings(
        docs, personal_data.find_pii_spans("text"), personal_data.BASE_KINDS
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_SPACING == 0)
    return find_nearest_neighbours(build_index(vectors), queries, NUM_NEIGHBOURS)


def _summarize_findings(
    docs: DataFrame, spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    base_spans = F.filter("spans", lambda span: span["kind"].isin(*base_kinds))
    return block_filter_pushdown(docs.select("doc_id", spans.alias("spans"))).select(
        "doc_id",
        *(count_spans_by_kind("spans", kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
