"""Queries that run each corpus operator with its production settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.llm.bpe import round_trip_documents
from ticketloom.llm.decontamination import find_contamination
from ticketloom.llm.language_model import score_documents, train_language_model
from ticketloom.llm.lines import find_boilerplate
from ticketloom.llm.near_duplicates import find_near_duplicates
from ticketloom.llm.packing import split_into_pieces, pack_pieces
from ticketloom.llm.quality import LINE_RULES, assess_quality
from ticketloom.llm.substrings import remove_repeated_passages
from ticketloom.llm.texts import read_table, split_words
from ticketloom.llm.token_counts import count_tokens
from ticketloom.llm.toxicity import fit_severity_to_flags, score_toxicity

CONTEXT_TOKENS = 4096
WORD_TOKENIZER = "word_bpe_49k.json"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item with up to 20% of its terms edited, and list the matches."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id", "contaminated", F.size("matches").alias("n_matches"), "matches"
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by unrelated texts from at least four sources, and return them with the cleaned text."""
    boilerplate_df = find_boilerplate(read_table(spark, data_dir, "documents"))
    return boilerplate_df.select(
        "doc_id", F.size("removed_lines").alias("n_removed"), "removed_lines", "text"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it fails on word metrics, and the result after line filtering."""
    return assess_quality(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "(rejection in ('too_short', 'repetitive')) is true as base_failed",
        "rejection is null as kept",
        "rejection",
        *(f"n_{rule}_lines" for rule in LINE_RULES),
        "lost_chars",
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on 6/7 of the corpus, and with a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.expr("(crc32(binary(string(doc_id))) % 7 = 2) is true")
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("word_score").alias("base_score"),
        "score",
        "perplexity",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (0.75 similarity on five-word shingles) and whether it is kept."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and expected severity (0 to 3), using a model fitted to the labels."""
    docs = read_table(spark, data_dir, "documents")
    scores_df = score_toxicity(
        docs, fit_severity_to_flags(docs, read_table(spark, data_dir, "labels"))
    )
    return scores_df.selectExpr(
        "doc_id", "grade > 0 as toxic", "severity", "toxic_chance", "grade"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and SentencePiece tokens, and flag those that exceed the context window."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), "piece_bpe_32k.model"
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} as over_limit",
        "n_chunks",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words removed from each document as repeated 35-grams, with a digest of the remaining words."""
    digest = F.sha2(F.array_join(split_words(F.col("text")), " "), 256)
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256"), "removed"
    )


def summarize_packed_chunks(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 2048-token sequences and return each chunk's position and a checksum of its token ids."""
    chunks_df = split_into_pieces(docs, WORD_TOKENIZER)
    return pack_pieces(chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`summarize_packed_chunks` on all documents."""
    return summarize_packed_chunks(read_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    return round_trip_documents(
        read_table(spark, data_dir, "documents"), WORD_TOKENIZER
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) as ids_sha256",
        "sha2(text, 256) as decoded_sha256",
    )
