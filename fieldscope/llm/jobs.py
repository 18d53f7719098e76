"""Ready-made text jobs over a folder of tables, one summary row per document.

Each job applies its operator with production settings to every row and whole
text of ``documents`` and reduces the result to identifiers, counts and
digests that are cheap to store and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscope.llm import decontamination, jaccard_join, kneser_ney, language_id, license_scan, line_dedup, packing, personal_data, quality_classifier, quality_rules, token_counts
from fieldscope.llm.tokens import tokenizer_file
from fieldscope.session import stage_table
from fieldscope.sources.tables import read_table


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines per document, how many repeat elsewhere, and a digest of what stays."""
    cut = line_dedup.drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the current policy per document."""
    ledger = quality_rules.evaluate_rules(read_table(spark, root, "documents").select("doc_id", "text"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("v1").alias("kept"),
                         "failures")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest ``doc_id``."""
    return jaccard_join.near_duplicate_groups(read_table(spark, root, "documents"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = decontamination.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontamination.is_contaminated().alias("contaminated"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def fold_of(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``; a missing id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from three of four folds of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = fold_of(F.col("doc_id"), 4) == 2
    found = language_id.identify_languages(docs, *language_id.learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counts = token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_file())
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def license_statements(spark: SparkSession, root: str) -> DataFrame:
    """The licence statements that every document contains."""
    found = license_scan.find_licenses(read_table(spark, root, "documents"))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), F.array_join("licenses", ",").alias("licenses"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is under a word model learned from nine of ten folds."""
    docs = read_table(spark, root, "documents")
    held_out = fold_of(F.col("doc_id"), 10) == 0
    model = kneser_ney.learn(docs.where(~held_out))
    return kneser_ney.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model["tokens"]).cast("long").alias("train_tokens"),
        "base_score", "score")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, root, "documents")
    found = personal_data.find_personal_data(docs, *personal_data.learn_field(docs))
    exact = F.filter("spans", lambda s: s["exact"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform(exact, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(exact), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is a good one, learned from two of three folds of the labelled documents."""
    stats = stage_table(quality_classifier.document_statistics(read_table(spark, root, "documents")), "statistics")
    held_out = fold_of(F.col("doc_id"), 3) == 1
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality_classifier.score_quality(stats, quality_classifier.learn_quality(stats.where(~held_out), labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
