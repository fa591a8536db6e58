"""Queries that run the corpus operators with default settings on the tables in a data directory.

The directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``labels.parquet``
(doc_id, quality) for a subset of the documents, and ``pages.parquet`` (page_id, url, html).
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.byte_pairs import BytePairTokenizer
from tillhouse.llm.columns import with_struct_fields
from tillhouse.llm.html_extraction import extract_main_text, train_extractor
from tillhouse.llm.jaccard_join import group_near_duplicates
from tillhouse.llm.language_id import identify_languages, train_language_identifier
from tillhouse.llm.language_model import train_and_score
from tillhouse.llm.line_quality import apply_quality_rules, train_line_model
from tillhouse.llm.mixing import MixPlan, list_sources, mix_sources
from tillhouse.llm.page_labels import build_training_pages
from tillhouse.llm.site_quality import score_quality, train_text_classifier
from tillhouse.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from tillhouse.sources.literals import literal_dataframe

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
# Weights are assigned round-robin to the sorted sources.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add quality scores. Documents have no URL, so ``source`` is used as the host and ``lang`` as the path."""
    return score_quality(
        documents, train_text_classifier(documents, labels), host="source", path="lang"
    )


def build_default_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix with the input's total word count, using ``SOURCE_WEIGHTS`` and at most three passes per source."""
    return mix_sources(
        documents, dict(zip(list_sources(documents), cycle(SOURCE_WEIGHTS)))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, based on its text and site, and whether it is kept."""
    scored = with_quality_scores(
        read_table(spark, "documents", data_dir), read_table(spark, "labels", data_dir)
    )
    return scored.select(
        "doc_id", "text_score", "host_prior", "path_prior", "quality_score", "kept"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, applied rule from ``URL_RULES`` and verdict. Unmatched pages are allowed."""
    verdicts = apply_url_rules(
        read_table(spark, "pages", data_dir),
        literal_dataframe(spark, URL_RULES, RULE_SCHEMA),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and trigram models, holding out one of seven folds."""
    documents = read_table(spark, "documents", data_dir)
    is_held_out = _in_fold(2, of=7)
    model, scores = train_and_score(documents, training=~is_held_out)
    train_tokens = F.lit(model.smoothing.tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with SHA-256 digests of its token ids and decoded bytes."""
    encoded = with_struct_fields(
        read_table(spark, "documents", data_dir),
        BytePairTokenizer(spark).round_trip("text"),
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, "pages", data_dir)
    extracted = extract_main_text(pages, train_extractor(build_training_pages(pages)))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix samples from each document, with its source's size and target."""
    usage = build_default_mix(read_table(spark, "documents", data_dir)).usage
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, whether it is kept, and its content fraction."""
    documents = read_table(spark, "documents", data_dir)
    verdicts = apply_quality_rules(
        documents, train_line_model(documents, read_table(spark, "labels", data_dir))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return verdicts.select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.9 on three-word shingles."""
    groups = group_near_duplicates(
        read_table(spark, "documents", data_dir), width=3, threshold=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone, holding out one of three folds from training."""
    documents = read_table(spark, "documents", data_dir)
    is_held_out = _in_fold(1, of=3)
    predictions = identify_languages(
        documents, train_language_identifier(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
