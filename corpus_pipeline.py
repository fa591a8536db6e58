"""Prepare training tokens from raw documents: filter by quality and language, deduplicate, mix and tokenise.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last preserve
the input columns. The first stage drops null and empty texts and the third drops duplicate rows; a null source
is treated like any other source. Long texts are not truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.byte_pairs import BytePairTokenizer
from tillhouse.llm.columns import pack_row, text_or_empty, with_struct_fields
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.language_id import identify_languages, train_language_identifier
from tillhouse.llm.queries import read_table, build_default_mix, with_quality_scores
from tillhouse.sources.scratch import materialize

# Texts scoring below this threshold have no dominant language.
MIN_LANGUAGE_SCORE = 0.4


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as more likely high quality than low, based on their text and source."""
    packed_df = pack_row(
        docs, **{name: F.col(name) for name in ("doc_id", "text", "source", "lang")}
    )
    return (
        with_quality_scores(packed_df, read_table(spark, "labels", sf_dir))
        .filter("kept")
        .select("row.*")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose dominant language was learned from ``lang``. Skip filtering if there are no labels."""
    identifier = train_language_identifier(docs)
    if not identifier.languages:
        return docs
    predictions_df = identify_languages(pack_row(docs, text=F.col("text")), identifier)
    return predictions_df.filter(F.col("lang_score") >= MIN_LANGUAGE_SCORE).select(
        "row.*"
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 0.8 on five-word shingles), keeping the smallest ID per group."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (at most 3x) each source to match its target share of the word count."""
    return build_default_mix(docs).documents


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and round-trip flag. Null text produces no tokens."""
    encoded_df = with_struct_fields(
        docs.select("doc_id", "lang", "source", "text"),
        BytePairTokenizer(spark).round_trip("text"),
    )
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        F.col("ids").alias("token_ids"),
        F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == text_or_empty("text").cast("binary")).alias("round_trip"),
    )


FILTER_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("source_mix", mix_to_weights),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, "documents", sf_dir)
    for _, stage in FILTER_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
