"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Its
output is written to Parquet before the next stage starts. Every stage except the last preserves
the input schema, including any extra columns, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from tierflow.llm.jaccard_join import drop_near_duplicates
from tierflow.llm.language_id import fit_language_model, with_language
from tierflow.llm.line_templates import drop_template_lines
from tierflow.llm.packing import pack
from tierflow.llm.quality import fit_quality_model, with_quality_score, with_statistics
from tierflow.llm.queries import GOOD_QUALITY_THRESHOLD, TOKENIZER
from tierflow.llm.tokenizing import JsonTokenizer, tokenizer_file
from tierflow.sources.recording import Recording
from tierflow.storage.scratch import IterationState

MIN_LANGUAGE_SHARE = 0.5


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``. No-op without labels."""
    model = fit_quality_model(
        with_statistics(docs), Recording(spark, sf_dir).table("labels")
    )
    if not model.examples:
        return docs
    scored_df = with_quality_score(with_statistics(_nest_columns(docs)), model)
    return scored_df.filter(col("score") >= GOOD_QUALITY_THRESHOLD).select("document.*")


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters, or where no language covers at least half of the words.

    The model is trained on the input's ``lang`` column. No-op if no document is labelled.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    labelled_df = with_language(_nest_columns(docs), model)
    return labelled_df.filter(col("language.score") >= MIN_LANGUAGE_SHARE).select(
        "document.*"
    )


def remove_template_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines, update ``n_chars``, and drop documents left blank as a result.

    Each template is retained in its first document. Otherwise an article with many near duplicates
    would be removed entirely before the deduplication stage could keep one copy.
    """
    metadata = struct("*").withField("text", lit("")).alias("others")
    cleaned_df = drop_template_lines(
        docs.select("doc_id", "text", metadata), keep_first=True
    )
    is_modified = col("lines_removed") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("others.n_chars"))
    document = (
        col("others").withField("n_chars", n_chars).withField("text", col("text"))
    )
    filtered_df = cleaned_df.filter(~is_modified | col("text").rlike(r"\S"))
    return filtered_df.select(document.alias("document")).select("document.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest ``doc_id`` in each group."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token IDs, sequence offset and training step."""
    packing = pack(docs, JsonTokenizer.load(tokenizer_file(TOKENIZER)), end_id=0)
    return packing.pieces().join(packing.schedule(), "sequence_id")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("language_id", keep_clear_languages),
    ("line_dedup", remove_template_lines),
    ("jaccard_join", keep_one_per_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = Recording(spark, sf_dir).table("documents")
    state = IterationState(spark)
    for _, stage in STAGES:
        docs = state.replace(stage(spark, docs, sf_dir))
    return docs


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions with operator output columns."""
    return docs.select("text", struct("*").alias("document"))
