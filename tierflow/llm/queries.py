"""Queries that run each corpus operator with production settings on a full table in a folder."""

from pyspark.sql import DataFrame, SparkSession

from tierflow.llm.byte_bpe import ByteBpe, encode
from tierflow.llm.exact_dedup import find_exact_duplicates
from tierflow.llm.jaccard_join import find_similarity_groups
from tierflow.llm.language_id import fit_language_model, with_language
from tierflow.llm.line_templates import drop_template_lines
from tierflow.llm.neighbours import find_nearest_neighbours
from tierflow.llm.packing import pack
from tierflow.llm.quality import fit_quality_model, with_quality_score, with_statistics
from tierflow.llm.token_store import TokenStore, fetch_documents, write_token_store
from tierflow.llm.tokenizing import JsonTokenizer, tokenizer_file
from tierflow.sources.recording import Recording
from tierflow.storage.scratch import materialise, new_scratch_folder

TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
GOOD_QUALITY_THRESHOLD = 0.7


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the latest document with the same text, ignoring ASCII case."""
    return find_exact_duplicates(_read_documents(spark, folder))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded bytes."""
    vocabulary = ByteBpe.load(tokenizer_file(MULTILINGUAL_RANKS))
    return encode(
        _read_documents(spark, folder), vocabulary, decode_again=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each id divisible by 50."""
    vectors = Recording(spark, folder).table("embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 50 = 0"), k=5
    ).neighbours


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store, and read each one back through its index."""
    store_uri = new_scratch_folder(spark, "tokens").uri
    tokenizer = JsonTokenizer.load(tokenizer_file(TOKENIZER))
    keys = write_token_store(
        _read_documents(spark, folder), store_uri, tokenizer, end_id=2
    )
    fetched_df = fetch_documents(TokenStore.open(store_uri), keys)
    return fetched_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into sequences of 256, 512 or 1,024 tokens and return each piece's location."""
    packing = pack(
        _read_documents(spark, folder), JsonTokenizer.load(tokenizer_file(TOKENIZER)), 0
    )
    columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    pieces = packing.pieces().selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32")
    return pieces.join(packing.schedule(), "sequence_id").select(
        *columns, "tier", "step", "device"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    documents = _read_documents(spark, folder)
    holdout_sql = _holdout_filter(folds=5, fold=0)
    model = fit_language_model(documents.filter(f"NOT {holdout_sql}"))
    return with_language(documents.select("doc_id", "text"), model).selectExpr(
        "doc_id",
        f"{holdout_sql} AS held_out",
        "language.lang AS lang_pred",
        "language.score",
        "language.spans",
    )


def without_template_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines whose template recurs across documents."""
    return drop_template_lines(_read_documents(spark, folder).select("doc_id", "text"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is good, holding out 25% from training."""
    stats_df = materialise(
        with_statistics(_read_documents(spark, folder)).select("doc_id", "statistics")
    )
    holdout_sql = _holdout_filter(folds=4, fold=2)
    model = fit_quality_model(
        stats_df, Recording(spark, folder).table("labels").filter(f"NOT {holdout_sql}")
    )
    return with_quality_score(stats_df, model).selectExpr(
        "doc_id",
        f"{holdout_sql} AS held_out",
        "score",
        f"int(score >= {GOOD_QUALITY_THRESHOLD}D) AS predicted",
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.75 on five-word shingles."""
    return find_similarity_groups(_read_documents(spark, folder))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return Recording(spark, folder).table("documents")


def _holdout_filter(folds: int, fold: int) -> str:
    """Build the holdout SQL predicate. It is null for null ids, excluding them from both splits."""
    return f"(crc32(binary(string(doc_id))) % {folds} = {fold})"
