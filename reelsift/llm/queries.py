"""Queries that run each operator on its full table in a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.llm.bpe import encode_texts
from reelsift.llm.chat import render_perspectives
from reelsift.llm.embedding_dedup import find_similar_embeddings
from reelsift.llm.exact_dedup import find_exact_duplicates, without_white_space
from reelsift.llm.html_extraction import extract_main_text
from reelsift.llm.inputs import is_held_out, read_corpus_table, read_trusted_doc_ids
from reelsift.llm.line_dedup import drop_repeated_lines
from reelsift.llm.near_dedup import find_near_duplicates
from reelsift.llm.packing import pack_documents
from reelsift.llm.quality import fit_quality_model, score_quality
from reelsift.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from reelsift.llm.vocabulary import (
    read_tiktoken_ranks,
    read_tokenizer,
    resolve_tokenizer_path,
)
from reelsift.operators.partitioning import repartition_small_scan

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
SEPARATOR_ID = 1


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads and other boilerplate."""
    pages = repartition_small_scan(read_corpus_table(spark, data_dir, "pages"))
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line spans that occur earlier in the corpus."""
    return drop_repeated_lines(read_corpus_table(spark, data_dir, "documents"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.95 and the representative to keep."""
    return find_similar_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL, by rule or by similarity to URLs that match a rule."""
    verdicts = filter_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its cluster representative, at 85% five-word shingle similarity."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), threshold_percent=85
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 20% holdout's labels."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, read_trusted_doc_ids(spark, data_dir))
    scored = score_quality(repartition_small_scan(docs), model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant as the assistant, with its training spans."""
    return render_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the longest of its exact duplicates, ignoring whitespace."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_exact_duplicates(docs, without_white_space, prefer_longest=True)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    vocabulary = read_tokenizer(resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    pieces = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), vocabulary, SEPARATOR_ID
    )
    checksum = F.crc32("token_bytes").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    vocabulary = read_tiktoken_ranks(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    docs = repartition_small_scan(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return encode_texts(docs, vocabulary, round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(_join_token_ids("token_ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _join_token_ids(ids: str) -> Column:
    return F.array_join(F.col(ids).cast("array<string>"), " ")
