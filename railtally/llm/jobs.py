"""Jobs that run each corpus operator with production settings on a table in a data directory."""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    crc32,
    greatest,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    to_json,
    xxhash64,
)

from railtally.llm import (
    bpe,
    embedding_dedup,
    infilling,
    language,
    mixing,
    neighbours,
    prefix_trie,
    quotations,
    simhash,
    token_files,
    tokenizing,
    toxicity,
    url_filter,
    web_archives,
)
from railtally.llm.batches import get_list_offsets
from railtally.llm.expressions import or_empty, prose_ratio, word_count
from railtally.llm.tables import held_out, read_table
from railtally.llm.url_filter import ALLOW, BLOCK, UrlRule
from railtally.sources.outputs import OutputFolder
from railtally.sources.scratch import materialize

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def _tokenizer_path(tokenizer_dir: str | None, name: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def load_ranks(tokenizer_dir: str | None = None) -> bpe.Ranks:
    """Load the multilingual BPE ranks from ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    return bpe.read_ranks(_tokenizer_path(tokenizer_dir, RANK_FILE))


def text_quality() -> Column:
    """Return a sampling weight from 0.05 to 1 that favours prose over symbols and numbers."""
    return greatest(F.pow(prose_ratio(or_empty("text")), 4), lit(0.05))


def fit_toxicity(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labels in ``data_dir``, excluding the held-out set."""
    return toxicity.fit(
        docs, read_table(docs.sparkSession, data_dir, "labels").where(~held_out())
    )


def fit_languages(docs: DataFrame) -> language.LanguageModel:
    """Train the language identification model, excluding held-out documents."""
    return language.fit(docs.where(~held_out()))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document; return token counts and digests of the ids and text."""

    @arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().to_numpy().astype("<u4")
        offsets = get_list_offsets(id_lists)
        spans = zip(offsets, offsets[1:])
        return pa.array(
            [hashlib.sha256(ids[start:end]).hexdigest() for start, end in spans]
        )

    ranks = load_ranks(tokenizer_dir)
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks
    )
    return bpe.decode(encoded, ranks).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        hash_token_ids("ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Rebalance words across sources with cyclic weights 1, 2, 3; return per-document counts."""
    docs = read_table(spark, data_dir, "documents")
    metrics = [word_count("text").alias("size"), text_quality().alias("quality")]
    doc_stats = materialize(docs.select("doc_id", "source", *metrics))
    weights = mixing.assign_cyclic_weights(doc_stats, SOURCE_WEIGHTS)
    mixed = mixing.mix_sources(
        doc_stats, weights, col("size"), col("quality"), seed=seed
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to ZIP-packaged WARC files, read them back and return record metadata."""
    pages = read_table(spark, data_dir, "pages")
    output = OutputFolder(spark, output_dir, "archive_round_trip", data_dir=data_dir)
    archives = web_archives.write_archives(pages, output.path)
    return web_archives.resolve_revisits(web_archives.read_archives(archives)).select(
        col("key").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("refers_to_key").cast("long").alias("refers_to"),
    )


def quotation_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each conversation's reply threads from quoted text, and strip the quotations."""
    # Turn numbers are not unique, so the message id includes a content hash.
    content_hash = F.hex(xxhash64(to_json(struct("role", "text"))))
    message_id = concat_ws(":", "conv_id", "turn", content_hash)
    turns = read_table(spark, data_dir, "conversations").withColumn(
        "message_id", message_id
    )
    return quotations.build_reply_threads(
        turns, topic="conv_id", sent="turn", author="role"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Search all embeddings for the nearest neighbours of those whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    matches = neighbours.find_nearest_neighbours(
        vectors, vectors.where(col("vec_id") % 100 == 0), k
    )
    return matches.orderBy("query_id", "rank")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL, by rule or by the junk rate of its path template."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.classify_urls(
        pages, URL_RULES, bad=url_filter.is_junk_page("html")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify_language(docs, fit_languages(docs))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Group embeddings into connected components by cosine similarity; keep each one's lowest id."""
    vectors = read_table(spark, data_dir, "embeddings")
    return embedding_dedup.find_near_duplicates(vectors, threshold=threshold)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by SimHash Hamming distance of at most 3."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score(docs, fit_toxicity(docs, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all documents to entropy-coded token files, read them back and summarize each one."""
    tokenizer_path = _tokenizer_path(tokenizer_dir, TOKENIZER_FILE)
    run_params = {"data_dir": data_dir, "tokenizer": tokenizer_path, "end_id": end_id}
    output = OutputFolder(spark, output_dir, "token_file_round_trip", **run_params)
    docs = tokenizing.tokenize(
        read_table(spark, data_dir, "documents"), tokenizer_path, end_id=end_id
    )
    token_files.write_tokens(
        docs, output.path, max(tokenizing.vocabulary_size(tokenizer_path), end_id + 1)
    )
    return token_files.read_tokens(spark, output.path, packed=True).select(
        col("key").alias("doc_id"),
        "start",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def infilling_round_trip(
    spark: SparkSession, data_dir: str, seed: int = 1
) -> DataFrame:
    """Apply and invert fill-in-the-middle on every document; return digests of both results."""
    docs = infilling.fill_in_middle(read_table(spark, data_dir, "documents"), seed=seed)
    return docs.select(
        *["doc_id", "n", "form", "prefix_chars", "middle_chars"],
        sha2("output", 256).alias("output_sha256"),
        sha2(infilling.invert_fill_in_middle(), 256).alias("restored_sha256"),
    )


def summarize_trie(trie: prefix_trie.PrefixTrie) -> DataFrame:
    """Return one row per node, with its statistics and a digest of the conversations ending there."""
    digests = prefix_trie.compute_ending_digests(trie.endings)
    return trie.nodes.join(digests, ["smallest", "depth"], "left").select(
        col("smallest").alias("conv_id"),
        "depth",
        col("parent").alias("parent_conv_id"),
        *["n_convs", "n_children", "n_leaves"],
        col("saved").alias("saved_tokens"),
        coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256"),
    )


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shared conversation prefixes and the tokens that deduplicating them would save."""
    return summarize_trie(
        prefix_trie.build_trie(read_table(spark, data_dir, "conversations"))
    )
