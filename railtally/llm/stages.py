"""Pipeline stages that turn raw documents into training tokens.

Each stage takes the session, the previous stage's output, and the data directory. All stages except
:func:`tokenize` preserve the input columns. Empty input returns empty output. Every stage processes
full texts without truncation and accepts extra columns of any name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size, struct

from railtally.llm import bpe, jobs, language, mixing, simhash, toxicity
from railtally.llm.batches import set_default_arrow_batch_size
from railtally.llm.expressions import word_count


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with toxicity of 0.7 or more. Keeps null or empty texts and duplicate rows."""
    set_default_arrow_batch_size(spark)
    return toxicity.drop_toxic(docs, jobs.fit_toxicity(docs, data_dir))


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or do not confidently match a trained language.

    Ties resolve to the language that sorts first. Duplicate rows are all kept or all dropped.
    """
    set_default_arrow_batch_size(spark)
    return language.filter_by_language(docs, jobs.fit_languages(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of SimHash near-duplicates.

    Null and wordless texts form one group, null ids sort last, and identical rows are deduplicated.
    """
    set_default_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times so that every source, including null, meets its weight.

    Null and wordless texts are dropped. Ties resolve to the smaller id, and duplicate rows are
    sampled together.
    """
    packed_docs = docs.select("doc_id", "source", "text", struct("*").alias("row"))
    weights = mixing.assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS)
    mixed = mixing.mix_sources(
        packed_docs, weights, word_count("text"), jobs.text_quality()
    )
    return mixing.repeat_rows(mixed).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's token ``ids`` and token count, with its document id, language and source.

    Duplicate rows are preserved. Null or empty text produces no tokens.
    """
    set_default_arrow_batch_size(spark)
    encoded = bpe.encode(
        docs.select("doc_id", "lang", "source", "text"), jobs.load_ranks()
    )
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", n_tokens, "ids")
