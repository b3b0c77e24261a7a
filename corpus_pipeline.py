"""Turn raw documents into training tokens: filter, deduplicate, mix and tokenize."""

from pyspark.sql import DataFrame, SparkSession

from railtally.llm import stages
from railtally.llm.tables import read_table
from railtally.sources.outputs import OutputFolder
from railtally.sources.scratch import temporary_steps

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("language_id", stages.drop_unknown_languages),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("source_mixing", stages.mix_sources),
    ("byte_bpe", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir`` and return the final output.

    Each stage writes a Parquet table that the next stage reads. Rerunning with the same
    ``output_dir`` resumes an interrupted pipeline after its last completed stage.
    """
    output = OutputFolder(spark, output_dir, "corpus_pipeline", data_dir=sf_dir)
    docs_df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_steps(spark):
            docs_df = output.table(name, lambda: stage(spark, docs_df, sf_dir))
    return docs_df
