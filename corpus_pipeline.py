"""Build a training mix from raw documents: `python corpus_pipeline.py tables/ out/`.

Each stage takes (spark, docs, table directory) and processes the full output of the previous stage. Every stage except
the last preserves the document schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsim.llm import decontamination, language, mixing, near_duplicates, pii
from itemsim.llm.frames import quote_column_names, is_held_out
from itemsim.llm.pii_examples import generate_synthetic_examples
from itemsim.llm.queries import SOURCE_WEIGHTS
from itemsim.llm.tables import load, load_for_scanning
from itemsim.scratch import spill
from itemsim.session import build_session
from itemsim.sources.folders import publishing, write_parts


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the documents' labels and drop texts in no known language, including null and empty ones."""
    return language.filter_by_language(
        docs, language.fit_languages(docs.filter(~is_held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id in each cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in `sf_dir`."""
    return decontamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No documents are dropped."""
    masked = pii.mask_pii(docs, pii.fit_tagger(generate_synthetic_examples(docs)))
    return masked.withColumn("n_chars", F.length("text").cast("bigint")).select(
        quote_column_names(docs)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the sharded training mix, sampling each document zero or more times according to its source weight."""
    return mixing.build_mixed_texts(
        docs,
        mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)),
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, writing each result as Parquet under `spark.checkpoint.dir`."""
    docs = load_for_scanning(spark, sf_dir)
    for _, stage in STAGES:
        docs = spill(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder, which gets the table `mix`")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with publishing(spark, args.output) as staging:
        write_parts(staging, mix=run(spark, args.tables))


if __name__ == "__main__":
    main()
