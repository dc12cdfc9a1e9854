"""Pipeline that turns raw documents into packed training sequences using the ``needmap.llm`` operators.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except the last
preserves its input columns, regardless of their names, and keeps ``n_chars`` up to date. Empty input yields no rows.

    spark-submit corpus_pipeline.py tables/ packed/
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from needmap.llm import jobs, quality, secrets, simhash, templates
from needmap.llm.execution import unique_column_name
from needmap.session import build_session, materialize_steps
from needmap.sources.tables import read_with_stored_schema


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null text or no words.

    Without training labels, all other rows are kept. Very long texts are scored in chunks of bounded size.
    """
    return quality.filter_by_quality_score(
        docs,
        quality.fit_quality_model(
            docs, jobs.read_training_quality_labels(spark, sf_dir)
        ),
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated template lines from all but their first document, and drop documents that are mostly boilerplate.

    Such documents are near-duplicates of a frequently copied text, and the next stage could not match their remaining
    fragments. Texts with no lines removed, including nulls, are unchanged. Very long texts are held as arrays of lines.
    """
    dropped_col = unique_column_name(docs, "_dropped")
    return _update_char_count(
        templates.drop_template_lines(docs, min_share=0.5, name=dropped_col).drop(
            dropped_col
        )
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each SimHash group.

    Duplicate rows form one group, as do all blank texts. Very long texts are hashed without chunking, which takes about
    twelve times their size in memory.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker. No rows are dropped, and null texts remain null.

    Very long texts are copied only a few times, regardless of how many secrets they contain.
    """
    return _update_char_count(secrets.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its ids and its position in a sequence.

    A null text becomes a single end token. Very long texts are encoded whole, and only their chunks are shuffled.
    """
    return jobs.tokenize_and_pack(docs)


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet in the shared directory and kept until the next one is written.
    """
    stages = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    return materialize_steps(
        read_with_stored_schema(spark, sf_dir, "documents"), stages
    )


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.out)
