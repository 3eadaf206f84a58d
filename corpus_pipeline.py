"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory of input tables. Every stage except the last preserves its input
columns. Empty input produces empty output; handling of nulls, ties and duplicate rows depends on
the stage's underlying operator.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from mensario.llm.line_dedup import remove_repeated_lines
from mensario.llm.mixing import add_sequence_index
from mensario.llm.pieces import PieceModel, encode_documents
from mensario.llm.quality import filter_by_quality
from mensario.llm.queries import fit_quality_model, plan_ramped_mix, read_table
from mensario.llm.simhash import drop_near_duplicates
from mensario.session import get_session
from mensario.storage.scratch import stage, temporary_scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Null text is scored as an empty string.
    """
    return filter_by_quality(docs, fit_quality_model(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove text blocks seen in an earlier document, dropping documents that become empty."""
    deduped = remove_repeated_lines(docs, count_column=None, drop_emptied=True)
    if "n_chars" in deduped.columns:
        deduped = deduped.withColumn("n_chars", coalesce(length("text"), "n_chars"))
    return deduped


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact or near-duplicates.

    All documents with no words are treated as a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, in training order, excluding those with no words."""
    return plan_ramped_mix(docs).sequence(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with token ids, verified by round-trip decoding.

    Null text produces no tokens. ``sequence_no`` is the row's position in the previous stage's
    output.
    """
    return encode_documents(
        add_sequence_index(docs), PieceModel.load(), verify=True
    ).drop("text")


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    session = get_session()
    with temporary_scratch(session):
        run(session, arguments.tables).write.parquet(arguments.output)
