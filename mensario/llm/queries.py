"""Predefined jobs that each take ``(spark, data_dir)`` and return a DataFrame.

The directory holds the ``documents``, ``labels`` and ``embeddings`` tables as ``<name>.parquet``
and is never modified. Jobs write only under ``spark.checkpoint.dir``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, crc32, lower, lpad

from mensario.llm.boosting import BoostedTrees
from mensario.llm.line_dedup import remove_repeated_lines
from mensario.llm.mixing import MixPlan, measure_documents, plan_mix
from mensario.llm.pieces import PieceModel, encode_documents
from mensario.llm.quality import quality_score, train_quality_model
from mensario.llm.search import top_inner_products
from mensario.llm.simhash import group_near_duplicates
from mensario.llm.token_files import read_token_files, write_token_files
from mensario.llm.tokenizer import Tokenizer
from mensario.operators.ordering import with_running_totals
from mensario.storage.files import escape_glob
from mensario.storage.scratch import new_scratch_folder

# DuckDB SQL equivalent of nearest_vectors.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 50 = 0 AND q.vec_id != v.vec_id
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(
        escape_glob(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    )


def held_out() -> Column:
    """Return a predicate selecting the third of documents held out for classifier evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def fit_quality_model(spark: SparkSession, data_dir: str) -> BoostedTrees:
    """Train the quality classifier on the labels in ``data_dir``, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return train_quality_model(read_table(spark, data_dir, "documents"), train_labels)


def plan_ramped_mix(docs: DataFrame) -> MixPlan:
    """Plan a corpus-sized mix with mean source weights 1, 2, 3, 1, 2, 3, ... in name order.

    All sources start at the same weight and ramp linearly so that they average to these values.
    """
    doc_sizes = measure_documents(docs)
    sources = doc_sizes.select("source").distinct()
    ranked_sources = with_running_totals(
        sources, {"place": "1"}, [asc_nulls_last("source")]
    )
    schedule = ranked_sources.selectExpr(
        "source", "stack(2, 0, 2L, 1, (place - 1) % 3 * 2) AS (progress, weight)"
    )
    return plan_mix(doc_sizes, schedule, max_epochs=3)


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back, and return each document's offset and checksum."""
    out_dir = new_scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), out_dir, Tokenizer.load(), end_id=0
    )
    return read_token_files(spark, out_dir, packed=True).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, PieceModel.load(), verify=True).drop("text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other embeddings by fixed-point inner product for every 50th ``vec_id``."""
    # Map non-finite values to null, since Spark's floor would convert them to integers.
    scaled = "transform(embedding, x -> if(abs(x) < double('inf'), floor(256 * double(x)), NULL))"
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"{scaled} AS embedding"
    )
    return top_inner_products(
        vectors, vectors.filter("vec_id % 50 = 0"), 5, exclude_self=True
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    score = quality_score("text", fit_quality_model(spark, data_dir))
    scored_docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's words used and sequence position under :func:`plan_ramped_mix`."""
    return plan_ramped_mix(read_table(spark, data_dir, "documents")).usage()


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the line blocks that already occur in an earlier document."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
