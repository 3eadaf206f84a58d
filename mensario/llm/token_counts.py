"""Incrementally maintained token totals by source, language and tokenizer version."""

import hashlib
import json
import uuid

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    octet_length,
    struct,
    when,
)

from mensario.errors import CommitRejected
from mensario.llm.texts import map_slices, whole_text
from mensario.llm.words import ENCODING_SLICE_BYTES
from mensario.operators.execution import create_empty_df
from mensario.storage.files import list_children, escape_glob, read_blocks, write_blocks
from mensario.storage.scratch import qualify_location, save_table, stage

GROUP_COLUMNS = ("tokenizer_version", "source", "lang")
_COUNT_COLUMN_TYPES = {
    "doc_id": "long",
    "tokenizer_version": "string",
    "source": "string",
    "lang": "string",
    "n_tokens": "long",
    "n_bytes": "long",
}
_MEASURES = ("documents", "tokens", "bytes")
_ENTRIES_SCHEMA = ", ".join(
    [*(f"{name} {dtype}" for name, dtype in _COUNT_COLUMN_TYPES.items()), "sign long"]
)
_TOTALS_SCHEMA = ", ".join(
    [f"{name} string" for name in GROUP_COLUMNS]
    + [f"{name} long" for name in _MEASURES]
)


def count_tokens(docs: DataFrame, tokenizer) -> DataFrame:
    """Return ``doc_id``, the ``GROUP_COLUMNS``, ``n_tokens`` and ``n_bytes`` for each row.

    ``tokenizer`` is a ``Tokenizer`` or a ``PieceModel``. Null and empty texts have counts of 0.
    """

    def count_batch_tokens(texts):
        return pc.list_value_length(tokenizer.encode(texts)).cast(pa.int64())

    return docs.select(
        "doc_id",
        lit(tokenizer.version).alias("tokenizer_version"),
        "source",
        "lang",
        map_slices(
            count_batch_tokens, "long", whole_text("text"), limit=ENCODING_SLICE_BYTES
        ).alias("n_tokens"),
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
    )


class TokenLedger:
    """Token totals stored in a folder and updated by batches of document upserts and deletes.

    Each batch produces signed entries: -1 retracts a document's previous counts and +1 adds its new
    counts. These deltas are applied to the previous totals, avoiding double counting and full
    recomputation. Entries and totals are written to a new path, then committed atomically by one
    small commit file, so a batch that fails earlier does not affect the totals. Entries are
    compacted into one table once they span ``max_parts`` tables. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, *, max_parts: int = 32):
        self.spark = spark
        self.folder = qualify_location(spark, folder)
        self._max_parts = max_parts

    def commit(
        self,
        batch_id: str | int,
        counts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch and return True, or return False if ``batch_id`` is already committed.

        Each ``doc_id`` in ``deletes`` is removed first, across all tokenizer versions; unknown ids
        are ignored. Then ``counts`` (see :func:`count_tokens`) is upserted by document and
        tokenizer version, replacing previous counts even if the source or language has changed.

        Null is a valid source, language or version, and null counts are treated as 0. Duplicate
        rows for a document and version resolve to the one with the most tokens. Rows with a null
        ``doc_id`` are all counted, but cannot be updated or deleted. Suitable for ``foreachBatch``
        when given the stream's batch id.
        """
        commits = self._commits()
        suffix = f"-{hashlib.sha256(str(batch_id).encode()).hexdigest()[:32]}.json"
        if any(name.endswith(suffix) for name in commits):
            return False

        state = self._state(commits)
        batch_dir = f"batches/{uuid.uuid4().hex}"
        changes = self._signed(
            self._read(state["entries"], _ENTRIES_SCHEMA), counts, deletes
        )
        entries = save_table(changes, f"{self.folder}/{batch_dir}/entries")
        deltas = entries.selectExpr(
            *GROUP_COLUMNS,
            "sign AS documents",
            "sign * n_tokens AS tokens",
            "sign * n_bytes AS bytes",
        )
        totals = (
            self._read(state["totals"], _TOTALS_SCHEMA)
            .unionByName(deltas)
            .groupBy(*GROUP_COLUMNS)
        )
        save_table(
            totals.agg(*_sum_measures()).filter("documents != 0"),
            f"{self.folder}/{batch_dir}/totals",
        )

        parts = [*state["entries"], f"{batch_dir}/entries"]
        if len(parts) >= self._max_parts:
            save_table(
                _compute_net_entries(self._read(parts, _ENTRIES_SCHEMA)),
                f"{self.folder}/{batch_dir}/netted",
            )
            parts = [f"{batch_dir}/netted"]
        if self._commits() != commits:
            raise CommitRejected(
                f"another writer changed {self.folder}; repeat batch {batch_id}"
            )
        commit_record = {
            "batch_id": str(batch_id),
            "entries": parts,
            "totals": [f"{batch_dir}/totals"],
        }
        commit_path = f"{self.folder}/_commits/{len(commits) + 1:010d}{suffix}"
        write_blocks(commit_path, [json.dumps(commit_record).encode()])
        return True

    def totals(self) -> DataFrame:
        """Return ``documents``, ``tokens`` and ``bytes`` per version, source and language in use."""
        return self._read(self._state(self._commits())["totals"], _TOTALS_SCHEMA)

    def rollup(self) -> DataFrame:
        """Return totals and subtotals per version; ``level`` identifies each row's grouping set."""
        version, source, lang = GROUP_COLUMNS
        grouping_sets = [
            [version, source, lang],
            [version, source],
            [version, lang],
            [version],
        ]
        level = expr(
            "array('source_and_lang', 'source', 'lang', 'all')[int(grouping_id())]"
        )
        return (
            self.totals()
            .groupingSets(grouping_sets, *GROUP_COLUMNS)
            .agg(level.alias("level"), *_sum_measures())
        )

    def _signed(
        self, entries, counts: DataFrame | None, deletes: DataFrame | None
    ) -> DataFrame:
        empty_df = create_empty_df(self.spark, _ENTRIES_SCHEMA)
        upserts = empty_df if counts is None else _deduplicate_counts(counts)
        deleted_ids = (empty_df if deletes is None else deletes).selectExpr(
            "bigint(doc_id) AS doc_id"
        )
        changed_docs = upserts.selectExpr(
            "doc_id", "array(tokenizer_version) AS revised"
        )
        changed_docs = changed_docs.unionByName(
            deleted_ids, allowMissingColumns=True
        ).filter("doc_id IS NOT NULL")
        changed_docs = changed_docs.groupBy("doc_id").agg(
            expr("bool_or(revised IS NULL) AS deleted"),
            collect_set("revised").alias("revised"),
        )
        stale_entries = entries.join(changed_docs, "doc_id").filter(
            "deleted OR array_contains(revised, array(tokenizer_version))"
        )
        return upserts.unionByName(
            _compute_net_entries(stale_entries).withColumn("sign", -col("sign"))
        )

    def _commits(self) -> list[str]:
        return [
            name
            for name, _ in list_children(f"{self.folder}/_commits")
            if name.endswith(".json")
        ]

    def _state(self, commits: list[str]) -> dict:
        if not commits:
            return {"entries": [], "totals": []}
        return json.loads(
            b"".join(read_blocks(f"{self.folder}/_commits/{commits[-1]}"))
        )

    def _read(self, tables: list[str], schema: str) -> DataFrame:
        if not tables:
            return create_empty_df(self.spark, schema)
        paths = [escape_glob(f"{self.folder}/{table}") for table in tables]
        return self.spark.read.schema(schema).parquet(*paths)


def _deduplicate_counts(counts: DataFrame) -> DataFrame:
    typed_counts = counts.select(
        [
            col(name).cast(dtype).alias(name)
            for name, dtype in _COUNT_COLUMN_TYPES.items()
        ]
    )
    typed_counts = typed_counts.fillna(0, ["n_tokens", "n_bytes"])
    content = struct("n_tokens", "n_bytes", "source", "lang")
    null_id_key = when(col("doc_id").isNull(), content).alias("anonymous")
    deduplicated = typed_counts.groupBy("doc_id", "tokenizer_version", null_id_key).agg(
        F.max(content).alias("content"), expr("if(doc_id IS NULL, count(*), 1) AS sign")
    )
    return stage(
        deduplicated.select("doc_id", "tokenizer_version", "content.*", "sign"),
        "counts",
    )


def _compute_net_entries(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy(*_COUNT_COLUMN_TYPES)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )


def _sum_measures() -> list:
    return [F.sum(name).alias(name) for name in _MEASURES]
