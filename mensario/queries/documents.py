"""Queries over saved manifests and build indexes."""

from pyspark.sql import DataFrame, SparkSession

from mensario.audits.documents import (
    parse_build_indexes,
    validate_saved_manifests,
    diff_manifest_versions,
)
from mensario.conventions import EXIT_OK, EXIT_USAGE
from mensario.functions.keys import parse_entry_key
from mensario.jobs.findings import report_findings
from mensario.operators.execution import repartition_if_few_files
from mensario.schemas import ENTRY_FIELDS, MONTH
from mensario.sources.state import normalize_entries, explode_entries
from mensario.sources.tables import Tables
from mensario.storage.scratch import stage


def manifest_load_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each saved manifest and report the exit code of a run that loads it."""
    return validate_saved_manifests(_read_documents(spark, folder)).selectExpr(
        "document_id",
        "store_name",
        "verdict",
        "entry_count",
        f"if(verdict = 'ok', {EXIT_OK}, {EXIT_USAGE}) AS exit_code",
    )


def manifest_decode_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entries of all valid manifests as typed rows, and report rejected documents."""
    validated = validate_saved_manifests(_read_documents(spark, folder)).select(
        "document_id", "verdict", "entries"
    )
    validated = stage(validated, "manifests")
    report_findings(
        validated.filter("verdict <> 'ok'").drop("entries"), "refused manifests"
    )
    entries = normalize_entries(explode_entries(validated, "document_id")).withColumns(
        parse_entry_key()
    )
    return entries.select("document_id", "entry_key", *MONTH, *ENTRY_FIELDS)


def manifest_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entries added, removed or changed in each valid manifest version."""
    return diff_manifest_versions(_read_documents(spark, folder))


def build_index_load_tolerant(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each saved build index on a best-effort basis, and warn about unusable ones."""
    indexes = stage(parse_build_indexes(_read_documents(spark, folder)), "indexes")
    report_findings(
        indexes.filter("NOT usable").select("document_id"), "unusable build indexes"
    )
    return indexes


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_few_files(Tables(spark, folder).read("state_documents"))
