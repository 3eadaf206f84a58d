"""Mirror monthly datasets as Parquet. Without a command, the options are those of publish.

The exit code is 0 for success, 1 if a month failed or a requested period was never reached, and
2 if nothing was done because the options are impossible or the manifest can't be trusted.
"""

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from mensario.conventions import COMMIT_FILES, EXIT_FAILURES, EXIT_OK, EXIT_USAGE
from mensario.errors import UntrustedState, UsageError
from mensario.jobs.findings import log_findings
from mensario.jobs.mirror import Mirror
from mensario.jobs.prune import releasable_builds
from mensario.jobs.publish import run
from mensario.jobs.report import save_report
from mensario.jobs.snapshot import save_snapshot
from mensario.jobs.upload import upload
from mensario.operators.execution import clone_session
from mensario.plans.options import RunOptions, parse_period
from mensario.queries import all_queries
from mensario.schemas import TABLES
from mensario.session import get_session
from mensario.settings import REPORT_FOLDER
from mensario.sources.downloads import WEB_SCHEMES
from mensario.sources.portal import fetch_packages, read_packages, rebuild_catalog
from mensario.sources.tables import Tables
from mensario.storage.build_cache import BuildCache
from mensario.storage.files import exists
from mensario.storage.hosts import HostedRepository, HubHost
from mensario.storage.repository import Repository
from mensario.storage.scratch import (
    new_scratch_folder,
    qualify_location,
    save_table,
    temporary_scratch,
)

log = logging.getLogger(__name__)

_COMMANDS = ("publish", "catalog", "upload", "unused", "snapshot", "query")
_PREVIEW_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv and argv[0] not in (*_COMMANDS, "-h", "--help"):
        argv.insert(0, "publish")
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("mensario").setLevel(logging.INFO)
    spark = clone_session(get_session(), {REPORT_FOLDER: arguments.report_dir})
    try:
        if arguments.output and exists(qualify_location(spark, arguments.output)):
            raise UsageError("output_exists", f"{arguments.output} is there already")
        with temporary_scratch(spark):
            return arguments.command(spark, arguments)
    except (UsageError, UntrustedState) as error:
        log.error("%s; nothing was done", error)
        return EXIT_USAGE


def _run_publish(spark: SparkSession, arguments: argparse.Namespace) -> int:
    kwargs = {
        f.name: getattr(arguments, f.name)
        for f in fields(RunOptions)
        if f.name in arguments
    }
    options = RunOptions(**kwargs)
    if arguments.exclude:
        key_parts = (key.partition("/") for key in arguments.exclude)
        excluded_months = [
            (family, parse_period(period)) for family, _, period in key_parts
        ]
        exclusions = spark.createDataFrame(
            excluded_months, "family_key string, period string"
        )
        options = replace(options, exclusions=exclusions)
    mirror = _open_mirror(
        spark,
        arguments,
        download_schemes=arguments.download_schemes,
        trust_registry=arguments.trust_registry,
    )
    result = run(mirror, options)

    months, summary = save_report(
        result, arguments.output or new_scratch_folder(spark, "report")
    )
    outcomes = months.select(
        "entry_key", "outcome", "reason", "failure", "row_count", "note"
    )
    report_path = arguments.output or result.report
    _print_rows(
        outcomes.filter("outcome <> 'skipped'").orderBy("entry_key"),
        arguments.rows,
        report_path,
    )
    _print_rows(summary.orderBy("scope"), arguments.rows, arguments.output)
    return result.exit_code


def _run_catalog(spark: SparkSession, arguments: argparse.Namespace) -> int:
    families = spark.read.json(
        arguments.families, TABLES["dataset_families"], mode="FAILFAST"
    )
    packages_folder = arguments.packages or new_scratch_folder(spark, "packages")
    if arguments.portal:
        fetch_packages(families, arguments.portal, packages_folder)
    catalog = rebuild_catalog(families, read_packages(spark, packages_folder))
    resources = save_table(
        catalog.resources, f"{arguments.output}/catalog_resources.parquet"
    )
    save_table(families, f"{arguments.output}/dataset_families.parquet")
    undated_resources = resources.filter("period IS NULL").select(
        "family_key", "resource_name"
    )
    log_findings(
        undated_resources,
        "resources whose name speaks of no month, saved without a period",
    )
    return EXIT_OK


def _run_upload(spark: SparkSession, arguments: argparse.Namespace) -> int:
    if arguments.hub:
        destination = HostedRepository(
            spark, HubHost.connect(arguments.hub, create=arguments.create_repo)
        )
    else:
        destination = Repository(spark, arguments.to)
    commits = upload(
        Repository(spark, arguments.repo),
        destination,
        max_files=arguments.commit_size or COMMIT_FILES,
        update_card=arguments.update_card,
    )
    _output_results(commits.select("message", "total_bytes", "rejection"), arguments)
    return (
        EXIT_OK if commits.filter("rejection IS NOT NULL").isEmpty() else EXIT_FAILURES
    )


def _run_unused(spark: SparkSession, arguments: argparse.Namespace) -> int:
    repository = Repository(spark, arguments.repo)
    builds = BuildCache(spark, arguments.build_dir)
    published_builds, abandoned_drafts = (
        files.select(
            concat(lit(f"{root}/"), "file_path").alias("location"), "size_bytes"
        )
        for root, files in (
            (builds.root, releasable_builds(builds, repository.entries)),
            (repository.root, repository.abandoned_drafts()),
        )
    )
    _output_results(published_builds.union(abandoned_drafts), arguments)
    return EXIT_OK


def _run_snapshot(spark: SparkSession, arguments: argparse.Namespace) -> int:
    save_snapshot(
        _open_mirror(spark, arguments), arguments.output, contents=arguments.contents
    )
    return EXIT_OK


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> int:
    _output_results(all_queries()[arguments.name](spark, arguments.tables), arguments)
    return EXIT_OK


def _open_mirror(
    spark: SparkSession, arguments: argparse.Namespace, **cache_options
) -> Mirror:
    return Mirror.from_folders(
        Tables(spark, arguments.catalog).catalog,
        cache=arguments.cache_dir,
        builds=arguments.build_dir,
        repository=arguments.repo,
        **cache_options,
    )


def _output_results(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        df = save_table(df, arguments.output)
    _print_rows(df, arguments.rows, arguments.output)


def _print_rows(df: DataFrame, max_rows: int | None, output_path: str | None) -> None:
    """Print up to ``max_rows`` rows as TSV, defaulting to a preview if saved, else all rows."""
    if max_rows is not None or output_path:
        df = df.limit(_PREVIEW_ROWS if max_rows is None else max_rows)
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t")
    if output_path:
        log.info("all rows are in %s", output_path)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mensario", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, summary: str, *, needs_output: bool = False):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--output", required=needs_output, help="new folder for the full result"
        )
        subparser.add_argument("--rows", type=int, help="print only so many rows")
        subparser.add_argument(
            "--report-dir", default="mensario-reports", help="where findings are kept"
        )
        return subparser

    publish_parser = add_command(
        "publish", _run_publish, "plan a run (the default), or carry it out"
    )
    add = publish_parser.add_argument
    add("--push", action="store_true", help="download, convert and publish")
    add("--sample", action="store_true", help="only convert what is cached already")
    add("--no-hub", action="store_true", help="plan without consulting the repository")
    add("--force", action="store_true", help="convert and send unchanged months too")
    add(
        "--reconcile",
        "--reconciliar",
        action="store_true",
        help="adopt files without an entry",
    )
    add("--prune", "--prune-parquet", action="store_true", help="find published builds")
    add(
        "--family",
        "--familia",
        dest="families",
        action="append",
        help="repeatable; default all",
    )
    add(
        "--period",
        "--periodo",
        dest="periods",
        action="append",
        help="YYYY-MM; repeatable",
    )
    add(
        "--exclude",
        action="append",
        metavar="FAMILY/PERIOD",
        help="hold back; repeatable",
    )
    add(
        "--limit",
        "--limite",
        dest="upload_limit",
        type=int,
        help="stop after so many uploads",
    )
    add("--language", action="append", help="of the data, for the card; repeatable")
    add("--license", help="of the data, for the card")
    add(
        "--trust-registry",
        action="store_true",
        help="use the digests noted at download",
    )
    add(
        "--download-schemes",
        nargs="*",
        default=WEB_SCHEMES,
        help="links that may be followed",
    )

    catalog_parser = add_command(
        "catalog", _run_catalog, "build the catalogue tables", needs_output=True
    )
    add = catalog_parser.add_argument
    add(
        "--families",
        required=True,
        help="JSON lines of family_key, title and package_slugs",
    )
    add = catalog_parser.add_mutually_exclusive_group(required=True).add_argument
    add(
        "--portal",
        metavar="URL",
        help="the portal's package_show link, with {slug} in it",
    )
    add("--packages", help="a folder of package_show responses saved earlier")

    upload_parser = add_command(
        "upload", _run_upload, "send the repository to another place"
    )
    destination_group = upload_parser.add_mutually_exclusive_group(required=True)
    destination_group.add_argument("--to", help="a folder or bucket")
    destination_group.add_argument(
        "--hub", help="a dataset on the Hugging Face Hub, as owner/name"
    )
    upload_parser.add_argument(
        "--create-repo", action="store_true", help="create that dataset if needed"
    )

    unused_parser = add_command(
        "unused", _run_unused, "list the files that may be deleted"
    )

    snapshot_parser = add_command(
        "snapshot", _run_snapshot, "save the mirror as tables", needs_output=True
    )
    snapshot_parser.add_argument(
        "--contents", action="store_true", help="include all lines and rows"
    )

    query_parser = add_command(
        "query", _run_query, "run a ready-made job over a folder of tables"
    )
    query_parser.add_argument(
        "name", choices=list(all_queries()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument(
        "--tables", required=True, help="folder of <table>.parquet"
    )

    for subparser in (publish_parser, snapshot_parser):
        subparser.add_argument(
            "--catalog", required=True, help="the folder that `catalog` wrote"
        )
        subparser.add_argument("--cache-dir", required=True, help="the download cache")
    for subparser in (publish_parser, snapshot_parser, upload_parser, unused_parser):
        subparser.add_argument("--repo", required=True, help="the repository's folder")
    for subparser in (publish_parser, snapshot_parser, unused_parser):
        subparser.add_argument(
            "--build-dir", "--parquet-dir", required=True, help="the build cache"
        )
    for subparser in (publish_parser, upload_parser):
        subparser.add_argument(
            "--commit-size", type=int, default=COMMIT_FILES, help="months per commit"
        )
        subparser.add_argument(
            "--update-card", action="store_true", help="rewrite an existing card"
        )
    return parser
