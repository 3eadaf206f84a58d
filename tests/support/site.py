"""A filesystem-backed test mirror, reloaded from storage on every run."""

from pathlib import Path

from mensario import Mirror, Repository, RunOptions, Tables, run
from tests.support.builders import PortalBuilder


class Site:
    def __init__(self, spark, root, *families):
        self.spark, self.root = spark, Path(root)
        self.portal = PortalBuilder(*families)
        self.cache, self.builds, self.repo = (
            self.root / n for n in ("cache", "builds", "repo")
        )

    def month(self, key, content=None, **resource):
        """Add a month to the catalog, write any content to the download cache, and return its path."""
        path = self.cache / "files" / self.portal.month(key, **resource)
        if content is not None:
            write(path, content)
        return path

    def catalog_folder(self):
        return self.portal.write(self.root / "tables")

    def open(self):
        return Mirror.from_folders(
            Tables(self.spark, self.catalog_folder()).catalog,
            cache=self.cache,
            builds=self.builds,
            repository=self.repo,
            download_schemes=["file"],
        )

    def run(self, **options):
        return run(self.open(), RunOptions(**options))

    def read(self, family):
        return Repository(self.spark, self.repo).read_family(family)


def write(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return path


def outcomes(result, column="outcome"):
    return {row.entry_key: row[column] for row in result.months.collect()}


def snapshot(directory):
    """Map every file under a directory, recursively, to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
