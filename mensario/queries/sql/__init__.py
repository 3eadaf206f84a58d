"""DuckDB SQL reference implementations of the relational queries.

Each file is named after its query and reads the tables through views of the same name.
``_terms.sql`` defines the shared CTEs. The tests compare every query with its reference SQL.
"""

from importlib.resources import files


def statements() -> dict[str, str]:
    """Return the complete SELECT statement for each query that has one, keyed by query name."""
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }
    shared_ctes = sql_by_name.pop("_terms")
    return {
        name: f"{shared_ctes}SELECT * FROM (\n{sql_by_name[name]})"
        for name in sorted(sql_by_name)
    }
