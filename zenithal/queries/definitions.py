"""DuckDB SQL reference implementations of the queries, for verifying results on small tables.

`sql/<query>.sql` defines a query's result. It may select from the source tables, from other
queries, and from the shared relations in `sql/parts`. None of this SQL ever runs on Spark.
"""

import re
from importlib.resources import files


def load_duckdb_definitions() -> dict[str, str]:
    """Return a self-contained statement for each query that has a SQL definition.

    The statements read from views named after the source tables.
    """
    queries = _read_sql_files("sql")
    relations = queries | _read_sql_files("sql/parts")

    def resolve_dependencies(sql: str) -> list[str]:
        references = (
            name
            for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql)
            if name in relations
        )
        return [
            dep
            for name in references
            for dep in (*resolve_dependencies(relations[name]), name)
        ]

    def build_statement(query: str) -> str:
        final_select = f"SELECT * FROM {query}"
        ctes = (
            f"{n} AS NOT MATERIALIZED (\n{relations[n]})"
            for n in dict.fromkeys(resolve_dependencies(final_select))
        )
        return f"WITH {',\n'.join(ctes)}\n{final_select}"

    return {query: build_statement(query) for query in sorted(queries)}


def _read_sql_files(folder: str) -> dict[str, str]:
    entries = files(__package__).joinpath(folder).iterdir()
    return {
        e.name.removesuffix(".sql"): e.read_text("utf-8")
        for e in entries
        if e.is_file()
    }
