"""Run user-supplied SQL against a stored feed."""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from signalbox.plans.loading.tables import get_or_load_store
from signalbox.sources.feed import Source
from signalbox.sources.store import Store

_EXAMPLES = resources.files(__package__)

# Match semicolons and the quoted text or comments that may contain them. Raw strings have no escapes.
_SQL_TOKEN_PATTERN = re.compile(
    r"""(?P<quoted>\b[rR]'[^']*'|\b[rR]"[^"]*"|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`)"""
    r"|(?P<remark>--[^\n]*)|(?P<opening>/\*)|(?P<end>;)|\S",
    re.DOTALL,
)
_COMMENT_DELIMITER_PATTERN = re.compile(r"/\*|\*/")


def run_sql_on_store(
    spark: SparkSession,
    source: Source,
    *,
    sql_file: str | None = None,
    store: str | None = None,
    results: str | None = None,
) -> DataFrame:
    """Run the Spark SQL statements in a local file, in order, against a feed's stored tables.

    Returns the result of the last statement that has output columns. Earlier results are written
    to ``<results>/statement_<number>``, or printed if ``results`` is not set. The feed is first
    loaded into a store if needed. Without ``sql_file``, runs an example query that counts routes,
    trips, stops and calls per operator and mode.

    Raises:
        ValueError: If the file contains no statements.
    """
    file = Path(sql_file) if sql_file else _EXAMPLES / "calls_by_operator.sql"
    statements = list(split_statements(file.read_text(encoding="utf-8-sig")))
    if not statements:
        raise ValueError(f"{file} holds no statement")
    register_tables(get_or_load_store(spark, source, store))

    last_result = None
    for statement_no, statement in enumerate(statements, 1):
        df = spark.sql(statement)
        if df.columns:
            if last_result:
                _output_result(*last_result, results)
            last_result = statement_no, df
    return last_result[1] if last_result else df


def run_sql_script(
    spark: SparkSession, source: Source, *, store: str | None = None
) -> DataFrame:
    """Run the example script counting trips per route by whether the headsign matches the terminus."""
    with resources.as_file(_EXAMPLES / "headsign_check.sql") as script:
        return run_sql_on_store(spark, source, sql_file=str(script), store=store)


def register_tables(store: Store) -> None:
    """Register each table in a single store snapshot as a temporary view of the same name."""
    snapshot = store.snapshot()
    for name in snapshot.tables:
        snapshot.read(name).createOrReplaceTempView(name)


def split_statements(script: str) -> Iterator[str]:
    """Split a SQL script on semicolons outside quotes and comments, skipping empty statements."""
    start, pos, has_code = 0, 0, False
    while token := _SQL_TOKEN_PATTERN.search(script, pos):
        pos = token.end()
        if token["opening"]:
            pos = _find_comment_end(script, pos)
        elif token["end"]:
            if has_code:
                yield script[start : token.start()]
            start, has_code = pos, False
        elif not token["remark"]:
            has_code = True
    if has_code:
        yield script[start:]


def _find_comment_end(script: str, pos: int) -> int:
    """Return the end offset of the block comment open at ``pos``, handling nested comments."""
    depth = 1
    for delimiter in _COMMENT_DELIMITER_PATTERN.finditer(script, pos):
        depth += 1 if delimiter[0] == "/*" else -1
        if not depth:
            return delimiter.end()
    return len(script)


def _output_result(statement_no: int, df: DataFrame, results: str | None) -> None:
    if results:
        df.write.parquet(f"{results}/statement_{statement_no}")
        return
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")
