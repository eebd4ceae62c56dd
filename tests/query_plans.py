"""Looking into physical plans."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def get_physical_plan(table: DataFrame) -> str:
    return table._jdf.queryExecution().executedPlan().toString()


def find_plan_nodes(table: DataFrame, name: str) -> list:
    """The nodes of a table's current physical plan whose name starts with `name`."""

    def walk(node) -> Iterator:
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        for child in range(node.children().size()):
            yield from walk(node.children().apply(child))

    return [
        node
        for node in walk(table._jdf.queryExecution().executedPlan())
        if node.nodeName().startswith(name)
    ]


def count_scans(table: DataFrame, folder: str) -> int:
    """How many times a plan scans files whose path holds `folder`."""
    return len(_find_scans(table, folder))


def count_scanned_rows(table: DataFrame, folder: str) -> int:
    """Run a plan, and count the rows that it reads from files whose path holds `folder`."""
    table.collect()
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in _find_scans(table, folder)
    )


def get_shuffled_columns(table: DataFrame) -> list[list[str]]:
    """The columns that each shuffle of a plan carries."""
    return [
        list(exchange.schema().fieldNames())
        for exchange in find_plan_nodes(table, "Exchange")
    ]


def capture_written_dfs(monkeypatch: pytest.MonkeyPatch) -> list[DataFrame]:
    """A list that receives every table that is written from now on."""
    stored, write = [], DataFrameWriter.parquet

    def recording(writer: DataFrameWriter, *arguments, **options) -> None:
        stored.append(writer._df)
        write(writer, *arguments, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording)
    return stored


def _find_scans(table: DataFrame, folder: str) -> list:
    return [
        scan
        for scan in find_plan_nodes(table, "Scan parquet")
        if folder in str(scan.relation().location().rootPaths())
    ]
