"""One row per key of tables whose keys hardly repeat, such as sold lines.

A plain ``dropDuplicates`` first collects the distinct rows of every input split in
memory, which grows with the split and drops next to nothing here. These rows are
dealt by key at once, to as many tasks as the table needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def tasks_for(*tables: DataFrame) -> int:
    """Tasks among which the largest of ``tables`` is dealt, about ``ROWS_PER_TASK`` rows each."""
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, *(-(-t.count() // ROWS_PER_TASK) for t in tables))


def one_per_key(table: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """Any one row for each value of ``keys``. Tables made distinct with equal ``tasks`` join on the keys without another shuffle."""
    return table.repartition(tasks or tasks_for(table), *keys).dropDuplicates([*keys])
