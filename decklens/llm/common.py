"""Helpers shared by the text-preparation operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from decklens.session import broadcast_if_small, cut_lineage, prepare

__all__ = ["arrow_schema", "bounded_sample", "cut_lineage", "packed", "per_batch", "per_row", "place_in_group", "read", "rows_by_key", "small_table", "without"]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One input table, with the session made ready for the jobs."""
    prepare(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def arrow_schema(ddl: str) -> pa.Schema:
    return pa.schema([(f.name, to_arrow_type(f.dataType)) for f in T.StructType.fromDDL(ddl)])


def parts_of(batch: pa.RecordBatch, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Halves of ``batch`` until each holds at most ``limit`` bytes or one row."""
    if batch.num_rows > 1 and batch.nbytes > limit:
        half = batch.num_rows // 2
        yield from parts_of(batch.slice(0, half), limit)
        yield from parts_of(batch.slice(half), limit)
    elif batch.num_rows:
        yield batch


def rows_of(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(batch.column(i).to_pylist() for i in range(batch.num_columns)))


def packed(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(columns, schema)], schema=schema)


def per_batch(df: DataFrame, schema: str, make: Callable[[], Callable[[pa.RecordBatch], Iterable[tuple]]],
              limit: int = 4 << 20) -> DataFrame:
    """Run Python over ``df``, at most ``limit`` bytes or one row at a time.

    ``make`` is called once per task and returns a function from a batch to output rows.
    """
    target = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for part in parts_of(batch, limit):
                yield packed(list(work(part)), target)
            # A worker outlives its task; freed memory that Arrow still holds would add up beside the executor's heap.
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def per_row(df: DataFrame, columns: list[str], schema: str, make: Callable[[], Callable[..., Iterable[tuple]]]) -> DataFrame:
    """As ``per_batch``, with a function from the values of ``columns`` to the output rows of that row."""
    def each():
        work = make()
        return lambda batch: (out for values in rows_of(batch) for out in work(*values))

    return per_batch(df.select(*columns), schema, each)


def rows_by_key(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Groups of rows that are equal in their first ``n_keys`` columns, from sorted batches."""
    key, group = None, []
    for batch in batches:
        for part in parts_of(batch):
            for row in rows_of(part):
                if row[:n_keys] != key:
                    if group:
                        yield key, group
                    key, group = row[:n_keys], []
                group.append(row[n_keys:])
    if group:
        yield key, group


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without those whose doc_id is in ``rejected``; all columns stay, and so do rows without doc_id."""
    return docs.join(broadcast_if_small(cut_lineage(rejected.select("doc_id"))), "doc_id", "left_anti").select(*docs.columns)


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` at most, chosen by a hash of ``key`` and so the same in every run."""
    share = min(1.0, rows / max(1, df.count()))
    return df.filter(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000))


def place_in_group(df: DataFrame, group: str, order: list[str], name: str, parts: int = 256) -> DataFrame:
    """Number the rows of each group from 0 without a gap, also where one group holds most rows.

    Rows are dealt to ``parts`` hash parts of their group, numbered inside the part, and moved
    up by the sizes of the parts before it. Only that table of sizes (groups x parts) is summed
    up in order, so ``group`` must have a bounded number of values. Equal rows take any order.
    """
    part, before = f"{name}_part", f"{name}_before"
    dealt = df.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    sizes = dealt.groupBy(group, part).agg(F.count(F.lit(1)).alias("n"))
    starts = sizes.select(group, part, (F.sum("n").over(Window.partitionBy(group).orderBy(part)) - F.col("n")).alias(before))
    inside = F.row_number().over(Window.partitionBy(group, part).orderBy(*order)) - 1
    return (dealt.withColumn(name, inside).join(F.broadcast(starts), [group, part])
            .withColumn(name, (F.col(name) + F.col(before)).cast("long")).drop(part, before))


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table from rows that the driver holds, parsed by Spark itself."""
    fields = T.StructType.fromDDL(schema)
    text = json.dumps([dict(zip(fields.names, row)) for row in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), T.ArrayType(fields))))
