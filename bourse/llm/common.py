"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.session import scratch_root

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"
#: Spark's setting to delete a query's shuffle files when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: Folders that :func:`stored` wrote in this process and that are still there.
_written: list[str] = []


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, purpose: str, large_rows: bool = False, bucket_by: str | None = None) -> DataFrame:
    """Write a derived table to the shared scratch folder and read it back.

    Work that several later steps read is done once, survives lost executors,
    and its real size is known to the planner, which then broadcasts the table
    or shuffles it by that size.

    Parquet looks at the size of what it holds after a hundred rows only.  Where
    each row takes megabytes, ``large_rows`` writes them out one by one, so a task
    needs no more memory the more of them it has.

    With ``bucket_by``, the files are bucketed by that column: joins on it read the
    table in place and shuffle only their other side.

    Once the table is written, nothing reads what was shuffled for it, so those files go.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_root(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        writer = df.write.options(**({"parquet.block.row.count.limit": "1"} if large_rows else {}))
        if bucket_by:
            name = f"spark_catalog.default.stored_{uuid.uuid4().hex}"
            buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
            writer.bucketBy(buckets, bucket_by).saveAsTable(name, format="parquet", path=path)
        else:
            writer.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    _written.append(path)
    if not bucket_by:
        return spark.read.schema(df.schema).parquet(path)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name: a table with its own path keeps its files
    return table


def _delete(spark: SparkSession, path: str) -> None:
    _written.remove(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def discard(table: DataFrame) -> None:
    """Delete the files of a table that :func:`stored` returned and that nothing reads any more."""
    files = table.inputFiles()
    for path in [p for p in _written if any(p.split(":", 1)[-1] + "/" in f for f in files)]:
        _delete(table.sparkSession, path)


@contextmanager
def last_table_kept(spark: SparkSession) -> Iterator[None]:
    """Delete all tables that :func:`stored` writes inside the block, but for the last one."""
    before = len(_written)
    yield
    for path in _written[before:-1]:
        _delete(spark, path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def sums_before(sizes: Column, block: int = 256) -> Column:
    """For each number of an array the sum of all before it, as longs.

    A running sum copies what it has at every step, so it runs over blocks, and then
    over the blocks' totals: long arrays take little more time per number than short ones.
    """
    start = F.struct(F.lit(0).cast("long").alias("total"), F.array().cast("array<long>").alias("sums"))

    def step(done: Column, size: Column) -> Column:
        return F.struct((done["total"] + size).alias("total"), F.concat(done["sums"], F.array(done["total"])).alias("sums"))

    def of(numbers: Column) -> Column:
        places = F.sequence(F.lit(0), F.floor(F.size(numbers) / block).cast("int"))
        blocks = F.transform(places, lambda b: F.aggregate(F.slice(numbers, b * block + 1, block), start, step))
        return let(blocks, lambda parts: F.flatten(F.zip_with(
            parts, F.aggregate(F.transform(parts, lambda p: p["total"]), start, step)["sums"],
            lambda part, begin: F.transform(part["sums"], lambda s: s + begin))))

    return let(F.transform(sizes, lambda s: s.cast("long")), of)


def row_key(doc_id: Column, text: Column) -> Column:
    """An orderable key that only exact repeats of a row share; null ids sort last."""
    return F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"),
                    F.xxhash64(text).alias("text_hash"))
