"""Helpers for passing texts to Python tasks and joining the resulting findings back to the documents.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text``. A null text is treated as empty.
"""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterable, Sequence
from typing import Generic, Iterator, Literal, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendlake.llm.arrays import run_offsets, slice_by_weight
from spendlake.runtime import (
    materialize_with_metric,
    new_scratch_path,
    temporary_scratch,
)

CACHE_BYTES = 1 << 18
BLOCK_BYTES = 1 << 22
BROADCAST_BYTES = 32 << 20
ROW_BYTES = 64
# A page is one native Spark bitmap, which has a fixed size.
PAGE_BITS = 1 << 15
MAX_PAGES = 1 << 13
BITS_PER_ID = 32
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
DOCUMENT_KEY = ["doc_id", "version"]

Columns = Sequence[np.ndarray | pa.Array | list]
Model = TypeVar("Model")


class Shipped(Generic[Model]):
    """A broadcast model of bounded size, serialized with cloudpickle to include its class definitions."""

    def __init__(self, spark: SparkSession, model: Model):
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(model)}
        )

    @property
    def value(self) -> Model:
        """The model, deserialized once per worker and cached across its tasks."""
        payload = self._broadcast.value
        if "model" not in payload:
            payload["model"] = cloudpickle.loads(payload["pickled"])
        return payload["model"]


def configure_session(spark: SparkSession) -> SparkSession:
    """Set the Arrow batch byte limit on an existing session, unless one is already configured.

    Each batch is buffered several times off-heap, so Python should receive one block at a time.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, BLOCK_BYTES)
    return spark


def text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``func`` references it while iterating over an array."""
    return F.transform(F.array(value), func)[0]


def select_versioned_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``version`` hash that distinguishes different texts with the same id."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.hash(text()).alias("version"),
        text().alias("text"),
    )


def annotate(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    block_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` computes from blocks of whole texts, replacing any with the same name."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block_slice in _text_block_slices(texts, block_bytes):
                yield pa.record_batch(
                    list(func(texts[block_slice])), schema=arrow_schema
                ).to_struct_array()
        _release_memory()

    # Marked as non-deterministic only so that a filter on the result does not evaluate it a second time.
    udf = F.arrow_udf(evaluate, spark_schema).asNondeterministic()
    result_col = unique_column_name(docs, *spark_schema.names)
    new_columns = {name: F.col(result_col)[name] for name in spark_schema.names}
    return (
        docs.withColumn(result_col, udf(text()))
        .withColumns(new_columns)
        .drop(result_col)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain lists of columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(evaluate, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Map each block of rows, about ``block_bytes`` of whole non-null texts, to any number of output rows."""
    return map_batches(
        docs, lambda batches: map(func, iter_blocks(batches, block_bytes)), schema
    )


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_slice in _text_block_slices(batch["text"], block_bytes):
            yield batch[block_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``key`` so that no group spans two batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = int(run_offsets(batch[key].to_numpy())[-2])
        if last_group_start or buffered and buffered[-1][key][0] != batch[key][0]:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    extra_bytes: Column | int = 0,
    how: Literal["left", "inner"] = "left",
) -> tuple[DataFrame, str]:
    """Join each document's row of ``findings`` as a struct column, and return the result and the column's name.

    A document without findings gets null, or is dropped by an ``inner`` join. The findings are materialized and
    broadcast if small enough, estimating each row at ``ROW_BYTES`` plus its ``extra_bytes``. Otherwise a bitmap of
    bounded size prefilters the documents, so that most of those without findings skip the shuffle.
    """
    size_metrics = F.array(F.count("*"), F.sum(F.lit(ROW_BYTES) + extra_bytes))
    findings, (n_rows, n_bytes) = materialize_with_metric(
        findings, "findings", size_metrics
    )
    finding_col = unique_column_name(docs)
    structs = findings.select(F.struct("*").alias(finding_col))
    finding = F.col(finding_col)
    join_condition = F.col("doc_id").eqNullSafe(finding["doc_id"]) & (
        F.hash(text()) == finding["version"]
    )
    if (n_bytes or 0) <= BROADCAST_BYTES:
        return docs.join(F.broadcast(structs), join_condition, how), finding_col
    candidates, unmatched = screen(docs, findings, n_rows)
    joined = candidates.join(structs, join_condition, how)
    return (
        joined.union(unmatched.withColumn(finding_col, F.lit(None)))
        if how == "left"
        else joined
    ), finding_col


def screen(
    docs: DataFrame, lookup_ids: DataFrame, n_ids: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs``, without shuffling it, into rows whose ``doc_id`` may be in ``lookup_ids`` and definite misses.

    Uses a single-hash Bloom filter: each id sets one bit in a bitmap of at most ``MAX_PAGES`` pages (32 MB). The
    false positive rate is about 3%, and rises as the bitmap saturates beyond eight million ids.
    """
    n_pages = min(n_ids * BITS_PER_ID // PAGE_BITS + 1, MAX_PAGES)
    id_hash = F.xxhash64(F.col("doc_id").cast("long"))
    page_col = unique_column_name(docs)
    page = F.pmod(F.shiftright(id_hash, 32), F.lit(n_pages))
    bit = F.pmod(id_hash, F.lit(PAGE_BITS)).cast("int")
    pages = lookup_ids.groupBy(page.alias("page")).agg(
        F.bitmap_construct_agg(bit).alias("bits")
    )
    joined = docs.join(
        F.broadcast(pages.select(F.struct("*").alias(page_col))),
        page == F.col(page_col)["page"],
        "left",
    )
    byte = F.conv(
        F.hex(F.substring(F.col(page_col)["bits"], F.shiftright(bit, 3) + 1, 1)), 16, 10
    ).cast("int")
    is_set = F.getbit(byte, bit % 8).eqNullSafe(1)
    return joined.where(is_set).drop(page_col), joined.where(~is_set).drop(page_col)


def bounded_sample(rows: DataFrame, key: str, n_rows: int, limit: int) -> DataFrame:
    """Sample at most ``limit`` of ``n_rows`` rows with distinct keys, independently of partitioning.

    Rows are downsampled by hash first, because a limit alone would fetch that many rows from every partition.
    """
    sampled = rows.where(F.xxhash64(key) % max(n_rows // limit, 1) == 0)
    return sampled.dropDuplicates([key]).orderBy(F.xxhash64(key)).limit(limit)


def settled(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize a multi-step job's result in the shared scratch directory and delete its intermediate data."""
    path = new_scratch_path(spark, "result")
    with temporary_scratch(spark):
        result = build()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def repartition_for_compute(df: DataFrame, *key: str) -> DataFrame:
    """Repartition compute-heavy rows with an explicit partition count, which AQE will not coalesce."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def unique_column_name(df: DataFrame, *reserved: str) -> str:
    name = "_found"
    used_names = {column.lower() for column in (*df.columns, *reserved)}
    while name in used_names:
        name += "_"
    return name


def _release_memory() -> None:
    """Release unused memory. Workers are reused across tasks, so allocators would otherwise stay at peak usage."""
    gc.collect(1)
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _text_block_slices(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    return slice_by_weight(pc.binary_length(texts).to_numpy() + 1, block_bytes)
