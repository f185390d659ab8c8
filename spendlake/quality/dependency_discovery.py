"""Discover minimal approximate functional dependencies with a level-wise search of the left-hand side (LHS) lattice.

A rule is minimal if no proper subset of its LHS determines the same column (Huhtala et al., "TANE", 1999). Even
after pruning, a level has thousands of rules, so one shuffle per rule is too expensive. However, records that match
on an LHS also match on each of its columns. Records are therefore compactly encoded and shuffled once per such
*anchor* column into bounded-size blocks. Each task evaluates all of that anchor's rules on its block, several
levels at a time.

A skewed anchor value is split across several blocks. Splitting a group can only undercount violations, so those
blocks still prune most rules. For the few that remain, the split values are counted exactly with aggregations.
An anchor whose LHS cardinalities fit within the block size needs no shuffle: arbitrary blocks serve as its splits.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.operators.joins import lookup
from spendlake.operators.sets import union_by_name
from spendlake.runtime import materialize, materialize_with_metric, new_scratch_path

# Pickle this module by value so executors can evaluate blocks without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DIGEST_BYTES = 16
NUMBERED_VALUES = 100_000
LEVELS_PER_SHUFFLE = 3
_METRIC_COLUMNS = ["n_records", "n_groups", "n_deviating"]

Rule = tuple[tuple[int, ...], int]
"""The indices of the determinant (LHS) columns and the index of the dependent (RHS) column."""


def discover_dependencies(
    df: DataFrame,
    determinants: Sequence[str],
    max_left: int = 3,
    percent: float = 5,
    block_rows: int = 1 << 16,
) -> DataFrame:
    """Return the minimal dependencies in which up to ``max_left`` of the ``determinants`` determine another column.

    A ``dependency`` is formatted as ``a+b>c``. ``n_records`` counts the records with no null in its columns,
    ``n_groups`` their distinct LHS values, and ``n_deviating`` those that must be removed to leave one RHS value
    per group. A dependency holds if it covers at least one record and at most ``percent`` percent violate it.
    Long values are compared by a 128-bit hash. Only lists of rules are collected to the driver.
    """
    names = [*determinants, *(name for name in df.columns if name not in determinants)]
    encoded_df, sizes_df, widths, n_rows = _encode_records(df, names, len(determinants))
    values = F.array(
        *[_extract_code(F.lit(index), widths) for index in range(len(determinants))]
    )
    anchored_df = encoded_df.select(
        "*", F.posexplode(values).alias("anchor", "value")
    ).filter(F.col("value").isNotNull())
    skewed_row_count = F.sum(
        F.when(F.col("count") > block_rows, F.col("count")).otherwise(0)
    )
    cardinality = [0] * len(determinants)
    n_skewed = [0] * len(determinants)
    for anchor, *counts in (
        sizes_df.groupBy("anchor").agg(F.count("*"), skewed_row_count).collect()
    ):
        cardinality[anchor], n_skewed[anchor] = counts

    def choose_anchor(left: tuple[int, ...]) -> int:
        return min(
            left,
            key=lambda col: (
                n_skewed[col] if 2 * n_skewed[col] < n_rows else n_rows,
                -cardinality[col],
            ),
        )

    is_valid = (F.col("n_records") > 0) & (
        100 * F.col("n_deviating") <= percent * F.col("n_records")
    )
    valid_rules, result_dfs = set(), []
    for first_level in range(1, max_left + 1, LEVELS_PER_SHUFFLE):
        levels = range(first_level, min(first_level + LEVELS_PER_SHUFFLE, max_left + 1))
        rules = [
            rule
            for size in levels
            for rule in _candidate_rules(
                len(determinants), len(names), size, valid_rules
            )
        ]
        rule_ids = {rule: rule_id for rule_id, rule in enumerate(rules)}
        anchors = [choose_anchor(left) for left, _ in rules]
        shuffled_anchors = {
            choose_anchor(left)
            for left, _ in rules
            if math.prod(cardinality[col] for col in left) > block_rows
        }
        blocks_df = _assign_blocks(
            anchored_df, sizes_df, n_rows, block_rows, shuffled_anchors
        )
        metrics_df = materialize(
            _measure_blocks(
                encoded_df,
                blocks_df,
                shuffled_anchors,
                widths,
                rules,
                anchors,
                block_rows,
            ),
            "figures",
        )
        pending_rules = {
            rules[row.rule]
            for row in _sum_metrics(metrics_df)
            .filter(is_valid)
            .select("rule")
            .collect()
        }
        # One pass covers all levels. Another is needed only if a rule fails, making rules with a larger LHS minimal.
        while (
            minimal_rules := _minimal_rules(pending_rules, valid_rules)
        ) or not result_dfs:
            candidates_df = _rules_to_dataframe(
                df, [rule_ids[rule] for rule in minimal_rules], rules, anchors, names
            )
            split_metrics_df = _measure_split_groups(blocks_df, candidates_df, widths)
            exact_df = _sum_metrics(
                metrics_df.filter("NOT is_cut").drop("is_cut").union(split_metrics_df)
            )
            result_dfs.append(
                materialize(
                    exact_df.join(F.broadcast(candidates_df), "rule").filter(is_valid),
                    "dependencies",
                )
            )
            valid_rules |= {
                rules[row.rule] for row in result_dfs[-1].select("rule").collect()
            }
            pending_rules -= set(minimal_rules)
    return union_by_name(result_dfs).select("dependency", *_METRIC_COLUMNS)


def _compact_value(value: Column) -> Column:
    raw_bytes = value.cast("string").cast("binary")
    digest = F.unhex(F.substring(F.sha2(raw_bytes, 256), 1, 2 * DIGEST_BYTES))
    return F.when(F.octet_length(raw_bytes) < DIGEST_BYTES, raw_bytes).otherwise(digest)


def _encode_records(
    df: DataFrame, names: list[str], n_anchors: int
) -> tuple[DataFrame, DataFrame, list[int], int]:
    """Return the encoded rows (binary ``record`` and ``row`` ID), group sizes, code widths in bytes and row count.

    Columns with up to about ``NUMBERED_VALUES`` distinct values are dictionary-encoded. Others store their compact
    values inline with a terminator byte. Null is all zeros. The pass that builds the dictionaries also computes the
    group sizes: the ``count`` per encoded ``value`` of each ``anchor``, one of the first ``n_anchors`` columns.
    """
    columns = [f"value_{index}" for index in range(len(names))]
    compact_df = df.select(*[_compact_value(F.col(name)) for name in names]).toDF(
        *columns
    )
    stats = [
        F.struct(F.approx_count_distinct(column), F.max(F.octet_length(column)))
        for column in columns
    ]
    compact_df, (n_rows, stats) = materialize_with_metric(
        compact_df, "compact", F.struct(F.count("*"), F.array(*stats))
    )
    inline_indices = [
        index for index, (n_values, _) in enumerate(stats) if n_values > NUMBERED_VALUES
    ]
    widths = [
        stats[index][1] + 1 if index in inline_indices else 1
        for index in range(len(columns))
    ]
    codes = {index: F.concat(columns[index], F.lit(b"\1")) for index in inline_indices}

    is_anchor = F.col("column") < n_anchors
    is_inline = F.col("column").isin(inline_indices)
    cells_df = compact_df.select(
        F.posexplode(F.array(*columns)).alias("column", "value")
    ).dropna()
    counts_df = materialize(
        cells_df.filter(is_anchor | ~is_inline).groupBy("column", "value").count(),
        "counts",
    )
    cardinality = dict(counts_df.filter(~is_inline).groupBy("column").count().collect())
    for index, n_values in cardinality.items():
        widths[index], codes[index] = math.ceil(n_values.bit_length() / 8), F.col(
            f"code_{index}"
        )
    width = F.lit(widths)[F.col("column")]
    dictionary_df = _assign_value_codes(counts_df.filter(~is_inline), width)
    for index in sorted(cardinality):
        lookup_df = (
            dictionary_df.filter(F.col("column") == index)
            .select("value", "code")
            .toDF(columns[index], f"code_{index}")
        )
        compact_df = compact_df.join(F.broadcast(lookup_df), columns[index], "left")

    def pad_code(number: int) -> Column:
        return F.rpad(
            F.coalesce(codes.get(number, F.lit(None)), F.lit(b"")),
            widths[number],
            F.lit(b"\0"),
        )

    record = F.concat(*map(pad_code, range(len(columns))))
    encoded_df = compact_df.select(record, F.monotonically_increasing_id()).toDF(
        "record", "row"
    )
    inline_df = counts_df.filter(is_inline).withColumn(
        "code", F.rpad(F.concat("value", F.lit(b"\1")), width, F.lit(b"\0"))
    )
    sizes_df = union_by_name([dictionary_df.filter(is_anchor), inline_df]).selectExpr(
        "column AS anchor", "code AS value", "count"
    )
    return materialize(encoded_df, "packed"), sizes_df, widths, n_rows


def _assign_value_codes(values: DataFrame, width: Column) -> DataFrame:
    """Add a dictionary ``code`` to each value. Output is partitioned by column so each join reads only its own values."""
    row_number = F.row_number().over(Window.partitionBy("column").orderBy("value"))
    dictionary_df = values.withColumn(
        "code", F.unhex(F.lpad(F.hex(row_number), 2 * width, "0"))
    )
    path = new_scratch_path(values.sparkSession, "numbered")
    dictionary_df.write.partitionBy("column").parquet(path)
    return values.sparkSession.read.schema(dictionary_df.schema).parquet(path)


def _extract_code(number: Column, widths: list[int]) -> Column:
    """Return the code at column index ``number`` of an encoded ``record``, or null for a null value."""
    start = F.lit(list(accumulate(widths, initial=1)))[number]
    width = F.lit(widths)[number]
    code = F.substring("record", start, width)
    return F.when(code != F.substring(F.lit(bytes(max(widths))), 1, width), code)


def _unpack_records(records: pa.ChunkedArray, widths: list[int]) -> np.ndarray:
    """Unpack records into a (columns, records) array of zero-based dictionary indices, with -1 for null."""
    data = np.frombuffer(b"".join(records.to_numpy()), np.uint8).reshape(
        len(records), -1
    )
    codes = np.empty((len(widths), len(records)), np.int32)
    for column_codes, part in zip(
        codes, np.split(data, list(accumulate(widths)), axis=1)
    ):
        values = pa.Array.from_buffers(
            pa.binary(part.shape[1]), len(part), [None, pa.py_buffer(part.tobytes())]
        )
        column_codes[:] = np.where(
            part.any(axis=1), values.dictionary_encode().indices.to_numpy(), -1
        )
    return codes


def _assign_blocks(
    anchored_df: DataFrame,
    sizes_df: DataFrame,
    n_rows: int,
    block_rows: int,
    shuffled_anchors: set[int],
) -> DataFrame:
    """Assign each record a ``block`` per ``anchor``, salting skewed values and flagging split groups with ``is_cut``.

    All values of an anchor that is not in ``shuffled_anchors`` are treated as split.
    """
    skewed_df = sizes_df.filter(F.col("count") > block_rows)
    skewed_df = materialize(
        skewed_df.select(
            "anchor", "value", F.ceil(F.col("count") / block_rows).alias("n_pieces")
        ),
        "large",
    )
    is_split = F.col("n_pieces").isNotNull()
    salt = F.pmod(F.xxhash64("row"), F.col("n_pieces"))
    hash_bucket = F.pmod(F.xxhash64("value"), F.lit(n_rows // block_rows + 1))
    block = F.when(is_split, F.xxhash64("value", salt)).otherwise(hash_bucket)
    joined_df = lookup(anchored_df, skewed_df, ["anchor", "value"])
    is_split |= ~F.col("anchor").isin(list(shuffled_anchors))
    return joined_df.select(
        "anchor", is_split.alias("is_cut"), block.alias("block"), "record"
    )


def _candidate_rules(
    n_determinants: int, n_columns: int, size: int, valid_rules: set[Rule]
) -> list[Rule]:
    return [
        (left, right)
        for left in combinations(range(n_determinants), size)
        for right in range(n_columns)
        if right not in left and valid_rules.isdisjoint(_subset_rules((left, right)))
    ]


def _subset_rules(rule: Rule) -> list[Rule]:
    left, right = rule
    return [
        (subset, right)
        for size in range(1, len(left))
        for subset in combinations(left, size)
    ]


def _minimal_rules(pending_rules: set[Rule], valid_rules: set[Rule]) -> list[Rule]:
    """Return the pending rules, at any level, that have no valid or pending subset rule."""
    possible_rules = pending_rules | valid_rules
    return sorted(
        rule for rule in pending_rules if possible_rules.isdisjoint(_subset_rules(rule))
    )


def _rules_to_dataframe(
    df: DataFrame,
    rule_ids: list[int],
    rules: list[Rule],
    anchors: list[int],
    names: list[str],
) -> DataFrame:
    rules, anchors = (
        [items[rule_id] for rule_id in rule_ids] for items in (rules, anchors)
    )
    labels = [
        f"{'+'.join(names[index] for index in left)}>{names[right]}"
        for left, right in rules
    ]
    columns = {
        "rule": pa.array(rule_ids, pa.int64()),
        "anchor": pa.array(anchors, pa.int32()),
        "left": pa.array([left for left, _ in rules], pa.list_(pa.int32())),
        "right": pa.array([right for _, right in rules], pa.int32()),
        "dependency": pa.array(labels, pa.string()),
    }
    return df.sparkSession.createDataFrame(pa.table(columns))


def _sum_metrics(figures: DataFrame, *by: str) -> DataFrame:
    return figures.groupBy("rule", *by).agg(
        *[F.sum(name).alias(name) for name in _METRIC_COLUMNS]
    )


def _measure_blocks(
    encoded_df: DataFrame,
    blocks_df: DataFrame,
    shuffled_anchors: set[int],
    widths: list[int],
    rules: list[Rule],
    anchors: list[int],
    block_rows: int,
) -> DataFrame:
    """Return each rule's metrics, summed separately over unsplit and split blocks."""
    rules_by_anchor: dict = defaultdict(lambda: defaultdict(list))
    for rule_id, ((left, right), anchor) in enumerate(zip(rules, anchors)):
        rules_by_anchor[anchor][left].append((rule_id, right))

    def measure_block(
        block: pa.Table, block_anchors: set[int], is_split: bool
    ) -> pa.Table:
        codes = _unpack_records(block["record"], widths)
        metrics = [
            (rule_id, *_compute_rule_metrics(codes[right], *groups))
            for anchor in block_anchors
            for left, dependents in rules_by_anchor[anchor].items()
            for groups in [_group_by_determinant(codes[list(left)])]
            for rule_id, right in dependents
        ]
        return pa.table(
            [*np.array(metrics, np.int64).T, [is_split] * len(metrics)],
            names=["rule", *_METRIC_COLUMNS, "is_cut"],
        )

    def measure_shuffled(block: pa.Table) -> pa.Table:
        return measure_block(
            block, {block["anchor"][0].as_py()}, block["is_cut"][0].as_py()
        )

    def measure_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _coalesce_batches(batches, block_rows):
            yield from measure_block(
                block, rules_by_anchor.keys() - shuffled_anchors, True
            ).to_batches()

    key = ["anchor", "is_cut", "block"]
    # An explicit partition count stops AQE from coalescing blocks that are small in bytes into one task.
    n_partitions = int(blocks_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = (
        blocks_df.filter(F.col("anchor").isin(list(shuffled_anchors)))
        .repartition(n_partitions, *key)
        .groupBy(*key)
    )
    schema = (
        "rule long, n_records long, n_groups long, n_deviating long, is_cut boolean"
    )
    metrics_df = grouped.applyInArrow(measure_shuffled, schema)
    if rules_by_anchor.keys() - shuffled_anchors:
        metrics_df = metrics_df.union(
            encoded_df.select("record").mapInArrow(measure_partition, schema)
        )
    return _sum_metrics(metrics_df, "is_cut")


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``n_rows`` rows. The last table may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _group_by_determinant(
    left: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group records by non-null LHS. Return a singleton mask, plus the row indices and group IDs of the rest."""
    rows = np.flatnonzero((left >= 0).all(axis=0))
    group_ids = np.zeros(len(rows), np.int64)
    radix = left.shape[1]
    for codes in left:
        if int(group_ids.max(initial=0)) * radix >> 62:
            group_ids = np.unique(group_ids, return_inverse=True)[1]
        group_ids = group_ids * radix + codes[rows]
    order = np.argsort(group_ids)
    rows = rows[order]
    is_group_start = np.diff(group_ids[order], prepend=-1) != 0
    is_singleton = is_group_start & np.roll(is_group_start, -1)
    singleton_mask = np.zeros(radix, bool)
    singleton_mask[rows[is_singleton]] = True
    return (
        singleton_mask,
        rows[~is_singleton],
        np.cumsum(is_group_start[~is_singleton], dtype=np.int32) - 1,
    )


def _compute_rule_metrics(
    right: np.ndarray,
    singleton_mask: np.ndarray,
    grouped_rows: np.ndarray,
    group_ids: np.ndarray,
) -> tuple[int, int, int]:
    """Compute one rule's metrics, using a contingency table if there are few LHS/RHS pairs and sorting otherwise."""
    n_singletons = np.count_nonzero(singleton_mask & (right >= 0))
    values = right.take(grouped_rows)
    n_values = int(values.max(initial=-1)) + 1
    n_groups = int(group_ids.max(initial=-1)) + 1
    if not n_values:
        return n_singletons, n_singletons, 0
    if n_values * n_groups <= 2 * len(values):
        table = np.bincount(
            (values + 1) * n_groups + group_ids, minlength=(n_values + 1) * n_groups
        )[n_groups:]
        mode_counts = table.reshape(n_values, n_groups).max(axis=0)
        n_records = table.sum()
        n_nonempty_groups = np.count_nonzero(mode_counts)
        n_conforming = mode_counts.sum()
    else:
        bits = n_values.bit_length()
        pairs = np.sort(
            (group_ids.astype(np.int64) if n_groups << bits >> 31 else group_ids)
            << bits
            | values
        )
        pairs = pairs[np.count_nonzero(values < 0) :]
        n_records = len(pairs)
        n_nonempty_groups = np.count_nonzero((pairs[1:] ^ pairs[:-1]) >= 1 << bits) + 1
        duplicates = pairs[1:][pairs[1:] == pairs[:-1]]
        starts = _run_starts(duplicates)
        counts = np.diff(starts, append=len(duplicates))
        n_conforming = (
            n_nonempty_groups
            + np.maximum.reduceat(counts, _run_starts(duplicates[starts] >> bits)).sum()
        )
    return (
        n_singletons + n_records,
        n_singletons + n_nonempty_groups,
        n_records - n_conforming,
    )


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def _measure_split_groups(
    blocks_df: DataFrame, rules_df: DataFrame, widths: list[int]
) -> DataFrame:
    """Compute exact rule metrics over the records whose anchor value is split. Each aggregation reduces map-side."""
    left = F.transform("left", lambda number: _extract_code(number, widths))
    right = _extract_code(F.col("right"), widths)
    pairs_df = blocks_df.filter("is_cut").join(F.broadcast(rules_df), "anchor")
    pairs_df = pairs_df.select("rule", left.alias("left"), right.alias("right"))
    counts_df = (
        pairs_df.filter(F.forall("left", F.isnotnull) & F.isnotnull("right"))
        .groupBy("rule", "left", "right")
        .count()
    )
    groups_df = counts_df.groupBy("rule", "left").agg(
        F.sum("count").alias("size"), F.max("count").alias("majority")
    )
    return groups_df.groupBy("rule").agg(
        F.sum("size"), F.count("*"), F.sum(F.col("size") - F.col("majority"))
    )
