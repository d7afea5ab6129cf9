"""Gap-free row numbers, identity keys and sequence keys at scale.

A plain ``row_number()`` over an unpartitioned window moves every row into one
task.  ``number_rows`` instead

1. range-partitions the rows on the sort key plus a per-row tie-breaker, so
   even millions of identical rows (or one hot group) spread over many
   partitions; only the beginning of long text takes part in choosing the
   ranges, because Spark collects a sample of their bounds on its driver;
2. sorts within partitions and checkpoints the result to the shared
   checkpoint folder, which fixes the range assignment and the order once,
   whatever happens to executors later;
3. counts rows per (group, partition) -- a table of at most
   ``groups + partitions`` rows -- and turns the counts into running offsets;
4. adds each row's position inside its partition to its offset.

Only steps 1-2 move data; the offsets are joined back without another shuffle
of the rows.  Monotonic ids are used only as positions inside a checkpointed
partition, so their gaps never reach the output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from govtables.schemas import SEQUENCE_LIMIT
from govtables.session import checkpoint_dir

_TIE = "__tie"
_PART = "__part"
_POS = "__pos"
_CNT = "__cnt"
_FIRST = "__first"
_BASE = "__base"
_LOW_BITS = (1 << 33) - 1
_CUT = "__cut"
#: Characters of a text key that take part in choosing ranges.
RANGE_PREFIX = 128


def _num_partitions(df: DataFrame, requested: int | None, materialized: bool = False) -> int:
    """Range partitions for ``df``: its size over the advisory partition size
    (the target adaptive execution uses), at least two.

    For a plain scan the plan's size statistic is exact enough.  For anything
    else the estimate can be far off (joins multiply estimates), so a
    ``materialized`` (checkpointed) input is counted instead and sized at the
    schema's row width.
    """
    if requested:
        return max(1, int(requested))
    conf = df.sparkSession.conf
    advisory = _bytes(conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64MB"))
    try:
        if materialized:
            size = df.count() * int(df._jdf.schema().defaultSize())
        else:
            size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return max(2, int(conf.get("spark.sql.shuffle.partitions", "200")))
    return int(max(2, -(-size // advisory)))


def _bytes(text: str) -> int:
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    t = text.strip().lower()
    num = t.rstrip("kmgb")
    return int(float(num) * units.get(t[len(num):] or "b", 1))


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    name: str = "row_no",
    partition_by: Sequence[str] = (),
    start: int = 1,
    num_partitions: int | None = None,
    stable_input: bool = False,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps, in ``order_by`` order.

    Numbering restarts for each ``partition_by`` group.  All keys sort
    ascending with NULLs first.  Rows tied on ``order_by`` are ordered by their
    remaining columns, so only rows identical in every column take their
    numbers in an arbitrary order.  The result equals a single-partition
    ``row_number`` of the same order, whatever the input partitioning.

    The tie-breaker separating identical rows is a row position, which must
    not change if a task is re-run.  Unless ``stable_input`` says the input is
    a plain file scan (fixed splits, fixed order), the input is checkpointed
    first so that positions come from fixed files.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    part, order = list(partition_by), list(order_by)
    rest = [c for c in df.columns if c not in part and c not in order]
    sortable = [c for c in rest if _orderable(df.schema[c].dataType)]
    keys = part + order + sortable
    staged = stage_ranges(df, keys, num_partitions, stable_input)
    located = staged.withColumn(_PART, F.spark_partition_id()).withColumn(
        _POS, F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))
    )
    counts = located.groupBy(*part, _PART).agg(
        F.count(F.lit(1)).alias(_CNT), F.min(_POS).alias(_FIRST)
    )
    running = Window.partitionBy(*part).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn(_BASE, F.coalesce(F.sum(_CNT).over(running), F.lit(0))).drop(_CNT)
    # without groups, one row per partition: bounded by the partition count
    keyed = offsets.select(*[F.col(c).alias(f"__of_{c}") for c in part + [_PART]], _BASE, _FIRST)
    same = [F.col(c).eqNullSafe(F.col(f"__of_{c}")) for c in part + [_PART]]  # NULL is a group like any other
    numbered = located.join(keyed if part else F.broadcast(keyed), same, "inner").withColumn(
        name, (F.lit(start) + F.col(_BASE) + F.col(_POS) - F.col(_FIRST)).cast("long")
    )
    return numbered.select(*df.columns, name)


def stage_ranges(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None, stable_input: bool = False
) -> DataFrame:
    """Range-partition ``df`` on ``keys`` plus a per-row tie-breaker, sort each
    partition and checkpoint it.  Rows equal on every key (a hot group) are
    told apart by the tie-breaker, so they spread over as many partitions as
    their share of the data calls for.  The exception are rows that agree up to
    the first ``RANGE_PREFIX`` characters of a longer text: they share a range."""
    keys = list(keys)
    source = df if stable_input else df.checkpoint(eager=True)
    n = _num_partitions(source, num_partitions, materialized=not stable_input)
    order = [F.col(k).asc_nulls_first() for k in keys + [_TIE]]
    tied = source.withColumn(_TIE, F.monotonically_increasing_id())
    cut, bounds = range_bounds(tied, keys + [_TIE])
    return (
        tied.withColumn(_CUT, cut)
        .repartitionByRange(n, *bounds)
        .sortWithinPartitions(*order)
        .drop(_CUT)
        .checkpoint(eager=True)
    )


def range_bounds(df: DataFrame, keys: Sequence[str]) -> tuple[Column, list[Column]]:
    """Narrow sort keys that never contradict the order of ``keys``.

    Text longer than ``RANGE_PREFIX`` is compared by its beginning, and after
    the first such text the later keys are left out, as they must not decide
    before its end does.  Returns the place of that text (column ``__cut``) and
    the sort keys that use it.
    """
    texts = [i for i, k in enumerate(keys) if isinstance(df.schema[k].dataType, T.StringType)]
    if not texts:
        return F.lit(len(keys)), [F.col(k).asc_nulls_first() for k in keys]
    long = [F.when(F.char_length(F.col(keys[i])) > RANGE_PREFIX, F.lit(i)) for i in texts]
    bounds = []
    for i, key in enumerate(keys):
        value = F.left(F.col(key), F.lit(RANGE_PREFIX)) if i in texts else F.col(key)
        bounds.append(F.when(F.col(_CUT) >= i, value).asc_nulls_first())
        if i in texts:
            bounds.append((F.col(_CUT) == i).asc())  # the whole text sorts before a longer one
    return F.coalesce(*long, F.lit(len(keys))), bounds


def _orderable(t: T.DataType) -> bool:
    if isinstance(t, T.MapType):
        return False
    if isinstance(t, T.ArrayType):
        return _orderable(t.elementType)
    if isinstance(t, T.StructType):
        return all(_orderable(f.dataType) for f in t.fields)
    return True


def append_with_identity(
    rows: DataFrame,
    order_by: Sequence[str],
    key: str = "user_id",
    existing_max: int | Column = 0,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Give appended rows the next identity integers after ``existing_max``.

    ``existing_max`` is the highest identity already used (a number, or a
    column holding it per ``partition_by`` group).  Keys are gap-free and
    follow ``order_by``; identical rows still get distinct keys.
    """
    numbered = number_rows(rows, order_by, name="__rank", partition_by=partition_by)
    base = existing_max if isinstance(existing_max, Column) else F.lit(int(existing_max))
    return numbered.withColumn(key, (base + F.col("__rank")).cast("int")).drop("__rank")


def assign_sequence(
    rows: DataFrame,
    order_by: Sequence[str],
    key: str = "new_id",
    start: int = 1,
    step: int = 1,
    limit: int = SEQUENCE_LIMIT,
) -> DataFrame:
    """Draw keys ``start + (rank - 1) * step`` from a bounded sequence.

    Keys are ``decimal(24,0)``.  A key outside ``[-limit, limit]`` fails the
    job, as exhausting a declared sequence does.
    """
    if step == 0:
        raise ValueError("a sequence step cannot be zero")
    numbered = number_rows(rows, order_by, name="__rank")
    dec = T.DecimalType(24, 0)
    value = (
        F.lit(start).cast(dec) + (F.col("__rank").cast(dec) - F.lit(1).cast(dec)) * F.lit(step).cast(dec)
    ).cast(dec)
    checked = F.when(
        (value > F.lit(limit).cast(dec)) | (value < F.lit(-limit).cast(dec)),
        F.raise_error(F.lit(f"sequence exhausted: a key falls outside +/-{limit}")).cast(dec),
    ).otherwise(value)
    return numbered.withColumn(key, checked).drop("__rank")


def sequence_next_value(start: int, step: int, rows: int) -> int:
    """The next unused value after ``rows`` keys were drawn."""
    return start + rows * step


def running_offsets(
    counts: DataFrame, key: str, weight: str, name: str = "offset", num_partitions: int | None = None
) -> DataFrame:
    """Exclusive running sum of ``weight`` in ``key`` order (unique keys).

    The same pattern as ``number_rows``: range partitions fixed by a
    checkpoint, per-partition totals (one row per partition), then a running
    sum inside each partition.  No step holds more than one partition.
    """
    checkpoint_dir(counts.sparkSession)
    counts = counts.checkpoint(eager=True)
    n = _num_partitions(counts, num_partitions, materialized=True)
    staged = (
        counts.repartitionByRange(n, F.col(key).asc_nulls_first())
        .checkpoint(eager=True)
        .withColumn(_PART, F.spark_partition_id())
    )
    totals = staged.groupBy(_PART).agg(F.sum(weight).alias(_CNT))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: bounded by the partition count
    bases = F.broadcast(totals.withColumn(_BASE, F.coalesce(F.sum(_CNT).over(before), F.lit(0))).drop(_CNT))
    inside = Window.partitionBy(_PART).orderBy(F.col(key).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return (
        staged.join(bases, _PART, "inner")
        .withColumn(name, (F.col(_BASE) + F.coalesce(F.sum(weight).over(inside), F.lit(0))).cast("long"))
        .drop(_PART, _BASE)
    )


def running_maximum(df: DataFrame, group: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """``df`` with the greatest ``value`` of the rows before each one in its ``group``, NULL for the first.

    Maxima of ranges come first and are carried over, one row for each group
    and range; then rows are compared inside their range.  A group that holds
    most rows is spread over many ranges.
    """
    checkpoint_dir(df.sparkSession)
    staged = stage_ranges(df, [group, *order]).withColumn(_PART, F.spark_partition_id())
    tops = staged.groupBy(group, _PART).agg(F.max(value).alias("__top"))
    earlier = Window.partitionBy(group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select(group, _PART, F.max("__top").over(earlier).alias("__carried"))
    inside = Window.partitionBy(group, _PART).orderBy(*order, _TIE).rowsBetween(Window.unboundedPreceding, -1)
    return staged.join(carried, [group, _PART]).select(
        *df.columns, F.greatest("__carried", F.max(value).over(inside)).alias(name)
    )


def with_previous(
    df: DataFrame, group: str, order: Sequence[str], fields: Sequence[str], name: str, stable_input: bool = False
) -> DataFrame:
    """``df`` with each row's number ``name`` in its ``group``, and ``fields`` of the row just before it.

    The latter come in the struct ``previous``, NULL for the first row; rows
    without a group are left out.  Neighbours are compared inside ranges, and
    only the last row of each range is carried to the next, so a group that
    holds most rows is spread over many tasks and never joined with itself.
    """
    checkpoint_dir(df.sparkSession)
    staged = stage_ranges(df, [group, *order], stable_input=stable_input).withColumn(_PART, F.spark_partition_id())
    values = F.struct(*fields)
    ends = staged.groupBy(group, _PART).agg(
        F.count(F.lit(1)).alias(_CNT), F.max_by(values, F.struct(*order, _TIE)).alias("__end")
    )
    ranges = Window.partitionBy(group).orderBy(_PART)
    carried = ends.select(
        group, _PART, F.lag("__end").over(ranges).alias("__carried"),
        F.coalesce(F.sum(_CNT).over(ranges.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(_BASE),
    )
    inside = Window.partitionBy(group, _PART).orderBy(*order, _TIE)
    return staged.join(carried, [group, _PART]).select(
        *df.columns, (F.col(_BASE) + F.row_number().over(inside)).alias(name),
        F.coalesce(F.lag(values).over(inside), "__carried").alias("previous"),
    )
