"""Skew-safe ordered series: positions, trailing row frames and carried regimes.

A plain ``Window.partitionBy("symbol")`` sorts each symbol in one task, so one
hot symbol holding a third of all rows would pin a third of the job on a
single core. The operators here never partition by the symbol alone:

1. **Position.** All rows are sorted over the cluster by key and order, in
   ranges of about equal size that Spark samples, and stored with their place.
   A small summary of each range's first place and count per key shows how far
   places must be shifted to give the row's 0-based position within its key.
   Ranges may begin anywhere, so it doesn't matter how dense a key is.
2. **Trailing frames.** Positions cut each key into fixed-size blocks of
   ``block_rows``. The last ``halo`` rows of every block are also sent to the
   next block, so a trailing frame of ``n`` rows over ``(key, block)`` sees
   exactly the rows it would see over the whole key. Work per task is
   bounded by ``block_rows`` whatever the key's size, and a frame sum is a
   difference of running totals, so its cost does not grow with ``n``.
3. **Carried regime.** The regime after a row is the last non-NULL code at or
   before it. Each block computes it locally, in the order its frames were
   summed in; a per-block summary, windowed over blocks only, supplies the code
   carried in from earlier blocks.

Rows are so moved twice: once into order and once into blocks. The summaries
have one row per key and range or block, and are sent to the rows.

Prices are summed as exact integer units (``price_units``), so averages and
their comparison are exact for decimals of up to six places.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import PRICE_SCALE, price_units

# Rows per block of the trailing-frame and regime passes. A block is sorted in
# one task; small blocks spread a busy symbol and keep running totals small.
DEFAULT_BLOCK_ROWS = 1 << 17

POS = "_pos"
BLOCK = "_blk"

_UNBOUNDED = Window.unboundedPreceding


def _checkpointed(df: DataFrame, _name: str) -> DataFrame:
    return df.checkpoint()


def add_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], stage: Callable[[DataFrame, str], DataFrame] | None = None
) -> DataFrame:
    """Add ``_pos``, the 0-based position of each row within its key by ``order``.

    The sorted rows are stored with ``stage(df, "sorted")``, or else in the
    session's checkpoint folder, since sampled ranges may differ from one
    computation to the next. Rows that tie in ``order`` get any order, for good.
    """
    keys = list(keys)
    in_order = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    placed = (stage or _checkpointed)(in_order.withColumn("_place", F.monotonically_increasing_id()), "sorted")
    placed = placed.withColumn("_range", F.shiftright("_place", 33))
    ranges = placed.groupBy(*keys, "_range").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(_UNBOUNDED, -1)
    shift = F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")
    return (
        placed.join(F.broadcast(ranges.select(*keys, "_range", shift.alias("_shift"))), [*keys, "_range"])
        .withColumn(POS, F.col("_place") + F.col("_shift"))
        .drop("_place", "_range", "_shift")
    )


def add_block_sums(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    sizes: Sequence[int],
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Trailing sums and non-NULL counts of ``value`` over ``(key, block)`` partitions.

    For every ``n`` in ``sizes`` adds ``_s<n>`` (sum of the non-NULL values
    among the current row and the ``n - 1`` before it; 0 when there are none)
    and ``_n<n>`` (their count). Each is a running total minus the same total
    ``n`` rows back, so a row costs the same whatever ``n`` is; a sliding
    frame would re-add all ``n`` rows for every row. ``value`` must be an
    integral column so the differences are exact. Totals count from the
    block's first value, so they stay small however high the values are.
    Needs ``_pos``; adds
    ``_blk``. Halo copies are removed before returning, so there is one row
    per input row.
    """
    halo = max(sizes) - 1
    if block_rows <= halo:
        raise ValueError(f"block_rows ({block_rows}) must exceed the halo ({halo})")
    keys = list(keys)
    pos = F.col(POS)
    home = F.floor(pos / F.lit(block_rows)).cast("long")
    in_tail = (pos % F.lit(block_rows)) >= F.lit(block_rows - halo)
    targets = F.when(in_tail & F.lit(halo > 0), F.array(home, home + 1)).otherwise(F.array(home))
    spread = df.withColumn("_value", value).withColumn(BLOCK, F.explode(targets))
    w = Window.partitionBy(*keys, BLOCK).orderBy(POS)
    running = w.rowsBetween(_UNBOUNDED, 0)
    first = F.coalesce(F.first("_value", ignorenulls=True).over(running), F.lit(0))
    spread = spread.select("*", first.alias("_base"), F.count("_value").over(running).alias("_rc"))
    above = F.coalesce(F.col("_value") - F.col("_base"), F.lit(0))
    spread = spread.select("*", F.coalesce(F.sum(above).over(running), F.lit(0)).alias("_rs"))
    sizes = sorted(set(sizes))
    spread = spread.select("*", *[F.lag(f"_r{x}", n, 0).over(w).alias(f"_{x}{n}") for n in sizes for x in "sc"])
    counted = spread.where(F.col(BLOCK) == home).withColumns({f"_n{n}": F.col("_rc") - F.col(f"_c{n}") for n in sizes})
    summed = counted.withColumns({f"_s{n}": F.col("_rs") - F.col(f"_s{n}") + F.col("_base") * F.col(f"_n{n}") for n in sizes})
    return summed.drop("_value", "_base", "_rs", "_rc", *[f"_c{n}" for n in sizes])


def exact_comparison(sum_a: Column, n_a: Column, sum_b: Column, n_b: Column) -> Column:
    """Sign of mean(a) - mean(b) from integer sums and counts; NULL if either mean is."""
    return F.when((n_a > 0) & (n_b > 0), F.signum(sum_a * n_b - sum_b * n_a).cast("int"))


def mean_of_units(total: Column, n: Column, scale: int = PRICE_SCALE) -> Column:
    """Mean price from a sum of integer units and a count; NULL for an empty frame."""
    return F.when(n > 0, total.cast("double") / (n * F.lit(10**scale)).cast("double"))


def add_moving_averages(
    df: DataFrame,
    keys: Sequence[str],
    price: str,
    fast_rows: int = 11,
    slow_rows: int = 41,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add ``sma_fast``, ``sma_slow`` and ``cmp`` over trailing row frames of each key.

    Each average is the mean of the non-NULL prices among the current row and
    the ``rows - 1`` rows before it; NULL rows take a slot but are not
    averaged. ``cmp`` is the exact sign of fast minus slow. Needs ``_pos``.
    """
    out = add_block_sums(df, keys, price_units(F.col(price)), (fast_rows, slow_rows), block_rows)
    sf, nf = F.col(f"_s{fast_rows}"), F.col(f"_n{fast_rows}")
    ss, ns = F.col(f"_s{slow_rows}"), F.col(f"_n{slow_rows}")
    out = (
        out.withColumn("sma_fast", mean_of_units(sf, nf))
        .withColumn("sma_slow", mean_of_units(ss, ns))
        .withColumn("cmp", exact_comparison(sf, nf, ss, ns))
    )
    temp = {f"{p}{n}" for n in (fast_rows, slow_rows) for p in ("_s", "_n")}
    return out.drop(*temp)


def seed_code(cmp: Column) -> Column:
    """Regime code a seed row sets: +1 (higher) for cmp 1, -1 (lower) for 0 or -1, NULL for NULL."""
    return F.when(cmp == 1, F.lit(1)).when(cmp.isin(0, -1), F.lit(-1))


def move_code(cmp: Column) -> Column:
    """Regime code a later row sets: its non-zero cmp; a tie or NULL keeps the regime."""
    return F.when(cmp != 0, cmp)


def row_code() -> Column:
    """The code that each row sets by its ``cmp``, each key's first row as its seed. Needs ``_pos``."""
    return F.when(F.col(POS) == 0, seed_code(F.col("cmp"))).otherwise(move_code(F.col("cmp")))


def carry_codes(
    df: DataFrame, keys: Sequence[str], codes: dict[str, Column], stage: Callable[[DataFrame, str], DataFrame] | None = None
) -> DataFrame:
    """Carry several regime codes forward over the same ordering in one pass.

    Each entry of ``codes`` is +1/-1 where a row sets that regime and NULL
    where it keeps it. For every name adds ``<name>_after`` (the last non-NULL
    code at or before the row) and ``<name>_before`` (strictly before it).
    All codes share one sort of each ``(key, block)`` partition, one per-block
    summary and one join of the carried codes. Rows and summary are read from
    what ``stage(df, "carried")`` stores. Needs ``_pos`` and ``_blk``.
    """
    keys = list(keys)
    names = list(codes)
    coded = df.select("*", *[c.alias(f"_c_{n}") for n, c in codes.items()])
    w = Window.partitionBy(*keys, BLOCK).orderBy(POS)
    local = []
    for n in names:
        local.append(F.last(f"_c_{n}", ignorenulls=True).over(w.rowsBetween(_UNBOUNDED, 0)).alias(f"_la_{n}"))
        local.append(F.last(f"_c_{n}", ignorenulls=True).over(w.rowsBetween(_UNBOUNDED, -1)).alias(f"_lb_{n}"))
    coded = coded.select("*", *local).drop(*[f"_c_{n}" for n in names])
    coded = stage(coded, "carried") if stage else coded
    blocks = coded.groupBy(*keys, BLOCK).agg(*[F.max_by(f"_la_{n}", POS).alias(f"_bl_{n}") for n in names])
    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(_UNBOUNDED, -1)
    carry = blocks.select(
        *keys, BLOCK, *[F.last(f"_bl_{n}", ignorenulls=True).over(earlier).alias(f"_cy_{n}") for n in names]
    )
    joined = coded.join(F.broadcast(carry), [*keys, BLOCK])
    out = joined.select(
        "*",
        *[F.coalesce(f"_la_{n}", f"_cy_{n}").alias(f"{n}_after") for n in names],
        *[F.coalesce(f"_lb_{n}", f"_cy_{n}").alias(f"{n}_before") for n in names],
    )
    temp = [f"{p}_{n}" for n in names for p in ("_la", "_lb", "_cy")]
    return out.drop(*temp)


def count_moves(df: DataFrame, keys: Sequence[str], codes: Sequence[str]) -> DataFrame:
    """Per key, how often each regime moves up (``<name>_up``: lower to higher) and down (``<name>_down``).

    ``codes`` are columns as in :func:`carry_codes`. Blocks count the moves
    inside them; their first and last codes show those from block to block, so
    no row is stored or read again. Needs ``_pos`` and ``_blk``.
    """
    before = Window.partitionBy(*keys, BLOCK).orderBy(POS).rowsBetween(_UNBOUNDED, -1)
    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(_UNBOUNDED, -1)
    last = lambda n, over: F.last(n, ignorenulls=True).over(over)
    moves = lambda a, b: {"up": (a == -1) & (b == 1), "down": (a == 1) & (b == -1)}
    inside, between, totals = [], [], []
    for n in codes:
        code, held = F.col(n), F.col(f"_b_{n}")
        inside += [F.count(F.when(moved, 1)).alias(f"_{way}_{n}") for way, moved in moves(held, code).items()]
        inside.append(F.max(F.when(held.isNull(), code)).alias(f"_first_{n}"))
        inside.append(F.max_by(n, F.when(code.isNotNull(), F.col(POS))).alias(f"_last_{n}"))
        between.append(last(f"_last_{n}", earlier).alias(f"_b_{n}"))
        for way, moved in moves(held, F.col(f"_first_{n}")).items():
            totals.append((F.sum(f"_{way}_{n}") + F.count(F.when(moved, 1))).alias(f"{n}_{way}"))
    rows = df.select(*keys, BLOCK, POS, *codes)
    blocks = rows.select("*", *[last(n, before).alias(f"_b_{n}") for n in codes]).groupBy(*keys, BLOCK).agg(*inside)
    return blocks.select("*", *between).groupBy(*keys).agg(*totals)


def _regime_and_action(before: Column, after: Column) -> dict[str, Column]:
    """``regime`` after a row and its ``action``, from the codes before and after it."""
    action = (
        F.when(before.isNull(), F.lit("hold"))
        .when((before == -1) & (after == 1), F.lit("buy"))
        .when((before == 1) & (after == -1), F.lit("sell"))
        .otherwise(F.lit("hold"))
    )
    return {"regime": F.when(after == 1, "higher").when(after == -1, "lower"), "action": action}


def last_rows(df: DataFrame, keys: Sequence[str], code: Column) -> DataFrame:
    """Each key's last row, with the ``regime`` and ``action`` that :func:`add_regimes` would give it.

    Blocks hand on only their last row and last code, so no other row is
    stored or moved. Needs ``_pos`` and ``_blk``.
    """
    before = Window.partitionBy(*keys, BLOCK).orderBy(POS).rowsBetween(_UNBOUNDED, -1)
    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(_UNBOUNDED, -1)
    fields = [c for c in df.columns if c not in {*keys, BLOCK, POS}]
    coded = df.withColumn("_code", code).withColumn("_held", F.last("_code", ignorenulls=True).over(before))
    blocks = coded.groupBy(*keys, BLOCK).agg(
        F.max_by(F.struct(POS, *fields, "_code", "_held"), POS).alias("_row"),
        F.max_by("_code", F.when(F.col("_code").isNotNull(), F.col(POS))).alias("_last"),
    )
    carried = blocks.select(*keys, BLOCK, "_row", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    last = carried.groupBy(*keys).agg(F.max_by(F.struct("_row", "_carried"), BLOCK).alias("_l")).select(*keys, "_l._row.*", "_l._carried")
    held = F.coalesce("_held", "_carried")
    return last.withColumns(_regime_and_action(held, F.coalesce(F.col("_code"), held))).drop("_code", "_held", "_carried")


def add_regimes(
    df: DataFrame, keys: Sequence[str], code: Column, stage: Callable[[DataFrame, str], DataFrame] | None = None
) -> DataFrame:
    """Carry the last non-NULL ``code`` forward and derive regime and action.

    ``code`` is +1/-1 where a row sets the regime and NULL where it keeps it.
    Adds ``regime`` (after the row: ``higher``, ``lower`` or NULL),
    ``_before`` (the code before the row) and ``action``: ``buy`` on a move
    from lower to higher, ``sell`` from higher to lower, else ``hold`` (also
    when the regime was NULL before). Needs ``_pos`` and ``_blk``.
    """
    carried = carry_codes(df, keys, {"_code": code}, stage)
    before = F.col("_code_before")
    found = _regime_and_action(before, F.col("_code_after"))
    return (
        carried.withColumn("regime", found["regime"])
        .withColumn("_before", before)
        .withColumn("action", found["action"])
        .drop("_code_after", "_code_before")
    )


def crossover_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    price: str,
    fast_rows: int = 11,
    slow_rows: int = 41,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    stage: Callable[[DataFrame, str], DataFrame] | None = None,
) -> DataFrame:
    """Averages, cmp, regime and action with each key's first row as its seed.

    The seed row (``_pos == 0``) is returned too; callers drop it to emit only
    decisions. The sorted rows and the averages are each read more than once;
    ``stage(df, name)`` may store them as tables, so each is computed once and
    the lineage is cut.
    """
    positioned = add_position(df, keys, order, stage)
    with_ma = add_moving_averages(positioned, keys, price, fast_rows, slow_rows, block_rows)
    return add_regimes(with_ma, keys, row_code(), stage)
