"""Mixing sources to target weights by Pfair scheduling.

Each source is cut into blocks of about equal size, and every slot of the mix takes one block.  A source with weight
W out of N owes its block i (from 0) to the slots from floor(i * N / W), its release, to ceil((i + 1) * N / W), its
deadline.  Taking the released block with the earliest deadline meets all deadlines, so after any number of slots each
source is less than one block away from its target, for as long as it has blocks left.  The schedule is worked out
block by block from start to end, over integer weights that are exact to a trillionth of the mix.

Nothing is dropped or repeated.  Where a source runs out, its slots stay empty and the others keep their order;
sources without a target come last (null slot).  Other defined results: a null source is a source like any other;
null texts have size 0; rows with equal ids are placed one by one; an empty table gives no rows.  The columns that
the mix adds replace columns of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_CHARS = 1 << 18
# A source is numbered in parts of about this size, so a hot source is spread over many tasks.
PART_CHARS = 1 << 22
# A corpus of more blocks than this gets larger ones, so that one task can hold the schedule.
MAX_BLOCKS = 1 << 20
# Weights are whole numbers of this share of the mix.  Times a block's number they still fit a long.
RESOLUTION = 1 << 40
# Blocks are scheduled in runs of this length, since an array is copied whenever it grows.
RUN = 1000

ADDED = ("block", "release", "deadline", "slot")


def source_sizes(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Characters per source: (source, size)."""
    return docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(_size(text_col)).alias("size"))


def size_targets(sizes: DataFrame, power: float = 0.5) -> DataFrame:
    """Target weights (source, weight) that grow with a power of each source's size: small sources gain."""
    return sizes.select("source", F.pow("size", F.lit(power)).alias("weight"))


def _size(text_col: str) -> Column:
    return F.coalesce(F.length(text_col), F.lit(0)).cast("long")


def _job(block: str, of: str) -> str:
    """SQL for a block of a source, ordered by deadline."""
    return f"""named_struct(
        'deadline', (({block} + 1) * {of}.period + {of}.w - 1) div {of}.w, 'k', {of}.k,
        'release', {block} * {of}.period div {of}.w, 'block', {block}, 'slot', -1L,
        'w', {of}.w, 'period', {of}.period, 'blocks', {of}.blocks, 'source', {of}.source)"""


# Takes the released block with the earliest deadline, or the next to be released, and puts its successor in its place.
# An aggregate over one element names it; transform would do so too, but copies the whole state.
_STEP = f"""
    if(size(state.next) = 0, state, aggregate(
      array(coalesce(
        array_min(filter(state.next, x -> x.release <= state.free)),
        array_min(transform(state.next, x -> named_struct('release', x.release, 'job', x))).job)),
      state, (state, job) -> named_struct(
        'free', greatest(state.free, job.release) + 1,
        'next', concat(filter(state.next, x -> x.k != job.k),
                       filter(array({_job("(job.block + 1)", "job")}), x -> x.block < x.blocks)),
        'done', array_append(state.done, named_struct(
          'deadline', job.deadline, 'k', job.k, 'release', job.release, 'block', job.block,
          'slot', greatest(state.free, job.release), 'w', job.w, 'period', job.period, 'blocks', job.blocks,
          'source', job.source)))))"""


def schedule(sources: DataFrame) -> DataFrame:
    """The slot of every block: (source, block, release, deadline, slot), from (source, weight, blocks).

    The sources are one row each and meet in one row, over which the blocks are dealt one after another.
    """
    given = sources.where("weight > 0").agg(F.sort_array(F.collect_list(F.struct(
        F.col("weight").cast("double").alias("weight"), "source", F.col("blocks").cast("long").alias("blocks"))))
        .alias("given"))
    # Sums are elements of an outer transform, so that they are not taken again for every source.
    weighed = given.select(F.expr(f"""
        transform(array(aggregate(given, 0D, (sum, x) -> sum + x.weight)), total -> transform(given, (x, k) ->
          named_struct('w', greatest(1L, CAST(round(x.weight / total * {RESOLUTION}) AS long)),
                       'k', k, 'blocks', x.blocks, 'source', x.source)))[0]""").alias("given"))
    periodic = weighed.select(F.expr("""
        transform(array(aggregate(given, 0L, (sum, x) -> sum + x.w)), period -> transform(given, x -> named_struct(
          'w', x.w, 'period', period, 'k', x.k, 'blocks', x.blocks, 'source', x.source)))[0]""").alias("given"))
    first = periodic.select(F.expr(
        f"transform(filter(given, x -> x.blocks > 0), x -> {_job('0L', 'x')})").alias("first"))
    dealt = first.select(F.expr(f"""
        aggregate(
          sequence(0L, aggregate(first, 0L, (sum, x) -> sum + x.blocks) div {RUN}),
          named_struct('free', 0L, 'next', first, 'done', slice(array(first), 1, 0)),
          (all, run) -> aggregate(
            array(aggregate(
              sequence(1, {RUN}), named_struct('free', all.free, 'next', all.next, 'done', slice(first, 1, 0)),
              (state, turn) -> {_STEP})),
            all, (all, ran) -> named_struct(
              'free', ran.free, 'next', ran.next, 'done', array_append(all.done, ran.done))),
          all -> flatten(all.done))""").alias("dealt"))
    # Before a plain explode, Spark would filter by the array's size and so work it out twice.
    return dealt.select(F.explode_outer("dealt").alias("x")).where("x IS NOT NULL").select(
        *(F.col(f"x.{name}").alias(name) for name in ("source", "block", "release", "deadline", "slot")))


def mix(docs: DataFrame, targets: DataFrame | None = None, id_col: str = "doc_id", source_col: str = "source",
        text_col: str = "text") -> DataFrame:
    """Add ``block``, ``release``, ``deadline`` and ``slot``; the mix is the order of ``slot``, then of the id's hash."""
    docs = docs.drop(*ADDED)
    sizes = source_sizes(docs, source_col, text_col)
    # A struct is never null itself, so null sources meet in joins like any other.
    key = lambda column: F.struct(F.col(column).alias("source")).alias("_source")
    keyed = sizes.select(key("source"), "size").crossJoin(F.broadcast(sizes.agg(F.greatest(
        F.lit(BLOCK_CHARS), F.ceil(F.sum("size") / MAX_BLOCKS)).alias("_block_chars"))))
    weights = (size_targets(sizes) if targets is None else targets).select(key("source"), "weight")
    # Targets of sources without documents keep their share of the slots.
    slots = schedule(keyed.join(weights, "_source", "full").select(
        "_source.source", "weight", F.expr("coalesce(size div _block_chars + 1, 0)").alias("blocks"))).select(
        key("source"), "block", "release", "deadline", "slot")
    parts = keyed.select("_source", F.ceil((F.col("size") + 1) / PART_CHARS).alias("_parts"), "_block_chars")
    # One row per source.
    placed = docs.withColumns({
        "_source": key(source_col), "_size": _size(text_col), "_mark": F.xxhash64(id_col)}).join(
        F.broadcast(parts), "_source").withColumn("_part", F.pmod("_mark", "_parts"))
    # Two-level numbering: characters before the part, then before the row inside its part.
    own = ["_source", "_part"]
    offsets = placed.groupBy(*own).agg(F.sum("_size").alias("_total")).select(
        *own, _before("_total", Window.partitionBy("_source").orderBy("_part")).alias("_offset"))
    inside = _before("_size", Window.partitionBy(*own).orderBy("_mark", id_col, "_size"))
    numbered = placed.withColumn("_inside", inside).join(offsets, own)
    # At most MAX_BLOCKS rows and one per source.
    return numbered.withColumn("block", F.expr("(_offset + _inside) div _block_chars")).join(
        F.broadcast(slots), ["_source", "block"], "left").select(*docs.columns, *ADDED)


def _before(value: str, window: Window) -> Column:
    """Sum of the rows before this one."""
    return F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
