"""Mixing sources to target weights by entropy balancing. Only built-in functions are used.

After Hainmueller, "Entropy balancing for causal effects", 2012. Of all document rates that give each source its
target number of words, those nearest in relative entropy to "every document once" are exponentially tilted:
``min(max_copies, exp(tilt * size))``, with one tilt per source. The tilts minimise a convex dual, whose gradient is
the words taken less the target. Sources share no documents, so the Hessian is diagonal and a Newton step is one
aggregation. Nothing per source or per document is collected, and no step puts a source's documents in one task.
"""

from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.frames import (
    document_key,
    join_lookup,
    join_one_document_per_key,
    string_or_empty,
    workspace,
)
from orderloom.operators.frames import create_literal_df, collect_scalar
from orderloom.operators.ordered import OrderedRows, add_row_numbers
from orderloom.sources.scratch import Workspace, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_NEWTON_STEPS = 60
# Rounding makes up for what the rates miss, so they need not come closer to a target than this share of it.
TOLERANCE = 1e-3

Weights = Mapping[str | None, float] | Sequence[float]


def _stratum_key() -> Column:
    """A name for the source that is never null, and that sorts by code point with the null source last."""
    return F.coalesce(
        F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("~")
    ).alias("stratum")


def _assign_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        given = create_literal_df(
            sources.sparkSession, rows, "source string, weight double"
        )
        return sources.join(
            given.select(_stratum_key(), "weight"), "stratum", "left"
        ).fillna({"weight": 0.0})
    cycle = F.array(*[F.lit(float(weight)) for weight in weights])
    ranked = add_row_numbers(sources, ["stratum"], "rank", start=0).rows
    return ranked.withColumn(
        "weight", cycle[(F.col("rank") % len(weights)).cast("int")]
    ).drop("rank")


def _allocate_budget(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's ``target``: its weight times a common level, but no more than it can give.

    Sources run out in the order of limit over weight. Supposing that the first k have run out gives a level
    for each k, and the highest of these is the true one.
    """
    weight = F.col("weight")
    limit = F.col("source_size") * max_copies
    words, all_weight = sources.agg(
        F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.sum(weight))
    ).first()
    ordered = OrderedRows.sort(
        sources.where(weight > 0).withColumn("ratio", limit / weight),
        ["ratio", "stratum"],
    )
    sums = (
        ordered.with_running_sum("limits", limit)
        .with_running_sum("weights", weight)
        .rows
    )
    words_left = budget * words - (F.col("limits") - limit)
    weight_left = F.greatest(all_weight - (F.col("weights") - weight), weight)
    level = collect_scalar(sums, F.max(words_left / weight_left)) or 0.0
    return sources.withColumn("target", F.least(limit.cast("double"), weight * level))


def _is_target_at_bound(max_copies: int) -> Column:
    """Whether the target leaves no choice, because it takes nothing or everything that the source can give."""
    return (F.col("target") == 0) | (
        F.col("target") >= F.col("source_size") * max_copies
    )


def _sampling_rate(max_copies: int) -> Column:
    exponent = F.col("tilt") * F.col("lever")
    return (
        F.when((F.col("target") == 0) | (F.col("size") == 0), 0.0)
        .when(
            _is_target_at_bound(max_copies) | (exponent > log(max_copies)),
            float(max_copies),
        )
        .otherwise(F.least(F.exp(exponent), F.lit(float(max_copies))))
    )


def _newton_step(cells: DataFrame, duals: DataFrame, max_copies: int) -> DataFrame:
    """Move every unsettled tilt. ``low`` and ``high`` enclose the solution, and a step that leaves them bisects."""
    tilt = F.col("tilt")
    target = F.col("target")
    taken = F.col("taken")
    words = F.col("words") * _sampling_rate(max_copies)
    below_cap = tilt * F.col("lever") <= log(max_copies)
    measured = (
        join_lookup(cells, duals, ["stratum"], spread_by="size")
        .groupBy("stratum", "source_size", "target", "tilt", "low", "high")
        .agg(
            F.sum(words).alias("taken"),
            F.sum(F.when(below_cap, words * F.col("lever"))).alias("curvature"),
        )
    )
    low = F.when(taken < target, tilt).otherwise(F.col("low"))
    high = F.when(taken > target, tilt).otherwise(F.col("high"))
    # Stepping on the logarithm of the words taken, which is nearly linear in the tilt, saves most iterations.
    step = tilt + F.log(F.try_divide(target, taken)) * F.try_divide(
        taken, F.col("curvature")
    )
    settled = _is_target_at_bound(max_copies) | (
        F.abs(taken - target) <= TOLERANCE * target
    )
    moved = (
        F.when(settled, tilt)
        .when((step > low) & (step < high), step)
        .otherwise((low + high) / 2)
    )
    stepped = measured.withColumns(
        {"tilt": moved, "low": low, "high": high, "settled": settled}
    )
    return stepped.drop("taken", "curvature")


def _solve_tilts(
    sized: DataFrame, targets: DataFrame, max_copies: int, work: Workspace
) -> DataFrame:
    """Documents of equal source and size have equal rates, so the iterations read just one row for them."""
    cells = work.write(
        sized.groupBy("stratum", "size", "lever").agg(F.sum("size").alias("words"))
    )
    lowest = F.least(F.log(F.try_divide("target", "source_size")), F.lit(0.0)) - 1
    duals = work.write(
        targets.withColumns(
            {"tilt": F.lit(0.0), "low": lowest, "high": F.lit(log(max_copies) + 1)}
        )
    )
    for _ in range(MAX_NEWTON_STEPS):
        duals, earlier = work.write(_newton_step(cells, duals, max_copies)), duals
        work.release(earlier)
        if collect_scalar(duals, F.count_if(~F.col("settled"))) == 0:
            return duals.select("stratum", "source_size", "target", "tilt")
    raise ArithmeticError(
        f"The rates did not settle within {MAX_NEWTON_STEPS} Newton steps"
    )


def _round_rates_to_copies(rated: DataFrame, seed: int, work: Workspace) -> DataFrame:
    """Add ``copies``: the rate rounded down, plus one for as many documents as it takes to fill the target.

    Those are drawn by Pareto order sampling (Rosén, 1997), with the fraction of its rate as a document's chance.
    Repeats of a row draw alike, and their ``row`` numbers let any number of them span many tasks.
    """
    whole, size = F.floor("rate"), F.col("size")
    fraction = F.col("rate") - whole
    draw = (F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 12) + 0.5) / 2.0**52
    turn = F.coalesce(
        F.log(draw / (1 - draw)) - F.log(fraction / (1 - fraction)), F.lit(float("inf"))
    )
    queued = OrderedRows.sort(
        rated.withColumn("turn", turn), ["turn", "key", "row"], ["stratum"]
    )
    lacking = queued.rows.groupBy("stratum").agg(
        (F.max("target") - F.sum(whole * size)).alias("lacking")
    )
    rows = join_lookup(
        queued.with_running_sum("so_far", size).rows,
        work.write(lacking),
        ["stratum"],
        spread_by="row",
    )
    rounds_up = (fraction > 0) & (F.col("so_far") - size / 2 <= F.col("lacking"))
    return rows.withColumn("copies", (whole + rounds_up.cast("long")).cast("int"))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    size_power: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """How often a mix of ``budget`` times the corpus's words takes each row of ``doc_id``, ``source`` and ``text``.

    ``weights`` maps sources to weights, where a source not named weighs nothing, or is a sequence that is dealt out
    again and again to the sources in code point order. Null is a source, the last. No target exceeds ``max_copies``
    times its source's words; the excess is shared by weight among the others.

    The tilt multiplies ``size ** size_power``. At 1, entropy is counted in documents, so the mix reaches its targets
    mostly by repeating and dropping long ones. At 0 it is counted in words, and a source has a single rate.

    Returns one row per input row: ``key``, ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``rate``,
    ``copies`` and ``taken``. A source misses its target by half a document, or ``TOLERANCE``, at most. Null and
    empty texts have size 0 and no copies, and repeated rows count separately. Equal seeds give equal plans.
    """
    given = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not given or min(*given, budget, size_power) < 0 or max_copies < 1:
        raise ValueError(
            "A mix needs weights, at least one copy, and no negative weight, budget or power"
        )
    with workspace(docs.sparkSession) as work:
        size = F.regexp_count(string_or_empty("text"), F.lit(WORD_PATTERN)).cast("long")
        sized = docs.select(
            document_key("source").alias("key"),
            "source",
            _stratum_key(),
            size.alias("size"),
        )
        sized = work.write(sized.withColumn("row", F.monotonically_increasing_id()))
        sized = sized.withColumn("lever", F.pow("size", F.lit(size_power)))
        sources = work.write(
            sized.groupBy("stratum").agg(F.sum("size").alias("source_size"))
        )
        tilts = _solve_tilts(
            sized,
            _allocate_budget(
                _assign_source_weights(sources, weights), budget, max_copies
            ),
            max_copies,
            work,
        )
        rated = join_lookup(sized, tilts, ["stratum"], spread_by="row").withColumn(
            "rate", _sampling_rate(max_copies)
        )
        plan = _round_rates_to_copies(rated, seed, work).withColumn(
            "taken", F.col("copies") * F.col("size")
        )
        columns = [
            "key",
            "key.doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "rate",
            "copies",
            "taken",
        ]
        return materialize(plan.select(columns))


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, as often as its ``plan`` takes them and with copies scattered."""
    copies = materialize(
        plan.where(F.col("copies") > 0)
        .groupBy("key")
        .agg(F.sum("copies").alias("copies"))
    )
    taken = join_one_document_per_key(docs, document_key("source"), copies)
    repeated = taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    scattered = repeated.select(
        "row", F.xxhash64("key", "copy").alias("turn")
    ).repartition("turn")
    return scattered.sortWithinPartitions("turn").select("row.*")
