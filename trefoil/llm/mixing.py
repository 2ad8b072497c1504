"""Mix sources to target weights by entropy balancing (Hainmueller 2012), in plain Spark SQL.

Of all sampling rates between 0 and a cap that give each source its target word count, the
ones closest in relative entropy to sampling every document once are

    rate = min(cap, exp(tilt * size)),

with one exponential tilt per source. The tilts minimize a convex dual whose gradient is each
source's expected word count minus its target. Sources are disjoint, so the Hessian is diagonal and
a Newton step is one aggregation. Sources stay in DataFrames because there may be millions of them.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    expr,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from trefoil.arguments import require_positive
from trefoil.llm.rows import DOC_ID, pack_columns, unpack_columns
from trefoil.llm.words import word_count
from trefoil.runtime.aggregates import aggregate
from trefoil.runtime.joins import HotKeys, skew_join, stage_with_hot_keys
from trefoil.runtime.ordering import with_running_sums, with_position
from trefoil.runtime.staging import Staged, run_iteration, materialize, stage

# A weight per source, or weights to assign round-robin to the sources, sorted by code point.
Weights = Mapping[str | None, float] | Sequence[float]

_SOURCE_KEY = ["_source"]

# A tilt converges once the expected word count is within this fraction, or half a word, of target.
_TOLERANCE = 1e-6

# After this many Newton steps, fall back to bisection, which is guaranteed to terminate.
_NEWTON_STEPS = 25

# This tilt drives the rate of any non-empty document to the cap; its negation drives it to zero.
_MAX_TILT = "1000D"


def mix_rates(
    docs: DataFrame,
    weights: Weights,
    max_copies: int = 3,
    seed: int = 0,
    keep: Sequence[str] = DOC_ID,
) -> DataFrame:
    """Compute the sampling rate and number of copies for each `(doc_id, text, source)` row.

    The word budget equals the corpus size and is allocated to sources by weight. Each source is
    capped at `max_copies` times its word count, and the excess is redistributed. Returns `size`
    (word count), the source's `source_size` and `target`, `taken` (`copies` times `size`), `rate`
    and `copies` (the rate rounded down or up). A source misses its target by at most half its
    longest document. Longer documents get rates further from 1.

    Null is a separate source and sorts last. Sources missing from a `weights` mapping get weight 0.
    Texts without words are never sampled. Duplicate rows and ids count as separate documents.
    Results are deterministic across runs.
    """
    mixed = _compute_mix(docs, weights, max_copies, seed, keep)
    return unpack_columns(
        mixed, keep, "size", "source_size", "target", "taken", "rate", "copies"
    )


def mix_sources(
    docs: DataFrame, weights: Weights, max_copies: int = 3, seed: int = 0
) -> DataFrame:
    """Return each row of `docs` unchanged, repeated `copies` times as computed by `mix_rates`."""
    mixed = _compute_mix(docs, weights, max_copies, seed, docs.columns)
    return unpack_columns(
        mixed.selectExpr("_kept", "explode(array_repeat(0, copies))"), docs.columns
    )


def _compute_mix(
    docs: DataFrame, weights: Weights, cap: int, seed: int, keep: Sequence[str]
) -> DataFrame:
    require_positive(max_copies=cap)
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    doc_sizes = materialize(
        docs.select(
            pack_columns(keep),
            expr(_source_key("source")).alias("_source"),
            word_count("text").alias("size"),
            uniform.alias("draw"),
            monotonically_increasing_id().alias("place"),
        )
    )
    histogram = materialize(aggregate(doc_sizes, ["_source", "size"], docs="count(*)"))
    source_stats = aggregate(
        histogram,
        _SOURCE_KEY,
        source_docs="sum(docs)",
        source_size="sum(docs * size)",
        mean_size="try_divide(sum(docs * size), sum(docs) FILTER (WHERE size > 0))",
        shortest="min(nullif(size, 0))",
        longest="max(size)",
    )
    sources, hot = stage_with_hot_keys(
        source_stats, _SOURCE_KEY, "source_docs", words="sum(source_size)"
    )
    targets = _allocate_targets(
        _with_weights(sources.frame, weights), sources.totals["words"] or 0, cap
    )
    tilts = _solve_dual(histogram, targets, cap, hot)
    rates = skew_join(doc_sizes, tilts, _SOURCE_KEY, hot=hot).withColumn(
        "rate", expr(_sampling_rate_sql(cap))
    )
    return _sample_copies(rates, hot).withColumn("taken", expr("copies * size"))


def _source_key(source_col: str) -> str:
    """Build SQL for a non-null join key that preserves the source sort order, with nulls last."""
    return f"coalesce('0' || CAST({source_col} AS string), '1')"


def _sampling_rate_sql(cap: int) -> str:
    return f"IF(size = 0, 0D, least({cap}D, exp(tilt * size)))"


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= value < float("inf") for value in values):
        raise ValueError(
            "weights must be one or more finite numbers, none of them negative"
        )
    if isinstance(weights, Mapping):
        pairs = (struct(lit(s).cast("string"), lit(w)) for s, w in zip(weights, values))
        weights_df = sources.sparkSession.range(1).select(inline(array(*pairs)))
        weights_df = weights_df.selectExpr(
            f"{_source_key('col1')} AS _source", "col2 AS weight"
        )
        return sources.join(broadcast(weights_df), _SOURCE_KEY, "left").fillna(
            0.0, ["weight"]
        )
    weight_index = expr(f"CAST((position - 1) % {len(values)} AS int)")
    return with_position(sources, [], _SOURCE_KEY).withColumn(
        "weight", get(lit(values), weight_index)
    )


def _allocate_targets(sources: DataFrame, total_words: int, cap: int) -> DataFrame:
    """Allocate target word counts by water-filling: proportional to weight, up to each source's cap.

    Sources reach their caps in order of words per unit weight. Capping any prefix of that order
    implies a level for the remaining sources, and the true level is the maximum of these.
    """
    weighted = sources.where("weight > 0").withColumn(
        "depth", expr("source_size / weight")
    )
    cumulative = with_running_sums(
        weighted, [], ["depth", "_source"], held="source_size", spent="weight"
    )
    remaining_words = f"{total_words}L - {cap} * (held - source_size)"
    remaining_weight = "greatest(spent_total - spent, 0D) + weight"
    level = (
        cumulative.selectExpr(
            f"max(({remaining_words}) / ({remaining_weight}))"
        ).first()[0]
        or 0.0
    )
    return sources.withColumn(
        "target", least(cap * sources.source_size, level * sources.weight)
    )


def _solve_dual(
    histogram: DataFrame, targets: DataFrame, cap: int, hot: HotKeys
) -> Staged:
    """Solve for each source's `tilt` and `owed`, its word shortfall with all rates rounded down."""
    log_ratio = "ln(try_divide(target, source_size))"
    initial_state = targets.selectExpr(
        "_source",
        "source_size",
        "target",
        f"""CASE WHEN target = 0 THEN -{_MAX_TILT}
                 WHEN target >= {cap} * source_size THEN {_MAX_TILT}
                 ELSE {log_ratio} / mean_size END AS tilt""",
        f"least(try_divide({log_ratio}, shortest), try_divide({log_ratio}, longest)) AS low",
        f"greatest(try_divide({log_ratio}, shortest), try_divide({log_ratio}, longest)) AS high",
    )
    state = stage(initial_state)
    for step in count():
        state = run_iteration(
            state, partial(_newton_step, histogram, cap, hot, step >= _NEWTON_STEPS)
        )
        if not state.totals["unsettled"]:
            return state.select("_source", "source_size", "target", "tilt", "owed")


def _newton_step(
    histogram: DataFrame, cap: int, hot: HotKeys, bisect: bool, state: Staged
) -> Staged:
    """Update each unconverged tilt, using bisection if the Newton step would leave its bracket."""

    def exact_sum(term: str) -> str:
        # Unlike a sum of doubles, a decimal sum does not depend on task completion order.
        return f"CAST(sum(CAST({term} AS decimal(38, 9))) AS double)"

    rates = skew_join(histogram, state, _SOURCE_KEY, hot=hot).withColumn(
        "rate", expr(_sampling_rate_sql(cap))
    )
    derivatives = aggregate(
        rates,
        ["_source", "source_size", "target", "tilt", "low", "high"],
        gradient=f"{exact_sum('rate * docs * size')} - target",
        curvature=exact_sum(f"IF(rate < {cap}, rate * docs * size * size, 0)"),
        owed="target - sum(floor(rate) * docs * size)",
    )
    bracketed = derivatives.withColumns(
        {
            "settled": expr(f"abs(gradient) < greatest(0.5, {_TOLERANCE}D * target)"),
            "low": expr("IF(gradient < 0, tilt, low)"),
            "high": expr("IF(gradient > 0, tilt, high)"),
            "proposal": expr("tilt - try_divide(gradient, curvature)"),
        }
    )
    next_tilt = expr(f"""CASE WHEN settled THEN tilt
                 WHEN NOT {bisect} AND proposal > low AND proposal < high THEN proposal
                 ELSE sign(low) * sqrt(low * high) END""")
    next_state = bracketed.withColumn("tilt", next_tilt).drop(
        "gradient", "curvature", "proposal"
    )
    return stage(next_state, unsettled="count_if(NOT settled)")


def _sample_copies(rates: DataFrame, hot: HotKeys) -> DataFrame:
    """Add `copies` by Pareto sampling (Rosén 1997) against each source's word budget.

    Documents are randomly ranked for one extra copy, favoring rates with larger fractional parts.
    They are selected in rank order while they fit the remaining budget (`owed`), along with the
    one later document that best fills the remainder.
    """
    log_odds = "ln(draw / (1 - draw)) + ln(1 - rate % 1) - ln(rate % 1)"
    rates = rates.withColumn(
        "turn", expr(f"named_struct('odds', {log_odds}, 'place', place)")
    )
    is_eligible = "rate % 1 > 0 AND size < 2 * owed"
    candidates = materialize(
        rates.where(is_eligible).select("_source", "size", "owed", "turn")
    )
    cumulative = with_running_sums(candidates, _SOURCE_KEY, ["turn"], served="size")
    cutoffs = stage(
        aggregate(
            cumulative,
            _SOURCE_KEY,
            last="max(turn) FILTER (WHERE served <= owed)",
            gap="min(owed - IF(served <= owed, served, 0))",
        )
    )
    best_fits = aggregate(
        skew_join(candidates, cutoffs, _SOURCE_KEY, hot=hot),
        ["_source", "last"],
        filler="""(min(struct(abs(size - gap), turn))
                   FILTER (WHERE size < 2 * gap AND (last IS NULL OR turn > last))).turn""",
    )
    is_selected = f"{is_eligible} AND (turn <= last OR turn = filler)"
    joined = skew_join(rates, stage(best_fits), _SOURCE_KEY, "left", hot=hot)
    return joined.withColumn(
        "copies", expr(f"CAST(rate AS int) + IF({is_selected}, 1, 0)")
    )
