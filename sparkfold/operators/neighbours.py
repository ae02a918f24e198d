"""Exact k-nearest-neighbour search over numeric feature columns, without forming all
pairs.

Ranking: squared Euclidean distance over the features (optionally rounded half away from
zero to ``scale`` decimals), ties broken by the training id. Votes: the label held by most
of the k neighbours, ties to the smallest label.

How the search scales:

1. **Location reduction.** Training rows at the same feature vector are interchangeable
   except for their id, and only the k smallest ids of a location can ever be selected. A
   per-location top-k (a partial group limit before the shuffle) shrinks repeated points,
   however many rows share them. Probes at the same location share one search.
2. **Grid pyramid.** Space is cut into cubes of side ``2^e`` for a ladder of levels. Each
   probe starts at the finest level where its own cube holds at least k training points.
3. **Block search with a proof of exactness.** A probe's candidates are the training
   points in the 3^d cubes around it, matched by an equi-join on the cube key. Any point
   outside that block is at least one cube side ``h`` away, so once the k-th best score is
   below ``h^2`` (after rounding) the answer is exact. Probes that cannot prove it move
   one level up and repeat; each round is checkpointed. Only candidates that can be among the
   k nearest are ranked, so a task's memory does not follow the size of the block.

Each probe's neighbours come back as one bounded array (at most k entries), so votes are
computed within the row by higher-order functions, with no further shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfold.functions.expressions import squared_distance
from sparkfold.operators.relational import top_k_per_group
from sparkfold.session import cut_lineage, cut_lineage_observed
from sparkfold.sources.tables import union_all

# Lowest and highest value of each feature, and the widest middle range.
Bounds = tuple[list[float], list[float], float]
NEIGHBOUR_TYPE = "array<struct<rank:int,train_id:bigint,label:string,score:double>>"


@dataclass(frozen=True)
class SearchSpec:
    """What to search: feature columns, neighbour count and score rounding."""
    features: tuple[str, ...]
    k: int = 5
    scale: int | None = 4
    levels: int = 16

    def score(self, left: Sequence[Column | str], right: Sequence[Column | str]) -> Column:
        raw = squared_distance(left, right)
        return raw if self.scale is None else F.round(raw, self.scale)

    def bound(self, side: Column) -> Column:
        """Smallest score a point outside the block can have, for cube side ``side``."""
        squared = side * side
        return squared if self.scale is None else F.round(squared, self.scale)


def _cells(spec: SearchSpec, level: Column, prefix: str = "") -> list[Column]:
    side = F.pow(F.lit(2.0), level.cast("double"))
    return [_cube(F.col(f"{prefix}{f}"), side).alias(f"_c{i}")
            for i, f in enumerate(spec.features)]


# Cube numbers stay within what a double counts exactly; points further out share the last.
_FARTHEST = 2.0 ** 52


def _cube(value: Column, side: Column) -> Column:
    """Number of the cube that ``value`` lies in along one axis."""
    return F.floor(F.greatest(F.least(value / side, F.lit(_FARTHEST)), F.lit(-_FARTHEST)))


def _block_index(dims: int) -> Column:
    """One row per cube of the 3^d block around a cube: an index 0 .. 3^d - 1."""
    return F.explode(F.sequence(F.lit(0), F.lit(3 ** dims - 1)))


def _offset(index: Column, axis: int) -> Column:
    """Offset (-1, 0 or 1) of block cube ``index`` along ``axis``."""
    return (F.floor(index / F.lit(3 ** axis)) % 3 - 1).cast("long")


def _each_level(levels: list[int]) -> Column:
    """One row per listed level (a short list: at most the ladder length)."""
    return F.explode(F.array(*[F.lit(int(e)) for e in sorted(set(levels))]))


def reduce_locations(train: DataFrame, spec: SearchSpec, keep: int) -> DataFrame:
    """Keep the ``keep`` smallest ids of every distinct feature vector."""
    return top_k_per_group(train, list(spec.features), [F.col("train_id")], keep, "_loc_rank") \
        .drop("_loc_rank")


def _bound_metrics(spec: SearchSpec) -> dict[str, Column]:
    """Per-feature minimum, maximum and range of the middle nine tenths, as aggregates."""
    metrics = {}
    for i, f in enumerate(spec.features):
        metrics[f"min{i}"] = F.min(f)
        metrics[f"max{i}"] = F.max(f)
        metrics[f"mid{i}"] = F.percentile_approx(f, [0.05, 0.95], 1000)
    return metrics


def _bounds_of(seen: dict, spec: SearchSpec) -> Bounds:
    dims = range(len(spec.features))
    middles = [seen[f"mid{i}"] or [0.0, 0.0] for i in dims]
    return ([seen[f"min{i}"] for i in dims], [seen[f"max{i}"] for i in dims],
            max(high - low for low, high in middles))


def _bounds(train: DataFrame, spec: SearchSpec) -> Bounds:
    """Bounding box of the training points (one aggregate row)."""
    row = train.agg(*[c.alias(n) for n, c in _bound_metrics(spec).items()]).first()
    return _bounds_of(row.asDict(), spec)


def _pyramid(train: DataFrame, spec: SearchSpec, levels: list[int]) -> DataFrame:
    """Training points per cube at each pyramid level: (_e, _c0.., _count)."""
    exploded = train.select(*spec.features, _each_level(levels).alias("_e"))
    cells = exploded.select("_e", *_cells(spec, F.col("_e")))
    return cells.groupBy(*cells.columns).agg(F.count(F.lit(1)).alias("_count"))


def _start_levels(probes: DataFrame, pyramid: DataFrame, spec: SearchSpec, levels: list[int],
                  top: int) -> DataFrame:
    """Finest level whose own cube around the probe holds at least k training points."""
    feats = list(spec.features)
    exploded = probes.select(*feats, _each_level(levels).alias("_e"))
    cells = exploded.select(*feats, "_e", *_cells(spec, F.col("_e")))
    dense = pyramid.where(F.col("_count") >= spec.k).drop("_count")
    joined = cells.join(dense, ["_e"] + [f"_c{i}" for i in range(len(feats))])
    start = joined.groupBy(*feats).agg(F.min("_e").alias("_e"))
    return (probes.join(start, feats, "left")
            .withColumn("_e", F.coalesce(F.col("_e"), F.lit(top))))


# Block rows (probe location x neighbouring cube) one task scores in a search round.
BLOCK_ROWS_PER_TASK = 20_000


def _spread(open_probes: DataFrame, open_count: int, dims: int) -> DataFrame:
    """Spread the open probes over enough tasks for the pairs they will form.

    The probe state is compact (a few columns per location), so a written round is read
    back in few partitions, yet each location fans out into 3^d cubes and many candidate
    pairs. The partition count follows the block rows to score; an explicit count keeps
    adaptive execution from merging the small state back into one task.
    """
    tasks = math.ceil(open_count * 3 ** dims / BLOCK_ROWS_PER_TASK)
    return open_probes.repartition(tasks) if tasks > 1 else open_probes


def _near_pairs(open_probes: DataFrame, open_count: int, train: DataFrame, spec: SearchSpec, k: int,
                levels_used: list[int]) -> DataFrame:
    """Probe locations (_p0..) with the training rows of their blocks that can be among the ``k``
    nearest: (_p0.., train_id, label, score).

    A block can hold most of the training rows, so its rows are not sorted. A first pass keeps the
    nearest row of each of 2k slots. The k-th of these is no nearer than the k-th neighbour, and the
    second pass drops the rows beyond it.
    """
    feats = list(spec.features)
    dims = len(feats)
    cube = [f"_c{i}" for i in range(dims)]
    probe_cols = [f"_p{i}" for i in range(dims)]
    slots = 2 * k
    train_cells = (train.select("train_id", "label", *feats, _each_level(levels_used).alias("_e"))
                   .select("train_id", "label", *feats, "_e", *_cells(spec, F.col("_e")),
                           F.pmod(F.hash("train_id"), F.lit(slots)).alias("_slot")))

    def pairs(probes: DataFrame, *carried: str) -> DataFrame:
        blocks = _spread(probes, open_count, dims).select(
            *[F.col(f).alias(p) for f, p in zip(feats, probe_cols)], "_e", *carried,
            *_cells(spec, F.col("_e")), _block_index(dims).alias("_off"))
        blocks = blocks.select(*probe_cols, "_e", *carried, *[(F.col(c) + _offset(F.col("_off"), i)).alias(c)
                                                              for i, c in enumerate(cube)])
        return blocks.join(train_cells, ["_e"] + cube).withColumn("_raw", squared_distance(feats, probe_cols))

    reach = (pairs(open_probes).groupBy(*probe_cols, "_slot").agg(F.min("_raw").alias("_raw"))
             .groupBy(*probe_cols).agg(F.get(F.array_sort(F.collect_list("_raw")), F.lit(k - 1)).alias("_reach"))
             .select(*[F.col(p).alias(f) for p, f in zip(probe_cols, feats)], "_reach"))
    rounding = 0.0 if spec.scale is None else 10.0 ** -spec.scale
    near = F.col("_reach").isNull() | (F.col("_raw") <= F.col("_reach") * (1 + 1e-9) + rounding)
    scored = (pairs(open_probes.join(reach, feats, "left"), "_reach").where(near)
              .select(*probe_cols, "train_id", "label", spec.score(feats, probe_cols).alias("score")))
    return scored.where(F.col("score").isNotNull())


def _search_round(open_probes: DataFrame, open_count: int, train: DataFrame,
                  spec: SearchSpec, k: int, levels_used: list[int], lows: list[float],
                  highs: list[float], exact: bool) -> DataFrame:
    """One block search for probe locations at their current level ``_e``.

    Returns (*features, _e, neighbours, _resolved, _next): a location that is not resolved
    goes on at level ``_next``, which settles it.
    """
    feats = list(spec.features)
    probe_cols = [f"_p{i}" for i in range(len(feats))]
    scored = _near_pairs(open_probes, open_count, train, spec, k, levels_used)
    ranked = top_k_per_group(scored, probe_cols, [F.col("score"), F.col("train_id")], k, "rank")
    found = ranked.groupBy(*probe_cols).agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("rank").cast("int").alias("rank"), F.col("train_id").cast("bigint")
            .alias("train_id"), F.col("label"), F.col("score").cast("double").alias("score"))))
        .alias("neighbours"))
    found = found.select(*[F.col(p).alias(f) for p, f in zip(probe_cols, feats)], "neighbours")
    result = open_probes.select(*feats, "_e").join(found, feats, "left")
    result = result.withColumn("neighbours", F.coalesce(
        F.col("neighbours"), F.array().cast(NEIGHBOUR_TYPE)))
    side = F.pow(F.lit(2.0), F.col("_e").cast("double"))
    covers_all = F.lit(True)
    for f, lo, hi in zip(feats, lows, highs):
        own = _cube(F.col(f), side)
        covers_all = covers_all & (own - 1 <= _cube(F.lit(lo), side)) \
            & (_cube(F.lit(hi), side) <= own + 1)
    full = F.size("neighbours") >= k
    kth = F.element_at("neighbours", -1).getField("score")
    enough = full & (kth < spec.bound(side)) if exact else F.size("neighbours") > 0
    reach = F.greatest(*[F.greatest(F.abs(F.col(f) - lo), F.abs(F.col(f) - hi))
                         for f, lo, hi in zip(feats, lows, highs)], F.lit(1e-9))
    covering = F.ceil(F.log2(reach)).cast("int")
    rounding = 0.0 if spec.scale is None else 10.0 ** -spec.scale
    # With k neighbours found, none beyond the k-th can be nearer: go where the block holds all
    # within that distance. With fewer, go where it holds every training point.
    settling = F.ceil(F.log2(F.greatest(F.sqrt(kth + rounding), F.lit(1e-9)))).cast("int")
    following = F.greatest(F.col("_e") + 1, F.when(full, F.least(settling, covering)).otherwise(covering))
    return result.select(*feats, "_e", "neighbours", (enough | covers_all).alias("_resolved"),
                         following.alias("_next"))


def search_locations(train: DataFrame, locations: DataFrame, spec: SearchSpec, k: int,
                     exact: bool = True, bounds: Bounds | None = None,
                     visits: list[DataFrame] | None = None) -> DataFrame:
    """Neighbours of each distinct probe location.

    ``train``: (train_id, label, *features) without null features. ``locations``: distinct
    feature vectors. Returns (*features, neighbours) where neighbours is the sorted array
    of at most ``k`` (rank, train_id, label, score). The locations and levels of every search round
    are added to ``visits``.
    """
    feats = list(spec.features)
    lows, highs, middle = bounds if bounds is not None else _bounds(train, spec)
    if any(v is None for v in lows):
        return locations.select(*feats).withColumn("neighbours", F.array().cast(NEIGHBOUR_TYPE))
    # The ladder fits where most training points lie; a few far ones do not coarsen it.
    top = math.ceil(math.log2(max(middle, 1e-9))) + 1
    levels = list(range(top - spec.levels + 1, top + 1))
    # Start levels are written first, observing the set of levels in use, so every
    # round's training side is copied only to the levels its open probes sit at (not to
    # all pyramid levels, which would multiply the largest shuffle by the ladder length).
    state, seen = cut_lineage_observed(
        _start_levels(locations, _pyramid(train, spec, levels), spec, levels, top),
        levels=F.collect_set("_e"), open=F.count(F.lit(1)))
    levels_used = list(seen["levels"] or [])
    if not levels_used:
        return locations.select(*feats).withColumn("neighbours",
                                                   F.array().cast(NEIGHBOUR_TYPE))
    done = []
    while levels_used:
        open_level = F.when(~F.col("_resolved"), F.col("_next"))
        step, seen = cut_lineage_observed(
            _search_round(state, seen["open"], train, spec, k, levels_used, lows, highs,
                          exact),
            levels=F.collect_set(open_level), open=F.count_if(~F.col("_resolved")))
        if visits is not None:
            visits.append(step.select(*feats, "_e"))
        done.append(step.where("_resolved").select(*feats, "neighbours"))
        state = step.where(~F.col("_resolved")).select(*feats, F.col("_next").alias("_e"))
        levels_used = list(seen["levels"] or [])
    return union_all(done)


def nearest_neighbours(train: DataFrame, probes: DataFrame, spec: SearchSpec,
                       exclude_self: bool = False, exact: bool = True) -> DataFrame:
    """The k nearest training rows of every probe.

    ``train``: (train_id, label, *features); ``probes``: (probe_id, *features). Rows with a
    null feature take no part. With ``exclude_self`` a probe never counts itself (matched
    by id), for leave-one-out evaluation. Returns (probe_id, neighbours).
    """
    feats = list(spec.features)
    train = train.select("train_id", "label", *feats).dropna(subset=feats)
    probes = probes.select("probe_id", *feats).dropna(subset=feats)
    search_k = spec.k + 1 if exclude_self else spec.k
    # The bounding box is observed while the reduced training rows are written.
    reduced, seen = cut_lineage_observed(reduce_locations(train, spec, search_k),
                                         **_bound_metrics(spec))
    found = search_locations(reduced, probes.select(*feats).distinct(), spec, search_k, exact,
                             _bounds_of(seen, spec))
    per_probe = probes.join(found, feats).select("probe_id", "neighbours")
    if not exclude_self:
        return per_probe
    others = F.filter("neighbours", lambda n: n["train_id"] != F.col("probe_id"))
    renumbered = F.transform(F.slice(others, 1, spec.k),
                             lambda n, i: n.withField("rank", (i + 1).cast("int")))
    return per_probe.select("probe_id", renumbered.alias("neighbours"))


def search_effort(train: DataFrame, probes: DataFrame, spec: SearchSpec) -> DataFrame:
    """What the exact search costs for each probe: (probe_id, rounds, candidates), where candidates
    are the training rows scored over all rounds (of each location, at most the k smallest ids).

    The candidates of a round fill the block of cubes around the probe, so counting the cubes
    once replaces counting the pairs.
    """
    feats = list(spec.features)
    cube = [f"_c{i}" for i in range(len(feats))]
    reduced = cut_lineage(reduce_locations(train.dropna(subset=feats), spec, spec.k))
    probes, visits = probes.select("probe_id", *feats).dropna(subset=feats), []
    search_locations(reduced, probes.select(*feats).distinct(), spec, spec.k, visits=visits)
    if not visits:
        return probes.select("probe_id", F.lit(0).cast("long").alias("rounds"), F.lit(0).cast("long").alias("candidates"))
    visited = union_all(visits)
    levels = [row["_e"] for row in visited.select("_e").distinct().collect()]
    blocks = visited.select(*feats, "_e", *_cells(spec, F.col("_e")), _block_index(len(feats)).alias("_off"))
    blocks = blocks.select(*feats, "_e", (F.col("_off") == 0).cast("long").alias("_round"),
                           *[(F.col(c) + _offset(F.col("_off"), i)).alias(c) for i, c in enumerate(cube)])
    effort = (blocks.join(_pyramid(reduced, spec, levels), ["_e", *cube], "left").groupBy(*feats)
              .agg(F.sum("_round").alias("rounds"), F.coalesce(F.sum("_count"), F.lit(0)).alias("candidates")))
    return probes.join(effort, feats).select("probe_id", "rounds", "candidates")


def nearest_to_row(train: DataFrame, probe: DataFrame, spec: SearchSpec) -> DataFrame:
    """Like :func:`nearest_neighbours` for a ``probe`` frame of one row: its values become
    constants, and one pass over the training rows keeps the k best."""
    row = probe.select("probe_id", *spec.features).first()
    if row is None or any(row[f] is None for f in spec.features):
        return probe.select("probe_id", F.array().cast(NEIGHBOUR_TYPE).alias("neighbours")).limit(0)
    score = spec.score(spec.features, [F.lit(row[f]) for f in spec.features])
    best = (train.select("train_id", "label", score.alias("score")).where(F.col("score").isNotNull())
            .orderBy("score", "train_id").limit(spec.k))
    found = best.agg(F.array_sort(F.collect_list(F.struct("score", "train_id", "label"))).alias("found"))
    return found.select(F.lit(row["probe_id"]).alias("probe_id"), F.transform("found", lambda n, i: F.struct(
        (i + 1).cast("int").alias("rank"), n["train_id"].alias("train_id"), n["label"].alias("label"),
        n["score"].alias("score"))).cast(NEIGHBOUR_TYPE).alias("neighbours"))


def vote(neighbours: Column, k: int | Column | None = None) -> Column:
    """The majority label of the first ``k`` neighbours (all by default), ties to the
    smallest label, as struct(label, votes); null when there are no neighbours."""
    pool = neighbours if k is None else F.slice(neighbours, 1, k)
    labels = F.transform(pool, lambda n: n["label"])
    tallies = F.transform(
        F.array_distinct(labels),
        lambda lab: F.struct((-F.size(F.filter(labels, lambda x: x == lab))).alias("neg"),
                             lab.alias("label")))
    best = F.element_at(F.array_sort(tallies), 1)
    return F.when(F.size(pool) > 0, F.struct(best["label"].alias("label"),
                                             (-best["neg"]).cast("bigint").alias("votes")))


def label_tallies(neighbours: Column) -> Column:
    """Array of struct(label, votes) for the labels present among the neighbours."""
    labels = F.transform(neighbours, lambda n: n["label"])
    return F.transform(
        F.array_distinct(labels),
        lambda lab: F.struct(lab.alias("label"),
                             F.size(F.filter(labels, lambda x: x == lab)).cast("bigint")
                             .alias("votes")))
