"""Pairs of rows that share a key, such as two objects with a viewer in common.

A key with n rows on each side stands for n * n pairs. Three exact devices keep that in check:

* Tiles. The pairs of a wide key are cut into squares of bounded size that go to different tasks.
* Lists. To be ranked or counted, the partners on one key travel to each id as one list, and are merged in the
  task that they reach. The number of those tasks follows the number of pairs, which bounds the memory of each.
* Hubs. Questions that need less than every pair don't shuffle the pairs of the widest keys. Each
  row carries the set of its hubs, and rows with equal sets are answered together. The distinct sets
  are packed into strips of bitsets, so that two sets meet in one tile however many hubs they share.
  A tile whose best possible score can't matter is skipped, and any other is reduced to its answers in
  the task that scores it. Where all sets differ and are alike in size, the arithmetic is still quadratic.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, greatest, lit

from graphweft.plans.frames import (
    aggregate,
    get_shuffle_partitions,
    skew_join,
    spread,
    run_concurrently,
    union_all,
)
from graphweft.plans.hub_tiles import (
    best_in_tile,
    count_in_tile,
    pack_strip,
    strip_schema,
)
from graphweft.plans.ranking import join_top_ranks, rank_all, top_k
from graphweft.plans.scratch import materialize, materialize_measured
from graphweft.plans.tallies import leading_partners

PAIRS_PER_TASK = 1_000_000
TILE_SIDE = 1024
# Tiles that are scored in memory may be this many times longer than those that are joined.
_IN_MEMORY = 8
# A task's worth of pairs is represented by this many sampled keys, and is dealt out in this many shares.
_SAMPLES_PER_TASK = 100
_SPLITS_PER_TASK = 4

_UNBOUNDED_RANK = 2**63 - 1
_PAIR_COUNT_EXPR = "DOUBLE(_n_left) * _n_right"
_TILE_KEY = ["_left_tile", "_right_tile"]
_STRIP_PAIR_KEY = ["left_strip", "right_strip"]


class Pairing:
    """Two tables of distinct rows, paired on `keys`; no other column may be in both.

    Both tables are read more than once, so they should be cheap to scan.
    """

    def __init__(self, left: DataFrame, right: DataFrame, keys: Sequence[str]):
        self.left = left
        self.right = right
        self.keys = list(keys)
        sizes = _sizes(left, right, keys).where(f"{_PAIR_COUNT_EXPR} > 0")
        self._sizes, self._n_pairs = materialize_measured(
            sizes, f"coalesce(sum({_PAIR_COUNT_EXPR}), 0)"
        )
        self._wide, self._n_wide = materialize_measured(
            self._sizes.where(f"{_PAIR_COUNT_EXPR} > {TILE_SIDE**2}")
        )

    def pairs(self) -> DataFrame:
        """The inner join of both sides, spread evenly over tasks."""
        return self._join(self.left, self.right)

    def best_partners(
        self,
        left_id: Sequence[str],
        right_id: Sequence[str],
        k: int,
        depth: str | None = None,
    ) -> DataFrame:
        """Rank for each left id the `k` right ids that share most keys with it, then lowest first.

        Returns the id columns, `score` and `rank`. `depth`, one of the left id columns, lowers `k`.
        """
        partner = [name for name in right_id if name not in left_id]
        needed = f"{depth or k}"
        order = [desc("score"), *partner]

        def best(scores: DataFrame) -> DataFrame:
            return top_k(scores, left_id, order, k, depth)

        if not self._n_wide:
            return self._rank_lists(
                self.left, self.right, self._n_pairs, left_id, partner, needed, best
            )
        hubs, n_saved = self._hubs()
        left, right, left_sets, right_sets = self._without_hubs(hubs, left_id, right_id)
        met = materialize(
            self._rank_lists(
                left, right, self._n_pairs - n_saved, left_id, partner, needed, best
            )
        )

        # A partner known only through hubs has to match the last place, so ids with too few hubs are
        # done. It must also be among the best by hubs alone.
        bars = met.where(f"rank = {needed}").selectExpr(*left_id, "score AS bar")
        undecided = (
            left_sets.join(bars, list(left_id), "left")
            .fillna(1, ["bar"])
            .where("size(hubs) >= bar")
        )
        sets = _assign_set_numbers(
            aggregate(
                undecided, ["hubs"], "min(bar) AS bar", f"max({needed}) AS needed"
            )
        )
        offers = _top_partners_by_hubs(
            sets, right_sets.select("hubs", *partner), partner, k
        )
        unmet = join_top_ranks(
            skew_join(undecided, sets.select("hubs", "set_no"), ["hubs"]),
            top_k(offers, ["set_no"], order, k, "needed").drop("needed"),
            ["set_no"],
            needed,
        )
        both = union_all(met, unmet.select(*met.columns))
        return best(aggregate(both, [*left_id, *partner], "max(score) AS score"))

    def count_partners(
        self, left_id: Sequence[str], right_id: Sequence[str], by: Sequence[str]
    ) -> DataFrame:
        """Count as `n_partners` the right ids that share a key with each left id.

        `by` lists the right id columns to break the count down by.
        """
        count = "count(*) AS n_partners"
        total = "sum(n_partners) AS n_partners"
        group = [*left_id, *by]
        partner = [name for name in right_id if name not in by]

        def counted(
            left: DataFrame,
            right: DataFrame,
            pairs: DataFrame,
            n_pairs: float,
            busy: DataFrame,
        ) -> DataFrame:
            # The lists of a busy id wouldn't fit one task, so its pairs are shuffled one by one.
            singles = (
                pairs.join(busy, list(left_id), "left_semi")
                .select(*group, *partner)
                .distinct()
            )
            ordinary = left.join(busy, list(left_id), "left_anti")
            from_lists = self._count_lists(
                ordinary, right, n_pairs, left_id, partner, by
            )
            return union_all(from_lists, aggregate(singles, group, count))

        if not self._n_wide:
            busy, _ = self._busy(self.left, left_id)
            return counted(self.left, self.right, self.pairs(), self._n_pairs, busy)

        hubs, n_saved = self._hubs()
        left, right, left_sets, right_sets = self._without_hubs(hubs, left_id, right_id)
        busy, _ = self._busy(
            skew_join(self.left, hubs, self.keys, "left_anti"), left_id
        )
        sets = _assign_set_numbers(left_sets.select("hubs").distinct())
        reached = _count_partners_by_hubs(
            sets, aggregate(right_sets, ["hubs", *by], count), by
        )
        via_hubs = skew_join(
            skew_join(left_sets, sets, ["hubs"]), reached, ["set_no"]
        ).drop("hubs", "set_no")
        others = self._join(left, right).where(
            "arrays_overlap(left_hubs, right_hubs) IS NOT TRUE"
        )
        return aggregate(
            union_all(
                via_hubs, counted(left, right, others, self._n_pairs - n_saved, busy)
            ),
            group,
            total,
        )

    def _join(
        self,
        left: DataFrame,
        right: DataFrame,
        listed: Sequence[str] = (),
        by: Sequence[str] = (),
        all_paired: bool = False,
    ) -> DataFrame:
        """Pair the rows; with `listed`, each left row gets those columns of a key's or tile's right rows as lists.

        Lists are kept apart `by` further columns. `all_paired` promises that every right key has left rows.
        """
        keys = self.keys
        if self._n_wide:
            (left, right), keys = _replicate_to_tiles(left, right, keys, self._wide), [
                *keys,
                *_TILE_KEY,
            ]
        left = spread(left, *keys)
        right = spread(right, *keys)
        if listed:
            # A key without left rows is never wide, so nothing would bound its list.
            paired = (
                right
                if all_paired
                else right.join(
                    left if self._n_wide else self._sizes, keys, "left_semi"
                )
            )
            lists = aggregate(
                paired,
                [*keys, *by],
                f"collect_list(struct({', '.join(listed)})) AS _rows",
            )
            right = lists.selectExpr(
                *keys, *by, *(f"_rows.{name} AS {name}" for name in listed)
            )
        return left.join(right, keys).drop(*_TILE_KEY)

    def _busy(self, left: DataFrame, left_id: Sequence[str]) -> tuple[DataFrame, int]:
        """The left ids with too many pairs for one task, each with its `_load`, and the sum of those loads.

        They are found from a sample of the keys, which decides only where pairs are counted, never a result.
        """
        unit = max(PAIRS_PER_TASK // _SAMPLES_PER_TASK, 1)
        sampled = materialize(
            self._sizes.where(
                f"pmod(xxhash64({', '.join(self.keys)}), {unit}) < _n_right"
            )
        )
        loads = aggregate(
            skew_join(left, sampled, self.keys),
            left_id,
            f"sum(greatest(_n_right, {unit})) AS _load",
        )
        return materialize_measured(
            loads.where(f"_load > {PAIRS_PER_TASK}"), "coalesce(sum(_load), 0)"
        )

    def _count_lists(
        self,
        left: DataFrame,
        right: DataFrame,
        n_pairs: float,
        left_id: Sequence[str],
        partner: Sequence[str],
        by: Sequence[str],
    ) -> DataFrame:
        """Per left id and value of `by`, count as `n_partners` those that share a key but no hub with it."""
        group = [*left_id, *by]
        listed = partner
        members = _zip_arrays_sql(partner)
        if self._n_wide:
            unmet = f"filter({members}, (member, i) -> arrays_overlap(left_hubs, right_hubs[i]) IS NOT TRUE)"
            listed = [*partner, "right_hubs"]
            members = f"if(left_hubs IS NULL, {members}, {unmet})"
        (n_paired,) = self._sizes.selectExpr("sum(_n_right)").first()
        joined = self._join(
            left, right, listed, by, all_paired=n_paired == self.right.count()
        )
        lists = joined.selectExpr(*group, f"{members} AS _list").where(
            "size(_list) > 0"
        )
        n_distinct = (
            "BIGINT(size(array_distinct(flatten(collect_list(_list))))) AS n_partners"
        )
        return aggregate(_dealt(lists, n_pairs, group), group, n_distinct)

    def _rank_lists(
        self,
        left: DataFrame,
        right: DataFrame,
        n_pairs: float,
        left_id: Sequence[str],
        partner: Sequence[str],
        needed: str,
        best: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Score the pairs of both sides, and let `best` rank rows that include the `needed` best of each left id.

        The lists of an id with too many pairs for one task are dealt out, and their counts added up later.
        """
        ends = [*left_id, *partner]
        busy, n_busy = self._busy(left, left_id)
        n_shares = f"{_SPLITS_PER_TASK} * _load DIV {PAIRS_PER_TASK}"

        listed, bonus = partner, []
        if self._n_wide:
            via_hubs = "coalesce(array_size(array_intersect(left_hubs, hubs)), 0L)"
            listed = [*partner, "right_hubs"]
            bonus = [f"transform(right_hubs, hubs -> {via_hubs}) AS _bonus"]
        lists = self._join(
            skew_join(left, busy, left_id, "left"), right, listed
        ).selectExpr(
            *ends,
            *bonus,
            f"if(_load IS NULL, least({needed}, {_UNBOUNDED_RANK - 1}), {_UNBOUNDED_RANK}) AS _needed",
            f"pmod(xxhash64({', '.join([*self.keys, *partner])}), {n_shares}) AS _share",
        )
        types = dict(right.dtypes) | dict(left.dtypes)
        names = [*left_id, "_needed", *partner, "_n_lists", "_bonus"]
        schema = ", ".join(f"{name} {types.get(name, 'BIGINT')}" for name in names)
        dealt = _dealt(lists, n_pairs, [*left_id, "_share"])
        counts, n_counts = materialize_measured(
            dealt.mapInArrow(partial(leading_partners, left_id, partner), schema)
        )

        scores = counts.where(f"_needed < {_UNBOUNDED_RANK}").selectExpr(
            *ends, "_n_lists + _bonus AS score"
        )
        ranked = best(_dealt(scores, n_counts, left_id))
        if not n_busy:
            return ranked
        shares = _dealt(counts.where(f"_needed = {_UNBOUNDED_RANK}"), n_busy, ends)
        return union_all(
            ranked,
            best(aggregate(shares, ends, "sum(_n_lists) + max(_bonus) AS score")),
        )

    def _hubs(self) -> tuple[DataFrame, float]:
        """The keys that are hubs, each with its number as `hub`, and how many pairs they stand for.

        The n-th widest key is a hub if it is at least n rows wide, so no set is ever longer than
        the pairs that it saves, nor than the square root of the number of rows.
        """
        widest = rank_all(
            self._wide.withColumn("_all", lit(0)),
            ["_all"],
            [expr(_PAIR_COUNT_EXPR).desc(), *self.keys],
        )
        hubs, n_pairs = materialize_measured(
            widest.where(f"rank <= sqrt({_PAIR_COUNT_EXPR})"),
            f"sum({_PAIR_COUNT_EXPR})",
        )
        return hubs.selectExpr(*self.keys, "INT(rank) AS hub"), n_pairs

    def _without_hubs(
        self, hubs: DataFrame, left_id: Sequence[str], right_id: Sequence[str]
    ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """Each side's rows on all other keys with the hubs of their ids, and each side's ids that have `hubs`."""

        def split(
            side: DataFrame, ids: Sequence[str], name: str
        ) -> tuple[DataFrame, DataFrame]:
            on_hubs = skew_join(side, hubs, self.keys)
            sets = materialize(
                aggregate(on_hubs, ids, "sort_array(collect_list(hub)) AS hubs")
            )
            rest = skew_join(
                skew_join(side, hubs, self.keys, "left_anti"), sets, ids, "left"
            )
            return rest.withColumnRenamed("hubs", name), sets

        (left, left_sets), (right, right_sets) = run_concurrently(
            hubs.sparkSession,
            lambda: split(self.left, left_id, "left_hubs"),
            lambda: split(self.right, right_id, "right_hubs"),
        )
        return left, right, left_sets, right_sets


def unordered_pairs(rows: DataFrame, keys: Sequence[str], member: str) -> DataFrame:
    """Return (*keys, <member>_a, <member>_b), lower member first, from distinct rows.

    This is for results that consist of the pairs themselves; large groups are tiled.
    """
    left, right = (
        rows.selectExpr(*keys, f"{member} AS {member}_{side}") for side in "ab"
    )
    return Pairing(left, right, keys).pairs().where(f"{member}_a < {member}_b")


def _sizes(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    sides = union_all(
        left.selectExpr(*keys, "true AS is_left"),
        right.selectExpr(*keys, "false AS is_left"),
    )
    return aggregate(
        sides, keys, "count_if(is_left) AS _n_left", "count_if(NOT is_left) AS _n_right"
    )


def _dealt(rows: DataFrame, n_pairs: float, keys: Sequence[str]) -> DataFrame:
    return rows.repartition(
        max(
            get_shuffle_partitions(rows.sparkSession),
            int(n_pairs) // PAIRS_PER_TASK + 1,
        ),
        *keys,
    )


def _zip_arrays_sql(lists: Sequence[str]) -> str:
    """SQL for one list that stands for parallel ones; without any, a row stands for a single entry."""
    if len(lists) > 1:
        return f"arrays_zip({', '.join(lists)})"
    return lists[0] if lists else "array(0)"


def _replicate_to_tiles(
    left: DataFrame, right: DataFrame, keys: Sequence[str], sizes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Put each row in one strip of its key's pairs and copy it to every tile of the strip."""

    def cut(side: DataFrame, own: str, other: str) -> DataFrame:
        strips, copies = (
            f"coalesce(ceil(_n_{name} / {TILE_SIDE}), 1)" for name in (own, other)
        )
        return skew_join(side, sizes, keys, "left").selectExpr(
            *side.columns,
            f"pmod(xxhash64({', '.join(side.columns)}), {strips}) AS _{own}_tile",
            f"explode(sequence(0L, {copies} - 1)) AS _{other}_tile",
        )

    return cut(left, "left", "right"), cut(right, "right", "left")


def _top_partners_by_hubs(
    sets: DataFrame, partners: DataFrame, partner: Sequence[str], k: int
) -> DataFrame:
    """Rows of set_no, needed, score and `partner` that include the `needed` best partners of each set.

    Those have one of the best distinct sets, if ties between sets go by their lowest partners.
    """
    lowest = aggregate(
        partners, ["hubs"], f"min(struct({', '.join(partner)})) AS lowest"
    )
    others = _assign_set_numbers(lowest.select("hubs", "lowest.*"))
    named = others.withColumnRenamed("set_no", "other_no")
    scored = skew_join(
        _top_matching_sets(sets, others, partner), named.drop("hubs"), ["other_no"]
    )
    leading = top_k(
        scored, ["set_no"], [desc("score"), *partner], k, "needed"
    ).selectExpr("set_no", "needed", "score", "other_no", "needed - rank + 1 AS room")
    members = skew_join(partners, named.select("hubs", "other_no"), ["hubs"]).drop(
        "hubs"
    )
    offers = join_top_ranks(
        leading, top_k(members, ["other_no"], partner, k), ["other_no"], "room"
    )
    return offers.select("set_no", "needed", "score", *partner)


def _top_matching_sets(
    sets: DataFrame, others: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Rows of (set_no, other_no, score, needed) that include the `needed` best other sets of each set.

    Each strip of sets first meets the most promising other strip. That raises its bars, which the bounds
    of its remaining tiles then have to reach.
    """

    def score(tiles: DataFrame, ours: DataFrame) -> DataFrame:
        bars = ours.selectExpr("strip AS left_strip", "array_min(bar) AS bar")
        hopeful = tiles.join(bars, "left_strip").where("bound >= bar")
        return _reduce_tiles(
            hopeful, ours, theirs, best_in_tile, "score BIGINT, needed BIGINT"
        )

    ours, theirs = run_concurrently(
        sets.sparkSession,
        lambda: _build_strips(sets, ["bar", "needed"]),
        lambda: _build_strips(others, order=order),
    )
    tiles = _find_overlapping_tiles(ours, theirs)
    promising = top_k(
        tiles, ["left_strip"], [desc("bound"), desc("overlap"), "right_strip"], 1
    )
    first = materialize(score(promising, ours))
    remaining, n_remaining = materialize_measured(
        tiles.join(promising, _STRIP_PAIR_KEY, "left_anti")
    )
    if not n_remaining:
        return first
    reached = aggregate(
        first, ["set_no"], "if(count(*) = max(needed), min(score), NULL) AS last_place"
    )
    raised = sets.join(reached, "set_no", "left").withColumn(
        "bar", greatest("bar", "last_place")
    )
    return union_all(
        first, materialize(score(remaining, _build_strips(raised, ["bar", "needed"])))
    )


def _count_partners_by_hubs(
    sets: DataFrame, sizes: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Per set_no and value of `by`, the total `n_partners` of the rows of `sizes` that share a hub with it."""
    others = _assign_set_numbers(sizes, by)
    ours, theirs = run_concurrently(
        sets.sparkSession,
        lambda: _build_strips(sets),
        lambda: _build_strips(others, ["n_partners"], by),
    )
    counts = _reduce_tiles(
        _find_overlapping_tiles(ours, theirs),
        ours,
        theirs,
        count_in_tile,
        "n_partners BIGINT",
    )
    kinds = others.selectExpr("set_no AS other_no", *by).join(
        theirs.selectExpr("strip AS other_no"), "other_no"
    )
    described = skew_join(counts, materialize(kinds), ["other_no"])
    return aggregate(described, ["set_no", *by], "sum(n_partners) AS n_partners")


def _assign_set_numbers(sets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Give neighbouring `set_no`s to sets that are alike in size and in their hubs, so that bounds are tight."""
    in_order = sets.orderBy(*by, expr("length(bin(size(hubs)))").desc(), "hubs")
    return materialize(
        in_order.selectExpr("*", "monotonically_increasing_id() AS set_no")
    )


def _build_strips(
    sets: DataFrame,
    carried: Sequence[str] = (),
    by: Sequence[str] = (),
    order: Sequence[str] = ("set_no",),
) -> DataFrame:
    """Pack neighbouring sets that agree in `by`, in the given `order` and with their `carried` numbers."""
    placed = spread(
        sets.selectExpr("*", f"set_no DIV {_IN_MEMORY * TILE_SIDE} AS place"), "place"
    )
    arrays = ["set_no", *carried]
    strips = placed.groupBy("place", *by)
    return materialize(
        strips.applyInArrow(
            lambda strip: pack_strip(order, arrays, strip), strip_schema(arrays)
        )
    )


def _find_overlapping_tiles(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """The tiles whose strips have an `overlap` of some hubs, with a `bound` on what two of their sets share."""
    left, right = (
        strips.selectExpr(
            f"strip AS {side}_strip",
            f"most_hubs AS {side}_most",
            f"inline(arrays_zip(words, masks)) AS (word, {side}_mask)",
        )
        for side, strips in (("left", ours), ("right", theirs))
    )
    overlap = "sum(bit_count(left_mask & right_mask))"
    meeting = (
        Pairing(left, right, ["word"]).pairs().where("(left_mask & right_mask) != 0")
    )
    bound = f"least({overlap}, min(left_most), min(right_most)) AS bound"
    return materialize(
        aggregate(meeting, _STRIP_PAIR_KEY, f"{overlap} AS overlap", bound)
    )


def _reduce_tiles(
    tiles: DataFrame,
    ours: DataFrame,
    theirs: DataFrame,
    reduce: Callable,
    measures: str,
) -> DataFrame:
    """Bring each tile's two strips together and reduce them to rows of set_no, other_no and `measures`."""

    def copied(strips: DataFrame, side: str) -> DataFrame:
        copies = spread(tiles.select(*_STRIP_PAIR_KEY), side).join(
            strips.withColumnRenamed("strip", side), side
        )
        return spread(
            copies.selectExpr("*", "concat(left_strip, ' ', right_strip) AS tile").drop(
                *_STRIP_PAIR_KEY
            ),
            "tile",
        )

    left, right = (
        side.groupBy("tile") for side in map(copied, (ours, theirs), _STRIP_PAIR_KEY)
    )
    return left.cogroup(right).applyInArrow(
        reduce, f"set_no BIGINT, other_no BIGINT, {measures}"
    )
