"""Compute the exact top-N co-occurring items without enumerating every item pair in large groups.

A self-join within a group is quadratic, and one group may contain nearly every item. Items that belong
to the same large groups are interchangeable within them, so they are treated as one *equivalence class*:

1. Groups are bucketed into tiers by size. At each tier, an item's class is the set of its groups in that
   tier and above. If the top tier has a single group, it has one class regardless of its item count.
2. Shared groups are counted per class pair, each group at its own tier. Adding the pair's counts from
   higher tiers gives the exact total for two items that share no group at a lower tier.
3. Members of a class have equal counts and ties are broken by ascending item, so only the first few
   members of each class need to be considered as candidates.

Every true top-N item is found with its exact count at the lowest tier the pair shares. Other candidates
are never overcounted, so they cannot displace a correct result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docforge.operators.joins import lookup_join
from docforge.operators.keys import top_n_per_key
from docforge.storage import materialize

ITEMS_PER_TILE = 256
MAX_TILES = 4096


def top_cooccurring_items(
    memberships: DataFrame, n: int, tier_ratio: int = 8
) -> DataFrame:
    """Return the top ``n`` co-occurring items for each item, given ``(group, item)`` rows.

    The output columns are ``item``, ``position``, ``companion`` and ``shared`` (the number of shared groups).
    Results are ranked by ``shared`` descending, then ``companion`` ascending. Duplicate rows count once and
    rows containing nulls are dropped. Group sizes within a tier differ by a factor of less than
    ``tier_ratio``, which affects only performance.
    """
    memberships = memberships.toDF("group", "item").dropna().distinct()
    tiers = memberships.groupBy("group").agg(
        F.expr(f"int(log({tier_ratio}, count(*))) AS tier"),
        F.expr(f"least(ceil(count(*) / {ITEMS_PER_TILE}), {MAX_TILES}) AS tiles"),
    )
    tiered = materialize(lookup_join(memberships, tiers, "group", "inner"))
    classes = materialize(_item_equivalence_classes(tiered))

    # Keep n + 1 members because the item itself may be one of them.
    top_members = materialize(top_n_per_key(classes, "class", ["item"], n + 1))
    pair_counts = _count_shared_groups(tiered, top_members.filter("position = 1"))
    class_candidates = lookup_join(
        pair_counts,
        top_members.selectExpr("class AS other", "item AS companion"),
        "other",
        "inner",
    )
    rank_order = [F.desc("shared"), "companion"]
    top_class_candidates = top_n_per_key(class_candidates, "class", rank_order, n + 1)

    candidates = lookup_join(classes, top_class_candidates, "class", "inner").filter(
        "item <> companion"
    )
    item_pair_counts = candidates.groupBy("item", "companion").agg(
        F.max("shared").alias("shared")
    )
    return top_n_per_key(item_pair_counts, "item", rank_order, n).select(
        "item", "position", "companion", "shared"
    )


def _item_equivalence_classes(tiered: DataFrame) -> DataFrame:
    """Return the ``class`` of each ``(item, tier)`` in the input, with its higher-tier classes in ``above``.

    A class is identified by a 128-bit digest of its groups, which avoids collecting an item's groups into a list.
    """
    hash_halves = [
        F.expr(f"bit_xor(xxhash64({seed}, group)) AS half{seed}") for seed in (0, 1)
    ]
    tier_window = Window.partitionBy("item").orderBy(F.desc("tier"))
    digest = F.struct(
        *[F.bit_xor(half).over(tier_window).alias(half) for half in ("half0", "half1")]
    )
    classes = (
        tiered.groupBy("item", "tier")
        .agg(*hash_halves)
        .select("item", "tier", digest.alias("class"))
    )
    higher_classes = F.collect_list(F.struct("tier", "class")).over(
        tier_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return classes.withColumn("above", higher_classes)


def _count_cooccurrences(class_memberships: DataFrame) -> DataFrame:
    """Count the groups shared by each ``(class, other)`` pair, with partial aggregation in the join tasks.

    Large groups are salted by ``tile``. Spark would not split them itself, because they are expensive to join
    but small in bytes.
    """
    salted = class_memberships.selectExpr(
        "group", "class", "pmod(class.half0, tiles) AS tile"
    )
    replicated = class_memberships.selectExpr(
        "group", "class AS other", "explode(sequence(0, tiles - 1)) AS tile"
    )
    pairs = salted.join(replicated.hint("merge"), ["group", "tile"])
    return pairs.groupBy("class", "other").agg(F.count("*").alias("shared"))


def _count_shared_groups(tiered: DataFrame, representatives: DataFrame) -> DataFrame:
    """Count the ``shared`` groups of each co-occurring ``(class, other)`` pair in its tier and all higher tiers."""
    tier_counts = materialize(
        _count_cooccurrences(
            lookup_join(tiered, representatives, ["item", "tier"], "inner")
        )
    )

    ancestors = representatives.select("class", "above")
    with_ancestors = lookup_join(
        lookup_join(tier_counts, ancestors, "class"),
        ancestors.toDF("other", "other_above"),
        "other",
    )
    higher_pairs = "transform(above, up -> struct(up.class, try_element_at(map_from_entries(other_above), up.tier)))"
    exploded = with_ancestors.selectExpr(
        "class", "other", "shared", f"inline_outer({higher_pairs}) AS (up, other_up)"
    )
    with_higher_counts = lookup_join(
        exploded, tier_counts.toDF("up", "other_up", "higher"), ["up", "other_up"]
    )
    return with_higher_counts.groupBy("class", "other").agg(
        F.expr("max(shared) + coalesce(sum(higher), 0) AS shared")
    )
