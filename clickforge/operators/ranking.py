"""Exact ranks without one global sort, and the samplers built on them.

``exact_rank`` numbers rows 1..n in a total order inside each partition
group. Rows are first split into buckets whose index never decreases along
the order (a time slice, a hash prefix, a score level). Bucket sizes form a
small table whose running sums are each bucket's offset; a row's rank is its
bucket offset plus its ``row_number`` inside the bucket. The only shuffle of
the rows is by bucket, which spreads evenly when the buckets do.

Samplers rank rows by a seeded 64-bit hash of their id, so the chosen rows
depend only on the seed and ids: the same on every run and partitioning.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickforge.functions.keys import as_list

DEFAULT_SEED = 714
HASH_BUCKET_SHIFT = 48  # 2^16 hash buckets: the offsets table has at most 65,536 rows per group


def seeded_hash(seed: int, id_col: str) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.col(id_col))


def bucket_offsets(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Per group and bucket: its rows, the rows before it, and those of the whole group."""
    sizes = rows.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_bucket_rows"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.withColumn("_offset", F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)))
            .withColumn("_group_rows", F.sum("_bucket_rows").over(Window.partitionBy(*groups))))


def exact_rank(df: DataFrame, order: Sequence[Column], bucket: Column,
               groups: Sequence[str] = (), rank_col: str = "_rank",
               bounded_buckets: bool = False) -> DataFrame:
    """Adds ``rank_col`` (1-based) and ``_group_rows`` (rows in the group).

    ``bucket`` must not decrease along ``order`` within a group. When the
    number of buckets has a fixed bound (``bounded_buckets``) the offsets
    table is broadcast; otherwise adaptive execution decides from its
    measured size.
    """
    groups = as_list(groups)
    rows = df.withColumn("_bucket", bucket)
    offsets = bucket_offsets(rows, groups).drop("_bucket_rows")
    if bounded_buckets:
        offsets = F.broadcast(offsets)
    inner = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    ranked = rows.withColumn("_rn", F.row_number().over(inner))
    return (ranked.join(offsets, on=[*groups, "_bucket"], how="inner")
            .withColumn(rank_col, F.col("_offset") + F.col("_rn"))
            .drop("_bucket", "_offset", "_rn"))


def hash_rank(df: DataFrame, id_col: str, seed: int = DEFAULT_SEED,
              groups: Sequence[str] = (), rank_col: str = "_rank") -> DataFrame:
    """Rank rows of each group by the seeded hash of ``id_col`` (ties, which
    need a hash collision, go to the smaller id)."""
    h = seeded_hash(seed, id_col)
    rows = df.withColumn("_h", h)
    out = exact_rank(rows, [F.col("_h"), F.col(id_col)], F.shiftright(F.col("_h"), HASH_BUCKET_SHIFT),
                     groups, rank_col, bounded_buckets=True)
    return out.drop("_h")


def with_first(df: DataFrame, id_col: str, label_col: str, seed: int, keep, flag_col: str = "_first") -> DataFrame:
    """Rows with a label, and whether each is among the first of its class by :func:`hash_rank`.

    ``keep`` adds ``_keep``, the number of first rows, to the table of bucket offsets. It
    ends within one bucket of each class. Only the rows of that bucket are ranked; all
    others are told by their bucket and stay where they are.
    """
    bucket = F.shiftright(seeded_hash(seed, id_col), HASH_BUCKET_SHIFT)
    labelled = df.where(F.col(label_col).isNotNull())
    offsets = keep(bucket_offsets(labelled.select(label_col, bucket.alias("_bucket")), [label_col]))
    ends = offsets.where((F.col("_offset") < F.col("_keep")) & (F.col("_keep") <= F.col("_offset") + F.col("_bucket_rows"))).collect()
    before = at_end = F.lit(False)
    room = F.lit(0)
    for end in ends:
        own = F.col(label_col) == F.lit(end[label_col])
        before, at_end = before | (own & (bucket < end["_bucket"])), at_end | (own & (bucket == end["_bucket"]))
        room = F.when(own, int(end["_keep"]) - end["_offset"]).otherwise(room)
    place = F.row_number().over(Window.partitionBy(label_col).orderBy(seeded_hash(seed, id_col), id_col))
    return labelled.where(~at_end).withColumn(flag_col, before).unionByName(labelled.where(at_end).withColumn(flag_col, place <= room))


def normalised_prop(prop: float) -> float:
    """A share outside the open interval (0, 1) falls back to 0.2."""
    return prop if 0 < prop < 1 else 0.2


def negatives_to_drop(positives: Column, negatives: Column, prop: float) -> Column:
    """max(0, trunc(negatives - positives * (1/prop - 1))), computed in
    decimal so that the truncation is exact."""
    p = normalised_prop(prop)
    ratio = (Decimal(1) / Decimal(repr(p))) - 1
    raw = negatives.cast("decimal(38,18)") - positives.cast("decimal(38,18)") * F.lit(ratio)
    return F.greatest(F.lit(0).cast("bigint"), F.floor(raw).cast("bigint"))


def class_counts(labels: DataFrame, label_col: str) -> DataFrame:
    return labels.agg(F.count_if(F.col(label_col)).alias("positives"),
                      F.count_if(~F.col(label_col)).alias("negatives"))


def class_quota(label_col: str, quota) -> callable:
    """The ``keep`` of :func:`with_first` for a boolean label:
    adds ``_keep``, the number of rows of the row's class to keep, computed
    by ``quota(positives, negatives, is_positive_class)`` over the class
    totals. The totals come from a window over the offsets table, which has
    at most 2 x 65,536 rows, so no row-level data is involved."""
    def extend(offsets: DataFrame) -> DataFrame:
        everything = Window.partitionBy()
        pos = F.coalesce(F.max(F.when(F.col(label_col), F.col("_group_rows"))).over(everything), F.lit(0))
        neg = F.coalesce(F.max(F.when(~F.col(label_col), F.col("_group_rows"))).over(everything), F.lit(0))
        return offsets.withColumn("_keep", quota(pos, neg, F.col(label_col)))
    return extend


def downsample(df: DataFrame, id_col: str, label_col: str, prop: float = 0.2,
               seed: int = DEFAULT_SEED) -> DataFrame:
    """Every positive and exactly as many negatives as make positives a
    ``prop`` share (all negatives when there are too few). The negatives kept
    are those lowest by seeded hash of the id."""
    def quota(pos, neg, positive):
        return F.when(positive, pos).otherwise(neg - negatives_to_drop(pos, neg, prop))
    return with_first(df, id_col, label_col, seed, class_quota(label_col, quota)).where("_first").drop("_first")


def balanced_sample(df: DataFrame, id_col: str, label_col: str,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Every positive and min(positives, negatives) negatives."""
    def quota(pos, neg, positive):
        return F.when(positive, pos).otherwise(F.least(pos, neg))
    return with_first(df, id_col, label_col, seed, class_quota(label_col, quota)).where("_first").drop("_first")


def stratified_split(df: DataFrame, id_col: str, label_col: str, frac: float = 0.1,
                     seed: int = DEFAULT_SEED, flag_col: str = "is_valid") -> DataFrame:
    """Flags exactly round(frac * n) rows of each class (halves up)."""
    f = F.lit(Decimal(repr(frac))).cast("decimal(20,18)")
    quota = F.floor(F.col("_group_rows").cast("decimal(38,0)") * f + F.lit(Decimal("0.5")))
    return with_first(df, id_col, label_col, seed, lambda offsets: offsets.withColumn("_keep", quota), flag_col)


def stratified_folds(df: DataFrame, id_col: str, label_col: str, k: int = 3,
                     seed: int = DEFAULT_SEED, fold_col: str = "fold") -> DataFrame:
    """Fold (rank - 1) mod k within each class: fold f of a class of n rows
    holds floor((n + k - 1 - f) / k) rows."""
    ranked = hash_rank(df, id_col, seed, groups=[label_col])
    return (ranked.withColumn(fold_col, F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int"))
            .drop("_rank", "_group_rows"))


def bernoulli_downsample(df: DataFrame, id_col: str, label_col: str, prop: float = 0.2,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """Every positive, and each negative independently with probability
    K / negatives, K being the exact count :func:`downsample` keeps. The
    draw is a seeded hash of the id mapped to [0, 1), so it is reproducible
    and needs no ranking: the only extra work is one count per class."""
    counts = df.agg(F.count_if(F.col(label_col)).alias("_p"), F.count_if(~F.col(label_col)).alias("_n"))
    rate = counts.select(
        F.when(F.col("_n") > 0, (F.col("_n") - negatives_to_drop(F.col("_p"), F.col("_n"), prop))
               / F.col("_n")).otherwise(F.lit(1.0)).alias("_rate"),
        F.lit(True).alias("_neg"))
    u = (F.pmod(seeded_hash(seed, id_col), F.lit(1 << 53)).cast("double") / float(1 << 53))
    drawn = df.withColumn("_u", u).withColumn("_neg", ~F.col(label_col))
    # The rate table has exactly one row; it is joined to the negatives only.
    joined = drawn.join(F.broadcast(rate), on="_neg", how="left")
    return joined.where(F.col(label_col) | (F.col("_u") < F.col("_rate"))).drop("_u", "_neg", "_rate")
