"""Near-duplicate documents by min-max hashing.

A text's set is its distinct word shingles. Under each of 64 permutations
both the smallest and the largest shingle are kept, which gives 128 signature
values for 64 hash evaluations. Texts that agree on all four values of one of
32 bands are candidates, and exact set similarity decides.

Equal sets are one class from the start, whatever its number of copies.
Candidates are never compared all with all. Every bucket has a pivot, the
member that shares the fullest buckets with others: in a family of edited
copies that is the text closest to the original. The others are compared with
it. Suppose X is not similar to pivot P, yet similar to a member Y. Unless X
and Y share shingles that P lacks, they have no more in common than X has with
P, which is too little. So beyond the pivots only members that share such a
shingle, an edit of the original, are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.llm.words import mix, prefix_sums, shingle_hashes, slices, word_hashes
from barlytics.workspace import materialize

PERMUTATIONS = 64
BANDS = 32
SKETCH_TYPE = "struct<n_shingles:bigint,set_a:bigint,set_b:bigint,buckets:array<bigint>>"
_FACTORS = mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)


def _sets(texts: pa.Array, width: int):
    """For each slice: number of its first text, all sets' shingles sorted within each set, and where each set begins."""
    for part in slices(texts, lower=True):
        words, owner, _ = word_hashes(part)
        shingles, first = shingle_hashes(words, owner, width)
        counts = np.bincount(owner, minlength=len(part))
        short = np.flatnonzero((counts > 0) & (counts < width))
        # A text with fewer words is one shingle: its whole sequence.
        begins = np.cumsum(counts) - counts
        places = [words[begins[t] : begins[t] + counts[t]] * np.arange(1, 2 * counts[t], 2, dtype=np.uint64) for t in short]
        whole = np.array([np.bitwise_xor.reduce(mix(p + np.uint64(len(p)))) for p in places], dtype=np.uint64)
        owners = np.concatenate([owner[first], short])
        order = np.argsort(owners, kind="stable")
        shingles, owners = np.concatenate([shingles, whole])[order], owners[order]
        bounds = np.searchsorted(owners, np.arange(len(part) + 1))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            shingles[a:b].sort()
        new = np.ones(len(shingles), dtype=bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
        yield part.first, shingles[new], prefix_sums(new)[bounds]


def _sketches(texts: pa.Array, width: int) -> pa.Array:
    sizes, sums, buckets = np.zeros(len(texts), dtype=np.int64), np.zeros((2, len(texts)), dtype=np.uint64), np.zeros((len(texts), BANDS), dtype=np.uint64)
    for first, shingles, bounds in _sets(texts, width):
        filled = np.flatnonzero(np.diff(bounds))
        begins, rows = bounds[filled], filled + first
        sizes[first : first + len(bounds) - 1] = np.diff(bounds)
        if not len(filled):
            continue
        for k in range(2):
            sums[k, rows] = np.add.reduceat(mix(shingles + np.uint64(k + 1)), begins)
        per_band = PERMUTATIONS // BANDS
        for k, factor in enumerate(_FACTORS):
            hashed = shingles * factor
            band = k // per_band
            for value in (np.minimum.reduceat(hashed, begins), np.maximum.reduceat(hashed, begins)):
                buckets[rows, band] = mix(buckets[rows, band] + value + np.uint64(band + 1))
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.where(sizes > 0, BANDS, 0))), type=pa.int32()), pa.array(buckets[sizes > 0].reshape(-1).view(np.int64)))
    return pa.StructArray.from_arrays([pa.array(sizes), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)), lists], names=["n_shingles", "set_a", "set_b", "buckets"])


def sketch(text: Column, width: int) -> Column:
    """Size of a text's shingle set, two sums that identify the set, and its bucket in every band."""
    return F.arrow_udf(lambda texts: _sketches(texts, width), SKETCH_TYPE).asNondeterministic()(text)


def shingle_set(text: Column, width: int) -> Column:
    """The sorted shingle hashes of a text."""

    def sets(texts: pa.Array) -> pa.Array:
        parts = [(s, np.diff(b)) for _, s, b in _sets(texts, width)]
        values = np.concatenate([p[0] for p in parts]) if parts else np.zeros(0, dtype=np.uint64)
        sizes = np.concatenate([p[1] for p in parts]) if parts else np.zeros(0, dtype=np.int64)
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), type=pa.int32()), pa.array(values.view(np.int64)))

    return F.arrow_udf(sets, "array<bigint>").asNondeterministic()(text)


def with_pivots(members: DataFrame) -> DataFrame:
    """(pivot, id) for every bucket's pivot and each other member; ``members`` has id and bucket."""
    sizes = members.groupBy("bucket").count().where("count > 1")
    crowded = materialize(members.join(sizes, "bucket"))
    ranks = crowded.groupBy("id").agg(F.sum("count").alias("rank"))
    ranked = crowded.join(ranks, "id").select("bucket", "id", "rank")
    pivots = ranked.groupBy("bucket").agg(F.max(F.struct("rank", "id"))["id"].alias("pivot"))
    return crowded.join(pivots, "bucket").where("id <> pivot").select("pivot", "id").distinct()


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Each (pivot, id) with set sizes, ``common`` shingles, those that ``pivot`` lacks as ``extra`` and those that only it has as ``lost``."""
    pivots = sets.select(F.col("id").alias("pivot"), F.col("shingles").alias("base"))
    compared = pairs.join(sets, "id").join(pivots, "pivot").withColumn("extra", F.array_except("shingles", "base"))
    return compared.select(
        "pivot",
        "id",
        F.size("shingles").alias("size"),
        F.size("base").alias("pivot_size"),
        (F.size("shingles") - F.size("extra")).alias("common"),
        "extra",
        F.array_except("base", "shingles").alias("lost"),
    )


def second_pairs(compared: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Similar pairs (a, b) of one pivot's members that are in different groups so far.

    A member similar to X shares at least ``missing`` of X's extra shingles.
    Of those that X shares with anyone, it so has one of the ``n - missing + 1``
    rarest. Only these bring members together. What two members have in common
    follows from how each differs from the pivot, so the join itself compares
    them exactly and only similar pairs leave it.
    """
    least = compared.groupBy("pivot").agg(F.min("size").alias("least"), F.count("*").alias("n")).where("n > 1").drop("n")
    need = F.ceil(percent * (F.col("size") + F.greatest(F.col("least"), F.ceil(F.col("size") * percent / 100))) / (100 + percent)) - F.col("common")
    rows = compared.join(least, "pivot").join(labels, "id", "left").withColumn("of", F.coalesce("component", "id")).withColumn("missing", need.cast("int"))
    extra = rows.select("pivot", "id", "of", "size", "missing", F.explode("extra").alias("shingle"))
    shared = extra.groupBy("pivot", "shingle").count().where("count > 1")
    own = Window.partitionBy("pivot", "id")
    ranked = extra.join(shared, ["pivot", "shingle"]).withColumn("n", F.count("*").over(own)).withColumn("beyond", F.collect_list("shingle").over(own)).withColumn("place", F.row_number().over(own.orderBy("count", "shingle")))
    met = ranked.where(F.col("place") <= F.col("n") - F.greatest("missing", F.lit(1)) + 1)
    groups = met.groupBy("pivot", "shingle").agg(F.min("of").alias("low"), F.max("of").alias("high")).where("low < high").select("pivot", "shingle")
    met = materialize(met.join(groups, ["pivot", "shingle"]).join(compared.select("pivot", "id", "pivot_size", "lost"), ["pivot", "id"]))
    a = met.select("pivot", "shingle", "pivot_size", *[F.col(c).alias(f"{c}_a") for c in ("id", "of", "size", "lost", "beyond")])
    b = met.select("pivot", "shingle", *[F.col(c).alias(f"{c}_b") for c in ("id", "of", "size", "lost", "beyond")])
    common = "pivot_size - size(lost_a) - size(lost_b) + size(array_intersect(lost_a, lost_b)) + size(array_intersect(beyond_a, beyond_b))"
    sharing = a.join(b, ["pivot", "shingle"]).where(
        f"id_a < id_b AND of_a <> of_b AND 100 * size_a >= {percent} * size_b AND 100 * size_b >= {percent} * size_a"
        f" AND {100 + percent} * ({common}) >= {percent} * (size_a + size_b)"
    )
    return sharing.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach, as (id, component).

    Every id takes the smallest label among its neighbours' and then the label
    of that label, so chains halve in each round.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        jump = labels.select(F.col("id").alias("new"), F.col("component").alias("further"))
        moved = materialize(lower.join(jump, "new", "left").select("id", "old", F.least("new", "further").alias("component")))
        labels = moved.select("id", "component")
        if moved.where("component < old").isEmpty():
            return labels


def near_duplicate_groups(docs: DataFrame, width: int = 5, threshold: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document: ``n_shingles``, ``component_id`` (the smallest id of its group) and ``kept`` (it is that id).

    Documents are linked if their sets of ``width``-word shingles, ASCII
    letters in lower case, are at least ``threshold`` similar; groups are what
    links connect. Null, empty and wordless texts are linked with nothing. A
    document without an id keeps a null group and is kept. Other columns are
    ignored; an empty table gives an empty result.
    """
    sketched = docs.select(F.col(key).alias("id"), sketch(F.col(text), width).alias("s")).select("id", "s.*")
    sketched = materialize(sketched)
    same = ["n_shingles", "set_a", "set_b"]
    worded = sketched.where("n_shingles > 0 AND id IS NOT NULL")
    classes = worded.groupBy(*same).agg(F.min("id").alias("class"))
    members = worded.join(classes.withColumnRenamed("class", "id"), ["id", *same]).select("id", F.explode("buckets").alias("bucket"))
    pairs = materialize(with_pivots(members))
    involved = pairs.select("id").union(pairs.select("pivot")).distinct()
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(involved, "id", "left_semi")
    sets = materialize(texts.select("id", shingle_set(F.col("text"), width).alias("shingles")))
    percent = round(100 * threshold)
    compared = materialize(compare(pairs, sets))
    similar = (100 + percent) * F.col("common") >= percent * (F.col("size") + F.col("pivot_size"))
    links = compared.where(similar).select(F.col("pivot").alias("a"), F.col("id").alias("b"))
    labels = components(links)
    more = materialize(second_pairs(compared, labels, percent))
    if not more.isEmpty():
        labels = components(links.union(more))

    group = classes.join(labels.withColumnRenamed("id", "class"), "class", "left").select(*same, F.coalesce("component", "class").alias("component_id"))
    return (
        sketched.join(group, same, "left")
        .select(F.col("id").alias(key), "n_shingles", F.when(F.col("id").isNotNull() & (F.col("n_shingles") > 0), F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))
    )
