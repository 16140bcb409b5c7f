"""Candidate stars and connected components, as joins and aggregates on link tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bazaarflow.llm.tables import Workspace


def _centres(member: str, stars: int) -> Column:
    """The centres of a bucket, at most ``stars`` different ones; an aggregate over its members."""
    masks = [F.xxhash64("bucket", F.lit(i)) for i in range(stars)]
    return F.array_distinct(F.array(*[F.min(F.col(member).bitwiseXOR(mask)).bitwiseXOR(mask) for mask in masks]))


def star_links(ws: Workspace, buckets: DataFrame, member: str, stars: int = 2) -> DataFrame:
    """Candidate links (a, b), a < b, of the members that share a bucket.

    ``buckets`` holds (bucket, member), both 64-bit numbers.  Every member is
    linked with the same few centres, the first ones in ``stars`` different
    orders, so a bucket of n members gives at most ``stars`` * n links.  The
    orders (by the member's number XOR one made from the bucket's) also differ
    from bucket to bucket: similar members that meet in several large buckets
    are linked with several others.
    """
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    buckets = ws.store(buckets.join(shared, "bucket", "left_semi"), "shared_buckets")
    centres = buckets.groupBy("bucket").agg(_centres(member, stars).alias("centres"))
    joined = buckets.join(centres, "bucket").select(F.col(member).alias("m"), F.explode("centres").alias("centre"))
    return joined.where("m != centre").select(F.least("m", "centre").alias("a"), F.greatest("m", "centre").alias("b")).distinct()


def crowded_members(ws: Workspace, member: str, components: DataFrame, stars: int = 2) -> DataFrame:
    """(member, component) for the members of buckets in which ``star_links`` left pairs open.

    These are buckets with members besides the centres that aren't all in one component yet.
    """
    buckets = ws.spark.read.parquet(f"{ws.folder}/shared_buckets").select("bucket", F.col(member).alias("member"))
    placed = (buckets.join(components, F.col("member") == F.col("node"), "left")
              .select("bucket", "member", F.coalesce("component", "member").alias("component")))
    open_pairs = placed.groupBy("bucket").agg(F.count("*").alias("members"), F.size(_centres("member", stars)).alias("centres"),
                                              F.min("component").alias("low"), F.max("component").alias("high"))
    open_pairs = open_pairs.where((F.col("members") > F.col("centres") + 1) & (F.col("low") < F.col("high")))
    return ws.store(placed.join(open_pairs, "bucket", "left_semi").select("member", "component").distinct(), "crowded")


def rarest_first(ws: Workspace, sets: DataFrame, min_percent: int) -> DataFrame:
    """The first shingles of each set, rarest first: (member, component, n, set, place, shingle).

    A set that is similar to one of at most its own size shares one of these
    with it.  Shingles of one component alone lead the order.  They take places
    but link nothing, so they are left out here, and counting places from the
    end takes only the shingles that several components share.
    """
    uses = (sets.select("component", F.explode("shingles").alias("shingle")).groupBy("shingle")
            .agg(F.count("*").alias("uses"), F.min("component").alias("low"), F.max("component").alias("high")))
    uses = ws.store(uses.where("low < high").select("shingle", "uses"), "shared_shingles")
    shared = (sets.select("member", "component", "n", "set", F.explode("shingles").alias("shingle"))
              .where(likely_in("shingle", uses)).join(uses, "shingle"))
    from_end = F.dense_rank().over(Window.partitionBy("member", "set").orderBy(F.desc("uses"), F.desc("shingle")))
    return (shared.withColumn("place", F.col("n") - from_end).where(F.col("place") <= F.floor(F.col("n") * (100 - min_percent) / 100))
            .select("member", "component", "n", "set", "place", "shingle"))


def _size_band(size: str) -> Column:
    """A number that grows with a set's size (a column or SQL expression), by 16 for each doubling."""
    return F.expr(f"16 * length(bin({size})) + shiftright({size}, greatest(length(bin({size})) - 5, 0))")


def rare_shingle_links(ws: Workspace, sets: DataFrame, min_percent: int) -> DataFrame:
    """All links (a, b) between similar sets of different components.

    ``sets`` holds (member, component, shingles).  With the shingles in one
    order, rarest first, two sets can share no more than what follows the first
    one they have in common.  So a set's place for a shingle bounds the size of
    the sets it can be similar to through it, and only sets of such sizes meet.
    What a whole family of sets has in common comes late in this order and
    hardly ever decides who meets; what a set has for itself comes early and
    keeps it from the sets that it is too different from.
    """
    sets = ws.store(sets.select("member", "component", "shingles", F.size("shingles").alias("n"), F.xxhash64("shingles").alias("set")),
                    "crowded_sets")
    first = rarest_first(ws, sets, min_percent)
    most = F.floor((F.col("n") - F.col("place")) * (100 + min_percent) / min_percent) - F.col("n")
    first = ws.store(first.withColumn("most", most.cast("int")).withColumn("least", F.ceil(F.col("n") * min_percent / 100).cast("int"))
                     .where("most >= least"), "rare_shingles")
    # The larger set of a pair looks for smaller ones, by bands of sizes.
    smaller = first.where("most >= n").select("shingle", _size_band("n").alias("band"), F.struct("n", "member", "set").alias("x"),
                                              F.col("component").alias("cx"), F.col("most").alias("mx"))
    larger = first.select("shingle", F.explode(F.sequence(_size_band("least"), _size_band("least(most, n)"))).alias("band"),
                          F.struct("n", "member", "set").alias("y"), F.col("component").alias("cy"), F.col("most").alias("my"), "least")
    fitting = (F.col("x") < F.col("y")) & (F.col("cx") != F.col("cy")) & F.col("x.n").between(F.col("least"), F.col("my")) & (F.col("y.n") <= F.col("mx"))
    pairs = (smaller.join(larger, ["shingle", "band"]).where(fitting)
             .select(F.col("x.member").alias("a"), F.col("x.set").alias("ha"), F.col("y.member").alias("b"), F.col("y.set").alias("hb")).distinct())
    own = sets.select("member", "set", "n", "shingles")
    shared = F.size(F.array_intersect("sa", "sb"))
    return ws.store(pairs.join(own.toDF("a", "ha", "na", "sa"), ["a", "ha"]).join(own.toDF("b", "hb", "nb", "sb"), ["b", "hb"])
                    .select("a", "b", "na", "nb", shared.alias("shared"))
                    .where(F.col("shared") * 100 >= (F.col("na") + F.col("nb") - F.col("shared")) * min_percent)
                    .select("a", "b"), "rare_links")


def connected_components(ws: Workspace, links: DataFrame, name: str = "components") -> DataFrame:
    """The smallest member reachable from each linked one: (node, component).

    ``links`` holds (a, b).  Two steps alternate until the links stand still.
    In the first, a node passes its smallest neighbour on to its larger
    neighbours; in the second, to its smaller ones.  Each step keeps the
    components and shortens the paths, so the links end as stars around the
    smallest members after few rounds, also for long chains.  Every round is
    written to shared storage.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("u").agg(F.min("v").alias("m"))

    def tally(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    edges = ws.store(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(),
                     f"{name}_0")
    before, turn = tally(edges), 0
    while before[0]:
        turn += 1
        both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (both.join(smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
                  .distinct())
        lowest = smallest(larger)
        smaller = larger.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = ws.store(smaller.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct(), f"{name}_{turn}")
        after = tally(edges)
        if after == before:
            break
        before = after
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


#: Size of the bitmap that tells most of the rows that aren't wanted.
FILTER_BITS = 1 << 24


def likely_in(column: str, ids: DataFrame) -> Column:
    """False for rows whose 64-bit ``column`` surely isn't among ``ids`` (a table with that column).

    The ids set bits in a bitmap of fixed size (2 MB) that goes to every task,
    so rows are sorted out where they are read instead of being shuffled for a
    join.  Some others pass too; the join that follows drops them.
    """
    place = F.pmod(F.col(column), F.lit(FILTER_BITS))
    words = (ids.select(F.shiftright(place, 6).alias("id"), F.expr(f"shiftleft(1L, cast(pmod({column}, 64) as int))").alias("bit"))
             .groupBy("id").agg(F.bit_or("bit").alias("bits")))
    every = ids.sparkSession.range(FILTER_BITS // 64).join(words, "id", "left")
    ordered = F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
    bitmap = every.agg(F.transform(ordered, lambda w: w["bits"])).scalar()
    return F.getbit(F.element_at(bitmap, (F.shiftright(place, 6) + 1).cast("int")), (place % 64).cast("int")) == 1
