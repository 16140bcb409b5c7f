"""Fuzzy deduplication of lines by MinHash, in SQL functions throughout.

A line is the set of its character shingles: stretches of a fixed number of
characters, shorter at the line's end.  One begins at every word, at every few
characters of a long word and at every character of scripts that may do without
spaces.  The smallest hashes of the set are its
MinHash signature.  Every two of them that lie close together name a bucket, so
similar lines meet in some bucket almost surely, while a common phrase alone
brings no lines together.  The members of a bucket are linked with its
outermost ones.  Sizes and parity bits of the sets rule out most links that
can't be similar enough; the rest are confirmed by the exact Jaccard similarity
of the sets.  Lines of larger buckets that are still in different groups, such
as those built on one template, are then compared with all that share one of
their rarest shingles.  One line of each connected group stays.

Equal lines are one class from the start, and signatures are aggregated before
the shuffle, so a line with millions of copies is no burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bazaarflow.llm.components import connected_components, crowded_members, likely_in, rare_shingle_links, star_links
from bazaarflow.llm.tables import Workspace, read_corpus

SHINGLE_CHARS = 16
#: Characters from one shingle's start to the next: up to eight of a word in Latin letters, else one.
STEP = r"[!-\x{24F}]{1,8}"
MIN_PERCENT = 80
#: Smallest hashes in a signature, and how many places apart two of them may lie to name a bucket.
#: At a similarity of 0.8 two long lines share no bucket in about 1 of 30,000 cases, short ones more rarely.
SMALLEST, REACH = 9, 2
#: Lines that every line of a bucket is compared with at first.
STARS = 8


def shingle_hashes(line: Column, chars: int = SHINGLE_CHARS) -> Column:
    """Hashes of a line's shingles; a line shorter than a shingle is its own."""
    stretches = F.regexp_extract_all(line, F.lit(rf"(?s)(?=(.{{1,{chars}}}))(?:{STEP}|.) *"), F.lit(1))
    whole = F.when(F.length(line) < chars, F.array(line)).otherwise(stretches)
    return F.transform(whole, lambda s: F.xxhash64(s))


def parity_bits(half: int) -> Column:
    """For 64 classes of hashes, whether ``shingles`` holds an odd number of each; ``half`` 0 and 1 cover different hashes.

    Two sets differ in at least as many shingles as their parities differ in bits.
    """
    return F.expr(f"aggregate(shingles, 0L, (bits, s) -> bits ^ if((s & 64) = {64 * half}, shiftleft(1L, cast(s & 63 as int)), 0L))")


def may_be_similar(min_percent: int) -> Column:
    """False for pairs whose sizes and parities rule out the similarity; no similar pair is lost."""
    both = F.col("na") + F.col("nb")
    differing = F.bit_count(F.col("ea").bitwiseXOR(F.col("eb"))) + F.bit_count(F.col("oa").bitwiseXOR(F.col("ob")))
    differing = F.greatest(differing, F.abs(F.col("na") - F.col("nb")))
    return (both - differing) * 100 >= (both + differing) * min_percent


def bucket_keys(smallest: list[str]) -> Column:
    """The buckets of a line, from the columns that hold its smallest hashes in order; the last ones may be null."""
    pairs = [(a, b) for i, a in enumerate(smallest) for b in smallest[i + 1:i + 1 + REACH]]
    keys = [F.when(F.col(b).isNotNull(), F.xxhash64(a, b)) for a, b in pairs]
    alone = F.when(F.col(smallest[1]).isNull(), F.xxhash64(smallest[0]))
    return F.array_compact(F.array(F.coalesce(keys[0], alone), *keys[1:]))


def lines_of(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line, line_id): every line that isn't blank, without blanks at its ends.

    ``line_id`` is a 64-bit hash of the line.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "raw"))
    lines = lines.select("doc_id", "line_no", F.trim("raw").alias("line"))
    return lines.where("line != ''").withColumn("line_id", F.xxhash64("line"))


def find_repeated_lines(spark: SparkSession, docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row per line that isn't blank: (doc_id, line_no, keep_doc_id, keep_line_no, group_size, kept, line_id).

    ``line_no`` counts from 0, blank lines included.  Lines are linked when the
    intersection of their shingle sets reaches ``min_percent`` of the union; of
    a connected group the first line of the smallest doc_id stays.  Null and
    empty texts have no lines.  Lines shorter than a shingle match equal ones only.
    ``line_id`` is the line's hash.
    """
    ws = Workspace(spark, "line_dedup")
    smallest = [f"hash{i}" for i in range(SMALLEST)]
    lines = lines_of(docs).select("doc_id", "line_no", "line_id", F.xxhash64("doc_id", "line_no", "line_id").alias("place"),
                                  F.array_distinct(shingle_hashes(F.col("line"))).alias("shingles"))
    sketched = ws.store(lines.select("doc_id", "line_no", "line_id", F.slice(F.sort_array("shingles"), 1, SMALLEST).alias("smallest"))
                        .select("doc_id", "line_no", "line_id", *[F.get("smallest", F.lit(i)).alias(h) for i, h in enumerate(smallest)]),
                        "sketched")
    distinct = sketched.groupBy("line_id").agg(*[F.min(h).alias(h) for h in smallest])
    # Most buckets hold one line; a window drops them with a single shuffle.
    members = F.count("*").over(Window.partitionBy("bucket"))
    buckets = ws.store(distinct.select("line_id", F.explode(bucket_keys(smallest)).alias("bucket")).withColumn("members", members)
                       .where("members > 1").select("bucket", "line_id"), "buckets")
    candidates = ws.store(star_links(ws, buckets, "line_id", STARS), "candidates")

    # One place in the corpus stands for all equal lines, so their texts need no shuffle to become one.
    met = likely_in("line_id", candidates.select(F.explode(F.array("a", "b")).alias("line_id")))
    places = ws.store(sketched.where(met).groupBy("line_id").agg(F.min(F.xxhash64("doc_id", "line_no", "line_id")).alias("place")), "places")
    met_sets = ws.store(lines.where(likely_in("place", places)).select("place", "shingles").select(
        "place", "shingles", F.size("shingles").alias("n"), parity_bits(0).alias("even"), parity_bits(1).alias("odd")), "met_sets")
    sizes = places.join(met_sets.drop("shingles").distinct(), "place").select("line_id", "n", "even", "odd", "place")
    possible = ws.store(candidates.join(sizes.toDF("a", "na", "ea", "oa", "pa"), "a").join(sizes.toDF("b", "nb", "eb", "ob", "pb"), "b")
                        .where(may_be_similar(min_percent)).select("a", "b", "na", "nb", "pa", "pb"), "possible")

    wanted = likely_in("place", possible.select(F.explode(F.array("pa", "pb")).alias("place")))
    sets = met_sets.where(wanted).select("place", "shingles")
    links = (possible.join(sets.toDF("pa", "sa"), "pa").join(sets.toDF("pb", "sb"), "pb")
             .select("a", "b", "na", "nb", F.size(F.array_intersect("sa", "sb")).alias("shared"))
             .where(F.col("shared") * 100 >= (F.col("na") + F.col("nb") - F.col("shared")) * min_percent))
    links = ws.store(links.select("a", "b"), "star_links")
    crowded = crowded_members(ws, "line_id", connected_components(ws, links, "stars"), STARS)
    crowded = ws.store(crowded.join(places.select("line_id", "place"), F.col("member") == F.col("line_id"))
                       .select("member", "component", "place"), "crowded_places")
    open_sets = met_sets.where(likely_in("place", crowded)).select("place", "shingles").join(crowded, "place")
    components = connected_components(ws, links.unionByName(rare_shingle_links(ws, open_sets, min_percent)))

    grouped = (sketched.select("doc_id", "line_no", "line_id").join(components, F.col("line_id") == F.col("node"), "left")
               .select("doc_id", "line_no", "line_id", F.coalesce("component", "line_id").alias("component")))
    groups = grouped.groupBy("component").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("group_size"))
    return grouped.join(groups, "component").select(
        "doc_id", "line_no", F.col("first.doc_id").alias("keep_doc_id"), F.col("first.line_no").alias("keep_line_no"), "group_size",
        F.col("first").eqNullSafe(F.struct("doc_id", "line_no")).alias("kept"), "line_id")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """The documents with one line of each group left; columns as given, texts may become empty.

    A line goes by its number and content, so rows that share a doc_id don't
    lose each other's lines.  Rows without a doc_id stay as they are.
    """
    dropped = (find_repeated_lines(spark, docs, **options).where(~F.col("kept")).groupBy(F.col("doc_id").alias("of_doc"))
               .agg(F.collect_set(F.struct("line_no", "line_id")).alias("gone")))
    gone = dropped["gone"]
    lines = F.filter(F.split(docs["text"], "\n"), lambda line, i: ~F.array_contains(
        gone, F.struct(i.alias("line_no"), F.xxhash64(F.trim(line)).alias("line_id"))))
    text = F.when(gone.isNull(), docs["text"]).otherwise(F.array_join(lines, "\n"))
    return docs.join(dropped, docs["doc_id"] == dropped["of_doc"], "left").select(
        *[text.alias(c) if c == "text" else docs[c] for c in docs.columns])


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar lines among all lines of the corpus."""
    return find_repeated_lines(spark, read_corpus(spark, folder, "documents"))
