"""Near-duplicate documents by MinHash, confirmed on whole shingle sets.

1. Documents with equal shingle sets form a class; only one text per class goes on.
2. The minima of ``BANDS * ROWS`` universal hashes, taken ``ROWS`` at a time, are band keys.
   Classes that share a key are linked to the smallest of them, and the components of
   these links are *clusters*: similar sets are in one cluster (at a similarity of 0.8,
   all but one pair in twenty thousand share a key, and most also meet through others).
3. Within a cluster, sets whose signatures agree are compared in full, which gives the links.
   A cluster over ``PART`` classes is dealt out in parts. Some of its members, the hubs, go
   to every part, which joins the bulk of a large group of copies. What the bulk
   has not reached is then compared with every part, so no link that would join two
   components is missed, however large the cluster.
4. Components of the links, by alternating large-star and small-star steps, give the groups.

Defined cases: a text with fewer words than a shingle is one shingle; texts without words
and null texts are linked with nothing; repeated rows share a class; a null id never is a
group's id unless all ids in the group are null; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.common import read_table, record_batch, sorted_groups, stored, text_key
from ordermart.llm.components import connected
from ordermart.llm.shingles import mixed, shingle_sets, signatures

BANDS, ROWS = 24, 5
#: How far a signature of ``BANDS * ROWS`` minima may fall short of the similarity asked for.
MARGIN = 0.16
#: Classes of one cluster that are compared in one go, and hubs that go to every part.
PART, HUBS = 1000, 48


def shingled(docs: DataFrame, width: int) -> DataFrame:
    """Of each document ``(doc_id, text)``: its key, set size, set number and band keys."""
    schema = "doc_id long, k1 long, k2 long, n_shingles long, set_id long, bands array<long>"
    kinds = pa.schema([(c, pa.int64()) for c in ("doc_id", "k1", "k2", "n_shingles", "set_id")] + [("bands", pa.list_(pa.int64()))])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, ends = shingle_sets(batch["text"], width)
            sizes = np.diff(ends)
            full = sizes > 0
            numbers = np.zeros(len(sizes), np.uint64)
            bounds = ends.tolist()
            for i in np.flatnonzero(full).tolist():
                numbers[i] = xxhash.xxh3_64_intdigest(values[bounds[i] : bounds[i + 1]])
            keys = np.zeros((len(sizes), BANDS), np.uint64)
            if full.any():
                minima = signatures(values, np.append(0, np.cumsum(sizes[full])), BANDS * ROWS).astype(np.uint64)
                for row in range(ROWS):
                    keys[full] = mixed(keys[full] + minima[:, row::ROWS] + np.arange(1, BANDS + 1, dtype=np.uint64))
            lists = pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS, keys.view(np.int64).ravel())
            yield pa.record_batch([batch["doc_id"], batch["k1"], batch["k2"], sizes, numbers.view(np.int64), lists], schema=kinds)

    return docs.select("doc_id", *text_key(), "text").mapInArrow(task, schema)


def links_within(texts: pa.Array, first: np.ndarray, root: np.ndarray, width: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the texts' components, from and to places in ``texts``.

    Texts marked ``first`` are compared with all; ``root`` numbers components known before.
    Each of these is linked to the first text that it is joined with.
    """
    values, ends = shingle_sets(texts, width)
    minima = signatures(values, ends, BANDS * ROWS)
    names, flat = np.unique(values, return_inverse=True)
    sizes, bounds = np.diff(ends), ends.tolist()
    _, known, root = np.unique(root, return_index=True, return_inverse=True)
    mark = np.zeros(len(names), np.int32)
    for i in np.flatnonzero(first).tolist():
        near = (minima == minima[i]).mean(axis=1) >= similarity - MARGIN
        if not (near & (root != root[i])).any():
            continue
        own = flat[bounds[i] : bounds[i + 1]]
        mark[own] = 1
        both = np.add.reduceat(mark[flat], ends[:-1])
        mark[own] = 0
        alike = np.flatnonzero(near & (100 * both >= round(100 * similarity) * (sizes + sizes[i] - both)))
        for j in alike[np.unique(root[alike], return_index=True)[1]].tolist():
            if root[j] != root[i]:
                root[root == root[j]] = root[i]
    _, heads, joined = np.unique(root, return_index=True, return_inverse=True)
    to = heads[joined[known]]
    return known[known != to], to[known != to]


def compared(rows: DataFrame, keys: list[str], width: int, similarity: float) -> DataFrame:
    """Links ``(a, b)`` between set numbers, found within each group of ``keys``.

    ``rows`` also has ``set_id, text, first, root``.
    """
    out = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, keys):
            sets = group["set_id"].to_numpy()
            _, once = np.unique(sets, return_index=True)
            group, sets = group.take(once), sets[once]
            if len(sets) > 1:
                texts = group["text"].combine_chunks()
                linked, to = links_within(texts, group["first"].to_numpy(), group["root"].to_numpy(), width, similarity)
                if len(linked):
                    yield record_batch(out, sets[linked], sets[to])

    return rows.select(*keys, "set_id", "text", "first", "root").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(task, "a long, b long")


def links_between(docs: DataFrame, sets: DataFrame, width: int, similarity: float, part: int) -> DataFrame:
    """Links that join the similar sets of ``sets``; texts come from ``docs``."""
    classes = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min(F.struct("k1", "k2")).alias("key"), F.first("bands").alias("bands"))
    banded = classes.select("set_id", F.explode("bands").alias("band"))
    least = banded.groupBy("band").agg(F.min("set_id").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    clusters = connected(banded.join(least, "band").select(F.col("set_id").alias("a"), F.col("least").alias("b")))

    sizes = clusters.groupBy("root").agg(F.count(F.lit(1)).alias("n")).withColumn("parts", F.ceil(F.col("n") / part).cast("int"))
    members = stored(
        clusters.join(sizes, "root")
        .withColumnRenamed("root", "cluster")
        .join(classes.select(F.col("set_id").alias("node"), "key.*"), "node")
        .withColumnRenamed("node", "set_id"),
        "members",
    )
    # Members grow with the documents, so they are merged, not broadcast, at every size.
    found = docs.select(*text_key(), "text").join(members.hint("merge"), ["k1", "k2"])
    texts = stored(found.drop("k1", "k2").dropDuplicates(["set_id"]), "member-texts")

    shuffled = F.pmod(F.xxhash64("set_id"), F.lit(1 << 30))
    own_part = F.pmod(shuffled, F.col("parts"))
    hub = (F.col("parts") > 1) & (shuffled * F.col("n") < F.lit((1 << 30) * HUBS))
    every = F.sequence(F.lit(0), F.col("parts") - 1).cast("array<bigint>")
    alone = F.col("set_id").alias("root")
    dealt = texts.withColumn("part", F.explode(F.when(hub, every).otherwise(F.array(own_part))))
    links = stored(compared(dealt.select("*", F.lit(True).alias("first"), alone), ["cluster", "part"], width, similarity), "near-links")

    split = texts.where("parts > 1")
    if split.isEmpty():
        return links
    known = stored(connected(links).withColumnRenamed("node", "set_id"), "known-groups")
    rooted = stored(split.join(known, "set_id", "left").withColumn("root", F.coalesce("root", "set_id")), "split-clusters")
    bulk = rooted.groupBy("cluster", "root").agg(F.count(F.lit(1)).alias("of")).groupBy("cluster").agg(F.max_by("root", "of").alias("bulk"))
    marked = rooted.join(bulk, "cluster").withColumn("open", F.col("root") != F.col("bulk"))
    opens = marked.groupBy("cluster").agg(F.ceil(F.count_if("open") / part).cast("int").alias("open_parts")).where("open_parts > 0")
    marked = marked.join(opens, "cluster")
    open_parts = F.sequence(F.lit(0), F.col("open_parts") - 1).cast("array<bigint>")
    against = marked.withColumn("part", own_part).withColumn("open_part", F.explode(open_parts)).withColumn("first", F.lit(False))
    asked = (
        marked.where("open")
        .withColumn("part", F.explode(every))
        .withColumn("open_part", F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("open_parts")))
        .withColumn("first", F.lit(True))
    )
    found = compared(asked.unionByName(against), ["cluster", "part", "open_part"], width, similarity)
    return found.unionByName(known.select(F.col("set_id").alias("a"), F.col("root").alias("b")))


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8, part: int = PART) -> DataFrame:
    """Of each document ``(doc_id, text)``: its key ``k1, k2``, set size and ``group``.

    Two documents are linked if their sets of ``width``-word shingles are at least
    ``similarity`` alike (intersection to union, in hundredths); a group is what links join.
    Documents without words have no group.
    """
    sets = stored(shingled(docs, width), "shingle-sets")
    groups = connected(links_between(docs, sets, width, similarity, part)).withColumnRenamed("node", "set_id")
    joined = sets.drop("bands").join(groups, "set_id", "left")
    return joined.select("doc_id", "k1", "k2", "n_shingles", F.expr("if(n_shingles > 0, coalesce(root, set_id), null)").alias("group"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group at three-word shingles and a similarity of 0.85, and whether it stays."""
    found = stored(near_duplicates(read_table(spark, folder, "documents"), 3, 0.85), "groups")
    least = found.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    component = F.expr("if(group is null, doc_id, least)")
    return found.join(least, "group", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group, that of the smallest id; null ids come last.

    Documents without words all stay.
    """
    found = stored(near_duplicates(docs, width, similarity), "groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "k1", "k2")
    first = found.where("group is not null").groupBy("group").agg(F.min(order).alias("first")).select("first.k1", "first.k2")
    rows = docs.select(F.struct("*").alias("row"), *text_key())
    wordless = found.where("group is null").select("k1", "k2").distinct()
    one = rows.join(first, ["k1", "k2"], "left_semi").dropDuplicates(["k1", "k2"])
    return one.unionByName(rows.join(wordless, ["k1", "k2"], "left_semi")).select("row.*")
