"""N-gram Jaccard join by T-occurrence search.

Two documents link when their sets of five-word shingles have a Jaccard similarity of 0.75 or
more.  A linked document must then occur in at least T of the inverted lists of the other's
shingles.  DivideSkip finds such documents: it merges the short lists by sorting, keeps what
occurs often enough there, and looks the rest up in the long lists by binary search.

To do so over a corpus, documents that may link are first brought together:

1. Equal sets become one node.
2. Of each set, the shingles with the smallest hashes are kept, about ``SAMPLE`` of them, by a
   limit that depends on the set's size only.  Linked sets share at least ``LEAST_SHARED`` of
   these (but for a chance of about 1e-10), so a set without that many shared ones is alone.
3. Each shingle's list names its most typical set as leader.  A set joins the leaders of its
   shorter lists; as linked sets share more than the ``LEAST_SHARED - 1`` longest lists, they
   meet at a leader.
4. Around each leader the search runs over the whole sets.  It skips pairs that are connected
   already, so a group of n copies takes about n comparisons.  Large groups are cut into
   parts, and sets not connected to the leader in their part are searched in all other parts.
   In groups of very many parts that would send sets too often; there the sets meet again at
   the rarest quarter of all their shingles, of which linked sets share one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.llm.common import read_table, settle
from bazaarflow.llm.components import connected_components
from bazaarflow.llm.words import _BASE, blocks, mix, shingle_sets

SAMPLE = 64
LEAST_SHARED = 12
PART_ROWS = 2000
PART_SHINGLES = 4_000_000  # so that a part of long texts takes no more memory than one of short ones
MANY_PARTS = 20  # above this, a set has fewer rare shingles than its group has parts


def _node(shingles: np.ndarray) -> int:
    """A hash of a whole set."""
    total = mix(shingles ^ _BASE).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def needed_overlap(sizes: np.ndarray | int, size: int) -> np.ndarray | int:
    """The smallest intersection with which sets of these sizes link: 100 i >= 75 union."""
    return -(-3 * (sizes + size) // 7)


def sampled_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_shingles, node, tokens``; node is null for an empty set."""

    def sample(batches):
        for part in blocks(batches):
            sets = shingle_sets(part.column("text"))
            sizes = [len(s) for s in sets]
            limits = [len(s) if len(s) <= SAMPLE else int(np.searchsorted(s, np.uint64(SAMPLE * 2**64 // len(s)))) for s in sets]
            tokens = [s[:k].view(np.int64) for s, k in zip(sets, limits)]
            offsets = np.concatenate([[0], np.cumsum([len(t) for t in tokens])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(tokens)))
            nodes = pa.array([_node(s) if len(s) else None for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash"), pa.array(sizes, pa.int64()), nodes, lists],
                ["doc_id", "text_hash", "n_shingles", "node", "tokens"],
            )

    schema = "doc_id long, text_hash long, n_shingles long, node long, tokens array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")).mapInArrow(sample, schema)


def gather_at_leaders(sets: DataFrame) -> DataFrame:
    """``leader, node``: the sets that may link meet at one leader at least."""
    nodes = sets.where("node is not null").groupBy("node").agg(F.first("n_shingles").alias("size"), F.first("tokens").alias("tokens"))
    postings = nodes.select("node", "size", F.explode("tokens").alias("token"))
    lengths = postings.groupBy("token").agg(F.count("*").alias("length")).where("length > 1")
    shared = postings.join(lengths, "token")
    # Up to this size a linked set keeps all its shingles too, so the exact bound holds.
    least = F.when(F.col("size") <= SAMPLE * 3 // 4, F.ceil(F.col("size") * 3 / 4)).otherwise(LEAST_SHARED).cast("int")
    lists = shared.groupBy("node", "size").agg(F.sort_array(F.collect_list(F.struct("length", "token"))).alias("lists"))
    lists = lists.withColumn("least", least).where(F.size("lists") >= F.col("least"))
    typical = F.aggregate("lists", F.lit(0.0), lambda total, x: total + F.log(x["length"]))
    short = lists.select("node", typical.alias("typical"), F.explode(F.slice("lists", F.lit(1), F.size("lists") - F.col("least") + 1)).alias("x"))
    short = settle(short.select("node", "typical", F.col("x.token").alias("token")))
    leaders = short.groupBy("token").agg(F.max(F.struct("typical", "node")).alias("top"), F.count("*").alias("n")).where("n > 1")
    met = short.join(leaders, "token").select("top.typical", F.col("top.node").alias("leader"), "node").distinct()
    met = settle(met.unionByName(met.select("typical", "leader", F.col("leader").alias("node"))).distinct())
    # Leaders that met a more typical one hand their sets over to it.  Sets that met at one
    # leader still meet, and a group of near copies gathers once or twice instead of often.
    over = met.groupBy("node").agg(F.max(F.struct("typical", "leader")).alias("top"))
    over = over.select(F.col("node").alias("leader"), F.col("top.leader").alias("final"))
    met = met.join(over, "leader").select(F.col("final").alias("leader"), "node").distinct()
    return met.unionByName(met.select("leader", F.col("leader").alias("node"))).distinct()


def divide_skip(lists: list[np.ndarray], least: int) -> dict[int, int]:
    """The members that occur in at least ``least`` of the sorted ``lists``, and how often."""
    lists = sorted(lists, key=len)
    long = min(least - 1, len(lists))
    split = len(lists) - long
    if not split:
        return {}
    members, counts = np.unique(np.concatenate(lists[:split]), return_counts=True)
    enough = counts >= least - long
    members, counts = members[enough], counts[enough]
    for own in lists[split:] if len(members) else []:
        at = np.minimum(np.searchsorted(own, members), len(own) - 1)
        counts += own[at] == members
    enough = counts >= least
    return dict(zip(members[enough].tolist(), counts[enough].tolist()))


def search_links(
    sets: list[np.ndarray], queries: list[int], members: np.ndarray, centre: int | None = None
) -> tuple[list[tuple[int, int]], list[int]]:
    """Links from ``queries`` to ``members`` that connect all that are connected, and each
    set's group.

    With a ``centre`` every set must be both.  It is searched first, and then only what is
    outside its group: of two linked sets in different groups, one at least is outside.
    """
    group = list(range(len(sets)))

    def top(x: int) -> int:
        while group[x] != x:
            group[x] = group[group[x]]
            x = group[x]
        return x

    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(members, sizes[members])
    tokens = np.concatenate([sets[m] for m in members])
    order = np.lexsort((owner, tokens))
    tokens, owner = tokens[order], owner[order]
    links = []
    for query in queries if centre is None else [centre, *queries]:
        if centre is not None and query != centre and top(query) == top(centre):
            continue
        own = sets[query]
        begin, end = np.searchsorted(tokens, own, "left"), np.searchsorted(tokens, own, "right")
        lists = [owner[b:e] for b, e in zip(begin, end) if e > b]
        least = -(-3 * len(own) // 4)
        if len(lists) < least:
            continue
        for member, count in divide_skip(lists, least).items():
            if member != query and count >= needed_overlap(int(sizes[member]), len(own)) and top(member) != top(query):
                links.append((query, member))
                group[top(member)] = top(query)
    return links, [top(x) for x in range(len(sets))]


def _search_part(rows: pd.DataFrame) -> pd.DataFrame:
    """Links ``a, b`` in one part; ``b`` is null for a set left unconnected to the centre.

    ``parts`` is 0 where sets of one part are searched in another, without a centre.
    """
    flags = rows.groupby("node")[["asks", "listed"]].transform("max")
    rows = rows.assign(asks=flags["asks"], listed=flags["listed"]).drop_duplicates("node")
    nodes, parts = rows["node"].to_numpy(), rows["parts"].iloc[0]
    asks, listed = np.flatnonzero(rows["asks"]), np.flatnonzero(rows["listed"])
    found = []
    if len(asks) and len(listed):
        centre = int(np.flatnonzero(nodes == rows["centre"].iloc[0])[0]) if parts else None
        links, group = search_links([s.view(np.uint64) for s in rows["shingles"]], asks.tolist(), listed, centre)
        found = [(nodes[a], nodes[b]) for a, b in links]
        if parts > 1:
            found += [(nodes[x], None) for x in asks if group[x] != group[centre]]
    # A column of integers and nulls would turn into doubles, which round large node numbers.
    out = pd.DataFrame({name: pd.array([pair[k] for pair in found], "Int64") for k, name in enumerate("ab")})
    return out.assign(**{c: rows[c].iloc[0] for c in ("key", "centre", "part", "parts")})


def _search(members: DataFrame, shingles: DataFrame) -> DataFrame:
    schema = "a long, b long, key long, centre long, part int, parts int"
    return settle(members.join(shingles, "node").groupBy("key", "part").applyInPandas(_search_part, schema))


def _count_parts(rows: DataFrame, shingles: DataFrame, name: str) -> DataFrame:
    """``key`` and as ``name`` the number of parts that its nodes need: so many that a part has
    neither too many sets nor too many shingles."""
    sizes = rows.select("key", "node").join(shingles.select("node", F.size("shingles").alias("size")), "node")
    needed = F.greatest(F.ceil(F.count("*") / PART_ROWS), F.ceil(F.sum("size") / PART_SHINGLES))
    return sizes.groupBy("key").agg(needed.cast("int").alias(name))


def _cut(met: DataFrame, shingles: DataFrame) -> DataFrame:
    """Deal the nodes of each ``key`` to parts of bounded size, each with the centre."""
    sizes = _count_parts(met, shingles, "parts")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    places = F.when(F.col("node") == F.col("centre"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(part))
    return met.join(sizes, "key").select("key", "centre", "node", "parts", F.explode(places).alias("part"))


def _meet_at_rare_shingles(met: DataFrame, shingles: DataFrame) -> DataFrame:
    """``key, centre, node``: linked nodes of a group share one of their rarest shingles.

    With the shingles in order of their frequency in the group, sets that overlap in at least
    three quarters of each share one among the first quarter (and one more) of both.
    """
    postings = met.join(shingles, "node").select("key", "node", F.size("shingles").alias("size"), F.explode("shingles").alias("token"))
    lengths = postings.groupBy("key", "token").agg(F.count("*").alias("length"))
    lists = postings.join(lengths, ["key", "token"]).groupBy("key", "node", "size")
    lists = lists.agg(F.sort_array(F.collect_list(F.struct("length", "token"))).alias("lists"))
    first = F.slice("lists", F.lit(1), (F.col("size") - F.ceil(F.col("size") * 3 / 4) + 1).cast("int"))
    rare = lists.select("key", "node", F.explode(F.filter(first, lambda x: x["length"] > 1)).alias("x"))
    rare = settle(rare.select(F.xxhash64("key", "x.token").alias("key"), "node").distinct())
    return rare.join(rare.groupBy("key").agg(F.min("node").alias("centre"), F.count("*").alias("n")).where("n > 1"), "key").drop("n")


def _ask_all_parts(members: DataFrame, alone: DataFrame, shingles: DataFrame) -> DataFrame:
    """Send the nodes left ``alone`` to all other parts of their group, in rounds of bounded size."""
    rounds = _count_parts(alone, shingles, "rounds")

    def at(turn, part) -> list:
        place = (turn * F.col("parts") + part).cast("int")
        return ["key", "centre", "node", F.lit(0).alias("parts"), place.alias("part")]

    turn = F.pmod(F.xxhash64("node", F.lit(1)), F.col("rounds"))
    asking = alone.join(rounds, "key").withColumn("to", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    asking = asking.where(F.col("to") != F.pmod(F.xxhash64("node"), F.col("parts"))).select(*at(turn, F.col("to")))
    answering = members.join(rounds, "key").withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("rounds") - 1)))
    answering = answering.select(*at(F.col("turn"), F.col("part")))
    yes, no = F.lit(True), F.lit(False)
    return asking.withColumns({"asks": yes, "listed": no}).unionByName(answering.withColumns({"asks": no, "listed": yes}))


def link_sets(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Edges ``a, b`` between nodes that connect all linked sets."""
    met = settle(gather_at_leaders(sets).select(F.col("leader").alias("key"), F.col("leader").alias("centre"), "node"))
    wanted = met.select("node").distinct()
    rows = sets.join(wanted, "node").groupBy("node").agg(F.min(F.struct("text_hash", "doc_id")).alias("row"))
    rows = rows.select("node", F.col("row.text_hash").alias("text_hash"), F.col("row.doc_id").alias("own_id"))

    def whole(batches):
        for part in blocks(batches):
            own = [s.view(np.int64) for s in shingle_sets(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("node"), pa.array(own, pa.list_(pa.int64()))], ["node", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    texts = texts.join(rows, "text_hash").where(F.col("doc_id").eqNullSafe(F.col("own_id"))).dropDuplicates(["node"])
    shingles = settle(texts.select("node", "text").mapInArrow(whole, "node long, shingles array<long>"))

    both = {"asks": F.lit(True), "listed": F.lit(True)}
    members = _cut(met, shingles)
    found = _search(members.withColumns(both), shingles)
    links = found.where("b is not null").select("a", "b")
    alone = found.where("b is null").select("key", "centre", F.col("a").alias("node"), "parts")
    few = alone.where(F.col("parts") <= MANY_PARTS)
    if not few.isEmpty():
        links = links.unionByName(_search(_ask_all_parts(members, few, shingles), shingles).select("a", "b"))
    many = alone.where(F.col("parts") > MANY_PARTS).select("key").distinct()
    if not many.isEmpty():
        members = settle(_cut(_meet_at_rare_shingles(met.join(many, "key", "left_semi"), shingles), shingles))
        found = _search(members.withColumns(both), shingles)
        links = links.unionByName(found.where("b is not null").select("a", "b"))
        alone = found.where("b is null").select("key", "centre", F.col("a").alias("node"), "parts")
        if not alone.isEmpty():
            links = links.unionByName(_search(_ask_all_parts(members, alone, shingles), shingles).select("a", "b"))
    return links


def label_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_shingles, label`` of every row of ``docs``.

    Linked documents share a label and no others do, whatever their ids are.  It is null for
    documents without words (empty or null texts too), which are linked with nothing.
    """
    sets = settle(sampled_sets(docs))
    labels = connected_components(link_sets(docs, sets))
    return sets.join(labels, "node", "left").select("doc_id", "text_hash", "n_shingles", F.coalesce("label", "node").alias("label"))


def group_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id`` of every row of ``docs``.

    ``component_id`` is the smallest id that is reachable by links.  Documents without words
    keep their own.  Null ids are passed over, unless a group has no other.  Groups whose
    smallest ids are equal or null have the same ``component_id``; their labels differ.
    """
    rows = label_documents(docs)
    smallest = rows.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("smallest"))
    return rows.join(smallest, "label", "left").select(
        "doc_id", "text_hash", "n_shingles", F.when(F.col("label").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    return group_documents(read_table(spark, folder, "documents")).drop("text_hash")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of linked ones, with its own columns: the smallest id.

    Of rows that share this id, the one with the smallest text hash stays, once.
    """
    groups = label_documents(docs).where("label is not null")
    chosen = groups.groupBy("label").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("row"))
    chosen = chosen.select(F.col("row.doc_id").alias("__id"), F.col("row.text_hash").alias("__hash"))
    same = (F.xxhash64("text") == F.col("__hash")) & F.col("doc_id").eqNullSafe(F.col("__id"))
    kept = docs.join(chosen, same, "left_semi").dropDuplicates(["doc_id", "text"])
    wordless = docs.where(~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    return kept.unionByName(wordless)
