"""Near-duplicate embeddings: vectors of one label linked at a cosine threshold, found by search in
a robust-pruned graph that is built on overlapping shards."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.proximity_graph import BEAM, QUERIES, build_graph, within_range
from quarry.llm.storage import stored

SHARD_ROWS = 500
MAX_CENTRES = 16_384
AUDITED = 256  # of each band
MARGIN = 1e-4  # searched in single precision, verified in double
ROUNDING = 1e-9


def _unit(vectors: pd.Series) -> np.ndarray:
    values = np.stack(vectors.to_numpy()).astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _usable() -> Column:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
                      & F.exists("embedding", lambda x: x != 0), F.lit(False))


def _cells(vectors: np.ndarray, centres: np.ndarray, overlap: int, reach: float) -> tuple[list, list]:
    """For each vector its ``overlap`` nearest centres, and those whose cells it must be searched in.

    A vector at most ``reach`` away from one in another cell is at most as far from the plane
    between the two centres, so no other cell can hold one.  Of two cells, one asks the other.
    """
    likeness = vectors @ centres.T
    nearest = np.argsort(-likeness, axis=1)[:, :overlap]
    home, cell = nearest[:, :1], np.arange(len(centres))
    apart = np.sqrt(np.maximum(2 - 2 * centres[home[:, 0]] @ centres.T, 0))
    near = np.take_along_axis(likeness, home, axis=1) - likeness <= reach * apart + ROUNDING
    asking = ((home + cell) % 2 == 0) == (home < cell)
    return list(nearest), [np.flatnonzero(row) for row in near & asking | (home == cell)]


def _sharded(distinct: DataFrame, overlap: int, least: float) -> DataFrame:
    """Each vector in the shards of its ``overlap`` nearest centres, as ``member`` of their graphs,
    and in all that it ``asks`` for links; ``home`` marks the nearest.

    Centres are vectors drawn by hash, one in SHARD_ROWS, so dense regions get as many more.  At
    most about MAX_CENTRES are broadcast; beyond that shards grow.
    """
    every = max(SHARD_ROWS, distinct.count() // MAX_CENTRES)
    drawn = distinct.where(F.pmod(F.xxhash64("node"), F.lit(every)) == 0).select("label", "size", "node", "embedding").toPandas()
    centres = {key: _unit(group.sort_values("node")["embedding"]) for key, group in drawn.groupby(["label", "size"])}
    reach = max(2 - 2 * least, 0) ** 0.5

    @F.pandas_udf("member array<int>, asks array<int>")
    def placed(labels: pd.Series, sizes: pd.Series, vectors: pd.Series) -> pd.DataFrame:
        member, asks = [[0]] * len(labels), [[0]] * len(labels)
        for key, rows in labels.reset_index(drop=True).groupby([labels.to_numpy(), sizes.to_numpy()]).indices.items():
            for k in range(0, len(rows) if key in centres else 0, QUERIES):
                part = rows[k:k + QUERIES]
                for row, nearest, asked in zip(part, *_cells(_unit(vectors.iloc[part]), centres[key], overlap, reach)):
                    member[row], asks[row] = nearest, asked
        return pd.DataFrame({"member": member, "asks": asks})

    at = distinct.withColumn("at", placed("label", "size", "embedding"))
    return at.withColumn("shard", F.explode(F.array_union("at.member", "at.asks"))).select(
        "label", "size", "shard", (F.col("at.member")[0] == F.col("shard")).alias("home"),
        F.array_contains("at.member", F.col("shard")).alias("member"), F.array_contains("at.asks", F.col("shard")).alias("asks"),
        "node", "copies", "embedding")


def _neighbour_lists(least: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Neighbours of each vector in its shard's graph, and whether one of them is in range."""
    def lists(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("node")
        nodes, vectors = shard["node"].to_numpy(), _unit(shard["embedding"]).astype(np.float32)
        graph = build_graph(vectors)
        likeness = np.concatenate([
            np.einsum("nkd,nd->nk", vectors[graph[k:k + QUERIES]], vectors[k:k + QUERIES]) for k in range(0, len(nodes), QUERIES)])
        in_range = ((likeness >= least - MARGIN) & (graph != np.arange(len(nodes))[:, None])).any(axis=1)
        return pd.DataFrame({"node": nodes, "near": list(nodes[graph]), "linked": in_range})
    return lists


def _both_ways(nodes: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours of all ``nodes`` in turn, as positions, and where each one's begin.  Those outside are left out."""
    source, target = np.repeat(np.arange(len(nodes)), [len(others) for others in near]), np.concatenate([*near, nodes[:0]])
    at = np.minimum(np.searchsorted(nodes, target), max(len(nodes) - 1, 0))
    known = nodes[at] == target
    source, target = source[known], at[known]
    pairs = np.unique(np.concatenate((source * len(nodes) + target, target * len(nodes) + source)))
    source, target = np.divmod(pairs, max(len(nodes), 1))
    return target, np.searchsorted(source, np.arange(len(nodes) + 1))


def _link_search(least: float, beam: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    return lambda shard: _links(shard, least, beam)


def _links(shard: pd.DataFrame, least: float, beam: int) -> pd.DataFrame:
    """Links between the vectors at home here and those that ask: for every linked vector how many
    it has, as distinct partners and with their copies, and the smallest one reached over links of
    this shard.

    Vectors at home are found by range-expanding search in the graph, whose neighbour lists are united
    over shards and read in both directions; each link is then verified in double precision.
    """
    shard = shard.sort_values("node")
    nodes, copies = shard["node"].to_numpy(), shard["copies"].to_numpy()
    at_home, member, asks = (shard[name].to_numpy(dtype=bool) for name in ("home", "member", "asks"))
    exact, home = _unit(shard["embedding"]), np.flatnonzero(at_home)
    single, inner = exact.astype(np.float32), np.flatnonzero(member)
    graph = _both_ways(nodes[inner], shard["near"].to_numpy()[inner])
    own = np.full(len(nodes), -1)
    own[inner] = np.arange(len(inner))
    links, partners, root = np.zeros(len(nodes), dtype=np.int64), np.zeros(len(nodes), dtype=np.int64), np.arange(len(nodes))
    asking = np.flatnonzero(asks)
    for k in range(0, len(asking), QUERIES):
        part = asking[k:k + QUERIES]
        linked = within_range(single[inner], graph, own[part], single[part], least - MARGIN, beam)[:, own[home]]
        linked &= part[:, None] != home
        query, other = np.nonzero(linked)
        linked[query, other] = np.einsum("nd,nd->n", exact[part[query]], exact[home[other]]) >= least
        links[part] += linked @ copies[home]
        partners[part] += linked.sum(axis=1)
        guest = ~at_home[part]  # those at home ask for themselves
        links[home] += (copies[part] * guest) @ linked
        partners[home] += linked[guest].sum(axis=0)
        for query, row in zip(part, linked):
            roots = root[np.append(home[row], query)]
            if (roots != roots[0]).any():
                joined = np.zeros(len(nodes), dtype=bool)
                joined[roots] = True
                root[joined[root]] = roots.min()
    told = at_home | (links > 0)
    return pd.DataFrame({"node": nodes, "root": nodes[root], "links": links, "partners": partners})[told]


def _recall(distinct: DataFrame, found: DataFrame, least: float) -> float:
    """Share of their partners that the search found for vectors drawn by hash; the truth is their
    comparison with all vectors, block by block.

    About AUDITED are drawn from each band of vectors with as many digits in their number of
    partners, and from those without any.  The band with the lowest mean counts, so that neither
    single vectors nor copies hide what a rare large group misses.  Vectors wrongly left without
    partners count by their estimated share of all that have some.
    """
    banded = found.withColumn("band", F.when(F.col("partners") > 0, F.length(F.col("partners").cast("string"))).otherwise(0))
    sizes = {r["band"]: r["count"] for r in banded.groupBy("band").count().collect()}
    drawn = F.lit(False)
    for band, size in sizes.items():
        drawn |= (F.col("band") == band) & (F.pmod(F.xxhash64("node", F.lit("audit")), F.lit(size)) < AUDITED)
    queries = distinct.join(banded.where(drawn), "node").select("label", "size", "embedding", "band", "partners").toPandas()
    groups = {key: (_unit(g["embedding"]), g.index.to_numpy()) for key, g in queries.groupby(["label", "size"])}

    def compared(batches):
        counts = np.zeros(len(queries), dtype=np.int64)
        for batch in batches:
            for key, rows in batch.groupby(["label", "size"]):
                if key in groups:
                    vectors, at = groups[key]
                    counts[at] += (vectors @ _unit(rows["embedding"]).T >= least).sum(axis=1)
        yield pd.DataFrame({"query": np.arange(len(counts)), "partners": counts})

    truth = distinct.select("label", "size", "embedding").mapInPandas(compared, "query int, partners bigint")
    partners = truth.groupBy("query").agg(F.sum("partners").alias("partners")).toPandas().set_index("query")["partners"]
    partners = partners.reindex(queries.index, fill_value=1) - 1  # without the vector itself
    linked = queries["band"] > 0
    shares = (queries["partners"] / partners)[linked].groupby(queries["band"]).mean().tolist()
    missed = (partners[~linked] > 0).mean() * sizes[0] if (~linked).any() else 0
    some = sum(size for band, size in sizes.items() if band)
    return float(min([1.0, *shares, some / (some + missed) if missed else 1.0]))


def embedding_groups(vectors: DataFrame, least: float = 0.98, overlap: int = 2, least_recall: float = 0.95) -> DataFrame:
    """Links of ``vectors`` (``vec_id``, ``embedding``, ``label``) at a cosine of ``least`` or more.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest vec_id reachable), ``kept`` (it is its own component's) and
    ``recall``, as audited where it is lowest.  Only vectors of one label and length are compared.  Vectors that are
    null, zero or not finite, and rows without label or id, link with nothing.  Equal vectors are
    searched once and count as links of each other; no list of pairs is made.

    Each vector enters the graphs of the ``overlap`` nearest shards.  Only one that has a neighbour in
    range there goes on to search every other shard that can hold a partner, so single vectors cost
    the same however many shards there are.  Every link reported is verified in double precision.  Links can be missed: if the audit finds
    less than ``least_recall`` of them, overlap and beam are doubled, up to twice; if that is not
    enough, a RuntimeError is raised.
    """
    usable = vectors.select("vec_id", "label", "embedding").where(_usable())
    distinct = stored(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
                      .withColumn("size", F.size("embedding")), "distinct-vectors")
    beam = BEAM
    for _ in range(3):
        members = stored(_sharded(distinct, overlap, least), "vector-shards")
        lists = members.where("member").groupBy("label", "size", "shard").applyInPandas(
            _neighbour_lists(least), "node bigint, near array<bigint>, linked boolean")
        graph = stored(lists.groupBy("node").agg(
            F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"), F.bool_or("linked").alias("linked")), "vector-graph")
        near = F.when(F.col("member"), F.col("near")).alias("near")
        linked = stored(members.join(graph, "node").where("member or linked").select(*members.columns, near).groupBy("label", "size", "shard").applyInPandas(
            _link_search(least, beam), "node bigint, root bigint, links bigint, partners bigint"), "vector-links")
        counts = stored(linked.groupBy("node").agg(F.sum("links").alias("links"), F.sum("partners").alias("partners")), "vector-link-counts")
        recall = _recall(distinct, counts, least)
        if recall >= least_recall:
            break
        overlap, beam = 2 * overlap, 2 * beam
    else:
        raise RuntimeError(f"only {recall:.3f} of the links were found, {least_recall} are asked for")
    components = connected_components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    classes = stored(distinct.join(counts, "node").join(components, "node", "left").select(
        F.col("label").alias("_label"), F.col("embedding").alias("_embedding"), (F.col("copies") - 1 + F.col("links")).alias("links"),
        F.coalesce("component", "node").alias("component")), "vector-classes")
    same = _usable() & (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding"))
    return vectors.select("vec_id", "label", "embedding").join(classes, same, "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"), F.lit(recall).alias("recall"))


def stored_embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all stored embeddings at a cosine of 0.98."""
    return embedding_groups(spark.read.parquet(f"{root}/embeddings.parquet"), least=0.98)
