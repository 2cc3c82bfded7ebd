"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Rows are leaves, numbered within their tree. Every node is labelled with the interval of leaf ranks
that it covers, and a level of the tree is a table whose rows are bucketed by the width of these
intervals. A node finds its ancestor by joining the bucket that its own interval falls in and
checking containment; the children of that ancestor to the left and to the right of the interval
are the siblings that a proof needs. No step holds more than one run of siblings and one path.

Digests are SHA-256 in lowercase hex, and a parent hashes its children's digests put together.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import group_key, ranked, settle

#: Consecutive nodes that share a parent.
FAN_OUT = 8
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(columns: Sequence[str]) -> Column:
    """The digest of a row: `-` for each null, else the value's UTF-8 bytes, a colon and the value."""
    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


@dataclass(frozen=True)
class Manifest:
    """The tables of a manifest.

    leaves: doc_id, twin, tree, rank, size, leaf. `twin` numbers rows that share an id, by their digest.
    levels: for each level above the leaves its nodes: tree, size, lo, hi, digest, children.
    crowns: for each tree its subroot, the root of the dataset, and the path from one to the other.
    """
    leaves: DataFrame
    levels: list[DataFrame]
    crowns: DataFrame
    columns: tuple[str, ...]


def _leaves(docs: DataFrame, columns: Sequence[str], tree: str) -> DataFrame:
    rows = docs.select("doc_id", group_key(F.col(tree)).alias("tree"), row_digest(columns).alias("leaf"))
    return rows.withColumn("twin", F.row_number().over(Window.partitionBy("doc_id").orderBy("leaf")))


def _nodes(leaves: DataFrame) -> DataFrame:
    return leaves.select("tree", "size", F.col("rank").alias("lo"), F.col("rank").alias("hi"), F.col("leaf").alias("digest"))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The levels above `leaves` (tree, size, lo, hi, digest), up to the root of the largest tree."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, below, width = [], leaves, 1
    while width < largest:
        bucket = F.floor(F.col("lo") / (width * FAN_OUT))
        runs = below.where(F.col("size") > width).groupBy("tree", bucket.alias("bucket")).agg(
            F.max("size").alias("size"), F.min("lo").alias("lo"), F.max("hi").alias("hi"),
            F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children"))
        below = settle(runs.select("tree", "size", "lo", "hi", F.sha2(F.array_join("children.digest", ""), 256).alias("digest"),
                                   "children"), "level")
        levels.append(below)
        width *= FAN_OUT
    return levels


def _roots(leaves: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """tree and digest of the node that covers all leaves of its tree."""
    roots = leaves.where("size = 1").select("tree", "digest")
    for level in levels:
        roots = roots.union(level.where("hi - lo + 1 = size").select("tree", "digest"))
    return roots


def _with_paths(leaves: DataFrame, levels: Sequence[DataFrame], crowns: DataFrame) -> DataFrame:
    """`leaves` (tree, size, lo, hi, and more) plus `path` and the other columns of `crowns` (tree, path, and more).

    `path` lists for each step up to the root what stands `before` and `after` the node among its siblings.
    """
    carried = [c for c in crowns.columns if c not in ("tree", "path")]
    above = None
    for i, level in reversed(list(enumerate([leaves, *levels]))):
        width = FAN_OUT ** i
        done = level.where("hi - lo + 1 = size").join(crowns, "tree")
        if above is None:
            above = done
            continue
        parents = above.select("tree", F.floor(F.col("lo") / (width * FAN_OUT)).alias("bucket"), F.col("lo").alias("_lo"),
                               F.col("hi").alias("_hi"), F.col("children").alias("_run"), F.col("path").alias("_path"), *carried)
        inner = (level.where("hi - lo + 1 < size").withColumn("bucket", F.floor(F.col("lo") / (width * FAN_OUT)))
                 .join(parents, ["tree", "bucket"]).where("_lo <= lo and hi <= _hi"))

        def beside(test) -> Column:
            return F.array_join(F.transform(F.filter("_run", test), lambda c: c["digest"]), "")

        step = F.struct(beside(lambda c: c["hi"] < F.col("lo")).alias("before"), beside(lambda c: c["lo"] > F.col("hi")).alias("after"))
        above = inner.withColumn("path", F.concat(F.array(step), "_path")).select(*done.columns).unionByName(done)
    return above


def build_manifest(docs: DataFrame, columns: Sequence[str] = COLUMNS, tree: str = "lang") -> Manifest:
    """The manifest of `docs`, with a tree for each value of the column `tree` and one over their roots.

    Leaves are digests of `columns`; they stand by doc_id, and rows that share an id by their digest.
    Nulls are values of their own: a null doc_id comes first, and so does the tree of the nulls. A table
    without rows has a manifest without rows. Columns besides the named ones don't matter.
    """
    leaves = settle(ranked(_leaves(docs, columns, tree), "tree", ["doc_id"], ["leaf"]), "leaves")
    levels = _levels(_nodes(leaves))
    roots = ranked(_roots(_nodes(leaves), levels).select(F.lit("").alias("all"), "tree", "digest"), "all", ["tree"])
    tops = settle(roots.select(F.col("all").alias("tree"), "size", F.col("rank").alias("lo"), F.col("rank").alias("hi"), "digest",
                               F.col("tree").alias("name")), "roots")
    upper = _levels(tops.drop("name"))
    none = F.array().cast("array<struct<before:string,after:string>>")
    crown = _roots(tops, upper).select("tree", F.col("digest").alias("root"), none.alias("path"))
    crowns = _with_paths(tops, upper, crown).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return Manifest(leaves, levels, settle(crowns, "crowns"), tuple(columns))


def verify(manifest: Manifest, docs: DataFrame, tree: str = "lang") -> DataFrame:
    """Hold `docs`, a later state of the dataset, against its manifest.

    Returns for each row of the manifest doc_id, leaf, subroot, root, proof_sha256 (the digest of the
    siblings on its path, from the leaf up and left to right), folded_root (what the row's present
    state and these siblings give) and verified (whether that is the root). A row that `docs` lacks
    has no folded_root and isn't verified. Rows that share an id are paired in the order of their
    digests, so a change to one of them may fail others with that id.
    """
    now = _leaves(docs, manifest.columns, tree).select(F.col("doc_id").alias("_id"), F.col("twin").alias("_twin"), F.col("leaf").alias("now"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("twin") == F.col("_twin"))
    rows = manifest.leaves.join(now, same, "left").select("doc_id", "leaf", "now", "tree", "size", F.col("rank").alias("lo"), F.col("rank").alias("hi"))
    proven = _with_paths(rows, manifest.levels, manifest.crowns)
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    folded = F.aggregate("path", F.col("now"), lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root")).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
