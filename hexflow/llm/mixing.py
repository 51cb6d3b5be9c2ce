"""Mixing sources to target weights.

A tree of domains, languages and sources has a weight at every node.  The token
budget goes down the tree in proportion to the weights.  What a node can't fill,
even with all its epochs, goes to its siblings first, and only what these can't
take either goes to the siblings of its ancestors.  Each leaf then gives whole
epochs and a prefix of one more, in an order that a seed and the epoch decide.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hexflow.llm.common import KEY_BITS, prefix_cutoffs, read_table, stored

#: Stands for all children that a node of the tree doesn't name.
OTHER = "*"


@dataclass
class Node:
    """A weight beside the siblings' and the children by name; sources that no child names belong to ``*``."""

    weight: float
    children: Mapping[str, Node] = field(default_factory=dict)


def leaf_budgets(node: Node, budget: float, capacity: Mapping[tuple[str, ...], int], path: tuple[str, ...] = ()) -> dict[tuple[str, ...], float]:
    """Tokens for each leaf, never more than its capacity; none for a weight of 0 or anything below it."""
    if not node.children:
        return {path: min(budget, capacity.get(path, 0))}
    held = {name: _spendable(child, capacity, (*path, name)) for name, child in node.children.items()}
    given = dict.fromkeys(node.children, 0.0)
    open_ = {name for name in node.children if held[name] and node.children[name].weight > 0}
    left = min(budget, sum(held[name] for name in open_))
    while open_ and left > 0:
        total = sum(node.children[name].weight for name in open_)
        full = {name for name in open_ if held[name] <= left * node.children[name].weight / total}
        for name in full or open_:
            given[name] = held[name] if full else left * node.children[name].weight / total
        if not full:
            break
        left -= sum(held[name] for name in full)
        open_ -= full
    return {leaf: tokens for name, child in node.children.items() for leaf, tokens in leaf_budgets(child, given[name], capacity, (*path, name)).items()}


def _spendable(node: Node, capacity: Mapping[tuple[str, ...], int], path: tuple[str, ...]) -> int:
    """Tokens that the leaves below a node can take, without those of weight 0."""
    if node.weight <= 0:
        return 0
    return sum(_spendable(child, capacity, (*path, name)) for name, child in node.children.items()) if node.children else capacity.get(path, 0)


def _leaves(node: Node, path: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    return [leaf for name, child in node.children.items() for leaf in _leaves(child, (*path, name))] if node.children else [path]


def _leaf_number(tree: Node, levels: list[Column]) -> Column:
    """The number of a row's leaf as a string; null where the tree has no place for it."""
    numbers = {leaf: str(i) for i, leaf in enumerate(_leaves(tree))}

    def below(node: Node, path: tuple[str, ...]) -> Column:
        if not node.children:
            return F.lit(numbers[path])
        level = F.coalesce(levels[len(path)].cast("string"), F.lit(OTHER))
        chosen = F.when(F.lit(False), F.lit(None).cast("string"))
        for name, child in node.children.items():
            if name != OTHER:
                chosen = chosen.when(level == name, below(child, (*path, name)))
        return chosen.otherwise(below(node.children[OTHER], (*path, OTHER))) if OTHER in node.children else chosen

    return below(tree, ())


def mix(docs: DataFrame, tree: Node, levels: list[Column], share: float, epochs: int = 1, seed: int = 1) -> DataFrame:
    """Draw ``share`` of the tokens of ``docs`` in the proportions of ``tree``.

    ``levels`` gives a row's name on each level of the tree; null and names that the
    tree lacks count as ``*``, and rows without a place in it are left out.  Returns
    (doc, epoch, n_tokens): a struct of all columns, once for each epoch from 0 that
    uses the row.  A leaf is used ``epochs`` times at most; its last epoch ends before
    the row that would exceed the budget.  Tokens are words between white space; null has none.
    Rows with equal ids have the same place in the order and are taken or left together.
    """
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = docs.select(F.struct("*").alias("doc"), tokens.alias("n_tokens"), _leaf_number(tree, levels).alias("grp")).where("grp IS NOT NULL")
    # The sums and the search for cutoffs read this narrow table rather than all texts again.
    sizes = stored(rows.select("doc.doc_id", "grp", "n_tokens"), "token-counts")
    held = {r.grp: r.n for r in sizes.groupBy("grp").agg(F.sum("n_tokens").alias("n")).collect()}
    leaves = _leaves(tree)
    capacity = {leaf: epochs * held.get(str(i), 0) for i, leaf in enumerate(leaves)}
    budgets = leaf_budgets(tree, share * sum(held.values()), capacity)
    whole, rest = {}, {}
    for i, leaf in enumerate(leaves):
        if n := held.get(str(i), 0):
            # A hair's breadth below a full epoch is a full epoch: the budget comes from divisions.
            whole[str(i)] = int((budgets[leaf] + 0.5) // n)
            rest[str(i)] = int(budgets[leaf] + 0.5 - whole[str(i)] * n)
    if not whole:
        return rows.select("doc", F.lit(0).alias("epoch"), "n_tokens").limit(0)
    full = F.create_map(*[F.lit(x) for pair in whole.items() for x in pair])[F.col("grp")]

    def key(doc_id: str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), full, doc_id), 64 - KEY_BITS)

    cutoffs = prefix_cutoffs(sizes.select("grp", key("doc_id").alias("key"), F.col("n_tokens").alias("weight")), rest)
    cutoff = F.create_map(*[F.lit(x) for pair in cutoffs.items() for x in pair])[F.col("grp")]
    times = full + (key("doc.doc_id") < cutoff).cast("int")
    return rows.where(times > 0).select("doc", F.explode(F.sequence(F.lit(0), times - 1)).alias("epoch"), "n_tokens")


_SOURCES = Node(1, {"src0": Node(1), OTHER: Node(3)})
_LANGUAGES = {"en": Node(50, _SOURCES.children), "de": Node(20, _SOURCES.children), "fr": Node(15, _SOURCES.children),
              "es": Node(15, _SOURCES.children), OTHER: Node(5, _SOURCES.children)}
#: Short texts and articles count as domains of their own.  Each language's largest source gets a quarter.
#: Texts in other languages or without a known one share a small weight.
CORPUS_TREE = Node(1, {"short": Node(1, _LANGUAGES), "long": Node(4, _LANGUAGES)})
CORPUS_SHARE, CORPUS_EPOCHS = 0.6, 2


def corpus_levels() -> list[Column]:
    """Domain, language and source of a row of the documents table."""
    return [F.when(F.length(F.coalesce("text", F.lit(""))) < 1000, "short").otherwise("long"), F.col("lang"), F.col("source")]


def corpus_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of the mixture, once for each epoch that uses them."""
    mixture = mix(read_table(spark, data_dir, "documents"), CORPUS_TREE, corpus_levels(), CORPUS_SHARE, CORPUS_EPOCHS)
    return mixture.select("doc.doc_id", "doc.lang", "doc.source", "epoch", "n_tokens")
