"""Build a trie of conversation prefixes that deduplicates shared leading turns.

Each prefix is hashed to a 128-bit digest, and a count-min sketch pre-filters the digests. An
estimated count of one proves that the prefix belongs to a single conversation, so its descendants
form a linear chain and are emitted without a shuffle. Only potentially shared prefixes are
shuffled, each with its next turn, for exact aggregation.

Subtree totals are computed without a pass per level. A conversation shares its path with lower-ID
conversations up to its *fork*, where it diverges from them. The tokens it saves, and the leaf it
may add, lie in the subtree of every node before that fork.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    md5,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from coldslate.llm.conversations import OrderedTurns
from coldslate.llm.count_min import flag_possible_duplicates
from coldslate.operators.joins import DEFAULT_BROADCAST_BYTES, join_totals, salted_join
from coldslate.runtime import write_scratch_table

# A prefix digest combines two running sums, each over a separate hash of turn content and depth.
HASH_LANE_COLUMNS = ("first_lane", "second_lane")
HASH_LANE_TYPE = "decimal(38, 0)"

NODE_COLUMNS = (
    "node",
    "parent",
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_ends",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one row in ``nodes`` per distinct prefix and one in ``ends`` per conversation.

    A node's members are the conversations that start with its prefix. ``nodes`` has these columns:

    - ``node`` and ``parent``: prefix digests; the root, at ``depth`` 0, has no parent;
    - ``conv_id`` and ``parent_conv_id``: the lowest member ID of the node and of its parent;
    - ``n_convs``, ``n_ends``, ``n_children``: counts of members, members ending here, and children;
    - ``n_leaves``: the number of leaves in the subtree, which includes the node itself;
    - ``saved_tokens``: the sum of ``tokens * (n_convs - 1)`` over the nodes of the subtree.

    ``ends`` maps each ``conv_id`` to its terminal ``node``. If ``maybe_shared`` is false, that node
    has no other member.
    """

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame

    def with_turns(self) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn (null for the root).

        Together with ``ends``, this represents all conversations with each shared turn stored once.
        """
        numbered_turns = (
            OrderedTurns.of(self.turns, "role", "text").rows().drop("n_turns")
        )
        return self.nodes.join(numbered_turns, ["conv_id", "depth"], "left")


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    sketch_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> PrefixTrie:
    """The trie of rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Turns are equal if role and whole text are, null being empty. They are ordered by ``turn``, null
    first, and ties by role and text. Repeated rows are separate turns, and rows without a
    ``conv_id`` are left out. ``conversations`` may list further ids, which have no turns and end at
    the root. Without any conversation there is no node.

    ``tokens`` is a turn's size as an expression of ``role`` and ``text``, by default the text's
    code points. ``sketch_bytes`` bounds the memory of the screening and does not affect the result.
    """
    tokens = length("text") if tokens is None else coalesce(tokens, lit(0))
    content_hash = unhex(sha2(concat_ws(":", length("role"), "role", "text"), 256))
    ordered = OrderedTurns.of(
        turns, content_hash.alias("content"), tokens.cast("long").alias("tokens")
    )
    edges = _build_edges(ordered)
    if conversations is not None:
        conv_ids = conversations.select(col("conv_id").cast("long")).dropna().distinct()
        empty_conversations = conv_ids.join(ordered.conversations, "conv_id", "anti")
        edges = edges.unionByName(_build_empty_conversation_edges(empty_conversations))

    edge_count = ordered.conversations.agg(F.sum(col("n_turns") + 1)).first()[0] or 0
    edges = flag_possible_duplicates(edges, "parent", edge_count, sketch_bytes)
    # Always group the root's edges, so that the root is emitted even if it has only one member.
    maybe_shared = col("maybe_repeated") | (col("depth") == 1)
    nodes = _build_grouped_nodes(edges.filter(maybe_shared)).union(
        _build_unshared_nodes(edges.filter(~maybe_shared))
    )
    ends = edges.filter(isnull("node")).select(
        "conv_id", col("parent").alias("node"), maybe_shared.alias("maybe_shared")
    )
    return PrefixTrie(nodes, ends, turns)


def _digest(*lanes: Column) -> Column:
    return unhex(md5(concat_ws(" ", *(lane.cast(HASH_LANE_TYPE) for lane in lanes))))


def _edge_struct(
    depth: Column, parent: Column, node: Column, tokens_before: Column
) -> Column:
    fields = {
        "depth": depth,
        "parent": parent,
        "node": node,
        "tokens_before": tokens_before,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _build_edges(turns: OrderedTurns) -> DataFrame:
    """Return each conversation's ``parent`` to ``node`` edges, plus a terminal edge to null."""
    hashes = {
        lane: xxhash64(lit(lane), "depth", "content").cast(HASH_LANE_TYPE)
        for lane in HASH_LANE_COLUMNS
    }
    running_totals = turns.with_totals(tokens=col("tokens"), **hashes).rows()
    digests = {
        "parent": _digest(*(col(f"{lane}_before") for lane in HASH_LANE_COLUMNS)),
        "node": _digest(
            *(col(f"{lane}_before") + col(lane) for lane in HASH_LANE_COLUMNS)
        ),
    }
    depth, node = col("depth"), col("node")
    edge = _edge_struct(depth, col("parent"), node, col("tokens_before"))
    terminal_edge = _edge_struct(depth + 1, node, lit(None), col("tokens_total"))
    edges = when(depth == col("n_turns"), array(edge, terminal_edge)).otherwise(
        array(edge)
    )
    return running_totals.withColumns(digests).select(
        "conv_id", "n_turns", "tokens_total", inline(edges)
    )


def _build_empty_conversation_edges(conversations: DataFrame) -> DataFrame:
    zero = lit(0).cast("long")
    terminal_edge = _edge_struct(
        zero + 1,
        _digest(*[zero] * len(HASH_LANE_COLUMNS)),
        lit(None).cast("binary"),
        zero,
    )
    size_columns = [zero.alias("n_turns"), zero.alias("tokens_total")]
    return conversations.select("conv_id", *size_columns, inline(array(terminal_edge)))


def _build_unshared_nodes(edges: DataFrame) -> DataFrame:
    """Build the descendants of single-conversation prefixes, one per edge, without aggregating."""
    return edges.filter(isnotnull("node")).selectExpr(
        *NODE_COLUMNS[:4],
        "conv_id AS parent_conv_id",
        "1L AS n_convs",
        "bigint(depth = n_turns) AS n_ends",
        "bigint(depth < n_turns) AS n_children",
        "1L AS n_leaves",
        "0L AS saved_tokens",
    )


def _build_grouped_nodes(edges: DataFrame) -> DataFrame:
    """Build the root and the children of potentially shared prefixes from their outgoing edges."""
    unique_edges = edges.groupBy("parent", "node", "depth", "tokens_before").agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        F.expr("count_if(depth = n_turns) AS n_ends"),
    )
    unique_edges = write_scratch_table(unique_edges, "trie-edges")
    parents = unique_edges.groupBy("parent").agg(
        F.min("conv_id").alias("parent_conv_id"),
        F.expr("min(conv_id) FILTER (WHERE node IS NOT NULL) AS first_onward"),
        count("node").alias("n_children"),
    )
    parents = write_scratch_table(parents, "trie-parents")
    children = join_totals(
        unique_edges.dropna(subset="node"), parents, ["parent"], "n_children", "node"
    )
    children = write_scratch_table(children.drop("n_children"), "trie-children")

    root = (
        unique_edges.filter("depth = 1")
        .groupBy(col("parent").alias("node"), "tokens_before")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.expr("0L AS depth"),
            F.sum("n_convs").alias("n_convs"),
            F.sum(
                when(unique_edges["node"].isNull(), col("n_convs")).otherwise(0)
            ).alias("n_ends"),
        )
    )
    subtree_stats = _aggregate_subtrees(edges, children).join(
        parents.select("parent", "n_children"), "parent"
    )
    nodes = children.unionByName(root, allowMissingColumns=True)
    nodes = nodes.join(
        subtree_stats.withColumnRenamed("parent", "node"), "node", "left"
    )
    # A node with no subtree stats starts an unshared linear chain.
    totals = {
        "n_children": F.expr("coalesce(n_children, 1 - n_ends)"),
        "n_leaves": F.expr("1 + coalesce(branches, 0)"),
        "saved_tokens": F.expr("coalesce(reused, 0) - (n_convs - 1) * tokens_before"),
    }
    return write_scratch_table(
        nodes.withColumns(totals).select(*NODE_COLUMNS), "trie-nodes"
    )


def _aggregate_subtrees(edges: DataFrame, children: DataFrame) -> DataFrame:
    """Per ``parent``, excluding its lowest-ID member, sum the tokens ``reused`` before each fork
    and count the ``branches``: forks that add a leaf rather than extend an existing path.
    """
    forks = children.filter("conv_id != parent_conv_id").selectExpr(
        "conv_id",
        "tokens_before AS reused",
        "bigint(conv_id != first_onward) AS branches",
    )
    members = edges.select("conv_id", "parent", "tokens_total")
    members = salted_join(members, forks, ["conv_id"], "left", salt_by="parent")
    # A conversation without a fork is a prefix of a lower-ID one, so all its tokens are reused.
    metrics = {
        "reused": "coalesce(reused, tokens_total)",
        "branches": "coalesce(branches, 0)",
    }
    agg_exprs = [
        f"sum({expr}) - min_by({expr}, conv_id) AS {name}"
        for name, expr in metrics.items()
    ]
    return members.groupBy("parent").agg(*map(F.expr, agg_exprs))
