"""Decision trees as a node table, the common format for storing, scoring and explaining every model."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from rxsieve.operators.models.inputs import Scaling
from rxsieve.sources.schemas import MODEL_NODES
from rxsieve.sources.tables import create_literal_df

# Every task gets a copy of the model. Its size depends on tree count and depth, not on data volume.
MAX_NODES = 1_000_000

# Maximum number of split results cached while scoring a batch. Each costs one byte per row.
MAX_SHARED_SPLITS = 2048


class Node(NamedTuple):
    """One row of a node table. Values <= ``threshold`` go left; ``cover`` is the training row count."""

    node_id: int
    tree_id: int
    node_depth: int
    is_leaf: bool
    feature: str
    threshold: float
    left_id: int
    right_id: int
    leaf_value: float
    cover: int

    @classmethod
    def leaf(
        cls, node_id: int, tree_id: int, node_depth: int, cover: int, value: float = 0.0
    ) -> "Node":
        """Create a leaf node, which has no feature and whose child ids point to itself."""
        return cls(
            node_id, tree_id, node_depth, True, "", 0.0, node_id, node_id, value, cover
        )

    def split(
        self, feature: str, threshold: float, left_id: int, right_id: int
    ) -> "Node":
        """Return a copy of this leaf as an internal node with the given split."""
        split_fields = {
            "feature": feature,
            "threshold": threshold,
            "left_id": left_id,
            "right_id": right_id,
        }
        return self._replace(is_leaf=False, leaf_value=0.0, **split_fields)


@dataclass(frozen=True)
class Trees:
    """The decision trees of a single model."""

    nodes: Mapping[int, Node]
    roots: Sequence[Node]

    @classmethod
    def of(cls, nodes: Iterable[Node]) -> "Trees":
        """Build the trees from their nodes."""
        nodes_by_id = {node.node_id: node for node in sorted(nodes)}
        roots = [node for node in nodes_by_id.values() if node.node_depth == 0]
        return cls(nodes_by_id, sorted(roots, key=lambda root: root.tree_id))

    @classmethod
    def from_table(
        cls, nodes_df: DataFrame, model_name: str, *, allow_empty: bool = False
    ) -> "Trees":
        """Load a model from a node table, raising if it is missing (unless ``allow_empty``) or too large to send to tasks."""
        rows = (
            nodes_df.filter(col("model_name") == model_name)
            .select(*Node._fields)
            .limit(MAX_NODES + 1)
            .toArrow()
        )
        if rows.num_rows == 0 and not allow_empty:
            raise ValueError(f"the node table has no model {model_name}")
        if rows.num_rows > MAX_NODES:
            raise ValueError(f"model {model_name} has more than {MAX_NODES} nodes")
        return cls.of(Node(**row) for row in rows.to_pylist())

    def to_table(self, spark: SparkSession, model_name: str) -> DataFrame:
        """Convert the trees to a node table."""
        rows = ((node.node_id, model_name, *node[1:]) for node in self.nodes.values())
        return create_literal_df(spark, rows, MODEL_NODES)

    def first(self, count: int) -> "Trees":
        """Return the first ``count`` trees."""
        tree_ids = {root.tree_id for root in self.roots[:count]}
        return Trees.of(
            node for node in self.nodes.values() if node.tree_id in tree_ids
        )

    def with_leaf_values(self, value_fn: Callable[[Node], float]) -> "Trees":
        """Return a copy of the trees with each leaf value replaced by ``value_fn(leaf)``."""
        leaves = {
            key: node._replace(leaf_value=value_fn(node))
            for key, node in self.nodes.items()
            if node.is_leaf
        }
        return Trees.of({**self.nodes, **leaves}.values())

    def children(self, node: Node) -> tuple[Node, Node]:
        """Return the left and right children of an internal node."""
        return self.nodes[node.left_id], self.nodes[node.right_id]

    def leaf_values(
        self,
        root: Node,
        inputs: Mapping[str, np.ndarray],
        split_cache: Mapping[tuple, np.ndarray] | None = None,
    ) -> np.ndarray:
        """Return the leaf value each row in a batch reaches from ``root``, or a scalar if ``root`` is a leaf.

        Each split is vectorized over a whole column. Leaves are indexed from left to right, so selecting
        a child is arithmetic on small unsigned integers, which NumPy does without branching.
        ``split_cache`` holds precomputed split results, keyed by feature and threshold.
        """
        values: list[float] = []

        def traverse(node: Node) -> np.ndarray:
            if node.is_leaf:
                leaf_index = len(values)
                values.append(node.leaf_value)
                return np.min_scalar_type(leaf_index).type(leaf_index)
            left, right = map(traverse, self.children(node))
            goes_right = (
                split_cache.get((node.feature, node.threshold)) if split_cache else None
            )
            if goes_right is None:
                goes_right = (inputs[node.feature] > node.threshold).view(np.uint8)
            return left + goes_right * (right - left)

        leaf_indices = traverse(root)
        return np.take(values, leaf_indices)

    def _shared_splits(self) -> list[tuple[str, float]]:
        """Return the most common splits shared by multiple nodes. Trees trained on binned data have few distinct splits."""
        split_counts = Counter(
            (node.feature, node.threshold)
            for node in self.nodes.values()
            if not node.is_leaf
        )
        return [
            split
            for split, count in split_counts.most_common(MAX_SHARED_SPLITS)
            if count > 1
        ]

    def leaf_sums(self, inputs: Mapping[str, np.ndarray], row_count: int) -> np.ndarray:
        """Return the sum of leaf values for each row in a batch, accumulated in tree order."""
        sums = np.zeros(row_count)
        split_cache = {
            (name, threshold): (inputs[name] > threshold).view(np.uint8)
            for name, threshold in self._shared_splits()
        }
        for root in self.roots:
            sums += self.leaf_values(root, inputs, split_cache)
        return sums

    def leaf_sum_column(self, scaling: Scaling) -> Column:
        """Return ``leaf_sums`` as a column over ``select_model_inputs`` output, for trees trained with ``scaling``."""

        @arrow_udf("double")
        def leaf_sum(*batch: pa.Array) -> pa.Array:
            return pa.array(self.leaf_sums(scaling.standardise(batch), len(batch[0])))

        return leaf_sum(*scaling.features)
