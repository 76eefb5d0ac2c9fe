"""Tests for scoring with trees that share split conditions, using synthetic rows."""

from collections import Counter

import numpy as np

from rxsieve.operators.models.trees import Node, Trees


def test_shared_split_is_evaluated_once():
    read_counts = Counter()

    class ReadCountingDict(dict):
        def __getitem__(self, name):
            read_counts[name] += 1
            return super().__getitem__(name)

    def make_stump(tree_id, feature):
        root_id = 3 * tree_id
        leaves = [
            Node.leaf(root_id + 1 + side, tree_id, 1, 1, side * 2.0**tree_id)
            for side in (0, 1)
        ]
        return [
            Node.leaf(root_id, tree_id, 0, 2).split(
                feature, 0.5, root_id + 1, root_id + 2
            ),
            *leaves,
        ]

    trees = Trees.of(
        node
        for tree_id, feature in enumerate("aaba")
        for node in make_stump(tree_id, feature)
    )
    sums = trees.leaf_sums(
        ReadCountingDict(a=np.array([0.5, 1, 0, 1]), b=np.array([0, 0.5, 1, 1])), 4
    )
    assert (sums.tolist(), read_counts) == ([0, 11, 4, 15], {"a": 1, "b": 1})
