"""Tests for gradient boosting: reference parity, accuracy and determinism across clusters."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from oddsmith.models import blocks
from oddsmith.models.base import Examples
from tests.brute_force import softmax

FEATURES = ["a", "b", "noise"]


def generate_interaction_data(n: int, seed: int) -> pd.DataFrame:
    """Generate rows whose label depends on a two-feature interaction or a missing value."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(rng.random((n, 3)), columns=FEATURES).assign(match_id=range(n))
    pdf["label"] = np.where((pdf.a > 0.3) == (pdf.b > 0.6), "H", "A")
    pdf.loc[rng.random(n) < 0.15, ["a", "label"]] = np.nan, "D"
    pdf.loc[::50, "noise"] = np.inf
    return pdf.assign(fold=np.arange(n) % 2)


def make_examples(spark, rows: pd.DataFrame, features=FEATURES) -> Examples:
    return Examples.of(spark.createDataFrame(rows), features, keep=["fold"])


def reference_tree_predictions(
    splits: list, rows: np.ndarray, sample_mask: np.ndarray, gradients, depth: int
):
    """Return each row's leaf values from a tree fitted by exhaustive split search on raw rows."""
    weights, residuals, hessians = gradients
    node_mask = rows & sample_mask
    if depth == 0:
        leaf_values = (
            2
            / 3
            * residuals[node_mask].sum(axis=0)
            / (hessians[node_mask].sum(axis=0) + 1)
        )
        return np.outer(rows, leaf_values)

    def compute_gain(right_mask: np.ndarray) -> float:
        child_masks = [node_mask & right_mask, node_mask & ~right_mask]
        if not all(mask.any() for mask in child_masks):
            return -2 if right_mask.any() else -1
        return round(
            sum(
                (residuals[m].sum(axis=0) ** 2).sum() / weights[m].sum()
                for m in child_masks
            ),
            9,
        )

    best_split = max(splits, key=compute_gain)
    return sum(
        reference_tree_predictions(splits, rows & m, sample_mask, gradients, depth - 1)
        for m in (best_split, ~best_split)
    )


class CacheCountingBlocks:
    """In-memory fake of `Blocks` that holds fixed-size row blocks and counts cache updates."""

    def __init__(self, rows: blocks.Block, size: int) -> None:
        starts = range(0, len(rows["y"]), size)
        self.blocks = [
            {name: v[start : start + size] for name, v in rows.items()}
            for start in starts
        ]
        self.n_updates = 0

    def reduce(self, map_fn):
        return [sum(partials) for partials in zip(*map(map_fn, self.blocks))]

    def update(self, update_fn):
        self.blocks, self.n_updates = (
            list(map(update_fn, self.blocks)),
            self.n_updates + 1,
        )


def test_large_blocks_are_cached_in_chunks_and_reassembled(spark):
    n = 200_000
    with blocks.Blocks(
        spark.range(n).selectExpr("id", "array(id, 1L) AS x"), 1, n
    ) as cached:
        cached.update(
            lambda block: {**block, "lines": block["x"].T, "none": np.empty(0)}
        )
        sums = cached.reduce(
            lambda block: [(block["lines"][0] == block["id"]).sum(), 1]
        )
        assert sums == [n, 2]
        assert cached._pieces.map(len).max() == blocks._PIECE_BYTES
