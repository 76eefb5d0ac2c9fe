"""Pairwise feature interactions in the classifier, measured by exact Shapley interaction values."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from rxsieve.functions.risk import SCORE_DECIMALS
from rxsieve.operators.common.ranks import get_top_rows
from rxsieve.operators.explain.shapley import add_contributions
from rxsieve.operators.models.boosted import BoostedModel
from rxsieve.sources.schemas import DOUBLE, TEXT, build_schema
from rxsieve.sources.tables import create_literal_df

_SUM_COLUMNS = ("claims", "absolute", "signed", "flagged_claims", "flagged_signed")
_PARTIAL_SUMS_SCHEMA = build_schema(
    feature_a=TEXT, feature_b=TEXT, **dict.fromkeys(_SUM_COLUMNS, DOUBLE)
)


def compute_feature_interactions(inputs: DataFrame, model: BoostedModel) -> DataFrame:
    """Rank all feature pairs by mean absolute interaction over the claims from ``select_model_inputs``.

    Also returns the signed mean over all claims and over those the classifier flags. Each task accumulates
    partial sums, so only one row per pair and task is shuffled.
    """
    trees, scaling = model.trees, model.scaling
    pairs = list(combinations(sorted(scaling.features), 2))
    pair_index = {frozenset(pair): index for index, pair in enumerate(pairs)}

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {name: np.zeros(len(pairs)) for name in _SUM_COLUMNS}
        leaf_cache = {}
        for batch in batches:
            scaled_inputs = scaling.standardise(batch.columns)
            interactions = defaultdict(partial(np.zeros, batch.num_rows))
            add_contributions(
                trees, scaled_inputs, interactions, leaf_cache, group_size=2
            )
            is_flagged = trees.leaf_sums(scaled_inputs, batch.num_rows) >= 0
            sums["claims"] += batch.num_rows
            sums["flagged_claims"] += is_flagged.sum()
            for pair, interaction in interactions.items():
                sums["absolute"][pair_index[pair]] += np.abs(interaction).sum()
                sums["signed"][pair_index[pair]] += interaction.sum()
                sums["flagged_signed"][pair_index[pair]] += interaction[
                    is_flagged
                ].sum()
        yield pa.record_batch(
            {
                "feature_a": [a for a, _ in pairs],
                "feature_b": [b for _, b in pairs],
                **sums,
            }
        )

    pairs_df = create_literal_df(
        inputs.sparkSession, pairs, "feature_a string, feature_b string"
    )
    partial_sums = inputs.select(*scaling.features).mapInArrow(
        aggregate_partition, _PARTIAL_SUMS_SCHEMA
    )
    means = (
        partial_sums.unionByName(pairs_df, allowMissingColumns=True)
        .groupBy("feature_a", "feature_b")
        .agg(
            try_divide(F.sum("absolute"), F.sum("claims")).alias(
                "mean_abs_interaction"
            ),
            try_divide(F.sum("signed"), F.sum("claims")).alias("mean_interaction"),
            try_divide(F.sum("flagged_signed"), F.sum("flagged_claims")).alias(
                "flagged_mean_interaction"
            ),
        )
    )
    sort_keys = [
        -F.round("mean_abs_interaction", SCORE_DECIMALS),
        "feature_a",
        "feature_b",
    ]
    return get_top_rows(means, sort_keys, len(pairs), "interaction_rank")
