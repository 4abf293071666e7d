"""Find the partners that supply the most similar product baskets, by exact cosine similarity.

A self-join on product would emit a row for every pair of its suppliers. Instead, partners are hashed
into tiles, each pair of tiles is compared by matrix multiplication, and each task emits only the top k
competitors per partner. The global top k is always among those candidates, so the result is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from quayside.operators.common import with_rank
from quayside.operators.products import aggregate_by_supplier
from quayside.session import materialize

CANDIDATE_SCHEMA = "country_code string, rival_code string, similarity double, shared_products int, score bigint"
# Similarities are rounded to nine decimals for ranking, so floating-point noise cannot break a tie.
SCORE_SCALE = 1e9
PRODUCTS_PER_SLICE = 4096


def find_closest_competitors(
    import_lines: DataFrame, top_k: int = 5, partners_per_tile: int = 128
) -> DataFrame:
    """Return each partner's `top_k` most similar partners among those sharing at least one subheading with it."""
    items = collect_list(struct("subheading", "value_cad"))
    baskets = materialize(
        aggregate_by_supplier(import_lines)
        .groupBy("country_code")
        .agg(items.alias("basket"))
    )
    num_tiles = max(1, math.ceil(baskets.count() / partners_per_tile))

    def compare_tiles(tile_pair: pa.Table) -> pa.Table:
        return _top_candidates(tile_pair.sort_by("country_code"), top_k)

    candidates = (
        baskets.withColumn("tile", pmod(F.hash("country_code"), lit(num_tiles)))
        .withColumn("other_tile", explode(sequence(lit(0), lit(num_tiles - 1))))
        .withColumn(
            "pair",
            least("tile", "other_tile").cast("bigint") * num_tiles
            + greatest("tile", "other_tile"),
        )
        .groupBy("pair")
        .applyInArrow(compare_tiles, CANDIDATE_SCHEMA)
    )
    return with_rank(
        candidates, "score", ["rival_code"], within=["country_code"], limit=top_k
    ).drop("score")


def _top_candidates(tile_pair: pa.Table, top_k: int) -> pa.Table:
    """Return each partner's top competitors in the other tile. Input must be sorted by country code to break ties."""
    similarity, shared_counts = _compute_basket_similarity(
        tile_pair["basket"].combine_chunks()
    )
    is_eligible = (shared_counts > 0) & np.equal.outer(
        tile_pair["other_tile"].to_numpy(), tile_pair["tile"].to_numpy()
    )
    np.fill_diagonal(is_eligible, False)
    score = np.where(is_eligible, np.rint(similarity * SCORE_SCALE), -1).astype(
        np.int64
    )

    top_indices = np.argsort(-score, axis=1, kind="stable")[:, :top_k]
    partner_idx, rank = np.nonzero(np.take_along_axis(is_eligible, top_indices, axis=1))
    competitor_idx = top_indices[partner_idx, rank]
    return pa.table(
        {
            "country_code": tile_pair["country_code"].take(partner_idx),
            "rival_code": tile_pair["country_code"].take(competitor_idx),
            "similarity": similarity[partner_idx, competitor_idx],
            "shared_products": shared_counts[partner_idx, competitor_idx].astype(
                np.int32
            ),
            "score": score[partner_idx, competitor_idx],
        }
    )


def _compute_basket_similarity(baskets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Compute pairwise cosine similarities and shared product counts, in slices of products to bound memory."""
    items = baskets.flatten()
    partner_idx = baskets.value_parent_indices().to_numpy()
    values = items.field("value_cad").to_numpy().astype(float)
    weights = values / np.sqrt(np.bincount(partner_idx, values * values))[partner_idx]
    _, product_idx = np.unique(
        items.field("subheading").to_numpy(), return_inverse=True
    )
    slice_idx, column_idx = np.divmod(product_idx, PRODUCTS_PER_SLICE)

    similarity, shared_counts = np.zeros((2, len(baskets), len(baskets)))
    for current_slice in range(slice_idx.max() + 1):
        in_slice = slice_idx == current_slice
        dense = np.zeros((len(baskets), column_idx[in_slice].max() + 1))
        dense[partner_idx[in_slice], column_idx[in_slice]] = weights[in_slice]
        has_product = (dense > 0).astype(np.float32)
        similarity += dense @ dense.T
        shared_counts += has_product @ has_product.T
    return np.minimum(similarity, 1.0), shared_counts
