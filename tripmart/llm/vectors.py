"""Embedding validation, sampling and normalization for the vector operators."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.rows import sample_by_hash
from tripmart.operators.dedup import keep_first
from tripmart.sources.scratch import materialize

_IS_VALID_VECTOR = """vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


class Vectors(NamedTuple):
    """A materialized DataFrame of ``id`` and ``vector``, with its row count and dimensionality."""

    rows: DataFrame
    size: int
    dimensions: int

    def sample(self, limit: int, seed: int) -> pa.Table:
        """Collect at most ``limit`` rows to the driver, sampled by a hash of their ids."""
        return sample_by_hash(self.rows, "id", self.size, limit, seed).toArrow()


def filter_valid_vectors(df: DataFrame, dimensions: int | None = None) -> Vectors:
    """Return the rows with a valid ``vec_id`` and ``embedding``, deduplicated by id.

    Drops rows with a null id, and vectors that are null, are all zeros, contain a null or
    non-finite component, or whose length is not ``dimensions`` (by default, the most common
    length). If valid rows share an id, the lexicographically smallest vector is kept.
    """
    valid_df = df.filter(_IS_VALID_VECTOR).selectExpr(
        "bigint(vec_id) AS id", "embedding AS vector"
    )
    if dimensions is None:
        dimensions = (
            valid_df.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 0
        )
    materialized = materialize(
        keep_first(valid_df.filter(F.size("vector") == dimensions), ["id"], ["vector"])
    )
    return Vectors(materialized.rows, materialized.row_count, dimensions)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to roughly unit length, using a power of two to avoid rounding error."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    matrix = rescale_rows(matrix)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 0.5)
