"""Top-k movie selection within a tile, run in a Python worker.

This module is pickled by value so executors don't need the package installed. It must therefore not
import anything else from the package.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

SCORES_PER_BATCH = 1_000_000

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _to_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    values = list_column.combine_chunks().flatten().to_numpy()
    return values.reshape(len(list_column), -1).astype(np.float64)


def top_k_in_tile(users: pa.Table, movies: pa.Table, k: int) -> pa.Table:
    """Return each user's top ``k`` movies in a tile, excluding those in the user's ``rated``."""
    k = min(k, len(movies))
    movies = movies.sort_by("movie_id")
    movie_ids = movies["movie_id"].to_numpy()
    top_ids = np.zeros((len(users), k), dtype=np.int64)
    top_scores = np.zeros((len(users), k), dtype=np.float32)

    if top_ids.size:
        movie_factors = _to_matrix(movies["factors"]).T
        batch_size = max(1, SCORES_PER_BATCH // len(movies))
        for start in range(0, len(users), batch_size):
            batch = users.slice(start, batch_size)
            scores = (_to_matrix(batch["factors"]) @ movie_factors).astype(np.float32)
            rows = np.arange(len(batch))
            rated = batch["rated"].combine_chunks()
            rated_rows = np.repeat(rows, rated.value_lengths().fill_null(0).to_numpy())
            rated_ids = rated.flatten().to_numpy()
            rated_columns = np.searchsorted(movie_ids, rated_ids).clip(
                max=len(movies) - 1
            )
            in_tile = movie_ids[rated_columns] == rated_ids
            scores[rated_rows[in_tile], rated_columns[in_tile]] = -np.inf
            for position in range(k):
                # argmax returns the first maximum, so ties go to the lowest movie id.
                columns = scores.argmax(axis=1)
                top_ids[start + rows, position] = movie_ids[columns]
                top_scores[start + rows, position] = scores[rows, columns]
                scores[rows, columns] = -np.inf

    rows, positions = np.nonzero(top_scores > -np.inf)
    return pa.table(
        {
            "user_id": users["user_id"].to_numpy()[rows],
            "place": (positions + 1).astype(np.int32),
            "movie_id": top_ids[rows, positions],
            "score": top_scores[rows, positions],
        }
    )
