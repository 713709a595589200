"""NumPy kernels for vector search, each run by a task on one bounded block of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Rows per matrix multiplication, which bounds the size of a task's intermediate matrix.
_SLICE_ROWS = 256
# Queries per search batch, and the number of buffered pairs that triggers a top-k pass.
_BATCH_ROWS = 8192
_MAX_PENDING_PAIRS = 2**17
_BISECTION_PASSES = 5
# Vectors beyond this multiple of the median angle to their cell's centre are split off as outliers.
_OUTLIER_FACTOR = 1.5
# Pad bounds by more than the rounding error so that ties are never pruned.
_ANGLE_TOLERANCE = 1e-6
_DISTANCE_TOLERANCE = 1e-12

MAX_COSINE_DISTANCE = 2.0


def _to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-zero vectors of the same dimension to a matrix of L2-normalized rows."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _slice_rows(matrix: np.ndarray, rows: int = _SLICE_ROWS) -> list[np.ndarray]:
    return [matrix[start : start + rows] for start in range(0, len(matrix), rows)]


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's top ``k`` scores, highest first, breaking ties by index."""
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    row, column = np.nonzero(scores >= threshold)
    sorted_columns = column[np.lexsort((column, -scores[row, column], row))]
    row_starts = np.searchsorted(row, np.arange(len(scores)))
    return sorted_columns[row_starts[:, None] + np.arange(k)]


def _normalize_centres(centres: np.ndarray) -> np.ndarray:
    """L2-normalize the centres. A zero centre stays zero, so it is orthogonal to every vector."""
    norms = np.linalg.norm(centres, axis=1, keepdims=True)
    return centres / np.where(norms, norms, 1)


def _angles(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the pairwise angles between unit vectors and centres."""
    return np.arccos(np.clip(points @ _normalize_centres(centres).T, -1, 1))


def _distance_to_angle(reach: np.ndarray) -> np.ndarray:
    """Convert cosine distances to padded angles, as only angles obey the triangle inequality."""
    return np.arccos(np.clip(1 - reach, -1, 1)) + _ANGLE_TOLERANCE


def _iter_ball_overlaps(
    centres: np.ndarray,
    radii: np.ndarray,
    other_centres: np.ndarray,
    other_radii: np.ndarray,
) -> Iterator[np.ndarray]:
    """For each ball (unit centre and angular radius), yield a mask of the others it overlaps."""
    # The two extra columns make the matrix product subtract the cosine of the summed radii.
    left = np.column_stack([centres, -np.cos(radii), np.sin(radii)])
    right = np.column_stack([other_centres, np.cos(other_radii), np.sin(other_radii)]).T
    for chunk, chunk_radii in zip(_slice_rows(left), _slice_rows(radii)):
        yield from (chunk @ right >= -_DISTANCE_TOLERANCE) | (
            other_radii >= np.pi - chunk_radii[:, None]
        )


def _group_by_ball(
    candidates: pa.Table, points: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Group candidates by ``ball`` and return each group's row indices and normalized centre."""
    ball_ids = candidates["ball"].to_numpy()
    order = np.argsort(ball_ids, kind="stable")
    balls = np.split(order, np.unique(ball_ids[order], return_index=True)[1][1:])
    return balls, _normalize_centres(
        np.stack([points[ball].mean(axis=0) for ball in balls])
    )


def _probe_mask(points: np.ndarray, centres: np.ndarray, probes: int) -> np.ndarray:
    """Return a (centres, points) mask that marks each point's ``probes`` nearest centres."""
    probes = min(probes, len(centres))
    is_probed = np.zeros((len(centres), len(points)), bool)
    for rows in _slice_rows(np.arange(len(points))):
        is_probed[
            np.argpartition(points[rows] @ centres.T, -probes)[:, -probes:].T, rows
        ] = True
    return is_probed


def _float32_error_bound(points: np.ndarray) -> float:
    """Return an upper bound on the float32 error in the cosine similarity of these unit vectors."""
    return (points.shape[1] + 4) * float(np.finfo(np.float32).eps)


def nearest_in_block(
    queries: pa.Table | pa.RecordBatch, candidates: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Return each query's ``k`` nearest candidates by cosine distance, then by ascending id."""
    candidates = candidates.sort_by("id")
    k = min(k, len(candidates))
    top_indices = np.zeros((len(queries), k), dtype=np.int64)
    distances = np.zeros(top_indices.shape)
    if top_indices.size:
        query_matrix = _to_unit_matrix(queries["vector"])
        candidate_matrix = _to_unit_matrix(candidates["vector"])
        # Matrix multiplication can differ in the last bit depending on position. Deduplicate the
        # vectors first so that duplicates stay tied, and sum the top-k distances in a fixed order.
        as_bytes = candidate_matrix.view(f"V{candidate_matrix.strides[0]}").ravel()
        _, unique_indices, inverse = np.unique(
            as_bytes, return_index=True, return_inverse=True
        )
        distinct = candidate_matrix[unique_indices].T
        score_chunks = (
            np.take(chunk @ distinct, inverse, axis=1)
            for chunk in _slice_rows(query_matrix)
        )
        top_indices = np.concatenate(
            [_top_k_indices(scores, k) for scores in score_chunks]
        )
        for rank in range(k):
            distances[:, rank] = 1 - (
                query_matrix * candidate_matrix[top_indices[:, rank]]
            ).sum(axis=1)
    return pa.table(
        {
            "query_id": queries["id"].take(np.arange(len(queries)).repeat(k)),
            "candidate_id": candidates["id"].take(top_indices.ravel()),
            "distance": distances.ravel(),
        }
    )


def probed_balls_in_block(queries: pa.Table, balls: pa.Table, probes: int) -> pa.Table:
    """Return the ``id`` of each ball whose ``vector`` is among any query's ``probes`` nearest."""
    is_probed = np.zeros(len(balls), bool)
    if len(queries) and len(balls):
        centres = _to_unit_matrix(balls["vector"])
        for batch in _slice_rows(_to_unit_matrix(queries["vector"]), _BATCH_ROWS):
            is_probed |= _probe_mask(batch, centres, probes).any(axis=1)
    return balls.select(["id"]).filter(is_probed)


def search_radius_in_block(
    queries: pa.Table, candidates: pa.Table, k: int, probes: int
) -> pa.Table:
    """Probe each query's nearest balls for a search radius (``reach``) covering ``k`` candidates."""
    reach = np.full(len(queries), MAX_COSINE_DISTANCE)
    if len(queries) and len(candidates) >= k > 0:
        query_matrix = _to_unit_matrix(queries["vector"]).astype(np.float32)
        candidate_matrix = _to_unit_matrix(candidates["vector"]).astype(np.float32)
        balls, centres = _group_by_ball(candidates, candidate_matrix)
        for batch, bounds in zip(
            _slice_rows(query_matrix, _BATCH_ROWS), _slice_rows(reach, _BATCH_ROWS)
        ):
            top_scores = np.full((len(batch), k), -1, np.float32)
            for ball, rows in zip(
                balls, map(np.flatnonzero, _probe_mask(batch, centres, probes))
            ):
                scores = np.hstack(
                    [top_scores[rows], batch[rows] @ candidate_matrix[ball].T]
                )
                top_scores[rows] = np.partition(scores, -k)[:, -k:]
            bounds[:] = 1 - top_scores.min(axis=1) + _float32_error_bound(query_matrix)
    return pa.table({"id": queries["id"], "reach": reach})


def nearest_in_balls(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest candidates within ``reach``, pruning out-of-range balls."""
    hits = [nearest_in_block(queries[:0], candidates[:0], k)]
    if not len(queries) or not len(candidates):
        return hits[0]
    candidates = candidates.sort_by("id")
    candidate_matrix = _to_unit_matrix(candidates["vector"])
    balls, centres = _group_by_ball(candidates, candidate_matrix)
    radii = np.array(
        [
            _angles(candidate_matrix[ball], centre[None]).max()
            for ball, centre in zip(balls, centres)
        ]
    )
    for batch in queries.combine_chunks().to_batches(_BATCH_ROWS):
        query_matrix = _to_unit_matrix(batch["vector"])
        reach = batch["reach"].to_numpy() + _DISTANCE_TOLERANCE
        queries_per_ball = map(
            np.flatnonzero,
            _iter_ball_overlaps(
                centres, radii, query_matrix, _distance_to_angle(reach)
            ),
        )
        row, column, distances = _top_k_pairs_within_radius(
            query_matrix, reach, candidate_matrix, zip(queries_per_ball, balls), k
        )
        ids = {
            "query_id": batch["id"].take(row),
            "candidate_id": candidates["id"].take(column),
        }
        hits.append(
            pa.table(ids | {"distance": distances}).filter(distances <= reach[row])
        )
    return pa.concat_tables(hits).combine_chunks()


def _top_k_pairs_within_radius(
    query_matrix: np.ndarray,
    reach: np.ndarray,
    candidate_matrix: np.ndarray,
    index_groups: Iterator[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply ``_top_k_pairs`` to the query-candidate pairs within the search radius ``reach``.

    ``index_groups`` yields the query indices and candidate indices to compare. A float32 matrix
    product prunes most pairs. The rest are buffered and periodically ranked by exact distance,
    which bounds the buffer and tightens the radius for later groups.
    """
    queries_f32 = query_matrix.astype(np.float32)
    error_bound = _float32_error_bound(query_matrix)
    thresholds = (1 - reach - error_bound).astype(np.float32)
    pairs = [np.zeros((2, 0), np.int64)]
    num_pending = 0
    for rows, columns in index_groups:
        if not len(rows):
            continue
        scores = candidate_matrix[columns].astype(np.float32) @ queries_f32[rows].T
        column, row = np.unravel_index(
            np.flatnonzero(scores >= thresholds[rows]), scores.shape
        )
        pairs.append(np.stack([rows[row], columns[column]]))
        num_pending += len(row)
        if num_pending > max(_MAX_PENDING_PAIRS, k * len(query_matrix)):
            row, column, distances = _top_k_pairs(
                query_matrix, candidate_matrix, np.hstack(pairs), k
            )
            is_kth = _places(row) == k - 1
            np.maximum.at(thresholds, row[is_kth], 1 - distances[is_kth] - error_bound)
            pairs, num_pending = [np.stack([row, column])], 0
    return _top_k_pairs(query_matrix, candidate_matrix, np.hstack(pairs), k)


def _top_k_pairs(
    query_matrix: np.ndarray, candidate_matrix: np.ndarray, pairs: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate index and distance of each query's ``k`` nearest pairs.

    Ties are broken by the lower candidate index.
    """
    row, column = pairs
    distances = np.zeros(len(row))
    for rows, columns, chunk in zip(
        _slice_rows(row), _slice_rows(column), _slice_rows(distances)
    ):
        chunk[:] = 1 - (query_matrix[rows] * candidate_matrix[columns]).sum(axis=1)
    order = np.lexsort((column, distances, row))
    top_indices = order[_places(row[order]) < k]
    return row[top_indices], column[top_indices], distances[top_indices]


def _places(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position in its run of equal values. Input must be sorted."""
    return np.arange(len(values)) - np.searchsorted(values, values)


def balls_within_radius_in_block(queries: pa.Table, balls: pa.Table) -> pa.Table:
    """Return the ``id`` of each ball (``vector``, ``radius``) overlapping any query's ``reach``."""
    is_in_range = np.zeros(len(balls), bool)
    if len(queries) and len(balls):
        centres = _to_unit_matrix(balls["vector"])
        radii = balls["radius"].to_numpy()
        for batch in queries.combine_chunks().to_batches(_BATCH_ROWS):
            query_matrix = _to_unit_matrix(batch["vector"])
            angles = _distance_to_angle(batch["reach"].to_numpy())
            remaining = np.flatnonzero(~is_in_range)
            overlaps = _iter_ball_overlaps(
                centres[remaining], radii[remaining], query_matrix, angles
            )
            is_in_range[remaining] = [query_mask.any() for query_mask in overlaps]
    return balls.select(["id"]).filter(is_in_range)


def centres_within_radius(
    vectors: pa.Array, reach: pa.Array, centres: np.ndarray, radii: np.ndarray
) -> pa.Array:
    """For each vector, return the indices of the clusters that may have a member within ``reach``.

    Members lie within their cluster's radius and are closer to its centre than to any other. So
    the search ball must both overlap the cluster and cross the bisecting hyperplane between the
    cluster's centre and the vector's nearest centre.
    """
    sq_norms = (centres * centres).sum(axis=1)
    unit_centres = _normalize_centres(centres)
    matches = []
    for chunk, angles in zip(
        _slice_rows(_to_unit_matrix(vectors)),
        _slice_rows(_distance_to_angle(reach.to_numpy())),
    ):
        scores = chunk @ centres.T - sq_norms / 2
        nearest = scores.argmax(axis=1)
        centre_distances = np.sqrt(
            np.abs(
                sq_norms[nearest, None] + sq_norms - 2 * centres[nearest] @ centres.T
            )
        )
        margins = scores.max(axis=1, keepdims=True) - scores
        crosses_boundary = (
            margins
            <= 2 * np.sin(angles / 2)[:, None] * centre_distances + _ANGLE_TOLERANCE
        )
        overlaps = np.stack(
            list(_iter_ball_overlaps(chunk, angles, unit_centres, radii))
        )
        matches += map(np.flatnonzero, crosses_boundary & overlaps)
    return pa.array(matches, pa.list_(pa.int64()))


def nearest_centres(vectors: pa.Array, centres: np.ndarray, count: int) -> pa.Array:
    """Return the indices of each normalized vector's ``count`` nearest centres, nearest first."""
    count = min(count, len(centres))
    half_sq_norms = (centres * centres).sum(axis=1) / 2
    score_chunks = (
        chunk @ centres.T - half_sq_norms
        for chunk in _slice_rows(_to_unit_matrix(vectors))
    )
    indices = np.concatenate([_top_k_indices(scores, count) for scores in score_chunks])
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * count
    return pa.ListArray.from_arrays(offsets, indices.astype(np.int32).ravel())


def split_into_cells(vectors: pa.Table, cell_rows: int) -> pa.Table:
    """Bisect vectors into cells of at most ``cell_rows`` rows, adding the cell id as ``place``.

    The first row of each cell also holds its ``centre``, row count (``rows``) and ``radius``: the
    maximum angle between the centre and a member. Outliers go into separate cells, since a single
    one could inflate a cell's radius until most searches had to scan it.
    """
    vectors = vectors.sort_by("id")
    points = _to_unit_matrix(vectors["vector"])
    cell_ids, sizes = np.zeros((2, len(points)), np.int64)
    centres = [None] * len(points)
    radii = np.zeros(len(points))
    pending, cell_id = [np.arange(len(points))], 0
    while pending:
        members = pending.pop()
        if len(members) > cell_rows:
            pending += [members[side] for side in _bisect(points[members])]
            continue
        mean = points[members].mean(axis=0)
        centre = mean if mean.any() else points[members[0]]
        angles = _angles(points[members], centre[None])[:, 0]
        is_outlier = angles > _OUTLIER_FACTOR * np.median(angles) + _ANGLE_TOLERANCE
        if is_outlier.any():
            pending += [members[is_outlier], members[~is_outlier]]
        else:
            centres[members[0]], radii[members[0]] = centre, angles.max()
            cell_ids[members], sizes[members[0]] = cell_id, len(members)
            cell_id += 1
    cell_columns = {
        "place": cell_ids,
        "centre": pa.array(centres, pa.list_(pa.float64())),
        "rows": sizes,
    }
    return pa.table(
        dict(zip(vectors.column_names, vectors.columns))
        | cell_columns
        | {"radius": radii}
    )


def group_centres(
    centres: np.ndarray, sizes: np.ndarray, group_size: int
) -> np.ndarray:
    """Return a group id per centre, grouping nearby centres up to a total size of ``group_size``."""
    group_ids = np.zeros(len(centres), np.int32)
    pending = [np.arange(len(centres))]
    while pending:
        members = pending.pop()
        if len(members) > 1 and sizes[members].sum() > group_size:
            pending += [members[side] for side in _bisect(centres[members])]
        else:
            group_ids[members] = members.min()
    return group_ids


def _bisect(points: np.ndarray) -> list[np.ndarray]:
    """Split the row indices in two using 2-means, with at least an eighth on each side."""
    centred = points - points.mean(axis=0)
    projections = centred @ centred[(centred * centred).sum(axis=1).argmax()]
    min_size = max(len(points) // 8, 1)
    for _ in range(_BISECTION_PASSES):
        split_index = np.clip((projections < 0).sum(), min_size, len(points) - min_size)
        halves = np.split(np.argsort(projections, kind="stable"), [split_index])
        lower_centre, upper_centre = (points[half].mean(axis=0) for half in halves)
        projections = (points - (lower_centre + upper_centre) / 2) @ (
            upper_centre - lower_centre
        )
    return halves
