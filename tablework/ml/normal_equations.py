"""Executor-side array operations for `factors`. Depends only on NumPy and Arrow.

Each id's normal equations are stored as one row of `sums` over its rating pairs: the total weight, the right-hand
side, and the upper triangle of the Gram matrix. Each entry of `fits` is a (rank, regularisation) pair; the sums and
features of multiple fits are concatenated.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tablework.ml.matching_kernel import as_matrix

Batches = Iterator[pa.RecordBatch]
FitParams = Sequence[tuple[int, float]]


def packed(pairs: Batches) -> Batches:
    """Serialize each batch into one row with its batch index (`place`) and compressed Arrow IPC bytes (`pairs`)."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch_idx, batch in enumerate(pairs):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch(
            {"place": [batch_idx], "pairs": [sink.getvalue().to_pybytes()]}
        )


def block_solutions(
    packs: pa.Table, partners: pa.Table, *, fits: FitParams, split: Sequence[int]
) -> pa.Table:
    """Solve for the `features` of each `id` in a block. Ids in `split` span blocks and get partial `sums` instead.

    The pairs in `packs` must be sorted by `id` and have the opposite-side id (`partner`), rating count (`n`) and
    rating sum (`total`). `partners` must contain the `id` and `features` of every opposite-side id they reference.
    """
    order = np.argsort(partners["id"].to_numpy())
    sorted_partner_ids = partners["id"].to_numpy()[order]
    factors = np.concatenate(
        [chunk.flatten() for chunk in partners["features"].chunks]
    ).reshape(len(sorted_partner_ids), -1)

    def compute_terms(payload: pa.BinaryScalar) -> tuple[np.ndarray, np.ndarray]:
        [pairs] = pa.ipc.open_stream(
            payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
        )
        ids, partner_ids, counts, totals = (
            pairs[name].to_numpy() for name in ("id", "partner", "n", "total")
        )
        partner_factors = factors[
            order[np.searchsorted(sorted_partner_ids, partner_ids)]
        ].T.astype(np.float64, order="C")
        terms = []
        for features in _split_by_fit(
            partner_factors, [rank for rank, _ in fits], axis=0
        ):
            terms += [
                counts,
                totals * features,
                *(counts * row * features[dim:] for dim, row in enumerate(features)),
            ]
        return ids, np.vstack(terms).T

    solutions, partials = [], []
    for ids, sums in _sum_by_id(
        compute_terms(packs["pairs"][row])
        for row in np.argsort(packs["place"].to_numpy())
    ):
        is_split = np.isin(ids, split)
        solutions.append(
            pa.table(_solve_factors(ids[~is_split], sums[~is_split], fits))
        )
        partials.append(
            pa.table({"id": ids[is_split], "sums": _as_list_array(sums[is_split])})
        )
    return pa.concat_tables(
        solutions + partials, promote_options="default"
    ).combine_chunks()


def completed(found: Batches, fits: FitParams) -> Batches:
    """Yield `id` and `features` from `block_solutions` output, solving each split id once from its merged sums."""
    totals = {}
    for batch in found:
        yield batch.filter(batch["sums"].is_null()).select(["id", "features"])
        if len(partials := batch.filter(batch["sums"].is_valid())):
            for split_id, sums in zip(
                partials["id"].to_pylist(), as_matrix(partials["sums"])
            ):
                totals[split_id] = totals.get(split_id, 0) + sums
    if totals:
        yield _solve_factors(
            np.fromiter(totals, np.int64), np.stack(list(totals.values())), fits
        )


def _solve_factors(
    ids: np.ndarray, sums: np.ndarray, fits: FitParams
) -> pa.RecordBatch:
    widths = [(rank + 1) * (rank + 2) // 2 for rank, _ in fits]
    features = []
    for (rank, regularisation), fit_sums in zip(
        fits, _split_by_fit(sums, widths, axis=1)
    ):
        rows, cols = np.triu_indices(rank)
        counts, rhs, gram_upper = np.split(fit_sums, [1, 1 + rank], axis=1)
        lhs = np.empty((len(ids), rank, rank))
        lhs[:, rows, cols] = lhs[:, cols, rows] = (
            gram_upper + regularisation * counts * (rows == cols)
        )
        features.append(
            np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0].astype(np.float32)
        )
    return pa.record_batch({"id": ids, "features": _as_list_array(np.hstack(features))})


def _split_by_fit(
    matrix: np.ndarray, widths: Sequence[int], axis: int
) -> list[np.ndarray]:
    return np.split(matrix, np.cumsum(widths)[:-1], axis)


def _sum_by_id(
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum terms per id over batches sorted by id, carrying only the last id's running sum between batches."""
    pending_id = np.zeros(0, np.int64)
    pending_sum = None
    for ids, terms in batches:
        starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        ids = ids[starts]
        sums = np.add.reduceat(terms, starts)
        if ids[0] in pending_id:
            sums[:1] += pending_sum
        elif len(pending_id):
            ids = np.append(pending_id, ids)
            sums = np.vstack([pending_sum, sums])
        pending_id, pending_sum = ids[-1:], sums[-1:]
        if len(ids) > 1:
            yield ids[:-1], sums[:-1]
    if len(pending_id):
        yield pending_id, pending_sum


def _as_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
