"""Exact substring deduplication: remove every repeated passage in a corpus using sharded suffix arrays.

A window is a substring of the minimum repeat length. Its anchor is its minimizer (the smallest hash of its short
n-grams), so identical windows have the same anchor. Consecutive windows that share an anchor form a segment.

1. Find candidate segments; one whose anchor occurs only once cannot contain a repeat. Only hashes are shuffled.
2. Partition the candidates' bytes by anchor, so all occurrences of a window land in the same shard.
3. Use each shard's suffix array and longest common prefix (LCP) array to find candidate windows that are unique.
4. Remove the bytes covered by the remaining windows from the texts.

An anchor in a line shared by many texts is skewed (`crowded`): its distinct segments exceed the shard size. Those
segments are re-anchored on longer n-grams, then on whole windows if needed, which spreads them across all shards.

Hashes only determine where bytes are compared, so a collision costs time but never changes the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablework.llm import arrays
from tablework.llm.frames import (
    ROW_KEY,
    row_key,
    repartition_if_small,
    unique_column_name,
    utf8,
    with_arrow_columns,
)
from tablework.llm.minimizers import MAX_WINDOW_BYTES, iter_window_minimizers
from tablework.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tablework.operators.joins import lookup_join
from tablework.workspace import materialize

_LOCATION_SCHEMA = "id_key long, text_key long, start int"
_SEGMENT_SCHEMA = f"anchor long, bytes binary, copies long, {_LOCATION_SCHEMA}"
# A periodic text has the same anchor throughout, so split segments after roughly this many windows.
_WINDOWS_PER_SEGMENT = 1024
_SEGMENTS_PER_BATCH = 50_000


@dataclass(frozen=True)
class RepeatSettings:
    """`window_bytes` is the minimum repeat length. `whole_characters` expands removed ranges to character
    boundaries. `shard_bytes` sets the input size of each suffix array, which needs about 60 times that in memory;
    it does not affect the result."""

    window_bytes: int = 200
    whole_characters: bool = False
    shard_bytes: int = 1 << 20

    def __post_init__(self):
        if not 2 <= self.window_bytes <= MAX_WINDOW_BYTES:
            raise ValueError(f"window_bytes must be from 2 to {MAX_WINDOW_BYTES}")


def with_repeats_removed(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Add `removed` (the maximal byte ranges covered by repeated windows) and `kept` (the remaining bytes).

    Occurrences may be in the same text and may overlap, but matches never cross text boundaries. All occurrences
    are removed, so duplicate texts and duplicate rows lose all their bytes unless they are shorter than a window.
    Null and empty texts have no kept bytes and no removed ranges. Ids may be null or duplicated.
    """
    return _with_removed_ranges(docs, settings, "removed", "kept")


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove the passages found by `with_repeats_removed` from `text`, respecting character boundaries.

    Documents whose text is entirely removed are dropped. Null texts, empty texts and other columns are unchanged.
    """
    removed_col = unique_column_name(docs, "removed")
    kept_col = unique_column_name(docs, "kept")
    cleaned = _with_removed_ranges(
        docs, replace(settings, whole_characters=True), removed_col, kept_col
    )
    is_unchanged = F.size(removed_col) == 0
    text = F.when(is_unchanged, F.col("text").cast("string")).otherwise(
        F.col(kept_col).cast("string")
    )
    # A filter would make Spark run the removal twice per text: once for the predicate and once for the output.
    remaining = F.explode(
        F.when(is_unchanged | (F.length(kept_col) > 0), F.array(text))
    )
    return cleaned.withColumn("text", remaining).drop(removed_col, kept_col)


def _with_removed_ranges(
    docs: DataFrame, settings: RepeatSettings, removed_col: str, kept_col: str
) -> DataFrame:
    candidates = _find_candidate_segments(docs, settings)
    skewed_anchors = _find_skewed_anchors(candidates, settings)
    segment = F.struct(
        "start", "n_windows", "anchor", F.col("crowded").isNotNull().alias("crowded")
    )
    flagged = lookup_join(candidates, skewed_anchors, ["anchor"], "left")
    by_row = flagged.groupBy(*ROW_KEY).agg(F.collect_set(segment).alias("suspects"))

    # Both uses of this join reuse one shuffle of the texts, as long as neither lets Spark prune the fields of `doc`.
    annotated = docs.select(*row_key(), F.struct("*").alias("doc")).join(
        by_row.hint("shuffle_hash"), ROW_KEY, "left"
    )
    segments = _extract_segments(annotated, settings, crowded=False)
    if not skewed_anchors.isEmpty():
        segments = segments.union(
            _split_skewed_segments(
                _extract_segments(annotated, settings, crowded=True), settings
            )
        )
    joined = annotated.join(
        _find_unique_windows(segments, settings).hint("shuffle_hash"), ROW_KEY, "left"
    )
    windows_col = unique_column_name(docs, "_windows")
    joined = joined.select(
        F.inline_outer(F.array("doc")),
        F.struct("suspects", "cleared").alias(windows_col),
    )

    def remove_ranges(*inputs: pa.Array) -> dict:
        return dict(
            zip((removed_col, kept_col), _remove_repeated_ranges(settings, *inputs))
        )

    schema = f"{removed_col} array<struct<start: int, stop: int>>, {kept_col} binary"
    return with_arrow_columns(
        joined,
        remove_ranges,
        schema,
        utf8(),
        F.col(windows_col)["suspects"],
        F.col(windows_col)["cleared"],
    ).drop(windows_col)


def _find_candidate_segments(docs: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return the locations of segments whose anchor occurs more than once in the corpus."""
    schema = f"{_LOCATION_SCHEMA}, n_windows int, anchor long, variant short, salt short, met boolean"
    segments = (
        repartition_if_small(docs)
        .select(*row_key(), utf8().alias("text"))
        .mapInArrow(partial(_anchor_segments, settings), schema)
    )
    # Salts depend on batch boundaries. Materialize them so a retried task sends its rows to the same partitions.
    counted = materialize(segments, "pieces").withColumn(
        "n", F.count("*").over(Window.partitionBy("anchor", "salt"))
    )
    return materialize(
        counted.filter("met OR n > 1").drop("salt", "met", "n"), "suspects"
    )


def _find_skewed_anchors(candidates: DataFrame, settings: RepeatSettings) -> DataFrame:
    max_variants = min(settings.shard_bytes // settings.window_bytes, 1 << 15)
    anchors = candidates.groupBy("anchor").agg(
        (F.count_distinct("variant") > max_variants).alias("crowded")
    )
    return materialize(anchors.filter("crowded"), "crowded")


def _anchor_segments(
    settings: RepeatSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments. `met` flags those whose anchor already occurs more than once within the batch.

    Only one segment per anchor needs to be colocated with those from other batches. The rest are salted to avoid
    skew, so an anchor sends at most one row per batch to a task. `variant` is a checksum of the segment's bytes.
    """
    for batch in batches:
        data, offsets = arrays.to_flat_bytes(batch["text"])
        blocks = []
        for minimizers in iter_window_minimizers(
            data, offsets, max(1, settings.window_bytes // 4), settings.window_bytes
        ):
            runs = arrays.run_offsets(
                minimizers.text,
                minimizers.hash,
                minimizers.start // _WINDOWS_PER_SEGMENT,
            )
            text_idx = minimizers.text[runs[:-1]]
            start = minimizers.start[runs[:-1]]
            anchor = minimizers.hash[runs[:-1]]
            n_windows = arrays.segment_sums(minimizers.n_windows, runs)
            checksum = _segment_checksums(
                data, offsets[text_idx] + start, n_windows + settings.window_bytes - 1
            )
            blocks.append(
                (text_idx, start, n_windows, anchor, checksum, np.diff(runs) > 1)
            )
        if not blocks:
            continue
        text_idx, start, n_windows, anchor, checksum, is_periodic = map(
            np.concatenate, zip(*blocks)
        )
        _, first_idx, inverse, counts = np.unique(
            anchor, return_index=True, return_inverse=True, return_counts=True
        )
        salt = (np.arange(len(anchor)) % np.iinfo(np.int16).max + 1).astype(np.int16)
        salt[first_idx] = 0
        columns = {
            "n_windows": n_windows.astype(np.int32),
            "anchor": anchor.view(np.int64),
            "variant": checksum,
        }
        yield _build_location_batch(
            batch,
            text_idx,
            start,
            {**columns, "salt": salt, "met": is_periodic | (counts[inverse] > 1)},
        )


def _segment_checksums(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 16-bit checksum over each segment's byte pairs, sufficient for an approximate distinct count."""
    if not len(starts):
        return np.zeros(0, np.int16)
    span = data[starts[0] : starts[-1] + lengths[-1]].astype(np.int16)
    prefix_sums = np.append(
        np.int16(0), np.cumsum(span[:-1] * (span[1:] * 251 + span[:-1]), dtype=np.int16)
    )
    return (
        prefix_sums[starts - starts[0] + lengths - 1] - prefix_sums[starts - starts[0]]
    )


def _build_location_batch(
    source: pa.RecordBatch, rows: np.ndarray, start: np.ndarray, extra_cols: dict
) -> pa.RecordBatch:
    keys = {name: source[name].take(rows) for name in ROW_KEY}
    return pa.record_batch({**keys, "start": start.astype(np.int32), **extra_cols})


def _extract_segments(
    docs: DataFrame, settings: RepeatSettings, crowded: bool
) -> DataFrame:
    """Extract candidate bytes: skewed segments, re-anchored on longer n-grams, if `crowded`; otherwise the rest."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.slice_by_size(
                batch["suspects"].value_lengths().to_numpy(), _SEGMENTS_PER_BATCH
            ):
                segments = _extract_segment_batch(
                    batch[row_slice], settings.window_bytes, crowded
                )
                yield from (
                    _reanchor_segments(
                        segments, 3 * settings.window_bytes // 4, settings
                    )
                    if crowded
                    else [segments]
                )

    has_candidates = F.array_contains("suspects.crowded", crowded)
    return docs.filter(has_candidates).mapInArrow(extract, _SEGMENT_SCHEMA)


def _extract_segment_batch(
    batch: pa.RecordBatch, window_bytes: int, crowded: bool
) -> pa.RecordBatch:
    """Extract distinct segments with their count in `copies`. A segment's location is only used if `copies` is 1."""
    data, offsets = arrays.to_flat_bytes(batch["doc"].field("text").fill_null(""))
    *fields, is_skewed = map(np.asarray, batch["suspects"].flatten().flatten())
    fields.append(arrays.segment_ids(arrays.list_offsets(batch["suspects"])))
    start, n_windows, anchor, text_idx = (
        field[is_skewed == crowded] for field in fields
    )
    content = _slice_bytes(
        data, offsets[text_idx] + start, n_windows + window_bytes - 1
    )

    segments = pa.table(
        _build_location_batch(
            batch, text_idx, start, {"anchor": anchor, "bytes": content}
        )
    )
    location_aggs = [(name, "min") for name in (*ROW_KEY, "start")]
    counted = segments.group_by(["anchor", "bytes"], use_threads=False).aggregate(
        [([], "count_all"), *location_aggs]
    )
    return (
        counted.rename_columns(["anchor", "bytes", "copies", *ROW_KEY, "start"])
        .combine_chunks()
        .to_batches()[0]
    )


def _slice_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    view, buffer = memoryview(data), bytearray()
    for start, stop in zip(starts.tolist(), (starts + lengths).tolist()):
        buffer += view[start:stop]
    return arrays.to_binary_array(buffer, arrays.lengths_to_offsets(lengths))


def _reanchor_segments(
    segments: pa.RecordBatch, gram_bytes: int, settings: RepeatSettings
) -> Iterator[pa.RecordBatch]:
    data, offsets = arrays.to_flat_bytes(segments["bytes"])
    for minimizers in iter_window_minimizers(
        data, offsets, gram_bytes, settings.window_bytes
    ):
        content = _slice_bytes(
            data,
            offsets[minimizers.text] + minimizers.start,
            minimizers.n_windows + settings.window_bytes - 1,
        )
        columns = {
            "anchor": minimizers.hash.view(np.int64),
            "bytes": content,
            "copies": segments["copies"].take(minimizers.text),
        }
        start = segments["start"].to_numpy()[minimizers.text] + minimizers.start
        yield _build_location_batch(segments, minimizers.text, start, columns).select(
            segments.column_names
        )


def _split_skewed_segments(segments: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Split segments whose anchor is still skewed into single windows, each anchored on its own hash."""

    def split_into_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.drop_columns("crowded")
            skew_flags = batch["crowded"]
            yield rows.filter(skew_flags.is_null())
            yield from _reanchor_segments(
                rows.filter(skew_flags.is_valid()), settings.window_bytes, settings
            )

    distinct = _aggregate_segments(segments)
    anchors = distinct.groupBy("anchor").agg(
        (F.sum(F.length("bytes")) > settings.shard_bytes).alias("crowded")
    )
    return _aggregate_segments(
        distinct.join(anchors.filter("crowded"), "anchor", "left").mapInArrow(
            split_into_windows, _SEGMENT_SCHEMA
        )
    )


def _aggregate_segments(segments: DataFrame) -> DataFrame:
    location_aggs = [F.min(name).alias(name) for name in (*ROW_KEY, "start")]
    return segments.groupBy("anchor", "bytes").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )


def _find_unique_windows(segments: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return the runs of candidate windows that the suffix arrays show to be unique, per document that has any."""
    shards = _aggregate_segments(segments.repartition("anchor")).sortWithinPartitions(
        "anchor"
    )
    unique_runs = shards.mapInArrow(
        partial(_search_shards, settings), f"{_LOCATION_SCHEMA}, n_windows int"
    )
    return unique_runs.groupBy(*ROW_KEY).agg(
        F.collect_list(F.struct("start", "n_windows")).alias("cleared")
    )


def _search_shards(
    settings: RepeatSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in arrays.rebatch_by_group(batches, ["anchor"]):
        groups = arrays.group_offsets(rows, ["anchor"])
        for shard in arrays.slice_by_size(
            np.diff(arrays.to_flat_bytes(rows["bytes"])[1][groups]),
            settings.shard_bytes,
        ):
            yield _search_shard(
                rows[groups[shard.start] : groups[shard.stop]], settings.window_bytes
            )


def _search_shard(segments: pa.RecordBatch, window_bytes: int) -> pa.RecordBatch:
    """Return the runs of windows that occur exactly once across the segments.

    Identical windows sort together in the suffix array, with an LCP of at least `window_bytes`. Suffixes too
    close to the end of their segment to start a window may sort between them and are ignored.
    """
    data, offsets = arrays.to_flat_bytes(segments["bytes"])
    # A separator stops single-character runs in adjacent segments from merging into one long run, which sorts slowly.
    data = np.insert(data, offsets[1:], 0xFF)
    offsets = offsets + np.arange(len(offsets))
    suffix_array = build_suffix_array(data)
    group_ids = np.cumsum(
        (compute_permuted_lcp(data, suffix_array) < window_bytes).take(suffix_array),
        dtype=np.int32,
    )

    weights = np.outer(np.minimum(segments["copies"].to_numpy(), 2), [1, 0]).astype(
        np.int8
    )
    lengths = np.column_stack(
        [np.diff(offsets) - window_bytes, np.full(len(segments), window_bytes)]
    )
    occurrences = np.repeat(weights.ravel(), lengths.ravel()).take(suffix_array)
    windows = np.flatnonzero(occurrences > 0)
    is_boundary = np.diff(group_ids.take(windows), prepend=-1, append=-1) != 0
    is_unique = np.zeros(len(data), bool)
    is_unique[
        suffix_array[
            windows[
                is_boundary[:-1] & is_boundary[1:] & (occurrences.take(windows) == 1)
            ]
        ]
    ] = True

    starts, stops = arrays.find_true_runs(is_unique)
    segment_idx = np.searchsorted(offsets, starts, "right") - 1
    starts_in_text = (
        segments["start"].to_numpy()[segment_idx] + starts - offsets[segment_idx]
    )
    return _build_location_batch(
        segments,
        segment_idx,
        starts_in_text,
        {"n_windows": (stops - starts).astype(np.int32)},
    )


def _remove_repeated_ranges(
    settings: RepeatSettings,
    texts: pa.Array,
    candidates: pa.Array,
    unique_runs: pa.Array,
) -> tuple:
    """Return the removed ranges and the remaining bytes of each text."""
    data, offsets = arrays.to_flat_bytes(texts)
    starts, stops = arrays.find_true_runs(
        _window_mask(candidates, offsets) & ~_window_mask(unique_runs, offsets)
    )
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    stops = stops + settings.window_bytes - 1
    if settings.whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        is_continuation[offsets] = False
        for _ in range(3):
            starts, stops = (
                starts - is_continuation[starts],
                stops + is_continuation[stops],
            )

    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = (starts[1:] > stops[:-1]) | (text_idx[1:] != text_idx[:-1])
    text_idx, starts, stops = (
        text_idx[is_gap[:-1]],
        starts[is_gap[:-1]],
        stops[is_gap[1:]],
    )
    bounds = [(bound - offsets[text_idx]).astype(np.int32) for bound in (starts, stops)]
    range_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
    kept_offsets = offsets - arrays.lengths_to_offsets(stops - starts)[range_offsets]
    removed = arrays.to_list_array(
        pa.StructArray.from_arrays(bounds, ["start", "stop"]), range_offsets
    )
    return removed, arrays.to_binary_array(
        data[~arrays.ranges_to_mask(starts, stops, len(data))], kept_offsets
    )


def _window_mask(runs: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions at which a window in `runs` starts."""
    flat_runs = runs.flatten()
    starts = (
        offsets[arrays.segment_ids(arrays.list_offsets(runs))]
        + flat_runs.field("start").to_numpy()
    )
    return arrays.ranges_to_mask(
        starts, starts + flat_runs.field("n_windows").to_numpy(), offsets[-1]
    )
