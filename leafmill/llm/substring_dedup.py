"""Exact substring deduplication using distributed prefix doubling.

Suffixes at content-defined anchors (see ``anchors``) are ranked by their first phrase. Each round
pairs a suffix's rank with that of the suffix 1, 2, 4... phrases ahead, then sorts and reranks the
pairs. A suffix drops out once it is unique or its rank covers its entire core. Windows with the
same core rank are then compared on their flanks, which makes the result byte-exact.
"""

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    length,
    lit,
    monotonically_increasing_id,
    shiftleft,
    struct,
    substring,
    xxhash64,
)

from leafmill.llm import batches as arrays
from leafmill.llm.anchors import ANCHOR_FIELDS, AnchorFinder
from leafmill.llm.corpus import (
    KEY,
    document_key,
    store,
    join_document_results,
    with_derived_columns,
)
from leafmill.llm.expressions import empty, index_range
from leafmill.runtime.balancing import lookup_join_with_counts
from leafmill.runtime.scratch import release

_MAX_LENGTH = 1 << 20
_WINDOWS_PER_SEGMENT = 1 << 18
_CONTEXTS_PER_SLICE = 1000
_BATCH_LIMITS = {"max_bytes": 1 << 18}

_SEGMENT_KEY = [*KEY, "offset"]
_SUFFIX_KEY = [*_SEGMENT_KEY, "anchor"]
_WINDOW_COLUMNS = ["anchor", "core", "first_window", "windows"]


def remove_repeated_substrings(documents: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every byte covered by a repeated substring of at least ``min_bytes`` bytes.

    Texts are compared as UTF-8 bytes, and matches never cross document boundaries. Occurrences may
    be in the same text and may overlap. All are detected on the original input and all are removed.

    Adds ``removed_spans``, the merged byte ranges as ``start`` and exclusive ``end``, and
    ``kept_bytes``, which may contain partial UTF-8 characters. Both are empty for a null text.
    """
    if not 2 <= min_bytes <= _MAX_LENGTH:
        raise ValueError(f"min_bytes must be from 2 to {_MAX_LENGTH}")
    anchor_finder = AnchorFinder(min_bytes)
    segments = _split_into_segments(documents, min_bytes)
    suffixes = store(_build_suffixes(segments, anchor_finder))
    intra_doc_spans = store(_compute_spans(suffixes.filter("rank IS NULL"), min_bytes))
    cores = _rank_cores(suffixes)
    full_spans, candidates = _split_by_flanks(cores, min_bytes)
    partial_spans = store(
        _find_repeated_windows(
            _window_hashes(segments, candidates, min_bytes), min_bytes
        )
    )
    spans = intra_doc_spans.union(full_spans).union(partial_spans)
    spans_by_doc = store(spans.groupBy(KEY).agg(collect_set("span").alias("spans")))
    release(intra_doc_spans, full_spans, candidates, partial_spans)

    remove_spans_udf = arrays.make_text_udf(
        _remove_spans, "spans array<struct<start: long, end: long>>, kept binary"
    )
    docs_with_spans = join_document_results(
        documents,
        spans_by_doc,
        lambda result: {"removed_spans": coalesce(result["spans"], empty("long"))},
    )
    return with_derived_columns(
        docs_with_spans,
        remove_spans_udf(_text_bytes(), col("removed_spans")),
        lambda result: {"removed_spans": result["spans"], "kept_bytes": result["kept"]},
    )


def _text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _split_into_segments(documents: DataFrame, window_size: int) -> DataFrame:
    """Split texts into bounded, overlapping segments so that each window lies in exactly one."""
    num_segments = ceil(
        (length("bytes") - window_size + 1) / _WINDOWS_PER_SEGMENT
    ).cast("int")
    offset = col("number") * _WINDOWS_PER_SEGMENT
    segment = substring("bytes", offset + 1, _WINDOWS_PER_SEGMENT + window_size - 1)
    return (
        documents.select(*document_key(), _text_bytes().alias("bytes"))
        .withColumn("number", explode(index_range(num_segments)))
        .select(*KEY, offset.alias("offset"), segment.alias("text"))
    )


def _build_suffixes(segments: DataFrame, anchor_finder: AnchorFinder) -> DataFrame:
    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.text_batches(
            _deduplicate_segments(batches), **_BATCH_LIMITS
        ):
            rows, fields = anchor_finder.describe(batch["text"])
            yield pa.record_batch(
                {name: batch[name].take(rows) for name in _SEGMENT_KEY} | fields
            )

    return segments.mapInArrow(
        find_anchors, f"_id long, _version long, offset int, {ANCHOR_FIELDS}"
    )


def _deduplicate_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    seen = set()
    for batch in batches:
        keys = zip(*(batch[name].to_pylist() for name in _SEGMENT_KEY))
        unseen = {key: row for row, key in enumerate(keys) if key not in seen}
        seen.update(unseen)
        yield (
            batch
            if len(unseen) == len(batch)
            else batch.take(np.fromiter(unseen.values(), int))
        )


def _has_multiple_occurrences() -> Column:
    """Check whether a suffix group occurs at multiple positions. Duplicate rows count once."""
    position_hash = xxhash64(*_SUFFIX_KEY)
    return bool_or("copied") | (F.min(position_hash) != F.max(position_hash))


def _rerank(suffixes: DataFrame, key_cols: list[str]) -> DataFrame:
    """Assign a new ``rank`` to each distinct key in sort order, dropping unique suffixes."""
    ranks = store(
        suffixes.groupBy(key_cols)
        .agg(count("*").alias("count"), _has_multiple_occurrences().alias("repeated"))
        .filter("repeated")
        .orderBy(key_cols)
        .select(*key_cols, "count", monotonically_increasing_id().alias("new_rank"))
    )
    ranked = store(
        lookup_join_with_counts(suffixes, ranks, key_cols)
        .drop(*key_cols)
        .withColumnRenamed("new_rank", "rank")
    )
    release(ranks)
    return ranked


def _rank_cores(suffixes: DataFrame) -> DataFrame:
    """Return the suffixes with a repeated core, identified by ``round`` and ``rank``.

    Releases ``suffixes``, then each intermediate table as soon as it is no longer needed.
    """
    ranked = _rerank(suffixes.filter("rank IS NOT NULL"), ["rank"])
    release(suffixes)
    round_results = []
    for round_num in itertools.count():
        partner = get("partners", round_num)
        done = ranked.filter(partner.isNull() & (col("windows") > 0))
        round_results.append(
            store(done.drop("partners").withColumn("round", lit(round_num)))
        )
        active = ranked.withColumn("partner", partner).filter("partner IS NOT NULL")
        if active.isEmpty():
            break
        partner_ranks = ranked.groupBy(*_SEGMENT_KEY, col("anchor").alias("partner"))
        partner_ranks = partner_ranks.agg(F.first("rank").alias("rank_ahead"))
        pairs = store(
            active.join(partner_ranks, [*_SEGMENT_KEY, "partner"]).drop("partner")
        )
        release(ranked)
        ranked = _rerank(pairs, ["rank", "rank_ahead"])
        release(pairs)
    cores = store(reduce(DataFrame.unionByName, round_results))
    release(ranked, *round_results)
    return cores


def _split_by_flanks(cores: DataFrame, window_size: int) -> tuple[DataFrame, DataFrame]:
    """Return the spans where core and flanks repeat in full, and the partial-match candidates.

    Candidates are one example per distinct context of a core, provided the core has several
    contexts and at least one of them occurs only once.
    """
    core_key = ["round", "rank"]
    context_key = ["round", "rank", "flanks"]
    contexts = store(
        cores.groupBy(context_key).agg(
            count("*").alias("count"),
            _has_multiple_occurrences().alias("repeated"),
            F.min(struct(*_SEGMENT_KEY, *_WINDOW_COLUMNS)).alias("example"),
        )
    )
    repeated = contexts.filter("repeated").select(*context_key, "count")
    full_spans = store(
        _compute_spans(
            lookup_join_with_counts(cores, repeated, context_key), window_size
        )
    )
    branching_cores = store(
        contexts.groupBy(core_key)
        .agg(count("*").alias("count"), bool_and("repeated").alias("settled"))
        .filter("count > 1 AND NOT settled")
        .select(
            *core_key, "count", ceil(col("count") / _CONTEXTS_PER_SLICE).alias("slices")
        )
        .withColumn("branch", monotonically_increasing_id())
    )
    candidates = store(
        lookup_join_with_counts(
            contexts.select(*core_key, "example.*"), branching_cores, core_key
        )
        .groupBy(_SEGMENT_KEY)
        .agg(
            collect_list(struct("branch", "slices", *_WINDOW_COLUMNS)).alias("contexts")
        )
    )
    release(cores, contexts, branching_cores)
    return full_spans, candidates


def _compute_spans(suffixes: DataFrame, window_size: int) -> DataFrame:
    """Pack the byte range of each suffix's windows into a ``span``: ``(start << 32) + end``."""
    start = (col("offset") + col("first_window")).cast("long")
    span = shiftleft(start, 32) + start + col("windows") - 1 + window_size
    return suffixes.select(*KEY, span.alias("span"))


def _window_hashes(
    segments: DataFrame, candidates: DataFrame, window_size: int
) -> DataFrame:
    """Hash each window's flanks per context, storing its distance to the anchor in the low byte.

    To limit skew, the windows of a core with many contexts are hash-partitioned into slices.
    """

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.text_batches(
            _deduplicate_segments(batches), **_BATCH_LIMITS
        ):
            data, offsets = arrays.flatten_bytes(batch["text"])
            rolling_hash = arrays.RollingHash(data)
            row, _ = arrays.expand_counts(batch["contexts"].value_lengths().to_numpy())
            branch, num_slices, anchor, core_length, first_window, num_windows = (
                field.to_numpy() for field in batch["contexts"].flatten().flatten()
            )
            context, window_idx = arrays.expand_counts(num_windows)
            start = (offsets[row] + first_window)[context] + window_idx
            core_start = (offsets[row] + anchor)[context]
            left = rolling_hash.of(start, core_start)
            right = rolling_hash.of(
                core_start + core_length[context], start + window_size
            )
            hashes = arrays.combine_hashes(left, right) << 8 | (
                core_start - start
            ).astype(np.uint64)
            slice_id = (arrays.combine_hashes(right, left) >> 1).astype(
                np.int64
            ) % num_slices[context]
            order = np.argsort(context << 32 | slice_id, kind="stable")
            group_starts = arrays.run_starts(context, slice_id := slice_id[order])
            context = context[group_starts]
            yield pa.record_batch(
                {name: batch[name].take(row[context]) for name in KEY}
                | {
                    "anchor": batch["offset"].to_numpy()[row[context]]
                    + anchor[context],
                    "branch": branch[context],
                    "slice": slice_id[group_starts],
                    "hashes": arrays.binary_column(
                        hashes[order], np.append(group_starts, len(order))
                    ),
                }
            )

    schema = (
        "_id long, _version long, anchor int, branch long, slice long, hashes binary"
    )
    return segments.join(candidates, _SEGMENT_KEY).mapInArrow(hash_windows, schema)


def _find_repeated_windows(window_hashes: DataFrame, window_size: int) -> DataFrame:
    """Return the span of the windows each context shares with another context of the same core."""
    group_key = ["branch", "slice"]

    def match_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.align_batches_to_groups(batches, group_key):
            data, offsets = arrays.flatten_bytes(batch["hashes"])
            row, _ = arrays.expand_counts(np.diff(offsets) // 8)
            hashes = data.view(np.uint64)
            keys = (
                hashes
                ^ arrays.combine_hashes(
                    *(batch[name].to_numpy() for name in group_key)
                )[row]
            )
            position_hash = arrays.combine_hashes(
                *(batch[name].to_numpy() for name in (*KEY, "anchor"))
            )
            order = np.argsort(keys)
            group_starts = arrays.run_starts(keys[order])
            positions = position_hash[row[order]]
            is_repeated = np.minimum.reduceat(
                positions, group_starts
            ) != np.maximum.reduceat(positions, group_starts)
            matches = np.sort(
                order[np.repeat(is_repeated, np.diff(group_starts, append=len(order)))]
            )
            start = batch["anchor"].to_numpy()[row[matches]] - (
                hashes[matches] & 255
            ).astype(np.int64)
            group_starts = arrays.run_starts(row[matches])
            first = np.minimum.reduceat(start, group_starts)
            last = np.maximum.reduceat(start, group_starts)
            doc_keys = batch.select(KEY).take(row[matches[group_starts]])
            yield doc_keys.append_column(
                "span", pa.array(first << 32 | last + window_size)
            )

    partitioned = window_hashes.repartition(*group_key).sortWithinPartitions(group_key)
    return partitioned.mapInArrow(match_windows, "_id long, _version long, span long")


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's overlapping or adjacent spans and remove them from the text."""
    data, offsets = arrays.flatten_bytes(texts)
    row, _ = arrays.expand_counts(spans.value_lengths().to_numpy())
    packed = spans.flatten().to_numpy()
    # Pad each text by one position so that spans from adjacent texts are never merged.
    shift = offsets[row] + row
    starts = np.sort((packed >> 32) + shift)
    ends = np.sort((packed & 0xFFFFFFFF) + shift)
    is_new_span = starts > np.append(-1, ends[:-1])[: len(starts)]
    row = row[is_new_span]
    starts = starts[is_new_span] - row
    ends = ends[np.roll(is_new_span, -1)] - row

    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    counts = np.bincount(row, minlength=len(texts))
    removed_offsets = arrays.lengths_to_offsets(ends - starts)[
        arrays.lengths_to_offsets(counts)
    ]
    merged_spans = arrays.struct_column(
        start=starts - offsets[row], end=ends - offsets[row]
    )
    return arrays.struct_column(
        spans=arrays.list_column(merged_spans, counts),
        kept=arrays.binary_column(kept_bytes, offsets - removed_offsets),
    )
