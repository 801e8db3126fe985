"""Exact Jaccard similarity self-join on word n-grams, using vertical partitioning.

1. N-grams are range-partitioned by hash into fragments. Each document's n-gram set is split into
   one segment per fragment, so no n-gram is shuffled twice.
2. Each fragment computes its partial overlaps independently. It emits them per *circle*, the
   documents in the posting list of one or more n-grams, rather than per pair of documents.
3. The overlap of a pair is the sum of the partial overlaps of the circles that contain both. It
   is computed only for pairs that pass the prefix, length and position filters and are not already
   connected, so a large cluster of near-duplicates needs only a few comparisons per member.
"""

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    inline,
    isnull,
    least,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    monotonically_increasing_id,
    struct,
    transform,
    when,
    xxhash64,
)

from leafmill.functions.ids import deterministic_rand
from leafmill.llm import batches as arrays
from leafmill.llm.components import EDGES_SCHEMA, connected_components
from leafmill.llm.corpus import (
    KEY,
    document_key,
    store,
    sanitized_text,
    join_document_results,
)
from leafmill.llm.expressions import to_exact_fraction, meets_threshold
from leafmill.runtime.balancing import (
    lookup_join_with_counts,
    lookup_join,
    shuffle_partitions,
)
from leafmill.runtime.scratch import release
from leafmill.sources.datasets import empty_dataframe

_DIGEST_BYTES = 16
_SEGMENT_OVERHEAD_BYTES = _DIGEST_BYTES + 4
_PACKED_TEXT = {"max_bytes": 32 << 20, "max_rows": 10_000}
_WAVE_BYTES_PER_NGRAM = 6
_DRAWS_PER_FRAGMENT = 64
_EVERYWHERE = np.iinfo(np.int32).max
_PIVOT_GROWTH = 32


def link_similar_documents(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    fragment_ngrams: int = 2_500_000,
) -> DataFrame:
    """Cluster documents whose n-gram sets have a Jaccard similarity of at least ``threshold``.

    Text is ASCII-lowercased and tokenized on ASCII whitespace. A document's set contains its
    distinct n-grams of ``shingle_words`` words, or its whole word sequence if that is shorter. A
    text with no words has an empty set and matches nothing. Each task processes about
    ``fragment_ngrams`` n-grams.

    Adds ``n_shingles``, ``component_id`` (the smallest id in the document's connected component,
    including its own; null if there is none) and ``representative``, which is true for one document
    with that id in each component.
    """
    min_similarity = to_exact_fraction(threshold)
    texts = documents.select(*document_key(), "doc_id", sanitized_text().alias("text"))
    summaries = store(_summarize_ngram_sets(texts, shingle_words, fragment_ngrams))
    owner = struct(isnull("doc_id").alias("unnamed"), *KEY, "doc_id")
    sets = store(
        summaries.filter("size > 0")
        .groupBy("digest", "size", "draws")
        .agg(F.count("*").alias("count"), F.min(owner).alias("owner"))
        .orderBy("owner")
        .withColumn("node", monotonically_increasing_id())
    )
    overlaps = _compute_overlaps(
        texts, sets, shingle_words, min_similarity, fragment_ngrams
    )
    components = _cluster_similar_sets(overlaps, min_similarity)

    clustered_sets = _with_component(sets.select("node", "digest", "count"), components)
    leaders = sets.select("node", "owner").toDF("component", "leader")
    set_leaders = store(
        lookup_join(clustered_sets, leaders, "component").select(
            "digest", "count", "leader"
        )
    )
    members = summaries.filter("size > 0").select(*KEY, "size", "digest")
    assignments = store(
        lookup_join_with_counts(members, set_leaders, "digest")
        .drop("digest")
        .distinct()
    )
    release(summaries, sets, overlaps, components, set_leaders)

    def build_output_columns(result: Column) -> dict[str, Column]:
        leader = result["leader"]
        is_leader = struct(*document_key()) == struct(
            *(leader[name].alias(name) for name in KEY)
        )
        return {
            "n_shingles": coalesce(result["size"], lit(0)),
            "component_id": coalesce(leader["doc_id"], col("doc_id")),
            "representative": result.isNull() | is_leader,
        }

    return join_document_results(documents, assignments, build_output_columns)


def _ngram_sets(texts: pa.Array, width: int) -> tuple[list[np.ndarray], list[bytes]]:
    """Return the sorted, distinct n-gram hashes of each text and a digest of each set."""
    data, offsets = arrays.flatten_bytes(pc.ascii_lower(texts))
    starts, ends, word_offsets = arrays.word_ranges(
        ~arrays.is_ascii_whitespace(data), offsets
    )
    word_hashes = arrays.RollingHash(data).of(starts, ends)

    def hash_ngrams(tokens: np.ndarray, length: int) -> np.ndarray:
        count = max(0, len(tokens) - length + 1)
        shifted = (tokens[offset : offset + count] for offset in range(length))
        return arrays.combine_hashes(
            reduce(lambda acc, x: acc * 0x100000001B3 + x, shifted)
        )

    def build_ngram_set(start: int, end: int) -> np.ndarray:
        if end - start >= width:
            return arrays.distinct(all_ngrams[start : end - width + 1])
        return hash_ngrams(word_hashes[start:end], max(1, end - start))

    all_ngrams = hash_ngrams(word_hashes, width)
    sets = list(
        map(build_ngram_set, word_offsets[:-1].tolist(), word_offsets[1:].tolist())
    )
    return sets, [hashlib.sha256(hashes).digest()[:_DIGEST_BYTES] for hashes in sets]


def _digests_to_seeds(digests: list[bytes]) -> np.ndarray:
    """Convert each digest to a row of two 64-bit integers."""
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def _summarize_ngram_sets(
    texts: DataFrame, width: int, fragment_ngrams: int
) -> DataFrame:
    """Return the ``digest``, ``size`` and a sample (``draws``) of each document's n-gram set."""
    sample_cutoff = np.iinfo(np.uint64).max // max(
        1, fragment_ngrams // _DRAWS_PER_FRAGMENT
    )

    def summarize(column: pa.Array) -> pa.Array:
        sets, digests = _ngram_sets(column, width)
        sizes = np.array([len(hashes) for hashes in sets])
        hashes = np.concatenate(sets)
        sampled = np.flatnonzero(
            hashes + np.repeat(_digests_to_seeds(digests)[:, 0], sizes) <= sample_cutoff
        )
        counts = np.diff(np.searchsorted(sampled, arrays.lengths_to_offsets(sizes)))
        samples = arrays.list_column(hashes[sampled].view(np.int64), counts)
        return arrays.struct_column(digest=pa.array(digests), size=sizes, draws=samples)

    summarize_udf = arrays.make_text_udf(
        summarize, "digest binary, size long, draws array<long>"
    )
    return texts.withColumn("set", summarize_udf("text")).select(
        *KEY, "doc_id", "set.*"
    )


def _find_frequent_ngrams(sets: DataFrame) -> np.ndarray:
    """Find skewed n-grams that would each fill about half a fragment (at most two per fragment).

    Frequencies are estimated from the samples. The estimate only affects where an n-gram is
    counted, so the counts remain exact.
    """
    counts = sets.select(explode("draws").alias("ngram")).groupBy("ngram").count()
    frequent = counts.filter(col("count") >= _DRAWS_PER_FRAGMENT // 2).toArrow()
    return frequent["ngram"].to_numpy().view(np.uint64)


def _compute_overlaps(
    texts: DataFrame, sets: DataFrame, width: int, share: Fraction, fragment_ngrams: int
) -> DataFrame:
    """Return the ``circles``, smallest first, of each set with enough shared n-grams to match.

    Each circle has an ``overlap`` and a suffix sum, ``rest``: its overlap plus all later overlaps.
    """
    num_sets, num_ngrams = sets.agg(F.count("*"), F.sum("size")).first()
    num_ngrams = num_ngrams or 1
    min_fragments = math.ceil(num_ngrams / fragment_ngrams)
    num_fragments = max(min_fragments, shuffle_partitions(sets))
    # Fragments are independent, so process them in waves to keep each shuffle near the text size.
    shuffle_bytes = 8 * num_ngrams + _SEGMENT_OVERHEAD_BYTES * min(
        num_ngrams, num_sets * num_fragments
    )
    num_waves = min(
        min_fragments, math.ceil(shuffle_bytes / num_ngrams / _WAVE_BYTES_PER_NGRAM)
    )
    frequent_ngrams = _find_frequent_ngrams(sets)
    partial_overlaps = [
        store(
            _compute_partial_overlaps(
                texts, width, frequent_ngrams, range(wave, num_fragments, num_waves)
            )
        )
        for wave in range(num_waves)
    ]

    size = col("size")
    set_columns = ["digest", "node", "size"]
    suffix_window = Window.partitionBy("digest").orderBy(
        desc("holders"), desc("circle")
    )
    overlaps = store(
        reduce(DataFrame.union, partial_overlaps)
        .repartition("digest")
        .join(sets.select(set_columns).hint("shuffle_hash"), "digest")
        .groupBy(*set_columns, "circle", "holders")
        .agg(F.sum("overlap").alias("overlap"))
        .withColumn(
            "rest",
            F.sum("overlap").over(
                suffix_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn("shared", F.sum("overlap").over(Window.partitionBy("digest")))
        .filter(meets_threshold(col("shared"), share, size))
        .groupBy(set_columns)
        .agg(collect_list(struct("circle", "overlap", "rest")).alias("circles"))
        .drop("digest")
    )
    release(*partial_overlaps)
    return overlaps


def _compute_partial_overlaps(
    texts: DataFrame, width: int, frequent_ngrams: np.ndarray, wave: range
) -> DataFrame:
    """Compute ``overlap`` and circle size (``holders``) per set, circle and fragment of the wave.

    Each frequent n-gram gets its own circle, so the sets containing it need not be co-located.
    """

    @arrays.frees_memory
    def emit_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in arrays.text_batches(batches, **_PACKED_TEXT):
            segments = []
            for chunk in arrays.text_batches([batch]):
                sets, digests = _ngram_sets(chunk["text"], width)
                if new_sets := {
                    digest: hashes
                    for digest, hashes in zip(digests, sets)
                    if digest not in seen
                }:
                    seen.update(new_sets)
                    segments.append(
                        _split_into_segments(new_sets, frequent_ngrams, wave)
                    )
            if segments:
                yield _pack_segments(pa.concat_batches(segments))

    @arrays.frees_memory
    def count_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if packed_batches := list(filter(len, batches)):
            yield _count_fragment_overlaps(
                pa.concat_batches(packed_batches), frequent_ngrams
            )

    return (
        texts.select("text")
        .mapInArrow(
            emit_segments, "task int, digests binary, lengths binary, ngrams binary"
        )
        .repartitionById(len(wave), "task")
        .mapInArrow(
            count_overlaps, "digest binary, circle binary, holders int, overlap int"
        )
    )


def _split_into_segments(
    sets: dict[bytes, np.ndarray], frequent_ngrams: np.ndarray, wave: range
) -> pa.RecordBatch:
    """Return each set's ``ngrams`` per fragment of the wave, with the fragment's ``task`` id."""
    hashes = np.concatenate(list(sets.values()))
    set_ids = np.repeat(np.arange(len(sets)), [len(ngrams) for ngrams in sets.values()])
    partition_keys = np.where(
        np.isin(hashes, frequent_ngrams),
        _digests_to_seeds(list(sets))[set_ids, 1],
        hashes,
    )
    fragment_ids = ((partition_keys >> 32) * wave.stop >> 32).astype(np.int32)
    selected = np.flatnonzero(fragment_ids % wave.step == wave.start)
    starts = arrays.run_starts(
        set_ids := set_ids[selected], fragment_ids := fragment_ids[selected]
    )
    segments = {
        "task": fragment_ids[starts] // wave.step,
        "digest": pa.array(list(sets)).take(set_ids[starts]),
        "ngrams": arrays.binary_column(
            hashes[selected], np.append(starts, len(selected))
        ),
    }
    return pa.record_batch(segments)


def _pack_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Pack segments into one row per task.

    With many fragments, the overhead of a row per segment would exceed the size of its n-grams.
    """
    segments = segments.sort_by("task")
    starts = arrays.run_starts(tasks := segments["task"].to_numpy())
    row_offsets, (data, byte_offsets) = np.append(
        starts, len(tasks)
    ), arrays.flatten_bytes(segments["ngrams"])
    digests, _ = arrays.flatten_bytes(segments["digest"])
    packed = {
        "task": tasks[starts],
        "digests": arrays.binary_column(digests, row_offsets * _DIGEST_BYTES),
        "lengths": arrays.binary_column(
            (np.diff(byte_offsets) // 8).astype(np.int32), row_offsets
        ),
        "ngrams": arrays.binary_column(data, byte_offsets[row_offsets]),
    }
    return pa.record_batch(packed)


def _count_fragment_overlaps(
    packed: pa.RecordBatch, frequent_ngrams: np.ndarray
) -> pa.RecordBatch:
    """Count the overlap per set and circle within one fragment.

    A circle's key is the sum of its members' digests, so it is consistent across fragments.
    """
    digests, lengths, data = (
        arrays.flatten_bytes(column)[0] for column in packed.columns[1:]
    )
    offsets = np.arange(0, len(digests) + 1, _DIGEST_BYTES)
    sets = arrays.binary_column(digests, offsets).dictionary_encode()
    order = np.argsort(hashes := data.view(np.uint64))
    hashes = hashes[order]
    set_ids = np.repeat(sets.indices.to_numpy(), lengths.view(np.int32))[order]

    # Deduplicate postings, since several upstream tasks may have emitted the same set.
    starts = arrays.run_starts(hashes)
    ngram_ids = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(hashes)))
    postings = arrays.distinct(ngram_ids << 32 | set_ids)
    set_counts = np.bincount(postings >> 32)
    is_frequent = np.isin(ngrams := hashes[starts], frequent_ngrams)
    is_shared = (set_counts > 1) | is_frequent
    set_ids = postings[np.repeat(is_shared, set_counts)] & 0xFFFFFFFF
    ngrams = ngrams[is_shared]
    set_counts = set_counts[is_shared]
    is_frequent = is_frequent[is_shared]

    seeds = arrays.flatten_bytes(sets.dictionary)[0].view(np.uint64).reshape(-1, 2)
    circle_keys = np.add.reduceat(
        seeds[set_ids], arrays.lengths_to_offsets(set_counts)[:-1]
    )
    circle_keys[is_frequent] = ngrams[is_frequent, None]
    circles = arrays.binary_column(
        circle_keys.ravel(), 2 * np.arange(len(circle_keys) + 1)
    ).dictionary_encode()
    circle_sizes = np.zeros(len(circles.dictionary), np.int32)
    circle_sizes[circle_ids := circles.indices.to_numpy()] = np.where(
        is_frequent, _EVERYWHERE, set_counts
    )
    pairs, overlap = np.unique(
        set_ids << 32 | np.repeat(circle_ids, set_counts), return_counts=True
    )
    columns = {
        "digest": sets.dictionary.take(pairs >> 32),
        "circle": circles.dictionary.take(pairs & 0xFFFFFFFF),
        "holders": circle_sizes[pairs & 0xFFFFFFFF],
        "overlap": overlap.astype(np.int32),
    }
    return pa.record_batch(columns)


def _cluster_similar_sets(overlaps: DataFrame, share: Fraction) -> DataFrame:
    """Cluster similar sets, returning the same format as ``connected_components``.

    If two sets are similar, their first common circle is in both prefixes. Each iteration compares
    a few pivots per circle with the members in other components, then removes the pivots from the
    circle. A circle is resolved once its remaining members are in one component. The first
    iteration uses only the highest-scoring pivot, which is enough to connect most clusters.
    """
    prefix_circles = F.filter(
        "circles", lambda circle: meets_threshold(circle["rest"], share, col("size"))
    )
    # Minimum overlap required of the smaller set in a similar pair.
    may_be_smaller = meets_threshold(col("rest"), 2 * share / (1 + share), col("size"))
    members = overlaps.select("node", "size", inline(prefix_circles)).select(
        "circle", "node", "size", "rest", may_be_smaller.alias("may_be_smaller")
    )
    members = store(members.withColumn("component", col("node")))
    components = empty_dataframe(overlaps.sparkSession, EDGES_SCHEMA)
    sample_size = 0
    while True:
        unresolved = _choose_pivots(members, sample_size, share)
        release(members)
        if unresolved.isEmpty():
            release(unresolved)
            return components
        edges = _verified(_generate_candidate_pairs(unresolved, share), overlaps, share)
        prev_components = components
        components = connected_components(edges.union(components))
        members = store(
            _with_component(unresolved.filter("NOT pivot").drop("pivot"), components)
        )
        release(prev_components, edges, unresolved)
        sample_size = max(1, sample_size) * _PIVOT_GROWTH


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.drop("component").join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _choose_pivots(members: DataFrame, sample_size: int, share: Fraction) -> DataFrame:
    """Return the members that could still match in each unresolved circle, with a ``pivot`` flag.

    The pivots are the member with the highest ``rest / size`` ratio and about ``sample_size``
    members sampled from outside the circle's largest component.
    """
    pivot_score = struct((col("rest") / col("size")).alias("promise"), "node")
    circle_stats = store(
        members.groupBy("circle", "component")
        .agg(
            F.count("*").alias("count"),
            F.max(when(col("may_be_smaller"), pivot_score)).alias("best"),
            F.min("size").alias("smallest"),
        )
        .groupBy("circle")
        .agg(
            F.sum("count").alias("count"),
            F.max(struct("count", "component")).alias("largest"),
            F.max("best")["node"].alias("best"),
            F.min("smallest").alias("smallest"),
        )
        .filter("best IS NOT NULL AND count > largest.count")
        .withColumn("outsiders", col("count") - col("largest.count"))
    )
    is_sampled = (
        deterministic_rand(sample_size, "node") * col("outsiders") < sample_size
    )
    is_outside_largest = col("component") != col("largest.component")
    is_pivot = (col("node") == col("best")) | (is_outside_largest & is_sampled)
    candidates = store(
        lookup_join_with_counts(members, circle_stats, "circle")
        .filter(
            meets_threshold(
                col("rest"), share / (1 + share), col("size") + col("smallest")
            )
        )
        .select(*members.columns, is_pivot.alias("pivot"))
    )
    release(circle_stats)
    return candidates


def _generate_candidate_pairs(members: DataFrame, share: Fraction) -> DataFrame:
    """Return the pivot-member pairs in each circle that pass the length and position filters."""
    join_flags = array_distinct(array(lit(True), ~col("may_be_smaller")))
    pivots = members.filter("pivot").select(
        "circle",
        explode(join_flags).alias("may_be_smaller"),
        struct("node", "component", "size", "rest").alias("other"),
    )
    max_overlap = least("rest", "other.rest")
    return store(
        lookup_join(members, pivots, ["circle", "may_be_smaller"])
        .filter("component != other.component AND (NOT pivot OR node < other.node)")
        .filter(
            meets_threshold(
                max_overlap, share, col("size") + col("other.size") - max_overlap
            )
        )
        .select("node", col("other.node").alias("other"))
        .distinct()
    )


def _verified(pairs: DataFrame, overlaps: DataFrame, share: Fraction) -> DataFrame:
    """Return the candidate pairs whose total overlap meets the Jaccard threshold."""
    circle_hashes = transform("circles.circle", lambda circle: xxhash64(circle))
    overlap_maps = overlaps.select(
        "node", "size", map_from_arrays(circle_hashes, "circles.overlap").alias("parts")
    )
    joined = lookup_join(
        pairs, overlap_maps.toDF("other", "other_size", "other_parts"), "other"
    )
    joined = lookup_join(joined, overlap_maps, "node", census=pairs)
    common = map_zip_with(
        "parts", "other_parts", lambda _, left, right: when(left == right, left)
    )
    overlap = aggregate(
        map_values(common),
        lit(0).cast("long"),
        lambda acc, x: acc + coalesce(x, lit(0)),
    )
    is_similar = meets_threshold(
        overlap, share / (1 + share), col("size") + col("other_size")
    )
    edges = store(joined.filter(is_similar).select("node", "other"))
    release(pairs)
    return edges
