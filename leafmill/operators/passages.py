"""Split documents into overlapping passages without concatenating their full text.

A running sum gives each page its offset in the document. Each page then emits fragments for the
passages it overlaps, and the fragments are grouped by passage. No group is larger than one passage,
so a document of any length is distributed across tasks.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    substr,
    trim,
    when,
)

from leafmill.functions.text import normalize_whitespace, window_step
from leafmill.runtime.scratch import materialize

PASSAGE_LENGTH = 2000
PASSAGE_OVERLAP = 200

# Page numbers have 32 bits, so there are at most 2 ** 10 pages in a block and 2 ** 22 blocks.
_BLOCK_BITS = 10


def split_passages(
    pages: DataFrame, max_len: int = PASSAGE_LENGTH, overlap: int = PASSAGE_OVERLAP
) -> DataFrame:
    """Build ``(doc_id, passage_index, content_text)`` passages from one row per page.

    This is equivalent to applying ``chunk_text`` to each document's pages joined by spaces.
    """
    step = window_step(max_len, overlap)
    fragments = _passage_fragments(_with_offsets(pages), max_len, step)
    sorted_fragments = sort_array(collect_list(struct("start", "text")))
    return (
        fragments.groupBy("doc_id", "passage_index")
        .agg(array_join(sorted_fragments["text"], "").alias("text"))
        # Drop trailing passages that fit within the overlap, as the previous passage contains them.
        .filter((col("passage_index") == 0) | (length("text") > overlap))
        .select("doc_id", "passage_index", trim("text").alias("content_text"))
    )


def _exclusive_running_sum(
    value_col: str, partition_cols: list[str], order_col: str
) -> Column:
    window = (
        Window.partitionBy(partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - col(value_col)


def _with_offsets(pages: DataFrame) -> DataFrame:
    """Return contiguous ``(doc_id, offset, text)`` segments that cover each document's text."""
    text = normalize_whitespace("page_text_raw")
    block = shiftright("page_num", _BLOCK_BITS)
    sized_pages = materialize(
        pages.select(
            "doc_id", "page_num", block.alias("block"), text.alias("text")
        ).withColumn("size", length("text") + 1)
    ).filter(col("size") > 1)
    block_offsets = (
        sized_pages.groupBy("doc_id", "block")
        .agg(F.sum("size").alias("size"))
        .select(
            "doc_id",
            "block",
            _exclusive_running_sum("size", ["doc_id"], "block").alias("block_start"),
        )
    )
    start = col("block_start") + _exclusive_running_sum(
        "size", ["doc_id", "block"], "page_num"
    )
    # Prepend a space separator to every page except the first.
    separator = when(col("start") > 0, " ").otherwise("")
    return (
        sized_pages.join(block_offsets, ["doc_id", "block"])
        .withColumn("start", start)
        .select(
            "doc_id",
            (col("start") - length(separator)).alias("offset"),
            concat(separator, "text").alias("text"),
        )
    )


def _passage_fragments(segments: DataFrame, max_len: int, step: int) -> DataFrame:
    """Split segments into ``(doc_id, passage_index, start, text)`` fragments for each passage."""
    offset = col("offset")
    start = col("start")
    passage_idx = col("passage_index")
    # Split the segment at every passage start offset.
    head_length = (step - offset % step).cast("int")
    head = substr("text", lit(1), head_length)
    tail = regexp_extract_all(
        substr("text", head_length + 1), lit(f"(?s).{{1,{step}}}+"), 0
    )
    fragments = segments.select(
        "doc_id", "offset", posexplode(concat(array(head), tail)).alias("cut", "text")
    )
    # Assign each fragment to the last passage starting at or before it, and to earlier
    # passages that overlap it.
    last_passage = call_function("div", offset, lit(step)) + col("cut")
    first_passage = greatest(last_passage - math.ceil(max_len / step) + 1, lit(0))
    remaining_len = (passage_idx * step + max_len - start).cast("int")
    return (
        fragments.withColumn("start", greatest(offset, last_passage * step))
        .withColumn("passage_index", explode(sequence(first_passage, last_passage)))
        .filter(remaining_len > 0)
        .select(
            "doc_id",
            passage_idx.cast("int"),
            start,
            left("text", remaining_len).alias("text"),
        )
    )
