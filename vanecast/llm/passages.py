"""Passage-level deduplication across documents.

Paragraphs are matched by MinHash banding, verified by their exact Jaccard similarity and clustered into
connected components; each cluster is kept only in its first document. Paragraph similarity misses a
passage pasted into the middle of other text, so every sliding window of words also gets a band key: the
minimum hash of its half-length shingles. That key changes only every dozen words or so, which keeps the
index small. Colliding windows are verified to contain the same words.
"""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    get,
    isnull,
    length,
    lit,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from vanecast.llm.arrays import (
    NON_WHITESPACE_MASK,
    Words,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    sliding_reduce,
    rolling_hashes,
)
from vanecast.llm.execution import (
    checkpoint_and_release,
    skew_aware_join,
    map_text_rows,
    pack_row,
    row_key,
    unpack_row,
)
from vanecast.llm.minhash import BLOCK_SETS, Banding, similar_set_components

SPAN_COLUMNS = ["doc_id", "row_key", "start", "end"]
SPAN_SCHEMA = "doc_id long, row_key long, start int, end int"


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings for detecting duplicate passages.

    A paragraph is a line of at least `min_words` words, and a window has exactly that many. Paragraphs
    match if the Jaccard similarity of their `shingle_words`-word shingle sets is at least `similarity`.
    Banding is tuned to achieve `recall` for pairs at that threshold, and higher recall above it.
    `block_size` only controls when the paragraphs of one band are split across several tasks.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    block_size: int = BLOCK_SETS

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("a passage must hold at least one shingle")


def remove_repeated_passages(
    docs: DataFrame, repeats: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove duplicate passages from `docs` (`doc_id, text`) and record their offsets in `removed_spans`.

    A paragraph is removed if its cluster has a member in a document with a smaller id, and a window if
    such a document contains the same word sequence. Words are split on ASCII whitespace and compared by
    64-bit hashes, with A-Z lowercased. Spans are sorted, disjoint `start, end` offsets into the UTF-8
    bytes of the original text. Passages repeated only within one document are kept.

    All rows and their other columns are preserved, even if no text is left; an existing `removed_spans`
    is replaced. Long texts are never truncated. Rows with a null id or a null, empty or short text pass
    through unchanged. Rows that share an id, such as duplicate rows, are not deduplicated against each other.
    """
    candidates = _find_candidate_docs(docs, repeats)
    spans = _find_repeated_paragraphs(candidates, repeats).union(
        _find_repeated_windows(candidates, repeats)
    )
    packed_bounds = collect_set(
        shiftleft(col("start").cast("long"), 32) + col("end")
    ).alias("bounds")
    merged_spans = checkpoint_and_release(
        _merged(spans.groupBy("doc_id", "row_key").agg(packed_bounds))
    )

    rows = pack_row(docs, "doc_id", row_key()).join(
        merged_spans, ["doc_id", "row_key"], "left"
    )
    text = when(isnull("spans"), col("row.text")).otherwise(
        _remove_spans(col("row.text"), col("spans"))
    )
    return unpack_row(rows, text=text, removed_spans=coalesce("spans", array()))


def _find_candidate_docs(docs: DataFrame, repeats: PassageDedupConfig) -> DataFrame:
    """Return the documents that share a band key with another, with those `keys`. Only these are scanned again."""
    texts = docs.select(col("doc_id").cast("long"), row_key(), "text").dropna()
    schema = "row_key long, paragraph_keys array<long>, window_keys array<long>"
    band_keys = map_text_rows(
        texts.drop("doc_id"), partial(_compute_band_keys, repeats=repeats), schema
    )
    doc_keys = array_union("paragraph_keys", "window_keys").alias("keys")
    keys = checkpoint_and_release(band_keys.select("row_key", doc_keys)).select(
        "row_key", explode("keys").alias("key")
    )
    shared_keys = keys.groupBy("key").count().filter(col("count") > 1).select("key")
    collisions = (
        skew_aware_join(keys, shared_keys, "key")
        .groupBy("row_key")
        .agg(collect_set("key").alias("keys"))
    )
    return checkpoint_and_release(
        texts.join(checkpoint_and_release(collisions), "row_key")
    )


def _find_repeated_paragraphs(
    candidates: DataFrame, repeats: PassageDedupConfig
) -> DataFrame:
    schema = f"{SPAN_SCHEMA}, bands array<long>, shingles array<long>"
    paragraphs = map_text_rows(
        candidates, partial(_extract_colliding_paragraphs, repeats=repeats), schema
    )
    paragraphs = paragraphs.withColumn(
        "shingles", sort_array(array_distinct("shingles"))
    )
    paragraphs = checkpoint_and_release(
        paragraphs.withColumn("node", xxhash64("shingles"))
    )
    # Collapse all copies of a paragraph into a single graph node.
    shingle_sets = checkpoint_and_release(
        paragraphs.groupBy("node").agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            first("bands").alias("bands"),
            first("shingles").alias("shingles"),
        )
    )
    components = similar_set_components(
        shingle_sets, repeats.similarity, repeats.block_size
    )
    nodes = shingle_sets.select("node", "first_id").join(components, "node", "left")
    nodes = nodes.withColumn("component", coalesce("component", "node"))
    canonical_ids = skew_aware_join(
        nodes,
        nodes.groupBy("component").agg(F.min("first_id").alias("keeper")),
        "component",
    )
    with_canonical_id = paragraphs.join(canonical_ids.select("node", "keeper"), "node")
    return checkpoint_and_release(
        with_canonical_id.filter(col("doc_id") > col("keeper")).select(*SPAN_COLUMNS)
    )


def _find_repeated_windows(
    candidates: DataFrame, repeats: PassageDedupConfig
) -> DataFrame:
    windows = map_text_rows(
        candidates,
        partial(_extract_colliding_windows, repeats=repeats),
        f"{SPAN_SCHEMA}, words long",
    )
    doc_id_ranges = windows.groupBy("words").agg(
        F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last")
    )
    canonical_ids = checkpoint_and_release(
        doc_id_ranges.filter(col("keeper") < col("last")).drop("last")
    )
    return (
        windows.join(canonical_ids, "words")
        .filter(col("doc_id") > col("keeper"))
        .select(*SPAN_COLUMNS)
    )


def _merged(span_bounds: DataFrame) -> DataFrame:
    """Merge overlapping spans. With starts and ends sorted separately, a start after the previous end marks a gap."""
    starts, ends = col("starts"), col("ends")
    sorted_bounds = span_bounds.select(
        "doc_id",
        "row_key",
        sort_array(
            transform("bounds", lambda packed: shiftright(packed, 32).cast("int"))
        ).alias("starts"),
        sort_array(
            transform("bounds", lambda packed: (packed % (1 << 32)).cast("int"))
        ).alias("ends"),
    )
    merged_starts = F.filter(
        starts, lambda start, index: coalesce(start > get(ends, index - 1), lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, index: coalesce(get(starts, index + 1) > end, lit(True))
    )
    spans = zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return sorted_bounds.select("doc_id", "row_key", spans.alias("spans"))


def _remove_spans(text: Column, spans: Column) -> Column:
    def extract_remaining_segments(text_bytes: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(text_bytes))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )

    # The one-element array binds the bytes to a lambda variable, so they are not copied for each segment.
    return array_join(
        transform(array(text.cast("binary")), extract_remaining_segments)[0], ""
    )


class _PassageBatch:
    """The paragraphs and windows of a batch of documents, each identified by the index of its first word."""

    def __init__(self, rows: pa.RecordBatch, repeats: PassageDedupConfig):
        self.rows, self.repeats = rows, repeats
        self.words = words = Words.of(rows["text"], NON_WHITESPACE_MASK)
        self.hashes = words.hashes()
        self.line_bytes = np.union1d(
            words.byte_offsets, np.flatnonzero(words.data == ord("\n")) + 1
        )
        self.line_words = np.searchsorted(words.starts, self.line_bytes)
        self.paragraph_lines = np.flatnonzero(
            np.diff(self.line_words) >= repeats.min_words
        )
        self.paragraphs = self.line_words[self.paragraph_lines]

    @cached_property
    def windows(self) -> np.ndarray:
        return concat_ranges(
            self.words.offsets[:-1],
            np.maximum(np.diff(self.words.offsets) - self.repeats.min_words + 1, 0),
        )

    @cached_property
    def shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """The shingle hashes of the paragraphs, and their offsets."""
        width = self.repeats.shingle_words
        counts = self.line_words[self.paragraph_lines + 1] - self.paragraphs - width + 1
        return rolling_hashes(self.hashes, width)[
            concat_ranges(self.paragraphs, counts)
        ], lengths_to_offsets(counts)

    def paragraph_keys(self) -> np.ndarray:
        return (
            Banding.tuned(self.repeats.similarity, self.repeats.recall)
            .keys(*self.shingles)
            .view(np.int64)
        )

    def window_keys(self) -> np.ndarray:
        width = (self.repeats.min_words + 1) // 2
        min_hashes = sliding_reduce(
            rolling_hashes(self.hashes, width),
            self.repeats.min_words - width + 1,
            np.minimum,
        )
        return min_hashes[self.windows].view(np.int64)

    def collide(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys that any document in the batch shares with another document."""
        shared_keys = np.sort(self.rows["keys"].flatten().to_numpy())
        return shared_keys.take(np.searchsorted(shared_keys, keys), mode="clip") == keys

    def spans(
        self, first_words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> dict:
        doc_indices = offsets_to_row_indices(self.words.offsets)[first_words]
        doc_starts = self.words.byte_offsets[doc_indices]
        id_columns = {
            name: self.rows[name].take(doc_indices) for name in ("doc_id", "row_key")
        }
        return id_columns | {
            "start": (starts - doc_starts).astype(np.int32),
            "end": (ends - doc_starts).astype(np.int32),
        }


def _compute_band_keys(
    rows: pa.RecordBatch, repeats: PassageDedupConfig
) -> pa.RecordBatch:
    passages = _PassageBatch(rows, repeats)
    doc_offsets = passages.words.offsets
    bands = passages.paragraph_keys()
    min_hashes = passages.window_keys()
    is_run_start = np.ones(len(min_hashes) + 1, np.bool_)
    is_run_start[1:-1] = min_hashes[1:] != min_hashes[:-1]
    is_run_start[np.searchsorted(passages.windows, doc_offsets)] = True
    run_starts = np.flatnonzero(is_run_start[:-1])
    paragraph_keys = to_list_array(
        bands.ravel(),
        np.searchsorted(passages.paragraphs, doc_offsets) * bands.shape[1],
    )
    window_keys = to_list_array(
        min_hashes[run_starts],
        np.searchsorted(passages.windows[run_starts], doc_offsets),
    )
    return pa.record_batch(
        {
            "row_key": rows["row_key"],
            "paragraph_keys": paragraph_keys,
            "window_keys": window_keys,
        }
    )


def _extract_colliding_paragraphs(
    rows: pa.RecordBatch, repeats: PassageDedupConfig
) -> pa.RecordBatch:
    """Return the paragraphs with a colliding band key. Each span covers the whole line, including the line feed."""
    passages = _PassageBatch(rows, repeats)
    bands, lines, (shingles, offsets) = (
        passages.paragraph_keys(),
        passages.paragraph_lines,
        passages.shingles,
    )
    collision_mask = passages.collide(bands)
    columns = passages.spans(
        passages.paragraphs, passages.line_bytes[lines], passages.line_bytes[lines + 1]
    )
    columns["bands"] = to_list_array(
        bands[collision_mask], lengths_to_offsets(collision_mask.sum(axis=1))
    )
    columns["shingles"] = to_list_array(shingles.view(np.int64), offsets)
    return pa.record_batch(columns).filter(collision_mask.any(axis=1))


def _extract_colliding_windows(
    rows: pa.RecordBatch, repeats: PassageDedupConfig
) -> pa.RecordBatch:
    """Return the windows with a colliding band key. Each span extends to the next word if it is on the same line."""
    passages = _PassageBatch(rows, repeats)
    words = passages.words
    first_words = passages.windows[passages.collide(passages.window_keys())]
    next_words = first_words + repeats.min_words
    ends = np.where(
        np.isin(next_words, passages.line_words),
        words.ends[next_words - 1],
        words.starts.take(next_words, mode="clip"),
    )
    hashes = rolling_hashes(passages.hashes, repeats.min_words)[first_words]
    return pa.record_batch(
        passages.spans(first_words, words.starts[first_words], ends)
        | {"words": hashes.view(np.int64)}
    )
