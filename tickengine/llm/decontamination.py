"""Detect and remove benchmark contamination using a broadcast index of benchmark n-grams."""

from collections.abc import Iterator
from functools import partial, reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tickengine.functions.columns import alias_columns
from tickengine.llm.arrays import list_array, merge_ranges, concat_ranges
from tickengine.llm.batches import (
    iter_chunks,
    get_columns,
    apply_text_udf,
    temp_column_name,
    sanitize_utf8,
    with_struct_fields,
)
from tickengine.llm.spans import without_spans
from tickengine.llm.words import LOWER_ALPHANUMERIC, RollingHash, WordBatch, split_words
from tickengine.operators.lookup import SkewAwareLookup
from tickengine.sources.scratch import materialize

WINDOW_WORDS = 10
BROADCAST_BYTES = 128 << 20

# Per-window overhead on top of its text: a hash, two offsets and its prefilter slots.
_OVERHEAD_BYTES = 48
_SPAN_TYPE = pa.struct(
    dict.fromkeys(["first_word", "end_word", "start", "end"], pa.int64())
)
_MATCHES_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)


class Benchmark:
    """Benchmark items (``item_id``, ``text``) that must not appear in training documents.

    Both sides are tokenized into words: A-Z is lowercased, and non-alphanumeric ASCII characters
    are separators. A window is ``window_words`` consecutive words of an item, or the whole item if
    it is shorter. A document word matches if it falls within any occurrence of a window.

    At most ``broadcast_bytes`` of windows are broadcast at a time. A benchmark that fits needs one
    pass over the documents and no shuffle; a larger one needs one pass per partition.

    Null and empty texts have no words, on either side. Duplicate items count once, and an item
    with a null id still matches but is not listed. Each document is checked independently and in
    full, so duplicate rows get the same result and empty input gives empty output. An empty
    benchmark matches nothing. Output columns replace input columns of the same name.
    """

    def __init__(
        self,
        items: DataFrame,
        window_words: int = WINDOW_WORDS,
        broadcast_bytes: int = BROADCAST_BYTES,
    ):
        if window_words < 1:
            raise ValueError("a window needs at least one word")
        self._windows = materialize(_windows(items, window_words), "benchmark")
        self._parts = _compute_num_partitions(self._windows, broadcast_bytes)

    def find_in(self, documents: DataFrame, column: str = "text") -> DataFrame:
        """Add ``n_words``, the matched word count ``n_hit`` and a ``contaminated`` flag.

        Also adds ``item_ids``, the matched items sorted as strings, and ``spans``, the ordered
        matches as word (``first_word``, ``end_word``) and code point (``start``, ``end``) offsets.
        """
        scanned, matches = self._scan(documents, column)
        span_lengths = F.transform(
            matches["spans"], lambda span: span["end_word"] - span["first_word"]
        )
        fields = F.struct(
            matches["n_words"].alias("n_words"),
            F.aggregate(
                span_lengths, F.lit(0).cast("bigint"), lambda acc, x: acc + x
            ).alias("n_hit"),
            (F.size(matches["spans"]) > 0).alias("contaminated"),
            matches["item_ids"].alias("item_ids"),
            matches["spans"].alias("spans"),
        )
        return with_struct_fields(scanned, fields).drop(scanned.columns[-1])

    def drop_documents(self, documents: DataFrame, column: str = "text") -> DataFrame:
        """Drop contaminated rows and return the rest unchanged."""
        scanned, matches = self._scan(documents, column)
        return scanned.where(F.size(matches["spans"]) == 0).select(
            *get_columns(documents)
        )

    def remove_spans(self, documents: DataFrame, column: str = "text") -> DataFrame:
        """Remove the matched spans from each text, keeping all rows."""
        scanned, matches = self._scan(documents, column)
        cleaned = scanned.withColumn(
            column, without_spans(sanitize_utf8(column), matches["spans"])
        )
        return cleaned.select(*get_columns(documents))

    def _scan(self, documents: DataFrame, column: str) -> tuple[DataFrame, Column]:
        """Return ``documents`` with a matches column appended, and a reference to that column."""
        matches_col = temp_column_name("hits")
        scanned = documents.select(
            "*",
            F.explode(F.array(_matches_column(column, self._broadcast(0)))).alias(
                matches_col
            ),
        )
        if self._parts == 1:
            return scanned, F.col(matches_col)

        join_key = temp_column_name("digest")
        extra_matches_col = temp_column_name("more")
        digest = F.sha2(sanitize_utf8(column), 256).alias(join_key)
        extra_matches = reduce(
            DataFrame.union, self._scan_other_parts(documents, column, digest)
        )
        agg_exprs = [
            F.flatten(F.collect_list(field)).alias(field)
            for field in ("spans", "item_ids")
        ]
        matches_by_digest = materialize(
            extra_matches.groupBy(join_key).agg(
                F.struct(*agg_exprs).alias(extra_matches_col)
            ),
            "hits",
        )
        spans, item_ids = (
            F.concat(
                F.col(matches_col)[field],
                F.coalesce(F.col(extra_matches_col)[field], F.array()),
            )
            for field in ("spans", "item_ids")
        )
        matches = F.struct(
            F.col(matches_col)["n_words"].alias("n_words"),
            F.arrow_udf(_merge_spans, from_arrow_type(pa.list_(_SPAN_TYPE)))(
                spans
            ).alias("spans"),
            F.sort_array(F.array_distinct(item_ids)).alias("item_ids"),
        )
        joined = SkewAwareLookup(matches_by_digest, [join_key]).join(
            scanned.select("*", digest)
        )
        return joined.select(
            *get_columns(documents), matches.alias(matches_col)
        ), F.col(matches_col)

    def _scan_other_parts(
        self, documents: DataFrame, column: str, digest: Column
    ) -> Iterator[DataFrame]:
        """For each partition after the first, yield the matches of each distinct matching text."""
        for partition_id in range(1, self._parts):
            broadcast_index = self._broadcast(partition_id)
            matches = documents.select(
                digest, F.inline(F.array(_matches_column(column, broadcast_index)))
            )
            yield materialize(matches.where("size(spans) > 0").distinct(), "hits")
            broadcast_index.destroy()

    def _broadcast(self, partition_id: int) -> Broadcast:
        table = self._windows.where(
            _window_partition_id(self._parts) == partition_id
        ).toArrow()
        return self._windows.sparkSession.sparkContext.broadcast(
            _build_hash_index(table)
        )


def _windows(items: DataFrame, length: int) -> DataFrame:
    """Return the distinct (``item_id``, ``window``) pairs, with window words joined by spaces."""

    def extract_windows(texts: pa.Array) -> dict:
        words = split_words(texts, LOWER_ALPHANUMERIC, lower=True)
        tokenized = list_array(
            words.bounds, words.texts.slices(words.starts, words.ends)
        ).to_pylist()
        return {
            "windows": [
                [
                    " ".join(tokens[i : i + length])
                    for i in range(max(len(tokens) - length, 0) + 1)
                ]
                for tokens in tokenized
            ]
        }

    extracted = apply_text_udf(
        "text", pa.schema({"windows": pa.list_(pa.string())}), extract_windows
    )
    item_id = F.col("item_id").cast("string").alias("item_id")
    pairs = items.select(item_id, F.explode(extracted["windows"]).alias("window"))
    return pairs.where("window <> ''").distinct()


def _window_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("window", "item_id"), F.lit(num_partitions))


def _compute_num_partitions(windows: DataFrame, max_bytes: int) -> int:
    """Find a partition count where each partition fits in ``max_bytes`` or has only one window."""
    size_expr = (
        f"octet_length(window) + coalesce(octet_length(item_id), 0) + {_OVERHEAD_BYTES}"
    )
    num_partitions = 1
    while True:
        partition_sizes = windows.groupBy(_window_partition_id(num_partitions)).agg(
            *alias_columns(size=f"sum({size_expr})", windows="count(*)")
        )
        largest_size = (
            partition_sizes.where("windows > 1").agg(F.max("size")).first()[0] or 0
        )
        if largest_size <= max_bytes:
            return num_partitions
        num_partitions = num_partitions * largest_size // max_bytes + 1


def _build_hash_index(table: pa.Table) -> dict:
    """Index the distinct windows in hash order, with a prefilter on the low bits of the hash."""
    windows = table.group_by("window").aggregate([("item_id", "list")])
    phrases = windows["window"].cast(pa.large_string()).combine_chunks()
    hashes = np.empty(len(phrases), np.uint64)
    lengths = set()
    for chunk in iter_chunks(phrases):
        words = split_words(phrases[chunk])
        hashes[chunk] = RollingHash(words.hashes()).at(words.bounds[:-1], words.counts)
        lengths.update(words.counts.tolist())
    occupied = np.zeros(16 << len(hashes).bit_length(), bool)
    occupied[hashes & (len(occupied) - 1)] = True
    order = np.argsort(hashes)
    return {
        "lengths": sorted(lengths),
        "occupied": occupied,
        "hashes": hashes[order],
        "phrases": phrases.take(order),
        "item_ids": windows["item_id_list"].combine_chunks().take(order),
    }


def _matches_column(column: str, broadcast_index: Broadcast) -> Column:
    return apply_text_udf(
        column, _MATCHES_SCHEMA, partial(_find_matches, broadcast=broadcast_index)
    )


def _find_matches(texts: pa.Array, broadcast: Broadcast) -> dict:
    index = broadcast.value
    words = split_words(texts, LOWER_ALPHANUMERIC, lower=True)
    starts, ends, entries = np.hstack(
        [np.empty((3, 0), int), *_find_occurrences(words, index)]
    )

    span_starts, span_ends = merge_ranges(starts, ends)
    positions = words.position(span_starts)
    fields = [
        positions,
        positions + span_ends - span_starts,
        *words.character_spans(span_starts, span_ends - 1),
    ]
    spans = pa.StructArray.from_arrays(fields, fields=_SPAN_TYPE)

    text_indices, entries = np.unique(
        np.stack([words.text_of[starts], entries]), axis=1
    )
    item_ids: list[set] = [set() for _ in range(len(texts))]
    for text_index, ids in zip(
        text_indices, index["item_ids"].take(entries), strict=True
    ):
        item_ids[text_index].update(ids.as_py())
    return {
        "n_words": words.counts,
        "spans": list_array(np.searchsorted(span_starts, words.bounds), spans),
        "item_ids": [sorted(ids - {None}) for ids in item_ids],
    }


def _find_occurrences(words: WordBatch, index: dict) -> Iterator[np.ndarray]:
    """Yield the stacked starts, ends and index entries of all matches for each window length.

    Candidates are compared by text to rule out hash collisions.
    """
    rolling_hash = RollingHash(words.hashes())
    occupied = index["occupied"]
    for length in index["lengths"]:
        hashes = rolling_hash.everywhere(length)
        starts = np.flatnonzero(occupied[(hashes & (len(occupied) - 1)).view(np.int64)])
        starts = starts[words.room[starts] >= length]
        lower_bounds = np.searchsorted(index["hashes"], hashes[starts], "left")
        candidate_counts = (
            np.searchsorted(index["hashes"], hashes[starts], "right") - lower_bounds
        )
        starts = np.repeat(starts, candidate_counts)
        entries = concat_ranges(lower_bounds, candidate_counts)
        is_match = pc.equal(
            words.phrases(starts, length), index["phrases"].take(entries)
        )
        yield np.stack([starts, starts + length, entries])[
            :, is_match.to_numpy(zero_copy_only=False)
        ]


def _merge_spans(all_spans: pa.Array) -> pa.Array:
    """Sort each span list and merge overlaps, since several partitions can match the same words."""

    def merge(spans: list[dict]) -> list[dict]:
        merged: list[dict] = []
        for span in sorted(spans, key=itemgetter("first_word")):
            if not merged or merged[-1]["end_word"] <= span["first_word"]:
                merged.append(span)
            elif merged[-1]["end_word"] < span["end_word"]:
                merged[-1].update(end_word=span["end_word"], end=span["end"])
        return merged

    return pa.array(map(merge, all_spans.to_pylist()), all_spans.type)
