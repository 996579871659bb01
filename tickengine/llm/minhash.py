"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard similarity.

See Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (ICML 2022). An
initial permutation is applied to the shingles, and circular shifts of a second permutation produce
all signature values.

1. Compute all signatures in one pass, and keep one representative per distinct shingle set.
2. Build candidate clusters from representatives that share a band and most signature low bits.
3. Shuffle each candidate cluster's texts once, and verify its links on the full shingle sets.

Pages generated from one template collide in the same buckets without being near duplicates. Such
hot buckets are regrouped by each text's rarest shingles (prefix filtering), which misses no links;
see Bayardo et al., "Scaling Up All Pairs Similarity Search" (WWW 2007).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickengine.functions.columns import with_columns, alias_columns
from tickengine.llm.arrays import (
    sizes_to_bounds,
    list_array,
    mix,
    factorize,
    bounds_to_segment_ids,
)
from tickengine.llm.batches import (
    get_columns,
    apply_text_udf,
    temp_column_name,
    sanitize_utf8,
)
from tickengine.llm.linking import LinkPredicate, find_linked_components
from tickengine.llm.words import RollingHash, split_words
from tickengine.operators.lookup import SkewAwareLookup
from tickengine.sources.scratch import materialize

NUM_PERMUTATIONS = 512
# Shingles are hashed into a range of this size before they are permuted.
_UNIVERSE_SIZE = 1 << 20
# Sized so that the shifted values for one batch of shingles fit in the CPU cache.
_SHINGLE_BATCH_SIZE = 128
_SHINGLES_SCHEMA = pa.schema({"shingles": pa.list_(pa.int64())})
_SIGNATURE_SCHEMA = pa.schema(
    {
        "n_shingles": pa.int64(),
        "fingerprint": pa.string(),
        "bands": pa.list_(pa.int64()),
        "low_bits": pa.binary(),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    ``miss_rate`` bounds the false negative rate for a pair exactly at the ``threshold``, separately
    for banding and for the low-bit filter. ``block_bytes`` is the amount of text per block when
    verifying a candidate cluster.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-7
    block_bytes: int = 2 << 20
    seed: int = 0

    def banding(self) -> tuple[int, int]:
        """Return the count and width of the widest, then fewest, bands that meet ``miss_rate``."""
        for band_width in range(NUM_PERMUTATIONS, 0, -1):
            for num_bands in range(1, NUM_PERMUTATIONS // band_width + 1):
                if 0 <= (1 - self.threshold**band_width) ** num_bands <= self.miss_rate:
                    return num_bands, band_width
        raise ValueError(
            f"no banding finds a similarity of {self.threshold} that surely"
        )

    def most_differing_bits(self) -> int:
        """Return the low-bit Hamming distance above which a pair can safely be rejected."""
        n, p = NUM_PERMUTATIONS, (1 - self.threshold) / 2
        tails = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n, -1, -1)
        )
        return n - sum(tail <= self.miss_rate for tail in tails)


def cluster_near_duplicates(
    documents: DataFrame, rule: SimilarityConfig | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Each text is represented by its set of word shingles. Words are split on ASCII whitespace and
    A-Z is lower-cased; a text shorter than a shingle becomes a single shingle. Two texts are linked
    if their Jaccard similarity is at least the threshold. A component's id is its smallest
    ``doc_id``.

    A null or blank text has an empty set and no links. A row with a null id has no links and is
    kept. Duplicate rows get the same result, but different texts must have different ids. Texts are
    read in full, other columns are ignored, and empty input yields no rows.
    """
    rule = rule or SimilarityConfig()
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
    )
    signatures = _with_representatives(
        materialize(_build_signatures_df(texts, rule), "signatures")
    )
    search = _CandidateSearch(
        signatures.filter("doc_id = representative AND n_shingles > 0"), texts, rule
    )
    root_lookup = SkewAwareLookup(
        search.components().toDF("representative", "root"), ["representative"]
    )
    clusters = with_columns(
        root_lookup.join(signatures), component_id="coalesce(root, representative)"
    )
    kept_expr = "doc_id <=> component_id AS kept"
    return clusters.selectExpr("doc_id", "n_shingles", "component_id", kept_expr)


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityConfig | None = None
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` keeps, unchanged, with one copy of each."""
    kept_col = temp_column_name("kept")
    by_id = cluster_near_duplicates(documents, rule).groupBy(
        "doc_id", F.col("kept").alias(kept_col)
    )
    duplicate_ids = materialize(
        by_id.count().filter(f"NOT {kept_col} OR count > 1").drop("count"), "special"
    )
    duplicate_lookup = SkewAwareLookup(duplicate_ids, ["doc_id"])
    unique_rows = duplicate_lookup.join(documents, "left_anti").select(
        *get_columns(documents)
    )
    if duplicate_ids.filter(kept_col).isEmpty():
        return unique_rows
    duplicate_groups = (
        duplicate_lookup.join(documents, "inner").filter(kept_col).groupBy("doc_id")
    )
    first_row = F.first(F.struct(*get_columns(documents))).alias("row")
    return unique_rows.union(duplicate_groups.agg(first_row).select("row.*"))


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    words = split_words(texts, lower=True)
    lengths = np.minimum(words.counts, length)[words.text_of]
    starts = np.flatnonzero(words.room >= lengths)
    hashes = RollingHash(words.hashes()).at(starts, lengths[starts])
    sets = []
    for start, end in pairwise(np.searchsorted(starts, words.bounds).tolist()):
        shingles = np.sort(hashes[start:end])
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return sets


def circulant_permutations(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial and circulant permutations, the latter extended to wrap around."""
    rng = np.random.default_rng(seed)
    initial_perm, circulant_perm = (
        rng.permutation(_UNIVERSE_SIZE).astype(np.int32) for _ in range(2)
    )
    return initial_perm, np.concatenate(
        [circulant_perm, circulant_perm[: NUM_PERMUTATIONS - 1]]
    )


def compute_signatures(
    sets: list[np.ndarray], initial_perm: np.ndarray, circulant_perm: np.ndarray
) -> np.ndarray:
    """Compute the MinHash signature of each shingle set.

    Value ``k`` is the minimum of ``circulant_perm[initial_perm[shingle] + k]`` over the set.
    """
    all_shifts = sliding_window_view(circulant_perm, NUM_PERMUTATIONS)
    signatures = np.full((len(sets), NUM_PERMUTATIONS), _UNIVERSE_SIZE, np.int32)
    for signature, shingles in zip(signatures, sets, strict=True):
        positions = initial_perm[shingles % _UNIVERSE_SIZE]
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            values = all_shifts[positions[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(signature, values.min(axis=0), out=signature)
    return signatures


def _build_signatures_df(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    permutations = texts.sparkSession.sparkContext.broadcast(
        circulant_permutations(rule.seed)
    )
    compute_batch = partial(
        _compute_signature_batch,
        length=rule.shingle_words,
        banding=rule.banding(),
        permutations=permutations,
    )
    return texts.select(
        "doc_id",
        F.inline(F.array(apply_text_udf("text", _SIGNATURE_SCHEMA, compute_batch))),
    )


def _compute_signature_batch(
    texts: pa.Array, length: int, banding: tuple[int, int], permutations: Broadcast
) -> dict:
    sets = shingle_sets(texts, length)
    signatures = compute_signatures(sets, *permutations.value)
    num_bands, band_width = banding
    positional_hashes = mix(signatures + (np.arange(NUM_PERMUTATIONS) << 32))[
        :, : num_bands * band_width
    ]
    band_keys = (
        positional_hashes.reshape(len(sets), num_bands, band_width)
        .sum(axis=2)
        .view(np.int64)
    )
    return {
        "n_shingles": [len(shingles) for shingles in sets],
        "fingerprint": [
            xxhash.xxh3_128_hexdigest(shingles) if len(shingles) else None
            for shingles in sets
        ],
        "bands": list_array(np.arange(len(sets) + 1) * num_bands, band_keys.ravel()),
        "low_bits": [row.tobytes() for row in np.packbits(signatures & 1, axis=1)],
    }


def _with_representatives(signatures: DataFrame) -> DataFrame:
    """Add ``representative``, the smallest ``doc_id`` with an identical shingle set."""
    by_fingerprint = signatures.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    id_ranges = by_fingerprint.agg(
        *alias_columns(first="min(doc_id)", last="max(doc_id)")
    )
    duplicates = materialize(id_ranges.filter("first < last").drop("last"), "copies")
    joined = SkewAwareLookup(duplicates, ["fingerprint"]).join(signatures)
    return with_columns(joined, representative="IF(first < doc_id, first, doc_id)")


@dataclass(frozen=True)
class _CandidateSearch:
    """Similarity search over the signatures in ``representatives``. Each step returns components."""

    representatives: DataFrame
    texts: DataFrame
    rule: SimilarityConfig

    def components(self) -> DataFrame:
        banded = self.representatives.selectExpr(
            "explode(bands) AS group", "doc_id", "low_bits"
        )
        candidates = self._families(
            banded, settle_crowd=self._families_by_rare_shingles
        )
        return self._confirmed(
            candidates,
            lambda doc_ids: self._confirmed(self._families_by_rare_shingles(doc_ids)),
        )

    def _families(
        self, grouped: DataFrame, settle_crowd: Callable | None = None
    ) -> DataFrame:
        """Build candidate clusters by comparing signature low bits within each ``group``."""
        shared_buckets = (
            grouped.groupBy("group").count().filter("count > 1").select("group")
        )
        members = SkewAwareLookup(
            materialize(shared_buckets, "buckets"), ["group"]
        ).join(grouped, "left_semi")
        make_predicate = partial(
            _make_low_bit_predicate, most_differing=self.rule.most_differing_bits()
        )
        # Low bits are far smaller than texts, so shrink the blocks to keep a similar row count.
        block_bytes = self.rule.block_bytes // 16
        payloads = members.withColumnRenamed("low_bits", "payload")
        return find_linked_components(
            payloads, make_predicate, block_bytes, settle_crowd
        )

    def _confirmed(
        self, candidates: DataFrame, settle_crowd: Callable | None = None
    ) -> DataFrame:
        """Find the components within each candidate cluster using exact Jaccard similarity."""
        memberships = candidates.selectExpr(
            "explode(array(node, root)) AS doc_id", "root AS group"
        )
        cluster_lookup = SkewAwareLookup(
            materialize(memberships.distinct(), "families"), ["doc_id"]
        )
        members = cluster_lookup.join(
            self.texts.toDF("doc_id", "payload"), "inner"
        ).filter("payload <> ''")
        make_predicate = partial(_make_jaccard_predicate, rule=self.rule)
        return find_linked_components(
            members, make_predicate, self.rule.block_bytes, settle_crowd
        )

    def _families_by_rare_shingles(self, doc_ids: DataFrame) -> DataFrame:
        """Build candidate clusters by prefix filtering.

        Similar sets differ in only a few shingles, so their rarest shingles must overlap.
        """
        id_lookup = SkewAwareLookup(materialize(doc_ids, "crowd"), ["doc_id"])
        shingle_struct = apply_text_udf(
            "text", _SHINGLES_SCHEMA, partial(_listed, length=self.rule.shingle_words)
        )
        group_col = F.explode(shingle_struct["shingles"]).alias("group")
        shingles = materialize(
            id_lookup.join(self.texts, "left_semi").select("doc_id", group_col), "sets"
        )
        doc_frequencies = materialize(
            shingles.groupBy("group").count().filter("count > 1"), "holders"
        )
        ranked = with_columns(
            SkewAwareLookup(doc_frequencies, ["group"]).join(shingles),
            rank="dense_rank() OVER (PARTITION BY doc_id ORDER BY count NULLS FIRST, group)",
            size="count(*) OVER (PARTITION BY doc_id)",
        )
        max_missing = f"size - floor({self.rule.threshold} * size)"
        prefixes = ranked.filter(f"count > 1 AND rank <= {max_missing} + 1")
        signatures = id_lookup.join(self.representatives, "left_semi")
        return self._families(
            prefixes.join(signatures, "doc_id").select("group", "doc_id", "low_bits")
        )


def _listed(texts: pa.Array, length: int) -> dict:
    return {
        "shingles": [
            shingles.view(np.int64) for shingles in shingle_sets(texts, length)
        ]
    }


def _make_low_bit_predicate(low_bits: pa.Array, most_differing: int) -> LinkPredicate:
    bits = np.frombuffer(b"".join(low_bits.to_pylist()), np.uint64).reshape(
        len(low_bits), -1
    )
    return (
        lambda index, candidates: np.bitwise_count(bits[candidates] ^ bits[index]).sum(
            1
        )
        <= most_differing
    )


def _make_jaccard_predicate(texts: pa.Array, rule: SimilarityConfig) -> LinkPredicate:
    """Build an exact Jaccard similarity predicate.

    Only each set's differences from the majority set are compared, since these are small.
    """
    sets = shingle_sets(texts, rule.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    set_ids, shingles = _diff_from_majority(sets, sizes)
    diff_counts = np.bincount(set_ids, minlength=len(sets))
    is_shared = np.bincount(shingles)[shingles] > 1
    set_ids, (shingles, unique_shingles) = set_ids[is_shared], factorize(
        shingles[is_shared]
    )
    threshold = Fraction(rule.threshold).limit_denominator(1_000_000)

    def is_linked(index: int, candidates: np.ndarray) -> np.ndarray:
        diff_mask = np.zeros(len(unique_shingles), bool)
        diff_mask[shingles[set_ids == index]] = True
        shared_diff_counts = np.bincount(
            set_ids[diff_mask[shingles]], minlength=len(sets)
        )[candidates]
        symmetric_diff = (
            diff_counts[index] + diff_counts[candidates] - 2 * shared_diff_counts
        )
        intersection = (sizes[index] + sizes[candidates] - symmetric_diff) // 2
        union = np.maximum(intersection + symmetric_diff, 1)
        return threshold.denominator * intersection >= threshold.numerator * union

    return is_linked


def _diff_from_majority(
    sets: list[np.ndarray], sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return paired set and shingle ids where a set has a minority shingle or lacks a majority one."""
    set_ids, (shingles, _) = bounds_to_segment_ids(sizes_to_bounds(sizes)), factorize(
        np.concatenate(sets)
    )
    is_majority = 2 * np.bincount(shingles) > len(sets)
    majority_shingles = np.flatnonzero(is_majority)
    majority_mask = is_majority[shingles]
    is_missing = np.ones((len(sets), len(majority_shingles)), bool)
    is_missing[
        set_ids[majority_mask],
        np.searchsorted(majority_shingles, shingles[majority_mask]),
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    return np.append(set_ids[~majority_mask], missing_rows), np.append(
        shingles[~majority_mask], majority_shingles[missing_cols]
    )
