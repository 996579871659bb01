"""Encode large batches of text as token IDs using a ``tokenizers`` vocabulary file."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tickengine.llm.arrays import sizes_to_bounds, concat_ranges, segment_sums
from tickengine.llm.batches import iter_chunks, release_memory
from tickengine.llm.words import TextBatch

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_PUNCTUATION = "\n!,.:;?"
# The tokenizer is fastest on inputs of about this size.
_ENCODE_BYTES = 4 << 10


class BatchEncoder:
    """A faster, batched equivalent of ``Tokenizer.encode(text, add_special_tokens=False).ids``.

    A byte-level tokenizer always starts a new token at the space before a word and at the
    punctuation after it. Texts are split at these boundaries and the pieces are deduplicated, so
    each is encoded only once per batch. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        tokenizer = self._tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = tokenizer.get_added_tokens_decoder()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._cuts_at_spaces = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                t.lstrip or t.rstrip or " " in t.content for t in added_tokens.values()
            )
        )
        self._begins_word = np.arange(256) > ord(" ")
        self._begins_word[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(t.content.encode()[0] for t in added_tokens.values()),
            ]
        ] = 0
        self._punctuation = "".join(
            set(_PUNCTUATION).difference(*map(str, added_tokens.values()))
        )
        token_sizes = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        token_sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self._token_bytes = np.bincount(
            list(token_sizes), list(token_sizes.values())
        ).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, Iterator[np.ndarray]]:
        """Return per-text token counts and an iterator of uint32 ID arrays (empty for nulls)."""
        if not self._cuts_at_spaces:
            ids_per_text = [self._ids(text.as_py() or "") for text in texts]
            return np.array([len(ids) for ids in ids_per_text]), iter(ids_per_text)
        unique_pieces, indexed_chunks = self._numbered_pieces(texts)
        release_memory()
        ids, id_bounds = self._encode_pieces(unique_pieces)
        id_counts = np.diff(id_bounds)

        def iter_token_ids() -> Iterator[np.ndarray]:
            for indices, bounds in indexed_chunks:
                counts = id_counts[indices]
                offsets = sizes_to_bounds(counts)[bounds[1:-1]]
                yield from np.split(
                    ids[concat_ranges(id_bounds[indices], counts)], offsets
                )

        lengths = [
            segment_sums(id_counts[indices], bounds)
            for indices, bounds in indexed_chunks
        ]
        return np.concatenate(lengths), iter_token_ids()

    def _numbered_pieces(self, texts: pa.Array) -> tuple[pa.Array, list[tuple]]:
        """Return the unique pieces and, per chunk, the dictionary indices and text bounds."""
        split_chunks = [
            self._pieces(TextBatch(texts[chunk])) for chunk in iter_chunks(texts)
        ]
        pieces, bounds = zip(*split_chunks, strict=True)
        encoded = pa.chunked_array(pieces).dictionary_encode().combine_chunks()
        indices = np.split(
            encoded.indices.to_numpy(), np.cumsum([*map(len, pieces)])[:-1]
        )
        return encoded.dictionary, list(zip(indices, bounds, strict=True))

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")

    def _pieces(self, texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
        """Split texts at word boundaries and return the pieces and each text's piece range."""
        is_boundary = np.zeros(len(texts.bytes) + 1, bool)
        spaces = np.flatnonzero(texts.bytes[:-1] == ord(" "))
        is_boundary[spaces] = self._begins_word[texts.bytes[spaces + 1]]
        if self._punctuation:
            after_letter = texts.matches("[A-Za-z]")[:-1]
            is_boundary[1:-1] |= (
                after_letter & texts.matches(f"[{self._punctuation}]")[1:]
            )
        is_boundary[texts.bounds] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = pa.py_buffer(offsets), texts.buffer
        pieces = pa.StringArray.from_buffers(len(offsets) - 1, *buffers)
        return pieces, np.searchsorted(offsets, texts.bounds)

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all pieces and each piece's bounds within them.

        Pieces that start with a space and a word are encoded together with the preceding pieces.
        Their boundaries are then recovered from the byte lengths of the tokens.
        """
        texts = TextBatch(pieces)
        starts = texts.bounds[:-1]
        second_bytes = texts.bytes[np.minimum(starts + 1, texts.bounds[1:] - 1)]
        can_merge = (texts.bytes[starts] == ord(" ")) & self._begins_word[second_bytes]
        can_merge &= np.diff(starts // _ENCODE_BYTES, prepend=-1) == 0
        offsets = [*starts[~can_merge].tolist(), len(texts.data)]
        runs = (
            texts.data[start:end].decode() for start, end in pairwise([0, *offsets])
        )
        ids = np.concatenate([self._ids(run) for run in runs])
        return ids, np.searchsorted(
            sizes_to_bounds(self._token_bytes[ids]), texts.bounds
        )
