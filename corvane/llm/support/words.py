"""Vectorised word tokenisation and hashing for Arrow batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

WHITESPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Hashes of the start and end tokens. The leading space keeps these tokens distinct from any word.
START_TOKEN_HASH = np.uint64(xxh64_intdigest(b" start"))
END_TOKEN_HASH = np.uint64(xxh64_intdigest(b" end"))


@dataclass(frozen=True)
class WordSpans:
    """Byte offsets of the words in a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. The words of text ``t`` start at index ``firsts[t]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of ``window_size`` words within a single text."""
        positions = np.arange(len(self.starts))
        return positions[
            positions + window_size <= np.repeat(self.firsts[1:], self.counts)
        ]

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words into distinct binary values and an index for each word."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = to_binary_array(self.data, offsets)
        words = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        return words.dictionary.cast(pa.binary()), words.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        dictionary, codes = self.encoded()
        vocabulary = dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[codes]

    def marked_hashes(
        self, n_start_tokens: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Concatenate the word hashes of all texts, padded with start and end tokens.

        Each text gets ``n_start_tokens`` start tokens and one end token. Returns the hashes, each
        token's text index, and its position within the padded text.
        """
        lengths = self.counts + n_start_tokens + 1
        text_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        positions = (
            np.arange(len(text_indices)) - (np.cumsum(lengths) - lengths)[text_indices]
        ).astype(np.int32)
        tokens = np.where(positions < n_start_tokens, START_TOKEN_HASH, END_TOKEN_HASH)
        tokens[
            (positions >= n_start_tokens) & (positions < lengths[text_indices] - 1)
        ] = self.hashes()
        return tokens, text_indices, positions


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_texts(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Concatenate texts into one buffer and return it with the text boundary offsets.

    Each text is wrapped in ``before`` and ``after``. Nulls are treated as empty strings.
    """
    filled = texts.cast(pa.binary()).fill_null(b"")
    wrapped = pc.binary_join_element_wise(before, filled, after, b"")
    offsets = np.append(
        0, np.cumsum(pc.binary_length(wrapped).to_numpy(), dtype=np.int64)
    )
    return wrapped.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def byte_mask(data: bytes, values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that appear in ``values``."""
    return np.frombuffer(
        data.translate(bytes(byte in values for byte in range(256))), bool
    )


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> WordSpans:
    """Split texts into words on the bytes in ``separators``, which must include a space."""
    data, offsets = concat_texts(texts, after=b" ")
    boundaries = np.flatnonzero(np.diff(byte_mask(data, separators), prepend=True))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))


def split_normalized_words(texts: pa.Array, digits: bool) -> WordSpans:
    """Split texts into lowercase words of letters, combining marks and, optionally, digits.

    Each Han character is treated as a separate word.
    """
    digit_class = r"\p{N}" if digits else ""
    han_or_separator = rf"(\p{{Han}})|[^\p{{L}}\p{{M}}{digit_class}\x00-\x7f]"
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), han_or_separator, r" \1 "
    )
    is_word_char = str.isalnum if digits else str.isalpha
    return split_words(
        normalized, bytes(byte for byte in range(128) if not is_word_char(chr(byte)))
    )


def longer_ngrams(shorter: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Compute the (n + 1)-gram hash ending at each token from the n-gram hashes in ``shorter``."""
    prefix_hashes = np.roll(shorter, 1)
    return (prefix_hashes << 1 | prefix_hashes >> 63) ^ tokens


def count_pairs(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, code) pairs in ascending order, with their counts."""
    pairs, counts = np.unique(
        text_indices.astype(np.int64) << 32 | codes, return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to distribute unsigned 64-bit values uniformly."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
