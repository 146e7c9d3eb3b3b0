"""Tokenise and hash batches of text without allocating a Python object per word."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillwater.llm.arrays import sizes_to_offsets, concat_ranges

SPACE = ord(" ")

_CHUNK, _LONG_WORD = 8, 64
_CHUNK_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(_CHUNK + 1)], np.uint64
)


def _build_translation_table(separators: str) -> bytes:
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


# Byte translation tables that lowercase A-Z and replace word separators with spaces. Non-ASCII
# characters are always treated as word characters.
_ASCII = [chr(code) for code in range(128)]
SPLIT_ON_WHITESPACE = _build_translation_table(string.whitespace)
SPLIT_ON_PUNCTUATION = _build_translation_table(
    "".join(char for char in _ASCII if not char.isalnum())
)
SPLIT_ON_NON_LETTERS = _build_translation_table(
    "".join(char for char in _ASCII if not char.isalpha())
)


def to_utf8_buffer(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[bytes, np.ndarray]:
    """Wrap each text in ``before`` and ``after``, and return one UTF-8 buffer with text offsets."""
    texts = texts.cast(pa.large_string())
    if before or after:
        prefix, suffix, separator = (
            pa.scalar(part, texts.type) for part in (before, after, "")
        )
        texts = pc.binary_join_element_wise(prefix, texts, suffix, separator)
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span in a buffer, based only on the span's bytes."""
    chunks = np.ndarray(len(data) + 1, "<u8", data + bytes(_CHUNK), strides=(1,))
    seeds = lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashes = mix64(seeds ^ (chunks[starts] & _CHUNK_MASKS[np.minimum(lengths, _CHUNK)]))
    pending = np.flatnonzero(lengths > _CHUNK)
    for offset in range(_CHUNK, _LONG_WORD, _CHUNK):
        n_remaining = lengths[pending] - offset
        chunk = (
            chunks[starts[pending] + offset]
            & _CHUNK_MASKS[np.minimum(n_remaining, _CHUNK)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[n_remaining > _CHUNK]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


class Words:
    """A batch of tokenised texts, with words stored as spans of one normalised buffer.

    Text ``i`` starts at byte ``text_starts[i]`` and contains words ``offsets[i]:offsets[i + 1]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        data, self.text_starts = to_utf8_buffer(texts, after=" ")
        self.data = data.translate(translation_table)
        is_word_byte = np.frombuffer(self.data, np.uint8) != SPACE
        bounds = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = bounds[::2].copy()
        self.lengths = bounds[1::2] - bounds[::2]
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)

    def ngram_hashes(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word n-gram hashes and each text's offset into them.

        A non-empty text with fewer than ``n`` words produces a single n-gram of all its words.
        """
        word_hashes = self.hashes()
        ngram_counts = np.maximum(self.counts - n + 1, np.minimum(self.counts, 1))
        offsets = sizes_to_offsets(ngram_counts)
        ngram_starts = concat_ranges(self.offsets[:-1], ngram_counts)
        hashes = word_hashes[ngram_starts]
        for step in range(1, n):
            complete_idx = offsets[:-1][(self.counts > 0) & (self.counts <= step)]
            next_hashes = mix64(hashes) + word_hashes.take(
                ngram_starts + step, mode="clip"
            )
            next_hashes[complete_idx] = hashes[complete_idx]
            hashes = next_hashes
        return hashes, offsets
