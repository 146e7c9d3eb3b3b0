"""Encode batches of texts with a public tokenizer, producing exactly the same ids as its library.

Texts are split at boundaries that no token crosses. The resulting segments repeat often in natural
text, so each worker caches them and tokenizes only cache misses, in batches of similar byte size.
This is several times faster, and a long text needs no more memory than many short ones.
"""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillwater.llm.arrays import (
    balanced_slices,
    sizes_to_offsets,
    concat_ranges,
    reduce_rows,
)
from tillwater.llm.batches import PerWorker
from tillwater.llm.words import SPACE, to_utf8_buffer

MAX_VOCABULARY_BYTES = 64 << 20

_ENCODE_BYTES = 32 << 10
_CACHE_BYTES = 32 << 20

# Sets of delimiters to split before, ordered from the most aggressive to no splitting.
_DELIMITER_CANDIDATES = (b" \n,.!?", b" \n", b" ", b"")
# A candidate is used only if it preserves both the pre-tokens and the token ids of this text.
_PROBE_TEXT = (
    " One of the words, in a line.\nIt's 12 345,6 (or so)!\n\n  Indented:\ttab \n e.g.!? a.b,c "
    "two  three   hard\N{NO-BREAK SPACE} \N{IDEOGRAPHIC SPACE} wide ΟΔΟΣ Σ e "
    "\N{COMBINING ACUTE ACCENT} 中文 字 😀 ?\n\n\nx\n"
)


class _TokenizersModel:
    """An adapter for a ``.json`` vocabulary from the Hugging Face tokenizers library."""

    prefix = ""

    def __init__(self, vocabulary: bytes):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.unusual_tokens = [token.content for token in added_tokens]

    def encode(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def pre_tokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


class _SentencePieceModel:
    """An adapter for a SentencePiece ``.model``. Its dummy prefix replaces the input's leading space."""

    prefix = " "

    def __init__(self, vocabulary: bytes):
        self._model = SentencePieceProcessor(model_proto=vocabulary)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        decoded = (
            piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").lstrip(" ")
            for piece in pieces
        )
        self.unusual_tokens = [text for text in decoded if " " in text]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode([text[1:] for text in texts], num_threads=1)

    def pre_tokens(self, text: str) -> list[str]:
        return self._model.encode(text[1:], out_type=str)


_MODELS = {".json": _TokenizersModel, ".model": _SentencePieceModel}


def find_segment_offsets(
    data: bytes, offsets: np.ndarray, delimiters: bytes
) -> np.ndarray:
    """Return segment offsets, splitting where whitespace begins or punctuation follows a letter."""
    codes = np.frombuffer(data, np.uint8)
    delimiter_mask = data.translate(bytes(code in delimiters for code in range(256)))
    is_boundary = np.append(np.frombuffer(delimiter_mask, bool), False)
    positions = np.flatnonzero(is_boundary)
    prev1, prev2, prev3 = (
        codes.take(positions - lag, mode="clip") for lag in (1, 2, 3)
    )
    # Non-ASCII whitespace is two UTF-8 bytes starting with C2, or three starting with E1 to E3.
    after_unicode_space = (prev1 >= 0x80) & (
        (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    after_letter = (prev1 | 0x20 >= ord("a")) & (prev1 | 0x20 <= ord("z"))
    is_boundary[positions] = (
        after_letter
        | (codes[positions] <= SPACE) & (prev1 > SPACE) & ~after_unicode_space
    )
    # Don't split off a single trailing space: it would be an empty input to SentencePiece.
    last_positions = offsets[offsets > 0] - 1
    is_boundary[last_positions[codes[last_positions] == SPACE]] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """A tokenizer with a size-bounded cache of encoded segments."""

    def __init__(self, vocabulary: bytes, suffix: str, memo_bytes: int = _CACHE_BYTES):
        self._model = _MODELS[suffix](vocabulary)
        self._memo_bytes = memo_bytes
        self._known = pa.array([], pa.string())
        self._sizes = np.empty(0, np.int32)
        self._ids = np.empty(0, np.uint8)
        self.cut_before = next(filter(self._is_safe, _DELIMITER_CANDIDATES), b"")

    def _is_safe(self, delimiters: bytes) -> bool:
        model = self._model
        probe = _PROBE_TEXT + "".join(
            f"a {token} a{token}\n" for token in model.unusual_tokens
        )
        full_text = model.prefix + probe
        segments = self._split(pa.array([probe]), delimiters)[0].to_pylist()
        pre_tokens_match = list(
            chain(*map(model.pre_tokens, segments))
        ) == model.pre_tokens(full_text)
        return pre_tokens_match and [
            list(chain(*model.encode(segments)))
        ] == model.encode([full_text])

    def _split(self, texts: pa.Array, delimiters: bytes) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened segments of all texts and the per-text offsets into them."""
        data, text_offsets = to_utf8_buffer(texts, before=self._model.prefix)
        segment_offsets = find_segment_offsets(data, text_offsets, delimiters)
        buffers = pa.py_buffer(segment_offsets.astype(np.int32)), pa.py_buffer(data)
        segments = pa.StringArray.from_buffers(len(segment_offsets) - 1, *buffers)
        return segments, np.searchsorted(segment_offsets, text_offsets)

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        cache_idx, offsets = self._look_up(texts)
        return reduce_rows(np.add, self._sizes[cache_idx], offsets)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets into them."""
        cache_idx, offsets = self._look_up(texts)
        sizes = self._sizes[cache_idx]
        ids = self._ids[concat_ranges(sizes_to_offsets(self._sizes)[cache_idx], sizes)]
        return ids.astype("<u4"), sizes_to_offsets(sizes)[offsets]

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's cache index and the per-text offsets, encoding any cache misses."""
        self._make_room()
        segments, offsets = self._split(texts, self.cut_before)
        segments = segments.dictionary_encode()
        dict_idx = (
            pc.index_in(self._known, value_set=segments.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_idx = np.full(len(segments.dictionary), -1)
        cache_idx[dict_idx[dict_idx >= 0]] = np.flatnonzero(dict_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._known) + np.arange(len(misses))
        self._learn(segments.dictionary.take(misses))
        return cache_idx[segments.indices.to_numpy()], offsets

    def _learn(self, segments: pa.Array) -> None:
        sizes, ids = [self._sizes], [self._ids]
        for batch in balanced_slices(
            pc.binary_length(segments).to_numpy(), _ENCODE_BYTES
        ):
            encoded = self._model.encode(segments[batch].to_pylist())
            sizes.append(np.fromiter(map(len, encoded), np.int32))
            new_ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
            ids.append(new_ids.astype(np.min_scalar_type(new_ids.max(initial=0))))
        self._known = pa.concat_arrays([self._known, segments])
        self._sizes, self._ids = np.concatenate(sizes), np.concatenate(ids)

    def _make_room(self) -> None:
        # Frequent segments tend to be cached early, so evict the newest entries first.
        while len(self._known) and (
            self._known.nbytes + self._sizes.nbytes + self._ids.nbytes
            > self._memo_bytes
        ):
            n_retained = len(self._known) * 3 // 4
            self._known, self._sizes = (
                self._known[:n_retained],
                self._sizes[:n_retained],
            )
            self._ids = self._ids[: self._sizes.sum()]


def get_tokenizer_path(file_name: str) -> str:
    """Return the path of a vocabulary file in the ``$TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def broadcast_encoder(spark: SparkSession, tokenizer_path: str) -> PerWorker:
    """Broadcast a local ``.json`` or ``.model`` file to build one ``Encoder`` per worker."""
    path = Path(tokenizer_path)
    if path.suffix not in _MODELS:
        raise ValueError(
            f"Expected a tokenizers .json or a SentencePiece .model file: {path}"
        )
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"A vocabulary may have at most {MAX_VOCABULARY_BYTES} bytes: {path}"
        )
    return PerWorker(spark, Encoder, path.read_bytes(), path.suffix)
