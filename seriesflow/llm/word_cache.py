"""Batch tokenization with a word-level cache, so each distinct word is looked up once per batch."""

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

REMEMBERED_BYTES = 32 << 20
TRAILING_PUNCTUATION = b".,;:!?#$%&*"

# UTF-8 lead bytes that can start a non-ASCII whitespace character.
_UNICODE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"
_UNSURE, _SPACE, _SOLID, _MARK = range(4)


class WordCache:
    """Cache of packed token ids by word, cleared whenever it exceeds `REMEMBERED_BYTES`."""

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]]) -> None:
        self._encode = encode
        self._words = self._ids = pa.array([], pa.binary())

    def spell(self, texts: pa.ListArray) -> list[bytes]:
        """Return the packed token ids of each text, given as a list of words. Only cache misses are encoded."""
        if self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._words = self._ids = pa.array([], pa.binary())
        words = texts.flatten().dictionary_encode()
        dictionary_indices = pc.index_in(self._words, words.dictionary)
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[dictionary_indices.drop_null()] = np.flatnonzero(
            dictionary_indices.is_valid()
        )

        new_words = words.dictionary.filter(cache_indices < 0)
        new_ids = pa.array(
            self._encode(new_words.to_numpy(zero_copy_only=False).tolist()), pa.binary()
        )
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, new_ids])
        encoded = pa.ListArray.from_arrays(
            texts.offsets, self._ids.take(cache_indices).take(words.indices)
        )
        return pc.binary_join(encoded, pa.scalar(b"")).to_pylist()


def split_words(texts: list[bytes]) -> pa.ListArray:
    """Split texts losslessly, only at boundaries where common pre-tokenizers also split.

    Splits occur before the last whitespace character preceding other text, also after it unless it is a plain
    space, and between a letter and `TRAILING_PUNCTUATION`. A segment may still contain several pre-tokens.
    """
    content = b"".join(texts)
    byte_classes = np.frombuffer(
        content.translate(bytes(map(_classify_byte, range(256)))), np.uint8
    )
    padded = np.frombuffer(b"\0\0" + content, np.uint8)
    data, lag1, lag2 = padded[2:], padded[1:], padded
    spaces = np.flatnonzero(
        (byte_classes[:-1] == _SPACE) & (byte_classes[1:] >= _SOLID)
    )
    punctuation = np.flatnonzero(byte_classes == _MARK)
    text_offsets = np.cumsum([0, *map(len, texts)])

    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[text_offsets] = is_boundary[spaces] = is_boundary[
        spaces[data[spaces] != ord(" ")] + 1
    ] = True
    is_boundary[
        punctuation[_build_ends_in_letter_table()[lag2[punctuation], lag1[punctuation]]]
    ] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(content)],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(offsets, text_offsets).astype(np.int32), words
    )


def split_ids(ids: np.ndarray, end_indices: np.ndarray) -> Iterator[bytes]:
    """Split an array of token ids at `end_indices` and pack each segment into bytes."""
    packed = ids.tobytes()
    offsets = [0, *(end_indices * ids.itemsize).tolist()]
    return map(packed.__getitem__, map(slice, offsets, offsets[1:]))


def _classify_byte(byte: int) -> int:
    if bytes([byte]).isspace():
        return _SPACE
    if byte in TRAILING_PUNCTUATION:
        return _MARK
    return _SOLID if byte > 32 and byte not in _UNICODE_SPACE_LEADS else _UNSURE


@cache
def _build_ends_in_letter_table() -> np.ndarray:
    """Build a lookup table of byte pairs ending in a one- or two-byte letter that stays a letter when lowercased."""
    table = np.zeros((256, 256), bool)
    for letter in (
        chr(code).encode() for code in range(0x800) if chr(code).lower().isalpha()
    ):
        table[letter[0] if len(letter) == 2 else slice(None), letter[-1]] = True
    return table
