r"""Split a batch of texts into pre-tokens, which byte-level BPE encodes independently. Equivalent to matching

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Pre-token boundaries depend only on the surrounding characters, so all boundaries in a batch are found with
vectorized operations, without allocating a Python object per pre-token.
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

OTHER, LETTER, NUMBER, SPACE = range(4)
CHAR_CLASS_PREDICATES = {
    LETTER: pc.utf8_is_alpha,
    NUMBER: pc.utf8_is_numeric,
    SPACE: pc.utf8_is_space,
}
SURROGATES = slice(0xD800, 0xE000)
# Arrow classifies these four control characters as whitespace, but Unicode does not.
SEPARATOR_CONTROLS = slice(0x1C, 0x20)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


def split_pretokens(
    texts: pa.LargeBinaryArray,
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split UTF-8 texts into a flat array of pre-tokens, returned with the offsets that delimit each text in it."""
    content, text_offsets = to_bytes_and_offsets(texts)
    character_offsets = _character_offsets(content)
    text_bounds = np.searchsorted(character_offsets, text_offsets)
    code_points = np.frombuffer(content.tobytes().decode().encode("utf-32-le"), "<u4")
    starts = _starts(code_points, text_bounds)
    return to_binary_array(content, character_offsets[starts]), np.searchsorted(
        starts, text_bounds
    )


def to_bytes_and_offsets(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the array's data buffer and the offsets that delimit each value."""
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``to_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _character_offsets(utf8: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(utf8 & 0xC0 != 0x80), len(utf8))


def _starts(code_points: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    char_classes = _build_char_class_table()[code_points]
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_bounds] = True
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # The last whitespace character before non-whitespace is its own pre-token; a plain space prefixes the next instead.
    is_last_space = (
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_start[:-2] |= is_last_space
    is_start[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    text_ends = text_bounds[np.searchsorted(text_bounds, apostrophes, "right")]
    for contraction in CONTRACTIONS:
        match_starts = apostrophes[apostrophes + len(contraction) <= text_ends]
        for offset, char in enumerate(contraction):
            match_starts = match_starts[code_points[match_starts + offset] == ord(char)]
        is_start[match_starts + 1] = False
        is_start[match_starts + len(contraction)] = True
    return np.flatnonzero(is_start)


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class, using Arrow's Unicode version."""
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    code_points = np.delete(np.arange(len(table), dtype="<u4"), SURROGATES)
    utf8 = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = to_binary_array(utf8, _character_offsets(utf8)).cast(pa.large_string())
    for char_class, predicate in CHAR_CLASS_PREDICATES.items():
        table[code_points[predicate(characters).to_numpy(zero_copy_only=False)]] = (
            char_class
        )
    table[SEPARATOR_CONTROLS] = OTHER
    return table
