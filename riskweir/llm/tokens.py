"""Vectorised tokenization of Arrow text batches, without creating a Python object per token."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from riskweir.llm.arrays import (
    GOLDEN_GAMMA,
    group_offsets,
    chunk_slices,
    expand_groups,
    mix64,
)


def _classify_byte(byte: int) -> int:
    """Map whitespace to 0, letters to A or a, digits to 9, and punctuation to itself. Non-ASCII counts as lowercase."""
    character = bytes([byte])
    if character.isspace():
        return 0
    if character.isupper():
        return ord("A")
    if character.islower() or not character.isascii():
        return ord("a")
    return ord("9") if character.isdigit() else max(byte, 1)


BYTE_CLASSES = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)

# Tokenizer lookup tables. Each maps every byte to a class; a token is a run of bytes in the same nonzero class.
WORD_BYTE_TABLE = bytes(byte_class != 0 for byte_class in BYTE_CLASSES.tolist())
ALPHANUMERIC_BYTE_TABLE = bytes(
    byte_class in b"Aa9" for byte_class in BYTE_CLASSES.tolist()
)
CHAR_CLASS_BYTE_TABLE = BYTE_CLASSES.tobytes().lower()

# Small enough for a chunk's working set to fit in the CPU cache.
_CHUNK_BYTES = 1 << 19
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Tokens:
    """Tokens for a batch of texts, stored as byte ranges ``starts`` to ``ends`` in ``data``.

    In ``data``, text i begins at ``offsets[i]`` and has a newline on either side. Its tokens run from ``bounds[i]``
    to ``bounds[i + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array, byte_table: bytes, lower_ascii: bool = False):
        encoded_texts = [
            text or b"" for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        joined = b"\n".join([b"", *encoded_texts, b"\n" * 8])
        self.data = np.frombuffer(joined.lower() if lower_ascii else joined, np.uint8)
        self.classes = np.frombuffer(joined.translate(byte_table), np.uint8)
        self.offsets = group_offsets([len(text) + 1 for text in encoded_texts]) + 1
        boundaries = np.flatnonzero(self.classes[1:] != self.classes[:-1]) + 1
        # With a single token class, every other boundary starts a token.
        start_idx = (
            slice(None, None, 2)
            if max(byte_table) == 1
            else np.flatnonzero(self.classes[boundaries] != 0)
        )
        self.starts = boundaries[start_idx]
        self.ends = boundaries[1:][start_idx]
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = self._hash_eight(self.starts, lengths)
        long_tokens = np.flatnonzero(lengths > 8)
        token_idx, block_idx = expand_groups((lengths[long_tokens] - 1) // 8)
        token_idx = long_tokens[token_idx]
        offsets = 8 * (block_idx + 1)
        np.add.at(
            hashes,
            token_idx,
            self._hash_eight(
                self.starts[token_idx] + offsets, lengths[token_idx] - offsets
            ),
        )
        return hashes

    def strings(self) -> pa.Array:
        offsets = group_offsets(self.ends - self.starts).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(self), pa.py_buffer(offsets), pa.py_buffer(self.data[self.classes != 0])
        )

    def _hash_eight(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash up to eight bytes from each start offset, together with the token's remaining length."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return mix64(
            (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts, each about ``chunk_bytes`` in size unless a single text is larger."""
    return chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, chunk_bytes
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    text_col: Column | str,
) -> Column:
    """Apply ``func`` to a text column in chunks, as an Arrow UDF. It must return one value per input text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.chunked_array(
            [func(texts[chunk]) for chunk in iter_text_chunks(texts)], return_type
        ).combine_chunks()

    # The UDF is deterministic, but marking it as such would let the optimiser copy it into filters and run it twice.
    return F.arrow_udf(
        apply_in_chunks, from_arrow_type(return_type)
    ).asNondeterministic()(text_col)
