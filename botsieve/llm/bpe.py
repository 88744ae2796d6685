"""Byte-level BPE encoding and decoding. Both run in a single pass with no shuffle.

Each task pre-tokenizes about 1 MB of text at a time and encodes each distinct pre-token once, using a minimal
perfect hash lookup for whole tokens and heap-based merging over a linked list of bytes otherwise. The vocabulary is
broadcast; its size is independent of the corpus.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from botsieve.llm.frames import column
from botsieve.llm.pretokens import (
    to_binary_array,
    to_bytes_and_offsets,
    split_pretokens,
)
from botsieve.llm.text import null_to_empty
from botsieve.llm.vocabulary import Vocabulary
from botsieve.llm.workers import ship_library

TOKEN_IDS_SCHEMA = "token_ids ARRAY<INT>"
DECODED_SCHEMA = "decoded BINARY"

# Approximate number of text bytes or token ids processed at once. A longer text gets its own slice.
SLICE_SIZE = 1 << 20


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    decode: bool = False,
) -> DataFrame:
    """Replace the text column with ``token_ids``. Special token strings are encoded as plain text.

    If ``decode`` is set, the same task also adds the output of ``decode_ids``, avoiding a second Python worker.

    Null or empty text produces no ids, and invalid UTF-8 is replaced with U+FFFD. Duplicate rows are preserved. Other
    columns pass through unless an output column has the same name. Empty input returns an empty DataFrame.
    """

    def encode_slice(texts: pa.BinaryArray, vocab: Vocabulary) -> list[pa.Array]:
        ids = encode_batch(texts, vocab)
        return [ids, decode_batch(ids, vocab)] if decode else [ids]

    text = F.make_valid_utf8(null_to_empty(column(text_col))).cast("binary")
    passthrough_cols = [
        name for name in docs.columns if name.lower() != text_col.lower()
    ]
    return _convert_in_slices(
        docs,
        passthrough_cols,
        text,
        encode_slice,
        vocabulary,
        f"{TOKEN_IDS_SCHEMA}, {DECODED_SCHEMA}" if decode else TOKEN_IDS_SCHEMA,
    )


def decode_ids(
    encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, which is valid UTF-8 unless the ids were split mid-character.

    A null id array decodes to empty bytes, and an out-of-vocabulary id makes the row's result null. Other columns
    pass through unless the output column has the same name.
    """

    def decode_slice(ids: pa.ListArray, vocab: Vocabulary) -> list[pa.Array]:
        return [decode_batch(ids, vocab)]

    return _convert_in_slices(
        encoded,
        encoded.columns,
        F.coalesce(column(ids_col), F.array()),
        decode_slice,
        vocabulary,
        DECODED_SCHEMA,
    )


def encode_batch(texts: pa.BinaryArray, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode a batch of UTF-8 texts into lists of token ids."""
    pretokens, text_bounds = split_pretokens(texts.cast(pa.large_binary()))
    dict_encoded = pretokens.dictionary_encode()
    id_bytes, offsets = to_bytes_and_offsets(
        vocabulary.encode(dict_encoded.dictionary).take(dict_encoded.indices)
    )
    ids = id_bytes.view(np.int32)
    return pa.ListArray.from_arrays(offsets[text_bounds] // ids.itemsize, ids)


def decode_batch(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.BinaryArray:
    """Decode each list of token ids to bytes, or to null if it contains an unknown id."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = vocabulary.tokens.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
    )
    content, offsets = to_bytes_and_offsets(tokens)
    list_offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
    unknown_indices = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
    all_known = np.diff(np.searchsorted(unknown_indices, list_offsets)) == 0
    return pc.if_else(
        all_known,
        to_binary_array(content, offsets[list_offsets]).cast(pa.binary()),
        None,
    )


def _convert_in_slices(
    df: DataFrame,
    passthrough_cols: list[str],
    source: Column,
    convert: Callable[[pa.Array, Vocabulary], list[pa.Array]],
    vocabulary: Vocabulary,
    result_schema: str,
) -> DataFrame:
    """Return ``passthrough_cols`` plus the converted ``source``. Slicing keeps memory use independent of batch size."""
    ship_library(df.sparkSession)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    result_type = StructType.fromDDL(result_schema)
    passthrough_cols = [
        name for name in passthrough_cols if name.lower() not in result_type.names
    ]
    input_df = df.select(
        *(
            column(name).alias(f"carried_{i}")
            for i, name in enumerate(passthrough_cols)
        ),
        source.alias("source"),
    )
    schema = StructType(input_df.schema.fields[:-1] + result_type.fields)

    def convert_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["source"]
            sizes = (
                pc.list_value_length(values)
                if pa.types.is_list(values.type)
                else pc.binary_length(values)
            )
            split_indices = 1 + np.flatnonzero(
                np.diff(np.cumsum(sizes.to_numpy(), dtype=np.int64) // SLICE_SIZE)
            )
            for start, end in pairwise([0, *split_indices.tolist(), len(batch)]):
                *passthrough_arrays, source_slice = batch.slice(
                    start, end - start
                ).columns
                yield pa.record_batch(
                    passthrough_arrays + convert(source_slice, broadcast_vocab.value),
                    schema.names,
                )

    return input_df.mapInArrow(convert_batches, schema).toDF(
        *passthrough_cols, *result_type.names
    )
