"""Byte-level BPE encoding and decoding with tiktoken-compatible token ids."""

import base64
from collections.abc import Mapping
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode_outer

from roadpulse.llm.batches import BATCH_BYTES, map_arrays, map_texts, pieces
from roadpulse.llm.kernels.merges import Merger

# GPT-2 pre-tokenization pattern: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CACHED_PRE_TOKENS = 300_000
_MAX_CACHED_IDS = 2_000_000
# Merging has a small overhead per distinct rank, so process a typical batch as a single chunk.
_CHUNK_BYTES = 2 * BATCH_BYTES


class _Encoder(dict):
    """BPE encoder that indexes pre-tokens on first use and keeps their ids in a bounded cache."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        super().__init__()
        self._merger = Merger(ranks)
        self._pattern = regex.compile(pattern)
        self._ids = self._merger.merge([])

    def __missing__(self, pre_token: str) -> int:
        index = self[pre_token] = len(self)
        return index

    def encode(self, texts: list[str]) -> pa.Array:
        if len(self) > _CACHED_PRE_TOKENS or len(self._ids.values) > _MAX_CACHED_IDS:
            self.clear()
            self._ids = self._merger.merge([])
        splits = (self._pattern.findall(text, concurrent=False) for text in texts)
        cache_indices = [
            np.fromiter(map(self.__getitem__, split), np.int32) for split in splits
        ]
        uncached = [
            pre_token.encode() for pre_token in islice(self, len(self._ids), None)
        ]
        self._ids = pa.concat_arrays([self._ids, self._merger.merge(uncached)])
        ids = [self._ids.take(indices).values.to_numpy() for indices in cache_indices]
        return pa.array(ids, self._ids.type)


class BytePairCodec:
    """Encodes text to token ids and decodes them, row by row and without a shuffle.

    ``ranks`` maps each token's bytes to its id, which is also its merge rank, and must contain all
    256 single bytes. It is broadcast, and its size depends only on the vocabulary. There are no
    special tokens. Rows are independent, so duplicates, null ids and empty tables need no special
    handling. Other columns pass through unless they have the same name as the output column.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte."
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self._encoder = spark.sparkContext.broadcast(_Encoder(dict(ranks), pattern))
        self._tokens = spark.sparkContext.broadcast(tokens)

    def ids_of(self, text: Column | str) -> Column:
        """Encode ``text`` to token ids without truncation; null or empty text gives no ids."""
        encoder = self._encoder
        return map_texts(
            text, lambda texts: encoder.value.encode(texts), "array<int>", _CHUNK_BYTES
        )

    def bytes_of(self, ids: Column | str) -> Column:
        """Decode ``ids`` to bytes; a null array or any null or unknown id gives null."""
        tokens = self._tokens
        return map_arrays(
            ids, lambda id_lists: _decode(id_lists, tokens.value), "binary"
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of ``token_ids`` and their ``decoded`` bytes, computed in one worker."""
        encoder, tokens = self._encoder, self._tokens

        def encode_and_decode(texts: list[str]) -> pa.Array:
            ids = encoder.value.encode(texts)
            decoded = _decode(ids, tokens.value)
            return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

        return map_texts(
            text,
            encode_and_decode,
            "struct<token_ids: array<int>, decoded: binary>",
            _CHUNK_BYTES,
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize the ``text`` column of ``docs`` and add the result as ``token_ids``."""
        # The explode stops Spark from inlining and re-evaluating this UDF in each downstream UDF.
        return docs.withColumn("token_ids", explode_outer(array(self.ids_of("text"))))

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode the ``token_ids`` column of ``encoded`` and add the bytes as ``decoded``."""
        return encoded.withColumn("decoded", self.bytes_of("token_ids"))


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` vocabulary file with one base64-encoded token and its rank per line."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def _decode(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    return pa.concat_arrays(
        [_concat_tokens(chunk, tokens) for chunk in pieces(id_lists, sizes)]
    )


def _concat_tokens(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    token_bytes = tokens.take(pc.if_else(in_range, ids, None))
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
    )
