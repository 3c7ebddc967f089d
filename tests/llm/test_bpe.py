"""Tests for byte-level BPE using tiktoken, a brute-force reference and round trips."""

import os
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pytest
import tiktoken
from pyspark.sql.functions import lit

from roadpulse.llm import bpe
from roadpulse.llm.bpe import SPLIT_PATTERN, BytePairCodec, read_ranks
from roadpulse.llm.kernels.merges import Merger, RankQueue
from roadpulse.llm.queries import VOCABULARY_FILE
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    generate_sentence,
    table,
    create_documents_df,
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


@pytest.fixture(scope="module")
def codec(spark, ranks):
    return BytePairCodec(spark, ranks)


def reference_bpe_encode(pre_token, ranks):
    parts = [pre_token] if pre_token in ranks else [bytes([byte]) for byte in pre_token]
    while pairs := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


def test_rank_queue_yields_each_bucket_once_in_rank_order():
    rng, queue = Random(1), RankQueue()
    ranks = [rng.choice([0, 255, 256, rng.randrange(200_000)]) for _ in range(500)]
    for positions in np.array_split(np.arange(500), 7):
        queue.push(np.array(ranks)[positions], positions)
    assert [(rank, sorted(bucket)) for rank, bucket in queue.drain()] == [
        (rank, [i for i in range(500) if ranks[i] == rank])
        for rank in sorted(set(ranks))
    ]


@pytest.mark.parametrize("seed", range(10))
def test_merger_matches_brute_force_when_merge_enables_lower_rank(seed):
    rng = Random(seed)
    tokens = {bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)}
    tokens = rng.sample(sorted(tokens | {b"a", b"b"}), len(tokens) + 2)
    ranks = {token: 100 * rank for rank, token in enumerate(tokens)}
    pre_tokens = [bytes(rng.choices(b"aab", k=size)) for size in range(80)]
    assert Merger(ranks).merge(pre_tokens).to_pylist() == [
        reference_bpe_encode(p, ranks) for p in pre_tokens
    ]


def test_encoder_cache_is_cleared_when_full(ranks, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHED_PRE_TOKENS", 30)
    encoder = bpe._Encoder(ranks, SPLIT_PATTERN)
    texts = [generate_sentence(Random(i), 20) for i in range(6)]
    encoded_individually = [encoder.encode([text])[0].as_py() for text in texts]
    assert len(encoder) < 60
    assert encoded_individually == encoder.encode(texts).to_pylist()


def test_text_is_encoded_once_when_token_ids_are_reused(spark, codec, capsys):
    codec.decode(codec.encode(create_documents_df(spark, [(1, "a")]))).explain()
    assert capsys.readouterr().out.count("cast(text") == 1


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks, codec):
    rng = Random(2)
    alphabet = [
        *"aZé'sд語9²½ \t\n\r\x0b\x1c\x1f\x85\xa0\u2028\u200b\u0301!🙂",
        "'ll",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_sentence(rng, 500),
        "".join(rng.choices("etaoin", k=30_000)),
        "=" * 9000,
    ]
    texts += ["".join(rng.choices(alphabet, k=40)) for _ in range(300)]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    docs_df = create_documents_df(spark, rows).withColumns(
        {"token_ids": lit("x"), "decoded": lit(1)}
    )
    reference_encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    docs_df = docs_df.withColumn("trip", codec.round_trip("text"))
    results = codec.decode(codec.encode(docs_df)).collect()
    assert len(results) == len(rows)
    for row in results:
        assert row.token_ids == reference_encoding.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
        assert row.trip == (row.token_ids, row.decoded)
    assert codec.decode(codec.encode(docs_df.limit(0))).isEmpty()


def test_out_of_vocabulary_ids_decode_to_null(spark, ranks, codec):
    token_id_lists = [
        None,
        [],
        [ranks[b"\xff"], ranks[b"a"]],
        [5, -1],
        [len(ranks)],
        [None],
    ]
    decoded_df = codec.decode(
        table(spark, "n int, token_ids array<int>", enumerate(token_id_lists)).coalesce(
            1
        )
    )
    assert collect_column_by_id(decoded_df, "decoded") == [
        None,
        b"",
        b"\xffa",
        None,
        None,
        None,
    ]


def test_vocabulary_must_cover_all_bytes(spark):
    with pytest.raises(ValueError, match="every single byte"):
        BytePairCodec(spark, {b"a": 0})
