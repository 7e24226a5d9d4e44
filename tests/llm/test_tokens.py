from collections import defaultdict
from itertools import accumulate
from math import ceil
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import GroupedData
from tokenizers import Tokenizer

from moodwire.llm import tokenization
from moodwire.llm.packing import (
    PackingRules,
    assemble_sequences,
    pack_documents,
    vector_best_fit,
)
from moodwire.llm.token_files import (
    TokenPartReader,
    read_token_files,
    write_token_files,
)
from moodwire.llm.tokenization import DocumentEncoder
from tests.helpers import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

EDGE_CASE_FRAGMENTS = [
    *" \t\n\v\f\r\x1c\x85\xa0\u0301aΣİß1.'",
    "'s",
    "<|endoftext|>",
    "word",
]


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map("".join)
)
def test_word_cache_preserves_token_ids(encoder, plain_ids, text):
    assert encoder.encode(text.encode()).tolist() == plain_ids(text)


def test_plain_word_ids_match_full_tokenizer(encoder, plain_ids):
    text = " ".join(
        f"{chr(code)}Éx{chr(code)}" + end for code in range(600) for end in " .,!"
    )
    assert encoder.encode(text.encode()).tolist() == plain_ids(text)


def test_model_is_called_once_per_normalized_word(encoder, plain_ids):
    word_encoder = tokenization._CachingWordEncoder(
        encoder.definition.value, encoder.id_type
    )
    word_encoder._model = Mock(wraps=word_encoder._model)
    for text in [
        "Harbour,",
        "harbour",
        "HARBOUR!",
        "harbour.",
        "Été?",
        "été",
        "ÉTÉ",
        "été:",
    ]:
        ids = np.frombuffer(word_encoder.encode(text.encode()), encoder.id_type)
        assert ids.tolist() == plain_ids(text)[:-1]
    assert len(word_encoder._model.method_calls) == 2


def test_cache_eviction_preserves_token_ids(encoder, plain_ids, monkeypatch):
    assert tokenization.encodes_words_independently(encoder.definition.value)
    monkeypatch.setattr(tokenization, "_MAX_CACHED_WORDS", 50)
    for text in (prose(25_000, seed) for seed in range(2)):
        assert encoder.encode(text.encode()).tolist() == plain_ids(text)


def test_long_words_count_towards_cache_byte_limit(monkeypatch):
    monkeypatch.setattr(tokenization, "_MAX_CACHED_BYTES", 10_000)
    cache = tokenization._WordCache(lambda word: word[-2:])
    for word in (b"%01000d" % number for number in range(100)):
        assert cache[word] == word[-2:]
        assert sum(map(len, cache)) <= 10_000 + len(word)


def test_frequent_word_survives_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenization, "_MAX_CACHED_WORDS", 50)
    encode = Mock(side_effect=bytes.upper)
    cache = tokenization._WordCache(encode)
    for number in range(500):
        assert (cache[b"the"], cache[b"rare%d" % number]) == (
            b"THE",
            b"RARE%d" % number,
        )
        assert len(cache) <= 51
    assert encode.call_count == 501


def test_whitespace_preserving_tokenizer_encodes_whole_text(spark, tokenizer_dir):
    path = str(tokenizer_dir / "byte_bpe_50k.json")
    text = "Two  words\n"
    bpe_encoder = DocumentEncoder.load(spark, path, end_id=70_000)
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert bpe_encoder.encode(text.encode()).tolist() == [*expected, 70_000]


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ({}, [0, 1, 1, 1]),
        ({"rule": "dot_product"}, [0, 1, 1, 1]),
        ({"max_documents": 2}, [0, 1, 1, 0]),
        ({"max_attention": 40}, [0, 1, 2, 1]),
        ({"weights": (0, 0, 1)}, [0, 1, 1, 0]),
    ],
)
def test_best_fit_respects_capacities_and_weights(changes, expected):
    sequences, _ = vector_best_fit(
        np.array([7, 5, 4, 1]), PackingRules(max_tokens=10, **changes)
    )
    assert sequences.tolist() == expected


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
def test_best_fit_stays_within_capacity_and_is_near_optimal(rule):
    lengths = -np.sort(
        -np.random.default_rng(0).lognormal(6.5, 1, 3000).astype(int).clip(1, 3000)
    )
    strict_rules = PackingRules(max_documents=5, max_attention=3000**2, rule=rule)
    sequences, _ = vector_best_fit(lengths, strict_rules)
    for demand, capacity in zip(
        (lengths, lengths**0, lengths**2), strict_rules.capacity()
    ):
        assert np.bincount(sequences, demand).max() == capacity

    sequences, _ = vector_best_fit(lengths, PackingRules(rule=rule))
    assert sequences.max() + 1 <= 1.003 * ceil(lengths.sum() / 4096)


def test_packs_each_token_once_regardless_of_partitioning(spark, encoder, plain_ids):
    rows = EDGE_CASE_TEXTS + [(100 + n, prose(3 * n, n)) for n in range(80)]
    rows += [(20, "a " * 511), (21, "a " * 512)]
    docs = documents(spark, rows)
    rules = PackingRules(max_tokens=512)
    packed_df = pack_documents(docs, encoder, rules, pieces_per_pool=300)
    pieces = packed_df.collect()

    expected = [
        (
            doc_id,
            start // 512,
            start,
            len(ids[start : start + 512]),
            ids[start : start + 512],
        )
        for doc_id, ids in ((doc_id, plain_ids(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 512)
    ]
    assert_rows_equal(
        [(*piece[:4], unpack_token_ids(piece.ids)) for piece in pieces], expected
    )
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == len(sequences[piece.sequence_id]) <= 512 - piece.length
        sequences[piece.sequence_id] += unpack_token_ids(piece.ids)

    repacked_df = assemble_sequences(
        pack_documents(docs.repartition(3), encoder, rules, 300)
    )
    assert {
        row.sequence_id: unpack_token_ids(row.ids) for row in repacked_df.collect()
    } == sequences


def test_pool_of_full_length_pieces_is_emitted_in_small_batches(
    spark, encoder, monkeypatch
):
    monkeypatch.setattr(
        GroupedData, "applyInArrow", lambda grouped, function, schema: function
    )
    pack_pool = pack_documents(documents(spark, [(1, "word")]), encoder)
    ids = np.arange(4096, dtype=encoder.id_type)
    piece = {
        "piece": 0,
        "start": 0,
        "length": len(ids),
        "ids": ids.tobytes(),
        "pool": 0,
    }
    pool = pa.Table.from_pylist([{"doc_id": doc_id, **piece} for doc_id in range(1000)])

    batches = list(pack_pool(reversed(pool.to_batches(300))))
    assert max(batch.nbytes for batch in batches) < 3 * 2**20
    packed = pa.Table.from_batches(batches).to_pydict()
    assert packed["doc_id"] == packed["sequence_id"] == list(range(1000))
    assert set(packed["ids"]) == {ids.astype("<u4").tobytes()}


def test_token_files_round_trip_in_doc_id_order(
    spark, many_tasks, encoder, plain_ids, tmp_path
):
    rows = EDGE_CASE_TEXTS + [(1000 - n, prose(n, n)) for n in range(100)]
    # Simulate a partial file left by a task that failed mid-write.
    (tmp_path / "part-000001-unfinished.tokens").write_bytes(b"\xff")
    manifest = write_token_files(
        documents(spark, rows), encoder, str(tmp_path)
    ).collect()

    rows.sort(key=lambda row: (row[0] is None, row[0], (row[1] or "").encode()))
    encoded = [plain_ids(text) for _, text in rows]
    starts = list(accumulate(map(len, encoded), initial=0))
    stored_rows = read_token_files(spark, str(tmp_path)).collect()
    expected = [
        (row[0], start, len(ids), ids) for row, start, ids in zip(rows, starts, encoded)
    ]
    assert_rows_equal(
        [(*row[:3], unpack_token_ids(row.ids)) for row in stored_rows], expected
    )

    assert len(manifest) > 4
    for part in manifest:
        doc_start, doc_end = part.document_base, part.document_base + part.n_documents
        tokens = np.memmap(tmp_path / f"{part.name}.tokens", "<u2", "r")
        offsets = np.memmap(tmp_path / f"{part.name}.offsets", "<u8", "r")
        assert tokens.tolist() == [
            token for ids in encoded[doc_start:doc_end] for token in ids
        ]
        assert (offsets + part.token_base).tolist() == starts[doc_start : doc_end + 1]


def test_reader_rejects_truncated_token_file(tmp_path):
    for suffix, values in (("tokens", [1]), ("offsets", [0, 9]), ("doc_ids", [1])):
        np.array(values, "<u8").tofile(tmp_path / f"part.{suffix}")
    with pytest.raises(OSError, match="not as long"):
        TokenPartReader(str(tmp_path), "part", "<u2")
