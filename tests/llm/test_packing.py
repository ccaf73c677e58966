"""Test tokenization against the reference tokenizer, and packing plans against naive best-fit decreasing."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfrank.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_slots,
)
from shelfrank.llm.tokenization import TextEncoder, read_tokenizer
from tests.llm.corpora import (
    make_documents,
    random_text,
    canonical_texts_by_id,
    with_edge_case_rows,
)

SPACES = [" ", "  ", "\n", "\t", "\xa0", "\x85", "\u2003", "\u3000", "\x1c"]
PIECES = [
    *SPACES,
    "a",
    "The",
    "é",
    "×",
    "字",
    "'s",
    "'",
    "l",
    "12",
    ".",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(PIECES) | st.text(max_size=2), max_size=20).map(
    "".join
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = read_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    reference_tokenizer.encode_special_tokens = True
    return TextEncoder(tokenizer_json), reference_tokenizer


def reference_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (space for space in free_space if space >= length), default=capacity
        )
        if best_fit < capacity:
            free_space.remove(best_fit)
        free_space.append(best_fit - length)
    return sorted(free_space)


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, max_size=5))
def test_token_ids_match_reference_tokenizer(encoders, texts):
    actual = encoders[0].encode(pa.array(texts, pa.string()))
    expected = [
        encoders[1].encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids.tolist() for ids in np.split(actual.values, actual.offsets)[1:-1]
    ] == expected


@settings(deadline=None, max_examples=200)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 25)))
def test_plan_matches_reference_best_fit(histogram):
    sequence_lengths = Counter()
    placed_counts = Counter()
    for slots in plan_slots(histogram, 20):
        assert slots.first_rank == placed_counts[slots.length]
        placed_counts[slots.length] += slots.n_sequences * slots.per_sequence
        for sequence_id in range(
            slots.first_sequence, slots.first_sequence + slots.n_sequences
        ):
            assert sequence_lengths[sequence_id] == slots.offset
            sequence_lengths[sequence_id] += slots.per_sequence * slots.length
    assert placed_counts == histogram
    assert sorted(
        20 - used for used in sequence_lengths.values()
    ) == reference_best_fit(Counter(histogram).elements(), 20)


def test_plan_stays_small_for_a_trillion_pieces():
    counts = np.random.default_rng(0).integers(10**9, size=2048).tolist()
    assert len(plan_slots(dict(enumerate(counts, 1)), 2048)) < 20_000


def test_packed_sequences_preserve_all_document_tokens(spark, either_plan):
    texts = {n: random_text(n % 9 * 5, n % 18) for n in range(1, 90)}
    rows = with_edge_case_rows(texts | {95: "a " * 63 + "a", 96: random_text(9000, 0)})
    packed_df = pack_pieces(
        split_into_pieces(make_documents(spark, rows), capacity=64), capacity=64
    )
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids, *_ in assemble_sequences(packed_df).collect()
    }
    pieces = sorted(packed_df.collect())
    reconstructed = {}
    for piece in pieces:
        ids = reconstructed.setdefault(piece.doc_id, [])
        assert piece.start == len(ids) and (piece.length == 64 or piece.piece == 0)
        ids += sequences[piece.sequence_id][piece.offset :][: piece.length]

    tokenizer = Tokenizer.from_str(read_tokenizer())
    assert reconstructed == {
        doc_id: [*tokenizer.encode(text).ids, 0]
        for doc_id, text in canonical_texts_by_id(rows).items()
    }
    assert sorted(64 - len(ids) for ids in sequences.values()) == reference_best_fit(
        [p.length for p in pieces], 64
    )


def test_empty_table(spark):
    assert pack_pieces(split_into_pieces(make_documents(spark, []))).collect() == []


def test_rejects_pieces_exceeding_capacity():
    with pytest.raises(ValueError, match="between 1 and 8"):
        plan_slots({9: 1}, 8)
