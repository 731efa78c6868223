import random
import zlib
from collections import defaultdict
from itertools import accumulate
from math import inf

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.support.compare import assert_rows_equal, create_df, collect_rows
from waymark.llm import queries
from waymark.llm.bin_completion import BinCompletion, RemainingLengths
from waymark.llm.encoders import load_encoder, pack_ids
from waymark.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from waymark.llm.tokenizer_files import tokenizer_path
from waymark.llm.word_memo import WordCache


def brute_force_min_bins(lengths, capacity):
    best = [(1, 0)] + [(inf, 0)] * (2 ** len(lengths) - 1)
    for subset, (n_bins, used) in enumerate(best):
        for i, length in enumerate(lengths):
            if not subset >> i & 1:
                candidate = (
                    (n_bins, used + length)
                    if used + length <= capacity
                    else (n_bins + 1, length)
                )
                best[subset | 1 << i] = min(best[subset | 1 << i], candidate)
    return best[-1][0]


def assert_contiguous(placements, capacity):
    """Assert that the (sequence_id, offset, length) placements in each sequence are contiguous and fit ``capacity``."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for spans in sequences.values():
        *starts, end = accumulate((length for _, length in spans), initial=0)
        assert starts == [offset for offset, _ in spans] and end <= capacity


def test_bin_completion_is_optimal_and_can_beat_best_fit():
    rng, n_improved = random.Random(0), 0
    for _ in range(400):
        capacity = rng.choice([10, 21, 100])
        low, high = rng.choice([(1, capacity), (capacity // 5, capacity // 2)])
        lengths = [rng.randint(low, high) for _ in range(rng.randint(1, 10))]
        bins = BinCompletion(lengths, capacity, inf).solve()
        assert sorted(length for bin_items in bins for length in bin_items) == sorted(
            lengths
        )
        assert max(map(sum, bins)) <= capacity and len(bins) == brute_force_min_bins(
            lengths, capacity
        )
        n_improved += len(bins) < len(RemainingLengths(lengths, capacity).best_fit())
    assert n_improved >= 5


@pytest.mark.parametrize("effort", [0, 50, 100_000])
def test_any_search_budget_packs_all_items_no_worse_than_best_fit(effort):
    lengths = np.random.default_rng(0).integers(400, 1000, 3000)
    bins = BinCompletion(lengths, 2048, effort).solve()
    best_fit = RemainingLengths(lengths, 2048).best_fit()
    assert (
        sorted(length for bin_items in bins for length in bin_items) == sorted(lengths)
        and max(map(sum, bins)) <= 2048
    )
    assert (
        len(bins) < len(best_fit) if effort == 100_000 else len(bins) <= len(best_fit)
    )


def test_full_word_cache_does_not_change_results():
    cache = WordCache(lambda word: word.upper().encode(), max_words=2)
    assert cache(b"a b\tc \n a c") == b"ABCAC" and len(cache) == 2


def test_per_word_encoding_matches_tokenizer_on_mixed_characters():
    path = tokenizer_path("word_bpe_49k.json")
    rng = random.Random(0)
    encoder = load_encoder(path)
    tokenizer = Tokenizer.from_file(path)
    pools = [
        "  ",
        "sStTelI",
        ".,'!<|",
        ["<|endoftext|>", "'ll", "\r\n"],
        [*map(chr, range(0x250))],
        "Σ\u0301\u2003한",
    ]
    text = "".join(
        rng.choice(pool)
        for pool in rng.choices(pools, [20, 40, 10, 1, 30, 2], k=200_000)
    )
    assert isinstance(encoder, WordCache) and encoder(text.encode()) == pack_ids(
        tokenizer.encode(text).ids
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sequences_preserve_tokens_of_edge_case_documents(spark, name):
    texts = [
        None,
        "",
        " \n",
        "It's  ΟΔΟΣ é ́x\x0b12\x1c3 <|endoftext|>漢字",
        "word " * 3000,
        "x" * 5000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    docs = create_df(
        spark, [(*row, "own") for row in rows], "doc_id long, text string, piece string"
    )
    packed = pack_pieces(
        tokenize_and_chunk(docs, tokenizer_path(name), max_tokens=50, end_id=7),
        50,
        group_pieces=30,
    )
    assert_contiguous(
        collect_rows(packed.select("sequence_id", "offset", "length")), 50
    )

    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, _, ids in collect_rows(assemble_sequences(packed))
    }
    placements = collect_rows(
        packed.select("doc_id", "start", "sequence_id", "offset", "length")
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenized_docs = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [7])
        for doc_id, text in rows
    ]
    assert_rows_equal(
        [
            (doc_id, start, sequences[sequence_id][offset : offset + length])
            for doc_id, start, sequence_id, offset, length in placements
        ],
        [
            (doc_id, start, ids[start : start + 50])
            for doc_id, ids in tokenized_docs
            for start in range(0, len(ids), 50)
        ],
    )


def test_invalid_lengths_and_empty_tables(spark):
    pieces = create_df(
        spark, [(None, "a"), (0, "b"), (11, "c")], "length int, offset string"
    )
    assert_rows_equal(
        pack_pieces(pieces, 10), [(None, None, None), (0, None, None), (11, None, None)]
    )
    assert queries.build_packing_plan(
        create_df(spark, [], "doc_id long, text string")
    ).isEmpty()


def test_query_packs_all_tokens_into_fewest_sequences(spark, sample_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in collect_rows(
        queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    ):
        ids = np.array(
            tokenizer.encode(text, add_special_tokens=False).ids + [0], "<u4"
        )
        for chunk_index, chunk in enumerate(np.split(ids, range(2048, len(ids), 2048))):
            expected.append(
                (doc_id, chunk_index, 2048 * chunk_index, len(chunk), zlib.crc32(chunk))
            )
    result = collect_rows(queries.packed_documents(spark, sample_dir))
    assert_rows_equal([row[:5] for row in result], expected)
    assert_contiguous([(row[5], row[6], row[3]) for row in result], 2048)
    assert (
        len({row[5] for row in result})
        == RemainingLengths([row[3] for row in result], 2048).fewest_bins()
    )
