import random
import re

import pytest

from tests.support.compare import assert_rows_equal, create_df
from waymark.llm import queries
from waymark.llm.decontamination import (
    BROADCAST_BYTES,
    decontaminate,
    find_contamination,
)

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(docs, items, window_words):
    for doc_id, text in docs:
        words, hit_positions, matched_ids = split_words(text), set(), set()
        for item_id, item_text in items:
            item_words = split_words(item_text)
            n = min(window_words, len(item_words))
            ngrams = [
                item_words[start : start + n]
                for start in range(len(item_words) - n + 1)
                if n
            ]
            for start in (
                start
                for start in range(len(words))
                if words[start : start + n] in ngrams
            ):
                hit_positions.update(range(start, start + n))
                matched_ids.add("" if item_id is None else str(item_id))
        yield doc_id, len(words), len(hit_positions), sorted(hit_positions), sorted(
            matched_ids
        ), bool(hit_positions) and 20 * len(hit_positions) >= len(words)


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 2000])
def test_matches_brute_force_ngram_search(spark, broadcast_bytes):
    rng = random.Random(3)

    def make_text(n_words):
        vocabulary = [
            "a",
            "A",
            "b",
            "é",
            "É",
            "7",
            "K",
            "\N{KELVIN SIGN}",
            "x\N{NO-BREAK SPACE}y",
        ]
        words = rng.choices(vocabulary, k=n_words)
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(i, make_text(n)) for i, n in enumerate([2, 2, 3, 3, 4, 5, 9, 12], 5)]
    items += [(100, items[0][1]), (None, "rare"), (20, None), (21, "?!")]
    docs = [
        (
            i,
            make_text(rng.randrange(90))
            + rng.choice(items[:10])[1][i % 7 :]
            + make_text(i % 3),
        )
        for i in range(60)
    ]
    docs += [(None, "Rare."), (61, None), (62, ""), (63, "...")]
    result = find_contamination(
        create_df(spark, docs, DOCS),
        create_df(spark, items, ITEMS),
        4,
        broadcast_bytes=broadcast_bytes,
    )
    assert_rows_equal(result, brute_force_contamination(docs, items, 4))


def test_removes_contaminated_documents_or_spans(spark):
    items = create_df(spark, [(1, "The Answer")], ITEMS)
    at_threshold = "the answer " + "w " * 38
    below_threshold = "w " * 300_000 + "the answer"
    texts = [
        *["- Well: THE answer, is it?"] * 2,
        at_threshold,
        below_threshold,
        "the other answer",
        None,
    ]
    rows = [(doc_id, text, "own") for doc_id, text in zip([1, 1, 2, 3, 1, None], texts)]
    docs = create_df(spark, rows, f"{DOCS}, hit_words string")
    assert_rows_equal(decontaminate(docs, items), rows[3:])
    cleaned_rows = [(1, "- Well: is it?", "own")] * 2 + [
        (2, "w " * 38, "own"),
        (3, "w " * 300_000, "own"),
    ]
    assert_rows_equal(decontaminate(docs, items, "spans"), cleaned_rows + rows[4:])


def test_empty_tables(spark):
    docs = create_df(spark, [(1, "two words")], DOCS)
    items = create_df(spark, [(1, "two words")], ITEMS)
    assert_rows_equal(
        find_contamination(docs, items.limit(0)), [(1, 2, 0, [], [], False)]
    )
    assert decontaminate(docs.limit(0), items).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir, run_sql):
    expected = run_sql(queries.BENCHMARK_OVERLAP_SQL, sample_dir)
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_overlap(spark, sample_dir), expected)
