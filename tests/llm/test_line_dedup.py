import random

import pytest

from tests.support.compare import assert_rows_equal, create_df
from waymark.llm.line_dedup import dedup_lines

DOCS_SCHEMA = "doc_id long, text string"


def edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        previous, row = row, [i]
        for j, b in enumerate(second, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (a != b)))
    return row[-1]


def brute_force_dedup(docs, max_edits):
    seen_lines = set()
    for doc_id, text in sorted(docs):
        output_lines, lines = [], text.split("\n")
        for line in lines:
            matches = (
                edit_distance(line, seen) <= max_edits
                for seen in seen_lines
                if abs(len(seen) - len(line)) <= max_edits
            )
            if not line.strip() or not any(matches):
                output_lines.append(line)
            seen_lines |= {line} if line.strip() else set()
        yield doc_id, "\n".join(output_lines), sum(
            bool(line.strip()) for line in lines
        ), len(lines) - len(output_lines)


def make_mutated_corpus(seed: int, base_length: int):
    """Generate documents by applying up to three random edits to base lines drawn from a small alphabet."""
    rng, alphabet = random.Random(seed), "ab é𝄞"
    base_lines = [
        "".join(rng.choices(alphabet, k=size))
        for size in (1, 2, 5, 16, 17, 18, 33, base_length)
    ]

    def make_line():
        text = rng.choice(base_lines)
        for _ in range(rng.randrange(4)):
            pos = rng.choice([0, len(text), rng.randint(0, len(text))])
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    return [
        (doc_id, "\n".join(make_line() for _ in range(5)))
        for doc_id in rng.sample(range(-50, 50), 40)
    ]


@pytest.mark.parametrize("max_edits, longest", [(0, 40), (1, 70), (2, 20)])
def test_matches_all_pairs_comparison(spark, max_edits, longest):
    docs = make_mutated_corpus(max_edits, longest)
    assert_rows_equal(
        dedup_lines(create_df(spark, docs, DOCS_SCHEMA).repartition(3), max_edits),
        brute_force_dedup(docs, max_edits),
    )


def test_detects_single_edit_at_any_position_and_in_long_lines(spark):
    rng = random.Random(1)
    short_line, long_line = (
        "".join(rng.choices("abcdefgh ", k=size)) for size in (300, 400_000)
    )
    variants = [
        short_line[:pos] + inserted + short_line[pos + n_deleted :]
        for pos in range(301)
        for inserted, n_deleted in (("", 1), ("#", 0), ("#", 1))
    ]
    two_edits = long_line[:1000] + "##" + long_line[1002:]
    docs = [
        (1, f"{short_line}\n{long_line}"),
        (2, "\n".join(variants)),
        (3, long_line[:123_456] + long_line[123_457:]),
        (4, two_edits),
    ]
    expected = [
        (1, docs[0][1], 2, 0),
        (2, "", len(variants), len(variants)),
        (3, "", 1, 1),
        (4, two_edits, 1, 0),
    ]
    assert_rows_equal(dedup_lines(create_df(spark, docs, DOCS_SCHEMA)), expected)


def test_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, "first of all\nshared footer", "a", 1),
        (1, None, "b", 2),
        (2, "", None, 3),
        (3, "own words\n \n\nown words\nshared footer!\n", "c", 4),
        (3, "own words\n \n\nown words\nshared footer!\n", "d", 5),
        (3, "another text under the same id", "e", 6),
    ]
    result = dedup_lines(
        create_df(spark, rows, f"{DOCS_SCHEMA}, row string, n_lines long")
    )
    assert result.columns == ["doc_id", "text", "row", "n_lines", "n_removed"]
    assert_rows_equal(
        result,
        [
            (None, "first of all\nshared footer", "a", 2, 0),
            (1, None, "b", 0, 0),
            (2, "", None, 0, 0),
            (3, "own words\n \n\n", "c", 3, 2),
            (3, "own words\n \n\n", "d", 3, 2),
            (3, "another text under the same id", "e", 1, 0),
        ],
    )


def test_empty_table(spark):
    assert dedup_lines(create_df(spark, [], DOCS_SCHEMA)).isEmpty()
