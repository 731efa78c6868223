import ipaddress
import re
from datetime import datetime

import pytest

from tests.support.compare import assert_rows_equal, create_df, collect_rows
from waymark.llm import queries
from waymark.llm.feistel import FeistelCycle
from waymark.llm.pseudonyms import Pseudonymizer, pseudonymize

# The key and all PII in this file are synthetic test data.
KEY = b"made-up test key"
SAMPLES = [
    ("email", "Jo.Doe+7@mail.example.com"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "DE89370400440532013000"),
    ("card", "4111111111111111"),
    ("card", "3782 822463 10005"),
    ("ssn", "078-05-1120"),
    ("phone", "+1 (212) 555-0123"),
    ("phone", "212.555.0123"),
    ("phone", "+44 20 7946 0958"),
    ("ip", "192.0.2.45"),
    ("date", "1984-02-29"),
]


def pseudonym(text: str, key: bytes = KEY) -> str:
    return Pseudonymizer(key).rewrite(text)[0]


def is_valid_card_number(number: str) -> bool:
    digits = list(map(int, number))
    return (
        2 <= digits[0] <= 6
        and (sum(digits[1::2]) + sum(2 * d - 9 * (d > 4) for d in digits[::2])) % 10
        == 0
    )


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", text)))


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_permutation_is_a_single_reversible_cycle(size):
    cycle = FeistelCycle(KEY, "test", size)
    visited = [0]
    for _ in range(size):
        visited.append(cycle.step(visited[-1], 1))
    assert visited[-1] == 0 and sorted(visited[:-1]) == list(range(size))
    assert [cycle.step(number, -1) for number in visited[1:]] == visited[:-1]


@pytest.mark.parametrize("kind, value", SAMPLES)
def test_pseudonymization_is_format_preserving_and_reversible(kind, value):
    text = f"Écrit: {value}.\nEnd"
    rewritten, spans = Pseudonymizer(KEY).rewrite(text)
    assert spans == [(kind, 7, len(value))]
    assert (
        value not in rewritten
        and shape(rewritten) == shape(text)
        and rewritten != pseudonym(text, b"another key")
    )
    assert Pseudonymizer(KEY, reverse=True).rewrite(rewritten)[0] == text


@pytest.mark.parametrize("key", [bytes([n]) for n in range(20)])
def test_pseudonyms_pass_independent_validation(key):
    assert is_valid_card_number(pseudonym("4111111111111111", key))
    iban = pseudonym("DE89370400440532013000", key)
    assert int(iban[4:] + "1314" + iban[2:4]) % 97 == 1
    assert ipaddress.ip_address(pseudonym("203.0.113.99", key))
    assert datetime.fromisoformat(pseudonym("2001-12-31T10:00", key)).hour == 10


def test_pseudonyms_are_consistent_across_formats():
    dates_by_format = {
        "%Y-%m-%d": "1990-03-25",
        "%d.%m.%Y": "25.3.1990",
        "%m/%d/%Y": "03/25/1990",
        "%d %b %Y": "25 Mar 1990",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonym(text), fmt)
                for fmt, text in dates_by_format.items()
            }
        )
        == 1
    )
    assert pseudonym("4111-1111-1111-1111").replace("-", "") == pseudonym(
        "4111111111111111"
    )
    assert (
        re.sub(r"\D", "", pseudonym("(212) 555-0123")) == pseudonym("+12125550123")[2:]
    )
    assert pseudonym("JO@EXAMPLE.ORG").lower() == pseudonym("jo@example.org")


def test_adjacent_values_are_replaced_independently():
    values = [value for _, value in SAMPLES if not value.startswith("+44")]
    assert pseudonym(" ".join(values)) == " ".join(map(pseudonym, values))


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112",
        "2023-02-29",
        "666-12-3456",
        "1.2.3.4.5",
        "300.1.1.1",
        "0.4111111111111111",
        "v2.0 @ 5",
    ],
)
def test_invalid_values_are_unchanged(text):
    assert Pseudonymizer(KEY).rewrite(text) == (text, [])


def test_edge_case_rows_and_column_name_collisions(spark):
    padding = "1-" * 200_000 + " "
    rows = [
        (None, 1),
        ("", None),
        ("plain", 3),
        *[("jo@example.org", 4)] * 2,
        (padding + "10.0.0.1", 5),
    ]
    docs = create_df(spark, rows, "text string, result int")
    expected = [(*row, []) for row in rows[:3]] + [
        (pseudonym("jo@example.org"), 4, ["email"])
    ] * 2
    expected.append((padding + pseudonym("10.0.0.1"), 5, ["ip"]))
    assert_rows_equal(
        pseudonymize(docs, KEY).select("text", "result", "pseudonyms.kind"), expected
    )
    assert pseudonymize(docs.limit(0), KEY).isEmpty()


def test_query_replaces_all_pii_and_preserves_other_text(spark, medium_dir):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\b\d{16}\b|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b"
    )
    original_texts = dict(
        collect_rows(
            queries.read_table(spark, medium_dir, "documents").select("doc_id", "text")
        )
    )
    result = collect_rows(queries.pseudonymized_documents(spark, medium_dir))
    assert len(result) == len(original_texts) and any(row[2] for row in result)
    for doc_id, text, n_pseudonyms, _ in result:
        candidates = pii_pattern.findall(original_texts[doc_id])
        pii_values = [
            value
            for value in candidates
            if not value.isdigit() or is_valid_card_number(value)
        ]
        assert all(
            candidate in text for candidate in candidates if candidate not in pii_values
        )
        assert n_pseudonyms == len(pii_values) and not any(
            value in text for value in pii_values
        )
        assert pii_pattern.split(text) == pii_pattern.split(original_texts[doc_id])
