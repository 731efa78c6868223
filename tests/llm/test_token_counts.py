from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.support.compare import assert_rows_equal, create_df, collect_rows
from waymark.llm import queries
from waymark.llm.token_counts import LongestMatchAutomaton, count_tokens
from waymark.llm.tokenizer_files import Vocabulary, read_vocabulary, tokenizer_path

PIECES_STRATEGY = st.frozensets(st.text("ab", min_size=1, max_size=5), max_size=12)


def reference_piece_count(word, vocabulary):
    n_pieces = 0
    while word:
        prefix_matches = [
            piece for piece in vocabulary[n_pieces > 0] if word.startswith(piece)
        ]
        if not prefix_matches:
            return None
        word, n_pieces = word[max(map(len, prefix_matches)) :], n_pieces + 1
    return n_pieces


@settings(max_examples=500, deadline=None)
@given(
    PIECES_STRATEGY,
    PIECES_STRATEGY,
    st.lists(st.text("ab", min_size=1, max_size=14), max_size=20),
)
def test_automaton_matches_greedy_tokenization(initial, continuing, words):
    vocabulary = Vocabulary(initial, continuing)
    automaton = LongestMatchAutomaton(vocabulary)
    assert [automaton.count(word) for word in words] == [
        reference_piece_count(word, vocabulary) for word in words
    ]


def test_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("un\na\n,\n##a\n##able\n##" + "a" * 50 + "b\n")
    vocabulary = read_vocabulary(str(tmp_path / "vocab.txt"))
    rows = [(None, 0, 0, 0), ("", 0, 0, 0), ("a" * 300_000, 1, 300_000, 0)] + [
        ("unable, unablex Un", 4, 5, 2)
    ] * 2
    docs = create_df(
        spark,
        [(row[0], "own", None) for row in rows],
        "text string, counts string, n_words string",
    )
    assert_rows_equal(
        count_tokens(docs, vocabulary),
        [(text, "own", *counts) for text, *counts in rows],
    )
    assert count_tokens(docs.limit(0), vocabulary).isEmpty()


def test_query_matches_wordpiece_tokenizer(spark, sample_dir):
    vocabulary = read_vocabulary(tokenizer_path("piece_bpe_32k.model"))
    pieces = dict.fromkeys(
        [
            "[UNK]",
            *vocabulary.initial,
            *(f"##{piece}" for piece in vocabulary.continuing),
        ]
    )
    piece_to_id = {piece: i for i, piece in enumerate(pieces)}
    tokenizer = Tokenizer(models.WordPiece(piece_to_id, max_input_chars_per_word=10**4))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    docs = collect_rows(
        queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    encoded = [(doc_id, tokenizer.encode(text)) for doc_id, text in docs]
    expected = [
        (doc_id, len(set(e.word_ids)), len(e.ids), e.ids.count(0))
        for doc_id, e in encoded
    ]
    assert_rows_equal(queries.word_piece_counts(spark, sample_dir), expected)
