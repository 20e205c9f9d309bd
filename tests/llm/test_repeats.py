"""Tests for induced suffix sorting and repeated substring removal against brute-force references."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.induced_sort import sort_suffixes, unpack_suffix_tuples
from clickloom.llm.queries import (
    repeat_report,
    duplicate_flag_report,
    repeated_passage_report,
)
from clickloom.llm.repeats import ShardSettings, remove_repeats
from clickloom.llm.spilling import MemoryBudget, SpillingQueue
from tests.llm.corpora import (
    create_documents_df,
    preserves_input_columns,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

AMPLE = MemoryBudget()
TINY = MemoryBudget(resident_bytes=64, chunk=16)


def encode_symbols(content):
    return np.append(
        np.frombuffer(content, np.uint8).astype(np.uint16) + 1, np.uint16(0)
    )


def remove_repeats_brute_force(texts, width):
    """Return the repeated byte spans and the remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(text[offset : offset + width])
        for text in encoded_texts
        for offset in range(len(text) - width + 1)
    )
    results = []
    for text in encoded_texts:
        repeat_mask = bytearray(len(text))
        for offset in range(len(text) - width + 1):
            if window_counts[hash(text[offset : offset + width])] > 1:
                repeat_mask[offset : offset + width] = b"x" * width
        kept_bytes = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", repeat_mask)], kept_bytes)
        )
    return results


def find_word_spans_brute_force(texts, width):
    """Return the word spans covered by repeated n-grams for each text. Assumes the texts have no punctuation."""
    ngrams_per_text = [
        list(zip(*((text or "").lower().split()[offset:] for offset in range(width))))
        for text in texts
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_per_text for ngram in ngrams)
    results = []
    for ngrams in ngrams_per_text:
        repeat_mask = bytearray(len(ngrams) + width)
        for offset, ngram in enumerate(ngrams):
            if ngram_counts[ngram] > 1:
                repeat_mask[offset : offset + width] = b"x" * width
        results.append([match.span() for match in re.finditer(b"x+", repeat_mask)])
    return results


def extract_word_spans(rows):
    return [list(map(tuple, row.word_spans)) for row in rows]


def extract_spans_and_kept_bytes(rows):
    return [(list(map(tuple, row.spans)), bytes(row.kept)) for row in rows]


@settings(max_examples=150, deadline=None)
@given(
    st.text("abc", max_size=60),
    st.integers(1, 4),
    st.sampled_from([1, 7, 400]),
    st.sampled_from([AMPLE, TINY]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(text, copies, max_lcp, budget):
    content = text.encode() * copies
    suffix_array = sorted(range(len(content) + 1), key=lambda offset: content[offset:])
    expected_lcp = [
        min(len(os.path.commonprefix([content[a:], content[b:]])), max_lcp)
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    positions, actual_lcp = unpack_suffix_tuples(
        sort_suffixes(encode_symbols(content), max_lcp, budget)
    )
    assert (positions.tolist(), actual_lcp.tolist()) == (
        suffix_array,
        [0, *expected_lcp],
    )


def test_sorting_over_budget_shard_keeps_peak_memory_below_output_size():
    symbols = encode_symbols(
        (generate_text(1, 60_000) + generate_text(1, 20_000)).encode()
    )
    expected = sort_suffixes(symbols, 400, MemoryBudget())
    tracemalloc.start()
    actual = sort_suffixes(
        symbols, 400, MemoryBudget(resident_bytes=2**15, chunk=2**12)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(actual, expected) and peak_bytes < expected.nbytes


def test_queue_preserves_fifo_order_across_spills():
    queue = SpillingQueue(TINY)
    for start in range(0, 300, 30):
        queue.push(np.repeat([2, 1], 15), np.arange(start, start + 30))
    assert queue.pop_all(1).tolist() == [item for item in range(300) if item % 30 >= 15]
    assert queue.pop_all(1).size == 0 and queue.pop_all(2).size == 150


@pytest.mark.parametrize(
    "width, sharding",
    [
        (40, ShardSettings()),
        (1, ShardSettings()),
        (40, ShardSettings(2000, 300, MemoryBudget(512, 256))),
    ],
    ids=["plain", "single bytes", "crowded anchors on disk"],
)
def test_remove_repeats_matches_brute_force(spark, width, sharding):
    rng = random.Random(width)
    passages = [generate_text(seed, 25) for seed in range(4)] + ["é" * 40, "ab" * 30]
    texts = [
        generate_text(seed, rng.randint(0, 9))
        + rng.choice(passages)[rng.randint(0, 50) :]
        + generate_text(-seed, 4)
        for seed in range(100, 170)
    ]
    full_text = generate_text(7, 20)[:60]
    texts += [
        full_text[:30],
        full_text[30:],
        full_text,
        "x" * 40,
        "y" * 41,
        "w" * 39,
        "w" * 39,
    ] + [generate_text(8, 30)] * 5
    rows = (
        remove_repeats(
            create_documents_df(spark, enumerate(texts)), width, settings=sharding
        )
        .orderBy("doc_id")
        .collect()
    )
    assert extract_spans_and_kept_bytes(rows) == remove_repeats_brute_force(
        texts, width
    )


def test_removes_all_text_from_duplicate_rows_at_any_batch_position(spark):
    rows = [(doc_id, generate_text(doc_id, 90)) for doc_id in range(400)] * 2
    assert {
        bytes(row.kept)
        for row in remove_repeats(
            create_documents_df(spark, rows, partitions=1)
        ).collect()
    } == {b""}


def test_handles_edge_case_rows_and_empty_tables(spark):
    long_text = make_edge_case_rows()[4][1]
    docs_df = create_documents_df(
        spark,
        make_edge_case_rows() + [(None, long_text[65_000:66_000] + long_text[-400:])],
    )
    rows = remove_repeats(
        with_conflicting_columns(docs_df, "SPANS", "kept", "content")
    ).collect()
    assert extract_spans_and_kept_bytes(rows) == remove_repeats_brute_force(
        [row.text for row in rows], 400
    )
    assert len(rows) == len(make_edge_case_rows()) + 1 and preserves_input_columns(rows)
    assert remove_repeats(create_documents_df(spark, [])).count() == 0


def test_repeat_report_matches_brute_force(spark, small_dir):
    docs = read_sample_rows(small_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            n_bytes := len(doc["text"].encode()),
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, (spans, kept_bytes) in zip(
            docs, remove_repeats_brute_force([doc["text"] for doc in docs], 400)
        )
    ]
    assert sorted(map(tuple, repeat_report(spark, small_dir).collect())) == sorted(
        expected
    )


def test_duplicate_flag_depends_on_removed_bytes_not_document_length(spark, tmp_path):
    long_text, short_text = (
        generate_text(seed, 200).encode("ascii", "ignore").decode()[:size]
        for seed, size in ((1, 400), (2, 399))
    )
    texts = [
        f"<{long_text}>",
        f"[{long_text}]",
        f"<{short_text}>",
        f"[{short_text}]",
        generate_text(3, 2000),
        "",
        None,
    ]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report_df = duplicate_flag_report(spark, str(tmp_path)).orderBy("doc_id")
    assert report_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "has_duplicates",
    ]
    assert (
        report_df.select("n_removed", "has_duplicates").collect()
        == [(400, True)] * 2 + [(0, False)] * 5
    )


def test_reports_repeated_passages_below_byte_removal_threshold(spark, tmp_path):
    long_text, short_text = (
        " ".join(f"{letter}{index}" for index in range(count))
        for letter, count in (("a", 51), ("b", 49))
    )
    texts = [
        f"One {long_text} two",
        f"three ({long_text.upper()}).",
        f"four {short_text}",
        f"{short_text} five",
        "z" * 401,
        "",
        None,
    ]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = sorted(repeated_passage_report(spark, str(tmp_path)).collect())
    assert [(row.n_repeated_words, row.has_repeated_passage) for row in rows] == [
        (51, True)
    ] * 2 + [(0, False)] * 5
    assert [row.n_removed for row in rows] == [0, 0, 0, 0, 401, 0, 0]
    assert [row[:6] for row in rows] == sorted(
        duplicate_flag_report(spark, str(tmp_path)).collect()
    )


@pytest.mark.parametrize(
    "width, sharding",
    [(1, ShardSettings()), (25, ShardSettings(2000, 600, MemoryBudget(512, 256)))],
    ids=["single words", "crowded anchors on disk"],
)
def test_word_spans_match_brute_force(spark, width, sharding):
    rng = random.Random(width)
    passages = [generate_text(seed, 45) for seed in range(4)] + ["é " * 40, "a b " * 30]
    texts = [
        f"{generate_text(seed, rng.randint(0, 9))} {rng.choice(passages)[rng.randint(0, 90) :]} {seed}"
        for seed in range(100, 170)
    ]
    words = generate_text(7, 30).split()
    texts += [
        " ".join(words[:15]),
        " ".join(words[15:]),
        " ".join(words),
        "x " * 25,
        "y " * 26,
    ] + [generate_text(8, 30)] * 5
    result_df = remove_repeats(
        create_documents_df(spark, enumerate(texts)), settings=sharding, min_words=width
    )
    assert extract_word_spans(
        result_df.orderBy("doc_id").collect()
    ) == find_word_spans_brute_force(texts, width)


def test_word_spans_handle_edge_case_rows_and_empty_tables(spark):
    words = make_edge_case_rows()[4][1].split()
    docs_df = create_documents_df(
        spark,
        make_edge_case_rows() + [(None, "\n".join(words[65_500:65_600] + words[-50:]))],
    )
    rows = remove_repeats(
        with_conflicting_columns(docs_df, "WORD_SPANS", "found_words"), min_words=50
    ).collect()
    assert extract_word_spans(rows) == find_word_spans_brute_force(
        [row.text for row in rows], 50
    )
    assert extract_spans_and_kept_bytes(rows) == remove_repeats_brute_force(
        [row.text for row in rows], 400
    )
    assert (
        len(rows) == len(make_edge_case_rows()) + 1
        and preserves_input_columns(rows)
        and rows[0].found_words == "mine"
    )
    assert remove_repeats(create_documents_df(spark, []), min_words=50).count() == 0
    with pytest.raises(ValueError, match="min_words"):
        remove_repeats(docs_df, min_words=0)


def test_word_spans_handle_invalid_utf8(spark):
    # Deliberately prepend an invalid UTF-8 byte to each text.
    docs_df = create_documents_df(
        spark, [(1, " one two three a"), (2, "x one two three b")]
    )
    invalid_utf8_df = docs_df.selectExpr(
        "doc_id", "concat(string(X'FF'), text) AS text"
    )
    assert (
        remove_repeats(invalid_utf8_df, min_words=3).select("word_spans").collect()
        == [([(1, 4)],)] * 2
    )
