from __future__ import annotations

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskframe.llm import line_dedup, substring_dedup, text
from riskframe.llm.chunks import find_boundaries
from riskframe.llm.line_dedup import LineChunking
from riskframe.llm.substring_dedup import GearChunking
from tests.llm import corpus


def byte_chunks(*texts: str) -> list[bytes]:
    utf8 = text.utf8_bytes(pa.array(texts))
    boundaries = substring_dedup.chunk_boundaries(utf8, GearChunking())
    return [utf8.values[start:stop].tobytes() for start, stop in pairwise(boundaries)]


def line_chunks(*texts: str) -> list[str]:
    utf8 = text.utf8_bytes(pa.array(texts))
    starts, stops, _ = line_dedup.line_chunks(utf8, LineChunking())
    return [
        utf8.values[start:stop].tobytes().decode() for start, stop in zip(starts, stops)
    ]


def remove_repeated_blocks(texts: list[str]) -> list[str]:
    """Remove repeated blocks of two or more lines by brute force, as a reference implementation."""
    seen, results = set(), []
    for lines in (doc.split("\n") for doc in texts):
        repeated = set()
        for first, last in combinations(range(len(lines)), 2):
            if (block := tuple(lines[first : last + 1])) in seen:
                repeated.update(range(first, last + 1))
            seen.add(block)
        results.append(
            "\n".join(
                line for line_no, line in enumerate(lines) if line_no not in repeated
            )
        )
    return results


def assert_removed_spans_match(rows: list, originals: list[str]) -> None:
    for row, original in zip(rows, originals, strict=True):
        remaining = bytearray(original.encode())
        for start, stop in reversed(row.removed_spans):
            del remaining[start:stop]
        assert remaining.decode() == row.text and row.removed_bytes == len(
            original.encode()
        ) - len(remaining)


def test_gear_hashes_match_recurrence():
    data = Random(1).randbytes(300)
    state = 0
    expected = []
    for byte in data:
        expected.append(
            state := ((state << 1) + int(substring_dedup.GEAR_TABLE[byte])) & 0xFFFF
        )
    assert (
        substring_dedup.gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected
    )


def test_byte_chunks_align_to_characters_and_are_batch_independent():
    texts = [
        corpus.random_text(Random(2), 50, "east"),
        "",
        "x",
        "漢😀" * 900,
        corpus.random_text(Random(3), 9),
    ]
    chunks = byte_chunks(*texts)
    assert (
        "".join(chunk.decode() for chunk in chunks) == "".join(texts)
        and max(map(len, chunks)) <= 256 + 3
    )
    assert chunks == [chunk for doc in texts for chunk in byte_chunks(doc)]


@pytest.mark.parametrize("chunks_of", [byte_chunks, line_chunks])
def test_insertion_changes_only_neighboring_chunks(chunks_of):
    lines = corpus.lines(Random(4), 300)
    before = chunks_of("\n".join(lines))
    after = chunks_of("\n".join([*lines[:20], "A new line.", *lines[20:]]))
    assert len(before) > 80 and len(set(before) - set(after)) <= 3


def test_keeps_only_first_occurrence_of_repeated_passages(spark, many_partitions):
    rng = Random(5)
    passages = [corpus.random_sentence(rng, 51) for _ in range(60)]
    footer = (
        "A sentence that ends every document, but is shorter than a passage has to be."
    )
    doc_passages = [*passages, *passages, *[passages[0]] * 100]
    texts = [
        f"{corpus.random_text(rng, 3)} {passage} {corpus.random_text(rng, 3)}\n{footer}"
        for passage in doc_passages
    ]
    repeated_passage = corpus.random_sentence(rng, 80)
    texts += [
        texts[7],
        f"{repeated_passage} {corpus.random_text(rng, 4)} {repeated_passage}",
    ]
    rows = corpus.collect_sorted_by_id(
        substring_dedup.remove_repeated_passages(corpus.table(spark, texts))
    )

    assert_removed_spans_match(rows, texts)
    assert [row.text for row in rows[:60]] == texts[:60]
    for row, passage in zip(rows[60:], doc_passages[60:]):
        assert (
            passage not in row.text
            and row.text.endswith(footer)
            and row.removed_bytes < len(passage.encode()) + 16
        )
        assert set(row.text.split()) <= set(texts[row.doc_id].split())
    assert (
        rows[-2].text == ""
        and rows[-1].text.startswith(repeated_passage)
        and rows[-1].text.count(repeated_passage) == 1
    )


def test_detects_passage_of_one_repeated_word_at_any_offset(spark):
    rng = Random(8)
    passages = [
        " ".join([word] * 51) for word in ("buy", "cheap", "дёшево", "unbelievable")
    ]
    doc_passages = passages * 6
    texts = [
        f"{corpus.random_text(rng, 3)} {passage} {corpus.random_text(rng, 3)}"
        for passage in doc_passages
    ]
    rows = corpus.collect_sorted_by_id(
        substring_dedup.remove_repeated_passages(corpus.table(spark, texts))
    )

    assert_removed_spans_match(rows, texts)
    for row, passage in zip(rows, doc_passages):
        prefix, suffix = texts[row.doc_id].split(passage)
        assert (
            passage not in row.text
            and row.text.startswith(prefix)
            and row.text.endswith(suffix)
        )


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=60), min_size=1, max_size=4),
    st.integers(1, 4),
)
def test_chunks_respect_size_limits_with_tied_hashes(hash_lists, radius):
    def chunk_sizes(*batch: list[int]) -> list[int]:
        rolling_hashes = text.RaggedArray(
            np.array(sum(batch, []), np.uint16),
            text.lengths_to_offsets(list(map(len, batch))),
        )
        return np.diff(find_boundaries(rolling_hashes, 1, radius, 12)).tolist()

    assert chunk_sizes(*hash_lists) == [
        size for hashes in hash_lists for size in chunk_sizes(hashes)
    ]
    for hashes in hash_lists:
        assert sum(chunk_sizes(hashes)) == len(hashes) and all(
            min(radius + 1, len(hashes)) <= size <= 12 for size in chunk_sizes(hashes)
        )


def test_line_chunks_span_multiple_lines_and_are_batch_independent():
    texts = [
        corpus.random_text(Random(6), 40),
        "",
        "one line",
        "\n \n",
        "same\n" * 100,
        "a\n\n\nb\n",
    ]
    chunks = line_chunks(*texts)
    assert (
        chunks == [chunk for doc in texts for chunk in line_chunks(doc)]
        and chunks[-1] == "a\n\n\nb"
    )
    assert line_chunks(texts[0]) == [
        "\n".join(pair) for pair in pairwise(texts[0].split("\n"))
    ]
    assert all(1 <= chunk.count("\n") < 16 for chunk in chunks)


@pytest.mark.parametrize("hash_bits", [64, 2])
def test_removes_duplicate_line_chunks_despite_hash_collisions(
    spark, many_partitions, hash_bits
):
    rng = Random(7)
    footer = corpus.random_text(rng, 14)
    texts = [
        f"Same title\n{corpus.random_text(rng, i % 9 + 1)}\n{footer}\n{corpus.random_text(rng, 2)}"
        for i in range(150)
    ]
    texts += [texts[3], "Same title", "Same title", footer.upper()]
    rows = corpus.collect_sorted_by_id(
        line_dedup.remove_repeated_lines(
            corpus.table(spark, texts), LineChunking(hash_bits=hash_bits)
        )
    )

    assert_removed_spans_match(rows, texts)
    assert [row.text for row in rows] == remove_repeated_blocks(texts)
    assert [footer in row.text for row in rows[:151]] == [True] + [
        False
    ] * 150 and rows[150].text == ""


def test_removes_short_footers_regardless_of_surrounding_lines(spark, many_partitions):
    rng, texts, expected = Random(9), [], []
    for footer in (corpus.lines(rng, n_lines) for n_lines in range(2, 6)):
        for i in range(24):
            before = corpus.lines(rng, (i + 1) % 4)
            after = corpus.lines(rng, i % 3)
            texts.append("\n".join(before + footer + after))
            expected.append("\n".join(before + after) if i else texts[-1])
    rows = corpus.collect_sorted_by_id(
        line_dedup.remove_repeated_lines(corpus.table(spark, texts))
    )

    assert_removed_spans_match(rows, texts)
    assert [row.text for row in rows] == expected


def test_removal_of_overlapping_and_nested_blocks_matches_brute_force(
    spark, many_partitions
):
    rng = Random(10)
    lines = corpus.lines(rng, 25)
    texts = [
        "\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(120)
    ] + ["\n".join(["same"] * 9)]
    rows = corpus.collect_sorted_by_id(
        line_dedup.remove_repeated_lines(corpus.table(spark, texts))
    )

    assert_removed_spans_match(rows, texts)
    assert [row.text for row in rows] == remove_repeated_blocks(texts)
