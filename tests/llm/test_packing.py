from __future__ import annotations

from collections import defaultdict
from itertools import accumulate
from random import Random

from riskframe.frames import create_local_df
from riskframe.llm import packing, tokens
from riskframe.llm.packing import SequenceLengths
from tests.llm import corpus

LENGTHS = SequenceLengths((32, 64, 128, 256), overhead=8, attention_parity=2048)


def test_assigns_each_piece_to_best_fit_bin():
    rng = Random(1)
    sizes = sorted((rng.randint(1, 256) for _ in range(500)), reverse=True)
    free_space = []
    for i, (size, bin_index) in enumerate(
        zip(sizes, packing.best_fit_decreasing(sizes, LENGTHS)[0])
    ):
        if candidates := [space for space in free_space if space >= size]:
            assert free_space[bin_index] == min(candidates)
        else:
            assert bin_index == len(free_space)
            free_space.append(LENGTHS.cheapest(size, sum(sizes[i:])))
        free_space[bin_index] -= size


def test_bins_open_at_lowest_cost_capacity_and_shrink_to_fit():
    assert packing.best_fit_decreasing([16] * 32, LENGTHS)[3] == [128] * 4
    assert packing.best_fit_decreasing([200, 50], LENGTHS)[2:] == ([250], [256])
    assert packing.best_fit_decreasing(
        [70, 70, 70], SequenceLengths((80, 128), overhead=100)
    )[3] == [80, 80, 80]


def test_packs_every_token_exactly_once_with_low_padding(spark):
    rng = Random(2)
    token_counts = {
        doc_id: int(rng.lognormvariate(3.5, 1.1)) + 1 for doc_id in range(3000)
    } | {3000: 512, 3001: 100_000}
    docs = create_local_df(
        spark,
        [*token_counts.items(), (0, token_counts[0]), (-1, None), (-2, 0)],
        "doc_id long, n_tokens long",
    )
    pieces = sorted(packing.pack(docs, LENGTHS, group_size=1000).collect())
    assert pieces == sorted(
        packing.pack(docs.repartition(5), LENGTHS, group_size=1000).collect()
    )

    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for piece in pieces:
        spans_by_doc[piece.doc_id, token_counts[piece.doc_id]].append(
            (piece.token_start, piece.n_tokens)
        )
        sequence_key = piece.sequence_id, piece.capacity, piece.sequence_tokens
        spans_by_sequence[sequence_key].append((piece.sequence_offset, piece.n_tokens))
    for (*_, total), spans in [*spans_by_doc.items(), *spans_by_sequence.items()]:
        starts, sizes = zip(*sorted(spans))
        assert [*starts, total] == [0, *accumulate(sizes)]
    assert [len(spans_by_doc[doc_key]) for doc_key in token_counts.items()] == [
        -(-n // 256) for n in token_counts.values()
    ]
    assert len(spans_by_sequence) == len({piece.sequence_id for piece in pieces})
    assert all(
        capacity == min(c for c in LENGTHS.capacities if c >= load)
        for _, capacity, load in spans_by_sequence
    )
    assert (
        sum(token_counts.values())
        / sum(capacity for _, capacity, _ in spans_by_sequence)
        > 0.99
    )


def test_token_counts_match_full_text_encoding(spark):
    rng = Random(3)
    texts = [
        "".join(rng.choices("ab's 12  \n\t\xa0\u3000é漢!", k=rng.randint(0, 80)))
        for _ in range(300)
    ]
    texts += [None, "<|endoftext|> is ordinary text", corpus.random_text(rng, 200)]
    encoding = tokens.build_encoding(tokens.read_ranks())
    rows = corpus.collect_sorted_by_id(
        tokens.with_token_counts(corpus.table(spark, texts))
    )
    assert [row.n_tokens for row in rows] == [
        len(encoding.encode_ordinary(text or "")) + 1 for text in texts
    ]


def test_assembled_sequences_decode_to_original_texts(spark):
    rng = Random(4)
    texts = [None, *(corpus.random_text(rng, rng.randint(0, 20)) for _ in range(60))]
    docs = corpus.table(spark, texts)
    docs = docs.union(docs.filter("doc_id = 3"))
    placements = packing.pack(tokens.with_token_counts(docs), LENGTHS)
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(
            docs, placements, tokens.token_ids(spark)
        ).collect()
    }

    token_ids_by_doc = [[] for _ in texts]
    for piece in sorted(placements.collect()):
        sequence = sequences[piece.sequence_id]
        assert (
            len(sequence.token_ids) == piece.sequence_tokens
            and piece.sequence_offset in sequence.piece_offsets
        )
        token_ids_by_doc[piece.doc_id] += sequence.token_ids[piece.sequence_offset :][
            : piece.n_tokens
        ]
    encoding = tokens.build_encoding(tokens.read_ranks())
    assert [encoding.decode(ids[:-1]) for ids in token_ids_by_doc] == [
        text or "" for text in texts
    ]
