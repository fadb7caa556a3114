from __future__ import annotations

from itertools import combinations, pairwise
from random import Random

import pytest

from riskframe.frames import create_local_df
from riskframe.llm import blocks, jaccard, queries, queries_sql
from riskframe.llm.components import connected_components
from riskframe.llm.jaccard import JaccardJoin
from tests.comparing import assert_matches_sql
from tests.llm import corpus


def brute_force_jaccard_clusters(
    texts: list[str | None], join: JaccardJoin
) -> list[tuple[int, int, int]]:
    width = join.shingle_words
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(corpus.lower_words, texts)
    ]
    components, n_links = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= join.percent * len(a | b):
            n_links[i], n_links[j] = n_links[i] + 1, n_links[j] + 1
            min_id, max_id = sorted((components[i], components[j]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    return list(zip(map(len, shingle_sets), components, n_links))


def make_near_duplicate_texts() -> list[str | None]:
    rng = Random(1)
    shared_prefix, texts = corpus.words(rng, 30), []
    for n_words, n_copies in (
        (120, 120),
        (40, 20),
        (700, 10),
        *((rng.randint(8, 90), 3) for _ in range(25)),
    ):
        original = corpus.words(rng, n_words)
        texts += [
            corpus.apply_random_edits(rng, original, rng.randint(0, 1 + n_words // 30))
            for _ in range(n_copies)
        ]
    texts += [shared_prefix + corpus.words(rng, rng.randint(0, 25)) for _ in range(100)]
    for n_unique_words, include_template in ((2, False), (12, False), (12, True)):
        template = corpus.words(rng, 50)
        texts += [template] * include_template + [
            template + [str(rng.random()) for _ in range(n_unique_words)]
            for _ in range(6)
        ]
        texts.append(texts[-1])
    window_source = corpus.words(rng, 400)
    texts += [window_source[start : start + 100] for start in range(0, 300, 10)]
    at_threshold = [f"a{i}" for i in range(104)]
    below_threshold = [f"b{i}" for i in range(104)]
    texts += [at_threshold, at_threshold[:79], below_threshold, below_threshold[:78]]
    texts = [
        *map(" ".join, texts),
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "two",
        "É",
        "é",
    ]
    texts += ["x " * 5, "x " * 99]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(n_fragments=5, cell_size=16, shard_size=3000, hot_count=20),
        JaccardJoin(shingle_words=2, percent=40, n_fragments=1),
    ],
)
def test_clusters_and_link_counts_match_brute_force(spark, settings, join):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rows = corpus.collect_sorted_by_id(
        jaccard.near_duplicate_classes(
            corpus.table(spark, make_near_duplicate_texts()), join
        )
    )
    assert [
        (row.n_shingles, row.component_id, row.n_links) for row in rows
    ] == brute_force_jaccard_clusters(make_near_duplicate_texts(), join)


def test_clusters_match_brute_force_when_shard_count_exceeds_max_fan_out(
    spark, many_partitions
):
    join = JaccardJoin(shard_size=7)
    rows = corpus.collect_sorted_by_id(
        jaccard.near_duplicate_classes(
            corpus.table(spark, make_near_duplicate_texts()), join
        )
    )
    assert sum(row.n_shingles for row in rows) > join.shard_size * blocks.MAX_FAN_OUT
    assert [
        (row.n_shingles, row.component_id, row.n_links) for row in rows
    ] == brute_force_jaccard_clusters(make_near_duplicate_texts(), join)


def test_clusters_match_reference_sql(spark, medium_dir):
    result = queries.near_duplicate_classes(spark, medium_dir)
    assert_matches_sql(result, queries_sql.NEAR_DUPLICATE_CLASSES, medium_dir)


def test_skewed_template_and_exact_duplicate_rows_collapse_to_two_sets(
    spark, monkeypatch
):
    def links_spy(tokens, join):
        set_counts.append(tokens.select("set_id").distinct().count())
        return original_links(tokens, join)

    set_counts, original_links = [], jaccard._links
    monkeypatch.setattr(jaccard, "_links", links_spy)
    template = corpus.random_sentence(Random(2), 40)
    text_expr = f"CASE id % 3 WHEN 0 THEN concat('{template} ', id) WHEN 1 THEN 'an exact copy' ELSE string(id) END AS text"
    clusters = jaccard.near_duplicate_classes(
        spark.range(60_000, numPartitions=4).selectExpr("id AS doc_id", text_expr)
    )
    cluster_sizes = (
        clusters.filter("n_links > 0").groupBy("component_id", "n_links").count()
    )
    assert sorted(cluster_sizes.collect()) == [
        (0, 19_999, 20_000),
        (1, 19_999, 20_000),
    ] and set_counts == [2]


def test_path_and_star_graphs_each_form_one_component(spark):
    edges = [
        *pairwise(range(40)),
        *((199, leaf) for leaf in range(100, 199)),
        (200, 201),
        (201, 200),
        (300, 300),
    ]
    rows = connected_components(
        create_local_df(spark, edges, "a long, b long")
    ).collect()
    assert len(rows) == 142 and len({row.component for row in rows}) == 3
    assert all(row.node // 100 == row.component // 100 for row in rows)
