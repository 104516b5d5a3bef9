"""Test the n-gram similarity join and fingerprint matching against a brute-force pairwise comparison."""

import re
from itertools import combinations

import pytest

from tests.building import make_df
from tests.llm.corpus import (
    counted,
    documents,
    replace_words,
    id_order,
    make_edge_case_rows,
    generate_text,
)
from txmart.llm.fingerprints import SpotSigs, match_fingerprints
from txmart.llm.minhash import (
    NgramSimilarity,
    choose_banding,
    drop_near_duplicates,
    jaccard_join,
)
from txmart.llm.queries import compare_fingerprints
from txmart.llm.similarity_join import deduplicate_by_similarity, cluster_by_similarity


def make_near_duplicate_chain(text: str, steps: int) -> list[str]:
    """Return texts where each is a near-duplicate of the previous one, but the first and last are dissimilar."""
    return [text := replace_words(text, step, 2) for step in range(steps)]


ROWS = [
    *make_edge_case_rows(),
    *(
        (100 + seed, replace_words(generate_text(1), seed, seed % 5))
        for seed in range(60)
    ),
    *(
        (300 - step, text)
        for step, text in enumerate(make_near_duplicate_chain(generate_text(2), 25))
    ),
    *((400 + seed, generate_text(400 + seed)) for seed in range(20)),
    (500, "a b c d e f g h"),
    (501, "A, b c d e f g h i"),
    (502, "one."),
]


def get_shingles(text: str | None) -> set:
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_clusters(
    rows, feature_sets: list[set], threshold: float
) -> list[tuple]:
    clusters = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(feature_sets[i] & feature_sets[j])
        is_similar = (
            overlap
            and overlap / (len(feature_sets[i]) + len(feature_sets[j]) - overlap)
            >= threshold
        )
        if is_similar or (rows[i][1] or "") == (rows[j][1] or ""):
            degrees[i], degrees[j], merged = (
                degrees[i] + 1,
                degrees[j] + 1,
                clusters[i] | clusters[j],
            )
            for member in merged:
                clusters[member] = merged
    cluster_ids = [
        min((rows[member][0] for member in members), key=id_order)
        for members in clusters
    ]
    return [(row[0], *result) for row, *result in zip(rows, cluster_ids, degrees)]


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.9999), (0.5, 0.9), (0.95, 0.99), (1, 0.99)]
)
def test_banding_meets_recall_with_longest_bands_within_hash_budget(threshold, recall):
    bands, rows_per_band = choose_banding(threshold, recall, 320)
    assert (
        bands * rows_per_band <= 320
        and 1 - (1 - threshold**rows_per_band) ** bands >= recall
    )
    assert (
        1 - (1 - threshold ** (rows_per_band + 1)) ** (320 // (rows_per_band + 1))
        < recall
    )


def test_rejects_unachievable_recall():
    with pytest.raises(ValueError, match="recall"):
        NgramSimilarity(threshold=0.1, most_hashes=8)


@pytest.mark.parametrize(
    "session, block_bytes", [("spark", 2**20), ("as_if_large", 9000)]
)
def test_clusters_and_degrees_match_brute_force_for_any_block_size(
    request, session, block_bytes
):
    expected = brute_force_clusters(ROWS, [get_shingles(text) for _, text in ROWS], 0.8)
    assert (501, 500, 1) in expected and (300, 276, 1) in expected
    docs = documents(request.getfixturevalue(session), ROWS)
    assert counted(
        cluster_by_similarity(docs, NgramSimilarity(), block_bytes)
    ) == counted(expected)
    deduplicated_df = (
        deduplicate_by_similarity(docs, NgramSimilarity(), block_bytes)
        .where("doc_id >= 100")
        .select("doc_id")
    )
    assert counted(deduplicated_df) == counted(
        {(cluster_id,) for _, cluster_id, _ in expected if cluster_id >= 100}
    )


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    docs = documents(
        spark, [*make_edge_case_rows(), (20, replace_words(generate_text(7), 0, 1))]
    )
    deduplicated_rows = drop_near_duplicates(docs).collect()
    assert set(deduplicated_rows) <= set(docs.collect())
    assert sorted(row.doc_id for row in deduplicated_rows) == [
        -(2**63),
        1,
        3,
        4,
        5,
        6,
        7,
        9,
        9,
        12,
        2**62 + 1,
    ]


def test_empty_input_produces_no_clusters(spark):
    assert jaccard_join(documents(spark, [])).count() == 0


def test_length_and_prefix_filtering_preserve_all_matches(spark):
    rows = [
        *ROWS,
        *(
            (600 + num_words, generate_text(3, num_words))
            for num_words in range(5, 300, 15)
        ),
    ]
    spot_sigs = SpotSigs()
    docs = documents(spark, rows)
    fingerprints = dict(docs.select("text", spot_sigs.fingerprint("text")).collect())
    expected = brute_force_clusters(
        rows, [set(fingerprints[text].split()) for _, text in rows], spot_sigs.threshold
    )
    assert counted(match_fingerprints(docs)) == counted(expected)


def test_signatures_combine_anchors_with_following_content_words(spark):
    text = "The heron stood in a shallow pond and was watching small fish"
    expected_scores = {
        "THE heron, stood by a shallow pond or was watching small frogs | Home | Contact": 1.0,
        "The heron stood in a shallow pond and was eating small fish": 2 / 4,
        "The heron stood": 0.0,
        "Nothing alike": 0.0,
        None: 0.0,
    }
    pairs_df = make_df(
        spark,
        "text string, other string",
        [*((text, other) for other in expected_scores), (None, "")],
    )
    comparisons = compare_fingerprints(pairs_df, other="other").collect()
    assert {row.other: row.near_other for row in comparisons} == expected_scores | {
        "": 1.0
    }
    assert {len(row.fingerprint.split()) for row in comparisons} == {3, 0}
    assert len({row.fingerprint for row in comparisons}) == 2


def test_fingerprints_distinguish_texts_without_stopwords(spark):
    table_text = " | ".join(f"cell{i}" for i in range(400))
    other_texts = [
        replace_words(table_text, 0, 8),
        "cell0 cell1 cell2 " + table_text.replace("cell", "box"),
    ]
    comparisons_df = compare_fingerprints(
        make_df(spark, "text string, other string", zip([table_text] * 2, other_texts)),
        other="other",
    )
    similar_score, dissimilar_score = (
        row.near_other for row in comparisons_df.collect()
    )
    assert similar_score > 0.8 and dissimilar_score < 0.05
