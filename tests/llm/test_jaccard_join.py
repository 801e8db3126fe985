"""Tests for the Jaccard similarity join and connected components against a brute-force reference."""

import pytest

from leafmill.llm import jaccard_join
from leafmill.llm.components import connected_components
from leafmill.llm.jaccard_join import link_similar_documents
from tests.comparing import collect_sorted
from tests.llm import by_hand


@pytest.mark.parametrize(
    ("width", "threshold", "fragment_ngrams"), [(4, 0.85, 1_000_000), (1, 0.6, 400)]
)
def test_components_match_brute_force(
    texts, prose, odd_rows, width, threshold, fragment_ngrams
):
    edit_chain = [prose.text(70)]
    for _ in range(12):
        edit_chain.append(prose.edited(edit_chain[-1], 1))
    footer = prose.text(20)
    small_vocab = prose.words(14)
    samples = [
        *edit_chain,
        edit_chain[3].upper(),
        "a b",
        "A\tB ",
        "b a",
        "a b c d",
        "é",
        "É",
    ]
    samples += [f"{prose.text(n % 20)} {footer}" for n in range(60)]
    samples += [" ".join(prose.random.choices(small_vocab, k=n % 7)) for n in range(80)]
    prose.random.shuffle(samples)
    rows = [*enumerate(samples), *odd_rows, (None, edit_chain[0])]

    linked_df = link_similar_documents(texts(rows), width, threshold, fragment_ngrams)
    expected = by_hand.components(rows, width, threshold)
    assert collect_sorted(
        linked_df, "doc_id", "n_shingles", "component_id"
    ) == by_hand.sort_rows(expected)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(texts, prose):
    words = [f"w{i}" for i in range(23)]
    long_text = prose.text(200_000)
    samples = [
        words,
        words[:20],
        words[4:],
        [long_text],
        [long_text, "end"],
        [long_text, prose.text(50_000)],
    ]
    rows = [(doc_id, " ".join(sample)) for doc_id, sample in enumerate(samples)]
    linked_df = link_similar_documents(texts(rows), 4, 0.85)
    assert collect_sorted(linked_df, "doc_id", "component_id", "representative") == [
        (doc_id, component_id, doc_id == component_id)
        for doc_id, component_id in enumerate([0, 0, 2, 3, 3, 5])
    ]


def test_large_cluster_generates_few_candidate_pairs_per_document(
    texts, prose, as_if_large, monkeypatch
):
    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    pair_counts = []
    original_verify = jaccard_join._verified
    base_text = prose.text(150)
    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    rows = [(n, prose.edited(base_text, min(n % 3, 1))) for n in range(1500)]
    assert set(collect_sorted(link_similar_documents(texts(rows)), "component_id")) == {
        (0,)
    }
    assert sum(pair_counts) < 20 * len(rows)


@pytest.mark.parametrize("edges_per_task", [70, 1000])
def test_path_and_star_graphs_each_form_one_component(frame, prose, edges_per_task):
    path = prose.random.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 300)),
        (900, 900),
    ]
    assert collect_sorted(
        connected_components(frame("one long, other long", edges), edges_per_task)
    ) == [
        *((node, 0) for node in range(1, 100)),
        *((node, 200) for node in (*range(201, 300), 500)),
    ]
