from collections import Counter, defaultdict

import pytest

from celltally.llm.mixing import assign_cyclic_weights, mix_sources, build_standard_mix
from celltally.session import session_settings
from tests.llm.support import document, documents, edge_case_rows, random_words
from tests.support.plans import NO_BROADCASTS
from tests.support.rows import collect_multiset, make_df, collect_tuples


def make_source_documents(**word_counts: int) -> list[tuple]:
    sources = [
        source for source, total in word_counts.items() for _ in range(total // 10)
    ]
    return [
        document(n, random_words(n, 10), source) for n, source in enumerate(sources)
    ]


def weights(**by_source: float):
    return make_df("source string, weight double", by_source.items())


@pytest.fixture(scope="module")
def docs():
    return documents(make_source_documents(a=100, b=3000, c=900))


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, weights(a=3, b=1, c=1), block_words=16)


def test_redistributes_excess_until_no_source_exceeds_its_cap(mix):
    # Source a's share of the 6000 words is 3600, capped at 200. Redistributing the excess
    # raises c to 2900, above its own cap of 1800.
    sampled_words = Counter()
    for source, target, size, n_words in collect_tuples(
        mix.documents, "source", "target", "size", "taken"
    ):
        sampled_words[source, target] += n_words
        assert size <= n_words <= 2 * size
    assert sampled_words == {("a", 200): 200, ("b", 4000): 4000, ("c", 1800): 1800}


def test_blocks_have_equal_size_and_schedule_prefixes_preserve_weights(mix):
    block_sizes = Counter()
    for slot, source, n_words in collect_tuples(
        mix.schedule, "slot", "source", "n_words"
    ):
        block_sizes[slot, source] += n_words
    assert len({slot for slot, _ in block_sizes}) == len(block_sizes)
    assert Counter(block_sizes.values()) == {16: 374, 8: 2}
    order = [source for _, source in sorted(block_sizes)]
    for source, total in Counter(order).items():
        for length in range(len(order)):
            assert abs(order[:length].count(source) - length * total / len(order)) < 4


def test_epoch_reads_each_word_at_most_once(mix):
    word_offsets = defaultdict(list)
    spans = collect_tuples(mix.schedule, "doc_id", "epoch", "first_word", "n_words")
    for doc_id, epoch, start, count in spans:
        word_offsets[doc_id, epoch] += range(start, start + count)
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in word_offsets.values()
    )


def test_arrange_orders_documents_by_schedule(docs, mix):
    spans = sorted(
        collect_tuples(mix.schedule, "slot", "position", "first_word", "doc_id")
    )
    ordered_df = mix.arrange(docs)
    assert ordered_df.columns == docs.columns
    assert collect_tuples(ordered_df, "doc_id") == [
        (doc_id,) for *_, start, doc_id in spans if start == 0
    ]


def test_mix_is_independent_of_partitioning(spark, docs, mix):
    with session_settings(
        spark, {**NO_BROADCASTS, "spark.sql.shuffle.partitions": "9"}
    ):
        repartitioned_mix = mix_sources(
            docs.repartition(5), weights(a=3, b=1, c=1), block_words=16
        )
    assert collect_multiset(repartitioned_mix.schedule) == collect_multiset(
        mix.schedule
    )


def test_source_without_positive_weight_is_not_sampled():
    mix = mix_sources(
        documents(make_source_documents(a=10, b=10, c=10)), weights(a=1, b=-1)
    )
    assert collect_multiset(mix.documents, "source", "taken") == collect_multiset(
        [("a", 20), ("b", 0), ("c", 0)]
    )


def test_weights_cycle_in_code_point_order_with_null_last():
    sources = ["", "B", "a", "￮", "😀", None]
    docs = documents(document(1, "text", source) for source in reversed(sources))
    assert collect_multiset(assign_cyclic_weights(docs, (3, 1, 2))) == collect_multiset(
        zip(sources, [3, 1, 2, 3, 1, 2])
    )


def test_treats_each_edge_case_row_as_separate_document():
    result_df = build_standard_mix(documents(edge_case_rows())).documents
    sizes = [(row[0], len((row[1] or "").encode().split())) for row in edge_case_rows()]
    assert collect_multiset(result_df, "doc_id", "size") == collect_multiset(sizes)
    rows = collect_tuples(result_df, "size", "taken")
    assert all(n_sampled <= 2 * size for size, n_sampled in rows)
    assert sum(n_sampled - 1.5 * size for size, n_sampled in rows) == pytest.approx(
        0, abs=2
    )


@pytest.mark.parametrize("rows", [[], [document(1, None)]])
def test_samples_nothing_when_corpus_has_no_words(rows):
    expected = [(1, 0, 0, 0.0, 0, "web")] * len(rows)
    assert collect_tuples(build_standard_mix(documents(rows)).documents) == expected
