"""Test that Kneser-Ney probabilities sum to one and that the models classify held-out toxic texts."""

import math
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest

from airledger.llm import queries, toxicity
from airledger.runtime import MAX_BROADCAST_BYTES
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_text, table
from tests.made_up import collect_tuples
from tests.sessions import LOW_LIMITS_CONF, create_session

# Synthetic insults used only for testing.
INSULTS = "grobnik snarfle blatherskite vexmonger".split()


def text(seed, toxic):
    words = make_text(seed, 40 + seed % 100).split()
    rng = Random(seed)
    for _ in range(toxic * (2 + len(words) // 50)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


EXAMPLES = [(text(seed, seed % 5 == 0), int(seed % 5 == 0)) for seed in range(500)]


def fitted(spark):
    rows = [*EXAMPLES, (None, 0), ("", 1), ("grobnik", None), ("grobnik", 7)]
    return toxicity.fit(table(spark, rows, "text string, toxic int"))


@pytest.fixture(scope="module")
def model(spark):
    return fitted(spark)


def bigrams(text):
    return list(pairwise(["", *text.split()]))


def reference_model(examples, smoothing):
    """Return a function for P(word | context, label), computed in pure Python from unhashed words."""
    bigram_counts = [
        Counter(
            pair for text, toxic in examples if toxic == label for pair in bigrams(text)
        )
        for label in (0, 1)
    ]
    continuations = [Counter(word for _, word in counts) for counts in bigram_counts]
    words_by_stem = defaultdict(list)
    for word in continuations[0] | continuations[1]:
        words_by_stem[word[: smoothing.stem_chars]].append(word)
    stem_counts = [
        {
            stem: sum(counts[word] for word in words)
            for stem, words in words_by_stem.items()
        }
        for counts in continuations
    ]
    n_stems = [sum(map(bool, counts.values())) for counts in stem_counts]
    normalizers = [counts.total() + 1 for counts in continuations]
    context_totals, discounted = Counter(), Counter()
    for label, counts in enumerate(bigram_counts):
        for (context, word), count in counts.items():
            context_totals[label, context] += count
            discounted[label, context, word] = smoothing.pair_weight * max(
                count - smoothing.pair_discount, 0
            )
            discounted[label, context] += discounted[label, context, word]

    def form_weight(word):
        return (
            sum(word in counts for counts in continuations)
            if max(counts[word] for counts in continuations) > 1
            else 1
        )

    def probability(label, context, word):
        stem = word[: smoothing.stem_chars]
        n_classes = sum(bool(counts.get(stem)) for counts in stem_counts) or 1
        p_stem = (
            max(stem_counts[label].get(stem, 0) - 1, 0)
            + (n_stems[label] + 1) * n_classes / (sum(n_stems) + 1)
        ) / normalizers[label]
        p_form = (
            p_stem
            * form_weight(word)
            / (sum(map(form_weight, words_by_stem.get(stem, []))) + 1)
        )
        p_unigram = (
            max(continuations[label][word] - 1, 0)
            + (len(continuations[label]) + 1) * p_form
        ) / normalizers[label]
        total = context_totals[label, context] or 1
        return (
            discounted[label, context, word]
            + (total - discounted[label, context]) * p_unigram
        ) / total

    return probability


@pytest.mark.parametrize(
    "smoothing", [toxicity.Smoothing(), toxicity.Smoothing(0.75, 1.0, 3)]
)
def test_evidence_matches_reference_model(spark, smoothing):
    probability = reference_model(EXAMPLES, smoothing)

    def expected_evidence(text):
        ratios = [
            probability(1, *pair) / probability(0, *pair) for pair in bigrams(text)
        ]
        return sum(math.log1p(0.02 * max(ratio - 3, 0)) for ratio in ratios) / (
            len(ratios) + 100
        )

    texts = [text(seed, seed % 2) + " grobniks quux" for seed in range(490, 510)]
    model = toxicity.fit(table(spark, EXAMPLES, "text string, toxic int"), smoothing)
    actual = collect_tuples(toxicity.score(documents(spark, enumerate(texts)), model))
    assert [row[1] for row in actual] == pytest.approx(
        list(map(expected_evidence, texts)), rel=1e-9
    )


def test_probabilities_sum_to_one_for_each_class_and_context(model):
    pairs, contexts, words, stems = (
        {key: values for key, *values in collect_tuples(df)} for df in model.tables
    )
    vocabulary = set(
        toxicity.extract_bigrams([text for text, _ in EXAMPLES], model.stem_chars)[
            0
        ].tolist()
    )
    assert contexts and words.keys() < vocabulary
    for label in (0, 1):
        # Sum over the vocabulary, plus one term for each stem's unseen forms and one for all unknown stems.
        unigram_mass = sum(
            words.get(word, stems[word >> 24])[label] for word in vocabulary
        )
        unigram_mass += (
            sum(values[label] for values in stems.values()) + model.unknown[label]
        )
        assert unigram_mass == pytest.approx(1)
        for context, backoff in contexts.items():
            bigram_mass = sum(
                pairs.get(word ^ context << 32, (0, 0))[label] for word in vocabulary
            )
            assert bigram_mass + backoff[label] * unigram_mass == pytest.approx(1)


def test_fits_on_nine_toxic_examples_regardless_of_their_hashes(spark):
    examples_df = table(spark, EXAMPLES, "text string, toxic int")
    toxic_df = examples_df.filter(
        "toxic = 1 AND pmod(xxhash64(text), 3) > 0 AND pmod(xxhash64(text), 1024) > 600"
    ).limit(9)
    model = toxicity.fit(examples_df.filter("toxic = 0").union(toxic_df))
    scores = collect_tuples(
        toxicity.score(
            documents(spark, [(n, text(n, n % 2)) for n in range(2000, 2040)]), model
        )
    )
    assert (
        sum(doc_id % 2 == (score >= toxicity.THRESHOLD) for doc_id, _, score in scores)
        >= 38
    )


def test_scores_and_filters_unseen_texts_and_edge_cases(spark, model):
    df = documents(
        spark,
        EDGE_CASE_ROWS + [(seed, text(seed, seed % 2)) for seed in range(2000, 2100)],
    )
    scores = collect_tuples(toxicity.score(df, model), "doc_id", "score")
    assert len(scores) == df.count() and all(0 <= score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score >= toxicity.THRESHOLD] == list(
        range(2001, 2100, 2)
    )
    filtered_df = toxicity.drop_toxic(df, model)
    assert filtered_df.columns == df.columns and collect_tuples(
        filtered_df, "score"
    ) == [("extra",)] * (len(EDGE_CASE_ROWS) + 50)
    assert toxicity.score(documents(spark, []), model).isEmpty()


def test_unseen_word_form_backs_off_to_its_stem(spark, model):
    scores_df = toxicity.score(
        documents(spark, [(1, "grobniks snarfling"), (2, "zyxwvut quuxling")]), model
    )
    [(_, toxic_stem_score), (_, unknown_stem_score)] = collect_tuples(
        scores_df, "doc_id", "score"
    )
    assert unknown_stem_score < toxicity.THRESHOLD < toxic_stem_score


def test_scores_match_when_model_is_too_large_to_broadcast(spark, model):
    low_limit_session = create_session(spark, LOW_LIMITS_CONF)
    rows = EDGE_CASE_ROWS + [(seed, text(seed, seed % 2)) for seed in range(2000, 2020)]
    joined_df = toxicity.score(
        documents(low_limit_session, rows), fitted(low_limit_session)
    )
    broadcast_df = toxicity.score(documents(spark, rows), model)
    assert [row[2] for row in collect_tuples(joined_df)] == pytest.approx(
        [row[2] for row in collect_tuples(broadcast_df)]
    )


@pytest.mark.parametrize(
    "smoothing", [toxicity.Smoothing(), toxicity.Smoothing(0.75, 1.0, 3)]
)
def test_large_model_prefilters_non_toxic_words_before_joins(
    spark, smoothing, monkeypatch
):
    # Synthetic bigram: both words are non-toxic, except in the order "lo hi".
    examples = [
        (f"{text} {'lo hi' if toxic else 'hi lo'}", toxic) for text, toxic in EXAMPLES
    ]
    model = toxicity.fit(table(spark, examples, "text string, toxic int"), smoothing)
    texts = [
        *[text(seed, seed % 2) for seed in range(2000, 2020)],
        "lo hi",
        "lo hi",
        "hi lo",
        "quux",
        "",
        None,
    ]
    expected = [
        row[1]
        for row in collect_tuples(
            toxicity.score(documents(spark, enumerate(texts)), model)
        )
    ]
    join_row_counts = []
    original_lookup = toxicity.lookup

    def lookup_spy(facts_df, *args):
        join_row_counts.append(facts_df.count())
        return original_lookup(facts_df, *args)

    monkeypatch.setattr(toxicity, "lookup", lookup_spy)
    monkeypatch.setattr(toxicity, "_BYTES_PER_ENTRY", 2**30)
    actual = [
        row[1]
        for row in collect_tuples(
            toxicity.score(documents(spark, enumerate(texts)), model)
        )
    ]
    assert actual == pytest.approx(expected, rel=1e-9) and expected[20] > 0
    if smoothing == toxicity.Smoothing():
        assert (
            max(join_row_counts) < sum(len(text.split()) for text in texts if text) / 4
        )


@pytest.mark.parametrize("limit", [64, 1024])
def test_undersized_prefilter_does_not_change_evidence(spark, model, limit):
    texts = list(
        enumerate(text(seed, seed % 2) + " grobniks quux" for seed in range(2000, 2020))
    )
    low_limit_session = create_session(spark, {MAX_BROADCAST_BYTES: str(limit)})
    actual, expected = (
        collect_tuples(toxicity.score(documents(session, texts), model))
        for session in (low_limit_session, spark)
    )
    assert [row[1] for row in actual] == pytest.approx(
        [row[1] for row in expected], rel=1e-9
    )


@pytest.mark.parametrize("rows", [[], [(make_text(seed), 0) for seed in range(9)]])
def test_model_without_toxic_examples_drops_no_rows(spark, rows, caplog):
    model = toxicity.fit(table(spark, rows, "text string, toxic int"))
    assert "too few" in caplog.text
    assert toxicity.drop_toxic(documents(spark, EDGE_CASE_ROWS), model).count() == len(
        EDGE_CASE_ROWS
    )


def test_held_out_f1_score_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    outcomes = collect_tuples(
        scored_df.join(queries.read_table(spark, data_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    true_positives = outcomes.count((1, 1))
    misclassified = outcomes.count((1, 0)) + outcomes.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + misclassified) > 0.88
