"""All test texts are synthetic, including the insults and the sentences about identity groups."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from outskirts.llm.language import LanguageModel, build_codewords, fit_language_model
from outskirts.llm.passages import N_FEATURES, extract_passage_features
from outskirts.llm.quality import AttentionNetwork, drop_low_quality, fit_quality_model
from outskirts.llm.toxicity import generate_counterfactual_pairs, fit_toxicity_model
from outskirts.llm.training import sample_training_data
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_to_texts,
    make_documents_df,
    make_labels_df,
    generate_long_text,
    generate_text,
)

INSULTS = ["nitwit", "dolt", "numbskull", "blockhead"]

SYLLABLES = {
    "aa": "ka lo mi ren tus va the on",
    "bb": "sch ung ei ber keit zu lo ä",
    "cc": "ción ña que os lla do mi rr",
    "dd": "eau é oi ment que ç on ais",
    "ee": "ка ло ми рен тус ва щи",
    "ff": "kk yy ää nen ssa lla ka tus",
    "gg": "の は 天 気 です 東 京",
}


def make_training_data(spark, examples, label_type="int"):
    """Build document and label DataFrames from ``text, label`` pairs, adding rows that must be ignored or tolerated."""
    rows = [
        *enumerate(text for text, _ in examples),
        (0, examples[0][0]),
        (None, "no id"),
        (-1, None),
        (-2, "unlabelled"),
    ]
    labels = [
        *enumerate(label for _, label in examples),
        (-1, examples[0][1]),
        (-2, None),
        (None, None),
        (-3, examples[0][1]),
    ]
    return make_documents_df(spark, rows), make_labels_df(spark, labels, label_type)


def test_sampling_respects_limits_and_keeps_rare_labels(spark):
    documents_df = make_documents_df(
        spark,
        [(doc_id, "x" * 100) for doc_id in range(3_000)] + [(3_000, "x" * 50_000)],
    )
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < 20)) for doc_id in range(3_001)]
    )
    for max_rows, max_bytes, max_expected_rows in [
        (200, 10**5, 200),
        (5_000, 15_000, 150),
    ]:
        rows = collect_sorted(
            sample_training_data(documents_df, labels_df, max_rows, max_bytes, 1),
            "label",
            "weight",
        )
        assert 0.8 * max_expected_rows <= len(rows) <= max_expected_rows
        assert rows[-20:] == [(1, 1.0)] * 20
        assert sum(weight for _, weight in rows) == pytest.approx(3_000, abs=20)


def test_passage_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, "a b c a b c " * 200, "a b c a b c " * 200]
    batch_features, counts = extract_passage_features(pa.array(texts))
    per_text_features = [
        extract_passage_features(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert counts.tolist() == [len(features) for features in per_text_features]
    assert np.array_equal(batch_features, np.concatenate(per_text_features))


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(12)
    network = AttentionNetwork(
        *(
            rng.normal(0, 0.3, values.shape)
            for values in AttentionNetwork.untrained(0.5, rng)
        )
    )
    features = rng.normal(0, 0.3, (9, N_FEATURES))
    counts = np.array([1, 5, 3])
    labels = np.array([1.0, 0.0, 1.0])
    sample_weights = np.array([0.2, 0.5, 0.3])

    def compute_loss(perturbed_network):
        scores = perturbed_network.forward(features, counts)[0]
        return -sample_weights @ np.log(np.where(labels, scores, 1 - scores))

    for name, gradient in (
        network.gradients(features, counts, labels, sample_weights)._asdict().items()
    ):
        delta = rng.normal(0, 1e-6, gradient.shape)
        network_plus, network_minus = (
            network._replace(**{name: getattr(network, name) + sign * delta})
            for sign in (1, -1)
        )
        assert (
            compute_loss(network_plus) - compute_loss(network_minus)
        ) / 2 == pytest.approx(np.sum(gradient * delta), rel=1e-4)


def test_attention_detects_single_low_quality_passage(spark):
    rng = random.Random(13)

    def make_text(is_good, padding_words=None):
        middle = (
            generate_text(rng, 80)
            if is_good
            else generate_text(rng, 60).upper().replace(" ", "$$$ ")
        )
        return f"{generate_text(rng, padding_words or rng.randint(1, 500))} {middle} {generate_text(rng, padding_words or rng.randint(1, 500))}"

    model = fit_quality_model(
        *make_training_data(
            spark, [(make_text(i % 4), int(i % 4 > 0)) for i in range(1, 300)]
        )
    )
    scores = apply_to_texts(spark, model.score, [make_text(i % 2) for i in range(40)])
    assert [score >= 0.3 for score in scores] == [bool(i % 2) for i in range(40)]

    [weights] = apply_to_texts(
        spark, model.attention, [make_text(False, padding_words=1_000)]
    )
    assert sum(weights) == pytest.approx(1)
    assert sum(weights[len(weights) // 2 - 1 : len(weights) // 2 + 2]) > 0.5

    edge_case_scores = apply_to_texts(
        spark, model.score, [*EDGE_CASE_TEXTS, generate_long_text()]
    )
    assert (
        all(0 <= score <= 1 for score in edge_case_scores)
        and edge_case_scores[0] == edge_case_scores[1]
    )
    documents_df = make_documents_df(
        spark,
        [
            (1, good_text := make_text(True)),
            (1, good_text),
            (2, make_text(False)),
            (None, good_text),
        ],
    )
    filtered_df = drop_low_quality(documents_df, model)
    assert (filtered_df.columns, collect_sorted(filtered_df, "doc_id")) == (
        documents_df.columns,
        [(1,), (1,), (None,)],
    )


@pytest.mark.parametrize(
    ("fit", "without_labels", "with_three_ones"),
    [(fit_quality_model, 1 / 2, 4 / 5), (fit_toxicity_model, 1 / 3, 4 / 6)],
)
def test_scores_fall_back_to_smoothed_prior_without_both_classes(
    spark, fit, without_labels, with_three_ones
):
    untrained_model = fit(make_documents_df(spark, []), make_labels_df(spark, []))
    assert apply_to_texts(
        spark, untrained_model.score, ["some text", None]
    ) == pytest.approx([without_labels] * 2)
    assert apply_to_texts(spark, untrained_model.score, []) == []
    single_class_model = fit(
        make_documents_df(spark, enumerate("abc")),
        make_labels_df(spark, enumerate([1, 1, 1])),
    )
    assert apply_to_texts(
        spark, single_class_model.score, ["some text"]
    ) == pytest.approx([with_three_ones])


@pytest.mark.parametrize("n_languages", [2, 3, 4, 5, 6, 7, 8, 20, 100])
def test_codewords_differ_in_at_least_half_of_their_bits(n_languages):
    codewords = build_codewords(n_languages)
    assert len(codewords) == n_languages
    assert (
        min(np.sum(left != right) for left, right in combinations(codewords, 2))
        >= codewords.shape[1] / 2
    )


def test_decoding_corrects_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codewords(5)
    margins = 4.0 * codewords
    margins[:, :3] *= -1
    model = LanguageModel(list("abcde"), np.empty(0), np.full(codewords.shape, 1 / 15))
    assert model.decode(margins).argmax(axis=1).tolist() == [0, 1, 2, 3, 4]

    differing_bits = np.flatnonzero(codewords[0] != codewords[1])
    margins = 4.0 * codewords[:1]
    margins[0, differing_bits[:5]] *= -1
    assert model.decode(margins).argmax() == 1
    model.reliability[0, differing_bits[:5]] /= 4
    assert model.decode(margins).argmax() == 0


def test_language_model_classifies_unseen_texts_and_flags_mixed_languages(spark):
    rng = random.Random(14)
    examples = [
        (generate_text(rng, 150, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(25)
    ]
    model = fit_language_model(*make_training_data(spark, examples, "string"))
    held_out = [
        (generate_text(rng, length, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for length in (8, 300)
    ]
    predictions = apply_to_texts(spark, model.predict, [text for text, _ in held_out])
    assert [(prediction.lang, prediction.ambiguous) for prediction in predictions] == [
        (lang, False) for _, lang in held_out
    ]

    mixed_texts = [
        f"{generate_text(rng, n, SYLLABLES['bb'])} {generate_text(rng, 400 - n, SYLLABLES['ee'])}"
        for n in range(0, 401, 20)
    ]
    predictions = apply_to_texts(spark, model.predict, mixed_texts)
    assert (predictions[0].lang, predictions[-1].lang) == ("ee", "bb")
    assert any(prediction.ambiguous for prediction in predictions[5:-5])

    minority_prefix_text = (
        f"{generate_text(rng, 2_000, SYLLABLES['cc'])} {generate_long_text()}"
    )
    for text, prediction in zip(
        texts := [*EDGE_CASE_TEXTS, minority_prefix_text],
        apply_to_texts(spark, model.predict, texts),
        strict=True,
    ):
        has_letter = any(character.isalpha() for character in text or "")
        assert (
            prediction.lang in SYLLABLES and 0 < prediction.score <= 1
            if has_letter
            else tuple(prediction) == ("und", 0, True)
        )
    assert prediction.lang == "aa"


def test_language_model_handles_zero_or_one_language(spark):
    untrained_model = fit_language_model(
        make_documents_df(spark, []), make_labels_df(spark, [], "string")
    )
    assert apply_to_texts(spark, untrained_model.predict, ["text"]) == [
        ("und", 0, True)
    ]
    assert apply_to_texts(spark, untrained_model.predict, []) == []
    single_language_model = fit_language_model(
        *make_training_data(spark, [("some text", "aa")], "string")
    )
    assert apply_to_texts(spark, single_language_model.predict, ["other", "42"]) == [
        ("aa", 1, False),
        ("und", 0, True),
    ]


def test_counterfactual_pairs_only_include_sentences_with_identity_terms(spark):
    documents_df = make_documents_df(
        spark, [(1, "The Women met a man. Many humans came!\nSo did men"), (2, None)]
    )
    pairs = collect_sorted(
        generate_counterfactual_pairs(documents_df, ["women", "man", "men"])
    )
    assert {sentence for sentence, _ in pairs} == {"The Women met a man.", "So did men"}
    allowed = {
        template.format(term)
        for template in ("The {0} met a {0}.", "So did {0}")
        for term in ("women", "man", "men")
    }
    assert {counterfactual for _, counterfactual in pairs} <= allowed
    assert generate_counterfactual_pairs(documents_df, []).isEmpty()


def test_counterfactual_pairing_reduces_identity_bias_and_still_detects_abuse(spark):
    rng = random.Random(15)
    identity_terms = ["gay", "muslim", "women"]

    def pad_with_text(*words):
        return f"{generate_text(rng, 30)} {' '.join(words)} {generate_text(rng, 30)}"

    # The training set is biased: identity terms appear almost exclusively in toxic examples.
    examples = [(pad_with_text(), 0) for _ in range(300)] + [
        (pad_with_text(term), 0) for term in identity_terms
    ]
    examples += [
        (pad_with_text(rng.choice(identity_terms), *rng.sample(INSULTS, i % 5 > 0)), 1)
        for i in range(90)
    ]
    examples += [(pad_with_text(rng.choice(INSULTS)), 1) for _ in range(20)]
    neutral_texts = [pad_with_text(term) for term in identity_terms]
    abusive_texts = [pad_with_text(insult.upper()) for insult in INSULTS] + [
        pad_with_text("gay", "blockheads"),
        f"{generate_long_text()} dolt",
    ]
    baseline_model, paired_model = (
        fit_toxicity_model(*make_training_data(spark, examples), **options)
        for options in ({"pairing": 0}, {})
    )
    assert min(apply_to_texts(spark, baseline_model.score, neutral_texts)) > 0.5
    assert max(apply_to_texts(spark, paired_model.score, neutral_texts)) < 0.2
    assert min(apply_to_texts(spark, paired_model.score, abusive_texts)) > 0.5

    edge_case_scores = apply_to_texts(
        spark, paired_model.score, [*EDGE_CASE_TEXTS, generate_long_text()]
    )
    assert (
        all(edge_case_scores[0] <= score < 0.5 for score in edge_case_scores)
        and 0 < edge_case_scores[0] == edge_case_scores[1]
    )


def test_weak_toxicity_signals_accumulate_within_but_not_across_passages(spark):
    rng = random.Random(16)
    # Examples with one insult are labelled non-toxic; only those with several are labelled toxic.
    examples = [
        (f"{generate_text(rng, 40)} {' '.join(rng.sample(INSULTS, n))}", int(n > 1))
        for n in [0] * 300 + [1, 3] * 40
    ]
    model = fit_toxicity_model(*make_training_data(spark, examples))
    scattered_score, adjacent_score = apply_to_texts(
        spark,
        model.score,
        [f" {generate_text(rng, 2_000)} ".join(INSULTS), " ".join(INSULTS)],
    )
    assert scattered_score < 0.5 < adjacent_score
