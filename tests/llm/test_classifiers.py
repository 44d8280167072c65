import zlib
from dataclasses import replace

import numpy as np
import pytest

from offerlens.llm import jobs, quality, recurrent, toxicity
from offerlens.llm.labelled import LabelledSample, fit_on_sample
from offerlens.llm.words import TokenizedWords
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    table,
)

LABELS_SCHEMA = "doc_id long, label int"
# These insults are made up for the test.
INSULTS = ["grobnik", "zarthug", "plimwad"]


def draw_sample(docs_df, labels_df, *limits, seed):
    return fit_on_sample(docs_df, labels_df, lambda sample: sample, *limits, seed)


def generate_toxic_text(seed, n_words):
    words = generate_text(seed, n_words).split()
    for i in range(1 + seed % 3):
        words.insert((seed * 7 + i * 31) % n_words, INSULTS[(seed // 3 + i) % 3])
    return " ".join(words)


@pytest.fixture(scope="module")
def toxicity_model():
    texts = [
        generate_toxic_text(i, 20 + i) if i % 4 == 0 else generate_text(i, 20 + i)
        for i in range(240)
    ]
    return toxicity.train(
        LabelledSample(texts, (np.arange(240) % 4 == 0).astype(int), (180, 60)),
        toxicity.ToxicitySettings(),
    )


@pytest.fixture(scope="module")
def quality_model():
    texts = [
        (
            generate_text(i, 80)
            if i % 2
            else generate_text(i, 80).upper().replace(" ", "!! ")
        )
        for i in range(60)
    ]
    return quality.train(
        LabelledSample(texts, np.arange(60) % 2, (30, 30)),
        replace(quality.QualitySettings(), steps=600),
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = recurrent.init_weights(3, 4, 2, rng)
    weights = {name: rng.normal(size=value.shape) for name, value in weights.items()}
    inputs = rng.normal(size=(5, 3, 2))
    d_logits = rng.normal(size=2)
    gradients, d_inputs = recurrent.run(weights, inputs)[1](d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(recurrent.run(weights, inputs)[0] @ d_logits)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_sliding_windows_cover_all_words_within_text_boundaries():
    words = TokenizedWords(
        [generate_text(n_words, n_words) for n_words in (0, 1, 19, 20, 21, 36, 37, 500)]
    )
    text_ids, positions = words.windows(20, 16)
    assert np.bincount(text_ids).tolist() == [1, 1, 1, 1, 2, 2, 3, 31]
    assert set(positions.ravel()) == {-1, *range(len(words.hashes))}
    assert (
        (positions < 0)
        | (np.searchsorted(words.bounds, positions, "right") - 1 == text_ids[:, None])
    ).all()


def test_detects_insults_in_long_texts_and_unseen_inflections(toxicity_model):
    clean = generate_text("clean", 20_000)
    toxic = generate_toxic_text(5, 30)
    inflected = (
        f"{generate_text(1, 20)} Grobniks and zarthugs! {generate_text(2, 20)} plimwads"
    )
    scores = toxicity_model.score(
        [
            f"{toxic} {clean}",
            f"{clean} {toxic}",
            inflected,
            clean,
            generate_text("short", 5),
            "",
        ]
    )
    assert (scores >= jobs.TOXICITY.threshold).tolist() == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]


def test_detects_insult_substring_at_any_offset(toxicity_model):
    texts = [
        "q" * offset + INSULTS[0] + "q" * (100 - offset) for offset in range(1, 100)
    ]
    tokenized = toxicity.TokenizedTexts.of([*texts, "q" * 107], toxicity_model.settings)
    *toxic_features, clean_feature = toxicity_model.features(
        toxicity_model.look_up(tokenized), 0
    )[:, -1]
    assert min(toxic_features) == max(toxic_features) > 1 and clean_feature == 0


def test_word_ngrams_have_no_duplicates():
    tokenized = toxicity.TokenizedTexts.of(
        ["a abc abcd abcdefghijklmnopqrstuvwxyz0123456789"], toxicity.ToxicitySettings()
    )
    assert tokenized.ngrams.sizes.tolist() == [1, 1, 2, 34]
    assert len(set(tokenized.ngrams.values[-34:])) == 34


def test_unknown_language_is_not_toxic(toxicity_model):
    assert toxicity_model.score(["ξένη γλώσσα " * n for n in (1, 10, 1000)]).max() < 0.1


def test_batch_scores_match_single_text_scores_on_edge_cases(
    spark, toxicity_model, quality_model
):
    for score_fn, model in [
        (toxicity.score_toxicity, toxicity_model),
        (quality.score_quality, quality_model),
    ]:
        actual = sorted(
            score_fn(
                make_documents_df(spark, make_edge_case_documents()), model
            ).collect(),
            key=lambda row: (str(row[0]), row[1]),
        )
        expected = sorted(
            (str(doc_id), model.score([text or ""])[0])
            for doc_id, text in make_edge_case_documents()
        )
        assert [row.score for row in actual] == pytest.approx(
            [value for _, value in expected], abs=1e-5
        )
        assert all(0 <= row.score <= 1 for row in actual)
        assert score_fn(make_documents_df(spark, []), model).count() == 0


def test_filter_drops_only_toxic_rows(spark, toxicity_model):
    filtered_df = toxicity.drop_toxic(
        make_documents_df(
            spark, [*make_edge_case_documents(), (907, generate_toxic_text(5, 50))]
        ),
        toxicity_model,
        0.3,
    )
    assert sort_rows(filtered_df.collect()) == sort_rows(
        make_documents_df(spark, make_edge_case_documents()).collect()
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 0), ([(906, 0), (907, None)], 0), ([(906, 1), (1, 0)], 1)],
)
def test_predicts_base_rate_when_a_class_is_missing(spark, labels, expected):
    sample = draw_sample(
        make_documents_df(spark, make_edge_case_documents()),
        table(spark, LABELS_SCHEMA, labels),
        100,
        10**6,
        seed=0,
    )
    models = toxicity.train(sample, toxicity.ToxicitySettings()), quality.train(
        sample, quality.QualitySettings()
    )
    for model in models:
        assert model.score(["", "text"]).tolist() == [expected, expected]


def test_sample_is_bounded_untruncated_and_independent_of_partitioning(spark):
    rows = [(i, generate_text(i, 5000 if i == 1 else 20)) for i in range(100)]
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [*((i, int(i < 4)) for i in range(100)), (2, 0), (5, 9), (None, 1)],
    )
    first, second = (
        draw_sample(
            make_documents_df(spark, rows).repartition(n), labels_df, 20, 10_000, seed=0
        )
        for n in (1, 5)
    )
    assert first.texts == second.texts and set(first.texts) <= {
        text for _, text in rows
    }
    assert (first.totals, np.bincount(first.labels).tolist()) == ((96, 4), [10, 3])


@pytest.mark.parametrize(
    ("job", "task", "least_accuracy"),
    [
        (jobs.quality_scores, jobs.QUALITY, 0.98),
        (jobs.toxicity_scores, jobs.TOXICITY, 0.9),
    ],
)
def test_held_out_accuracy(spark, sample_dir, job, task, least_accuracy):
    rows = (
        job(spark, sample_dir)
        .join(jobs.corpus_table(spark, sample_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out
        == (zlib.crc32(b"%d" % row.doc_id) % task.n_folds == task.held_out_fold)
        for row in rows
    )
    assert all(row.predicted == (row.score >= task.threshold) for row in rows)
    held_out = [row for row in rows if row.held_out]
    train_ids = {
        row.doc_id for row in task.training_labels(spark, sample_dir).collect()
    }
    assert train_ids.isdisjoint(row.doc_id for row in held_out)
    neg_scores, pos_scores = (
        np.array([row.score for row in held_out if row[task.column] == label])
        for label in (0, 1)
    )
    assert (pos_scores[:, None] > neg_scores).mean() >= 0.9
    assert (
        np.mean([row.predicted == row[task.column] for row in held_out])
        >= least_accuracy
    )
