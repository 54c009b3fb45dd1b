import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cropmart.llm import context_mixing, jobs, unigram
from cropmart.llm.context_mixing import (
    BLOCK_BYTES,
    END_MARKER,
    PADDING_BYTES,
    MAX_LOG_ODDS,
    MAX_STEP,
    Contexts,
)
from cropmart.llm.corpus import DOCUMENTS, WORD_PATTERN
from tests.llm.made_up import documents, make_edge_case_rows, prose
from tests.support import assert_same_rows, read_records, to_sorted_tuples

CONTEXTS = Contexts()
TRAINING_DOCS = [(n, prose(random.Random(n), 200)) for n in range(150)]


@pytest.fixture(scope="module")
def model(spark):
    return context_mixing.train(documents(spark, TRAINING_DOCS), CONTEXTS)


def bits(model, *texts):
    return context_mixing.compute_code_lengths(
        list(texts), model.contexts, model.counts.value, model.weights
    ).tolist()


def reference_bit_counts(texts):
    """Count the bit prefixes of the byte following each context. Prefixes are encoded with a leading sentinel 1 bit."""
    counts = Counter()
    for text in texts:
        padded = END_MARKER * PADDING_BYTES + text.encode() + END_MARKER
        for i in range(PADDING_BYTES, len(padded)):
            prefixes = [(256 | padded[i]) >> shift for shift in range(9)]
            counts.update(
                (padded[i - order : i], prefix)
                for order in CONTEXTS.orders
                for prefix in prefixes
            )
    return counts


def reference_encode(model, counts, text):
    """Return the code length in bits, predicting each bit sequentially with no lookahead."""
    weights = model.weights.astype(float)
    calibration = np.zeros(2 * MAX_LOG_ODDS + 1)
    history, total_bits = END_MARKER * PADDING_BYTES, 0
    for block_start in range(0, len(text) + 1, BLOCK_BYTES):
        weight_grad = np.zeros_like(weights)
        calibration_grad = np.zeros_like(calibration)
        for byte in (text + END_MARKER)[block_start : block_start + BLOCK_BYTES]:
            contexts, prefix = [history[-order:] for order in CONTEXTS.orders], 1
            weight_set = sum(
                counts[context, 1] >= context_mixing.MIN_CONFIDENT_COUNT
                for context in contexts
            )
            for position in range(8):
                bit_counts = [
                    [counts[context, 2 * prefix + bit] for context in contexts]
                    for bit in (0, 1)
                ]
                zeros, ones = np.array(bit_counts) + context_mixing.PSEUDO_COUNT
                log_odds = np.clip(
                    weights[weight_set, :, position] @ np.log(ones / zeros),
                    -MAX_LOG_ODDS,
                    MAX_LOG_ODDS,
                )
                bucket = round(log_odds) + MAX_LOG_ODDS
                probability = 1 / (1 + math.exp(-log_odds - calibration[bucket]))
                bit = byte >> 7 - position & 1
                total_bits -= math.log2(probability if bit else 1 - probability)
                weight_grad[weight_set, :, position] += (bit - probability) * np.log(
                    ones / zeros
                )
                calibration_grad[bucket] += bit - probability
                prefix = 2 * prefix + bit
            history += bytes([byte])
        weights += np.clip(context_mixing.MIXER_RATE * weight_grad, -MAX_STEP, MAX_STEP)
        calibration += np.clip(
            context_mixing.MAP_RATE * (calibration_grad - calibration_grad[::-1]),
            -MAX_STEP,
            MAX_STEP,
        )
    return total_bits


def reference_base_scores(texts, train_texts):
    def tokenize(text):
        return [
            *re.findall(
                WORD_PATTERN,
                re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
            ),
            None,
        ]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()
    for text in texts:
        token_counts = [counts[token] for token in tokenize(text)]
        log_probs = (
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        yield len(token_counts), sum(map(bool, token_counts)), total, sum(log_probs)


def test_code_lengths_match_sequential_reference(model, monkeypatch):
    rng = random.Random(1)
    texts = [
        prose(rng, 120).encode(),
        b"",
        b"x" * (BLOCK_BYTES - 1),
        rng.randbytes(300).hex().encode(),
        b"ba ce",
    ]
    counts = reference_bit_counts(text for _, text in TRAINING_DOCS)
    expected = pytest.approx(
        [reference_encode(model, counts, text) for text in texts], rel=1e-4
    )
    assert bits(model, *texts) == expected
    monkeypatch.setattr(context_mixing, "STRETCH_BYTES", 2 * BLOCK_BYTES)
    monkeypatch.setattr(context_mixing, "LANES", 2)
    assert bits(model, *texts) == expected


def test_context_counts_do_not_collide_at_any_broadcast_limit(spark):
    # Use synthetic random text so that nearly every long context is rare or unseen.
    rng = random.Random(5)
    texts = ["".join(map(chr, rng.choices(range(32, 127), k=500))) for _ in range(42)]
    train_texts = texts[:40]
    eval_texts = [*texts[39:], texts[39], "", None]
    counts = reference_bit_counts(train_texts)
    expected = None
    for options in ({}, {"frequent": 10_000}, {"frequent": 0}):
        trained_model = context_mixing.train(
            documents(spark, list(enumerate(train_texts))), **options
        )
        expected = expected or [
            -reference_encode(trained_model, counts, (text or "").encode())
            for text in eval_texts
        ]
        docs = documents(spark, list(enumerate(eval_texts)))
        scores = context_mixing.score(docs, trained_model)
        assert [
            score / math.log10(2)
            for _, score in to_sorted_tuples(scores, "doc_id", "score")
        ] == pytest.approx(expected, rel=1e-4)
        assert scores.columns == [*docs.columns, "bits_per_byte"]
        assert (trained_model.rare is not None) == bool(options)


def test_unseen_prose_code_length_is_near_entropy_and_far_below_shuffled_text(model):
    text = prose(random.Random(999), 3_000).encode()
    # Each word has one of 4 lengths (2 bits) and averages 2.5 syllables, each one of 16 (4 bits).
    entropy = 3_000 * (2 + 2.5 * 4)
    prose_bits, shuffled_bits = bits(
        model, text, bytes(random.Random(2).sample(list(text), len(text)))
    )
    assert 0.97 * entropy < prose_bits < 1.1 * entropy < shuffled_bits / 3


def test_pretrained_weights_and_online_adaptation_reduce_code_length(
    model, monkeypatch
):
    in_domain = prose(random.Random(998), 100).encode()
    out_of_domain = b"The quick brown fox jumps over a lazy dog. " * 200
    pretrained_bits = bits(model, in_domain, out_of_domain)
    uniform_weight_model = context_mixing.ContextMixingModel(
        model.contexts, model.counts, np.full_like(model.weights, 0.25)
    )
    assert pretrained_bits[0] < bits(uniform_weight_model, in_domain)[0]
    monkeypatch.setattr(context_mixing, "MAX_STEP", 0)
    assert pretrained_bits[1] < 0.9 * bits(model, out_of_domain)[0]


def test_training_does_not_depend_on_partitioning(spark, model):
    repartitioned_model = context_mixing.train(
        documents(spark, TRAINING_DOCS[::-1]).repartition(5), CONTEXTS
    )
    assert np.array_equal(
        repartitioned_model.counts.value.pairs, model.counts.value.pairs
    )
    assert np.array_equal(
        repartitioned_model.counts.value.before, model.counts.value.before
    )
    assert repartitioned_model.weights == pytest.approx(model.weights)


def test_scores_edge_cases_and_untrained_model_uses_eight_bits_per_byte(spark, model):
    docs = documents(spark, make_edge_case_rows())
    empty_docs = documents(spark, [])
    assert all(
        -math.inf < score < 0
        for (score,) in to_sorted_tuples(context_mixing.score(docs, model), "score")
    )
    untrained_scores = context_mixing.score(
        docs, context_mixing.train(empty_docs, CONTEXTS)
    )
    assert_same_rows(
        untrained_scores.select("bits_per_byte"),
        [(8,)] * len(make_edge_case_rows()),
        tolerance=1e-6,
    )
    assert context_mixing.score(empty_docs, model).isEmpty()


@pytest.mark.parametrize(
    "frequent, trained_on", [(0, 4), (50, 4), (10**6, 12), (50, 0)]
)
def test_unigram_scores_match_reference_at_any_broadcast_limit(
    spark, frequent, trained_on
):
    ids, texts, *_ = zip(*make_edge_case_rows(), strict=True)
    counts = unigram.count_tokens(documents(spark, make_edge_case_rows()[:trained_on]))
    scored = unigram.score(documents(spark, make_edge_case_rows()), counts, frequent)
    expected = [
        (n, *metrics)
        for n, metrics in zip(
            ids, reference_base_scores(texts, texts[:trained_on]), strict=True
        )
    ]
    assert_same_rows(
        scored.select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score"),
        expected,
    )
    assert unigram.score(documents(spark, []), counts).isEmpty()


def test_corpus_scoring_excludes_holdout_split_from_training(spark, input_dir):
    ids, texts = zip(
        *((row["doc_id"], row["text"]) for row in read_records(input_dir, DOCUMENTS)),
        strict=True,
    )
    holdout_mask = [zlib.crc32(str(n).encode()) % 10 == 0 for n in ids]
    base_scores = reference_base_scores(
        texts,
        [
            text
            for text, held_out in zip(texts, holdout_mask, strict=True)
            if not held_out
        ],
    )
    scored = jobs.score_documents(spark, input_dir)
    expected = [
        (n, held_out, *metrics)
        for n, held_out, metrics in zip(ids, holdout_mask, base_scores, strict=True)
    ]
    assert_same_rows(scored.drop("score", "bits_per_byte"), expected)
    means = dict(to_sorted_tuples(scored.groupBy("held_out").avg("bits_per_byte")))
    assert means[False] < means[True] < 3
