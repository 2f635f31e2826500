"""Tests that lexicon learning evaluates every candidate term and counts near-duplicates once."""

import random

import pytest

from songlab.llm import toxicity
from tests.checks import LARGE_DATA_SETTINGS, assert_same_rows, settings
from tests.llm import corpora

# All texts and insults in this module are synthetic test data.


def fit_lexicon(spark, clean: list[str], toxic: list[str]) -> toxicity.Lexicon:
    labels = [(n, int(n >= len(clean))) for n in range(len(clean + toxic))]
    return toxicity.learn_lexicon(
        corpora.table(spark, enumerate(clean + toxic)),
        corpora.table(spark, labels, "doc_id long, label int"),
    )


@pytest.mark.parametrize(
    "tuning", [{}, LARGE_DATA_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_near_duplicates_of_long_toxic_text_do_not_displace_insults(spark, tuning):
    rng = random.Random(3)
    clean = [corpora.generate_text(rng, 300) for _ in range(400)]
    toxic = [
        f"{corpora.generate_text(rng, 30)} {insult}" for insult in corpora.INSULTS * 6
    ]
    long_text = " ".join(f"plain{i}" for i in range(5_500))
    toxic += [
        f"{corpora.apply_random_edits(rng, long_text, 5)} dolt" for _ in range(30)
    ]
    # This term only reaches the required three examples through one of the near-duplicates.
    for n in (0, 1, -1):
        toxic[n] += " oaf"
    clean += [" ".join(f"calm{n}x{i}" for i in range(500)) for n in range(20)]
    with settings(spark, tuning):
        lexicon = fit_lexicon(spark, clean, toxic)
    assert len(lexicon.weights) == 5 and set(lexicon.weights) == {
        *corpora.INSULTS,
        "oaf",
    }
    unseen_df = corpora.table(spark, enumerate(["plain7 plain8", *corpora.INSULTS]))
    assert_same_rows(toxicity.drop_toxic(unseen_df, lexicon), [(0, "plain7 plain8")])


def test_learns_every_term_with_independent_support(spark):
    terms = [f"{i:04}" for i in range(5_200)]
    clean = [" ".join(f"calm{n}x{i}" for i in range(2_000)) for n in range(150)]
    toxic = [term + punctuation for term in terms for punctuation in ".!?"]
    weights = fit_lexicon(spark, clean, toxic).weights
    assert len(weights) == len(terms) and set(weights) == set(terms)
