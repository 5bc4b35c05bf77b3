"""Tests for secret candidate detection, feature extraction and the random forest. All credentials are fake."""

import random
import string

import pytest
from pyspark.sql.functions import col, lit

from moodgrid.llm import secret_scan
from moodgrid.llm.forest import fit_forest
from tests.rows import values

FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)
DICTIONARY = ("client", "default", "handler", "request", "session", "value")
SAMPLE_SECRET = "Zk3fQ9xT1mB7vC2nL8pR4sW6"


def generate_findings(seed: int, n: int) -> list[tuple]:
    """Generate ``n`` secrets, each with three false positives that differ only in path, context or value."""
    rng, rows = random.Random(seed), []
    for _ in range(n):
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randrange(20, 40))
        )
        rows += [
            ("src/app.py", 'token = "', key, '"', True),
            ("tests/app.py", 'token = "', key, '"', False),
            ("src/app.py", 'digest = "', key, '"', False),
            ("src/app.py", 'token = "', "".join(rng.sample(DICTIONARY, 4)), '"', False),
        ]
    return rows


@pytest.fixture(scope="module")
def model(make):
    return secret_scan.fit_secret_model(
        make.table(FINDINGS_SCHEMA, *generate_findings(0, 80), (None,) * 5), DICTIONARY
    )


def test_forest_learns_xor_feature_interaction(spark):
    df = spark.range(4_000).selectExpr(
        "id", "transform(array(1, 2, 3), n -> pmod(hash(id, n), 10)) AS values"
    )
    df = df.withColumn("label", (col("values")[0] > 3) != (col("values")[1] > 6))
    forest = fit_forest(df.filter("id < 3000"), 3, n_trees=8, depth=4)
    assert forest == fit_forest(
        df.filter("id < 3000").repartition(3), 3, n_trees=8, depth=4
    )
    assert len(set(map(tuple, forest.shares))) == 8
    held_out = (
        df.filter("id >= 3000")
        .select("values", "label", forest.probability(col("values")))
        .collect()
    )
    assert (
        sum(label == (probability > 0.5) for _, label, probability in held_out) >= 990
    )

    def predict_tree(tree, features, node=1):
        feature = forest.features[tree][node]
        if feature < 0:
            return forest.shares[tree][node]
        return predict_tree(
            tree,
            features,
            2 * node + (features[feature] > forest.thresholds[tree][node]),
        )

    for features, _, probability in held_out:
        assert probability == pytest.approx(
            sum(predict_tree(tree, features) for tree in range(8)) / 8
        )


def test_candidates_include_byte_offsets_and_context(documents):
    text = f"é above\nkey {SAMPLE_SECRET}== then PASSWORD: 'hunter2!x' note: something short\nbelow {SAMPLE_SECRET}"
    candidates = sorted(
        secret_scan.find_candidates(documents(text), lit("p")).collect()
    )
    assert [(row.before, row.value, row.after) for row in candidates] == [
        ("key ", f"{SAMPLE_SECRET}==", " then PASSWORD: '"),
        (" then PASSWORD: '", "hunter2!x", "' note: something short"),
        ("below ", SAMPLE_SECRET, ""),
    ]
    assert all(
        text.encode()[row.start_byte : row.end_byte].decode() == row.value
        for row in candidates
    )


def test_features_match_hand_computed_values(make):
    features = secret_scan.candidate_features(DICTIONARY)
    row = (
        make.table(
            FINDINGS_SCHEMA,
            ("Docs/a.md", "Secret=", "ClientValue_00x9zzzz", " example", None),
        )
        .withColumns(features)
        .first()
    )
    assert {name: row[name] for name in features if row[name]} == {
        "length": 17,
        "class_transitions": 8,
        "repeated_characters": 4,
        "digits": 3,
        "hex_digits": 7,
        "separators": 1,
        "dictionary_coverage": 11,
        **dict.fromkeys(
            ["test_path", "secret_cue", "placeholder_cue", "assigned"], True
        ),
    }


def test_separates_unseen_secrets_from_false_positives(make, model):
    held_out = make.table(FINDINGS_SCHEMA, *generate_findings(1, 50)).withColumn(
        "expected", col("is_secret")
    )
    classified = secret_scan.classify_candidates(held_out, model)
    assert set(values(classified, "expected", "is_secret")) == {
        (False, False),
        (True, True),
    }
    assert "Python" not in classified._jdf.queryExecution().executedPlan().toString()


def test_redacts_secrets_in_edge_case_rows(make, model):
    secret_line = f'é token = "{SAMPLE_SECRET}"\n'
    benign_line = f'digest = "{SAMPLE_SECRET}"'
    rows = [
        (None, secret_line),
        (1, None),
        (2, ""),
        (3, secret_line + benign_line),
        (3, secret_line + benign_line),
        (4, secret_line * 5_000),
    ]
    docs = make.table("doc_id bigint, text string", *rows).selectExpr(
        "*", "7 AS values", "string(null) AS path"
    )
    classified = secret_scan.classify_candidates(
        secret_scan.find_candidates(docs, col("path")), model
    )
    assert classified.count() == 5_003
    expected = [
        (doc_id, text and text.replace(secret_line, 'é token = "[SECRET]"\n'), 7, None)
        for doc_id, text in rows
    ]
    assert values(secret_scan.redact_secrets(docs, classified)) == expected


def test_redacts_documents_with_duplicate_ids_independently(make, model):
    secret_line = f'token = "{SAMPLE_SECRET}"'
    rows = [
        (doc_id, text)
        for doc_id in (None, 1)
        for text in (secret_line, f"and {secret_line}", "é plain words " * 9)
    ]
    docs = make.table("doc_id bigint, text string", *rows)
    classified = secret_scan.classify_candidates(
        secret_scan.find_candidates(docs, lit("")), model
    )
    expected = [
        (doc_id, text.replace(SAMPLE_SECRET, "[SECRET]")) for doc_id, text in rows
    ]
    assert sorted(
        values(secret_scan.redact_secrets(docs, classified)), key=str
    ) == sorted(expected, key=str)


def test_common_words_returns_most_frequent_lowercase_words(documents):
    assert secret_scan.common_words(
        documents("the the cat dog Dog Dog a a a x1y x1y", None, "the"), 2
    ) == ("the", "cat")


def test_handles_empty_input(make, documents):
    untrained_model = secret_scan.fit_secret_model(
        make.table(FINDINGS_SCHEMA), secret_scan.common_words(documents())
    )
    for texts in ([], [SAMPLE_SECRET]):
        candidates = secret_scan.find_candidates(documents(*texts), lit(""))
        assert values(
            secret_scan.classify_candidates(candidates, untrained_model), "is_secret"
        ) == [True] * len(texts)
