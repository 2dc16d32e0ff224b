"""Test candidate extraction, the random forest and secret scanning. All credentials are fake."""

import hashlib
import string
from random import Random

import pytest
from pyspark.sql.functions import col, expr, lit

from deskflow.llm.forest import train_forest
from deskflow.llm.secret_scan import find_candidates, scan_secrets, train_secret_model
from tests.compare import assert_rows
from tests.llm.corpus import documents, create_dataframe, prose

FINDINGS_SCHEMA = (
    "path string, candidate string, before string, after string, is_secret boolean"
)
KEY = "q7Hx2LmZ9wRt4VbN8cYp3JkD"
DIGEST = hashlib.sha1(b"made up").hexdigest()


def generate_labelled_findings(count, seed):
    """Yield labelled findings distinguishable only by their characters, context or path."""
    rng = Random(seed)
    for n in range(count):
        length = rng.randint(20, 40)
        key = "".join(rng.choices(string.ascii_letters + string.digits, k=length))
        digest = rng.randbytes(20).hex()
        placeholder = "_".join(
            rng.sample("your example token here value secret".split(), 4)
        )
        path, candidate, name, is_secret = rng.choice(
            [
                ("app/main.py", key, "token", True),
                ("app/main.py", digest, "api_key", True),
                ("tests/fixtures.py", key, "token", False),
                ("app/main.py", digest, "commit", False),
                ("app/main.py", placeholder, "token", False),
            ]
        )
        yield path, candidate, f'{prose(n, 3)} {name} = "', f'" {prose(-n, 3)}', is_secret


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, None, None, True),
        (None, KEY),
        (None, "", None, None, False),
    ]
    return train_secret_model(
        create_dataframe(
            spark,
            [*generate_labelled_findings(600, 0), *invalid_rows, *invalid_rows],
            FINDINGS_SCHEMA,
        )
    )


def test_forest_learns_feature_interactions(spark):
    examples = spark.range(3_000).selectExpr(
        "id AS example_id",
        *(f"int(pmod(xxhash64(id, '{name}'), 10)) AS {name}" for name in "abc"),
    )
    examples = examples.withColumn("label", expr("(a < 3) <> (b < 7)"))
    forest = train_forest(
        examples.filter("example_id < 2000"), list("abc"), trees=12, depth=8
    )
    is_correct = (forest.probability() > 0.5) == col("label")
    assert examples.filter("example_id >= 2000").filter(is_correct).count() >= 970
    assert len({str(tree.splits) for tree in forest.trees}) > 6


def test_classifies_held_out_findings_correctly(spark, model):
    scored = model.score(
        create_dataframe(spark, generate_labelled_findings(500, 1), FINDINGS_SCHEMA)
    )
    assert scored.filter("(probability >= 0.5) = is_secret").count() >= 490


def test_candidates_include_offset_and_context(spark):
    text = f'😀\0 pwd: "tulip!42" short="no" url?key=tulip%20x&y {KEY}\n{DIGEST}=='
    candidates = sorted(
        find_candidates(documents(spark, [(1, text)]), lit("a.txt")).collect()
    )
    assert [row.candidate for row in candidates] == [
        "tulip!42",
        "tulip%20x",
        KEY,
        f"{DIGEST}==",
    ]
    assert all(text.startswith(row.candidate, row.start) for row in candidates)
    assert (candidates[0].before, candidates[3].after) == ('😀  pwd: "', "")
    assert candidates[2].before == ' pwd: "tulip!42" short="no" url?key=tulip%20x&y '


def test_extracts_full_passwords_from_config_commands_and_urls(spark):
    # These passwords and hosts are fake test data.
    templates = [
        "password: {}",
        "password = {}\n",
        "password:{}",
        "pwd ={}",
        "--password {} -v",
    ]
    templates += [
        "pin:\t{}, x",
        "pin" + " " * 70 + "=" + " " * 70 + "{}",
        'pin =   "{}"',
    ]
    templates += [
        "Password '{}'",
        "database_admin_password {}",
        "note: password={}",
        "a key token {}",
    ]
    templates += [
        "postgres://app:{}@db",
        "URL=redis://:{}@db/0",
        'url: "jdbc:mysql://app:{}@db"',
    ]
    templates += ["url: https://db:8080/a?token={}&b", "link: Server=db;Password={};"]
    cases = [
        (template, value)
        for template in templates
        for value in ("Xk3mP9qLw2Z!", "s3cr3tPw9", KEY)
    ]
    cases += [
        (template, "Xk3m&P9q;Lw2,Z<7>a.b@c")
        for template in [*templates[:3], "password={}", templates[12]]
    ]
    cases += [("(token: {}).", KEY), ("ftp://app:{}@files.invalid", "pw1")]
    docs = documents(
        spark, enumerate(template.format(value) for template, value in cases)
    )
    candidates = (
        find_candidates(docs, lit("a.txt"))
        .select("doc_id", "start", "candidate")
        .collect()
    )
    missed = [
        case
        for n, case in enumerate(cases)
        if (n, case[0].index("{"), case[1]) not in candidates
    ]
    assert not missed, f"{len(missed)} of {len(cases)}"
    clean_docs = documents(
        spark, [(1, "perfectly ordinary sentences at https://a.invalid pin: short")]
    )
    assert find_candidates(clean_docs, lit("a.txt")).isEmpty()


def test_context_spans_adjacent_candidates(spark):
    text = f'é😀 github_access_token = "{DIGEST}" ' + "a=tulip!42&" * 9
    text += f"{prose(1)} {KEY} {KEY}"
    candidates = find_candidates(
        documents(spark, [(1, text)] * 2), lit("a.txt")
    ).collect()
    assert len(candidates) == 13
    for row in candidates:
        assert row.before == text[: row.start][-48:]
        assert row.after == text[row.start + len(row.candidate) :][:48]


def test_long_variable_name_distinguishes_token_from_checksum(spark, model):
    names = ["github_access_token", "package_checksum_sha1"]
    docs = documents(spark, enumerate(f'{name} = "{DIGEST}"' for name in names))
    findings = scan_secrets(docs, model, lit("app/main.py")).filter("start > 0")
    assert_rows(findings.select("doc_id", "is_secret"), [(0, True), (1, False)])


def test_handles_edge_case_rows(spark, model, capsys):
    leak = f'token = "{KEY}"'
    filler = "plain words " * 100_000
    rows = [(1, None), (2, ""), (3, f'commit = "{DIGEST}"')]
    rows += [(4, leak), (4, leak), (None, filler + leak)]
    report = scan_secrets(documents(spark, rows), model, col("source"))
    assert_rows(
        report.select("doc_id", "path", "start", "length", "is_secret"),
        [
            (3, None, 10, 40, False),
            (4, None, 9, 24, True),
            (None, None, len(filler) + 9, 24, True),
        ],
    )
    assert (
        report.filter("doc_id = 4").first().sha256
        == hashlib.sha256(KEY.encode()).hexdigest()
    )
    report.explain()
    assert "Python" not in capsys.readouterr().out
    assert scan_secrets(documents(spark, []), model, col("source")).isEmpty()


def test_flags_all_candidates_without_training_data(spark):
    untrained_model = train_secret_model(create_dataframe(spark, [], FINDINGS_SCHEMA))
    report = scan_secrets(documents(spark, [(1, KEY)]), untrained_model, col("source"))
    assert_rows(report.select("probability", "is_secret"), [(0.5, True)])
