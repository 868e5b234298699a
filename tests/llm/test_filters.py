import random

from edgewise.llm import secret_scan, toxicity
from tests.llm.rows import documents

# Made-up words; the last two stand for insults.
WORDS = "river stone garden window letter music winter bread silver road paper cloud".split()
BAD = ["zorgh", "blimfang"]


def labelled(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [rng.choice(WORDS) for _ in range(rng.randrange(5, 80))]
        toxic = rng.random() < 0.2
        rude = toxic or rng.random() < 0.1
        if toxic:
            words.insert(rng.randrange(len(words)), BAD[0])
        if rude:
            words.insert(rng.randrange(len(words)), BAD[1].upper() + "!")
        rows.append((i, " ".join(words), int(rude), int(toxic)))
    return rows


def test_chain_finds_held_out_toxic_documents(spark):
    rows = labelled(900, 1)
    docs = documents(spark, [(i, t) for i, t, *_ in rows])
    labels = spark.createDataFrame([(i, r, t, "x") for i, _, r, t in rows[:600]] + [(5000, 1, None, "x")], "doc_id long, rude int, toxic int, word string")
    chain = toxicity.train(docs, labels, ["rude", "toxic"])
    found = {r.doc_id: r.rejected for r in toxicity.classify(docs, chain).collect()}
    held_out = rows[600:]
    assert sum(found[i] != bool(t) for i, _, _, t in held_out) <= 0.02 * len(held_out)


def test_odd_rows_are_classified_and_nothing_is_rejected_without_labels(spark):
    docs = documents(spark)
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "doc_id long, toxic int")
    assert toxicity.classify(docs, toxicity.train(docs, labels, ["toxic"])).count() == docs.count()
    none = toxicity.train(docs, labels.limit(0), ["toxic"])
    assert none is None and toxicity.classify(docs, none).where("rejected").count() == 0
    assert toxicity.classify(docs.limit(0), none).collect() == []


def made_up_secret(rng):
    return "".join(rng.choice("0123456789abcdef") for _ in range(40))


def test_secrets_are_found_and_redacted(spark):
    rng = random.Random(2)
    rows, secrets, numbers = [], [], []
    for i in range(300):
        words = [rng.choice(WORDS) for _ in range(30)]
        if i % 3 == 0:  # made-up credentials
            secrets.append((i, made_up_secret(rng)))
            words.insert(rng.randrange(30), f'token = "{secrets[-1][1]}"')
        elif i % 3 == 1:  # made-up account numbers
            numbers.append((i, str(rng.randrange(10**15, 10**16))))
            words.insert(rng.randrange(30), numbers[-1][1])
        rows.append((i, " ".join(words)))
    docs = documents(spark, [*rows, (None, None), (500, "")])
    findings = secret_scan.scan(docs).collect()
    texts = dict(rows)
    assert {(r.doc_id, r.value) for r in findings if r.is_secret} == set(secrets)
    assert {(r.doc_id, r.value) for r in findings if not r.is_secret} == set(numbers)
    assert all(texts[r.doc_id][r.start :].startswith(r.value) for r in findings)
    redacted = secret_scan.redact(docs, secret_scan.scan(docs))
    assert redacted.columns == docs.columns
    after = {r.doc_id: r.text for r in redacted.collect()}
    assert after == {**{i: texts[i] for i in texts}, **{i: texts[i].replace(s, "[SECRET]") for i, s in secrets}, None: None, 500: ""}


def test_assigned_values_of_any_form_are_candidates(spark):
    # Made-up credentials.
    rows = [
        (1, 'password = "Tr0ub4dor&3" # a note'),
        (2, "DB_PASSWORD=x7!\nAPI_KEY=0123456789abcdef0123\nSESSION_ID=ab12cd34ef56"),
        (3, '{"authToken": "QwErTyUiOpAsDfGhJkLz", "colour": "red"}'),
        (4, "The monkey: a story. Time: 10:30"),
    ]
    found = secret_scan.candidates(documents(spark, rows)).collect()
    values = {(r.doc_id, r.value) for r in found}
    assert values == {(1, "Tr0ub4dor&3"), (2, "x7!"), (2, "0123456789abcdef0123"), (2, "ab12cd34ef56"), (3, "QwErTyUiOpAsDfGhJkLz")}
    assert len(found) == len(values) and all(r.assigned and dict(rows)[r.doc_id][r.start :].startswith(r.value) for r in found)
    assert {tuple(r.before) for r in found if r.value.startswith("0123")} == {("api", "key")}


def test_short_secrets_are_redacted_where_they_are_assigned(spark):
    rows = [(1, "x7 marks it; pwd=x7, password: 'Tr0ub4dor&3'")]  # made-up credentials
    docs = documents(spark, rows)
    findings = secret_scan.candidates(docs).selectExpr("doc_id", "start", "value", "true as is_secret")
    assert [r.text for r in secret_scan.redact(docs, findings).collect()] == ["x7 marks it; pwd=[SECRET], password: '[SECRET]'"]


def test_forest_learns_from_given_findings(spark):
    """Labels may contradict the form: here plain words mark what is no secret."""
    rng = random.Random(3)
    rows = [(i, f"{'checksum' if i % 2 else 'deploy'} {made_up_secret(rng)} end") for i in range(400)]
    found = secret_scan.candidates(documents(spark, rows))
    known = found.where("doc_id < 300").selectExpr("*", "1 - cast(doc_id % 2 as int) as label")
    judged = secret_scan.scan(documents(spark, rows), labelled=known).where("doc_id >= 300").collect()
    assert sum(r.is_secret != (r.doc_id % 2 == 0) for r in judged) <= 2


def test_texts_without_candidates(spark):
    assert secret_scan.scan(documents(spark, [(1, "nothing"), (2, None)])).collect() == []
    assert secret_scan.scan(documents(spark, [])).collect() == []
