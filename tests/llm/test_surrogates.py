"""Forms of secrets and phone numbers that surrogates replace."""

import re

from pyspark.sql import functions as F

from skyledger.llm.surrogates import assign_surrogates, pseudonymise


def test_surrogates_of_labelled_secrets_and_phone_numbers(spark):
    # Made-up credentials and numbers.
    secrets = ["DB_PASSWORD=hunter2hunter2", "client_secret: abcd1234efgh", 'access_token="abcd.efgh-1234"', "AWS_SECRET_ACCESS_KEY=abcd/EFGH+1234", '"api-key": "abcd1234efgh"']
    phones = ["(830) 555-5433", "830-555-5433", "+49 30 12345678", "+33 1 23 45 67 89", "+1 830 555 5433", "+44 (0)20 7946 0958", "030 12345678", "01 23 45 67 89"]
    plain = ["on 2021-01-23 10:15:00", "rows 1200 345 67", "password: ----------", "01-02-2024 or 1.234.567"]
    values = [*secrets, *phones, *plain]
    docs = spark.createDataFrame([(i, f"see {v} there") for i, v in enumerate(values)], "doc_id int, text string")
    out = {values[r["doc_id"]]: r for r in pseudonymise(docs, "key").collect()}
    shape = lambda text: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", text)))
    for value in [*secrets, *phones]:
        text = out[value]["text"]
        assert out[value]["n_entities"] == 1 and shape(text) == shape(f"see {value} there")
        assert re.split("[=:]", value)[-1].strip(' "') not in text
    for value in secrets:
        assert re.split("[=:]", value)[0] in out[value]["text"]
    assert [out[v]["text"] for v in plain] == [f"see {v} there" for v in plain]


def test_every_surname_has_one_surrogate_of_its_own(spark):
    """More made-up people than there are names of three syllables."""
    name = F.concat(F.lit("Q"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij"))
    people = spark.range(10_000).select(F.explode(F.array(F.concat(F.lit("Mr. "), name), F.concat(F.lit("Mrs. Ann "), name))).alias("value"))
    surrogates = {}
    for r in assign_surrogates(people, "key").collect():
        surrogates.setdefault(r["value"].split()[-1], set()).add(r["surrogate"].split()[-1])
    assert len(surrogates) == 10_000 and all(len(s) == 1 for s in surrogates.values())
    assert len(set().union(*surrogates.values())) == 10_000
