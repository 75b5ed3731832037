import re

from tagstream.llm import surrogates
from tagstream.llm.surrogates import find_entities, replace_personal_data

# All people, addresses and numbers here are made up for the test.


def test_replacements_keep_kind_look_and_identity(spark):
    texts = [
        "Mrs Anna Miller wrote to ANNA.MILLER@mail.example.com. Miller called +1 (017) 555-7713, then Herr Miller.",
        "anna.miller@mail.example.com or +10175557713, card 4539 5787 6362 1486, host 10.0.0.7, version 1.2.3.4.5",
        "Госпожа Анна Петренко",
        None,
        "",
        "no data " * 100_000 + "x@mail.example.com",
    ]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, n_replaced int")
    got = {r.doc_id: r.text for r in replace_personal_data(df, b"k").collect()}
    mail = re.search(r"\S+@\S+\.com", got[0])[0]
    assert mail.isupper() or mail.lower() in got[1]
    assert mail.lower() in got[1] and "miller" not in (got[0] + got[1]).lower()
    family = re.match(r"Mrs (\w+(?:a|ine|elle)) (\w+) wrote", got[0])[2]
    assert got[0].count(family) == 3  # the same family name each time
    phone = re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", got[0])[0]
    assert "+" + re.sub(r"\D", "", phone) in got[1]
    card = re.search(r"card (\d{4} \d{4} \d{4} \d{4})", got[1])[1]
    assert surrogates._luhn(card.replace(" ", "")) == 0 and card != "4539 5787 6362 1486"
    assert "version 1.2.3.4.5" in got[1] and "10.0.0.7" not in got[1]
    assert re.fullmatch(r"Госпожа [А-Я][а-я]+(а|ина|ея) [А-Я][а-я]+", got[2])
    assert got[3] is None and got[4] == ""
    assert got[5].startswith("no data " * 100_000) and "x@mail" not in got[5]
    assert replace_personal_data(df.limit(0), b"k").collect() == []


def test_clashing_draws_are_settled(spark):
    # Ten one-digit local parts can only be told apart if clashes are drawn again.
    texts = [f"{i}@ab.example.com" for i in range(5)]
    assert [e[2] for t in texts for e in find_entities(t)] == ["email"] * 5
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 2)], "doc_id int, text string")
    got = [r.text for r in replace_personal_data(df, b"k").orderBy("doc_id").collect()]
    assert got[:5] == got[5:] and len(set(got)) == 5


def test_national_numbers_accounts_and_names_without_title():
    def found(text):
        return [(e[2], text[e[0] : e[1]]) for e in find_entities(text)]

    for number in ("(555) 123-4567", "030 1234567", "555-123-4567", "01 23 45 67 89"):
        assert found(f"Call {number} now") == [("phone", number)]
    assert found("phone: 5551234") == [("phone", "5551234")]
    assert found("on 01-02-2024 or 01/02/2024, 1000 2000, 0.5") == []
    iban = "DE89 3704 0044 0532 0130 00"
    assert found(f"to {iban} PAID") == [("iban", iban)]
    new = surrogates.draw("iban", iban.replace(" ", ""), b"k", 0)
    assert surrogates._iban_rest(new) == 1 and new != iban.replace(" ", "")
    assert re.fullmatch(r"DE\d\d( \d{4}){4} \d\d", surrogates.dress(iban, "iban", new))
    for number in ("123-45-6789", "AB 12 34 56 C", "12345678Z"):
        assert found(f"is {number}.") == [("identity", number)]
    assert found("Passport number: C01X00T47") == [("identity", "C01X00T47")]
    for text in ("Frau Dr. Anna Miller", "Prof. Anna Miller", "Name: Anna Miller", '{"name": "Anna Miller"}', "Kind regards,\nAnna Miller\n"):
        assert [w for _, w in found(text)] == ["Anna", "Miller"]
    assert [w for _, w in found("Miss Miller")] == ["Miller"]
