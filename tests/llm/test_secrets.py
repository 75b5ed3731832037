import hashlib

from tagstream.llm.secrets import find_secrets, scan_secrets

# All names and values here are made up for the test.


def spans(text):
    return [(k, text[a:b]) for a, k, b in find_secrets(text)]


def test_base_patterns():
    assert spans("é API_KEY='abc12' Token: abcdef") == [(0, "Token: abcdef")]
    assert spans("token = token = abcdefgh") == []  # the first match is too short and uses up its text
    assert (1, "AKIA" + "B" * 16) in spans("x AKIA" + "B" * 16 + " AKIASHORT")
    assert spans("0" * 23 + " " + "a1" * 12 + "G") == [(2, "a1" * 12)]
    assert spans("ſecret = abcdefgh") == []  # letters outside ASCII don't match


def test_names_and_propagation():
    value = "q7!Rz0#Lm2xW"
    assert (3, value) in spans(f'dbPassword := "{value}"')
    assert (3, value) in spans(f"<db-password>{value}</db-password>")
    assert (3, value) in spans(f'base = "{value}"\nother = base\nclient_secret = other')
    assert spans(f'base = "{value}"\nother = base') == []
    assert spans('password_hint = "your first pet"') == []


def test_aligned_names_long_literals_and_keys():
    value = "q7!Rz0#Lm2xW"
    assert (3, value) in spans(f'client_secret{" " * 40}={" " * 40}"{value}"')
    assert (3, value * 500) in spans(f'client_secret = "{value * 500}"')
    assert (3, f"{value}\n{value}") in spans(f'client_secret = "{value}\n{value}"')
    assert (3, value) in spans(f'note = "left open\nclient_secret = "{value}"')
    key = "-----BEGIN PRIVATE KEY-----\nbWFkZSB1cA==\n-----END PRIVATE KEY-----\n"
    for text in (key, key.replace("\n", "\\n")):
        assert (3, text) in spans(f'{{"private_key": "{text}"}}')
        assert (3, text) in spans(f'key = """{text}"""')


def test_odd_rows(spark):
    long = "word " * 200_000 + "secret=abcdef9"
    rows = [(1, None, 0), (2, "", 0), (2, "", 0), (None, long, 0)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, spans int")
    got = {(r.doc_id, r.n_assign, r.base_sha256) for r in scan_secrets(df).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got == {(1, 0, sha("")), (2, 0, sha("")), (None, 1, sha("assign:1000000:1000014"))}
    assert scan_secrets(df.limit(0)).collect() == []
