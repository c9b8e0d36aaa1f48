"""Surrogates of personal data; all addresses, numbers and secrets here are made up for the test."""

import itertools
import re

from staylens.llm.surrogates import (
    FIRST_NAMES,
    Surrogates,
    _luhn,
    entities,
    entity_surrogates,
    extra_steps,
    replace_distinct,
    replace_entities,
    surrogate_clashes,
)

TEXTS = [
    None,
    "",
    "nothing to hide here",
    "Write to jo.doe7@mail3.example.com, or jo.doe7@mail3.example.com. Host 10.20.30.40.",
    'password=b2b9b9e417188fbb01 token = "8b7b7ebadd0a6c91de764263600241f1767a83f0" secret: Xy_12345678',
    "Card 4111 1111 1111 1111 or 4111111111111112, call +1 (543) 555-9258 or 030 555-1234, ssn 123-45-6789.",
    "Anna Smith met Peter. Ольга Иванова wrote to Anna Smith; Annabel stayed.",
    "a@b.co " * 3000,
]


def test_orders_are_cycles_without_fixed_points():
    made = Surrogates(b"k")
    for total in (2, 3, 10, 97, 1000):
        following = [made.next("x", i, total) for i in range(total)]
        assert sorted(following) == list(range(total))
        assert all(i != j for i, j in enumerate(following))


def test_surrogates_keep_type_and_distinctness():
    made = Surrogates(b"k")
    for kind, texts in {
        "email": [f"{a}{b}@mail.example.com" for a, b in itertools.product("abcde", "01234")],
        "secret": [f"{i:08x}" for i in range(200)] + [f"{i:08x}g" for i in range(200)],
        "card": [str(4111111111110000 + i) for i in range(300)],
        "name": [f"{n} {f}" for names in FIRST_NAMES.values() for n in names for f in ("Abe", "Obi")],
        "ip": [f"10.0.0.{i}" for i in range(200)],
    }.items():
        found = [made.replace(kind, t) for t in texts]
        assert len(set(found)) == len(texts) and not any(a == b for a, b in zip(texts, found))
        assert kind in ("secret", "ip") or all(len(a) == len(b) or kind == "name" for a, b in zip(texts, found))
    assert _luhn(list(made.replace("card", "4111111111111111"))) == 0
    assert made.replace("name", "Anna") in FIRST_NAMES["latin_female"]
    assert made.replace("name", "Иван") in FIRST_NAMES["cyrillic_male"]
    assert made.replace("email", "ceo@bank.com").endswith(".example")
    assert Surrogates(b"other").replace("ip", "10.0.0.1") != made.replace("ip", "10.0.0.1")


def test_names_phones_and_accounts_of_many_forms():
    made = Surrogates(b"k")
    for kind, texts in {
        "name": ["Laura García", "Anna Müller", "Michael O'Brien", "Jennifer Smith-Jones", "Hans von der Heide", "Pierre Lefèvre", "José García López", "Élodie Çelik", "Пётр Фёдоров"],
        "phone": ["+44 20 7946 0958", "+33 6 12 34 56 78", "+34 612 345 678", "+49 (0)30 1234567", "+33612345678", "06 12 34 56 78", "020 7946 0958", "0170 1234567", "+1 (543) 555-9258"],
        "iban": ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "ES9121000418450200051332", "FR1420041010050500013M02606", "GB29 NWBK 6016 1331 9268 19", "DE00370400440532013000"],
    }.items():
        for text in texts:
            found = [(k, m[k]) for k, m in entities(f"so “{text}” and {text}, then".encode())]
            assert found == [(kind, text)] * 2
            new = made.replace(kind, text)
            assert new != text and len(new.split()) == len(text.split())
            assert [(k, m[k]) for k, m in entities(new.encode())] == [(kind, new)]
            assert kind == "name" or not set(re.findall(r"\d{4,}", text)) & set(re.findall(r"\d{4,}", new))
    assert made.replace("iban", "DE89370400440532013000") == made.replace("iban", "DE89 3704 0044 0532 0130 00").replace(" ", "")
    assert made.replace("name", "Anna García").split()[1] == made.replace("name", "Hans García").split()[1]
    assert not list(entities("On 01.02.2020 12:30 we sold 1 234 567 of 12,000".encode()))


def test_texts(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, kind string")
    cleaned = replace_entities(docs, b"k")
    assert cleaned.schema == docs.schema
    texts = [r["text"] for r in cleaned.orderBy("doc_id").collect()]
    assert texts[:3] == TEXTS[:3]
    joined = "\n".join(t for t in texts if t)
    for value in ("jo.doe7", "10.20.30.40", "b2b9b9", "8b7b7e", "12345678", "4111 1111", "411111111", "555-9258", "555-1234", "123-45-6789", "Anna Smith", "Peter", "Ольга", "a@b.co "):
        assert value not in joined
    assert "Annabel stayed" in joined and "password=" in joined
    first, second = re.findall(r"[\w.]+@mail3\.example\.com", texts[3])
    assert first.rstrip(".") == second.rstrip(".")
    assert re.search(r"Card 4\d{3} \d{4} \d{4} \d{4} or 4\d{15}, call \+1 \(\d{3}\) \d{3}-\d{4} or \d{3} \d{3}-\d{4}, ssn \d{3}-\d\d-\d{4}\.", texts[5])
    found = entity_surrogates(docs, b"k")
    assert found.where("doc_id = 6").count() == 4
    assert surrogate_clashes(found).count() == 0


def test_clashes_are_found(spark):
    rows = [(1, "email", "a", "z"), (2, "email", "b", "z"), (3, "ip", "a", "z"), (4, "card", "c", "c"), (5, "ip", "a", "z")]
    found = spark.createDataFrame(rows, "doc_id int, kind string, original string, surrogate string")
    assert {r["kind"] for r in surrogate_clashes(found).collect()} == {"email", "card"}


def test_blank_forms_stay_and_long_values_go(spark):
    long = "".join("abcdefghij0123456789"[i * i % 19] for i in range(100_000))
    texts = ["Password: ________", "token=" + long, "secret = " + "0123456789abcdef" * 400, "api_key: ____----x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    made = [r["text"] for r in replace_distinct(docs, b"k").orderBy("doc_id").collect()]
    assert made[0] == texts[0] and made[3] != texts[3]
    assert [len(t) for t in made] == [len(t) for t in texts]
    same = sum(a == b for a, b in zip(made[1][6:], long))
    assert same < 0.3 * len(long) and re.fullmatch("secret = [0-9a-f]{6400}", made[2])


def test_a_clash_gets_another_surrogate(spark):
    made = Surrogates(b"k")
    first = "a@y.com"
    taken = made.replace("email", first)
    other = next(e for c in "aeiou" if made.replace("email", e := f"{c}@{taken.split('@')[1]}") == taken)
    docs = spark.createDataFrame([(1, f"{first} {other}"), (2, other)], "doc_id int, text string")
    assert extra_steps(docs, b"k")
    one, two = [r["text"] for r in replace_distinct(docs, b"k").orderBy("doc_id").collect()]
    a, b = one.split()
    assert a != b and b == two and {a, b}.isdisjoint({first, other})


def test_family_names_alone():
    made = Surrogates(b"k")
    text = "Anna García called. García’s answer to Mr. Miller: Miller and de la García stay? Rose too."
    found = [(k, m[k]) for k, m in entities(text.encode())]
    assert found == [("name", "Anna García"), ("family", "García"), ("family", "Miller"), ("family", "Miller"), ("family", "García")]
    assert made.replace("name", "Anna García").endswith(made.replace("family", "García"))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert replace_entities(docs, b"k").count() == entity_surrogates(docs, b"k").count() == 0
