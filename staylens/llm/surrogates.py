"""Keyed surrogates for personal data and secrets.

Every detected entity is replaced by another of the same type and format: an
address by an address, a card number by one with the same first digit and
check-digit status, a first name by one of the same gender and script.

A surrogate is the entity's place in a keyed cyclic order of all strings of
its format, moved on by one.  So the same entity gets the same surrogate in
every document, without a table that tasks would have to share (coreference);
two entities hardly ever get the same one, and none keeps its value.
``extra_steps`` checks this over all entities of a corpus and moves one of two
that clash on again (distinctness).  Without the key the originals can't be
told from the surrogates.

Entities: e-mail addresses, IPv4 addresses, card and account numbers of 13 to
19 digits, IBANs, phone numbers (international, and national ones with an area
code), social security numbers, values assigned to passwords, tokens and keys,
known first names with up to two family names after them, and family names
after a title or where the same text has them in a full name.

Defined results: null and empty texts stay; a value without any letter or digit,
such as the line of a blank form, is no entity; values of any length are
replaced; rows are independent, so repeated rows get equal results; all other
columns are kept by ``replace_entities``.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.frames import chunks, keyed_text, map_texts

#: Common first names by script and gender.
FIRST_NAMES = {
    "latin_female": """
        Abigail Adriana Agnes Alejandra Alexandra Alice Alicia Amanda Amelia Amélie Amy Ana Andrea
        Angela Angelika Anita Anja Anke Ann Anna Anne Annette Antonia Ariane Ashley Astrid Audrey
        Aurélie Barbara Beatrice Beatriz Bettina Birgit Brenda Brigitte Camila Camille Carla Carmen
        Carol Carolina Caroline Catherine Cécile Céline Chantal Charlotte Chiara Chloé Christina
        Christine Cindy Claire Clara Claudia Cristina Cynthia Daniela Deborah Denise Diana Donna Dorothy
        Edith Elena Eleanor Élise Elisabeth Elizabeth Ella Ellen Élodie Emily Emma Erika Esther Eva
        Evelyn Fernanda Fiona Florence Françoise Franziska Gabriela Gabriele Geneviève Gisela Gloria
        Grace Greta Hannah Heather Heidi Heike Helen Helena Hélène Ines Inés Ingrid Irene Isabel
        Isabella Isabelle Jacqueline Jana Jane Janet Janice Jennifer Jessica Joan Johanna Josefina Joyce
        Juana Judith Julia Juliette Julie Karen Karin Katharina Katherine Kathleen Katja Kelly Kimberly
        Laura Lauren Léa Lena Leonie Linda Lisa Lucia Lucía Lucie Luisa Madison Maike Manon Manuela
        Margaret Margarita María Maria Marie Marina Marion Marta Martha Martina Martine Mary Mathilde
        Megan Melanie Melissa Mia Michelle Mónica Monica Monika Monique Nancy Natalia Nathalie Nicole
        Nina Nuria Olivia Pamela Patricia Paula Pauline Petra Pilar Rachel Raquel Rebecca Regina Renate
        Rosa Ruth Sabine Samantha Sandra Sara Sarah Sharon Silke Silvia Simone Sofia Sofía Sonia Sophia
        Sophie Stefanie Stephanie Susan Susana Susanne Sylvie Tanja Teresa Theresa Ursula Ute Valentina
        Valérie Vanessa Verónica Véronique Victoria Virginie Yolanda Yvonne Zoé
    """.split(),
    "latin_male": """
        Aaron Adam Adrian Alain Alan Albert Alberto Alejandro Alexander Alexandre Alfonso Alfred Álvaro
        Andreas Andrés Andrew Anthony Antoine Anton Antonio Arnaud Arthur Benjamin Benoît Bernard Bernd
        Brandon Brian Bruno Carl Carlos Charles Christoph Christophe Christopher Claude Clément Cristian
        Cyril Damien Daniel David Dennis Didier Diego Dieter Dirk Donald Douglas Edward Eduardo Emilio
        Emmanuel Enrique Eric Éric Erik Ernst Ethan Étienne Fabian Felipe Felix Fernando Florian
        Francisco François Frank Franz Frédéric Friedrich Gabriel Gary Georg George Georges Gérard
        Gerhard Gonzalo Gregory Guillaume Günter Gustavo Hans Harald Harold Heinrich Heinz Helmut Henri
        Henry Holger Horst Hugo Ignacio Isaac Ivan Iván Jacob Jacques Jaime James Jan Jason Javier Jean
        Jeffrey Jens Jérôme Jeremy Jesús Joachim Joaquín Joel Johannes John Jonas Jonathan Jordan Jorge
        José Joseph Joshua Juan Julien Jürgen Justin Karl Keith Kenneth Kevin Klaus Kurt Larry Laurent
        Leon Liam Logan Lorenzo Louis Luc Lucas Luis Lukas Manfred Manuel Marc Marcel Marco Marcos Mario
        Markus Martin Mathieu Matthew Matthias Maurice Max Maximilian Michael Michel Miguel Nathan
        Nicholas Nicolas Niklas Noah Norbert Olaf Oliver Olivier Óscar Oscar Pablo Pascal Patrick Paul
        Pedro Peter Philip Philipp Philippe Pierre Rafael Rainer Ralf Ralph Ramón Raúl Raymond René
        Ricardo Richard Robert Roberto Rodrigo Roger Roland Rolf Ronald Rubén Rudolf Ryan Samuel
        Santiago Scott Sean Sebastian Sébastien Sergio Simon Stefan Stéphane Stephen Steven Sven Théo
        Theodor Thierry Thomas Timothy Tobias Tomás Tyler Uwe Victor Vincent Walter Werner William
        Wolfgang Xavier Yves Zachary
    """.split(),
    "cyrillic_female": """
        Александра Алина Алла Анастасия Анна Валентина Валерия Варвара Вера Вероника Виктория Галина
        Дарья Евгения Екатерина Елена Елизавета Зинаида Инна Ирина Кристина Ксения Лариса Лидия Людмила
        Маргарита Марина Мария Надежда Наталья Нина Оксана Олеся Ольга Полина Раиса Светлана София
        Тамара Татьяна Ульяна Юлия Яна
    """.split(),
    "cyrillic_male": """
        Александр Алексей Анатолий Андрей Антон Артём Борис Вадим Валентин Валерий Василий Виктор
        Виталий Владимир Вячеслав Геннадий Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь
        Илья Кирилл Константин Леонид Максим Михаил Никита Николай Олег Павел Пётр Роман Сергей
        Станислав Степан Тимофей Фёдор Юрий Ярослав
    """.split(),
}
_GROUP = {name: group for group, names in FIRST_NAMES.items() for name in names}

#: Length of the account numbers (IBAN) of each country.
IBAN_LENGTHS = {
    n: countries.split()
    for n, countries in {
        15: "NO", 16: "BE", 18: "DK FI NL", 19: "MK SI", 20: "AT BA EE LT LU XK", 21: "CH HR LI LV",
        22: "BG DE GB GE IE ME RS", 23: "AE GI IL", 24: "AD CZ ES MD RO SA SE SK TN", 25: "PT", 26: "IS TR",
        27: "FR GR IT MC SM", 28: "AL AZ BY CY HU PL", 29: "BR UA", 31: "MT",
    }.items()
}

_LETTERS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ"]
_LETTERS += ["áàâäãåæéèêëíìîïóòôöõøœúùûüý", "ñçšžčćłńśźřďť", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
_ALPHABETS = {c: a for a in ["0123456789", *_LETTERS, *[a.upper() for a in _LETTERS]] for c in a}
_HEX = dict.fromkeys("0123456789abcdef", "0123456789abcdef")

#: Characters of a long value that are moved together.
_PIECE = 64
_RESERVED = re.compile(r"(?i)(^|\.)(example(\.(com|net|org))?|test|invalid|localhost)$")

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_CAPITAL = "[" + "".join(c for c in map(chr, range(0x41, 0x530)) if c.isupper()) + "]"
_LETTER = r"[^\W\d_]"
_FAMILY_WORD = rf"(?:{_CAPITAL}['’])?{_CAPITAL}{_LETTER}+(?:[-'’](?!s\b){_LETTER}+)*"
_FAMILY = rf"(?:(?:de|del|la|las|los|da|di|du|le|van|von|der|den|zu)\ )*{_FAMILY_WORD}"
_INITIALS = sorted({n[0] for n in _GROUP})
_FIRST = "|".join(f"{c}(?:{'|'.join(n[1:] for n in _GROUP if n[0] == c)})" for c in _INITIALS)
#: Forms of address that a family name follows.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Herrn Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra".split()
_TITLE = "|".join(rf"{t}\.?" for t in TITLES)
_IBAN = "|".join(rf"(?:{'|'.join(c)})\d\d(?:\ ?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_LENGTHS.items())
_ENTITY = re.compile(
    rf"""(?P<email>[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]+)
    |(?:(?i:password|passwd|secret|token|api[_-]?key|access[_-]?key)["']?\s*[=:]\s*["']?)(?P<secret>(?=[_/+-]*[A-Za-z0-9])[A-Za-z0-9_/+-]{{8,}})
    |(?<![\d.])(?P<ip>(?:{_OCTET}\.){{3}}{_OCTET})(?!\.?\d)
    |(?<![\w-])(?P<ssn>\d{{3}}-\d{{2}}-\d{{4}})(?![\w-])
    |(?<!\w)(?P<iban>{_IBAN})(?!\w)
    |(?<!\d)(?P<card>\d(?:[ -]?\d){{12,18}})(?!\d)
    |(?<![\w+])(?P<phone>
        (?:\+1[ .-]?)?(?:\(\d{{2,4}}\)|\d{{2,4}})[ .-]?\d{{3}}[ .-]?\d{{4}}
        |\+\d(?:[ .-]?(?:\(\d{{1,4}}\)|\d)){{7,14}}
        |0\d(?:[ .-]\d\d){{4}}
        |0\d{{2,4}}[ /-]\d{{3,4}}[ -]?\d{{3,4}}
    )(?!\d)
    |(?<!\w)(?={_CAPITAL})(?:
        (?P<name>(?:{_FIRST})(?!\w)(?:\ {_FAMILY}){{0,2}})
        |(?:{_TITLE})\ (?P<family>{_FAMILY})
    )(?!\w)""",
    re.X,
)
_FAMILY_ALONE = re.compile(rf"(?<!\w)(?P<family>{_FAMILY_WORD})(?!\w)")
#: Besides digits and marks, the first bytes of typographic quotes, which can touch a name.
_HINT = re.compile(rb"[0-9@=:\xc2\xe2]")
_NAME_BYTES = {n.encode() for n in [*_GROUP, *TITLES]}
_ONLY_LETTERS = bytes(c if 65 <= c <= 90 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


class Surrogates:
    """Replacements under one secret key.  ``steps`` names entities, as type
    and text, that go further than one step, and how much further."""

    def __init__(self, key: bytes, steps: dict[tuple[str, str], int] | None = None):
        self.key = hashlib.blake2b(key, digest_size=32).digest()
        self.steps = steps or {}

    def _round(self, kind: str, i: int, value: int, modulus: int) -> int:
        made = hashlib.blake2b(f"{kind}|{i}|{value:x}".encode(), key=self.key, digest_size=32).digest()
        return int.from_bytes(made, "big") % modulus

    def next(self, kind: str, place: int, total: int) -> int:
        """The number after ``place`` in a keyed cyclic order of 0 .. total - 1.

        The order is a Feistel network on two halves; numbers beyond ``total``
        are walked over."""
        half = math.isqrt(total - 1) + 1
        size, kind = half * half, f"{kind}|{total}"

        def forth(x):
            a, b = divmod(x, half)
            for i in range(6):
                a, b = b, (a + self._round(kind, i, b, half)) % half
            return a * half + b

        def back(x):
            a, b = divmod(x, half)
            for i in reversed(range(6)):
                a, b = (b - self._round(kind, i, a, half)) % half, a
            return a * half + b

        place = forth(place)
        while True:
            place = (place + 1) % size
            found = back(place)
            if found < total:
                return found

    def spelled(
        self, kind: str, text: str, fits: Callable[[str], bool] = lambda _: True, alphabets: dict[str, str] = _ALPHABETS
    ) -> str:
        """The next text with the same shape: digits, vowels and consonants,
        capitals and other characters where they were.  ``fits`` narrows the
        texts to a class that holds ``text``."""
        while True:
            made = []
            for first in range(0, len(text), _PIECE):
                # Later pieces depend on the new text before them, so equal pieces differ.
                order = f"{kind}|{made[-1]}" if made else kind
                made.append(self._moved(order, text[first : first + _PIECE], alphabets))
            text = "".join(made)
            if fits(text):
                return text

    def _moved(self, order: str, text: str, alphabets: dict[str, str]) -> str:
        place, total = 0, 1
        for c in text:
            if c in alphabets:
                place = place * len(alphabets[c]) + alphabets[c].index(c)
                total *= len(alphabets[c])
        if total == 1:
            return text
        shape = "".join(alphabets[c][0] if c in alphabets else c for c in text)
        place, made = self.next(f"{order}|{shape}", place, total), []
        for c in reversed(text):
            if c in alphabets:
                place, digit = divmod(place, len(alphabets[c]))
                c = alphabets[c][digit]
            made.append(c)
        return "".join(reversed(made))

    def replace(self, kind: str, text: str) -> str:
        """The surrogate of one entity."""
        made = self._replaced(kind, text)
        for _ in range(self.steps.get((kind, text), 0)):
            made = self._replaced(kind, made)
        return made

    def _replaced(self, kind: str, text: str) -> str:
        if kind == "email":
            local, _, domain = text.rpartition("@")
            if _RESERVED.search(domain):
                return f"{self.spelled(f'email|{domain.lower()}', local)}@{domain}"
            # Never a mailbox that could exist.
            return f"{self.spelled(kind, f'{local}@{domain}')}.example"
        if kind == "ip":
            place = int.from_bytes(bytes(map(int, text.split("."))), "big")
            routed = 1 <= place >> 24 <= 223
            while True:
                place = self.next(kind, place, 1 << 32)
                if (1 <= place >> 24 <= 223) == routed:
                    return ".".join(map(str, place.to_bytes(4, "big")))
        if kind == "card":
            digits = [c for c in text if c.isdigit()]
            off = _luhn(digits)
            body = self.spelled(f"card|{digits[0]}|{len(digits)}|{off}", "".join(digits[1:-1]))
            new = [digits[0], *body]
            new.append(next(c for c in "0123456789" if _luhn([*new, c]) == off))
            return "".join(new.pop(0) if c.isdigit() else c for c in text)
        if kind == "iban":
            country, account = text[:2], text.replace(" ", "")[2:]
            if account[:2] == _iban_check(country, account[2:]):
                account = self.spelled(f"iban|{country}", account[2:])
                account = _iban_check(country, account) + account
            else:
                wrong = lambda t: t[:2] != _iban_check(country, t[2:])
                account = self.spelled(f"iban|{country}|wrong", account, wrong)
            new = iter(country + account)
            return "".join(c if c == " " else next(new) for c in text)
        if kind == "phone" and text.startswith("+"):
            country = re.match(r"\+\d{1,3}?(?=[ .(-])|\+\d", text)[0]
            return country + self.spelled(f"phone|{country}", text[len(country) :])
        if kind == "secret" and re.fullmatch("[0-9a-f]+", text):
            return self.spelled("secret|hex", text, alphabets=_HEX)
        if kind == "secret":
            return self.spelled(kind, text, lambda t: not re.fullmatch("[0-9a-f]+", t))
        if kind == "name":
            first, space, family = text.partition(" ")
            names = FIRST_NAMES[_GROUP[first]]
            first = names[self.next(_GROUP[first], names.index(first), len(names))]
            return first + space + self._family(family)
        if kind == "family":
            return self._family(text)
        if kind == "phone":
            return self.spelled(kind, text, lambda t: (t[0] == "0") == (text[0] == "0"))
        return self.spelled(kind, text)

    def _family(self, text: str) -> str:
        return " ".join(w if w.islower() else self.spelled("family", w) for w in text.split(" "))


def _luhn(digits: list[str]) -> int:
    """0 for a valid check digit, else how far it is off."""
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10


def _iban_check(country: str, account: str) -> str:
    """The check digits of an account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in f'{account}{country}00')) % 97:02}"


def entities(text: bytes | None) -> Iterator[tuple[str, re.Match]]:
    """Type and match of every entity of a text, from left to right."""
    if not text or not (_HINT.search(text) or not _NAME_BYTES.isdisjoint(text.translate(_ONLY_LETTERS).split())):
        return
    text = text.decode()
    found = [(m.lastgroup, m) for m in _ENTITY.finditer(text)]
    # Family names that follow a first name or a title are names everywhere in the text.
    families = {w for k, m in found if k in ("name", "family") for w in m[k].split(" ")[k == "name" :]}
    if families:
        alone = [("family", m) for m in _FAMILY_ALONE.finditer(text) if m["family"] in families]
        found = sorted(found + alone, key=lambda f: f[1].start(f[0]))
    end = 0
    for kind, match in found:
        if match.start(kind) >= end and any(c in _ALPHABETS for c in match[kind]):
            yield kind, match
            end = match.end(kind)


def replace_entities(
    docs: DataFrame, key: bytes, text: str = "text", steps: dict[tuple[str, str], int] | None = None
) -> DataFrame:
    """``docs`` with surrogates in the texts; all rows and columns stay."""

    def run(batches):
        made = Surrogates(key, steps)
        for batch, texts in chunks(batches, text):
            changed = False
            for i, value in enumerate(texts):
                parts, end = [], 0
                for kind, match in entities(value):
                    start, stop = match.span(kind)
                    parts += [match.string[end:start], made.replace(kind, match[kind])]
                    end, rest = stop, match.string
                if parts:
                    texts[i], changed = "".join([*parts, rest[end:]]).encode(), True
            if changed:
                at = batch.schema.get_field_index(text)
                field = batch.schema.field(at)
                batch = batch.set_column(at, field, pa.array(texts, pa.binary()).cast(field.type))
            yield batch

    return docs.mapInArrow(run, docs.schema)


def entity_surrogates(
    docs: DataFrame,
    key: bytes,
    id_column: str = "doc_id",
    text: str = "text",
    steps: dict[tuple[str, str], int] | None = None,
) -> DataFrame:
    """``id_column, kind, original, surrogate`` of every entity found.  Holds
    the originals, so it must be kept as safe as the texts."""

    def find(batch, texts):
        made = Surrogates(key, steps)
        rows = [(i, k, m[k], made.replace(k, m[k])) for i, t in enumerate(texts) for k, m in entities(t)]
        if not rows:
            return None
        owner, *columns = zip(*rows)
        ids = batch.column(id_column).take(pa.array(owner))
        return pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], [id_column, "kind", "original", "surrogate"])

    kind = docs.schema[id_column].dataType.simpleString()
    return map_texts(keyed_text(docs, id_column, text), f"`{id_column}` {kind}, kind string, original string, surrogate string", find)


def surrogate_clashes(found: DataFrame) -> DataFrame:
    """Surrogates that stand for two different originals of one type, or keep
    an original; empty if all is well."""
    pairs = found.groupBy("kind", "surrogate").agg(F.min("original").alias("low"), F.max("original").alias("high"))
    return pairs.where("low != high or low = surrogate")


def extra_steps(docs: DataFrame, key: bytes, id_column: str = "doc_id", text: str = "text") -> dict[tuple[str, str], int]:
    """Entities that must go further than others so that no two of the corpus
    share a surrogate, for ``replace_entities``.

    Only an address that looks like a surrogate itself can meet another one,
    by chance, so this holds next to nothing, and one look at the corpus
    normally ends it."""
    steps = {}
    while True:
        clashes = surrogate_clashes(entity_surrogates(docs, key, id_column, text, steps)).collect()
        if not clashes:
            return steps
        for clash in clashes:
            entity = clash["kind"], clash["high"]
            steps[entity] = steps.get(entity, 0) + 1


def replace_distinct(docs: DataFrame, key: bytes, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``replace_entities`` after checking that different entities stay different."""
    return replace_entities(docs, key, text, extra_steps(docs, key, id_column, text))
