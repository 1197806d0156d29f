"""Small made-up documents for the corpus operators, odd rows included."""

from __future__ import annotations

import random
import uuid

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, start int"
_WORDS = {
    "en": "the river house was built under a green hill with stone and old wood near water".split(),
    "fr": "la maison verte est dans une vallée avec des pierres et du bois près de la rivière".split(),
    "de": "das grüne haus steht unter dem hügel mit steinen und altem holz nahe am wasser".split(),
}


def prose(seed: int, n: int, lang: str = "en") -> str:
    """Invented text of ``n`` words; every other word carries a random ending, so texts differ."""
    draw = random.Random(seed)
    return " ".join(draw.choice(_WORDS[lang]) + draw.choice(["", draw.choice("aeiou") + draw.choice("lmnrst")])
                    for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    base = prose(1, 200)
    words = base.split()
    near = " ".join([*words[:90], "changed", *words[91:]])
    out: dict[int, str | None] = {
        1: base, 2: base, 3: near, 4: " ".join([*near.split()[:30], "twice", *near.split()[31:]]),
        5: None, 6: "", 7: " \n\t ", 8: "!!! ??", 9: "two words", 10: "Two  WORDS", 11: prose(2, 6000),
        12: prose(3, 120, "fr"), 13: prose(4, 120, "de"), 14: "▁ a  b ▁\x00 日本 😀  <s>", 15: " lead  and trail ",
        16: prose(5, 60) + " Mail a.b@c-d.org or +1 (555) 010-2030, card 4111 1111 1111 1111, ip 10.0.0.256 and 10.0.0.1.",
        17: prose(6, 80) + "\nReleased under the MIT License.\n" + prose(7, 20)}
    for k in range(20, 60):
        out[k] = prose(k, 40 + k, ("en", "fr", "de")[k % 3])
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents, with two extra columns whose names the operators use inside."""
    lang = lambda k: ("en", "fr", "de")[k % 3] if k >= 20 else {12: "fr", 13: "de"}.get(k, "en" if k % 2 else None)
    rows = [(k, t, lang(k), None, None if t is None else len(t), "x", 1) for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture
def folder(scratch):
    return f"{scratch}/llm/{uuid.uuid4().hex}"
