import random

import pytest

SCHEMA = "doc_id long, text string, lang string, words string, place string, document string, n_tokens long, first int"


def prose(seed: int, n_words: int) -> str:
    """Text made up for the tests: random short words, some capitals, stops and line breaks."""
    rnd = random.Random(seed)
    out = []
    for _ in range(n_words):
        word = "".join(rnd.choice(["an", "the", "ör", "él", "st", "in", "re", "of"]) for _ in range(rnd.randint(1, 4)))
        out.append(rnd.choice([word, word, word, word.capitalize(), word + ",", word + ".\n" + word]))
    return " ".join(out)


#: Rows made up for the tests: null and empty texts, odd white space, a missing id, a repeated row
ODD_TEXTS = {
    900: None,
    901: "",
    902: " \n\t ",
    903: "one",
    904: "Don't  stop\n\n now!!  <|endoftext|> é  ß x",
    905: "a b a b a b a b a b a b a b a b",
}


@pytest.fixture(scope="session")
def texts() -> dict:
    found = {i: prose(i, 30 + 7 * i) for i in range(40)}
    found |= {40 + i: found[i] for i in range(5)}  # exact copies
    found |= {50 + i: found[20 + i].replace(" ", " altered ", 1) for i in range(5)}  # near copies
    return found | {60: prose(60, 9000)} | ODD_TEXTS


@pytest.fixture(scope="session")
def documents(spark, texts):
    """One row per text, with columns whose names the operators use themselves."""
    rows = [(i, t, "xx", "w", "p", "d", 1, 2) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def with_repeats(spark, texts):
    """Two equal rows, two texts under one id, and rows without an id."""
    rows = [(1, texts[1]), (1, texts[1]), (2, texts[2]), (2, texts[3]), (None, texts[4]), (None, None)]
    return spark.createDataFrame([(i, t, "xx", "w", "p", "d", 1, 2) for i, t in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
