"""Small invented documents for the corpus operators, odd rows included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

WORDS = ["stone", "river", "lamp", "green", "walks", "over", "seven", "quiet", "bread", "north", "glass", "early",
         "wheel", "paper", "cloud", "garden", "metal", "song", "winter", "harbour"]


def sentence(rng, n=12):
    return " ".join(rng.choices(WORDS, k=n)) + "."


def documents(seed=1, n=40):
    """Random documents, then copies, near copies, nulls, blanks, a long text, repeated ids and repeated rows."""
    rng = random.Random(seed)
    texts = ["\n".join(sentence(rng, rng.randint(6, 30)) for _ in range(rng.randint(1, 8))) for _ in range(n)]
    texts += [texts[0], texts[1] + " more", texts[2].replace("stone", "stones", 1), None, None, "", " \n\t ", "a",
              "é 😀 x\x00y <|endoftext|> it's  two\n\n \nlines ", " ".join(rng.choices(WORDS, k=6000)), "ab" * 900]
    rows = [(k, text, "en", f"s{k % 3}" if k % 7 else None, None) for k, text in enumerate(texts)]
    return [*rows, rows[5], (6, "another text under an id that is taken", None, "s1", 3),
            (None, texts[3], None, None, None), (None, "no id here", "en", "s0", 1)]


def frame(spark, rows):
    """The rows with extra columns whose names the operators use inside."""
    extra = ", ".join(f"{name} string" for name in ("row", "key", "line", "slot", "doc", "score", "ids", "fingerprint"))
    return spark.createDataFrame([(*row, *("clash",) * 8) for row in rows], f"{SCHEMA}, {extra}").repartition(3)
