import random
import re
from collections import Counter

import pytest

from jobsift.llm import spelling_variants


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_spellings(texts):
    lower = [re.sub("[A-Z]", lambda c: c[0].lower(), text or "") for text in texts]
    counts = Counter(word for text in lower for word in re.findall("[A-Za-zÀ-ÿ]+", text) if len(word) >= 7)
    counts = {word: n for word, n in counts.items() if n >= 2}
    near = {word: [x for x in counts if one_edit_apart(word, x)] for word in counts}
    best = {word: min(found, key=lambda x: (-counts[x], x)) for word, found in near.items() if found}
    form = {word: x for word, x in best.items() if counts[x] >= 10 * counts[word]}

    def root(word):
        return root(form[word]) if word in form else word

    return sorted((word, form.get(word), root(word), n, len(near[word]), counts.get(form.get(word))) for word, n in counts.items())


def made_up_texts(seed=3):
    """Words of few letters, so that many are one edit apart, with steep counts, so that forms make chains."""
    rng = random.Random(seed)
    base = ["".join(rng.choices("abeéÿ", k=rng.randint(6, 10))) for _ in range(40)]
    words = []
    for word in base:
        for n in (1200, 100, 9, 2):
            words += [word] * rng.choice([n, n // 2 + 1])
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word[:at] + "e" + word[at + 1 :]])
    rng.shuffle(words)
    texts = [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)]
    return [*texts, None, "", "Aaaaaaa AAAAAAA aaaaaaa ÀAAAAAA àaaaaaa", "x" * 5000 + " " + "x" * 5000, "x" * 4999 + " " + "x" * 4999]


@pytest.mark.parametrize("block_words", [2048, 3])
def test_spellings_match_plain_python(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", block_words)
    texts = made_up_texts()
    docs = spark.createDataFrame([(text, "n") for text in texts], "text string, word string").repartition(4)
    got = spelling_variants.group_spellings(docs)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = plain_spellings(texts)
    assert sum(form is not None and root != form for _, form, root, *_ in want) > 3
    assert sorted(map(tuple, got.collect())) == want


def test_number_of_classes_does_not_change_the_result(spark):
    words = spelling_variants.count_words(spark.createDataFrame([(x,) for x in made_up_texts(4)], "text string"))
    found = [sorted(map(repr, spelling_variants.find_forms(words, n_classes=n).collect())) for n in (1, 3, 6)]
    assert found[0] == found[1] == found[2]
    assert found[0]


def test_empty_table(spark):
    assert spelling_variants.group_spellings(spark.createDataFrame([], "text string")).collect() == []
