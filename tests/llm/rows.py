"""Small made-up tables for the tests, odd rows included, and plain versions of what the operators compute."""

import random
import re

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ALNUM_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PLAIN_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " ", "a", "a  b ", "\n\t", "...", "é", "日本 語 🙂", "x" * 3000, "one two", "One TWO", "a\0b"]


def words(text, pattern=ALNUM_WORDS):
    return pattern.findall((text or "").translate(LOWER))


def sentence(rng, size, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}{'é' if rng.random() < 0.1 else ''}" for _ in range(size))


def documents(seed=0, texts=60):
    """Distinct texts, exact and near copies, a shared passage and the odd texts, under shuffled ids."""
    rng = random.Random(seed)
    out = [sentence(rng, rng.randrange(5, 120)) for _ in range(texts)]
    passage = sentence(rng, 40)
    for _ in range(texts // 2):
        base = rng.choice(out[:texts]).split(" ")
        for _ in range(rng.randrange(4)):
            base[rng.randrange(len(base))] = "changed"
        out.append(" ".join(base))
        out.append(f"{sentence(rng, 10)} {passage} {sentence(rng, 10)}")
    out += ODD_TEXTS + ODD_TEXTS[:3]
    rng.shuffle(out)
    return [(i * 3, x) for i, x in enumerate(out)]


def smallest_reachable(ids, links):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}
