"""Search and spelling, against direct versions of both on small made-up texts."""

import collections
import math
import random

import pytest

from tallyrank.operators import spelling


def matches_directly(texts, searches, n):
    texts = {i: words for i, words in texts.items() if words}
    mean = sum(map(len, texts.values())) / len(texts)
    holders = collections.Counter(w for words in texts.values() for w in set(words))
    out = set()
    for s, asked in searches.items():
        scored = []
        for i, words in texts.items():
            times = collections.Counter(words)
            score = sum(
                math.log(1 + (len(texts) - holders[w] + 0.5) / (holders[w] + 0.5)) * 2.2 * times[w] / (times[w] + 1.2 * (0.25 + 0.75 * len(words) / mean))
                for w in set(asked) & set(words)
            )
            if score:
                scored.append((-round(score, 6), i))
        out |= {(s, i, -score, rank) for rank, (score, i) in enumerate(sorted(scored)[:n], 1)}
    return out


def near(a, b):
    if len(a) == len(b):
        differ = [i for i in range(len(a)) if a[i] != b[i]]
        swapped = len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]
        return len(differ) == 1 or swapped
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_corrections_equal_all_pairs(spark):
    rng = random.Random(8)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choices("abé😀", k=rng.choice([1, 3, 4, 5, 6, 7, 62, 64, 65, 66, 90])))
        counts[word] = rng.choice([20, 60, 60, 400])
        for _ in range(6):
            i, other = rng.randrange(len(word)), rng.choice("abé😀")
            edits = [word[:i] + other + word[i:], word[:i] + word[i + 1 :], word[:i] + other + word[i + 1 :], word[:i] + word[i : i + 2][::-1] + word[i + 2 :]]
            counts.setdefault(rng.choice(edits) or "a", rng.choice([1, 2, 3, 20]))
    want = set()
    for word, cnt in counts.items():
        close = [(c, w.encode(), w) for w, c in counts.items() if near(word, w)]
        if len(word) >= 5 and close and max(close)[0] >= 20 * cnt:
            want.add((word, cnt, max(close)[2], max(close)[0]))
    got = spelling.likely_meant(spark.createDataFrame(list(counts.items()), "word string, cnt bigint")).collect()
    assert len(want) > 100 and len(got) == len(want) and {tuple(r) for r in got} == want
