"""The training mix against its targets, and budgets against every possible choice."""

import itertools
import random

import pytest

from tallyrank.llm.mixing import fit_budget, mixed_sources


def test_budget_as_near_as_any_choice():
    rng = random.Random(3)
    for _ in range(300):
        sizes = rng.sample(range(1, 40), rng.randint(1, 4))
        counts = [rng.randint(1, 4) for _ in sizes]
        budget = rng.randint(0, sum(s * c for s, c in zip(sizes, counts)))
        got = fit_budget(sizes, counts, budget)
        assert all(0 <= g <= c for g, c in zip(got, counts))
        # The first share of every size is fixed; the rest has to be as good as any choice beyond it.
        floor = [c * budget // sum(s * n for s, n in zip(sizes, counts)) for c in counts]
        choices = itertools.product(*(range(f, c + 1) for f, c in zip(floor, counts)))
        best = min(abs(budget - sum(s * k for s, k in zip(sizes, ks))) for ks in choices)
        assert abs(budget - sum(s * g for s, g in zip(sizes, got))) == best


def test_long_documents_fill_a_large_budget():
    sizes, counts = [1, 50_000, 70_001, 900_000], [10, 40, 40, 3]
    for budget in (1_234_567, 3_000_000, 5_500_003):
        got = fit_budget(sizes, counts, budget)
        assert abs(budget - sum(s * g for s, g in zip(sizes, got))) < 40_000


def shares(sizes, weights, most):
    """Targets by sharing the excess again and again."""
    target = dict.fromkeys(sizes, 0.0)
    free, rest = set(sizes), float(sum(sizes.values()))
    while free and rest > 1e-9:
        total = sum(weights[s] for s in free)
        for s in free:
            target[s] += rest * weights[s] / total
        rest = sum(max(0, target[s] - most * sizes[s]) for s in free)
        for s in [s for s in free if target[s] >= most * sizes[s]]:
            target[s] = float(most * sizes[s])
            free.discard(s)
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    rows = []
    for source, count in {"a": 4, "B": 30, "é": 300, "z": 60, None: 25, "empty": 3}.items():
        for _ in range(count):
            words = 0 if source == "empty" else rng.choice([1, 3, 3, 8, 40, 200])
            rows.append((len(rows), rng.choice([" ", "\n", "\t "]).join(["w"] * words), source, 7))
    rows += [(len(rows), None, "a", 7), (len(rows) + 1, "", "B", 7), rows[0], rows[40]]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int").repartition(4)


def test_sources_meet_their_targets(docs):
    source = {(r.doc_id): r.source for r in docs.collect()}
    got = mixed_sources(docs).collect()
    assert len(got) == docs.count()
    sizes, taken, targets = {}, {}, {}
    for r in got:
        s = source[r.id]
        sizes[s] = sizes.get(s, 0) + r["size"]
        taken[s] = taken.get(s, 0) + r["size"] * r.copies
        targets[s] = r.target
        assert 0 <= r.copies <= 3 and (r["size"] or not r.copies)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = shares(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 3)
    for s in sizes:
        assert targets[s] == pytest.approx(want[s])
        assert abs(taken[s] - want[s]) <= 1
    assert {r.source_size for r in got if source[r.id] is None} == {sizes[None]}


def test_same_mix_again(docs):
    first = sorted(map(tuple, mixed_sources(docs).collect()))
    assert sorted(map(tuple, mixed_sources(docs.repartition(7)).collect())) == first
    assert sorted(map(tuple, mixed_sources(docs, seed=1).collect())) != first


def test_no_documents(spark):
    assert mixed_sources(spark.createDataFrame([], "doc_id bigint, text string, source string")).count() == 0
