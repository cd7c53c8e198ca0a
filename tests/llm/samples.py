"""Made-up text for the tests, and plain versions of what several of them compare with."""

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = {i: i + 32 for i in range(65, 91)}
VOCABULARY = [f"{a}{b}" for a in ("ba", "do", "ki", "lu", "me", "no", "ra", "su", "ti", "vo") for b in ("n", "r", "s", "t", "lix", "mor", "pen")]


def prose(seed: int, words: int) -> str:
    """Made-up text of pseudorandom words."""
    state, out = seed * 7919 + 17, []
    for _ in range(words):
        state = (state * 1103515245 + 12345) % (1 << 31)
        out.append(VOCABULARY[(state >> 8) % len(VOCABULARY)])
    return " ".join(out)


def components(rows, shingle):
    """A group number for each row (id, text, ...), from all pairs."""
    sets = []
    for _, text, *_ in rows:
        w = WORD.findall((text or "").translate(FOLD))
        sets.append({tuple(w[i:i + shingle]) for i in range(max(1, len(w) - shingle + 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    return group


def plain_targets(sizes):
    """Target of each source from its number of words."""
    ranked = sorted((s for s in sizes if s is not None), key=lambda s: s.encode("utf-32-be")) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(ranked)}
    left, free, target = float(sum(sizes.values())), set(ranked), {}
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > 3 * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in free}
        for s in full:
            target[s], left = 3 * sizes[s], left - 3 * sizes[s]
        free -= full
    return target
