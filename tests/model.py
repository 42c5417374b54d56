"""A plain-Python statement of the ranking round, used only by tests."""

from collections import Counter


def weight(degree, precision):
    if precision == "float64":
        return 1.0 / degree
    from linkscore.functions.weights import float32_text_weight

    return float32_text_weight(degree)


def rank(pairs, rounds=20, beta=0.8, teleport="linked", precision="float32", n=None, start=None):
    ids = sorted({u for u, _ in pairs} | {v for _, v in pairs})
    if not pairs:
        return {}
    n = n or len(ids)
    out = Counter(u for u, _ in pairs)
    linked = {v for _, v in pairs}
    r = dict(start) if start is not None else {v: 1.0 / n for v in ids}
    for v in ids:
        r.setdefault(v, 0.0)
    for _ in range(rounds):
        x = {}
        for u, v in pairs:
            x[v] = x.get(v, 0.0) + r[u] * weight(out[u], precision)
        y = {}
        for v in ids:
            if teleport == "uniform" or v in linked:
                y[v] = beta * x.get(v, 0.0) + (1 - beta) / n
            else:
                y[v] = 0.0
        s = sum(y.values())
        r = {v: y[v] + (1 - s) / n for v in ids}
    return r
