"""SQL fragments for array columns."""


def cumulative_sum(array_expr: str) -> str:
    """Return SQL for the inclusive prefix sum of an array of longs.

    Appending to an array copies it, so this scan doubles its stride on each pass instead of appending each sum.
    """
    return f"""transform(array({array_expr}), terms -> aggregate(
        sequence(0, int(log2(greatest(size(terms) - 1, 1)))),
        terms,
        (sums, pass) -> transform(sums, (own, at) -> own + coalesce(get(sums, at - shiftleft(1, pass)), 0L))))[0]"""
