"""Price breaks against a plain recursive version, on made-up sales."""

from __future__ import annotations

import random
from fractions import Fraction

from quotecraft.plans import trends
from tests.conftest import header, line, write_tables


def plain_breaks(prices):
    """Positions of the first line after each break, by exact arithmetic."""

    def off(x):
        mean = sum(x) / len(x)
        return sum((v - mean) ** 2 for v in x)

    def walk(start, end):
        x = prices[start:end]
        n = len(x)
        if n < 10:
            return []
        left, k = min((off(x[:k]) + off(x[k:]), k) for k in range(5, n - 4))
        old, new = sum(x[:k]) / k, sum(x[k:]) / (n - k)
        if off(x) - left < 16 * left / n or abs(new - old) < old / 20:
            return []
        return [*walk(start, start + k), start + k, *walk(start + k, end)]

    return walk(0, len(prices))


def test_breaks_equal_a_recursive_version(spark, folder):
    rng = random.Random(4)
    series = {"STEADY": [100] * 30, "STEP": [10] * 5 + [11] * 5, "SHORT": [10] * 4 + [20] * 5, "SMALL": [100] * 20 + [104] * 20,
              "MIRROR": [10] * 30 + [20] * 30 + [10] * 30, "UP": [10] * 8 + [20] * 8 + [40] * 8 + [20] * 8, "DEAR": [9_000_000] * 9 + [10_000_000] * 9}
    for i in range(12):
        level, series[f"R{i:02}"] = 50, []
        for _ in range(rng.randint(1, 6)):
            series[f"R{i:02}"] += [level + rng.randint(-4, 4) for _ in range(rng.randint(1, 25))]
            level = rng.randint(20, 90)
    headers, lines, expected = [], [], {}
    for part, prices in series.items():
        for at, price in enumerate(prices):
            # Two lines an order and two orders a day, so that all three columns decide the order.
            so = f"{part}-{at // 2:03}"
            headers += [header(so, f"2025-{at // 4 // 28 + 1:02}-{at // 4 % 28 + 1:02}")] if at % 2 == 0 else []
            lines.append(line(so, f"{at % 2 + 1:03}", f"{part.lower()} ", price=price))
        exact = [Fraction(p) for p in prices]
        cuts = plain_breaks(exact)
        for before, at, after in zip([0, *cuts], cuts, [*cuts[1:], len(prices)], strict=False):
            expected[(part, f"{part}-{at // 2:03}", f"{at % 2 + 1:03}")] = (
                float(sum(exact[before:at]) / (at - before)), float(sum(exact[at:after]) / (after - at)))
    odd = [line("STEP-000", "009", "STEP", price=0), line("STEP-000", "010", "STEP", price=None), line("NODATE", "001", "STEP", price=999),
           line("NOHEAD", "001", "STEP", price=999)]
    write_tables(spark, folder, so_headers=[*headers, header("NODATE", None)], so_lines=lines + odd)
    rows = trends.price_breaks(spark, folder).collect()
    got = {(r.part_number, r.so_number, r.line_number): (r.price_before, r.price_after) for r in rows}
    assert len(rows) == len(got) and got.keys() == expected.keys()
    assert all(abs(a - b) < 1e-9 * b for key in got for a, b in zip(got[key], expected[key], strict=True))
    assert {"STEP", "UP", "DEAR", "MIRROR"} <= {part for part, *_ in got} and not {"STEADY", "SHORT", "SMALL"} & {part for part, *_ in got}


def test_no_sales_give_no_breaks(spark, folder):
    assert trends.price_breaks(spark, write_tables(spark, folder)).count() == 0
