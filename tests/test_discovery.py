"""Near names and column rules against brute force over made-up rows."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

from tillwise.operators.column_rules import column_rules, rule_breakers
from tillwise.operators.near_names import near_matching_names


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_near_names_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(8)
    words = ["tuna 60g", "tuna 80g", "ñamito", "namito", "Sol", "sol ", "", "a", "ab", "abc", " été\t", "🙂🙃", "🙃"]
    for _ in range(150):
        word = list(draw.choice(["jumbo soda 12-pack", "tuna flakes 60g", "abcd"]))
        for _ in range(draw.randint(0, 3)):
            at = draw.randrange(len(word))
            word[at : at + draw.randint(0, 1)] = draw.choice(["", "x", "é", "1", "ab"])
        words.append("".join(word))
    rows = [(word, draw.choice([None, "Acme Inc", "acme inc."])) for word in words]
    expected = set()
    for column, of in enumerate(("product_name", "supplier")):
        names = Counter(row[column].lower().strip() for row in rows if row[column] is not None)
        for a, b in combinations(sorted(names), 2):
            if re.sub("[^0-9]", "", a) == re.sub("[^0-9]", "", b) and edits(a, b) <= 2:
                expected.add((of, a, b, edits(a, b), names[a], names[b]))
    found = near_matching_names(spark.createDataFrame(rows, "product_name string, supplier string"), ["supplier", "product_name"]).collect()
    assert len(found) == len(expected) > 50 and {tuple(row) for row in found} == expected


def test_the_forms_of_names_are_not_broadcast(spark):
    """Long names have thousands of forms each, so these take far more memory than the names."""
    names = spark.range(20).selectExpr("concat('wheat loaf, sliced ', char(97 + id)) as product_name")
    found = near_matching_names(names, ["product_name"])
    assert found.count() == 20 * 19 / 2
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[form#", plan) and not re.search(r"BroadcastHashJoin \[[^]]*form#", plan)


def all_rules(rows, names):
    rows, out = set(rows), {}
    for size in range(1, len(names)):
        for determinant in combinations(sorted(names), size):
            for dependent in set(names) - set(determinant):
                groups = defaultdict(Counter)
                for row in rows:
                    of = dict(zip(names, row, strict=True))
                    if None not in (*(of[name] for name in determinant), of[dependent]):
                        groups[tuple(of[name] for name in determinant)][of[dependent]] += 1
                groups = [group for group in groups.values() if sum(group.values()) > 1]
                counted, broken = sum(sum(group.values()) for group in groups), sum(sum(group.values()) - max(group.values()) for group in groups)
                smaller = any(of == dependent and set(known) < set(determinant) for known, of in out)
                if counted and broken <= 0.05 * counted and not smaller:
                    out[determinant, dependent] = (counted, broken)
    return {(",".join(determinant), dependent, *figures) for (determinant, dependent), figures in out.items()}


def test_column_rules_equal_a_check_of_every_combination(spark):
    draw, rows = random.Random(9), []
    for n in range(400):
        a, b = draw.randint(1, 12), draw.randint(1, 6)
        rows.append((f"id{n % 390}", a, b, a % 4 if n % 50 else 9, (a * b) % 7, None if n % 5 else b))
    names = ["id", "a", "b", "from_a", "from_both", "sometimes"]
    df = spark.createDataFrame(rows + rows[:30], "id string, a int, b int, from_a int, from_both int, sometimes int")
    found = {tuple(row) for row in column_rules(df).collect()}
    assert found == all_rules(rows, names)
    assert ("a", "from_a") in {row[:2] for row in found} and ("a,b", "from_both") in {row[:2] for row in found}
    breakers = rule_breakers(df, ["a"], "from_a").collect()
    assert len(breakers) == next(row[3] for row in found if row[:2] == ("a", "from_a"))
    assert all(row["from_a"] == 9 and row["usual_from_a"] == row["a"] % 4 for row in breakers)
    assert column_rules(df.limit(0)).count() == 0
