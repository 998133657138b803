"""Accounts of one person, against a comparison of all pairs. Names and addresses are made up."""

import random

import pytest

from fleetstat.plans import accounts
from fleetstat.plans.accounts import duplicate_renters, similar_accounts

USERS = "user_id string, first_name string, last_name string, email string, signup_date string"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, old[j] + 1, old[j - 1] + (x != y)))
    return row[-1]


def brute_force(rows, most):
    norm = lambda t: (t or "").strip(" \t\n").lower()
    people = {(r[0], *map(norm, r[1:4])) for r in rows if r[0] is not None}
    person = {p[0]: p[0] for p in people}
    for a in people:
        for b in people:
            same_name = a[1] and a[2] and a[1:3] == b[1:3]
            if a[3] and b[3] and (a[3] == b[3] or (same_name and edits(a[3], b[3]) <= most)):
                new, old = sorted((person[a[0]], person[b[0]]))
                person = {u: new if p == old else p for u, p in person.items()}
    sizes = [*person.values()]
    return {(u, p, sizes.count(p)) for u, p in person.items() if sizes.count(p) > 1}


def test_equals_comparison_of_all_pairs(spark):
    pick, rows = random.Random(9), []
    for i in range(160):
        email = list(f"{pick.choice(['ann', 'bo', 'anna'])}{pick.choice(['', '.', '-'])}{pick.randrange(300)}@{pick.choice(['mail', 'post'])}.test")
        for _ in range(pick.choice([0, 0, 1])):
            email.insert(pick.randrange(len(email)), pick.choice("abc"))
        first = pick.choice(["Ann", "ann ", "Bo", None, "  "])
        rows.append((f"u{pick.randrange(140)}", first, pick.choice(["Lee", "LEE", "Kim"]), pick.choice(["".join(email), "".join(email).upper() + " ", None, ""]), None))
    rows += [("w1", "Eve", "Ash", "ab", None), ("w2", "Eve", "Ash", "c", None), ("w3", "Eve", "Ash", "ba", None), (None, "Eve", "Ash", "ab", None)] * 2
    rows += [("s1", "Ida", "Oak", "one@mail.test", None), ("s2", None, "Elm", " One@mail.test", None)]
    users = spark.createDataFrame(rows, USERS).repartition(3)
    for most in (0, 1, 2):
        want = brute_force(rows, most)
        assert {tuple(r) for r in duplicate_renters(users, most).collect()} == want and want


def test_many_accounts_with_one_name_and_one_email(spark):
    rows = [(f"a{i:04}", "Jo", "Doe", f"user{i * 977:07}@mail.test", None) for i in range(400)]
    rows += [(f"b{i:04}", "Team", f"No{i}", "office@mail.test", None) for i in range(400)]
    got = duplicate_renters(spark.createDataFrame(rows, USERS)).collect()
    assert {tuple(r) for r in got} >= {(f"b{i:04}", "b0000", 400) for i in range(400)}
    assert {tuple(r) for r in got if r["user_id"] < "b"} == {t for t in brute_force(rows[:400], 2)}


@pytest.mark.parametrize("compare_up_to", [1000, 30])
def test_similar_accounts_of_common_and_rare_names(spark, compare_up_to):
    named = [(f"a{i:03}", "jo", "doe", f"user{i * 97:04}@mail.test") for i in range(60)]
    named += [(f"b{i:03}", "al", "roe", f"al{i * 7}@mail.test") for i in range(20)]
    want = {(a[0], b[0]) for a in named for b in named if a[1:3] == b[1:3] and a[3] < b[3] and edits(a[3], b[3]) <= 2}
    people = spark.createDataFrame(named, "user_id string, first_name string, last_name string, email string")
    assert {tuple(r) for r in similar_accounts(people, 2, compare_up_to).collect()} == want and want


def test_few_accounts_with_one_name_are_compared_as_they_are(spark, monkeypatch):
    monkeypatch.setattr(accounts, "_shortened", None)  # would make hundreds of rows for each email
    rows = [(f"a{i}", "Jo", "Doe", f"jo.doe{i}@mail.test", None) for i in range(3)]
    assert {tuple(r) for r in duplicate_renters(spark.createDataFrame(rows, USERS)).collect()} == {(f"a{i}", "a0", 3) for i in range(3)}


def test_no_accounts(spark):
    assert duplicate_renters(spark.createDataFrame([], USERS)).count() == 0
